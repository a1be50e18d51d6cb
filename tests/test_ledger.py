"""Test ledger plans on three blocks spanning a month boundary, with hand-calculated expected results."""

from datetime import date

import pytest

from chaintally.plans import holdings, state, usage
from tests.chain import (
    FEBRUARY,
    MAX_UINT256,
    TOKEN,
    ZERO,
    A,
    B,
    C,
    stored,
    write_dataset,
)
from tests.compare import collect_sorted_rows

BLOCKS = {
    100: [
        ("Transfer", ZERO, A, 100),
        ("Transfer", A, B, 30),
        ("DelegateVotesChanged", C, 0, 100),
        ("DelegateVotesChanged", C, 100, 70),
    ],
    101: [("Approval", A, B, MAX_UINT256), ("Transfer", B, ZERO, 10)],
    102: [("Transfer", A, B, 5), ("DelegateVotesChanged", C, 70, 65)],
}
EXPECTED_ROWS = {
    state.token_balances: [(A, "100", "35", "65"), (B, "35", "10", "25")],
    state.total_supply: [("100", "10", "90")],
    state.past_total_supply: [
        (0, 99, "0"),
        (1, 100, "100"),
        (2, 101, "90"),
        (3, 102, "90"),
    ],
    state.past_votes: [(0, "0", None), (1, "70", 100), (2, "70", 100), (3, "65", 102)],
    state.vote_checkpoints: [(C, 0, 100, "70", 2), (C, 1, 102, "65", 2)],
    state.allowances: [(A, B, str(MAX_UINT256), 101, True)],
    holdings.allowance_exposure: [(B, 1, 1, "65")],
    holdings.month_end_holders: [
        (202401, A, "70"),
        (202401, B, "30"),
        (202402, A, "65"),
        (202402, B, "25"),
    ],
    holdings.holder_concentration: [(2, "90", 1.0, 1, 40 / 180)],
    usage.avg_active_balance: [
        (date(2024, 1, 31), 2, "100", 50.0),
        (date(2024, 2, 1), 2, "90", 45.0),
    ],
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    rows = [
        stored(*event, block=block, index=index, second=FEBRUARY + 12 * (block - 101))
        for block, events in BLOCKS.items()
        for index, event in enumerate(events)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("ledger"),
        evt_transfer=[row for row in rows if row["event_name"] == "Transfer"],
        evt_other=[row for row in rows if row["event_name"] != "Transfer"],
        state_probes=[(probe_id, TOKEN, C, 99 + probe_id) for probe_id in range(4)],
    )


@pytest.mark.parametrize("plan", EXPECTED_ROWS)
def test_plan_returns_expected_rows(spark, ledger, plan):
    assert (
        collect_sorted_rows(plan(spark, ledger).drop("contract")) == EXPECTED_ROWS[plan]
    )


def test_equal_balances_give_zero_gini_and_majority_requires_more_than_half(
    spark, tmp_path
):
    mints = [
        stored("Transfer", ZERO, f"{A[:-1]}{digit}", MAX_UINT256 - 6, block=digit)
        for digit in range(6)
    ]
    (row,) = holdings.holder_concentration(
        spark, write_dataset(tmp_path, evt_transfer=mints)
    ).collect()
    assert (row.gini, row.majority_holders) == (0.0, 4)
