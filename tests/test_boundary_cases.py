"""Test ties, nulls and boundary conditions of individual plans on small inputs with hand-computed results."""

from datetime import date, datetime

import pytest

from chaintally.plans import all_plans
from tests import chain
from tests.airdrop import sent
from tests.chain import (
    FEBRUARY,
    MAX_UINT256,
    TOKEN,
    TRANSFER,
    ZERO,
    A,
    B,
    C,
    address,
    log,
    utc_datetime,
    raw_log,
    stored,
)
from tests.compare import collect_sorted_rows

DAY = 86400
WEEK = 7 * DAY


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on the given tables and return sorted rows, dropping `contract` since all rows share one token."""

    def run_plan(name, **tables):
        return collect_sorted_rows(
            all_plans()[name](spark, chain.write_dataset(tmp_path, **tables)).drop(
                "contract"
            )
        )

    return run_plan


def make_transfers(*transfers):
    """Build stored transfer rows from (block, sender, receiver, value) and an optional offset in seconds from FEBRUARY."""
    return [
        stored(
            "Transfer",
            sender,
            receiver,
            value,
            block=block,
            index=1,
            second=FEBRUARY + sum(offset_seconds),
        )
        for block, sender, receiver, value, *offset_seconds in transfers
    ]


def test_current_votes_break_ties_on_remaining_columns_and_skip_retracted_latest_event(
    run,
):
    changes = [
        (A, 5, 10, 3, 1),
        (A, 5, 9, 3, 1),
        (B, 0, 0, 1, 1),
        (B, 0, 7, 2, 1),
        (B, 0, 7, 2, -1),
    ]
    changes.append((C, None, 1, 1, 1))
    rows = [
        stored("DelegateVotesChanged", *values, block=block, sign=sign)
        for *values, block, sign in changes
    ]
    assert run("current_votes", evt_other=rows) == [(A, "9", 3), (B, "0", 1)]


def test_past_balances_include_probed_block_and_are_null_for_null_probe_keys(run):
    probe_keys = [
        (A, 4),
        ("0x" + "A" * 40, 5),
        (A, 6),
        (ZERO, 9),
        (None, 5),
        (A, None),
        (C, 9),
    ]
    probes = [(probe_id, TOKEN, *key) for probe_id, key in enumerate(probe_keys)]
    balances = run(
        "past_balances",
        evt_transfer=make_transfers((5, ZERO, A, 3), (6, A, B, MAX_UINT256)),
        state_probes=probes,
    )
    assert balances == list(
        enumerate(["0", "3", str(3 - MAX_UINT256), "0", None, None, "0"])
    )


def test_delegation_periods_merge_consecutive_duplicates_and_can_start_and_end_in_same_block(
    run,
):
    delegations = [(B, 1, 0), (B, 2, 0), (C, 4, 0), (ZERO, 4, 1), (B, 7, 0)]
    rows = [
        stored("DelegateChanged", A, ZERO, delegate, block=block, index=index)
        for delegate, block, index in delegations
    ]
    expected = [
        (A, 1, B, 1, 4),
        (A, 2, C, 4, 4),
        (A, 3, ZERO, 4, 7),
        (A, 4, B, 7, None),
    ]
    assert run("delegation_history", evt_other=rows) == expected


def test_top_holders_rank_numerically_and_break_ties_by_account_at_top_20_cutoff(run):
    transfers = make_transfers(
        (1, ZERO, B, 20),
        *((2, ZERO, address(number), 9) for number in range(1, 21)),
        (3, C, ZERO, 5)
    )
    labels = [
        (B, "trader", utc_datetime(1)),
        ("0x" + "B" * 40, "bot", utc_datetime(1)),
        (B, None, utc_datetime(2)),
    ]
    tied_holders = [
        (number + 1, address(number), "9", 0.045, None) for number in range(1, 20)
    ]
    assert sorted(
        run("top_holders", evt_transfer=transfers, account_labels=labels)
    ) == [(1, B, "20", 0.1, "bot"), *tied_holders]


def test_supply_by_age_spends_lots_fifo_and_starts_weeks_at_midnight(run):
    monday = 4 * DAY
    transfers = make_transfers(
        (1, ZERO, A, 5, monday - 1),
        (2, ZERO, A, 5, monday),
        (3, A, A, 9, monday),
        (4, A, B, 4, monday),
    )
    overdraft_transfers = make_transfers(
        (5, ZERO, C, 2, monday + WEEK), (6, C, ZERO, 3, monday + WEEK)
    )
    expected = [(date(2024, 1, 29), "1", 1), (date(2024, 2, 5), "9", 2)]
    assert (
        run("supply_by_age", evt_transfer=transfers + overdraft_transfers) == expected
    )


def test_daily_holder_counts_fill_date_gaps_and_ignore_intraday_reversals(run):
    transfers = make_transfers(
        (1, ZERO, A, 5), (2, A, B, 1), (3, B, A, 1, DAY - 1), (4, A, C, 5, 2 * DAY)
    )
    expected = [
        (date(2024, 2, 1), 1, 1, 0),
        (date(2024, 2, 2), 1, 0, 0),
        (date(2024, 2, 3), 1, 1, 1),
    ]
    assert run("daily_holder_counts", evt_transfer=transfers) == expected


def test_account_statements_list_self_transfers_once_and_format_zero_unsigned(run):
    transfers = make_transfers(
        (1, ZERO, A, 2), (2, A, A, 7), (3, B, A, 0), (4, A, ZERO, 3)
    )
    assert run("account_statements", evt_transfer=transfers) == [
        (A, 1, 1, 1, ZERO, "2", "2"),
        (A, 2, 2, 1, A, "0", "2"),
        (A, 3, 3, 1, B, "0", "2"),
        (A, 4, 4, 1, ZERO, "-3", "-1"),
        (B, 1, 3, 1, A, "0", "0"),
    ]


def test_overdrawn_accounts_require_negative_balance_and_include_recovered_accounts(
    run,
):
    transfers = make_transfers(
        (1, ZERO, A, 5),
        (2, A, B, 5),
        (3, A, A, 1),
        (4, A, B, 9),
        (5, A, B, 1),
        (6, B, A, 15),
    )
    assert run("overdrawn_accounts", evt_transfer=transfers) == [(A, 4, 1, "-10", "5")]


def test_sell_off_window_includes_last_second_of_week_after_first_claim(run):
    claim_values = [(A, 10, 2), (A, 99, 9), (C, 1, 2)]
    claims = [
        stored("Claim", *values, block=block, index=1, second=FEBRUARY)
        for *values, block in claim_values
    ]
    transfers = make_transfers(
        (2, A, B, 100),
        (3, A, B, 0, 5),
        (4, A, A, 1, 6),
        (5, A, B, 20, WEEK),
        (6, A, B, 3, WEEK + 1),
    )
    assert run("airdrop_sell_off", evt_other=claims, evt_transfer=transfers) == [
        (A, datetime(2024, 2, 1), "10", datetime(2024, 2, 8), "20", "-123"),
        (C, datetime(2024, 2, 1), "1", None, "0", "0"),
    ]


def test_collector_requires_first_transfers_from_three_claimants_and_no_service_label(
    run,
):
    receiver_by_claimant = dict(
        zip(map(address, range(1, 12)), [A, A, A, B, B, C, C, C, ZERO, ZERO, ZERO])
    )
    claims = [
        stored("Claim", claimant, 9, block=1) for claimant in receiver_by_claimant
    ]
    transfers = make_transfers(
        *(
            (2, claimant, receiver, 2)
            for claimant, receiver in receiver_by_claimant.items()
        ),
        (3, address(1), B, 1)
    )
    labels = [(C, "pool", utc_datetime(0))]
    assert run(
        "airdrop_collectors",
        evt_other=claims,
        evt_transfer=transfers,
        account_labels=labels,
    ) == [(A, 3, "6")]


def test_candles_price_buys_and_sells_consistently_and_close_at_last_trade_of_day(run):
    base_token = address(1)
    trades = [
        (1, 0, DAY - 1, True, 2, 6),
        (1, 1, DAY - 1, False, 1, 8),
        (1, 2, DAY - 1, True, 5, 10),
    ]
    logs, transactions = [], []
    for block, tx_index, offset_seconds, sells_base, base_amount, quote_amount in [
        *trades,
        (2, 0, DAY, True, 1, 2**200),
    ]:
        seller, buyer = (A, B) if sells_base else (B, A)
        legs = [
            log(TRANSFER, seller, buyer, base_amount, contract=base_token),
            log(TRANSFER, buyer, seller, quote_amount),
        ]
        logs += [
            raw_log(
                leg,
                block,
                2 * tx_index + leg_index,
                FEBRUARY + offset_seconds,
                tx_index,
            )
            for leg_index, leg in enumerate(legs)
        ]
        transactions.append(sent(block, B, "0x", tx_index))
    assert run(
        "swap_price_candles", raw_logs=logs * 2, raw_transactions=transactions * 2
    ) == [
        (base_token, TOKEN, date(2024, 2, 1), 3, 3.0, 8.0, 2.0, 2.0, "8", "24", 3.0),
        (
            base_token,
            TOKEN,
            date(2024, 2, 2),
            1,
            *[2.0**200] * 4,
            "1",
            str(2**200),
            2.0**200,
        ),
    ]
