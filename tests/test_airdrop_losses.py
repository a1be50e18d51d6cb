"""Tests for batched claim verification and losses from invalid claims. The forged and failed calls are synthetic."""

from collections import Counter, defaultdict

import pytest

from chaintally.operators.airdrop_losses import losses_by_list
from chaintally.operators.wrapped_calls import COMMON_WRAPPERS
from chaintally.plans.audits import airdrop_losses
from chaintally.sources.dataset import Dataset
from tests import plain
from tests.airdrop import (
    CLAIM,
    ROOT_CHANGED,
    encode_claim_call,
    encode_relay_call,
    sent,
    build_merkle_tree,
)
from tests.chain import (
    MAX_UINT256,
    TOKEN,
    A,
    B,
    C,
    address,
    log,
    raw_log,
    write_dataset,
)
from tests.test_batched_calls import encode_aggregate_call

PAYOUT_COLUMNS = (
    "paid",
    "rightly_paid",
    "overpaid",
    "repeated",
    "outdated",
    "forged",
    "unverified",
    "underpaid",
)


def reference_losses(claims) -> dict[tuple, tuple]:
    """Aggregate payouts by contract and root in chain order, tracking paid leaves to detect duplicate claims."""
    totals_by_root = defaultdict(Counter)
    paid_leaves = set()
    for _, _, _, contract, claimant, amount, owed, _, root, status, _ in claims:
        totals, amount, leaf = (
            totals_by_root[contract, root],
            int(amount),
            (contract, root, claimant, owed),
        )
        totals.update(claims=1, paid=amount)
        if status not in ("valid", "wrongly_paid"):
            totals[status.replace("unknown", "unverified")] += amount
        elif leaf in paid_leaves:
            totals["repeated"] += amount
        else:
            paid_leaves.add(leaf)
            valid_amount = min(amount, int(owed))
            totals.update(
                leaves=1,
                rightly_paid=valid_amount,
                overpaid=amount - valid_amount,
                underpaid=int(owed) - valid_amount,
            )
    return {
        key: (
            totals["claims"],
            totals["leaves"],
            *(str(totals[name]) for name in PAYOUT_COLUMNS),
        )
        for key, totals in totals_by_root.items()
    }


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_losses_match_reference_and_reconcile_with_total_paid(
    splitting, data_root, awkward, dataset
):
    data_dir = awkward if dataset == "awkward" else str(data_root / "sf0.01")
    rows = airdrop_losses(splitting, data_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == reference_losses(
        plain.verified_claims(data_dir)[0]
    )
    assert all(
        int(row.paid) == sum(int(row[name]) for name in PAYOUT_COLUMNS[1:-1])
        for row in rows
    )


def test_each_batched_claim_is_verified_once_against_matching_call(spark, tmp_path):
    ineligible_account = address(9)
    allocations = {A: 5, B: 5, C: MAX_UINT256}
    root, proofs = build_merkle_tree(list(allocations.items()))
    calls = {
        account: (TOKEN, encode_claim_call(amount, proofs[account, amount][0]))
        for account, amount in allocations.items()
    }
    calls[ineligible_account] = calls[A]
    batches = [
        (
            [calls[A], (C, encode_relay_call(*calls[B]))],
            [(A, 4, "wrongly_paid"), (B, 5, "valid")],
        ),
        # The first and last calls fail and emit no logs.
        (
            [calls[A], calls[C], calls[B], calls[A]],
            [(C, MAX_UINT256, "valid"), (B, 5, "valid")],
        ),
        (
            [calls[ineligible_account], calls[A]],
            [(ineligible_account, 5, "forged"), (A, 5, "valid")],
        ),
        # A and B submit each other's proofs. No call fails, so claims match calls unambiguously by position.
        ([calls[B], calls[A]], [(A, 5, "forged"), (B, 5, "forged")]),
        ([(B, calls[A][1])], [(A, 7, "unknown")]),
    ]
    logs = [raw_log(log(ROOT_CHANGED, root.hex()), 0)]
    transactions = []
    for block, (batch_calls, claims) in enumerate(batches, 1):
        transactions.append(sent(block, address(1), encode_aggregate_call(batch_calls)))
        logs += [
            raw_log(log(CLAIM, *claim[:2]), block, index)
            for index, claim in enumerate(claims)
        ]
    data_dir = write_dataset(
        tmp_path, airdrop_logs=logs * 2, airdrop_transactions=transactions * 2
    )
    verified_df = Dataset(spark, data_dir).verified_claims(COMMON_WRAPPERS)
    actual = [
        (row.claimant, int(row.amount), row.status)
        for row in sorted(verified_df.collect())
    ]
    assert actual == [claim for _, claims in batches for claim in claims]
    (losses,) = losses_by_list(verified_df).collect()
    assert losses[2:] == (
        9,
        3,
        *map(str, (MAX_UINT256 + 41, MAX_UINT256 + 9, 0, 10, 0, 15, 7, 1)),
    )
