"""Reconcile an airdrop's payouts against its allocation list and break down the losses by cause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, struct, when

from chaintally.functions import amounts
from chaintally.operators.changelog import POSITION_KEY
from chaintally.operators.claim_proofs import AIRDROP_LIST_KEY

_IS_PROVEN = "status IN ('valid', 'wrongly_paid')"


def _aggregate_by_leaf(verified_claims: DataFrame) -> DataFrame:
    """Aggregate proven claims by `leaf` and all others by `fault`. A single leaf may have a large number of claims."""
    leaf = expr(f"IF({_IS_PROVEN}, struct(claimant, proof_amount), NULL) AS leaf")
    fault = expr(f"IF({_IS_PROVEN}, NULL, status) AS fault")
    leaf_totals = verified_claims.groupBy(*AIRDROP_LIST_KEY, leaf, fault).agg(
        count("*").alias("claims"),
        amounts.total(amounts.parse("amount")).alias("paid"),
        F.min(struct(*POSITION_KEY, "amount"))["amount"].alias("first_paid"),
    )
    parsed_amounts = {
        name: amounts.normalize(amounts.parse(name)) for name in ("first_paid", "owed")
    }
    return leaf_totals.withColumn("owed", col("leaf.proof_amount")).withColumns(
        parsed_amounts
    )


def losses_by_list(verified_claims: DataFrame) -> DataFrame:
    """Break down the amount `paid` under each active Merkle root, given the output of `verify_claims`.

    A leaf's first claim is `rightly_paid` up to its allocation and `overpaid` beyond it, and later claims
    are `repeated`. Together with the `outdated`, `forged` and `unverified` claims, these add up to `paid`.
    `underpaid` is the shortfall on first claims. Claims made before a contract's first root are grouped
    under a null root. All sums are exact.
    """
    paid, first_paid, owed, fault = map(col, ("paid", "first_paid", "owed", "fault"))
    rightly_paid = least(first_paid, owed)

    def when_proven(amount: Column) -> Column:
        return when(fault.isNull(), amount)

    breakdown = {
        "paid": paid,
        "rightly_paid": when_proven(rightly_paid),
        "overpaid": when_proven(amounts.subtract(first_paid, rightly_paid)),
        "repeated": when_proven(amounts.subtract(paid, first_paid)),
        "outdated": when(fault == "outdated", paid),
        "forged": when(fault == "forged", paid),
        "unverified": when(fault == "unknown", paid),
        "underpaid": when_proven(amounts.subtract(owed, rightly_paid)),
    }
    counts = [F.sum("claims").alias("claims"), count("leaf").alias("leaves_claimed")]
    totals = (amounts.total(name).alias(name) for name in breakdown)
    return amounts.as_text(
        _aggregate_by_leaf(verified_claims)
        .withColumns(breakdown)
        .groupBy(*AIRDROP_LIST_KEY)
        .agg(*counts, *totals)
    )
