"""Airdrop claim status and post-claim transfer activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_seconds, when

from chaintally.functions import amounts, times
from chaintally.operators import changelog, ledger
from chaintally.operators.labels import is_service
from chaintally.operators.ledger import HOLDING_KEY
from chaintally.operators.lookup import lookup

CLAIMANT_KEY = ("contract", "claimant")


def claim_status(claims: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the claim status, count and total amount for each distinct `contract` and `account` in `accounts`."""
    requested = accounts.filter(col("account").isNotNull()).select(
        *HOLDING_KEY, lit(True).alias("asked")
    )
    claimed = claims.select(
        "contract",
        col("claimant").alias("account"),
        amounts.parse("amount").alias("amount"),
    )
    return amounts.as_text(
        requested.unionByName(claimed, allowMissingColumns=True)
        .groupBy(*HOLDING_KEY)
        .agg(
            F.max("asked").alias("asked"),
            count("amount").alias("claims"),
            amounts.total("amount").alias("amount"),
        )
        .filter("asked")
        .selectExpr(*HOLDING_KEY, "claims > 0 AS is_claimed", "claims", "amount")
    )


def _get_first_claims(claims: DataFrame) -> DataFrame:
    first_claims = changelog.get_earliest_events(claims, CLAIMANT_KEY).withColumn(
        "claim", changelog.position()
    )
    return first_claims.selectExpr(
        *CLAIMANT_KEY, "claim", "block_time AS claimed_at", "amount"
    )


def _get_post_claim_transfers(
    first_claims: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return the transfers that each claimant sent to other addresses after its first claim."""
    outgoing = ledger.filter_balance_changing(transfers).withColumnRenamed(
        "from_address", "claimant"
    )
    joined = lookup(outgoing, first_claims, CLAIMANT_KEY, "inner")
    return joined.filter(changelog.position() > col("claim")).select(
        *outgoing.columns, "claimed_at"
    )


def summarize_sell_off(claims: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return each claimant's first claim, first post-claim send time, amount sent within a week and current balance."""
    first_claims = _get_first_claims(claims)
    within_week = unix_seconds("block_time") - unix_seconds("claimed_at") <= times.WEEK
    sent_in_week = amounts.total(when(within_week, amounts.parse("value")))
    outflows = (
        _get_post_claim_transfers(first_claims, transfers)
        .groupBy(*CLAIMANT_KEY)
        .agg(
            F.min("block_time").alias("first_send_at"),
            sent_in_week.alias("sent_in_week"),
        )
    )
    balances = ledger.balances(
        ledger.filter_balance_changing(transfers)
    ).withColumnRenamed("account", "claimant")
    return amounts.as_text(
        first_claims.join(outflows, list(CLAIMANT_KEY), "left")
        .join(balances, list(CLAIMANT_KEY), "left")
        .withColumns(
            {name: amounts.or_zero(name) for name in ("sent_in_week", "balance")}
        )
        .drop("claim")
    )


def find_collector_wallets(
    claims: DataFrame, transfers: DataFrame, labels: DataFrame, min_claimants: int
) -> DataFrame:
    """Find non-service wallets that received the first post-claim transfer of at least `min_claimants` claimants."""
    services = labels.filter(is_service()).select(col("account").alias("collector"))
    return amounts.as_text(
        changelog.get_earliest_events(
            _get_post_claim_transfers(_get_first_claims(claims), transfers),
            CLAIMANT_KEY,
        )
        .groupBy("contract", col("to_address").alias("collector"))
        .agg(
            count("*").alias("claimants"),
            amounts.total(amounts.parse("value")).alias("collected"),
        )
        .filter((col("claimants") >= min_claimants) & ledger.is_account("collector"))
        .join(services, "collector", "left_anti")
        .select("contract", "collector", "claimants", "collected")
    )
