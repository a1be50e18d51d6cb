"""Daily and weekly token activity metrics. Window functions run on data reduced to one row per day or week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    try_divide,
    when,
)

from chaintally.functions import amounts, times
from chaintally.operators import changelog, ledger
from chaintally.operators.ledger import HOLDING_KEY
from chaintally.operators.lookup import lookup


def average_active_balance(transfers: DataFrame) -> DataFrame:
    """Compute the mean end-of-day balance per token and day, over accounts that sent or received that day."""
    daily_totals = (
        ledger.closing_balances(
            ledger.account_legs(transfers), "day", times.utc_day("block_time")
        )
        .groupBy("contract", "day")
        .agg(
            count("*").alias("active_accounts"),
            amounts.total("balance").alias("balance_sum"),
        )
    )
    avg_balance = try_divide(col("balance_sum").cast("double"), col("active_accounts"))
    return amounts.as_text(daily_totals).withColumn(
        "avg_active_wallet_balance", avg_balance
    )


def daily_summary(transfers: DataFrame) -> DataFrame:
    """Aggregate transfers, volume, distinct senders and receivers, mints, burns and closing supply by token and day."""
    is_incoming = col("incoming")
    is_account = ledger.is_account()
    amount = col("amount")
    cumulative_window = Window.partitionBy("contract").orderBy("day")
    return amounts.as_text(
        ledger.legs(transfers)
        .groupBy(*HOLDING_KEY, "incoming", times.utc_day("block_time").alias("day"))
        .agg(count("*").alias("legs"), amounts.total(amount).alias("amount"))
        .groupBy("contract", "day")
        .agg(
            F.sum(when(is_incoming, col("legs"))).alias("transfers"),
            amounts.total(when(is_incoming, amount)).alias("volume"),
            count_if(is_account & ~is_incoming).alias("senders"),
            count_if(is_account & is_incoming).alias("receivers"),
            amounts.total(when(~is_account & ~is_incoming, amount)).alias("minted"),
            amounts.total(when(~is_account & is_incoming, amount)).alias("burned"),
        )
        .withColumn(
            "supply",
            amounts.total(amounts.subtract("minted", "burned"), cumulative_window),
        )
    )


def cohort_retention(transfers: DataFrame) -> DataFrame:
    """Compute weekly retention per token, grouping accounts into cohorts by their first active week."""
    cohort_window = Window.partitionBy("contract", "cohort_week")
    return (
        ledger.account_legs(transfers)
        .select(*HOLDING_KEY, times.utc_week("block_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(*HOLDING_KEY)))
        .groupBy(
            "contract",
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_accounts"))
        .withColumn("cohort_size", F.max("active_accounts").over(cohort_window))
        .withColumn("retention", col("active_accounts") / col("cohort_size"))
    )


def _with_label(
    rows: DataFrame, labels: DataFrame, address_col: str, output_col: str
) -> DataFrame:
    labelled = lookup(
        rows, labels.withColumnRenamed("account", address_col), [address_col]
    )
    label = when(
        ledger.is_account(address_col), coalesce("label", lit("unlabelled"))
    ).otherwise("zero_address")
    return labelled.withColumn(output_col, label).drop("label")


def label_flows(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate each token's weekly transfer count and volume by sender and receiver label."""
    week = times.utc_week("block_time").alias("week")
    flows = transfers.select(
        "contract", week, *changelog.POSITION_KEY, "from_address", "to_address", "value"
    )
    by_receiver = (
        _with_label(flows, labels, "from_address", "from_label")
        .groupBy("contract", "week", "from_label", "to_address")
        .agg(
            count("*").alias("transfers"),
            amounts.total(amounts.parse("value")).alias("volume"),
        )
    )
    return amounts.as_text(
        _with_label(by_receiver, labels, "to_address", "to_label")
        .groupBy("contract", "week", "from_label", "to_label")
        .agg(
            F.sum("transfers").alias("transfers"),
            amounts.total("volume").alias("volume"),
        )
    )
