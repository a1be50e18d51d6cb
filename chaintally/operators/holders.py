"""Token holder metrics: counts, concentration and holding time. A holder is an account with a positive balance.

Plain window aggregations here run on data pre-aggregated to one row per key and period, so partition
size is bounded by the number of periods rather than by transfer volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    months_between,
    row_number,
    sequence,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from chaintally.functions import amounts, times
from chaintally.operators import changelog, ledger
from chaintally.operators.ledger import HOLDING_KEY
from chaintally.operators.running import (
    Reach,
    amount_total,
    count,
    greatest,
    least,
    running,
    running_aggregate_by_value,
    span,
)


def holders(transfers: DataFrame) -> DataFrame:
    """Return the current holders, with `balance` normalized for comparison and sorting."""
    positive_balances = ledger.balances(transfers).filter(
        ledger.is_account() & amounts.is_positive("balance")
    )
    return positive_balances.withColumn("balance", amounts.normalize("balance"))


def top_holders(transfers: DataFrame, labels: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` largest holders of each token, with their `share` of all holdings and their label."""
    all_holders = holders(transfers)
    # Spark applies the rank limit in each task before the shuffle, so even a widely held token shuffles few rows.
    rank = row_number().over(
        Window.partitionBy("contract").orderBy(desc("balance"), "account")
    )
    largest_holders = all_holders.withColumn("holder_rank", rank).filter(
        col("holder_rank") <= top_n
    )
    token_totals = all_holders.groupBy("contract").agg(
        amounts.total("balance").alias("held")
    )
    share = amounts.to_double("balance") / amounts.to_double("held")
    ranked = (
        largest_holders.join(token_totals, "contract")
        .join(labels, "account", "left")
        .withColumn("share", share)
    )
    return amounts.as_text(
        ranked.select("contract", "holder_rank", "account", "balance", "share", "label")
    )


def compute_concentration(transfers: DataFrame) -> DataFrame:
    """Compute each token's top-10 holder share, minimum number of holders for a majority, and Gini index."""
    balance = col("balance")
    ranked = running_aggregate_by_value(
        holders(transfers),
        ["contract"],
        [desc("balance"), "account"],
        place=count(),
        held_by_larger=amount_total(balance, Reach.BEFORE_ROW),
        holders=count(Reach.WHOLE_GROUP),
        held=amount_total(balance, Reach.WHOLE_GROUP),
        smallest=least(balance, Reach.WHOLE_GROUP),
    )
    needed_for_majority = ~amounts.is_positive(
        amounts.subtract(amounts.multiply("held_by_larger", 2), "held")
    )
    # The weights sum to 0, so subtracting the minimum balance only affects the floating-point error.
    gini_weight = col("holders") + 1 - 2 * col("place")
    totals = ranked.groupBy("contract", "holders", "held").agg(
        amounts.total(when(col("place") <= 10, balance)).alias("top10"),
        count_if(needed_for_majority).alias("majority_holders"),
        F.sum(
            gini_weight * amounts.to_double(amounts.subtract(balance, "smallest"))
        ).alias("spread"),
    )
    return amounts.as_text(totals).selectExpr(
        "contract",
        "holders",
        "held",
        "double(top10) / double(held) AS top10_share",
        "majority_holders",
        "spread / (holders * double(held)) AS gini",
    )


def month_end_snapshots(transfers: DataFrame) -> DataFrame:
    """Return month-end holder balances through the month of the last transfer, forward-filling inactive months."""
    transfers = transfers.withColumn(
        "first_day", trunc(times.utc_day("block_time"), "month")
    )
    final_month = transfers.agg(F.max("first_day")).scalar()
    account_window = Window.partitionBy(*HOLDING_KEY).orderBy("first_day")
    unchanged_until = coalesce(add_months("next_change", -1), final_month)
    return amounts.as_text(
        ledger.closing_balances(
            ledger.account_legs(transfers), "first_day", col("first_day")
        )
        .withColumn("next_change", lead("first_day").over(account_window))
        .filter(amounts.is_positive("balance"))
        .withColumn(
            "quiet_months", months_between(unchanged_until, "first_day").cast("int")
        )
        .withColumn("months_later", explode(sequence(lit(0), "quiet_months")))
        .select(
            times.month_of_day("add_months(first_day, months_later)").alias("month"),
            *HOLDING_KEY,
            "balance",
        )
    )


def count_daily_holders(transfers: DataFrame) -> DataFrame:
    """Count each token's end-of-day, gained and lost holders for every day from its first transfer to its last."""
    account_window = Window.partitionBy(*HOLDING_KEY).orderBy("day")
    # Keep the zero address as a non-holder, because its transfers also extend the token's date range.
    is_holder = ledger.is_account() & amounts.is_positive("balance")
    daily_changes = (
        ledger.closing_balances(
            ledger.legs(transfers), "day", times.utc_day("block_time")
        )
        .withColumn("holds", is_holder.cast("int"))
        .withColumn("step", col("holds") - lag("holds", default=0).over(account_window))
        .groupBy("contract", "day")
        .agg(
            count_if(col("step") > 0).alias("gained"),
            count_if(col("step") < 0).alias("lost"),
        )
    )
    token_window = Window.partitionBy("contract").orderBy("day")
    forward_fill_cols = {
        "holders": F.sum(col("gained") - col("lost")).over(token_window),
        "quiet_days": coalesce(
            datediff(lead("day").over(token_window), "day") - 1, lit(0)
        ),
    }
    return (
        daily_changes.withColumns(forward_fill_cols)
        .withColumn("days_later", explode(sequence(lit(0), "quiet_days")))
        .selectExpr(
            "contract",
            "date_add(day, days_later) AS day",
            "holders",
            "IF(days_later = 0, gained, 0) AS gained",
            "IF(days_later = 0, lost, 0) AS lost",
        )
    )


def compute_time_weighted_balances(
    transfers: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute each account's holding time in seconds and time-weighted average balance over all of [start, end)."""
    start_epoch = times.unix_time(start)
    end_epoch = times.unix_time(end)
    legs_before_end = ledger.account_legs(
        transfers.filter(col("block_time") < timestamp_seconds(lit(end_epoch)))
    )
    since, change = col("since"), col("change")
    grouped_legs = legs_before_end.groupBy(
        *HOLDING_KEY,
        F.greatest(unix_seconds("block_time"), lit(start_epoch)).alias("since"),
    )
    running_balances = running(
        grouped_legs.agg(amounts.total("change").alias("change")),
        HOLDING_KEY,
        ["since"],
        span("since"),
        before=amount_total(change, Reach.BEFORE_ROW),
        previous=greatest(since, Reach.BEFORE_ROW),
        final=greatest(since, Reach.WHOLE_GROUP),
    )
    # Each change closes an interval of constant balance. An account's last change also opens the final interval.
    previous_interval = "struct(before AS balance, since - previous AS seconds)"
    final_interval = f"struct(after AS balance, IF(since = final, {end_epoch} - since, 0) AS seconds)"
    return (
        running_balances.withColumn("after", amounts.add("before", "change"))
        .selectExpr(
            *HOLDING_KEY, f"inline(array({previous_interval}, {final_interval}))"
        )
        .filter("seconds > 0")
        .filter(amounts.is_positive("balance"))
        .groupBy(*HOLDING_KEY)
        .agg(
            F.sum("seconds").alias("held_seconds"),
            (
                F.sum(amounts.to_double("balance") * col("seconds"))
                / (end_epoch - start_epoch)
            ).alias("avg_balance"),
        )
    )


def supply_by_age(transfers: DataFrame) -> DataFrame:
    """Aggregate current holdings by the week they were received, using FIFO lot accounting."""
    incoming = col("incoming")
    amount = col("amount")
    lots = running(
        ledger.account_legs(ledger.filter_balance_changing(transfers)),
        HOLDING_KEY,
        changelog.chain_order_columns(transfers, HOLDING_KEY),
        span(),
        received_so_far=amount_total(when(incoming, amount)),
        ever_sent=amount_total(when(~incoming, amount), Reach.WHOLE_GROUP),
    )
    return amounts.as_text(
        lots.filter(incoming)
        .withColumn("unspent", amounts.subtract("received_so_far", "ever_sent"))
        .filter(amounts.is_positive("unspent"))
        .withColumn(
            "left", F.least(amounts.normalize(amount), amounts.normalize("unspent"))
        )
        .groupBy("contract", times.utc_week("block_time").alias("week"))
        .agg(
            amounts.total("left").alias("amount"),
            count_distinct("account").alias("holders"),
        )
    )
