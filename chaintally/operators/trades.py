"""Derive trading activity from transfers: entry points, swaps and wash trading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    unix_seconds,
    when,
)

from chaintally.abi import Entry, index_by_hash
from chaintally.functions import amounts, times
from chaintally.operators import changelog, ledger
from chaintally.operators.lookup import lookup
from chaintally.operators.transactions import attach_transactions


def summarize_by_entry_point(
    transfers: DataFrame, transactions: DataFrame, functions: Sequence[Entry]
) -> DataFrame:
    """Aggregate each token's transfers by the function that their transaction called.

    The `route` is `direct` if the call went to the token, `indirect` if it went elsewhere and
    `unknown` if the transaction is missing. An unknown function is reported by its selector.
    """
    by_selector = index_by_hash(functions)
    name_map = map_from_arrays(
        lit(list(by_selector)),
        lit([function.name for function in by_selector.values()]),
    )
    entry_point = coalesce(
        try_element_at(name_map.cast("map<string,string>"), "sighash"),
        "sighash",
        lit("none"),
    )
    route = expr(
        "IF(has_transaction, IF(tx_to = contract, 'direct', 'indirect'), 'unknown')"
    )
    return amounts.as_text(
        attach_transactions(transfers, transactions)
        .groupBy("contract", route.alias("route"), entry_point.alias("entry_point"))
        .agg(
            count("*").alias("transfers"),
            amounts.total(amounts.parse("value")).alias("volume"),
            count_distinct("tx_from").alias("callers"),
        )
    )


def detect_swaps(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find transactions whose sender has a net outflow of exactly one token and a net inflow of exactly one other."""
    trade_key = ["block_number", "transaction_hash", "trader"]
    is_sold = col("is_sold")
    is_bought = col("is_bought")
    side = struct("contract", "net")
    return amounts.as_text(
        ledger.legs(
            attach_transactions(transfers, transactions, "inner").withColumnRenamed(
                "tx_from", "trader"
            )
        )
        .filter("account = trader")
        .groupBy(*trade_key, "contract")
        .agg(amounts.total("change").alias("net"))
        .withColumns(
            {
                "is_sold": amounts.is_negative("net"),
                "is_bought": amounts.is_positive("net"),
            }
        )
        .groupBy(*trade_key)
        .agg(
            F.max(when(is_sold, side)).alias("sold"),
            F.max(when(is_bought, side)).alias("bought"),
            ((count_if(is_sold) == 1) & (count_if(is_bought) == 1)).alias("is_swap"),
        )
        .filter("is_swap")
        .select(
            *trade_key,
            col("sold.contract").alias("sold_contract"),
            amounts.multiply("sold.net", -1).alias("sold_amount"),
            col("bought.contract").alias("bought_contract"),
            col("bought.net").alias("bought_amount"),
        )
    )


def build_price_candles(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute OHLC prices, average price and volume per token pair and UTC day from `detect_swaps`.

    The lower contract address is the base and the higher is the quote, regardless of which was sold. The price
    is the quote amount divided by the base amount, in raw units. Trades are ordered by block number, transaction
    index and transaction hash. The day comes from the transaction's earliest transfer.
    """
    join_key = ["block_number", "transaction_hash"]
    transaction_times = transfers.groupBy(*join_key).agg(
        F.min("block_time").alias("block_time")
    )
    sides = [
        expr(f"struct({side}_contract AS contract, {side}_amount AS amount)")
        for side in ("sold", "bought")
    ]
    base, quote = least(*sides), greatest(*sides)
    ordered_price = struct(
        "block_number", "transaction_index", "transaction_hash", "price"
    )
    candles = (
        detect_swaps(transfers, transactions)
        .join(transaction_times, join_key)
        .join(transactions.select(*join_key, "transaction_index").distinct(), join_key)
        .withColumns({"base_amount": base["amount"], "quote_amount": quote["amount"]})
        .withColumn("price", expr("double(quote_amount) / double(base_amount)"))
        .groupBy(
            base["contract"].alias("base_contract"),
            quote["contract"].alias("quote_contract"),
            times.utc_day("block_time").alias("day"),
        )
        .agg(
            count("*").alias("trades"),
            F.min(ordered_price)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(ordered_price)["price"].alias("close_price"),
            amounts.total(amounts.parse("base_amount")).alias("base_volume"),
            amounts.total(amounts.parse("quote_amount")).alias("quote_volume"),
        )
    )
    return amounts.as_text(candles).withColumn(
        "avg_price", expr("double(quote_volume) / double(base_volume)")
    )


def detect_round_trips(
    transfers: DataFrame, within_seconds: int = times.DAY
) -> DataFrame:
    """Aggregate, per sender and receiver, payments followed by an equal reverse payment within `within_seconds`.

    A payment counts as returned if the maximum log position of reverse payments in its lookahead interval
    exceeds its own. Time is bucketed into periods of `within_seconds`, so that interval spans the suffix
    of one period and the prefix of the next: two running maxima over one row per second. This avoids
    a pairwise join of payments, however often two accounts trade.
    """
    group_key = ["contract", "party_a", "party_b", "value"]
    key_columns = {
        "party_a": least("from_address", "to_address"),
        "party_b": greatest("from_address", "to_address"),
        "second": unix_seconds("block_time"),
    }
    payments = changelog.complete(
        ledger.filter_payments(transfers).withColumns(key_columns)
    )
    is_from_a = col("from_address") == col("party_a")
    position = changelog.position()
    period_window = Window.partitionBy(*group_key, "period")

    def compute_lookahead_max(column: str) -> Column:
        suffix_max = F.max(when(col("ahead") == 0, col(column))).over(
            period_window.orderBy(desc("phase"))
        )
        prefix_max = F.max(when(col("ahead") == 1, col(column))).over(
            period_window.orderBy("phase")
        )
        return greatest(suffix_max, prefix_max)

    bidirectional_activity = (
        payments.groupBy(*group_key, "second")
        .agg(
            F.max(when(is_from_a, position)).alias("by_a"),
            F.max(when(~is_from_a, position)).alias("by_b"),
        )
        .selectExpr(
            "*",
            "explode(array(0, 1)) AS ahead",
            f"pmod(second, {within_seconds}) AS phase",
        )
        .withColumn("period", floor(col("second") / within_seconds) - col("ahead"))
        .withColumns(
            {column: compute_lookahead_max(column) for column in ("by_a", "by_b")}
        )
        .filter("ahead = 0 AND by_a IS NOT NULL AND by_b IS NOT NULL")
    )
    return amounts.as_text(
        lookup(payments, bidirectional_activity, [*group_key, "second"], "inner")
        .filter(when(is_from_a, col("by_b")).otherwise(col("by_a")) > position)
        .groupBy(
            "contract",
            col("from_address").alias("sender"),
            col("to_address").alias("receiver"),
        )
        .agg(
            count("*").alias("returned"),
            amounts.total(amounts.parse("value")).alias("volume"),
        )
    )
