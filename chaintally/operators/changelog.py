"""Changelog operations that use signed rows to retract events from an append-only table.

Rows that match on every column except `sign` represent one *event*, and the sum of their signs is its
*net count*. An event is *live*, and is counted once, if its net count is positive and it has no null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from chaintally.operators.hot_keys import get_hot_key_threshold

POSITION_KEY = ("block_number", "log_index")


def event_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns that identify an event."""
    return [name for name in df.columns if name not in ("sign", "net")]


def complete(rows: DataFrame) -> DataFrame:
    """Drop rows containing nulls, including nulls in the `params` array used for mixed event types.

    This is also useful before a self-join. Otherwise Spark adds null filters to only one side,
    which prevents it from reusing the same shuffle for both sides.
    """
    not_null_checks = [f"`{name}` IS NOT NULL" for name in rows.columns]
    if ("params", "array<string>") in rows.dtypes:
        not_null_checks.append("array_size(array_compact(params)) = array_size(params)")
    return rows.filter(" AND ".join(not_null_checks))


def nets(signed_rows: DataFrame) -> DataFrame:
    """Aggregate to one row per event, with the sum of its signs as `net`."""
    return signed_rows.groupBy(*event_columns(signed_rows)).agg(
        F.sum("sign").alias("net")
    )


def live(signed_rows: DataFrame) -> DataFrame:
    """Return the deduplicated live events."""
    return nets(complete(signed_rows)).filter("net > 0").drop("net")


def _expand_to_signed_rows(events: DataFrame, net: Column) -> DataFrame:
    """Expand each event into the minimum number of signed rows that sum to `net`.

    An event inserted millions of times expands to as many rows, so large counts are split into
    chunks and distributed across tasks.
    """
    threshold = get_hot_key_threshold(events)
    chunks = events.withColumn("net", net)
    hot_key_chunks = (
        chunks.filter(f"abs(net) > {threshold}")
        .withColumn(
            "_done", F.expr(f"explode(sequence(0L, abs(net) - 1, {threshold}L))")
        )
        .repartition(events.sparkSession.sparkContext.defaultParallelism, "_done")
        .withColumn(
            "net", F.expr(f"IF(net > 0, 1, -1) * least(abs(net) - _done, {threshold})")
        )
    )
    chunks = chunks.filter(f"abs(net) <= {threshold}").unionByName(
        hot_key_chunks.drop("_done")
    )
    sign = F.expr("explode(array_repeat(IF(net > 0, 1Y, -1Y), int(abs(net)))) AS sign")
    return chunks.select(*event_columns(events), sign)


def compacted(signed_rows: DataFrame) -> DataFrame:
    """Compact the changelog by removing pairs of rows that cancel out, preserving net counts."""
    return _expand_to_signed_rows(nets(signed_rows), col("net"))


def build_cancellations(signed_rows: DataFrame) -> DataFrame:
    """Return the rows to append to bring every positive net count to 0."""
    return _expand_to_signed_rows(nets(signed_rows).filter("net > 0"), -col("net"))


def build_insertions(signed_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Return the rows to append to give each of `events` a positive net count."""
    target_events = events.withColumns({"sign": lit(0), "_wanted": lit(True)})
    missing_events = (
        target_events.unionByName(signed_rows, allowMissingColumns=True)
        .groupBy(*events.columns)
        .agg(F.sum("sign").alias("net"), F.max("_wanted").alias("_wanted"))
        .filter("_wanted AND net < 1")
        .drop("_wanted")
    )
    return _expand_to_signed_rows(missing_events, 1 - col("net"))


def liveness_changes(stored_nets: DataFrame, incoming_nets: DataFrame) -> DataFrame:
    """Return events that become live (`sign` 1) or are retracted (`sign` -1) on adding `incoming_nets` to `stored_nets`."""
    combined = incoming_nets.withColumn("_before", lit(0)).unionByName(
        stored_nets.withColumn("_before", col("net"))
    )
    liveness_delta = (F.sum("net") > 0).cast("int") - (F.sum("_before") > 0).cast("int")
    return (
        combined.groupBy(*event_columns(incoming_nets))
        .agg(liveness_delta.alias("sign"))
        .filter("sign != 0")
    )


def position() -> Column:
    """Return a log's chain position as a sortable struct."""
    return struct(*POSITION_KEY)


def chain_order_columns(events: DataFrame, keys: Sequence[str] = ()) -> list[str]:
    """Return the sort columns for events within a group: position first, then the rest in schema order.

    The extra columns break ties, since uncancelled rows from a fork can leave two live events at the same position.
    """
    return [
        name
        for name in dict.fromkeys([*POSITION_KEY, *event_columns(events)])
        if name not in keys
    ]


def latest(events: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Return the latest event in chain order for each key, along with any additional per-key `aggregates`."""
    latest_event = F.max(struct(*chain_order_columns(events, keys))).alias("_event")
    grouped = events.groupBy(*keys).agg(
        latest_event, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_event.*", *aggregates)


def get_earliest_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest event in chain order for each key."""
    earliest_event = F.min(struct(*chain_order_columns(events, keys))).alias("_event")
    return events.groupBy(*keys).agg(earliest_event).select(*keys, "_event.*")
