"""Data quality checks for the indexer: decoding coverage, completeness and sync lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    lit,
    struct,
    unix_seconds,
    when,
)

from chaintally.abi import Entry
from chaintally.operators import changelog
from chaintally.operators.contracts import ContractSet
from chaintally.operators.logs import decode, fault, is_known_event
from chaintally.operators.running import running, span, total
from chaintally.schemas import ENVELOPE


def decode_coverage(
    logs: DataFrame, events: Sequence[Entry], watched: ContractSet
) -> DataFrame:
    """Count each contract's log rows by outcome: duplicate (`repeats`), ignored (unknown), decoded or rejected."""
    outcome = (
        when(~is_known_event(events), "ignored")
        .when(fault(events).isNull(), "decoded")
        .otherwise("rejected")
    )
    counts = (
        logs.groupBy(*changelog.POSITION_KEY, "contract", outcome.alias("outcome"))
        .agg(count("*").alias("copies"))
        .groupBy("contract")
        .agg(
            F.sum("copies").alias("input_rows"),
            F.sum(col("copies") - 1).alias("repeats"),
            *(
                count_if(col("outcome") == name).alias(name)
                for name in ("ignored", "decoded", "rejected")
            ),
        )
    )
    return counts.select(
        "contract",
        watched.contains(col("contract")).alias("watched"),
        *counts.columns[1:],
    )


def unknown_topics(logs: DataFrame, events: Sequence[Entry]) -> DataFrame:
    """Summarize each `topic0` that matches no known event: log and contract counts, block range and top emitter."""
    log_count_desc = struct((-col("logs")).alias("fewer"), "contract")
    return (
        logs.filter(~is_known_event(events))
        .select(*changelog.POSITION_KEY, "contract", get("topics", 0).alias("topic0"))
        .filter(col("topic0").isNotNull())
        .distinct()
        .groupBy("topic0", "contract")
        .agg(
            count("*").alias("logs"),
            F.min("block_number").alias("first"),
            F.max("block_number").alias("last"),
        )
        .groupBy("topic0")
        .agg(
            F.sum("logs").alias("logs"),
            count("*").alias("contracts"),
            F.min("first").alias("first_block"),
            F.max("last").alias("last_block"),
            F.min(log_count_desc)["contract"].alias("top_contract"),
        )
    )


def find_changelog_anomalies(changelog_df: DataFrame) -> DataFrame:
    """Find log positions with conflicting events, duplicate inserts or more cancellations than inserts."""
    net = col("net")
    return (
        changelog.nets(changelog_df)
        .groupBy(*changelog.POSITION_KEY)
        .agg(
            count_if(net > 0).alias("positive"),
            count_if(net > 1).alias("doubled"),
            count_if(net < 0).alias("overcancelled"),
        )
        .filter("positive > 1 OR doubled > 0 OR overcancelled > 0")
    )


def sync_lag(
    cursor_history: DataFrame, logs: DataFrame, live_events: DataFrame
) -> DataFrame:
    """Count the logs and blocks after each stream's cursor block, and the stored events after its cursor time.

    Counts and cursors are unioned on a block axis and a time axis, with running totals computed in
    descending order, so the cost does not grow with the number of streams.
    """
    cursors = (
        cursor_history.groupBy("stream_id")
        .agg(
            F.max(struct("commit_seq", "block_number", "block_timestamp")).alias(
                "cursor"
            )
        )
        .selectExpr(
            "stream_id",
            "cursor.block_number AS cursor_block",
            "stack(2, 'block', cursor.block_number, 'time', coalesce(cursor.block_timestamp, 0)) AS (axis, point)",
        )
    )
    per_block = (
        logs.groupBy(col("block_number").alias("point"))
        .agg(count_distinct("log_index").alias("logs"))
        .selectExpr("*", "'block' AS axis", "1 AS blocks")
    )
    per_second = (
        live_events.groupBy(unix_seconds("block_time").alias("point"))
        .agg(count("*").alias("events"))
        .withColumn("axis", lit("time"))
    )
    points = cursors.unionByName(per_block, allowMissingColumns=True).unionByName(
        per_second, allowMissingColumns=True
    )
    sort_order = [desc("point"), asc_nulls_last("stream_id")]
    running_totals = {name: total(col(name)) for name in ("logs", "blocks", "events")}
    return (
        running(points, ["axis"], sort_order, -span("point"), **running_totals)
        .filter(col("stream_id").isNotNull())
        .groupBy("stream_id", "cursor_block")
        .agg(
            F.max("logs").alias("logs_behind"),
            F.max("blocks").alias("blocks_behind"),
            F.max(when(col("point") != 0, col("events"))).alias("events_past_cursor"),
        )
        .fillna(0, ["logs_behind", "blocks_behind", "events_past_cursor"])
    )


def compare_with_logs(
    changelog_df: DataFrame, logs: DataFrame, events: Sequence[Entry]
) -> DataFrame:
    """Reconcile the unioned event tables against the raw logs over their overlapping block range.

    Return the events that are `missing` from the tables and the `extra` ones found only in the tables.
    """
    block_numbers = logs.selectExpr("block_number AS logged").unionByName(
        changelog_df.selectExpr("block_number AS stored"), allowMissingColumns=True
    )
    first_block, last_block = block_numbers.agg(
        F.min("logged"), F.max("stored")
    ).first()
    in_overlap = col("block_number").between(first_block, last_block)
    event_columns = ["event_name", *ENVELOPE, "params"]
    stored = changelog.live(changelog_df.filter(in_overlap)).select(
        *event_columns, lit(True).alias("stored")
    )
    decoded = decode(logs.filter(in_overlap), events).select(
        *event_columns, lit(False).alias("stored")
    )
    return (
        stored.union(decoded)
        .groupBy(*event_columns)
        .agg(
            when(bool_and("stored"), "extra")
            .when(~bool_or("stored"), "missing")
            .alias("problem")
        )
        .filter(col("problem").isNotNull())
        .select("problem", *event_columns)
    )
