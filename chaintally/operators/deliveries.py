"""Process nested blocks delivered by an archive, handling replays and chain reorganisations.

`delivery_id` increases in arrival order. A delivery *supersedes* all earlier deliveries on its network
at the same or a greater block height. A delivery that is never superseded is *canonical*. No maximum
reorg depth is assumed, and no step sorts a large network in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_first,
    col,
    desc,
    explode,
    expr,
    get,
    lower,
    sequence,
    struct,
)

from chaintally.operators.lookup import lookup
from chaintally.operators.running import Reach, greatest, least, running, span
from chaintally.session import checkpoint, store_with_metrics

# SQL aggregate over block headers that returns the cursor fields of the latest delivery.
LATEST_DELIVERY_SQL = "max(struct(delivery_id AS position, block_number, block_hash, unix_seconds(block_time) AS block_timestamp))"
_DELIVERY_KEY = ("network", "delivery_id", "block_number")


def with_header(blocks: DataFrame) -> DataFrame:
    """Add the header fields and the transaction and log counts as top-level columns."""
    return blocks.selectExpr(
        "*",
        "header.number AS block_number",
        "header.hash AS block_hash",
        "timestamp_seconds(header.timestamp) AS block_time",
        "coalesce(array_size(transactions.hash), 0) AS transaction_count",
        "coalesce(array_size(logs.logIndex), 0) AS log_count",
    )


def explode_block_logs(blocks: DataFrame) -> DataFrame:
    """Explode `logs` into one row per log, keeping the other block columns."""
    log_cols = {
        "log_index": col("log.logIndex"),
        "transaction_index": col("log.transactionIndex"),
        "transaction_hash": col("log.transactionHash"),
        "contract": lower("log.address"),
        "topic0": get("log.topics", 0),
        "topics": col("log.topics"),
        "data": col("log.data"),
    }
    return (
        blocks.withColumn("log", explode("logs"))
        .withColumns(log_cols)
        .drop("logs", "log")
    )


def flatten_logs(blocks: DataFrame) -> DataFrame:
    """Return one row per log with its block header and parent transaction, looked up within the same block row."""
    parent_tx = get(
        "transactions",
        array_position("hashes", col("transaction_hash")).cast("int") - 1,
    )
    logs = explode_block_logs(
        with_header(blocks).withColumn("hashes", col("transactions.hash"))
    )
    return logs.withColumn("parent", parent_tx).select(
        *(
            "delivery_id",
            "log_index",
            "network",
            "block_number",
            "block_hash",
            "block_time",
        ),
        *(
            "transaction_index",
            "transaction_hash",
            "contract",
            "topic0",
            "topics",
            "data",
        ),
        col("parent.from").alias("tx_from"),
        col("parent.to").alias("tx_to"),
        "parent.sighash",
    )


def with_canonical_flag(headers: DataFrame) -> DataFrame:
    """Add the `stands` flag, which marks a delivery as canonical if all later deliveries have a greater height."""
    min_later_height = least(col("block_number"), Reach.BEFORE_ROW)
    latest_first = [desc("delivery_id")]
    bucket = -span("delivery_id")
    with_min_height = running(
        headers,
        ["network"],
        latest_first,
        bucket,
        all_hot=True,
        lowest_later=min_later_height,
    )
    return with_min_height.withColumn(
        "stands", expr("coalesce(block_number < lowest_later, true)")
    ).drop("lowest_later")


def get_canonical_deliveries(headers: DataFrame) -> DataFrame:
    """Return the deliveries that have not been superseded."""
    return (
        with_canonical_flag(headers.select(*_DELIVERY_KEY, "block_hash"))
        .filter("stands")
        .drop("stands")
    )


def _get_height_transitions(headers: DataFrame) -> DataFrame:
    """Return each delivery with the previous delivery's height as `came_from`, omitting the first per network."""
    previous = greatest(struct("delivery_id", "block_number"), Reach.BEFORE_ROW)
    with_previous = running(
        headers,
        ["network"],
        ["delivery_id"],
        span("delivery_id"),
        all_hot=True,
        previous=previous,
    )
    return with_previous.filter("previous IS NOT NULL").select(
        *_DELIVERY_KEY, col("previous.block_number").alias("came_from")
    )


def _with_next_transition(
    headers: DataFrame, transitions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `follower`: the delivery ID and height of the next transition with the same keys, or null if none exists."""
    candidates = transitions.select(
        *keys, "delivery_id", struct("delivery_id", "block_number").alias("_offer")
    )
    combined = headers.unionByName(candidates, allowMissingColumns=True)
    latest_first = [desc("delivery_id"), asc_nulls_first("_offer")]
    with_next = running(
        combined,
        keys,
        latest_first,
        -span("delivery_id"),
        follower=least(col("_offer")),
    )
    return with_next.filter("_offer IS NULL").drop("_offer")


def find_superseded_deliveries(headers: DataFrame) -> DataFrame:
    """Return each superseded delivery with the first delivery that superseded it.

    The superseding delivery is always a rewind over a height range that includes the superseded block.
    Each such range is split into aligned bins (`cell`) of 1, 16, 256, ... heights, at most 16 per size.
    This turns the range join into an equi-join, and a million-block rewind needs fewer than 100 rows.

    `depth` is the number of heights rewound from the superseded block. `fate` is `replayed` if the same
    block is in the final canonical chain and `orphaned` otherwise.
    """
    rewind_bins = (
        _get_height_transitions(headers)
        .filter("block_number <= came_from")
        .selectExpr(
            "*",
            "explode(sequence(0, length(hex(came_from - block_number)) - 1)) AS level",
        )
        .selectExpr("*", "-shiftright(-block_number, 4 * level) AS first_whole_cell")
        .selectExpr(
            "*", "explode(sequence(first_whole_cell, first_whole_cell + 15)) AS cell"
        )
        .filter("cell <= shiftright(came_from, 4 * level)")
    )
    rewind_bins, metrics = store_with_metrics(
        checkpoint, rewind_bins, level="coalesce(max(level), 0)"
    )

    delivery_cols = [*_DELIVERY_KEY, "block_hash", "log_count"]
    delivery_bins = headers.selectExpr(
        *delivery_cols, f"explode(sequence(0, {metrics['level']})) AS level"
    )
    delivery_bins = delivery_bins.withColumn(
        "cell", expr("shiftright(block_number, 4 * level)")
    )
    superseded = (
        _with_next_transition(delivery_bins, rewind_bins, ["network", "level", "cell"])
        .filter("follower IS NOT NULL")
        .groupBy(*delivery_cols)
        .agg(F.min("follower").alias("follower"))
    )
    canonical_chain = get_canonical_deliveries(headers).selectExpr(
        "network", "block_number", "block_hash AS standing_hash"
    )
    return lookup(superseded, canonical_chain, ["network", "block_number"]).selectExpr(
        "delivery_id",
        "network",
        "block_number",
        "block_hash",
        "follower.delivery_id AS superseded_by",
        "block_number - follower.block_number + 1 AS depth",
        "IF(block_hash = standing_hash, 'replayed', 'orphaned') AS fate",
        "log_count",
    )


def compute_confirmation_status(headers: DataFrame, depth: int) -> DataFrame:
    """Classify each delivery as `released`, `dropped` or `waiting`, with the ID of the deciding delivery.

    A delivery is released by the first later delivery at least `depth` blocks higher, unless one at the
    same or a lower height drops it first. While it is waiting, the stream stays fewer than `depth` blocks
    above it, so each transition only needs to check the `depth` heights ending at `came_from`.
    """
    deciding_transitions = (
        _get_height_transitions(headers)
        .withColumn(
            "height", explode(sequence(col("came_from") - (depth - 1), "came_from"))
        )
        .filter(~(col("block_number") - col("height")).between(1, depth - 1))
    )
    pending = headers.selectExpr("network", "delivery_id", "block_number AS height")
    return _with_next_transition(
        pending, deciding_transitions, ["network", "height"]
    ).selectExpr(
        "network",
        "delivery_id",
        """CASE WHEN follower IS NULL THEN 'waiting'
                WHEN follower.block_number > height THEN 'released' ELSE 'dropped' END AS state""",
        "follower.delivery_id AS decided_by",
    )
