"""Skew-tolerant running aggregates over groups of any size.

A plain window sorts a whole group in one task, and one token or exchange can account for a third
of all rows. `running` splits such hot groups into consecutive buckets (`_piece`) and aggregates in
two phases. A window over one summary row per bucket computes each bucket's offset. That offset row
(`_opening`) then seeds a window over the bucket alone. A bucket that is itself hot, e.g. after a
burst in one block, is range-partitioned further. Every other group is a single bucket with no offset.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from chaintally.functions import amounts
from chaintally.operators.hot_keys import find_hot_keys
from chaintally.session import checkpoint

# 256 blocks per bucket splits even a burst of a few hours, while keeping 20 million blocks under 80,000 buckets.
SPAN_BITS = 8

AggregateFn = Callable[[str, WindowSpec | None], Column]


class Reach(Enum):
    """The upper bound of an aggregate's window frame."""

    BEFORE_ROW = -1
    THROUGH_ROW = Window.currentRow
    WHOLE_GROUP = Window.unboundedFollowing


@dataclass(frozen=True)
class Measure:
    """An aggregate that ignores nulls and gives the same result when applied to its own partial results."""

    value: Column
    fold: AggregateFn
    reach: Reach


def _make_aggregate_fn(aggregate: Callable[[str], Column]) -> AggregateFn:
    return lambda column, window: (
        aggregate(column) if window is None else aggregate(column).over(window)
    )


def total(value: Column, reach: Reach = Reach.THROUGH_ROW) -> Measure:
    """Return a measure that sums an integer column. An empty frame yields null."""
    return Measure(value.cast("long"), _make_aggregate_fn(F.sum), reach)


def count(reach: Reach = Reach.THROUGH_ROW) -> Measure:
    """Return a measure that counts rows. By default this is a one-based row number."""
    return total(lit(1), reach)


def amount_total(amount: Column, reach: Reach = Reach.THROUGH_ROW) -> Measure:
    """Return a measure that sums an amount exactly. An empty frame yields 0."""
    return Measure(amount, amounts.total, reach)


def greatest(value: Column, reach: Reach = Reach.THROUGH_ROW) -> Measure:
    """Return a measure for the maximum. For a struct that starts with the sort columns, this is the latest value."""
    return Measure(value, _make_aggregate_fn(F.max), reach)


def least(value: Column, reach: Reach = Reach.THROUGH_ROW) -> Measure:
    """Return a measure for the minimum."""
    return Measure(value, _make_aggregate_fn(F.min), reach)


def span(position: Column | str = "block_number") -> Column:
    """Return the index of the fixed-width bucket that contains `position`."""
    return shiftright(position, SPAN_BITS)


def _compute_bucket_offsets(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Return one row per bucket, with each measure over the preceding buckets (all buckets for `WHOLE_GROUP`)."""
    group_window = Window.partitionBy(*keys).orderBy("_piece")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        name: measure.fold(
            name,
            all_buckets if measure.reach is Reach.WHOLE_GROUP else preceding_buckets,
        )
        for name, measure in measures.items()
    }
    return (
        rows.groupBy(*keys, "_piece")
        .agg(
            *(
                measure.fold(name, None).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumns({"_opening": lit(True), **offsets})
    )


def _bucket_hot_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column
) -> DataFrame:
    """Add `_shards` and `_piece` to the rows of hot groups. A single search detects both hot groups and hot buckets.

    Spark samples hot buckets to range-partition them. The checkpoint ensures both phases see the same boundaries.
    """
    bucket_keys = [*keys, "_piece"]
    grouping_levels = explode(array(lit(None), bucket)).alias("_piece")
    hot_keys = find_hot_keys(rows.select(*keys, grouping_levels), bucket_keys)
    hot_groups = hot_keys.filter("_piece IS NULL").drop("_piece")
    hot_buckets = hot_keys.filter("_piece IS NOT NULL")
    rows = rows.join(broadcast(hot_groups), list(keys), "left")
    rows = rows.withColumn("_piece", when(isnotnull("_shards"), bucket))
    if hot_buckets.isEmpty():
        return rows
    hot_rows, other_rows = (
        rows.join(broadcast(hot_buckets), bucket_keys, how) for how in ("semi", "anti")
    )
    repartitioned = checkpoint(
        hot_rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    combined = other_rows.unionByName(repartitioned, allowMissingColumns=True)
    return combined.withColumn("_piece", struct("_piece", "_range")).drop("_range")


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    all_hot: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add one running aggregate column per measure, partitioned by `keys` and sorted by `order`.

    `bucket` defines where a hot group may be split, and must be non-decreasing along `order`. Set `all_hot` to skip
    hot key detection when every group is known to be large and every bucket small, as with a network's delivery ids.
    """
    rows = rows.withColumns(
        {
            "_opening": lit(False),
            **{name: measure.value for name, measure in measures.items()},
        }
    )
    if all_hot:
        rows, is_hot = rows.withColumn("_piece", bucket), lit(True)
    else:
        rows, is_hot = _bucket_hot_groups(rows, keys, order, bucket), isnotnull(
            "_shards"
        )
    # For these measures the offset row already covers the whole group, so the bucket's rows must not be counted twice.
    whole_group_columns = [
        name for name, measure in measures.items() if measure.reach is Reach.WHOLE_GROUP
    ]
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(
        desc("_opening"), *order
    )
    result_columns = {
        name: measure.fold(
            name,
            bucket_window.rowsBetween(Window.unboundedPreceding, measure.reach.value),
        )
        for name, measure in measures.items()
    }
    return (
        rows.withColumns(
            {name: when(~is_hot, col(name)) for name in whole_group_columns}
        )
        .unionByName(
            _compute_bucket_offsets(rows.filter(is_hot), keys, measures),
            allowMissingColumns=True,
        )
        .withColumns(result_columns)
        .filter("NOT _opening")
        .drop("_opening", "_piece", "_shards")
    )


def running_aggregate_by_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Apply `running` with range partitioning only, for an order with no natural buckets, such as a ranking by balance."""
    return running(rows, keys, order, lit(0), **measures)


def _scan_segments(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Forward-fill `reset` and replace `total` with its running sum since that reset. Both windows share one sort."""
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segment_start = when(
        isnotnull("reset"),
        struct("reset", amounts.subtract("_sum", "total").alias("before")),
    )
    return (
        rows.withColumn("_sum", amounts.total("total", running_window))
        .withColumn(
            "_start", last(segment_start, ignorenulls=True).over(running_window)
        )
        .withColumns(
            {
                "reset": col("_start.reset"),
                "total": amounts.subtract("_sum", "_start.before"),
            }
        )
        .drop("_sum", "_start")
    )


def running_total_since_reset(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    reset: Column,
    amount: Column,
) -> DataFrame:
    """Add the latest non-null `reset` and the running `total` of `amount` from that row on (a segmented scan).

    Before a group's first reset, the total accumulates from its first row. `is_last` marks the group's last row. The
    buckets of a hot group are scanned independently. The same scan over their last rows then yields each bucket's
    offset, which applies to the rows before that bucket's first reset.
    """
    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy("_piece")
    bucketed = _bucket_hot_groups(
        rows.withColumns({"reset": reset, "total": amount}), keys, order, bucket
    )

    def scan_buckets(df: DataFrame) -> DataFrame:
        return _scan_segments(df, bucket_window).withColumn(
            "is_last", lead(lit(False), default=True).over(bucket_window)
        )

    last_rows = (
        scan_buckets(bucketed.filter("_shards IS NOT NULL"))
        .filter("is_last")
        .select(*keys, "_piece", "reset", "total")
    )
    offsets = _scan_segments(last_rows, group_window).select(
        *keys,
        "_piece",
        lag(struct("reset", "total")).over(group_window).alias("_inherited"),
        lead(lit(True)).over(group_window).alias("_continues"),
    )
    result_columns = {
        "reset": coalesce("reset", "_inherited.reset"),
        "total": when(
            isnull("reset"), amounts.add("total", "_inherited.total")
        ).otherwise(col("total")),
        "is_last": col("is_last") & isnull("_continues"),
    }
    joined = scan_buckets(bucketed).join(offsets, [*keys, "_piece"], "left")
    return joined.withColumns(result_columns).drop(
        "_piece", "_shards", "_inherited", "_continues"
    )
