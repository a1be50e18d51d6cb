"""Table definitions: schema, file layout and merge-on-read semantics."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from chaintally.abi import Entry
from chaintally.functions import amounts
from chaintally.functions.names import snake_case
from chaintally.functions.times import utc_month
from chaintally.operators import changelog
from chaintally.operators.ranges import Range

DEFAULT_PREFIX = "evt"
# Number of consecutive blocks that are clustered together on write.
BLOCKS_PER_SPAN = 4096
DEFAULT_BUCKETS = 16
# Partition column identifying the commit that wrote a row.
COMMIT_COLUMN = "commit_seq"
_KEY_HASH_BITS = 32


def cluster_by_block_span(rows: DataFrame, *leading_columns: str) -> DataFrame:
    """Rebalance rows by `leading_columns` and block span. Spark splits skewed partitions and coalesces small ones."""
    return rows.withColumn("_span", floor(col("block_number") / BLOCKS_PER_SPAN)).hint(
        "rebalance", *leading_columns, "_span"
    )


@dataclass(frozen=True)
class Table:
    """An append-only table. `columns` maps each column name to its Spark SQL type.

    A table with `bucket_keys` is split into `buckets` partitions and sorted by the key hash (`slot`) for
    efficient key lookups. Otherwise, a table with a `block_time` or `month` column is partitioned by month.
    Files are sorted by `keys`, or by chain position if there are none. `amount_columns` hold decimal strings,
    and `derived` maps additional columns computed on read to their SQL expressions.
    """

    name: str
    columns: Mapping[str, str]
    keys: Sequence[str] = ()
    bucket_keys: Sequence[str] = field(default=(), kw_only=True)
    buckets: int = field(default=DEFAULT_BUCKETS, kw_only=True)
    amount_columns: Sequence[str] = field(default=(), kw_only=True)
    derived: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^\W_][\w$-]*", self.name):
            raise ValueError(f"{self.name!r} cannot be used as a table name")
        if COMMIT_COLUMN in self.columns:
            raise ValueError(f"the column name {COMMIT_COLUMN} is reserved")

    @staticmethod
    def from_json(definition: Mapping[str, Any]) -> Table:
        """Deserialize a table definition produced by `to_json`."""
        table_classes = {
            cls.__name__: cls for cls in (Table, SignedTable, KeyedTable, TotalsTable)
        }
        return table_classes[definition["kind"]](**definition["fields"])

    def to_json(self) -> dict[str, Any]:
        """Serialize the table definition for storage alongside the data."""
        fields = {
            name: list(value) if isinstance(value, tuple) else value
            for name, value in asdict(self).items()
        }
        return {"kind": type(self).__name__, "fields": fields}

    @property
    def stored_columns(self) -> dict[str, str]:
        """The storage schema: `columns` plus the columns generated on write."""
        if self.bucket_keys:
            return {**self.columns, "slot": "bigint", "bucket": "int"}
        return (
            {**self.columns, "month": "int"}
            if "block_time" in self.columns
            else dict(self.columns)
        )

    @property
    def partition_columns(self) -> list[str]:
        """The columns that each commit's files are partitioned by."""
        return (
            ["bucket"]
            if self.bucket_keys
            else ["month"] if "month" in self.stored_columns else []
        )

    def slot(self) -> Column:
        """Return the expression for a row's slot, the 32-bit hash of its `bucket_keys`."""
        return shiftrightunsigned(xxhash64(*self.bucket_keys), 64 - _KEY_HASH_BITS)

    def buckets_of(self, slot_ranges: Sequence[Range]) -> list[int]:
        """Return the buckets that overlap the given slot ranges."""
        bucket_ranges = (
            [slot * self.buckets >> _KEY_HASH_BITS for slot in bounds]
            for bounds in slot_ranges
        )
        return sorted(
            {
                bucket
                for first, last in bucket_ranges
                for bucket in range(first, last + 1)
            }
        )

    def fill_in(self, rows: DataFrame) -> DataFrame:
        """Add the table's generated columns."""
        if self.bucket_keys:
            bucket = shiftright(col("slot") * self.buckets, _KEY_HASH_BITS)
            return rows.withColumn("slot", self.slot()).withColumn("bucket", bucket)
        return (
            rows.withColumn("month", utc_month("block_time"))
            if "block_time" in self.columns
            else rows
        )

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that each task writes a small number of evenly sized files."""
        if self.bucket_keys:
            return rows.hint("rebalance", "bucket")
        return cluster_by_block_span(rows) if "block_number" in self.columns else rows

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Prepare `rows` for writing: add generated columns, cluster, cast to the storage schema and sort."""
        sort_keys = self.keys or [
            name for name in changelog.POSITION_KEY if name in self.columns
        ]
        write_schema = {
            name: sql_type
            for name, sql_type in self.stored_columns.items()
            if name != COMMIT_COLUMN
        }
        casts = [
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in write_schema.items()
        ]
        typed_df = self.cluster(self.fill_in(rows)).selectExpr(*casts)
        sort_columns = [
            *self.partition_columns,
            *(["slot"] if self.bucket_keys else []),
            *sort_keys,
        ]
        return (
            typed_df.sortWithinPartitions(*sort_columns) if sort_columns else typed_df
        )

    def condense(self, stored_df: DataFrame) -> DataFrame:
        """Return the compacted equivalent of the stored rows. The base table returns them unchanged."""
        return stored_df

    def current(self, stored_df: DataFrame) -> DataFrame:
        """Merge the stored rows into the table's current state and add the derived columns."""
        return self.condense(stored_df).withColumns(
            {name: expr(sql) for name, sql in self.derived.items()}
        )


class SignedTable(Table):
    """An event changelog in which a row with `sign` -1 retracts the matching insert."""

    def condense(self, stored_df: DataFrame) -> DataFrame:
        return changelog.compacted(stored_df)

    def current(self, stored_df: DataFrame) -> DataFrame:
        return changelog.live(stored_df)


class KeyedTable(Table):
    """An upsert table: reads return the latest row per key, and a `deleted` row is a tombstone for its key."""

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**super().stored_columns, "deleted": "boolean", COMMIT_COLUMN: "bigint"}

    def fill_in(self, rows: DataFrame) -> DataFrame:
        return super().fill_in(
            rows
            if "deleted" in rows.columns
            else rows.withColumn("deleted", lit(False))
        )

    def condense(self, stored_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.columns if name not in self.keys]
        latest_record = F.max(struct(COMMIT_COLUMN, "deleted", *value_columns)).alias(
            "newest"
        )
        latest_df = (
            stored_df.groupBy(*self.keys)
            .agg(latest_record)
            .select(*self.keys, "newest.*")
        )
        return latest_df.filter("NOT deleted").select(*self.columns)


@dataclass(frozen=True)
class TotalsTable(Table):
    """A table of partial aggregates. Columns in `maxima` are merged by max; other integers and amounts are summed.

    Keys whose sums are all zero are dropped.
    """

    maxima: Sequence[str] = ()

    def condense(self, stored_df: DataFrame) -> DataFrame:
        agg_exprs, has_nonzero_sum = [], lit(False)
        for name, sql_type in self.columns.items():
            if name in self.maxima:
                agg_exprs.append(F.max(name).alias(name))
            elif name not in self.keys:
                is_amount = sql_type == amounts.TYPE
                agg_exprs.append(
                    (amounts.total(name) if is_amount else F.sum(name)).alias(name)
                )
                has_nonzero_sum |= (
                    ~amounts.is_zero(name) if is_amount else col(name) != 0
                )
        return stored_df.groupBy(*self.keys).agg(*agg_exprs).filter(has_nonzero_sum)


def event_table(event: Entry, prefix: str, suffix: str = "") -> SignedTable:
    """Build the table definition for an event: the envelope columns, one column per parameter, and `sign`."""
    columns = event.column_types | {"sign": "tinyint"}
    return SignedTable(
        f"{prefix}_{snake_case(event.name)}{suffix}",
        columns,
        amount_columns=event.integer_columns,
    )
