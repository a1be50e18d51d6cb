"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from chaintally.llm import arrays
from chaintally.scratch import ScratchTables

# Identifies a document and defines the corpus order, even when ids are null or duplicated.
KEY = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id long, key_hash long"

_MAX_ID = 2**63 - 1
# monotonically_increasing_id stores the row number within a partition in this many low bits.
_SERIAL_BITS = 33


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def keyed(
    documents: DataFrame, content_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Return each document's `KEY`, with its columns nested in the struct `row` to avoid name collisions.

    Keys sort by `doc_id` with nulls last, then by a hash of `content_columns`. Rows that match
    on both are treated as the same document.
    """
    hash_columns = ["doc_id", *content_columns]
    return documents.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("key_id"),
        xxhash64(*hash_columns, *map(isnull, hash_columns)).alias("key_hash"),
        struct("*").alias("row"),
    )


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Return each document's `KEY` and its `text` as bytes."""
    return keyed(documents).select(*KEY, utf8("row.text").alias("text"))


def in_corpus_order(batch: pa.RecordBatch, *further: str) -> pa.RecordBatch:
    """Sort and deduplicate a batch by `KEY` and the `further` integer columns."""
    columns = [batch[name].to_numpy() for name in (*KEY, *further)]
    order = np.lexsort(columns[::-1])
    return batch.take(order[arrays.changes(*(column[order] for column in columns))])


def flatten_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the struct `row` and add `extra_columns`, which replace any columns of the same name."""
    row = col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def partition_of(id_column: str) -> Column:
    """Extract the partition id from a `monotonically_increasing_id` column."""
    return shiftright(id_column, _SERIAL_BITS)


def with_global_rank(
    rows: DataFrame, sort_keys: Sequence[Column | str], scratch: ScratchTables
) -> DataFrame:
    """Add a zero-based global `rank` ordered by `sort_keys`. Only one count per partition is collected to the driver."""
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = scratch.store(
        sorted_rows.withColumn("rank", monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright(rank, {_SERIAL_BITS}))"
    sizes = dict(indexed.groupBy(expr(partition_expr)).count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return indexed.withColumn(
        "rank",
        expr(f"array({offsets_sql})[{partition_expr}] + rank % {1 << _SERIAL_BITS}"),
    )
