"""Pack tokenized documents into training sequences and report each partition's optimality gap."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from chaintally.llm import arrays
from chaintally.llm.bin_packing import best_fit_decreasing, lower_bound
from chaintally.llm.frames import partition_of, flatten_row, utf8
from chaintally.llm.texts import iter_text_chunks
from chaintally.llm.tokens import Tokenizer
from chaintally.operators.running import count, running
from chaintally.scratch import ScratchTables
from chaintally.session import store_with_metrics

CAPACITY = 2048

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "gap")
_PACKED_SCHEMA = "item long, length long, copy long, sequence_id long, offset long, gap long, settled boolean"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each full `text`, append `eos_token_id`, and split only documents that exceed `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset), `length` and `ids`, encoded as little-endian
    unsigned 32-bit integers. The first piece holds the remainder, and all later ones are full. A null
    or empty text yields one piece containing only `eos_token_id`. Every row is processed, including
    duplicates and rows with a null id. Other columns are dropped.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field_types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        schema = pa.schema(
            zip(("doc_id", "piece", "start", "length", "ids"), field_types, strict=True)
        )
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"]):
                pieces = []
                for doc_id, text in zip(
                    batch["doc_id"][row_slice].to_pylist(), texts, strict=True
                ):
                    token_ids = np.append(
                        tokenizer.encode(text.decode(errors="replace")), eos_token_id
                    ).astype("<u4")
                    boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
                    for piece_index, (start, end) in enumerate(pairwise(boundaries)):
                        pieces.append(
                            (
                                doc_id,
                                piece_index,
                                start,
                                end - start,
                                token_ids[start:end].tobytes(),
                            )
                        )
                yield pa.record_batch(list(zip(*pieces, strict=True)), schema=schema)

    texts_df = documents.select(
        col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keeping the existing packing unless the new one uses fewer sequences.

    A sequence's id is its smallest item id. It is marked `settled` if it is full, or if the lower
    bound proves that the partition's packing is optimal.
    """
    partition = partition.sort_by("item")
    item_ids, lengths, sequence_ids = (
        partition[name].to_numpy() for name in ("item", "length", "sequence_id")
    )
    packings = (sequence_ids, best_fit_decreasing(lengths, capacity))
    best_packing = min(packings, key=lambda packing: len(np.unique(packing)))
    order = np.argsort(best_packing, kind="stable")
    item_ids = item_ids[order]
    lengths = lengths[order]
    sequence_starts = np.flatnonzero(arrays.changes(best_packing[order]))
    item_counts = np.diff(sequence_starts, append=len(item_ids))
    token_offsets = arrays.offsets(lengths)[:-1]
    gap = len(sequence_starts) - lower_bound(lengths, capacity)
    return pa.table(
        {
            "item": item_ids,
            "length": lengths,
            "copy": partition["copy"],
            "sequence_id": np.repeat(item_ids[sequence_starts], item_counts),
            "offset": token_offsets
            - np.repeat(token_offsets[sequence_starts], item_counts),
            "gap": np.full(len(item_ids), gap),
            "settled": np.repeat(
                np.add.reduceat(lengths, sequence_starts) == capacity, item_counts
            )
            | (gap == 0),
        }
    )


def _initialize_items(numbered_df: DataFrame, apart: Sequence[str]) -> DataFrame:
    """Assign each piece to its own sequence, with its `length` and `copy` number."""
    columns = ["item", "bigint(row.length) AS length", "item AS sequence_id"]
    if not apart:
        return numbered_df.selectExpr(*columns, "1L AS copy")
    items_df = numbered_df.selectExpr(
        *columns,
        f"xxhash64({', '.join(f'row.`{name}`' for name in apart)}) AS original",
    )
    return running(
        items_df,
        ["original"],
        ["item"],
        partition_of("item"),
        all_hot=True,
        copy=count(),
    ).drop("original")


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    partition_pieces: int = 100_000,
    exchanges: int = 3,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Bin-pack pieces of 1 to `capacity` tokens (`length`) into as few sequences as possible.

    Adds `sequence_id`, the `offset` within it (pieces are contiguous), and `gap`: an upper bound on the
    number of excess sequences in the partition that last packed the piece. A gap of 0 proves it optimal.

    Pieces are hash-partitioned into groups of about `partition_pieces` and packed by best-fit decreasing.
    Unfilled sequences from partitions with a gap are then reshuffled and repacked, `exchanges` times or
    until there is no improvement. Packing uses only lengths, and no round makes the result worse.
    Equal lengths are placed in row order, duplicate rows are each placed, and empty input returns
    no rows. Other columns pass through unless overwritten by an output column.

    If `apart` is set, pieces with equal values in those columns get a one-based `copy` number. Only pieces
    with the same number are packed together, so a model never sees a piece's duplicate in the same context.
    """
    output_columns = [*_PLACEMENT_COLUMNS, "copy"] if apart else _PLACEMENT_COLUMNS

    def repack(partition: pa.Table) -> pa.Table:
        return _repack_partition(partition, capacity)

    with ScratchTables(pieces.sparkSession) as scratch:
        numbered_df = pieces.select(
            monotonically_increasing_id().alias("item"), struct("*").alias("row")
        )
        valid_count_expr = f"count_if(row.length BETWEEN 1 AND {capacity})"
        numbered_df, input_metrics = store_with_metrics(
            scratch.store, numbered_df, pieces="count(*)", fitting=valid_count_expr
        )
        if input_metrics["pieces"] != input_metrics["fitting"]:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")

        finalized_dfs, pending_df = [], _initialize_items(numbered_df, apart)
        n_pending_items = n_pending_sequences = input_metrics["pieces"]
        for round_index in range(1 + exchanges):
            n_partitions = max(1, math.ceil(n_pending_items / partition_pieces))
            partitioned_df = pending_df.withColumn(
                "partition",
                pmod(xxhash64("sequence_id", lit(round_index)), n_partitions),
            )
            packed_df, round_metrics = store_with_metrics(
                scratch.store,
                partitioned_df.groupBy("copy", "partition").applyInArrow(
                    repack, _PACKED_SCHEMA
                ),
                sequences="count_if(offset = 0)",
                open_items="count_if(NOT settled)",
                open_sequences="count_if(NOT settled AND offset = 0)",
            )
            finalized_dfs.append(packed_df.filter("settled"))
            pending_df = packed_df.filter("NOT settled")
            if (
                not round_metrics["open_items"]
                or round_metrics["sequences"] == n_pending_sequences
            ):
                break
            n_pending_items, n_pending_sequences = (
                round_metrics["open_items"],
                round_metrics["open_sequences"],
            )

        placements_df = scratch.result(
            reduce(DataFrame.union, finalized_dfs, pending_df).select(
                "item", *output_columns
            )
        )
        joined_df = scratch.keep(numbered_df).join(placements_df, "item")
    return flatten_row(joined_df, **{name: col(name) for name in output_columns})


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per sequence, with `ids`, `doc_ids` and `lengths`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
