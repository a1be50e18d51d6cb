"""Remove byte ranges from documents."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, sort_array, struct, when

from chaintally.llm import arrays
from chaintally.llm.frames import KEY, keyed, utf8
from chaintally.scratch import ScratchTables

Joiner = Callable[[list[bytes]], bytes]

_RANGE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CUT_RESULT_TYPE = pa.struct([("rest", pa.binary()), ("removed", pa.list_(_RANGE))])


def _cut_text(
    text: bytes, ranges: pa.StructArray, joiner: Joiner
) -> tuple[bytes, list[tuple[int, int]]]:
    starts, ends = (
        bounds.tolist()
        for bounds in arrays.merge_ranges(
            *(field.to_numpy() for field in ranges.flatten())
        )
    )
    parts = [
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    ]
    return joiner(parts), list(zip(starts, ends, strict=True))


def cut_ranges(
    documents: DataFrame,
    ranges: DataFrame,
    joiner: Joiner,
    scratch: ScratchTables,
    **aggs: Column,
) -> DataFrame:
    """Remove possibly overlapping `ranges` (document `KEY`, `start` and `end`) from the documents.

    Returns each document's `row`, the merged ranges in `removed`, and the remaining parts combined by
    `joiner` in `rest`. `aggs` are additional aggregates over a document's ranges. Texts without a range
    never leave the JVM, and their `rest` and aggregates are null.
    """

    def cut_batch(texts: pa.Array, range_lists: pa.Array) -> pa.Array:
        results = [
            (
                _cut_text(text.as_py(), doc_ranges.values, joiner)
                if doc_ranges.is_valid
                else (None, [])
            )
            for text, doc_ranges in zip(texts, range_lists, strict=True)
        ]
        return pa.array(results, _CUT_RESULT_TYPE)

    sorted_ranges = sort_array(collect_set(struct("start", "end"))).alias("ranges")
    ranges_by_doc = ranges.groupBy(*KEY).agg(
        sorted_ranges, *(agg.alias(name) for name, agg in aggs.items())
    )
    # Mark the UDF nondeterministic so a downstream filter on its result does not evaluate it twice.
    cut_udf = arrow_udf(
        cut_batch, "rest binary, removed array<struct<start: long, end: long>>"
    ).asNondeterministic()
    return (
        keyed(documents)
        .join(scratch.result(ranges_by_doc), KEY, "left")
        .withColumn(
            "cut", cut_udf(when(col("ranges").isNotNull(), utf8("row.text")), "ranges")
        )
        .select("row", "cut.*", *aggs)
    )
