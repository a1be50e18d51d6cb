"""Repair conversations of any length, such as an entire log ingested under a single id.

A long conversation is split into parts that are searched in parallel. A part depends on the rest of the conversation
only through the automaton's state at its two boundaries, so each part computes its best *partial repair* for every
pair of states. A minimum-cost path over these states and costs then gives exactly the same repair as a single
search over all rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    count,
    element_at,
    expr,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_schema

from chaintally.llm import conversation_repair
from chaintally.llm.conversation_repair import (
    FAULTS,
    VALID_ROLE_TRANSITIONS,
    REPAIR_TYPE,
    to_turn_features,
)
from chaintally.llm.edit_lattice import (
    EditCosts,
    PartialRepair,
    Repair,
    find_min_cost_route,
    passages,
)
from chaintally.llm.frames import with_global_rank
from chaintally.scratch import ScratchTables

PART_ROWS = 2048

_SUM_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_PARTIAL_REPAIRS_TYPE = pa.list_(
    pa.struct({"before": pa.int32(), "after": pa.int32(), "repair": REPAIR_TYPE})
)
_ROUTE_SCHEMA = pa.schema(
    {"part_id": pa.int64(), "choice": pa.int32(), "closing": REPAIR_TYPE}
)
# Per-task LRU cache size for partial repairs. Heavily duplicated input produces many parts with identical features.
_CACHED_PARTS = 8


def _split_into_parts(
    rows: DataFrame, part_rows: int, scratch: ScratchTables
) -> DataFrame:
    """Group rows into parts, sequenced by `block`, using `collect_turns`. Salting spreads duplicates across tasks."""
    salted = scratch.store(rows.withColumn("salt", monotonically_increasing_id()))
    ranked = with_global_rank(
        salted, ["conv_id", "turn", "role", "text", "salt"], scratch
    )
    scratch.release(salted)
    first_occurrences = ranked.groupBy("conv_id", "role", sha2("text", 256)).agg(
        F.min("rank").alias("rank")
    )
    with_occurrence = ranked.join(
        first_occurrences.selectExpr("rank", "1 AS occurrence"), "rank", "left"
    ).fillna({"occurrence": 2})
    with_block = with_occurrence.withColumn("block", expr(f"rank DIV {part_rows}"))
    return conversation_repair.collect_turns(with_block, "conv_id", "block")


def _compute_partial_repairs(
    initials: Column, faults: Column, costs: EditCosts
) -> Column:
    def search_part(
        initials: tuple[str, ...], faults: tuple[str | None, ...]
    ) -> list[PartialRepair]:
        return passages(to_turn_features(initials, faults), costs)

    def search_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_search = lru_cache(_CACHED_PARTS)(search_part)
        for columns in batches:
            parts = (
                tuple(tuple(cell.as_py()) for cell in part)
                for part in zip(*columns, strict=True)
            )
            yield pa.concat_arrays(
                [
                    pa.array([cached_search(*part)], _PARTIAL_REPAIRS_TYPE)
                    for part in parts
                ]
            )

    return arrow_udf(search_batches, from_arrow_type(_PARTIAL_REPAIRS_TYPE))(
        initials, faults
    )


def _select_routes(parts_with_repairs: DataFrame, costs: EditCosts) -> DataFrame:
    """Select each part's partial repair (`choice`) and trailing inserts (`closing`), using only states and costs."""

    def select_route(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by([("block", "descending")])
        states_and_costs = zip(
            parts["before"], parts["after"], parts["cost"], strict=True
        )
        options = (
            list(zip(*(cell.as_py() for cell in part), strict=True))
            for part in states_and_costs
        )
        route, closing_repair = find_min_cost_route(options, costs)
        closing_repairs = [closing_repair] + [Repair(0, "", [])] * (len(route) - 1)
        return pa.table(
            {
                "part_id": parts["part_id"],
                "choice": route[::-1],
                "closing": closing_repairs,
            },
            _ROUTE_SCHEMA,
        )

    candidates = parts_with_repairs.select(
        "conv_id",
        "block",
        "part_id",
        "passages.before",
        "passages.after",
        "passages.repair.cost",
    )
    return candidates.groupBy("conv_id").applyInArrow(
        select_route, from_arrow_schema(_ROUTE_SCHEMA)
    )


def _check_part_boundaries(parts: DataFrame) -> DataFrame:
    """Number each part, and count the turn gaps and invalid role transitions at its boundary with the previous part."""
    conversation_window = Window.partitionBy("conv_id")
    ordered_window = conversation_window.orderBy("block")
    previous_tail = lag("tail").over(ordered_window)
    turn_increases = col("head.turn") > previous_tail["turn"]
    is_valid_transition = concat(previous_tail["initial"], "head.initial").isin(
        VALID_ROLE_TRANSITIONS
    )
    return parts.select(
        "part_id",
        (row_number().over(ordered_window) - 1).alias("part"),
        count("*").over(conversation_window).alias("parts"),
        when(turn_increases, try_subtract("head.turn", previous_tail["turn"]) - 1)
        .otherwise(0)
        .alias("gaps_before"),
        when(~is_valid_transition, 1).otherwise(0).alias("illegal_before"),
    )


def _repair_long_conversations(
    rows: DataFrame, costs: EditCosts, part_rows: int, scratch: ScratchTables
) -> DataFrame:
    def get_boundary_turn(index: int) -> Column:
        turn, initial = (element_at(name, index) for name in ("rows.turn", "initials"))
        return struct(turn.alias("turn"), initial.alias("initial"))

    part_columns = {
        "part_id": monotonically_increasing_id(),
        "head": get_boundary_turn(1),
        "tail": get_boundary_turn(-1),
    }
    parts = _split_into_parts(rows, part_rows, scratch).withColumns(part_columns)
    parts_with_repairs = scratch.store(
        parts.withColumn(
            "passages",
            _compute_partial_repairs(col("initials"), col("rows.fault"), costs),
        )
    )
    selected_repair = get("passages", "choice")["repair"]
    closing_repair = col("closing")
    merged_fields = [
        concat(selected_repair[name], closing_repair[name]).alias(name)
        for name in ("audit", "turns")
    ]
    return (
        parts_with_repairs.join(
            scratch.store(
                _select_routes(parts_with_repairs, costs).join(
                    _check_part_boundaries(parts_with_repairs), "part_id"
                )
            ),
            "part_id",
        )
        .withColumn(
            "repair",
            struct(
                (selected_repair["cost"] + closing_repair["cost"]).alias("cost"),
                *merged_fields,
            ),
        )
        .select(
            "conv_id",
            "part",
            "parts",
            *conversation_repair.report_columns(),
            "gaps_before",
            "illegal_before",
        )
        .withColumns(
            {name: try_add(name, f"{name}_before") for name in ("gaps", "illegal")}
        )
        .drop("gaps_before", "illegal_before")
    )


def repair_in_parts(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = PART_ROWS
) -> DataFrame:
    """Return the result of `repair_conversations` as one row per zero-based `part` of a conversation's `parts`.

    A part covers at most `part_rows` input rows, and a conversation within that limit is a single part. Counts and
    costs sum across parts; audits and repaired turns concatenate in order. The combined result does not depend on
    the split points. A part may have no repaired turns, or end between a question and its answer.

    Nulls, empty and long texts, ties, duplicate rows, empty input and extra columns are handled as in
    `repair_conversations`.
    """
    if part_rows < 1:
        raise ValueError("a part must have room for a row")

    def repair_as_single_parts(short_conversations: DataFrame) -> DataFrame:
        repairs = conversation_repair.repair_conversations(short_conversations, costs)
        return repairs.selectExpr(
            "conv_id", "0 AS part", "1L AS parts", "* EXCEPT (conv_id)"
        )

    rows = conversation_repair.normalize_turns(turns)
    with ScratchTables(turns.sparkSession) as scratch:
        row_counts = rows.groupBy(col("conv_id").alias("long_id")).count()
        long_ids = scratch.store(
            row_counts.where(col("count") > part_rows).select("long_id")
        )
        if long_ids.isEmpty():
            return repair_as_single_parts(rows)
        is_long = col("conv_id").eqNullSafe(col("long_id"))
        long_parts = scratch.result(
            _repair_long_conversations(
                rows.join(long_ids, is_long, "semi"), costs, part_rows, scratch
            )
        )
        return repair_as_single_parts(
            rows.join(scratch.keep(long_ids), is_long, "anti")
        ).union(long_parts)


def _merge_parts(parts: Iterable[dict[str, Any]]) -> dict[str, Any]:
    """Compute one conversation's totals, audit and digest by streaming its parts in order."""
    totals = dict.fromkeys(_SUM_COLUMNS, 0)
    audit = []
    digest = hashlib.sha256()
    separator = ""
    for part in parts:
        for name, total in totals.items():
            is_valid_sum = (
                None not in (total, part[name]) and total + part[name] < 2**63
            )
            totals[name] = total + part[name] if is_valid_sum else None
        audit.append(part["audit"])
        if part["lines"]:
            digest.update((separator + part["lines"]).encode())
            separator = "\n"
    return totals | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def compute_digests(parts: DataFrame) -> DataFrame:
    """Reduce `repair_in_parts` output to one row per conversation, with the SHA-256 of its repaired `role:text` lines.

    Hashing is sequential, so the parts of a long conversation stream through one task, which buffers only the audit.
    """
    lines = transform(
        "repaired", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    serialized = parts.withColumn("lines", array_join(lines, "\n")).drop("repaired")
    digest = sha2("lines", 256).alias("repaired_sha256")
    single_part_digests = serialized.where("parts = 1").select(
        "conv_id", *_SUM_COLUMNS, "audit", digest
    )
    schema = to_arrow_schema(single_part_digests.schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | _merge_parts(conv_parts)], schema
            )

    sorted_parts = (
        serialized.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_digests.union(
        sorted_parts.mapInArrow(merge_partition, single_part_digests.schema)
    )
