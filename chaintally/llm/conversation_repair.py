"""Detect faults in chat logs and repair each conversation with minimum-cost edits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    row_number,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from chaintally.llm.edit_lattice import (
    EditCosts,
    Repair,
    TurnFeatures,
    find_min_cost_repair,
)

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
_ORIGIN = pa.struct({"row": pa.int32(), "role": pa.string()})
REPAIR_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(_ORIGIN)}
)

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = [".", "!", "?"]
# Short conversations have few distinct role/fault patterns, so each task caches this many repairs of up to this many rows.
_CACHED_REPAIRS, _CACHED_ROWS = 1 << 14, 16


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select `conv_id`, `turn`, `role` and `text`, replacing a null role or text with an empty string."""
    string_columns = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]
    return turns.select(
        "conv_id", col("turn").cast("long").alias("turn"), *string_columns
    )


def collect_turns(turns: DataFrame, *keys: str) -> DataFrame:
    """Collect each key's turns into sorted `rows`, each tagged with its first fault, and add their role `initials`.

    Expects normalized turns whose `occurrence` exceeds 1 if an earlier row of the conversation has the same role and text.
    """
    last_char = F.right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    occurrence = col("occurrence")
    fault = (
        when(last_char == "", BLANK)
        .when(occurrence > 1, DUPLICATE)
        .when(~last_char.isin(_SENTENCE_ENDS), TRUNCATED)
    )
    row = struct("turn", "role", "text", occurrence, fault.alias("fault"))
    grouped = turns.select(*keys, row.alias("row")).groupBy(*keys)
    initials = transform("rows.role", lambda role: F.left(role, lit(1)))
    return grouped.agg(sort_array(collect_list("row")).alias("rows")).withColumn(
        "initials", initials
    )


def to_turn_features(
    initials: Sequence[str], faults: Sequence[str | None]
) -> list[TurnFeatures]:
    """Convert role initials and faults to the features used by the repair search."""
    rows = zip(initials, faults, strict=True)
    return [
        TurnFeatures(initial, fault in (BLANK, DUPLICATE), fault == TRUNCATED)
        for initial, fault in rows
    ]


def _compute_repair(initials: Column, faults: Column, costs: EditCosts) -> Column:
    """Compute each conversation's `Repair`. Only role initials and faults are sent to Python, not the text."""

    def search(initials: tuple[str, ...], faults: tuple[str | None, ...]) -> Repair:
        return find_min_cost_repair(to_turn_features(initials, faults), costs)

    def repair_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_search = lru_cache(_CACHED_REPAIRS)(search)
        for columns in batches:
            patterns = zip(
                *(map(tuple, column.to_pylist()) for column in columns), strict=True
            )
            repairs = [
                (cached_search if len(pattern[0]) <= _CACHED_ROWS else search)(*pattern)
                for pattern in patterns
            ]
            yield pa.array(repairs, REPAIR_TYPE)

    return arrow_udf(repair_batches, from_arrow_type(REPAIR_TYPE))(initials, faults)


def _count_violations(rows: Column, initials: Column) -> list[Column]:
    """Count missing turn numbers, each fault type and invalid role transitions."""
    turn_numbers = array_distinct(array_compact(rows["turn"]))
    gaps = (
        try_subtract(array_max(turn_numbers), array_min(turn_numbers))
        - size(turn_numbers)
        + 1
    )
    transitions = zip_with(
        initials,
        F.slice(initials, 2, size(initials)),
        lambda left, right: concat(left, right),
    )
    faults = array_compact(rows["fault"])
    counts = {
        "gaps": when(size(turn_numbers) == 0, 0).otherwise(gaps),
        **{fault: size(faults) - size(array_remove(faults, fault)) for fault in FAULTS},
        "illegal": size(
            F.filter(transitions, lambda pair: ~pair.isin(VALID_ROLE_TRANSITIONS))
        ),
    }
    return [count.cast("long").alias(name) for name, count in counts.items()]


def report_columns() -> list[Column]:
    """Return the violation counts, `cost`, `audit` and `repaired` turns for `collect_turns` output with a `repair` column."""
    rows, repair = col("rows"), col("repair")

    def build_turn(origin: Column) -> Column:
        row = get(rows, origin["row"])
        role = coalesce(origin["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"), row["turn"].alias("turn"))

    summary = [repair[name].alias(name) for name in ("cost", "audit")]
    return [
        *_count_violations(rows, col("initials")),
        *summary,
        transform(repair["turns"], build_turn).alias("repaired"),
    ]


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Repair conversations (`conv_id`, `turn`, `role`, `text`) into an optional system turn and user/assistant pairs.

    A row's fault is the first that applies: `blank` (only ASCII whitespace), `duplicate` (an earlier
    row has the same role and text) or `truncated` (it does not end in `.`, `!` or `?`). Blank and
    duplicate rows are deleted. Other rows are kept, deleted or reassigned to the user or assistant role,
    and empty turns are inserted, until the role initials match `(s?(ua)+)?`.

    Returns one row per conversation: the counts of `gaps` in its turn numbers, of each fault and of
    `illegal` role transitions, the minimum `cost`, the `audit` string of edit codes, and the `repaired` turns
    with `role`, `text` and the original `turn`. Cost ties go to the lexicographically smallest audit.

    Rows are ordered by `turn` with nulls first, then by role and text, so a repeated row follows the original
    as a duplicate. A null role or text is treated as empty, and null is a valid id. `gaps` is null only if it
    overflows a long. Empty input returns no rows, and other columns are ignored.

    This takes one shuffle and collects each conversation into a single record. If some may be too long for that, use
    `long_conversations.repair_in_parts`.
    """
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "text", "role").orderBy("turn")
    )
    conversations = collect_turns(
        normalize_turns(turns)
        .repartition("conv_id")
        .withColumn("occurrence", occurrence),
        "conv_id",
    )
    repair = _compute_repair(col("initials"), col("rows.fault"), costs)
    return conversations.withColumn("repair", repair).select(
        "conv_id", *report_columns()
    )
