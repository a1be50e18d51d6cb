"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998), in pure Spark SQL.

Each document has a fractional expected copy count. Rounding these independently would let a source's
total drift. Instead, documents are rounded in pairs: a random transfer of word mass gives one of them
an integer count while preserving their sum and both expected values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chaintally.llm.frames import KEY, KEY_SCHEMA, keyed, partition_of, with_global_rank
from chaintally.llm.texts import WORD_PATTERN
from chaintally.operators.running import count, running
from chaintally.scratch import ScratchTables

_IDENTITY_COLUMNS = ("text", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Source mixing settings. The positive `weights` are assigned cyclically in code point order, nulls last.

    The word budget is `share` times the corpus size, with each source capped at `max_copies` times its own size.
    Each node of the reduction tree combines `fan_in` documents or residuals. A document is *long* if it
    holds more than `1 / fan_in` of its source's words, so a source's long documents also fit in one node.
    """

    weights: Sequence[float]
    share: float = 1.0
    max_copies: int = 3
    seed: int = 1
    fan_in: int = 128

    def __post_init__(self) -> None:
        if min(self.weights, default=0) <= 0 or self.fan_in < 2:
            raise ValueError(
                "a mixture needs positive weights and a fan-in of at least 2"
            )


def _compute_source_targets(
    sizes_df: DataFrame, config: MixtureConfig, scratch: ScratchTables
) -> DataFrame:
    """Compute `source_size`, `documents` and `target` per source, redistributing the excess of capped sources."""
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weights = lit([float(weight) for weight in config.weights])
    sources_df = with_global_rank(
        totals_df, [asc_nulls_last("source")], scratch
    ).withColumns(
        {
            "weight": weights[(col("rank") % len(config.weights)).cast("int")],
            "cap": (col("source_size") * config.max_copies).cast("double"),
        }
    )
    words_per_weight = 0.0
    while True:
        is_capped = col("cap") <= words_per_weight * col("weight")
        remaining_budget = config.share * F.sum("source_size") - F.sum(
            when(is_capped, col("cap")).otherwise(0)
        )
        next_estimate = sources_df.agg(
            remaining_budget / F.sum(when(~is_capped, col("weight")))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            target = least("cap", words_per_weight * col("weight"))
            return sources_df.select(
                "source", "source_size", "documents", target.alias("target")
            )
        words_per_weight = next_estimate


def _pivotal_sampling_step(
    state: Column, candidate: Column, random_draw: Column
) -> Column:
    """Round either the current `residual` or `candidate`. Each has inclusion probability `mass / room`.

    Mass moves from one to the other until the recipient reaches its word count (`room`) and is added to `winners`,
    or the donor reaches zero. Probabilities are inversely proportional to the gains, so the step is unbiased.
    """
    residual = state["residual"]
    residual_gain = least(residual["room"] - residual["mass"], candidate["mass"])
    candidate_gain = least(candidate["room"] - candidate["mass"], residual["mass"])
    mass = residual["mass"] + candidate["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = struct(
            donor.withField("mass", mass - recipient["room"]).alias("residual"),
            array_append(state["winners"], recipient).alias("winners"),
        )
        donor_rejected = struct(
            recipient.withField("mass", mass).alias("residual"),
            state["winners"].alias("winners"),
        )
        return when(mass >= recipient["room"], recipient_selected).otherwise(
            donor_rejected
        )

    residual_receives = random_draw * (residual_gain + candidate_gain) < candidate_gain
    return when(residual_receives, transfer_mass(residual, candidate)).otherwise(
        transfer_mass(candidate, residual)
    )


def _deterministic_uniform(seed: int, level: int, candidate: Column) -> Column:
    """Return a uniform value in [0, 1) determined only by the seed, level and candidate's `KEY`."""
    return (
        shiftrightunsigned(
            xxhash64(lit(seed), lit(level), *(candidate[name] for name in KEY)), 11
        )
        / 2.0**53
    )


def _reduce_level(candidates_df: DataFrame, seed: int, level: int) -> DataFrame:
    """Run pivotal sampling within each node in descending size order, which tends to leave a small residual."""

    def merge_candidate(state: Column, candidate: Column) -> Column:
        return _pivotal_sampling_step(
            state, candidate, _deterministic_uniform(seed, level, candidate)
        )

    queue = col("queue")
    initial_state = struct(
        queue[0].alias("residual"), F.slice(queue, 1, 0).alias("winners")
    )
    return (
        candidates_df.groupBy("source", "node")
        .agg(sort_array(collect_list("residual"), asc=False).alias("queue"))
        .select(
            "source",
            "node",
            inline(
                array(
                    aggregate(
                        F.slice(queue, 2, size(queue)), initial_state, merge_candidate
                    )
                )
            ),
        )
    )


def _sampling_rate(pool: Column, config: MixtureConfig) -> Column:
    """Return the copies per row needed for a pool's `words` to meet its budget (`due`), clamped to [0, max_copies]."""
    return least(
        greatest(try_divide(pool["due"], pool["words"]), lit(0.0)),
        lit(config.max_copies),
    )


def _sample_against_pool(
    pool: Column, document: Column, config: MixtureConfig
) -> Column:
    """Round the copy count of a pool's longest document by a random mass transfer with the rest of the pool.

    Rounding is deterministic if the remaining documents can compensate for only one outcome, or if one
    outcome needs fewer copies outside the floor and ceiling of the source's sampling rate.
    """
    expected = document["repeats"] * _sampling_rate(pool, config)
    remaining_words = pool["words"] - document["repeats"] * document["size"]
    source_rate = col("target") / col("source_size")

    def remaining_budget(copies: Column) -> Column:
        return pool["due"] - copies * document["size"]

    def bound_violations(copies: Column) -> Column:
        budget = remaining_budget(copies)
        bounds = [(0, config.max_copies), (floor(source_rate), ceil(source_rate))]
        return array(
            *(
                greatest(
                    low * remaining_words - budget,
                    budget - high * remaining_words,
                    lit(0.0),
                )
                for low, high in bounds
            )
        )

    lower, upper = floor(expected), ceil(expected)
    round_up_on_tie = (
        _deterministic_uniform(config.seed, -1, document) < expected - lower
    )
    copies = when(
        when(
            bound_violations(upper) == bound_violations(lower), round_up_on_tie
        ).otherwise(bound_violations(upper) < bound_violations(lower)),
        upper,
    ).otherwise(lower)
    allocation = struct(
        *(document[name].alias(name) for name in KEY), copies.alias("total")
    )
    return struct(
        remaining_budget(copies).alias("due"),
        remaining_words.alias("words"),
        array_append(pool["settled"], allocation).alias("settled"),
    )


def _sample_long_documents(long_docs_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """For each source with long documents, compute their copy counts (`settled`) and the `rate` for short documents.

    A single short document transfers too little mass to round a long one, which would become the final residual
    and be rounded far from the target. So each is sampled against a pool of all shorter documents, longest first.
    """
    empty_allocations = array().cast(f"array<struct<{KEY_SCHEMA}, total long>>")
    initial_pool = struct(
        col("target").alias("due"),
        col("source_size").alias("words"),
        empty_allocations.alias("settled"),
    )
    return (
        long_docs_df.groupBy("source", "source_size", "target")
        .agg(
            sort_array(collect_list(struct("size", *KEY, "repeats")), asc=False).alias(
                "queue"
            )
        )
        .withColumn(
            "pool",
            aggregate(
                "queue",
                initial_pool,
                lambda pool, document: _sample_against_pool(pool, document, config),
            ),
        )
        .select(
            col("source").alias("pooled"),
            "pool.settled",
            _sampling_rate(col("pool"), config).alias("rate"),
        )
    )


def _sample_extra_copies(
    short_docs_df: DataFrame,
    max_source_docs: int,
    config: MixtureConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the `KEY` of each document whose expected copy count (`wanted`) is rounded up."""
    leaf_id = pmod(
        xxhash64(lit(config.seed), *KEY), ceil(col("documents") / config.fan_in)
    )
    candidate = struct(
        col("size").alias("room"), *KEY, (col("wanted") % 1 * col("size")).alias("mass")
    )
    candidates_df = short_docs_df.filter("wanted % 1 > 0").select(
        "source", leaf_id.alias("node"), candidate.alias("residual")
    )
    levels = []
    while not levels or config.fan_in ** len(levels) < max_source_docs:
        levels.append(
            scratch.store(_reduce_level(candidates_df, config.seed, len(levels)))
        )
        candidates_df = levels[-1].selectExpr(
            "source", f"node DIV {config.fan_in} AS node", "residual"
        )
    residual = col("residual")
    selected_df = candidates_df.filter(
        _deterministic_uniform(config.seed, -1, residual) * residual["room"]
        < residual["mass"]
    ).select("residual.*")
    for level_df in levels:
        selected_df = selected_df.union(level_df.select(inline("winners")))
    return selected_df.select(*KEY)


def _compute_document_sizes(documents: DataFrame, scratch: ScratchTables) -> DataFrame:
    word_count = coalesce(regexp_count("row.text", lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    return scratch.store(
        keyed(documents, _IDENTITY_COLUMNS).select(
            *KEY, "row.doc_id", "row.source", word_count.alias("size")
        )
    )


def _plan_copies(
    sizes_df: DataFrame, config: MixtureConfig, scratch: ScratchTables
) -> DataFrame:
    """Compute the row count (`repeats`), `total` copies, `source_size` and `target` for each `KEY`.

    Pivotal sampling among duplicate rows always selects the integer part of their summed fractions and leaves
    one residual. Duplicates are therefore counted instead of shuffled, and only the residual enters the tree.
    """
    sources_df = _compute_source_targets(sizes_df, config, scratch).withColumnRenamed(
        "source", "name"
    )
    counts_df = sizes_df.groupBy(*KEY, "source", "size").agg(
        F.count("*").alias("repeats")
    )
    targets_df = scratch.store(
        counts_df.join(sources_df, col("source").eqNullSafe(col("name")))
    )
    is_long = col("size") * config.fan_in > col("source_size")
    pools_df = scratch.store(_sample_long_documents(targets_df.filter(is_long), config))
    expected_df = targets_df.join(
        pools_df.drop("settled"), col("source").eqNullSafe(col("pooled")), "left"
    ).withColumn(
        "wanted",
        expr("IF(size = 0, 0, repeats * coalesce(rate, target / source_size))"),
    )
    max_source_docs = sources_df.agg(F.max("documents")).first()[0] or 0
    selected_df = _sample_extra_copies(
        expected_df.filter(~is_long), max_source_docs, config, scratch
    ).withColumn("extra", lit(1))
    outcomes_df = selected_df.unionByName(
        pools_df.select(inline("settled")), allowMissingColumns=True
    )
    total_expr = "coalesce(total, floor(wanted) + coalesce(extra, 0)) AS total"
    return scratch.store(
        expected_df.join(outcomes_df, KEY, "left").selectExpr(
            *KEY, "repeats", total_expr, "source_size", "target"
        )
    )


def _with_copies(
    rows: DataFrame, plan_df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Distribute each `KEY`'s total across its rows as `copies`. Rows are numbered only if there is a remainder."""
    allocated_df = rows.join(plan_df.filter("total % repeats = 0"), KEY).withColumn(
        "place", lit(1)
    )
    if not (uneven_df := plan_df.filter("total % repeats > 0")).isEmpty():
        duplicates_df = materialize(
            rows.join(uneven_df, KEY).withColumn(
                "serial", monotonically_increasing_id()
            )
        )
        numbered_df = running(
            duplicates_df,
            KEY,
            ["serial"],
            partition_of("serial"),
            all_hot=True,
            place=count(),
        )
        allocated_df = allocated_df.unionByName(numbered_df.drop("serial"))
    return allocated_df.withColumn(
        "copies", expr("int((total + place - 1) DIV repeats)")
    )


def plan_mix(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the integer number of `copies` of each document in the mix.

    Also returns `doc_id`, `source`, the document's word count (`size`), its source's `source_size` and
    `target`, and the sampled word count (`taken`). Documents are sampled in small groups whose residuals are
    tree-reduced, so a large source is spread over many tasks. The final residual is rounded at random. Long
    documents are sampled first, so whenever the short ones can compensate for them, a source misses its
    target by less than one short document.

    Random draws and tie-breaks use hashes of the seed and the document, so results are deterministic under any
    partitioning. Null is a valid source and id. Null or blank texts have no words and get no copies.
    Rows with the same id, text and source are each rounded, so their copy counts may differ by one.
    Empty input returns no rows, and other columns are ignored.
    """
    columns = [
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    ]
    with ScratchTables(documents.sparkSession) as scratch:
        sizes_df = _compute_document_sizes(documents, scratch)
        return scratch.result(
            _with_copies(
                sizes_df, _plan_copies(sizes_df, config, scratch), scratch.store
            ).selectExpr(*columns)
        )


def mix_sources(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Replicate each row, unchanged, per `plan_mix`. Rows differing only in other columns are allocated copies in row order."""
    with ScratchTables(documents.sparkSession) as scratch:
        plan_df = scratch.keep(
            _plan_copies(_compute_document_sizes(documents, scratch), config, scratch)
        )
        sampled_df = _with_copies(
            keyed(documents, _IDENTITY_COLUMNS),
            plan_df.filter("total > 0"),
            scratch.result,
        )
    return sampled_df.select(
        "row", explode(array_repeat(lit(0), col("copies")))
    ).select("row.*")
