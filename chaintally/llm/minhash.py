"""Detect near-duplicate documents with min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Two sets have the same minimum under a random permutation with a probability equal to their Jaccard
similarity, and likewise the same maximum. Using both halves the number of permutations per signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    size,
    struct,
)

from chaintally.llm import arrays
from chaintally.llm.components import (
    connected_components,
    find_local_roots,
    with_component_ids,
)
from chaintally.llm.frames import (
    KEY,
    KEY_SCHEMA,
    keyed,
    keyed_texts,
    with_global_rank,
    utf8,
)
from chaintally.llm.texts import TextBatch, iter_text_chunks
from chaintally.scratch import ScratchTables

Counts = TypeVar("Counts", Column, np.ndarray)

_SHINGLES_PER_BATCH = 2048
# A block holds up to 2**19 shingles, and each set counts as at least 2**9 toward that limit.
_BLOCK_BITS, _SMALLEST_TIER = 19, 9


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Documents are linked if their `shingle_words`-word shingles meet the Jaccard `threshold`.

    Signatures use enough bands of `band_values` values that a pair exactly at the threshold
    has a false negative probability (no shared band) below `miss`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_values: int = 6
    miss: float = 1e-5
    seed: int = 1

    @property
    def bands(self) -> int:
        """The number of LSH bands. Always even: half hold minima, and half hold maxima."""
        band_miss_probability = max(1 - self.threshold**self.band_values, self.miss)
        return 2 * math.ceil(math.log(self.miss, band_miss_probability) / 2)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The odd multipliers and their offsets. Each pair defines a permutation of the 32-bit integers."""
        signature_length = self.bands * self.band_values
        multipliers, offsets = arrays.mix(
            np.full(signature_length, self.seed, np.uint64), np.arange(signature_length)
        ).reshape(2, -1, 1)
        return multipliers.astype(np.uint32) | 1, offsets.astype(np.uint32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's minima under each permutation, then its maxima, so no band uses a permutation twice."""
        multipliers, offsets = self._permutations
        min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        max_hashes = np.zeros(len(multipliers), np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = multipliers * shingles[
                start : start + _SHINGLES_PER_BATCH
            ].astype(np.uint32)
            permuted += offsets
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
            max_hashes = np.maximum(max_hashes, permuted.max(axis=1))
        return np.concatenate((min_hashes, max_hashes))

    def reached(
        self, overlap: Counts, first_size: Counts, second_size: Counts
    ) -> Counts:
        """Check whether two sets sharing `overlap` elements meet the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator()
        return (ratio.denominator + ratio.numerator) * overlap >= ratio.numerator * (
            first_size + second_size
        )


def shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles, with A-Z lowercased."""
    lowercased = TextBatch([text.lower() for text in texts])
    word_counts = np.diff(lowercased.words.bounds)
    shingle_lengths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts, word_counts - shingle_lengths + 1, 0)
    starts = arrays.spread(lowercased.words.bounds[:-1], shingle_counts)
    hashes = arrays.hash_sequences(
        lowercased.word_hashes, starts, np.repeat(shingle_lengths, shingle_counts)
    ).view(np.int64)
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(shingle_counts)[:-1]))
    return [text_hashes[arrays.changes(text_hashes)] for text_hashes in sorted_hashes]


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Replace each `text` with the size and 128-bit digest of its shingle set, plus one LSH bucket per band."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            sets = shingle_sets(texts, similarity.shingle_words)
            signatures = np.array(
                [similarity.signature(shingles) for shingles in sets], np.uint64
            )
            positional_hashes = arrays.mix(signatures, np.arange(signatures.shape[1]))
            buckets = (
                positional_hashes.reshape(len(sets), similarity.bands, -1)
                .sum(axis=2)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    **{name: batch[name][rows] for name in (*KEY, "doc_id")},
                    "size": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "buckets": list(buckets),
                }
            )


def _deduplicate_by_key(rows: DataFrame) -> DataFrame:
    """Keep one row per `KEY`. Spark deduplicates map-side before the shuffle, which a later join on the key reuses."""
    row_number = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    return rows.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _get_node_shingles(
    documents: DataFrame, sketches: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Compute the full set of `shingles` for each `node` in `sketches`."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                sets = shingle_sets(texts, similarity.shingle_words)
                yield pa.record_batch({"node": batch["node"][rows], "shingles": sets})

    texts = _deduplicate_by_key(keyed_texts(documents)).join(
        sketches.select(*KEY, "node"), KEY
    )
    return texts.select("node", "text").mapInArrow(
        compute_shingles, "node long, shingles array<long>"
    )


def _find_shared_buckets(sketches: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the members of all multi-member buckets, each with its bucket's `pivot` and `pivot_size`.

    The pivot is the smallest set. When members extend a common template, it is the most similar to all of them.
    """
    members = sketches.select("node", "size", explode("buckets").alias("bucket"))
    sort_key = shiftleft("size", 32) + F.hash("node")
    pivots = members.groupBy("bucket").agg(
        min_by("node", sort_key).alias("pivot"),
        F.min("size").alias("pivot_size"),
        count("*").alias("members"),
    )
    return scratch.store(
        members.join(
            scratch.store(pivots.filter("members > 1").drop("members")), "bucket"
        )
    )


def _verify_pairs(
    pairs: DataFrame, node_shingles: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the distinct (`node`, `other`) pairs whose full shingle sets meet the threshold."""
    sizes = (
        size(column).cast("long")
        for column in (array_intersect("shingles", "theirs"), "shingles", "theirs")
    )
    pairs_with_shingles = (
        pairs.distinct()
        .join(node_shingles, "node")
        .join(node_shingles.toDF("other", "theirs"), "other")
    )
    return pairs_with_shingles.filter(similarity.reached(*sizes)).select(
        "node", "other"
    )


def _filter_multi_component_buckets(
    members: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the `largest` component and bucket size stats."""
    component_stats = members.groupBy("bucket", "root").agg(
        count("*").alias("members"), F.min("size").alias("size")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        count("*").alias("parts"),
        max_by("root", "members").alias("largest"),
        F.min("size").alias("least_size"),
        F.sum("members").alias("members"),
    )
    return members.join(
        scratch.store(bucket_stats.filter("parts > 1").drop("parts")), "bucket"
    )


def _find_unresolved_members(
    members: DataFrame,
    components: DataFrame,
    node_shingles: DataFrame,
    similarity: MinHashConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Find members that could still link to another component in their bucket after the pivot comparisons.

    A document's overlap with another component is at most its `outward` count: the number of its shingles that
    occur in any other component. This bound has no false negatives and prunes documents that only share boilerplate.
    """
    with_roots = members.join(components, "node", "left").selectExpr(
        "bucket", "node", "size", "coalesce(root, node) root"
    )
    candidates = scratch.store(_filter_multi_component_buckets(with_roots, scratch))
    candidate_shingles = node_shingles.join(
        candidates.select("node", "root").distinct(), "node"
    )
    candidate_shingles = candidate_shingles.select(
        "node", "root", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        candidate_shingles.groupBy("shingle")
        .agg((F.min("root") != F.max("root")).alias("crosses"))
        .filter("crosses")
    )
    overlap_bounds = (
        candidate_shingles.join(scratch.store(shared_shingles), "shingle", "semi")
        .groupBy("node")
        .agg(count("*").alias("outward"))
    )
    best_match_size = greatest("outward", "least_size")
    return scratch.store(
        candidates.join(overlap_bounds, "node")
        .filter(similarity.reached(col("outward"), col("size"), best_match_size))
        .selectExpr(
            "bucket",
            "members",
            "largest",
            "node",
            "root",
            "size",
            "root != largest AS outsider",
        )
    )


def _assign_tiles(unresolved: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Assign documents to blocks, and replicate each to the tiles (`first`, `second`) where it shares a bucket.

    Two members of a bucket's largest component do not need to be compared. Documents are sorted by the largest
    component of their largest bucket, with those outside that component last, so its members are paired with
    few blocks. Blocks of larger sets hold fewer documents.
    """
    tier_expr = f"int(least(ceil(log2(greatest(size, {1 << _SMALLEST_TIER}))), {_BLOCK_BITS})) AS tier"
    sort_key = max_by(struct("largest", "outsider"), "members").alias("home")
    node_sort_keys = unresolved.groupBy("node", expr(tier_expr)).agg(sort_key)
    blocks = with_global_rank(
        node_sort_keys, ["tier", "home", "node"], scratch
    ).selectExpr(
        "node",
        f"shiftright(rank, {_BLOCK_BITS} - tier) * {_BLOCK_BITS + 1} + tier AS block",
    )
    with_block = unresolved.join(blocks, "node")
    bucket_blocks = with_block.groupBy("bucket", col("block").alias("partner")).agg(
        bool_or("outsider").alias("has_outsider")
    )
    tile_keys = least("block", "partner").alias("first"), greatest(
        "block", "partner"
    ).alias("second")
    return (
        with_block.join(scratch.store(bucket_blocks), "bucket")
        .filter("outsider OR has_outsider")
        .groupBy(*tile_keys, "block", "node", "root")
        .agg(collect_list("bucket").alias("buckets"))
    )


def _intersection_sizes(
    sets: pa.ListArray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the `first` and `second` sets by multiplying incidence matrices."""
    shingles = sets.flatten().to_numpy()
    set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths())
    is_shared = arrays.occurrences(shingles) > 1
    unique_shingles, columns = np.unique(shingles[is_shared], return_inverse=True)
    set_indices = set_indices[is_shared]
    sizes = np.zeros((len(first), len(second)), np.int64)
    for start in range(0, len(unique_shingles), _SHINGLES_PER_BATCH):
        in_batch = columns // _SHINGLES_PER_BATCH == start // _SHINGLES_PER_BATCH
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_BATCH, len(unique_shingles) - start)),
            np.float32,
        )
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        sizes += (incidence[first] @ incidence[second].T).astype(np.int64)
    return sizes


def _find_tile_links(tile: pa.Table, similarity: MinHashConfig) -> pa.Table:
    """Compare the full sets of bucket-connected documents across a tile's two blocks, and merge linked components."""
    sets, buckets = (tile[name].combine_chunks() for name in ("shingles", "buckets"))
    roots = tile["root"].to_numpy()
    blocks = tile["block"].to_numpy()
    sizes = np.int64(sets.value_lengths())
    _, bucket_indices = np.unique(buckets.flatten(), return_inverse=True)
    _, groups = find_local_roots(
        np.repeat(np.arange(len(tile)), buckets.value_lengths()),
        len(tile) + bucket_indices,
    )
    links = []
    for group in np.unique(groups):
        members = np.flatnonzero(groups[: len(tile)] == group)
        sides = [
            np.flatnonzero(blocks[members] == tile[side][0].as_py())
            for side in ("first", "second")
        ]
        first, second = (members[side] for side in sides)
        is_match = similarity.reached(
            _intersection_sizes(sets.take(members), *sides),
            sizes[first, None],
            sizes[second],
        )
        rows, columns = np.nonzero(is_match & (roots[first, None] != roots[second]))
        links.append(roots[np.stack((first[rows], second[columns]))])
    return pa.table(
        list(find_local_roots(*np.concatenate(links, axis=1))), ["node", "root"]
    )


def _find_remaining_links(
    unresolved: DataFrame,
    node_shingles: DataFrame,
    similarity: MinHashConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Find enough links to connect the components of all matching unresolved members, without materializing pairs."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, similarity)

    tiles_with_shingles = _assign_tiles(unresolved, scratch).join(node_shingles, "node")
    return scratch.store(
        tiles_with_shingles.groupBy("first", "second").applyInArrow(
            compare_tile, "node long, root long"
        )
    )


def _compute_duplicate_classes(
    documents: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Compute the result of `find_near_duplicate_classes`, including each document's `KEY`."""
    schema = f"{KEY_SCHEMA}, doc_id long, size long, digest binary, buckets array<long>"
    with ScratchTables(documents.sparkSession) as scratch:
        sketches = scratch.store(
            keyed(documents)
            .select(
                *KEY,
                col("row.doc_id").cast("long").alias("doc_id"),
                utf8("row.text").alias("text"),
            )
            .mapInArrow(partial(_compute_sketches, similarity=similarity), schema)
            .withColumn("node", monotonically_increasing_id())
        )
        non_empty = sketches.filter("size > 0")
        digest_groups = non_empty.groupBy("digest").agg(
            F.min("node").alias("root"), count("*").alias("members")
        )
        exact_duplicates = non_empty.join(
            scratch.store(digest_groups.filter("members > 1")), "digest"
        ).filter("node != root")
        exact_duplicates = scratch.store(exact_duplicates.select("node", "root"))

        members = _find_shared_buckets(
            non_empty.join(exact_duplicates, "node", "anti"), scratch
        )
        node_shingles = scratch.store(
            _get_node_shingles(
                documents, sketches.join(members, "node", "semi"), similarity
            )
        )
        non_pivots = members.filter("node != pivot")
        size_filtered = non_pivots.filter(
            similarity.reached(col("pivot_size"), col("pivot_size"), col("size"))
        )
        links = _verify_pairs(
            size_filtered.selectExpr("node", "pivot AS other"),
            node_shingles,
            similarity,
        )
        components = connected_components(links, scratch)

        unresolved = _find_unresolved_members(
            non_pivots, components, node_shingles, similarity, scratch
        )
        links = _find_remaining_links(unresolved, node_shingles, similarity, scratch)
        components = connected_components(
            components.union(links).union(exact_duplicates), scratch
        )
        rows = sketches.selectExpr(*KEY, "node", "doc_id", "size AS n_shingles")
        return scratch.result(with_component_ids(rows, "doc_id", components, scratch))


def find_near_duplicate_classes(
    documents: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept`.

    Identical shingle sets are merged first. Each remaining bucket member is compared with the bucket's pivot,
    and those not pruned by an exact upper bound are then compared in tiles of bounded size. Bucket sizes are
    not capped, every link is verified on the full shingle sets, and the threshold is inclusive.

    A text with fewer words than the shingle size forms a single shingle. A null or blank text has no shingles
    and is never linked. Duplicate input rows each produce an output row. `component_id` is null only if all
    ids in the component are null. Empty input returns no rows, and extra columns are ignored.
    """
    return _compute_duplicate_classes(documents, similarity).drop(*KEY)


def drop_near_duplicates(
    documents: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the original rows marked `kept` by `find_near_duplicate_classes`, deduplicated by id and text."""
    duplicate_keys = (
        _compute_duplicate_classes(documents, similarity)
        .filter("NOT kept")
        .select(*KEY)
        .distinct()
    )
    return (
        _deduplicate_by_key(keyed(documents))
        .join(duplicate_keys, KEY, "anti")
        .select("row.*")
    )
