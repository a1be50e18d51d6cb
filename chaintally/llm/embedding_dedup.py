"""Find near-duplicate vectors with sorted random-projection LSH (Charikar, "Similarity Estimation Techniques", 2002).

Each pass concatenates the signs of random projections into a code and sorts the vectors by it. Similar
vectors share a long prefix in some pass, with a probability that depends only on their angle. Vectors
with the same prefix form a *run*. A short sliding window covers most runs, and the longer runs caused by
clustered data are compared exhaustively.

A pass shuffles a *sketch* of 256 additional sign bits instead of the vector. Neighbours with similar sketches form
candidate *clusters*, whose vectors are fetched and verified once, after the last pass. Only large clusters, where
sketches cannot separate true links from false positives, are verified in the pass that finds them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exists,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chaintally.llm import arrays
from chaintally.llm.components import (
    connected_components,
    find_local_roots,
    with_component_ids,
)
from chaintally.llm.frames import with_global_rank
from chaintally.scratch import ScratchTables
from chaintally.session import store_with_metrics

_CODE_BITS = 64
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(4)]
_SKETCH_BITS = _CODE_BITS * len(_SKETCH_COLUMNS)
_CLUSTER_SCHEMA = "cluster long, size long, node long"
_WINDOWS_PER_BLOCK = 4
# Prevents rounding errors from including a vector that lies just outside the core.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class VectorSearchConfig:
    """Search settings. Vectors are compared with `window` neighbours per side and linked at cosine >= `threshold`.

    The number of passes is chosen so that the false-negative rate for a pair at the threshold is at most
    about `miss`, however the vectors cluster. Each pass shuffles the sketches, so `passes_at_once` controls
    disk usage. Components of more than `crowd` vectors are *large*, and their links are counted instead
    of materialized.
    """

    threshold: float = 0.93
    window: int = 256
    miss: float = 1e-4
    crowd: int = 32
    seed: int = 1
    passes_at_once: int = 8

    @property
    def block(self) -> int:
        """The number of vectors compared in one matrix product."""
        return _WINDOWS_PER_BLOCK * self.window

    @cached_property
    def sketch_distance(self) -> int:
        """The sketch Hamming distance cutoff, which a linked pair exceeds with probability at most `miss` / 10."""
        p_flip = math.acos(self.threshold) / math.pi
        distances = range(_SKETCH_BITS + 1)
        pmf = [
            math.comb(_SKETCH_BITS, n) * p_flip**n * (1 - p_flip) ** (_SKETCH_BITS - n)
            for n in distances
        ]
        return next(
            distance
            for distance in distances
            if sum(pmf[distance + 1 :]) <= self.miss / 10
        )

    def prefix_bits(self, vectors: int) -> int:
        """Return the prefix length that splits this many uniformly distributed vectors into runs of up to half a window."""
        return math.ceil(math.log2(max(2 * vectors / self.window, 1)))

    def passes(self, vectors: int) -> int:
        """Return the number of passes needed when the largest label has this many vectors."""
        p_collision = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            vectors
        )
        return math.ceil(math.log(self.miss, max(1 - p_collision, self.miss)))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a double-precision matrix with L2-normalized rows."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compute_simhash(
    unit_vectors: np.ndarray, num_words: int, *seed: int
) -> np.ndarray:
    """Pack the signs of random projections into `num_words` rows, each with one 64-bit integer per vector."""
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (unit_vectors.shape[1], num_words * _CODE_BITS)
    )
    return (
        np.packbits(unit_vectors @ hyperplanes > 0, axis=1)
        .view(">i8")
        .T.astype(np.int64, order="C")
    )


def _compute_lsh_codes(
    vectors: DataFrame, pass_ids: Sequence[int], search: VectorSearchConfig
) -> DataFrame:
    """Compute each vector's sketch and its `code` for each pass. A `lane` identifies one vector `family` in one pass."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                group = batch.filter(dims == dim)
                unit_vectors = _normalize_vectors(group["embedding"])
                families = group["family"].to_numpy()
                sketch = dict(
                    zip(
                        _SKETCH_COLUMNS,
                        _compute_simhash(
                            unit_vectors, len(_SKETCH_COLUMNS), search.seed, 0, 1
                        ),
                        strict=True,
                    )
                )
                for pass_id in pass_ids:
                    (codes,) = _compute_simhash(unit_vectors, 1, search.seed, pass_id)
                    yield pa.record_batch(
                        {
                            "lane": families ^ pass_id,
                            "code": codes,
                            "node": group["node"],
                        }
                        | sketch
                    )

    return vectors.mapInArrow(
        project,
        ", ".join(
            f"{name} long" for name in ("lane", "code", "node", *_SKETCH_COLUMNS)
        ),
    )


def _iter_group_slices(rows: pa.Table, column: str) -> Iterator[slice]:
    """Yield a slice for each group of consecutive rows with the same value in `column`."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(arrays.changes(rows[column].to_numpy())), len(rows)]
        )
    )


def _candidate_pair_mask(
    first: pa.Table, second: pa.Table, search: VectorSearchConfig
) -> np.ndarray:
    """Return a mask of row pairs that have similar sketches and are not already in the same large component (`crowd`)."""

    def unpack_signs(rows: pa.Table) -> np.ndarray:
        words = np.column_stack([rows[name].to_numpy() for name in _SKETCH_COLUMNS])
        return np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32) * 2 - 1

    is_similar = (
        unpack_signs(first) @ unpack_signs(second).T
        >= _SKETCH_BITS - 2 * search.sketch_distance
    )
    return is_similar & np.not_equal.outer(
        *(rows["crowd"].fill_null(rows["node"]).to_numpy() for rows in (first, second))
    )


def _pairs_to_clusters(
    first: pa.Table, second: pa.Table, pair_mask: np.ndarray, search: VectorSearchConfig
) -> pa.Table:
    """Group candidate pairs into components. The `cluster` id is a hash of the members, so it is stable across passes.

    If the mask is dense, all rows with a candidate form a single cluster and the pairs are not enumerated.
    """
    left = first["node"].to_numpy()
    right = second["node"].to_numpy()
    if np.count_nonzero(pair_mask) > search.crowd * max(pair_mask.shape):
        members = np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
        roots = np.zeros_like(members)
    else:
        rows, columns = np.unravel_index(np.flatnonzero(pair_mask), pair_mask.shape)
        members, roots = find_local_roots(left[rows], right[columns])
    _, clusters, sizes = np.unique(roots, return_inverse=True, return_counts=True)
    cluster_ids = np.zeros(len(sizes), np.uint64)
    np.add.at(
        cluster_ids,
        clusters,
        arrays.mix(members.view(np.uint64) + arrays.GOLDEN_RATIO_64),
    )
    return pa.table(
        {
            "cluster": cluster_ids[clusters].view(np.int64),
            "size": sizes[clusters],
            "node": members,
        }
    )


def _pairs_to_links(pairs: np.ndarray, search: VectorSearchConfig) -> pa.Table:
    """Convert verified pairs to links. A large component is emitted as a star, regardless of its actual pairs."""
    low, high = pairs.min(axis=0), pairs.max(axis=0)
    members, roots = find_local_roots(low, high)
    is_star_leaf = (arrays.occurrences(roots) > search.crowd) & (members != roots)
    keep_pair = ~np.isin(high, members[is_star_leaf])
    return pa.table(
        {
            "node": np.append(high[keep_pair], members[is_star_leaf]),
            "other": np.append(low[keep_pair], roots[is_star_leaf]),
        }
    )


def _verified(
    clusters: DataFrame, rows: int, vectors: DataFrame, search: VectorSearchConfig
) -> DataFrame:
    """Return the cosine-verified links within clusters totalling `rows` rows. A task processes about one block at a time."""

    def verify_block(members: pa.Table) -> pa.Table:
        members = members.sort_by("cluster")
        nodes = members["node"].to_numpy()
        embeddings = members["embedding"].combine_chunks()
        pairs = []
        for cluster in _iter_group_slices(members, "cluster"):
            unit_vectors = _normalize_vectors(embeddings[cluster])
            pairs.append(
                nodes[cluster][
                    np.argwhere(
                        np.triu(unit_vectors @ unit_vectors.T >= search.threshold, 1)
                    ).T
                ]
            )
        return _pairs_to_links(np.concatenate(pairs, axis=1), search)

    block = pmod("cluster", lit(rows // search.block + 1)).alias("block")
    members = clusters.join(vectors, "node").select(
        block, "cluster", "node", "embedding"
    )
    return members.groupBy("block").applyInArrow(verify_block, "node long, other long")


def _find_window_clusters(ranked: DataFrame, search: VectorSearchConfig) -> DataFrame:
    """Find candidate clusters within a sliding window. Blocks overlap by one window and are evenly sized despite skew."""

    def find_candidates(block: pa.Table) -> pa.Table:
        block, clusters = block.sort_by("rank"), []
        for lane in (block[rows] for rows in _iter_group_slices(block, "lane")):
            in_window = np.tri(len(lane), k=search.window, dtype=bool) & ~np.tri(
                len(lane), dtype=bool
            )
            clusters.append(
                _pairs_to_clusters(
                    lane,
                    lane,
                    in_window & _candidate_pair_mask(lane, lane, search),
                    search,
                )
            )
        return pa.concat_tables(clusters)

    block_expr = f"explode(sequence(rank DIV {search.block}, (rank + {search.window}) DIV {search.block})) AS block"
    return (
        ranked.drop("code")
        .selectExpr("*", block_expr)
        .groupBy("block")
        .applyInArrow(find_candidates, _CLUSTER_SCHEMA)
    )


def _group_into_tiles(members: DataFrame, *columns: str) -> GroupedData:
    """Group members into two-block tiles that cover every pair within a `root`, except pairs inside its `core`."""
    block_expr = "IF(core, fringe_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), fringe_blocks))"
    return (
        members.filter("fringe_blocks > 0")
        .withColumn("block", expr(block_expr))
        .withColumn(
            "partner",
            expr("explode(sequence(0, fringe_blocks + IF(core, 0, core_blocks) - 1))"),
        )
        .withColumns(
            {"first": least("block", "partner"), "second": greatest("block", "partner")}
        )
        .select("root", "first", "second", "block", "node", *columns)
        .groupBy("root", "first", "second")
    )


def _tile_block_masks(tile: pa.Table) -> list[np.ndarray]:
    """Return row masks for a tile's first and second blocks, which may be the same block."""
    return [
        tile["block"].to_numpy() == tile[side][0].as_py()
        for side in ("first", "second")
    ]


def _find_long_run_clusters(
    ranked: DataFrame,
    prefix_bits: int,
    search: VectorSearchConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Find candidate clusters in runs that share `prefix_bits` leading bits and are too long for a window.

    A run's core is its biggest known large component. The core is already connected and its links are counted
    later, so heavily duplicated vectors are only compared with the rest of their run.
    """

    def find_candidates(tile: pa.Table) -> pa.Table:
        first, second = map(tile.filter, _tile_block_masks(tile))
        return _pairs_to_clusters(
            first, second, _candidate_pair_mask(first, second, search), search
        )

    prefix = (
        shiftrightunsigned("code", _CODE_BITS - prefix_bits) if prefix_bits else lit(0)
    )
    runs = ranked.select(
        xxhash64("lane", prefix).alias("root"), "node", "crowd", *_SKETCH_COLUMNS
    )
    largest_component = F.max(struct("known", "crowd")).alias("largest")
    block_counts = scratch.store(
        runs.groupBy("root", "crowd")
        .agg(count("*").alias("size"), count("crowd").alias("known"))
        .groupBy("root")
        .agg(F.sum("size").alias("size"), largest_component)
        .filter(col("size") > search.window + 1)
        .select(
            "root",
            col("largest.crowd").alias("core_crowd"),
            ceil(col("largest.known") / search.block).alias("core_blocks"),
            ceil((col("size") - col("largest.known")) / search.block).alias(
                "fringe_blocks"
            ),
        )
    )
    members = runs.join(block_counts, "root").withColumn(
        "core", expr("(crowd = core_crowd) IS TRUE")
    )
    return _group_into_tiles(members, "crowd", *_SKETCH_COLUMNS).applyInArrow(
        find_candidates, _CLUSTER_SCHEMA
    )


def _get_large_component_members(
    components: DataFrame, search: VectorSearchConfig, scratch: ScratchTables
) -> DataFrame:
    """Return each `node` of a large component with its `root`, including a row for the root itself."""
    large_components = scratch.store(
        components.groupBy("root").count().filter(col("count") >= search.crowd)
    )
    return components.join(large_components, "root", "semi").unionByName(
        large_components.selectExpr("root", "root AS node")
    )


class _PassResults:
    """Materialized results accumulated across passes: verified `links`, and small clusters pending verification."""

    def __init__(
        self, vectors: DataFrame, search: VectorSearchConfig, scratch: ScratchTables
    ):
        self._vectors = vectors
        self._search = search
        self._scratch = scratch
        self._is_small = f"size <= {search.crowd}"
        self._waiting_rows = 0
        self._clusters: DataFrame | None = None
        self.links: DataFrame | None = None

    def add(self, clusters: DataFrame) -> None:
        """Add candidate clusters, verifying large ones immediately so they do not accumulate on disk across passes."""
        previous = self._clusters
        merged = (
            clusters
            if previous is None
            else clusters.union(previous.filter(self._is_small))
        )
        count_exprs = {
            "small": f"count_if({self._is_small})",
            "large": f"count_if(NOT {self._is_small})",
        }
        self._clusters, row_counts = store_with_metrics(
            self._scratch.store, merged.distinct(), **count_exprs
        )
        self._waiting_rows = row_counts["small"]
        if previous is not None:
            self._scratch.release(previous)
        if row_counts["large"] or self.links is None:
            self._verify(f"NOT {self._is_small}", row_counts["large"])

    def finish(self) -> DataFrame:
        """Verify each small cluster once, however many passes found it, and return all links."""
        self._verify(self._is_small, self._waiting_rows)
        return self.links

    def _verify(self, predicate: str, rows: int) -> None:
        previous = self.links
        links = _verified(
            self._clusters.filter(predicate), rows, self._vectors, self._search
        )
        self.links = self._scratch.store(
            (links if previous is None else links.union(previous)).distinct()
        )
        if previous is not None:
            self._scratch.release(previous)


def _find_links(
    vectors: DataFrame, search: VectorSearchConfig, scratch: ScratchTables
) -> DataFrame:
    """Return the materialized union of links from all passes. Passes run in batches and release their intermediate tables.

    An extra window-only pass runs first to detect heavily duplicated vectors.
    """
    max_family_size = (
        vectors.groupBy("family").count().agg(F.max("count")).first()[0] or 0
    )
    sort_keys = ["lane", "code", "node"]
    prefix_bits = search.prefix_bits(max_family_size)
    results = _PassResults(vectors, search, scratch)
    with ScratchTables(vectors.sparkSession) as pass_scratch:
        ranked = with_global_rank(
            _compute_lsh_codes(vectors, [0], search), sort_keys, pass_scratch
        )
        results.add(
            _find_window_clusters(
                ranked.withColumn("crowd", lit(None).cast("long")), search
            )
        )
        large_members = _get_large_component_members(
            connected_components(results.links, pass_scratch), search, pass_scratch
        )
        membership = scratch.store(large_members.withColumnRenamed("root", "crowd"))
    for pass_ids in batched(
        range(1, search.passes(max_family_size) + 1), search.passes_at_once
    ):
        with ScratchTables(vectors.sparkSession) as pass_scratch:
            ranked = with_global_rank(
                _compute_lsh_codes(vectors, pass_ids, search).join(
                    membership, "node", "left"
                ),
                sort_keys,
                pass_scratch,
            )
            results.add(
                _find_window_clusters(ranked, search).union(
                    _find_long_run_clusters(ranked, prefix_bits, search, pass_scratch)
                )
            )
    return results.finish()


def _dot_product(first: str, second: str) -> Column:
    return expr(
        f"aggregate(zip_with({first}, {second}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"
    )


def _with_core_flag(
    members: DataFrame, search: VectorSearchConfig, scratch: ScratchTables
) -> DataFrame:
    """Flag each component's `core`: vectors within half the threshold angle of its centroid, and so all pairwise linked."""
    centroids = (
        members.select("root", posexplode("embedding"))
        .groupBy("root", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("root")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"))
    )
    norm_product = sqrt(
        _dot_product("embedding", "embedding") * _dot_product("centre", "centre")
    )
    cosine = try_divide(_dot_product("embedding", "centre"), norm_product)
    is_core = cosine.between(
        math.cos(math.acos(search.threshold) / 2) + _CORE_MARGIN, 1 + _CORE_MARGIN
    )
    return (
        members.join(scratch.store(centroids), "root")
        .withColumn("core", is_core.eqNullSafe(True))
        .drop("centre")
    )


def _count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Count each vector's links across two blocks, or within one if the tile pairs a block with itself."""
    unit_vectors, (first, second) = _normalize_vectors(
        tile["embedding"].combine_chunks()
    ), _tile_block_masks(tile)
    is_linked = unit_vectors[first] @ unit_vectors[second].T >= threshold
    if np.array_equal(first, second):
        is_linked = np.triu(is_linked, 1)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[first] += is_linked.sum(axis=1)
    link_counts[second] += is_linked.sum(axis=0)
    return pa.table({"node": tile["node"], "links": link_counts})


def _count_large_component_links(
    members: DataFrame, search: VectorSearchConfig, scratch: ScratchTables
) -> DataFrame:
    """Return exact partial counts of `links` for members of large components, which may not fit in a window.

    The core needs no comparisons, so heavily duplicated vectors take linear work. Non-core (fringe) vectors are
    split into blocks, and each is compared with every block of its component in a task of bounded size.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile, search.threshold)

    members = scratch.store(_with_core_flag(members, search, scratch))
    block_counts = members.groupBy("root").agg(
        count_if("core").alias("core_size"),
        ceil(count_if("core") / search.block).alias("core_blocks"),
        ceil(count_if(~col("core")) / search.block).alias("fringe_blocks"),
    )
    with_block_counts = members.join(scratch.store(block_counts), "root")
    core_counts = with_block_counts.filter("core").selectExpr("node", "core_size - 1")
    return (
        _group_into_tiles(with_block_counts, "embedding")
        .applyInArrow(count_links, "node long, links long")
        .union(core_counts)
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Return one row per vector: `vec_id`, `n_links`, `component_id` (the minimum id in its component) and `kept`.

    Only vectors (`embedding`) with the same `label` and dimension are compared, by cosine similarity in double
    precision, and no link is below the threshold. A row has no links if its label is null, or if its vector is
    null, empty or zero or contains a null or non-finite value.

    Every row is treated as a separate vector, so duplicate rows link to each other. Equal codes are ordered by
    row. `component_id` is null only if all ids in the component are null. Empty input returns no rows, and
    other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_comparable = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    family = when(is_comparable, xxhash64("label", size("embedding"))).alias("family")
    with ScratchTables(embeddings.sparkSession) as scratch:
        node = monotonically_increasing_id().alias("node")
        rows = scratch.store(embeddings.select("vec_id", "embedding", family, node))
        vectors = rows.filter("family IS NOT NULL").drop("vec_id")
        links = _find_links(vectors, search, scratch)
        components = connected_components(links, scratch)

        large_members = scratch.store(
            _get_large_component_members(components, search, scratch).join(
                vectors.drop("family"), "node"
            )
        )
        small_counts = links.join(large_members, "node", "anti").selectExpr(
            "explode(array(node, other)) AS node", "1L AS links"
        )
        counts = (
            small_counts.union(
                _count_large_component_links(large_members, search, scratch)
            )
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )
        with_counts = rows.join(counts, "node", "left").selectExpr(
            "node", "vec_id", "coalesce(links, 0) AS n_links"
        )
        return scratch.result(
            with_component_ids(with_counts, "vec_id", components, scratch)
        )
