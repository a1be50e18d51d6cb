import math

import numpy as np

from chaintally.llm import embedding_dedup
from chaintally.llm.embedding_dedup import (
    VectorSearchConfig,
    find_near_duplicate_vectors,
)
from tests.chain import make_df
from tests.llm.corpus import least_reachable, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>, label int"


def random_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force(vectors, labels):
    normalized = np.float32(vectors).astype(float)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    roots = least_reachable(range(len(normalized)), np.argwhere(adjacency).tolist())
    return [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in roots.items()
    ]


def search(spark, vectors, labels, config):
    rows = [
        (vec_id, vector.tolist(), label)
        for vec_id, (vector, label) in enumerate(zip(vectors, labels))
    ]
    return sorted(
        find_near_duplicate_vectors(
            make_df(spark, SCHEMA, rows).repartition(3), config
        ).collect()
    )


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(1500, 32)))
    vectors += [
        3 * random_vector_at_cosine(vector, rng.choice([0.929, 0.931]), rng)
        for vector in vectors[:500]
    ]
    labels = [0] * 1950 + [1] * 50
    assert search(spark, vectors, labels, VectorSearchConfig(window=32)) == brute_force(
        vectors, labels
    )


def test_neighbor_counts_are_exact_for_clusters_larger_than_window(scattered):
    rng = np.random.default_rng(1)
    tight_centre, loose_centre = rng.normal(size=(2, 16))
    vectors = [*[tight_centre] * 40, *rng.normal(size=(30, 16))]
    vectors += [random_vector_at_cosine(tight_centre, 0.995, rng) for _ in range(60)]
    vectors += [
        random_vector_at_cosine(loose_centre, rng.uniform(0.95, 1), rng)
        for _ in range(170)
    ]
    labels = [0] * len(vectors)
    assert search(
        scattered, vectors, labels, VectorSearchConfig(window=8, crowd=4)
    ) == brute_force(vectors, labels)


def test_finds_all_pairs_in_densely_clustered_label(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=64)
    vectors = [
        random_vector_at_cosine(centre, math.sqrt(0.87), rng) for _ in range(1500)
    ]
    vectors += [
        *[vectors[0]] * 100,
        random_vector_at_cosine(vectors[0], 0.931, rng),
        *rng.normal(size=(300, 64)),
    ]
    labels = [0] * len(vectors)
    assert search(
        spark, vectors, labels, VectorSearchConfig(window=16, passes_at_once=8)
    ) == brute_force(vectors, labels)


def test_vectors_are_fetched_about_once_across_all_passes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    fetch_counts = []
    original_verified = embedding_dedup._verified
    vectors = list(rng.normal(size=(1000, 64)))
    vectors += [
        random_vector_at_cosine(vector, 0.99, rng) for vector in vectors[:50]
    ] + [vectors[50]] * 199
    labels = [0] * len(vectors)
    config = VectorSearchConfig(window=32)

    def count_and_verify(clusters_df, *args):
        fetch_counts.append(clusters_df.count())
        return original_verified(clusters_df, *args)

    monkeypatch.setattr(embedding_dedup, "_verified", count_and_verify)
    assert search(spark, vectors, labels, config) == brute_force(vectors, labels)
    # 300 vectors have a near-duplicate, and the blocks containing the 200 exact duplicates overlap by 25%.
    assert (
        config.passes(len(vectors)) > 15
        and 300 <= sum(fetch_counts) <= 300 + 2 * config.window
    )


def test_sketch_filter_has_low_false_negative_rate_at_threshold():
    hamming_distances = np.random.default_rng(4).binomial(
        256, math.acos(0.93) / math.pi, 4_000_000
    )
    max_distance = VectorSearchConfig().sketch_distance
    assert (
        np.mean(hamming_distances > max_distance)
        < 1.5e-5
        < np.mean(hamming_distances > max_distance - 3)
    )


def test_handles_edge_case_and_duplicate_rows(scattered):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ] * 2
    singletons = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 0),
        (None, [0.0, 1.0], 0),
    ]
    duplicates = [
        (30, [1.0, 0.0], 0),
        (30, [1.0, 0.0], 0),
        (31, [3e38, 1.0], 0),
        (None, [1e-44, 0.0], 0),
    ]
    rows = find_near_duplicate_vectors(
        with_conflicting_columns(make_df(scattered, SCHEMA, singletons + duplicates))
    ).collect()
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicates
    ]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, SCHEMA, [])).collect() == []
