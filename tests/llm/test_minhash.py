import random
from itertools import combinations

import numpy as np
import pytest

from chaintally.llm import queries
from chaintally.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    documents,
    least_reachable,
    random_prose,
    with_conflicting_columns,
    split_words,
)


def brute_force(texts: dict, shingle_words: int):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_words]) for start in starts
        }

    def is_near_duplicate(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    roots = least_reachable(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_near_duplicate(shingles[a], shingles[b])
        ],
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    )


def numbered_words(numbers) -> str:
    return " ".join(f"w{number}" for number in numbers)


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    config = MinHashConfig()
    rng = np.random.default_rng(0)
    unions = (rng.integers(-(2**63), 2**63, 100) for _ in range(300))
    matches = np.array(
        [
            config.signature(union[:80]) == config.signature(union[20:])
            for union in unions
        ]
    )
    assert [half.mean() for half in np.split(matches, 2, axis=1)] == pytest.approx(
        [0.6, 0.6], abs=0.01
    )
    assert matches.reshape(-1, config.band_values).all(axis=1).mean() == pytest.approx(
        0.6**6, rel=0.15
    )
    assert (1 - 0.8**config.band_values) ** config.bands < config.miss


def test_chains_templates_and_borderline_pairs_match_brute_force(
    scattered, monkeypatch
):
    monkeypatch.setattr("chaintally.llm.minhash._BLOCK_BITS", 13)
    rng = random.Random(0)
    chain = [numbered_words(range(start, start + 90)) for start in range(0, 200, 10)]
    templated = [
        numbered_words(
            [*range(1000, 1040), *rng.sample(range(2000, 2040), rng.randint(6, 14))]
        )
        for _ in range(80)
    ]
    below_threshold = [
        numbered_words(range(3000, 3100)),
        numbered_words(range(3000, 3079)),
    ]
    texts = [*chain, *templated, *below_threshold, *[chain[0].upper()] * 60]
    rng.shuffle(texts)
    rows = find_near_duplicate_classes(
        documents(scattered, enumerate(texts)), MinHashConfig(shingle_words=1)
    ).collect()
    assert sorted(rows) == brute_force(dict(enumerate(texts)), 1)


def test_finds_pair_when_bucket_pivot_matches_neither_document(spark):
    class SingleBucketConfig(MinHashConfig):
        def signature(self, shingles):
            return np.zeros(self.bands * self.band_values, np.uint32)

    texts = {
        0: "tiny",
        1: numbered_words(range(50)),
        2: numbered_words(range(45)),
        3: numbered_words(range(30, 80)),
    }
    rows = find_near_duplicate_classes(
        documents(spark, texts.items()), SingleBucketConfig(shingle_words=1, miss=0.5)
    ).collect()
    assert sorted(rows) == [
        (0, 1, 0, True),
        (1, 50, 1, True),
        (2, 45, 1, False),
        (3, 50, 3, True),
    ]


def test_sample_corpus_matches_brute_force(spark, sample, sample_texts):
    assert sorted(queries.document_classes(spark, sample).collect()) == brute_force(
        sample_texts, 2
    )


def test_handles_edge_case_and_duplicate_rows(scattered):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "ONE",
                "üNï 🪙\u00a0côde\u2028\x00 x",
                EDGE_CASE_TEXTS[-1] + " more",
            ]
        )
    )
    duplicate_row = (50, random_prose(1, 20))
    null_id_rows = [(None, "one"), (None, "alone")]
    docs_df = with_conflicting_columns(
        documents(
            scattered, [*texts.items(), duplicate_row, duplicate_row, *null_id_rows]
        )
    )
    expected = [
        *brute_force(texts, 5),
        (None, 1, 3, False),
        (None, 1, None, True),
        (50, 16, 50, True),
    ]
    rows = find_near_duplicate_classes(docs_df).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [*expected, expected[-1]], key=str
    )
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert sorted((row.doc_id for row in deduplicated), key=str) == sorted(
        (row[0] for row in expected if row[3]), key=str
    )
    assert all(map(clashes_survive, deduplicated))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_classes(documents(spark, [])).collect() == []
