import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintally.llm import queries
from chaintally.llm.suffix_arrays import longest_previous_factors, previous_smaller
from chaintally.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    documents,
    random_prose,
    with_conflicting_columns,
)


def brute_force(texts, length):
    """Return each text's retained bytes and removed ranges, tracking all previously seen windows in a set."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (retained, [match.span() for match in re.finditer(b"x+", duplicate_mask)])
        )
    return results


def sorted_results(rows):
    return [
        (row.kept, row.removed)
        for row in sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id))
    ]


@given(st.integers(1, 70).flatmap(lambda size: st.permutations(range(size))))
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from([[0], [1], [255], [0] * 9]), min_size=12, max_size=40))
def test_longest_previous_factors(fragments):
    data = sum(fragments, [])
    suffixes = [data[start : start + 12] for start in range(len(data) - 11)]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, previous]))
                for previous in suffixes[:start]
            ),
            default=0,
        )
        for start, suffix in enumerate(suffixes)
    ]
    assert (
        longest_previous_factors(
            np.array(data, np.uint8), np.arange(len(suffixes)), 12
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("length, hot_stretches", [(8, 4096), (21, 3), (100, 5)])
def test_overlapping_and_periodic_repeats_match_brute_force(
    scattered, length, hot_stretches
):
    rng = random.Random(length)
    source = random_prose(0, length)

    def generate_fragment():
        start = rng.randrange(len(source))
        size = rng.randint(1, 2 * length)
        periodic = random_prose(rng.random(), 20)[: rng.randint(1, length)] * size
        return rng.choice(
            [source[start:], source, periodic, random_prose(rng.random(), 40)]
        )[:size]

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(0, 6)))
        for _ in range(70)
    ]
    rows = remove_repeated_substrings(
        documents(scattered, enumerate(texts)), length, hot_stretches
    ).collect()
    assert sorted_results(rows) == brute_force(texts, length)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    shared = random_prose(1, 40).encode("ascii", "ignore").decode()[:100]
    texts = [shared[:50], shared[50:], f"1{shared}1", f"2{shared[:99]}2", f"3{shared}3"]
    rows = remove_repeated_substrings(documents(spark, enumerate(texts))).collect()
    assert sorted_results(rows) == [
        *((text.encode(), []) for text in texts[:4]),
        (b"33", [(1, 101)]),
    ]


def test_handles_edge_case_and_duplicate_rows(scattered):
    passage = random_prose(5, 40)
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, passage),
        (10, passage),
        (None, passage),
    ]
    rows = remove_repeated_substrings(
        with_conflicting_columns(documents(scattered, input_rows))
    ).collect()
    *edge_case_results, first_result, duplicate_result = brute_force(
        [*EDGE_CASE_TEXTS, passage, passage], 100
    )
    assert sorted_results(rows) == [
        *edge_case_results,
        first_result,
        first_result,
        duplicate_result,
    ]
    assert all(clashes_survive(row, "kept", "removed") for row in rows)


def test_sample_corpus_matches_brute_force(spark, sample, sample_texts):
    doc_ids, texts = zip(*sorted(sample_texts.items()))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(removed),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, text, (retained, removed) in zip(
            doc_ids, texts, brute_force(texts, 100)
        )
    ]
    assert sorted(queries.repeated_substrings(spark, sample).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
