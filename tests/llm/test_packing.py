import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintally.llm import queries
from chaintally.llm.bin_packing import best_fit_decreasing, lower_bound
from chaintally.llm.packing import assemble_sequences, pack, tokenize_into_pieces
from chaintally.llm.tokens import Tokenizer
from tests.chain import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    documents,
    with_conflicting_columns,
)


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def count_gapless_sequences(rows, capacity) -> int:
    end_offsets = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8), st.integers(20, 23))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    loads = np.bincount(best_fit_decreasing(np.array(lengths), capacity), lengths)
    bound = lower_bound(np.array(lengths), capacity)
    assert loads.max() <= capacity
    assert (
        math.ceil(sum(lengths) / capacity)
        <= bound
        <= min_bin_count(lengths, capacity)
        <= len(loads)
    )


@pytest.mark.parametrize(
    "lengths, bins", [([51] * 10, 10), ([34] * 10, 5), ([70] * 6 + [31] * 6, 8)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert lower_bound(np.array(lengths), 100) == bins > math.ceil(sum(lengths) / 100)


def test_best_fit_assigns_item_to_fullest_feasible_bin():
    assert best_fit_decreasing(np.array([1, 12, 10, 9]), 20).tolist() == [1, 0, 1, 1]


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=6)
        | st.sampled_from(["<|endoftext|>", "'s", " ", "\n", "\u00a0", " " * 5000])
    )
)
def test_token_ids_match_tokenizers_library(tokenizer, plain_ids, fragments):
    text = "".join(fragments)
    assert tokenizer.encode(text).tolist() == plain_ids(text)
    assert tokenizer.decode(tokenizer.encode(text)) == text


def test_custom_tokenizer_applies_its_own_normalization(spark):
    uncased_tokenizer = Tokenizer(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert (
        uncased_tokenizer.encode("Two  WORDS").tolist()
        == uncased_tokenizer.encode("two words").tolist()
    )


def test_sample_corpus_packing_is_lossless_and_near_optimal(
    spark, sample, sample_texts, plain_ids
):
    rows = queries.packed_pieces(spark, sample).collect()
    pieces_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        pieces_by_doc[row.doc_id].append(
            (row.piece, row.start, row.length, row.ids_crc32)
        )
    for doc_id, text in sample_texts.items():
        ids = np.array([*plain_ids(text), 0], "<u4")
        starts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids), 2048)]
        chunks = enumerate(zip(starts, np.split(ids, starts[1:])))
        assert pieces_by_doc[doc_id] == [
            (i, start, len(chunk), zlib.crc32(chunk)) for i, (start, chunk) in chunks
        ]
    assert count_gapless_sequences(rows, 2048) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 2048
    )


def test_exchanges_between_partitions_with_optimality_gap_reduce_sequence_count(
    scattered,
):
    rng = random.Random(0)
    pieces_df = make_df(
        scattered, "length long", [(rng.randint(15, 50),) for _ in range(1500)]
    )
    baseline, exchanged = (
        pack(pieces_df, 100, partition_pieces=100, exchanges=count).collect()
        for count in (0, 3)
    )
    assert len(baseline) == len(exchanged) == 1500 and any(row.gap for row in baseline)
    assert count_gapless_sequences(exchanged, 100) < count_gapless_sequences(
        baseline, 100
    )


def test_packing_at_lower_bound_has_zero_optimality_gap(spark):
    rows = pack(
        with_conflicting_columns(make_df(spark, "length int", [(34,)] * 10)), 100
    ).collect()
    assert count_gapless_sequences(rows, 100) == 5
    assert all(row.gap == 0 and clashes_survive(row) for row in rows)


def test_copies_are_numbered_and_stay_in_separate_sequences_after_exchanges(scattered):
    rng = random.Random(1)
    input_rows = [
        piece
        for doc_id in range(300)
        for piece in [(doc_id, rng.randint(15, 50))] * (1 + doc_id % 3)
    ]
    rows = pack(
        make_df(scattered, "doc_id long, length long", input_rows),
        100,
        100,
        apart=["doc_id"],
    ).collect()
    assert sorted((row.doc_id, row.copy) for row in rows) == [
        (n, c + 1) for n in range(300) for c in range(1 + n % 3)
    ]
    assert len({(row.doc_id, row.sequence_id) for row in rows}) == len(input_rows)
    assert (
        count_gapless_sequences(rows, 100)
        < 1.1 * sum(length for _, length in input_rows) / 100
    )


def test_sequences_preserve_tokens_of_edge_case_and_duplicate_documents(
    scattered, tokenizer, plain_ids
):
    max_length_text = " a" * 2047
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (20, max_length_text),
        (21, max_length_text + " a"),
    ]
    packed_df = pack(
        tokenize_into_pieces(
            with_conflicting_columns(documents(scattered, input_rows)), tokenizer
        )
    )
    assert sorted(
        packed_df.filter("doc_id >= 20").select("doc_id", "piece", "length").collect()
    ) == [
        (20, 0, 2048),
        (21, 0, 1),
        (21, 1, 2048),
    ]
    token_counts = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        token_doc_ids = [
            doc_id
            for doc_id, length in zip(sequence.doc_ids, sequence.lengths)
            for _ in range(length)
        ]
        token_counts.update(
            zip(token_doc_ids, np.frombuffer(sequence.ids, "<u4").tolist(), strict=True)
        )
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text in input_rows
        for token in [*plain_ids(text), 0]
    )


def test_empty_input_returns_no_rows_and_oversized_piece_is_rejected(spark, tokenizer):
    assert pack(tokenize_into_pieces(documents(spark, []), tokenizer)).collect() == []
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack(make_df(spark, "length long", [(101,)]), 100)
