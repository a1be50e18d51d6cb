from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chaintally.llm import queries
from chaintally.llm.repetition import (
    flag_repetitive_documents,
    compute_repetition_metrics,
)
from chaintally.llm.texts import TextBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    documents,
    random_prose,
    with_conflicting_columns,
    split_words,
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    word_chars = sum(map(len, words))
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
    }
    covered_chars = {"dup_line": len("".join(split_words(" ".join(duplicate_lines))))}
    for n in range(2, 11):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        repeated = {
            ngram: count for ngram, count in Counter(ngrams).items() if count > 1
        }
        covered_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in repeated
            for offset in range(n)
        }
        if n == 3:
            metrics["n_repeat_words"] = len(covered_positions)
        if n <= 4:
            covered_chars[f"top_{n}gram"] = max(
                (count * len("".join(ngram)) for ngram, count in repeated.items()),
                default=0,
            )
        else:
            covered_chars[f"dup_{n}gram"] = sum(
                len(words[i]) for i in covered_positions
            )
    return metrics | {
        f"{name}_coverage": min(count / max(word_chars, 1), 1)
        for name, count in covered_chars.items()
    }


def agrees(row, text) -> bool:
    expected = brute_force(text)
    return {name: row[name] for name in expected} == pytest.approx(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "é ", "a", "#", "\n", "\r", "long-word-of-17b "])
        ),
        min_size=1,
    )
)
def test_metrics_match_brute_force(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    metrics = compute_repetition_metrics(TextBatch([text.encode() for text in texts]))
    for i, text in enumerate(texts):
        assert agrees({name: values[i] for name, values in metrics.items()}, text)


def test_sample_corpus_matches_brute_force(spark, sample, sample_texts):
    rows = queries.repetition_verdicts(spark, sample).collect()
    assert len(rows) == len(sample_texts)
    assert all(agrees(row, sample_texts[row.doc_id]) for row in rows)


def test_rule_threshold_boundaries(spark):
    repeated_passage = random_prose(1, 25)
    cases = {
        random_prose(0, 49): (True, False),
        random_prose(0, 50): (False, True),
        f"{repeated_passage} {random_prose(2, 50)} {repeated_passage}": (False, False),
        f"{repeated_passage} {random_prose(2, 49)} {repeated_passage}": (True, False),
        "\n".join(
            [
                "menu",
                *(random_prose(seed, 30) + "\nmenu" * (seed < 3) for seed in range(6)),
            ]
        ): (False, True),
        "\n".join(
            [
                "menu",
                *(random_prose(seed, 30) + "\nmenu" * (seed < 4) for seed in range(6)),
            ]
        ): (False, False),
    }
    rows = flag_repetitive_documents(documents(spark, enumerate(cases))).collect()
    assert {row.text: (row.base_failed, row.kept) for row in rows} == cases


def test_computes_metrics_for_edge_case_and_duplicate_rows(scattered):
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    rows = flag_repetitive_documents(
        with_conflicting_columns(documents(scattered, input_rows))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert all(
        agrees(row, row.text) and clashes_survive(row, "kept", "n_words")
        for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert flag_repetitive_documents(documents(spark, [])).collect() == []
