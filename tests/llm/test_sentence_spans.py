import random
import re

from chaintally.llm import queries
from chaintally.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    documents,
    random_prose,
    with_conflicting_columns,
    split_words,
)

PASSAGE = random_prose(99, 56)


def sentences_of(text):
    sentences = []
    for line in text.split("\n"):
        sentences.append(())
        for word in split_words(line):
            sentences[-1] += (word,)
            if re.search(r"""[.!?]["')\]]?\Z""", word):
                sentences.append(())
    return [sentence for sentence in sentences if sentence]


def brute_force(texts, rule):
    """Return each text's words after deduplication, checking every sentence span of every length."""
    seen, remaining_words = set(), []
    for sentences in map(sentences_of, texts):
        removed = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                n_words = sum(map(len, span))
                if span in seen and (
                    len(span) >= rule.sentences
                    and n_words >= rule.min_words
                    or n_words >= rule.long_words
                ):
                    removed.update(range(start, end))
                seen.add(span)
        remaining_words.append(
            [
                word
                for i, sentence in enumerate(sentences)
                if i not in removed
                for word in sentence
            ]
        )
    return remaining_words


def test_random_texts_match_brute_force(scattered):
    rng = random.Random(0)
    rule = SpanRule(sentences=3, min_words=6, long_words=9)
    pool = [
        "No.",
        "Yes!",
        'He said "go."',
        "It is late?",
        "a b c d e.",
        "a line without a stop\n",
        random_prose(1, 9, 9),
    ]
    texts = [
        "".join(
            rng.choice(pool) + rng.choice(" \n\t") for _ in range(rng.randint(0, 12))
        )
        for _ in range(150)
    ]
    rows = sorted(
        remove_repeated_spans(documents(scattered, enumerate(texts)), rule).collect()
    )
    assert [split_words(row.text) for row in rows] == brute_force(texts, rule)
    assert 20 < sum(row.text == text for row, text in zip(rows, texts)) < 130


def test_keeps_only_first_occurrence_of_shared_passage(scattered):
    texts = [
        f"{random_prose(seed, 14)} {PASSAGE}\n{random_prose(seed + 500, 14)}"
        for seed in range(90)
    ]
    rows = sorted(
        remove_repeated_spans(documents(scattered, enumerate(texts))).collect()
    )
    assert (rows[0].text, rows[0].removed) == (texts[0], [])
    for row, text in zip(rows[1:], texts[1:], strict=True):
        assert row.text == text.replace(f" {PASSAGE}", "")
        assert [text.encode()[start:end].decode() for start, end in row.removed] == [
            PASSAGE
        ]
        assert row.sentence_bytes == len(PASSAGE.encode())


def test_fully_removes_duplicate_passage_inserted_mid_sentence(scattered):
    # The passages and their surrounding sentences are synthetic.
    sources = [
        random_prose(seed, 120, sentence_words)
        for seed, sentence_words in enumerate([7, 19, 30, 45, 200] * 8)
    ]
    passages = [
        " ".join(split_words(source)[i : i + 51]) for i, source in enumerate(sources)
    ]
    contexts = [
        (random_prose(seed + 100, 5), random_prose(seed + 200, 7))
        for seed in range(len(sources))
    ]
    spliced_texts = [
        f"{prefix} {passage} {suffix}"
        for passage, (prefix, suffix) in zip(passages, contexts)
    ]
    rows = sorted(
        remove_repeated_spans(
            documents(scattered, enumerate(sources + spliced_texts))
        ).collect()
    )
    assert [row.text for row in rows] == sources + [
        " ".join(context) for context in contexts
    ]
    assert all(
        0 < row.sentence_bytes < len(passage.encode())
        for row, passage in zip(rows[40::5], passages[::5], strict=True)
    )
    assert {row.sentence_bytes for row in rows[:40] + rows[44::5]} == {0}


def test_overlapping_and_periodic_passages_match_sliding_window_search(scattered):
    rng = random.Random(1)
    window_size = 10
    seen = set()
    expected = []
    source = split_words(random_prose(2, 1500, 2000))
    texts = [
        source[start : start + rng.randint(0, 40)]
        for start in rng.choices(range(1500), k=120)
    ]
    texts += (
        [rng.choices("ab", k=30) for _ in range(30)]
        + [["x"] * 11, ["y", "z"] * 20]
        + texts[:20]
    )
    for words in texts:
        removed = set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        expected.append([word for i, word in enumerate(words) if i not in removed])
    input_df = documents(scattered, [*enumerate(map(" ".join, texts))] * 2)
    rows = sorted(
        remove_repeated_spans(input_df, SpanRule(passage_words=window_size)).collect()
    )
    assert [split_words(row.text) for row in rows] == [
        words for words in expected for _ in range(2)
    ]


def test_handles_edge_case_and_duplicate_rows(scattered):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, PASSAGE),
        (10, PASSAGE),
        (11, PASSAGE),
        (None, f"Mine. {PASSAGE}"),
    ]
    rows = remove_repeated_spans(
        with_conflicting_columns(documents(scattered, input_rows))
    ).collect()
    expected = [*input_rows[:-2], (11, ""), (None, "Mine.")]
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert all(clashes_survive(row, "removed") for row in rows)


def test_later_duplicates_in_sample_corpus_are_emptied(spark, sample, sample_texts):
    first_ids = {
        text: doc_id for doc_id, text in sorted(sample_texts.items(), reverse=True)
    }
    rows = queries.texts_without_repeated_spans(spark, sample).collect()
    long_rows = [
        row for row in rows if len(split_words(sample_texts[row.doc_id])) >= 40
    ]
    assert {
        row.text
        for row in long_rows
        if first_ids[sample_texts[row.doc_id]] != row.doc_id
    } == {""}
    assert sum(
        row.text == sample_texts[row.doc_id] and not row.n_removed for row in rows
    ) > 0.8 * len(sample_texts)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
