"""Quality filters based on repeated word n-grams and duplicate lines within a document."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from chaintally.llm import arrays
from chaintally.llm.frames import utf8
from chaintally.llm.texts import TextBatch, build_byte_lookup, iter_text_chunks

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# Maximum allowed fraction for each metric, from table A1 of Rae et al., "Scaling Language Models" (2021).
REPETITION_THRESHOLDS = {
    "dup_line_share": 0.30,
    "dup_line_coverage": 0.20,
    "top_2gram_coverage": 0.20,
    "top_3gram_coverage": 0.18,
    "top_4gram_coverage": 0.16,
    "dup_5gram_coverage": 0.15,
    "dup_6gram_coverage": 0.14,
    "dup_7gram_coverage": 0.13,
    "dup_8gram_coverage": 0.12,
    "dup_9gram_coverage": 0.11,
    "dup_10gram_coverage": 0.10,
}

_LONGEST_TOP_GRAM, _LONGEST_GRAM = 4, 10
_SYMBOLS = build_byte_lookup(b"#*$%&|<>")


def _cumulative_char_counts(texts: TextBatch) -> np.ndarray:
    """Return the exclusive prefix sums of word lengths in code points, followed by the total."""
    words = texts.words
    continuation_positions = np.flatnonzero((texts.data & 0xC0) == 0x80)
    continuation_counts = np.bincount(
        np.searchsorted(words.ends, continuation_positions, "right"),
        minlength=len(words.ends),
    )
    return arrays.offsets(words.ends - words.starts - continuation_counts)


def _count_duplicate_lines(
    texts: TextBatch, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, those that duplicate an earlier line, and the duplicates' word characters."""
    ends = texts.line_ends
    starts = np.concatenate(([0], ends[:-1] + 1))
    char_counts = np.diff(
        char_offsets[np.searchsorted(texts.words.starts, ends)], prepend=0
    )
    starts, ends, char_counts = (
        column[char_counts > 0] for column in (starts, ends, char_counts)
    )
    text_ids = texts.owners(starts)
    is_duplicate = ~arrays.first_occurrence_mask(
        arrays.mix(texts.hash_ranges(starts, ends), text_ids)
    )
    return (
        texts.totals(text_ids),
        texts.totals(text_ids[is_duplicate]),
        texts.totals(text_ids[is_duplicate], char_counts[is_duplicate]),
    )


def _count_repeated_ngrams(
    texts: TextBatch, char_offsets: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Count each text's words in repeated 3-grams, and the characters covered by each n-gram metric.

    An n-gram's rolling hash extends the hash of its first n-1 words. It can repeat only if that prefix
    does, so each iteration checks fewer positions than the previous one.
    """
    words, covered_chars = texts.words, {}
    starts = np.arange(len(words.text))
    hashes = arrays.mix(texts.word_hashes, words.text)
    for length in range(2, _LONGEST_GRAM + 1):
        in_bounds = starts + length <= words.bounds[words.text[starts] + 1]
        starts = starts[in_bounds]
        hashes = (
            hashes[in_bounds] * arrays.GOLDEN_RATIO_64
            + texts.word_hashes[starts + length - 1]
        )
        counts = arrays.occurrences(hashes)
        starts, hashes, counts = (
            column[counts > 1] for column in (starts, hashes, counts)
        )
        text_ids = words.text[starts]
        # Truncate each n-gram at the start of the next so overlapping words are counted once.
        ends = np.minimum(starts + length, np.append(starts[1:], len(words.text)))
        if length == 3:
            n_repeat_words = texts.totals(text_ids, ends - starts)
        if length <= _LONGEST_TOP_GRAM:
            top_ngram_chars = covered_chars[f"top_{length}gram_coverage"] = np.zeros(
                len(texts), np.int64
            )
            np.maximum.at(
                top_ngram_chars,
                text_ids,
                counts * (char_offsets[starts + length] - char_offsets[starts]),
            )
        else:
            covered_chars[f"dup_{length}gram_coverage"] = texts.totals(
                text_ids, char_offsets[ends] - char_offsets[starts]
            )
    return n_repeat_words, covered_chars


def compute_repetition_metrics(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute the `COUNT_COLUMNS` and the fractions named in `REPETITION_THRESHOLDS` for each text."""
    char_offsets = _cumulative_char_counts(texts)
    word_chars = np.diff(char_offsets[texts.words.bounds])
    n_lines, n_dup_lines, dup_line_chars = _count_duplicate_lines(texts, char_offsets)
    n_repeat_words, covered_chars = _count_repeated_ngrams(texts, char_offsets)
    covered_chars = {"dup_line_coverage": dup_line_chars, **covered_chars}
    return {
        "n_words": np.diff(texts.words.bounds),
        "word_chars": word_chars,
        "n_symbols": texts.count_bytes(_SYMBOLS),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "dup_line_share": n_dup_lines / np.maximum(n_lines, 1),
        **{
            name: np.minimum(count / np.maximum(word_chars, 1), 1)
            for name, count in covered_chars.items()
        },
    }


def _compute_metrics_column(column: pa.Array) -> pa.Array:
    batches = [
        pa.record_batch(compute_repetition_metrics(TextBatch(chunk)))
        for _, chunk in iter_text_chunks(column)
    ]
    return pa.concat_batches(batches).to_struct_array()


def flag_repetitive_documents(
    documents: DataFrame,
    thresholds: Mapping[str, float] = REPETITION_THRESHOLDS,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add repetition metrics for each full `text`, and the flags `base_failed` and `kept`.

    Counts: `n_words`; `word_chars`, code points in words; `n_symbols`, characters from `#*$%&|<>`;
    `n_lines`, lines with a word; `n_dup_lines`, duplicates of an earlier line; and `n_repeat_words`, words
    in any repeated 3-gram. Coverage is the fraction of `word_chars` in duplicate lines or in any
    repeated n-gram. Top coverage uses the repeated n-gram with the largest product of character
    count and occurrences (including overlapping ones), and is capped at 1.

    `base_failed` marks texts under `min_words` or with over `max_repeat_percent` repeated words. The
    rest are `kept` unless a metric exceeds its entry in `thresholds`; a value equal to the threshold passes.

    Rows are evaluated independently and without a shuffle, so duplicates get the same results and empty
    input returns no rows. Null text is treated as empty, with all metrics 0. Other columns pass through
    unless overwritten by an output column.
    """
    fields = dict.fromkeys(COUNT_COLUMNS, "long") | dict.fromkeys(
        REPETITION_THRESHOLDS, "double"
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    metrics = arrow_udf(_compute_metrics_column, schema)(utf8("text"))
    within_thresholds = reduce(
        operator.and_,
        (col(name) <= threshold for name, threshold in thresholds.items()),
        lit(True),
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        documents.withColumns({name: metrics[name] for name in fields})
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & within_thresholds)
    )
