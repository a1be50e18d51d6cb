"""Classify document quality using boosted trees over text statistics, without word lists."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from chaintally.llm import arrays, boosted_trees
from chaintally.llm.boosted_trees import BoostingParams, Forest
from chaintally.llm.frames import utf8
from chaintally.llm.repetition import REPETITION_THRESHOLDS, compute_repetition_metrics
from chaintally.llm.texts import TextBatch, build_byte_lookup, iter_text_chunks

THRESHOLD = 0.5

# Character classes whose proportions in a text are used as features. All other bytes form one more class.
_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "|/\\",
    "#*$%&@^~",
    "<>[]{}()=_+",
)
_KIND_OF_BYTE = sum(
    class_id * build_byte_lookup(chars.encode())
    for class_id, chars in enumerate(_CHARACTER_KINDS, 1)
)
_SENTENCE_ENDS = build_byte_lookup(b".!?")


def _character_shares(texts: TextBatch) -> np.ndarray:
    n_classes = len(_CHARACTER_KINDS) + 1
    bin_indices = np.repeat(
        np.arange(len(texts)) * n_classes, texts.sizes + 1
    ) + _KIND_OF_BYTE.take(texts.data)
    return (
        np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
            -1, n_classes
        )
        / (texts.sizes + 1)[:, None]
    )


def statistics(texts: TextBatch) -> np.ndarray:
    """Compute one feature row per text: word count, character class ratios, word and line statistics, and repetition."""
    metrics = compute_repetition_metrics(texts)
    words = texts.words
    lengths = words.ends - words.starts
    frequencies = arrays.occurrences(arrays.mix(texts.word_hashes, words.text))
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, words.text, frequencies)
    word_masks = (
        lengths <= 3,
        lengths > 20,
        frequencies == 1,
        _SENTENCE_ENDS[texts.data[words.ends - 1]],
    )
    count_features = [
        max_frequencies,
        *(texts.totals(words.text[mask]) for mask in word_masks),
        *(
            metrics[name]
            for name in ("word_chars", "n_symbols", "n_lines", "n_repeat_words")
        ),
    ]
    return np.column_stack(
        [
            metrics["n_words"],
            _character_shares(texts),
            *(count / np.maximum(metrics["n_words"], 1) for count in count_features),
            *(metrics[name] for name in REPETITION_THRESHOLDS),
        ]
    )


def _extract_features(column: pa.Array) -> pa.Array:
    features = [
        row
        for _, chunk in iter_text_chunks(column)
        for row in statistics(TextBatch(chunk))
    ]
    return pa.array(features, pa.list_(pa.float64()))


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict `labels.quality` (0 or 1) from document `text`, joined on `doc_id`.

    At most `max_examples` labelled ids are sampled by hash and broadcast, and only their features
    are collected to the driver. Labels with a null id or quality, or no matching document, are ignored.
    Examples are deduplicated by id, and conflicting labels resolve to the lower one.
    """
    sampled_labels_df = (
        labels.select("doc_id", (col("quality") == 1).alias("good"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    features_col = arrow_udf(_extract_features, "array<double>")(utf8("text"))
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .select("doc_id", "good", features_col.alias("statistics"))
        .groupBy("doc_id", "good")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    n_features = statistics(TextBatch([b""])).shape[1]
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    return boosted_trees.fit(features, examples["good"].to_numpy(), params)


def _score_column(forest: Forest) -> Column:
    def predict_probabilities(column: pa.Array) -> pa.Array:
        scores = [
            forest.probabilities(statistics(TextBatch(chunk)))
            for _, chunk in iter_text_chunks(column)
        ]
        return pa.array(np.concatenate(scores))

    return arrow_udf(predict_probabilities, "double")(utf8("text"))


def score_quality(documents: DataFrame, forest: Forest) -> DataFrame:
    """Add `score`, the probability that the full `text` is high quality, and `predicted` (1 if score >= 0.5, else 0).

    Only the text is used, and null is treated as empty. Rows are scored independently and without
    a shuffle, so duplicates get the same score and empty input returns no rows. Other columns
    pass through unless overwritten by an output column.
    """
    scored_df = documents.withColumn("score", _score_column(forest))
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(documents: DataFrame, forest: Forest) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, unchanged."""
    return documents.filter(_score_column(forest) >= THRESHOLD)
