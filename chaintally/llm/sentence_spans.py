"""Remove duplicate sentence spans and long passages across the corpus, keeping the first occurrence.

A passage can start at any word, so it is matched using sliding *windows* of words. A window's *anchor*
is the minimum hash of its shorter n-grams, and consecutive windows anchored at the same position form a
*segment*. Identical windows have the same anchor, so most can be deduplicated at the segment level. Only
windows whose anchor occurs in differing segments are compared individually.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    rank,
    struct,
    zeroifnull,
)

from chaintally.llm import arrays
from chaintally.llm.cuts import cut_ranges
from chaintally.llm.frames import (
    KEY,
    KEY_SCHEMA,
    in_corpus_order,
    keyed_texts,
    flatten_row,
)
from chaintally.llm.texts import TextBatch, build_byte_lookup, iter_text_chunks
from chaintally.scratch import ScratchTables

SpanFinder = Callable[[TextBatch], tuple[np.ndarray, ...]]

_SPAN_SCHEMA = f"{KEY_SCHEMA}, span long, start long, end long, repeated boolean"
# Number of bytes covered by a document's duplicate sentence spans, counting overlaps once.
_SENTENCE_BYTES_SQL = """aggregate(
    sort_array(collect_set(IF(of_sentences, struct(start, end), NULL))),
    named_struct('bytes', 0L, 'reach', 0L),
    (done, span) -> named_struct(
        'bytes', done.bytes + greatest(span.end - greatest(span.start, done.reach), 0),
        'reach', greatest(span.end, done.reach)),
    done -> done.bytes)"""
_SENTENCE_TERMINATORS = build_byte_lookup(b".!?")
_CLOSING_PUNCTUATION = build_byte_lookup(b"\"')]")


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a span is unlikely to repeat by chance and qualifies for deduplication.

    A sentence span qualifies with at least `sentences` sentences and `min_words` words, or with `long_words`
    words in any number of sentences. Any `passage_words` consecutive words also qualify, regardless of
    sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40
    passage_words: int = 40


def _find_sentence_boundaries(texts: TextBatch) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    words = texts.words
    last_byte = texts.data[words.ends - 1]
    prev_byte = texts.data[words.ends - 2]
    is_boundary = np.concatenate(
        (
            [True],
            _SENTENCE_TERMINATORS[last_byte]
            | _CLOSING_PUNCTUATION[last_byte] & _SENTENCE_TERMINATORS[prev_byte],
        )
    )
    is_boundary[np.searchsorted(words.starts, texts.line_ends)] = True
    return np.flatnonzero(is_boundary)


def _find_sentence_spans(texts: TextBatch, rule: SpanRule) -> tuple[np.ndarray, ...]:
    """Return the hash, text index and byte range of the shortest qualifying spans starting or ending at each sentence.

    These spans cover every longer qualifying span, so a duplicate passage is matched in full.
    """
    words = texts.words
    bounds = _find_sentence_boundaries(texts)
    sentence_indices = np.arange(len(bounds) - 1)
    threshold_ends = np.maximum(
        sentence_indices + rule.sentences,
        np.searchsorted(bounds, bounds[:-1] + rule.min_words),
    )
    min_ends = np.minimum(
        threshold_ends, np.searchsorted(bounds, bounds[:-1] + rule.long_words)
    )
    text_indices = words.text[bounds[:-1]]
    text_ends = np.searchsorted(bounds, words.bounds[1:])[text_indices]
    # Also pair each start with every end that precedes the next start's earliest qualifying end.
    max_ends = np.minimum(
        np.maximum(np.append(min_ends[1:] - 1, len(sentence_indices)), min_ends),
        text_ends,
    )
    span_counts = np.maximum(max_ends - min_ends + 1, 0)
    span_starts = np.repeat(sentence_indices, span_counts)
    span_ends = arrays.spread(min_ends, span_counts)

    sentence_hashes = arrays.hash_sequences(
        texts.word_hashes, bounds[:-1], np.diff(bounds)
    )
    text_offsets = texts.bounds[text_indices[span_starts]]
    return (
        arrays.hash_sequences(sentence_hashes, span_starts, span_ends - span_starts),
        text_indices[span_starts],
        words.starts[bounds[span_starts]] - text_offsets,
        words.ends[bounds[span_ends] - 1] - text_offsets,
    )


def _sliding_window_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each window of `length` values by repeatedly combining two subwindows, which may overlap."""
    width = 1
    while step := min(width, length - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _rolling_hashes(texts: TextBatch, length: int) -> np.ndarray:
    """Return an order-sensitive hash of each window of `length` words."""
    return _sliding_window_reduce(texts.word_hashes, length, arrays.mix)


def _window_start_indices(texts: TextBatch, length: int) -> np.ndarray:
    """Return the first word index of each window of `length` words that fits within a single text."""
    bounds = texts.words.bounds
    return arrays.spread(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))


def _find_word_windows(texts: TextBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return the hash, text index and byte range of each window of `length` words."""
    words = texts.words
    window_starts = _window_start_indices(texts, length)
    text_indices = words.text[window_starts]
    text_offsets = texts.bounds[text_indices]
    starts = words.starts[window_starts] - text_offsets
    ends = words.ends[window_starts + length - 1] - text_offsets
    return _rolling_hashes(texts, length)[window_starts], text_indices, starts, ends


def _find_anchored_segments(texts: TextBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return each segment's hash, text index, byte range and anchor. Windows within a segment are distinct."""
    hashes, text_indices, starts, ends = _find_word_windows(texts, length)
    ngram_size = max(1, 2 * length // 5)
    window_starts = _window_start_indices(texts, length)
    ngram_hashes = _rolling_hashes(texts, ngram_size)
    anchors = _sliding_window_reduce(ngram_hashes, length - ngram_size + 1, np.minimum)[
        window_starts
    ]
    ends_with_anchor = ngram_hashes[window_starts + length - ngram_size] == anchors
    segment_starts = np.flatnonzero(
        arrays.changes(anchors, text_indices) | ends_with_anchor
    )
    ends = np.maximum.reduceat(ends, segment_starts)
    return (
        np.add.reduceat(hashes, segment_starts),
        text_indices[segment_starts],
        starts[segment_starts],
        ends,
        anchors[segment_starts],
    )


def _find_batch_spans(
    batch: pa.RecordBatch, span_finder: SpanFinder
) -> dict[str, np.ndarray]:
    """Return a batch's spans in corpus order, shifted by `offset`, with in-batch duplicates flagged as `repeated`."""
    batch = in_corpus_order(batch, "offset")
    chunk_results = []
    for rows, chunk in iter_text_chunks(batch["text"]):
        hashes, text_indices, *rest = span_finder(TextBatch(chunk))
        chunk_results.append((hashes, text_indices + rows.start, *rest))
    hashes, text_indices, starts, ends, *anchors = map(
        np.concatenate, zip(*chunk_results, strict=True)
    )
    offsets = batch["offset"].to_numpy()[text_indices]
    spans = {name: batch[name].to_numpy()[text_indices] for name in KEY}
    spans |= {
        "span": hashes.view(np.int64),
        "start": starts + offsets,
        "end": ends + offsets,
    }
    spans["repeated"] = ~arrays.first_occurrence_mask(hashes)
    if anchors:
        spans["anchor"] = anchors[0].view(np.int64)
    return spans


def _salt_hashes(spans: dict[str, np.ndarray], column: str, rows: np.ndarray) -> None:
    """Salt the hashes of `rows` in place to avoid skew, so each batch sends only one row to a hot key."""
    hashes = spans[column].view(np.uint64)
    hashes[rows] = arrays.mix(
        spans["key_hash"][rows].view(np.uint64) ^ hashes[rows], spans["start"][rows]
    )


def _find_duplicate_spans(texts: DataFrame, span_finder: SpanFinder) -> DataFrame:
    """Return the byte ranges of spans that duplicate an earlier span."""

    def emit_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = _find_batch_spans(batch, span_finder)
            _salt_hashes(spans, "span", spans["repeated"])
            yield pa.record_batch(spans)

    return (
        texts.mapInArrow(emit_spans, _SPAN_SCHEMA)
        .withColumn(
            "occurrence", rank().over(Window.partitionBy("span").orderBy(*KEY, "start"))
        )
        .filter("repeated OR occurrence > 1")
        .select(*KEY, "start", "end")
    )


def _find_duplicate_passages(
    texts: DataFrame, length: int, scratch: ScratchTables
) -> DataFrame:
    """Return byte ranges covering exactly the windows that duplicate an earlier window.

    A duplicate segment is removed in full, and only its first occurrence is compared further. Remaining
    segments whose anchor also occurs in a different segment are `contested` and compared window by window.
    """

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = _find_batch_spans(
                batch, partial(_find_anchored_segments, length=length)
            )
            is_duplicate_anchor = ~arrays.first_occurrence_mask(spans["anchor"])
            spans["contested"] = np.isin(
                spans["anchor"],
                spans["anchor"][is_duplicate_anchor & ~spans["repeated"]],
            )
            _salt_hashes(spans, "anchor", is_duplicate_anchor)
            yield pa.record_batch(spans)

    anchor_window = Window.partitionBy("anchor")
    has_anchor_conflict = F.max("contested").over(anchor_window) | (
        F.min("span").over(anchor_window) != F.max("span").over(anchor_window)
    )
    occurrence_rank = rank().over(
        Window.partitionBy("anchor", "span").orderBy(*KEY, "start")
    )
    segments = scratch.store(
        texts.mapInArrow(
            emit_segments, f"{_SPAN_SCHEMA}, anchor long, contested boolean"
        )
        .withColumn("contested", has_anchor_conflict)
        .withColumn("repeated", col("repeated") | (occurrence_rank > 1))
        .filter("repeated OR contested")
        .select(*KEY, "start", "end", "repeated")
    )
    candidate_ranges = (
        segments.filter("NOT repeated")
        .groupBy(*KEY)
        .agg(collect_set(struct("start", "end")).alias("own"))
    )
    excerpt_sql = "named_struct('offset', part.start, 'text', substring(text, part.start + 1, part.end - part.start))"
    excerpts = texts.join(scratch.store(candidate_ranges), KEY).selectExpr(
        *KEY, f"inline(transform(own, part -> {excerpt_sql}))"
    )
    duplicate_windows = scratch.store(
        _find_duplicate_spans(excerpts, partial(_find_word_windows, length=length))
    )
    return segments.filter("repeated").drop("repeated").union(duplicate_windows)


def _join_remaining_parts(parts: list[bytes]) -> bytes:
    """Join a text's remaining parts, separating them with the adjacent whitespace run that has the most newlines."""
    output_parts, whitespace_runs = [], []
    for part in parts:
        if content := part.strip():
            leading, _, trailing = part.partition(content)
            separator = (
                max([*whitespace_runs, leading], key=lambda run: run.count(b"\n"))
                if output_parts
                else b""
            )
            output_parts += [separator, content]
            whitespace_runs = [trailing]
        else:
            whitespace_runs.append(part)
    return b"".join(output_parts)


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove from `text` every qualifying sentence span or passage that also starts earlier in the corpus.

    A sentence ends at a newline, or at a word ending in `.`, `!` or `?`, optionally followed by a closing
    quote or bracket. Spans are matched across the whole corpus by a 64-bit hash of their words.
    Occurrences are ordered by `doc_id` (nulls last), then by position within the text. Adds `removed`,
    the byte ranges (`start`, `end`) removed from the original text, and `sentence_bytes`, the number
    of those bytes that fall in duplicate spans of whole sentences.

    All input rows are returned. Texts without duplicates, including null and empty ones, are unchanged;
    the others are also trimmed and may become empty. Rows with the same id and text are treated as one
    document and get the same result. Different texts with the same id are ordered by hash. Other columns
    pass through unless overwritten by an output column.
    """
    texts = keyed_texts(documents).withColumn("offset", lit(0))
    with ScratchTables(documents.sparkSession) as scratch:
        sentence_spans = _find_duplicate_spans(
            texts, partial(_find_sentence_spans, rule=rule)
        ).withColumn("of_sentences", lit(True))
        ranges = sentence_spans.unionByName(
            _find_duplicate_passages(texts, rule.passage_words, scratch),
            allowMissingColumns=True,
        )
        deduplicated = cut_ranges(
            documents,
            ranges,
            _join_remaining_parts,
            scratch,
            sentence_bytes=expr(_SENTENCE_BYTES_SQL),
        )
    text = coalesce(col("rest").cast("string"), "row.text")
    return flatten_row(
        deduplicated,
        text=text,
        removed=col("removed"),
        sentence_bytes=zeroifnull("sentence_bytes"),
    )
