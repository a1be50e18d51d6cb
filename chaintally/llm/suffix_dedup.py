"""Deduplicate long substrings across the corpus with partitioned suffix arrays, keeping the first occurrence.

A *window* is the first `length` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash of its
shorter substrings. Identical windows have the same anchor, so the suffix array can be partitioned by
anchor without losing matches. Adjacent windows usually share an anchor and are shuffled together as one
*segment* of text. A segment whose anchor occurs only once cannot match, so its bytes are not shuffled.
Hashes only route segments: duplicates are always confirmed on the bytes, using longest previous factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, collect_set, count, struct, xxhash64

from chaintally.llm import arrays
from chaintally.llm.cuts import cut_ranges
from chaintally.llm.frames import (
    KEY,
    KEY_SCHEMA,
    in_corpus_order,
    keyed_texts,
    flatten_row,
    utf8,
)
from chaintally.llm.suffix_arrays import MIN_DEPTH, longest_previous_factors
from chaintally.llm.texts import TextBatch, iter_text_chunks
from chaintally.scratch import ScratchTables

_MAX_SEGMENT_WINDOWS = 128
_SEGMENTS_PER_BLOCK = 256
_LOCATION_SCHEMA = f"{KEY_SCHEMA}, start long, windows long"
_SEGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, anchor long, data binary"


def _compute_anchors(texts: TextBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and the hash of its last n-gram. N-grams are about a third of the window length."""
    hashes = arrays.mix(texts.octets.copy())
    ngram_size = texts.octets.itemsize
    while 5 * ngram_size <= length:
        hashes = (
            hashes[:-ngram_size] ^ hashes[:-ngram_size] >> 29
        ) * arrays.GOLDEN_RATIO_64 + hashes[ngram_size:]
        ngram_size = 2 * ngram_size
    anchors = hashes
    width = 1
    ngrams_per_window = length - ngram_size + 1
    while step := min(width, ngrams_per_window - width):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step
    return anchors, hashes[ngrams_per_window - 1 :]


def _find_anchored_segments(texts: TextBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start, window count and anchor, and whether the anchor repeats within it."""
    anchors, last_ngram_hashes = _compute_anchors(texts, length)
    anchor_changed = arrays.changes(anchors)
    repeat_positions = np.flatnonzero(~anchor_changed & (last_ngram_hashes == anchors))
    window_ends = texts.bounds[:-1] + np.maximum(texts.sizes - length + 1, 0)
    boundaries = np.sort(
        np.concatenate((np.flatnonzero(anchor_changed), texts.bounds, window_ends))
    )
    in_bounds = boundaries[:-1] < window_ends[texts.owners(boundaries[:-1])]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]

    split_counts = -((starts - ends) // _MAX_SEGMENT_WINDOWS)
    starts = np.repeat(starts, split_counts) + _MAX_SEGMENT_WINDOWS * arrays.steps(
        split_counts
    )
    ends = np.minimum(np.repeat(ends, split_counts), starts + _MAX_SEGMENT_WINDOWS)
    text_indices = texts.owners(starts)
    has_repeated_anchor = np.searchsorted(repeat_positions, ends) > np.searchsorted(
        repeat_positions, starts, "right"
    )
    return (
        text_indices,
        starts - texts.bounds[text_indices],
        ends - starts,
        anchors[starts],
        has_repeated_anchor,
    )


def _emit_segment_metadata(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the metadata of each document's segments, without their bytes.

    Only the first segment per anchor in a batch gets a `salt` of 0 and is grouped with those from other
    batches. Segments that share an anchor within a batch are already known to be `shared`.
    """
    for batch in map(in_corpus_order, batches):
        chunk_results = []
        for rows, chunk in iter_text_chunks(batch["text"]):
            text_indices, *rest = _find_anchored_segments(TextBatch(chunk), length)
            chunk_results.append((text_indices + rows.start, *rest))
        text_indices, starts, window_counts, anchors, has_repeated_anchor = map(
            np.concatenate, zip(*chunk_results, strict=True)
        )
        keys = {name: batch[name].to_numpy()[text_indices] for name in KEY}
        yield pa.record_batch(
            {
                **keys,
                "start": starts,
                "windows": window_counts,
                "anchor": anchors.view(np.int64),
                "salt": np.where(
                    arrays.first_occurrence_mask(anchors), 0, keys["key_hash"]
                ),
                "shared": has_repeated_anchor | (arrays.occurrences(anchors) > 1),
            }
        )


def _fetch_segment_bytes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Explode each document's `stretches` column into one row per segment, with its bytes in `data`."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            segment_lists = batch["stretches"][rows]
            text_indices = np.repeat(
                np.arange(len(texts)), segment_lists.value_lengths()
            )
            starts, window_counts, anchors = (
                field.to_numpy() for field in segment_lists.flatten().flatten()
            )
            locations = zip(
                text_indices.tolist(),
                starts.tolist(),
                (starts + window_counts + length - 1).tolist(),
                strict=True,
            )
            data = pa.array(
                [texts[text_index][start:end] for text_index, start, end in locations],
                pa.binary(),
            )
            keys = {name: batch[name][rows].take(text_indices) for name in KEY}
            yield pa.record_batch(
                {
                    **keys,
                    "start": starts,
                    "windows": window_counts,
                    "anchor": anchors,
                    "data": data,
                }
            )


def _find_candidate_segments(
    texts: DataFrame, length: int, scratch: ScratchTables
) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus, with their bytes."""
    schema = f"{_LOCATION_SCHEMA}, anchor long, salt long, shared boolean"
    candidates = scratch.store(
        texts.mapInArrow(partial(_emit_segment_metadata, length=length), schema)
        .withColumn("batches", count("*").over(Window.partitionBy("anchor", "salt")))
        .filter("shared OR batches > 1")
        .groupBy(*KEY)
        .agg(collect_set(struct("start", "windows", "anchor")).alias("stretches"))
    )
    return scratch.store(
        texts.join(candidates, KEY).mapInArrow(
            partial(_fetch_segment_bytes, length=length), _SEGMENT_SCHEMA
        )
    )


class _SuffixArrayBlock:
    """A suffix array over a block of segments, used to flag windows that duplicate an earlier window."""

    def __init__(self, segments: pa.RecordBatch, length: int):
        self.stretches = in_corpus_order(segments, "start")
        window_counts = self.stretches["windows"].to_numpy()
        self.owners = np.repeat(np.arange(len(window_counts)), window_counts)
        self.steps = arrays.steps(window_counts)
        self.data = b"".join(self.stretches["data"].to_pylist())
        self.positions = (
            arrays.offsets(window_counts + length - 1)[self.owners] + self.steps
        )
        factors = longest_previous_factors(
            np.frombuffer(self.data, np.uint8), self.positions, length
        )
        self.matched = factors >= length

    def places(
        self, run_starts: np.ndarray, window_counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the document key, start offset and window count columns for the given runs of windows."""
        columns = {
            name: self.stretches[name].to_numpy()[self.owners[run_starts]]
            for name in (*KEY, "start")
        }
        return columns | {
            "start": columns["start"] + self.steps[run_starts],
            "windows": window_counts,
        }

    def matches(self) -> pa.RecordBatch:
        """Return the runs of windows that duplicate an earlier window."""
        run_starts = np.flatnonzero(arrays.changes(self.owners, self.matched))
        window_counts = np.diff(run_starts, append=len(self.matched))
        return pa.record_batch(self.places(run_starts, window_counts)).filter(
            self.matched[run_starts]
        )

    def originals(self, anchor: int) -> pa.RecordBatch:
        """Return the segments with this anchor that contain the first occurrence of a window."""
        has_first_occurrence = (
            np.bincount(self.owners[~self.matched], minlength=len(self.stretches)) > 0
        )
        return self.stretches.filter(
            has_first_occurrence & (self.stretches["anchor"].to_numpy() == anchor)
        )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )


def _deduplicate_locally(
    batches: Iterator[pa.RecordBatch], length: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches within each block of `rows` segments, then one row with `data` per unmatched window."""
    for segments in _slice_batches(batches, rows):
        block = _SuffixArrayBlock(segments, length)
        matches = block.matches()
        yield matches.append_column("data", pa.nulls(len(matches), pa.binary()))
        unmatched = np.flatnonzero(~block.matched)
        data = pa.array(
            [
                block.data[offset : offset + length]
                for offset in block.positions[unmatched].tolist()
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {**block.places(unmatched, np.ones_like(unmatched)), "data": data}
        )


def _find_matches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches among segments sorted by anchor and corpus order.

    When an anchor spans multiple blocks, only segments containing first occurrences are carried over.
    Each block buffers at least as many new segments as were carried over, which keeps the work linear.
    """
    buffer, carryover_count = [], 0
    for segments in _slice_batches(batches, _SEGMENTS_PER_BLOCK):
        buffer.append(segments)
        if sum(map(len, buffer)) >= 2 * carryover_count:
            block = _SuffixArrayBlock(pa.concat_batches(buffer), length)
            yield block.matches()
            buffer = [block.originals(segments["anchor"][-1].as_py())]
            carryover_count = len(buffer[0])
    if len(buffer) > 1:
        yield _SuffixArrayBlock(pa.concat_batches(buffer), length).matches()


def _find_duplicate_ranges(
    texts: DataFrame, length: int, skew_threshold: int, scratch: ScratchTables
) -> DataFrame:
    """Return the byte ranges of all windows that duplicate an earlier window."""
    segments = _find_candidate_segments(texts, length, scratch)
    hot_anchors = scratch.store(
        segments.groupBy("anchor")
        .count()
        .filter(col("count") > skew_threshold)
        .select("anchor")
    )
    locally_deduplicated = scratch.store(
        segments.join(hot_anchors, "anchor", "semi")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_deduplicate_locally, length=length, rows=skew_threshold),
            f"{_LOCATION_SCHEMA}, data binary",
        )
    )
    unmatched_windows = locally_deduplicated.filter("data IS NOT NULL").withColumn(
        "anchor", xxhash64("data")
    )
    return (
        segments.join(hot_anchors, "anchor", "anti")
        .unionByName(unmatched_windows)
        .repartition("anchor")
        .sortWithinPartitions("anchor", *KEY, "start")
        .mapInArrow(partial(_find_matches, length=length), _LOCATION_SCHEMA)
        .union(locally_deduplicated.filter("data IS NULL").drop("data"))
        .select(
            *KEY, "start", (col("start") + col("windows") + length - 1).alias("end")
        )
    )


def remove_repeated_substrings(
    documents: DataFrame, length: int = 100, skew_threshold: int = 4096
) -> DataFrame:
    """Remove every byte of `text` covered by a `length`-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id` (nulls last), then by position within the text. Substrings may
    overlap, never span documents, and are matched against the original input. Adds `removed`, the merged
    byte ranges (`start`, `end`), and `kept`, the remaining bytes. `kept` is binary because a removal can
    split a multibyte character.

    To limit skew, an anchor with more than `skew_threshold` segments, such as one in a boilerplate line,
    is split: each task first deduplicates its own rows, then the remaining windows are repartitioned
    individually.

    All input rows are returned, and null text is treated as empty. Rows with the same id and text are
    treated as one document and get the same result. Different texts with the same id are ordered by hash.
    Other columns pass through unless overwritten by an output column of the same name.
    """
    if length < MIN_DEPTH:
        raise ValueError(f"length must be at least {MIN_DEPTH}")
    with ScratchTables(documents.sparkSession) as scratch:
        ranges = _find_duplicate_ranges(
            keyed_texts(documents), length, skew_threshold, scratch
        )
        deduplicated = cut_ranges(documents, ranges, b"".join, scratch)
    return flatten_row(
        deduplicated, kept=coalesce("rest", utf8("row.text")), removed=col("removed")
    )
