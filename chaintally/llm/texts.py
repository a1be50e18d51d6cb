"""Pack texts into a single byte array for vectorized word splitting and hashing with NumPy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chaintally.llm import arrays

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NEWLINE = ord("\n")
# Sized so that a chunk's temporary arrays roughly fit in the CPU cache.
CHUNK_BYTES = 1 << 16

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordOffsets(NamedTuple):
    """The byte range and text index of each word. `bounds` holds each text's offset into these arrays."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    bounds: np.ndarray


class TextBatch:
    """UTF-8 texts concatenated in `data`, each followed by a newline."""

    def __init__(self, texts: Sequence[bytes]):
        # Pad the buffer so that an eight-byte read can start at any offset.
        buffer = b"\n".join([*texts, bytes(7)])
        self.data = np.frombuffer(buffer, np.uint8, len(buffer) - 7)
        self.octets = np.ndarray(len(self.data), "<u8", buffer, strides=(1,))
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self.bounds = arrays.offsets(self.sizes + 1)

    def __len__(self) -> int:
        return len(self.sizes)

    @cached_property
    def words(self) -> WordOffsets:
        """The word offsets of all texts, in order."""
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        bounds = np.searchsorted(starts, self.bounds)
        return WordOffsets(
            starts, ends, np.repeat(np.arange(len(self)), np.diff(bounds)), bounds
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_ranges(self.words.starts, self.words.ends)

    @cached_property
    def line_ends(self) -> np.ndarray:
        """The byte offsets of all newlines, including the separators between texts."""
        return np.flatnonzero(self.data == NEWLINE)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty byte range by summing the hashes of its eight-byte blocks."""
        hashes = self._hash_reads(starts, ends)
        multi_block_indices = np.flatnonzero(ends - starts > 8)
        starts = starts[multi_block_indices] + 8
        ends = ends[multi_block_indices]
        block_counts = (ends - starts + 7) >> 3
        tail_hashes = self._hash_reads(
            np.repeat(starts, block_counts) + 8 * arrays.steps(block_counts),
            np.repeat(ends, block_counts),
        )
        hashes[multi_block_indices] += np.add.reduceat(
            tail_hashes, arrays.offsets(block_counts)[:-1]
        )
        return hashes

    def _hash_reads(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining = ends - starts
        return arrays.mix(
            self.octets[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip"),
            remaining,
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def totals(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count each text's occurrences in `text_indices`, or sum their `weights` if given."""
        return np.bincount(text_indices, weights, len(self)).astype(np.int64)

    def count_bytes(self, byte_lookup: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match a lookup table from `build_byte_lookup`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_lookup.take(self.data)), self.bounds)
        )


def build_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def iter_text_chunks(column: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Split a non-null binary column into chunks of about `CHUNK_BYTES`, keeping each text intact."""
    chunk_ids = (
        np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    for start, end in pairwise(
        [*np.flatnonzero(arrays.changes(chunk_ids)).tolist(), len(column)]
    ):
        yield slice(start, end), column[start:end].to_pylist()
