"""NumPy helpers for hashing and vectorized range operations."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray, tags: np.ndarray | None = None) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, optionally salted with integer `tags`."""
    if tags is not None:
        values = values + tags.astype(np.uint64) * GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def steps(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(length)` for each length."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges into a flat array of indices."""
    return np.repeat(starts, lengths) + steps(lengths)


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute an order-sensitive hash of each non-empty range of `hashes`."""
    positions = steps(lengths)
    return np.add.reduceat(
        mix(hashes[np.repeat(starts, lengths) + positions], positions),
        offsets(lengths)[:-1],
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges. `starts` must be sorted and non-empty."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return (
        starts[np.concatenate(([0], gaps + 1))],
        max_ends[np.concatenate((gaps, [-1]))],
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each distinct value."""
    order = np.argsort(values)
    is_first = np.zeros(len(values), bool)
    is_first[np.minimum.reduceat(order, np.flatnonzero(changes(values[order])))] = True
    return is_first


def occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
