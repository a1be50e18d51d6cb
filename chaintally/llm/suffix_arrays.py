"""Compute longest previous factors from a suffix array, following Crochemore and Ilie (2008)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chaintally.llm import arrays

MIN_DEPTH = 8


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each value, or -1 if there is none.

    Values must be distinct and non-negative. Uses vectorized binary lifting over a sparse table of range minima.
    """
    sparse_table = [np.concatenate(([-1], values), dtype=values.dtype)]
    for level in range(len(values).bit_length() - 1):
        prev_minima, step = sparse_table[-1], 1 << level
        sparse_table.append(
            np.concatenate(
                (
                    prev_minima[:step],
                    np.minimum(prev_minima[step:], prev_minima[:-step]),
                )
            )
        )
    positions = np.arange(len(values))
    for level, minima in reversed(list(enumerate(sparse_table))):
        positions -= (minima.take(positions) > values) * (1 << level)
    return positions - 1


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length for corresponding rows of two byte matrices."""
    mismatches = left != right
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        (first_mismatch == 0) & ~mismatches[:, 0], left.shape[1], first_mismatch
    )


def _build_suffix_array(suffixes: np.ndarray) -> np.ndarray:
    """Return row indices in lexicographic order, sorting by leading bits and breaking ties on the full row."""
    index_bits = len(suffixes).bit_length()
    prefixes = suffixes[:, :MIN_DEPTH].copy().view(">u8").ravel() >> index_bits
    order = (
        np.sort(prefixes << index_bits | np.arange(len(suffixes), dtype=np.uint64))
        & ((1 << index_bits) - 1)
    ).astype(np.int32)
    rows = suffixes.take(order, axis=0)
    is_group_start = arrays.changes(prefixes[order])
    group_ids = np.cumsum(is_group_start)
    needs_full_sort = np.zeros(len(rows) + 1, bool)
    needs_full_sort[
        group_ids[1:][
            ~is_group_start[1:]
            & (_common_prefix_lengths(rows[1:], rows[:-1]) < rows.shape[1])
        ]
    ] = True
    ties = np.flatnonzero(needs_full_sort[group_ids])
    order[ties] = order[ties][
        np.argsort(rows[ties].view(f"V{rows.shape[1]}").ravel(), kind="stable")
    ]
    return order


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """For each suffix of `data` at `starts`, return its maximum LCP length with any suffix listed before it.

    Suffixes are sorted and compared on their first `depth` bytes. Each must be at least that long, and
    `depth` must be at least `MIN_DEPTH`. Among all earlier suffixes, the best match is the nearest one
    on either side in the suffix array.
    """
    suffixes = sliding_window_view(data, depth)[starts]
    suffix_array = _build_suffix_array(suffixes)
    factors = np.zeros(len(starts), np.int64)
    for positions in (suffix_array, suffix_array[::-1].copy()):
        nearest = previous_smaller(positions)
        candidates = np.flatnonzero((nearest >= 0) & (factors.take(positions) < depth))
        current = positions.take(candidates)
        previous = positions.take(nearest.take(candidates))
        lcp_lengths = _common_prefix_lengths(
            suffixes.take(current, axis=0), suffixes.take(previous, axis=0)
        )
        factors[current] = np.maximum(factors.take(current), lcp_lengths)
    return factors
