"""Bin packing within one partition: a best-fit decreasing heuristic and a lower bound on the bin count."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_ROUNDING_ORDERS = range(1, 21)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, assigning items longest first to the fullest bin they fit in."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r of the mask is set while some bin has exactly r units of free space.
    free_space_mask = num_bins = 0
    assignments = []
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        assignments.append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual feasible functions.

    A dual feasible function transforms lengths so that items that fit in a bin still fit, so the
    transformed total also gives a bound. This uses the families from Fekete and Schepers, "New classes
    of fast lower bounds for bin packing problems" (2001): rounding to multiples of 1/k, after mapping
    items below a threshold to zero and items above `capacity - threshold` to a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    full_bins = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    rounded_sizes = (
        np.where(
            (k + 1) * sizes % capacity == 0,
            k * sizes,
            (k + 1) * sizes // capacity * capacity,
        )
        for k in _ROUNDING_ORDERS
    )
    bounds = []
    for weights in (sizes, *rounded_sizes):
        prefix_sums = np.concatenate(([0], np.cumsum(counts * weights)))
        midsize_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        bounds.append((full_bins - (-midsize_totals // weights[capacity])).max())
    return int(max(bounds))
