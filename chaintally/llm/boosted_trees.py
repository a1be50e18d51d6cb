"""Histogram-based gradient-boosted decision trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `l2` regularizes leaf values, and a split's gain must exceed `min_gain`."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_gain: float = 2.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row, where node i has children 2i+1 and 2i+2.

    A sample goes right if its feature value exceeds the node's threshold. A node that does not split
    has an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorized over rows and trees, one level per step."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        node = np.zeros((len(rows), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree_ids, node])
        return _sigmoid(
            self.prior + self.leaves[tree_ids, node - num_internal_nodes].sum(axis=1)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return `num_bins` upper edges near the quantiles, midway between observed values and padded with infinity."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    if len(midpoints) > num_bins:
        quantiles = np.quantile(
            values, np.arange(1, num_bins + 1) / num_bins, method="lower"
        )
        midpoints = midpoints[np.unique(np.searchsorted(distinct, quantiles))]
    return np.pad(midpoints, (0, num_bins - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    nodes: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    histogram_indices = node * params.bins + binned

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, nodes * params.bins).reshape(nodes, -1)
            for idx in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + params.l2)

    gradients, hessians = map(build_cumulative_histograms, grad_hess)
    totals = gradients[..., -1:], hessians[..., -1:]
    gains = (
        score(gradients, hessians)
        + score(totals[0] - gradients, totals[1] - hessians)
        - score(*totals)
    )
    gains = gains.reshape(nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(
        gains.max(axis=1) > params.min_gain, split_bins, params.bins - 1
    )


def fit(rows: np.ndarray, labels: np.ndarray, params: BoostingParams) -> Forest:
    """Train a forest by minimizing logistic loss with Newton steps, growing each tree level by level.

    With no training rows, the forest always predicts 0.5.
    """
    bin_edges = np.stack([_compute_bin_edges(values, params.bins) for values in rows.T])
    binned = np.stack(
        [
            np.searchsorted(edges, values)
            for edges, values in zip(bin_edges, rows.T, strict=True)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_leaves = 1 << params.depth
    split_shape = (params.trees, num_leaves - 1)
    forest = Forest(
        prior,
        np.zeros(split_shape, np.intp),
        np.zeros(split_shape),
        np.zeros((params.trees, num_leaves)),
    )

    logits = np.full(len(rows), prior)
    row_indices = np.arange(len(rows))
    for tree in range(params.trees):
        predictions = _sigmoid(logits)
        grad_hess = labels - predictions, predictions * (1 - predictions)
        node = np.zeros(len(rows), np.intp)
        for num_nodes in (1 << level for level in range(params.depth)):
            features, split_bins = _find_best_splits(
                binned, node, num_nodes, grad_hess, params
            )
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                features, split_bins
            ]
            node = 2 * node + (binned[features[node], row_indices] > split_bins[node])
        gradients, hessians = (
            np.bincount(node, weights, num_leaves) for weights in grad_hess
        )
        forest.leaves[tree] = params.learning_rate * gradients / (hessians + params.l2)
        logits += forest.leaves[tree, node]
    return forest
