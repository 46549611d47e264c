"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``l2`` regularizes leaves; ``min_leaf_rows`` is the minimum leaf size."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its value for ``features[tree, node]`` exceeds ``thresholds[tree, node]``.
    A node that does not split has an infinite threshold. ``leaves`` and ``bias`` are log odds.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        num_trees, num_internal_nodes = self.features.shape
        tree_idx = np.arange(num_trees)
        sample_idx = np.arange(len(samples))[:, None]
        node_idx = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            goes_right = (
                samples[sample_idx, self.features[tree_idx, node_idx]]
                > self.thresholds[tree_idx, node_idx]
            )
            node_idx = 2 * node_idx + 1 + goes_right
        return _sigmoid(
            self.bias + self.leaves[tree_idx, node_idx - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit trees minimising log loss for ``labels`` in [0, 1]. With no samples, they predict 0.5."""
    num_internal_nodes = 2**params.depth - 1
    forest = BoostedTrees(
        features=np.zeros((params.trees, num_internal_nodes), np.int64),
        thresholds=np.full((params.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
        bias=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
    )
    if not len(samples):
        return forest
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T, strict=True)]
    )
    log_odds = np.full(len(samples), forest.bias)
    for tree_idx in range(params.trees):
        probability = _sigmoid(log_odds)
        gradient, hessian = labels - probability, probability * (1 - probability)
        node_idx = np.zeros(len(samples), np.int64)
        for level in range(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node_idx, 2**level, gradient, hessian, params
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree_idx, level_slice] = feature
            forest.thresholds[tree_idx, level_slice] = bin_edges[feature, split_bin]
            node_idx = 2 * node_idx + (
                binned[feature[node_idx], np.arange(len(samples))] > split_bin[node_idx]
            )
        leaf_sums = (
            np.bincount(node_idx, values, num_internal_nodes + 1)
            for values in (gradient, hessian)
        )
        forest.leaves[tree_idx] = (
            params.learning_rate * next(leaf_sums) / (next(leaf_sums) + params.l2)
        )
        log_odds += forest.leaves[tree_idx, node_idx]
    return forest


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, midway from each quantile to the next value. The last is infinite."""
    distinct_values = np.append(np.unique(values).astype(np.float64), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="inverted_cdf"
    )
    indices = np.searchsorted(distinct_values, quantiles)
    return (distinct_values[indices] + distinct_values[indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""
    histogram_idx = node_idx * params.bins + binned

    def compute_split_sums(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, num_nodes * params.bins)
            for indices in histogram_idx
        ]
        left = (
            np.reshape(histograms, (-1, num_nodes, params.bins))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.array([left, left[..., -1:] - left])

    score = (
        compute_split_sums(gradient) ** 2 / (compute_split_sums(hessian) + params.l2)
    ).sum(axis=0)
    is_valid_split = (compute_split_sums(None) >= params.min_leaf_rows).all(axis=0)
    gain = np.where(is_valid_split, score - score[..., -1:], 0).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins)
    return feature, np.where(
        gain.max(axis=1) > params.min_gain, split_bin, params.bins - 1
    )
