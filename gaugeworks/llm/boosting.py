"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    l2: float = 2.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node ``i`` has children ``2i+1`` and ``2i+2``. A node that does not split has an infinite
    threshold and routes all samples to its left child.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Traversal is vectorized over samples and trees."""
        n_trees, n_splits = self.features.shape
        sample_idx = np.arange(len(samples))[:, None]
        tree_idx = np.arange(n_trees)
        node_idx = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            goes_right = (
                samples[sample_idx, self.features[tree_idx, node_idx]]
                > self.thresholds[tree_idx, node_idx]
            )
            node_idx = 2 * node_idx + 1 + goes_right
        return _sigmoid(
            self.base + self.leaves[tree_idx, node_idx - n_splits].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit an ensemble by minimizing logistic loss with Newton steps. Empty input predicts 0.5."""
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.array([np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)])
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), base_margin)
    trees = []
    for _ in range(params.trees):
        probs = _sigmoid(margins)
        gradient, hessian = probs - labels, probs * (1 - probs)
        features, split_bins, leaf_idx = _grow_tree(binned, gradient, hessian, params)
        grad_sum, hess_sum = (
            np.bincount(leaf_idx, weights, 1 << params.depth)
            for weights in (gradient, hessian)
        )
        leaf_values = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        margins += leaf_values[leaf_idx]
        trees.append((features, bin_edges[features, split_bins], leaf_values))
    return BoostedTrees(base_margin, *map(np.array, zip(*trees)))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges midway between each quantile and the next distinct value.

    Unused edges are set to infinity.
    """
    edges = np.full(n_bins, np.inf)
    if len(values):
        distinct = np.append(np.unique(values), np.inf)
        quantiles = np.unique(
            np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        )
        edges[: len(quantiles)] = (
            quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]
        ) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Return each node's split feature, each node's split bin (the last bin routed left), and each
    sample's leaf index.
    """
    node_idx = np.zeros(len(gradient), np.intp)
    features, split_bins = [], []
    for level in range(params.depth):
        gains = [
            _compute_split_gains(
                node_idx, bin_idx, gradient, hessian, 1 << level, params
            )
            for bin_idx in binned
        ]
        gains = np.concatenate(gains, axis=1)
        best_feature, best_bin = np.divmod(gains.argmax(axis=1), params.bins)
        best_bin[gains.max(axis=1) <= 0] = params.bins - 1
        node_idx = 2 * node_idx + (
            binned[best_feature[node_idx], np.arange(len(node_idx))]
            > best_bin[node_idx]
        )
        features.append(best_feature)
        split_bins.append(best_bin)
    return np.concatenate(features), np.concatenate(split_bins), node_idx


def _compute_split_gains(
    node_idx: np.ndarray,
    bin_idx: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    n_nodes: int,
    params: BoostingParams,
) -> np.ndarray:
    """Compute the gain of splitting each node after each bin, using one feature's histograms."""
    flat_idx = node_idx * params.bins + bin_idx
    histograms = [
        np.bincount(flat_idx, weights, n_nodes * params.bins)
        for weights in (gradient, hessian, None)
    ]
    left = np.reshape(histograms, (3, n_nodes, params.bins)).cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        stats[0] ** 2 / (stats[1] + params.l2) for stats in (left, right, parent)
    )
    has_min_rows = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    return np.where(has_min_rows, left_score + right_score - parent_score, 0)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
