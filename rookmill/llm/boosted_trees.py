"""Histogram-based gradient-boosted trees for binary classification.

Every tree is a perfect binary tree, so the children of node ``n`` are ``2n + 1`` and ``2n + 2``,
and the ensemble is stored in three dense arrays. Inference is vectorised across all rows and trees,
one level at a time.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``feature_share`` is the fraction of features sampled per tree."""

    trees: int = 120
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    l2: float = 1.0
    feature_share: float = 0.4
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """An ensemble stored as (tree, node) arrays. Values above a node's threshold go right."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of the feature matrix."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(X), len(tree_ids)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(X, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    X: np.ndarray, y: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit with logistic loss on labels in [0, 1]. Empty input gives a model that predicts 0.5."""
    num_internal_nodes = 2**params.depth - 1
    forest = Forest(
        bias=float(np.log((y.sum() + 0.5) / ((1 - y).sum() + 0.5))),
        features=np.zeros((params.trees, num_internal_nodes), np.intp),
        thresholds=np.full((params.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
    )
    if not len(X):
        return forest

    bin_edges = np.array([_compute_bin_edges(values, params.bins) for values in X.T])
    binned = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, X.T)]
    )
    margins = np.full(len(X), forest.bias)
    rng = np.random.default_rng(params.seed)
    for tree in range(params.trees):
        sampled_features = rng.permutation(len(bin_edges))[
            : int(np.ceil(params.feature_share * len(bin_edges)))
        ]
        predicted = _sigmoid(margins)
        gradients, hessians = predicted - y, predicted * (1 - predicted)
        node_idx = np.zeros(len(X), np.intp)
        for level in range(params.depth):
            hist_indices = binned[sampled_features] + node_idx * params.bins
            best_idx, split_bin = _find_best_splits(
                hist_indices, gradients, hessians, 2**level, params
            )
            feature = sampled_features[best_idx]
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, nodes] = feature
            forest.thresholds[tree, nodes] = bin_edges[feature, split_bin]
            node_idx = 2 * node_idx + (
                binned[feature[node_idx], np.arange(len(X))] > split_bin[node_idx]
            )
        grad_sum, hess_sum = (
            np.bincount(node_idx, v, num_internal_nodes + 1)
            for v in (gradients, hessians)
        )
        forest.leaves[tree] = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        margins += forest.leaves[tree, node_idx]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper edges of quantile bins, at the midpoints between adjacent distinct values."""
    distinct = np.append(np.unique(values).astype(float), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    lower_idx = np.searchsorted(distinct, quantiles)
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _find_best_splits(
    hist_indices: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    num_nodes: int,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level.

    ``hist_indices`` holds each row's flattened (node, bin) index per feature. Splitting at the last
    bin sends all rows left with zero gain, so it is chosen when no split reduces the loss.
    """
    num_bins = params.bins

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, num_nodes * num_bins).reshape(num_nodes, num_bins)
            for idx in hist_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_grad = build_cumulative_histograms(gradients)
    left_hess = build_cumulative_histograms(hessians)
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    split_scores = left_grad**2 / (left_hess + params.l2) + right_grad**2 / (
        right_hess + params.l2
    )
    return np.divmod(split_scores.reshape(num_nodes, -1).argmax(axis=1), num_bins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
