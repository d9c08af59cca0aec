"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``min_leaf_weight`` is the minimum sum of Hessians in a leaf."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_weight: float = 0.25


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees of equal depth, with one row per tree in each array.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. A sample goes to the right child if its value
    for ``feature`` exceeds ``threshold``. Nodes that do not split have an infinite threshold.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, vectorized over samples and trees at each level."""
        num_trees, num_internal_nodes = self.feature.shape
        tree_idx = np.arange(num_trees)
        node_idx = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                features, self.feature[tree_idx, node_idx], axis=1
            )
            node_idx = 2 * node_idx + 1 + (values > self.threshold[tree_idx, node_idx])
        return _sigmoid(
            self.prior + self.leaf[tree_idx, node_idx - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Minimize logistic loss with Newton boosting. A model fit on no samples predicts 0.5."""
    bin_edges = _quantile_bin_edges(features, params.bins)
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    num_leaves = 2**params.depth
    model = BoostedTrees(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        feature=np.zeros((params.trees, num_leaves - 1), np.intp),
        threshold=np.zeros((params.trees, num_leaves - 1)),
        leaf=np.zeros((params.trees, num_leaves)),
    )
    margin = np.full(len(features), model.prior)
    sample_idx = np.arange(len(features))
    for tree_idx in range(params.trees):
        probs = _sigmoid(margin)
        derivatives = (probs - labels, probs * (1 - probs))
        node_idx = np.zeros(len(features), np.intp)
        for num_nodes in 2 ** np.arange(params.depth):
            split_feature, split_bin = _find_best_splits(
                binned, node_idx, num_nodes, derivatives, params
            )
            model.feature[tree_idx, num_nodes - 1 : 2 * num_nodes - 1] = split_feature
            model.threshold[tree_idx, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                split_feature, split_bin
            ]
            node_idx = 2 * node_idx + (
                binned[split_feature[node_idx], sample_idx] > split_bin[node_idx]
            )
        grad_sum, hess_sum = (
            np.bincount(node_idx, values, num_leaves) for values in derivatives
        )
        model.leaf[tree_idx] = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        margin += model.leaf[tree_idx, node_idx]
    return model


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _quantile_bin_edges(features: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of equal-frequency bins for each feature."""
    edges = np.full((features.shape[1], num_bins), np.inf)
    if len(features):
        edges[:, :-1] = np.quantile(
            features, np.arange(1, num_bins) / num_bins, axis=0
        ).T
    return edges


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    num_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left, for each node in a level."""
    num_bins = params.bins
    histogram_idx = node_idx * num_bins + binned

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, values, num_nodes * num_bins).reshape(num_nodes, -1)
            for idx in histogram_idx
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def leaf_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + params.l2)

    left = np.stack([cumulative_histograms(values) for values in derivatives])
    total = left[..., -1:]
    right = total - left
    is_valid = np.minimum(left[1], right[1]) >= params.min_leaf_weight
    gain = np.where(
        is_valid, leaf_score(*left) + leaf_score(*right) - leaf_score(*total), 0
    ).reshape(num_nodes, -1)
    split_feature, split_bin = np.divmod(gain.argmax(axis=1), num_bins)
    return split_feature, np.where(gain.max(axis=1) > 0, split_bin, num_bins - 1)
