"""Histogram-based gradient-boosted trees for binary classification (Friedman 2001; Ke et al. 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of complete binary trees of equal depth, stored as arrays with one row per tree.

    Node n routes a sample to node 2n + 2 if its value for ``features[tree, n]`` exceeds ``thresholds[tree, n]``,
    and to node 2n + 1 otherwise. Nodes without a split have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is level by level, vectorized over samples and trees."""
        tree_ids = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(X), len(tree_ids)), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(X, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return sigmoid(
            self.prior + self.leaves[tree_ids, nodes - n_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Each tree samples ``feature_share`` of the features so that no feature dominates."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_weight: float = 0.25
    feature_share: float = 0.4
    seed: int = 0

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Compute quantile bin edges as midpoints between adjacent distinct values, padded with infinity."""
        distinct = np.unique(values)
        quantiles = (
            np.quantile(values, np.arange(1, self.bins) / self.bins, method="lower")
            if len(values)
            else []
        )
        lower = np.setdiff1d(np.searchsorted(distinct, quantiles), len(distinct) - 1)
        return np.append(
            (distinct[lower] + distinct[lower + 1]) / 2,
            np.full(self.bins - len(lower), np.inf),
        )

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and bin (inclusive on the left) for each node in a level.

        Nodes with no positive gain get the last bin, which sends all samples left.
        """
        flat_bins = nodes * self.bins + binned

        def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
            histograms = np.array(
                [
                    np.bincount(indices, weights, n_nodes * self.bins)
                    for indices in flat_bins
                ]
            )
            return (
                histograms.reshape(len(flat_bins), n_nodes, self.bins)
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )

        def score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
            return grad_sum**2 / (hess_sum + self.l2)

        left_grad = cumulative_histograms(gradients)
        left_hess = cumulative_histograms(hessians)
        total_grad = left_grad[:, :, -1:]
        total_hess = left_hess[:, :, -1:]
        gains = score(left_grad, left_hess) + score(
            total_grad - left_grad, total_hess - left_hess
        )
        meets_min_weight = (
            np.minimum(left_hess, total_hess - left_hess) >= self.min_leaf_weight
        )
        gains = np.where(
            meets_min_weight, gains - score(total_grad, total_hess), 0
        ).reshape(n_nodes, -1)
        split_features, split_bins = np.divmod(gains.argmax(axis=1), self.bins)
        return split_features, np.where(
            gains.max(axis=1) > 0, split_bins, self.bins - 1
        )

    def fit(self, X: np.ndarray, y: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble by Newton boosting on the logistic loss. With no training data, it always predicts 0.5."""
        edges = np.array([self._edges(values) for values in X.T])
        binned = np.array(
            [
                np.searchsorted(feature_edges, values)
                for feature_edges, values in zip(edges, X.T)
            ]
        )
        n_internal = (1 << self.depth) - 1
        rng = np.random.default_rng(self.seed)
        ensemble = TreeEnsemble(
            features=np.zeros((self.trees, n_internal), np.intp),
            thresholds=np.zeros((self.trees, n_internal)),
            leaves=np.zeros((self.trees, n_internal + 1)),
            prior=float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))),
        )
        margins = np.full(len(y), ensemble.prior)
        for features, thresholds, leaves in zip(
            ensemble.features, ensemble.thresholds, ensemble.leaves
        ):
            predicted = sigmoid(margins)
            gradients, hessians = predicted - y, predicted * (1 - predicted)
            sampled = rng.permutation(len(edges))[
                : max(1, round(self.feature_share * len(edges)))
            ]
            nodes, sampled_bins = np.zeros(len(y), np.intp), binned[sampled]
            for n_nodes in (1 << level for level in range(self.depth)):
                split_features, split_bins = self._best_splits(
                    sampled_bins, nodes, n_nodes, gradients, hessians
                )
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                features[level], thresholds[level] = (
                    sampled[split_features],
                    edges[sampled[split_features], split_bins],
                )
                nodes = 2 * nodes + (
                    sampled_bins[split_features[nodes], np.arange(len(nodes))]
                    > split_bins[nodes]
                )
            leaf_grad, leaf_hess = (
                np.bincount(nodes, weights, len(leaves))
                for weights in (gradients, hessians)
            )
            leaves[:] = -self.learning_rate * leaf_grad / (leaf_hess + self.l2)
            margins += leaves[nodes]
        return ensemble
