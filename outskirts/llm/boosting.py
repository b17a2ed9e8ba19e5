"""Gradient-boosted trees for binary classification, with probabilities calibrated on held-out examples."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_N_BINS = 32
_L2_PENALTY = 1.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored as arrays indexed by [tree, node].

    Node n branches to 2n + 1 if the feature value exceeds its threshold, and to 2n otherwise.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, growing trees level by level from feature histograms."""
        edges = np.stack([_bin_edges(column) for column in examples.T])
        bins = np.stack(
            [
                np.searchsorted(col_edges, column)
                for col_edges, column in zip(edges, examples.T)
            ],
            axis=1,
        )
        features = np.zeros((n_trees, 2**depth), int)
        thresholds = np.zeros((n_trees, 2**depth))
        leaves = np.zeros((n_trees, 2**depth))
        log_odds = np.zeros(len(labels))
        for tree in range(n_trees):
            probs = _sigmoid(log_odds)
            residuals, hessians = labels - probs, probs * (1 - probs)
            node_idx = np.zeros(len(labels), int)
            for n_nodes in 2 ** np.arange(depth):
                feature, split_bin = _best_splits(
                    bins, node_idx, n_nodes, residuals, hessians
                )
                features[tree, n_nodes : 2 * n_nodes] = feature
                thresholds[tree, n_nodes : 2 * n_nodes] = edges[feature, split_bin]
                node_idx = 2 * node_idx + (
                    bins[np.arange(len(labels)), feature[node_idx]]
                    > split_bin[node_idx]
                )
            residual_sums, hessian_sums = (
                np.bincount(node_idx, values, 2**depth)
                for values in (residuals, hessians)
            )
            leaves[tree] = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
            log_odds += leaves[tree, node_idx]
        return cls(features, thresholds, leaves)

    def calibrated(self, examples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated with Platt scaling. The examples must be held out from training."""
        n_pos = labels.sum()
        n_neg = len(labels) - labels.sum()
        targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        inputs = np.stack([self._margins(examples), np.ones(len(labels))])
        coefs = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(coefs @ inputs)
            hessian = inputs * (probs * (1 - probs)) @ inputs.T + 1e-6 * np.eye(2)
            coefs += np.linalg.solve(hessian, inputs @ (targets - probs))
        return replace(self, slope=float(coefs[0]), intercept=float(coefs[1]))

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(examples) + self.intercept)

    def _margins(self, examples: np.ndarray) -> np.ndarray:
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(examples), n_trees), int)
        for _ in range(n_leaves.bit_length() - 1):
            feature_values = np.take_along_axis(
                examples, self.features[trees, nodes], axis=1
            )
            nodes = 2 * nodes + (feature_values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - n_leaves].sum(1)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges: evenly sampled midpoints between distinct values, padded with infinity."""
    distinct = np.unique(column)
    edges = (distinct[1:] + distinct[:-1]) / 2
    if len(edges) >= _N_BINS:
        edges = edges[np.linspace(0, len(edges) - 1, _N_BINS - 1).astype(int)]
    return np.concatenate([edges, np.full(_N_BINS - len(edges), np.inf)])


def _best_splits(
    bins: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as its feature and the left child's last bin."""
    n_features = bins.shape[1]
    histogram_idx = (
        (node_idx[:, None] * n_features + np.arange(n_features)) * _N_BINS + bins
    ).ravel()
    left_residual, left_hessian = (
        np.bincount(
            histogram_idx, values.repeat(n_features), n_nodes * n_features * _N_BINS
        )
        .reshape(n_nodes, n_features, _N_BINS)
        .cumsum(2)
        for values in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_residual**2 / (left_hessian + _L2_PENALTY) + right_residual**2 / (
        right_hessian + _L2_PENALTY
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(1), _N_BINS)
