"""Initialization of k-means centres from a small weighted sample.

Each restart is seeded with k-means++ (Arthur and Vassilvitskii, 2007), then refined with Lloyd iterations followed
by Hartigan's single-point reassignments, which escape most of the local optima that Lloyd's algorithm converges to.
"""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 200
# Minimum relative cost reduction required to reassign a point.
_MIN_IMPROVEMENT = 1e-5


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return an (n_points, n_centres) matrix. Identical points get identical rows regardless of their index."""
    return np.stack([np.square(points - centre).sum(1) for centre in centres], axis=1)


def init_centres(
    points: np.ndarray,
    weights: np.ndarray,
    n_centres: int,
    n_init: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the lowest-cost centres from ``n_init`` runs on distinct points, or the points themselves if too few."""
    if len(points) <= n_centres:
        return points
    results = (
        _refine_centres(points, weights, _seed_centres(points, weights, n_centres, rng))
        for _ in range(n_init)
    )
    return min(results, key=lambda result: result[0])[1]


def _seed_centres(
    points: np.ndarray, weights: np.ndarray, n_centres: int, rng: np.random.Generator
) -> np.ndarray:
    centre_indices, sampling_weights = [], weights
    while len(centre_indices) < n_centres and sampling_weights.any():
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(
            points, points[centre_indices]
        ).min(1)
    return points[centre_indices]


def _refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the cost and centres of a local optimum with no empty clusters."""
    distances = squared_distances(points, centres)
    labels = distances.argmin(1)
    best = (weights @ distances.min(1), centres)
    for _ in range(_MAX_ITERATIONS):
        member_weights = (labels == np.arange(len(centres))[:, None]) * weights
        centres = member_weights @ points / member_weights.sum(1, keepdims=True)
        distances = squared_distances(points, centres)
        nearest = distances.argmin(1)
        if not np.bincount(nearest, minlength=len(centres)).all():
            break
        best = weights @ distances.min(1), centres
        if (nearest != labels).any():
            labels = nearest
            continue
        gains = _reassignment_gains(distances, weights, labels, member_weights.sum(1))
        if gains.max() <= _MIN_IMPROVEMENT * best[0]:
            break
        point, cluster = np.unravel_index(gains.argmax(), gains.shape)
        labels[point] = cluster
    return best


def _reassignment_gains(
    distances: np.ndarray, weights: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the cost reduction from reassigning each point to each other cluster.

    Accounts for the shift of both centres. A move that would empty a cluster never has a positive gain.
    """
    assigned_idx = np.arange(len(labels)), labels
    remaining = sizes[labels] - weights
    removal_gain = np.divide(
        sizes[labels] * distances[assigned_idx],
        remaining,
        out=np.zeros(len(labels)),
        where=remaining > 0,
    )
    gains = weights[:, None] * (
        removal_gain[:, None] - distances * sizes / (sizes + weights[:, None])
    )
    gains[assigned_idx] = 0
    return gains
