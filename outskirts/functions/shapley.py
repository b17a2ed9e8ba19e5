"""Exact Shapley values of a forest's mean path length.

Uses the path-dependent TreeSHAP value function (Lundberg, Erion and Lee, 2018): a split on an unknown feature
averages its children, weighted by sample count. For a leaf with path length v, let z[j] be the fraction of
samples that pass its splits on feature j, and o[j] whether the row does. By Owen's multilinear
extension (1972), the leaf's contribution to feature i is

    v * (o[i] - z[i]) * integral over t in [0, 1] of the product over j != i of (z[j] + t * (o[j] - z[j])).

A path has at most eight splits, so four-point quadrature is exact and there are only 256 possible decision
patterns. Contributions are precomputed for every pattern, so each row only needs table lookups.
"""

from __future__ import annotations

import numpy as np

from outskirts.functions.trees import (
    MAX_DEPTH,
    NODE_DEPTH,
    NODE_SLOTS,
    Trees,
    average_path_length,
)

_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(MAX_DEPTH // 2)
_POINTS, _WEIGHTS = (_POINTS + 1) / 2, _WEIGHTS / 2
_STEPS = np.arange(MAX_DEPTH)
_STEP_BITS = (1 << _STEPS).astype(np.uint8)
_N_DECISION_PATTERNS = 2**MAX_DEPTH
# o[j] for all eight steps, indexed by the bitmask of failed features.
_STEP_PASS_MATRIX = (
    (np.arange(_N_DECISION_PATTERNS)[:, None] & _STEP_BITS) == 0
).astype(float)
# Blocks are sized to fit in the CPU cache. Leaves up to _SHALLOW_DEPTH share one block.
_BLOCK_ROWS = 128
_BLOCK_ANSWERS = 2048
_SHALLOW_DEPTH = 6
# Fixed-point scale: lookup tables store integer multiples of this unit. Sums are then exact in any order,
# so identical rows get identical values regardless of their position in a batch.
_UNIT = 2.0**-44


def base_value(trees: Trees) -> float:
    """Return the expected path length when no feature is known."""
    leaf_fractions = np.where(trees.feature < 0, trees.size, 0) / trees.size[:, 1:2]
    return float(
        (leaf_fractions * (NODE_DEPTH + average_path_length(trees.size))).sum(1).mean()
    )


def shapley_values(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Compute a Shapley value per row and feature. A row's values sum to its path length minus the base value."""
    n_rows, n_features = rows.shape
    columns = np.ascontiguousarray(rows.T)
    totals = np.zeros(rows.shape)
    for feature, threshold, size in zip(*trees):
        splits = np.flatnonzero(feature >= 0)
        if not len(splits) or not n_rows:
            continue
        paths, table = _contribution_table(feature, size, splits)
        goes_right = np.array(
            [
                columns[f] > split_value
                for f, split_value in zip(feature[splits], threshold[splits].tolist())
            ]
        )
        patterns = np.zeros((len(paths), n_rows), np.uint8)
        for split_idx in np.searchsorted(splits, paths.T[::-1]):
            patterns += patterns
            patterns += goes_right[split_idx].view(np.uint8)

        # On wide data a tree splits on few of the features, so only update those.
        used_features = (
            np.unique(feature[splits]) if n_features > 2 * len(splits) else slice(None)
        )
        step_to_feature = (
            feature[paths].reshape(-1, 1) == np.arange(n_features)[used_features]
        ).astype(float)
        path_offsets = np.arange(len(paths)) * _N_DECISION_PATTERNS
        for start in range(0, n_rows, _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            entries = table.take(patterns[:, block].T + path_offsets, axis=0)
            totals[block, used_features] += (
                entries.reshape(len(entries), -1) @ step_to_feature
            )
    return totals * (_UNIT / len(trees.feature))


def _ancestors(nodes: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Return each node's ancestor at each of ``depths``, or 0 where the node is shallower than that depth."""
    depth_diff = NODE_DEPTH[nodes, None] - depths
    return np.where(depth_diff >= 0, nodes[:, None] >> np.maximum(depth_diff, 0), 0)


def _contribution_table(feature: np.ndarray, size: np.ndarray, splits: np.ndarray):
    """Return a tree's maximal split paths and a lookup table of step contributions by path and decision pattern.

    A leaf's splits are a prefix of some maximal path, so its contributions are added to that path's. A leaf
    at depth k depends only on the first k decisions, so the table starts small and doubles with every level.
    """
    paths = _ancestors(
        splits[(feature[2 * splits] < 0) & (feature[2 * splits + 1] < 0)], _STEPS
    )
    node_to_path = np.zeros(NODE_SLOTS, int)
    node_to_path[paths] = np.arange(len(paths))[:, None]
    leaves = np.flatnonzero((feature < 0) & (size > 0))
    failure_masks, log_ratios, gains, loss = _leaf_terms(feature, size, leaves)

    table = np.zeros((len(paths), 1, MAX_DEPTH))
    start = 0
    for depth in range(_SHALLOW_DEPTH, MAX_DEPTH + 1):
        table = np.concatenate([table] * (2**depth // table.shape[1]), axis=1)
        stop = np.searchsorted(leaves, 2 ** (depth + 1))
        for block_start in range(start, stop, _BLOCK_ANSWERS >> depth):
            block = slice(
                block_start, min(block_start + (_BLOCK_ANSWERS >> depth), stop)
            )
            passes = _STEP_PASS_MATRIX.take(failure_masks[block, : 2**depth], axis=0)
            products = np.exp(passes @ log_ratios[block])
            passes *= products @ gains[block]
            passes -= products @ loss[block]
            for path_idx, contributions in zip(
                node_to_path[leaves[block] // 2].tolist(), passes
            ):
                table[path_idx] += contributions
        start = stop
    return paths, np.rint(table, out=table).reshape(-1, MAX_DEPTH)


def _leaf_terms(feature: np.ndarray, size: np.ndarray, leaves: np.ndarray):
    """Precompute the row-independent terms of the formula. A feature's contribution is attributed to its first step.

    Returns, per leaf: the bitmask of failed features for each decision pattern; the log ratio by which passing
    a feature scales the product at each quadrature point; and the weights that convert the products into the
    gain of a passed feature and the loss of every feature.
    """
    children = _ancestors(leaves, _STEPS + 1)
    parents = children // 2
    same_feature = (feature[parents][:, :, None] == feature[parents][:, None, :]) & (
        children > 0
    )[:, None, :]
    same_feature &= (same_feature.argmax(2) == _STEPS)[:, :, None]

    sample_fractions = size[children] / np.maximum(size[parents], 1)
    z = np.where(same_feature, sample_fractions[:, None, :], 1.0).prod(2)[:, :, None]
    failure_masks = np.zeros((1, len(leaves)), np.uint8)
    for feature_bit, goes_right in zip(
        (_STEP_BITS @ same_feature).T, (children % 2 == 1).T
    ):
        failure_masks = np.concatenate(
            [
                failure_masks | feature_bit * goes_right,
                failure_masks | feature_bit * ~goes_right,
            ]
        )

    pass_factors = z + _POINTS * (1 - z)
    fail_factors = z * (1 - _POINTS)
    path_lengths = NODE_DEPTH[leaves] + average_path_length(size[leaves])
    weights = (path_lengths[:, None] / _UNIT * _WEIGHTS * fail_factors.prod(1))[
        :, None, :
    ]
    loss = np.repeat(weights / (1 - _POINTS), MAX_DEPTH, axis=1)
    gains = weights * (1 - z) / pass_factors + loss
    return (
        failure_masks.T,
        np.log(pass_factors / fail_factors),
        gains.mT.copy(),
        loss.mT.copy(),
    )
