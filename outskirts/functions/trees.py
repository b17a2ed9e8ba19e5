"""Isolation trees as NumPy arrays: training on a sample and computing path lengths.

Implements Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008).
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

MAX_DEPTH = 8
ROWS_PER_TREE = 2**MAX_DEPTH
NODE_SLOTS = 2 * ROWS_PER_TREE
NODE_DEPTH = np.array(
    [max(node_id.bit_length() - 1, 0) for node_id in range(NODE_SLOTS)]
)

_WORD_BITS = 64
_ALL_ROWS_MASK = np.uint64(2**_WORD_BITS - 1)
# Small enough for a block's bitmaps to fit in the CPU cache.
_BLOCK_ROWS = 1024


class Trees(NamedTuple):
    """Arrays indexed by (tree, node number). The root is node 1; node k has children 2k and 2k + 1.

    ``feature`` is -1 wherever there is no split, and ``size`` is 0 wherever there is no node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    size: np.ndarray

    @classmethod
    def empty(cls, n_trees: int) -> Trees:
        shape = (n_trees, NODE_SLOTS)
        return cls(
            np.full(shape, -1, np.int32), np.zeros(shape), np.zeros(shape, np.int32)
        )


def average_path_length(size) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``size`` rows."""
    m = np.maximum(size, 2).astype(float)
    estimate = 2 * (np.log(m - 1) + np.euler_gamma) - 2 * (m - 1) / m
    return np.where(np.greater(size, 2), estimate, np.equal(size, 2))


def features_per_tree(n_features: int, feature_fraction: float) -> int:
    return max(1, math.floor(Fraction(str(feature_fraction)) * n_features))


def draw_samples(
    pool_size: int, n_rows: int, n_trees: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each tree's sample as indices into a pool drawn uniformly from a table of ``n_rows`` rows.

    Every tree draws row numbers from the whole table, and each distinct number is then mapped to
    a random pool row. Samples therefore overlap exactly as if each tree had sampled the table directly.
    """
    if n_rows <= ROWS_PER_TREE:
        return np.tile(np.arange(n_rows), (n_trees, 1))
    row_ids = np.stack(
        [rng.choice(n_rows, ROWS_PER_TREE, replace=False) for _ in range(n_trees)]
    )
    unique_ids, inverse = np.unique(row_ids, return_inverse=True)
    return rng.choice(pool_size, len(unique_ids), replace=False)[inverse].reshape(
        row_ids.shape
    )


def grow_trees(
    pool: np.ndarray,
    samples: np.ndarray,
    feature_fraction: float,
    rng: np.random.Generator,
) -> tuple[Trees, np.ndarray]:
    """Grow one tree per row of ``samples``, building all trees level by level.

    Returns the trees and the leaf assigned to each sampled row.
    """
    n_trees, sample_size = samples.shape
    n_features = pool.shape[1]
    feature_subsets = rng.permuted(
        np.tile(np.arange(n_features, dtype=np.int32), (n_trees, 1)), axis=1
    )
    feature_subsets = feature_subsets[
        :, : features_per_tree(n_features, feature_fraction)
    ]

    trees = Trees.empty(n_trees)
    trees.size[:, 1] = sample_size
    feature, threshold, size = (array.reshape(-1) for array in trees)
    row_offsets = samples.reshape(-1) * n_features
    flat_pool = pool.reshape(-1)
    row_nodes = np.repeat(np.arange(n_trees) * NODE_SLOTS + 1, sample_size)
    active_rows = np.arange(len(row_nodes))

    for _ in range(math.ceil(math.log2(sample_size))):
        active_rows = active_rows[size[row_nodes[active_rows]] > 1]
        _choose_splits(
            trees,
            flat_pool,
            row_offsets[active_rows],
            row_nodes[active_rows],
            feature_subsets,
            rng,
        )
        active_rows = active_rows[feature[row_nodes[active_rows]] >= 0]
        parent = row_nodes[active_rows]
        goes_right = (
            flat_pool[row_offsets[active_rows] + feature[parent]] > threshold[parent]
        )
        row_nodes[active_rows] = child = (
            parent + (parent & (NODE_SLOTS - 1)) + goes_right
        )
        size += np.bincount(child, minlength=len(size)).astype(np.int32)
    return trees, (row_nodes % NODE_SLOTS).reshape(samples.shape)


def _choose_splits(
    trees, flat_pool, row_offsets, row_nodes, feature_subsets, rng
) -> None:
    """Split each node on the first non-constant feature, trying its tree's features in random order."""
    is_active = np.zeros(trees.size.size, bool)
    is_active[row_nodes] = True
    nodes = np.flatnonzero(is_active)
    node_to_idx = np.empty(len(is_active), np.intp)
    node_to_idx[nodes] = np.arange(len(nodes))
    row_node_idx = node_to_idx[row_nodes]
    remaining_features = feature_subsets[nodes // NODE_SLOTS]

    for n_remaining in range(feature_subsets.shape[1], 0, -1):
        if not len(nodes):
            return
        candidate_idx = np.arange(len(nodes)), rng.integers(
            n_remaining, size=len(nodes)
        )
        candidate_features = remaining_features[candidate_idx]
        remaining_features[candidate_idx] = remaining_features[:, n_remaining - 1]

        values = flat_pool[row_offsets + candidate_features[row_node_idx]]
        low = np.full(len(nodes), np.inf)
        high = np.full(len(nodes), -np.inf)
        np.minimum.at(low, row_node_idx, values)
        np.maximum.at(high, row_node_idx, values)
        fraction = rng.random(len(nodes))
        threshold = low * (1 - fraction) + high * fraction
        threshold = np.where((low <= threshold) & (threshold < high), threshold, low)

        is_constant = low == high
        trees.feature.flat[nodes[~is_constant]] = candidate_features[~is_constant]
        trees.threshold.flat[nodes[~is_constant]] = threshold[~is_constant]
        retry_rows = np.flatnonzero(is_constant[row_node_idx])
        row_offsets = row_offsets[retry_rows]
        row_node_idx = (np.cumsum(is_constant) - 1)[row_node_idx[retry_rows]]
        nodes = nodes[is_constant]
        remaining_features = remaining_features[is_constant]


class PathLengthEvaluator:
    """Computes each row's mean path length in a forest, processing 64 rows per machine word.

    Keeps a bitmap of the rows that reach each node instead of traversing each tree row by row.
    """

    def __init__(self, trees: Trees):
        n_trees = len(trees.feature)
        tree, node = np.nonzero(trees.feature >= 0)
        order = np.lexsort((trees.threshold[tree, node], trees.feature[tree, node]))
        split_idx = np.argsort(order)
        used_features, starts = np.unique(
            trees.feature[tree, node][order], return_index=True
        )
        self.n_splits = len(order)
        self.cuts = list(
            zip(
                used_features,
                starts,
                np.split(trees.threshold[tree, node][order], starts[1:]),
            )
        )

        # A level's bitmaps are stored as all its left children, then all its right children.
        bitmap_idx = np.zeros(trees.feature.shape, np.intp)
        self.levels = []
        for depth in range(MAX_DEPTH):
            at_depth = NODE_DEPTH[node] == depth
            if not at_depth.any():
                break
            t, k = tree[at_depth], node[at_depth]
            self.levels.append(
                (
                    bitmap_idx[t, k],
                    split_idx[at_depth],
                    *np.unique(t, return_index=True),
                )
            )
            bitmap_idx[t, 2 * k], bitmap_idx[t, 2 * k + 1] = np.arange(
                2 * len(t)
            ).reshape(2, -1)

        # Rows always branch left below their leaf, so propagate its path length down to the last level.
        lengths = NODE_DEPTH + average_path_length(trees.size)
        for depth in range(1, MAX_DEPTH + 1):
            k = np.arange(2**depth, 2 ** (depth + 1))
            lengths[:, k] = np.where(
                trees.size[:, k] > 0, lengths[:, k], lengths[:, k // 2]
            )
        width = 2 ** len(self.levels)
        self.lengths = lengths[:, width : 2 * width].reshape(-1)
        self.first_length = np.arange(n_trees)[:, None] * width

    def mean_lengths(self, rows: np.ndarray) -> np.ndarray:
        result = np.empty(len(rows))
        for start in range(0, len(rows), _BLOCK_ROWS):
            block = rows[start : start + _BLOCK_ROWS]
            paths = self._routes(self._left_turns(block))
            result[start : start + len(block)] = self.lengths.take(
                self.first_length + paths
            ).mean(0)[: len(block)]
        return result

    def _left_turns(self, rows: np.ndarray) -> np.ndarray:
        """Return a bitmap per split of the rows at or below its threshold.

        For each feature, a row's bit is set at the first threshold it does not exceed. A cumulative sum
        propagates the bit to larger thresholds, and all bits are cleared after the feature's last split.
        """
        word, bit = np.divmod(np.arange(len(rows)), _WORD_BITS)
        row_masks = np.uint64(1) << bit.astype(np.uint64)
        deltas = np.zeros((self.n_splits + 1, word[-1] + 1), np.uint64)
        word_masks = np.add.reduceat(row_masks, np.arange(0, len(rows), _WORD_BITS))
        for feature, start, thresholds in self.cuts:
            first_split = start + np.searchsorted(thresholds, rows[:, feature])
            np.add.at(
                deltas.reshape(-1), first_split * deltas.shape[1] + word, row_masks
            )
            deltas[start + len(thresholds)] -= word_masks
        return np.cumsum(deltas, axis=0, out=deltas)

    def _routes(self, left_bitmaps: np.ndarray) -> np.ndarray:
        """Return the decision path for each tree and row, encoded in a byte with one bit per level."""
        n_trees = len(self.first_length)
        n_words = left_bitmaps.shape[1]
        paths = np.zeros((n_trees, n_words * _WORD_BITS), np.uint8)
        level_bitmaps = np.full((1, n_words), _ALL_ROWS_MASK)
        for bitmap_idx, split_idx, tree, first_split in self.levels:
            parent = level_bitmaps.take(bitmap_idx, axis=0)
            left = parent & left_bitmaps.take(split_idx, axis=0)
            right = parent ^ left
            level_bitmaps = np.concatenate([left, right])
            goes_right = np.zeros((n_trees, n_words), "<u8")
            goes_right[tree] = np.bitwise_or.reduceat(right, first_split)
            paths += paths
            paths += np.unpackbits(goes_right.view(np.uint8), axis=1, bitorder="little")
        return paths
