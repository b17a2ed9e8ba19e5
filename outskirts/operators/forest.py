"""Train isolation forests on a DataFrame, persist them as node tables, and score rows.

Each tree is trained on at most 256 rows, so fitting takes one scan (two without a key) that sends a few thousand rows
to each training task, and model size depends only on the number of trees. Scoring is map-only, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from outskirts import storage
from outskirts.errors import InputError
from outskirts.functions.columns import FEATURES, to_matrix
from outskirts.functions.trees import (
    MAX_DEPTH,
    NODE_DEPTH,
    NODE_SLOTS,
    ROWS_PER_TREE,
    PathLengthEvaluator,
    Trees,
    average_path_length,
    draw_samples,
    grow_trees,
)
from outskirts.operators.sampling import draw_pools, oversample_size
from outskirts.settings import DEFAULTS, Settings

SCORE = "anomaly_score"
NODE_SCHEMA = "tree_id bigint, node_no bigint, depth int, feature string, threshold double, n_samples int"
_TREES_PER_BATCH = 25


@dataclass(frozen=True)
class Forest:
    """A fitted isolation forest. ``features`` lists the feature names in feature vector order."""

    features: list[str]
    trees: Trees

    @property
    def n_trees(self) -> int:
        return len(self.trees.feature)

    def path_length(self, features: Column | str = FEATURES) -> Column:
        """Return the mean number of splits needed to isolate each row."""
        evaluator = PathLengthEvaluator(self.trees)
        width = len(self.features)

        @arrow_udf("double")
        def mean_path_length(vectors: pa.Array) -> pa.Array:
            return pa.array(evaluator.mean_lengths(to_matrix(vectors, width)))

        # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
        return mean_path_length.asNondeterministic()(features)

    def score_of(self, path_length: Column) -> Column:
        """Convert a path length to an anomaly score in (0, 1]. Shorter paths (more anomalous rows) score higher."""
        return F.pow(
            2.0, path_length / -float(average_path_length(self.trees.size[0, 1]))
        )

    def length_of(self, score: float) -> float:
        """Convert an anomaly score back to a path length."""
        return float(-np.log2(score) * average_path_length(self.trees.size[0, 1]))

    def score(self, features: Column | str = FEATURES) -> Column:
        return self.score_of(self.path_length(features))

    def between(self, start: int, stop: int) -> Forest:
        return Forest(
            self.features, Trees(*(array[start:stop] for array in self.trees))
        )

    def extended(self, other: Forest) -> Forest:
        return Forest(
            self.features, Trees(*map(np.concatenate, zip(self.trees, other.trees)))
        )

    def to_nodes(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            _build_node_table(self.trees, self.features, 0), NODE_SCHEMA
        )

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame, features: Sequence[str]) -> Forest:
        """Build a forest from a node table. A null feature or threshold marks a leaf; its descendants are ignored."""
        columns = ["tree_id", "node_no", "feature", "threshold", "n_samples"]
        table = nodes_df.select(*columns).toArrow()
        if not len(table):
            raise InputError("a forest needs at least one tree")
        tree_ids, tree_idx = np.unique(table["tree_id"].to_numpy(), return_inverse=True)
        node_idx = table["node_no"].to_numpy()
        if node_idx.min() < 1 or node_idx.max() >= NODE_SLOTS:
            raise InputError(
                f"the root of a tree must be node 1, at most {MAX_DEPTH} steps above every leaf"
            )

        feature_idx = (
            pc.index_in(table["feature"], pa.array(features, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        is_split = pc.and_(
            table["feature"].is_valid(), table["threshold"].is_valid()
        ).to_numpy()
        if (feature_idx[is_split] < 0).any():
            raise InputError(
                "the forest splits on a feature that is not among its features"
            )
        trees = Trees.empty(len(tree_ids))
        trees.feature[tree_idx, node_idx] = np.where(is_split, feature_idx, -1)
        trees.threshold[tree_idx, node_idx] = (
            table["threshold"].fill_null(0.0).to_numpy()
        )
        trees.size[tree_idx, node_idx] = table["n_samples"].to_numpy()
        for node_no in range(2, NODE_SLOTS):
            below_leaf = trees.feature[:, node_no // 2] < 0
            trees.feature[below_leaf, node_no], trees.size[below_leaf, node_no] = -1, 0
        if ((trees.size > 0).sum(1) != 2 * (trees.feature >= 0).sum(1) + 1).any():
            raise InputError("every tree needs a root, and every split two children")
        return cls(list(features), trees)

    def save(self, spark: SparkSession, path: str) -> None:
        save_nodes(self.to_nodes(spark).coalesce(1), self.features, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        metadata = storage.read_json(spark, storage.join(path, "forest.json"))
        if metadata is None:
            raise FileNotFoundError(f"no complete forest at {path}")
        return cls.from_nodes(
            storage.load_table(spark, storage.join(path, "nodes")), metadata["features"]
        )


def save_nodes(nodes_df: DataFrame, features: Sequence[str], path: str) -> DataFrame:
    """Write a node table in the layout ``Forest.load`` expects, and return it reloaded from storage."""
    saved_df = storage.save_table(nodes_df, storage.join(path, "nodes"))
    storage.write_json(
        nodes_df.sparkSession,
        storage.join(path, "forest.json"),
        {"features": list(features)},
    )
    return saved_df


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    n_rows: int,
    settings: Settings = DEFAULTS,
    key: str | None = None,
    first_tree: int = 0,
) -> Forest:
    """Train trees with ``grow_nodes`` and return a forest ready for scoring."""
    return Forest.from_nodes(
        grow_nodes(df, features, n_rows, settings, key, first_tree), features
    )


def fit_forests(
    df: DataFrame,
    features: Sequence[str],
    n_rows: int,
    variants: Sequence[Settings],
    key: str | None = None,
) -> list[Forest]:
    """Fit one forest per settings variant from a shared scan. Each matches the result of ``fit_forest``."""
    offsets = [0, *accumulate(variant.n_trees for variant in variants)]
    batches = [
        batch
        for variant, start in zip(variants, offsets)
        for batch in _plan_tree_batches(variant, 0, id_offset=start)
    ]
    combined = Forest.from_nodes(
        _grow_tree_batches(
            df, list(features), n_rows, batches, key, with_members=False
        ),
        features,
    )
    return [combined.between(start, stop) for start, stop in pairwise(offsets)]


def grow_nodes(
    df: DataFrame,
    features: Sequence[str],
    n_rows: int,
    settings: Settings = DEFAULTS,
    key: str | None = None,
    first_tree: int = 0,
    with_members: bool = False,
) -> DataFrame:
    """Train trees ``first_tree`` up to ``settings.n_trees`` on the ``features`` column and return their node table.

    Each tree depends only on the seed, its index and the set of input rows, so a forest can be extended later.
    ``n_rows`` is the row count of ``df``. ``key`` must be unique; omit it if there is no unique column.
    ``with_members`` adds the keys of the sampled rows that reach each node.
    """
    return _grow_tree_batches(
        df,
        list(features),
        n_rows,
        _plan_tree_batches(settings, first_tree),
        key,
        with_members,
    )


class _TreeBatch(NamedTuple):
    """Trees trained by one task from one sample pool. All are trained, but only the ``wanted`` slice is kept."""

    seed: int
    feature_share: float
    wanted: slice
    first_id: int


def _plan_tree_batches(
    settings: Settings, first_tree: int, id_offset: int = 0
) -> list[_TreeBatch]:
    return [
        _TreeBatch(
            seed=int(np.random.default_rng([settings.seed, start]).integers(2**63)),
            feature_share=settings.feature_share,
            wanted=slice(max(first_tree - start, 0), settings.n_trees - start),
            first_id=id_offset + max(first_tree, start),
        )
        for start in range(
            first_tree - first_tree % _TREES_PER_BATCH,
            settings.n_trees,
            _TREES_PER_BATCH,
        )
    ]


def _grow_tree_batches(
    df: DataFrame,
    features: list[str],
    n_rows: int,
    batches: list[_TreeBatch],
    key: str | None,
    with_members: bool,
) -> DataFrame:
    if n_rows < 2:
        raise InputError(
            f"at least two rows are needed to grow a forest, found {n_rows}"
        )
    sample_rate = min(1.0, oversample_size(_TREES_PER_BATCH * ROWS_PER_TREE) / n_rows)
    pools_df = draw_pools(
        df, n_rows, sample_rate, [batch.seed for batch in batches], key
    )

    def grow_batch(sampled: pa.Table) -> pa.Table:
        batch = batches[sampled["pool_no"][0].as_py()]
        rng = np.random.default_rng(batch.seed)
        sampled = sampled.sort_by("identity")
        pool = np.repeat(
            np.arange(len(sampled)),
            1 + rng.binomial(sampled["n_untried"].to_numpy(), sample_rate),
        )
        samples = pool[draw_samples(len(pool), n_rows, _TREES_PER_BATCH, rng)]
        trees, leaves = grow_trees(
            to_matrix(sampled[FEATURES], len(features)),
            samples,
            batch.feature_share,
            rng,
        )

        nodes = _build_node_table(
            Trees(*(array[batch.wanted] for array in trees)), features, batch.first_id
        )
        if not with_members:
            return nodes
        return nodes.append_column(
            "members",
            _node_member_keys(
                sampled["identity"], samples[batch.wanted], leaves[batch.wanted]
            ),
        )

    members_ddl = (
        f", members array<{pools_df.schema['identity'].dataType.simpleString()}>"
        if with_members
        else ""
    )
    # Training is CPU-bound rather than I/O-bound, so give each pool its own task.
    return (
        pools_df.repartitionById(len(batches), "pool_no")
        .groupBy("pool_no")
        .applyInArrow(grow_batch, NODE_SCHEMA + members_ddl)
    )


def _build_node_table(trees: Trees, features: list[str], first_tree: int) -> pa.Table:
    tree_idx, node_idx = np.nonzero(trees.size)
    is_leaf = trees.feature[tree_idx, node_idx] < 0
    return pa.table(
        {
            "tree_id": tree_idx + first_tree,
            "node_no": node_idx,
            "depth": NODE_DEPTH[node_idx].astype(np.int32),
            "feature": pa.array(features, pa.string()).take(
                pa.array(trees.feature[tree_idx, node_idx], mask=is_leaf)
            ),
            "threshold": pa.array(trees.threshold[tree_idx, node_idx], mask=is_leaf),
            "n_samples": trees.size[tree_idx, node_idx],
        }
    )


def _node_member_keys(
    sorted_keys: pa.ChunkedArray, samples: np.ndarray, leaves: np.ndarray
) -> pa.ListArray:
    """Return the keys of the sampled rows that reach each node, sorted ascending, with nodes in node table order."""
    ancestors = leaves[:, :, None] >> np.arange(MAX_DEPTH + 1)
    tree_idx, sample_idx, _ = visits = np.nonzero(ancestors)
    flat_node_idx = tree_idx * NODE_SLOTS + ancestors[visits]
    row_idx = samples[tree_idx, sample_idx]
    order = np.lexsort((row_idx, flat_node_idx))
    offsets = np.append(
        np.unique(flat_node_idx[order], return_index=True)[1], len(order)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, sorted_keys.combine_chunks().take(row_idx[order])
    )
