"""Connected components by alternating star steps (Kiveris et al., 2014), with union-find inside each task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from outskirts.llm.rows import join_salted_lookup
from outskirts.storage import discard, materialize

EDGE_SCHEMA = "node bigint, root bigint"
# Approximate limit on the edges a task buffers before running union-find.
MAX_HELD_LINKS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of a (``node``, ``root``) edge list to the smallest node in its component.

    The smallest node has no row of its own. Each iteration is materialized to shared storage, and the number
    of iterations is logarithmic in the number of nodes.
    """
    edges = materialize(_small_star(edges))
    while not _has_converged(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        discard(previous_edges)
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Run the small-star step: connect each node and all of its roots to the smallest of them."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= MAX_HELD_LINKS:
                yield _contract_partition(buffer)
                buffer = []
        if buffer:
            yield _contract_partition(buffer)

    return (
        edges.select("node", "root")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_edges, EDGE_SCHEMA)
    )


def _contract_partition(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("node", "root") for batch in batches]
    )
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    return build_star_edges(
        nodes, union_roots(np.arange(len(nodes)), *node_idx.reshape(2, -1))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Run the large-star step: replace each root that has roots of its own with the smallest of those."""
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("above")
    )
    child_counts = edges.groupBy("root").agg(count("*").alias("n_rows"))
    return join_salted_lookup(edges, min_roots, "root", child_counts).selectExpr(
        "node", "coalesce(above, root) AS root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node with a root has exactly one and is not itself a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_root) AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each (``left``, ``right``) pair and return the updated roots.

    ``roots`` maps each index to the smallest index in its component.
    """
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root. ``roots`` holds indices into the sorted ``nodes``."""
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})
