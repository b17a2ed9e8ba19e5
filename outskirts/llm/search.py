"""Exact top-k search by inner product, with one KD-tree per shard of the vectors."""

from __future__ import annotations

import heapq
import math
from bisect import insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from outskirts.storage import discard, materialize

# Each task holds one shard of vectors and one block of queries in memory.
SHARD_ROWS = 8192
BLOCK_ROWS = 8192
LEAF_ROWS = 128
# Each wave searches about this many times as many shards as all previous waves combined.
_WAVE_GROWTH = 16
_INT64_MAX = 2**63 - 1
_MATCH_SCHEMA = pa.schema(
    {"query_no": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` element-wise as floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or the embedding is null, or if any component is null or not finite.
    """
    is_valid = (
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    vector = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings.filter(is_valid).selectExpr("bigint(vec_id) AS vec_id", vector)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of ``quantize``. A query never matches its own id, and ties go to the smaller
    id. Queries are deduplicated, while duplicate vectors each match separately. Shorter vectors are zero-padded,
    and scores that overflow 64 bits are clamped. Other columns are ignored. The result is empty if either input
    is empty.

    Shards are searched in waves of increasing size. Each query's current k-th best match is the cutoff for the next
    wave, which prunes the trees from the root and limits the output to about k rows per doubling of the data.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    row_id = monotonically_increasing_id()
    vectors = materialize(
        vectors.select("vec_id", "vector", xxhash64(row_id).alias("draw"))
    )
    queries = materialize(
        queries.selectExpr("vec_id AS query_id", "vector")
        .distinct()
        .withColumn("query_no", row_id)
    )
    n_shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    n_blocks = max(1, math.ceil(queries.count() / BLOCK_ROWS))
    shards = vectors.selectExpr(
        "vec_id",
        "vector",
        f"pmod(draw, {n_shards}) AS shard",
        f"explode(sequence(0L, {n_blocks - 1}L)) AS block",
    )
    blocks = queries.withColumn("block", pmod(xxhash64("query_no"), lit(n_blocks)))
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy(desc("score"), "vec_id")
    )

    top_k = vectors.sparkSession.createDataFrame(
        _MATCH_SCHEMA.empty_table()
    ).withColumn("rank", lit(0))
    n_searched = 0
    while n_searched < n_shards:
        last_shard = min(n_searched * _WAVE_GROWTH, n_shards - 1)
        cutoffs = top_k.filter(col("rank") == k).selectExpr(
            "query_no", "score AS bar_score", "vec_id AS bar_id"
        )
        wave_queries = blocks.join(cutoffs, "query_no", "left")
        wave_queries = wave_queries.withColumn(
            "shard", expr(f"explode(sequence({n_searched}L, {last_shard}L))")
        )
        wave_shards = shards.filter(
            col("shard").between(n_searched, last_shard)
        ).groupBy("shard", "block")
        matches = wave_shards.cogroup(
            wave_queries.groupBy("shard", "block")
        ).applyInArrow(
            partial(_search_shard, k=k), "query_no bigint, vec_id bigint, score bigint"
        )
        ranked = top_k.drop("rank").unionByName(matches).withColumn("rank", rank)
        previous_top_k = top_k
        top_k = materialize(ranked.filter(col("rank") <= k))
        discard(previous_top_k)
        n_searched = last_shard + 1
    discard(vectors)
    return top_k.join(queries, "query_no").select("query_id", "rank", "vec_id", "score")


def _search_shard(shard: pa.Table, block: pa.Table, *, k: int) -> pa.Table:
    if not len(shard) or not len(block):
        return _MATCH_SCHEMA.empty_table()
    points, queries = _to_matrices(shard["vector"], block["vector"])
    tree = KdTree(points, shard["vec_id"].to_numpy())
    matches = []
    for query, query_row in zip(queries, block.drop_columns("vector").to_pylist()):
        cutoff = (
            (math.inf, 0)
            if query_row["bar_id"] is None
            else (-query_row["bar_score"], query_row["bar_id"])
        )
        for cost, vec_id in tree.search(query, k, query_row["query_id"], cutoff):
            matches.append(
                {
                    "query_no": query_row["query_no"],
                    "vec_id": vec_id,
                    "score": -int(cost),
                }
            )
    return pa.Table.from_pylist(matches, _MATCH_SCHEMA)


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad integer vector columns into equal-width matrices, of dtype float if products are exact, else object."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in arrays]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = [np.zeros((len(vectors), width), np.int64) for vectors in arrays]
    for matrix, vectors, row_lengths in zip(matrices, arrays, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = vectors.flatten().to_numpy()
    score_bound = width * math.prod(
        max(int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    return [
        matrix.astype(float if score_bound < 2**53 else object) for matrix in matrices
    ]


class KdTree:
    """A balanced KD-tree split at the median of each node's widest dimension. Node n has children 2n and 2n + 1."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.n_leaves = 1 << ((len(points) - 1) // LEAF_ROWS).bit_length()
        self.boxes = np.zeros((2 * self.n_leaves, 2 * points.shape[1]), points.dtype)
        self.first_ids = [0] * (2 * self.n_leaves)
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        stack = [(1, np.argsort(ids))]
        while stack:
            node, rows = stack.pop()
            node_points = points[rows]
            low, high = node_points.min(0), node_points.max(0)
            self.boxes[node], self.first_ids[node] = np.concatenate([low, high]), int(
                ids[rows].min()
            )
            if node >= self.n_leaves:
                self.leaves[node] = node_points, ids[rows]
            else:
                rows = rows[
                    np.argsort(node_points[:, np.argmax(high - low)], kind="stable")
                ]
                stack += [
                    (2 * node, rows[: len(rows) // 2]),
                    (2 * node + 1, rows[len(rows) // 2 :]),
                ]

    def search(
        self, query: np.ndarray, k: int, exclude_id: int, cutoff: tuple
    ) -> list[tuple]:
        """Return the ``k`` smallest (-score, id) pairs below ``cutoff``, skipping ``exclude_id``.

        A node's scores are bounded by the corner of its bounding box that lies furthest along the query. Nodes are
        visited best-first by that bound, until no remaining node can improve on the k-th match.
        """
        bounds = _costs(
            self.boxes, np.concatenate([np.minimum(query, 0), np.maximum(query, 0)])
        ).tolist()
        top_k: list[tuple] = []
        frontier = [((bounds[1], self.first_ids[1]), 1)]
        while frontier and frontier[0][0] < cutoff:
            _, node = heapq.heappop(frontier)
            if node < self.n_leaves:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(
                        frontier, ((bounds[child], self.first_ids[child]), child)
                    )
                continue
            points, ids = self.leaves[node]
            costs = _costs(points, query)
            is_candidate = costs <= cutoff[0]
            for match in sorted(
                zip(costs[is_candidate].tolist(), ids[is_candidate].tolist())
            ):
                if match >= cutoff:
                    break
                if match[1] != exclude_id:
                    insort(top_k, match)
                    del top_k[k:]
                    cutoff = top_k[-1] if len(top_k) == k else cutoff
        return top_k


def _costs(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    costs = -(points @ query)
    return costs.clip(-_INT64_MAX, _INT64_MAX) if costs.dtype == object else costs
