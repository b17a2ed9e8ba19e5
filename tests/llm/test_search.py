import math
from random import Random

import duckdb
import numpy as np

from outskirts.functions.columns import create_small_dataframe
from outskirts.llm import queries, search
from outskirts.llm.queries_sql import TOP_INNER_PRODUCTS
from outskirts.llm.search import KdTree, quantize, top_inner_products
from tests.llm.corpus import sort_rows, collect_sorted


def brute_force_top_k(vectors, query_vectors, k):
    for query_id, query in query_vectors:
        scores = [
            (sum(a * b for a, b in zip(query, vec)), vec_id)
            for vec_id, vec in vectors
            if vec_id != query_id
        ]
        top_k = sorted(
            (-max(-(2**63) + 1, min(2**63 - 1, score)), vec_id)
            for score, vec_id in scores
        )[:k]
        yield from (
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(top_k, 1)
        )


def test_search_is_exact_across_shards_and_blocks_with_ties(spark, small_limits):
    rng = Random(8)
    rows = [
        (k, [5, 5, 5] if k % 3 == 0 else [rng.randint(-6, 6) for _ in range(3)])
        for k in range(400)
    ]
    vectors = create_small_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")
    result_df = top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), 7)
    assert collect_sorted(result_df) == sort_rows(
        brute_force_top_k(rows, rows[::20], 7)
    )


def test_kd_tree_prunes_leaves_by_bounding_box(monkeypatch):
    monkeypatch.setattr(search, "LEAF_ROWS", 16)
    points = np.random.default_rng(9).integers(-1000, 1000, (4096, 3)).astype(float)
    tree = KdTree(points, np.arange(4096))
    query = np.array([3.0, -2.0, 1.0])
    cost_calls = []
    original_costs = search._costs
    monkeypatch.setattr(
        search, "_costs", lambda *args: cost_calls.append(1) or original_costs(*args)
    )
    assert (
        tree.search(query, 5, -1, (math.inf, 0))
        == sorted(zip(-(points @ query), range(4096)))[:5]
    )
    assert len(cost_calls) < tree.n_leaves / 10
    cost_calls.clear()
    assert tree.search(query, 5, -1, (-(10**6), 0)) == [] and len(cost_calls) == 1


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.26]),
        (0, [1.0, -0.26]),
        (1, [0.0, 0.0]),
        (2, []),
        (3, [2.0]),
        (4, [2.0**40, 1.0]),
    ]
    valid_rows.append((5, [2.0**41, 1.0, 3.0]))
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan, 1.0]),
        (9, [1.0, -math.inf]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = create_small_dataframe(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    vectors = quantize(
        embeddings_df.selectExpr("*", "'extra' AS vector", "'extra' AS score"), 4
    )
    rows = [
        (vec_id, [math.floor(4 * x) for x in embedding])
        for vec_id, embedding in valid_rows
    ]
    assert collect_sorted(top_inner_products(vectors, vectors, 10)) == sort_rows(
        brute_force_top_k(rows, rows[1:], 10)
    )
    assert top_inner_products(vectors.limit(0), vectors, 3).isEmpty()
    assert top_inner_products(vectors, vectors.limit(0), 3).isEmpty()


def test_nearest_vectors_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    assert collect_sorted(queries.nearest_vectors(spark, data_dir)) == sort_rows(
        connection.sql(TOP_INNER_PRODUCTS).fetchall()
    )
