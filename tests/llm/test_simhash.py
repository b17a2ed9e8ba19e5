from itertools import product
from random import Random

import numpy as np
import pytest
import xxhash

from outskirts.functions.columns import create_small_dataframe
from outskirts.llm import hamming, queries
from outskirts.llm.components import EDGE_SCHEMA, connected_components
from outskirts.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    ascii_lower,
    generate_text,
    collect_sorted,
    make_documents_with_conflicts,
    split_words,
)


def reference_fingerprint(text):
    tokens = split_words(ascii_lower(text))
    shingles = (
        [tokens[k : k + 3] for k in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def reference_connected_components(nodes, has_edge):
    roots = {}
    for start in sorted(nodes):
        stack = [] if start in roots else [start]
        roots.setdefault(start, start)
        while stack:
            node = stack.pop()
            neighbors = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots |= dict.fromkeys(neighbors, start)
            stack += neighbors
    return roots


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    roots = reference_connected_components(
        {value for _, value in fingerprints}, within_hamming_distance(3)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_doc_ids.setdefault(roots[value], doc_id)
    return sort_rows(
        (doc_id, value, min_doc_ids.get(roots[value])) for doc_id, value in fingerprints
    )


def clustered_fingerprints():
    """Generate a dense cluster, chains with steps around the distance threshold, and many values sharing 32 bits."""
    rng = Random(4)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = {flip_bits(2**63 + 12345, rng.randint(0, 4)) for _ in range(150)}
    fingerprints |= {rng.getrandbits(32) for _ in range(100)}
    for _ in range(20):
        value = rng.getrandbits(64)
        for _ in range(12):
            fingerprints.add(value := flip_bits(value, rng.randint(1, 5)))
    return {value - (value >> 63 << 64) for value in fingerprints}


@pytest.mark.parametrize(("max_distance", "n_parts"), [(3, 4), (3, 2), (4, 3), (0, 2)])
def test_hamming_edge_components_match_brute_force(
    spark, small_limits, monkeypatch, max_distance, n_parts
):
    monkeypatch.setattr(hamming, "part_count", lambda *_: n_parts)
    fingerprints = clustered_fingerprints()
    edges_df = hamming.find_hamming_edges(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        max_distance,
    )
    edges = {frozenset(edge) for edge in edges_df.collect()}
    assert reference_connected_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    ) == reference_connected_components(
        fingerprints, within_hamming_distance(max_distance)
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(5).random((3, 5, 50)).cumsum(1)
    thresholds = hamming.allocate_thresholds(costs)
    assert (thresholds.sum(0) == 3 - 3 + 1).all() and thresholds.min() == -1
    for row, row_thresholds in enumerate(thresholds.T):
        allocations = (
            units for units in product(range(5), repeat=3) if sum(units) == 4
        )
        assert costs[range(3), row_thresholds + 1, row].sum() == pytest.approx(
            min(costs[range(3), u, row].sum() for u in allocations)
        )


def test_partitioning_groups_correlated_bits_and_widens_parts_for_larger_corpora():
    bits = np.random.default_rng(6).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1]
    parts = hamming.partition_correlated_bits(bits.T @ bits / 2000, 4)
    assert sorted(parts[0]) == list(range(0, 64, 4)) and sorted(sum(parts, [])) == list(
        range(64)
    )
    assert [
        hamming.part_count(n_rows, 3) for n_rows in (10**5, 5 * 10**7, 10**10)
    ] == [4, 3, 2]


def test_connected_components_handles_path_and_star_graphs(spark, small_limits):
    path = Random(7).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    expected = {node: -100 for node in range(-99, 100)} | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    assert collect_sorted(
        connected_components(create_small_dataframe(spark, edges, EDGE_SCHEMA))
    ) == sort_rows(expected.items())


def test_edge_case_groups_match_reference(odd_docs, no_docs):
    actual = collect_sorted(
        near_duplicate_groups(odd_docs), "doc_id", "fingerprint", "component_id"
    )
    assert sort_rows(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == expected_groups(EDGE_CASE_ROWS)
    assert drop_near_duplicates(no_docs).isEmpty()


def test_deduplication_keeps_one_row_per_group(spark, small_limits):
    docs = make_documents_with_conflicts(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, generate_text(70_000, 5).upper() + " and a few words more"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id") == sort_rows(
        zip([1, 4, 5, 6, 8, 8, None, -9, 10])
    )


def test_corpus_groups_match_brute_force(spark, data_dir, stored):
    actual = collect_sorted(
        queries.near_duplicates(spark, data_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    expected = expected_groups(
        [(doc["doc_id"], doc["text"]) for doc in stored("documents")]
    )
    assert actual == sort_rows(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )
