import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from outskirts.functions.columns import create_small_dataframe
from outskirts.llm import queries
from outskirts.llm.mixing import cyclic_weights, plan_mix, round_rates, apply_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    collect_sorted,
    split_words,
)


def expected_targets(sizes: dict, weights: dict) -> dict:
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        allocations = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if allocations[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, budget = targets | capped, budget - sum(capped.values())


def cyclic_targets(rows) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    return expected_targets(
        sizes, {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    )


def test_sampling_rates_use_exponential_tilting_and_meet_targets(spark, small_limits):
    rng = Random(2)
    counts = {"hot": 600, "big": 300, "mid": 150, "tiny": 5, "unwanted": 20}
    sources = [source for source, n in counts.items() for _ in range(n)]
    rows = [
        (k, "w " * int(rng.lognormvariate(3, 1) + 1), source)
        for k, source in enumerate(sources)
    ]
    weights = {"hot": 1, "big": 3, "mid": 2, "tiny": 2}
    plan = plan_mix(
        make_documents(spark, rows),
        create_small_dataframe(spark, weights.items(), "source string, weight int"),
    ).collect()

    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    targets = expected_targets(
        {s: group[0].source_size for s, group in by_source.items()},
        weights | {"unwanted": 0},
    )
    for source, group in by_source.items():
        assert group[0].target == pytest.approx(targets[source])
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            targets[source], rel=1e-4, abs=0.02
        )
        assert sum(row.copies * row.size for row in group) == pytest.approx(
            targets[source], rel=0.01
        )
        tilts = [math.log(row.rate) / row.size for row in group if 0 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in group
        )
    assert {row.copies for row in by_source["tiny"]} == {3}


def test_rounding_preserves_mean_rates_and_total_size():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 500, 4000)
    rates = np.repeat([0.2, 1.7], 2000)
    copies = round_rates(rates, sizes, rng.random(4000))
    assert abs(copies @ sizes - rates @ sizes) <= 2
    assert copies.reshape(2, -1).mean(1) == pytest.approx([0.2, 1.7], abs=0.1)


def test_edge_case_mix_matches_plan_regardless_of_row_order(odd_docs, request):
    plan_df = plan_mix(odd_docs, cyclic_weights(odd_docs, (1, 2, 3)))
    plan_rows = collect_sorted(plan_df, "doc_id", "source", "size", "copies")
    assert sort_rows(row[:3] for row in plan_rows) == sort_rows(
        (k, s, len(split_words(text))) for k, text, s in EDGE_CASE_ROWS
    )
    assert dict(collect_sorted(plan_df, "source", "target")) == pytest.approx(
        cyclic_targets(EDGE_CASE_ROWS)
    )
    assert all(copies == 0 for _, _, size, copies in plan_rows if size == 0)

    request.getfixturevalue("small_limits")
    shuffled_df = odd_docs.repartition(3)
    mixed_df = apply_mix(
        shuffled_df, plan_mix(shuffled_df, cyclic_weights(shuffled_df, (1, 2, 3)))
    )
    assert mixed_df.columns == odd_docs.columns
    actual = [
        (k, source, len(split_words(text)))
        for k, source, text in collect_sorted(mixed_df, "doc_id", "source", "text")
    ]
    assert sort_rows(actual) == sort_rows(
        row[:3] for row in plan_rows for _ in range(row[3])
    )


def test_empty_input_returns_empty_mix(no_docs):
    assert apply_mix(
        no_docs, plan_mix(no_docs, cyclic_weights(no_docs, (1, 2)))
    ).isEmpty()


def test_corpus_mix_meets_targets_within_tolerance(spark, data_dir, stored):
    targets = cyclic_targets(
        [(doc["doc_id"], doc["text"], doc["source"]) for doc in stored("documents")]
    )
    mix = queries.source_mix(spark, data_dir).collect()
    sampled_sizes = Counter()
    for row in mix:
        sampled_sizes[row.source] += row.taken
        assert row.taken <= 3 * row.size
    assert {row.source: row.target for row in mix} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.02)
