"""Tests for isolation forest fitting, anomaly flagging, SHAP explanations and PCA projection on Spark."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr

from outskirts.errors import InputError
from outskirts.operators import evaluation, sampling
from outskirts.operators.explain import (
    approx_feature_importance,
    explain,
    explain_anomalies,
    top_anomalies_per_group,
)
from outskirts.operators.flags import Flagged, flag_anomalies, sweep_contamination
from outskirts.operators.forest import Forest, fit_forest, fit_forests
from outskirts.operators.group_forests import score_within_groups
from outskirts.operators.moments import Moments
from outskirts.operators.preparation import prepare_features
from outskirts.operators.projection import (
    explained_variance_per_group,
    compute_principal_axes,
)
from outskirts.operators.weekly_forests import score_by_previous_week
from outskirts.plans.model import fit_model
from outskirts.settings import Settings
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    collect_column,
    get_query_plan,
    collect_rows,
    count_shuffled_rows,
    make_table,
    to_pandas,
)

FEATURE_NAMES = ["x", "y", "z"]
NODES_SCHEMA = (
    "tree_id bigint, node_no bigint, feature string, threshold double, n_samples int"
)
FEW_TREES = Settings(n_trees=30)


def make_feature_table(spark, matrix, partitions: int = 3):
    return make_table(
        spark,
        "id bigint, features array<double>",
        enumerate(np.asarray(matrix, float).tolist()),
        partitions,
    )


def scores(spark, values):
    return make_table(spark, "id bigint, anomaly_score double", enumerate(values))


def trees_equal(a: Forest, b: Forest) -> bool:
    return all(np.array_equal(left, right) for left, right in zip(a.trees, b.trees))


@pytest.fixture(scope="module")
def cloud():
    return np.random.default_rng(0).random((9000, 3))


@pytest.fixture(scope="module")
def forest(spark, cloud):
    return fit_forest(
        make_feature_table(spark, cloud), FEATURE_NAMES, len(cloud), FEW_TREES, "id"
    )


def test_injected_outliers_are_flagged_with_correct_top_feature(spark, cloud):
    points = cloud[:1000].copy()
    points[np.arange(9), np.arange(9) % 3] = 50 + np.arange(9)
    df = make_table(
        spark,
        "id bigint, x double, y double, z double",
        ((k, *p) for k, p in enumerate(points.tolist())),
    )
    model, flagged = fit_model(prepare_features(df, key="id"), key="id")
    result = to_pandas(explain_anomalies(flagged, model.forest), "id")
    assert len(result) == 1000 and result["is_anomaly"].sum() == 50
    assert set(result.nlargest(9, "anomaly_score")["id"]) == set(range(9))
    assert list(result["top_feature"][:9]) == FEATURE_NAMES * 3


@pytest.mark.parametrize("key", ["id", None])
def test_forest_is_independent_of_row_order_and_partitioning(spark, cloud, key):
    df = make_feature_table(spark, np.concatenate([cloud, cloud[:2000]]))
    baseline = fit_forest(df, FEATURE_NAMES, 11_000, FEW_TREES, key)
    assert trees_equal(
        baseline,
        fit_forest(
            df.orderBy(desc("id")).repartition(7), FEATURE_NAMES, 11_000, FEW_TREES, key
        ),
    )
    assert not trees_equal(
        baseline,
        fit_forest(df, FEATURE_NAMES, 11_000, Settings(n_trees=30, seed=43), key),
    )


def test_extended_forest_matches_full_fit(spark, cloud, forest):
    df = make_feature_table(spark, cloud)
    settings = Settings(n_trees=60)
    extension = fit_forest(df, FEATURE_NAMES, len(cloud), settings, "id", first_tree=30)
    assert trees_equal(
        forest.extended(extension),
        fit_forest(df, FEATURE_NAMES, len(cloud), settings, "id"),
    )


def test_batch_fit_matches_individual_fits(spark, cloud, forest):
    df = make_feature_table(spark, cloud)
    settings = Settings(n_trees=7, seed=1, feature_share=0.5)
    first, second = fit_forests(
        df, FEATURE_NAMES, len(cloud), [settings, FEW_TREES], "id"
    )
    assert trees_equal(
        first, fit_forest(df, FEATURE_NAMES, len(cloud), settings, "id")
    ) and trees_equal(second, forest)


def test_duplicate_rows_are_sampled_uniformly(spark):
    df = spark.range(0, 90_000, 1, 4).selectExpr(
        "array(double(id % 3 = 0)) AS features"
    )
    n_sampled_duplicates = fit_forest(df, ["x"], 90_000).trees.size[:, 3]
    assert n_sampled_duplicates.mean() == pytest.approx(256 / 3, abs=2)
    assert n_sampled_duplicates.std() == pytest.approx(np.sqrt(256 * 2 / 9), rel=0.2)


def test_keyless_sampling_limits_shuffle_without_missing_duplicates(
    spark, any_size, monkeypatch
):
    # A third of the rows are unique, a third are in groups of 60 duplicates, and a third in groups of 60,000.
    value_expr = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -(id DIV 180) ELSE 0.5 + id DIV 180000 END"
    df = spark.range(0, 1_800_000, 1, 4).selectExpr(
        f"array(double({value_expr})) AS features"
    )
    rate = 1e-4
    assert (
        count_shuffled_rows(
            sampling._find_candidate_hashes(
                df.selectExpr("xxhash64(features) AS identity"), rate, [1, 2]
            )
        )
        < 36_000
    )
    sampled = sampling.draw_pools(df, 1_800_000, rate, [1, 2], key=None).toArrow()
    assert {1, 60, 60_000} <= set(sampled["n_copies"].to_pylist())
    monkeypatch.setattr(sampling, "_VOICES", 10**9)
    assert_same_rows(
        sampled, sampling.draw_pools(df, 1_800_000, rate, [1, 2], key=None)
    )


@pytest.mark.parametrize("n_seeds", [1, 8])
def test_keyless_candidate_search_computes_features_once_per_row(spark, n_seeds):
    hashed_df = (
        spark.range(1000)
        .selectExpr("array(sqrt(id)) AS features")
        .selectExpr("xxhash64(features) AS identity")
    )
    assert (
        get_query_plan(
            sampling._find_candidate_hashes(hashed_df, 0.01, range(n_seeds))
        ).count("SQRT(")
        == 1
    )


def test_batch_fit_supports_large_forests(spark, cloud):
    variants = [Settings(n_trees=2001, seed=seed) for seed in range(5)]
    assert [
        forest.n_trees
        for forest in fit_forests(
            make_feature_table(spark, cloud[:3]), FEATURE_NAMES, 3, variants, "id"
        )
    ] == [2001] * 5


def test_identical_rows_score_one_half(spark):
    df = make_feature_table(spark, [[1, 2, 3]] * 5)
    forest = fit_forest(df, FEATURE_NAMES, 5, FEW_TREES)
    explained_df = explain(df.withColumn("score", forest.score()), forest)
    assert_same_rows(
        explained_df.select("score", "top_feature", "top_shap_value"),
        [(0.5, "x", 0.0)] * 5,
    )


def test_forest_save_load_round_trip(spark, forest, tmp_path):
    forest.save(spark, str(tmp_path))
    assert trees_equal(Forest.load(spark, str(tmp_path)), forest)


def test_node_without_threshold_is_leaf(spark):
    nodes = [
        (7, 1, "x", 0.5, 4),
        (7, 2, "y", None, 3),
        (7, 3, None, None, 1),
        (7, 4, None, None, 1),
        (7, 5, None, None, 2),
    ]
    forest = Forest.from_nodes(make_table(spark, NODES_SCHEMA, nodes), FEATURE_NAMES)
    path_lengths_df = make_feature_table(spark, [[0, 0, 0], [1, 0, 0]]).select(
        "id", forest.path_length().alias("x")
    )
    assert collect_column(path_lengths_df) == pytest.approx(
        [1 + brute_force.average_path_length(3), 1]
    )


@pytest.mark.parametrize(
    "nodes",
    [
        [],
        [(0, 1, "x", 1.0, 2), (0, 2, None, None, 1)],
        [(0, 1, "w", 1.0, 2)],
        [(0, 2, None, None, 1)],
        [(0, 512, None, None, 1)],
    ],
)
def test_rejects_invalid_node_tables(spark, nodes):
    with pytest.raises(InputError):
        Forest.from_nodes(make_table(spark, NODES_SCHEMA, nodes), FEATURE_NAMES)


def test_scoring_and_shap_run_once_without_shuffle(spark, forest):
    df = spark.range(10).selectExpr("array(id / 1, id / 2, id / 3) AS features")
    plan = get_query_plan(
        explain(
            Flagged(df.withColumn("anomaly_score", forest.score()), 0.5).rows,
            forest,
            col("is_anomaly") == 1,
        )
    )
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert plan.count("mean_path_length(") == 1 and plan.count("shapley(") == 1


@pytest.mark.parametrize(
    "values, cutoff, n_flagged",
    [
        (np.arange(1, 21) / 100, 0.1905, 1),
        ([0.4] * 30, 0.4, 0),
        (np.arange(61) / 100, 0.57, 3),
        ([0.7], 0.7, 0),
        ([], None, 0),
    ],
)
def test_only_scores_strictly_above_the_cutoff_are_flagged(
    spark, values, cutoff, n_flagged
):
    flagged = flag_anomalies(scores(spark, values))
    assert flagged.cutoff == pytest.approx(cutoff)
    assert (
        sum(collect_column(flagged.rows, "is_anomaly"))
        == flagged.anomalies.count()
        == n_flagged
    )


def test_sweep_includes_contamination_rates_with_no_anomalies(spark):
    df = scores(spark, [0.1] * 8 + [0.9] * 3).withColumn("g", expr("nullif(id, 10)"))
    assert_same_rows(
        sweep_contamination(df, [0.1, 0.5], "g"), [(0.1, 0.9, 0, 0), (0.5, 0.1, 3, 2)]
    )


def test_shap_ties_resolve_to_first_feature(spark):
    nodes = [
        (tree_id, node_no, *node)
        for tree_id, name in enumerate("zy")
        for node_no, node in {
            1: (name, 0.0, 9),
            2: (None, None, 8),
            3: (None, None, 1),
        }.items()
    ]
    explained_df = explain(
        make_feature_table(spark, [[1, 1, 1], [0, 0, 0]]),
        Forest.from_nodes(make_table(spark, NODES_SCHEMA, nodes), FEATURE_NAMES),
        col("id") == 0,
    )
    assert collect_column(explained_df, "top_feature") == ["y", None]
    assert (
        collect_column(explained_df, "top_shap_value")[0]
        == -collect_column(explained_df, "shap_values")[0][1]
        > 0
    )


def test_top_anomalies_applies_group_limit_before_shuffle(spark, forest):
    df = make_feature_table(spark, np.zeros((9, 3))).selectExpr(
        "*", "nullif(id % 2, 1) AS g", "if(id = 8, 0.9D, 0.8D) AS anomaly_score"
    )
    top_anomalies_df = top_anomalies_per_group(
        Flagged(df.union(df), 0.5), forest, "g", "id", 2
    )
    assert "WindowGroupLimit" in get_query_plan(top_anomalies_df)
    assert_same_rows(
        top_anomalies_df.select("g", "place", "id"),
        [(0, 1, 8), (0, 2, 0), (None, 1, 1), (None, 2, 3)],
    )


def test_approx_feature_importance_handles_one_third_duplicate_rows(
    spark, cloud, forest
):
    matrix = np.concatenate(
        [cloud, cloud[:, ::-1], np.tile([9.0, 0.5, 0.5], (9000, 1))]
    )
    exact = (
        brute_force.Forest.from_nodes(to_pandas(forest.to_nodes(spark)))
        .shapley(pd.DataFrame(matrix, columns=FEATURE_NAMES))
        .abs()
        .mean()
    )
    estimate = to_pandas(
        approx_feature_importance(make_feature_table(spark, matrix), forest), "feature"
    )
    np.testing.assert_allclose(
        estimate["mean_abs_shap"], exact, atol=0.05 * exact.max()
    )


def test_chunked_group_scoring_matches_unchunked(spark, cloud, request):
    group_expr = """CASE WHEN id < 1500 THEN 'hot' WHEN id < 1800 THEN NULL WHEN id = 1800 THEN 'lone'
                    WHEN id < 1803 THEN 'pair' ELSE 'small' END"""
    df = make_feature_table(spark, cloud[:1850]).withColumn("g", expr(group_expr))
    settings = Settings(n_trees=3)
    unchunked = score_within_groups(df, "id", "g", 3, settings).toArrow()
    assert sorted(collect_rows(unchunked))[1800:1802] == [
        (1800, "lone", 1, None, None, 0),
        (1801, "pair", 2, 0.5, 0.5, 0),
    ]
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        score_within_groups(df.repartition(5), "id", "g", 3, settings),
        unchunked,
        tolerance=0,
    )


def test_each_week_is_scored_with_previous_week_model(spark, cloud, any_size):
    monday = datetime(2024, 11, 4)
    sunday_night_offset = timedelta(days=6, hours=23, minutes=59)
    weeks = [
        (0, cloud[:300]),
        (1, cloud[:300]),
        (2, cloud[:200] + 5),
        (3, cloud[:1]),
        (4, cloud[:5]),
        (6, cloud[:5]),
    ]
    readings = [
        (monday + timedelta(weeks=week) + k % 2 * sunday_night_offset, x)
        for week, xs in weeks
        for k, x in enumerate(xs.tolist())
    ]
    df = make_table(
        spark,
        "id bigint, at timestamp_ntz, features array<double>",
        ((k, *row) for k, row in enumerate(readings)),
    )
    result = score_by_previous_week(df, "id", "at", 3, FEW_TREES)
    first, unchanged, shifted, single_row, after_single_row, after_gap = (
        week for _, week in to_pandas(result, "id").groupby("week_start")
    )
    assert set(first["week_start"]) == {date(2024, 11, 4)}
    assert [
        set(week["n_fit_rows"])
        for week in (first, unchanged, single_row, after_single_row, after_gap)
    ] == [{0}, {300}, {200}, {1}, {0}]
    assert (
        pd.concat([first, after_single_row, after_gap])[
            ["anomaly_score", "cutoff", "is_anomaly"]
        ]
        .isna()
        .all(axis=None)
    )
    np.testing.assert_allclose(
        unchanged["cutoff"], brute_force.compute_cutoff(unchanged["anomaly_score"])
    )
    assert unchanged["is_anomaly"].sum() == 15 and shifted["is_anomaly"].all()
    assert_same_rows(
        score_by_previous_week(df.where("id < 600"), "id", "at", 3, FEW_TREES),
        result.where("id < 600"),
    )


def test_projection_of_two_features(spark):
    points = np.array([[1.0, 10], [2, 30], [3, 20]])
    axes = compute_principal_axes(Moments.of(points))
    projected_df = axes.project(make_feature_table(spark, points))
    assert axes.ratios == pytest.approx((0.75, 0.25))
    assert collect_column(projected_df, "pc1") == pytest.approx(
        [-1.732051, 0.866025, 0.866025], abs=1e-6
    )
    assert collect_column(projected_df, "pc2") == pytest.approx(
        [0, -0.866025, 0.866025], abs=1e-6
    )


def test_projection_of_one_feature(spark):
    axes = compute_principal_axes(Moments.of(np.array([[1.0], [3.0]])))
    assert collect_rows(axes.variance_table(spark)) == [
        ("PC1", 1, 1),
        ("PC2", 0, 1),
    ] and not axes.explains_less_than(1.0)
    assert_same_rows(
        axes.project(make_feature_table(spark, [[1], [3]])).select("pc1", "pc2"),
        [(-1.0, 0.0), (1.0, 0.0)],
    )


def test_explained_variance_for_large_and_degenerate_groups(spark, cloud, any_size):
    groups = {
        "hot": cloud[:900].tolist(),
        None: [[1.0, 2.0, 3.0], [1.0, 5.0, 3.0]],
        "lone": [[1.0, 2.0, 3.0]],
    }
    df = make_table(
        spark,
        "g string, features array<double>",
        [(g, x) for g, xs in groups.items() for x in xs],
    )
    ratio = brute_force.axes_of(pd.DataFrame(cloud[:900]))[1].sum()
    expected = [
        ("hot", 900, 3, ratio, True),
        (None, 2, 1, 1.0, False),
        ("lone", 1, 0, None, False),
    ]
    assert_same_rows(
        explained_variance_per_group(df, "g", 3, warning_limit=0.9), expected
    )


def test_detection_metrics_and_learned_cutoff_use_latest_labels(spark, any_size):
    reviews = [
        (1, 0, True),
        (2, 0, False),
        (3, 1, True),
        (4, 1, None),
        (5, 2, False),
        (6, 3, True),
        (7, 4, None),
        (8, 99, True),
    ]
    labels_df = evaluation.get_latest_labels(
        make_table(spark, "n int, id bigint, is_fault boolean", reviews), "id", "n"
    )
    scored_df = scores(spark, [0.3, 0.5, 0.5, 0.8, 0.9])
    duplicated_df = scored_df.union(scored_df)
    assert collect_rows(
        evaluation.detection_metrics(Flagged(duplicated_df, 0.6), labels_df, "id")
    ) == [(4, 2, 1, 1, 1.0, 0.5, 0.875)]
    assert collect_rows(evaluation.learn_cutoff(duplicated_df, labels_df, "id")) == [
        (0.3, 0.8, 0.8)
    ]
    assert collect_rows(
        evaluation.learn_cutoff(duplicated_df, labels_df.where("is_fault"), "id")
    ) == [(0.0, 1.0, 1.0)]
    assert (
        collect_rows(
            evaluation.learn_cutoff(
                duplicated_df, labels_df.where("NOT is_fault"), "id"
            )
        )
        == []
    )
    unmatched_metrics_df = evaluation.detection_metrics(
        Flagged(duplicated_df, 0.6), labels_df.where("id > 50"), "id"
    )
    assert collect_rows(unmatched_metrics_df) == [(0, 0, 0, 0, None, None, None)]
