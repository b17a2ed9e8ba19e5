"""Tests for the sensor reading jobs that cannot be expressed in SQL."""

import numpy as np
import pandas as pd
import pytest

from outskirts import storage
from outskirts.operators.forest import Forest
from outskirts.plans import job
from outskirts.queries import (
    explanations,
    incremental,
    maps,
    profiling,
    reports,
    scoring,
    tuning,
)
from outskirts.queries.datasets import CHANNELS
from tests import brute_force
from tests.compare import assert_same_rows, to_pandas
from tests.queries.checks import (
    assert_flags_match_scores,
    assert_top_features,
    assert_scores_near_reference,
    assert_patterns_match_profiles,
)


@pytest.fixture(scope="module")
def forest(table):
    return brute_force.Forest.from_nodes(table("saved_trees"))


@pytest.fixture(scope="module")
def features(table):
    fill_values = (
        table("saved_features")
        .sort_values("feature_no")
        .set_index("feature")["fill_value"]
    )
    return table("sensor_readings")[fill_values.index].fillna(fill_values)


@pytest.fixture(scope="module")
def shap(forest, features):
    return forest.shapley(features)


@pytest.fixture(scope="module")
def readings(table, forest, features, shap):
    scores = forest.scores(features)
    return (
        table("sensor_readings")
        .astype({"machine_id": "Int64"})
        .assign(
            anomaly_score=scores,
            is_anomaly=scores > brute_force.compute_cutoff(scores),
            top_feature=shap.abs().idxmax(axis=1),
            top_shap_value=shap.abs().max(axis=1),
        )
    )


def test_shap_values(spark, data_dir, forest, readings, shap):
    expected = shap.join(readings["reading_id"])[readings["is_anomaly"]].melt(
        "reading_id"
    )
    assert_same_rows(
        explanations.shap_values(spark, data_dir),
        expected.assign(base=forest.expected_length({})),
    )


def test_top_feature(spark, data_dir, readings, shap):
    result = to_pandas(explanations.top_feature(spark, data_dir), "reading_id")
    assert (result["is_anomaly"] == readings["is_anomaly"]).all()
    assert_top_features(result, shap[readings["is_anomaly"]])


def test_shap_importance(spark, data_dir, readings, shap):
    anomaly_shap = shap[readings["is_anomaly"]]
    count_top = readings["top_feature"].tolist().count
    rows = [
        (
            n,
            shap[n].abs().mean(),
            anomaly_shap[n].abs().mean(),
            anomaly_shap[n].mean(),
            count_top(n),
        )
        for n in shap
    ]
    assert_same_rows(explanations.shap_importance(spark, data_dir), rows)


@pytest.mark.parametrize("first_sample", [200, 10**6])
def test_approx_shap_importance(spark, data_dir, shap, monkeypatch, first_sample):
    monkeypatch.setattr("outskirts.operators.explain._FIRST_SAMPLE", first_sample)
    result = to_pandas(explanations.approx_shap_importance(spark, data_dir), "place")
    exact = shap.abs().mean()
    assert sorted(result["feature"]) == sorted(shap) and set(result["n_rows"]) == {
        len(shap)
    }
    assert (
        list(result["place"]) == list(range(1, len(exact) + 1))
        and result["mean_abs_shap"].is_monotonic_decreasing
    )
    np.testing.assert_allclose(
        result["mean_abs_shap"], exact[result["feature"]], atol=0.05 * exact.max()
    )


def test_shap_dependence(spark, data_dir, features, shap):
    rows = []
    for name, values in features.items():
        z_scores = (
            (values - values.mean()) / values.std(ddof=0)
            if values.nunique() > 1
            else 0 * values
        )
        for bin_no, bin_values in values.groupby(np.floor(2 * z_scores)):
            rows.append(
                (
                    name,
                    int(bin_no),
                    len(bin_values),
                    bin_values.mean(),
                    shap.loc[bin_values.index, name].mean(),
                )
            )
    assert_same_rows(explanations.shap_dependence(spark, data_dir), rows)


def test_top_anomalies(spark, data_dir, readings):
    anomalies = readings[readings["is_anomaly"]].drop_duplicates("reading_id")
    ranked = anomalies.sort_values(
        ["anomaly_score", "reading_id"], ascending=[False, True]
    )
    ranked["place"] = ranked.groupby("machine_id", dropna=False).cumcount() + 1
    ranked["feature_value"] = [row[row["top_feature"]] for _, row in ranked.iterrows()]
    result = explanations.top_anomalies(spark, data_dir)
    assert_same_rows(result, ranked.query("place <= 5")[result.columns])


def test_anomaly_reasons(spark, data_dir, readings):
    rows = []
    for machine_id, machine_readings in readings.groupby("machine_id", dropna=False):
        anomalies = machine_readings[machine_readings["is_anomaly"]]
        for top_feature, group in anomalies.groupby("top_feature"):
            fractions = len(group) / len(anomalies), len(group) / len(machine_readings)
            rows.append(
                (
                    None if pd.isna(machine_id) else int(machine_id),
                    top_feature,
                    len(group),
                    group["anomaly_score"].mean(),
                    *fractions,
                )
            )
    assert_same_rows(explanations.anomaly_reasons(spark, data_dir), rows)


def test_anomaly_what_if(spark, data_dir, table, forest, features, readings, shap):
    fill_values = table("saved_features").set_index("feature")["fill_value"][
        features.columns
    ]
    cutoff = brute_force.compute_cutoff(readings["anomaly_score"])
    anomalies = readings[readings["is_anomaly"]].drop_duplicates("reading_id")
    rows = [
        (
            reading_id,
            score,
            cutoff,
            *brute_force.repair(
                forest, features.loc[idx], shap.loc[idx], fill_values, cutoff
            ),
        )
        for idx, reading_id, score in anomalies[
            ["reading_id", "anomaly_score"]
        ].itertuples()
    ]
    assert_same_rows(explanations.anomaly_what_if(spark, data_dir), rows)


def test_anomaly_patterns(spark, data_dir, readings, shap):
    anomaly_ids = readings.loc[readings["is_anomaly"], "reading_id"].drop_duplicates()
    profiles = shap.loc[anomaly_ids.index].set_index(anomaly_ids)
    result = to_pandas(
        explanations.anomaly_patterns(spark, data_dir), "reading_id"
    ).set_index("reading_id")
    assert_patterns_match_profiles(result, profiles)
    assert result["pattern_no"].nunique() == 5
    assert (
        result["distance"] ** 2
    ).sum() <= 1.001 * brute_force.min_within_cluster_sse(profiles.to_numpy(), 5)


def test_stream_explained_scores(spark, data_dir, readings, shap):
    deduplicated = readings.drop_duplicates("reading_id")
    result = to_pandas(
        incremental.stream_explained_scores(spark, data_dir), "reading_id"
    ).set_index(deduplicated.index)
    columns = ["reading_id", "machine_id", "anomaly_score"]
    np.testing.assert_allclose(
        result[columns], deduplicated[columns].astype(float), atol=1e-12
    )
    assert (result["is_alert"] == (deduplicated["anomaly_score"] > 0.5)).all()
    assert_top_features(result, shap.loc[result.query("is_alert == 1").index])


def assert_within_rank_error(estimate: float, values, quantile: float) -> None:
    sorted_values, n = np.sort(values), len(values)
    lo, hi = np.clip(
        [np.floor((quantile - 0.001) * n) - 1, np.ceil((quantile + 0.001) * n)],
        0,
        n - 1,
    ).astype(int)
    assert sorted_values[lo] - 1e-12 <= estimate <= sorted_values[hi] + 1e-12


def test_approx_anomaly_flag(spark, data_dir, readings):
    result = to_pandas(scoring.approx_anomaly_flag(spark, data_dir), "reading_id")
    (cutoff,) = set(result["cutoff"])
    np.testing.assert_allclose(
        result["anomaly_score"], readings["anomaly_score"], atol=1e-12
    )
    assert_within_rank_error(cutoff, readings["anomaly_score"], 0.95)
    assert (result["is_anomaly"] == (result["anomaly_score"] > cutoff)).all()


def test_approx_medians(spark, data_dir, table):
    result = profiling.approx_medians(spark, data_dir).collect()
    assert sorted(row["channel"] for row in result) == CHANNELS
    for channel, n_values, median in result:
        finite_values = table("sensor_readings")[channel].loc[np.isfinite]
        assert (
            n_values == len(finite_values) and (median is None) == finite_values.empty
        )
        if n_values:
            assert_within_rank_error(median, finite_values, 0.5)


def test_pca_project(spark, data_dir, channel_preparation):
    result = to_pandas(maps.pca_project(spark, data_dir), "reading_id")
    np.testing.assert_allclose(
        result[["pc1", "pc2"]],
        channel_preparation.coordinates(channel_preparation.features),
        atol=1e-7,
    )


def test_pca_quality(spark, data_dir, table, channel_preparation):
    rows = []
    for machine_id, group in channel_preparation.features.groupby(
        table("sensor_readings")["machine_id"], dropna=False
    ):
        non_constant = group.loc[:, group.nunique() > 1]
        ratio = (
            None
            if non_constant.empty
            else float(brute_force.axes_of(non_constant)[1].sum())
        )
        key = None if pd.isna(machine_id) else int(machine_id)
        rows.append(
            (
                key,
                len(group),
                non_constant.shape[1],
                ratio,
                ratio is not None and ratio < 0.5,
            )
        )
    assert_same_rows(maps.pca_quality(spark, data_dir), rows)


def test_pca_map_grid(spark, data_dir, readings, channel_preparation):
    x, y = (
        np.floor(channel_preparation.coordinates(channel_preparation.features) / 0.25)
        .astype(int)
        .T
    )
    cells = readings.assign(x=x, y=y).groupby(["x", "y"], as_index=False)
    grid = cells.agg(
        n=("x", "size"),
        flagged=("is_anomaly", "sum"),
        mean=("anomaly_score", "mean"),
        top=("anomaly_score", "max"),
    )
    assert_same_rows(maps.pca_map_grid(spark, data_dir), grid)


def test_stream_pca_axes(spark, data_dir, features):
    non_constant = features.loc[:, features.nunique() > 1]
    axes, ratios = brute_force.axes_of(non_constant)
    rows = [
        (f"PC{c + 1}", name, axes[c, k], ratios[c])
        for c in (0, 1)
        for k, name in enumerate(non_constant)
    ]
    assert_same_rows(incremental.stream_pca_axes(spark, data_dir), rows)


def test_weekly_refit(spark, data_dir, table, features):
    deduplicated = table("sensor_readings").drop_duplicates("reading_id")
    weeks = deduplicated["received_at"].dt.to_period("W")
    result = to_pandas(scoring.weekly_refit(spark, data_dir), "reading_id").set_index(
        deduplicated.index
    )
    assert list(result["week_start"]) == list(weeks.dt.start_time.dt.date)
    errors = []
    for week, scored in result.groupby(weeks):
        train_features = features.loc[weeks.index[weeks == week - 1]]
        assert set(scored["n_fit_rows"]) == {len(train_features)}
        if len(train_features) < 2:
            assert (
                scored[["anomaly_score", "cutoff", "is_anomaly"]].isna().all(axis=None)
            )
            continue
        reference_forest = brute_force.Forest.grow(train_features, 1500)
        errors += list(
            np.abs(
                scored["anomaly_score"]
                - reference_forest.scores(features.loc[scored.index])
            )
        )
        np.testing.assert_allclose(
            scored["cutoff"],
            brute_force.compute_cutoff(reference_forest.scores(train_features)),
            atol=0.02,
        )
        assert (
            scored["is_anomaly"] == (scored["anomaly_score"] > scored["cutoff"])
        ).all()
    assert np.mean(np.less_equal(errors, 0.03)) >= 0.99


def test_configured_run(spark, data_dir, table, written):
    result = to_pandas(
        reports.detect_anomalies_configured(spark, data_dir), "reading_id"
    )
    preparation = brute_force.Preparation(
        table("sensor_readings")[CHANNELS], variance_limit=0.5, correlation_limit=0.75
    )
    nodes = to_pandas(
        Forest.load(spark, storage.join(written["run"], "model", "forest")).to_nodes(
            spark
        )
    )
    assert nodes["tree_id"].nunique() == 300
    assert (
        nodes.groupby("tree_id")["feature"].nunique().max()
        == len(preparation.names) // 2
    )
    assert_scores_near_reference(
        result["anomaly_score"], preparation.features, feature_share=0.5
    )
    assert_flags_match_scores(result, "0.02")
    assert_top_features(
        result, brute_force.Forest.from_nodes(nodes).shapley(preparation.features)
    )
    np.testing.assert_allclose(
        result[["pc1", "pc2"]], preparation.coordinates(preparation.features), atol=1e-7
    )
    assert set(result["pca_warning"]) == {
        brute_force.axes_of(preparation.features)[1].sum() < 0.7
    }
    assert job.read_report(spark, written["reports"], job.SHAP_SUMMARY).select(
        "row_index"
    ).distinct().count() == len(result)


def test_forest_refit_trimmed(spark, data_dir, channel_preparation):
    result = to_pandas(tuning.forest_refit_trimmed(spark, data_dir), "reading_id")
    features = channel_preparation.features
    (n_rounds,) = set(result["n_rounds"])
    n_changed = (result["in_fit"] == (result["is_anomaly"] == 1)).sum()
    assert n_rounds == 5 or 2 <= n_rounds < 5 and n_changed <= len(result) / 100
    assert 0.95 - 1 / len(result) <= result["in_fit"].mean() < 1
    assert len(result.drop_duplicates()) == result["reading_id"].nunique()
    assert_flags_match_scores(result)
    reference_scores = brute_force.Forest.grow(features[result["in_fit"]], 600).scores(
        features
    )
    assert np.mean(np.abs(result["anomaly_score"] - reference_scores) <= 0.03) >= 0.99


def test_tune_forest(spark, data_dir, table, channel_preparation, written):
    trials = to_pandas(tuning.tune_forest(spark, data_dir), "n_trees", "feature_share")
    scores = to_pandas(
        storage.load_table(spark, storage.join(written["tuned_forest"], "scores")),
        "reading_id",
    )
    labels = (
        table("reading_reviews")
        .dropna(subset="is_fault")
        .groupby("reading_id")["is_fault"]
        .last()
    )
    labeled_ids = (
        table("sensor_readings")["reading_id"]
        .drop_duplicates()
        .loc[lambda column: column.isin(labels.index)]
    )
    is_fault = labels[labeled_ids].to_numpy(bool)
    assert len(trials.drop_duplicates(["n_trees", "feature_share"])) == 9
    assert list(trials.index[trials["is_best"]]) == [trials["roc_auc"].idxmax()]
    for trial in trials.itertuples():
        trial_scores = scores.query(
            "n_trees == @trial.n_trees and feature_share == @trial.feature_share"
        )["anomaly_score"].to_numpy()
        assert trial.n_reviewed == len(labeled_ids)
        assert trial.tree_features == int(
            trial.feature_share * len(channel_preparation.names)
        )
        assert trial.roc_auc == pytest.approx(
            np.mean(np.sign(trial_scores[is_fault, None] - trial_scores[~is_fault]) + 1)
            / 2
        )
        if trial.is_best:
            nodes = to_pandas(
                Forest.load(
                    spark, storage.join(written["tuned_forest"], "forest")
                ).to_nodes(spark)
            )
            assert nodes["tree_id"].nunique() == trial.n_trees
            assert (
                nodes.groupby("tree_id")["feature"].nunique().max()
                <= trial.tree_features
            )
            best_forest = brute_force.Forest.from_nodes(nodes)
            np.testing.assert_allclose(
                trial_scores,
                best_forest.scores(channel_preparation.features.loc[labeled_ids.index]),
                atol=1e-12,
            )
