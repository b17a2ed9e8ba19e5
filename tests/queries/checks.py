"""Shared assertions for anomaly scores, flags and explanations."""

from pathlib import Path

import numpy as np
import pandas as pd

from outskirts import storage
from outskirts.operators.forest import Forest
from tests import brute_force
from tests.compare import assert_same_rows, to_pandas


def assert_scores_near_reference(
    scores, features: pd.DataFrame, feature_share: float = 1.0, within: float = 0.03
) -> None:
    """Assert that at least 99% of scores are close to those of a much larger, independent forest.

    Forests are randomized, so an exact match is not expected.
    """
    reference_scores = brute_force.Forest.grow(features, 600, feature_share).scores(
        features
    )
    assert np.mean(np.abs(scores - reference_scores) <= within) >= 0.99


def assert_flags_match_scores(
    result: pd.DataFrame, contamination: str = "0.05"
) -> None:
    cutoff = brute_force.compute_cutoff(result["anomaly_score"], contamination)
    assert (result["is_anomaly"] == (result["anomaly_score"] > cutoff)).all()


def assert_top_features(result: pd.DataFrame, shap: pd.DataFrame) -> None:
    """Assert that rows in ``shap`` report their top feature by absolute SHAP value, and all other rows have nulls."""
    assert list(result.loc[shap.index, "top_feature"]) == list(
        shap.abs().idxmax(axis=1)
    )
    np.testing.assert_allclose(
        result.loc[shap.index, "top_shap_value"], shap.abs().max(axis=1), atol=1e-9
    )
    assert (
        result.drop(shap.index)[["top_feature", "top_shap_value"]].isna().all(axis=None)
    )


def assert_patterns_match_profiles(
    result: pd.DataFrame, profiles: pd.DataFrame
) -> None:
    """Assert that pattern numbers, features and distances are consistent with the cluster assignments.

    Both DataFrames must be indexed by key in ascending order.
    """
    assert list(result.index) == list(profiles.index)
    centroids = profiles.groupby(result["pattern_no"]).transform("mean")
    np.testing.assert_allclose(
        result["distance"], np.linalg.norm(profiles - centroids, axis=1), atol=1e-9
    )
    assert list(result["pattern_feature"]) == list(
        centroids.abs().round(10).idxmax(axis=1)
    )
    ranking = sorted(
        (-len(rows), rows.index[0], pattern_no)
        for pattern_no, rows in result.groupby("pattern_no")
    )
    assert [pattern_no for *_, pattern_no in ranking] == list(
        range(1, len(ranking) + 1)
    )


def read_part_files(report_dir: Path, **options) -> pd.DataFrame:
    """Read and concatenate the part files of a CSV report in filename order."""
    parts = [
        pd.read_csv(part, keep_default_na=False, na_values="", **options)
        for part in sorted(report_dir.glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def assert_run_consistent(
    spark, result: pd.DataFrame, preparation, run_dir: str, reports_dir: Path
) -> None:
    """Assert that ``result`` is consistent with the run's saved forest and all five reports.

    ``result`` must be sorted by its first column.
    """
    key = result.columns[0]
    features = preparation.features
    saved_forest = Forest.load(spark, storage.join(run_dir, "model", "forest"))
    assert saved_forest.features == preparation.names
    reference_forest = brute_force.Forest.from_nodes(
        to_pandas(saved_forest.to_nodes(spark))
    )
    shap = reference_forest.shapley(features[result["is_anomaly"] == 1])
    np.testing.assert_allclose(
        result["anomaly_score"], reference_forest.scores(features), atol=1e-12
    )
    np.testing.assert_allclose(
        result[["pc1", "pc2"]], preparation.coordinates(features), atol=1e-6
    )
    assert_flags_match_scores(result)
    assert_top_features(result, shap)

    common_columns = [key, "anomaly_score", "is_anomaly", "top_feature"]
    result_columns = [*common_columns, "top_shap_value"]
    assert_same_rows(
        read_part_files(reports_dir / "result")[result_columns], result[result_columns]
    )
    assert_same_rows(
        read_part_files(reports_dir / "pca_2d")[[*common_columns, "PC1", "PC2"]],
        result[[*common_columns, "pc1", "pc2"]],
    )
    assert_same_rows(
        read_part_files(reports_dir / "shap_summary"),
        result[[key]].join(shap, how="inner"),
    )
    ratios = read_part_files(reports_dir / "pca_variance")["explained_variance_ratio"]
    np.testing.assert_allclose(ratios, brute_force.axes_of(features)[1])
    (excluded_file,) = (reports_dir / "excluded_columns").glob("*.txt")
    assert excluded_file.read_text().splitlines() == [
        name for name, _ in preparation.excluded
    ]
