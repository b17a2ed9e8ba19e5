"""Tests for anomaly scoring on keyless tables and embeddings, and for approximate distinct counts."""

import os

import numpy as np
import pandas as pd
import pytest

from outskirts.operators.forest import Forest, fit_forest
from outskirts.operators.preparation import prepare_features
from outskirts.operators.projection import compute_principal_axes
from outskirts.queries import profiling, scoring
from outskirts.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows, to_pandas
from tests.queries.checks import (
    assert_flags_match_scores,
    assert_top_features,
    assert_scores_near_reference,
)


@pytest.mark.parametrize(
    "name, query",
    [("events", scoring.event_anomalies), ("lineitem", scoring.lineitem_anomalies)],
)
def test_scoring_keyless_tables_preserves_all_rows(
    spark, data_dir, name, query, confined, monkeypatch
):
    fitted_forests = []

    def fit_forest_spy(*args):
        fitted_forests.append(fit_forest(*args))
        return fitted_forests[-1]

    monkeypatch.setattr("outskirts.plans.model.fit_forest", fit_forest_spy)
    source_df = read_table(spark, data_dir, name)
    scored_df = confined(query)(spark, data_dir)
    result = scored_df.toArrow()
    assert_same_rows(result.select(source_df.columns), source_df, tolerance=0)
    result = result.to_pandas()
    preparation = brute_force.Preparation(result[source_df.columns], find_dates=False)
    assert_scores_near_reference(result["anomaly_score"], preparation.features)
    assert_flags_match_scores(result)
    predictions = result.drop(columns=source_df.columns)
    assert len(preparation.features.join(predictions).drop_duplicates()) == len(
        preparation.features.drop_duplicates()
    )
    if "top_feature" in result:
        forest = brute_force.Forest.from_nodes(
            to_pandas(fitted_forests[0].to_nodes(spark))
        )
        assert_top_features(
            result, forest.shapley(preparation.features[result["is_anomaly"] == 1])
        )


def test_embedding_anomaly_scores_match_saved_forest(spark, data_dir, table, written):
    result = to_pandas(scoring.embedding_anomalies(spark, data_dir), "vec_id")
    vectors = pd.DataFrame(
        [
            [] if vector is None else list(vector[:64])
            for vector in table("embeddings")["embedding"]
        ]
    )
    features = brute_force.Preparation(
        vectors.astype(float).add_prefix("embedding_")
    ).features
    nodes = to_pandas(Forest.load(spark, written["embedding_forest"]).to_nodes(spark))
    assert nodes.groupby("tree_id")["feature"].nunique().max() <= features.shape[1] // 2
    np.testing.assert_allclose(
        result["anomaly_score"],
        brute_force.Forest.from_nodes(nodes).scores(features),
        atol=1e-12,
    )
    assert_scores_near_reference(result["anomaly_score"], features, feature_share=0.5)
    assert_flags_match_scores(result)


@pytest.mark.parametrize(
    "name, excluded, ratios",
    [
        ("events", ["ts_year", "ts_month", "ts_day"], (0.155940, 0.146364)),
        ("orders", ["o_orderdate_hour"], (0.124341, 0.113453)),
        ("lineitem", ["l_discount", "l_tax", "l_shipdate_hour"], (0.088291, 0.084774)),
        ("customer", ["c_name"], (0.264117, 0.252868)),
        ("part", [], (0.251256, 0.173509)),
    ],
)
def test_known_exclusions_and_explained_variance(spark, name, excluded, ratios):
    prepared = prepare_features(
        read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), name)
    )
    assert [column for column, _ in prepared.preparation.excluded] == excluded
    assert compute_principal_axes(prepared.moments).ratios == pytest.approx(
        ratios, abs=1e-6
    )


def test_approx_cardinality(spark, data_dir, table):
    result = profiling.approx_cardinality(spark, data_dir).collect()
    payments = table("payments")
    assert len(result) == 11
    for name, n_rows, estimate, encoder in result:
        assert n_rows == len(payments)
        assert estimate == pytest.approx(payments[name].nunique(), rel=0.02)
        assert encoder == (
            "label"
            if estimate / n_rows < 0.47
            else "frequency" if estimate / n_rows > 0.53 else "unsure"
        )
