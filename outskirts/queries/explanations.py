"""Jobs that explain the saved sensor model's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outskirts import storage
from outskirts.functions.columns import number
from outskirts.operators import explain
from outskirts.operators.flags import FLAG, flag_anomalies
from outskirts.operators.forest import SCORE
from outskirts.operators.moments import compute_feature_moments
from outskirts.operators.partitioning import repartition_if_small
from outskirts.operators.patterns import find_patterns
from outskirts.operators.repairs import suggest_repairs
from outskirts.queries.datasets import load_flagged_readings, load_sensor_model
from outskirts.sources.tables import read_table

WORST_PER_MACHINE = 5
FAULT_PATTERNS = 5


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's SHAP contribution to the path length of each flagged reading."""
    flagged, forest = load_flagged_readings(spark, data_dir)
    return explain.unpivot_shap_values(
        explain.repartition_and_explain(flagged.anomalies, forest),
        forest,
        ["reading_id"],
    )


def top_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's anomaly flag and, if flagged, its top contributing feature."""
    explained_df = explain.explain_anomalies(*load_flagged_readings(spark, data_dir))
    return explained_df.select("reading_id", FLAG, "top_feature", "top_shap_value")


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP feature importance over all readings and over anomalies only."""
    return explain.feature_importance(*load_flagged_readings(spark, data_dir, carry=[]))


def approx_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by approximate importance without computing SHAP values for every reading."""
    model = load_sensor_model(spark, data_dir)
    readings_df = model.prepare(read_table(spark, data_dir, "sensor_readings"))
    return explain.approx_feature_importance(readings_df, model.forest)


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP dependence curves for a dashboard, showing which channel values make a reading look anomalous."""
    model = load_sensor_model(spark, data_dir)
    readings_df = model.prepare(read_table(spark, data_dir, "sensor_readings"))
    return explain.feature_dependence(
        repartition_if_small(readings_df),
        model.forest,
        compute_feature_moments(readings_df, len(model.fill_values)),
    )


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each machine's five highest-scoring anomalies for inspection, with the top feature and its raw value."""
    model = load_sensor_model(spark, data_dir)
    measured_expr = (
        f"array({', '.join(map(number, model.forest.features))}) AS measured"
    )
    readings_df = read_table(spark, data_dir, "sensor_readings").selectExpr(
        "*", measured_expr
    )
    flagged = flag_anomalies(
        storage.materialize(
            model.score(readings_df, ["reading_id", "machine_id", "measured"])
        )
    )
    top_df = explain.top_anomalies_per_group(
        flagged, model.forest, "machine_id", "reading_id", WORST_PER_MACHINE
    )
    value_expr = "measured[top_feature_no] AS feature_value"
    return top_df.selectExpr(
        "reading_id",
        "machine_id",
        "place",
        SCORE,
        "top_feature",
        "top_shap_value",
        value_expr,
    )


def anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each machine's anomalies by top contributing feature."""
    return explain.count_reasons_per_group(
        *load_flagged_readings(spark, data_dir, ["machine_id"]), "machine_id"
    )


def anomaly_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the channels that must be reset to their imputation values for each anomaly to score as normal."""
    model = load_sensor_model(spark, data_dir)
    scored_df = model.score(
        read_table(spark, data_dir, "sensor_readings"), ["reading_id"]
    )
    flagged = flag_anomalies(storage.materialize(scored_df))
    explained_df = explain.explain_distinct_anomalies(
        flagged, model.forest, "reading_id"
    )
    counterfactuals_df = suggest_repairs(
        explained_df, model.forest, model.fill_values, flagged.cutoff
    )
    return counterfactuals_df.select(
        "reading_id", SCORE, "cutoff", "reset_features", "score_after", "cleared"
    )


def anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flagged readings into five fault patterns by their SHAP values so they can be reviewed in groups."""
    flagged, forest = load_flagged_readings(spark, data_dir)
    explained_df = explain.explain_distinct_anomalies(flagged, forest, "reading_id")
    return find_patterns(explained_df, forest.features, "reading_id", FAULT_PATTERNS)
