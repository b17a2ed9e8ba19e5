"""Jobs that fit isolation forests, score rows and flag anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outskirts.operators.explain import explain_anomalies
from outskirts.operators.flags import (
    FLAG,
    approx_flag_anomalies,
    flag_anomalies,
    sweep_contamination,
)
from outskirts.operators.forest import SCORE, grow_nodes, save_nodes
from outskirts.operators.group_forests import score_within_groups
from outskirts.operators.partitioning import repartition_if_small
from outskirts.operators.preparation import prepare_features
from outskirts.operators.weekly_forests import score_by_previous_week
from outskirts.plans.job import RESULT_COLUMNS
from outskirts.plans.model import AnomalyModel, fit_model
from outskirts.queries.datasets import (
    read_deduplicated_messages,
    resolve_output_folder,
    load_prepared_payments,
    load_sensor_inputs,
    load_sensor_model,
    load_scored_readings,
)
from outskirts.settings import Settings
from outskirts.sources.tables import read_table

CONTAMINATIONS = (0.001, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2)
EMBEDDING_WIDTH = 64


def forest_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a forest on the payments and save it. Each node lists the sampled payments that reach it."""
    features = load_prepared_payments(spark, data_dir)
    nodes_df = grow_nodes(
        features.rows,
        features.names,
        features.moments.n,
        key="payment_id",
        with_members=True,
    )
    path = resolve_output_folder(spark, output_dir, "forest")
    return save_nodes(
        nodes_df.withColumnRenamed("members", "payment_ids"), features.names, path
    )


def anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's path length and anomaly score using the saved forest."""
    model = load_sensor_model(spark, data_dir)
    readings_df = repartition_if_small(
        model.prepare(read_table(spark, data_dir, "sensor_readings"), ["reading_id"])
    )
    path_lengths_df = readings_df.select(
        "reading_id", model.forest.path_length().alias("path_length")
    )
    return path_lengths_df.withColumn(SCORE, model.forest.score_of(col("path_length")))


def anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 5% of readings by anomaly score using an exact cutoff."""
    return flag_anomalies(load_scored_readings(spark, data_dir)).rows


def approx_anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag about 5% of readings using an approximate cutoff computed in a single pass."""
    return approx_flag_anomalies(load_scored_readings(spark, data_dir)).rows


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff and the number of flagged readings and machines for each contamination rate."""
    sweep_df = sweep_contamination(
        load_scored_readings(spark, data_dir, ["machine_id"]),
        CONTAMINATIONS,
        "machine_id",
    )
    return sweep_df.withColumnRenamed("n_groups", "n_machines")


def score_new_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model on historical payments, then score the feed using only the reloaded model."""
    path = resolve_output_folder(spark, output_dir, "model")
    model, _ = fit_model(
        load_prepared_payments(spark, data_dir, reusable=True),
        key="payment_id",
        keep_features=False,
    )
    model.save(spark, path)
    scored_df = AnomalyModel.load(spark, path).transform(
        repartition_if_small(read_deduplicated_messages(spark, data_dir)),
        ["message_id", "payment_id"],
    )
    explanation_columns = "top_feature", "top_shap_value"
    return scored_df.select(
        "message_id",
        "payment_id",
        SCORE,
        "cutoff",
        FLAG,
        *explanation_columns,
        "pc1",
        "pc2",
    )


def shop_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous payments using a separate forest and cutoff for each shop."""
    features = load_prepared_payments(spark, data_dir, carry=["shop_id"])
    scored_df = score_within_groups(
        features.rows, "payment_id", "shop_id", len(features.names)
    )
    return scored_df.withColumnRenamed("n_fit_rows", "n_shop_rows")


def weekly_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week's readings with a forest fitted on the previous week."""
    inputs = load_sensor_inputs(spark, data_dir)
    readings_df = read_table(spark, data_dir, "sensor_readings").dropDuplicates(
        ["reading_id"]
    )
    features_df = inputs.prepare(readings_df, ["reading_id", "received_at"])
    return score_by_previous_week(
        features_df, "reading_id", "received_at", len(inputs.names)
    )


def event_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 5% of events by anomaly score, using the raw table and default settings."""
    events_df = read_table(spark, data_dir, "events")
    _, flagged = fit_model(
        prepare_features(events_df, carry=events_df.columns), keep_features=False
    )
    return flagged.rows.select(*events_df.columns, SCORE, FLAG)


def lineitem_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, flag and explain a large fact table that has no unique key."""
    lineitem_df = read_table(spark, data_dir, "lineitem")
    model, flagged = fit_model(prepare_features(lineitem_df, carry=lineitem_df.columns))
    return explain_anomalies(flagged, model.forest).select(
        *lineitem_df.columns, *RESULT_COLUMNS
    )


def embedding_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect outlier embeddings, sampling half of the dimensions per tree, and save the forest."""
    settings = Settings(feature_share=0.5)
    dimension_exprs = (
        f"get(embedding, {i}) AS embedding_{i}" for i in range(EMBEDDING_WIDTH)
    )
    vectors_df = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", *dimension_exprs
    )
    model, flagged = fit_model(
        prepare_features(vectors_df, settings, "vec_id"),
        settings,
        "vec_id",
        keep_features=False,
    )
    model.forest.save(
        spark, resolve_output_folder(spark, output_dir, "embedding_forest")
    )
    return flagged.rows.select("vec_id", SCORE, FLAG)
