"""Jobs that compute and summarize a table's two-dimensional PCA projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outskirts import storage
from outskirts.functions.columns import FEATURES
from outskirts.operators.flags import flag_anomalies
from outskirts.operators.preparation import select_features
from outskirts.operators.projection import (
    aggregate_to_grid,
    explained_variance_per_group,
    compute_principal_axes,
)
from outskirts.plans.job import PCA_VARIANCE
from outskirts.queries.datasets import (
    CHANNELS,
    resolve_output_folder,
    load_prepared_channels,
    load_prepared_payments,
    load_sensor_model,
)
from outskirts.sources.reports import write_csv
from outskirts.sources.tables import read_table

CELL_SIZE = 0.25


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each reading onto the first two principal components."""
    prepared = load_prepared_channels(spark, data_dir)
    return (
        compute_principal_axes(prepared.moments).project(prepared.rows).drop(FEATURES)
    )


def pca_variance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the explained variance ratios of the payments' first two components and write them as a report."""
    ratios_df = compute_principal_axes(
        load_prepared_payments(spark, data_dir).moments
    ).variance_table(spark)
    write_csv(
        ratios_df.coalesce(1), resolve_output_folder(spark, output_dir, PCA_VARIANCE)
    )
    return ratios_df


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment feature's loading on each principal component."""
    prepared = load_prepared_payments(spark, data_dir)
    return compute_principal_axes(prepared.moments).loading_table(spark, prepared.names)


def pca_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance of a separate PCA for each machine, as a measure of projection quality."""
    prepared = select_features(
        read_table(spark, data_dir, "sensor_readings"),
        columns=CHANNELS,
        carry=["machine_id"],
    )
    return explained_variance_per_group(
        prepared.rows, "machine_id", len(prepared.names)
    )


def pca_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the projected readings into a grid of counts and scores that a dashboard can plot at any table size."""
    model = load_sensor_model(spark, data_dir)
    prepared = load_prepared_channels(spark, data_dir, carry=model.forest.features)
    projected_df = compute_principal_axes(prepared.moments).project(prepared.rows)
    scored_df = storage.materialize(
        model.score(projected_df, ["pc1", "pc2"]).drop(FEATURES)
    )
    return aggregate_to_grid(flag_anomalies(scored_df).rows, CELL_SIZE)
