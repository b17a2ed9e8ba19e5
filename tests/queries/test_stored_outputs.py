"""Tests for the tables and reports that jobs write as side outputs."""

import numpy as np

from outskirts import storage
from outskirts.plans.job import PCA_VARIANCE
from outskirts.queries import features, maps, profiling
from outskirts.queries.datasets import CHANNELS
from outskirts.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same_rows


def test_writes_payments_without_sparse_columns(spark, data_dir, table, tmp_path):
    profiling.drop_sparse(spark, data_dir, str(tmp_path))
    stored_df = storage.load_table(spark, str(tmp_path / "payments_without_sparse"))
    assert stored_df.columns == [
        name
        for name, column in table("payments").items()
        if column.isna().mean() <= 0.5
    ]
    assert_same_rows(
        stored_df,
        read_table(spark, data_dir, "payments").select(stored_df.columns),
        tolerance=0,
    )


def test_writes_imputed_readings_without_dropped_channels(
    spark, data_dir, table, channel_preparation, tmp_path
):
    features.drop_low_variance(spark, data_dir, str(tmp_path))
    features.drop_correlated(spark, data_dir, str(tmp_path))
    imputed = table("sensor_readings").fillna(channel_preparation.medians)
    reasons = dict(channel_preparation.excluded)
    varying_channels = [
        name for name in CHANNELS if reasons.get(name) in (None, "correlated")
    ]
    for table_name, channels in (
        ("varying_channels", varying_channels),
        ("independent_channels", channel_preparation.names),
    ):
        stored_df = storage.load_table(spark, str(tmp_path / table_name))
        assert stored_df.columns == ["reading_id", *channels]
        assert_same_rows(stored_df, imputed[stored_df.columns])


def test_writes_exclusions_report(spark, data_dir, payment_preparation, tmp_path):
    features.prepare_features(spark, data_dir, str(tmp_path))
    report = spark.read.csv(
        str(tmp_path / "exclusions"),
        "list_no int, name string, reason string",
        header=True,
    )
    assert_same_rows(
        report, [(k, *entry) for k, entry in enumerate(payment_preparation.excluded)]
    )


def test_writes_explained_variance_report(
    spark, data_dir, payment_preparation, tmp_path
):
    maps.pca_variance(spark, data_dir, str(tmp_path))
    report = spark.read.csv(
        str(tmp_path / PCA_VARIANCE),
        "name string, ratio double, cumulative double",
        header=True,
    )
    _, ratios = brute_force.axes_of(payment_preparation.features)
    assert_same_rows(
        report, zip(["PC1", "PC2"], ratios.tolist(), np.cumsum(ratios).tolist())
    )
