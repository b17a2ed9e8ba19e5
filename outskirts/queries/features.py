"""Jobs that compute feature statistics, select features and apply fitted preprocessing to new rows."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession

from outskirts import storage
from outskirts.functions.columns import create_small_dataframe
from outskirts.operators.preparation import Preparation, Prepared
from outskirts.operators.selection import CORRELATED, LOW_VARIANCE
from outskirts.queries.datasets import (
    encode_payments,
    load_imputed_channels,
    read_deduplicated_messages,
    resolve_output_folder,
    load_prepared_payments,
)
from outskirts.settings import DEFAULTS
from outskirts.sources.reports import write_csv

VARIANCE_LIMITS = (0.001, 0.01, 0.1, 1.0)
CORRELATION_LIMITS = (0.8, 0.9, 0.95, 0.99)


def _nan_to_none(value: float) -> float | None:
    return None if math.isnan(value) else float(value)


def feature_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of each candidate payment feature."""
    candidates = encode_payments(spark, data_dir)
    means = candidates.moments.mean
    variances = candidates.moments.variance
    rows = (
        (name, i, means[i], _nan_to_none(variances[i]))
        for i, name in enumerate(candidates.names)
    )
    return create_small_dataframe(
        spark, rows, "feature string, feature_no int, mean double, variance double"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute correlation of each channel pair, or null if either channel is constant."""
    channels = load_imputed_channels(spark, data_dir)
    correlation = abs(channels.moments.correlation)
    pairs = (
        (a, b, _nan_to_none(correlation[i, j]))
        for (i, a), (j, b) in combinations(enumerate(channels.names), 2)
    )
    return create_small_dataframe(
        spark, pairs, "channel_a string, channel_b string, abs_correlation double"
    )


def drop_low_variance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the readings without low-variance channels and report which channels were dropped."""
    channels = load_imputed_channels(spark, data_dir)
    decisions = channels.judge(DEFAULTS.variance_limit, correlation_limit=1.0)
    storage.save_table(
        channels.keep(decisions).wide(),
        resolve_output_folder(spark, output_dir, "varying_channels"),
    )
    rows = (
        (decision.feature, decision.variance, decision.reason == LOW_VARIANCE)
        for decision in decisions
    )
    return create_small_dataframe(
        spark, rows, "channel string, variance double, dropped boolean"
    )


def drop_correlated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the readings without channels that are highly correlated with an earlier one, and report those pairs."""
    channels = load_imputed_channels(spark, data_dir)
    decisions = channels.judge(DEFAULTS.variance_limit, DEFAULTS.correlation_limit)
    storage.save_table(
        channels.keep(decisions).wide(),
        resolve_output_folder(spark, output_dir, "independent_channels"),
    )
    passed_variance = (
        d for d in decisions if d.variance is not None and d.reason != LOW_VARIANCE
    )
    rows = (
        (d.feature, d.max_correlation, d.reason == CORRELATED, d.partner)
        for d in passed_variance
    )
    return create_small_dataframe(
        spark,
        rows,
        "channel string, max_abs_correlation double, dropped boolean, partner string",
    )


def selection_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run payment feature selection over a grid of thresholds, using a single pass over the data."""
    candidates = encode_payments(spark, data_dir)
    rows = []
    for thresholds in product(VARIANCE_LIMITS, CORRELATION_LIMITS):
        decisions = candidates.judge(*thresholds)
        reason_counts = Counter(decision.reason for decision in decisions)
        selected_features = [
            decision.feature for decision in decisions if decision.reason is None
        ]
        rows.append(
            (
                *thresholds,
                reason_counts[LOW_VARIANCE],
                reason_counts[CORRELATED],
                selected_features,
            )
        )
    schema = """variance_limit double, correlation_limit double, n_low_variance int, n_correlated int,
                kept_features array<string>"""
    return create_small_dataframe(spark, rows, schema)


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the selected features for each payment and write a report of exclusions and their reasons."""
    prepared = load_prepared_payments(spark, data_dir)
    write_csv(
        prepared.preparation.exclusions(spark).coalesce(1),
        resolve_output_folder(spark, output_dir, "exclusions"),
    )
    return prepared.long().select(
        "payment_id", "feature", "feature_no", "feature_value"
    )


def prepare_new_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the preprocessing fitted on historical payments, then reload it and apply it to the feed."""
    path = resolve_output_folder(spark, output_dir, "preparation")
    load_prepared_payments(spark, data_dir, reusable=True).preparation.save(spark, path)
    prepared = _load_prepared_messages(spark, data_dir, Preparation.load(spark, path))
    return prepared.long().select("message_id", "feature", "feature_value", "z")


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training payments and the feed to show when the model needs refitting."""
    return _load_prepared_messages(
        spark,
        data_dir,
        load_prepared_payments(spark, data_dir, reusable=True).preparation,
    ).shift()


def _load_prepared_messages(
    spark: SparkSession, data_dir: str, preparation: Preparation
) -> Prepared:
    return preparation.transform(
        read_deduplicated_messages(spark, data_dir), ["message_id"]
    )
