"""Jobs that tune hyperparameters and evaluate the reliability of anomaly flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators import evaluation
from outskirts.operators.flags import flag_anomalies
from outskirts.plans import tuning
from outskirts.queries.datasets import (
    resolve_output_folder,
    load_prepared_channels,
    load_prepared_payments,
    load_reading_verdicts,
    load_scored_readings,
)


def forest_grow_until_stable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the tree count at which the payment flags converge, and save the final forest and scores."""
    search = tuning.grow_until_stable(
        load_prepared_payments(spark, data_dir), key="payment_id"
    )
    search.save(resolve_output_folder(spark, output_dir, "stable_forest"))
    return search.trials


def forest_refit_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the readings with a forest iteratively refitted on unflagged rows until the flags converge."""
    return tuning.refit_trimmed(load_prepared_channels(spark, data_dir))


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment flags across five independently seeded forests."""
    return tuning.compare_seeds(
        load_prepared_payments(spark, data_dir), key="payment_id"
    )


def detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved forest against the technicians' labels."""
    flagged = flag_anomalies(load_scored_readings(spark, data_dir))
    return evaluation.detection_metrics(
        flagged, load_reading_verdicts(spark, data_dir), "reading_id"
    )


def cutoff_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cutoff that best fits the technicians' labels, and the resulting contamination rate."""
    return evaluation.learn_cutoff(
        load_scored_readings(spark, data_dir),
        load_reading_verdicts(spark, data_dir),
        "reading_id",
    )


def tune_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the tree count and feature fraction that best rank known faults. Save the best forest and all scores."""
    search = tuning.tune_forest(
        load_prepared_channels(spark, data_dir),
        load_reading_verdicts(spark, data_dir),
        on="reading_id",
    )
    search.save(resolve_output_folder(spark, output_dir, "tuned_forest"))
    return search.trials
