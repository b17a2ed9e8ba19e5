"""Jobs that write dashboard reports for typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outskirts import storage
from outskirts.operators.explain import unpivot_shap_values
from outskirts.operators.flags import FLAG
from outskirts.operators.forest import SCORE
from outskirts.operators.partitioning import repartition_if_small
from outskirts.plans import job
from outskirts.plans.job import AnomalyJob
from outskirts.queries.datasets import CHANNELS, resolve_output_folder
from outskirts.settings import Settings
from outskirts.sources.reports import read_csv, write_csv
from outskirts.sources.tables import read_table


def _build_payment_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> AnomalyJob:
    return AnomalyJob(
        read_table(spark, data_dir, "payments"), key="payment_id", work_dir=work_dir
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payments as a CSV report and read it back."""
    payments_df = read_table(spark, data_dir, "payments")
    path = resolve_output_folder(spark, output_dir, "payments_report")
    write_csv(repartition_if_small(payments_df), path)
    return read_csv(spark, path, payments_df.schema)


def result_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the result report: each payment with its score, anomaly flag and top feature."""
    anomaly_job = _build_payment_job(spark, data_dir)
    anomaly_job.write_reports(
        resolve_output_folder(spark, output_dir, "reports"), [job.RESULT]
    )
    return anomaly_job.report(job.RESULT)


def shap_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SHAP report and return each feature's signed SHAP value for every flagged payment."""
    anomaly_job = _build_payment_job(spark, data_dir)
    anomaly_job.write_reports(
        resolve_output_folder(spark, output_dir, "reports"), [job.SHAP_SUMMARY]
    )
    shap_df = unpivot_shap_values(
        anomaly_job.explanations(), anomaly_job.model.forest, ["payment_id", SCORE]
    )
    return shap_df.select("payment_id", "feature", "shap_value", "base_value", SCORE)


def pca_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the PCA and explained variance reports, and return each payment's coordinates and anomaly result."""
    anomaly_job = _build_payment_job(spark, data_dir)
    anomaly_job.write_reports(
        resolve_output_folder(spark, output_dir, "reports"),
        [job.PCA_2D, job.PCA_VARIANCE],
    )
    return anomaly_job.results(["payment_id"]).select(
        "payment_id", "pc1", "pc2", SCORE, FLAG, "top_feature"
    )


def detect_anomalies_configured(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the sensor readings with custom settings, explaining every row."""
    anomaly_job = job.detect_anomalies(
        spark,
        read_table(spark, data_dir, "sensor_readings"),
        resolve_output_folder(spark, output_dir, "reports"),
        columns=CHANNELS,
        contamination=0.02,
        n_trees=300,
        variance_limit=0.5,
        correlation_limit=0.75,
        explain_all=True,
        pca_warning_limit=0.7,
        feature_share=0.5,
        seed=7,
    )
    return anomaly_job.results(["reading_id"]).selectExpr(
        "*", f"{anomaly_job.pca_warning} AS pca_warning"
    )


def anomalies_with_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and explain the payments, parsing free-form due dates instead of label-encoding them."""
    payments_df = read_table(spark, data_dir, "payments")
    settings = Settings(free_form_dates=True)
    return AnomalyJob(payments_df, settings, "payment_id").results(
        ["payment_id", "due_date"]
    )


def free_form_date_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the payments with free-form date parsing. Reports keep the original date strings."""
    payments_df = read_table(spark, data_dir, "payments")
    output_dir = resolve_output_folder(spark, output_dir, "reports")
    anomaly_job = job.detect_anomalies(
        spark, payments_df, output_dir, key="payment_id", free_form_dates=True
    )
    return anomaly_job.results(["payment_id", "due_date"])


def ordered_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the unkeyed payment feed, indexing rows by position and reporting in that order."""
    feed_df = read_table(spark, data_dir, "payment_feed")
    output_dir = resolve_output_folder(spark, output_dir, "reports")
    return job.detect_anomalies(spark, feed_df, output_dir, ordered=True).results(
        ["row_index", "message_id"]
    )


def detect_anomalies_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop a payments run after the flagging stage, resume it in a new job, and read the final reports."""
    work_dir = storage.temporary_folder(spark, "work")
    output_dir = resolve_output_folder(spark, output_dir, "reports")
    _build_payment_job(spark, data_dir, work_dir).flag()
    _build_payment_job(spark, data_dir, work_dir).write_reports(output_dir)

    results_df = job.read_report(spark, output_dir, job.RESULT).select(
        "payment_id", *job.RESULT_COLUMNS
    )
    pca_df = job.read_report(spark, output_dir, job.PCA_2D).selectExpr(
        "payment_id", "PC1 AS pc1", "PC2 AS pc2"
    )
    return results_df.join(pca_df, "payment_id")
