"""Jobs that incrementally update stored tables from streams or successive batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outskirts.plans.merges import CategoryLookup, ScoreStore
from outskirts.plans.model import fit_model
from outskirts.queries.datasets import (
    CHANNELS,
    FEED_SCHEMA,
    INBOX_SCHEMA,
    INPUT_FOLDER,
    READING_SCHEMA,
    resolve_output_folder,
    load_prepared_payments,
    load_sensor_inputs,
    load_sensor_model,
)
from outskirts.sources.files import read_archived_files, is_csv_in
from outskirts.sources.tables import read_table, stream_table
from outskirts.streaming.ingest import CsvIngest, ColumnSpec
from outskirts.streaming.monitoring import RunningAxes, RunningProfile
from outskirts.streaming.scoring import (
    AlertConfig,
    DailyAlertRates,
    ExplainedScores,
    ResultUpsert,
)

ORDER_COLUMNS = (
    ColumnSpec("id", "integer"),
    ColumnSpec("shop", "string", header="店舗"),
    ColumnSpec("ordered", "Y/M/D h:m"),
    ColumnSpec("amount", "float"),
    ColumnSpec("qty", "integer"),
    ColumnSpec("urgent", "boolean"),
    ColumnSpec("status", "string"),
)
LOOKUP_COLUMNS = ("product_code", "pay_method", "pay_status")
# The two batches of readings overlap by three days.
FIRST_DELIVERY_ENDS = "2024-11-18"
SECOND_DELIVERY_STARTS = "2024-11-15"


def _stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "sensor_readings", READING_SCHEMA)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest inbox files into an orders table.

    Like all streams here, it processes the available data and stops. Rerun with the same ``output_dir`` to resume.
    """
    files_df = read_archived_files(
        stream_table(spark, data_dir, "inbox_files", INBOX_SCHEMA)
    ).filter(is_csv_in(INPUT_FOLDER))
    return CsvIngest(
        spark, resolve_output_folder(spark, output_dir, "orders"), ORDER_COLUMNS
    ).catch_up(files_df)


def stream_explained_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming readings and add the top contributing feature to each alert."""
    model = load_sensor_model(spark, data_dir)
    path = resolve_output_folder(spark, output_dir, "scores")
    scores = ExplainedScores(
        spark, path, AlertConfig(model, "reading_id"), carry=["machine_id"]
    )
    return scores.catch_up(_stream_readings(spark, data_dir))


def stream_anomaly_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each machine's daily alert rate, including late-arriving readings."""
    model = load_sensor_model(spark, data_dir)
    path = resolve_output_folder(spark, output_dir, "rates")
    rates = DailyAlertRates(
        spark,
        path,
        AlertConfig(model, "reading_id"),
        group="machine_id",
        time="measured_at",
    )
    rates_df = rates.catch_up(_stream_readings(spark, data_dir))
    return rates_df.withColumnsRenamed({"day": "measured_day", "n_rows": "n_readings"})


def stream_column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running profile of each channel to detect missing data or low variance."""
    channels_df = _stream_readings(spark, data_dir).selectExpr(*CHANNELS)
    profile = RunningProfile(spark, resolve_output_folder(spark, output_dir, "profile"))
    return profile.catch_up(channels_df).withColumnRenamed("name", "channel")


def stream_pca_axes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the principal axes of the sensor readings."""
    inputs = load_sensor_inputs(spark, data_dir)
    axes = RunningAxes(
        spark, resolve_output_folder(spark, output_dir, "axes"), inputs.names
    )
    return axes.catch_up(inputs.prepare(_stream_readings(spark, data_dir)))


def stream_result_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and upsert new and corrected payments from the feed without refitting the model."""
    path = resolve_output_folder(spark, output_dir, "results")
    results = ResultUpsert(spark, path, "payment_id", "message_id", carry=["amount"])
    if results.table.version is None:
        payments = load_prepared_payments(
            spark, data_dir, carry=["amount"], reusable=True
        )
        results.initialize(*fit_model(payments, key="payment_id"))
    return results.catch_up(stream_table(spark, data_dir, "payment_feed", FEED_SCHEMA))


def result_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge two overlapping batches of readings into the stored results and report how the anomaly flags changed."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    path = resolve_output_folder(spark, output_dir, "merged_scores")
    store = ScoreStore(spark, path, load_sensor_model(spark, data_dir), "reading_id")
    first_merge = store.merge(
        readings_df.filter(f"received_at < TIMESTAMP_NTZ '{FIRST_DELIVERY_ENDS}'")
    )
    store.merge(
        readings_df.filter(f"received_at >= TIMESTAMP_NTZ '{SECOND_DELIVERY_STARTS}'")
    )
    return store.changes_since(first_merge)


def category_lookup_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's categories into the lookup table built from the payments, preserving existing codes."""
    lookup = CategoryLookup(
        spark, resolve_output_folder(spark, output_dir, "lookup"), LOOKUP_COLUMNS
    )
    lookup.create(read_table(spark, data_dir, "payments"))
    lookup.merge(read_table(spark, data_dir, "payment_feed"), "message_id")
    return lookup.read()
