"""Shared loaders for the tables, features and models in a data directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from outskirts import storage
from outskirts.functions.columns import FEATURES
from outskirts.operators.evaluation import get_latest_labels
from outskirts.operators.flags import Flagged, flag_anomalies
from outskirts.operators.forest import Forest
from outskirts.operators.preparation import Prepared, encode_and_fill, prepare_features
from outskirts.operators.roles import assign_roles
from outskirts.plans.model import ImportedForest, ModelInputs
from outskirts.sources.files import read_archived_files, is_csv_in, restore_archive
from outskirts.sources.tables import read_table

log = logging.getLogger(__name__)

INPUT_FOLDER = "in"
CHANNELS = [f"s{number:02d}" for number in range(1, 33)]

# Streaming sources require an explicit schema.
INBOX_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"
READING_SCHEMA = ", ".join(
    [
        "reading_id bigint, machine_id bigint, measured_at timestamp_ntz, received_at timestamp_ntz"
    ]
    + [f"{channel} double" for channel in CHANNELS]
)
FEED_SCHEMA = """
    message_id bigint, payment_id bigint, loaded_at timestamp_ntz, channel string, tax double, amount double,
    receipt_no string, shop_id bigint, paid_at string, ship_date string, due_date string, account_ref string,
    product_code string, pay_method string, pay_status string, is_member string, urgent boolean, voided boolean,
    quantity int, unit_price decimal(12, 2), discount_rate double, points bigint, export_version int, note string
"""


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the path of ``name`` under ``output_dir``, or a new scratch path if no directory is given."""
    path = (
        storage.join(output_dir, name)
        if output_dir
        else storage.scratch_path(spark, name)
    )
    log.info("Writing %s to %s", name, path)
    return path


def read_inbox_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input folder's CSV files directly from the inbox archive."""
    return read_archived_files(read_table(spark, data_dir, "inbox_files")).filter(
        is_csv_in(INPUT_FOLDER)
    )


def restore_inbox(
    spark: SparkSession, data_dir: str, folder: str = INPUT_FOLDER
) -> str:
    """Extract one folder from the inbox archive and return its path, for jobs that read from a directory."""
    root = storage.temporary_folder(spark, "inbox")
    archive_df = read_table(spark, data_dir, "inbox_files")
    restore_archive(
        archive_df.filter(archive_df["file_path"].startswith(f"{folder}/")), root
    )
    return storage.join(root, folder)


def encode_payments(spark: SparkSession, data_dir: str) -> Prepared:
    """Encode and impute the payments without applying feature selection."""
    payments_df = read_table(spark, data_dir, "payments")
    return encode_and_fill(payments_df, assign_roles(payments_df, key="payment_id"))


def load_prepared_payments(
    spark: SparkSession,
    data_dir: str,
    carry: Sequence[str] = (),
    reusable: bool = False,
) -> Prepared:
    return prepare_features(
        read_table(spark, data_dir, "payments"),
        key="payment_id",
        carry=carry,
        reusable=reusable,
    )


def read_deduplicated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment feed, deduplicated on ``message_id``. Redelivered messages are exact copies."""
    return read_table(spark, data_dir, "payment_feed").dropDuplicates(["message_id"])


def load_imputed_channels(spark: SparkSession, data_dir: str) -> Prepared:
    """Load the non-sparse sensor channels and impute their missing values."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return encode_and_fill(
        readings_df, assign_roles(readings_df, columns=CHANNELS), carry=["reading_id"]
    )


def load_prepared_channels(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ("reading_id",)
) -> Prepared:
    """Load the imputed sensor channels, dropping low-variance and highly correlated ones."""
    return prepare_features(
        read_table(spark, data_dir, "sensor_readings"), columns=CHANNELS, carry=carry
    )


def load_sensor_inputs(spark: SparkSession, data_dir: str) -> ModelInputs:
    return ModelInputs.from_table(read_table(spark, data_dir, "saved_features"))


def load_sensor_model(spark: SparkSession, data_dir: str) -> ImportedForest:
    features_df = read_table(spark, data_dir, "saved_features")
    nodes_df = read_table(spark, data_dir, "saved_trees")
    return ImportedForest.from_tables(features_df, nodes_df)


def load_scored_readings(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ("reading_id",)
) -> DataFrame:
    """Score all readings with the saved model and materialize the result."""
    scored_df = load_sensor_model(spark, data_dir).score(
        read_table(spark, data_dir, "sensor_readings"), carry
    )
    return storage.materialize(scored_df.drop(FEATURES))


def load_flagged_readings(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ("reading_id",)
) -> tuple[Flagged, Forest]:
    """Return all readings with the saved model's anomaly flags, plus the features and forest needed to explain them."""
    model = load_sensor_model(spark, data_dir)
    scored_df = storage.materialize(
        model.score(read_table(spark, data_dir, "sensor_readings"), carry)
    )
    return flag_anomalies(scored_df), model.forest


def load_reading_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_labels(
        read_table(spark, data_dir, "reading_reviews"), "reading_id", order="review_id"
    )
