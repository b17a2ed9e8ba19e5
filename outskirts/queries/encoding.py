"""Jobs that run a single encoding or imputation step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators import categories, dates, roles
from outskirts.queries.datasets import load_imputed_channels
from outskirts.sources import tables
from outskirts.sources.tables import read_table

DATE_LAYOUTS = {"paid_at": "Y-M-D h:m:s", "ship_date": "Y/M/D", "loaded_at": None}
LABEL_COLUMNS = ("due_date", "product_code", "pay_method", "pay_status", "is_member")
FREQUENCY_COLUMNS = ("receipt_no", "account_ref")
MODE_COLUMNS = ("receipt_no", "pay_method", "pay_status", "is_member", "coupon")


def _read_payments(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return read_table(spark, data_dir, "payments").select("payment_id", *columns)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the payments and the payment feed by column name, allowing missing columns."""
    return tables.union_by_name(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "payment_feed"),
    )


def encode_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each true/false or 0/1 payment column as 1 and 0."""
    return roles.encode_booleans(read_table(spark, data_dir, "payments"), "payment_id")


def expand_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month, day, hour and day of week from the three payment date columns."""
    return dates.expand_dates(
        _read_payments(spark, data_dir, DATE_LAYOUTS), DATE_LAYOUTS
    )


def expand_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect string columns that contain dates in any mix of formats and parse their values."""
    payments_df = read_table(spark, data_dir, "payments")
    return dates.unpivot_dates(
        payments_df, ["payment_id"], dates.detect_free_form_dates(payments_df)
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode categorical payment columns as indices into their sorted distinct values."""
    return categories.label_encode(
        _read_payments(spark, data_dir, LABEL_COLUMNS), LABEL_COLUMNS
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode high-cardinality payment columns as each value's relative frequency."""
    return categories.frequency_encode(
        _read_payments(spark, data_dir, FREQUENCY_COLUMNS), FREQUENCY_COLUMNS
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the payment string columns with each column's mode."""
    return categories.impute_mode(
        _read_payments(spark, data_dir, MODE_COLUMNS), MODE_COLUMNS
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable channels in long format, imputing missing values with each channel's exact median."""
    long_df = load_imputed_channels(spark, data_dir).long()
    return long_df.selectExpr(
        "reading_id",
        "feature AS channel",
        "feature_value AS filled_value",
        "was_missing",
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each imputed channel to mean 0 and standard deviation 1."""
    return (
        load_imputed_channels(spark, data_dir)
        .long()
        .selectExpr("reading_id", "feature AS channel", "z")
    )
