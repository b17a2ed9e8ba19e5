"""Jobs that profile a table's columns before model fitting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from outskirts import storage
from outskirts.functions.columns import create_small_dataframe, text_columns
from outskirts.operators import categories, profile, roles
from outskirts.queries.datasets import CHANNELS, resolve_output_folder
from outskirts.session import run_concurrently
from outskirts.sources.tables import read_table


def missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's missing ratio and its count of infinite values, which would fail a run."""
    table_names = ("payments", "payment_feed", "sensor_readings")
    dfs = (read_table(spark, data_dir, name) for name in table_names)
    table_profiles = run_concurrently(
        spark, *(partial(profile.profile_columns, df) for df in dfs)
    )
    return create_small_dataframe(
        spark,
        (
            (
                table_name,
                column.name,
                column.n_rows,
                column.n_missing,
                column.missing_ratio,
                column.n_infinite,
            )
            for table_name, column_profiles in zip(table_names, table_profiles)
            for column in column_profiles
        ),
        """table_name string, column_name string, n_rows bigint, n_missing bigint, missing_ratio double,
           n_infinite bigint""",
    )


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count and selected encoder for each string column in payments."""
    payments_df = read_table(spark, data_dir, "payments")
    columns = text_columns(payments_df)
    column_stats = categories.category_stats(
        categories.count_categories(payments_df, columns), columns
    )
    return create_small_dataframe(
        spark,
        (
            (name, stats.n_distinct, stats.distinct_ratio, stats.encoder())
            for name, stats in column_stats.items()
        ),
        "column_name string, n_distinct bigint, distinct_ratio double, encoder string",
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for payments, flagging those too close to the threshold to select an encoder."""
    return categories.approx_cardinality(read_table(spark, data_dir, "payments"))


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's median for imputation in a single scan, with at most 0.1% rank error."""
    channels_df = read_table(spark, data_dir, "sensor_readings").selectExpr(*CHANNELS)
    return profile.approx_medians(channels_df).withColumnRenamed("name", "channel")


def detect_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which string columns in payments contain dates, with their format and unparseable value count."""
    payments_df = read_table(spark, data_dir, "payments")
    columns = text_columns(payments_df)
    date_formats = profile.detect_date_layouts(
        payments_df, columns, "payment_id", payments_df.count()
    )
    n_unparsed = profile.count_unparsed_dates(payments_df, date_formats)
    return create_small_dataframe(
        spark,
        (
            (name, name in date_formats, date_formats.get(name), n_unparsed.get(name))
            for name in columns
        ),
        "column_name string, is_date boolean, layout string, n_unparsed bigint",
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role of each column in payments, which determines its numeric encoding."""
    role_by_column = roles.assign_roles(
        read_table(spark, data_dir, "payments"), key="payment_id"
    ).roles
    rows = (
        (name, column_no, role)
        for column_no, (name, role) in enumerate(role_by_column.items())
    )
    return create_small_dataframe(
        spark, rows, "column_name string, column_no int, role string"
    )


def drop_sparse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the payments table without its sparse columns and report which columns were dropped."""
    pruned_df, profiles = roles.drop_sparse_columns(
        read_table(spark, data_dir, "payments")
    )
    storage.save_table(
        pruned_df, resolve_output_folder(spark, output_dir, "payments_without_sparse")
    )
    rows = (
        (column.name, i, column.missing_ratio, column.is_sparse())
        for i, column in enumerate(profiles)
    )
    return create_small_dataframe(
        spark,
        rows,
        "column_name string, column_no int, missing_ratio double, dropped boolean",
    )
