"""Jobs that process the inbox: a folder of CSV files with mixed encodings, inconsistent headers and corrupt data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from outskirts import storage
from outskirts.errors import InputError
from outskirts.functions.columns import create_small_dataframe
from outskirts.operators.preparation import prepare_features, select_features
from outskirts.plans import job
from outskirts.queries.datasets import (
    INPUT_FOLDER,
    read_inbox_csv_files,
    resolve_output_folder,
    restore_inbox,
)
from outskirts.session import run_concurrently
from outskirts.settings import Settings
from outskirts.sources import encodings
from outskirts.sources.csv_files import IGNORED, CsvFiles, unpivot_typed_cells
from outskirts.sources.files import read_archived_files, is_csv_in, restore_archive
from outskirts.sources.reports import write_csv, write_lines
from outskirts.sources.tables import read_table

log = logging.getLogger(__name__)

OVERSEAS_FOLDER = f"{INPUT_FOLDER}/overseas"
FIRST_RUN_ON = "2024-10-01"


def detect_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding and size of each input CSV file. The encoding is null if no supported one matches."""
    return encodings.detect_encodings(read_inbox_csv_files(spark, data_dir))


def detect_encodings_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guess the encoding of every inbox file, including overseas files, with a confidence score."""
    return encodings.guess_encodings(
        read_archived_files(read_table(spark, data_dir, "inbox_files"))
    )


def csv_file_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each file as read, ignored or unreadable, and write a report of the unreadable files."""
    files = CsvFiles(read_inbox_csv_files(spark, data_dir), keep_records=False)
    write_csv(files.set_aside, resolve_output_folder(spark, output_dir, job.SET_ASIDE))
    status_df = files.verdicts.selectExpr(
        "file_path", "status", "array_size(header) AS n_columns", "n_records"
    )
    ignored_df = read_table(spark, data_dir, "inbox_files").filter(
        ~is_csv_in(INPUT_FOLDER)
    )
    return status_df.unionByName(
        ignored_df.selectExpr("file_path", f"'{IGNORED}' AS status"),
        allowMissingColumns=True,
    )


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every non-null cell in the input folder as a string, keyed by file, record and column."""
    files = CsvFiles.in_folder(spark, restore_inbox(spark, data_dir))
    write_csv(files.set_aside, resolve_output_folder(spark, output_dir, job.SET_ASIDE))
    return files.cells()


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's index in the combined table, for tracing report rows back to their source files."""
    return CsvFiles(
        read_inbox_csv_files(spark, data_dir), keep_records=False
    ).positions()


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged schema of the input files: each column's position, type and value count."""
    return CsvFiles(read_inbox_csv_files(spark, data_dir)).column_types()


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct headers and the columns missing from each, to help diagnose sparse columns."""
    return CsvFiles(read_inbox_csv_files(spark, data_dir), keep_records=False).layouts()


def type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that force a numeric or boolean column to string, with their source file and record."""
    return CsvFiles(read_inbox_csv_files(spark, data_dir)).type_conflicts()


def csv_load_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the input files as one typed table, then read it back and return its non-null cells."""
    table = CsvFiles.in_folder(spark, restore_inbox(spark, data_dir)).load()
    output_dir = resolve_output_folder(spark, output_dir, "loaded")
    write_csv(table.files.set_aside, storage.join(output_dir, job.SET_ASIDE))
    table.save(storage.join(output_dir, "table"))
    return unpivot_typed_cells(
        storage.load_table(spark, storage.join(output_dir, "table"))
    )


def folder_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed, standardized features for each record in the input folder."""
    table = CsvFiles.in_folder(spark, restore_inbox(spark, data_dir)).load()
    long_df = prepare_features(table.rows, key=table.key, columns=table.names).long()
    return long_df.toDF("row_index", *long_df.columns[1:]).select(
        "row_index", "feature", "feature_no", "z"
    )


def excluded_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the columns excluded from the model with their reasons, and write their names as plain text."""
    table = CsvFiles(read_inbox_csv_files(spark, data_dir)).load()
    preparation = select_features(
        table.rows, key=table.key, columns=table.names
    ).preparation
    excluded_names = [name for name, _ in preparation.excluded]
    write_lines(
        spark,
        excluded_names,
        resolve_output_folder(spark, output_dir, job.EXCLUDED_COLUMNS),
    )
    return preparation.exclusions(spark)


def detect_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline and return each record's score, flag, top feature and PCA coordinates."""
    run = job.detect_anomalies(
        spark,
        restore_inbox(spark, data_dir),
        resolve_output_folder(spark, output_dir, "reports"),
    )
    return run.results_by_record().toDF(
        "row_index", "file_path", *job.RESULT_COLUMNS, "pc1", "pc2"
    )


def overseas_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the overseas shops' files with guessed encodings, and include each record's note."""
    input_dir = restore_inbox(spark, data_dir, OVERSEAS_FOLDER)
    settings = Settings(guess_encodings=True)
    files = CsvFiles.in_folder(spark, input_dir, settings, known_as=OVERSEAS_FOLDER)
    run = job.detect_anomalies(
        spark,
        files.load(cite=["note"]),
        resolve_output_folder(spark, output_dir, "reports"),
        settings,
    )
    return run.results_by_record().toDF(
        "row_index", "file_path", "record_no", "note", *job.RESULT_COLUMNS, "pc1", "pc2"
    )


def anomalies_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize anomalies by source file, with each file's highest-scoring record and its top feature."""
    return job.AnomalyJob(
        CsvFiles(read_inbox_csv_files(spark, data_dir)).load()
    ).results_by_file()


def run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline and return the single-row summary saved alongside the reports."""
    run = job.detect_anomalies(
        spark,
        restore_inbox(spark, data_dir),
        resolve_output_folder(spark, output_dir, "reports"),
    )
    return run.summary


def detect_anomalies_rerun(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline on files modified before ``FIRST_RUN_ON``, rerun it on all files, and count the report rows."""
    archive_df = read_table(spark, data_dir, "inbox_files")
    root, output_dir = storage.temporary_folder(spark, "inbox"), resolve_output_folder(
        spark, output_dir, "reports"
    )
    input_dir = storage.join(root, INPUT_FOLDER)
    first_run_filter = f"modified_at < TIMESTAMP_NTZ '{FIRST_RUN_ON}'"

    restore_archive(archive_df.filter(first_run_filter), root)
    try:
        job.detect_anomalies(spark, input_dir, output_dir)
    except InputError as error:
        log.warning("The first run had no usable input: %s", error)
    restore_archive(archive_df.filter(f"NOT {first_run_filter}"), root)
    job.detect_anomalies(spark, input_dir, output_dir)

    reports = {name: job.read_report(spark, output_dir, name) for name in job.REPORTS}
    dfs_by_metric = {
        "result_rows": reports[job.RESULT],
        "pca_2d_rows": reports[job.PCA_2D],
        "pca_variance_rows": reports[job.PCA_VARIANCE],
        "excluded_lines": reports[job.EXCLUDED_COLUMNS],
        "flagged_rows": reports[job.RESULT].filter("is_anomaly = 1"),
        "shap_summary_rows": reports[job.SHAP_SUMMARY],
    }
    counts = run_concurrently(spark, *(df.count for df in dfs_by_metric.values()))
    return create_small_dataframe(
        spark, [counts], ", ".join(f"{name} bigint" for name in dfs_by_metric)
    )
