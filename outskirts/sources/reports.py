"""Flat-file reports that load correctly in spreadsheet and dashboard tools.

A report is a directory of part files written in parallel. Each write overwrites the entire report.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from outskirts.errors import InputError
from outskirts.functions.columns import is_floating, slot, create_small_dataframe
from outskirts.session import session_config
from outskirts.storage import overwrite_writer

BYTE_ORDER_MARK = "\ufeff"
# Part numbers are zero-padded to five digits, so only this many files sort correctly by name.
MAX_ORDERED_PARTS = 100_000
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_NESTED_TYPES = (ArrayType, MapType, StructType)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": _TIME_FORMAT + "XXX",
    "timestampNTZFormat": _TIME_FORMAT,
}


def case_sensitive_names(spark: SparkSession, names: Sequence[str]):
    """Return a context manager that enables case sensitivity if any of the column names differ only in case."""
    if len({name.lower() for name in names}) == len(set(names)):
        return nullcontext()
    return session_config(spark, {"spark.sql.caseSensitive": "true"})


def check_first_column_name(name: str) -> None:
    """Reject a first column name that needs quoting. Spark has no BOM option, so the BOM is prepended to that name."""
    if re.search(r'[,"\r\n]', name):
        raise InputError(
            f"a report cannot start with a column whose name needs quotes; move or rename {name!r}"
        )


def sort_across_files(df: DataFrame, key: str) -> DataFrame:
    """Sort globally by ``key`` so that the order holds across part files when they are read in name order."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
        <= MAX_ORDERED_PARTS
    ):
        return df.orderBy(key)
    return df.repartitionByRange(MAX_ORDERED_PARTS, key).sortWithinPartitions(key)


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV in which every file starts with a byte order mark and the header.

    Nulls, NaNs and empty strings are written as empty fields, and nested values are serialized as JSON.
    """
    first_col, *other_cols = df.columns
    check_first_column_name(first_col)
    aliased_df = df.toDF(*map(slot, range(len(df.columns))))
    csv_df = aliased_df.selectExpr(
        *(_format_field(field.name, field.dataType) for field in aliased_df.schema)
    )
    with case_sensitive_names(df.sparkSession, other_cols):
        overwrite_writer(
            csv_df.toDF(BYTE_ORDER_MARK + first_col, *other_cols), path
        ).options(**_CSV_OPTIONS).csv(path)


def _format_field(column: str, data_type: DataType) -> str:
    if is_floating(data_type):
        return f"if(isnan({column}), NULL, {column})"
    if isinstance(data_type, StringType):
        return f"nullif({column}, '')"
    if isinstance(data_type, _NESTED_TYPES):
        return f"to_json({column})"
    return column


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report using its original schema. Empty fields become null, and nested values remain JSON strings."""
    types = [
        StringType() if isinstance(field.dataType, _NESTED_TYPES) else field.dataType
        for field in schema
    ]
    read_schema = StructType(
        [
            StructField(slot(position), data_type)
            for position, data_type in enumerate(types)
        ]
    )
    reader = spark.read.schema(read_schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path).toDF(*schema.names)


def write_lines(spark: SparkSession, lines: Sequence[str], path: str) -> None:
    """Write a short list to a single UTF-8 text file, preserving order and escaping embedded line breaks."""
    entries = [(line.replace("\r", "\\r").replace("\n", "\\n"),) for line in lines]
    overwrite_writer(
        create_small_dataframe(spark, entries, "line string").coalesce(1), path
    ).text(path)
