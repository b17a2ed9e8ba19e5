"""Batch and streaming readers for typed tables in a data directory, and a union helper."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from outskirts import storage
from outskirts.functions.columns import slot

# Limit the micro-batch size so that a large backlog is processed in resumable steps.
_BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read a table as a stream. The table may be a single file or a directory that receives new files."""
    # The streaming file source requires a directory or a glob, so use a glob that matches only this path.
    escaped_path = storage.escape_glob(storage.join(data_dir, name))
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", _BYTES_PER_BATCH
    )
    return reader.parquet(escaped_path + "[.]parquet")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by case-sensitive column name, with columns in first-seen order. Missing columns are null."""
    names = list(dict.fromkeys(name for df in dfs for name in df.columns))
    aliases = {name: slot(position) for position, name in enumerate(names)}
    aliased_dfs = (df.toDF(*(aliases[name] for name in df.columns)) for df in dfs)
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), aliased_dfs
    ).toDF(*names)
