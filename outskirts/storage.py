"""Helpers for shared storage paths, small JSON documents, and intermediate tables."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from outskirts.functions.columns import alias_by_position, select_columns
from outskirts.session import session_config

# Limit on concurrent partition writers per task. A task that reaches it falls back to sorting its rows first.
MAX_OPEN_FOLDERS = 32
_TABLE_MANIFEST = "_table.json"
# Small dictionary pages halve the size of a table of codes and date parts; large ones only slow down writes.
_PARQUET_OPTIONS = {"parquet.dictionary.page.size": 16 * 2**10}
# Divide the buffer memory of a single writer among a task's concurrent writers.
_FOLDER_OPTIONS = {
    "parquet.block.size": 2**27 // MAX_OPEN_FOLDERS,
    "parquet.page.size": 2**20 // MAX_OPEN_FOLDERS,
}
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "scoped_tables", default=None
)


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def list_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Lazily yield the name and size of each file directly inside a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if (status := statuses.next()).isFile():
            yield status.getPath().getName(), status.getLen()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(path))


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises ``FileExistsError`` if ``path`` contains anything but Spark output."""
    spark = df.sparkSession
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        _, spark_output_glob = _resolve_hadoop_path(
            spark, join(escape_glob(path), "{part-*,_*,.*.crc}")
        )
        if len(fs.listStatus(hadoop_path)) > len(
            fs.globStatus(spark_output_glob) or ()
        ):
            raise FileExistsError(
                f"{path} holds files that are not earlier output, and is left as it is"
            )
    return df.write.mode("overwrite")


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Return the JSON document at ``path``, or None if it is missing or malformed, as after an interrupted write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing table, and return a DataFrame that reads it.

    Column names that differ only in case cannot be written to Parquet, so such tables use positional aliases.
    The manifest always stores the original names and is written last as the commit marker.
    """
    output_df = alias_by_position(df)[0] if _has_case_collision(df) else df
    overwrite_writer(output_df, path).options(**_PARQUET_OPTIONS).parquet(path)
    manifest = {"columns": df.columns, "schema": output_df.schema.jsonValue()}
    write_json(df.sparkSession, join(path, _TABLE_MANIFEST), manifest)
    return df.sparkSession.read.schema(output_df.schema).parquet(path).toDF(*df.columns)


def has_table(spark: SparkSession, path: str) -> bool:
    return read_json(spark, join(path, _TABLE_MANIFEST)) is not None


def load_table(spark: SparkSession, path: str) -> DataFrame:
    manifest = read_json(spark, join(path, _TABLE_MANIFEST))
    if manifest is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return (
        spark.read.schema(StructType.fromJson(manifest["schema"]))
        .parquet(path)
        .toDF(*manifest["columns"])
    )


def _has_case_collision(df: DataFrame) -> bool:
    return len({name.lower() for name in df.columns}) < len(df.columns)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    if not (spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="outskirts-"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    return join(checkpoint_dir, f"{label}-{uuid.uuid4().hex}")


def temporary_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    path = scratch_path(spark, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table in the checkpoint directory and return that table.

    Unlike a cache, it survives executor loss, and later reads benefit from column pruning. It is deleted
    by ``discard``, when the enclosing ``scratch_scope`` exits, or otherwise when the application exits.

    The table is partitioned by the ``partition_by`` columns, so filters on them use partition pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    output_df = alias_by_position(df)[0] if _has_case_collision(df) else df
    writer = output_df.write.options(**_PARQUET_OPTIONS)
    if partition_by:
        with session_config(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FOLDERS)}
        ):
            writer.options(**_FOLDER_OPTIONS).partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)

    table = spark.read.schema(output_df.schema).parquet(path)
    # Restore the column order, since Spark moves partition columns to the end.
    table = (select_columns(table, output_df.columns) if partition_by else table).toDF(
        *df.columns
    )
    _materialized[table] = path
    if (scope := _scoped_tables.get()) is not None:
        scope.append(table)
    return table


def discard(table: DataFrame | None) -> None:
    """Delete a table returned by ``materialize`` once it is no longer needed. No-op for any other input."""
    if table is not None and (path := _materialized.pop(table, None)):
        fs, hadoop_path = _resolve_hadoop_path(table.sparkSession, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the tables created by ``materialize`` within this context and delete them on exit."""
    tables: list[DataFrame] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            discard(table)
