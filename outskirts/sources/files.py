"""Sets of raw files represented as DataFrames.

A file set has the columns ``file_path`` and ``n_bytes``, plus either a ``uri`` for tasks to read or the inline
``content``. Directories are read through Arrow file systems because Spark's binary file source skips
empty files and names that start with a dot or underscore, and cannot read byte ranges.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, substr

from outskirts import storage
from outskirts.errors import InputError
from outskirts.functions.columns import create_small_dataframe
from outskirts.operators.partitioning import repartition_if_small

PAGE_FILES = 100_000
_LISTING_SCHEMA = "name string, n_bytes bigint"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileSystemResolver:
    """Resolves qualified Hadoop paths to Arrow file systems, caching one per scheme and authority."""

    def __init__(self) -> None:
        self._stores: dict[str, tuple[arrow_fs.FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[arrow_fs.FileSystem, str]:
        scheme, authority, path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
        ).groups("")
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in self._stores:
            self._stores[root] = arrow_fs.FileSystem.from_uri(root)
        fs, prefix = self._stores[root]
        return fs, prefix.rstrip("/") + path

    def open(self, file: dict) -> pa.NativeFile:
        """Open the file described by a file set row for random access."""
        if "content" in file:
            return pa.BufferReader(file["content"])
        fs, path = self.locate(file["uri"])
        return fs.open_input_file(path)


def list_folder(
    spark: SparkSession, folder: str, path_prefix: str | None = None
) -> DataFrame:
    """List a directory's files non-recursively, prefixing ``file_path`` with ``path_prefix`` or the directory name.

    The listing is paginated, and full pages are spilled to a manifest table in the checkpoint directory.
    """
    uri = storage.qualify_path(spark, folder)
    fs, path = FileSystemResolver().locate(uri)
    if fs.get_file_info(path).type != arrow_fs.FileType.Directory:
        raise InputError(f"the input folder does not exist: {folder}")
    entries = (
        _list_local_files(path)
        if isinstance(fs, arrow_fs.LocalFileSystem)
        else storage.list_files(spark, uri)
    )
    manifest_path = None
    while len(page := list(islice(entries, PAGE_FILES))) == PAGE_FILES:
        manifest_path = manifest_path or storage.temporary_folder(spark, "listing")
        create_small_dataframe(spark, page, _LISTING_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(manifest_path)
    listing = create_small_dataframe(spark, page, _LISTING_SCHEMA)
    if manifest_path:
        listing = listing.union(
            spark.read.schema(_LISTING_SCHEMA).parquet(manifest_path)
        )
    return listing.select(
        concat(lit((path_prefix or posixpath.basename(uri)) + "/"), "name").alias(
            "file_path"
        ),
        "n_bytes",
        concat(lit(uri + "/"), "name").alias("uri"),
    )


def _list_local_files(path: str) -> Iterator[tuple[str, int]]:
    """Yield each local file's name and size. Avoids Hadoop, which lists eagerly and fails on names with a colon."""
    with os.scandir(path) as entries:
        yield from (
            (entry.name, entry.stat().st_size) for entry in entries if entry.is_file()
        )


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the CSV files that arrive in a directory. Hidden and empty files are treated as in-progress uploads."""
    uri = storage.qualify_path(spark, folder)
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter="*.csv", maxFilesPerTrigger=files_per_batch)
        .load(uri)
    )
    path_suffix = expr("concat('/', substring_index(path, '/', -1))")
    return file_stream.select(
        concat(lit(posixpath.basename(uri)), path_suffix).alias("file_path"),
        col("length").alias("n_bytes"),
        concat(lit(uri), path_suffix).alias("uri"),
    )


def read_archived_files(archive: DataFrame) -> DataFrame:
    """Convert an archive table with the columns ``file_path`` and ``file_bytes`` to a file set."""
    return archive.selectExpr(
        "file_path",
        "bigint(octet_length(file_bytes)) AS n_bytes",
        "file_bytes AS content",
    )


def is_csv_in(folder_name: str) -> Column:
    """Return a case-sensitive predicate testing whether ``file_path`` is a ``.csv`` file directly in the directory."""
    path = col("file_path")
    prefix = f"{folder_name}/"
    return (
        path.startswith(prefix)
        & path.endswith(".csv")
        & ~substr(path, lit(len(prefix) + 1)).contains("/")
    )


def restore_archive(archive: DataFrame, folder: str) -> None:
    """Write the files of an archive table under ``folder`` from the executors. Retries are idempotent."""
    root = storage.qualify_path(archive.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystemResolver().locate(root)
        created_dirs = set()
        for batch in batches:
            for file in batch.to_pylist():
                target = posixpath.normpath(
                    posixpath.join(base_path, file["file_path"])
                )
                if not target.startswith(base_path + "/"):
                    raise InputError(f"{file['file_path']} lies outside the folder")
                if (parent := posixpath.dirname(target)) not in created_dirs:
                    fs.create_dir(parent)
                    created_dirs.add(parent)
                with fs.open_output_stream(target, compression=None) as output:
                    output.write(file["file_bytes"])
            yield batch.select(["file_path"])

    written = repartition_if_small(
        archive.select("file_path", "file_bytes")
    ).mapInArrow(write_files, "file_path string")
    written.write.format("noop").mode("append").save()
