"""Streaming ingestion of CSV files into a table with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from outskirts.functions.cells import SQL_TYPES, try_cast_cell
from outskirts.functions.columns import slot, total
from outskirts.functions.dates import parse_date
from outskirts.settings import DEFAULTS, Settings
from outskirts.sources.csv_files import CsvFiles
from outskirts.streaming.base import StreamJob


@dataclass(frozen=True)
class ColumnSpec:
    """A column of the target table. ``type`` is integer, float, boolean, string or a date format.

    ``header`` is the exact column name in the source files, if it differs from ``name``.
    """

    name: str
    type: str
    header: str | None = None

    def read(self, cell: str) -> str:
        return (
            try_cast_cell(cell, self.type)
            if self.type in SQL_TYPES
            else parse_date(cell, self.type)
        )


class CsvIngest(StreamJob):
    """Appends records exactly once from a stream of CSV files with varying encodings and headers.

    A value that cannot be cast becomes null and is counted in ``n_bad_cells``. Unreadable files are quarantined
    with the failure reason. Each micro-batch writes one partition of both tables, which a replay overwrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[ColumnSpec],
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, path)
        self.columns, self.settings = columns, settings

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.each_batch(stream_df, self._load)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder("records")).drop("batch_id")

    def set_aside(self) -> DataFrame:
        return self.spark.read.parquet(self.folder("set_aside")).drop("batch_id")

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        files = CsvFiles(batch_df, self.settings)
        raw_df = files.records([spec.header or spec.name for spec in self.columns])
        value_cols = [f"value{i}" for i in range(len(self.columns))]
        bad_count_expr = total(
            [
                f"int({slot(i)} IS NOT NULL AND {col} IS NULL)"
                for i, col in enumerate(value_cols)
            ]
        )
        records_df = (
            raw_df.selectExpr(
                "*",
                *(
                    f"{spec.read(slot(i))} AS {value_cols[i]}"
                    for i, spec in enumerate(self.columns)
                ),
            )
            .selectExpr("file_path", "record_no", *value_cols, bad_count_expr)
            .toDF(
                "file_path",
                "record_no",
                *(spec.name for spec in self.columns),
                "n_bad_cells",
            )
        )
        for table_name, df in (("records", records_df), ("set_aside", files.set_aside)):
            df.write.mode("overwrite").parquet(
                self.folder(table_name, f"batch_id={batch_id}")
            )
