"""Idempotent merges of new batches into stored scores and category codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from outskirts import storage
from outskirts.functions.columns import name_at
from outskirts.operators.categories import count_categories
from outskirts.operators.flags import FLAG, flag_anomalies
from outskirts.operators.forest import SCORE
from outskirts.operators.partitioning import with_prefix_sums
from outskirts.plans.model import ImportedForest
from outskirts.settings import DEFAULTS, Settings
from outskirts.sources import keyed_table
from outskirts.sources.keyed_table import KeyedTable


class ScoreStore:
    """A table of one score and flag per key, with the cutoff computed over all stored scores."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: ImportedForest,
        key: str,
        settings: Settings = DEFAULTS,
    ):
        self.table = KeyedTable(spark, path, [key])
        self.model = model
        self.key = key
        self.contamination = settings.contamination

    @storage.scratch_scope()
    def merge(self, batch_df: DataFrame) -> int:
        """Score rows with new keys and upsert them, along with stored rows whose flag changes under the new cutoff.

        Returns the resulting table version.
        """
        stored_df = None
        new_df = batch_df.dropDuplicates([self.key])
        if (version := self.table.version) is not None:
            stored_df = self.table.read().withColumnRenamed(FLAG, "stored_flag")
            # The table is scanned several times below, so materialize it to merge any deltas only once.
            stored_df = storage.materialize(stored_df) if version else stored_df
            new_df = new_df.join(stored_df.select(self.key), self.key, "left_anti")
        scored_df = self.model.score(new_df, [self.key])
        scored_df = storage.materialize(
            scored_df.selectExpr(self.key, SCORE, "int(NULL) AS stored_flag")
        )
        flagged = flag_anomalies(
            scored_df if stored_df is None else scored_df.unionByName(stored_df),
            self.contamination,
        )
        return self.table.upsert(
            flagged.rows.filter(f"NOT {FLAG} <=> stored_flag").select(
                self.key, SCORE, FLAG
            )
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return the current rows with ``was_anomaly``, their flag as of ``version`` (null for rows added since)."""
        previous_df = self.table.read(version).select(
            self.key, col(FLAG).alias("was_anomaly")
        )
        return self.table.read().join(previous_df, self.key, "left")


class CategoryLookup:
    """A lookup table of category codes and counts for the given string columns. Assigned codes never change."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self.spark, self.columns = spark, list(columns)
        self.table = KeyedTable(
            spark, storage.join(path, "categories"), ["column_name", "category"]
        )
        self._ledger = storage.join(path, "merged_messages")

    @storage.scratch_scope()
    def create(self, df: DataFrame) -> None:
        """Initialize the lookup by label-encoding ``df``. Does nothing if the lookup already exists."""
        if self.table.version is None:
            codes_df = with_prefix_sums(
                self._counts(df), ["category"], {"code": "1"}, by=["column_name"]
            )
            self.table.upsert(
                codes_df.selectExpr(
                    "column_name", "category", "code", "false AS is_new", "n_rows"
                ),
                0,
            )

    @storage.scratch_scope()
    def merge(self, batch_df: DataFrame, id_column: str) -> None:
        """Update the counts from unprocessed messages and assign the next available codes to new categories."""
        stored_df = self.table.read()
        version = self.table.version + 1
        messages_df = batch_df.select(id_column, *self.columns).distinct()
        processed_ids_df = messages_df.select(id_column).limit(0)
        if version > 1:
            start_version = max(
                1, version - 1 - (version - 1) % keyed_table.COMPACT_EVERY
            )
            processed_ids_df = self.spark.read.parquet(
                *map(self._ledger_page, range(start_version, version))
            )
        messages_df = storage.materialize(
            messages_df.join(processed_ids_df, id_column, "left_anti")
        )

        counts_df = self._counts(messages_df).withColumnRenamed("n_rows", "n_added")
        joined_df = storage.materialize(
            counts_df.join(stored_df, ["column_name", "category"], "left")
        )
        updates_df = joined_df.filter("code IS NOT NULL").selectExpr(
            "column_name", "category", "code", "is_new", "n_rows + n_added AS n_rows"
        )
        inserts_df = (
            with_prefix_sums(
                joined_df.filter("code IS NULL"),
                ["category"],
                {"rank": "1"},
                by=["column_name"],
            )
            .join(
                self._per_column(stored_df, "count(*) AS n_codes"),
                "column_name",
                "left",
            )
            .selectExpr(
                "column_name",
                "category",
                "coalesce(n_codes, 0) + rank AS code",
                "true AS is_new",
                "n_added AS n_rows",
            )
        )
        # Write the processed-ID log segment first, since it only takes effect once the lookup commits this version.
        # Periodically compact all earlier segments into it so they no longer need to be read.
        segment_df = messages_df.select(id_column)
        segment_df = (
            segment_df
            if version % keyed_table.COMPACT_EVERY
            else segment_df.union(processed_ids_df)
        )
        storage.save_table(segment_df, self._ledger_page(version))
        self.table.upsert(updates_df.union(inserts_df), version)

    def read(self) -> DataFrame:
        """Return the lookup with ``share``, each category's relative frequency within its column."""
        stored_df = self.table.read()
        with_totals_df = stored_df.join(
            self._per_column(stored_df, "sum(n_rows) AS n_total"), "column_name"
        )
        return with_totals_df.selectExpr(
            *stored_df.columns, "n_rows / n_total AS share"
        )

    def _counts(self, df: DataFrame) -> DataFrame:
        counts_df = count_categories(df, self.columns)
        return counts_df.select(
            name_at(self.columns, "column_no").alias("column_name"),
            "category",
            "n_rows",
        )

    def _ledger_page(self, version: int) -> str:
        return storage.join(self._ledger, str(version))

    @staticmethod
    def _per_column(stored_df: DataFrame, agg_expr: str) -> DataFrame:
        """Aggregate by ``column_name``. With one row per column, the result is always small enough to broadcast."""
        return broadcast(stored_df.groupBy("column_name").agg(expr(agg_expr)))
