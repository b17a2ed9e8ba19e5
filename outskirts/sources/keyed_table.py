"""Merge-on-read upserts on plain Parquet: each change set is a new directory, and reads keep the latest row per key.

Write cost therefore scales with the change set rather than the table, and nothing is rewritten in place.
A version is committed once its manifest exists, so an interrupted write is invisible to readers and safe to retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, expr

from outskirts import storage

# Compact into a full snapshot after this many versions, which bounds the number of change sets a read merges.
COMPACT_EVERY = 25
_CHANGES, _SNAPSHOTS = "changes", "snapshots"


@dataclass(frozen=True)
class KeyedTable:
    """A persisted, single-writer table with one row per ``key``. Key comparison is null-safe.

    Duplicate keys resolve to the row with the highest ``newest_by`` value, falling back to the most recent write.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    newest_by: str | None = None

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if nothing has been written."""
        return self._latest(_CHANGES)

    def has(self, version: int) -> bool:
        return storage.has_table(self.spark, self._folder(_CHANGES, version))

    def upsert(self, changes: DataFrame, version: int | None = None) -> int:
        """Upsert ``changes``, which must have at most one row per key, as the given version (default: the next).

        A committed version is never overwritten, so replaying a batch is idempotent.
        """
        if version is None:
            version = 0 if (latest := self.version) is None else latest + 1
        if not self.has(version):
            storage.save_table(changes, self._folder(_CHANGES, version))
        if version - (self._latest(_SNAPSHOTS) or 0) >= COMPACT_EVERY:
            self.compact()
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of the given version (default: the latest)."""
        version = self._latest(_CHANGES, version)
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        versions = [v for v in self._versions(_CHANGES) if v <= version]
        snapshot_version = self._latest(_SNAPSHOTS, version)
        kind, base_version = (
            (_CHANGES, versions[0])
            if snapshot_version is None
            else (_SNAPSHOTS, snapshot_version)
        )
        base = storage.load_table(self.spark, self._folder(kind, base_version))
        change_paths = [self._folder(_CHANGES, v) for v in versions if v > base_version]
        if not change_paths:
            return base

        reader = self.spark.read.schema(base.schema).option(
            "basePath", storage.join(self.path, _CHANGES)
        )
        changes = reader.parquet(*change_paths)
        # Rank only rows with changed keys. As long as the changes are small, the other rows are not shuffled.
        changed_keys = changes.select(*self.key).toDF(
            *(f"_{name}" for name in self.key)
        )
        join_cond = expr(" AND ".join(f"{name} <=> _{name}" for name in self.key))
        candidates = changes
        if self.newest_by:
            candidates = changes.unionByName(
                base.join(changed_keys, join_cond, "left_semi"),
                allowMissingColumns=True,
            )
        newest_first = [
            desc_nulls_last(name) for name in (self.newest_by, "written_in") if name
        ]
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(*newest_first)
        )
        ranked = candidates.withColumn("_place", row_number)
        return base.join(changed_keys, join_cond, "left_anti").union(
            ranked.filter("_place = 1").select(*base.columns)
        )

    def compact(self) -> list[str]:
        """Write a full snapshot of the latest version so that reads no longer need to merge change sets.

        Returns the directories needed only to read older versions, which a retention job can delete.
        """
        version = self.version
        if self._latest(_SNAPSHOTS) != version:
            storage.save_table(self.read(version), self._folder(_SNAPSHOTS, version))
        return [
            self._folder(kind, v)
            for kind in (_CHANGES, _SNAPSHOTS)
            for v in self._versions(kind)
            if v < version
        ]

    def _folder(self, kind: str, version: int) -> str:
        return storage.join(self.path, kind, f"written_in={version}")

    def _versions(self, kind: str) -> list[int]:
        names = storage.children(self.spark, storage.join(self.path, kind))
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith("written_in=")
        )

    def _latest(self, kind: str, max_version: int | None = None) -> int | None:
        candidates = (
            v
            for v in reversed(self._versions(kind))
            if max_version is None or v <= max_version
        )
        return next(
            (
                v
                for v in candidates
                if storage.has_table(self.spark, self._folder(kind, v))
            ),
            None,
        )
