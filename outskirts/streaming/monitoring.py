"""Running statistics of a stream, updated incrementally without rescanning earlier rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from outskirts import storage
from outskirts.functions.columns import create_small_dataframe
from outskirts.operators.moments import Moments, compute_feature_moments
from outskirts.operators.profile import describe_numbers
from outskirts.operators.projection import COMPONENTS, compute_principal_axes
from outskirts.sources.keyed_table import KeyedTable
from outskirts.streaming.base import StreamJob


class RunningProfile(StreamJob):
    """Tracks the missing count, mean and variance of each column of a numeric stream, with one state row per column."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, self.folder("profile"), ["name"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        profile_df = describe_numbers(stream_df)
        # Seed the table at version -1 so that every column is listed before the first micro-batch.
        initial_rows = [
            (name, 0, 0, 0, False, None, None) for name in stream_df.columns
        ]
        self.table.upsert(
            create_small_dataframe(
                self.spark, initial_rows, profile_df.schema.toNullable().toDDL()
            ).coalesce(1),
            -1,
        )
        return self.upsert_each_batch(profile_df, self.table)

    def read(self) -> DataFrame:
        return self.table.read()


class RunningAxes(StreamJob):
    """Incrementally updates the first two principal components of a stream with a ``features`` column.

    Each micro-batch merges its moments with those stored by the previous batch, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, features: Sequence[str]):
        super().__init__(spark, path)
        self.features = list(features)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.each_batch(stream_df, self._update)

    def read(self) -> DataFrame:
        """Return one row per component and non-constant feature, with the loading and explained variance ratio."""
        file_names = sorted(
            storage.children(self.spark, self.folder("axes")), reverse=True
        )
        states = (
            storage.read_json(self.spark, self.folder("axes", name))
            for name in file_names
        )
        axes = next((state["axes"] for state in states if state), [])
        schema = "component string, feature string, loading double, explained_variance_ratio double"
        return create_small_dataframe(self.spark, axes, schema)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        n_features = len(self.features)
        moments = compute_feature_moments(batch_df, n_features)
        if batch_id:
            previous_state = storage.read_json(self.spark, self._state(batch_id - 1))
            moments = Moments.unpack(previous_state["moments"], n_features).merge(
                moments
            )
        rows = []
        if len(varying_indices := np.flatnonzero(moments.varies)):
            axes = compute_principal_axes(moments.select(varying_indices))
            for component, loadings, ratio in zip(
                COMPONENTS, axes.loadings.tolist(), axes.ratios
            ):
                rows += [
                    (component, self.features[i], loading, ratio)
                    for i, loading in zip(varying_indices, loadings)
                ]
        storage.write_json(
            self.spark,
            self._state(batch_id),
            {"axes": rows, "moments": moments.pack().tolist()},
        )

    def _state(self, batch_id: int) -> str:
        return self.folder("axes", f"{batch_id:012d}.json")
