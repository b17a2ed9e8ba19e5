"""Streaming jobs that score incoming rows with a pretrained model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, col, desc, expr, lit, row_number
from pyspark.sql.streaming import DataStreamWriter

from outskirts.functions.columns import FEATURES
from outskirts.operators.explain import explain
from outskirts.operators.flags import FLAG, Flagged, is_above_cutoff
from outskirts.operators.forest import SCORE
from outskirts.plans.model import AnomalyModel, ImportedForest
from outskirts.sources.keyed_table import KeyedTable
from outskirts.streaming.base import ROCKSDB_STATE_CONF, StreamJob


def _deduplicate_within_batches(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would otherwise go to one task.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), np.arange(len(keys)))

    return stream_df.filter(is_first_in_batch.asNondeterministic()(key))


@dataclass(frozen=True)
class AlertConfig:
    """Alerting settings for a stream: the model, score cutoff and deduplication ``key``.

    By default, duplicates are dropped however late they arrive, so every key stays in the state store indefinitely.
    If lateness is bounded, set ``watermark``, e.g. ``("received_at", "7 days")``. Older keys are then evicted, and
    rows that arrive behind the watermark are dropped.
    """

    model: ImportedForest
    key: str
    cutoff: float = 0.5
    watermark: tuple[str, str] | None = None

    def judge(
        self, stream_df: DataFrame, carry: Sequence[str], keep_features: bool
    ) -> DataFrame:
        """Return one row per key with its score, ``is_alert`` and the passthrough columns in ``carry``."""
        if self.watermark:
            time_col, delay = self.watermark
            stream_df = stream_df.withColumn(
                "_time", col(time_col).cast("timestamp")
            ).withWatermark("_time", delay)
            carry = [*carry, "_time"]
        scored_df = self.model.score(
            _deduplicate_within_batches(stream_df, self.key), [self.key, *carry]
        )
        if not keep_features:
            scored_df = scored_df.drop(FEATURES)
        deduplicate = (
            scored_df.dropDuplicatesWithinWatermark
            if self.watermark
            else scored_df.dropDuplicates
        )
        return deduplicate([self.key]).withColumn(
            "is_alert", is_above_cutoff(self.cutoff)
        )


class ExplainedScores(StreamJob):
    """Appends one row per new key with its score and, for alerts, the top contributing feature."""

    config = ROCKSDB_STATE_CONF

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        alert_config: AlertConfig,
        carry: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.alerting, self.carry = alert_config, carry

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scored_df = self.alerting.judge(stream_df, self.carry, keep_features=True)
        shap_df = explain(
            scored_df, self.alerting.model.forest, where=col("is_alert") == 1
        )
        output_df = shap_df.select(
            self.alerting.key,
            *self.carry,
            SCORE,
            "is_alert",
            "top_feature",
            "top_shap_value",
        )
        return output_df.writeStream.format("parquet").option(
            "path", self.folder("scores")
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder("scores"))


class DailyAlertRates(StreamJob):
    """Maintains the alert rate per group and day. Late rows update the aggregate for their event date."""

    config = ROCKSDB_STATE_CONF

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        alert_config: AlertConfig,
        group: str,
        time: str,
    ):
        super().__init__(spark, path)
        self.alerting = alert_config
        self.group = group
        self.time = time
        self.table = KeyedTable(spark, self.folder("rates"), [group, "day"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scored_df = self.alerting.judge(
            stream_df, [self.group, self.time], keep_features=False
        )
        rates_df = scored_df.groupBy(
            self.group, col(self.time).cast("date").alias("day")
        ).agg(
            expr("count(*) AS n_rows"),
            expr("sum(is_alert) AS n_alerts"),
            expr("sum(is_alert) / count(*) AS alert_rate"),
            expr(f"max({SCORE}) AS max_score"),
        )
        return self.upsert_each_batch(rates_df, self.table)

    def read(self) -> DataFrame:
        return self.table.read()


class ResultUpsert(StreamJob):
    """Scores full-row update messages and upserts them into a table, keeping the highest message id per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        message_id: str,
        carry: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.key, self.message_id = key, message_id
        self.carry = [key, message_id, *carry]
        self.table = KeyedTable(
            spark, self.folder("results"), [key], newest_by=message_id
        )

    def initialize(self, model: AnomalyModel, flagged: Flagged) -> None:
        """Save the model and seed the table with its training rows. Does nothing if already initialized."""
        if self.table.version is None:
            model.save(self.spark, self.folder("model"))
            initial_df = model.axes.project(flagged.rows).withColumn(
                self.message_id, lit(None).cast("bigint")
            )
            self.table.upsert(self._stored_columns(initial_df), 0)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        model = AnomalyModel.load(self.spark, self.folder("model"))

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            recency_rank = row_number().over(
                Window.partitionBy(self.key).orderBy(desc(self.message_id))
            )
            latest_df = batch_df.withColumn("_place", recency_rank).filter("_place = 1")
            self.table.upsert(
                self._stored_columns(model.transform(latest_df, self.carry)),
                batch_id + 1,
            )

        return self.each_batch(stream_df, upsert_batch)

    def read(self) -> DataFrame:
        return self.table.read()

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*self.carry, SCORE, FLAG, "pc1", "pc2")
