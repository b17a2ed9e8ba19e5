"""Base class for streaming jobs: checkpoint and output directories, triggers and common sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from outskirts import storage
from outskirts.session import session_config
from outskirts.sources.keyed_table import KeyedTable

_STATE_STORE = "spark.sql.streaming.stateStore"
# For jobs that retain state for every key indefinitely, so the state must be kept off the JVM heap.
ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that can be stopped at any point and restarted on the same ``path`` without data loss or duplicates."""

    config: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformations and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or with ``availableNow`` by default."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.writer(stream_df)
            .option("checkpointLocation", self.folder("checkpoint"))
            .trigger(**trigger)
        )
        # The checkpoint fixes the shuffle partition count on the first run, and the default of 200 suits few clusters.
        defaults = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            ),
            **self.config,
        }
        missing_conf = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        with session_config(self.spark, missing_conf):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop the query and return the job's output."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def folder(self, *parts: str) -> str:
        return storage.join(self.path, *parts)

    def each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` sink that calls ``handler`` and then drops its scratch tables.

        ``handler`` must be idempotent because a micro-batch can be replayed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with storage.scratch_scope():
                handler(batch_df, batch_id)

        return stream_df.writeStream.foreachBatch(process_batch)

    def upsert_each_batch(
        self, aggregated_df: DataFrame, table: KeyedTable
    ) -> DataStreamWriter:
        """Build a sink that upserts the updated rows of a streaming aggregation into ``table``."""

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # A replayed batch is already stored, but Spark commits its state only if the rows are computed.
                updates_df.write.format("noop").mode("append").save()
            else:
                table.upsert(updates_df, batch_id)

        return self.each_batch(aggregated_df, upsert_batch).outputMode("update")
