"""Base classes for streaming jobs: checkpointing, triggers and idempotent sinks."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tenorline.runtime import session_settings
from tenorline.sources.keyed import KeyedTable
from tenorline.sources.table_spec import TableSpec

DEFAULT_INTERVAL = "10 seconds"
# Batches between compactions: one hour at the default ten-second trigger.
COMPACT_EVERY = 360
# Number of past snapshots a view retains for readers that are still using one.
RETAINED_SNAPSHOTS = 30

_STATE_DEFAULTS = {
    # Keep state on disk so that a high-volume day's keys need not fit in the executor heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Updates are emitted immediately, so an empty micro-batch has nothing to add.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamingJob(ABC):
    """A streaming query that passes each micro-batch to ``write_batch``.

    On restart, Spark replays the unfinished batch with the same ID and rows. ``write_batch``
    must therefore be idempotent, even after a partial write.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self.spark = spark
        self.progress_folder = checkpoint_dir

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations before the sink. Aggregations emit only updated rows."""
        return source

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None: ...

    def start(
        self, source: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` or, if ``None``, process the available data and stop."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.transform(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
        )
        missing_settings = {
            k: v
            for k, v in _STATE_DEFAULTS.items()
            if self.spark.conf.get(k, None) is None
        }
        with session_settings(self.spark, missing_settings):
            return writer.start()

    def catch_up(self, source: DataFrame) -> None:
        """Process all data that has arrived since the last run, then compact the output."""
        self.start(source, interval=None).awaitTermination()
        self.settle()

    def settle(self) -> None:
        """Compact the job's output for efficient reads. Call only when no batch is running."""


class TableView(StreamingJob):
    """A job that upserts each batch's changed rows into the keyed table defined by ``SPEC``."""

    SPEC: TableSpec

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/progress")
        self.table = KeyedTable(spark, f"{folder}/table", self.SPEC)

    def changed_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("version", lit(batch_id))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.changed_rows(batch_df, batch_id))
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.settle()

    def settle(self) -> None:
        self.table.compact()

    def read(self) -> DataFrame:
        return self.table.read()
