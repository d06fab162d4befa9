"""Fault injection for recovery testing: fail the consumer between its two writes, then resume it."""

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tenorline.sources.store import Store
from tenorline.streaming.consumer import LineConsumer, stream_lines


class _FailingConsumer(LineConsumer):
    """Fails after writing sentences and before writing tags, from batch ``stop_from_batch`` onward."""

    def __init__(self, store: Store, stop_from_batch: int):
        super().__init__(store)
        self._stop_from_batch = stop_from_batch
        self._armed = False
        self.stopped = False

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._armed = batch_id >= self._stop_from_batch
        super().write_batch(batch_df, batch_id)

    def write_tags(self, posts: DataFrame) -> None:
        if self._armed:
            self.stopped = True
            raise InterruptedError(
                "The drill stops the consumer between its two writes."
            )
        super().write_tags(posts)


def ingest_with_injected_failure(
    store: Store, lines: DataFrame, num_batches: int = 3
) -> bool:
    """Ingest ``lines`` in several batches, fail in the second to last, and restart from the checkpoint.

    The resulting store matches that of an uninterrupted run. Returns whether the failure was
    triggered, which requires a batch with tags.
    """
    spark = store.spark
    landing_path = f"{store.path}/landing"
    lines.repartition(
        num_batches * max(lines.rdd.getNumPartitions(), 1), "line_no"
    ).write.parquet(landing_path)
    num_files = len(spark.read.schema(lines.schema).parquet(landing_path).inputFiles())
    files_per_batch = max(math.ceil(num_files / num_batches), 1)
    source = stream_lines(spark, landing_path, files_per_batch=files_per_batch)

    failing_consumer = _FailingConsumer(
        store, stop_from_batch=math.ceil(num_files / files_per_batch) - 2
    )
    try:
        failing_consumer.catch_up(source)
    except StreamingQueryException:
        if not failing_consumer.stopped:
            raise
    LineConsumer(store).catch_up(source)
    return failing_consumer.stopped
