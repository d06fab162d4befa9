"""Distinct tag row counts per time bucket, maintained incrementally from the store's keys."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, count, lit

from tenorline import schemas
from tenorline.functions.times import MINUTE, floor_time, utc_month
from tenorline.runtime import materialize_with_metrics
from tenorline.sources.store import Store
from tenorline.sources.table_spec import TableSpec
from tenorline.streaming.store_view import Batch, StoreView

# A line that arrives more than this long after its event time is outside the dashboard's range.
MAX_LATENESS = timedelta(hours=25)

# ``version`` is the number of the last batch that incremented the bucket.
_COUNTS_TABLE = TableSpec(
    schemas.struct(
        bucket_start=schemas.TIMESTAMP, hits=schemas.LONG, version=schemas.LONG
    ),
    key=("bucket_start",),
    precedence=("version", "hits"),
    partition="month",
    time="bucket_start",
)


class LiveHistogram(StoreView):
    """Counts each tag row exactly once despite duplicate or out-of-order lines, unless all of them are late.

    A watermark cannot guarantee this, and the view's only state is its counts. The tag table records
    each key's first arrival, so a batch counts the keys that become on time: new keys, and keys
    previously seen only in late lines. Counts are written before tags, and a replayed batch skips
    buckets whose version already equals its batch number.

    If the store already contains lines, the view first backfills their counts. From then on it must
    be registered with the consumer on every run.
    """

    def __init__(
        self, store: Store, bucket_seconds: int = 10 * MINUTE, name: str = "histogram"
    ):
        self._tags = store.tags
        self._bucket_seconds = bucket_seconds
        self.table = store.table(name, _COUNTS_TABLE)

    @contextmanager
    def merging(self, batch: Batch) -> Iterator[None]:
        if self.table.is_new() and not self._tags.is_new():
            self.table.replace(
                self._counted(
                    self._tags.read_stored().filter(_is_on_time("first_seen"))
                )
            )
        if batch.counts.tagged_posts:
            self._add(batch)
        yield

    def read(self) -> DataFrame:
        return self.table.read()

    def settle(self) -> None:
        self.table.compact()

    def _add(self, batch: Batch) -> None:
        newly_on_time = batch.tag_changes.filter(
            _is_on_time("after.first_seen") & ~_is_on_time("before.first_seen")
        )
        increments = self._counted(newly_on_time).withColumn(
            "version", lit(batch.number)
        )
        if self.table.is_new():
            self.table.replace(increments)
            return
        months = collect_set(utc_month(col("bucket_start")).cast("string"))
        increments, metrics = materialize_with_metrics(
            batch.scratch.table, increments, months=months
        )
        if metrics["months"]:
            existing = self.table.read_stored(metrics["months"]).toDF(
                "bucket_start", "old_hits", "old_version"
            )
            pending = increments.join(existing, "bucket_start", "left").filter(
                ~col("old_version").eqNullSafe(batch.number)
            )
            self.table.upsert(
                pending.withColumn("hits", col("hits") + coalesce("old_hits", lit(0)))
            )

    def _counted(self, keys: DataFrame) -> DataFrame:
        bucket = floor_time(col("datetime"), self._bucket_seconds).alias("bucket_start")
        return keys.groupBy(bucket).agg(count("*").alias("hits"))


def _is_on_time(first_seen_col: str) -> Column:
    return (col("datetime") >= col(first_seen_col) - lit(MAX_LATENESS)).eqNullSafe(True)
