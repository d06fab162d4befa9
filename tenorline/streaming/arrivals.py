"""Ingestion counts per arrival-time interval, computed from the consumer's micro-batches."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    lit,
    size,
    when,
)

from tenorline import schemas
from tenorline.functions.text import extract_tag_words
from tenorline.functions.times import floor_time
from tenorline.sources.store import Store
from tenorline.sources.table_spec import TableSpec
from tenorline.streaming.store_view import Batch, StoreView

_COUNT_COLUMNS = ("line_count", "rejected", "sentence_rows", "tag_rows")
_PARTIAL_COUNTS_TABLE = TableSpec(
    schemas.struct(
        batch_start=schemas.TIMESTAMP,
        batch_no=schemas.LONG,
        **dict.fromkeys(_COUNT_COLUMNS, schemas.LONG)
    ),
    key=("batch_start", "batch_no"),
    precedence=_COUNT_COLUMNS,
    partition="month",
    time="batch_start",
)


class ArrivalCounts(StoreView):
    """Counts lines, rejects, sentences and tags per arrival interval, including duplicates.

    Uses the lines the consumer has already parsed and does not read the store. Each batch writes
    its own partial counts per interval, so a replayed batch overwrites the same rows.
    Lines without ordering metadata have no arrival time and are counted under a null ``batch_start``.
    """

    def __init__(self, store: Store, seconds: int = 10, name: str = "arrivals"):
        self._seconds = seconds
        self._parts = store.table(name, _PARTIAL_COUNTS_TABLE)

    @contextmanager
    def merging(self, batch: Batch) -> Iterator[None]:
        yield
        self._parts.upsert(self._counted(batch))

    def read(self) -> DataFrame:
        return (
            self._parts.read()
            .groupBy("batch_start")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        )

    def settle(self) -> None:
        self._parts.compact()

    def _counted(self, batch: Batch) -> DataFrame:
        is_valid = col("reason").isNull()
        tag_count = aggregate(
            "sentences",
            lit(0),
            lambda acc, s: acc
            + coalesce(
                array_size(extract_tag_words(s["sentence"], s["score"])), lit(0)
            ),
        )
        return batch.lines.groupBy(
            floor_time(col("received_at"), self._seconds).alias("batch_start")
        ).agg(
            lit(batch.number).alias("batch_no"),
            count("*").alias("line_count"),
            count("reason").alias("rejected"),
            F.sum(when(is_valid, size("sentences")).otherwise(0)).alias(
                "sentence_rows"
            ),
            F.sum(when(is_valid, tag_count).otherwise(0)).alias("tag_rows"),
        )
