"""Streaming jobs that ingest scored lines, raw posts or a JSON feed into a store."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    exists,
    lit,
    unix_micros,
    when,
)

from tenorline import schemas
from tenorline.functions.text import extract_tag_words
from tenorline.operators import messages
from tenorline.operators.joins import JoinSide
from tenorline.operators.lines import get_valid_posts, parse_lines, rejected
from tenorline.operators.rows import sentence_rows
from tenorline.operators.scoring import PostScorer
from tenorline.runtime import (
    ScratchTables,
    cached,
    run_concurrently,
    ensure_parallelism,
    staged,
)
from tenorline.sources import landed
from tenorline.sources.dataset import ParquetTable
from tenorline.sources.post_days import PostDayIndex, PostIds
from tenorline.sources.snapshots import Snapshots
from tenorline.sources.store import QUARANTINE_TABLE, Store
from tenorline.sources.table_spec import TableSpec
from tenorline.streaming.job import COMPACT_EVERY, StreamingJob
from tenorline.streaming.store_view import Batch, StoreView, extract_incoming_tags

# Materializes parsed or scored input for reuse across several writes: ``cached`` or ``staged``.
Materializer = Callable[[DataFrame], AbstractContextManager[DataFrame]]

# Counts are keyed by batch, so a replayed batch overwrites the same rows.
NOTICE_TABLE = TableSpec(
    schemas.struct(
        tweet_id=schemas.STRING,
        received_at=schemas.TIMESTAMP,
        batch=schemas.LONG,
        notices=schemas.LONG,
    ),
    key=("tweet_id", "received_at", "batch"),
    precedence=("notices",),
    partition="month",
    time="received_at",
    file_order=("tweet_id",),
)


class _StoreWriter(StreamingJob):
    """Upserts scored posts into the sentence table first, then the tag table."""

    def __init__(self, store: Store, name: str, ascii_only: bool, compact_every: int):
        super().__init__(store.spark, store.progress_folder(name))
        self.store = store.create()
        self.ascii_only = ascii_only
        self._compact_every = compact_every

    def write_sentences(self, posts: DataFrame) -> None:
        self.store.sentences.upsert(sentence_rows(posts))

    def write_tags(self, posts: DataFrame) -> None:
        self.store.tags.upsert(extract_incoming_tags(posts))

    def settle(self) -> None:
        self.store.compact()

    def _write_posts(self, posts: DataFrame, counts: Row) -> None:
        if counts.posts:
            self.write_sentences(posts)
        if counts.tagged_posts:
            self.write_tags(posts)

    def _compact_if_due(self, batch_id: int) -> None:
        if (batch_id + 1) % self._compact_every == 0:
            self.settle()


class LineConsumer(_StoreWriter):
    """Validates scored lines and upserts the sentence and tag tables, keeping the latest line per key.

    Invalid lines are quarantined with a rejection reason and do not affect the rest of the batch.

    The stream only requires a ``value`` column. Lines without a line number or file position are
    ordered by batch ID alone, and the invalid ones are stored per batch in ``bare_rejects``.

    ``views`` are updated from the same batches. If ``max_growth`` is set, the consumer also compacts
    whenever pending upserts reach that fraction of the day partitions they affect.
    """

    def __init__(
        self,
        store: Store,
        name: str = "lines",
        ascii_only: bool = True,
        compact_every: int = COMPACT_EVERY,
        views: Sequence[StoreView] = (),
        max_growth: float | None = None,
    ):
        super().__init__(store, name, ascii_only, compact_every)
        self.bare_rejects = Snapshots(
            self.spark, f"{store.path}/rejects/{name}", QUARANTINE_TABLE.schema
        )
        self.views = list(views)
        self._max_growth = max_growth

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ingest(
            landed.number_lines(batch_df, batch_id),
            batch_id=batch_id,
            is_bare=not landed.has_ordering_columns(batch_df),
        )
        if self._max_growth is not None:
            self.store.compact(self._max_growth)
        self._compact_if_due(batch_id)

    def backfill(self, lines: DataFrame) -> None:
        """Ingest an archive of numbered lines, of any size, and compact the store. Views are not updated."""
        self.ingest(lines, staged)
        self.settle()

    def settle(self) -> None:
        super().settle()
        run_concurrently(self.spark, *[view.settle for view in self.views])

    def ingest(
        self,
        lines: DataFrame,
        materialize: Materializer = cached,
        batch_id: int | None = None,
        is_bare: bool = False,
    ) -> Row:
        """Merge one batch of lines, parsing it once for all three writes and all views.

        Returns the counts of ``posts``, ``tagged_posts`` and ``rejected`` lines, and the ``last_arrival`` time.
        """
        is_valid = col("reason").isNull()
        parsed = parse_lines(ensure_parallelism(lines), self.ascii_only)
        with materialize(
            parsed.withColumn("value", when(~is_valid, col("value")))
        ) as materialized, ExitStack() as stack:
            counts = materialized.agg(
                count_if(is_valid).alias("posts"),
                count_if(is_valid & _has_tags()).alias("tagged_posts"),
                count("reason").alias("rejected"),
                unix_micros(F.max("received_at")).alias("last_arrival"),
            ).first()
            if self.views and batch_id is not None and counts.posts + counts.rejected:
                scratch = stack.enter_context(ScratchTables(self.spark, "batch"))
                batch = Batch(self.store, batch_id, materialized, counts, scratch)
                for view in self.views:
                    stack.enter_context(view.merging(batch))
            writes = [lambda: self._write_posts(get_valid_posts(materialized), counts)]
            if counts.rejected and is_bare:
                writes.append(
                    lambda: self.bare_rejects.publish(rejected(materialized), batch_id)
                )
            elif counts.rejected:
                writes.append(
                    lambda: self.store.quarantine.upsert(rejected(materialized))
                )
            run_concurrently(self.spark, *writes)
        return counts


class PostConsumer(_StoreWriter):
    """Splits and scores raw posts and upserts the sentence and tag tables, keeping the latest delivery.

    Posts are never serialized to lines, so they can safely contain delimiters and line breaks.
    """

    def __init__(
        self,
        store: Store,
        scorer: PostScorer,
        name: str = "posts",
        ascii_only: bool = True,
        compact_every: int = COMPACT_EVERY,
    ):
        super().__init__(store, name, ascii_only, compact_every)
        self._scorer = scorer

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ingest(batch_df)
        self._compact_if_due(batch_id)

    def backfill(self, posts: DataFrame) -> None:
        """Ingest an archive of raw posts, of any size, and compact the store."""
        self.ingest(posts, staged)
        self.settle()

    def ingest(self, posts: DataFrame, materialize: Materializer = cached) -> Row:
        """Merge one batch of raw posts, scoring it once for both writes."""
        with materialize(
            self._scorer.score_posts(ensure_parallelism(posts), self.ascii_only)
        ) as scored:
            counts = scored.agg(
                count("*").alias("posts"), count_if(_has_tags()).alias("tagged_posts")
            ).first()
            self._write_posts(scored, counts)
        return counts


class FeedConsumer(PostConsumer):
    """Ingests JSON messages into the sentence and tag tables and applies the feed's delete notices.

    A delete notice removes the post if it is already stored and filters out any later delivery of it.
    Corrupt messages are stored unchanged in ``corrupt``.
    """

    def __init__(
        self,
        store: Store,
        scorer: PostScorer,
        name: str = "feed",
        compact_every: int = COMPACT_EVERY,
    ):
        super().__init__(store, scorer, name, compact_every=compact_every)
        self.notices = store.table("notices", NOTICE_TABLE)
        self._days = PostDayIndex(store)
        self.corrupt = Snapshots(
            self.spark, f"{store.path}/rejects/{name}", schemas.UNNUMBERED_MESSAGES
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        classified = messages.classify_messages(
            ensure_parallelism(batch_df.select(schemas.UNNUMBERED_MESSAGES.names))
        )
        pruned = messages.drop_parsed_bodies(messages.with_deleted_id(classified))
        self._days.start()
        with cached(pruned) as parsed, ScratchTables(self.spark, "batch") as scratch:
            corrupt_count, notice_count = parsed.agg(
                count_if(col("kind") == "corrupt"), count("deleted_id")
            ).first()
            if corrupt_count:
                self.corrupt.publish(messages.get_corrupt_messages(parsed), batch_id)
            if notice_count:
                notices = parsed.select(
                    col("deleted_id").alias("tweet_id"), "received_at"
                ).dropna()
                self._withdraw(notices, batch_id, scratch)
            posts = messages.extract_posts(parsed).withColumn(
                "tweet_id", col("id").cast("string")
            )
            deleted_ids = (
                PostIds(posts, scratch)
                .among(self.notices.read_written())
                .select("tweet_id")
                .distinct()
            )
            deleted_side = JoinSide(deleted_ids, keep=scratch.table)
            self.ingest(
                deleted_side.joined_to(posts, ["tweet_id"], "left_anti").drop(
                    "tweet_id"
                )
            )
        self._compact_if_due(batch_id)

    def settle(self) -> None:
        run_concurrently(
            self.spark, self.store.compact, self.notices.compact, self._days.compact
        )

    def _write_posts(self, posts: DataFrame, counts: Row) -> None:
        if counts.posts:
            self._days.record(posts)
        super()._write_posts(posts, counts)

    def _withdraw(
        self, notices: DataFrame, batch_id: int, scratch: ScratchTables
    ) -> None:
        notice_counts = notices.groupBy("tweet_id").agg(
            F.min("received_at").alias("received_at"), count("*").alias("notices")
        )
        self.notices.upsert(notice_counts.withColumn("batch", lit(batch_id)))
        deleted_ids = PostIds(notices, scratch)
        if days := self._days.of(deleted_ids):
            for table, id_col in (
                (self.store.tags, "tweetid"),
                (self.store.sentences, "tweet_id"),
            ):
                matched_keys = scratch.table(
                    deleted_ids.among(table.read_written(days), id_col).select(
                        *table.spec.key
                    )
                )
                if not matched_keys.isEmpty():
                    table.delete(matched_keys)


def stream_lines(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines from ``source``, either numbered lines in Parquet or a producer's ``text`` files."""
    if source_format == "text":
        return landed.read_text(
            spark, source, streaming=True, files_per_batch=files_per_batch
        )
    if source_format == "parquet":
        return ParquetTable(spark, source, schemas.SCORED_LINES).stream(files_per_batch)
    raise ValueError(f"Lines come as 'parquet' or 'text', not as {source_format!r}")


def _has_tags():
    return exists(
        "sentences",
        lambda s: array_size(extract_tag_words(s["sentence"], s["score"])) > 0,
    )
