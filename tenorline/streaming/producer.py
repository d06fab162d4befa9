"""Streaming producer that reads the raw feed, filters and scores posts, and publishes scored lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tenorline import schemas
from tenorline.operators.lines import serialize_posts
from tenorline.operators.messages import (
    classify_messages,
    get_corrupt_messages,
    extract_posts,
    drop_parsed_bodies,
)
from tenorline.operators.posts import filter_languages, sample_posts
from tenorline.operators.scoring import PostScorer
from tenorline.operators.tracking import TermTracker
from tenorline.runtime import cached, run_concurrently, ensure_parallelism
from tenorline.sources import files
from tenorline.sources.exports import LINE_FILE
from tenorline.sources.snapshots import Snapshots
from tenorline.streaming.job import StreamingJob

MODES = ("terms", "sample")
SAMPLE_RATE = 0.1
QUARANTINE_SCHEMA = schemas.struct(
    tweet_id=schemas.STRING,
    user_id=schemas.STRING,
    datetime=schemas.TIMESTAMP,
    value=schemas.STRING,
)


class Producer(StreamingJob):
    """Publishes one line per selected post as UTF-8 text files under ``<output_dir>/lines``.

    Mode ``terms`` selects posts that match any entry in ``terms``, a table with a ``term`` column.
    Mode ``sample`` selects the fraction ``rate`` of all posts. ``languages`` filters in both modes.
    Posts that would break the line format are written to ``<output_dir>/set_aside`` instead.

    The input stream contains either raw posts or JSON messages in a ``body`` column. Corrupt
    messages are written to ``<output_dir>/quarantine``.

    Each batch is published atomically as one directory, so any number of consumers can stream the
    lines. Lines are sorted by arrival, so a consumer keeps the latest delivery of a post.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        scorer: PostScorer,
        mode: str = "terms",
        terms: DataFrame | None = None,
        languages: Sequence[str] | None = None,
        rate: float = SAMPLE_RATE,
    ):
        if mode not in MODES:
            raise ValueError(f"The mode must be one of {MODES}, not {mode!r}")
        if mode == "terms" and (terms is None or terms.isEmpty()):
            raise ValueError("The mode 'terms' needs at least one term")
        super().__init__(spark, f"{output_dir}/progress")
        self.lines = Snapshots(spark, f"{output_dir}/lines", LINE_FILE, "text")
        # Consumers may start streaming from the directory before the first line is published.
        files.make_dir(spark, self.lines.path)
        self.set_aside = Snapshots(spark, f"{output_dir}/set_aside", QUARANTINE_SCHEMA)
        self.quarantine = Snapshots(
            spark, f"{output_dir}/quarantine", schemas.UNNUMBERED_MESSAGES
        )
        self._scorer = scorer
        self._languages = languages
        self._rate = rate
        self._tracker = TermTracker(terms) if mode == "terms" else None

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if "body" not in batch_df.columns:
            self._publish(ensure_parallelism(self._chosen(batch_df)), batch_id)
            return
        with cached(
            drop_parsed_bodies(classify_messages(ensure_parallelism(batch_df)))
        ) as messages:
            if get_corrupt_messages(messages).count():
                self.quarantine.publish(get_corrupt_messages(messages), batch_id)
            self._publish(self._chosen(extract_posts(messages)), batch_id)

    def _chosen(self, posts: DataFrame) -> DataFrame:
        """Apply the cheap filters. Term matching runs later, once the posts are partitioned across the cores."""
        posts = filter_languages(posts, self._languages)
        return posts if self._tracker else sample_posts(posts, self._rate)

    def _publish(self, posts: DataFrame, batch_id: int) -> None:
        if self._tracker:
            posts = self._tracker.keep_tracked(posts)
        serialized = serialize_posts(self._scorer.score_posts(posts))
        with cached(
            serialized.select(*QUARANTINE_SCHEMA.names, "version", "writable")
        ) as lines:
            is_writable = col("writable")
            valid_count, invalid_count = lines.agg(
                count_if(is_writable), count_if(~is_writable)
            ).first()
            writes = []
            if valid_count:
                # Break ties on the line text to avoid partition skew when many posts arrive at the same instant.
                sorted_lines = lines.filter(is_writable).sort("version", "value")
                writes.append(lambda: self.lines.publish(sorted_lines, batch_id))
            if invalid_count:
                writes.append(
                    lambda: self.set_aside.publish(lines.filter(~is_writable), batch_id)
                )
            run_concurrently(self.spark, *writes)
