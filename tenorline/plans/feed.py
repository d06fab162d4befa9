"""Raw feed jobs: parsing, filtering, splitting and scoring posts."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from tenorline import schemas
from tenorline.functions import text
from tenorline.functions.times import TimeRange
from tenorline.operators import lines, messages, panels, posts
from tenorline.operators.frames import union_all, snap_to_zero
from tenorline.operators.phrases import PhraseScorer
from tenorline.operators.rows import sentence_rows, tag_rows
from tenorline.operators.scoring import LexiconScorer
from tenorline.operators.tracking import TermTracker
from tenorline.plans import defaults
from tenorline.runtime import save_table, new_scratch_path, ensure_parallelism
from tenorline.sources.dataset import Dataset
from tenorline.sources.snapshots import Snapshots
from tenorline.sources.store import TAG_TABLE, Store
from tenorline.streaming.consumer import (
    FeedConsumer,
    LineConsumer,
    PostConsumer,
    stream_lines,
)
from tenorline.streaming.producer import SAMPLE_RATE, Producer


def read_feed_json(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Classify each raw feed message and parse the fields of those that are posts.

    Corrupt messages are written unchanged to ``<out>/quarantine``.
    """
    classified = messages.classify_messages(
        ensure_parallelism(Dataset(spark, data_dir).feed_messages.read())
    )
    parsed = save_table(messages.drop_parsed_bodies(classified))
    out = out or new_scratch_path(spark, "feed")
    Snapshots(spark, f"{out}/quarantine", schemas.FEED_MESSAGES).publish(
        messages.get_corrupt_messages(parsed)
    )
    return messages.describe_messages(parsed)


def track_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match posts against the tracked terms and count matching deliveries per post and term."""
    data = Dataset(spark, data_dir)
    return TermTracker(data.tracked_terms.read()).deliveries(
        ensure_parallelism(data.raw_posts.read().select("id", "text"))
    )


def filter_languages(
    spark: SparkSession,
    data_dir: str,
    languages: Sequence[str] | None = defaults.LANGUAGES,
) -> DataFrame:
    """Return the post deliveries in the given languages."""
    filtered = posts.filter_languages(
        Dataset(spark, data_dir).raw_posts.read(), languages
    )
    return filtered.select("id", "received_at", "lang", "text")


def sample_posts(
    spark: SparkSession, data_dir: str, rate: float = SAMPLE_RATE
) -> DataFrame:
    """Return the deliveries for a uniform, deterministic sample of posts."""
    sampled = posts.sample_posts(Dataset(spark, data_dir).raw_posts.read(), rate)
    return sampled.select("id", "received_at", "lang", "text")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's text cleaned for sentence splitting, without line breaks, pipes or quotes."""
    cleaned = text.clean(col("text")).alias("text")
    return (
        Dataset(spark, data_dir).raw_posts.read().select("id", "received_at", cleaned)
    )


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw posts into the normalised table columns, dropping posts without an author."""
    return posts.flatten(Dataset(spark, data_dir).raw_posts.read())


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw post into cleaned sentences, numbered by position."""
    texts = (
        Dataset(spark, data_dir).raw_posts.read().select("id", "received_at", "text")
    )
    return posts.split_into_sentences(texts, "id", "received_at")


def score_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored sentence using the sentiment lexicon."""
    data = Dataset(spark, data_dir)
    sentences = ensure_parallelism(
        data.sentences.read().select(*schemas.SENTENCE_KEY, "sentence")
    )
    return LexiconScorer(data.lexicon.read()).score(sentences).drop("sentence")


def score_phrases_and_emoticons(
    spark: SparkSession,
    data_dir: str,
    polar: Mapping[str, float] = defaults.POLAR_PHRASES,
) -> DataFrame:
    """Score raw post sentences, keeping non-ASCII text, with phrases and emoticons added to the lexicon."""
    data = Dataset(spark, data_dir)
    texts = ensure_parallelism(
        data.raw_posts.read().select("id", "received_at", "text")
    )
    sentences = posts.split_into_sentences(texts, "id", "received_at", ascii_only=False)
    return PhraseScorer(data.lexicon.read(), polar).score(sentences).drop("sentence")


def top_tag_sentiment_from_posts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.NOW,
    span: str = defaults.SPAN,
) -> DataFrame:
    """Compute the mean sentiment of the 20 most frequent tags from raw posts, without writing to a store.

    Only posts in the time range are scored, and duplicate deliveries are counted once.
    """
    data = Dataset(spark, data_dir)
    recent_posts = posts.posts_in_period(
        data.raw_posts.read(), TimeRange.relative(now, span)
    )
    scored = LexiconScorer(data.lexicon.read()).score_posts(
        ensure_parallelism(recent_posts)
    )
    tags = TAG_TABLE.winners(tag_rows(sentence_rows(scored)))
    return panels.mean_sentiment_by_tag(tags).select(
        "rank_no",
        "tag",
        "hits",
        snap_to_zero(col("mean_sentiment"), 1e-7).alias("mean_sentiment"),
    )


def publish_tracked_posts(
    spark: SparkSession,
    data_dir: str,
    languages: Sequence[str] | None = defaults.LANGUAGES,
    out: str | None = None,
) -> DataFrame:
    """Publish scored lines for posts that match a tracked term and return the published sentences."""
    data = Dataset(spark, data_dir)
    return _publish(
        spark,
        data,
        out,
        mode="terms",
        terms=data.tracked_terms.read(),
        languages=languages,
    )


def publish_sampled_posts(
    spark: SparkSession,
    data_dir: str,
    rate: float = SAMPLE_RATE,
    languages: Sequence[str] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Publish scored lines for a uniform, deterministic sample of posts and return the published sentences."""
    return _publish(
        spark,
        Dataset(spark, data_dir),
        out,
        mode="sample",
        rate=rate,
        languages=languages,
    )


def stream_posts_to_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream raw posts into the sentence and tag tables and return the tag table."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out or new_scratch_path(spark, "store"))
    PostConsumer(store, LexiconScorer(data.lexicon.read())).catch_up(
        data.raw_posts.stream()
    )
    return store.tags.read()


def backfill_sentences_from_posts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill the sentence and tag tables from archived raw posts and return the sentence table."""
    data = Dataset(spark, data_dir)
    store = Store(spark, out or new_scratch_path(spark, "store"))
    PostConsumer(store, LexiconScorer(data.lexicon.read())).backfill(
        data.raw_posts.read()
    )
    return store.sentences.read()


def apply_delete_notices(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the JSON feed into a store and delete the posts referenced by its delete notices.

    Return the notice count and per-table row counts for every stored or referenced post. Files
    written by this run that contained a deleted post are removed.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out or new_scratch_path(spark, "store"), keep_retired=0)
    consumer = FeedConsumer(store, LexiconScorer(data.lexicon.read()))
    consumer.catch_up(data.feed_messages.stream())
    counts = union_all(
        [
            consumer.notices.read().select("tweet_id", "notices"),
            store.sentences.read().select("tweet_id", lit(1).alias("sentence_rows")),
            store.tags.read().select(
                col("tweetid").alias("tweet_id"), lit(1).alias("tag_rows")
            ),
        ]
    )
    return (
        counts.fillna(0)
        .groupBy("tweet_id")
        .agg(*[F.sum(name).alias(name) for name in counts.columns[1:]])
    )


def feed_to_tag_cloud(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.NOW,
    out: str | None = None,
) -> DataFrame:
    """Run the production pipeline end to end: JSON feed, producer, text files, consumer, store, tag cloud."""
    data = Dataset(spark, data_dir)
    out = out or new_scratch_path(spark, "chain")
    scorer = LexiconScorer(data.lexicon.read())
    producer = Producer(
        spark, f"{out}/producer", scorer, terms=data.tracked_terms.read()
    )
    producer.catch_up(data.feed_messages.stream())
    store = Store(spark, f"{out}/store")
    LineConsumer(store).catch_up(stream_lines(spark, producer.lines.path, "text"))
    return panels.tag_cloud(store.tags.read(TimeRange.relative(now)))


def _publish(
    spark: SparkSession, data: Dataset, out: str | None, **selection
) -> DataFrame:
    scorer = LexiconScorer(data.lexicon.read())
    producer = Producer(
        spark, out or new_scratch_path(spark, "producer"), scorer, **selection
    )
    producer.catch_up(data.raw_posts.stream())
    published = lines.parse_lines(producer.lines.read_all())
    fields = [name for name in posts.POST_FIELDS if name != "retweet"]
    return published.select(
        *fields, posexplode("sentences").alias("sentence_no", "item")
    ).select(*fields, "sentence_no", "item.sentence", "item.score")
