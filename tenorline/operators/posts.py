"""Filtering raw posts and flattening them to the stored table columns."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    conv,
    lit,
    lower,
    md5,
    posexplode,
    substring,
)

from tenorline.functions import text
from tenorline.functions.line_format import MISSING_LOCATION
from tenorline.functions.times import TimeRange, floor_time

POST_FIELDS = (
    "tweet_id",
    "user_id",
    "datetime",
    "location",
    "reply_to",
    "mentions",
    "retweet",
)


def filter_languages(
    posts: DataFrame, languages: Iterable[str] | None = None
) -> DataFrame:
    """Filter posts to ``languages`` (case-insensitive), or return all posts if it is None."""
    if languages is None:
        return posts
    return posts.filter(lower("lang").isin([code.lower() for code in languages]))


def sample_posts(posts: DataFrame, rate: float) -> DataFrame:
    """Sample posts uniformly by hashing the id, so the result is deterministic across runs."""
    if not 0 <= rate <= 1:
        raise ValueError(f"The sampling rate must lie between 0 and 1, not {rate}")
    id_hash = conv(substring(md5(col("id").cast("string")), 1, 8), 16, 10).cast("long")
    return posts.filter(id_hash < rate * 2**32)


def post_time() -> Column:
    """Return a raw post's ``created_at``, falling back to ``received_at``, truncated to seconds."""
    return floor_time(coalesce("created_at", "received_at"), 1)


def posts_in_period(posts: DataFrame, period: TimeRange) -> DataFrame:
    """Return posts with ``post_time`` in ``period``. The raw-column filter enables Parquet predicate pushdown."""

    def in_padded_range(time: Column) -> Column:
        return (time >= lit(period.start)) & (
            time < lit(period.end + timedelta(seconds=1))
        )

    created = col("created_at")
    received = col("received_at")
    return posts.filter(
        (in_padded_range(created) | (created.isNull() & in_padded_range(received)))
        & period.holds(post_time())
    )


def flatten(
    posts: DataFrame, *extra_cols: Column | str, ascii_only: bool = True
) -> DataFrame:
    """Flatten posts to the stored columns followed by ``extra_cols``, dropping posts without an author.

    Missing fields are defaulted individually, so none is null and one missing value cannot blank another.
    """

    def normalize_field(value: Column, default: str = "") -> Column:
        return text.normalize(coalesce(value, lit(default)), ascii_only)

    mentions = array_join("entities.user_mentions.screen_name", " ")
    return posts.filter(col("user.screen_name").isNotNull()).select(
        col("id").cast("string").alias("tweet_id"),
        normalize_field(col("user.screen_name")).alias("user_id"),
        post_time().alias("datetime"),
        normalize_field(col("user.location"), MISSING_LOCATION).alias("location"),
        normalize_field(col("in_reply_to_screen_name")).alias("reply_to"),
        normalize_field(mentions).alias("mentions"),
        lit("").alias("retweet"),
        *extra_cols,
    )


def split_into_sentences(
    posts: DataFrame, *extra_cols: str, ascii_only: bool = True
) -> DataFrame:
    """Explode ``text`` into one row per sentence, with ``extra_cols``, ``sentence_no`` and ``sentence``."""
    exploded_sentences = posexplode(text.sentences(col("text"), ascii_only))
    return posts.select(
        *extra_cols, exploded_sentences.alias("sentence_no", "sentence")
    )
