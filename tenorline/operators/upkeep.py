"""Data quality checks for the stored tables: orphaned tags, duplicate posts and stale scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    struct,
    when,
)

from tenorline import schemas
from tenorline.functions.text import extract_tag_words
from tenorline.functions.times import HOUR, floor_time
from tenorline.operators.joins import JoinSide


def compute_tag_repairs(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``insert``, ``update`` and ``delete`` rows that reconcile stored tags with expected tags."""
    key_cols = list(schemas.TAG_KEY)

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key_cols, struct("location", "sentiment").alias(name))

    expected_values = col("want")
    stored_values = col("have")
    action = (
        when(stored_values.isNull(), "insert")
        .when(expected_values.isNull(), "delete")
        .otherwise("update")
    )
    return (
        pack_values(expected, "want")
        .join(pack_values(stored, "have"), key_cols, "full")
        .filter(~expected_values.eqNullSafe(stored_values))
        .select(action.alias("action"), *key_cols, "want.*")
        .select("action", *schemas.TAGS.names)
    )


def find_duplicate_posts(sentences: DataFrame) -> DataFrame:
    """Return duplicated posts with the copy to keep and the number of sentence rows to remove.

    Each distinct timestamp and author of a post counts as one copy; the latest is kept.
    """
    copies = sentences.groupBy("tweet_id", "datetime", "user_id").count()
    return (
        copies.groupBy("tweet_id")
        .agg(
            count("*").alias("copies"),
            F.max(struct("datetime", "user_id", "count")).alias("kept"),
            F.sum("count").alias("rows"),
        )
        .filter(col("copies") > 1)
        .select(
            "tweet_id",
            "copies",
            col("kept.datetime").alias("kept_datetime"),
            col("kept.user_id").alias("kept_user_id"),
            (col("rows") - col("kept.count")).alias("sentences_removed"),
        )
    )


def flag_duplicate_rows(
    df: DataFrame, duplicate_posts: JoinSide, post: str, author: str
) -> DataFrame:
    """Add an ``extra`` flag marking sentence or tag rows that belong to a superseded copy of a post."""
    is_superseded = (col("datetime") != col("kept_datetime")) | (
        col(author) != col("kept_user_id")
    )
    return duplicate_posts.joined_to(df, [post], "left", tweet_id=post).select(
        *df.columns, coalesce(is_superseded, lit(False)).alias("extra")
    )


def build_deduplication_report(
    duplicate_posts: DataFrame, flagged_tags: DataFrame
) -> DataFrame:
    """Return each duplicated post with the number of tag rows to remove."""
    removed_counts = (
        flagged_tags.filter("extra")
        .groupBy(col("tweetid").alias("tweet_id"))
        .agg(count("*").alias("tags_removed"))
    )
    return duplicate_posts.join(removed_counts, "tweet_id", "left").fillna(
        0, ["tags_removed"]
    )


def count_class_transitions(rescored: DataFrame) -> DataFrame:
    """Count sentences and their new tag rows by old (``sentiment``) and new (``score``) sentiment class."""
    tag_count = array_size(
        array_distinct(extract_tag_words(col("sentence"), col("score")))
    )
    return rescored.groupBy(
        _sentiment_class(col("sentiment")).alias("old_class"),
        _sentiment_class(col("score")).alias("new_class"),
    ).agg(
        count("*").alias("sentences"),
        coalesce(F.sum(tag_count), lit(0)).alias("tag_rows"),
    )


def hourly_totals(sentences: DataFrame, tags: DataFrame) -> DataFrame:
    """Count sentence rows, posts, positive rows and tag rows for each hour that has sentences.

    These totals are used to compare two stores.
    """
    hour = floor_time(col("datetime"), HOUR).alias("hour_start")
    sentence_counts = sentences.groupBy(hour).agg(
        count("*").alias("sentence_rows"),
        count_distinct("tweet_id").alias("posts"),
        count_if(col("sentiment") > 0).alias("positive_rows"),
    )
    tag_counts = tags.groupBy(hour).agg(count("*").alias("tag_rows"))
    return sentence_counts.join(tag_counts, "hour_start", "left").fillna(
        0, ["tag_rows"]
    )


def _sentiment_class(sentiment: Column) -> Column:
    return (
        when(sentiment > 0, "positive")
        .when(sentiment < 0, "negative")
        .when(sentiment == 0, "neutral")
        .otherwise("unscored")
    )


def diff_replayed_sentences(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return the key and ``change`` type of each stored sentence that is missing or different after a replay.

    ``change`` is ``lost`` if the replay has no rows for that copy of the post, ``moved`` if it has the
    copy but not the sentence key, and otherwise ``altered``, with the ``columns`` that differ.
    """
    key_cols = list(schemas.SENTENCE_KEY)
    value_cols = [name for name in stored.columns if name not in key_cols]
    replayed_copies = (
        replayed.select(key_cols[:-1]).distinct().withColumn("came_back", lit(True))
    )
    replayed_values = replayed.select(*key_cols, struct(*value_cols).alias("new"))
    joined = stored.join(replayed_values, key_cols, "left")
    diff_cols = array_compact(
        array(
            *[
                when(~col(name).eqNullSafe(col("new")[name]), name)
                for name in value_cols
            ]
        )
    )
    has_match = col("new").isNotNull()
    # Most rows are unchanged, so filter them out before the second join to avoid shuffling them again.
    changed = joined.filter(~has_match | (size(diff_cols) > 0)).select(
        *key_cols, when(has_match, diff_cols).alias("columns")
    )
    change = (
        when(col("came_back").isNull(), "lost")
        .when(col("columns").isNull(), "moved")
        .otherwise("altered")
    )
    return changed.join(replayed_copies, key_cols[:-1], "left").select(
        *key_cols, change.alias("change"), "columns"
    )
