"""Transformations from scored posts to sentence table and tag table rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode, inline

from tenorline import schemas
from tenorline.functions.text import extract_tag_words
from tenorline.operators.posts import POST_FIELDS


def sentence_rows(scored_posts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode each post into one row per distinct sentence, including neutral ones, retaining ``extra_cols``.

    ``sentiment`` is the stored 32-bit value; the full-precision ``score`` is kept for the next step.
    """
    sentences = scored_posts.select(
        *POST_FIELDS, "version", *extra_cols, inline(array_distinct("sentences"))
    )
    return sentences.withColumn("sentiment", col("score").cast("float"))


def with_tag_counts(sentences: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``tag_rows``, the number of stored tag rows matching each sentence's key. Key columns come first."""
    join_keys = list(schemas.SENTENCE_KEY)
    counts = (
        tags.select("userid", "tweetid", "datetime", "sentence_line")
        .toDF(*join_keys)
        .groupBy(join_keys)
        .count()
    )
    return sentences.join(
        counts.withColumnRenamed("count", "tag_rows"), join_keys, "left"
    ).fillna(0, ["tag_rows"])


def tag_rows(sentences: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode each non-neutral sentence into one row per distinct tag, with that sentence's score.

    Accepts newly computed or stored sentence rows. Author, timestamp and location are denormalized
    onto every tag row so that the dashboard needs no join.
    """
    score = col("score" if "score" in sentences.columns else "sentiment")
    return sentences.select(
        explode(array_distinct(extract_tag_words(col("sentence"), score))).alias("tag"),
        col("tweet_id").alias("tweetid"),
        "sentence_line",
        "datetime",
        col("user_id").alias("userid"),
        "location",
        "sentiment",
        *({"version"} & set(sentences.columns)),
        *extra_cols,
    )
