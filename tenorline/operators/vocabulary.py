"""User-tag queries computed from the sentence and tag tables without loading a graph.

A path is a distinct (user, post, line, tag) tuple. A post that uses a tag in two sentences has two
paths to it; duplicate copies of a post add no paths.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, avg, col, count, desc, lit, split

from tenorline.functions.text import is_handle
from tenorline.operators.joins import JoinSide
from tenorline.operators.keys import max_per_key
from tenorline.operators.ranking import top_k, top_per_group
from tenorline.operators.users import RANKING_SIZE


def path_counts(sentences: DataFrame, tags: DataFrame) -> DataFrame:
    """Count the ``paths`` between each ``userid`` and ``tag``."""
    sentences = sentences.withColumnRenamed("tweet_id", "tweetid")
    line_key = ["tweetid", "sentence_line"]
    authors = sentences.filter(is_handle(col("user_id"))).select(
        "tweetid", col("user_id").alias("userid")
    )
    # Deduplicate before both joins, which are keyed by post rather than by user or tag. Both sides
    # are shuffled for the join, so adaptive query execution can split a skewed post's partition.
    authored_lines = (
        sentences.select(line_key).distinct().join(authors.distinct(), "tweetid")
    )
    paths = tags.select(*line_key, "tag").distinct().join(authored_lines, line_key)
    return paths.groupBy("userid", "tag").agg(count("*").alias("paths"))


def top_tags_for_user(
    sentences: DataFrame, tags: DataFrame, userid: str, k: int = RANKING_SIZE
) -> DataFrame:
    """Return a user's top ``k`` tags by path count."""
    user_sentences = sentences.filter(
        (col("user_id") == userid) & is_handle(col("user_id"))
    )
    post_ids = JoinSide(
        user_sentences.select(col("tweet_id").alias("tweetid")).distinct()
    )
    lines = sentences.select(col("tweet_id").alias("tweetid"), "sentence_line")
    paths = (
        post_ids.joined_to(
            tags.select("tweetid", "sentence_line", "tag"), ["tweetid"], "left_semi"
        )
        .distinct()
        .join(
            post_ids.joined_to(lines, ["tweetid"], "left_semi"),
            ["tweetid", "sentence_line"],
            "left_semi",
        )
    )
    return top_k(
        paths.groupBy("tag").agg(count("*").alias("paths")), [desc("paths"), "tag"], k
    )


def top_users_for_tag(
    sentences: DataFrame, tags: DataFrame, tag: str, k: int = RANKING_SIZE
) -> DataFrame:
    """Return a tag's top ``k`` users by path count, which measures tag usage rather than user popularity."""
    tag_rows = tags.filter(col("tag") == tag)
    post_ids = JoinSide(tag_rows.select(col("tweetid").alias("tweet_id")).distinct())
    lines = sentences.select("user_id", "tweet_id", "sentence_line")
    counts = path_counts(post_ids.joined_to(lines, ["tweet_id"], "left_semi"), tag_rows)
    return top_k(counts.drop("tag"), [desc("paths"), "userid"], k)


def top_tags_per_user(
    sentences: DataFrame, tags: DataFrame, k: int = RANKING_SIZE
) -> DataFrame:
    return top_per_group(
        path_counts(sentences, tags), ["userid"], [desc("paths"), "tag"], k
    )


def top_users_per_tag(
    sentences: DataFrame, tags: DataFrame, k: int = RANKING_SIZE
) -> DataFrame:
    return top_per_group(
        path_counts(sentences, tags), ["tag"], [desc("paths"), "userid"], k
    )


def top_tags_about_user(
    sentences: DataFrame, tags: DataFrame, userid: str, k: int = RANKING_SIZE
) -> DataFrame:
    """Return the most frequent tags in posts that mention or reply to a user, excluding that user's handle."""
    is_mentioned = col("mentions").contains(userid) & array_contains(
        split("mentions", " "), userid
    )
    inbound_sentences = sentences.filter((col("reply_to") == userid) | is_mentioned)
    post_ids = JoinSide(
        inbound_sentences.select(col("tweet_id").alias("tweetid")).distinct()
    )
    tag_rows = post_ids.joined_to(
        tags.filter(col("tag") != f"@{userid}").drop("location"),
        ["tweetid"],
        "left_semi",
    )
    latest = max_per_key(
        tag_rows,
        ["tweetid", "sentence_line", "tag"],
        ["datetime", "userid", "sentiment"],
    )
    counts = latest.groupBy("tag").agg(
        count("*").alias("sentences"), avg("sentiment").alias("mean_sentiment")
    )
    return top_k(counts, [desc("sentences"), "tag"], k)


def similar_users(tags: DataFrame, userid: str, k: int = RANKING_SIZE) -> DataFrame:
    """Return the ``k`` other users most similar to ``userid``, by Jaccard similarity of their tag sets."""
    user_tags = tags.filter(is_handle(col("userid"))).select("userid", "tag")
    target_tags = user_tags.filter(col("userid") == userid).select("tag").distinct()
    vocabulary = JoinSide(target_tags.withColumn("common", lit(True)))
    set_sizes = (
        vocabulary.joined_to(user_tags.filter(col("userid") != userid), ["tag"], "left")
        .distinct()
        .groupBy("userid")
        .agg(count("common").alias("shared"), count("*").alias("size"))
        .filter(col("shared") > 0)
    )
    union_size = col("size") + vocabulary.count - col("shared")
    scored = set_sizes.select(
        "userid", "shared", (col("shared") / union_size).alias("similarity")
    )
    return top_k(scored, [desc("similarity"), "userid"], k)
