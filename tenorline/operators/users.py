"""User activity and interactions. All operators take rows of the sentence table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract,
    split,
    when,
)

from tenorline.functions.text import parse_handles, is_handle
from tenorline.operators.frames import mean
from tenorline.operators.keys import max_per_key
from tenorline.operators.ranking import top_k, top_per_group

AUTHOR = "author"
MENTIONED = "mentioned"
REPLIED_TO = "replied_to"
RANKING_SIZE = 10


def explode_user_roles(sentences: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode each sentence into one row per referenced account, with its ``userid`` and ``role``."""
    handles = concat(
        array("user_id", "reply_to"), split(coalesce("mentions", lit("")), " ")
    )
    exploded = sentences.select(
        posexplode(handles).alias("_place", "userid"), *extra_cols
    )
    position = col("_place")
    role = (
        when(position == 0, AUTHOR).when(position == 1, REPLIED_TO).otherwise(MENTIONED)
    )
    return (
        exploded.filter(is_handle(col("userid")))
        .withColumn("role", role)
        .drop("_place")
    )


def all_users(sentences: DataFrame) -> DataFrame:
    """Return each distinct ``userid`` that posts, is mentioned or is replied to."""
    return explode_user_roles(sentences).select("userid").distinct()


def mentions(sentences: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``tweet_id`` and mentioned ``userid``."""
    return sentences.select(
        "tweet_id", explode(parse_handles(col("mentions"))).alias("userid")
    ).distinct()


def explode_recipients(sentences: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each sentence into one row per mentioned or replied-to user (``dst``) other than its author (``src``)."""
    recipients = array_union(parse_handles(col("mentions")), array("reply_to"))
    edges = sentences.filter(is_handle(col("user_id"))).select(
        col("user_id").alias("src"), explode(recipients).alias("dst"), *extra_cols
    )
    return edges.filter(is_handle(col("dst")) & (col("dst") != col("src")))


def links(sentences: DataFrame) -> DataFrame:
    """Return the distinct directed edges from author ``src`` to recipient ``dst``."""
    return explode_recipients(sentences).distinct()


def undirected_links(sentences: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, with the handle that sorts first as ``src``."""
    edges = explode_recipients(sentences).select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return edges.distinct()


def degrees(sentences: DataFrame) -> DataFrame:
    """Count the posts written by, mentioning and replying to each user."""
    role = col("role")
    return (
        explode_user_roles(sentences, "tweet_id")
        .distinct()
        .groupBy("userid")
        .agg(
            count_if(role == AUTHOR).alias("posts"),
            count_if(role == MENTIONED).alias("mentioned_in"),
            count_if(role == REPLIED_TO).alias("replies_received"),
        )
    )


def rank_users_by_posts(sentences: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the top ``k`` users by distinct post count. The result may include users with no posts."""
    authored_id = when(col("role") == AUTHOR, col("tweet_id"))
    counts = (
        explode_user_roles(sentences, "tweet_id")
        .groupBy("userid")
        .agg(count_distinct(authored_id).alias("posts"))
    )
    return top_k(counts, [desc("posts"), "userid"], k)


def interactions(sentences: DataFrame) -> DataFrame:
    """Compute mention and reply post counts, mean sentiment and a ``mutual`` flag per author and recipient."""
    dst = col("dst")
    post_stats = (
        explode_recipients(sentences, "tweet_id", "sentiment", "mentions", "reply_to")
        .groupBy("src", "dst", "tweet_id")
        .agg(
            bool_or(array_contains(split("mentions", " "), dst)).alias("mentions"),
            bool_or(col("reply_to") == dst).alias("replies"),
            F.sum("sentiment").alias("total"),
            count("sentiment").alias("scored"),
        )
    )
    pair_stats = post_stats.groupBy("src", "dst").agg(
        count_if("mentions").alias("mention_posts"),
        count_if("replies").alias("reply_posts"),
        mean("total", "scored").alias("mean_sentiment"),
    )
    undirected_window = Window.partitionBy(least("src", "dst"), greatest("src", "dst"))
    return pair_stats.withColumn("mutual", count("*").over(undirected_window) == 2)


def sentiment_by_recipient(sentences: DataFrame) -> DataFrame:
    """Compute distinct author and post counts and sentiment statistics per recipient."""
    sentiment = col("sentiment")
    return (
        explode_recipients(sentences, "tweet_id", "sentiment")
        .groupBy(col("dst").alias("userid"))
        .agg(
            count_distinct("src").alias("authors"),
            count_distinct("tweet_id").alias("posts"),
            count_if(sentiment > 0).alias("positive_rows"),
            count_if(sentiment < 0).alias("negative_rows"),
            avg(sentiment).alias("mean_sentiment"),
        )
    )


def timelines(sentences: DataFrame, page_size: int = 25) -> DataFrame:
    """Return the first page of each author's sentences, sorted descending by post id (as a string), then timestamp."""
    timeline_rows = sentences.select(
        "user_id", "tweet_id", "datetime", "sentence_line", "sentence", "sentiment"
    )
    order = [desc("tweet_id"), desc("datetime"), "sentence_line"]
    return top_per_group(timeline_rows, ["user_id"], order, page_size, rank="row_no")


def latest_locations(sentences: DataFrame) -> DataFrame:
    """Return each author's ``userid`` with the ``location`` of their latest sentence."""
    authored = sentences.filter(is_handle(col("user_id"))).withColumnRenamed(
        "user_id", "userid"
    )
    latest = max_per_key(
        authored, ["userid"], ["datetime", "tweet_id", "sentence_line", "location"]
    )
    return latest.select("userid", "location")


def reposts(sentences: DataFrame) -> DataFrame:
    """Return distinct ``tweetid`` and reposted ``userid`` pairs from the retweet field or an ``rt @user:`` prefix."""
    prefix_handle = regexp_extract("sentence", r"\Art @([a-z0-9_]+):", 1)
    handles = array("retweet", when(col("sentence_line") == 0, prefix_handle))
    exploded = sentences.select(
        col("tweet_id").alias("tweetid"), explode(handles).alias("userid")
    )
    return exploded.filter(is_handle(col("userid"))).distinct()


def classify_post_sentiment(sentences: DataFrame) -> DataFrame:
    """Classify each post's sentiment using the sentences of its latest stored copy."""
    copies = sentences.groupBy("tweet_id", "datetime", "user_id").agg(
        count("*").alias("sentences"),
        avg("sentiment").alias("mean_sentiment"),
        F.min("sentiment").alias("least"),
        F.max("sentiment").alias("greatest"),
    )
    latest = max_per_key(
        copies, ["tweet_id"], [name for name in copies.columns if name != "tweet_id"]
    )
    has_negative = col("least") < 0
    has_positive = col("greatest") > 0
    sentiment_class = (
        when(col("least").isNull(), "unscored")
        .when(has_negative & has_positive, "mixed")
        .when(has_positive, "positive")
        .when(has_negative, "negative")
        .otherwise("neutral")
    )
    return latest.select(
        "tweet_id",
        "user_id",
        "datetime",
        "sentences",
        "mean_sentiment",
        sentiment_class.alias("verdict"),
    )
