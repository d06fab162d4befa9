"""Tag usage aggregations by time, user and location. All operators take rows of the tag table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    unix_seconds,
    when,
)

from tenorline.functions.times import HOUR, floor_time, to_utc, utc_day
from tenorline.operators.frames import mean, snap_to_zero
from tenorline.operators.places import Gazetteer
from tenorline.operators.ranking import top_k

UNKNOWN_COUNTRY = "(unknown)"


def hourly_shares(tags: DataFrame) -> DataFrame:
    """Compute hits, share of the hour's hits and mean sentiment per tag and hour.

    Intended for a short watch list, since a single task processes all of an hour's tag counts.
    """
    hourly = tags.groupBy("tag", _hour_start()).agg(
        count("*").alias("hits"), avg("sentiment").alias("mean_sentiment")
    )
    share = col("hits") / F.sum("hits").over(Window.partitionBy("hour_start"))
    return hourly.select(
        "tag", "hour_start", "hits", share.alias("share"), "mean_sentiment"
    )


def daily_summary(tags: DataFrame) -> DataFrame:
    """Compute total, positive and negative hits, distinct posts and users, and mean sentiment per tag and UTC day."""
    sentiment = col("sentiment")
    return tags.groupBy("tag", utc_day(col("datetime")).alias("tag_date")).agg(
        count("*").alias("hits"),
        count_distinct("tweetid").alias("posts"),
        count_distinct("userid").alias("users"),
        count_if(sentiment > 0).alias("positive_hits"),
        count_if(sentiment < 0).alias("negative_hits"),
        avg(sentiment).alias("mean_sentiment"),
    )


def by_country(tags: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Compute hits, distinct users and mean sentiment per tag and country of the self-reported location."""
    user_totals = tags.groupBy("tag", "userid", "location").agg(
        count("*").alias("hits"),
        F.sum("sentiment").alias("total"),
        count("sentiment").alias("scored"),
    )
    country = coalesce("country", lit(UNKNOWN_COUNTRY)).alias("country")
    return (
        gazetteer.with_country(user_totals)
        .groupBy("tag", country)
        .agg(
            F.sum("hits").alias("hits"),
            count_distinct("userid").alias("users"),
            mean("total", "scored").alias("mean_sentiment"),
        )
    )


def get_trending_tags(
    tags: DataFrame,
    end: datetime,
    duration: timedelta = timedelta(hours=24),
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` tags by user growth in the period ending at ``end``, relative to the previous period.

    Counts distinct users rather than rows, so a single high-volume author cannot create a trend.
    """
    end, event_time = to_utc(end), col("datetime")
    period_users = (
        tags.filter((event_time >= lit(end - 2 * duration)) & (event_time < lit(end)))
        .select("tag", "userid", (event_time >= lit(end - duration)).alias("current"))
        .distinct()
    )
    users_now = col("users_now")
    users_before = col("users_before")
    growing_tags = (
        period_users.groupBy("tag")
        .agg(
            count_if("current").alias("users_now"),
            count_if(~col("current")).alias("users_before"),
        )
        .filter(users_now > users_before)
        .withColumn("growth", (users_now + 1) / (users_before + 1))
    )
    return top_k(growing_tags, [desc("growth"), users_now.desc(), "tag"], k)


def opinion_by_user(
    tags: DataFrame, min_users: int = 3, tolerance: float = 1e-6
) -> DataFrame:
    """Aggregate sentiment per tag, weighting each user equally.

    A user's stance is their mean sentiment for the tag. ``division`` measures polarization: 0 when
    all nonzero stances have the same sign and 1 for an even split.
    """
    stances = (
        tags.filter(col("sentiment").isNotNull())
        .groupBy("tag", "userid")
        .agg(snap_to_zero(avg("sentiment"), tolerance).alias("stance"))
    )
    stance = col("stance")
    return (
        stances.groupBy("tag")
        .agg(
            count("*").alias("users"),
            count_if(stance > 0).alias("users_for"),
            count_if(stance < 0).alias("users_against"),
            snap_to_zero(avg(stance), tolerance).alias("mean_stance"),
        )
        .filter(col("users") >= min_users)
        .withColumn("division", 2 * least("users_for", "users_against") / col("users"))
    )


def detect_sentiment_shifts(
    tags: DataFrame, min_hits: int = 3, baseline_hours: int = 24, threshold: float = 0.3
) -> DataFrame:
    """Flag shifts in each tag's hourly mean sentiment relative to the preceding ``baseline_hours``.

    Only hours with at least ``min_hits`` scored rows are returned. The window runs over hourly
    totals, so each tag's partition has at most one row per hour.
    """
    hourly = (
        tags.filter(col("sentiment").isNotNull())
        .groupBy("tag", _hour_start())
        .agg(count("*").alias("hits"), F.sum("sentiment").alias("total"))
    )
    baseline_window = (
        Window.partitionBy("tag")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-baseline_hours * HOUR, -1)
    )
    with_baseline = hourly.select(
        "tag",
        "hour_start",
        "hits",
        (col("total") / col("hits")).alias("mean_sentiment"),
        coalesce(F.sum("hits").over(baseline_window), lit(0)).alias("base_hits"),
        (
            F.sum("total").over(baseline_window) / F.sum("hits").over(baseline_window)
        ).alias("base_mean"),
    )
    shift = when(col("base_hits") >= min_hits, col("mean_sentiment") - col("base_mean"))
    alert_threshold = threshold + 1e-9
    alert = (
        when(shift > alert_threshold, "up")
        .when(shift < -alert_threshold, "down")
        .otherwise("none")
    )
    return with_baseline.filter(col("hits") >= min_hits).withColumn("alert", alert)


def _hour_start():
    return floor_time(col("datetime"), HOUR).alias("hour_start")
