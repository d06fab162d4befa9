"""Tag analytics jobs: trends over time, geography, co-occurrence and reach."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tenorline.functions import search
from tenorline.functions.times import TimeRange
from tenorline.operators import cooccurrence, sketches, trends
from tenorline.operators.places import Gazetteer
from tenorline.plans.defaults import NOW, WATCHED_TAGS
from tenorline.runtime import new_scratch_path
from tenorline.sources import daily
from tenorline.sources.dataset import Dataset


def tag_sentiment_by_hour(
    spark: SparkSession, data_dir: str, watched: Sequence[str] = WATCHED_TAGS
) -> DataFrame:
    """Return the hit count, share of hourly hits and mean sentiment per watched tag and hour."""
    return trends.hourly_shares(
        _tags(spark, data_dir).filter(search.match_any_term("tag", watched))
    )


def daily_tag_rollup(
    spark: SparkSession,
    data_dir: str,
    days: tuple[date, date] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Refresh the daily tag rollup and return the full table. If ``days`` is set, recompute only that range."""
    rollup = daily.tag_rollup(spark, out or new_scratch_path(spark, "rollup"))
    rollup.refresh(Dataset(spark, data_dir).tags, days)
    return rollup.read()


def sentiment_by_country(
    spark: SparkSession, data_dir: str, watched: Sequence[str] = WATCHED_TAGS
) -> DataFrame:
    """Aggregate the watched tags by the country of the author's self-reported location."""
    dataset = Dataset(spark, data_dir)
    watched_tags_df = dataset.tags.read().filter(search.match_any_term("tag", watched))
    return trends.by_country(watched_tags_df, Gazetteer(dataset.place_names.read()))


def trending_tags(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the top 20 tags by user growth, comparing the 24 hours through the current hour with the previous 24."""
    return trends.get_trending_tags(_tags(spark, data_dir), TimeRange.relative(now).end)


def tag_opinion_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean stance and polarization for each tag, weighting all users equally."""
    return trends.opinion_by_user(_tags(spark, data_dir))


def sentiment_shift_alerts(
    spark: SparkSession,
    data_dir: str,
    min_hits: int = 3,
    base_hours: int = 24,
    threshold: float = 0.3,
) -> DataFrame:
    """Return hourly sentiment per tag, flagging deviations from its baseline over the previous ``base_hours``."""
    return trends.detect_sentiment_shifts(
        _tags(spark, data_dir), min_hits, base_hours, threshold
    )


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tag, return the five tags that most often co-occur with it in a sentence."""
    return cooccurrence.Cooccurrence(
        _tags(spark, data_dir), ["tweetid", "sentence_line"]
    ).related(5)


def approx_tag_reach(
    spark: SparkSession,
    data_dir: str,
    days: tuple[date, date] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Estimate trailing 7-day distinct users per tag and day from stored daily sketches."""
    sketch_table = daily.tag_user_sketches(
        spark, out or new_scratch_path(spark, "sketches")
    )
    sketch_table.refresh(Dataset(spark, data_dir).tags, days)
    return sketches.trailing_reach(sketch_table.read())


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th sentiment percentiles per tag, within 0.5% rank error."""
    return sketches.sentiment_quantiles(_tags(spark, data_dir))


def _tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).tags.read()
