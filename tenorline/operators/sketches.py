"""Approximate aggregations using mergeable sketches: quantiles, distinct users and heavy hitters."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nth_value,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from tenorline.functions.times import utc_day

# 2^14 registers: at most 8 KiB per sketch and a standard error of 0.8%. Small sets use far less
# memory and are counted almost exactly.
SKETCH_PRECISION = 14


def sentiment_quantiles(
    tags: DataFrame, min_hits: int = 5, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the 10th, 50th and 90th sentiment percentiles per tag, without interpolation.

    Sketches are built before the shuffle, so memory per tag is bounded regardless of skew.
    """
    quantiles = percentile_approx("sentiment", [0.1, 0.5, 0.9], round(1 / rank_error))
    return (
        tags.filter(col("sentiment").isNotNull())
        .groupBy("tag")
        .agg(count("*").alias("hits"), quantiles.alias("q"))
        .filter(col("hits") >= min_hits)
        .select(
            "tag",
            "hits",
            *[col("q")[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])]
        )
    )


def daily_user_sketches(tags: DataFrame) -> DataFrame:
    """Compute exact ``hits`` and a HyperLogLog sketch of ``users`` per tag and UTC day."""
    # Hash the handles first because HLL sketches ignore empty strings.
    user_sketch = hll_sketch_agg(xxhash64("userid"), SKETCH_PRECISION)
    return tags.groupBy("tag", utc_day(col("datetime")).alias("tag_date")).agg(
        count("*").alias("hits"), user_sketch.alias("users")
    )


def trailing_reach(
    sketches: DataFrame, window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute hits and estimated distinct users per tag over a trailing window ending on each day."""
    trailing_window = (
        Window.partitionBy("tag")
        .orderBy(unix_date("tag_date"))
        .rangeBetween(1 - window.days, 0)
    )
    return sketches.select(
        "tag",
        "tag_date",
        F.sum("hits").over(trailing_window).alias("hits"),
        hll_sketch_estimate(hll_union_agg("users").over(trailing_window)).alias(
            "est_users"
        ),
    )


def update_frequency_summary(
    summary: DataFrame, tags: DataFrame, num_counters: int
) -> DataFrame:
    """Merge the rows of ``tags`` into a Misra-Gries summary, keeping at most ``num_counters`` tags.

    After N rows in any order, ``est_hits`` undercounts by at most N / (num_counters + 1) and never
    overcounts (Agarwal et al., "Mergeable Summaries", 2012). The row with a null tag stores N.
    """
    counts = tags.groupBy("tag").agg(count("*").alias("est_hits"))
    with_total = counts.select(
        explode(array("tag", lit(None))).alias("tag"), "est_hits"
    )
    merged = (
        summary.unionByName(with_total)
        .groupBy("tag")
        .agg(F.sum("est_hits").alias("est_hits"))
    )

    # The total row sorts first. Subtract the largest evicted count from every tag's counter.
    order = [col("tag").isNotNull(), desc("est_hits"), "tag"]
    global_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(
        nth_value("est_hits", num_counters + 2).over(global_window), lit(0)
    )
    adjusted_hits = col("est_hits") - when(col("tag").isNotNull(), decrement).otherwise(
        0
    )
    top_counts = merged.orderBy(*order).limit(num_counters + 2)
    return top_counts.select("tag", adjusted_hits.alias("est_hits")).filter(
        col("est_hits") > 0
    )


def get_heavy_hitters(
    summary: DataFrame, num_counters: int, min_share: float
) -> DataFrame:
    """Return the summary's tags that may account for at least ``min_share`` of all rows, with no false negatives."""
    total = F.max(when(col("tag").isNull(), col("est_hits"))).over(Window.partitionBy())
    return summary.withColumn("total_rows", total).filter(
        col("tag").isNotNull()
        & (col("est_hits") >= (min_share - 1 / num_counters) * col("total_rows"))
    )
