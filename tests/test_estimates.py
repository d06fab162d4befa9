"""Test the approximate aggregation jobs against exact results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, timestamp_seconds, when

from tenorline.operators import sketches
from tenorline.plans import live, tags
from tenorline.plans.shared_sql import STORED_TAGS
from tests.support import collect_sorted_rows, run_sql


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    exact_sql = "SELECT tag, list(sentiment) FROM stored_tags WHERE sentiment IS NOT NULL GROUP BY tag HAVING count(*) >= 5"
    values_by_tag = dict(run_sql(exact_sql, data_dir)[1])
    rows = collect_sorted_rows(tags.approx_sentiment_quantiles(spark, data_dir))
    assert {row[0] for row in rows} == set(values_by_tag)
    for tag, hits, *estimates in rows:
        assert hits == len(values_by_tag[tag]) and estimates == sorted(estimates)
        for q, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in values_by_tag[tag]
            assert (
                sum(v < estimate for v in values_by_tag[tag]) <= (q + 0.01) * hits + 1
            )
            assert (
                sum(v <= estimate for v in values_by_tag[tag]) >= (q - 0.01) * hits - 1
            )


def test_approx_quantiles_are_accurate_for_tag_spanning_many_partitions(spark):
    df = spark.range(400_000, numPartitions=64).selectExpr(
        "'hot' AS tag", "float(id) AS sentiment"
    )
    ((_, hits, *estimates),) = collect_sorted_rows(sketches.sentiment_quantiles(df))
    assert [estimate / hits for estimate in estimates] == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.01
    )


def test_approx_reach_is_close_to_exact_distinct_user_count(spark, data_dir):
    exact_sql = f"""
        WITH tags AS (SELECT tag, userid, datetime::DATE AS day FROM ({STORED_TAGS}))
        SELECT own.tag, own.day, count(*), count(DISTINCT userid)
        FROM (SELECT DISTINCT tag, day FROM tags) own
        JOIN tags ON tags.tag = own.tag AND tags.day BETWEEN own.day - 6 AND own.day GROUP BY ALL"""
    expected = {row[:2]: row[2:] for row in run_sql(exact_sql, data_dir)[1]}
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(tags.approx_tag_reach(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for key, (hits, users) in expected.items():
        assert actual[key][0] == hits and abs(actual[key][1] - users) <= max(
            1, 0.05 * users
        )


def test_sketches_have_bounded_size_and_deduplicate_users_across_days(spark):
    row_id = col("id")
    df = spark.range(600_000).select(
        when(row_id == 0, "rare").otherwise("hot").alias("tag"),
        when(row_id == 0, "")
        .otherwise((row_id % 200_000).cast("string"))
        .alias("userid"),
        timestamp_seconds(floor(row_id / 200_000) * 86_400).alias("datetime"),
    )
    daily_sketches_df = sketches.daily_user_sketches(df)
    assert daily_sketches_df.agg(F.max(length("users"))).first()[0] < 20_000
    reach = collect_sorted_rows(
        sketches.trailing_reach(daily_sketches_df), "tag", "est_users"
    )
    assert [users for tag, users in reach if tag == "hot"] == pytest.approx(
        [200_000] * 3, rel=0.03
    )
    assert ("rare", 1) in reach


def test_approx_frequent_tags_includes_all_heavy_hitters_and_no_rare_tags(
    spark, data_dir
):
    counts = dict(
        run_sql("SELECT tag, count(*) FROM stored_tags GROUP BY tag", data_dir)[1]
    )
    total = sum(counts.values())
    rows = collect_sorted_rows(live.approx_frequent_tags(spark, data_dir))
    assert {tag for tag, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for tag, estimate, total_rows in rows:
        assert total_rows == total and counts[tag] >= 0.001 * total
        assert abs(estimate - counts[tag]) <= 0.001 * total
