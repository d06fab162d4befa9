"""Regression tests for the query plan properties that keep jobs efficient on large tables."""

import re

import pytest

from tenorline import schemas
from tenorline.functions.times import TimeRange
from tenorline.operators import panels
from tenorline.operators.graph import EDGE_LABELS
from tenorline.operators.saved_searches import evaluate_searches
from tenorline.plans import dashboard, feed, graph, people, tags
from tenorline.plans.defaults import NOW
from tenorline.sources.dataset import Dataset
from tests.support import get_executed_plan, table


@pytest.mark.parametrize(
    "job, pushed, read",
    [
        (dashboard.total_hits, "GreaterThanOrEqual(datetime", {"datetime"}),
        (
            dashboard.location_facet,
            "LessThanOrEqual(datetime",
            {"datetime", "location"},
        ),
        (
            dashboard.mean_sentiment_by_tag,
            "GreaterThanOrEqual(datetime",
            {"tag", "datetime", "sentiment"},
        ),
        (dashboard.search_term, "EqualTo(location", None),
        (dashboard.search_wildcard, "StringContains(tag", None),
        (tags.tag_sentiment_by_hour, "In(tag", {"tag", "datetime", "sentiment"}),
        (tags.trending_tags, "LessThan(datetime", {"tag", "datetime", "userid"}),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, data_dir, job, pushed, read):
    (scan,) = [
        line
        for line in get_executed_plan(job(spark, data_dir)).splitlines()
        if "FileScan" in line
    ]
    assert pushed in scan.partition("PushedFilters")[2]
    if read:
        assert (
            set(re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2])) == read
        )


@pytest.mark.parametrize(
    "job",
    [
        feed.track_terms,
        feed.top_tag_sentiment_from_posts,
        dashboard.dashboard_refresh,
        dashboard.histogram_auto_gap,
        dashboard.run_saved_searches,
        graph.neighbourhood_edges,
        people.top_users_per_tag,
        people.users_with_shared_tags,
        tags.related_tags,
        tags.sentiment_by_country,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, data_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas", get_executed_plan(job(spark, data_dir))
    )


def test_scoring_has_no_joins_and_tokenises_once(spark, data_dir):
    plan = get_executed_plan(feed.score_sentences(spark, data_dir).where("score > 0"))
    assert "Join" not in plan and "hashpartitioning" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_top_tags_for_user_uses_broadcast_join(spark, data_dir):
    plan_lines = get_executed_plan(
        people.top_tags_for_user(spark, data_dir)
    ).splitlines()
    scan_index = next(
        n for n, line in enumerate(plan_lines) if "FileScan parquet [tag" in line
    )
    assert any(
        "BroadcastHashJoin" in line for line in plan_lines[scan_index - 2 : scan_index]
    )


def pushed_filters(df):
    return [
        line.partition("PushedFilters")[2]
        for line in get_executed_plan(df).splitlines()
        if "FileScan" in line
    ]


def test_single_day_query_pushes_time_filters_to_raw_posts_scan(spark, data_dir):
    (filters,) = pushed_filters(feed.top_tag_sentiment_from_posts(spark, data_dir))
    assert (
        "GreaterThanOrEqual(created_at" in filters and "LessThan(received_at" in filters
    )


def test_value_series_pushes_down_upper_time_bound(spark, data_dir):
    filters_by_scan = pushed_filters(
        panels.value_series(Dataset(spark, data_dir).tags.read(), points=100)
    )
    assert filters_by_scan and all(
        "LessThan(datetime" in filters for filters in filters_by_scan
    )


def count_input_passes(spark, data_dir, transform):
    """Return the number of passes ``transform`` makes over its input tag rows."""
    tags = Dataset(spark, data_dir).tags.read()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    transform(tags.mapInArrow(count_rows, tags.schema)).collect()
    return rows_read.value / tags.count()


def test_dashboard_scans_hits_once(spark, data_dir):
    assert (
        count_input_passes(
            spark,
            data_dir,
            lambda hits: panels.build_all_panels(hits, TimeRange.relative(NOW)),
        )
        == 1
    )


def test_scan_count_does_not_grow_with_number_of_searches(spark, data_dir):
    def count_scans(num_searches):
        searches = table(
            spark,
            [(n, f"tag:*{n}* OR location:port anvel", n) for n in range(num_searches)],
            schemas.SAVED_SEARCHES,
        )
        return count_input_passes(
            spark, data_dir, lambda hits: evaluate_searches(hits, searches, NOW)
        )

    assert count_scans(1000) == count_scans(60) == 2
