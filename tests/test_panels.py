"""Tests for time ranges and panels, using six sample lines with hand-computed expected results."""

import pytest
from pyspark.sql.functions import col

from tenorline import schemas
from tenorline.functions import search
from tenorline.functions.times import Span, TimeRange
from tenorline.operators import lines, panels
from tenorline.operators.rows import sentence_rows, tag_rows
from tests.samples import SIX_LINES, SIX_LINES_NOW, numbered
from tests.support import parse_utc, collect_sorted_rows, table

PERIOD = TimeRange.relative(SIX_LINES_NOW)


@pytest.fixture(scope="module")
def tags(spark):
    parsed = lines.parse_lines(table(spark, numbered(SIX_LINES), schemas.SCORED_LINES))
    return table(
        spark,
        collect_sorted_rows(
            tag_rows(sentence_rows(lines.get_valid_posts(parsed))), *schemas.TAGS.names
        ),
        schemas.TAGS,
    )


@pytest.fixture(scope="module")
def hits(tags):
    return tags.filter(PERIOD.holds(col("datetime")))


@pytest.mark.parametrize(
    "span, start, end, gap",
    [
        ("5m", "2024-03-31 12:24", "2024-03-31 12:30", "1s"),
        ("24h", "2024-03-30 12:00", "2024-03-31 13:00", "10m"),
        ("7d", "2024-03-24", "2024-04-01", "1h"),
        ("1w", "2024-03-18", "2024-04-01", "3h"),
        ("1M", "2024-02-01", "2024-04-01", "12h"),
        ("1y", "2023-01-01", "2025-01-01", "1w"),
        ("5y", "2019-01-01", "2025-01-01", "1M"),
    ],
)
def test_relative_range_bounds_and_auto_gap(span, start, end, gap):
    period = TimeRange.relative(parse_utc("2024-03-31 12:29:08.5"), span)
    assert (period.start, period.end, str(period.auto_gap())) == (
        parse_utc(start),
        parse_utc(end),
        gap,
    )


def test_span_uses_calendar_arithmetic_and_rejects_invalid_input():
    assert Span.of("1M").after(parse_utc("2024-01-31")) == parse_utc("2024-02-29")
    for text in ("0h", "h", "1 h", "1q"):
        with pytest.raises(ValueError):
            Span.of(text)


@pytest.mark.parametrize(
    "typed, expected",
    [
        ("tag:brexit", 1),
        ("tag:*brexit*", 2),
        ("tag:deal OR tag:great", 6),
        ("location:uk", 8),
        ("location:*", 16),
        ("*:*", 16),
        ("", 0),
    ],
)
def test_search_predicate_matches_expected_row_count(tags, typed, expected):
    assert tags.filter(search.build_search_predicate(typed)).count() == expected


def test_histogram_excludes_hits_at_range_end(hits):
    buckets = collect_sorted_rows(panels.time_histogram(hits, PERIOD))
    assert collect_sorted_rows(panels.total_hits(hits)) == [(14,)]
    assert len(buckets) == 150
    assert [b for b in buckets if b[1]] == [
        (parse_utc("2018-02-22 09:00"), 3),
        (parse_utc("2018-02-22 09:10"), 9),
    ]


def test_monthly_buckets_align_to_range_start_day(spark):
    timestamps = [
        "2024-01-31",
        "2024-02-28 23:59:59",
        "2024-02-29",
        "2024-03-30",
        "2024-03-31",
        "2024-04-02",
    ]
    df = table(
        spark,
        [(parse_utc(timestamp),) for timestamp in timestamps],
        "datetime timestamp",
    )
    buckets = panels.time_histogram(
        df, TimeRange(parse_utc("2024-01-31"), parse_utc("2024-04-02")), "1M"
    )
    assert collect_sorted_rows(buckets) == [
        (parse_utc("2024-01-31"), 2),
        (parse_utc("2024-02-29"), 2),
        (parse_utc("2024-03-31"), 1),
    ]


def test_facets(hits):
    assert collect_sorted_rows(panels.terms_facet(hits, "location")) == [
        (1, "uk", 8),
        (2, "none", 4),
        (3, "zrich", 2),
    ]
    assert collect_sorted_rows(
        panels.terms_facet_with_buckets(hits, "location", k=1, exclude=["none"])
    ) == [
        (1, "value", "uk", 8),
        (2, "missing", None, 0),
        (3, "other", None, 2),
    ]
    assert collect_sorted_rows(panels.mean_sentiment_by_tag(hits, k=1)) == [
        (1, "deal", 3, -0.25, -0.25)
    ]
    assert collect_sorted_rows(panels.tag_cloud(hits, k=2, stop_words=["deal"])) == [
        (1, "#brexit", 1),
        (2, "(good)", 1),
    ]


def test_pagination_has_no_duplicates_or_gaps(hits):
    pages = [
        panels.result_page(hits, page_no, size=4).sort("row_no").collect()
        for page_no in range(5)
    ]
    assert [len(page) for page in pages] == [4, 4, 4, 2, 0]
    assert [row.tag for row in pages[0][:2]] == ["(good)", "nave"]
    assert len({row[2:] for page in pages for row in page}) == 14


@pytest.mark.parametrize("points", [1, 3, 4, 14, 15])
def test_limited_series_is_prefix_of_full_series(hits, points):
    full_series = panels.value_series(hits).sort("point_no").collect()
    assert len(full_series) == 14
    assert (
        panels.value_series(hits, points).sort("point_no").collect()
        == full_series[:points]
    )
