"""Tests for cursor pagination and multi-pattern matching against a full sort and brute-force matching."""

import random
import re
from datetime import timedelta
from fnmatch import translate

import pytest
from pyspark.sql.functions import desc, floor, timestamp_seconds, unix_seconds

from tenorline import schemas
from tenorline.functions.times import TimeRange
from tenorline.operators import paging, patterns, saved_searches
from tenorline.operators.paging import Cursor, fetch_page
from tenorline.operators.ranking import numbered
from tenorline.runtime import session_settings
from tenorline.sources.store import Store
from tests.samples import generate_tag_rows
from tests.support import (
    parse_utc,
    records_read,
    collect_sorted_rows,
    table,
    task_metrics,
)

MARCH = TimeRange(parse_utc("2024-03-01"), parse_utc("2024-03-31"))


@pytest.mark.parametrize("merged_page", [1000, 0], ids=["small_pages", "large_pages"])
def test_pagination_is_stable_across_upserts_and_read_cost_does_not_grow(
    spark, tmp_path, monkeypatch, merged_page
):
    def truncate_to_hour(df):
        return df.withColumn(
            "datetime", timestamp_seconds(floor(unix_seconds("datetime") / 3600) * 3600)
        )

    monkeypatch.setattr(paging, "MAX_MERGED_PAGE", merged_page)
    tags = Store(spark, str(tmp_path)).tags
    tags.replace(
        truncate_to_hour(generate_tag_rows(spark, 0, 1000, seconds_apart=300, step=2))
    )
    pages = [fetch_page(tags, "*:*", MARCH, 205)]
    read_counts = []
    tags.upsert(
        truncate_to_hour(generate_tag_rows(spark, 1, 1100, seconds_apart=300, step=2))
    )
    tags.compact()
    while cursor := pages[-1].next_cursor:
        decoded_cursor = Cursor.from_token(cursor.token())
        read_counts.append(
            records_read(
                spark,
                lambda: pages.append(
                    fetch_page(tags, "*:*", MARCH, 205, decoded_cursor)
                ),
            )
        )

    fetched = [row for page in pages for row in sorted(page.rows.collect())]
    sorted_rows = sorted(
        tags.read().collect(),
        key=lambda r: (-r.datetime.timestamp(), r.tag, r.userid, r.tweetid),
    )
    assert [row[1:] for row in fetched[204:]] == sorted_rows[
        sorted_rows.index(fetched[204][1:]) :
    ]
    assert [row.row_no for row in fetched] == list(range(1, len(fetched) + 1))
    assert {str(n) for n in range(0, 1000, 2)} < {row.tweetid for row in fetched}
    assert (
        read_counts == sorted(read_counts, reverse=True)
        and read_counts[-1] < read_counts[0]
    )


def test_rejects_invalid_page_size_and_cursor_token(spark, tmp_path):
    with pytest.raises(ValueError):
        fetch_page(Store(spark, str(tmp_path)).tags, "*:*", MARCH, size=0)
    with pytest.raises(ValueError):
        Cursor.from_token("WzFd")


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = numbered(spark.range(5000), [desc("id")])
    assert (
        len(numbered_df.inputFiles()) > 1
        and numbered_df.filter("row_no + id = 5000").count() == 5000
    )


def test_matching_ten_thousand_patterns_agrees_with_brute_force(spark):
    rng = random.Random(3)
    values = {
        "".join(rng.choices("abcdefghijkl%_\\\n🙂", k=rng.randrange(12)))
        for _ in range(900)
    }
    values |= {"*", "a*b", "\x02", "\x03a"}

    def make_pattern(value):
        bounds = sorted(rng.randrange(len(value) + 1) for _ in range(2))
        base_pattern = rng.choice(
            [
                f"{value[: bounds[0]]}*{value[bounds[1] :]}",
                f"*{value[bounds[0] : bounds[1] + 2]}*",
                value,
            ]
        )
        return base_pattern + rng.choice(["", "", "*", "b"])

    search_patterns = {"*", "**", "", "*a*", "a*", "*_", "*🙂*🙂*", "\x02*"}
    while len(search_patterns) < 10_000:
        search_patterns |= set(map(make_pattern, rng.choices(sorted(values), k=100)))
    matchers = {
        pattern: re.compile(translate(pattern)).match for pattern in search_patterns
    }
    expected = {
        (pattern, value)
        for pattern, matcher in matchers.items()
        for value in filter(matcher, values)
    }

    values_df = table(spark, [(value,) for value in [*values, None]], "value string")
    patterns_df = table(
        spark, [(pattern,) for pattern in [*search_patterns, None]], "pattern string"
    )
    actual = (
        patterns.match_patterns(values_df, patterns_df)
        .select("pattern", "value")
        .collect()
    )
    assert set(map(tuple, actual)) == expected and len(actual) == len(expected) > 10_000
    assert patterns.candidates(values_df, patterns_df).count() < 0.01 * len(
        values
    ) * len(search_patterns)


def test_patterns_match_only_within_same_field_when_salted(spark, as_if_large):
    values_df = table(
        spark,
        [(field, f"word{n}") for field in "ab" for n in range(30)],
        "field string, value string",
    )
    patterns_df = table(
        spark,
        [("a", "*rd2*"), ("b", "word7"), ("c", "*")],
        "field string, pattern string",
    )
    assert collect_sorted_rows(
        patterns.match_patterns(values_df, patterns_df, ["field"])
        .groupBy("field")
        .count()
    ) == [("a", 11), ("b", 1)]


@pytest.mark.parametrize("listed_spans", [64, 0], ids=["by_span", "by_hour"])
def test_shuffle_bytes_are_bounded_when_posts_match_many_searches(
    spark, monkeypatch, listed_spans
):
    monkeypatch.setattr(saved_searches, "MAX_LISTED_SPANS", listed_spans, raising=False)
    rng = random.Random(5)
    now = parse_utc("2024-03-14 12:00")
    actual = []
    posts = [(rng.sample(range(60), 20), rng.randrange(30)) for _ in range(500)]
    rows = [
        (f"t{tag}", str(post_id), 0, now - timedelta(hours=age), "ann", "", 0.5)
        for post_id, (tags, age) in enumerate(posts)
        for tag in tags
    ]
    search_specs = [(rng.sample(range(60), 2), rng.choice([6, 24])) for _ in range(60)]
    searches = [
        (n, f"tag:t{a} OR tag:t{b}", span)
        for n, ((a, b), span) in enumerate(search_specs)
    ]
    input_dfs = table(spark, rows, schemas.TAGS), table(
        spark, searches, schemas.SAVED_SEARCHES
    )
    tasks = task_metrics(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(saved_searches.evaluate_searches(*input_dfs, now))
        ),
    )

    hits_by_search = [
        [len({*tags} & {*search_tags}) for tags, age in posts if age <= span]
        for search_tags, span in search_specs
    ]
    assert sorted(actual) == [
        (n, sum(hit_counts), sum(map(bool, hit_counts)), 0.5)
        for n, hit_counts in enumerate(hits_by_search)
    ]
    assert sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    ) < 110 * len(rows)
