"""Test jobs on small synthetic inputs against hand-computed results."""

from datetime import timedelta

import pytest

from tenorline.plans import dashboard, graph, ingest, people, tags
from tests.support import assert_same_rows, parse_utc, collect_sorted_rows, write_tables

NOON = parse_utc("2024-03-14 12:00:00")


def hours(offset):
    return NOON + timedelta(hours=offset)


def tag(word, post_id, timestamp, user_id, sentiment, location="here", line=0):
    return word, str(post_id), line, timestamp, user_id, location, sentiment


def sentence(
    user_id,
    post_id,
    line,
    sentiment,
    timestamp=NOON,
    reply="",
    mentions="",
    text="words",
):
    return (
        user_id,
        sentiment,
        timestamp,
        str(post_id),
        line,
        "here",
        reply,
        mentions,
        "",
        text,
    )


@pytest.fixture
def answer(spark, tmp_path):
    return lambda job, *columns, **tables: collect_sorted_rows(
        job(spark, write_tables(tmp_path, **tables)), *columns
    )


def test_shift_alerts_compare_each_hour_with_previous_24_hours(answer):
    rows = [tag("tea", n, hours(-24), "a", 0.25) for n in range(2)] + [
        tag("tea", 2, hours(-1), "a", -0.5)
    ]
    rows += [tag("tea", 3, hours(-25), "a", 1.0), tag("tea", 4, NOON, "a", None)]
    rows += [tag("tea", n, NOON, "a", 0.5) for n in range(10, 13)] + [
        tag("tea", n, hours(1), "a", 0.0) for n in range(20, 23)
    ]
    # At noon the baseline is (0.25 + 0.25 - 0.5) / 3; an hour later it is (-0.5 + 3 * 0.5) / 4.
    expected = [
        ("tea", NOON, 3, 0.5, 3, 0.0, "up"),
        ("tea", hours(1), 3, 0.0, 4, 0.25, "none"),
    ]
    assert_same_rows(answer(tags.sentiment_shift_alerts, stored_tags=rows), expected)


def test_trending_tags_count_distinct_users_and_exclude_period_end(answer):
    rows = [tag("loud", n, NOON, "busy", 1.0) for n in range(9)] + [
        tag("loud", 9, hours(1), "late", 1.0)
    ]
    rows += [tag("wide", 10, hours(-23), user_id, 1.0) for user_id in "abcde"] + [
        tag("wide", 11, hours(-24), "a", 1.0)
    ]
    rows += [tag("flat", 12, timestamp, "a", 1.0) for timestamp in (NOON, hours(-47))]
    assert answer(tags.trending_tags, stored_tags=rows) == [
        (1, "wide", 5, 1, 3.0),
        (2, "loud", 1, 0, 2.0),
    ]


def test_tag_opinion_weights_users_equally(answer):
    rows = [tag("tea", n, NOON, "fan", 1.0) for n in range(6)] + [
        tag("tea", 6, NOON, "foe", -0.5)
    ]
    rows += [
        tag("tea", 7, NOON, "torn", 0.5),
        tag("tea", 8, NOON, "torn", -0.5),
        tag("tea", 9, NOON, "null", 0.5),
    ]
    rows += [tag("tea", 10, NOON, "mute", None), tag("rare", 0, NOON, "fan", 1.0)]
    assert answer(tags.tag_opinion_by_user, stored_tags=rows) == [
        ("tea", 4, 2, 1, 0.25, 0.5)
    ]


def test_saved_searches_count_each_row_once_and_have_no_lookback_limit(answer):
    rows = [
        tag("tea", 1, hours(1), "ann", 1.0),
        tag("teapot", 1, hours(-2), "ann", None),
        tag("t_a", 2, hours(-24), "bob", 0.5, None),
    ]
    rows += [
        tag("tea", 3, parse_utc("1600-01-01"), "bob", -1.0),
        tag("tea", 4, hours(2), "bob", 1.0),
    ]
    searches = [
        (1, "tag:tea OR tag:te* OR userid:ann", None),
        (2, "tag:tea*", 1),
        (3, "tag:t_*", 24),
        (4, "location:*", 2**31 - 1),
        (5, "*:*", -2),
        (6, "Tag:tea OR tea OR tag:TEA", 24),
    ]
    expected = [
        (1, 2, 1, 1.0),
        (2, 1, 1, 1.0),
        (3, 1, 1, 0.5),
        (4, 3, 2, 0.0),
        (5, 0, 0, None),
        (6, 0, 0, None),
    ]
    assert (
        answer(dashboard.run_saved_searches, stored_tags=rows, saved_searches=searches)
        == expected
    )


def test_post_sentiment_uses_latest_post_version(answer):
    rows = [
        sentence("a", 1, 0, 1.0, hours(-1)),
        sentence("a", 1, 0, -0.5),
        sentence("a", 1, 1, 0.0),
        sentence("a", 1, 2, None),
    ]
    rows += [
        sentence("a", 2, 0, 0.0),
        sentence("b", 2, 0, 0.75),
        sentence("b", 2, 1, -0.25),
        sentence("c", 3, 0, None),
    ]
    assert answer(people.post_sentiment, stored_sentences=rows) == [
        ("1", "a", NOON, 3, -0.25, "negative"),
        ("2", "b", NOON, 2, 0.25, "mixed"),
        ("3", "c", NOON, 1, None, "unscored"),
    ]


def test_interactions_count_each_post_and_sentence_once(answer):
    rows = [
        sentence("a", 1, line, score, reply="b", mentions="b b a null")
        for line, score in enumerate([1.0, 0.0])
    ]
    rows += [
        sentence("a", 2, 0, -0.25, mentions="b  c"),
        sentence("b", 3, 0, None, reply="a"),
        sentence("null", 4, 0, 1.0, reply="a"),
    ]
    assert answer(people.user_interactions, stored_sentences=rows) == [
        ("a", "b", 2, 1, 0.25, True),
        ("a", "c", 1, 0, -0.25, False),
        ("b", "a", 0, 1, None, True),
    ]


def test_timeline_sorts_ids_lexicographically_and_may_truncate_a_post(answer):
    rows = [sentence("a", 100, line, 0.0) for line in range(30)] + [
        sentence("a", 99, 0, 0.0, timestamp) for timestamp in (hours(-1), NOON)
    ]
    actual = sorted(
        answer(
            people.user_timelines,
            "row_no",
            "tweet_id",
            "datetime",
            "sentence_line",
            stored_sentences=rows,
        )
    )
    assert actual == [
        (1, "99", NOON, 0),
        (2, "99", hours(-1), 0),
        *[(3 + line, "100", NOON, line) for line in range(23)],
    ]


def test_integrity_check_reports_violations_in_partially_written_store(answer):
    actual = answer(
        graph.check_graph_integrity,
        stored_sentences=[sentence("null", 1, 0, 1.0), sentence("a", 2, 0, 0.0)],
        stored_tags=[
            tag("tea", 1, NOON, "null", 1.0),
            tag("tea", 3, NOON, "b", 1.0),
            tag("milk", 3, NOON, "b", 1.0),
        ],
    )
    assert actual == [
        ("isolated", "sentence", 1, "sentence:2:0"),
        ("missing_dst", "containssentence", 1, "sentence:3:0"),
        ("missing_src", "containssentence", 1, "tweet:3"),
        ("missing_src", "containstag", 2, "sentence:3:0"),
        ("missing_src", "tweeted", 1, "user:null"),
    ]


def test_negative_sentences_require_tags_and_latest_version_in_period(answer):
    day = hours(-24)
    sentences = [
        sentence("a", 1, 0, 0.0, day, text="so sad"),
        sentence("a", 1, 1, -1.0, day),
        sentence("a", 1, 2, -0.25, day),
    ]
    sentences += [sentence("a", 2, 0, -1.0, day), sentence("a", 2, 0, -1.0, NOON)]
    tag_rows = [
        tag("sad1", 1, day, "a", -0.5),
        tag("sad2", 1, day, "a", -0.5),
        tag("mild", 1, day, "a", -0.25, line=2),
    ]
    tag_rows += [
        tag("lost", 1, day, "a", -1.0, line=7),
        tag("moved", 2, day, "a", -1.0),
    ]
    actual = answer(
        graph.negative_sentences_in_period,
        stored_sentences=sentences,
        stored_tags=tag_rows,
    )
    assert actual == [("1", 0, day, "so sad", -0.5, 2)]


def test_replay_reports_moved_altered_and_lost_rows(spark, tmp_path):
    rows = [
        sentence("a", 1, 0, 0.5),
        sentence("a", 1, 2, 0.25),
        sentence("a", 2, 0, None),
        sentence("a", 3, 0, 1.0, text="a~|,~b"),
    ]
    ingest.replay_store(
        spark, write_tables(tmp_path, stored_sentences=rows), out=str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/changes")),
        "tweet_id",
        "sentence_line",
        "change",
        "columns",
    ) == [
        ("1", 2, "moved", None),
        ("2", 0, "altered", ["sentiment"]),
        ("3", 0, "lost", None),
    ]
