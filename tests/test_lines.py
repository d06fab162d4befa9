"""Tests for the line format, the JSON feed, and the rows parsed from them."""

import json

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, lit

from tenorline import schemas
from tenorline.functions.line_format import format_score
from tenorline.operators import lines, messages, posts
from tenorline.operators.rows import sentence_rows, tag_rows
from tenorline.operators.scoring import LexiconScorer
from tenorline.sources import landed
from tests.samples import BAD_LINES, LEXICON, SIX_LINES, line, numbered, raw_post
from tests.support import parse_utc, collect_sorted_rows, table


def parse_values(spark, values):
    return lines.parse_lines(table(spark, numbered(values), schemas.SCORED_LINES))


def test_sample_lines_produce_expected_sentences_and_tags(spark):
    sentences = sentence_rows(lines.get_valid_posts(parse_values(spark, SIX_LINES)))
    assert sentences.count() == 9
    tags_by_sentence = {}
    for post_id, sentence_no, tag in collect_sorted_rows(
        tag_rows(sentences), "tweetid", "sentence_line", "tag"
    ):
        tags_by_sentence.setdefault((post_id, sentence_no), set()).add(tag)
    assert tags_by_sentence == {
        ("101", 0): {"great", "match", "today"},
        ("102", 0): {"@alice", "awful", "#brexit", "deal"},
        ("103", 0): {"good", "deal"},
        ("103", 2): {"brexit", "deal", "hurts"},
        ("104", 0): {"nave", "(good)"},
        ("105", 0): {"great", "deal"},
    }
    assert tag_rows(sentences).count() == 16


def test_malformed_lines_are_rejected_with_reason_without_affecting_valid_lines(spark):
    parsed = parse_values(spark, [value for value, _ in BAD_LINES] + SIX_LINES)
    rejected_rows = lines.rejected(parsed).sort("line_no").collect()
    assert [(row.value, row.reason) for row in rejected_rows] == BAD_LINES
    assert lines.get_valid_posts(parsed).count() == len(SIX_LINES)


def test_utc_offsets_and_scores_are_parsed_exactly(spark):
    value = line(
        1,
        "A",
        "x@@^^6.25E-05@@^^ignored@@^%tiny words@@^^1e-60",
        "2018-02-22 00:30:00",
        offset="-0130",
    )
    sentences = sentence_rows(lines.get_valid_posts(parse_values(spark, [value])))
    assert collect_sorted_rows(sentences, "datetime", "score") == [
        (parse_utc("2018-02-22 02:00:00"), 1e-60),
        (parse_utc("2018-02-22 02:00:00"), 6.25e-05),
    ]
    # A score that underflows to zero in the stored type still counts as non-neutral.
    assert collect_sorted_rows(tag_rows(sentences), "tag", "sentiment") == [
        ("tiny", 0.0),
        ("words", 0.0),
    ]


def test_post_serialization_round_trip(spark):
    # These synthetic posts deliberately contain delimiters and line breaks.
    writable_posts = [
        raw_post(
            1,
            "Very good. Very good. Утро! Not bad @@",
            location="Zürich",
            mentions=["B", "C"],
        ),
        raw_post(2, "good " + "plain " * 5000, reply="NoneSuch", location=""),
    ]
    unwritable_posts = [
        raw_post(3, "good @@^% bad"),
        raw_post(4, "good", location="two\nlines"),
        raw_post(5, "good", location="ends in ~|,"),
        raw_post(6, "good @@é^^ 1"),
    ]
    scorer = LexiconScorer(table(spark, LEXICON, schemas.LEXICON))
    scored = scorer.score_posts(
        table(spark, writable_posts + unwritable_posts, schemas.RAW_POSTS)
    )
    serialized = lines.serialize_posts(scored)
    assert collect_sorted_rows(serialized.filter("NOT writable"), "tweet_id") == [
        ("3",),
        ("4",),
        ("5",),
        ("6",),
    ]

    writable_lines = serialized.filter("writable").select(
        "value", lit(0).alias("received_at")
    )
    deserialized = lines.get_valid_posts(lines.parse_lines(writable_lines))
    columns = [*posts.POST_FIELDS, "sentences"]
    assert collect_sorted_rows(deserialized, *columns) == collect_sorted_rows(
        scored.filter("tweet_id IN ('1', '2')"), *columns
    )


def test_format_score_rounds_exact_stored_value_to_six_decimals(spark):
    expected = {
        0.5078125: "0.507813",
        -0.5078125: "-0.507813",
        -1e-7: "0.000000",
        0.8: "0.800000",
        -1.0: "-1.000000",
    }
    scores = table(spark, enumerate(expected), "n int, score float").sort("n")
    assert [
        row[0] for row in scores.select(format_score(col("score"))).collect()
    ] == list(expected.values())


def test_message_must_be_a_single_complete_json_object(spark):
    # Synthetic feed messages, most of them deliberately corrupt.
    expected_kinds = {
        ' {"id": 1}\r\n': "post",
        '{"user": 5, "id": 2, "text": "still read"}': "post",
        '{"id": "3"}': "other",
        '{"id": 4.5}': "other",
        '{"limit": {"id": 5}}': "other",
        " \t": "blank",
        '{"id": 6} trailing': "corrupt",
        '{"id": 7}{"id": 8}': "corrupt",
        '{"id": 9},{"id": 10}': "corrupt",
        '{"id": 11, "user": {"screen_name": "cut"}': "corrupt",
        '{"id": 12, "x": [1, }': "corrupt",
        "{'id': 13}": "corrupt",
        '[{"id": 14}]': "corrupt",
        "null": "corrupt",
    }
    classified = messages.classify_messages(
        table(spark, numbered(expected_kinds), schemas.FEED_MESSAGES)
    )
    assert dict(collect_sorted_rows(classified, "body", "kind")) == expected_kinds
    assert collect_sorted_rows(messages.extract_posts(classified), "id", "text") == [
        (1, None),
        (2, "still read"),
    ]


def test_landed_json_files_are_read_as_raw_posts(spark, tmp_path):
    post = {
        "id": 7,
        "text": "Hi",
        "created_at": "2018-02-22T09:01:00.750Z",
        "user": {"screen_name": "Ann"},
    }
    (tmp_path / "feed.json").write_text(
        f'{json.dumps(post)}\n\n{{"delete": 1}}\nbroken\n'
    )
    raw_posts = landed.read_json_posts(spark, str(tmp_path))
    assert raw_posts.dtypes == table(spark, [], schemas.RAW_POSTS).dtypes
    assert collect_sorted_rows(posts.flatten(raw_posts)) == [
        ("7", "ann", parse_utc("2018-02-22 09:01:00"), "none", "", "", "")
    ]


def test_landed_line_numbers_follow_sorted_write_order(spark, tmp_path):
    values = spark.range(5000).select(format_string("%05d", "id").alias("value"))
    values.repartitionByRange(7, "value").sortWithinPartitions("value").write.text(
        str(tmp_path / "lines")
    )
    first_batch = landed.number_lines(landed.read_text(spark, str(tmp_path)))
    assert first_batch.filter(col("line_no") != col("value").cast("long")).isEmpty()
    second_batch = landed.number_lines(
        landed.read_text(spark, str(tmp_path)), batch_id=1
    )
    assert second_batch.agg(F.min("line_no")).first()[0] > 5000


def test_sampling_is_unbiased_and_keeps_all_deliveries_of_a_post(spark):
    deliveries = spark.range(40_000).select(
        (floor(col("id") / 2) * 100_000).alias("id")
    )
    sampled_counts = posts.sample_posts(deliveries, 0.1).groupBy("id").count()
    assert abs(sampled_counts.count() - 2000) < 4 * (0.09 * 20_000) ** 0.5
    assert sampled_counts.filter("count <> 2").isEmpty()
    assert posts.sample_posts(deliveries, 1.0).count() == 40_000
