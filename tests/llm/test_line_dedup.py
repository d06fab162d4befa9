"""Test prefix-join line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from functools import reduce
from itertools import pairwise
from operator import xor

import pytest

from tenorline.llm import line_dedup
from tenorline.runtime import ScratchTables, session_settings
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    VOCABULARY,
    deduplicate_by_id,
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    split_words,
)
from tests.support import get_executed_plan, collect_sorted_rows


def brute_force(rows, min_percent=80):
    seen_word_sets, result = [], {}
    for doc_id, text in deduplicate_by_id(rows).items():
        retained_lines = []
        for line in text.split("\n"):
            words = set(split_words(line.lower()))
            if not words or not any(
                100 * len(words & other) >= min_percent * len(words | other)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        result[doc_id] = (
            "\n".join(retained_lines),
            text.count("\n") + 1 - len(retained_lines),
        )
    return result


def corpus():
    lines = [
        apply_random_edits(prose(seed % 5, 8 + 30 * (seed % 5)), seed, seed % 23)
        for seed in range(400)
    ]
    lines += [prose(seed, 1 + seed % 14, VOCABULARY[:14]) for seed in range(500)]
    lines += ["Read more"] * 200 + ["read\tMORE \r", "more  read", "", "  "] * 3
    random.Random(0).shuffle(lines)
    rows = [(index - 50, "\n".join(lines[index::150])) for index in range(150)]
    # Four of five shared words is exactly the threshold. The third line matches only the second, which is also removed.
    return rows + [(500, "v w x y\nv w x y z\nw x y z\nw x y")]


@pytest.mark.parametrize("common, crowded", [(128, 2048), (4, 40)])
def test_removes_same_lines_as_brute_force(
    spark, monkeypatch, request, common, crowded
):
    monkeypatch.setattr(line_dedup, "GATHERING", common)
    monkeypatch.setattr(line_dedup, "CROWDED", crowded)
    if common < 10:
        request.getfixturevalue("as_if_large")
    rows = corpus() + edge_case_rows()
    result = line_dedup.dedup_lines(documents(spark, rows), removed_column="count")
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    actual = {
        doc_id: (text, n_removed)
        for doc_id, text, n_removed in collect_sorted_rows(
            result.filter("size = 'extra'"), "doc_id", "text", "count"
        )
    }
    assert actual == brute_force(rows) | {9000: (None, 0)}
    assert actual[500] == ("v w x y\nw x y", 2)


def test_bitmap_includes_every_token_of_short_and_long_lines(spark):
    lines = [
        [random.Random(size + n).getrandbits(62) for n in range(size)]
        for size in (1, 16, 17, 160, 161, 900)
    ]
    word_sets = spark.createDataFrame([(line,) for line in lines], "hashes array<long>")
    actual = (
        line_dedup._with_xor_aggregates(word_sets, bits="{hash}")
        .select("bits")
        .collect()
    )
    assert [row[0] for row in actual] == [reduce(xor, line) for line in lines]


def test_each_added_word_flips_one_bitmap_bit(spark):
    words = [f"word{index}" for index in range(170)]
    text = "\n".join(" ".join(words[:size]) for size in range(1, len(words) + 1))
    word_sets = (
        line_dedup._build_word_sets(documents(spark, [(1, text)]))
        .orderBy("line_no")
        .collect()
    )
    bitmaps = [
        0,
        *(
            row.high_bits % 2**64 << 64 | (row.all_bits ^ row.high_bits) % 2**64
            for row in word_sets
        ),
    ]
    assert [(before ^ after).bit_count() for before, after in pairwise(bitmaps)] == [
        1
    ] * len(words)


def test_near_duplicates_join_to_leader_when_edits_are_common_words(spark):
    common_token = 25 << 56
    hot_token = 40 << 56
    doc_ids = range(line_dedup.GATHERING + 1)
    rows = [
        (n, 0, 12, 0, 0, 1, [common_token + 2 * n, common_token + 2 * n + 1, hot_token])
        for n in doc_ids
    ]
    schema = "doc_id long, line_no int, size int, all_bits long, high_bits long, copies long, prefix array<long>"
    pairs = line_dedup._join_leaders(spark.createDataFrame(rows, schema))
    assert sorted(collect_sorted_rows(pairs, "doc_id", "earlier_doc_id")) == [
        (n, 0) for n in doc_ids
    ]
    assert line_dedup._join_leaders(spark.createDataFrame(rows[1:], schema)).isEmpty()


def test_prefix_join_finds_later_line_whether_shorter_or_longer(spark):
    # Each 10-word line contains an 8-word line; their first shared token is the last in the longer line's prefix.
    rows = [
        (1, 10, [10, 11, 12], None),
        (2, 8, [12, 13], None),
        (3, 8, [22, 23], True),
        (4, 10, [20, 21, 22], None),
        (5, 8, [32, 33], None),
        (6, 10, [30, 31, 32], True),
    ]
    lines = spark.createDataFrame(
        rows, "doc_id long, size int, prefix array<long>, settled boolean"
    )
    lines = lines.selectExpr("*", "0 AS line_no", "0L AS all_bits", "0L AS high_bits")
    pairs = line_dedup._filter_candidates(line_dedup._prefix_join(lines, 80), 80)
    assert collect_sorted_rows(pairs, "doc_id", "earlier_doc_id") == [(2, 1), (4, 3)]


def test_empty_table_returns_no_rows(no_documents):
    assert line_dedup.dedup_lines(no_documents).collect() == []


def test_prefix_join_reuses_shuffle_for_both_sides(spark, tmp_path):
    spark.range(50).selectExpr(
        "id AS doc_id",
        "0 AS line_no",
        "5 AS size",
        "id AS all_bits",
        "id AS high_bits",
        "array(id % 7) AS prefix",
        "id < 9 AS settled",
    ).write.parquet(str(tmp_path / "lines"))
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        pairs = line_dedup._prefix_join(spark.read.parquet(str(tmp_path / "lines")), 80)
        assert "ReusedExchange" in get_executed_plan(
            line_dedup._filter_candidates(pairs, 80)
        )


def test_word_frequency_lookup_is_inlined_without_join_or_python_udf(spark):
    with ScratchTables(spark, "test") as scratch:
        word_sets = line_dedup._build_word_sets(documents(spark, [(1, "a b")]))
        plan = get_executed_plan(
            line_dedup._with_prefixes(
                word_sets,
                scratch.table(line_dedup._build_frequency_table(word_sets, 32)),
                32,
                80,
            )
        )
    assert " AS levels#" not in plan and "Python" not in plan and "Join" not in plan
