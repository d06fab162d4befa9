"""Code paths used only for large or skewed inputs must match the unoptimized results."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    floor,
    format_string,
    repeat,
)
from tenorline.operators import joins
from tenorline.operators.cooccurrence import Cooccurrence
from tenorline.operators.ranking import prefilter_top_k, top_per_group
from tenorline.runtime import session_settings
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def lopsided(spark):
    rows = [("hot", n) for n in range(40)] + [
        ("cold", 1),
        ("cold", 1),
        ("unmatched", 2),
        (None, 3),
    ]
    return table(spark, rows, "key string, n int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, lopsided, how):
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("cold", "c"),
        ("unused", "d"),
        (None, "e"),
    ]
    lookup_df = table(spark, lookup_rows, "key string, v string")
    assert collect_sorted_rows(
        joins.skew_join(lopsided, lookup_df, ["key"], how)
    ) == collect_sorted_rows(lopsided.join(lookup_df, "key", how))


def test_only_hot_keys_are_salted(as_if_large, lopsided):
    salted_df = joins.add_salt(
        lopsided, ["key"], joins.find_hot_keys(lopsided, ["key"])
    )
    salt_counts = dict(
        collect_sorted_rows(salted_df.groupBy("key").agg(count_distinct(joins.SALT)))
    )
    assert salt_counts["hot"] >= 10 and salt_counts["cold"] == 1


def test_join_side_is_broadcast_only_below_size_threshold(spark):
    keys_df = spark.range(1000).select(
        repeat(col("id").cast("string"), 100).alias("key")
    )
    assert joins.JoinSide(keys_df).is_small
    assert not joins.JoinSide(keys_df, max_broadcast_bytes=100_000).is_small


def test_top_per_group_applies_limit_before_shuffle(spark, lopsided):
    ranked_df = top_per_group(lopsided.repartition(2), ["key"], [desc("n")], 2)
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(ranked_df).splitlines())
        if "WindowGroupLimit" in line
    )
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}
    ):
        assert collect_sorted_rows(
            top_per_group(lopsided, ["key"], [desc("n")], 2)
        ) == collect_sorted_rows(ranked_df)


def reference_related_tags(baskets, k):
    tag_counts = Counter(tag for basket in baskets for tag in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    rows = []
    for tag in tag_counts:
        candidates = sorted(
            (-n, related_tag)
            for (source_tag, related_tag), n in pair_counts.items()
            if source_tag == tag and n >= 2
        )
        for rank, (n, related_tag) in enumerate(candidates[:k], 1):
            rows.append(
                (
                    tag,
                    rank,
                    related_tag,
                    -n,
                    -n * len(baskets) / (tag_counts[tag] * tag_counts[related_tag]),
                )
            )
    return rows


@pytest.mark.parametrize(
    "block_size, giant_size",
    [(1000, 1000), (4, 1000), (1000, 6), (4, 21), (3, 0)],
    ids=[
        "one block each",
        "several blocks",
        "giants",
        "blocks and giants",
        "more giants than bits",
    ],
)
def test_related_tags_are_exact_with_oversized_sentences(spark, block_size, giant_size):
    rng = random.Random(3)
    words = [f"t{n:02d}" for n in range(40)]
    baskets = [set(rng.sample(words[:25], rng.randint(1, 6))) for _ in range(70)]
    baskets += [set(rng.sample(words, 22)) for _ in range(4)] + [
        set(words),
        {"t00", "lone"},
        baskets[0],
    ]
    baskets += [set(rng.sample(words, 15))] * 3
    rows = [(n, tag) for n, basket in enumerate(baskets) for tag in basket] * 2
    tags_df = table(spark, rows, "sentence int, tag string")
    related_df = Cooccurrence(tags_df, ["sentence"], block_size, giant_size).related(3)
    assert_same_rows(
        collect_sorted_rows(related_df),
        collect_sorted_rows(
            table(spark, reference_related_tags(baskets, 3), related_df.schema)
        ),
    )


def make_duplicate_sentences(spark, copies, size):
    tag = format_string("t%05d", floor(col("id") / copies))
    return spark.range(copies * size).select(
        (col("id") % copies).alias("sentence"), tag.alias("tag")
    )


# Exploding every copy into tag pairs would produce billions of rows in either case.
@pytest.mark.parametrize(
    "copies, size", [(3, 40_000), (4_000, 750)], ids=["few giants", "many long copies"]
)
def test_large_sentences_avoid_pair_explosion(spark, copies, size):
    related_df = Cooccurrence(
        make_duplicate_sentences(spark, copies, size), ["sentence"]
    ).related(2)
    first_tag, last_tag = "t00000", f"t{size - 1:05d}"
    assert collect_sorted_rows(
        related_df.filter(col("tag").isin(first_tag, last_tag)),
        "tag",
        "related_tag",
        "shared",
    ) == [
        (first_tag, "t00001", copies),
        (first_tag, "t00002", copies),
        (last_tag, "t00000", copies),
        (last_tag, "t00001", copies),
    ]


def test_prefilter_top_k_prunes_rows_with_tied_timestamps(spark):
    df = spark.range(60_000).selectExpr("0 AS instant", "sha(string(id)) AS name")
    prefiltered_df = prefilter_top_k(df, ["instant", "name"], 2000, 60_000)
    assert prefiltered_df.count() < 10_000
    assert prefiltered_df.orderBy("name").take(2000) == df.orderBy("name").take(2000)
