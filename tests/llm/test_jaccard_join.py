"""Test the token-group matrix Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from functools import partial
from itertools import combinations

import pytest

from tenorline.llm import jaccard_join, private_shingles
from tests.llm.samples import (
    VOCABULARY,
    deduplicate_by_id,
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force(rows, shingle_words, min_percent):
    shingle_sets = {}
    for doc_id, text in deduplicate_by_id(rows).items():
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= min_percent * len(left | right):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    sizes = Counter(components.values())
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component, sizes[component])
        for doc_id, component in components.items()
    )


def corpus():
    texts = [apply_random_edits(prose(1, 150), seed, seed % 8) for seed in range(90)]
    texts += [prose(2, 40)] * 30
    edited_text = prose(3, 120)
    for seed in range(40):
        texts.append(edited_text := apply_random_edits(edited_text, seed, 1 + seed % 3))
    texts += [f"{prose(4, 60)} {prose(seed, seed % 12)}" for seed in range(100, 140)]
    texts += [prose(seed, 3 + seed % 25, VOCABULARY[:2]) for seed in range(200, 260)]
    texts += ["One two", "one\tTWO\n", "one two three", "Éa b", "éa b"]
    # Boundary cases: 17 of 20 shared shingles is exactly the 85% threshold; 16 of 20 is below it.
    texts += [
        " ".join(VOCABULARY[start : start + length])
        for start, length in ((0, 23), (0, 20), (50, 23), (50, 19))
    ]
    return [(7 * index % 1009 - 300, text) for index, text in enumerate(texts)]


@pytest.mark.parametrize("size, percent, members", [(4, 85, 256), (5, 80, 4)])
def test_components_match_brute_force(
    spark, monkeypatch, request, size, percent, members
):
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", members)
    monkeypatch.setattr(private_shingles, "SHINGLES_PER_RANGE", 9000)
    if members < 10:
        monkeypatch.setattr(private_shingles, "FAN_OUT", 3)
        request.getfixturevalue("as_if_large")
    rows = (
        corpus()
        + edge_case_rows()
        + [(9500, apply_random_edits(prose(9000, 30_000), 0, 40))]
    )
    expected = brute_force(rows, size, percent)
    assert (
        sorted(
            collect_sorted_rows(
                jaccard_join.near_duplicates(documents(spark, rows), size, percent)
            )
        )
        == expected
    )
    assert 30 < len({row[2] for row in expected}) < len(expected) - 100


def test_prunes_group_pairs_sharing_only_one_paragraph(spark, monkeypatch):
    paragraphs = [prose(700 + n, 40) for n in range(16)]
    rows = [(n, " ".join(random.Random(n).sample(paragraphs, 4))) for n in range(400)]
    counts = {}
    original_open_groups = jaccard_join._open_groups

    def open_groups_spy(qualified, groups, percent):
        counts.update(opened=qualified.count(), groups=groups.count())
        return original_open_groups(qualified, groups, percent)

    monkeypatch.setattr(jaccard_join, "_open_groups", open_groups_spy)
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 2)
    assert sorted(
        collect_sorted_rows(jaccard_join.near_duplicates(documents(spark, rows)))
    ) == brute_force(rows, 5, 80)
    n_pairs = counts["groups"] * (counts["groups"] - 1) // 2
    print(f"opened {counts['opened']} of {n_pairs} pairs of groups")
    assert 0 < counts["opened"] < 0.2 * n_pairs


def test_multilevel_shuffle_counts_private_shingles_with_fixed_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr(private_shingles, "FAN_OUT", 3)
    monkeypatch.setattr(private_shingles, "SHINGLES_PER_RANGE", 1000)
    rows = corpus()
    build_shingle_sets = partial(jaccard_join._build_shingle_sets, shingle_words=4)
    shingle_sets = [
        shingles.tolist() for shingles in build_shingle_sets([text for _, text in rows])
    ]
    doc_freq = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    docs = documents(spark, rows, 8).select("doc_id", "text")
    actual = dict(
        collect_sorted_rows(
            private_shingles.count_private_shingles(
                docs, build_shingle_sets, doc_freq.total()
            )
        )
    )
    assert [actual.get(doc_id, 0) for doc_id, _ in rows] == [
        sum(doc_freq[shingle] == 1 for shingle in shingles) for shingles in shingle_sets
    ]
    partition_counts = private_shingles._partition_counts_by_level(25)
    blocks_per_sender = (
        private_shingles._range_partition_shingles(
            docs, build_shingle_sets, partition_counts
        )
        .groupBy("sender")
        .count()
        .collect()
    )
    assert (
        partition_counts == [3, 9, 27]
        and len(blocks_per_sender) <= 27
        and {row["count"] for row in blocks_per_sender} == {3}
    )


def test_empty_table_has_no_components(no_documents):
    assert jaccard_join.near_duplicates(no_documents).collect() == []


def test_rejects_invalid_settings(no_documents):
    with pytest.raises(ValueError):
        jaccard_join.near_duplicates(no_documents, min_percent=0)
