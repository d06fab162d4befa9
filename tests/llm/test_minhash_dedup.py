"""Test MinHash signatures against their definition, and star-based clustering against an all-pairs comparison."""

import random

import numpy as np
import pytest

from tenorline.llm import minhash, minhash_dedup
from tenorline.llm.minhash import Banding
from tests.llm.samples import (
    VOCABULARY,
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
)
from tests.llm.test_jaccard_join import brute_force, corpus
from tests.support import collect_sorted_rows


def hashes(seed, size):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, size)


def expected_rows(rows, shingle_words, min_percent):
    return [
        (doc_id, n, component, doc_id == component)
        for doc_id, n, component, _ in brute_force(rows, shingle_words, min_percent)
    ]


def test_densification_fills_empty_bin_from_first_nonempty_bin_in_probe_order():
    shingle_sets = [hashes(size, size) for size in (1, 2, 7, 30, 500)]
    for shingles, signature in zip(
        shingle_sets, minhash.compute_signatures(shingle_sets, 32).tolist()
    ):
        values = [value >> 1 for value in shingles.view(np.uint64).tolist()]
        min_by_bin = {value % 32: value for value in sorted(values, reverse=True)}
        probe_orders = [
            [bin_id, *fallback_bins]
            for bin_id, fallback_bins in enumerate(
                minhash._densification_probe_order(32).T.tolist()
            )
        ]
        assert signature == [
            next(min_by_bin[bin_id] for bin_id in order if bin_id in min_by_bin)
            for order in probe_orders
        ]


@pytest.mark.parametrize("union", [5, 40, 2000])
def test_signatures_estimate_jaccard_and_pairs_at_threshold_share_bucket(union):
    banding = Banding.for_similarity(0.8, 1e-7)
    full_sets = [hashes(seed, union) for seed in range(1500)]
    subsets = [shingles[: union * 4 // 5] for shingles in full_sets]
    agreement = minhash.compute_signatures(
        full_sets, banding.bins
    ) == minhash.compute_signatures(subsets, banding.bins)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert (banding.buckets(full_sets) == banding.buckets(subsets)).any(axis=1).all()
    assert not (banding.buckets(full_sets[1:]) == banding.buckets(full_sets[:-1])).any()


@pytest.mark.parametrize("percent", [1, 30, 80, 95, 100])
def test_banding_meets_miss_probability_bound(percent):
    banding = Banding.for_similarity(percent / 100, 1e-7)
    assert (1 - (percent / 100) ** banding.rows) ** banding.bands <= 1e-7


@pytest.mark.parametrize("size, block", [(4, 128), (5, 6)], ids=["broadcast", "salted"])
def test_components_match_brute_force(spark, monkeypatch, request, size, block):
    monkeypatch.setattr(minhash_dedup, "BLOCK_DOCUMENTS", block)
    if block < 10:
        request.getfixturevalue("as_if_large")
    rows = (
        corpus()
        + edge_case_rows()
        + [(9500, apply_random_edits(prose(9000, 30_000), 0, 40))]
    )
    # Documents built from shared paragraphs have no private shingles, and most share a bucket without matching.
    paragraphs = [prose(300 + index, 8 + 30 * (index % 3)) for index in range(7)]
    rows += [
        (2000 + n, " ".join(random.Random(n).sample(paragraphs, 3))) for n in range(80)
    ]
    # Boundary cases: 16 of 20 shared shingles is exactly the 80% threshold; 15 of 19 is below it.
    boundary_cases = ((100, 20), (100, 16), (200, 19), (200, 15))
    rows += [
        (3000 + n, " ".join(VOCABULARY[start : start + n_shingles + size - 1]))
        for n, (start, n_shingles) in enumerate(boundary_cases)
    ]
    expected = expected_rows(rows, size, 80)
    assert (
        sorted(
            collect_sorted_rows(
                minhash_dedup.dedup_documents(documents(spark, rows), size)
            )
        )
        == expected
    )
    assert [row[2] for row in expected if 3000 <= row[0] < 3004] == [
        3000,
        3000,
        3002,
        3003,
    ]


def test_comparison_count_is_linear_for_duplicates_and_shared_passage(
    spark, monkeypatch
):
    comparison_counts = []
    original_compare = minhash_dedup._BucketLinker._compare

    def compare_spy(linker, centres, others):
        comparison_counts.append(
            centres.toDF("task", "a", "b")
            .join(others.toDF("task", "c", "d"), "task")
            .count()
        )
        original_compare(linker, centres, others)

    monkeypatch.setattr(minhash_dedup._BucketLinker, "_compare", compare_spy)
    texts = [apply_random_edits(prose(1, 300), seed, 2) for seed in range(1000)] + [
        prose(2, 50)
    ] * 1000
    texts += [f"{prose(3, 70)} {prose(seed, 30)}" for seed in range(1000, 2000)]
    result = minhash_dedup.dedup_documents(documents(spark, list(enumerate(texts))))
    assert result.filter("kept").count() == 1002
    assert sum(comparison_counts) < 5 * len(texts)


def test_empty_table_has_no_components(no_documents):
    assert minhash_dedup.dedup_documents(no_documents).collect() == []


@pytest.mark.parametrize(
    "setting", [{"shingle_words": 0}, {"min_percent": 101}, {"max_miss": 0}]
)
def test_rejects_invalid_settings(no_documents, setting):
    with pytest.raises(ValueError):
        minhash_dedup.dedup_documents(no_documents, **setting)
