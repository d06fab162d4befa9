"""Tests for boosted trees, quality rules and the toxicity chain: exact counts, constraints and held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tenorline.llm import quality, queries, toxicity
from tenorline.llm.trees import fit_forest
from tests.llm.samples import VOCABULARY, documents, edge_case_rows, prose, split_words
from tests.support import collect_sorted_rows, table

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture
def corpus(spark, data_dir):
    """Return the documents, the training labels (two thirds) and the held-out test labels (one third)."""
    labels = queries.table(spark, data_dir, "labels")
    is_held_out = col("doc_id") % 3 == 0
    return (
        queries.table(spark, data_dir, "documents"),
        labels.filter(~is_held_out),
        labels.filter(is_held_out),
    )


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(features[:2000], labels[:2000])
    assert np.mean((forest.margins(features[2000:]) > 0) == labels[2000:]) > 0.96


def test_vectorized_scores_match_tree_traversal():
    features = np.random.default_rng(3).integers(0, 8, (4200, 3)).astype(np.float32)
    forest = fit_forest(
        features,
        (features[:, 0] > features[:, 1] + features[:, 2] / 2).astype(float),
        trees=8,
    )
    # Put every other row exactly on the split thresholds.
    features[::2] += 0.5

    def get_leaf_value(row, node):
        while forest.left[node] != node:
            node = forest.left[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    expected = [
        forest.bias + sum(get_leaf_value(row, root) for root in forest.roots)
        for row in features
    ]
    assert forest.margins(features) == pytest.approx(expected)


def test_monotonic_constraints_are_enforced():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + np.cos(7 * features[:, 1])
        + features[:, 2]
        + rng.normal(size=2000)
        > 0.5
    )
    constrained = fit_forest(features, labels, [1, -1, 0])
    unconstrained = fit_forest(features, labels)
    for feature_index, direction in ((0, 1), (1, -1)):
        perturbed = features.copy()
        perturbed[:, feature_index] += 0.2 * direction
        assert (
            constrained.margins(perturbed) - constrained.margins(features)
        ).min() >= -1e-9
        assert (
            unconstrained.margins(perturbed) - unconstrained.margins(features)
        ).min() < -1


def test_quality_counts_are_exact_and_untrained_model_falls_back_to_rules(
    spark, no_documents
):
    ngram = "a b c d e"
    texts = [prose(n, n, VOCABULARY[: 2 + n % 4]) for n in range(60)]
    texts += [
        "x y\nx y\n \n \nx y \nX y\r\nx y",
        "é🙂 <b>#1</b> 5% a|b $& *\x1c",
        ngram,
        ngram,
        "a a a a a a",
    ]
    # 10 repeated words out of 50 is exactly at the threshold; 10 out of 49 exceeds it.
    texts += [
        f"{ngram} {' '.join(VOCABULARY[:num_fillers])} {ngram}"
        for num_fillers in (40, 39)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    model = quality.train_quality_model(no_documents, table(spark, [], LABELS_SCHEMA))
    scored = quality.score_quality(
        documents(spark, rows), model, keep=["doc_id", "kept"]
    )
    actual = collect_sorted_rows(
        scored, "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept"
    )
    assert Counter(actual) == Counter(
        (n, *reference_counts(text), not reference_counts(text)[-1]) for n, text in rows
    )
    assert [row[-1] for row in sorted(row for row in actual if row[0] in (65, 66))] == [
        True,
        False,
    ]
    assert quality.score_quality(no_documents, model).collect() == []


def test_quality_model_is_accurate_on_held_out_documents(corpus):
    docs, train_labels, test_labels = corpus
    scored = quality.score_quality(
        docs, quality.train_quality_model(docs, train_labels)
    ).join(test_labels, "doc_id")
    predictions = collect_sorted_rows(
        scored.filter("not base_failed"), "quality", "kept"
    )
    assert {label for label, _ in predictions} == {0, 1}
    assert np.mean([label == predicted for label, predicted in predictions]) >= 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(corpus):
    docs, train_labels, test_labels = corpus
    scored = toxicity.score_toxicity(
        docs, queries.train_toxicity_chain(docs, train_labels)
    ).join(test_labels, "doc_id")
    flag_rates = dict(
        scored.groupBy("toxic").agg(avg(col("flagged").cast("int"))).collect()
    )
    assert flag_rates[1] >= 0.7 and flag_rates[0] <= 0.02


def test_chain_propagates_category_predictions_and_handles_edge_cases(
    spark, no_documents
):
    # Synthetic abuse: threats contain "zorg...", insults contain "blarf...", and both are toxic.
    abusive_phrases = {0: "zorga zorgu zorgi", 1: "blarfa blarfo blarfen"}
    rows = [(n, f"{prose(n, 60)} {abusive_phrases.get(n % 6, '')}") for n in range(300)]
    labels = [(n, int(n % 6 == 0), int(n % 6 == 1)) for n in range(300)] + [
        (None, 1, 1),
        (3, None, None),
        (0, 1, 0),
    ]
    is_threat = col("threat") > 0
    is_insult = col("insult") > 0
    categories = {
        "threat": is_threat,
        "insult": is_insult,
        "toxic": is_threat | is_insult,
    }
    chain = toxicity.train_toxicity_chain(
        documents(spark, rows),
        table(spark, labels, "doc_id long, threat int, insult int"),
        categories,
    )
    assert [len(weights) - len(chain.terms) for weights in chain.weights] == [1, 2, 3]
    assert chain.weights[-1][-2:].min() > 0

    unseen = [
        (1, f"{prose(999, 50)} ZORGOS, zorgest zorgum!"),
        (2, f"blarfing {prose(998, 50)} blarfish blarfed"),
    ]
    scored = toxicity.score_toxicity(
        documents(spark, unseen + edge_case_rows()), chain, keep=["doc_id", "flagged"]
    ).collect()
    assert len(scored) == 2 + len(edge_case_rows())
    flagged = {
        row.doc_id: (row.threat_score > 0.5, row.insult_score > 0.5)
        for row in scored
        if row.flagged
    }
    assert flagged == {1: (True, False), 2: (False, True)}
    assert {row.toxic_score for row in scored if row.doc_id in (9000, 9001, 9002)} == {
        0.0
    }
    assert toxicity.score_toxicity(no_documents, chain).collect() == []


def test_chain_trained_without_labels_flags_nothing(spark):
    docs = documents(spark, [(1, "some words")])
    assert (
        not toxicity.score_toxicity(
            docs, queries.train_toxicity_chain(docs, table(spark, [], LABELS_SCHEMA))
        )
        .first()
        .flagged
    )


@pytest.mark.parametrize("uses_per_word, recall", [(9, 0.93), (24, 0.98)])
def test_chain_learns_large_abusive_vocabulary(spark, uses_per_word, recall):
    # 400 synthetic abusive words, which yield 2,000 terms in total.
    rng = random.Random(4)
    num_labeled = 400 * uses_per_word
    abusive_words = ["".join(rng.choices("cfghjqvwxyz", k=9)) for _ in range(400)]
    rows = [
        (n, f"{prose(n, 60)} {prose(n, 3, abusive_words) * (n % 3 == 0)}")
        for n in range(num_labeled + 2400)
    ]
    docs = documents(spark, rows)
    labels = [(n, 1, int(n % 3 == 0)) for n in range(num_labeled)]
    scored = toxicity.score_toxicity(
        docs, queries.train_toxicity_chain(docs, table(spark, labels, LABELS_SCHEMA))
    )
    flagged_ids = [
        row.doc_id
        for row in scored.filter(f"flagged AND doc_id >= {num_labeled}").collect()
    ]
    assert len(flagged_ids) >= recall * 800 and not any(
        doc_id % 3 for doc_id in flagged_ids
    )


def test_later_category_trains_on_out_of_fold_predictions():
    # Each row has a unique term, which leaks its label only to a model trained on that row.
    row_indices = np.arange(200)
    labels = np.arange(200) % 3 == 0
    first_weights, second_weights = toxicity._fit_chain(
        toxicity._build_coo_entries(row_indices, row_indices, np.full(200, 9.0)),
        [labels, labels],
        200,
    )
    assert (
        (first_weights[1:] > 0).tolist()
        == (second_weights[1:-1] > 0).tolist()
        == labels.tolist()
    )
    assert second_weights[-1] < 1


def test_score_equal_to_threshold_is_not_flagged(spark):
    zero_weight_chain = toxicity.ToxicityChain(
        ["toxic"], np.array([], np.uint64), [np.zeros(1, np.float32)]
    )
    assert collect_sorted_rows(
        toxicity.score_toxicity(documents(spark, [(1, "words")]), zero_weight_chain)
    ) == [(1, 0.5, False)]
