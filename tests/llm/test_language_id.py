"""Test Viterbi against brute force, scores against unhashed n-gram counts, and accuracy on held-out text."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if

from tenorline.llm import language_id, queries
from tests.llm.samples import documents, edge_case_rows, prose
from tests.support import table

# Synthetic languages: two in Latin script and one in Cyrillic.
WORDS = {
    "aa": ["".join(parts) for parts in product(["tha", "wen", "sho", "ing"], repeat=3)],
    "bb": ["".join(parts) for parts in product(["ció", "que", "llu", "ñar"], repeat=3)],
    "cc": ["".join(parts) for parts in product(["жи", "до", "ля", "пр"], repeat=3)],
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 50, words), lang)
        for lang, words in WORDS.items()
        for seed in range(5)
    ]
    return language_id.train_language_model(
        table(spark, [*rows, (None, "aa"), ("unlabelled", None)], LABELLED_SCHEMA)
    )


def test_viterbi_finds_highest_scoring_path():
    lengths = [5, 0, 1, 7, 3]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    for seed in range(20):
        scores = np.random.default_rng(seed).normal(size=(sum(lengths), 3))
        path = language_id.viterbi(scores, offsets, 0.8)
        for start, end in zip(offsets, offsets[1:]):

            def score_path(labels):
                return scores[
                    np.arange(start, end), list(labels)
                ].sum() - 0.8 * np.count_nonzero(np.diff(labels))

            if end > start:
                assert score_path(path[start:end]) == pytest.approx(
                    max(map(score_path, product(range(3), repeat=end - start)))
                )


def ngrams(word):
    padded = f"^^^{word.lower()} "
    return [
        padded[end - order : end]
        for end in range(4, len(padded) + 1)
        for order in (1, 2, 3, 4)
    ]


def reference_probabilities(word, counts):
    """Return the probability of each language in ``counts`` for ``word``, using unhashed n-grams."""
    likelihoods = {
        lang: math.exp(
            sum(
                math.log(lang_counts[gram] / lang_counts.total() + 0.1 / 2**18)
                for gram in ngrams(word)
            )
            / 4
        )
        for lang, lang_counts in counts.items()
    }
    return {
        lang: 0.99 * likelihood / sum(likelihoods.values()) + 0.01 / len(likelihoods)
        for lang, likelihood in likelihoods.items()
    }


def reference_prediction(text, counts, switch_penalty):
    words = text.split()
    word_probs = [reference_probabilities(word, counts) for word in words]

    def score_path(path):
        switches = sum(previous != current for previous, current in zip(path, path[1:]))
        return (
            sum(math.log(probs[lang]) for probs, lang in zip(word_probs, path))
            - switch_penalty * switches
        )

    char_counts, weighted_probs = Counter(), Counter()
    for word, probs, lang in zip(
        words, word_probs, max(product(counts, repeat=len(words)), key=score_path)
    ):
        char_counts[lang] += len(word)
        weighted_probs[lang] += len(word) * probs[lang]
    best_lang = max(sorted(char_counts), key=char_counts.get)
    return best_lang, weighted_probs[best_lang] / char_counts.total()


def test_languages_and_scores_match_reference(spark, model):
    counts = {
        lang: Counter(
            gram
            for n in range(5)
            for word in prose(n, 50, WORDS[lang]).split()
            for gram in ngrams(word)
        )
        for lang in ("aa", "bb")
    }
    mixed_words = [
        "".join(parts) for parts in product(["tha", "Ing", "que", "ñar", "o"], repeat=2)
    ]
    rows = [(seed, prose(seed, 1 + seed % 7, mixed_words)) for seed in range(60)]
    predictions = sorted(
        language_id.identify_languages(
            documents(spark, rows), model, switch_penalty=1.5
        ).collect()
    )
    expected = [reference_prediction(text, counts, 1.5) for _, text in rows]
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in expected]
    assert [row.score for row in predictions] == pytest.approx(
        [score for _, score in expected], abs=1e-4
    )
    assert {row.lang_pred for row in predictions} == set(counts) and any(
        len(row.spans) > 1 for row in predictions
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = language_id.train_language_model(
        table(spark, [("same words", "zz"), ("same words", "mm")], LABELLED_SCHEMA)
    )
    prediction = language_id.identify_languages(
        documents(spark, [(1, "same words")]), tied_model
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("mm", pytest.approx(0.5))


def test_rejects_too_many_languages(spark):
    labelled = spark.range(language_id.MAX_LANGUAGES + 1).selectExpr(
        "'word' AS text", "id AS lang"
    )
    with pytest.raises(ValueError, match="more than 250 languages"):
        language_id.train_language_model(labelled)


def test_spans_split_on_language_changes_but_not_loanwords(spark, model):
    parts = [
        prose(7, 20, WORDS["aa"]),
        prose(8, 30, WORDS["bb"]).upper(),
        WORDS["cc"][5],
    ]
    loanword_text = (
        f"{prose(9, 9, WORDS['aa'])} {WORDS['bb'][0]} {prose(10, 9, WORDS['aa'])}"
    )
    text = "🙂 " + ". ".join(parts)
    mixed_row, loanword_row = sorted(
        language_id.identify_languages(
            documents(spark, [(1, text), (2, loanword_text)]), model
        ).collect()
    )
    assert [
        (span.lang, text[span.start : span.end]) for span in mixed_row.spans
    ] == list(zip(WORDS, parts))
    assert mixed_row.lang_pred == "bb" and 0.5 < mixed_row.score < 0.65
    assert [span.lang for span in loanword_row.spans] == [
        "aa"
    ] and loanword_row.score > 0.9


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 34 ́"), (2, "未知の文字")]
    predictions = language_id.identify_languages(
        documents(spark, rows), model, keep=["doc_id", "score"]
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred not in WORDS} == {
        1,
        9000,
        9001,
        9002,
    }
    assert {
        (row.lang_pred, row.score, len(row.spans))
        for row in predictions
        if row.lang_pred not in WORDS
    } == {("und", 0, 0)}


def test_empty_tables(spark, model, no_documents):
    assert language_id.identify_languages(no_documents, model).collect() == []
    untrained = language_id.train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        language_id.identify_languages(documents(spark, [(1, "words")]), untrained)
        .first()
        .lang_pred
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).join(
        queries.table(spark, data_dir, "documents"), "doc_id"
    )
    n_docs, n_correct = (
        predictions.filter("held_out")
        .agg(count("*"), count_if(col("lang") == col("lang_pred")))
        .first()
    )
    assert n_docs > 50 and n_correct >= 0.98 * n_docs
