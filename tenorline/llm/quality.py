"""Score document quality using exact text statistics, two rule-based filters and monotonic boosted trees."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from tenorline.llm.documents import annotate, sample_labelled_documents
from tenorline.llm.trees import Forest, fit_forest, sigmoid
from tenorline.llm.words import WHITE_SPACE, Words, characters, mix64, segment_sums

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Model features and their monotonic constraints: 1 is increasing, -1 is decreasing, 0 is unconstrained.
FEATURES = {
    "log_words": 0,
    "mean_word_length": 0,
    "mean_line_words": 0,
    "short_word_share": 0,
    "letter_share": 1,
    "sentence_end_share": 0,
    "distinct_word_share": 1,
    "symbol_share": -1,
    "upper_case_share": -1,
    "digit_share": -1,
    "exclamation_share": -1,
    "duplicate_line_share": -1,
    "repeat_word_share": -1,
    "doubled_word_share": -1,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> Forest:
    """Fit boosted trees to the binary ``quality`` column of ``labels``, using at most ``sample_size`` documents.

    Features are collected to the driver, but text is not. With no labels, the model keeps every document.
    """
    sample = sample_labelled_documents(docs, labels, ["quality"], sample_size)
    features_df = annotate(
        sample,
        lambda texts: {"features": list(_compute_statistics(texts)[1])},
        "features array<float>",
        ["doc_id", "quality"],
    )
    rows = sorted(features_df.collect())
    features = np.array([row.features for row in rows], np.float32).reshape(
        -1, len(FEATURES)
    )
    return fit_forest(
        features, np.array([row.quality for row in rows]), list(FEATURES.values())
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    min_score: float = 0.5,
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, statistics, score and filter flags for each row, in one pass without a shuffle.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` the words covered by 5-grams that occur more than once.
    ``base_failed`` flags documents with fewer than 10 words or over 20% of words in repeated 5-grams.
    ``kept`` is true if both rules pass and ``quality_score``, the predicted probability, is at least ``min_score``.

    Null or empty text has zero counts and fails. Text is never truncated. Duplicate rows and
    rows with a null id are scored like any other, and other columns are ignored. Empty input
    returns an empty result.
    """

    def score_batch(texts: list[str]) -> Mapping[str, np.ndarray]:
        counts, features = _compute_statistics(texts)
        n_words = counts["n_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        scores = sigmoid(model.margins(features))
        return {
            **counts,
            "base_failed": failed,
            "kept": ~failed & (scores >= min_score),
            "quality_score": scores,
        }

    count_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return annotate(
        docs,
        score_batch,
        f"{count_schema}, base_failed boolean, kept boolean, quality_score double",
        keep,
    )


def _compute_statistics(texts: list[str]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the ``COUNT_COLUMNS`` values by name and a ``FEATURES`` matrix with one row per text."""
    words = Words.between_spaces(texts)

    def count_matching_chars(pattern: str) -> np.ndarray:
        return np.add.reduceat(
            characters(pattern).take(words.codes),
            words.text_starts[:-1],
            dtype=np.int64,
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.first)

    lines = [
        [line for line in text.split("\n") if line.strip(WHITE_SPACE)] for text in texts
    ]
    n_lines = np.array([len(text_lines) for text_lines in lines])
    text_salts = mix64(words.owners.astype(np.uint64))
    salted_hashes = words.hashes ^ text_salts
    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_text(words.lengths),
        "n_symbols": count_matching_chars(r"[#*$%&|<>]"),
        "n_dup_lines": n_lines - [len(set(text_lines)) for text_lines in lines],
        "n_repeat_words": sum_per_text(_in_repeated_window(words, text_salts)),
    }
    n_words, n_chars, n_lines = (
        np.maximum(count, 1) for count in (words.counts, counts["word_chars"], n_lines)
    )
    features = {
        "log_words": np.log(n_words),
        "mean_word_length": n_chars / n_words,
        "mean_line_words": n_words / n_lines,
        "short_word_share": sum_per_text(words.lengths <= 3) / n_words,
        "letter_share": count_matching_chars(r"\p{L}") / n_chars,
        "sentence_end_share": count_matching_chars(r"\p{Sentence_Terminal}") / n_words,
        "distinct_word_share": sum_per_text(~pd.Index(salted_hashes).duplicated())
        / n_words,
        "symbol_share": counts["n_symbols"] / n_words,
        "upper_case_share": count_matching_chars(r"\p{Lu}") / n_chars,
        "digit_share": count_matching_chars(r"\p{N}") / n_chars,
        "exclamation_share": count_matching_chars("!") / n_words,
        "duplicate_line_share": counts["n_dup_lines"] / n_lines,
        "repeat_word_share": counts["n_repeat_words"] / n_words,
        "doubled_word_share": sum_per_text(
            np.diff(salted_hashes, prepend=np.uint64(0)) == 0
        )
        / n_words,
    }
    return counts, np.column_stack([features[name] for name in FEATURES]).astype(
        np.float32
    )


def _in_repeated_window(words: Words, text_salts: np.ndarray) -> np.ndarray:
    positions, hashes = words.ngrams(REPEAT_WINDOW)
    repeated_starts = positions[
        pd.Index(hashes ^ text_salts[positions]).duplicated(keep=False)
    ]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered
