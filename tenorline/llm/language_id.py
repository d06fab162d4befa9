"""Language identification with span detection for mixed-language text.

A word's script determines its candidate languages. Each candidate is scored from the word's
character n-grams, and Viterbi decoding assigns a language to every word, with a penalty for each
switch. The text is labelled with the language that covers the most letters.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenorline.llm.documents import annotate, map_slices, sanitize_text
from tenorline.llm.words import Words, characters, lower_case, offsets, ranges

UNDETERMINED = "und"
# Unicode scripts the model distinguishes. All other letters share one fallback script class.
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Gurmukhi",
    "Gujarati",
    "Tamil",
    "Telugu",
    "Kannada",
    "Malayalam",
    "Sinhala",
    "Thai",
    "Lao",
    "Tibetan",
    "Myanmar",
    "Georgian",
    "Hangul",
    "Ethiopic",
    "Khmer",
    "Hiragana",
    "Katakana",
    "Han",
)
# The model has one weight per bucket and language, so these two limits bound the broadcast size.
BUCKET_BITS = 18
MAX_LANGUAGES = 250

_NUM_BUCKETS = 1 << BUCKET_BITS
_NUM_SCRIPT_CLASSES = len(SCRIPTS) + 2
_NGRAM_ORDERS = 4
_SMOOTHING = 0.1
_MIN_SCRIPT_SHARE = 0.01
# Names and loanwords occur in any language, so this probability mass is split evenly among a word's candidates.
_WORD_FLOOR = 0.01
_IMPOSSIBLE_LOG_PROB = -1000.0
_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams by language, and the candidate languages for each script."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on n-gram and script counts from rows with a non-null ``lang``, collecting only bounded aggregates.

    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """

    def count_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        totals = defaultdict(lambda: np.zeros(_NUM_BUCKETS + _NUM_SCRIPT_CLASSES))
        for batch in batches:
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                words = _words(texts)
                vocab_ids, word_indices = _build_vocabulary(words)
                word_counts = np.bincount(vocab_ids, minlength=len(word_indices))
                buckets, bounds = _ngram_buckets(words, word_indices)
                ngram_weights = np.tile(
                    np.repeat(word_counts, np.diff(bounds)), len(buckets)
                )
                totals[language][:_NUM_BUCKETS] += np.bincount(
                    buckets.ravel(), ngram_weights, _NUM_BUCKETS
                )
                totals[language][_NUM_BUCKETS:] += np.bincount(
                    words.kinds, words.lengths, _NUM_SCRIPT_CLASSES
                )
        for language, counts in totals.items():
            feature_indices = np.flatnonzero(counts)
            yield {
                "lang": [language] * len(feature_indices),
                "cell": feature_indices,
                "count": counts[feature_indices].astype(np.int64),
            }

    labelled_docs = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).where(col("lang").isNotNull())
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    grouped_counts = map_slices(
        labelled_docs,
        count_features,
        "lang string, cell long, count long",
        _SLICE_BYTES,
    ).groupBy("lang", "cell")
    table = grouped_counts.agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((_NUM_BUCKETS + _NUM_SCRIPT_CLASSES, len(languages)))
    counts[
        table["cell"].to_numpy(),
        pd.Index(languages).get_indexer(table["lang"].to_pandas()),
    ] = table["count"]

    ngram_counts = counts[:_NUM_BUCKETS]
    letter_counts = counts[_NUM_BUCKETS:]
    # Smooth relative frequencies rather than counts so unseen n-grams do not favour low-resource languages.
    ngram_probs = (
        ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
        + _SMOOTHING / _NUM_BUCKETS
    )
    candidates = letter_counts > _MIN_SCRIPT_SHARE * letter_counts.sum(axis=0)
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(languages, np.log(ngram_probs).astype(np.float32), candidates)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 8.0,
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Predict ``lang_pred``, ``score`` and ``spans`` from each row's text alone, retaining the ``keep`` columns.

    Each span has a ``lang`` and the code point offsets ``start`` and ``end`` (exclusive). ``score`` is
    the fraction of letters in ``lang_pred`` spans, multiplied by the mean probability of that language
    over those words. Ties are broken alphabetically by language.

    Texts that are null or have no letters get ``und`` with score 0 and no spans, as do all texts if
    the model has no languages. Texts are never truncated. Duplicate rows and rows with a null id are
    labelled like any other; other columns are ignored. Empty input returns an empty result. No
    shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.weights, model.candidates)
    )

    def predict_batch(texts: list[str]) -> Mapping[str, Any]:
        model = LanguageModel(*broadcast_model.value)
        result = {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": np.zeros(len(texts)),
            "spans": [[] for _ in texts],
        }
        words = _words(texts)
        if not model.languages or not len(words.starts):
            return result
        scores = _score_words(words, model)
        path = viterbi(scores, words.first, switch_penalty)
        flat_indices = words.owners * len(model.languages) + path
        shape = (len(texts), len(model.languages))
        confidence = np.exp(scores[np.arange(len(path)), path])
        letter_counts = np.bincount(
            flat_indices, words.lengths, np.prod(shape)
        ).reshape(shape)
        weighted_counts = np.bincount(
            flat_indices, words.lengths * confidence, np.prod(shape)
        ).reshape(shape)
        has_letter = np.logical_or.reduceat(
            characters(r"\p{L}").take(words.codes), words.text_starts[:-1]
        )
        for text_index in np.flatnonzero(has_letter):
            best_language = letter_counts[text_index].argmax()
            result["lang_pred"][text_index] = model.languages[best_language]
            result["score"][text_index] = min(
                weighted_counts[text_index, best_language]
                / letter_counts[text_index].sum(),
                1.0,
            )
        span_starts = np.flatnonzero(np.diff(flat_indices, prepend=-1))
        for first_word, end in zip(span_starts, [*span_starts[1:], len(path)]):
            if has_letter[text_index := words.owners[first_word]]:
                start, end = (
                    np.array([words.starts[first_word], words.ends[end - 1]])
                    - words.text_starts[text_index]
                ).tolist()
                result["spans"][text_index].append(
                    {
                        "lang": model.languages[path[first_word]],
                        "start": start,
                        "end": end,
                    }
                )
        return result

    schema = "lang_pred string, score double, spans array<struct<lang string, start long, end long>>"
    return annotate(docs, predict_batch, schema, keep, slice_bytes=_SLICE_BYTES)


def viterbi(scores: np.ndarray, text_offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best state (column) for each row of ``scores``, subtracting ``penalty`` per state change.

    Texts are delimited by ``text_offsets`` and decoded as one batch, sorted longest first. Because the
    switch penalty is uniform, backtracking only needs each word's best language and that span's start.
    """
    word_counts = np.diff(text_offsets)
    length_order = np.argsort(-word_counts, kind="stable")
    starts = text_offsets[length_order]
    rows = np.arange(len(word_counts))
    active_counts = np.searchsorted(
        -word_counts[length_order], -np.arange(word_counts.max()), "left"
    )
    path_scores = np.zeros((len(word_counts), scores.shape[1]))
    span_starts = np.zeros(path_scores.shape, np.int64)
    best_states = np.zeros(len(scores), np.int64)
    best_span_starts = np.zeros(len(scores), np.int64)
    best_scores = np.zeros(len(word_counts))
    for step, num_active in enumerate(active_counts.tolist()):
        path_scores = path_scores[:num_active]
        span_starts = span_starts[:num_active]
        rows = rows[:num_active]
        word_indices = starts[:num_active] + step
        switch_scores = best_scores[:num_active, None] - penalty
        np.copyto(span_starts, step, where=path_scores < switch_scores)
        path_scores = np.maximum(path_scores, switch_scores) + scores[word_indices]
        best_states[word_indices] = step_states = path_scores.argmax(axis=1)
        best_span_starts[word_indices], best_scores = (
            span_starts[rows, step_states],
            path_scores[rows, step_states],
        )
    path = np.zeros(len(scores), np.int64)
    for start, end in zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist()):
        while end > start:
            span_start = start + best_span_starts[end - 1]
            path[span_start:end] = best_states[end - 1]
            end = span_start
    return path


@cache
def _build_script_lookup() -> np.ndarray:
    script_classes = characters(r"\p{L}") * np.uint8(_NUM_SCRIPT_CLASSES - 1)
    # Combining accents have no script of their own, and nearly always follow a Latin letter.
    script_classes[0x0300:0x0370] = 1
    for script_id, script in enumerate(SCRIPTS, start=1):
        script_classes[
            characters.__wrapped__(rf"[\p{{Script={script}}}&&[\p{{L}}\p{{M}}]]")
        ] = script_id
    return script_classes


def _words(texts: list[str]) -> Words:
    return Words(texts, _build_script_lookup(), lower_case())


def _build_vocabulary(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary id and the index of one occurrence of each id."""
    vocab_ids, unique_hashes = pd.factorize(words.hashes)
    word_indices = np.zeros(len(unique_hashes), np.int64)
    word_indices[vocab_ids] = np.arange(len(vocab_ids))
    return vocab_ids, word_indices


def _ngram_buckets(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-order hash buckets of the n-grams ending at each letter or trailing space, and per-word offsets."""
    lengths = words.lengths[word_indices] + 1
    bounds = offsets(lengths)
    codes = words.codes[ranges(words.starts[word_indices], lengths)].astype(np.uint64)
    codes[bounds[1:] - 1] = ord(" ")
    positions = np.arange(len(codes)) - np.repeat(bounds[:-1], lengths)
    hashes = np.zeros(len(codes), np.uint64)
    buckets = []
    for lag in range(_NGRAM_ORDERS):
        hashes = (
            hashes + np.roll(codes, lag) * (positions >= lag) + np.uint64(1)
        ) * np.uint64(0x9E3779B97F4A7C15)
        buckets.append((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return np.stack(buckets), bounds


def _score_words(words: Words, model: LanguageModel) -> np.ndarray:
    """Return the log-probability of each language for each word."""
    vocab_ids, word_indices = _build_vocabulary(words)
    buckets, bounds = _ngram_buckets(words, word_indices)
    letter_scores = (
        sum(model.weights.take(order_buckets, axis=0) for order_buckets in buckets)
        / _NGRAM_ORDERS
    )
    is_candidate = model.candidates[words.kinds[word_indices]]
    log_likelihoods = np.where(
        is_candidate, np.add.reduceat(letter_scores, bounds[:-1]), -np.inf
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    min_prob = _WORD_FLOOR / is_candidate.sum(axis=1, keepdims=True)
    probs = (1 - _WORD_FLOOR) * likelihoods / likelihoods.sum(
        axis=1, keepdims=True
    ) + min_prob
    return (
        np.where(is_candidate, np.log(probs), _IMPOSSIBLE_LOG_PROB)
        .astype(np.float32)
        .take(vocab_ids, axis=0)
    )
