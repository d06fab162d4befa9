"""Multi-label toxicity classification with a classifier chain (Read et al., "Classifier chains", 2011).

Each category has a logistic regression model over term features and the predicted probabilities of
the preceding categories. Training uses out-of-fold predictions for those probabilities, so later
models do not overestimate how reliable they are on unseen text.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, xxhash64

from tenorline.llm.documents import annotate, sample_labelled_documents, map_slices
from tenorline.llm.trees import sigmoid
from tenorline.llm.words import Words, lookup_sorted, mix64
from tenorline.runtime import ScratchTables, ensure_parallelism

# A term is a whole word or a prefix, which acts as a stem to match the word's inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)
FOLDS = 4

# Feature selection thresholds: a term's document frequency in toxic texts, and its lift over non-toxic texts.
_MIN_DOCUMENTS = 2
_MIN_LIFT = 2
_L1_PENALTY = 1.0
_L2_PENALTY = 0.02
_MAX_ITERATIONS = 300
_CHECK_INTERVAL = 20

# Sparse features in coordinate (COO) format: one record per non-zero value.
_COO_DTYPE = np.dtype([("row", np.int32), ("column", np.int32), ("value", np.float32)])


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain: sorted term hashes, and per-category weights for the bias, terms and preceding categories."""

    categories: list[str]
    terms: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return probabilities with shape ``(n_texts, n_categories)``. Texts without words score 0."""
        words = Words.normalised(texts)
        features = _term_features(words, self.terms)
        probs = []
        for column, weights in enumerate(self.weights, start=len(self.terms)):
            probs.append(_predict_proba(features, len(texts), weights))
            features = _append_feature_column(features, column, probs[-1])
        return np.column_stack(probs) * (words.counts > 0)[:, None]


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    sample_size: int = 20_000,
) -> ToxicityChain:
    """Fit a classifier chain to ``categories`` in order; the last category is the overall toxicity label.

    ``labels`` has ``doc_id`` and 0/1 columns. Each category is a condition on those columns and on
    ``text``, and rows where the last condition is null are unlabelled. At most ``sample_size`` labelled
    documents are used, deduplicated by text. Terms that predict toxicity are selected in Spark, with
    no cap on their number, and only their features are collected to the driver. If there are no
    positive labels, the chain flags nothing.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    *_, overall_label = categories.values()
    input_cols = [name for name in labels.columns if name not in ("doc_id", "text")]
    labelled = labels.withColumn("text", lit("")).where(overall_label.isNotNull())
    label_aggs = [
        F.max(coalesce(cond.cast("int"), lit(0))).alias(name)
        for name, cond in zip(label_cols, categories.values())
    ]
    sample = (
        sample_labelled_documents(docs, labelled, input_cols, sample_size)
        .groupBy("text")
        .agg(*label_aggs)
    )
    with ScratchTables(docs.sparkSession, "toxicity") as scratch:
        sample = ensure_parallelism(scratch.table(sample))
        terms = _select_predictive_terms(
            sample.select("text", greatest(*label_cols, lit(0)).alias("positive"))
        )

        def featurize(texts: list[str]) -> Mapping[str, Any]:
            features = _term_features(Words.normalised(texts), terms)
            bounds = np.searchsorted(features["row"], np.arange(1, len(texts)))
            return {"features": [row.tobytes() for row in np.split(features, bounds)]}

        featurized = annotate(
            sample,
            featurize,
            "features binary",
            [xxhash64("text").alias("key"), *label_cols],
        )
        table = featurized.toArrow().sort_by("key")
    buffers = table["features"].to_pylist()
    features = np.frombuffer(b"".join(buffers), _COO_DTYPE).copy()
    features["row"] = np.repeat(
        np.arange(len(table)),
        np.array([len(buf) // _COO_DTYPE.itemsize for buf in buffers], int),
    )
    return ToxicityChain(
        list(categories),
        terms,
        _fit_chain(features, [table[c].to_numpy() for c in label_cols], len(terms)),
    )


def score_toxicity(
    docs: DataFrame,
    chain: ToxicityChain,
    threshold: float = 0.5,
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, a ``<category>_score`` per category, and a ``flagged`` column.

    A row is flagged if its last category's score is strictly above ``threshold``. Null texts and texts
    without words score 0. Texts are never truncated. Duplicate rows and rows with a null ID are scored
    as usual; other columns are ignored. Empty input gives an empty result. No shuffle is required.
    """
    score_cols = [f"{category}_score" for category in chain.categories]

    def score_batch(texts: list[str]) -> Mapping[str, np.ndarray]:
        probs = chain.probabilities(texts).astype(np.float64)
        return {**dict(zip(score_cols, probs.T)), "flagged": probs[:, -1] > threshold}

    return annotate(
        docs,
        score_batch,
        ", ".join(f"`{name}` double" for name in score_cols) + ", flagged boolean",
        keep,
    )


def _iter_term_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(text indices, term hashes)`` for whole words, then for each stem length."""
    yield words.owners, words.hashes
    for length in STEM_LENGTHS:
        is_longer = words.lengths > length
        yield words.owners[is_longer], ~words.prefix_hashes(
            np.minimum(words.lengths, length)
        )[is_longer]


def _term_features(words: Words, terms: np.ndarray) -> np.ndarray:
    """Return the square root of each length-normalised term count as COO entries sorted by row."""
    prefilter = np.zeros(1 << 22, bool)
    hash_mask = np.uint64((1 << 22) - 1)
    occurrences = []
    prefilter[terms & hash_mask] = True
    for text_indices, hashes in _iter_term_hashes(words):
        candidates = np.flatnonzero(prefilter[hashes & hash_mask])
        matches, columns = lookup_sorted(terms, hashes[candidates])
        occurrences.append(text_indices[candidates[matches]] * len(terms) + columns)
    flat_indices, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    rows, columns = np.divmod(flat_indices, max(len(terms), 1))
    return _build_coo_entries(
        rows, columns, np.sqrt(counts * 300 / (words.counts[rows] + 100))
    )


def _build_coo_entries(
    rows: np.ndarray, columns: np.ndarray | int, values: np.ndarray
) -> np.ndarray:
    entries = np.empty(len(rows), _COO_DTYPE)
    entries["row"], entries["column"], entries["value"] = rows, columns, values
    return entries


def _append_feature_column(
    features: np.ndarray, column: int, values: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [features, _build_coo_entries(np.arange(len(values)), column, values)]
    )


def _predict_proba(
    features: np.ndarray, n_rows: int, weights: np.ndarray
) -> np.ndarray:
    return sigmoid(
        weights[0]
        + np.bincount(
            features["row"], features["value"] * weights[1:][features["column"]], n_rows
        )
    )


def _select_predictive_terms(sample: DataFrame) -> np.ndarray:
    """Return the sorted hashes of terms that predict ``positive``. Weights are non-negative, so others add little."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping[str, Any]]:
        for batch in batches:
            rows, hashes = map(
                np.concatenate,
                zip(*_iter_term_hashes(Words.normalised(batch["text"].to_pylist()))),
            )
            is_first = ~pd.Index(hashes ^ mix64(rows.astype(np.uint64))).duplicated()
            term_indices, terms = pd.factorize(hashes[is_first])
            positives = np.bincount(
                term_indices, batch["positive"].to_numpy()[rows[is_first]], len(terms)
            )
            yield {
                "term": terms.view(np.int64),
                "total": np.bincount(term_indices),
                "hits": positives.astype(np.int64),
            }

    counts = map_slices(
        sample, count_terms, "term long, total long, hits long"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("hits").alias("hits"), (F.sum("total") - F.sum("hits")).alias("misses")
    )
    positives, negatives = sample.agg(
        *[count_if(col("positive") == label) for label in (1, 0)]
    ).first()
    meets_min_lift = col("hits") * negatives >= _MIN_LIFT * col("misses") * positives
    selected = (
        counts.where((col("hits") >= _MIN_DOCUMENTS) & meets_min_lift)
        .select("term")
        .toArrow()
    )
    return np.sort(selected["term"].to_numpy().view(np.uint64))


def _fit_chain(
    features: np.ndarray, labels: Sequence[np.ndarray], n_terms: int
) -> list[np.ndarray]:
    """Fit each category's weights, using out-of-fold predictions of the preceding categories as features."""
    folds = np.arange(len(labels[0])) % FOLDS
    weights = []
    for column, targets in enumerate(labels, start=n_terms):
        weights.append(_fit_logistic(features, targets, folds >= 0, n_terms, column))
        if len(weights) < len(labels):
            fold_models = (
                _fit_logistic(features, targets, folds != fold, n_terms, column)
                for fold in range(FOLDS)
            )
            oof_probs = np.choose(
                folds,
                [_predict_proba(features, len(folds), model) for model in fold_models],
            )
            features = _append_feature_column(features, column, oof_probs)
    return weights


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    is_train: np.ndarray,
    n_terms: int,
    n_features: int,
) -> np.ndarray:
    """Fit elastic-net logistic regression on the ``is_train`` rows by accelerated proximal gradient descent.

    Returns the bias followed by the weights. Weights are non-negative, so padding a text with harmless
    words cannot cancel out abusive ones. The L1 penalty applies only to the term features, which come
    first. Most of their weights stay at 0, so inactive features are rechecked only every few iterations.
    """
    # Model the bias as an extra feature that is 1 in every row.
    features = _append_feature_column(features, -1, np.ones(len(labels)))
    features = features[is_train[features["row"]]]
    n_params = n_features + 1
    coo_arrays = (
        features["row"].astype(int),
        features["column"].astype(int) + 1,
        features["value"].astype(float),
    )
    is_weight = np.arange(n_params) > 0
    l1 = _L1_PENALTY * (np.arange(n_params) <= n_terms)
    weights = np.zeros(n_params)
    weights[0] = np.log(
        (labels[is_train].sum() + 0.5) / (is_train.sum() - labels[is_train].sum() + 1)
    )
    lookahead = weights
    for iteration in range(_MAX_ITERATIONS if is_train.any() else 0):
        if refresh_active_set := iteration % _CHECK_INTERVAL == 0:
            rows, columns, values = coo_arrays
        errors = (
            sigmoid(np.bincount(rows, values * lookahead[columns], len(labels)))
            - labels
        )
        gradients = np.bincount(
            columns, values * errors[rows], n_params
        ) + is_weight * (_L2_PENALTY * lookahead + l1)
        if refresh_active_set:
            is_active = (
                ~is_weight | (lookahead != 0) | (weights != 0) | (gradients < 0)
            )[columns]
            rows, columns, values = (array[is_active] for array in coo_arrays)
            # A diagonal upper bound on the Hessian gives a safe step size for each weight.
            step_sizes = 1 / (
                np.bincount(columns, values * np.bincount(rows, values)[rows], n_params)
                / 4
                + _L2_PENALTY
            )
        updated = lookahead - step_sizes * gradients
        updated = np.where(is_weight, np.maximum(updated, 0), updated)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights.astype(np.float32)
