"""A Bernoulli naive Bayes sentiment classifier with chi-squared feature selection, trained on hand-labelled sentences.

Training is a single counting pass, so it scales with the training set and is deterministic.
A word shortly after a negator counts towards the opposite label, in both training and inference.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log,
    mode,
    reverse,
    signum,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from tenorline import schemas
from tenorline.functions.text import extract_scoring_words
from tenorline.operators.frames import with_columns_evaluated_once
from tenorline.operators.lookup import LookupFn, Lookup
from tenorline.runtime import checkpoint
from tenorline.sources.english_words import NEGATORS
from tenorline.sources.snapshots import Snapshots

LABELS = (-1, 0, 1)
# Feature selection threshold: below this chi-squared, a word's label distribution is mostly noise.
MIN_CHI_SQUARED = 4.0

# One weight per label. The row with a null word holds the intercepts: the scores of a sentence with no known words.
MODEL_SCHEMA = schemas.struct(word=schemas.STRING, weights=ArrayType(schemas.DOUBLE))


class SentimentClassifier:
    def __init__(self, model: DataFrame):
        self.model = model

    @classmethod
    def train(
        cls, ratings: DataFrame, negators: Sequence[str] = NEGATORS
    ) -> "SentimentClassifier":
        """Train on the rows with a non-null ``sentence`` and a ``label`` of -1, 0 or 1."""
        valid_ratings = ratings.filter(
            col("sentence").isNotNull() & col("label").isin(*LABELS)
        )
        class_sizes = list(
            valid_ratings.agg(
                *[count_if(col("label") == label) for label in LABELS]
            ).first()
        )
        priors = [(size + 1) / (sum(class_sizes) + len(LABELS)) for size in class_sizes]

        features = _with_features(valid_ratings, negators).select(
            "label", inline("_features")
        )
        effective_label = when(col("negated"), -col("label")).otherwise(col("label"))
        word_counts = features.groupBy("word").agg(
            *[
                count_if(effective_label == label).alias(f"n{i}")
                for i, label in enumerate(LABELS)
            ]
        )
        count_cols = [col(f"n{i}") for i in range(len(LABELS))]
        total = sum(count_cols[1:], count_cols[0])
        chi_squared = sum(
            (count - total * p) ** 2 / (total * p)
            for count, p in zip(count_cols, priors)
        )
        log_present = [
            log((count / p + len(LABELS)) / (total + len(LABELS)))
            for count, p in zip(count_cols, priors)
        ]
        log_absent = [
            log((greatest(size - count, lit(0)) + 1) / (size + 2))
            for count, size in zip(count_cols, class_sizes)
        ]
        selected_features = checkpoint(
            word_counts.filter(chi_squared >= MIN_CHI_SQUARED).select(
                "word",
                array(*[p - a for p, a in zip(log_present, log_absent)]).alias(
                    "weights"
                ),
                # Cast to decimal so the sum does not depend on row order.
                *[
                    a.cast("decimal(38,18)").alias(f"absent{i}")
                    for i, a in enumerate(log_absent)
                ],
            )
        )
        intercepts = [
            math.log(prior) + coalesce(F.sum(f"absent{i}").cast("double"), lit(0.0))
            for i, prior in enumerate(priors)
        ]
        intercept_df = selected_features.agg(
            lit(None).cast("string").alias("word"), array(*intercepts).alias("weights")
        )
        return cls(
            selected_features.select(MODEL_SCHEMA.names).unionByName(intercept_df)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentClassifier":
        return cls(Snapshots(spark, path, MODEL_SCHEMA).read())

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return Snapshots(spark, path, MODEL_SCHEMA).newest() is not None

    def save(self, path: str) -> None:
        Snapshots(self.model.sparkSession, path, MODEL_SCHEMA).publish(self.model)

    def predict(self, df: DataFrame, negators: Sequence[str] = NEGATORS) -> DataFrame:
        """Add ``predicted``: -1, 0 or 1 for every ``sentence``, even if it is null, empty or out of vocabulary."""
        features_df = _with_features(df, negators)
        predictions = self._weights.with_column(
            features_df,
            "predicted",
            col("_features.word"),
            lambda lookup: self._best_label(col("_features"), lookup),
        )
        return predictions.drop("_features")

    def with_scores(
        self,
        df: DataFrame,
        sentences_col: str,
        scores_col: str,
        negators: Sequence[str] = NEGATORS,
    ) -> DataFrame:
        """Add the array column ``scores_col`` with the predicted label for each element of ``sentences_col``."""

        def predict_labels(lookup: LookupFn) -> Column:
            return transform(
                "_words",
                lambda words: self._best_label(_features(words, negators), lookup).cast(
                    "double"
                ),
            )

        tokenized = with_columns_evaluated_once(
            df,
            _words=transform(
                sentences_col, lambda sentence: extract_scoring_words(sentence)
            ),
        )
        return self._weights.with_column(
            tokenized, scores_col, flatten("_words"), predict_labels
        ).drop("_words")

    @cached_property
    def _weights(self) -> Lookup:
        return Lookup(self.model.toDF("key", "value"))

    @cached_property
    def _base(self) -> list[float]:
        intercept_row = self.model.filter(col("word").isNull()).first()
        if intercept_row is None:
            raise ValueError("The model is empty; train and save one first")
        return intercept_row.weights

    def _best_label(self, features: Column, lookup: LookupFn) -> Column:
        def get_feature_weights(feature: Column) -> Column:
            weights = lookup(feature["word"])
            return when(feature["negated"], reverse(weights)).otherwise(weights)

        known_weights = array_compact(transform(features, get_feature_weights))
        scores = aggregate(
            known_weights,
            lit(self._base),
            lambda acc, weights: zip_with(acc, weights, lambda x, y: x + y),
        )
        scored_labels = zip_with(
            scores,
            lit(list(LABELS)),
            lambda score, label: struct(score, label.alias("label")),
        )
        return array_max(scored_labels)["label"]


def accuracy_report(training: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled predictions, their ``accuracy`` and the majority-class baseline."""
    has_valid_label = col("label").isin(*LABELS)
    majority_label = (
        training.filter(has_valid_label & col("sentence").isNotNull())
        .agg(mode("label", True))
        .first()[0]
    )
    return predictions.filter(has_valid_label).agg(
        F.count("*").alias("ratings"),
        avg((col("predicted") == col("label")).cast("int")).alias("accuracy"),
        avg((col("label") == lit(majority_label)).cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def agreement_report(scored: DataFrame, min_abs_score: float = 0.5) -> DataFrame:
    """Return one row counting how often ``sentiment`` matches or opposes the sign of a strong lexicon ``score``."""
    groups = {
        "positive": col("score") >= min_abs_score,
        "negative": col("score") <= -min_abs_score,
    }
    sign_product = signum("sentiment") * signum("score")
    outcomes = {
        "rows": lit(True),
        "agreeing": sign_product > 0,
        "opposed": sign_product < 0,
    }
    return scored.agg(
        *[
            count_if(in_group & has_outcome).alias(f"{group}_{outcome}")
            for group, in_group in groups.items()
            for outcome, has_outcome in outcomes.items()
        ]
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return all nine (``label``, ``predicted``) pairs, each with its count and its share of the true label's rows."""

    def build_cell(label: int, predicted: int) -> Column:
        has_label = col("label") == label
        cell_count = count_if(has_label & (col("predicted") == predicted))
        return struct(
            lit(label).alias("label"),
            lit(predicted).alias("predicted"),
            cell_count.alias("ratings"),
            try_divide(cell_count, count_if(has_label)).alias("share"),
        )

    cells = array(
        *[build_cell(label, predicted) for label in LABELS for predicted in LABELS]
    )
    return predictions.agg(cells.alias("cells")).select(inline("cells"))


def _with_features(df: DataFrame, negators: Sequence[str]) -> DataFrame:
    tokenized = with_columns_evaluated_once(
        df, _words=extract_scoring_words(coalesce("sentence", lit("")))
    )
    return with_columns_evaluated_once(
        tokenized, _features=_features(col("_words"), negators)
    ).drop("_words")


def _features(words: Column, negators: Sequence[str]) -> Column:
    """Return the distinct (``word``, ``negated``) features of a sentence."""

    def build_feature(word: Column, position: Column) -> Column:
        follows_negator = [
            coalesce(get(words, position - offset).isin(*negators), lit(False))
            for offset in (1, 2)
        ]
        return struct(
            word.alias("word"),
            (follows_negator[0] | follows_negator[1]).alias("negated"),
        )

    return array_distinct(transform(words, build_feature))
