"""Sentence splitting and scoring of posts with pluggable models, for the producer and the consumers."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    struct,
    transform,
    unix_micros,
    zip_with,
)

from tenorline.functions import text
from tenorline.learning.boundaries import SentenceSplitter
from tenorline.operators.frames import with_columns_evaluated_once
from tenorline.operators.posts import POST_FIELDS, flatten


class SentenceModel(Protocol):
    """Interface for sentence scorers such as ``SentimentClassifier``, ``ExternalModel`` and ``LexiconScorer``."""

    def with_scores(
        self, df: DataFrame, sentences_col: str, scores_col: str
    ) -> DataFrame:
        """Add the array column ``scores_col`` with a polarity in [-1, 1] for each element of ``sentences_col``."""


class ModelScorer:
    """Scores posts with any sentence model, splitting them with a trained splitter or the rule-based default.

    The splitter and the model both receive the cleaned text with case and emoji preserved. Each post
    remains a single row throughout, which avoids a shuffle.
    """

    def __init__(self, model: SentenceModel, splitter: SentenceSplitter | None = None):
        self._model, self._splitter = model, splitter

    def score_posts(self, posts: DataFrame, ascii_only: bool = True) -> DataFrame:
        """Return scored posts in ``LexiconScorer``'s format. Sentences are duplicates only if their scores also match."""
        flat_posts = flatten(
            posts,
            unix_micros("received_at").alias("version"),
            "text",
            ascii_only=ascii_only,
        )
        if self._splitter is None:
            split_posts = flat_posts.withColumn(
                "written",
                text.split_at_boundaries(text.mark_sentence_boundaries(col("text"))),
            )
        else:
            split_posts = self._splitter.with_sentences(flat_posts, "written")
        non_null_posts = with_columns_evaluated_once(
            split_posts.drop("text"), written=col("written")
        ).filter(col("written").isNotNull())
        scored_sentences = zip_with(
            "written",
            "scores",
            lambda sentence, score: struct(
                text.normalize(sentence, ascii_only).alias("sentence"),
                score.alias("score"),
            ),
        )
        scored_posts = with_columns_evaluated_once(
            self._model.with_scores(non_null_posts, "written", "scores"),
            items=scored_sentences,
        )
        sentences = transform(
            "items",
            lambda item: struct(
                (array_position("items", item) - 1).cast("int").alias("sentence_line"),
                item["sentence"].alias("sentence"),
                item["score"].alias("score"),
            ),
        )
        return with_columns_evaluated_once(scored_posts, sentences=sentences).select(
            *POST_FIELDS, "version", "sentences"
        )
