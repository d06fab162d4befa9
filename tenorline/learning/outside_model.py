"""Sentence scoring with a user-supplied pretrained model.

A model is supplied as a *loader*: a zero-argument function that returns a function mapping a list of
sentences to their polarities. The loader runs on the executors, once per task, so the model itself
is never pickled and its size is limited only by executor memory.
"""

import importlib
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, posexplode

from tenorline.learning.model_scorer import ModelScorer
from tenorline.operators.posts import POST_FIELDS
from tenorline.runtime import distribute_package
from tenorline.sources.english_words import NEGATORS, POLARITY

Model = Callable[[list[str]], Sequence[float]]
Loader = Callable[[], Model]

# Specifies the loader as ``package.module:function`` for jobs started without an explicit one.
MODEL_CONFIG_KEY = "spark.tenorline.model"


def make_import_loader(import_path: str) -> Loader:
    """Return a loader that lazily imports ``package.module:function``. It need only be importable on the executors."""
    module_name, separator, function_name = import_path.partition(":")
    if not (module_name and separator and function_name):
        raise ValueError(
            f"Name the model's loader as package.module:function, not as {import_path!r}"
        )
    return lambda: getattr(importlib.import_module(module_name), function_name)()


def make_demo_loader() -> Loader:
    """Return a loader for a demo model that averages the polarities of common English words."""
    polarity_by_word = dict(POLARITY)
    negators = set(NEGATORS)

    def predict(sentences: list[str]) -> Sequence[float]:
        words = (
            pd.Series(sentences, dtype=object)
            .str.lower()
            .str.findall("[a-z']+")
            .explode()
        )
        is_negated = words.groupby(level=0).shift().isin(negators)
        polarities = words.map(polarity_by_word).astype(float)
        return (
            polarities.mask(is_negated, -0.5 * polarities)
            .groupby(level=0)
            .mean()
            .fillna(0.0)
            .to_numpy()
        )

    return lambda: predict


class ExternalModel:
    """Adapts a user-supplied model to ``SentenceModel``. Scores are clamped to [-1, 1], and missing scores become 0."""

    def __init__(self, loader: Loader):
        self._loader = loader

    def with_scores(
        self, df: DataFrame, sentences_col: str, scores_col: str
    ) -> DataFrame:
        """Add the array column ``scores_col`` for ``sentences_col``. Duplicate sentences in a batch are scored once."""
        distribute_package(df.sparkSession)
        loader = self._loader

        @arrow_udf("array<double>")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = loader()
            for batch in batches:
                encoded = batch.flatten().dictionary_encode()
                raw_scores = pd.Series(
                    list(model(encoded.dictionary.to_pylist())) if len(encoded) else [],
                    dtype="float64",
                )
                if len(raw_scores) != len(encoded.dictionary):
                    raise ValueError(
                        f"The model gave {len(raw_scores)} scores for {len(encoded.dictionary)} sentences"
                    )
                scores = pa.array(raw_scores.clip(-1.0, 1.0).fillna(0.0)).take(
                    encoded.indices
                )
                yield pa.ListArray.from_arrays(
                    batch.offsets.to_numpy() - batch.offsets[0].as_py(), scores
                )

        return df.withColumn(scores_col, score_batches(sentences_col))


def resolve_loader(spark: SparkSession, import_path: str | None = None) -> Loader:
    """Return the loader at ``import_path``, falling back to ``MODEL_CONFIG_KEY`` and then to the demo loader."""
    import_path = import_path or spark.conf.get(MODEL_CONFIG_KEY, None)
    return make_import_loader(import_path) if import_path else make_demo_loader()


def score_posts(posts: DataFrame, loader: Loader) -> DataFrame:
    """Return one row per sentence of each post with an author: post fields, ``sentence_no``, text and ``score``.

    The model receives each full sentence with case and emoji preserved; the text is
    normalised only after scoring.
    """
    scored_posts = ModelScorer(ExternalModel(loader)).score_posts(posts)
    exploded = scored_posts.select(
        *POST_FIELDS, posexplode("sentences").alias("sentence_no", "item")
    )
    return exploded.select(*POST_FIELDS, "sentence_no", "item.sentence", "item.score")
