"""Jobs that evaluate the lexicon scorer and train models to extend or replace it."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, signum

from tenorline import schemas
from tenorline.learning import classifier, outside_model, topics, word_polarity
from tenorline.learning.boundaries import SentenceSplitter
from tenorline.learning.classifier import SentimentClassifier
from tenorline.learning.model_scorer import ModelScorer
from tenorline.operators.rows import with_tag_counts
from tenorline.operators.scoring import LexiconScorer
from tenorline.runtime import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    ensure_parallelism,
)
from tenorline.sources.dataset import Dataset
from tenorline.sources.exports import export_json
from tenorline.sources.snapshots import Snapshots
from tenorline.sources.store import Store
from tenorline.streaming.consumer import PostConsumer

log = logging.getLogger(__name__)


def evaluate_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a confusion matrix comparing the sign of the lexicon score with the manual labels."""
    dataset = Dataset(spark, data_dir)
    labeled_df = ensure_parallelism(dataset.rated_sentences.read()).filter(
        col("label").isin(*classifier.LABELS)
    )
    scored_df = LexiconScorer(dataset.lexicon.read()).score(labeled_df)
    return classifier.confusion_matrix(
        scored_df.withColumn("predicted", signum("score").cast("int"))
    )


def learn_sentiment_classifier(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train on 80% of the labeled sentences and return the saved model's predictions on the 20% holdout set.

    Writes the model to ``<out>/model`` and the model and baseline accuracy to ``<out>/accuracy``.
    """
    labeled_df = ensure_parallelism(Dataset(spark, data_dir).rated_sentences.read())
    out = out or new_scratch_path(spark, "classifier")
    is_held_out = _is_held_out()
    SentimentClassifier.train(labeled_df.filter(~is_held_out)).save(f"{out}/model")
    scored_df = SentimentClassifier.load(spark, f"{out}/model").predict(
        labeled_df.filter(is_held_out)
    )
    predictions = checkpoint(scored_df.select("rating_id", "label", "predicted"))
    report = export_json(
        classifier.accuracy_report(labeled_df.filter(~is_held_out), predictions),
        f"{out}/accuracy",
    )
    log.info("Held-out accuracy: %s", report.read().first().asDict())
    return predictions


def learn_word_polarity(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the polarity of each frequent word. Words not in the lexicon are written to ``out`` as candidates."""
    dataset = Dataset(spark, data_dir)
    polarities = word_polarity.compute_word_polarity(
        ensure_parallelism(dataset.sentences.read().select("sentence", "sentiment"))
    )
    flagged_df = checkpoint(
        word_polarity.flag_lexicon_words(polarities, dataset.lexicon.read())
    )
    candidates = Snapshots(
        spark, out or new_scratch_path(spark, "candidates"), schemas.LEXICON
    )
    candidates.publish(word_polarity.find_lexicon_candidates(flagged_df))
    return flagged_df


def learn_sentence_boundaries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a sentence splitter, then use it to split every post.

    The splitter learns abbreviations, sentence starters, names and collocations from the posts.
    """
    posts = ensure_parallelism(
        Dataset(spark, data_dir).raw_posts.read().select("id", "received_at", "text")
    )
    out = out or new_scratch_path(spark, "splitter")
    SentenceSplitter.train(posts).save(out)
    return SentenceSplitter.load(spark, out).split(posts, "id", "received_at")


def learn_topics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster tags into topics, save them to ``out``, and return each topic's top tags, volume and sentiment."""
    tags = Dataset(spark, data_dir).tags.read()
    assignments = Snapshots(
        spark, out or new_scratch_path(spark, "topics"), topics.ASSIGNMENT_SCHEMA
    )
    assignments.publish(topics.assign_topics(tags))
    return topics.describe_topics(tags, assignments.read())


def score_with_outside_model(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Split all posts into sentences and score each with a user-supplied model.

    ``model`` specifies the loader as ``package.module:function`` and defaults to the
    ``spark.tenorline.model`` config. If neither is set, a small English fallback model is used.
    """
    loader = outside_model.resolve_loader(spark, model)
    return outside_model.score_posts(
        ensure_parallelism(Dataset(spark, data_dir).raw_posts.read()), loader
    )


def stream_posts_with_models(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream raw posts into a store with a trained splitter and classifier; return its sentences and tag counts.

    The models are loaded from ``<out>/splitter`` and ``<out>/model``; a missing model is trained before
    the stream starts. ``<out>/agreement`` reports how often the predicted sign matches the lexicon's.
    """
    dataset, out = Dataset(spark, data_dir), out or new_scratch_path(spark, "models")

    def load_or_train_splitter() -> SentenceSplitter:
        if not SentenceSplitter.is_saved(spark, f"{out}/splitter"):
            SentenceSplitter.train(
                ensure_parallelism(dataset.raw_posts.read().select("text"))
            ).save(f"{out}/splitter")
        return SentenceSplitter.load(spark, f"{out}/splitter")

    def load_or_train_classifier() -> SentimentClassifier:
        if not SentimentClassifier.is_saved(spark, f"{out}/model"):
            SentimentClassifier.train(
                ensure_parallelism(dataset.rated_sentences.read()).filter(
                    ~_is_held_out()
                )
            ).save(f"{out}/model")
        return SentimentClassifier.load(spark, f"{out}/model")

    store = Store(spark, f"{out}/store")
    PostConsumer(
        store,
        ModelScorer(
            *run_concurrently(spark, load_or_train_classifier, load_or_train_splitter)
        ),
    ).catch_up(dataset.raw_posts.stream())
    lexicon_scored_df = LexiconScorer(dataset.lexicon.read()).score(
        store.sentences.read()
    )
    report = export_json(
        classifier.agreement_report(lexicon_scored_df), f"{out}/agreement"
    )
    log.info("Agreement with the word list: %s", report.read().first().asDict())
    return with_tag_counts(store.sentences.read(), store.tags.read())


def stream_tags_with_outside_model(
    spark: SparkSession, data_dir: str, model: str | None = None, out: str | None = None
) -> DataFrame:
    """Stream raw posts into a store, scoring them with a user-supplied model, and return the tag table.

    ``model`` is resolved as in ``score_with_outside_model``.
    """
    store = Store(spark, out or new_scratch_path(spark, "store"))
    scorer = ModelScorer(
        outside_model.ExternalModel(outside_model.resolve_loader(spark, model))
    )
    PostConsumer(store, scorer).catch_up(Dataset(spark, data_dir).raw_posts.stream())
    return store.tags.read()


def _is_held_out() -> Column:
    return col("rating_id") % 5 == 0
