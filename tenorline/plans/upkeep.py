"""Table maintenance jobs. Each writes the repaired tables to a store and returns a report of the changes.

``out`` may be the root of the source store: the existing rows stay readable until the new
ones are fully written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenorline.operators import upkeep
from tenorline.operators.joins import JoinSide
from tenorline.operators.rows import tag_rows
from tenorline.operators.scoring import LexiconScorer
from tenorline.runtime import save_table, new_scratch_path, ensure_parallelism
from tenorline.sources.dataset import Dataset
from tenorline.sources.store import DEFAULT_NAMESPACE, Store


def tag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the expected tag table from the stored sentences without writing it."""
    return tag_rows(ensure_parallelism(Dataset(spark, data_dir).sentences.read()))


def repair_tag_table(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Rebuild the tag table from the sentences and return the resulting inserts, updates and deletes."""
    old_tags_df = Dataset(spark, data_dir).tags.read()
    store = _store(spark, out, namespace)
    store.tags.replace(tag_table(spark, data_dir))
    return upkeep.compute_tag_repairs(store.tags.read(), old_tags_df)


def collapse_redelivered_posts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Deduplicate both tables, keeping the latest copy of each post. Return the posts that had duplicates."""
    dataset = Dataset(spark, data_dir)
    sentences_df = dataset.sentences.read()
    duplicate_posts = JoinSide(upkeep.find_duplicate_posts(sentences_df))
    sentences_df = upkeep.flag_duplicate_rows(
        sentences_df, duplicate_posts, post="tweet_id", author="user_id"
    )
    tags_df = upkeep.flag_duplicate_rows(
        dataset.tags.read(), duplicate_posts, post="tweetid", author="userid"
    )
    _store(spark, out, namespace).load(
        sentences_df.filter(~col("extra")), tags_df.filter(~col("extra"))
    )
    return upkeep.build_deduplication_report(duplicate_posts.rows, tags_df)


def rescore_stored_tables(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Rescore all sentences with the current lexicon and rebuild the tags. Return sentiment class transition counts."""
    dataset = Dataset(spark, data_dir)
    rescored_df = save_table(
        LexiconScorer(dataset.lexicon.read()).score(
            ensure_parallelism(dataset.sentences.read())
        )
    )
    sentences_df = rescored_df.withColumn("sentiment", col("score").cast("float"))
    _store(spark, out, namespace).load(sentences_df, tag_rows(sentences_df))
    return upkeep.count_class_transitions(rescored_df)


def _store(spark: SparkSession, out: str | None, namespace: str) -> Store:
    return Store(spark, out or new_scratch_path(spark, "store"), namespace)
