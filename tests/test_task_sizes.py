"""Test that graph jobs scale to larger tables by increasing task count rather than task size."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tenorline import runtime
from tenorline.operators import influence
from tenorline.operators.graph import TableGraph
from tenorline.plans import graph
from tenorline.runtime import SHUFFLE_PARTITIONS, session_settings
from tenorline.sources.dataset import Dataset
from tests.samples import generate_tag_rows
from tests.support import task_metrics, write_tables

POSTS = 20_000
MIN_PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return Path(write_tables(tmp_path_factory.mktemp("tables")))


@pytest.fixture(scope="module")
def tables(spark, folder):
    """Build a TableGraph of posts with one sentence and one tag each."""
    tags_df = generate_tag_rows(spark, 0, POSTS)
    empty_text_columns = dict.fromkeys(
        ["sentence", "reply_to", "mentions", "retweet"], lit("")
    )
    sentences_df = tags_df.withColumnsRenamed(
        {"tweetid": "tweet_id", "userid": "user_id"}
    ).withColumns(empty_text_columns)
    for name, df in (("sentences", sentences_df), ("tags", tags_df)):
        df.repartition(8).write.parquet(
            str(folder / f"stored_{name}.parquet"), mode="overwrite"
        )
    dataset = Dataset(spark, str(folder))
    return TableGraph(dataset.sentences.read(), dataset.tags.read())


@pytest.fixture
def largest_task(spark, monkeypatch):
    """Return a function that measures an action's max shuffle records read per task, with shuffle partitions set to 1."""
    monkeypatch.setattr(runtime, "TASK_SHUFFLE_BYTES", 96 << 10, raising=False)

    def measure_max_shuffle_records(action):
        with session_settings(
            spark, {SHUFFLE_PARTITIONS: "1", MIN_PARTITION_SIZE: "1"}
        ):
            return max(
                task["Shuffle Read Metrics"]["Total Records Read"]
                for task in task_metrics(spark, action)
            )

    return measure_max_shuffle_records


def test_pagerank_iteration_uses_one_task_per_core_regardless_of_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(influence, "_MIN_LINKS_PER_TASK", 1)
    ring_df = spark.range(300).select(
        col("id").cast("string"), ((col("id") + 1) % 300).cast("string")
    )
    edges_df = ring_df.toDF("src", "dst")
    num_cores = spark.sparkContext.defaultParallelism
    seeds_df = edges_df.select(col("src").alias("userid"), lit(1).alias("weight"))
    with session_settings(
        spark, {SHUFFLE_PARTITIONS: str(5 * num_cores)}
    ), influence._Walk.over(edges_df, seeds_df) as walk:
        assert walk.advance(walk.start(), 2).rdd.getNumPartitions() == num_cores
