"""Jobs that ingest scored lines into a store and export them from it."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from tenorline.operators import lines, upkeep
from tenorline.operators.frames import union_all
from tenorline.operators.posts import POST_FIELDS
from tenorline.operators.rows import with_tag_counts
from tenorline.runtime import (
    run_concurrently,
    save_table,
    new_scratch_path,
    ensure_parallelism,
)
from tenorline.sources.buckets import sized_for
from tenorline.sources.dataset import Dataset
from tenorline.sources.exports import export_lines
from tenorline.sources.snapshots import Snapshots
from tenorline.sources.store import DEFAULT_NAMESPACE, Store
from tenorline.streaming.arrivals import ArrivalCounts
from tenorline.streaming.consumer import LineConsumer, stream_lines
from tenorline.streaming.drill import ingest_with_injected_failure
from tenorline.streaming.ledger import BatchAuditLog
from tenorline.streaming.replay import replay_in_batches

log = logging.getLogger(__name__)

_TABLE_SUMMARY = """
    SELECT :namespace AS namespace_name, :table AS table_name, count(*) AS row_count,
           count(DISTINCT IDENTIFIER(:post)) AS posts, min(datetime) AS oldest, max(datetime) AS newest
    FROM IDENTIFIER(:view)
"""


def explode_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the valid lines into one typed row per sentence, without upserting or deduplicating."""
    posts = _read_scored_posts(Dataset(spark, data_dir))
    return posts.select(
        col("version").alias("line_no"), *POST_FIELDS, inline("sentences")
    )


def ingest_lines_to_sentences(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    out: str | None = None,
) -> DataFrame:
    """Stream the scored lines into a store and return its sentence table."""
    return _ingest_into_store(spark, data_dir, namespace, out).sentences.read()


def ingest_lines_to_tags(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    out: str | None = None,
) -> DataFrame:
    """Stream the scored lines into a store and return its tag table."""
    return _ingest_into_store(spark, data_dir, namespace, out).tags.read()


def ingest_bare_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream only the line text into a store and return its sentences with their tag counts.

    Without line numbers, the latest batch wins on a key conflict. Invalid lines are quarantined
    under ``<out>/main/rejects``.
    """
    store = Store(spark, out or new_scratch_path(spark, "store"))
    LineConsumer(store).catch_up(
        Dataset(spark, data_dir).scored_lines.stream().select("value")
    )
    return with_tag_counts(store.sentences.read(), store.tags.read())


def quarantine_lines(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    out: str | None = None,
) -> DataFrame:
    """Stream the scored lines into a store and return the quarantined lines with their rejection reasons."""
    return (
        _ingest_into_store(spark, data_dir, namespace, out)
        .quarantine.read()
        .select("line_no", "reason", "value")
    )


def upsert_sentences(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the scored lines into the existing sentence table. The last write per key wins."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, out or new_scratch_path(spark, "store"), keep_retired=0)
    store.sentences.replace(dataset.sentences.read())
    LineConsumer(store).write_sentences(_read_scored_posts(dataset))
    store.sentences.compact()
    return store.sentences.read()


def upsert_tags(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the tags from the scored lines into the existing tag table. Tags are never deleted."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, out or new_scratch_path(spark, "store"), keep_retired=0)
    store.tags.replace(dataset.tags.read())
    LineConsumer(store).write_tags(_read_scored_posts(dataset))
    store.tags.compact()
    return store.tags.read()


def resume_ingest_after_stop(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Inject a failure between the consumer's two writes, restart it, and return the store's hourly totals."""
    store = Store(spark, out or new_scratch_path(spark, "drill"))
    ingest_with_injected_failure(store, Dataset(spark, data_dir).scored_lines.read())
    return upkeep.hourly_totals(store.sentences.read(), store.tags.read())


def ingest_batch_counts(
    spark: SparkSession, data_dir: str, seconds: int = 10, out: str | None = None
) -> DataFrame:
    """Ingest the lines and return line, reject, sentence and tag counts per arrival window of ``seconds``."""
    store = Store(spark, out or new_scratch_path(spark, "store"), keep_retired=1)
    arrival_counts = ArrivalCounts(store, seconds)
    LineConsumer(store, views=[arrival_counts]).catch_up(
        Dataset(spark, data_dir).scored_lines.stream()
    )
    return arrival_counts.read()


def ingest_with_ledger(
    spark: SparkSession,
    data_dir: str,
    batches: int = 6,
    max_growth: float = 0.5,
    out: str | None = None,
) -> DataFrame:
    """Stream the lines into the existing tables in equal batches and return an audit log per batch and table.

    Both tables are registered as SQL views once, before the stream starts. Whenever the upserts reach
    ``max_growth`` of the affected day partitions, compaction drops superseded rows and deletes their files.
    """
    dataset = Dataset(spark, data_dir)
    out = out or new_scratch_path(spark, "ledger")
    sentences = dataset.sentences.read()
    tags = dataset.tags.read()
    scored_lines = dataset.scored_lines.read()
    with sized_for(sentences, tags, scored_lines):
        store = Store(spark, f"{out}/store", keep_retired=0).load_once(sentences, tags)
        audit_log = BatchAuditLog(store, store.register_views())
        consumer = LineConsumer(store, views=[audit_log], max_growth=max_growth)
        replay_in_batches(consumer, scored_lines, f"{out}/landing", batches)
    return audit_log.read()


def ingest_into_namespaces(
    spark: SparkSession,
    data_dir: str,
    namespaces: Sequence[str] = (DEFAULT_NAMESPACE, "node1", "node2"),
    out: str | None = None,
) -> DataFrame:
    """Fan out one line stream to several namespaces and summarize each table through its SQL view.

    The first namespace is seeded with the existing tables; the others start empty.
    """
    dataset = Dataset(spark, data_dir)
    root = out or new_scratch_path(spark, "store")
    stores = [Store(spark, root, namespace) for namespace in namespaces]
    stores[0].load_once(dataset.sentences.read(), dataset.tags.read())
    view_names = [store.register_views() for store in stores]
    run_concurrently(
        spark,
        *[
            lambda store=store: LineConsumer(store).catch_up(
                dataset.scored_lines.stream()
            )
            for store in stores
        ],
    )

    return union_all(
        _table_summary(spark, store.namespace, table, view)
        for store, views in zip(stores, view_names)
        for table, view in views.items()
    )


def export_scored_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the stored sentences as text lines that another store's consumer can replay."""
    serialized_lines = save_table(
        lines.serialize_stored_sentences(Dataset(spark, data_dir).sentences.read())
    )
    export_lines(serialized_lines, out or new_scratch_path(spark, "lines"))
    return serialized_lines


def replay_store(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the sentences as text lines, replay them into a new store, and return its sentence table.

    The round trip is lossy. The line format cannot represent nulls or gaps in ``sentence_line`` and
    rounds to six decimal places, and a line is rejected if its text contains a delimiter.
    ``<out>/changes`` lists every stored row that was changed or lost, with the reason.
    """
    source_df = Dataset(spark, data_dir).sentences.read()
    out = out or new_scratch_path(spark, "replay")
    export = export_lines(lines.serialize_stored_sentences(source_df), f"{out}/lines")
    store = Store(spark, f"{out}/store")
    LineConsumer(store).catch_up(stream_lines(spark, export.path, "text"))
    changes = upkeep.diff_replayed_sentences(source_df, store.sentences.read())
    report = Snapshots(spark, f"{out}/changes", changes.schema)
    report.publish(changes)
    log.info(
        "Rows that the replay changed: %s",
        dict(report.read().groupBy("change").count().collect()),
    )
    return store.sentences.read()


def _ingest_into_store(
    spark: SparkSession, data_dir: str, namespace: str, out: str | None
) -> Store:
    store = Store(spark, out or new_scratch_path(spark, "store"), namespace)
    LineConsumer(store).catch_up(Dataset(spark, data_dir).scored_lines.stream())
    return store


def _table_summary(
    spark: SparkSession, namespace: str, table: str, view: str
) -> DataFrame:
    post_id_col = {"sentences": "tweet_id", "tags": "tweetid"}[table]
    return spark.sql(
        _TABLE_SUMMARY,
        {"namespace": namespace, "table": table, "post": post_id_col, "view": view},
    )


def _read_scored_posts(dataset: Dataset) -> DataFrame:
    return lines.get_valid_posts(
        lines.parse_lines(ensure_parallelism(dataset.scored_lines.read()))
    )
