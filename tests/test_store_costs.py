"""Tests for store costs: shuffle volume of merges, data scanned by lookups and SQL, and disk usage."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    spark_partition_id,
)

from tenorline import schemas
from tenorline.functions.times import TimeRange
from tenorline.operators import upkeep
from tenorline.operators.scoring import LexiconScorer
from tenorline.plans import ingest, live
from tenorline.runtime import (
    ScratchTables,
    save_table,
    session_settings,
    shuffle_partitions,
)
from tenorline.sources import keyed, probing
from tenorline.sources.buckets import BUCKETS, BucketedSnapshots
from tenorline.sources.keyed import KeyedTable
from tenorline.sources.store import TAG_TABLE, Store
from tenorline.streaming.consumer import FeedConsumer
from tenorline.streaming.job import StreamingJob
from tenorline.streaming.replay import replay_in_batches
from tests.samples import LEXICON, numbered, generate_tag_rows
from tests.support import (
    parse_utc,
    bytes_in,
    get_executed_plan,
    records_read,
    records_shuffled,
    collect_sorted_rows,
    table,
    task_metrics,
    write_tables,
)


def shuffles_above(plan, scan_text):
    """Return the ancestor Exchange nodes of each line in a plan string that contains `scan_text`."""
    exchanges, ancestors = [], []
    for line in plan.splitlines():
        indent = len(re.match(r"[ :+-]*", line)[0])
        ancestors = [
            *(
                (node_indent, node)
                for node_indent, node in ancestors
                if node_indent < indent
            ),
            (indent, line),
        ]
        if scan_text in line:
            exchanges.append([node for _, node in ancestors if "Exchange" in node])
    return exchanges


@pytest.mark.parametrize("buckets", [2, 16])
def test_merge_shuffles_upserts_but_not_stored_rows(
    spark, tmp_path, monkeypatch, buckets
):
    tags = KeyedTable(spark, str(tmp_path / "it's here"), TAG_TABLE)
    plans = []
    original_save = BucketedSnapshots._save
    with session_settings(spark, {BUCKETS: str(buckets)}):
        tags.replace(generate_tag_rows(spark, 0, 3000, seconds_apart=60))
    updates_df = generate_tag_rows(spark, 2500, 3500, seconds_apart=60).withColumns(
        {"location": lit("a"), "version": lit(1)}
    )
    tags.upsert(updates_df.union(updates_df))

    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(
        BucketedSnapshots,
        "_save",
        lambda *args: plans.append(get_executed_plan(args[1])) or original_save(*args),
    )
    filtered_df = tags.read().filter("tag = 'tag3'")
    plans.append(get_executed_plan(filtered_df))
    rows_before = collect_sorted_rows(filtered_df)
    tags.compact()
    assert [shuffles_above(plan, "Bucketed: true") for plan in plans] == [[[], []]] * 2
    assert all(
        "EqualTo(tag,tag3)" in line
        for line in plans[0].splitlines()
        if "FileScan" in line
    )
    assert collect_sorted_rows(tags.read().filter("tag = 'tag3'")) == rows_before != []
    assert collect_sorted_rows(
        tags.read().agg(count("*"), count_if(col("location") == "a"))
    ) == [(3500, 1000)]


def buckets_on_disk(folder):
    return {
        int(re.search(r"_(\d{5})\.", path.name)[1])
        for path in Path(folder).rglob("*.parquet")
    }


def test_rebucket_preserves_rows_and_versions_and_applies_to_later_merges(
    spark, tmp_path
):
    def make_versioned_df(start, end, version):
        df = generate_tag_rows(spark, start, end, seconds_apart=600)
        return df.withColumns({"version": lit(version), "location": lit(f"v{version}")})

    tags = KeyedTable(spark, str(tmp_path), TAG_TABLE, keep_retired=0)
    assert tags.rebucket(2) == 2 and tags.read().isEmpty()
    tags.declare("rebucketed_tags")
    tags.upsert(make_versioned_df(0, 300, 5))
    tags.compact()
    assert buckets_on_disk(tmp_path) == {0, 1}
    tags.upsert(make_versioned_df(280, 320, 7))
    tags.delete(make_versioned_df(0, 10, 0))
    rows_before = collect_sorted_rows(tags.read_stored())
    revision = tags.revision()
    assert tags.rebucket(5) == 5 and buckets_on_disk(tmp_path) == set(range(5))
    assert (collect_sorted_rows(tags.read_stored()), tags.revision()) == (
        rows_before,
        revision,
    )

    tags.upsert(make_versioned_df(270, 290, 6))
    tags.compact()
    counts_df = spark.sql(
        "SELECT location, count(*) FROM rebucketed_tags GROUP BY location"
    )
    assert collect_sorted_rows(counts_df) == [
        ("v5", 260),
        ("v6", 10),
        ("v7", 40),
    ] and buckets_on_disk(tmp_path) == set(range(5))
    with pytest.raises(ValueError):
        tags.rebucket(0)


def test_rebucket_doubles_buckets_to_fit_largest_partition_and_skips_unneeded_rewrite(
    spark, tmp_path, monkeypatch
):
    tags = KeyedTable(spark, str(tmp_path), TAG_TABLE, keep_retired=0)
    with session_settings(spark, {BUCKETS: "1"}):
        tags.replace(generate_tag_rows(spark, -10, 5000, seconds_apart=1))
    folders = tags.settled_folders()
    assert tags.rebucket() == 1 and tags.settled_folders() == folders
    monkeypatch.setattr(
        "tenorline.sources.buckets.MAX_BUCKET_BYTES",
        max(map(bytes_in, folders.values())) // 3,
    )
    assert (
        tags.rebucket() == 4
        and buckets_on_disk(tmp_path) == set(range(4))
        and tags.read().count() == 5010
    )


def test_disk_usage_stays_bounded_over_fifty_compactions(spark, tmp_path):
    tags = KeyedTable(spark, str(tmp_path), TAG_TABLE, keep_retired=1)
    disk_usage = []
    tables_df = spark.sql("SHOW TABLES")
    with session_settings(spark, {BUCKETS: "1"}):
        tags.replace(generate_tag_rows(spark, 0, 300, seconds_apart=600))
    for version in range(50):
        tags.upsert(
            generate_tag_rows(spark, 0, 100, seconds_apart=600)
            .coalesce(1)
            .withColumn("version", lit(version))
        )
        pre_compaction_df = tags.read() if version == 49 else None
        tags.compact()
        disk_usage.append((bytes_in(tmp_path), len(list(tmp_path.rglob("*")))))
    assert (
        max(size for size, _ in disk_usage) <= 1.1 * disk_usage[2][0]
        and disk_usage[-1][1] == disk_usage[2][1]
    )
    assert pre_compaction_df.count() == tags.read().count() == 300
    assert spark.sql("SHOW TABLES").count() <= tables_df.count() + 2


def test_only_current_run_folders_expire_and_emptied_table_stays_empty(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), TAG_TABLE).replace(generate_tag_rows(spark, 0, 10))
    previous_run_files = {path for path in tmp_path.rglob("*.parquet")}
    tags = KeyedTable(spark, str(tmp_path), TAG_TABLE, keep_retired=0)
    tags.replace(generate_tag_rows(spark, 200_000, 200_001))
    tags.delete(generate_tag_rows(spark, 200_000, 200_001))
    tags.compact()
    assert (
        tags.read().isEmpty() and set(tmp_path.rglob("*.parquet")) == previous_run_files
    )
    assert [Path(folder).name for folder in tags.retired_folders()] == [
        "snapshot=0000000000"
    ]


def test_delete_notice_reads_only_affected_partitions_and_purges_post_from_disk(
    spark, tmp_path, monkeypatch
):
    def make_messages_df(*bodies):
        return table(spark, numbered(map(json.dumps, bodies)), schemas.FEED_MESSAGES)

    # Synthetic posts, one per day for five days.
    posts = [
        {
            "id": n,
            "text": f"good secret{n}",
            "created_at": f"2024-03-1{n}T09:00:00Z",
            "user": {"screen_name": "ann"},
        }
        for n in range(5)
    ]
    store = Store(spark, str(tmp_path), keep_retired=0)
    store.tags.replace(
        table(
            spark,
            [("secret3", "3", 0, parse_utc("2024-02-01"), "ann", "", 1.0)],
            schemas.TAGS,
        )
    )
    consumer = FeedConsumer(
        store, LexiconScorer(table(spark, LEXICON, schemas.LEXICON))
    )
    scanned_days = []
    consumer.write_batch(make_messages_df(*posts), 0)
    original_read = store.tags.read_written
    monkeypatch.setattr(
        store.tags,
        "read_written",
        lambda days: scanned_days.extend(days) or original_read(days),
    )
    consumer.write_batch(make_messages_df({"delete": {"status": {"id": 3}}}), 1)
    consumer.settle()
    file_contents = "".join(
        str(pq.ParquetFile(path).read().to_pylist())
        for path in tmp_path.rglob("*.parquet")
    )
    assert sorted(scanned_days) == ["2024-02-01", "2024-03-13"]
    assert sorted(set(re.findall(r"secret\d", file_contents))) == [
        "secret0",
        "secret1",
        "secret2",
        "secret4",
    ]


@pytest.fixture(scope="module")
def busy_day(spark, tmp_path_factory):
    """Return a tag table with an 864,000-row day partition and a small partition for the previous day."""
    tags = KeyedTable(spark, str(tmp_path_factory.mktemp("busy")), TAG_TABLE)
    with session_settings(spark, {BUCKETS: "1"}):
        tags.replace(generate_tag_rows(spark, -1000, 864_000, seconds_apart=0.1))
    return tags


@pytest.mark.parametrize("probes", [0, 50, 2000])
def test_changes_distinguish_inserts_from_updates_for_every_lookup_strategy(
    spark, busy_day, monkeypatch, probes
):
    monkeypatch.setattr(probing, "MAX_PROBES", probes)
    monkeypatch.setattr(probing, "MAX_RANGES", 3)
    sparse_df = generate_tag_rows(spark, -1000, 864_000, seconds_apart=0.1, step=20_000)
    batch_df = sparse_df.union(
        generate_tag_rows(spark, 863_900, 864_100, seconds_apart=0.1)
    ).withColumn("version", lit(5))
    with ScratchTables(spark, "test") as scratch:
        changes_df = busy_day.changes(
            batch_df.union(batch_df.withColumn("location", lit("zz"))), scratch
        )
        assert collect_sorted_rows(
            changes_df.groupBy(
                col("before").isNull(), "after.location", "after.version"
            ).count()
        ) == [
            (False, "zz", 5, 144),
            (True, "zz", 5, 100),
        ]


def test_lookup_avoids_scanning_full_partitions_and_time_slots_of_late_inserts(
    spark, busy_day, monkeypatch
):
    monkeypatch.setattr(probing, "MAX_PROBES", 200)
    recent_df = generate_tag_rows(spark, 863_000, 864_000, seconds_apart=0.1)
    late_df = generate_tag_rows(spark, 0, 864_000, seconds_apart=0.1, step=6000)
    batch_df = recent_df.union(
        late_df.withColumn("tweetid", concat("tweetid", lit("x")))
    )
    with ScratchTables(spark, "test") as scratch:
        assert (
            records_read(spark, lambda: busy_day.changes(batch_df, scratch))
            < 0.05 * 864_000
        )


def test_registered_view_reflects_every_write_and_prunes_partitions(spark, tmp_path):
    def count_rows(condition="true"):
        return spark.sql(f"SELECT count(*) FROM named_tags WHERE {condition}").first()[
            0
        ]

    assert (
        Store(spark, str(tmp_path), "named").register_views()["tags"] == "named_tags"
        and count_rows() == 0
    )
    tags = Store(spark, str(tmp_path), "named", keep_retired=0).tags
    tags.upsert(generate_tag_rows(spark, 0, 720, seconds_apart=600))
    assert count_rows() == 720
    tags.upsert(
        generate_tag_rows(spark, 700, 800, seconds_apart=600).withColumn(
            "location", lit("zz")
        )
    )
    tags.delete(generate_tag_rows(spark, 0, 10, seconds_apart=600))
    assert (count_rows(), count_rows("location = 'zz'")) == (790, 100)
    tags.compact()
    assert (count_rows(), count_rows("location = 'zz'")) == (790, 100)

    # Deliberately corrupt the other partitions' files so that the query fails unless they are pruned.
    for path in tmp_path.rglob("*.parquet"):
        if "day=2024-03-16" not in str(path):
            path.write_text("not Parquet")
    assert count_rows("day = '2024-03-16'") == 144


def test_view_name_resolves_to_last_registered_store(spark, tmp_path):
    first_store, second_store = (
        Store(spark, str(tmp_path / root), "shared") for root in "ab"
    )
    for store in (first_store, second_store):
        store.register_views()
    first_store.tags.upsert(generate_tag_rows(spark, 0, 5))
    assert spark.table("shared_tags").isEmpty()


def test_compaction_shuffles_each_upsert_once_and_preserves_null_keys(spark, tmp_path):
    tags = KeyedTable(spark, str(tmp_path), TAG_TABLE)
    with session_settings(spark, {BUCKETS: str(shuffle_partitions(spark))}):
        tags.replace(generate_tag_rows(spark, 0, 3000))
    null_key_df = generate_tag_rows(spark, 0, 1).withColumn(
        "userid", lit(None).cast("string")
    )
    tags.upsert(
        generate_tag_rows(spark, 2500, 3500)
        .union(null_key_df)
        .withColumn("version", lit(1))
    )
    assert records_shuffled(spark, tags.compact) == 1001
    assert collect_sorted_rows(
        tags.read_stored().agg(count("*"), count("version"), count("userid"))
    ) == [(3501, 1001, 3500)]


def test_replay_partitions_every_batch_across_all_cores(spark, tmp_path):
    class BatchStatsJob(StreamingJob):
        def write_batch(self, batch, batch_id):
            task_count = count_distinct("task")
            batch_stats.append(
                tuple(
                    batch.withColumn("task", spark_partition_id())
                    .agg(count("*"), task_count)
                    .first()
                )
            )

    batch_stats = []
    lines_df = table(spark, numbered(["a line"] * 3000), schemas.SCORED_LINES)
    replay_in_batches(
        BatchStatsJob(spark, str(tmp_path / "progress")),
        lines_df,
        str(tmp_path / "landing"),
        3,
    )
    assert batch_stats == [(1000, spark.sparkContext.defaultParallelism)] * 3


def test_initial_upsert_shuffles_rows_once(spark, tmp_path):
    tags = KeyedTable(spark, str(tmp_path), TAG_TABLE)
    initial_df = save_table(generate_tag_rows(spark, 0, 3000))
    with session_settings(spark, {BUCKETS: str(shuffle_partitions(spark))}):
        assert records_shuffled(spark, lambda: tags.upsert(initial_df)) == 3000
    assert collect_sorted_rows(tags.read(), *initial_df.columns) == collect_sorted_rows(
        initial_df
    )


def test_panel_replay_writes_one_landing_file_per_core(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", scored_lines=numbered(["a line"] * 1000))
    live.replay_live_panels(spark, data_dir, batches=1, out=str(tmp_path / "out"))
    assert (
        len(list((tmp_path / "out" / "landing").rglob("*.parquet")))
        == spark.sparkContext.defaultParallelism
    )


def test_large_batch_is_matched_to_stored_rows_in_one_shuffle(
    spark, tmp_path, as_if_large
):
    def make_single_post_df(start, end):
        df = generate_tag_rows(spark, start, end).withColumn("tag", col("tweetid"))
        return df.withColumns(
            {"tweetid": lit("1"), "datetime": lit(parse_utc("2024-03-14"))}
        )

    tags = KeyedTable(spark, str(tmp_path), TAG_TABLE)
    results = []
    tags.replace(make_single_post_df(0, 1000))
    tags.delete(make_single_post_df(990, 1000))
    batch_df = make_single_post_df(900, 3000).withColumn("version", lit(1))
    with ScratchTables(spark, "test") as scratch:
        assert records_shuffled(
            spark, lambda: results.append(tags.changes(batch_df, scratch))
        ) < 1.1 * (1000 + 2100)
        assert collect_sorted_rows(
            results[0].agg(count("before"), F.sum("after.version"))
        ) == [(90, 2100)]


def test_replay_diff_shuffles_unchanged_rows_once(spark):
    stored_df = generate_tag_rows(spark, 0, 1000).withColumnsRenamed(
        {"tweetid": "tweet_id", "userid": "user_id"}
    )
    stored_df = save_table(stored_df)
    changed_rows = []
    replayed_df = stored_df.filter("tweet_id != '1'").withColumn(
        "tag", expr("if(tweet_id = '2', '', tag)")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes_df = upkeep.diff_replayed_sentences(stored_df, replayed_df)
        assert (
            records_shuffled(
                spark,
                lambda: changed_rows.extend(
                    collect_sorted_rows(changes_df, "tweet_id", "change", "columns")
                ),
            )
            < 3100
        )
    assert changed_rows == [("1", "lost", None), ("2", "altered", ["tag"])]


def test_hourly_read_avoids_full_partition_scan_regardless_of_session_timestamp_type(
    spark, tmp_path
):
    tags = KeyedTable(spark, str(tmp_path), TAG_TABLE)
    timestamp_type_key = "spark.sql.parquet.outputTimestampType"
    with session_settings(spark, {BUCKETS: "1", timestamp_type_key: "INT96"}):
        tags.replace(generate_tag_rows(spark, 0, 86_400, seconds_apart=1))
        tags.upsert(
            generate_tag_rows(spark, 86_400, 172_800, seconds_apart=1).coalesce(1)
        )
        assert spark.conf.get(timestamp_type_key) == "INT96"
    for day in ("2024-03-14", "2024-03-15"):
        hour_df = tags.read(
            TimeRange(parse_utc(f"{day} 01:00:00"), parse_utc(f"{day} 01:59:59"))
        )
        assert (
            records_read(spark, hour_df.count) < 86_400 / 3 and hour_df.count() == 3600
        )


def test_compaction_balances_tasks_when_file_sizes_are_skewed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tenorline.runtime.TASK_FILE_BYTES", 64 << 10)
    tags = KeyedTable(spark, str(tmp_path), TAG_TABLE)
    tags.replace(generate_tag_rows(spark, 0, 10))
    tags.upsert(generate_tag_rows(spark, 0, 40_000, seconds_apart=1).repartition(4))
    tags.upsert(generate_tag_rows(spark, -30, 0, seconds_apart=86_400))
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        assert (
            max(
                task["Input Metrics"]["Records Read"]
                for task in task_metrics(spark, tags.compact)
            )
            <= 20_000
        )
    assert tags.read().count() == 40_030


@pytest.mark.parametrize("job", [live.replay_live_panels, ingest.ingest_with_ledger])
def test_replay_scales_bucket_count_with_input_size(spark, tmp_path, monkeypatch, job):
    data_dir = write_tables(tmp_path / "data")
    num_cores = spark.sparkContext.defaultParallelism
    generate_tag_rows(spark, 0, 5000).write.parquet(
        f"{data_dir}/stored_tags.parquet", mode="overwrite"
    )
    input_bytes = bytes_in(f"{data_dir}/stored_tags.parquet")
    monkeypatch.setattr(
        "tenorline.sources.buckets.BUCKET_INPUT_BYTES",
        input_bytes // (2 * num_cores),
        raising=False,
    )
    job(spark, data_dir, batches=1, out=str(tmp_path / "out"))
    assert (
        len(buckets_on_disk(Store(spark, str(tmp_path / "out" / "store")).tags.path))
        >= 2 * num_cores
    )
    assert spark.conf.get(BUCKETS, None) is None
