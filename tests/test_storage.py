"""Tests for keyed tables, snapshots, daily rollups and exports under replays, reruns and failed writes."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tenorline import schemas
from tenorline.functions.times import TimeRange
from tenorline.plans import dashboard, feed, tags, upkeep
from tenorline.runtime import new_scratch_path, session_settings, get_shared_dir
from tenorline.sources import keyed as keyed_tables
from tenorline.sources.dataset import Dataset
from tenorline.sources.exports import export_json
from tenorline.sources.keyed import KeyedTable
from tenorline.sources.snapshots import Snapshots
from tenorline.sources.store import TAG_TABLE, Store
from tests.samples import edge_case_tables
from tests.support import (
    parse_utc,
    get_executed_plan,
    collect_sorted_rows,
    table,
    write_tables,
)

NUMBERS_SCHEMA = schemas.struct(n=schemas.LONG)


def tag(word, day, location, version=None):
    return (
        word,
        "1",
        0,
        parse_utc(f"2024-03-{day:02d} 23:59:59"),
        "ann",
        location,
        0.5,
        version,
    )


def make_tags_df(spark, *rows):
    return table(spark, rows, TAG_TABLE.schema)


def content(keyed_table):
    return collect_sorted_rows(keyed_table.read(), "tag", "location")


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "tags"), TAG_TABLE)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


def test_new_table_is_empty_with_expected_schema(keyed):
    keyed.create()
    assert keyed.read().schema == schemas.TAGS
    assert keyed.read().isEmpty()


@pytest.mark.parametrize(
    "broadcast_keys", [1000, 0], ids=["few upserts", "many upserts"]
)
def test_upsert_keeps_highest_version_regardless_of_order_or_compaction(
    spark, keyed, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(keyed_tables, "MAX_BROADCAST_KEYS", broadcast_keys)
    keyed.replace(
        make_tags_df(
            spark,
            tag("kept", 1, None),
            tag("changed", 2, "zz"),
            tag("neighbour", 2, "n"),
        )
    )
    keyed.upsert(
        make_tags_df(spark, tag("changed", 2, "newest", 9), tag("added", 3, "a", 1))
    )
    expected = [
        ("added", "a"),
        ("changed", "newest"),
        ("kept", None),
        ("neighbour", "n"),
    ]
    assert content(keyed) == expected
    plan = get_executed_plan(keyed.read())
    assert ("BroadcastHashJoin" in plan, "Bucketed: true" in plan) == (
        broadcast_keys > 0,
        broadcast_keys == 0,
    )

    keyed.compact()
    assert "Exchange" not in get_executed_plan(keyed.read())
    assert content(keyed) == expected

    for _ in range(2):
        keyed.upsert(make_tags_df(spark, tag("changed", 2, "zz late but older", 5)))
    assert content(keyed) == expected


def test_compaction_rewrites_only_affected_partitions_and_lists_retired_folders(
    spark, keyed
):
    keyed.replace(make_tags_df(spark, tag("old", 1, "a"), tag("new", 2, "a")))
    unaffected_files = [path for path in keyed.read().inputFiles() if "03-01" in path]
    keyed.upsert(make_tags_df(spark, tag("new", 2, "b", 1)))
    keyed.compact()
    assert set(unaffected_files) < set(keyed.read().inputFiles())

    retired_folders = keyed.retired_folders()
    assert len(retired_folders) == 2
    for folder in retired_folders:
        shutil.rmtree(folder)
    assert content(keyed) == [("new", "b"), ("old", "a")]


def test_time_range_read_prunes_day_partitions(spark, keyed):
    keyed.replace(
        make_tags_df(spark, *[tag(f"day{day}", day, "a") for day in (1, 2, 3)])
    )
    keyed.upsert(make_tags_df(spark, tag("late", 1, "a", 1), tag("late", 2, "a", 1)))
    second_day_df = keyed.read(TimeRange.of_days(date(2024, 3, 2), date(2024, 3, 2)))
    assert collect_sorted_rows(second_day_df, "tag") == [("day2",), ("late",)]
    assert all("day=2024-03-02" in path for path in second_day_df.inputFiles())


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path), NUMBERS_SCHEMA)
    snapshots.publish(spark.range(3).toDF("n"))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        snapshots.publish(failing_df)
    assert snapshots.read().count() == 3


def test_retention_removes_only_snapshots_from_current_run(spark, tmp_path):
    Snapshots(spark, str(tmp_path), NUMBERS_SCHEMA, keep=1).publish(
        spark.range(1).toDF("n")
    )
    restarted = Snapshots(spark, str(tmp_path), NUMBERS_SCHEMA, keep=1)
    for row_count in (2, 3, 4):
        restarted.publish(spark.range(row_count).toDF("n"))
    assert restarted.numbers() == [0, 3]
    restarted.publish(spark.range(9).toDF("n"), number=3)
    assert restarted.read().count() == 4


def test_export_writes_ordered_json_and_overwrites_on_rerun(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "pages")
    row_count = dashboard.result_pages(spark, odd_dir, out=output_dir).count()
    (part_file,) = Path(output_dir).glob("*/part-*")
    exported_rows = [json.loads(line) for line in part_file.read_text().splitlines()]
    assert [row["row_no"] for row in exported_rows] == list(range(1, row_count + 1))
    assert set(schemas.TAGS.names) < set(exported_rows[0])
    assert collect_sorted_rows(
        export_json(spark.range(1).withColumn("x", lit(2)), output_dir, ["id"]).read()
    ) == [(0,)]


def test_rollup_overwrites_only_requested_days(spark, tmp_path):
    output_dir = str(tmp_path / "rollup")
    date_range = (date(2024, 3, 2), date(2024, 3, 3))
    initial_dir = write_tables(
        tmp_path / "a",
        stored_tags=[tag("x", 1, "a"), tag("x", 2, "a"), tag("x", 3, "a")],
    )
    updated_dir = write_tables(
        tmp_path / "b", stored_tags=[tag("y", 1, "a"), tag("y", 2, "a")]
    )
    tags.daily_tag_rollup(spark, initial_dir, out=output_dir)
    rollup_df = tags.daily_tag_rollup(
        spark, updated_dir, days=date_range, out=output_dir
    )
    assert collect_sorted_rows(rollup_df, "tag", "tag_date") == [
        ("x", date(2024, 3, 1)),
        ("y", date(2024, 3, 2)),
    ]


def test_backfill_is_idempotent(spark, odd_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    sentence_rows = collect_sorted_rows(
        feed.backfill_sentences_from_posts(spark, odd_dir, out=str(tmp_path))
    )
    tag_rows = collect_sorted_rows(store.tags.read())
    assert (
        collect_sorted_rows(
            feed.backfill_sentences_from_posts(spark, odd_dir, out=str(tmp_path))
        )
        == sentence_rows
    )
    assert collect_sorted_rows(store.tags.read()) == tag_rows != []


def test_corrupt_messages_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    feed.read_feed_json(spark, odd_dir, out=str(tmp_path))
    quarantined_df = Snapshots(
        spark, str(tmp_path / "quarantine"), schemas.FEED_MESSAGES
    ).read()
    assert {row.body for row in quarantined_df.collect()} == {
        '{"id": 5, "text": "cut',
        "Too many",
        "[1]",
    }


@pytest.mark.parametrize(
    "job", [upkeep.repair_tag_table, upkeep.collapse_redelivered_posts]
)
def test_in_place_repair_is_idempotent(spark, odd_dir, tmp_path, job):
    dataset = Dataset(spark, odd_dir)
    store = Store(spark, str(tmp_path)).load(
        dataset.sentences.read(), dataset.tags.read()
    )
    assert (
        collect_sorted_rows(job(spark, store.path, out=str(tmp_path)))
        == collect_sorted_rows(job(spark, odd_dir))
        != []
    )
    assert job(spark, store.path, out=str(tmp_path)).isEmpty()


def test_rescoring_writes_consistent_tables(spark, odd_dir, tmp_path):
    summary_df = upkeep.rescore_stored_tables(spark, odd_dir, out=str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert (store.sentences.read().count(), store.tags.read().count()) == tuple(
        summary_df.agg(F.sum("sentences"), F.sum("tag_rows")).first()
    )
    assert upkeep.repair_tag_table(spark, store.path).isEmpty()


def test_dashboard_results_match_for_namespaced_store_and_plain_files(
    spark, odd_dir, tmp_path
):
    dataset = Dataset(spark, odd_dir)
    Store(spark, str(tmp_path), "copy").load(
        dataset.sentences.read(), dataset.tags.read()
    )
    dashboard_df = dashboard.dashboard_refresh(spark, str(tmp_path), namespace="copy")
    assert collect_sorted_rows(dashboard_df) == collect_sorted_rows(
        dashboard.dashboard_refresh(spark, odd_dir)
    )


def test_namespace_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError):
        Store(spark, str(tmp_path), "../other")


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "a").startswith(get_shared_dir(spark))
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_session_settings_are_restored_after_failure(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "a.b": "c"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("a.b", None),
    ) == ("8", None)


def test_overlapping_session_settings_are_restored_on_last_exit(spark):
    first_context, second_context = (
        session_settings(spark, {"a.b": "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("a.b") == "on"
    assert spark.conf.get("a.b", None) is None
