"""Incremental views must match a full recompute, recover from mid-batch failures and be cheap to update."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc

from tenorline import schemas
from tenorline.functions import search
from tenorline.functions.times import TimeRange
from tenorline.operators import panels
from tenorline.plans import ingest, ingest_sql, live_sql
from tenorline.sources.store import Store
from tenorline.streaming import incremental
from tenorline.streaming.arrivals import ArrivalCounts
from tenorline.streaming.consumer import LineConsumer
from tenorline.streaming.ledger import BatchAuditLog
from tenorline.streaming.live_histogram import LiveHistogram
from tenorline.streaming.live_panels import LivePanels
from tests.samples import BAD_LINES, line, numbered, generate_tag_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_utc,
    bytes_in,
    records_read,
    records_shuffled,
    collect_sorted_rows,
    table,
    write_tables,
)

MIDNIGHT = parse_utc("2024-03-14")


def format_minute_offset(minutes):
    return (MIDNIGHT + timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")


def delivery(batch_id, received_minute, count=50):
    """Generate a batch of synthetic lines for 80 posts spanning five hours, so that most update an existing post."""
    rng = random.Random(batch_id)

    def make_line(post_id):
        words = " ".join(f"word{int(rng.paretovariate(0.6)) % 40}" for _ in range(4))
        location = f"town{rng.randrange(14)}"
        score = rng.choice([-1, -0.3, 0, 0.1, 0.8])
        return line(
            post_id,
            f"user{post_id % 5}",
            f"always {words}@@^^{score}",
            format_minute_offset(post_id * 15 // 4),
            location,
        )

    values = [make_line(rng.randrange(80)) for _ in range(count)] + [BAD_LINES[0][0]]
    return numbered(values, 1000 * batch_id, format_minute_offset(received_minute))


def make_lines_df(spark, rows):
    return table(spark, rows, schemas.SCORED_LINES)


def assert_matches_recompute(
    view, store, current_minute, span, search_text=search.MATCH_ALL
):
    time_range = TimeRange.relative(MIDNIGHT + timedelta(minutes=current_minute), span)
    hits_df = store.tags.read(time_range).filter(
        search.build_search_predicate(search_text)
    )
    assert_same_rows(
        collect_sorted_rows(view.read()),
        collect_sorted_rows(panels.build_all_panels(hits_df, time_range, gap=None)),
    )


@pytest.fixture
def recounts(monkeypatch):
    calls = []
    original_recompute = LivePanels._recounted
    monkeypatch.setattr(
        LivePanels,
        "_recounted",
        lambda view, now: calls.append(now) or original_recompute(view, now),
    )
    return calls


def test_panels_match_recompute_after_updates_window_shifts_and_restarts(
    spark, tmp_path, monkeypatch, recounts
):
    monkeypatch.setattr(incremental, "RESERVE", 2)
    for name, size in {
        "SERIES_POINTS": 25,
        "TAG_LIST_SIZE": 3,
        "FACET_SIZE": 2,
    }.items():
        monkeypatch.setattr(panels, name, size)
    store = Store(spark, str(tmp_path))
    search_text = "location:town1* OR tag:word*"
    for batch_id, (received_minute, count) in enumerate(
        [(130, 60), (150, 4), (185, 50), (100, 50), (250, 0)]
    ):
        view = LivePanels(store, "2h", search_text)
        consumer = LineConsumer(store, views=[view], compact_every=3)
        consumer.write_batch(
            make_lines_df(spark, delivery(batch_id, received_minute, count)), batch_id
        )
        assert_matches_recompute(
            view, store, max(received_minute, 185 * (batch_id > 2)), "2h", search_text
        )
    assert len(recounts) == 1


def test_tag_search_panels_match_recompute_without_shuffling_unmatched_tags(
    spark, tmp_path, recounts
):
    store = Store(spark, str(tmp_path))
    search_text = "tag:word1 OR tag:word2*"
    view = LivePanels(store, "2h", search_text)
    consumer = LineConsumer(store, views=[view])
    consumer.write_batch(make_lines_df(spark, delivery(0, 130)), 0)
    # A synthetic post with 10,000 tags that do not match the search.
    unmatched_line = line(
        99,
        "ann",
        " ".join(f"other{n}" for n in range(10_000)) + "@@^^1",
        format_minute_offset(150),
    )
    batch_df = make_lines_df(
        spark,
        delivery(1, 185) + numbered([unmatched_line], 5000, format_minute_offset(185)),
    )
    assert records_shuffled(spark, lambda: consumer.write_batch(batch_df, 1)) < 5000
    assert_matches_recompute(view, store, 185, "2h", search_text)
    assert len(recounts) == 1


def test_panels_are_recomputed_when_state_is_invalid(spark, tmp_path, recounts):
    store = Store(spark, str(tmp_path))
    view = LivePanels(store, "5y")
    consumer = LineConsumer(store, views=[view])
    for batch_id, score in enumerate(["1e30", "0.25"]):
        values = [
            line(1, "ann", f"words@@^^{score}", format_minute_offset(0)),
            line(2, "bob", "words@@^^0.5", format_minute_offset(-900_000)),
        ]
        consumer.write_batch(
            make_lines_df(
                spark, numbered(values, 10 * batch_id, format_minute_offset(5))
            ),
            batch_id,
        )
    assert collect_sorted_rows(
        view.read().filter("panel = 'mean_sentiment_by_tag'"), "sentiment"
    ) == [(0.375,)]
    store.tags.upsert(generate_tag_rows(spark, 0, 30))
    consumer.settle()
    assert_matches_recompute(view, store, 5, "5y")
    assert len(recounts) == 3


def test_running_totals_promote_slowly_growing_value_to_top_rank(
    spark, tmp_path, monkeypatch
):
    def make_deltas_df(**counts):
        rows = [
            (tag, 1.0, 1 if count > 0 else -1)
            for tag, count in counts.items()
            for _ in range(abs(count))
        ]
        return table(spark, rows, "tag string, sentiment float, sign int")

    monkeypatch.setattr(incremental, "RESERVE", 1)
    totals = incremental.RunningTotals(spark, str(tmp_path), {"tag": 1})
    top_tags = []
    log_lengths = []
    state = totals.start(make_deltas_df(first=9, second=5, climber=2))
    for deltas in (
        {"climber": 3},
        {"climber": 3},
        {"climber": 2},
        {"climber": -10, "first": -9},
    ):
        state = totals.update(state, make_deltas_df(**deltas))
        top_tags.append(
            tuple(
                totals.read(state).orderBy(desc("hits")).select("tag", "hits").first()
            )
        )
        log_lengths.append(len(state["parts"]))
    assert top_tags == [("first", 9), ("first", 9), ("climber", 10), ("second", 5)]
    assert log_lengths == [2, 3, 1, 1]


def test_records_read_per_batch_stay_flat_as_history_grows_tenfold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(panels, "SERIES_POINTS", 200)

    def measure_batch_reads(days):
        store = Store(spark, str(tmp_path), f"days{days}")
        store.tags.replace(
            generate_tag_rows(spark, -days * 8640, 1800, seconds_apart=10)
        )
        consumer = LineConsumer(
            store,
            views=[
                LivePanels(store, "30d"),
                LiveHistogram(store),
                BatchAuditLog(store),
            ],
        )
        consumer.write_batch(make_lines_df(spark, delivery(0, 300)), 0)
        return records_read(
            spark,
            lambda: consumer.write_batch(make_lines_df(spark, delivery(1, 310)), 1),
        )

    assert 0 < measure_batch_reads(20) <= 1.1 * measure_batch_reads(2)


class InjectedFailure(Exception):
    pass


def test_all_views_recover_from_failure_at_any_batch_stage(
    spark, tmp_path, monkeypatch
):
    def restart_consumer():
        store = Store(spark, str(tmp_path / "out"), "stopped")
        return LineConsumer(
            store, views=[LivePanels(store), LiveHistogram(store), BatchAuditLog(store)]
        )

    def inject_failure(*_, **__):
        raise InjectedFailure

    def make_partial_write_patch(consumer):
        original_upsert = consumer.store.tags.upsert
        return (
            consumer.store.tags,
            "upsert",
            lambda rows: inject_failure(original_upsert(rows.filter("tweetid < '4'"))),
        )

    patch_factories = [
        lambda consumer: (consumer, "write_tags", inject_failure),
        make_partial_write_patch,
        lambda consumer: (consumer.views[0].panels, "publish", inject_failure),
    ]
    batches = [delivery(batch_id, 200 + batch_id) for batch_id in range(3)]
    for batch_id, (rows, make_patch) in enumerate(zip(batches, patch_factories)):
        consumer = restart_consumer()
        monkeypatch.setattr(*make_patch(consumer))
        with pytest.raises(InjectedFailure):
            consumer.write_batch(make_lines_df(spark, rows), batch_id)
        consumer = restart_consumer()
        consumer.write_batch(make_lines_df(spark, rows), batch_id)
        audit_df = consumer.views[2].read().filter(col("batch_no") == batch_id)
        row_counts = [
            (name, spark.table(f"stopped_{name}").count())
            for name in ("sentences", "tags")
        ]
        assert collect_sorted_rows(audit_df, "table_name", "row_count") == row_counts

    data_dir = write_tables(
        tmp_path / "data", scored_lines=[row for rows in batches for row in rows]
    )
    three_batch_audit_sql = ingest_sql.LEDGER_ENTRIES.replace("(6 * ", "(3 * ")
    for view, statement in zip(
        consumer.views,
        (live_sql.LATEST_PANELS, live_sql.BUCKET_COUNTS, three_batch_audit_sql),
    ):
        assert assert_matches_sql(view.read(), statement, data_dir)


def test_histogram_counts_key_on_first_on_time_arrival_without_storing_keys(
    spark, tmp_path
):
    def send_batch(consumer, batch_id, received_minute):
        values = [
            line(post_id, "ann", "words@@^^1", format_minute_offset(0))
            for post_id in {0, batch_id}
        ]
        consumer.write_batch(
            make_lines_df(
                spark,
                numbered(values, 10 * batch_id, format_minute_offset(received_minute)),
            ),
            batch_id,
        )

    store, hits = Store(spark, str(tmp_path)), []
    values = [line(99, "ann", "before the view@@^^1", format_minute_offset(0))]
    LineConsumer(store).ingest(
        make_lines_df(spark, numbered(values, received=format_minute_offset(1)))
    )
    view = LiveHistogram(store)
    for batch_id, received_minute in enumerate([25 * 60 + 1, 25 * 60, 9000, 3]):
        send_batch(LineConsumer(store, views=[view]), batch_id, received_minute)
        hits.append(view.read().first().hits)
    assert hits == [2, 4, 4, 5] and store.tags.read().count() == 6
    stored_tables = {
        path.relative_to(store.path).parts[0]
        for path in Path(store.path).rglob("*.parquet")
    }
    assert stored_tables == {
        "sentences",
        "tags",
        "histogram",
    } and view.table.spec.key == ("bucket_start",)


def test_audit_log_skips_empty_batches_leaves_no_stale_files_and_is_idempotent(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", scored_lines=delivery(0, 200, count=2))
    output_dir = tmp_path / "out"
    for _ in range(2):
        audit_df = ingest.ingest_with_ledger(spark, data_dir, out=str(output_dir))
        assert {
            row[0]
            for row in assert_matches_sql(audit_df, ingest_sql.LEDGER_ENTRIES, data_dir)
        } == {0, 2, 4}
    tags = Store(spark, str(output_dir / "store")).tags
    assert tags.retired_folders() == []
    assert bytes_in(tags.path) < 1.1 * sum(
        map(bytes_in, tags.settled_folders().values())
    )


def test_arrivals_are_counted_exactly_once_after_batch_is_stored(
    spark, tmp_path, monkeypatch
):
    def inject_failure(posts):
        raise InterruptedError

    valid_line = line(
        1, "ann", "lovely weather@@^^0.5", format_minute_offset(0), "town"
    )
    store = Store(spark, str(tmp_path))
    lines_df = make_lines_df(
        spark,
        numbered([valid_line, BAD_LINES[0][0], valid_line], 0, format_minute_offset(1)),
    )
    failing_consumer = LineConsumer(store, views=[ArrivalCounts(store)])
    monkeypatch.setattr(failing_consumer, "write_tags", inject_failure)
    with pytest.raises(InterruptedError):
        failing_consumer.write_batch(lines_df, 0)
    view = ArrivalCounts(store)
    assert view.read().isEmpty()

    consumer = LineConsumer(store, views=[view])
    value_only_df = lines_df.select("value")
    for batch_id, batch_df in [
        (0, lines_df),
        (1, value_only_df),
        (1, value_only_df),
        (2, value_only_df),
    ]:
        consumer.write_batch(batch_df, batch_id)
        view.settle()
    counts_df = view.read().withColumn("batch_start", col("batch_start").isNull())
    assert collect_sorted_rows(counts_df) == [(False, 3, 1, 2, 4), (True, 6, 2, 4, 8)]
