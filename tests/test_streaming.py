"""Test multi-batch streams, with restarts and replays, against reference SQL over the full input."""

import json
import os
import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tenorline import schemas
from tenorline.operators.scoring import LexiconScorer
from tenorline.plans import feed, feed_sql, ingest, ingest_sql, live, live_sql
from tenorline.runtime import BATCH_BYTES, session_settings
from tenorline.sources.dataset import ParquetTable
from tenorline.sources.store import Store
from tenorline.streaming import line_views, tag_views
from tenorline.streaming.consumer import (
    FeedConsumer,
    LineConsumer,
    PostConsumer,
    stream_lines,
)
from tenorline.streaming.drill import ingest_with_injected_failure
from tenorline.streaming.live_histogram import LiveHistogram
from tenorline.streaming.producer import Producer
from tests.samples import (
    BAD_LINES,
    LEXICON,
    SIX_LINES,
    line,
    numbered,
    edge_case_tables,
    raw_post,
)
from tests.support import (
    assert_matches_sql,
    parse_utc,
    write_source_file,
    get_executed_plan,
    collect_sorted_rows,
    table,
    write_tables,
)

# Synthetic lines in three batches, received one day and then three days apart. They cover cross-batch
# duplicates, late arrivals, updates, a line that merges two bursts, and a far-future event time.
FUTURE_LINE = line(9, "cat", "future words@@^^0.5", "2018-09-01 00:00:00")
DELIVERIES = [
    numbered(
        [
            *SIX_LINES,
            FUTURE_LINE,
            line(1, "eve", "first burst@@^^1"),
            line(2, "eve", "second burst@@^^1", "2018-02-22 09:10:00"),
        ]
    ),
    numbered(
        [
            SIX_LINES[2],
            BAD_LINES[0][0],
            line(3, "eve", "bridge@@^^1", "2018-02-22 09:05:00"),
            line(
                102,
                "bob",
                "awful other words@@^^-0.5",
                "2018-02-22 09:12:00",
                "moved",
                mentions="eve",
            ),
            line(4, "dave", "just timely@@^^1", "2018-02-22 09:00:00"),
            line(5, "dave", "just too late@@^^1", "2018-02-22 08:59:59"),
        ],
        first=100,
        received="2018-02-23 10:00:00",
    ),
    numbered(
        [
            FUTURE_LINE,
            line(6, "dave", "fresh news@@^^1", "2018-02-26 09:00:00"),
            line(101, "alice", "again@@^^1", "2018-02-26 09:30:00"),
        ],
        first=200,
        received="2018-02-26 10:00:00",
    ),
]


class ConsumerWithView(LineConsumer):
    """A line consumer that maintains a single view and delegates read() to it."""

    def __init__(self, view, spark, out):
        store = Store(spark, out)
        super().__init__(store, views=[view(store)])
        self.read = self.views[0].read


def run_with_replays(make_job, source, batches):
    """Write each batch and process it with a new job. Force a replay of the second batch by deleting its commit."""
    for batch_id, rows in enumerate(batches):
        write_source_file(source.path, rows, source.schema)
        job = make_job()
        job.catch_up(source.stream())
        if batch_id == 1:
            for filename in (str(batch_id), f".{batch_id}.crc"):
                os.remove(os.path.join(job.progress_folder, "commits", filename))
            job = make_job()
            job.catch_up(source.stream())
    return job


@pytest.fixture
def line_source(spark, tmp_path):
    return ParquetTable(
        spark, str(tmp_path / "scored_lines.parquet"), schemas.SCORED_LINES
    )


@pytest.fixture
def scorer(spark):
    return LexiconScorer(table(spark, LEXICON, schemas.LEXICON))


@pytest.mark.parametrize(
    "view, statement",
    [
        (partial(ConsumerWithView, LiveHistogram), live_sql.BUCKET_COUNTS),
        (line_views.PostingBursts, live_sql.POSTING_BURSTS),
    ],
    ids=["histogram", "bursts"],
)
@pytest.mark.parametrize(
    "order", [(2, 1, 0), (3, 1, 2, 0)], ids=["newest_first", "after_a_future_arrival"]
)
def test_out_of_order_batches_do_not_drop_on_time_lines(
    spark, tmp_path, line_source, view, statement, order
):
    batches = [
        *DELIVERIES,
        numbered(
            [FUTURE_LINE, BAD_LINES[0][0]], first=300, received="2031-01-01 00:00:00"
        ),
    ]
    job = run_with_replays(
        lambda: view(spark, str(tmp_path / "out")),
        line_source,
        [batches[n] for n in order],
    )
    assert assert_matches_sql(job.read(), statement, str(tmp_path))


@pytest.mark.parametrize(
    "job, statement",
    [
        (ingest.ingest_lines_to_tags, ingest_sql.LINE_TAG_ROWS),
        (live.live_histogram, live_sql.BUCKET_COUNTS),
    ],
)
def test_backlog_is_processed_in_bounded_batches(
    spark, tmp_path, line_source, job, statement
):
    for rows in reversed(DELIVERIES):
        write_source_file(line_source.path, rows, schemas.SCORED_LINES)
    with session_settings(spark, {BATCH_BYTES: "1"}):
        assert assert_matches_sql(
            job(spark, str(tmp_path), out=str(tmp_path / "out")),
            statement,
            str(tmp_path),
        )
    assert sorted(path.name for path in (tmp_path / "out").rglob("commits/[0-9]")) == [
        "0",
        "1",
        "2",
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_lines_to_tags,
        ingest.upsert_tags,
        feed.backfill_sentences_from_posts,
    ],
)
def test_store_reads_without_shuffle_after_completed_run(spark, tmp_path, job):
    result_df = job(spark, write_tables(tmp_path, **edge_case_tables()))
    assert result_df.count() and "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "job",
    [ingest.ingest_lines_to_tags, ingest.ingest_bare_lines, live.live_tag_sentiment],
)
def test_missing_source_raises_file_not_found(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize("job", [live.live_tag_sentiment, live.approx_frequent_tags])
def test_tag_views_reject_store_as_source(spark, tmp_path, job):
    with pytest.raises(ValueError, match="store"):
        job(spark, Store(spark, str(tmp_path)).create().path)


def test_bare_lines_upsert_in_batch_order_and_keep_duplicate_rejects(spark, tmp_path):
    malformed_line = BAD_LINES[0][0]
    batches = [
        [
            line(1, "ann", "zesty words@@^^1", location="old"),
            malformed_line,
            malformed_line,
        ],
        [
            line(1, "ann", "other words@@^^-1", location="new"),
            malformed_line,
            line(2, "bob", "plain@@^^0"),
        ],
    ]
    source = ParquetTable(
        spark, str(tmp_path / "in"), schemas.struct(value=schemas.STRING)
    )
    store = Store(spark, str(tmp_path / "out"))
    consumer = run_with_replays(
        lambda: LineConsumer(store),
        source,
        [[(value,) for value in rows] for rows in batches],
    )
    assert collect_sorted_rows(
        store.sentences.read(), "tweet_id", "location", "sentence"
    ) == [("1", "new", "other words"), ("2", "uk", "plain")]
    assert collect_sorted_rows(store.tags.read(), "tag", "sentiment") == [
        ("other", -1.0),
        ("words", -1.0),
        ("zesty", 1.0),
    ]
    assert (
        collect_sorted_rows(consumer.bare_rejects.read_all(), "value", "reason")
        == [(malformed_line, "field_count")] * 3
    )


def test_bare_lines_yield_same_keys_and_tag_counts_as_numbered_lines(spark, data_dir):
    key_columns = ", ".join(schemas.SENTENCE_KEY)
    statement = f"""
        SELECT {key_columns}, count(tag) AS tag_rows FROM ({ingest_sql.LINE_SENTENCE_ROWS})
        LEFT JOIN (SELECT *, userid AS user_id, tweetid AS tweet_id FROM ({ingest_sql.LINE_TAG_ROWS})) USING ({key_columns})
        GROUP BY ALL"""
    assert assert_matches_sql(
        ingest.ingest_bare_lines(spark, data_dir).select(
            *schemas.SENTENCE_KEY, "tag_rows"
        ),
        statement,
        data_dir,
    )


def test_deleted_posts_are_removed_and_never_reinserted(spark, tmp_path, scorer):
    # Synthetic messages; the last delete notice has a non-integer id, so it matches no post.
    def make_post(post_id, screen_name="ann", day=14):
        return json.dumps(
            {
                "id": post_id,
                "text": "good news",
                "created_at": f"2024-03-{day}T09:00:00Z",
                "user": {"screen_name": screen_name},
            }
        )

    def make_delete(post_id):
        return json.dumps({"delete": {"status": {"id": post_id}}})

    batches = [
        [
            make_post(1),
            make_post(1, "bob", 12),
            make_post(2),
            make_post(3),
            make_delete(4),
            '{"id": 7, "cut',
        ],
        [
            make_delete(1),
            make_delete(1),
            make_post(4),
            make_post(5),
            make_delete(5),
            '{"id": 7, "cut',
        ],
        [make_post(1, "eve", 15), make_delete(3), make_delete(9), make_delete("2")],
    ]
    source = ParquetTable(
        spark, str(tmp_path / "feed_messages.parquet"), schemas.FEED_MESSAGES
    )
    store = Store(spark, str(tmp_path / "out"))
    consumer = run_with_replays(
        lambda: FeedConsumer(store, scorer),
        source,
        [numbered(rows) for rows in batches],
    )
    assert collect_sorted_rows(store.sentences.read_written(), "tweet_id") == [("2",)]
    assert collect_sorted_rows(store.tags.read_written(), "tweetid") == [("2",)] * 2
    assert collect_sorted_rows(
        consumer.notices.read().groupBy("tweet_id").sum("notices")
    ) == [("1", 2), ("3", 1), ("4", 1), ("5", 1), ("9", 1)]
    assert (
        collect_sorted_rows(consumer.corrupt.read_all(), "body")
        == [('{"id": 7, "cut',)] * 2
    )


def test_changing_search_does_not_reingest(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **edge_case_tables())
    out = str(tmp_path / "out")
    live.live_search_panels(spark, data_dir, "tag:orbrin", "15m", out=out)
    assert assert_matches_sql(
        live.live_search_panels(spark, data_dir, out=out),
        live_sql.SEARCHED_PANELS,
        data_dir,
    )
    assert [path.name for path in Path(out).rglob("commits/[0-9]")] == ["0"]


def test_consumer_is_idempotent_across_replays_and_compaction(
    spark, tmp_path, line_source
):
    store = Store(spark, str(tmp_path / "out"))
    run_with_replays(
        lambda: LineConsumer(store, compact_every=2), line_source, DELIVERIES
    )
    assert_matches_sql(
        store.sentences.read(), ingest_sql.LINE_SENTENCE_ROWS, str(tmp_path)
    )
    assert_matches_sql(store.tags.read(), ingest_sql.LINE_TAG_ROWS, str(tmp_path))
    assert collect_sorted_rows(store.quarantine.read(), "line_no", "reason") == [
        (101, "field_count")
    ]


def test_ingest_recovers_from_injected_failure_between_writes(spark, tmp_path):
    lines = [line(n, f"user{n % 3}", f"word{n} here@@^^0.5") for n in range(40)] + [
        v for v, _ in BAD_LINES
    ]
    data_dir = write_tables(tmp_path / "data", scored_lines=numbered(lines))
    store = Store(spark, str(tmp_path / "out"))
    assert ingest_with_injected_failure(
        store, spark.read.parquet(f"{data_dir}/scored_lines.parquet")
    )
    assert_matches_sql(store.sentences.read(), ingest_sql.LINE_SENTENCE_ROWS, data_dir)
    assert_matches_sql(store.tags.read(), ingest_sql.LINE_TAG_ROWS, data_dir)
    assert store.quarantine.read().count() == len(BAD_LINES)

    # Only the failed batch's sentences were written twice; the committed batch was not reprocessed.
    snapshot_dir = "settled/snapshot=0000000000"
    pending_glob = "pending/*"
    rows_written = {
        name: sum(
            spark.read.parquet(f"{store.path}/{name}/{subpath}").count()
            for subpath in (snapshot_dir, pending_glob)
        )
        for name in ("sentences", "tags")
    }
    assert 40 < rows_written["sentences"] < 65 and rows_written["tags"] == 80


def test_empty_writes_are_skipped(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    LineConsumer(store).ingest(
        table(
            spark, numbered([line(1, "a", "neutral words@@^^0")]), schemas.SCORED_LINES
        )
    )
    assert {
        path.relative_to(store.path).parts[0]
        for path in Path(store.path).rglob("_SUCCESS")
    } == {"sentences"}


def test_histogram_does_not_use_state_store(spark, tmp_path, line_source):
    for day in range(6):
        timestamp = (parse_utc("2018-02-01 09:00") + timedelta(days=2 * day)).strftime(
            "%Y-%m-%d %H:%M:%S"
        )
        write_source_file(
            line_source.path,
            numbered([line(day, "a", "words@@^^1", timestamp)], day, timestamp),
            schemas.SCORED_LINES,
        )
    view = ConsumerWithView(LiveHistogram, spark, str(tmp_path / "out"))
    view.catch_up(line_source.stream(files_per_batch=1))
    assert view.read().count() == 6
    assert not Path(view.progress_folder, "state").exists()


def test_raw_post_ingest_is_independent_of_arrival_order(spark, tmp_path, scorer):
    posts = edge_case_tables()["raw_posts"]
    data_dir = write_tables(
        tmp_path / "data", raw_posts=posts, polarity_lexicon=LEXICON
    )
    source = ParquetTable(spark, str(tmp_path / "in"), schemas.RAW_POSTS)
    store = Store(spark, str(tmp_path / "out"))
    run_with_replays(
        lambda: PostConsumer(store, scorer),
        source,
        [posts[2::3], posts[1::3], posts[::3]],
    )
    assert_matches_sql(store.tags.read(), feed_sql.POST_TAG_ROWS, data_dir)
    assert_matches_sql(store.sentences.read(), feed_sql.POST_SENTENCE_ROWS, data_dir)


def test_producer_delivers_to_consumer_exactly_once_and_in_order(
    spark, tmp_path, scorer
):
    edits = [
        raw_post(1, "good deal", location=f"town {99 - n}", delay=n) for n in range(30)
    ]
    random.Random(1).shuffle(edits)
    batches = [
        [raw_post(2, "off topic"), raw_post(3, "deal", lang="de")],
        [*edits, raw_post(4, "deal", location="two\nlines")],
        [raw_post(5, "Bad DEAL")] * 2,
    ]
    source = ParquetTable(spark, str(tmp_path / "in"), schemas.RAW_POSTS)
    terms_df = table(spark, [("deal",)], "term string")
    producer = run_with_replays(
        lambda: Producer(
            spark, str(tmp_path / "out"), scorer, terms=terms_df, languages=["EN"]
        ),
        source,
        batches,
    )
    assert producer.lines.read_all().count() == 32
    assert collect_sorted_rows(producer.set_aside.read_all(), "tweet_id") == [("4",)]

    store = Store(spark, str(tmp_path / "store"))
    LineConsumer(store).catch_up(stream_lines(spark, producer.lines.path, "text"))
    assert collect_sorted_rows(store.sentences.read(), "tweet_id", "location") == [
        ("1", "town 70"),
        ("5", "none"),
    ]


@pytest.mark.parametrize("selection", [{"mode": "terms"}, {"mode": "all"}])
def test_producer_rejects_invalid_selection(spark, tmp_path, scorer, selection):
    with pytest.raises(ValueError):
        Producer(spark, str(tmp_path), scorer, **selection)


def test_sliding_windows_include_arbitrarily_late_rows(spark, tmp_path):
    rows = sorted(
        edge_case_tables()["stored_tags"], key=lambda row: row[3], reverse=True
    )
    source = ParquetTable(spark, str(tmp_path / "stored_tags.parquet"), schemas.TAGS)
    view = run_with_replays(
        lambda: tag_views.SlidingSentiment(
            spark, str(tmp_path / "out"), ["zelvara", "orbrin"]
        ),
        source,
        [rows[:12], rows[12::2], rows[13::2]],
    )
    assert assert_matches_sql(view.read(), live_sql.SLIDING_SENTIMENT, str(tmp_path))


def test_frequent_tags_stay_within_error_bounds_with_few_counters(spark, tmp_path):
    # "steady" is infrequent per batch relative to its total, and "early" must not be evicted by later batches.
    batches = [
        ["early"] * 300 + ["steady"] * 100 + [f"a{n}" for n in range(600)],
        ["steady"] * 100 + [f"b{n % 7}" for n in range(900)],
        ["steady"] * 100 + [f"c{n % 45}" for n in range(900)],
    ]
    source = ParquetTable(
        spark, str(tmp_path / "in"), schemas.struct(tag=schemas.STRING)
    )
    view = run_with_replays(
        lambda: tag_views.FrequentTags(spark, str(tmp_path / "out"), counters=40),
        source,
        [[(tag,) for tag in batch] for batch in batches],
    )
    frequent_tags = view.read(share=0.1).collect()
    assert {row.tag for row in frequent_tags} == {"early", "steady"}
    assert all(
        row.total_rows == 3000 and 300 - 3000 / 41 <= row.est_hits <= 300
        for row in frequent_tags
    )
    assert view.summaries.read().filter(col("tag").isNotNull()).count() <= 40
