"""Materialized views over a stream of scored lines. Each exposes its current state through ``read``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lag, lit, unix_seconds

from tenorline import schemas
from tenorline.functions.text import is_handle
from tenorline.functions.times import MINUTE, floor_time
from tenorline.operators import graph, users
from tenorline.operators.frames import union_all
from tenorline.operators.lines import get_valid_posts, parse_lines
from tenorline.operators.ranking import top_k
from tenorline.runtime import (
    ScratchTables,
    cached,
    run_concurrently,
    ensure_parallelism,
)
from tenorline.sources.graph_store import GraphStore
from tenorline.sources.keyed import KeyedTable
from tenorline.sources.snapshots import Snapshots
from tenorline.sources.table_spec import TableSpec
from tenorline.streaming.job import (
    COMPACT_EVERY,
    RETAINED_SNAPSHOTS,
    StreamingJob,
    TableView,
)
from tenorline.streaming.live_histogram import MAX_LATENESS

# The graph is partitioned by label rather than by day, so compact it only once it has grown by this fraction.
GRAPH_GROWTH = 0.25


def filter_on_time_posts(
    lines: DataFrame, max_lateness: timedelta = MAX_LATENESS
) -> DataFrame:
    """Return valid posts that arrived within ``max_lateness``, based only on each line's own arrival time."""
    return get_valid_posts(parse_lines(lines)).filter(
        col("datetime") >= col("received_at") - lit(max_lateness)
    )


class PostingBursts(TableView):
    """Sessionizes each user's posts into bursts, with at most ``gap_seconds`` between consecutive posts.

    Posts are counted per user in time slots as wide as the gap. All posts in a slot belong to the same
    burst, so ``read`` only has to merge slots, with at most one row per user and slot regardless of
    post volume. A late line that bridges two bursts simply adds to its slot.

    Each post is counted once regardless of arrival order or redelivery, which a watermark cannot
    guarantee. A deduplication table records the batch in which each post was first seen. Each batch looks
    up its posts there and writes counts for the new ones; a replay finds the same new posts and
    overwrites the same rows.
    """

    _SEEN = TableSpec(
        schemas.struct(
            datetime=schemas.TIMESTAMP,
            user_id=schemas.STRING,
            tweet_id=schemas.STRING,
            batch=schemas.LONG,
        ),
        key=("datetime", "user_id", "tweet_id"),
        precedence=("batch",),
        partition="day",
        time="datetime",
        probe="tweet_id",
    )
    SPEC = TableSpec(
        schemas.struct(
            userid=schemas.STRING,
            slot=schemas.TIMESTAMP,
            batch=schemas.LONG,
            first=schemas.TIMESTAMP,
            last=schemas.TIMESTAMP,
            postings=schemas.LONG,
        ),
        key=("userid", "slot", "batch"),
        precedence=("postings", "first", "last"),
        partition="day",
        time="slot",
    )

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 5 * MINUTE):
        super().__init__(spark, folder)
        self._gap = gap_seconds
        self.seen = KeyedTable(spark, f"{folder}/seen", self._SEEN)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_cols = {"batch": lit(batch_id)}
        with ScratchTables(self.spark, "batch") as scratch:
            changes = self.seen.changes(
                filter_on_time_posts(ensure_parallelism(batch_df)).withColumns(
                    batch_cols
                ),
                scratch,
            )
            new_posts = changes.filter(
                coalesce("before.batch", "after.batch") == batch_id
            )
            run_concurrently(
                self.spark,
                lambda: self.seen.upsert(new_posts.withColumns(batch_cols)),
                lambda: self.table.upsert(
                    self._per_slot(new_posts).withColumns(batch_cols)
                ),
            )
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.settle()

    def settle(self) -> None:
        run_concurrently(self.spark, self.table.compact, self.seen.compact)

    def _per_slot(self, posts: DataFrame) -> DataFrame:
        slot = floor_time(col("datetime"), max(self._gap, 1)).alias("slot")
        return posts.groupBy(col("user_id").alias("userid"), slot).agg(
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
            count("*").alias("postings"),
        )

    def read(self, min_postings: int = 2) -> DataFrame:
        user_window = Window.partitionBy("userid").orderBy("slot")
        idle_seconds = unix_seconds("first") - unix_seconds(
            lag("last").over(user_window)
        )
        is_new_burst = coalesce(idle_seconds > self._gap, lit(True)).cast("int")
        return (
            self.table.read()
            .groupBy("userid", "slot")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("postings").alias("postings"),
            )
            .withColumn("opens", is_new_burst)
            .withColumn("burst", F.sum("opens").over(user_window))
            .groupBy("userid", "burst")
            .agg(
                F.min("first").alias("burst_start"),
                F.max("last").alias("burst_end"),
                F.sum("postings").alias("postings"),
            )
            .filter(col("postings") >= min_postings)
            .drop("burst")
        )


class LiveRanking(StreamingJob):
    """Ranks users by distinct post count. Post IDs stay in state because duplicates can arrive at any time.

    Counts only increase, so the new top ``k`` must come from the previous top ``k`` and the users
    updated by the batch. No other users are read.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = users.RANKING_SIZE):
        super().__init__(spark, f"{folder}/progress")
        self._k = k
        schema = schemas.struct(
            rank_no=schemas.INT, userid=schemas.STRING, posts=schemas.LONG
        )
        self.rankings = Snapshots(
            spark, f"{folder}/ranking", schema, keep=RETAINED_SNAPSHOTS
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            get_valid_posts(parse_lines(source))
            .filter(is_handle(col("user_id")))
            .select(col("user_id").alias("userid"), "tweet_id")
            .dropDuplicates()
            .groupBy("userid")
            .agg(count("*").alias("posts"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.unionByName(self.read().drop("rank_no"))
        counts = candidates.groupBy("userid").agg(F.max("posts").alias("posts"))
        # Republish a replayed batch rather than skipping it: its state is committed only if it runs.
        self.rankings.publish(top_k(counts, [desc("posts"), "userid"], self._k))

    def read(self) -> DataFrame:
        return self.rankings.read()


class LiveGraph(StreamingJob):
    """A stateless job that upserts each batch's users, posts and the edges between them into a stored graph.

    Each edge records the arrival times at which it was first and last seen.
    """

    def __init__(self, graph_store: GraphStore, compact_every: int = COMPACT_EVERY):
        super().__init__(graph_store.spark, f"{graph_store.path}/progress")
        self.graph = graph_store
        self._compact_every = compact_every

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = [
            "user_id",
            "tweet_id",
            "datetime",
            "reply_to",
            "mentions",
            "received_at",
        ]
        parsed = parse_lines(ensure_parallelism(batch_df)).filter(
            col("reason").isNull()
        )
        with cached(parsed.select(columns)) as posts:
            vertices = [
                graph.stub_user_vertices(users.explode_user_roles(posts)),
                graph.tweet_vertices(posts),
            ]
            edges = (
                graph.post_edges(posts, "received_at")
                .groupBy("label", "src", "dst")
                .agg(
                    F.min("received_at").alias("first_seen"),
                    F.max("received_at").alias("last_seen"),
                )
            )
            self.graph.upsert(union_all(vertices), edges)
        if (batch_id + 1) % self._compact_every == 0:
            self.settle()

    def settle(self) -> None:
        self.graph.compact(GRAPH_GROWTH)

    def read(self) -> DataFrame:
        return self.graph.edges(*graph.POST_EDGE_LABELS).select(
            "label", "src", "dst", "first_seen", "last_seen"
        )
