"""Jobs for the live views. Each processes all available stream input and returns the view's state.

Rerunning a job with the same ``out`` resumes from where it stopped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenorline.plans.defaults import LOCATION, SPAN, TAG, WATCHED_SEARCH, WATCHED_TAGS
from tenorline.runtime import new_scratch_path
from tenorline.sources.buckets import sized_for
from tenorline.sources.dataset import Dataset
from tenorline.sources.graph_store import GraphStore
from tenorline.sources.store import DEFAULT_NAMESPACE, Store
from tenorline.streaming.consumer import LineConsumer
from tenorline.streaming.line_views import LiveGraph, LiveRanking, PostingBursts
from tenorline.streaming.live_histogram import LiveHistogram
from tenorline.streaming.live_panels import LivePanels
from tenorline.streaming.replay import replay_in_batches
from tenorline.streaming.tag_views import FrequentTags, SlidingSentiment


def live_panels(
    spark: SparkSession, data_dir: str, span: str = SPAN, out: str | None = None
) -> DataFrame:
    """Compute all seven dashboard panels over a rolling time range that advances as lines arrive."""
    store = Store(spark, out or new_scratch_path(spark, "store"))
    view = LivePanels(store, span)
    LineConsumer(store, views=[view]).catch_up(
        Dataset(spark, data_dir).scored_lines.stream()
    )
    return view.read()


def live_search_panels(
    spark: SparkSession,
    data_dir: str,
    search_text: str = f"tag:*{TAG}* OR location:{LOCATION}",
    span: str = "7d",
    namespace: str = DEFAULT_NAMESPACE,
    out: str | None = None,
) -> DataFrame:
    """Compute the seven panels for a search over stored tags and incoming lines, with buckets sized to ``span``."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, out or new_scratch_path(spark, "store"), namespace)
    view = LivePanels(store.load_once(None, dataset.tags.read()), span, search_text)
    LineConsumer(store, views=[view]).catch_up(dataset.scored_lines.stream())
    return view.read()


def replay_live_panels(
    spark: SparkSession,
    data_dir: str,
    batches: int = 4,
    search_text: str = WATCHED_SEARCH,
    span: str = SPAN,
    out: str | None = None,
) -> DataFrame:
    """Replay the lines on top of the stored tags in equal batches and return a panel snapshot per batch."""
    dataset = Dataset(spark, data_dir)
    out = out or new_scratch_path(spark, "replay")
    tags = dataset.tags.read()
    scored_lines = dataset.scored_lines.read()
    with sized_for(tags, scored_lines):
        store = Store(spark, f"{out}/store").load_once(None, tags)
        view = LivePanels(store, span, search_text, keep=None)
        replay_in_batches(
            LineConsumer(store, views=[view]), scored_lines, f"{out}/landing", batches
        )
    return view.history()


def live_histogram(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count tag rows per ten-minute window, dropping duplicates and lines more than 25 hours late."""
    store = Store(spark, out or new_scratch_path(spark, "store"), keep_retired=1)
    view = LiveHistogram(store)
    LineConsumer(store, views=[view]).catch_up(
        Dataset(spark, data_dir).scored_lines.stream()
    )
    return view.read()


def live_most_active_users(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the top ten users in the stream by distinct post count."""
    view = LiveRanking(spark, out or new_scratch_path(spark, "ranking"))
    view.catch_up(Dataset(spark, data_dir).scored_lines.stream())
    return view.read()


def live_graph_edges(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the graph edges between users and posts, with their first and last arrival times."""
    view = LiveGraph(GraphStore(spark, out or new_scratch_path(spark, "graphs")))
    view.catch_up(Dataset(spark, data_dir).scored_lines.stream())
    return view.read()


def live_posting_bursts(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: int = 300,
    min_postings: int = 2,
    out: str | None = None,
) -> DataFrame:
    """Sessionize each user's posts to detect bursts of activity, which can skew the dashboard."""
    view = PostingBursts(spark, out or new_scratch_path(spark, "bursts"), gap_seconds)
    view.catch_up(Dataset(spark, data_dir).scored_lines.stream())
    return view.read(min_postings)


def live_tag_sentiment(
    spark: SparkSession,
    data_dir: str,
    watched: Sequence[str] = WATCHED_TAGS,
    out: str | None = None,
) -> DataFrame:
    """Aggregate sentiment for the watched tags over a one-hour window that slides every ten minutes."""
    view = SlidingSentiment(spark, out or new_scratch_path(spark, "mood"), watched)
    view.catch_up(Dataset(spark, data_dir).tag_stream())
    return view.read()


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, share: float = 0.002, out: str | None = None
) -> DataFrame:
    """Estimate which tags account for at least ``share`` of the stream's rows, using a fixed-size sketch."""
    view = FrequentTags(
        spark, out or new_scratch_path(spark, "frequent"), counters=round(4 / share)
    )
    view.catch_up(Dataset(spark, data_dir).tag_stream())
    return view.read(share)
