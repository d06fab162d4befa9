"""Dashboard jobs that search the tag table and build panels from the hits.

Jobs that take ``now`` and ``span`` cover the dashboard's relative time range, inclusive of both bounds.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, format_string, lit, when

from tenorline.functions import search
from tenorline.functions.line_format import MISSING_LOCATION
from tenorline.functions.text import normalize_location
from tenorline.functions.times import PICKER_SPANS, TimeRange
from tenorline.operators import panels
from tenorline.operators.frames import union_all
from tenorline.operators.paging import fetch_page
from tenorline.operators.saved_searches import evaluate_searches, hits_per_pattern
from tenorline.plans.defaults import (
    LAST_STORED,
    LOCATION,
    NOW,
    SPAN,
    WATCHED_SEARCH,
    WATCHED_TAGS,
)
from tenorline.runtime import run_concurrently, new_scratch_path
from tenorline.sources.dataset import Dataset
from tenorline.sources.exports import export_json
from tenorline.sources.store import Store
from tenorline.streaming.consumer import LineConsumer


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    search_text: str = WATCHED_SEARCH,
    now: datetime = NOW,
    span: str = SPAN,
) -> DataFrame:
    """Build all seven panels for a search and time range."""
    period = TimeRange.relative(now, span)
    hits = (
        Dataset(spark, data_dir, namespace)
        .tags.read(period)
        .filter(search.build_search_predicate(search_text))
    )
    return panels.build_all_panels(hits, period, gap=None, are_stored=True)


def total_hits(
    spark: SparkSession, data_dir: str, now: datetime = NOW, span: str = SPAN
) -> DataFrame:
    """Return the time range and its tag row count."""
    period = TimeRange.relative(now, span)
    return panels.total_hits(_hits(spark, data_dir, now, span)).select(
        lit(period.start).alias("range_start"),
        lit(period.end).alias("range_end"),
        "hits",
    )


def time_histogram(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    span: str = SPAN,
    gap: str = panels.HISTOGRAM_INTERVAL,
) -> DataFrame:
    """Count tag rows per time bucket (ten minutes by default), including empty buckets."""
    return panels.time_histogram(
        _hits(spark, data_dir, now, span), TimeRange.relative(now, span), gap
    )


def location_facet(
    spark: SparkSession, data_dir: str, now: datetime = NOW, span: str = SPAN
) -> DataFrame:
    """Return the ten most frequent locations."""
    return panels.terms_facet(_hits(spark, data_dir, now, span), "location")


def facet_with_buckets(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    span: str = SPAN,
    exclude: Sequence[str] = (MISSING_LOCATION, ""),
) -> DataFrame:
    """Return the ten most frequent locations not in ``exclude``, followed by buckets for null and other values."""
    return panels.terms_facet_with_buckets(
        _hits(spark, data_dir, now, span), "location", exclude=exclude
    )


def value_series(
    spark: SparkSession, data_dir: str, now: datetime = NOW, span: str = SPAN
) -> DataFrame:
    """Return raw sentiment points for plotting, oldest first, up to the panel's limit of 100,000."""
    return panels.value_series(_hits(spark, data_dir, now, span))


def mean_sentiment_by_tag(
    spark: SparkSession, data_dir: str, now: datetime = NOW, span: str = SPAN
) -> DataFrame:
    """Return the mean sentiment of each of the 20 most frequent tags."""
    return panels.mean_sentiment_by_tag(_hits(spark, data_dir, now, span))


def tags_by_mean_sentiment(
    spark: SparkSession, data_dir: str, now: datetime = NOW, span: str = SPAN
) -> DataFrame:
    """Return the 20 most positive and the 20 most negative tags."""
    return panels.top_and_bottom_tags(_hits(spark, data_dir, now, span))


def tag_cloud(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    span: str = SPAN,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    """Return the 20 most frequent tags."""
    return panels.tag_cloud(_hits(spark, data_dir, now, span), stop_words=stop_words)


def result_pages(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    span: str = SPAN,
    out: str | None = None,
) -> DataFrame:
    """Return the latest hits as five pages of 25, and export them in order as JSON with all columns."""
    export = export_json(
        panels.result_pages(_hits(spark, data_dir, now, span)),
        out or new_scratch_path(spark, "pages"),
    )
    return export.read().select(
        "row_no", "page_no", "datetime", "location", "sentiment", "tag", "userid"
    )


def result_page(
    spark: SparkSession,
    data_dir: str,
    page: int = 1,
    sort: str = "sentiment",
    descending: bool = True,
    now: datetime = NOW,
    span: str = SPAN,
) -> DataFrame:
    """Return one page of hits ordered by the ``sort`` column. Page numbers are zero-based."""
    order = panels.result_order(sort, descending)
    return panels.result_page(_hits(spark, data_dir, now, span), page, order=order)


def scroll_search_results(
    spark: SparkSession,
    data_dir: str,
    search_text: str = "tag:orbrin",
    now: datetime = LAST_STORED,
    span: str = SPAN,
    page_size: int = 0,
    out: str | None = None,
) -> DataFrame:
    """Fetch all search hits using cursor pagination, backfilling the scored lines after the first page.

    No hit is duplicated or skipped. By default, ``page_size`` splits the initial hits into about five pages.
    """
    dataset = Dataset(spark, data_dir)
    period = TimeRange.relative(now, span)
    store = Store(spark, out or new_scratch_path(spark, "store")).load_once(
        None, dataset.tags.read()
    )
    if not page_size:
        hit_count = (
            store.tags.read(period)
            .filter(search.build_search_predicate(search_text))
            .count()
        )
        page_size = max(math.ceil(hit_count / panels.PAGES), panels.PAGE_SIZE)
    pages = [fetch_page(store.tags, search_text, period, page_size)]
    LineConsumer(store).backfill(dataset.scored_lines.read())
    while cursor := pages[-1].next_cursor:
        pages.append(fetch_page(store.tags, search_text, period, page_size, cursor))
    results = union_all(
        page.rows.withColumn("page_no", lit(page_no))
        for page_no, page in enumerate(pages)
    )
    return results.select("row_no", "page_no", *store.tags.spec.columns)


def export_facets(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    span: str = SPAN,
    out: str | None = None,
) -> DataFrame:
    """Export location counts and mean sentiment per tag as JSON (up to 10,000 values each) and read them back."""
    hits, out = _hits(spark, data_dir, now, span), out or new_scratch_path(
        spark, "facets"
    )
    facets = {
        "location": panels.terms_facet(hits, "location", panels.EXPORT_SIZE),
        "tag": panels.mean_sentiment_by_tag(hits, panels.EXPORT_SIZE).drop(
            "shown_mean"
        ),
    }

    def export_facet(name: str) -> DataFrame:
        export = export_json(
            facets[name].withColumnRenamed(name, "label"), f"{out}/{name}"
        )
        return export.read().select(lit(name).alias("facet"), "*")

    return union_all(
        run_concurrently(
            spark, *[lambda name=name: export_facet(name) for name in facets]
        )
    )


def top_field_values(
    spark: SparkSession, data_dir: str, now: datetime = NOW, span: str = SPAN
) -> DataFrame:
    """Return the most frequent tags, locations and users, both within the fetched pages and across all hits."""
    return panels.top_field_values(
        _hits(spark, data_dir, now, span), search.SEARCH_FIELDS
    )


def search_term(
    spark: SparkSession, data_dir: str, field: str = "location", value: str = LOCATION
) -> DataFrame:
    """Return tag rows across all dates where ``field`` exactly matches ``value``."""
    return Dataset(spark, data_dir).tags.read().filter(search.term(field, value))


def search_any(
    spark: SparkSession,
    data_dir: str,
    field: str = "tag",
    values: Sequence[str] = WATCHED_TAGS,
    now: datetime = NOW,
    span: str = SPAN,
) -> DataFrame:
    """Return tag rows in the time range where ``field`` equals any of ``values``."""
    return _hits(spark, data_dir, now, span).filter(
        search.match_any_term(field, values)
    )


def search_wildcard(
    spark: SparkSession,
    data_dir: str,
    field: str = "tag",
    patterns: Sequence[str] = ("*zelvara*", "*%", "a_b*"),
) -> DataFrame:
    """Return tag rows across all dates that match a wildcard pattern, once per matching pattern."""
    predicates = {
        pattern: search.match_wildcard(field, pattern) for pattern in patterns
    }
    matched_patterns = array(
        *[when(predicate, pattern) for pattern, predicate in predicates.items()]
    )
    hits = (
        Dataset(spark, data_dir).tags.read().filter(search.any_of(predicates.values()))
    )
    return hits.select(explode(matched_patterns).alias("pattern"), "*").filter(
        col("pattern").isNotNull()
    )


def search_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the free-text locations for every name in the gazetteer at once, each as ``location:*name*``."""
    dataset = Dataset(spark, data_dir)
    name = normalize_location(col("place_name"))
    patterns = (
        dataset.place_names.read()
        .filter(name != "")
        .select(format_string("*%s*", name).alias("pattern"))
    )
    return hits_per_pattern(dataset.tags.read(), "location", patterns)


def search_exists(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("tag", "location", "sentiment"),
) -> DataFrame:
    """Count the tag rows that have a value in each field, along with the match-all total."""
    searches = {search.MATCH_ALL: search.exists()} | {
        f"{field}:*": search.exists(field) for field in fields
    }
    return panels.hits_per_search(Dataset(spark, data_dir).tags.read(), searches)


def time_range_hits(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the time range and tag row count for each time picker span."""
    return panels.hits_per_span(Dataset(spark, data_dir).tags.read(), now, PICKER_SPANS)


def histogram_auto_gap(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build a histogram for each time picker span, choosing an interval that gives about 100 buckets."""
    periods = {span: TimeRange.relative(now, span) for span in PICKER_SPANS}
    histogram_specs = {
        span: (period, period.auto_gap()) for span, period in periods.items()
    }
    return panels.time_histograms(Dataset(spark, data_dir).tags.read(), histogram_specs)


def run_saved_searches(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute hits, posts and mean sentiment for each saved search over its own time span."""
    dataset = Dataset(spark, data_dir)
    return evaluate_searches(dataset.tags.read(), dataset.saved_searches.read(), now)


def _hits(spark: SparkSession, data_dir: str, now: datetime, span: str) -> DataFrame:
    return Dataset(spark, data_dir).tags.read(TimeRange.relative(now, span))
