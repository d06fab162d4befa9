"""Dashboard panel queries. Each takes the hits of a search, which are tag rows rather than posts."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    from_json,
    get,
    inline,
    lit,
    month,
    posexplode,
    sequence,
    struct,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from tenorline import schemas
from tenorline.functions.times import MINUTE, Span, TimeRange, from_utc_ntz, to_utc_ntz
from tenorline.operators.frames import conform_to_schema, union_all
from tenorline.operators.ranking import prefilter_top_k, top_k, top_per_group
from tenorline.runtime import ScratchTables, checkpoint

# Default sizes requested by the dashboard.
HISTOGRAM_INTERVAL = "10m"
FACET_SIZE = 10
TAG_LIST_SIZE = 20
PAGE_SIZE = 25
PAGES = 5
SERIES_POINTS = 100_000
EXPORT_SIZE = 10_000

# Together with the timestamp, these form a tag row's unique key, making every sort below deterministic.
TIE_BREAKERS = ("tag", "userid", "tweetid", "sentence_line")


def total_hits(hits: DataFrame) -> DataFrame:
    return hits.agg(F.count("*").alias("hits"))


def hits_per_search(tags: DataFrame, searches: Mapping[str, Column]) -> DataFrame:
    """Count the matching and non-matching rows for each named predicate in a single scan."""
    count_structs = [
        struct(
            lit(name).alias("search_text"),
            count_if(predicate).alias("hits"),
            (F.count("*") - count_if(predicate)).alias("misses"),
        )
        for name, predicate in searches.items()
    ]
    return tags.agg(array(*count_structs).alias("rows")).select(inline("rows"))


def hits_per_span(tags: DataFrame, now: datetime, spans: Sequence[str]) -> DataFrame:
    """Return the time range and row count for each time picker span, using a single scan."""
    periods = {span: TimeRange.relative(now, span) for span in spans}
    count_structs = [
        struct(
            lit(span).alias("span"),
            lit(period.start).alias("range_start"),
            lit(period.end).alias("range_end"),
            count_if(period.holds(col("datetime"))).alias("hits"),
        )
        for span, period in periods.items()
    ]
    tags_in_range = tags.filter(
        _covering_range(periods.values()).holds(col("datetime"))
    )
    return tags_in_range.agg(array(*count_structs).alias("rows")).select(inline("rows"))


def time_histogram(
    hits: DataFrame, period: TimeRange, gap: str | None = HISTOGRAM_INTERVAL
) -> DataFrame:
    """Count hits per bucket of ``period``, including empty buckets; ``gap=None`` targets 100 buckets.

    Buckets are half-open intervals aligned to the period's start, so a hit exactly at the period's
    end is not counted.
    """
    interval = period.auto_gap() if gap is None else Span.of(gap)
    return time_histograms(hits, {"": (period, interval)}).select(
        "bucket_start", "hits"
    )


def time_histograms(
    hits: DataFrame, layouts: Mapping[str, tuple[TimeRange, Span]]
) -> DataFrame:
    """Compute several histograms in one scan, returning ``span`` (layout name), ``gap``, ``bucket_start``, ``hits``."""
    time = col("datetime")
    layout_specs = list(layouts.values())
    bucket_numbers = [_bucket_number(time, period, gap) for period, gap in layout_specs]
    timestamp_counts = hits.filter(
        _covering_range(period for period, _ in layout_specs).holds(time)
    )
    if len(layout_specs) > 1:
        # Timestamps are whole seconds, so pre-aggregating avoids exploding every row once per layout.
        timestamp_counts = timestamp_counts.groupBy(time).agg(
            F.count("*").alias("hits")
        )
    else:
        timestamp_counts = timestamp_counts.withColumn("hits", lit(1))
    bucketed = timestamp_counts.select(
        posexplode(array(*bucket_numbers)).alias("layout", "bucket"), "hits"
    ).filter(col("bucket").isNotNull())
    buckets_per_layout = lit(
        [bucket_count(period, gap) for period, gap in layout_specs]
    )
    empty_buckets = (
        hits.sparkSession.range(1, numPartitions=1)
        .select(posexplode(buckets_per_layout).alias("layout", "size"))
        .filter(col("size") > 0)
        .select("layout", explode(sequence(lit(0), col("size") - 1)).alias("bucket"))
        .withColumn("hits", lit(0))
    )
    totals = (
        bucketed.unionByName(empty_buckets)
        .groupBy("layout", "bucket")
        .agg(F.sum("hits").alias("hits"))
    )
    layout_index = col("layout")
    bucket_starts = array(
        *[_bucket_start(col("bucket"), period, gap) for period, gap in layout_specs]
    )
    return totals.select(
        get(lit(list(layouts)), layout_index).alias("span"),
        get(lit([str(gap) for _, gap in layout_specs]), layout_index).alias("gap"),
        get(bucket_starts, layout_index).alias("bucket_start"),
        "hits",
    )


def terms_facet(
    hits: DataFrame, field: str, k: int = FACET_SIZE, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent non-null values of ``field``, breaking ties by ascending value."""
    counts = _value_counts(hits, field, exclude).filter(col(field).isNotNull())
    return top_k(counts, [desc("hits"), field], k)


def terms_facet_with_buckets(
    hits: DataFrame, field: str, k: int = FACET_SIZE, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return the terms facet plus a ``missing`` row for nulls and an ``other`` row for values outside the top ``k``."""
    value = col(field)
    counts = _value_counts(hits, field, exclude)
    top_values = terms_facet(hits, field, k, exclude)

    def sum_bucket(name: str, rank: int, condition: Column) -> Column:
        total = coalesce(F.sum(when(condition, col("hits"))), lit(0))
        return struct(
            lit(rank).alias("rank_no"), lit(name).alias("bucket"), total.alias("hits")
        )

    buckets = array(
        sum_bucket("missing", k + 1, value.isNull()),
        sum_bucket("other", k + 2, value.isNotNull()),
    )
    remainder = (
        counts.join(top_values, field, "left_anti")
        .agg(buckets.alias("rows"))
        .select(inline("rows"))
    )
    return union_all([top_values.withColumn("bucket", lit("value")), remainder]).select(
        "rank_no", "bucket", field, "hits"
    )


def tag_cloud(
    hits: DataFrame, k: int = TAG_LIST_SIZE, stop_words: Sequence[str] = ()
) -> DataFrame:
    return terms_facet(hits, "tag", k, stop_words)


def mean_sentiment_by_tag(hits: DataFrame, k: int = TAG_LIST_SIZE) -> DataFrame:
    """Return the ``k`` most frequent tags with their mean sentiment, both unrounded and rounded for display."""
    top_tags = top_k(_tag_means(hits), [desc("hits"), "tag"], k)
    return top_tags.withColumn(
        "shown_mean", floor(100 * col("mean_sentiment") + 0.5) / 100
    )


def top_and_bottom_tags(hits: DataFrame, k: int = TAG_LIST_SIZE) -> DataFrame:
    """Return the ``k`` ``highest`` and ``k`` ``lowest`` tags by mean sentiment, breaking ties by most hits."""
    means = _tag_means(hits).filter(col("mean_sentiment").isNotNull())
    return union_all(
        top_k(means, [order("mean_sentiment"), desc("hits"), "tag"], k).select(
            lit(direction).alias("direction"), "*"
        )
        for direction, order in (("highest", desc), ("lowest", asc))
    )


def result_order(
    sort_col: str = "datetime", descending: bool = True
) -> list[Column | str]:
    """Return the result table's sort order: ``sort_col``, then the remaining key columns."""
    tie_breakers = [name for name in ("datetime", *TIE_BREAKERS) if name != sort_col]
    return [desc(sort_col) if descending else asc(sort_col), *tie_breakers]


def result_pages(
    hits: DataFrame,
    num_pages: int = PAGES,
    size: int = PAGE_SIZE,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the first ``num_pages`` pages of hits with ``row_no`` and ``page_no``, newest first by default."""
    top_hits = top_k(hits, order or result_order(), num_pages * size, rank="row_no")
    page_no = floor((col("row_no") - 1) / size).cast("int").alias("page_no")
    return top_hits.select("row_no", page_no, *hits.columns)


def result_page(
    hits: DataFrame,
    page: int,
    size: int = PAGE_SIZE,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Return a single page by its zero-based page number."""
    return result_pages(hits, page + 1, size, order).filter(col("page_no") == page)


def top_field_values(
    hits: DataFrame, fields: Sequence[str], k: int = TAG_LIST_SIZE
) -> DataFrame:
    """Return each field's most frequent values, within the ``fetched`` pages and across ``all`` hits."""
    labels = [
        struct(lit(f).alias("field"), col(f).cast("string").alias("label"))
        for f in fields
    ]
    unpivoted = union_all(
        df.select(lit(scope).alias("scope"), inline(array(*labels)))
        for scope, df in (("all", hits), ("fetched", result_pages(hits)))
    )
    counts = (
        unpivoted.filter(col("label").isNotNull())
        .groupBy("scope", "field", "label")
        .agg(F.count("*").alias("hits"))
    )
    return top_per_group(counts, ["scope", "field"], [desc("hits"), "label"], k)


def value_series(hits: DataFrame, points: int = SERIES_POINTS) -> DataFrame:
    """Return the sentiment of the oldest ``points`` hits, one point per hit.

    A plain top-k would merge the oldest 100,000 rows of every partition in a single task. Counting
    hits per minute first gives a cutoff timestamp, so later rows are filtered out at the scan.
    """
    minute_counts = hits.groupBy(
        floor(unix_seconds("datetime") / MINUTE).alias("minute")
    ).count()
    running_totals = minute_counts.withColumn(
        "so_far", F.sum("count").over(Window.orderBy("minute"))
    )
    cutoff_row = (
        running_totals.filter(col("so_far") >= points).orderBy("minute").first()
    )
    if cutoff_row is None:
        return _build_sentiment_series(hits, points, 0)
    cutoff_time = datetime.fromtimestamp((cutoff_row.minute + 1) * MINUTE, UTC)
    return _build_sentiment_series(
        hits.filter(col("datetime") < lit(cutoff_time)), points, cutoff_row.so_far
    )


def build_all_panels(
    hits: DataFrame,
    period: TimeRange,
    gap: str | None = HISTOGRAM_INTERVAL,
    are_stored: bool = False,
) -> DataFrame:
    """Build all seven panels for the hits in ``period`` as one DataFrame, labeled by the ``panel`` column.

    A single pass computes the five aggregate panels and identifies the buckets containing the oldest
    and newest rows; the other two panels read only those buckets. If ``are_stored`` is true, the hits
    are read in place; otherwise they are materialized first.
    """
    interval = period.auto_gap() if gap is None else Span.of(gap)
    num_buckets = bucket_count(period, interval)
    with ScratchTables(hits.sparkSession, "panels") as scratch:
        hits = hits.filter(period.holds(col("datetime")))
        hits = hits if are_stored else scratch.table(hits)
        # Hits exactly at the period's end fall outside every bucket, so count them in a trailing overflow bucket.
        bucket = coalesce(
            _bucket_number(col("datetime"), period, interval), lit(num_buckets)
        )
        counts = scratch.table(
            hits.withColumn("bucket", bucket)
            .groupingSets(
                [["bucket"], ["location"], ["tag"]], "bucket", "location", "tag"
            )
            .agg(F.count("*").alias("hits"), avg("sentiment").alias("mean_sentiment"))
        )
        hits_by_bucket = dict(
            counts.select("bucket", "hits").filter(col("bucket").isNotNull()).collect()
        )
        sizes = [hits_by_bucket.get(number, 0) for number in range(num_buckets + 1)]

        def count_buckets_needed(limit: int, sizes: list[int]) -> int:
            return next(
                (
                    n
                    for n, total in enumerate(accumulate(sizes), start=1)
                    if total >= limit
                ),
                len(sizes),
            )

        n_head = count_buckets_needed(SERIES_POINTS, sizes)
        n_tail = count_buckets_needed(PAGES * PAGE_SIZE, sizes[::-1])
        oldest = hits.filter(
            col("datetime") < lit(interval.after(period.start, n_head))
        )
        newest = hits.filter(
            col("datetime")
            >= lit(min(interval.after(period.start, len(sizes) - n_tail), period.end))
        )
        series = _build_sentiment_series(oldest, SERIES_POINTS, sum(sizes[:n_head]))
        return checkpoint(
            assemble_panels(
                counts, sizes, series, result_pages(newest), period, interval
            )
        )


def assemble_panels(
    counts: DataFrame,
    sizes: list[int],
    series: DataFrame,
    pages: DataFrame,
    period: TimeRange,
    gap: Span,
) -> DataFrame:
    """Assemble the seven panels into one DataFrame from precomputed inputs.

    ``counts`` holds ``hits`` and ``mean_sentiment`` for at least the most frequent ``location`` and ``tag``
    values. ``sizes`` holds the hit count of each bucket, followed by the count exactly at the period's end.
    """
    one_row = counts.sparkSession.range(1, numPartitions=1)
    histogram = one_row.select(
        posexplode(from_json(lit(str(sizes[:-1])), "array<long>")).alias(
            "bucket", "hits"
        )
    )

    def get_top_values(field: str, k: int) -> DataFrame:
        return top_k(counts.filter(col(field).isNotNull()), [desc("hits"), field], k)

    # The tag cloud and the mean sentiment panel list the same tags, so they share one ranking.
    tag_panels = array(
        struct(
            lit("mean_sentiment_by_tag").alias("panel"),
            col("mean_sentiment").alias("sentiment"),
        ),
        struct(
            lit("tag_cloud").alias("panel"), lit(None).cast("double").alias("sentiment")
        ),
    )

    def panel(name: str) -> Column:
        return lit(name).alias("panel")

    def label(column: str) -> Column:
        return col(column).alias("label")

    panel_dfs = [
        one_row.select(
            panel("total_hits"), lit(1).alias("rank_no"), lit(sum(sizes)).alias("hits")
        ),
        histogram.select(
            panel("time_histogram"),
            (col("bucket") + 1).alias("rank_no"),
            _bucket_start(col("bucket"), period, gap).alias("datetime"),
            "hits",
        ),
        get_top_values("location", FACET_SIZE).select(
            panel("location_facet"), "rank_no", label("location"), "hits"
        ),
        series.select(
            panel("value_series"),
            col("point_no").alias("rank_no"),
            "datetime",
            "sentiment",
        ),
        get_top_values("tag", TAG_LIST_SIZE).select(
            inline(tag_panels), "rank_no", label("tag"), "hits"
        ),
        pages.select(
            panel("result_pages"),
            col("row_no").alias("rank_no"),
            label("tag"),
            "datetime",
            "sentiment",
        ),
    ]
    return union_all(conform_to_schema(df, schemas.PANELS) for df in panel_dfs)


def bucket_count(period: TimeRange, gap: Span) -> int:
    if not gap.months:
        return max(-((period.start - period.end) // timedelta(seconds=gap.seconds)), 0)
    count = 0
    while gap.after(period.start, count) < period.end:
        count += 1
    return count


def _build_sentiment_series(
    oldest_hits: DataFrame, points: int, count: int
) -> DataFrame:
    order = ["datetime", *TIE_BREAKERS]
    series = top_k(
        prefilter_top_k(oldest_hits, order, points, count),
        order,
        points,
        rank="point_no",
    )
    return series.select("point_no", "datetime", "sentiment")


def _value_counts(hits: DataFrame, field: str, exclude: Sequence[str]) -> DataFrame:
    if exclude:
        hits = hits.filter(col(field).isNull() | ~col(field).isin(list(exclude)))
    return hits.groupBy(field).agg(F.count("*").alias("hits"))


def _tag_means(hits: DataFrame) -> DataFrame:
    return hits.groupBy("tag").agg(
        F.count("*").alias("hits"), avg("sentiment").alias("mean_sentiment")
    )


def _covering_range(periods) -> TimeRange:
    periods = list(periods)
    return TimeRange(min(p.start for p in periods), max(p.end for p in periods))


def _bucket_number(time: Column, period: TimeRange, gap: Span) -> Column:
    """Return the index of the bucket containing ``time``, or null if it is out of range."""
    start = lit(period.start)
    if gap.months:
        start_ntz = to_utc_ntz(start)
        time_ntz = to_utc_ntz(time)
        months = (
            (year(time_ntz) - year(start_ntz)) * 12 + month(time_ntz) - month(start_ntz)
        )
        partial_month = (time_ntz < timestamp_add("MONTH", months, start_ntz)).cast(
            "int"
        )
        number = floor((months - partial_month) / gap.months)
    else:
        elapsed_micros = unix_micros(time) - unix_micros(start)
        number = call_function("div", elapsed_micros, lit(gap.seconds * 1_000_000))
    return when((time >= start) & (time < lit(period.end)), number.cast("int"))


def _bucket_start(number: Column, period: TimeRange, gap: Span) -> Column:
    start = lit(period.start)
    if gap.months:
        return from_utc_ntz(
            timestamp_add("MONTH", number * gap.months, to_utc_ntz(start))
        )
    return timestamp_micros(
        unix_micros(start) + number.cast("long") * gap.seconds * 1_000_000
    )
