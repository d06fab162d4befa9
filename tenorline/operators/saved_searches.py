"""Batch evaluation of any number of saved searches in two scans, without cross joining rows and searches.

The first scan finds the distinct values and matches them against the distinct clauses. The second gives
each row a match signature (``kind``): the clauses it matches and the lookback spans that cover it. Rows are
counted by signature and posts by signature set, and only these aggregates are joined to the searches.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tenorline.functions import search
from tenorline.functions.times import HOUR, TimeRange
from tenorline.operators.frames import mean, union_all
from tenorline.operators.joins import JoinSide, skew_join
from tenorline.operators.patterns import match_patterns
from tenorline.runtime import ScratchTables, bounded_tasks, save_table

DEFAULT_SPAN_HOURS = 24
# Above this many distinct spans, rows are grouped by age in hours instead of by span.
MAX_LISTED_SPANS = 64
_SUM_COLUMNS = ("hits", "total", "scored")


def evaluate_searches(tags: DataFrame, searches: DataFrame, now: datetime) -> DataFrame:
    """Return the hit count, distinct post count and mean sentiment for each saved search.

    Each search's time range starts ``span_hours`` before the start of the current hour and extends
    to the end of that hour.
    """
    end = TimeRange.relative(now, "1h").end
    clauses = JoinSide(
        _parse_clauses(searches),
        hours=F.max("hours"),
        any_value=collect_set(when(col("pattern") == "*", col("field"))),
    )
    rows = tags.filter(col("datetime") <= lit(end))
    lookback_hours = max(clauses.measures["hours"] or 0, 0)
    # Skip the lower bound if the lookback would go past the earliest representable year.
    if lookback_hours < (end.year - 2) * 365 * 24:
        rows = rows.filter(
            col("datetime") >= lit(end - timedelta(hours=lookback_hours))
        )

    age_hours = ceil(
        (unix_micros(lit(end)) - unix_micros("datetime")) / (HOUR * 1_000_000)
    )
    with bounded_tasks(rows):
        matched = _with_matched_clauses(rows, clauses).filter(col("matched") != "")
        signature_totals, signature_sets = _counted(
            matched.withColumn("age", _round_up_to_span(age_hours, clauses))
        )
        clause_totals = signature_totals.withColumn(
            "clause", explode(split("matched", ","))
        )
        totals_in_span = clauses.joined_to(clause_totals, ["clause"]).filter(
            col("age") <= col("hours")
        )
        search_totals = JoinSide(
            totals_in_span.select("kind", "search_id", *_SUM_COLUMNS).distinct(),
            keep=save_table,
        )
        set_members = signature_sets.select(
            "set_no", "posts", explode("kinds").alias("kind")
        )
        matched_sets = (
            search_totals.joined_to(set_members, ["kind"])
            .select("set_no", "search_id", "posts")
            .distinct()
        )
        post_counts = save_table(
            matched_sets.groupBy("search_id").agg(F.sum("posts").alias("posts"))
        )
    zero_totals = {"hits": lit(0), "posts": lit(0), "total": lit(0.0), "scored": lit(0)}
    default_rows = searches.select("search_id").withColumns(zero_totals)
    by_search = union_all([default_rows, search_totals.rows, post_counts]).groupBy(
        "search_id"
    )
    count_exprs = [F.sum(name).alias(name) for name in ("hits", "posts")]
    return by_search.agg(*count_exprs, mean("total", "scored").alias("mean_sentiment"))


def hits_per_pattern(tags: DataFrame, field: str, patterns: DataFrame) -> DataFrame:
    """Return the matching term count, hit count and mean sentiment of each distinct wildcard pattern on ``field``."""
    term_totals = tags.groupBy(col(field).alias("value")).agg(
        count("*").alias("hits"),
        F.sum("sentiment").alias("total"),
        count("sentiment").alias("scored"),
    )
    distinct_patterns = patterns.select("pattern").dropna().distinct()
    return (
        union_all([distinct_patterns, match_patterns(term_totals, distinct_patterns)])
        .groupBy("pattern")
        .agg(
            count("value").alias("terms"),
            coalesce(F.sum("hits"), lit(0)).alias("hits"),
            mean("total", "scored").alias("mean_sentiment"),
        )
    )


def _clause_key(field: Column, pattern: Column) -> Column:
    return F.hex(xxhash64(field, pattern))


def _parse_clauses(searches: DataFrame) -> DataFrame:
    """Parse each search into its valid clauses, mirroring ``search.parse_clauses``, with its lookback ``hours``."""
    hours = coalesce("span_hours", lit(DEFAULT_SPAN_HOURS)).cast("long") + 1
    exploded = searches.select(
        "search_id",
        hours.alias("hours"),
        explode(split("search_text", " OR ")).alias("text"),
    )
    parts = split(
        when(col("text") == search.MATCH_ALL, "tag:*").otherwise(col("text")), ":", 2
    )
    parsed = exploded.select(
        "search_id",
        "hours",
        get(parts, 0).alias("field"),
        get(parts, 1).alias("pattern"),
    )
    valid_clauses = parsed.filter(
        col("field").isin(*search.SEARCH_FIELDS) & col("pattern").isNotNull()
    )
    return valid_clauses.withColumn("clause", _clause_key(col("field"), col("pattern")))


def _with_matched_clauses(rows: DataFrame, clauses: JoinSide) -> DataFrame:
    """Add ``matched``, the comma-separated keys of the clauses that each row matches."""
    distinct_clauses = clauses.rows.select("field", "pattern", "clause").distinct()
    field_structs = array(
        *[
            struct(lit(name).alias("field"), col(name).alias("value"))
            for name in search.SEARCH_FIELDS
        ]
    )
    distinct_values = rows.select(inline(field_structs)).dropna().distinct()
    matches = match_patterns(
        distinct_values, distinct_clauses.filter(col("pattern") != "*"), ["field"]
    )
    clause_list = array_join(sort_array(collect_list("clause")), ",")
    index = JoinSide(matches.groupBy("field", "value").agg(clause_list.alias("keys")))

    clause_keys = []
    for name in search.SEARCH_FIELDS:
        lookup = (
            index.rows.filter(col("field") == name)
            .select("value", "keys")
            .toDF(name, f"{name}_keys")
        )
        rows = (
            rows.join(broadcast(lookup), name, "left")
            if index.is_small
            else skew_join(rows, lookup, [name], "left")
        )
        clause_keys.append(col(f"{name}_keys"))
        if name in clauses.measures["any_value"]:
            clause_keys.append(
                when(col(name).isNotNull(), _clause_key(lit(name), lit("*")))
            )
    return rows.withColumn("matched", concat_ws(",", *clause_keys))


def _round_up_to_span(age_hours: Column, clauses: JoinSide) -> Column:
    """Round an age up to the shortest span that covers it. This does not change any search result."""
    spans = [
        hours
        for hours, in clauses.rows.select("hours")
        .distinct()
        .limit(MAX_LISTED_SPANS + 1)
        .collect()
    ]
    if len(spans) > MAX_LISTED_SPANS:
        return age_hours
    return coalesce(
        *[when(age_hours <= hours, hours) for hours in sorted(spans)], age_hours
    )


def _counted(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``_SUM_COLUMNS`` totals per signature (``kind``) and the post count per signature set (``kinds``)."""
    signature = xxhash64("matched", "age")
    with ScratchTables(rows.sparkSession, "searches") as scratch:
        per_post = scratch.table(
            rows.groupBy("tweetid", "matched", "age").agg(
                count("*").alias("hits"),
                F.sum("sentiment").alias("total"),
                count("sentiment").alias("scored"),
            )
        )
        signature_totals = per_post.groupBy("matched", "age").agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
        )
        post_signatures = per_post.groupBy("tweetid").agg(
            sort_array(collect_list(signature)).alias("kinds")
        )
        signature_sets = post_signatures.groupBy("kinds").agg(count("*").alias("posts"))
        signature_sets = signature_sets.withColumn(
            "set_no", monotonically_increasing_id()
        )
        return save_table(signature_totals.withColumn("kind", signature)), save_table(
            signature_sets
        )
