"""Bulk wildcard matching that uses n-gram blocking to avoid a cross join of patterns and values.

A value that matches a pattern contains every n-gram of the pattern's literal segments. Each pattern
is therefore joined to the values on its most selective n-gram, and only those candidates are checked
against the full pattern. Start and end markers count as characters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    format_string,
    least,
    like,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
)

from tenorline.functions import search
from tenorline.operators.joins import JoinSide
from tenorline.runtime import checkpoint

GRAM_LENGTH = 3

_START, _END = "\x02", "\x03"


def match_patterns(
    values: DataFrame, patterns: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join ``values`` to ``patterns`` where the entire ``value`` matches the ``pattern``.

    ``*`` matches any sequence of characters. ``on`` lists extra equi-join keys; the inputs must share no
    other columns. Nulls never match. ``values`` is read once and should be deduplicated.
    """
    values = checkpoint(values)
    has_wildcard = col("pattern").contains("*")
    exact_matches = values.join(
        patterns.filter(~has_wildcard).withColumn("value", col("pattern")),
        [*on, "value"],
    )
    candidate_pairs = candidates(values, patterns.filter(has_wildcard), on)
    return candidate_pairs.filter(
        like("value", search.to_like_pattern(col("pattern")))
    ).unionByName(exact_matches)


def candidates(
    values: DataFrame, patterns: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each pattern to the values containing its rarest n-gram, a superset of its matches.

    A pattern without ``GRAM_LENGTH`` consecutive literal characters falls back to its longest literal segments.
    """
    join_keys = [*on, "_gram"]
    segments = split(_add_boundary_markers("pattern"), r"\*")
    gram_length = least(
        array_max(transform(segments, lambda segment: F.length(segment))),
        lit(GRAM_LENGTH),
    )
    segment_grams = array_distinct(
        flatten(transform(segments, lambda segment: _grams(segment, gram_length)))
    )
    pattern_grams = (
        patterns.select(*on, "pattern")
        .distinct()
        .withColumn("_gram", explode(segment_grams))
    )
    gram_keys = JoinSide(
        pattern_grams.select(join_keys).distinct(),
        lengths=collect_set(F.length("_gram")),
    )

    grams = [
        _grams(_add_boundary_markers("value"), lit(n))
        for n in gram_keys.measures["lengths"] or [GRAM_LENGTH]
    ]
    value_grams = values.withColumn("_gram", explode(array_distinct(concat(*grams))))
    counts = (
        gram_keys.joined_to(value_grams.select(join_keys), join_keys, "left_semi")
        .groupBy(join_keys)
        .count()
    )
    gram_freq = struct(coalesce("count", lit(0)).alias("_holders"), "_gram")
    rarest = (
        pattern_grams.join(counts, join_keys, "left")
        .groupBy(*on, "pattern")
        .agg(F.min(gram_freq).alias("_rarest"))
    )
    keyed_patterns = patterns.join(rarest, [*on, "pattern"]).select(
        *patterns.columns, "_rarest.*"
    )
    candidate_pairs = JoinSide(keyed_patterns.filter(col("_holders") > 0)).joined_to(
        value_grams, join_keys
    )
    return candidate_pairs.drop("_gram", "_holders")


def _add_boundary_markers(column: str) -> Column:
    return concat(lit(_START), col(column), lit(_END))


def _grams(text: Column, length: Column) -> Column:
    return regexp_extract_all(text, format_string("(?s)(?=(.{%d})).", length), 1)
