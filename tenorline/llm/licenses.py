"""License notice detection using MinHash LSH over overlapping windows, with only built-in DataFrame functions.

Templates are grouped into size classes by length. The windows of a size class overlap by half and
are long enough that any of its templates, with 25% more words inserted, fits entirely in one window.
A window's set keeps only shingles that occur in a template of that size class, since no others can
contribute to containment. This also avoids computing a signature for nearly all text.

A window that contains a template has a Jaccard similarity with it of at least
``min_jaccard_similarity``. The band count is derived from that bound, so that the false negative
rate is at most the given probability. Candidates are then verified by exact shingle containment.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tenorline.llm.documents import select_unique_texts
from tenorline.llm.license_templates import NOTICES

SHINGLE_WORDS = 3
# The templates are broadcast, so their total length is capped.
MAX_TEMPLATE_CHARACTERS = 4 << 20

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_TEMPLATE_EXPANSION_FACTOR = 1.25


def min_jaccard_similarity(min_percent: int) -> float:
    """Return the minimum Jaccard similarity between a template and a window containing ``min_percent`` of it.

    The stride is the expanded template length rounded up to a power of two, and a window spans two strides.
    """
    containment = min_percent / 100
    return containment / (4 * _TEMPLATE_EXPANSION_FACTOR + 1 - containment)


def required_band_count(
    min_percent: int, rows_per_band: int, miss_probability: float
) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``miss_probability``."""
    return math.ceil(
        math.log(miss_probability)
        / math.log(1 - min_jaccard_similarity(min_percent) ** rows_per_band)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    min_percent: int = 80,
    rows_per_band: int = 1,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return each document's sorted ``licenses`` and the ``matches`` that support them.

    ``templates`` are (license, notice) pairs, where each notice has at least three words. Words are
    lowercased runs of letters and digits. A match holds the ``license``, the ``template`` index, the
    ``containment`` of that template's shingles (at least ``min_percent``), and the 0-based
    ``first_word`` and ``last_word``. Only a template's best match is kept, with ties going to the
    shortest span and then the earliest. Numbers in a template identify a version, so every shingle
    with a number must be present. A match is superseded by one that covers most of its words and
    either scores higher, or scores the same and ends later, as "version 3 or later" supersedes
    "version 3". Matches that tie on both are all kept.

    A null or empty text has no licenses. Texts are never truncated. Rows without an id are dropped,
    rows with the same id are deduplicated by keeping the maximum text, and other columns are
    ignored. Empty input returns an empty result.
    """
    if (
        not templates
        or sum(len(notice) for _, notice in templates) > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Give at least one template, and at most {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    texts = select_unique_texts(docs)
    template_sets = _build_template_shingles(docs.sparkSession, templates)
    bands = _band_keys(
        required_band_count(min_percent, rows_per_band, miss_probability), rows_per_band
    )

    vocabulary = template_sets.select(
        "stride", explode("shingles").alias("shingle"), size("shingles").alias("size")
    )
    vocabulary = vocabulary.groupBy("stride", "shingle").agg(
        F.min("size").alias("smallest")
    )
    hits = (
        _hash_shingles(texts, "doc_id")
        .drop("has_number")
        .join(broadcast(vocabulary), "shingle")
    )
    window_index = floor(col("place") / col("stride"))
    windows = (
        hits.withColumn("window", explode(array(window_index - 1, window_index)))
        .groupBy("doc_id", "stride", "window")
        .agg(
            collect_list(struct("shingle", "place")).alias("hits"),
            F.min("smallest").alias("smallest"),
        )
        .withColumn("shingles", array_distinct("hits.shingle"))
        .filter(100 * size("shingles") >= min_percent * col("smallest"))
    )

    lsh_index = template_sets.select("template", "stride", explode(bands).alias("band"))
    collisions = windows.withColumn("band", explode(bands)).join(
        broadcast(lsh_index), ["stride", "band"]
    )
    candidates = (
        collisions.select("doc_id", "template", "hits")
        .distinct()
        .join(broadcast(template_sets), "template")
    )

    intersection_size = size(array_intersect("shingles", "hits.shingle"))
    positions = transform(array_intersect("shingles", "hits.shingle"), _first_position)
    has_version = size(array_except("numbered", "hits.shingle")) == 0
    verified = candidates.filter(
        has_version & (100 * intersection_size >= min_percent * size("shingles"))
    ).select(
        "doc_id",
        "license",
        "template",
        (intersection_size / size("shingles")).alias("containment"),
        array_min(positions).alias("first_word"),
        (array_max(positions) + SHINGLE_WORDS - 1).alias("last_word"),
    )
    match = struct("license", "template", "containment", "first_word", "last_word")
    rank = struct(
        -col("containment"), col("last_word") - col("first_word"), "first_word"
    )
    best_matches = verified.groupBy("doc_id", "template").agg(
        min_by(match, rank).alias("match")
    )
    matches_by_doc = best_matches.groupBy("doc_id").agg(
        sort_array(collect_list("match")).alias("found")
    )
    matches = F.filter(
        "found",
        lambda current: ~exists("found", lambda other: _supersedes(other, current)),
    )
    result = (
        texts.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .withColumn("matches", coalesce(matches, array()))
    )
    return result.select(
        "doc_id", array_distinct("matches.license").alias("licenses"), "matches"
    )


def _hash_shingles(texts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per shingle of ``text``: its hash, starting word position (``place``) and ``has_number`` flag."""
    words = array_remove(split(lower("text"), _SEPARATOR_PATTERN), "")
    exploded = texts.select(*keys, words.alias("words")).select(
        "*", posexplode("words").alias("place", "word")
    )
    next_words = [
        get("words", col("place") + offset) for offset in range(1, SHINGLE_WORDS)
    ]
    shingle_starts = exploded.filter(col("place") + SHINGLE_WORDS <= size("words"))
    has_number = (
        concat_ws(" ", "word", *next_words).rlike(r"\b[0-9]+\b").alias("has_number")
    )
    return shingle_starts.select(
        *keys, "place", xxhash64("word", *next_words).alias("shingle"), has_number
    )


def _build_template_shingles(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template's distinct ``shingles``, those with a number (``numbered``), and its window ``stride``."""
    licenses, notices = (lit(list(column)) for column in zip(*templates))
    numbered = spark.range(1, numPartitions=1).select(
        posexplode(notices).alias("template", "text")
    )
    stride = F.pow(2, ceil(log2(_TEMPLATE_EXPANSION_FACTOR * count("*")))).cast("int")
    by_template = _hash_shingles(numbered, "template").groupBy("template")
    numbered = collect_set(when(col("has_number"), col("shingle"))).alias("numbered")
    template_sets = by_template.agg(
        collect_set("shingle").alias("shingles"), numbered, stride.alias("stride")
    )
    return template_sets.withColumn("license", licenses[col("template")])


def _band_keys(num_bands: int, rows_per_band: int) -> Column:
    """Return the LSH band keys for the MinHash signature of the ``shingles`` column."""

    def hash_band(band_id: Column) -> Column:
        def min_hash(row: int) -> Column:
            return array_min(
                transform(
                    "shingles", lambda shingle: xxhash64(shingle, band_id, lit(row))
                )
            )

        return xxhash64(band_id, *[min_hash(row) for row in range(rows_per_band)])

    return transform(sequence(lit(1), lit(num_bands)), hash_band)


def _first_position(shingle: Column) -> Column:
    return array_min(F.filter("hits", lambda hit: hit["shingle"] == shingle)["place"])


def _supersedes(other: Column, match: Column) -> Column:
    overlap = (
        least(match["last_word"], other["last_word"])
        - greatest(match["first_word"], other["first_word"])
        + 1
    )
    is_better = struct(other["containment"], other["last_word"]) > struct(
        match["containment"], match["last_word"]
    )
    return is_better & (2 * overlap > match["last_word"] - match["first_word"] + 1)
