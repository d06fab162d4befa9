"""Exact and near-duplicate line removal, with only built-in DataFrame functions.

Implements the exact set-similarity join of Xiao et al., "Efficient similarity joins for near duplicate
detection" (2008). With all words in one global order, rarest first, two similar lines must share a
word in their prefixes. Lines are joined on those words, and a pair is verified only if it passes the
length, positional and bitmap filters.

Each text is tokenized and hashed once; word frequencies and prefixes come from the stored hashes.
One earlier match is enough to mark a line as a duplicate, so duplicate groups are never expanded into
all pairs. Identical sets are found by aggregation, and lines that share a frequent prefix word are
first compared only with their most representative line, the leader. The prefix join then searches
only for matches of the lines not yet marked as duplicates.
"""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tenorline.llm.documents import deduplicate_by_id, sanitize_text
from tenorline.operators.frames import with_columns_evaluated_once
from tenorline.operators.joins import JoinSide, skew_join
from tenorline.runtime import ScratchTables, save_table, session_settings

# Words are counted by hash bucket. The frequency table uses one byte per bucket and is sent to every task.
MAX_BUCKETS = 1 << 20
_BUCKETS_PER_DOCUMENT = 16
_BUCKETS_PER_ROW = 1024
_LEVELS_PER_DOUBLING = 3
# Sets the log2 capacity of an aggregate's fast hash map. Additional keys fall back to a slower map.
_FAST_MAP_BITS_CONFIG_KEY = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
# Hashes gain nothing from dictionary encoding or statistics, and Parquet's legacy list format is cheaper per element.
_PLAIN_LIST_PARQUET_OPTIONS = {
    "spark.sql.parquet.writeLegacyFormat": "true",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.compression.codec.zstd.level": "1",
}
# When more than this many similarly sized lines share a prefix word, they are first compared with a leader.
GATHERING = 128
# A word in more than this many lines is a hot key. Any other word yields at most this many pairs per line.
CROWDED = 2048
# Bitmaps for this many words per line are computed in generated code, one block at a time; a lambda handles the rest.
_UNROLLED_WORDS = 160
_WORDS_PER_BLOCK = 8

_OTHER_WHITESPACE = "\t\v\f\r"
_LINE_KEY = ["doc_id", "line_no"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line_no"]
_WORD_SET_COLUMNS = ["fingerprint", "size", "all_bits", "high_bits"]
_SKETCH_COLUMNS = [*_LINE_KEY, "size", "all_bits", "high_bits"]
_POSTING_COLUMNS = [*_SKETCH_COLUMNS, "rest"]


def dedup_lines(
    docs: DataFrame, min_percent: int = 80, removed_column: str | None = None
) -> DataFrame:
    """Remove lines of ``docs`` that match an earlier line, preserving the order and formatting of the rest.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by position. Each line is lowercased and
    split on ASCII whitespace into a set of words. Two lines match if their Jaccard similarity is at
    least ``min_percent`` (inclusive). A line is removed if any earlier line matches it, including one
    in the same document or one that is itself removed. ``removed_column`` names a column to add or
    overwrite with the number of removed lines.

    Lines without words are kept. Null and empty texts are unchanged, and a text whose lines are all
    removed becomes empty. Texts and lines are never truncated. Rows without an id are dropped, and
    rows with the same id are deduplicated by keeping the maximum text. Other columns pass through
    unchanged. Empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs)
    duplicates = find_duplicate_lines(
        docs.select("doc_id", sanitize_text().alias("text")), min_percent
    )
    rows = _group_line_numbers(duplicates).joined_to(
        docs.select("doc_id", struct("*").alias("row")), ["doc_id"], "left"
    )
    lines = when(col("numbers").isNotNull(), split("row.text", "\n"))
    rows = rows.select("row", _parse_line_numbers().alias("gone"), lines.alias("lines"))
    retained_line_numbers = array_except(sequence(lit(0), F.size("lines") - 1), "gone")
    text = array_join(
        transform(retained_line_numbers, lambda line_no: col("lines")[line_no]), "\n"
    )
    row = col("row").withField(
        "text", when(col("gone").isNull(), col("row.text")).otherwise(text)
    )
    if removed_column:
        row = row.withField(
            removed_column, coalesce(array_size("gone"), lit(0)).cast("long")
        )
    return rows.select(row.alias("row")).select("row.*")


def find_duplicate_lines(texts: DataFrame, min_percent: int = 80) -> DataFrame:
    """Return the ``doc_id`` and 0-based ``line_no`` of every line that matches an earlier one.

    ``texts`` must have one row per ``doc_id`` and no nulls.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("The similarity must be from 1 to 100 percent")
    with ScratchTables(texts.sparkSession, "line-dedup") as scratch:
        lines = _build_line_sketches(texts, min_percent, scratch)
        unique_lines = lines.filter(~col("is_copy"))
        leader_matches = _verify_candidates(
            _filter_candidates(_join_leaders(unique_lines), min_percent),
            texts,
            min_percent,
            scratch,
        )
        flagged = JoinSide(leader_matches.withColumn("settled", lit(True))).joined_to(
            unique_lines, _LINE_KEY, "left"
        )
        prefix_matches = _verify_candidates(
            _filter_candidates(_prefix_join(flagged, min_percent), min_percent),
            texts,
            min_percent,
            scratch,
        )
        return save_table(
            lines.filter("is_copy")
            .select(*_LINE_KEY)
            .union(leader_matches)
            .union(prefix_matches)
        )


def _group_line_numbers(lines: DataFrame) -> JoinSide:
    """Collect each document's line ``numbers`` into a string, so that their size is measured before any broadcast."""
    return JoinSide(
        lines.groupBy("doc_id").agg(
            array_join(collect_set("line_no"), ",").alias("numbers")
        )
    )


def _parse_line_numbers() -> Column:
    return split("numbers", ",").cast("array<int>")


def _normalize_text(text: Column) -> Column:
    """Lowercase and replace ASCII whitespace except newlines with spaces, to avoid a much slower regex split."""
    replaced = text
    for character in _OTHER_WHITESPACE:
        replaced = replace(replaced, lit(character), lit(" "))
    # Checking for a character is much faster than replacing it, even when it is absent.
    has_other_whitespace = reduce(
        or_, (text.contains(character) for character in _OTHER_WHITESPACE)
    )
    return lower(when(has_other_whitespace, replaced).otherwise(text))


def _words(line: Column) -> Column:
    """Split a normalized, non-blank line into words. Only the few lines with repeated spaces need the regex."""
    return split(
        trim(
            when(line.contains("  "), regexp_replace(line, " +", " ")).otherwise(line)
        ),
        " ",
    )


def _explode_normalized_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id",
        posexplode(split(_normalize_text(col("text")), "\n")).alias("line_no", "line"),
    )


def _build_line_sketches(
    texts: DataFrame, min_percent: int, scratch: ScratchTables
) -> DataFrame:
    """Materialize each non-blank line's size and bitmap, plus its ``prefix`` unless it is an exact duplicate."""
    spark = texts.sparkSession
    buckets = min(
        1 << (texts.count() * _BUCKETS_PER_DOCUMENT).bit_length(), MAX_BUCKETS
    )
    with session_settings(spark, _PLAIN_LIST_PARQUET_OPTIONS):
        word_sets = scratch.table(_build_word_sets(texts))
    with session_settings(
        spark, {_FAST_MAP_BITS_CONFIG_KEY: str(max(buckets.bit_length() - 1, 16))}
    ):
        frequency_table = scratch.table(_build_frequency_table(word_sets, buckets))
    with session_settings(spark, _PLAIN_LIST_PARQUET_OPTIONS):
        lines = scratch.table(
            _with_prefixes(
                _flag_exact_duplicates(word_sets), frequency_table, buckets, min_percent
            )
        )
    scratch.release(word_sets)
    return lines


def _build_word_sets(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's distinct word ``hashes``, with their count, fingerprint and 128-bit bitmap."""
    hashes = array_distinct(transform(_words(col("line")), lambda word: xxhash64(word)))
    word_sets = (
        _explode_normalized_lines(texts)
        .filter(trim("line") != "")
        .select(*_LINE_KEY, hashes.alias("hashes"))
    )
    return _with_xor_aggregates(
        word_sets,
        fingerprint="{hash}",
        all_bits="shiftleft(1L, int({hash} >>> 58))",
        high_bits="shiftleft({hash} & 1, int({hash} >>> 58))",
    ).withColumn("size", F.size("hashes"))


def _with_xor_aggregates(word_sets: DataFrame, **terms: str) -> DataFrame:
    """Add one column per SQL template in ``terms``: the XOR of its values for each ``{hash}`` in ``hashes``.

    Spark interprets a lambda for every element, so the loop over the first hashes is unrolled.
    Each block is a separate step, which keeps its generated method short enough to be JIT-compiled.
    """
    word_sets = word_sets.withColumns(dict.fromkeys(terms, lit(0).cast("long")))
    for start in range(0, _UNROLLED_WORDS, _WORDS_PER_BLOCK):
        block = [
            f"get(hashes, {index})" for index in range(start, start + _WORDS_PER_BLOCK)
        ]
        xors = {
            name: " ^ ".join(
                f"coalesce({terms[name].format(hash=word)}, 0L)" for word in block
            )
            for name in terms
        }
        word_sets = with_columns_evaluated_once(
            word_sets,
            **{
                name: expr(f"{name} ^ if(size(hashes) > {start}, {xor}, 0L)")
                for name, xor in xors.items()
            },
        )

    def fold_remaining_hashes(name: str) -> Column:
        tail_sql = f"slice(hashes, {_UNROLLED_WORDS + 1}, size(hashes))"
        aggregate_sql = f"aggregate({tail_sql}, {name}, (bits, word) -> bits ^ {terms[name].format(hash='word')})"
        return expr(f"if(size(hashes) > {_UNROLLED_WORDS}, {aggregate_sql}, {name})")

    return word_sets.withColumns({name: fold_remaining_hashes(name) for name in terms})


def _build_frequency_table(word_sets: DataFrame, buckets: int) -> DataFrame:
    """Return one row with a ``levels`` array: the log-scaled word count of each hash bucket across all word sets."""
    words = word_sets.select(explode_outer("hashes").alias("word"))
    # Aggregate before the union, which would break whole-stage codegen and copy a row for every word.
    observed_counts = words.groupBy(
        col("word").bitwiseAND(buckets - 1).alias("bucket")
    ).count()
    all_buckets = word_sets.sparkSession.range(buckets).select(col("id"), lit(0))
    counts = (
        observed_counts.union(all_buckets)
        .groupBy("bucket")
        .agg(F.sum("count").alias("count"))
    )
    level = least(
        ceil(_LEVELS_PER_DOUBLING * log2(greatest("count", lit(1)))), lit(127)
    )
    entries = sort_array(collect_list(shiftleft("bucket", 8) + level))
    chunks = counts.groupBy(floor(col("bucket") / _BUCKETS_PER_ROW).alias("row")).agg(
        transform(entries, lambda entry: entry.bitwiseAND(127).cast("byte")).alias(
            "levels"
        )
    )
    return chunks.agg(
        flatten(sort_array(collect_list(struct("row", "levels")))["levels"]).alias(
            "levels"
        )
    )


def _flag_exact_duplicates(word_sets: DataFrame) -> DataFrame:
    """Set ``is_copy`` on lines with the same word set as an earlier line, and null out their ``hashes``."""
    # A single numeric key, unlike a struct, lets Spark aggregate without sorting.
    order_key = col("doc_id").cast("decimal(19,0)") * (1 << 31) + col("line_no")
    groups = word_sets.groupBy(*_WORD_SET_COLUMNS).agg(
        F.min(order_key).alias("first"), F.count("*").alias("copies")
    )
    joined = JoinSide(groups.filter(col("copies") > 1)).joined_to(
        word_sets, _WORD_SET_COLUMNS, "left", size="copies"
    )
    is_duplicate = when(col("first").isNull(), False).otherwise(
        col("first") != order_key
    )
    flagged = joined.withColumns(
        {"is_copy": is_duplicate, "hashes": when(~is_duplicate, col("hashes"))}
    )
    return flagged.fillna(1, ["copies"]).drop("fingerprint", "first")


def _with_prefixes(
    word_sets: DataFrame, frequency_table: DataFrame, buckets: int, min_percent: int
) -> DataFrame:
    """Replace each line's ``hashes`` with a ``prefix`` of its rarest tokens.

    A token packs a word's frequency level into the bits above its hash, so sorting puts the rarest words first.
    """

    def encode_token(word_hash: Column) -> Column:
        level = col("levels")[
            word_hash.bitwiseAND(lit(buckets - 1).cast("long")).cast("int")
        ]
        # Arrays with non-nullable elements use a primitive sort, which is several times faster.
        return coalesce(
            shiftleft(level.cast("long"), 56).bitwiseOR(
                shiftrightunsigned(word_hash, 8)
            ),
            lit(0),
        )

    prefix_length = (
        floor(col("size").cast("long") * (100 - min_percent) / 100).cast("int") + 1
    )
    prefix = F.slice(sort_array(transform("hashes", encode_token)), 1, "length")
    # A lambda cannot contain a subquery, but the optimizer inlines one from a column that is used only once.
    # The generator acts as a barrier against earlier projections, which could prevent that inlining.
    prepared = with_columns_evaluated_once(word_sets, length=prefix_length).withColumn(
        "levels", frequency_table.scalar()
    )
    return prepared.select(*word_sets.drop("hashes").columns, prefix.alias("prefix"))


def _min_frequent_token(count: int) -> Column:
    """Return the token threshold for words that occur in more than ``count`` lines."""
    return lit((math.floor(_LEVELS_PER_DOUBLING * math.log2(count)) + 1) << 56).cast(
        "long"
    )


def _join_leaders(lines: DataFrame) -> DataFrame:
    """Join each line to the leader of every large (prefix token, size class) group it belongs to.

    Edits introduce rare words and make a line unique, so the leader is the line whose rarest word is
    the most frequent. Ties go to the line with the most exact duplicates.
    """
    annotated = lines.withColumns(
        {"rarity": -shiftright(col("prefix")[0], 56), "size_class": floor(log2("size"))}
    )
    postings = annotated.select(
        *_SKETCH_COLUMNS,
        "rarity",
        "copies",
        "size_class",
        explode("prefix").alias("token"),
    )
    # Skip infrequent words: a word cannot occur in more prefixes than lines.
    postings = postings.filter(col("token") >= _min_frequent_token(GATHERING))
    key = ["token", "size_class"]
    rank = struct("rarity", -col("copies"), *_SKETCH_COLUMNS)
    large_groups = JoinSide(
        postings.groupBy(key)
        .agg(F.count("*").alias("lines"))
        .filter(col("lines") > GATHERING)
    )
    grouped = large_groups.joined_to(postings, key, size="lines").groupBy(*key, "lines")
    leader_columns = [
        col("leader")[name].alias(f"earlier_{name}") for name in _SKETCH_COLUMNS
    ]
    leaders = JoinSide(
        grouped.agg(F.min(rank).alias("leader")).select(*key, "lines", *leader_columns)
    )
    return leaders.joined_to(postings.select(*key, *_SKETCH_COLUMNS), key, size="lines")


def _prefix_join(lines: DataFrame, min_percent: int) -> DataFrame:
    """Pair each line not flagged as ``settled`` with lines that share a prefix word and pass the positional filter.

    ``rest`` counts a line's words from the shared word onward, which bounds the overlap if that word
    is the first they share. It is negated for known duplicates (``settled``), which are only needed as
    the earlier line of a pair. For hot keys, known duplicates are filtered from the later side of the
    join, and Spark splits the other side if it is too large.
    """
    exploded = lines.select(
        *_SKETCH_COLUMNS, "settled", posexplode("prefix").alias("place", "token")
    )
    suffix_length = col("size") - col("place")
    postings = exploded.select(
        "token",
        *_SKETCH_COLUMNS,
        when(col("settled"), -suffix_length).otherwise(suffix_length).alias("rest"),
    )
    is_hot_key = col("token") >= _min_frequent_token(CROWDED)
    hot_postings = postings.filter(is_hot_key)
    hot_pairs = _join_postings(
        hot_postings.filter(col("rest") > 0), hot_postings, min_percent
    )
    return _join_on_rare_words(postings.filter(~is_hot_key), min_percent).unionByName(
        hot_pairs
    )


def _join_on_rare_words(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return the ``_prefix_join`` pairs for rare words, reusing one shuffle for both sides of the self-join.

    In the shorter line of a pair, the shared word must come early enough to match a line of the same size.
    Only about the rarer half of a prefix qualifies, so lines are paired by size and then put in line order.
    """
    postings = postings.repartition("token")
    in_index_prefix = (100 + min_percent) * F.abs("rest").cast(
        "long"
    ) >= 2 * min_percent * col("size").cast("long")
    # A plain filter would be pushed below the shuffle and prevent exchange reuse between the two sides.
    shorter_side = with_columns_evaluated_once(
        postings, is_early=in_index_prefix
    ).filter("is_early")
    in_order = _precedes(_EARLIER_LINE_KEY, _LINE_KEY)
    later_is_unmatched = (in_order & (col("rest") > 0)) | (
        _precedes(_LINE_KEY, _EARLIER_LINE_KEY) & (col("earlier_rest") > 0)
    )
    in_size_order = (col("earlier_size") < col("size")) | (
        (col("earlier_size") == col("size")) & in_order
    )
    pairs = _join_postings(postings, shorter_side, min_percent).filter(
        in_size_order & later_is_unmatched
    )
    swapped_names = {name: f"earlier_{name}" for name in _POSTING_COLUMNS} | {
        f"earlier_{name}": name for name in _POSTING_COLUMNS
    }
    ordered_columns = {
        name: when(in_order, col(name)).otherwise(col(other))
        for name, other in swapped_names.items()
    }
    return with_columns_evaluated_once(pairs, **ordered_columns)


def _join_postings(
    postings: DataFrame, other_postings: DataFrame, min_percent: int
) -> DataFrame:
    """Join on token with the length, positional and bitmap filters, prefixing right-side columns with ``earlier_``."""
    left_columns = [col(f"own.{name}") for name in _POSTING_COLUMNS]
    right_columns = [
        col(f"other.{name}").alias(f"earlier_{name}") for name in _POSTING_COLUMNS
    ]
    pairs = postings.alias("own").join(
        other_postings.alias("other"), col("own.token") == col("other.token")
    )
    max_overlap = least(F.abs("rest"), F.abs("earlier_rest")).cast("long")
    total_size = col("size").cast("long") + col("earlier_size")
    return pairs.select(*left_columns, *right_columns).filter(
        _may_match(min_percent)
        & ((100 + min_percent) * max_overlap >= min_percent * total_size)
    )


def _precedes(line: list[str], other: list[str]) -> Column:
    (doc_id, line_no), (other_doc_id, other_line_no) = map(col, line), map(col, other)
    return (doc_id < other_doc_id) | (
        (doc_id == other_doc_id) & (line_no < other_line_no)
    )


def _bitmap_distance() -> Column:
    """Return the Hamming distance of two lines' bitmaps, a lower bound on the number of words they do not share."""
    all_bits, high_bits = (
        col(bits).bitwiseXOR(col(f"earlier_{bits}"))
        for bits in ("all_bits", "high_bits")
    )
    return bit_count(high_bits) + bit_count(all_bits.bitwiseXOR(high_bits))


def _may_match(min_percent: int) -> Column:
    """Check whether a pair of lines passes the length and bitmap filters."""
    # Doubles represent these products exactly and need no overflow checks.
    size = col("size").cast("double")
    other_size = col("earlier_size").cast("double")
    passes_bitmap_filter = (100 + min_percent) * _bitmap_distance().cast("double") <= (
        100 - min_percent
    ) * (size + other_size)
    # Evaluate the bitmap filter first, since it alone rejects nearly every pair.
    return passes_bitmap_filter & (
        100 * least(size, other_size) >= min_percent * greatest(size, other_size)
    )


def _filter_candidates(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Keep correctly ordered pairs that pass the length and bitmap filters, and add their bitmap ``distance``."""
    candidates = pairs.filter(
        _may_match(min_percent) & _precedes(_EARLIER_LINE_KEY, _LINE_KEY)
    )
    return candidates.select(
        *_LINE_KEY, *_EARLIER_LINE_KEY, _bitmap_distance().alias("distance")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, min_percent: int, scratch: ScratchTables
) -> DataFrame:
    """Return the lines that match a candidate by exact Jaccard similarity, trying the closest candidate first."""
    candidates = scratch.table(candidates.distinct())
    line_keys = candidates.select(*_LINE_KEY).union(
        candidates.select(*_EARLIER_LINE_KEY)
    )
    candidate_docs = (
        _group_line_numbers(line_keys)
        .joined_to(texts, ["doc_id"])
        .withColumn("lines", split("text", "\n"))
    )
    candidate_docs = candidate_docs.select(
        "doc_id", "lines", explode(_parse_line_numbers()).alias("line_no")
    )
    lines = scratch.table(
        candidate_docs.select(
            *_LINE_KEY, _normalize_text(col("lines")[col("line_no")]).alias("line")
        )
    )

    def find_matches(pairs: DataFrame) -> DataFrame:
        pairs = skew_join(
            pairs, lines.toDF(*_EARLIER_LINE_KEY, "earlier_line"), _EARLIER_LINE_KEY
        ).join(lines, _LINE_KEY)
        words, earlier_words = (_words(col(name)) for name in ("line", "earlier_line"))
        intersection_size, union_size = (
            F.size(set_op(words, earlier_words)).cast("long")
            for set_op in (array_intersect, array_union)
        )
        return scratch.table(
            pairs.filter(100 * intersection_size >= min_percent * union_size)
            .select(*_LINE_KEY)
            .distinct()
        )

    closest = candidates.groupBy(*_LINE_KEY).agg(
        F.min(struct("distance", *_EARLIER_LINE_KEY)).alias("closest")
    )
    matched = find_matches(closest.select(*_LINE_KEY, "closest.*"))
    return matched.union(find_matches(candidates.join(matched, _LINE_KEY, "left_anti")))
