"""Parse scored lines into scored posts, and serialize posts and stored sentences as lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    forall,
    get,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from tenorline.functions import line_format, text
from tenorline.operators.frames import with_columns_evaluated_once
from tenorline.operators.posts import POST_FIELDS

_TEXT_FIELDS = [name for name in POST_FIELDS if name != "datetime"]


def parse_lines(lines: DataFrame, ascii_only: bool = True) -> DataFrame:
    """Parse each line, adding the post fields, ``sentences`` and a rejection ``reason`` to the input columns.

    ``reason`` is null for a well-formed line. Otherwise it is the first of ``field_count``,
    ``missing_score``, ``bad_score`` and ``bad_time`` that applies, and the parsed fields are undefined.
    Duplicate items within a line get the ``sentence_line`` of their first occurrence.
    """

    def get_field(name: str):
        return get("_fields", line_format.FIELDS.index(name))

    normalized = text.normalize(col("value"), ascii_only)
    split_lines = with_columns_evaluated_once(
        lines, _fields=line_format.split_fields(normalized)
    )
    split_lines = with_columns_evaluated_once(
        split_lines, _items=line_format.split_items(get_field("body"))
    )
    sentences = transform(
        "_items",
        lambda item: struct(
            (array_position("_items", item) - 1).cast("int").alias("sentence_line"),
            line_format.parse_item_sentence(item).alias("sentence"),
            line_format.parse_item_score(item).alias("score"),
        ),
    )
    parsed = with_columns_evaluated_once(
        split_lines,
        sentences=sentences,
        datetime=line_format.parse_timestamp(get_field("datetime")),
    )

    def has_finite_score(item):
        return item["score"].isNotNull() & (F.abs(item["score"]) < float("inf"))

    has_scores = forall(
        "_items", lambda item: item.contains(line_format.SCORE_SEPARATOR)
    )
    reason = (
        when(~array_size("_fields").eqNullSafe(len(line_format.FIELDS)), "field_count")
        .when(~has_scores, "missing_score")
        .when(~forall("sentences", has_finite_score), "bad_score")
        .when(col("datetime").isNull(), "bad_time")
    )
    fields = [get_field(name).alias(name) for name in _TEXT_FIELDS]
    return parsed.select(
        *lines.columns, reason.alias("reason"), *fields, "datetime", "sentences"
    )


def get_valid_posts(parsed: DataFrame) -> DataFrame:
    """Return well-formed lines as scored posts with ``received_at``. Later lines get a higher ``version``."""
    version = col("line_no") if "line_no" in parsed.columns else lit(None).cast("long")
    return parsed.filter(col("reason").isNull()).select(
        *POST_FIELDS, version.alias("version"), "received_at", "sentences"
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, each with its rejection reason."""
    return parsed.filter(col("reason").isNotNull()).select(
        "line_no", "received_at", "reason", "value"
    )


def serialize_posts(scored_posts: DataFrame) -> DataFrame:
    """Serialize each scored post to a line in ``value``. ``writable`` is true if the line round-trips."""
    items = transform(
        "sentences",
        lambda s: line_format.format_item(
            s["sentence"], lower(s["score"].cast("string"))
        ),
    )
    text_values = concat(array(*_TEXT_FIELDS), col("sentences.sentence"))
    is_writable = ~exists(text_values, line_format.breaks_line)
    return scored_posts.select(
        *POST_FIELDS,
        "version",
        line_format.format_line(items).alias("value"),
        is_writable.alias("writable")
    )


def serialize_stored_sentences(sentences: DataFrame) -> DataFrame:
    """Serialize sentences as one line per stored copy of a post, with scores to six decimal places.

    Post-level fields come from the first sentence. Line breaks are replaced with spaces.
    """

    def fill_null(name: str, default: str = ""):
        return coalesce(name, lit(default)).alias(name)

    score = line_format.format_score(coalesce("sentiment", lit(0.0)))
    sentence_struct = struct(
        "sentence_line",
        line_format.format_item(fill_null("sentence"), score).alias("item"),
        fill_null("location", line_format.MISSING_LOCATION),
        fill_null("reply_to"),
        fill_null("mentions"),
        fill_null("retweet"),
    )
    key_cols = ["user_id", "tweet_id", "datetime"]
    posts = sentences.groupBy(*key_cols).agg(
        sort_array(collect_list(sentence_struct)).alias("parts")
    )
    flattened = posts.withColumn("first", col("parts")[0]).select(
        *key_cols, "parts", "first.*"
    )
    line = regexp_replace(line_format.format_line(col("parts.item")), r"[\r\n]", " ")
    return flattened.select(*key_cols, line.alias("value"))
