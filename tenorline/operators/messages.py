"""Classify JSON feed messages as posts, notices, keep-alives or corrupt records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    when,
)

from tenorline import schemas
from tenorline.operators.frames import with_columns_evaluated_once

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse each message ``body``, adding its ``kind`` and, for posts, the ``post`` struct.

    Besides ``post``, the kinds are ``blank``, ``corrupt`` (not a complete JSON object) and ``other``
    (an object without an integer id, such as a delete notice). Supports batch and streaming input.
    """
    body = col("body")
    parsed = with_columns_evaluated_once(
        messages,
        _complete=_is_json_object(body),
        post=from_json(body, schemas.JSON_POST, _STRICT_JSON),
    )
    kind = (
        when(coalesce(body.rlike(r"(?U)\A\s*\z"), lit(True)), "blank")
        .when(~col("_complete"), "corrupt")
        .when(col("post.id").isNotNull(), "post")
        .otherwise("other")
    )
    raw_created_at = col("post.created_at")
    created_at = when(
        raw_created_at.rlike(_ISO_INSTANT), raw_created_at.try_cast("timestamp")
    )
    post = when(col("kind") == "post", col("post").withField("created_at", created_at))
    return parsed.withColumn("kind", kind).select(
        *messages.columns, "kind", post.alias("post")
    )


def with_deleted_id(classified: DataFrame) -> DataFrame:
    """Add ``deleted_id``: the deleted post's id as a string for delete notices, otherwise null."""
    notice = from_json("body", "delete struct<status struct<id long>>", _STRICT_JSON)
    return classified.withColumn(
        "deleted_id",
        when(col("kind") == "other", notice["delete"]["status"]["id"].cast("string")),
    )


def drop_parsed_bodies(classified: DataFrame) -> DataFrame:
    """Null out ``body`` except for corrupt messages, which still need it. This roughly halves the stored size."""
    return classified.withColumn("body", when(col("kind") == "corrupt", col("body")))


def get_corrupt_messages(classified: DataFrame) -> DataFrame:
    """Return the corrupt messages in their original form."""
    return classified.filter(col("kind") == "corrupt").drop("kind", "post")


def extract_posts(classified: DataFrame) -> DataFrame:
    """Extract the posts from classified messages, using the raw post schema."""
    return classified.filter(col("kind") == "post").select("post.*", "received_at")


def describe_messages(classified: DataFrame) -> DataFrame:
    """Flatten each message to one row with its kind and, for posts, the fields used downstream."""
    mentioned_handles = array_compact("post.entities.user_mentions.screen_name")
    mention_count = when(
        col("kind") == "post", coalesce(array_size(mentioned_handles), lit(0))
    )
    return classified.select(
        "message_no",
        "kind",
        "post.id",
        "post.created_at",
        "post.user.screen_name",
        "post.user.location",
        "post.lang",
        "post.text",
        col("post.in_reply_to_screen_name").alias("reply_to"),
        mention_count.alias("mention_count"),
    )


def _is_json_object(body: Column) -> Column:
    # Spark's JSON parser ignores anything after the first value. Wrap the body as the first element
    # of a two-element array so that trailing content is detected.
    wrapped = concat(lit("["), body, lit(",{}]"))
    elements = from_json(wrapped, "array<struct<_:string>>", _STRICT_JSON)
    has_outer_braces = body.rlike(r"(?s)\A\s*\{.*\}\s*\z")
    return coalesce(has_outer_braces & (array_size(elements) == 2), lit(False))
