"""Explicit schemas for all input and stored tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + struct(**fields).fields)


def _post_schema(created_at_type: DataType) -> StructType:
    return struct(
        id=LONG,
        text=STRING,
        lang=STRING,
        created_at=created_at_type,
        user=struct(screen_name=STRING, location=STRING),
        in_reply_to_screen_name=STRING,
        entities=struct(user_mentions=ArrayType(struct(screen_name=STRING))),
    )


# Read a JSON post's created_at as a string, so that a malformed timestamp does not affect other fields.
JSON_POST = _post_schema(STRING)
RAW_POSTS = extend(_post_schema(TIMESTAMP), received_at=TIMESTAMP)
FEED_MESSAGES = struct(message_no=LONG, received_at=TIMESTAMP, body=STRING)
UNNUMBERED_MESSAGES = struct(received_at=TIMESTAMP, body=STRING)
SCORED_LINES = struct(line_no=LONG, received_at=TIMESTAMP, value=STRING)

SENTENCES = struct(
    user_id=STRING,
    sentiment=FLOAT,
    datetime=TIMESTAMP,
    tweet_id=STRING,
    sentence_line=INT,
    location=STRING,
    reply_to=STRING,
    mentions=STRING,
    retweet=STRING,
    sentence=STRING,
)
SENTENCE_KEY = ("user_id", "tweet_id", "datetime", "sentence_line")

TAGS = struct(
    tag=STRING,
    tweetid=STRING,
    sentence_line=INT,
    datetime=TIMESTAMP,
    userid=STRING,
    location=STRING,
    sentiment=FLOAT,
)
TAG_KEY = ("tag", "datetime", "userid", "tweetid", "sentence_line")

VERTICES = struct(
    id=STRING,
    label=STRING,
    userid=STRING,
    location=STRING,
    tweetid=STRING,
    createdtime=TIMESTAMP,
    sentenceline=INT,
    sentence=STRING,
    sentiment=DOUBLE,
    tagword=STRING,
)
EDGES = struct(src=STRING, dst=STRING, label=STRING, sentiment=DOUBLE)
# Identifies the source row of a vertex's or edge's properties. The maximum origin is the most recent.
ORIGIN = struct(time=TIMESTAMP, name=STRING, tag=STRING, line=INT)

PANELS = struct(
    panel=STRING,
    rank_no=INT,
    label=STRING,
    datetime=TIMESTAMP,
    hits=LONG,
    sentiment=DOUBLE,
)

LEXICON = struct(word=STRING, kind=STRING, value=DOUBLE)
RATED_SENTENCES = struct(rating_id=LONG, sentence=STRING, label=INT)
TRACKED_TERMS = struct(term=STRING)
SAVED_SEARCHES = struct(search_id=LONG, search_text=STRING, span_hours=INT)
PLACE_NAMES = struct(place_name=STRING, country_name=STRING)
