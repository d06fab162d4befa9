"""The delimited text format used to send scored posts from the producer to the consumer.

    id ~|,~ handle ~|,~ body ~|,~ location ~|,~ time ~|,~ reply_to ~|,~ mentions ~|,~ retweet
    body = sentence @@^^ score @@^% sentence @@^^ score ...

The format has no escaping, so a post containing a separator or a line break cannot be serialized.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    split,
    split_part,
    substring,
    substring_index,
    try_to_timestamp,
    when,
)

from tenorline.functions.times import to_utc_ntz

# Separators, field order and timestamp format of a serialized line.
FIELD_SEPARATOR = "~|,~"
ITEM_SEPARATOR = "@@^%"
SCORE_SEPARATOR = "@@^^"
FIELDS = (
    "tweet_id",
    "user_id",
    "body",
    "location",
    "datetime",
    "reply_to",
    "mentions",
    "retweet",
)
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssZ"
MISSING_LOCATION = "none"

_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}\z"
)
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?\z"
# A field ending in the first three characters of the field separator would be split too early.
_RESERVED_DELIMITER_PATTERN = "|".join(
    [r"[\r\n]", re.escape(FIELD_SEPARATOR[:-1]) + r"\z"]
    + [
        re.escape(separator)
        for separator in (FIELD_SEPARATOR, ITEM_SEPARATOR, SCORE_SEPARATOR)
    ]
)


def split_fields(line: Column) -> Column:
    return split(line, re.escape(FIELD_SEPARATOR))


def split_items(body: Column) -> Column:
    return split(body, re.escape(ITEM_SEPARATOR))


def parse_item_sentence(item: Column) -> Column:
    return substring_index(item, SCORE_SEPARATOR, 1)


def parse_item_score(item: Column) -> Column:
    """Parse an item's score, returning null if it is not a decimal number."""
    text = split_part(item, lit(SCORE_SEPARATOR), lit(2))
    return regexp_extract(text, _DECIMAL_PATTERN, 0).try_cast("double")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp, returning null if it is invalid or does not match ``TIMESTAMP_FORMAT`` exactly."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), try_to_timestamp(text, lit(TIMESTAMP_FORMAT))
    )


def format_timestamp(time: Column) -> Column:
    return concat(substring(to_utc_ntz(time).cast("string"), 1, 19), lit("+0000"))


def format_item(sentence: Column, score_text: Column) -> Column:
    return concat(sentence, lit(SCORE_SEPARATOR), score_text)


def format_line(items: Column) -> Column:
    """Serialize a row with ``items`` as its body. The other ``FIELDS`` must be non-null columns."""
    formatted_fields = {
        "body": array_join(items, ITEM_SEPARATOR),
        "datetime": format_timestamp(col("datetime")),
    }
    return concat_ws(
        FIELD_SEPARATOR, *[formatted_fields.get(name, col(name)) for name in FIELDS]
    )


def format_score(score: Column) -> Column:
    """Format a score to six decimal places, rounding half away from zero and avoiding negative zero."""
    value = score.cast("double")
    return format_string("%.6f", when(F.abs(value) >= 5e-7, value).otherwise(0.0))


def breaks_line(text: Column) -> Column:
    """Check whether ``text`` contains a reserved sequence that would prevent it from round-tripping."""
    return text.rlike(_RESERVED_DELIMITER_PATTERN)
