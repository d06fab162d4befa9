"""Text rules: normalisation, sentence breaks, words, tags and handles."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

# What makes a word a tag: the marks stripped from its end, its least length, the prefix of links
# and the words too common to say anything.
TRAILING_PUNCTUATION = "?:!.,;"
MIN_TAG_LENGTH = 4
LINK_PREFIX = "http"
STOP_WORDS = ("this", "that", "than", "about", "from")

# Values that stand in a handle's place without naming an account.
MISSING_HANDLE_VALUES = ("", "null")

# Cleaning deletes every pipe, which leaves that character free to mark sentence breaks.
SENTENCE_DELIMITER = "|"


def normalize(text: Column, ascii_only: bool = True) -> Column:
    """Lowercase, then delete non-ASCII characters: ``Zürich`` becomes ``zrich``."""
    lowered = lower(text)
    return regexp_replace(lowered, r"[^\x00-\x7F]+", "") if ascii_only else lowered


def clean(text: Column) -> Column:
    """End a sentence at each line feed; delete carriage returns, pipes and double quotes."""
    return regexp_replace(replace(text, lit("\n"), lit(". ")), r'[\r|"]', "")


def clean_and_trim(text: Column) -> Column:
    """The cleaned text without spaces and tabs at its ends, or null if nothing is left."""
    return nullif(btrim(clean(text), lit(" \t")), lit(""))


def mark_sentence_boundaries(text: Column) -> Column:
    """The trimmed text with ``BREAK`` in place of the spaces and tabs after ``.``, ``!`` or ``?``."""
    return regexp_replace(
        clean_and_trim(text), r"([.!?])[ \t]+", "$1" + SENTENCE_DELIMITER
    )


def split_at_boundaries(marked: Column) -> Column:
    return split(marked, "\\" + SENTENCE_DELIMITER)


def sentences(text: Column, ascii_only: bool = True) -> Column:
    """The cleaned, normalised sentences of ``text`` in order, or null if it has none.

    Breaks are found before normalising, so a sentence in another script stays, as an empty one.
    """
    return split_at_boundaries(normalize(mark_sentence_boundaries(text), ascii_only))


def extract_scoring_words(sentence: Column, is_normalized: bool = False) -> Column:
    """The words that a word list can match: runs of letters and apostrophes, normalised."""
    return regexp_extract_all(
        sentence if is_normalized else normalize(sentence), lit("[a-z']+"), 0
    )


def extract_terms(text: Column) -> Column:
    """The distinct words by which posts are tracked: runs of ASCII letters, digits and ``_``."""
    spaced = lower(regexp_replace(text, "[^A-Za-z0-9_]+", " "))
    return array_except(split(spaced, " "), array(lit("")))


def extract_tag_words(
    sentence: Column,
    score: Column,
    min_length: int = MIN_TAG_LENGTH,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """A sentence's tags in order, repeats kept; null if the sentence is neutral or unscored.

    A tag is a piece between spaces, without its trailing punctuation, that is long enough, no link
    and no stop word. ``#``, ``@`` and brackets stay. One pattern does it all in generated code.
    """
    marks = re.escape(TRAILING_PUNCTUATION)
    at_word_start = "(?<![^ ])"
    at_word_end = "(?![^ ])"
    unwanted = [re.escape(LINK_PREFIX)]
    unwanted += [f"{re.escape(word)}[{marks}]*+{at_word_end}" for word in stop_words]
    up_to_punctuation = f"[^ ]{{{max(min_length - 1, 0)},}}[^ {marks}]"
    pattern = f"{at_word_start}(?!{'|'.join(unwanted)}){up_to_punctuation}"
    return when(score != 0, regexp_extract_all(sentence, lit(pattern), 0))


def is_handle(value: Column) -> Column:
    """Whether a value names an account."""
    return value.isNotNull() & ~value.isin(list(MISSING_HANDLE_VALUES))


def parse_handles(spaced: Column) -> Column:
    """The distinct accounts in a space-separated list; empty for null."""
    return array_except(
        split(coalesce(spaced, lit("")), " "), lit(list(MISSING_HANDLE_VALUES))
    )


def normalize_location(place: Column) -> Column:
    """The form in which free-text locations and gazetteer names are compared."""
    return trim(normalize(place))
