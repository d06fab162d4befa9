"""Lexicon-based sentence sentiment scoring with intensifiers and negators.

The method follows Taboada et al., "Lexicon-Based Methods for Sentiment Analysis" (2011).
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
)

from tenorline.functions import text
from tenorline.operators.frames import (
    evaluate_once,
    with_columns_evaluated_once,
    snap_to_zero,
)
from tenorline.operators.lookup import MAX_INLINE_ENTRIES, LookupFn, Lookup
from tenorline.operators.posts import flatten

# Negation flips the sign of a polarity and reduces its magnitude: "not good" is milder than "bad".
NEGATION = -0.5
ZERO_TOLERANCE = 1e-9


class PostScorer(Protocol):
    """Scoring interface for the producer and raw post consumers; see ``LexiconScorer`` and ``ModelScorer``."""

    def score_posts(self, posts: DataFrame, ascii_only: bool = True) -> DataFrame: ...


class LexiconScorer:
    """Scores each sentence's polarity from -1 to 1, or 0 if it has no polar word.

    Each polar word's value is multiplied by that of an intensifier directly before it, and by
    -0.5 if a negator directly precedes either, then clamped to [-1, 1]. The score is the mean of
    these contributions. The lexicon has one row per ``word``, with its ``kind`` and ``value``.
    """

    def __init__(
        self, lexicon: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES
    ):
        self._entries = Lookup(lexicon_entries(lexicon), max_inline_entries)

    def score(self, df: DataFrame, sentence_col: str = "sentence") -> DataFrame:
        """Add a ``score`` column for each row's sentence. Null sentences score 0."""
        words = text.extract_scoring_words(col(sentence_col))
        scored = self._entries.with_column(
            df, "score", words, lambda lookup: _score(words, lookup)
        )
        return with_columns_evaluated_once(scored, score=col("score"))

    def with_scores(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the array ``output_col``, with one score per sentence in the array ``input_col``."""

        def score_sentences(lookup: LookupFn) -> Column:
            return transform(
                input_col,
                lambda sentence: _score(text.extract_scoring_words(sentence), lookup),
            )

        return self._entries.with_column(
            df,
            output_col,
            text.extract_scoring_words(array_join(input_col, " ")),
            score_sentences,
        )

    def score_posts(self, posts: DataFrame, ascii_only: bool = True) -> DataFrame:
        """Score raw posts, dropping those with no author or no sentences.

        A scored post has the stored fields, its arrival time as ``version``, and ``sentences``:
        an array of ``sentence_line``, ``sentence`` and ``score`` structs. A repeated sentence gets
        the line number of its first occurrence, so A, A, B gives 0, 0, 2.
        """
        version = unix_micros("received_at").alias("version")
        flattened = flatten(posts, version, "text", ascii_only=ascii_only)
        split_posts = with_columns_evaluated_once(
            flattened, sentences=text.sentences(col("text"), ascii_only)
        )
        sentences = col("sentences")

        def score_sentences(lookup: LookupFn) -> Column:
            return transform(
                sentences,
                lambda sentence: struct(
                    (array_position(sentences, sentence) - 1)
                    .cast("int")
                    .alias("sentence_line"),
                    sentence.alias("sentence"),
                    _score(
                        text.extract_scoring_words(sentence, is_normalized=ascii_only),
                        lookup,
                    ).alias("score"),
                ),
            )

        all_words = text.extract_scoring_words(array_join(sentences, " "))
        nonempty_posts = split_posts.filter(sentences.isNotNull()).drop("text")
        result = self._entries.with_column(
            nonempty_posts, "sentences", all_words, score_sentences
        )
        return with_columns_evaluated_once(result, sentences=sentences)


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """Map each valid word (``key``) to a struct of its polarity, strength and negation flag (``value``)."""
    kind, value = col("kind"), col("value")
    is_valid = (kind == "negator") | (
        kind.isin("polar", "intensifier") & value.isNotNull()
    )
    entry = struct(
        when(kind == "polar", value).alias("polarity"),
        when(kind == "intensifier", value).alias("strength"),
        (kind == "negator").alias("negates"),
    )
    return lexicon.filter(is_valid).select(
        col("word").alias("key"), entry.alias("value")
    )


def contributions(entries: Column) -> Column:
    """Compute each polar word's score contribution from the lexicon entries of a sentence's words."""

    def compute_contribution(entry: Column, position: Column) -> Column:
        prev_entry = get(entries, position - 1)
        second_prev_entry = get(entries, position - 2)
        strength = prev_entry["strength"]
        is_negated = when(strength.isNull(), prev_entry["negates"]).otherwise(
            second_prev_entry["negates"]
        )
        value = (
            entry["polarity"]
            * coalesce(strength, lit(1.0))
            * when(is_negated, NEGATION).otherwise(1.0)
        )
        return when(
            entry["polarity"].isNotNull(), greatest(lit(-1.0), least(lit(1.0), value))
        )

    return array_compact(transform(entries, compute_contribution))


def mean_contribution(values: Column) -> Column:
    """Return the array's mean, or null if it is empty. A mean within rounding error of zero becomes 0."""

    def compute_mean(total: Column) -> Column:
        return snap_to_zero(try_divide(total, array_size(values)), ZERO_TOLERANCE)

    return aggregate(values, lit(0.0), lambda total, value: total + value, compute_mean)


def _score(words: Column, lookup: LookupFn) -> Column:
    values = evaluate_once(transform(words, lookup), contributions)
    return coalesce(evaluate_once(values, mean_contribution), lit(0.0))
