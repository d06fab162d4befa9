"""Unsupervised sentence boundary detection, trained on the posts themselves.

Based on Punkt: Kiss and Strunk, "Unsupervised Multilingual Sentence Boundary Detection" (2006).
An abbreviation is a word that has a trailing period far more often than expected by chance, and is
either short or usually followed by lowercase where a new sentence would be capitalized. A sentence
starter is a word that follows unambiguous boundaries far more often than expected by chance. A period
after an abbreviation ends a sentence only if the next token is a capitalized sentence starter.

Initials, ordinals and ellipses are ambiguous and are resolved using the next token. The sentence
continues if that token is lowercase (unless the sentence also started in lowercase), if the two form
a collocation across the period, as in "3. Mai", or if an initial is followed by a name, meaning a
word that is capitalized mid-sentence.

The paper's penalty for each occurrence without a period is omitted: in any sizeable feed, every
abbreviation has enough such occurrences for the penalty to reject it.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    struct,
    transform,
    when,
)

from tenorline import schemas
from tenorline.functions import text
from tenorline.operators.frames import union_all, with_columns_evaluated_once
from tenorline.operators.joins import JoinSide
from tenorline.operators.lookup import LookupFn, Lookup
from tenorline.runtime import checkpoint
from tenorline.sources.snapshots import Snapshots

# Thresholds from the paper, and its probability that an abbreviation has a trailing period.
ABBREVIATION_THRESHOLD = 0.3
STARTER_THRESHOLD = 30.0
COLLOCATION_THRESHOLD = 7.88
_ABBREVIATION_PERIOD_PROBABILITY = 0.99
# With fewer occurrences, a single stray period would classify any short word as an abbreviation.
MIN_OCCURRENCES = 3
# Longer words need this much evidence from the case of the next token. Otherwise they could just be
# the last word of a frequently repeated sentence.
MAX_SHORT_WORD_LENGTH = 4
LOWERCASE_THRESHOLD = 20.0

# Collocations are stored as two space-separated words.
WORD_TYPES = ("abbreviation", "starter", "name", "collocation")
MODEL_SCHEMA = schemas.struct(
    word=schemas.STRING, **dict.fromkeys(WORD_TYPES, schemas.BOOLEAN)
)

# Placeholder tokens: one for all numbers and one for all standalone ellipses.
NUMBER, ELLIPSIS = "0", "…"
_TRAILING_ELLIPSIS_PATTERN = r"(?:\.\.|…)\z"
_AMBIGUOUS_TOKEN_PATTERN = rf"\A(?:\p{{L}}|{NUMBER}|{ELLIPSIS})\z"


class SentenceSplitter:
    def __init__(self, model: DataFrame):
        self.model = model

    @classmethod
    def train(cls, posts: DataFrame) -> "SentenceSplitter":
        """Train on the ``text`` column of all posts. Only per-word counts are shuffled."""
        tokenized = with_columns_evaluated_once(
            posts.select("text"),
            tokens=F.split(text.clean_and_trim(col("text")), r"[ \t]+"),
        )
        token = col("token")
        prev_token = get("tokens", col("position") - 1)
        # ``after`` is null mid-sentence, empty after an unambiguous boundary, otherwise the word before the period.
        after = when(prev_token.rlike(r"[!?]\z"), "").when(
            prev_token.rlike(r"[.…]\z"), _normalize_token(prev_token)
        )
        token_counts = checkpoint(
            tokenized.select("tokens", posexplode("tokens").alias("position", "token"))
            .groupBy(_normalize_token(token).alias("word"), after.alias("after"))
            .agg(
                count("*").alias("uses"),
                count_if(token.rlike(r"\p{L}\.\p{Punct}*\z")).alias("stops"),
                count_if(token.rlike(r"\A\p{Ll}")).alias("lower"),
                count_if(token.rlike(r"\A\p{Lu}")).alias("upper"),
            )
        )
        abbreviations = JoinSide(_find_abbreviations(token_counts))
        starter_counts = abbreviations.joined_to(
            token_counts, ["after"], "left", word="after"
        ).withColumn(
            "opens",
            when(
                ~_follows_ambiguous_token() & col("abbreviation").isNull(), col("uses")
            ).otherwise(0),
        )
        classified_words = union_all(
            [
                abbreviations.rows,
                _find_sentence_starters(starter_counts),
                _names(token_counts),
                _find_collocations(token_counts),
            ]
        )
        return cls(
            classified_words.groupBy("word").agg(
                *[(count(word_type) > 0).alias(word_type) for word_type in WORD_TYPES]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentenceSplitter":
        return cls(Snapshots(spark, path, MODEL_SCHEMA).read())

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return Snapshots(spark, path, MODEL_SCHEMA).newest() is not None

    def save(self, path: str) -> None:
        Snapshots(self.model.sparkSession, path, MODEL_SCHEMA).publish(self.model)

    def split(self, posts: DataFrame, *keep_columns: str) -> DataFrame:
        """Explode ``text`` into one row per sentence with ``keep_columns``, ``sentence_no`` and ``sentence``."""
        segmented = self.with_sentences(posts.select(*keep_columns, "text"), "_written")
        sentences = segmented.select(
            *keep_columns, posexplode("_written").alias("sentence_no", "sentence")
        )
        return sentences.withColumn("sentence", text.normalize(col("sentence")))

    def with_sentences(self, posts: DataFrame, output_column: str) -> DataFrame:
        """Add an array column of the cleaned, unnormalized sentences in ``text``, or null if there are none."""
        delimited_text = regexp_replace(
            text.clean_and_trim(col("text")),
            r"([.!?…][ \t]+)",
            "$1" + text.SENTENCE_DELIMITER,
        )
        segments = col("_pieces")

        def build_boundary_context(segment: Column, position: Column) -> Column:
            last_token = regexp_extract(
                segment, r"(?:\A|[ \t])([^ \t]*[.…])[ \t]+\z", 1
            )
            next_token = regexp_extract(get(segments, position + 1), r"\A[^ \t]*", 0)
            return struct(
                segment.alias("piece"),
                last_token.alias("last"),
                next_token.alias("next"),
            )

        def merge_segments(lookup: LookupFn) -> Column:
            def mark_sentence_end(boundary: Column) -> Column:
                terminated = concat(
                    rtrim(boundary["piece"], lit(" \t")), lit(text.SENTENCE_DELIMITER)
                )
                return when(
                    boundary["next"].isNull() | _continues_sentence(boundary, lookup),
                    boundary["piece"],
                ).otherwise(terminated)

            return text.split_at_boundaries(
                array_join(transform("_breaks", mark_sentence_end), "")
            )

        segmented = with_columns_evaluated_once(
            posts, _pieces=text.split_at_boundaries(delimited_text)
        )
        segmented = with_columns_evaluated_once(
            segmented, _breaks=transform(segments, build_boundary_context)
        ).drop("_pieces")
        lookup_keys = array_compact(
            flatten(transform("_breaks", lambda boundary: array(*_keys(boundary))))
        )
        return self._known.with_column(
            segmented, output_column, lookup_keys, merge_segments
        ).drop("_breaks")

    @cached_property
    def _known(self) -> Lookup:
        return Lookup(
            self.model.select("word", struct(*WORD_TYPES)).toDF("key", "value")
        )


def _normalize_token(token: Column) -> Column:
    """Lowercase a token and strip surrounding punctuation: ``(E.g.`` becomes ``e.g``."""
    stripped = lower(btrim(token, lit("()[]'" + ELLIPSIS + text.TRAILING_PUNCTUATION)))
    return (
        when(token.rlike(r"\A(?:\.\.+|…)\z"), ELLIPSIS)
        .when(stripped.rlike(r"\A[0-9]+\z"), NUMBER)
        .otherwise(stripped)
    )


def _keys(boundary: Column) -> tuple[Column, Column, Column]:
    """Return the lookup keys for a candidate boundary: the previous word, the next word and their bigram."""
    prev_word = _normalize_token(boundary["last"])
    next_word = _normalize_token(boundary["next"])
    return prev_word, next_word, concat(prev_word, lit(" "), next_word)


def _continues_sentence(boundary: Column, lookup: LookupFn) -> Column:
    """Check whether a candidate boundary's ``last`` and ``next`` tokens belong to the same sentence."""

    def has_word_type(word_type: str, key: Column) -> Column:
        return lookup(key)[word_type].eqNullSafe(True)

    last_token, next_token, (prev_word, next_word, bigram) = (
        boundary["last"],
        boundary["next"],
        _keys(boundary),
    )
    next_is_capitalized = next_token.rlike(r"\A\p{Lu}")
    is_ellipsis = last_token.rlike(_TRAILING_ELLIPSIS_PATTERN)
    is_abbreviation = has_word_type("abbreviation", prev_word) & (
        ~is_ellipsis | (prev_word == ELLIPSIS)
    )
    continues_in_lowercase = next_token.rlike(r"\A\p{Ll}") & ~boundary["piece"].rlike(
        r"\A\p{Ll}"
    )
    is_name_initial = last_token.rlike(r"\A\(?\p{Lu}\.\z") & (
        next_token.rlike(r"\A\p{Lu}\.")
        | next_is_capitalized & has_word_type("name", next_word)
    )
    is_ambiguous = is_ellipsis | prev_word.rlike(_AMBIGUOUS_TOKEN_PATTERN)
    is_continuation = is_abbreviation | is_ambiguous & (
        continues_in_lowercase | is_name_initial | has_word_type("collocation", bigram)
    )
    return (
        (last_token != "")
        & is_continuation
        & ~(next_is_capitalized & has_word_type("starter", next_word))
    )


def _find_abbreviations(token_counts: DataFrame) -> DataFrame:
    word_counts = token_counts.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("stops").alias("stops")
    )
    period_count = col("stops")
    no_period_count = col("uses") - col("stops")
    period_llr = _log_likelihood_ratio(
        period_count,
        no_period_count,
        lit(_ABBREVIATION_PERIOD_PROBABILITY),
        _overall_rate(token_counts, "stops", col("uses")),
    )
    letter_count = length(replace("word", lit("."), lit("")))
    internal_periods = length("word") - letter_count
    is_short_abbreviation = (letter_count <= MAX_SHORT_WORD_LENGTH) & (
        period_llr * exp(-letter_count) * (internal_periods + 1)
        >= ABBREVIATION_THRESHOLD
    )

    lower_count = col("lower")
    upper_count = col("upper")
    next_case_counts = token_counts.groupBy(col("after").alias("word")).agg(
        F.sum(lower_count).alias("lower"), F.sum(upper_count).alias("upper")
    )
    baseline_rate = _overall_rate(
        token_counts.filter(col("after") == ""), "lower", lower_count + upper_count
    )
    observed_rate = _share(lower_count, lower_count + upper_count)
    precedes_lowercase = (
        (lower_count > upper_count)
        & (observed_rate > baseline_rate)
        & (
            _log_likelihood_ratio(
                lower_count, upper_count, observed_rate, baseline_rate
            )
            >= LOWERCASE_THRESHOLD
        )
    )

    # A standalone ellipsis usually followed by lowercase marks a pause, so treat it as an abbreviation.
    is_candidate_word = (
        col("word").rlike(r"\A\p{L}[\p{L}.]*\z")
        & (period_count >= MIN_OCCURRENCES)
        & (period_llr > 0)
    )
    candidates = word_counts.filter(is_candidate_word | (col("word") == ELLIPSIS))
    return (
        candidates.join(next_case_counts, "word", "left")
        .filter(is_short_abbreviation | precedes_lowercase)
        .select("word", lit(True).alias("abbreviation"))
    )


def _find_sentence_starters(token_counts: DataFrame) -> DataFrame:
    word_counts = token_counts.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("opens").alias("opens")
    )
    start_count = col("opens")
    non_start_count = col("uses") - col("opens")
    observed_rate = _share(start_count, col("uses"))
    baseline_rate = _overall_rate(token_counts, "opens", col("uses"))
    is_starter = (observed_rate > baseline_rate) & (
        _log_likelihood_ratio(
            start_count, non_start_count, observed_rate, baseline_rate
        )
        >= STARTER_THRESHOLD
    )
    return word_counts.filter(
        col("word").rlike(r"\A\p{L}[\p{L}']*\z") & is_starter
    ).select("word", lit(True).alias("starter"))


def _follows_ambiguous_token() -> Column:
    return col("after").rlike(_AMBIGUOUS_TOKEN_PATTERN)


def _names(token_counts: DataFrame) -> DataFrame:
    """Find proper names: words seen after an initial that are almost always capitalized mid-sentence."""
    may_be_mid_sentence = col("after").isNull() | _follows_ambiguous_token()
    word_counts = (
        token_counts.filter(may_be_mid_sentence)
        .groupBy("word")
        .agg(
            F.sum("upper").alias("upper"),
            F.sum("lower").alias("lower"),
            bool_or(col("after").rlike(r"\A\p{L}\z")).alias("follows_initial"),
        )
    )
    is_name = col("follows_initial") & (
        col("upper") >= greatest(lit(MIN_OCCURRENCES), 10 * col("lower"))
    )
    return word_counts.filter(is_name).select("word", lit(True).alias("name"))


def _find_collocations(token_counts: DataFrame) -> DataFrame:
    """Find bigrams where a word follows an initial, number or ellipsis far above its rate after any boundary."""
    boundary_counts = token_counts.filter(col("after").isNotNull())
    bigrams = boundary_counts.filter(_follows_ambiguous_token())
    first_word_counts = JoinSide(
        bigrams.groupBy("after").agg(F.sum("uses").alias("first_uses"))
    )
    second_word_counts = boundary_counts.groupBy("word").agg(
        F.sum("uses").alias("second_uses")
    )
    candidates = first_word_counts.joined_to(
        bigrams.filter(col("uses") >= MIN_OCCURRENCES), ["after"]
    ).join(second_word_counts, "word")
    bigram_count = col("uses")
    other_count = col("first_uses") - col("uses")
    observed_rate = _share(bigram_count, col("first_uses"))
    baseline_rate = _share(
        col("second_uses"), boundary_counts.agg(F.sum("uses")).scalar()
    )
    collocations = candidates.filter(
        (observed_rate > 2 * baseline_rate)
        & (
            _log_likelihood_ratio(
                bigram_count, other_count, observed_rate, baseline_rate
            )
            >= COLLOCATION_THRESHOLD
        )
    )
    return collocations.select(
        concat_ws(" ", "after", "word").alias("word"), lit(True).alias("collocation")
    )


def _share(successes: Column, total: Column) -> Column:
    """Return an additively smoothed proportion strictly between 0 and 1, or 0.5 with no observations."""
    return (coalesce(successes, lit(0)) + 0.5) / (coalesce(total, lit(0)) + 1)


def _overall_rate(
    token_counts: DataFrame, success_column: str, total: Column
) -> Column:
    return token_counts.agg(_share(F.sum(success_column), F.sum(total))).scalar()


def _log_likelihood_ratio(
    successes: Column,
    failures: Column,
    alt_probability: Column,
    null_probability: Column,
) -> Column:
    """Compute the binomial log-likelihood ratio statistic for ``alt_probability`` versus ``null_probability``."""
    return 2 * (
        _log_likelihood(successes, failures, alt_probability)
        - _log_likelihood(successes, failures, null_probability)
    )


def _log_likelihood(successes: Column, failures: Column, probability: Column) -> Column:
    return successes * log(probability) + failures * log1p(-probability)
