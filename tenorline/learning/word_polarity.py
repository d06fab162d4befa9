"""Polarity estimation for frequent words, based on stored sentence scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from tenorline.functions.text import extract_scoring_words

MIN_SENTENCES = 10
# Smoothing pseudo-count of average-sentiment sentences per word, which shrinks rare words towards zero.
PRIOR_SENTENCES = 5


def compute_word_polarity(
    sentences: DataFrame, min_sentences: int = MIN_SENTENCES
) -> DataFrame:
    """Return each word's count of scored ``sentences`` and their smoothed deviation from the mean as ``polarity``."""
    scored = sentences.filter(
        col("sentence").isNotNull() & col("sentiment").isNotNull()
    )
    words = explode(array_distinct(extract_scoring_words(col("sentence"))))
    word_totals = (
        scored.select(words.alias("word"), "sentiment")
        .groupBy("word")
        .agg(count("*").alias("sentences"), F.sum("sentiment").alias("total"))
        .filter(col("sentences") >= min_sentences)
    )
    global_mean = scored.agg(avg("sentiment")).scalar()
    polarity = (col("total") - col("sentences") * global_mean) / (
        col("sentences") + PRIOR_SENTENCES
    )
    return word_totals.select(
        "word",
        "sentences",
        greatest(lit(-1.0), least(lit(1.0), polarity)).alias("polarity"),
    )


def flag_lexicon_words(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a ``listed`` flag that is true if the word is in the lexicon, regardless of its kind."""
    lexicon_words = lexicon.select("word", lit(True).alias("listed")).distinct()
    return words.join(lexicon_words, "word", "left").fillna(False, ["listed"])


def find_lexicon_candidates(flagged_words: DataFrame) -> DataFrame:
    """Return the words missing from the lexicon as ``polar`` entries for manual review."""
    return flagged_words.filter(~col("listed")).select(
        "word", lit("polar").alias("kind"), col("polarity").alias("value")
    )
