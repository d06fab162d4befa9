"""Match posts against the producer's tracked terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_max,
    col,
    collect_set,
    count,
    explode_outer,
    flatten,
    length,
    size,
    struct,
    transform,
)

from tenorline.functions.text import extract_terms
from tenorline.operators.frames import with_columns_evaluated_once
from tenorline.operators.lookup import MAX_INLINE_ENTRIES, LookupFn, Lookup


class TermTracker:
    """Matches posts that contain all the words of a tracked term, ignoring order and case.

    Each term is indexed by its longest word, so a post is checked only against terms indexed
    by one of its own words, regardless of the total number of terms.
    """

    def __init__(self, terms: DataFrame, max_inline_entries: int = MAX_INLINE_ENTRIES):
        tokenized = terms.select("term", extract_terms(col("term")).alias("words"))
        words_with_length = transform(
            "words", lambda word: struct(length(word), word.alias("word"))
        )
        index = (
            tokenized.filter(size("words") > 0)
            .groupBy(array_max(words_with_length)["word"].alias("key"))
            .agg(collect_set(struct("term", "words")).alias("value"))
        )
        self._index = Lookup(index, max_inline_entries)

    def with_terms(self, posts: DataFrame) -> DataFrame:
        """Add ``terms``, the array of terms that a post's ``text`` matches."""
        words = col("_words")

        def match_terms(lookup: LookupFn):
            candidates = flatten(array_compact(transform(words, lookup)))
            matches = F.filter(
                candidates, lambda t: size(array_except(t["words"], words)) == 0
            )
            return matches["term"]

        tokenized = with_columns_evaluated_once(
            posts, _words=extract_terms(col("text"))
        )
        return self._index.with_column(tokenized, "terms", words, match_terms).drop(
            "_words"
        )

    def keep_tracked(self, posts: DataFrame) -> DataFrame:
        """Filter to posts that match any term, preserving duplicates."""
        return self.with_terms(posts).filter(size("terms") > 0).drop("terms")

    def deliveries(self, posts: DataFrame) -> DataFrame:
        """Count matching deliveries per post id and term."""
        matches = self.with_terms(posts.select("id", "text"))
        return (
            matches.select("id", explode_outer("terms").alias("term"))
            .filter(col("term").isNotNull())
            .groupBy("id", "term")
            .agg(count("*").alias("deliveries"))
        )
