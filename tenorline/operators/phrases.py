"""Scoring sentences by a word list that also holds phrases and emoticons, in DataFrame functions alone.

A sentence is cut into atoms: whole words, and single other characters. An entry occurs without
cutting a word just where it equals a run of atoms. Its first atom tells which lengths of run are
worth looking up, so the work for a sentence does not depend on the size of the list.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tenorline.operators.frames import evaluate_once, with_columns_evaluated_once
from tenorline.operators.lookup import MAX_INLINE_ENTRIES, LookupFn, Lookup
from tenorline.operators.scoring import (
    contributions,
    lexicon_entries,
    mean_contribution,
)

_WORD = r"[\p{L}']+"


class PhraseScorer:
    """Scores like ``LexiconScorer``, with units in place of words, and keeps non-ASCII characters.

    A sentence is read in lower case, with each run of spaces and tabs as one space. From left to
    right, the longest entry at each place is taken, and matches never overlap. The units are those
    matches and the words outside them, so negators and intensifiers act on phrases and emoticons too.

    ``polar`` gives further polar entries, which override those of the lexicon. Blank entries are ignored.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        polar: Mapping[str, float] | None = None,
        max_inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        if polar:
            added = map_from_arrays(
                lit(list(polar)), lit([float(value) for value in polar.values()])
            )
            rows = lexicon.sparkSession.range(1, numPartitions=1).select(
                explode(added).alias("word", "value")
            )
            others = lexicon.filter(~col("word").isin(list(polar))).select(
                "word", "value", "kind"
            )
            lexicon = others.union(rows.withColumn("kind", lit("polar")))
        entries = lexicon_entries(lexicon).filter(col("key").rlike(r"\S"))
        atoms = _atoms(col("key"))
        longest_first = sort_array(collect_set(size(atoms)), asc=False).alias("value")
        self._entries = Lookup(entries, max_inline_entries)
        self._lengths = Lookup(
            entries.groupBy(atoms[0].alias("key")).agg(longest_first),
            max_inline_entries,
        )

    def score(self, rows: DataFrame, sentence: str = "sentence") -> DataFrame:
        """Add the number of ``polar_units`` and the ``score`` of each row's sentence; both are 0 for a null."""
        scored = self._with_contributions(rows, array(sentence))
        values = col("_contributions")[0]
        return scored.withColumns(
            {"polar_units": size(values), "score": _mean_score(values)}
        ).drop("_contributions")

    def with_scores(self, rows: DataFrame, sentences: str, scores: str) -> DataFrame:
        """Add the array ``scores``, with one for each element of the array ``sentences``."""
        scored = self._with_contributions(rows, col(sentences))
        return scored.withColumn(scores, transform("_contributions", _mean_score)).drop(
            "_contributions"
        )

    def _with_contributions(self, rows: DataFrame, sentences: Column) -> DataFrame:
        def read(sentence: Column) -> Column:
            return _atoms(
                regexp_replace(lower(coalesce(sentence, lit(""))), r"[ \t]+", " ")
            )

        def runs(find: LookupFn) -> Column:
            return transform("_atoms", lambda atoms: _runs(atoms, find))

        def contributed(find: LookupFn) -> Column:
            return zip_with(
                "_atoms",
                "_runs",
                lambda atoms, found: evaluate_once(
                    _match_units(atoms, found, find), contributions
                ),
            )

        rows = with_columns_evaluated_once(rows, _atoms=transform(sentences, read))
        rows = self._lengths.with_column(rows, "_runs", flatten("_atoms"), runs)
        rows = self._entries.with_column(
            rows, "_contributions", flatten("_runs")["text"], contributed
        )
        return with_columns_evaluated_once(
            rows.drop("_atoms", "_runs"), _contributions=col("_contributions")
        )


def _atoms(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"(?s){_WORD}|."), 0)


def _runs(atoms: Column, lengths_from: LookupFn) -> Column:
    """The runs of atoms that may be entries, by their ``start``, the longest first."""

    def starting(atom: Column, start: Column) -> Column:
        def run(length: Column) -> Column:
            text = array_join(
                transform(sequence(start, start + length - 1), lambda n: get(atoms, n)),
                "",
            )
            return struct(
                start.alias("start"), (start + length).alias("end"), text.alias("text")
            )

        return transform(lengths_from(atom), run)

    return flatten(array_compact(transform(atoms, starting)))


def _match_units(atoms: Column, runs: Column, entry_of: LookupFn) -> Column:
    """The entries of the matches taken, with a null wherever other words lie between two of them."""
    found = transform(
        runs,
        lambda run: run.withField("entry", entry_of(run["text"])).dropFields("text"),
    )
    matches = F.filter(found, lambda run: run["entry"].isNotNull())

    def take(taken: Column, match: Column) -> Column:
        is_free = match["start"] >= coalesce(
            try_element_at(taken, lit(-1))["end"], lit(0)
        )
        return when(is_free, concat(taken, array(match))).otherwise(taken)

    def spaced(taken: Column) -> Column:
        def after_gap(match: Column, number: Column) -> Column:
            gap = sequence(
                coalesce(get(taken, number - 1)["end"], match["start"]), match["start"]
            )
            has_word = exists(
                gap, lambda n: (n < match["start"]) & get(atoms, n).rlike(_WORD)
            )
            return when(has_word, array(lit(None), match["entry"])).otherwise(
                array(match["entry"])
            )

        return flatten(transform(taken, after_gap))

    return evaluate_once(
        evaluate_once(
            matches, lambda every: aggregate(every, F.slice(every, 1, 0), take)
        ),
        spaced,
    )


def _mean_score(values: Column) -> Column:
    return coalesce(mean_contribution(values), lit(0.0))
