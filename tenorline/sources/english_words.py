"""A small built-in English sentiment lexicon for users who do not have their own."""

from pyspark.sql import DataFrame, SparkSession

from tenorline import schemas

# Common sentiment words grouped by polarity score, followed by intensifiers and negators.
_WORDS_BY_POLARITY = {
    1.0: "amazing brilliant excellent fantastic outstanding perfect superb wonderful",
    0.75: "beautiful best delighted great happy love loved proud",
    0.5: "better enjoy fun glad good helpful kind like nice safe strong thanks win",
    0.25: "calm clear easy fair fine hope okay",
    -0.25: "boring dull late odd slow tired unclear",
    -0.5: "bad broken fail failed lose poor sad unfair weak worse wrong",
    -0.75: "angry cruel hate hated nasty ugly useless",
    -1.0: "awful disgusting dreadful horrible terrible worst",
}
POLARITY = {
    word: score for score, words in _WORDS_BY_POLARITY.items() for word in words.split()
}
INTENSIFIERS = {
    "barely": 0.25,
    "slightly": 0.5,
    "quite": 1.125,
    "really": 1.25,
    "very": 1.5,
    "extremely": 2.0,
}
NEGATORS = (
    "no",
    "not",
    "never",
    "isn't",
    "wasn't",
    "aren't",
    "don't",
    "doesn't",
    "didn't",
    "can't",
    "won't",
)


def english_lexicon(spark: SparkSession) -> DataFrame:
    """Return the built-in lexicon as a DataFrame with the ``LEXICON`` schema."""
    entries = [(word, "polar", score) for word, score in POLARITY.items()]
    entries += [
        (word, "intensifier", multiplier) for word, multiplier in INTENSIFIERS.items()
    ]
    entries += [(word, "negator", None) for word in NEGATORS]
    return spark.createDataFrame(entries, schemas.LEXICON)
