"""Test text functions against pure Python reference implementations, using random edge-case text."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tenorline import schemas
from tenorline.functions import search, text
from tenorline.operators.scoring import LexiconScorer
from tenorline.operators.tracking import TermTracker
from tenorline.sources.english_words import english_lexicon
from tests.samples import LEXICON
from tests.support import collect_sorted_rows, table

TEXT_FRAGMENTS = [
    *" \t\n\r.!?,;:|\"'#@(%_*\\",
    "  ",
    "é",
    "İ",
    "🙂",
    "http",
    "this",
    "from",
    "a",
    "word",
    "Good",
]
TEXT_FRAGMENTS += [f"{word} " for word, _, _ in LEXICON]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=150,
    max_size=150,
)
few_examples = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def evaluate_expression(spark, values, build_expression):
    df = table(spark, enumerate(values), "n int, text string")
    return [
        value
        for _, value in sorted(df.select("n", build_expression(col("text"))).collect())
    ]


def normalize_text(value):
    return value.lower().encode("ascii", "ignore").decode()


def reference_score(sentence):
    entries = {
        word: (kind, value)
        for word, kind, value in LEXICON
        if value is not None or kind == "negator"
    }
    tokens = [
        entries.get(word, ("", None))
        for word in ["", "", *re.findall("[a-z']+", normalize_text(sentence))]
    ]
    contributions = []
    for i, (kind, value) in enumerate(tokens):
        if kind == "polar":
            is_intensified = tokens[i - 1][0] == "intensifier"
            value *= tokens[i - 1][1] if is_intensified else 1
            value *= -0.5 if tokens[i - 1 - is_intensified][0] == "negator" else 1
            contributions.append(max(-1, min(1, value)))
    return sum(contributions) / len(contributions) if contributions else 0.0


@few_examples
@given(texts)
def test_sentence_splitting_matches_reference(spark, values):
    def reference_sentences(value):
        cleaned = re.sub('[\r|"]', "", value.replace("\n", ". "))
        sentences = [
            sentence.strip(" \t")
            for sentence in re.split(r"(?<=[.!?])(?=[ \t])", cleaned)
        ]
        return [normalize_text(sentence) for sentence in sentences if sentence] or None

    assert evaluate_expression(spark, values, text.sentences) == [
        reference_sentences(value) for value in values
    ]


@few_examples
@given(texts)
def test_tag_extraction_matches_reference(spark, values):
    def reference_tags(value):
        words = [word.rstrip("?:!.,;") for word in value.split(" ")]
        return [
            w
            for w in words
            if len(w) >= 4 and not w.startswith("http") and w not in text.STOP_WORDS
        ]

    assert evaluate_expression(
        spark, values, lambda c: text.extract_tag_words(c, lit(0.5))
    ) == list(map(reference_tags, values))


@few_examples
@given(texts)
def test_scores_match_reference(spark, values):
    df = table(spark, enumerate(values), "n int, sentence string")
    scored_rows = (
        LexiconScorer(table(spark, LEXICON, schemas.LEXICON))
        .score(df)
        .sort("n")
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        [reference_score(value) for value in values]
    )


@pytest.mark.parametrize(
    "pattern",
    ["*", "a", "a*", "*%", "*_*", "a*\\*", "*.*(*", "**", "word*word", "", "*\n*"],
)
def test_only_asterisk_is_treated_as_wildcard(spark, pattern):
    values = [
        "",
        "a",
        "ab",
        "b%",
        "a_b",
        "a\\b",
        "x.y(z",
        "xy(",
        "word",
        "word\nword",
        "Word word",
        None,
    ]
    regex = ".*".join(map(re.escape, pattern.split("*")))
    expected = [
        value is not None and bool(re.fullmatch(regex, value, re.DOTALL))
        for value in values
    ]
    assert (
        list(
            map(
                bool,
                evaluate_expression(
                    spark, values, lambda _: search.match_wildcard("text", pattern)
                ),
            )
        )
        == expected
    )


def test_search_parser_ignores_unsupported_clauses():
    query = "tag:9:30 OR colour:red OR zelvara OR TAG:x OR  tag:y OR location:"
    assert search.parse_clauses(query) == {("tag", "9:30"), ("location", "")}
    assert search.parse_clauses(None) == set()


def test_neutral_sentences_have_no_tags_and_non_ascii_text_can_be_preserved(spark):
    assert evaluate_expression(
        spark, ["long words"], lambda c: text.extract_tag_words(c, lit(-0.0))
    ) == [None]
    assert evaluate_expression(
        spark, ["Zürich"], lambda c: text.normalize(c, ascii_only=False)
    ) == ["zürich"]


@pytest.mark.parametrize("max_inline_entries", [100, 2], ids=["inline", "joined"])
def test_inline_and_joined_lexicons_produce_same_scores(
    spark, as_if_large, max_inline_entries
):
    expected = {
        "very good match.": 0.75,
        "not good result!": -0.25,
        "Not very bad #brexit deal.": 0.375,
        "utterly great": 1.0,
        "very not good": -0.25,
        "somehow good, blank": 0.5,
        "good and plain": 0.25,
        "good bad": 0.0,
        "trains run.": 0.0,
        "": 0.0,
        None: 0.0,
    }
    df = table(
        spark, enumerate([*expected, *["good bad"] * 9]), "n int, sentence string"
    )
    scorer = LexiconScorer(table(spark, LEXICON, schemas.LEXICON), max_inline_entries)
    scored_rows = scorer.score(df).collect()
    assert len(scored_rows) == df.count()
    assert {row.sentence: row.score for row in scored_rows} == expected


@pytest.mark.parametrize("max_inline_entries", [100, 1], ids=["inline", "joined"])
def test_terms_match_whole_words_in_any_order(spark, max_inline_entries):
    terms_df = table(
        spark,
        [("Brexit deal",), ("#deal",), ("#deal",), ("dea",), ("!!",), ("k",)],
        schemas.TRACKED_TERMS,
    )
    posts = [
        (1, "DEAL on #brexit"),
        (1, "deal"),
        (2, "brexit_deal"),
        (3, None),
        (4, "K"),
    ]
    tracker = TermTracker(terms_df, max_inline_entries)
    posts = table(spark, posts, "id long, text string")
    assert collect_sorted_rows(tracker.deliveries(posts)) == [
        (1, "#deal", 2),
        (1, "Brexit deal", 1),
    ]
    assert collect_sorted_rows(tracker.keep_tracked(posts)) == [
        (1, "DEAL on #brexit"),
        (1, "deal"),
    ]


def test_english_lexicon_scores_english_sentences(spark):
    df = table(spark, [("A really good day",), ("It wasn't great",)], "sentence string")
    assert collect_sorted_rows(
        LexiconScorer(english_lexicon(spark)).score(df), "score"
    ) == [(-0.375,), (0.625,)]
