"""Tests for phrase and emoticon scoring against a reference implementation. All sentences are synthetic."""

import random
import re

import pytest

from tenorline import schemas
from tenorline.learning.model_scorer import ModelScorer
from tenorline.operators.phrases import PhraseScorer
from tenorline.plans.defaults import POLAR_PHRASES
from tests.samples import LEXICON, raw_post
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    table,
)

WORD_LIST = [
    *LEXICON,
    ("not bad", "polar", -1.0),
    ("by no means", "negator", None),
    ("kind of", "intensifier", 0.5),
    ("bad ", "polar", -0.125),
    ("good good good good good good", "polar", 1.0),
    ("süß", "polar", 0.625),
    (":", "polar", 0.0625),
    (" ", "polar", 1.0),
    ("", "polar", 1.0),
]


def reference_score(sentence):
    entries = {
        word: (kind, value)
        for word, kind, value in WORD_LIST
        if word.strip() and kind != "sarcasm"
    }
    entries = {
        word: entry
        for word, entry in entries.items()
        if entry[0] == "negator" or entry[1] is not None
    }
    entries |= {word: ("polar", value) for word, value in POLAR_PHRASES.items()}
    remaining, tokens = (
        re.sub("[ \t]+", " ", (sentence or "").lower()),
        [(None, None)] * 2,
    )
    while remaining:
        candidates = (
            word
            for word in entries
            if not re.fullmatch(r"(?:[^\W\d_]|'){2}", remaining[len(word) - 1 :][:2])
        )
        token = max(
            filter(remaining.startswith, candidates),
            key=len,
            default=re.match(r"(?:[^\W\d_]|')*", remaining)[0],
        )
        remaining, tokens = remaining[len(token) or 1 :], tokens + [
            entries.get(token, (None, None))
        ] * bool(token)
    scores = []
    for (second_prev_kind, _), (prev_kind, factor), (kind, value) in zip(
        tokens, tokens[1:], tokens[2:]
    ):
        if kind == "polar":
            value, modifier_kind = (
                (value * factor, second_prev_kind)
                if prev_kind == "intensifier"
                else (value, prev_kind)
            )
            scores.append(
                max(-1, min(1, value * (-0.5 if modifier_kind == "negator" else 1)))
            )
    return len(scores), sum(scores) / max(len(scores), 1)


@pytest.mark.parametrize("inline_entries", [1000, 0], ids=["constant", "joined"])
def test_scores_match_reference_implementation(spark, inline_entries):
    rng = random.Random(1)
    parts = [
        *(word for word, *_ in WORD_LIST),
        *POLAR_PHRASES,
        "NOT",
        "So",
        "by no",
        "ly",
        "'",
        "é",
        "7",
        ",",
        "\t",
    ]
    separators = ["", " ", " "]
    sentences = [
        "".join(part + rng.choice(separators) for part in rng.choices(parts, k=n % 12))
        for n in range(1500)
    ]
    sentences += [None, "good " * 2000]
    scorer = PhraseScorer(
        table(spark, WORD_LIST, schemas.LEXICON), POLAR_PHRASES, inline_entries
    )
    scored = scorer.score(table(spark, enumerate(sentences), "id int, sentence string"))
    actual = sorted(collect_sorted_rows(scored, "id", "polar_units", "score"))
    assert_same_rows(
        actual,
        [
            (sentence_id, *reference_score(sentence))
            for sentence_id, sentence in enumerate(sentences)
        ],
    )
    assert not re.search(
        "Python|Arrow" + "|Exchange" * bool(inline_entries), get_executed_plan(scored)
    )


def test_score_posts_uses_longest_matching_entry(spark):
    text = "Not bad! Not  very good. Not badly. Very 🙂 today. 🔥🔥🔥 wow. Not, 😡"
    scorer = ModelScorer(
        PhraseScorer(table(spark, LEXICON, schemas.LEXICON), POLAR_PHRASES)
    )
    scored = scorer.score_posts(
        table(spark, [raw_post(1, text)], schemas.RAW_POSTS)
    ).first()
    assert [sentence.score for sentence in scored.sentences] == [
        0.5,
        -0.25,
        0.0,
        0.75,
        0.5,
        0.375,
    ]
