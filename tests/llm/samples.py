"""Small test corpora. All words, insults, pages and notices are synthetic."""

import random
import re
from itertools import product

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string"
VOCABULARY = [
    "".join(parts) for parts in product("bdklmnprst", "aeiou", "dlmnrs", "aeio")
]
# Column names that the operators use internally and that may also appear in an input.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "score",
    "size",
    "token",
    "count",
    "kept",
    "flagged",
    "ids",
    "lines",
    "numbers",
    "offset",
)


def prose(seed, num_words, vocabulary=VOCABULARY):
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def apply_random_edits(text, seed, num_edits):
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + (not words))
        words[index : index + rng.choice([0, 1, 1])] = rng.choice(
            [[], [f"new{rng.random()}"]]
        )
    return " ".join(words)


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    docs = table(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)
    return docs.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def edge_case_rows(start_id=9000):
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and a null ID."""
    texts = [
        None,
        "",
        " \t\n ",
        "\x00 \U0001f642   İ",
        prose(start_id, 30_000),
        "twice the same row",
    ]
    rows = list(enumerate(texts, start=start_id))
    return [
        *rows,
        rows[-1],
        (start_id + 10, "a lesser text"),
        (start_id + 10, "the greater text"),
        (None, "no id at all"),
    ]


def deduplicate_by_id(rows):
    """Deduplicate as the keyed operators do: keep the maximum text per non-null ID, treating null text as empty."""
    text_by_id = {}
    for doc_id, text in rows:
        if doc_id is not None:
            text_by_id[doc_id] = max(text_by_id.get(doc_id, ""), text or "")
    return dict(sorted(text_by_id.items()))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
