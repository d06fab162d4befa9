"""Test seeded alignment against a reference Smith-Waterman implementation and injected benchmark copies."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorline.llm import decontamination, seeds
from tenorline.llm.decontamination import (
    SUFFICIENT_MATCHED_WORDS,
    GAP,
    MATCH,
    MIN_MATCHED_WORDS,
    MISMATCH,
)
from tenorline.llm.words import Words
from tenorline.runtime import ScratchTables
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    VOCABULARY,
    deduplicate_by_id,
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
)
from tests.support import collect_sorted_rows, table

BENCHMARK_SCHEMA = "item_id long, text string"
ITEMS = [prose(1000 + item_id, 20 + 5 * item_id) for item_id in range(12)]


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, start=1):
        for j, b in enumerate(passage, start=1):
            match_score = MATCH if a == b else MISMATCH
            scores[i, j] = max(
                0,
                scores[i - 1, j - 1] + match_score,
                scores[i - 1, j] + GAP,
                scores[i, j - 1] + GAP,
            )
    return scores.max()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_smith_waterman_matches_reference(item, passage):
    assert decontamination.smith_waterman(np.array(item), np.array(passage))[
        0
    ] == reference_alignment_score(item, passage)


def test_detects_edited_copies_with_full_text_alignment_score(spark):
    copies = [
        apply_random_edits(ITEMS[n % 12], n, len(ITEMS[n % 12].split()) * (n % 5) // 12)
        for n in range(60)
    ]
    rows = [
        (n, f"{prose(n, n)} {copy} {prose(-n, 40)}") for n, copy in enumerate(copies)
    ]
    rows += [(n, prose(n, 300)) for n in range(100, 150)]
    rows += [(200, f"{prose(5, 50)} {' '.join(ITEMS[9].split()[:6])} {prose(6, 50)}")]
    benchmark = table(spark, list(enumerate(ITEMS)), BENCHMARK_SCHEMA)
    actual = collect_sorted_rows(
        decontamination.find_leaks(documents(spark, rows), benchmark, block_bytes=1500),
        "doc_id",
        "item_id",
        "score",
    )
    expected = []
    for n, text in rows[:60]:
        item = ITEMS[n % 12].split()
        expected.append(
            (
                n,
                n % 12,
                reference_alignment_score(item, text.replace(".", " ").split())
                / (MATCH * len(item)),
            )
        )
    assert sorted(actual) == expected


def test_thirteen_word_match_of_long_item_counts_as_leak(spark):
    rows = [
        (
            n,
            f"{prose(n, 50)} {' '.join(ITEMS[11].split()[20 : 20 + n])} {prose(-n, 50)}",
        )
        for n in (12, 13)
    ]
    leaks = decontamination.find_leaks(
        documents(spark, rows), table(spark, [(1, ITEMS[11])], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(leaks, "doc_id", "score") == [(13, 13 / 75)]


def test_detects_frequent_item_and_ignores_shared_instruction(spark):
    instruction = prose(77, 9)
    items = [(n, f"{instruction} {item}") for n, item in enumerate(ITEMS)]
    rows = [(n, items[3][1]) for n in range(200)] + [
        (n, f"{instruction} {prose(n, 30)}") for n in range(200, 260)
    ]
    leaks = decontamination.find_leaks(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert sorted(collect_sorted_rows(leaks, "doc_id", "item_id")) == [
        (n, 3) for n in range(200)
    ]


@pytest.mark.parametrize(
    ("n_items", "block_bytes"), [(9, 1500), (9, 1 << 20), (600, 1 << 20)]
)
def test_reports_leak_for_every_item_containing_passage(spark, n_items, block_bytes):
    passage, prefix = prose(50, 60), prose(51, 40)
    items = [(n, f"{passage} {prose(2000 + n, 10)}") for n in range(n_items)]
    rows = [(n, f"{prefix} {passage} unrelated{n}") for n in range(3)] + [
        (3, items[4][1]),
        (4, prose(52, 300)),
    ]
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    leaks = decontamination.find_leaks(
        documents(spark, rows, 1), benchmark, block_bytes=block_bytes
    ).collect()
    start = len(prefix) + 1
    full_copy_scores = {row.item_id: row.score for row in leaks if row.doc_id == 3}
    assert sorted(tuple(row) for row in leaks if row.doc_id != 3) == [
        (n, item_id, 60 / 70, start, start + len(passage))
        for n in range(3)
        for item_id in range(n_items)
    ]
    assert full_copy_scores == {
        n: reference_alignment_score(text.split(), items[4][1].split()) / (MATCH * 70)
        for n, text in items
    }


def test_detects_short_and_edited_copies_of_shared_passages(spark):
    short_passage = prose(60, 10)
    long_passage = prose(61, 60)
    items = [
        (n, f"{prose(3000 + n, 3 + n % 5)} {short_passage if n < 12 else long_passage}")
        for n in range(24)
    ]
    rows = [
        (0, f"{prose(62, 40)} {short_passage} {prose(63, 40)}"),
        (1, f"{prose(64, 40)} {apply_random_edits(long_passage, 1, 12)}"),
    ]
    leaks = decontamination.find_leaks(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert sorted(collect_sorted_rows(leaks, "doc_id", "item_id", "score")) == [
        (
            n // 12,
            n,
            reference_alignment_score(
                item.split(), rows[n // 12][1].replace(".", " ").split()
            )
            / (MATCH * len(item.split())),
        )
        for n, item in items
    ]


@pytest.mark.parametrize("n_others", [0, 40])
def test_detects_copies_regardless_of_corpus_word_frequency(spark, n_others):
    common_words = VOCABULARY[:20]
    item = f"{' '.join(common_words)} {prose(70, 40, VOCABULARY[20:])}"
    # Synthetic copy with a word inserted after every third word, so only isolated seeds match.
    fragmented_copy = " other ".join(
        " ".join(common_words[n : n + 3]) for n in range(0, 18, 3)
    )
    rows = [
        (0, f"{prose(71, 500)} {' '.join(common_words[:13])}"),
        (1, fragmented_copy),
    ]
    rows += [(2 + n, prose(n, 1000, common_words)) for n in range(n_others)]
    leaks = decontamination.find_leaks(
        documents(spark, rows), table(spark, [(1, item)], BENCHMARK_SCHEMA)
    )
    assert sorted(collect_sorted_rows(leaks, "doc_id", "score")) == [
        (0, 26 / 120),
        (1, 31 / 120),
    ]


def test_leak_spans_ties_and_edge_case_rows(spark):
    uppercase_copy = ITEMS[0].upper().replace(" ", ", ")
    rows = [
        (1, f"🙂 {uppercase_copy}! {prose(1, 200)} {ITEMS[0]}"),
        (2, f"{prose(2, 30_000)} {ITEMS[1]}"),
        *edge_case_rows(),
    ]
    items = [
        (0, ITEMS[0]),
        (0, ITEMS[0]),
        (5, ITEMS[0]),
        (None, ITEMS[1]),
        (7, None),
        (8, ""),
        (9, "same row"),
    ]
    docs = documents(spark, rows)
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    actual = {
        row.doc_id: row
        for row in decontamination.flag_contaminated(docs, benchmark).collect()
    }
    assert set(actual) == set(deduplicate_by_id(rows)) and {
        n for n, row in actual.items() if row.contaminated
    } == {1, 2}
    spans = [
        (2, 2 + len(uppercase_copy)),
        (len(rows[0][1]) - len(ITEMS[0]), len(rows[0][1])),
    ]
    assert [(*leak[:4], leak.n_items) for leak in actual[1].leaks] == [
        (0, 1.0, *span, 2) for span in spans
    ]
    pairs = decontamination.find_leaks(docs, benchmark).filter("doc_id = 1")
    assert sorted(collect_sorted_rows(pairs)) == [
        (1, item_id, 1.0, *spans[0]) for item_id in (0, 5)
    ]
    assert [leak.item_id for leak in actual[2].leaks] == [None]
    assert (actual[9000].score, actual[9000].leaks) == (0.0, [])


def test_detects_copies_in_script_without_spaces(spark):
    # Synthetic sequences of Chinese characters.
    item, prefix, unrelated = (
        "".join(chr(0x4E00 + start + 7 * n) for n in range(30))
        for start in (0, 300, 600)
    )
    rows = [
        (1, item),
        (2, f"{prefix}abc{item[:14]}的{item[15:]}{unrelated}"),
        (3, unrelated),
    ]
    leaks = decontamination.find_leaks(
        documents(spark, rows), table(spark, [(1, item)], BENCHMARK_SCHEMA)
    )
    assert sorted(collect_sorted_rows(leaks, "doc_id", "score", "start", "end")) == [
        (1, 1.0, 0, 30),
        (2, 57 / 60, 33, 63),
    ]


def test_seed_selection_drops_common_phrase_but_keeps_frequently_copied_passage(spark):
    item = VOCABULARY[:30]
    texts = [" ".join(item)] + [" ".join(item[5:8])] * 20 + [" ".join(item[15:25])] * 50
    items = table(
        spark, [(7, " ".join(item), 1)], "item_no long, text string, copies long"
    )
    with ScratchTables(spark, "test") as scratch:
        selected_seeds = seeds.select_rare_seeds(
            items, table(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA), 3, scratch
        ).collect()
    ngram_hashes = (
        Words.of_any_script([" ".join(item)]).ngrams(3)[1].view(np.int64).tolist()
    )
    assert sorted(ngram_hashes.index(row.gram) for row in selected_seeds) == [
        pos for pos in range(28) if pos != 5
    ]


def test_recall_against_brute_force_alignment(spark):
    items = [prose(4000 + n, 24 + 4 * n, VOCABULARY[:40]) for n in range(8)]
    copies = [
        apply_random_edits(
            items[n % 8], n, len(items[n % 8].split()) * (1 + n % 7) // 10
        )
        for n in range(280)
    ]
    rows = [
        (n, f"{prose(n, 150, VOCABULARY[:40])} {copy}") for n, copy in enumerate(copies)
    ]
    expected = set()
    for item_id, item_hashes in enumerate(
        Words.of_any_script([text]).hashes for text in items
    ):
        min_score = MATCH * min(
            max(0.4 * len(item_hashes), MIN_MATCHED_WORDS), SUFFICIENT_MATCHED_WORDS
        )
        for doc_id, text in rows:
            if (
                decontamination.smith_waterman(
                    item_hashes, Words.of_any_script([text]).hashes
                )[0]
                >= min_score
            ):
                expected.add((doc_id, item_id))
    leaks = decontamination.find_leaked_passages(
        documents(spark, rows), table(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    )
    actual = set(collect_sorted_rows(leaks.passages, "doc_id", "item_id"))
    print(f"found {len(actual)} of {len(expected)} copies")
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 150


@pytest.mark.parametrize("block_bytes", [1 << 20, 40_000])
def test_text_shared_by_many_items_yields_one_row_per_document(
    spark, monkeypatch, request, block_bytes
):
    if block_bytes < 1 << 20:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(decontamination, "_PART_BYTES", 10_000)
        monkeypatch.setattr(seeds, "_SIEVE_CELLS", 1)
    instruction = prose(80, 15)
    items = [
        (n, f"{instruction} {prose(5000 + n, 12 if n == 9 else 20, VOCABULARY[:600])}")
        for n in range(500)
    ]
    rows = [(n, f"{instruction} {prose(n, 20, VOCABULARY[600:])}") for n in range(200)]
    rows += [(200, items[4][1]), (201, prose(81, 99))]
    leaks = decontamination.find_leaked_passages(
        documents(spark, rows),
        table(spark, items, BENCHMARK_SCHEMA),
        block_bytes=block_bytes,
    )
    assert sorted(
        collect_sorted_rows(leaks.passages, "doc_id", "item_id", "n_items", "score")
    ) == [
        *[(n, 9, 500, 15 / 27) for n in range(200)],
        (200, 4, 1, 1.0),
    ]
    members = (
        leaks.passages.filter("doc_id >= 199")
        .drop("item_id")
        .join(leaks.members, "class_id")
    )
    assert sorted(collect_sorted_rows(members, "doc_id", "item_id")) == [
        *[(199, n) for n in range(500)],
        (200, 4),
    ]


def test_detects_copy_when_first_item_for_each_seed_does_not_match(spark):
    item = VOCABULARY[:40]
    items = [
        (n, " ".join(item[n : n + 3] + VOCABULARY[100 + 9 * n : 109 + 9 * n]))
        for n in range(38)
    ]
    benchmark = table(spark, [*items, (99, " ".join(item))], BENCHMARK_SCHEMA)
    leaks = decontamination.find_leaked_passages(
        documents(spark, [(1, " ".join(item))]), benchmark
    )
    assert collect_sorted_rows(leaks.passages, "doc_id", "item_id", "score") == [
        (1, 99, 1.0)
    ]


def test_empty_tables(spark, no_documents):
    assert (
        decontamination.find_leaks(
            no_documents, table(spark, [(1, ITEMS[0])], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        decontamination.find_leaks(
            documents(spark, [(1, ITEMS[0])]), table(spark, [], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    leaks = decontamination.find_leaked_passages(
        no_documents, table(spark, [], BENCHMARK_SCHEMA)
    )
    assert leaks.passages.collect() == leaks.members.collect() == []
