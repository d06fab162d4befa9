"""Tests comparing the bidirectional search with brute force, on whole and segmented conversations."""

import hashlib
from itertools import product

import pytest

from tenorline.llm import conversation_repair, edit_lattice
from tenorline.llm import conversations as ordering
from tests.llm.chats import (
    brute_force_repair,
    group_by_conversation,
    generate_conversation,
    make_conversations_df,
    find_faults,
    edge_case_turns,
    repair_report,
)
from tests.support import collect_sorted_rows, table


def build_lattice_layers(turns):
    return [role[0] + fault for (role, _), fault in zip(turns, find_faults(turns))] + [
        edit_lattice.END
    ]


def test_search_matches_brute_force_on_all_short_conversations():
    turn_templates = [
        *product(["system", "user", "assistant", "tool"], ["{}.", "{}"]),
        ("user", " "),
    ]
    for length in range(5):
        for sequence in product(turn_templates, repeat=length):
            turns = [
                (role, text.format(index))
                for index, (role, text) in enumerate(sequence)
            ]
            assert (
                edit_lattice.find_shortest_path(build_lattice_layers(turns))
                == brute_force_repair(turns)[:2]
            )


def test_search_tie_breaking_matches_brute_force_on_long_conversations():
    for seed in range(150):
        turns = [row[2:] for row in generate_conversation(seed, 0, 5 + seed % 40)]
        assert (
            edit_lattice.find_shortest_path(build_lattice_layers(turns))
            == brute_force_repair(turns)[:2]
        )


def test_search_returns_none_for_unreachable_end_state():
    assert (
        edit_lattice.find_shortest_path(
            ["u", "a"], edit_lattice.ASKED, edit_lattice.OPENED
        )
        is None
    )


@pytest.mark.parametrize("segment_turns", [1024, 4], ids=["whole", "in_segments"])
def test_reports_and_repaired_turns_match_brute_force(
    spark, monkeypatch, request, segment_turns
):
    monkeypatch.setattr(ordering, "SEGMENT_TURNS", segment_turns)
    monkeypatch.setattr(conversation_repair, "FAN_IN", 5)
    if segment_turns < 10:
        request.getfixturevalue("as_if_large")
    rows = [
        row
        for seed in range(80)
        for row in generate_conversation(seed, seed - 5, 1 + seed % 23)
    ]
    rows += generate_conversation(7, 500, 90) + edge_case_turns()
    expected = {
        conv_id: repair_report(turns)
        for conv_id, turns in group_by_conversation(rows).items()
    }

    repairs = conversation_repair.repair_conversations(
        make_conversations_df(spark, rows)
    )
    assert sorted(collect_sorted_rows(repairs.reports())) == sorted(
        (conv_id, *report[:-1]) for conv_id, report in expected.items()
    )
    assert sorted(collect_sorted_rows(repairs.turns())) == sorted(
        (conv_id, index, *turn)
        for conv_id, report in expected.items()
        for index, turn in enumerate(report[-1])
    )
    assert set("".join(report[-2] for report in expected.values())) == set("DIKR")
    assert repairs.segments.filter(f"length(initials) > {segment_turns}").isEmpty()


def test_repairs_conversation_with_missing_duplicate_and_truncated_turns(spark):
    # A synthetic conversation with a missing answer, a duplicate question and a truncated final turn.
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (3, "user", "Well?"),
        (4, "user", "Well?"),
    ]
    rows = [(1, *row) for row in [*turns, (5, "assistant", "I thi")]]
    repairs = conversation_repair.repair_conversations(
        make_conversations_df(spark, rows)
    )
    assert collect_sorted_rows(repairs.reports()) == [(1, 1, 0, 1, 1, 2, 6, "KKIKDK")]
    assert [
        role[0]
        for _, role in sorted(collect_sorted_rows(repairs.turns(), "turn", "role"))
    ] == list("suaua")


def test_empty_input_returns_no_reports_or_turns(spark):
    repairs = conversation_repair.repair_conversations(make_conversations_df(spark, []))
    assert repairs.reports().collect() == repairs.turns().collect() == []


def test_sha256_concat_by_key_matches_hash_of_concatenated_text(spark):
    rows = [(1, n, None if n % 7 == 0 else f"é{n}") for n in range(25_000)] + [
        (2, 0, None),
        (3, 0, ""),
        (3, 1, ""),
    ]
    chunks = table(spark, rows[::-1], "id long, number long, text string")
    concatenated = {1: ",".join(f"é{n}" for n in range(25_000) if n % 7), 2: "", 3: ","}
    assert dict(
        collect_sorted_rows(
            ordering.sha256_concat_by_key(chunks, ["id"], "number", ",")
        )
    ) == {
        key: hashlib.sha256(text.encode()).hexdigest()
        for key, text in concatenated.items()
    }
