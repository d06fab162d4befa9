"""Small synthetic conversations and pure-Python reference implementations of the conversation operators."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

from tests.llm.samples import prose
from tests.support import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# Column names that the operators use internally and that may also appear in an input.
CONFLICTING_COLUMNS = (
    "place",
    "segment",
    "n_turns",
    "fault",
    "path",
    "node",
    "parent",
    "depth",
    "weight",
    "audit",
    "layers",
)
WHITE_SPACE = " \t\n\v\f\r"


def make_conversations_df(spark, rows):
    return (
        table(spark, rows, TURNS_SCHEMA)
        .repartition(3)
        .selectExpr("*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMNS])
    )


def generate_conversation(seed, conv_id, num_turns):
    """Generate a conversation from a small pool of texts, so that all fault types and shared prefixes occur."""
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool"]
    text_pool = ["Yes.", "No! \n", "cut off", " \t", "Why?", "é🙂."]
    texts = [
        rng.choice(text_pool) if rng.random() < 3 / (turn + 3) else f"{turn}."
        for turn in range(num_turns)
    ]
    return [
        (conv_id, turn + turn // 5, rng.choice(roles), text)
        for turn, text in enumerate(texts)
    ]


def edge_case_turns(start_id=9000):
    """Return turns covering nulls in every column, ties, duplicate rows, invalid roles and a very long text."""
    return [
        (start_id, None, None, None),
        (start_id + 1, None, "user", "Only nulls."),
        (start_id + 1, None, "assistant", "For turns."),
        *[(start_id + 2, 4, "user", "Again.")] * 9,
        (start_id + 2, None, "", "No role."),
        (start_id + 2, -3, "User", ""),
        (start_id + 3, 0, "sage", prose(1, 30_000) + "."),
        (start_id + 3, 2**40, "user", "\x00 "),
        (None, 0, "user", "No conversation."),
    ]


def group_by_conversation(rows, tiebreaker=lambda text: text):
    """Group (turn, role, text) tuples by conversation ID, sorted in the order the operators use."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns,
            key=lambda row: (row[0] is not None, row[0], row[1], tiebreaker(row[2])),
        )
        for conv_id, turns in turns_by_id.items()
    }


def find_faults(turns):
    def classify_turn(index, role, text):
        if not text.strip(WHITE_SPACE):
            return "b"
        return (
            "d"
            if (role, text) in turns[:index]
            else "" if text.rstrip(WHITE_SPACE)[-1] in ".!?" else "t"
        )

    return [classify_turn(index, *turn) for index, turn in enumerate(turns)]


def brute_force_repair(turns):
    """Return the cost, audit string and turns of the optimal repair of (role, text) rows, by exhaustive search."""
    faults = find_faults(turns)

    @cache
    def find_best_repair(index, initials, consecutive_inserts):
        if not re.fullmatch("s?(ua)*u?", initials):
            return float("inf"), "", ()
        initials, candidates = re.sub("s?(ua)+", "ua", initials), []

        def add_candidate(cost, edit_code, emitted_turns, rows_consumed=1):
            next_initials = initials + "".join(
                role[:1] or "?" for role, _ in emitted_turns
            )
            suffix_repair = find_best_repair(
                index + rows_consumed,
                next_initials,
                0 if rows_consumed else consecutive_inserts + 1,
            )
            candidates.append(
                (
                    cost + suffix_repair[0],
                    edit_code + suffix_repair[1],
                    (*emitted_turns, *suffix_repair[2]),
                )
            )

        for role in ("user", "assistant") if consecutive_inserts < 3 else ():
            add_candidate(2, "I", [(role, "")], rows_consumed=0)
        if index == len(turns):
            candidates.append((0 if initials in ("", "ua") else float("inf"), "", ()))
        else:
            add_candidate(3, "D", [])
            if faults[index] in ("", "t"):
                add_candidate(len(faults[index]), "K", [turns[index]])
                for role in ("user", "assistant"):
                    add_candidate(
                        2 + len(faults[index]), "R", [(role, turns[index][1])]
                    )
        return min(candidates)

    return find_best_repair(0, "", 0)


def repair_report(rows):
    """Return a conversation's gap count, three fault counts, illegal transition count, cost, audit and repaired turns."""
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    return (
        gaps,
        *map(find_faults(turns).count, "bdt"),
        illegal_transitions,
        *brute_force_repair(turns),
    )


def build_trie(turns_by_id):
    """Build a trie over (role, text) lists keyed by ID. Return one row per node, including the IDs that end there."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(turns_by_id.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def collect_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in collect_subtree(child)
            ),
        ]

    return sorted(
        (
            conv_ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            sum(not children[descendant] for descendant in collect_subtree(node)),
            sum(
                (len(ids_by_prefix[descendant]) - 1) * len(descendant[-1][1])
                for descendant in collect_subtree(node)
                if descendant
            ),
            [conv_id for conv_id in conv_ids if len(turns_by_id[conv_id]) == len(node)],
        )
        for node, conv_ids in ids_by_prefix.items()
    )
