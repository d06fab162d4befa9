"""Test the prefix trie and its centroid rollup against a tuple-based reference trie."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size, split

from tenorline.llm import centroids
from tenorline.llm import conversations as ordering
from tenorline.llm.prefix_trie import build_prefix_trie
from tests.llm.chats import (
    group_by_conversation,
    generate_conversation,
    make_conversations_df,
    edge_case_turns,
    build_trie,
)
from tests.support import collect_sorted_rows, table

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def reference_subtree_sums(parents, values):
    sums = values.copy()
    for node in reversed(range(len(parents))):
        if parents[node] >= 0:
            sums[parents[node]] += sums[node]
    return sums


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 6), st.integers(1, 50), st.integers(-9, 9)),
        min_size=1,
        max_size=80,
    )
)
def test_centroid_decomposition_matches_reference_subtree_sums(nodes):
    parent_offsets, weights, values = np.array(nodes).T
    parents = np.maximum(np.arange(len(nodes)) - parent_offsets, -1)
    actual = centroids.compute_local_subtree_sums(
        parents, reference_subtree_sums(parents, weights), values[:, None]
    )
    assert actual[:, 0].tolist() == reference_subtree_sums(parents, values).tolist()


def test_chain_decomposition_has_logarithmic_depth(monkeypatch):
    calls, original_tops = [], centroids._tops
    monkeypatch.setattr(
        centroids, "_tops", lambda parents: calls.append(1) or original_tops(parents)
    )
    heights = np.arange(2**14, 0, -1)
    sums = centroids.compute_local_subtree_sums(
        np.arange(2**14) - 1, heights, np.ones((2**14, 1), int)
    )
    assert sums[:, 0].tolist() == heights.tolist() and len(calls) <= 2 * 15


@pytest.mark.parametrize(
    "component_nodes", [1024, 12], ids=["in_tasks", "split_by_spark"]
)
def test_nodes_and_ends_match_reference_trie(
    spark, monkeypatch, request, component_nodes
):
    monkeypatch.setattr(centroids, "COMPONENT_NODES", component_nodes)
    if component_nodes < 100:
        monkeypatch.setattr(ordering, "SEGMENT_TURNS", 7)
        request.getfixturevalue("as_if_large")
    rows = [
        row
        for i in range(150)
        for row in generate_conversation(i % 110, i - 20, 1 + i % 9)
    ]
    # Add branches along one long conversation, and a first turn shared by a third of all conversations.
    rows += [
        row for i in range(12) for row in generate_conversation(7, 500 + i, 5 * i + 1)
    ]
    rows += [(500 + i, 999, "user", f"Bye {i % 3}.") for i in range(0, 12, 2)]
    rows += [
        (i, -1, "system", "Be kind.") for i in range(0, 130, 2)
    ] + edge_case_turns()
    turns_by_conv = group_by_conversation(
        rows, lambda text: hashlib.sha256(text.encode()).hexdigest()
    )
    expected = build_trie(
        {
            conv_id: [row[1:] for row in turns]
            for conv_id, turns in turns_by_conv.items()
        }
        | {-99: [], 777: []}
    )

    trie = build_prefix_trie(
        make_conversations_df(spark, rows),
        ids=table(spark, [(-99,), (777,), (3,), (None,)], "conv_id long"),
    )
    assert sorted(collect_sorted_rows(trie.nodes, *NODE_COLUMNS)) == [
        row[:-1] for row in expected
    ]
    assert sorted(collect_sorted_rows(trie.ends)) == [
        (*row[:2], member) for row in expected for member in row[-1]
    ]


def test_saved_tokens_uses_custom_token_count_expression(spark):
    # Synthetic conversations that share their first turn.
    rows = [
        (n, 10 * turn, "user", f"own {n}" if turn else "three short words")
        for n in range(4)
        for turn in (0, 1)
    ]
    nodes = build_prefix_trie(
        make_conversations_df(spark, rows), tokens=size(split("text", " "))
    ).nodes
    columns = ("depth", "n_leaves", "saved_tokens", "turn", "role", "n_tokens")
    assert sorted(collect_sorted_rows(nodes.filter("conv_id = 0"), *columns)) == [
        (0, 4, 9, None, None, 0),
        (1, 4, 9, 0, "user", 3),
        (2, 1, 0, 10, "user", 2),
    ]


def test_empty_input_yields_at_most_a_root_node(spark):
    empty_df = make_conversations_df(spark, [])
    assert build_prefix_trie(empty_df).nodes.collect() == []
    root_only = build_prefix_trie(empty_df, ids=table(spark, [(5,)], "conv_id long"))
    assert (
        collect_sorted_rows(root_only.nodes, *NODE_COLUMNS),
        collect_sorted_rows(root_only.ends),
    ) == ([(5, 0, None, 1, 0, 1, 0)], [(5, 0, 5)])
