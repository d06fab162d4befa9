"""Build a prefix trie over conversation turns and compute the tokens that prefix sharing would save.

A node's id is the XOR of the 128-bit hashes of its turns, each hashed with its position. A single running
aggregate therefore yields each conversation's full path at any depth, without shuffling any text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    min_by,
    sha2,
    struct,
    when,
    xxhash64,
)

from tenorline.llm.centroids import compute_subtree_sums
from tenorline.llm.conversations import index_turns, with_running_totals, select_turns
from tenorline.llm.documents import sanitize_text
from tenorline.operators.frames import union_all
from tenorline.operators.joins import skew_join
from tenorline.runtime import ScratchTables, save_table

_ROOT_ID = "0:0"
_HASH_HALVES = ("high", "low")
_SUBTREE_AGGREGATES = {"n_leaves": "is_leaf", "saved_tokens": "own_saving"}
_NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    *_SUBTREE_AGGREGATES,
    "turn",
    "role",
    "n_tokens",
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, keyed by ``depth`` and the minimum ``conv_id`` of its members.

    A node's members are the conversations that share its prefix. ``nodes`` holds each node's
    ``parent_conv_id``, member count ``n_convs`` and ``n_children``. Over the node's subtree (inclusive),
    ``n_leaves`` counts leaf nodes and ``saved_tokens`` sums the duplicate tokens of all members but one.
    ``turn``, ``role`` and ``n_tokens`` describe the prefix's last turn in conversation ``conv_id``.
    ``ends`` maps each ``member`` to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    conversations: DataFrame, tokens: Column | None = None, ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie over the role and text of all turns, with an empty root at depth 0.

    ``tokens`` gives the length of a turn and defaults to its code point count. ``ids`` optionally lists
    every ``conv_id``; conversations with no rows then become members of the root and terminate there.

    Rows are ordered by ``turn`` (nulls first), with ties broken by role and text hash. Duplicate rows
    count as additional turns, and a null role or text is treated as empty. Texts and conversations are
    never truncated. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    If there are no conversations, the trie has no nodes, not even a root.
    """
    with ScratchTables(conversations.sparkSession, "trie") as scratch:
        paths = scratch.table(
            _paths(
                conversations,
                length(sanitize_text()) if tokens is None else tokens,
                scratch,
            )
        )
        members = union_all([paths, _build_root_members(paths, ids)])
        nodes = _build_nodes(members, scratch)

        subtree_sums = compute_subtree_sums(
            nodes.filter(col("depth") > 0), paths, _SUBTREE_AGGREGATES, scratch
        )
        root = F.max(when(col("depth") == 0, struct(*nodes.columns))).alias("root")
        totals = nodes.agg(
            root,
            *[F.sum(value).alias(name) for name, value in _SUBTREE_AGGREGATES.items()],
        )
        aggregated = subtree_sums.unionByName(
            totals.filter(col("root").isNotNull()).select(
                "root.*", *_SUBTREE_AGGREGATES
            )
        )

        terminals = members.filter(col("depth") == col("n_turns")).select(
            "node", col("path").alias("member")
        )
        ends = skew_join(
            terminals,
            nodes.select("node", "path", "depth", "n_convs"),
            ["node"],
            size="n_convs",
        )
        return PrefixTrie(
            save_table(
                aggregated.withColumnRenamed("path", "conv_id").select(*_NODE_COLUMNS)
            ),
            save_table(ends.select(col("path").alias("conv_id"), "depth", "member")),
        )


def _paths(
    conversations: DataFrame, tokens: Column, scratch: ScratchTables
) -> DataFrame:
    """Return one row per turn with its conversation id (``path``) and its node, parent and top-level subtree ids."""
    turns = select_turns(
        conversations, coalesce(tokens.cast("long"), lit(0)).alias("n_tokens")
    )
    indexed_turns = index_turns(
        turns.withColumn("text", sha2("text", 256)), ["turn", "role", "text"], scratch
    )
    turn_hash = {
        half: xxhash64(lit(half), "place", "role", "text") for half in _HASH_HALVES
    }
    xor_terms = turn_hash | {
        f"first_{half}": when(col("place") == 0, turn_hash[half]).otherwise(0)
        for half in _HASH_HALVES
    }

    def hash_short_conversations(df: DataFrame) -> DataFrame:
        running_window = (
            Window.partitionBy("conv_id")
            .orderBy("place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {
                name: bit_xor(term).over(running_window)
                for name, term in xor_terms.items()
            }
        )

    def hash_long_conversations(df: DataFrame) -> DataFrame:
        return with_running_totals(
            df.withColumns(xor_terms),
            "segment",
            ["place"],
            list(xor_terms),
            bit_xor,
            _xor,
        )

    def format_node_id(halves: list[Column]) -> Column:
        return concat_ws(":", *map(F.hex, halves))

    return indexed_turns.union(
        hash_short_conversations, hash_long_conversations
    ).select(
        col("conv_id").alias("path"),
        (col("place") + 1).alias("depth"),
        format_node_id([col(half) for half in _HASH_HALVES]).alias("node"),
        format_node_id(
            [_xor(col(half), turn_hash[half]) for half in _HASH_HALVES]
        ).alias("parent"),
        format_node_id([col(f"first_{half}") for half in _HASH_HALVES]).alias(
            "component"
        ),
        "n_turns",
        "turn",
        "role",
        "n_tokens",
    )


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _build_root_members(paths: DataFrame, ids: DataFrame | None) -> DataFrame:
    turn_counts = paths.filter(col("depth") == 1).select("path", "n_turns")
    if ids is not None:
        default_counts = ids.select(col("conv_id").cast("long"), lit(0)).dropna()
        turn_counts = (
            turn_counts.union(default_counts)
            .groupBy("path")
            .agg(F.max("n_turns").alias("n_turns"))
        )
    return turn_counts.withColumns(
        {"depth": lit(0), "node": lit(_ROOT_ID), "n_tokens": lit(0)}
    )


def _build_nodes(members: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Materialize the nodes. ``weight`` is the turn count of a node's subtree, derived from its members' lengths."""
    nodes = scratch.table(
        members.groupBy("node", "parent", "depth", "component", "role").agg(
            F.min("path").alias("path"),
            min_by("turn", "path").alias("turn"),
            count("*").alias("n_convs"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum(col("n_turns") - col("depth") + 1).alias("weight"),
        )
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    parents = nodes.select("node", "path", "n_convs").toDF(
        "parent", "parent_conv_id", "siblings"
    )
    enriched = skew_join(nodes, parents, ["parent"], "left", size="siblings").drop(
        "siblings"
    )
    enriched = enriched.join(child_counts, "node", "left").fillna(0, ["n_children"])
    metrics = {
        "is_leaf": (col("n_children") == 0).cast("long"),
        "own_saving": (col("n_convs") - 1) * col("n_tokens"),
    }
    return scratch.table(enriched.withColumns(metrics))
