"""Subtree sums for every node of a forest, computed by centroid decomposition.

A component's centroid is the deepest node whose subtree holds more than half of the component's weight.
That subtree's total is added to every node from the centroid up to the component's root. Removing the
centroid leaves components of at most half the weight, which are processed recursively. Even a chain
therefore takes a logarithmic number of levels, where bottom-up propagation would take a linear number.

Spark keeps splitting a component while it has more than ``COMPONENT_NODES`` nodes. Smaller components
are hash-partitioned across tasks, which run the same algorithm on NumPy arrays.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, when, xxhash64

from tenorline.operators.frames import union_all
from tenorline.operators.joins import JoinSide
from tenorline.runtime import ScratchTables, distribute_package, shuffle_partitions

COMPONENT_NODES = 1024
_NODES_PER_CALL = 50_000
_CALLS_PER_TASK = 4


def compute_subtree_sums(
    nodes: DataFrame,
    paths: DataFrame,
    sum_cols: Mapping[str, str],
    scratch: ScratchTables,
) -> DataFrame:
    """Add subtree sums to ``nodes``. ``sum_cols`` maps each output column to the integer column to sum.

    ``nodes`` must be materialized. Each row has its id ``node``, its ``parent``, its ``depth``, its tree's root
    as ``component``, its subtree ``weight`` (every node weighs at least 1), and the id of one ``path``
    through it. ``paths`` holds the ``node`` and ``parent`` at each ``depth`` of each ``path``.
    """
    distribute_package(nodes.sparkSession)
    num_buckets = max(
        nodes.count() // _NODES_PER_CALL,
        _CALLS_PER_TASK * shuffle_partitions(nodes.sparkSession),
    )
    nodes = nodes.withColumns(dict.fromkeys(sum_cols, lit(0).cast("long")))
    small_components = []
    while True:
        component_sizes = nodes.groupBy("component").agg(
            count("*").alias("size"), F.max("weight").alias("top_weight")
        )
        large_components = JoinSide(
            component_sizes.filter(col("size") > COMPONENT_NODES), keep=scratch.table
        )
        if not large_components.count:
            break
        small_components.append(
            large_components.joined_to(nodes, ["component"], "left_anti", size="size")
        )
        split_nodes = _split_at_centroids(
            large_components.joined_to(nodes, ["component"], size="size"),
            paths,
            sum_cols,
            scratch,
        )
        nodes = scratch.table(split_nodes.select(nodes.columns))

    def add_local_sums(bucket: pa.Table) -> pa.Table:
        parents = pc.index_in(
            bucket["parent"], value_set=bucket["node"].combine_chunks()
        )
        parent_in_component = pc.equal(
            bucket["component"].take(parents), bucket["component"]
        ).fill_null(False)
        values = np.column_stack([bucket[input_col] for input_col in sum_cols.values()])
        local_sums = compute_local_subtree_sums(
            np.array(pc.if_else(parent_in_component, parents, -1)),
            np.array(bucket["weight"]),
            values,
        )
        updated_sums = {
            name: np.array(bucket[name]) + local_sums[:, i]
            for i, name in enumerate(sum_cols)
        }
        return pa.table(
            {name: updated_sums.get(name, bucket[name]) for name in bucket.column_names}
        )

    bucketed = union_all([*small_components, nodes]).withColumn(
        "call", pmod(xxhash64("component"), lit(num_buckets))
    )
    return (
        bucketed.groupBy("call")
        .applyInArrow(add_local_sums, bucketed.schema.toNullable())
        .drop("call")
    )


def compute_local_subtree_sums(
    parents: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``values`` over each subtree. ``parents`` is -1 for a root; ``weights`` are subtree weights."""
    sums = np.zeros_like(values)
    active_indices = np.arange(len(parents))
    weights = weights.copy()
    while len(active_indices):
        roots = _tops(parents)
        on_centroid_path = 2 * weights > weights[roots]
        is_centroid = on_centroid_path.copy()
        is_centroid[parents[on_centroid_path & (parents >= 0)]] = False
        in_centroid_subtree = is_centroid[_tops(np.where(is_centroid, -1, parents))]

        totals = np.zeros((len(active_indices), values.shape[1]), values.dtype)
        removed_weights = np.zeros_like(weights)
        np.add.at(
            totals,
            roots[in_centroid_subtree],
            values[active_indices[in_centroid_subtree]],
        )
        removed_weights[roots[is_centroid]] = weights[is_centroid]
        sums[active_indices[on_centroid_path]] += totals[roots[on_centroid_path]]
        weights[on_centroid_path] -= removed_weights[roots[on_centroid_path]]

        keep_mask = ~is_centroid
        new_indices = np.append(np.where(keep_mask, np.cumsum(keep_mask) - 1, -1), -1)
        active_indices = active_indices[keep_mask]
        parents = new_indices[parents[keep_mask]]
        weights = weights[keep_mask]
    return sums


def _tops(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node's tree by pointer jumping."""
    roots = np.where(parents < 0, np.arange(len(parents)), parents)
    while not np.array_equal(next_roots := roots[roots], roots):
        roots = next_roots
    return roots


def _split_at_centroids(
    nodes: DataFrame,
    paths: DataFrame,
    sum_cols: Mapping[str, str],
    scratch: ScratchTables,
) -> DataFrame:
    """Decompose large components by one level. Each centroid and each of its child subtrees becomes a component."""

    def to_join_side(df: DataFrame) -> JoinSide:
        return JoinSide(df, keep=scratch.table)

    on_centroid_path = 2 * col("weight") > col("top_weight")
    deepest_node = F.max(
        struct(
            *[
                col(name).alias(f"centroid_{name}")
                for name in ("depth", "node", "weight")
            ]
        )
    )
    centroids = (
        nodes.filter(on_centroid_path)
        .groupBy("component")
        .agg(deepest_node.alias("centroid"))
    )
    nodes = to_join_side(centroids.select("component", "centroid.*")).joined_to(
        nodes, ["component"]
    )

    # A deeper node descends from the centroid if its path passes through it; the path's next node is its new root.
    join_keys = ["path", "centroid_depth"]
    is_deeper = col("depth") > col("centroid_depth")
    path_edges = paths.select("path", col("depth") - 1, "parent", "node").toDF(
        *join_keys, "passed", "branch"
    )
    lookup_keys = to_join_side(nodes.filter(is_deeper).select(join_keys).distinct())
    nodes = to_join_side(
        lookup_keys.joined_to(path_edges, join_keys, "left_semi")
    ).joined_to(nodes, join_keys, "left")
    is_centroid = col("node") == col("centroid_node")
    is_descendant = is_deeper & col("passed").eqNullSafe(col("centroid_node"))

    totals = [
        F.sum(input_col).alias(f"total_{name}") for name, input_col in sum_cols.items()
    ]
    nodes = to_join_side(
        nodes.filter(is_centroid | is_descendant).groupBy("component").agg(*totals)
    ).joined_to(nodes, ["component"])
    # The centroid adds its own value later, as a single-node component, so avoid double counting it here.
    increments = {
        name: when(
            on_centroid_path,
            col(f"total_{name}") - when(is_centroid, col(input_col)).otherwise(0),
        ).otherwise(0)
        for name, input_col in sum_cols.items()
    }
    new_root = (
        when(is_centroid, col("node"))
        .when(is_descendant, col("branch"))
        .otherwise(col("component"))
    )
    new_weight = col("weight") - when(
        on_centroid_path & ~is_centroid, col("centroid_weight")
    ).otherwise(0)
    return nodes.withColumns(
        {name: col(name) + increments[name] for name in sum_cols}
        | {"component": new_root, "weight": new_weight}
    )
