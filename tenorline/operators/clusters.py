"""Shortest paths, connected components and community detection on a graph of ``src``, ``dst`` edges.

Components and communities both use graph contraction: each iteration merges nodes with a
neighbour and remaps the edges to the merged nodes, shrinking the graph. Every iteration is
checkpointed, so losing an executor requires recomputing at most that iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tenorline.operators.frames import union_all
from tenorline.operators.joins import JoinSide, skew_join
from tenorline.runtime import (
    ScratchTables,
    checkpoint,
    materialize_with_metrics,
    save_table,
)

# Maximum number of BFS levels kept as separate tables before they are compacted into one.
_LEVELS_PER_TABLE = 16


def distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the minimum ``hops`` from the ``userid`` in ``sources`` to each reachable user by breadth-first search.

    ``via`` is the smallest predecessor on a shortest path. Path length is unlimited.
    Edges into visited users are pruned during the search, so later iterations read less data.
    """
    frontier = JoinSide(
        sources.select(
            "userid", lit(0).alias("hops"), lit(None).cast("string").alias("via")
        )
    )
    levels = [frontier.rows]
    with ScratchTables(edges.sparkSession, "distances") as scratch:
        active_edges, metrics = materialize_with_metrics(
            scratch.table, edges, links=count("*")
        )
        # Track the levels visited since the last pruning. No remaining edge leads to an earlier level.
        recent, n_traversed = [frontier.rows], 0
        while frontier.count:
            reached = frontier.joined_to(active_edges, ["src"], userid="src").groupBy(
                col("dst").alias("userid")
            )
            candidates = reached.agg(
                (F.min("hops") + 1).alias("hops"),
                F.min("src").alias("via"),
                count("*").alias("ways"),
            )
            unvisited = JoinSide(
                candidates.join(
                    union_all(recent).select("userid"), "userid", "left_anti"
                ),
                ways=F.sum("ways"),
            )
            frontier, n_traversed = unvisited, n_traversed + (
                unvisited.measures["ways"] or 0
            )
            levels.append(frontier.rows.drop("ways"))
            recent.append(frontier.rows)
            if frontier.count and (
                4 * n_traversed > metrics["links"] or len(recent) > _LEVELS_PER_TABLE
            ):
                visited = JoinSide(union_all(recent).select("userid"))
                remaining = visited.joined_to(
                    active_edges, ["dst"], "left_anti", userid="dst"
                )
                pruned_edges, metrics = materialize_with_metrics(
                    scratch.table, remaining, links=count("*")
                )
                scratch.release(active_edges)
                active_edges, recent, n_traversed = pruned_edges, [frontier.rows], 0
            if len(levels) > _LEVELS_PER_TABLE:
                levels = [save_table(union_all(levels))]
    return union_all(levels)


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected component's smallest node (``group``) and size (``members``).

    Each iteration relabels every node with the minimum of itself and its neighbours in hash order.
    This shrinks a path by a constant factor, so the iteration count is logarithmic in its length
    (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    merges = []
    with ScratchTables(edges.sparkSession, "components") as scratch:
        graph, metrics = materialize_with_metrics(
            scratch.table,
            _symmetrize_edges(edges.select("src", "dst")),
            links=count("*"),
        )
        while metrics["links"]:
            # Each seed is used for two iterations: the first gives a hub the minimum label in its
            # neighbourhood, and the second merges all of its neighbours into it.
            def sort_key(node: str, seed: int = len(merges) // 2):
                return struct(
                    xxhash64(lit(seed), node).alias("place"), col(node).alias("node")
                )

            min_neighbours = graph.groupBy("src").agg(
                F.min(sort_key("dst")).alias("first")
            )
            merge = JoinSide(
                _to_merge_mapping(
                    min_neighbours.select(
                        "src", least(sort_key("src"), "first")["node"].alias("dst")
                    )
                )
            )
            merges.append(merge)
            remaining = (
                _apply_merge_mapping(graph, merge, "src", "dst")
                .filter(col("src") != col("dst"))
                .distinct()
            )
            previous, (graph, metrics) = graph, materialize_with_metrics(
                scratch.table, remaining, links=count("*")
            )
            scratch.release(previous)
    return _groups(nodes, merges)


def communities(
    nodes: DataFrame, edges: DataFrame, min_gain: float = 0.02
) -> DataFrame:
    """Label each ``node`` with its community's smallest node (``group``) and size (``members``).

    ``edges`` must list each undirected edge once, with an integer ``weight``. In each iteration, every
    community picks the neighbour with the highest modularity gain and merges into it if that neighbour
    is larger and is not itself moving. Iteration stops when the relative modularity gain falls below
    ``min_gain``. Weights are summed as integers, so the result is deterministic.
    """
    with ScratchTables(edges.sparkSession, "communities") as scratch:
        return _groups(nodes, _modularity_merges(edges, min_gain, scratch))


def _modularity_merges(
    edges: DataFrame, min_gain: float, scratch: ScratchTables
) -> list[JoinSide]:
    graph, metrics = materialize_with_metrics(
        scratch.table, _symmetrize_edges(edges), total=F.sum("weight")
    )
    total_weight = metrics["total"]
    merges = []
    best_modularity = float("-inf")
    best_iteration = 0
    while total_weight:
        internal_weight = F.sum(
            when(col("src") == col("dst"), col("weight")).otherwise(0)
        )
        group_stats = graph.groupBy("src").agg(
            F.sum("weight").alias("volume"), internal_weight.alias("inside")
        )
        modularity_term = col("inside") / total_weight - F.pow(
            col("volume") / total_weight, 2
        )
        volumes = JoinSide(
            group_stats, modularity=F.sum(modularity_term.cast("decimal(38,30)"))
        )
        modularity = float(volumes.measures["modularity"])
        converged = modularity > 0 and modularity < best_modularity * (1 + min_gain)
        if modularity > best_modularity:
            best_modularity = modularity
            best_iteration = len(merges)
        if converged:
            break
        merge = JoinSide(_select_best_merges(graph, volumes, total_weight))
        if not merge.count:
            break
        merges.append(merge)
        remapped = _apply_merge_mapping(graph, merge, "src", "dst")
        previous = graph
        graph = scratch.table(
            remapped.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        scratch.release(previous)
    return merges[:best_iteration]


def _select_best_merges(
    edges: DataFrame, volumes: JoinSide, total_weight: int
) -> DataFrame:
    external_edges = edges.filter(col("src") != col("dst"))
    with_volumes = volumes.joined_to(external_edges, ["src"]).drop("inside")
    with_volumes = volumes.joined_to(
        with_volumes, ["dst"], src="dst", volume="other_volume"
    )
    gain = col("weight") - col("volume") / total_weight * col("other_volume")
    src_key, dst_key = (
        struct(
            col(volume).alias("volume"),
            xxhash64(node).alias("place"),
            col(node).alias("node"),
        )
        for volume, node in (("volume", "src"), ("other_volume", "dst"))
    )
    # The tiebreaker is symmetric, so both endpoints always select the globally best edge.
    tiebreaker = xxhash64(least("src", "dst"), greatest("src", "dst"))
    candidate = struct(
        gain.alias("gain"),
        tiebreaker.alias("tie"),
        "dst",
        (dst_key > src_key).alias("larger"),
    )
    proposals = (
        with_volumes.filter(gain > 0)
        .groupBy("src")
        .agg(F.max(candidate).alias("choice"))
        .filter("choice.larger")
        .select("src", "choice.dst")
    )
    moves = JoinSide(proposals)
    return _to_merge_mapping(
        moves.joined_to(moves.rows, ["dst"], "left_anti", src="dst", dst="onward")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return edges.select(
        inline(both_directions),
        *[name for name in edges.columns if name not in ("src", "dst")]
    )


def _to_merge_mapping(moves: DataFrame) -> DataFrame:
    return moves.filter(col("src") != col("dst")).select(
        col("src").alias("old"), col("dst").alias("new")
    )


def _apply_merge_mapping(df: DataFrame, mapping: JoinSide, *columns: str) -> DataFrame:
    for name in columns:
        df = (
            mapping.joined_to(df, [name], "left", old=name)
            .withColumn(name, coalesce("new", name))
            .drop("new")
        )
    return df


def _groups(nodes: DataFrame, merges: Sequence[JoinSide]) -> DataFrame:
    labelled = nodes.select("node", col("node").alias("label"))
    for merge in merges:
        labelled = _apply_merge_mapping(labelled, merge, "label")
        if not merge.is_small:
            labelled = checkpoint(labelled)
    labelled = checkpoint(labelled)
    groups = labelled.groupBy("label").agg(
        F.min("node").alias("group"), count("*").alias("members")
    )
    return skew_join(labelled, groups, ["label"]).select("node", "group", "members")
