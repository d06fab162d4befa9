"""Tests for PageRank, shortest paths, connected components and communities against reference results on small graphs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tenorline.operators import clusters, influence
from tenorline.plans import people
from tenorline.plans.shared_sql import TABLE_CTES, USER_CTES
from tenorline.runtime import get_shared_dir
from tenorline.sources import files
from tests.support import collect_sorted_rows, run_sql, table, write_tables


def link_table(spark, links):
    return table(spark, links, "src string, dst string")


def node_table(spark, nodes):
    return table(spark, [(node,) for node in nodes], "node string")


def skewed_links():
    """Return a graph with a source hub and a sink hub (each on about a third of the links), a cycle and dangling nodes."""
    rng = random.Random(5)
    users = [f"u{n}" for n in range(30)]
    links = {("speaker", user) for user in users} | {
        (user, "star") for user in users[:25]
    }
    links |= {tuple(rng.sample(users, 2)) for _ in range(25)}
    return sorted(
        links
        | {("u1", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "a")}
    )


def reference_page_rank(users, links, weights, iterations):
    user_index = {user: n for n, user in enumerate(users)}
    src, dst = (
        np.array([user_index[link[endpoint]] for link in links]) for endpoint in (0, 1)
    )
    out_degree = np.bincount(src, minlength=len(users))
    teleport = np.array([weights.get(user, 0) for user in users]) / sum(
        weights.values()
    )
    ranks = teleport
    for _ in range(iterations):
        contributions = np.bincount(dst, ranks[src] / out_degree[src], len(users))
        ranks = 0.15 * teleport + 0.85 * (
            contributions + ranks[out_degree == 0].sum() * teleport
        )
    return {user: rank for user, rank in zip(users, ranks) if rank > 0}


def modularity(edges, community_by_node):
    volume = Counter(community_by_node[node] for edge in edges for node in edge)
    internal_edge_count = sum(
        community_by_node[a] == community_by_node[b] for a, b in edges
    )
    return internal_edge_count / len(edges) - sum(
        (v / 2 / len(edges)) ** 2 for v in volume.values()
    )


def sequential_louvain(edges):
    """Run the standard single-machine Louvain algorithm as a baseline."""
    community_by_node, total_degree = {
        node: node for edge in edges for node in edge
    }, 2 * len(edges)
    while True:
        weights = defaultdict(Counter)
        for a, b in edges:
            weights[community_by_node[a]][community_by_node[b]] += 1
            weights[community_by_node[b]][community_by_node[a]] += 1
        degree = {
            node: sum(neighbours.values()) for node, neighbours in weights.items()
        }
        assignment, volume, moved = {node: node for node in weights}, dict(degree), True
        while moved:
            moved = False
            for node, neighbours in weights.items():
                community_weights = Counter({assignment[node]: 0})
                for neighbour, weight in neighbours.items():
                    community_weights[assignment[neighbour]] += weight * (
                        neighbour != node
                    )
                volume[assignment[node]] -= degree[node]
                best = max(
                    community_weights,
                    key=lambda c: (
                        community_weights[c] * total_degree - volume[c] * degree[node],
                        c == assignment[node],
                    ),
                )
                moved |= best != assignment[node]
                assignment[node] = best
                volume[best] += degree[node]
        if len(set(assignment.values())) == len(assignment):
            return community_by_node
        community_by_node = {
            node: assignment[community] for node, community in community_by_node.items()
        }


def test_fixed_iteration_page_rank_matches_reference_when_salted(spark, as_if_large):
    links = skewed_links()
    weights = {"speaker": 3, "u2": 1, "loner": 2, "star": 1}
    users = sorted({node for link in links for node in link} | {"loner", "unreached"})
    seeds = table(spark, weights.items(), "userid string, weight long")
    ranks = dict(
        collect_sorted_rows(
            influence.page_rank_fixed_iterations(link_table(spark, links), seeds, 7)
        )
    )
    assert ranks == pytest.approx(
        reference_page_rank(users, links, weights, 7), rel=1e-9
    )


def test_user_influence_is_within_one_percent_of_reference(spark, data_dir):
    users = [
        user
        for (user,) in run_sql(f"WITH {TABLE_CTES}, {USER_CTES} FROM users", data_dir)[
            1
        ]
    ]
    links = run_sql(f"WITH {TABLE_CTES}, {USER_CTES} FROM links", data_dir)[1]
    rows = collect_sorted_rows(people.user_influence_rank(spark, data_dir))
    assert {user: rank for user, rank, _ in rows} == pytest.approx(
        reference_page_rank(users, links, dict.fromkeys(users, 1), 300), rel=0.01
    )
    assert sum(rank for _, rank, _ in rows) == pytest.approx(1, abs=1e-9)
    assert {user: in_degree for user, _, in_degree in rows if in_degree} == Counter(
        dst for _, dst in links
    )


def test_distances_have_no_depth_limit_and_report_smallest_predecessor(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(18)]
    links = [
        ("s", "y"),
        ("s", "x"),
        ("y", "c0"),
        ("x", "c0"),
        ("c5", "s"),
        ("other", "s"),
        *chain,
    ]
    actual = clusters.distances(
        link_table(spark, links), table(spark, [("s",)], "userid string")
    )
    expected = {("s", 0, None), ("x", 1, "s"), ("y", 1, "s"), ("c0", 2, "x")}
    assert set(collect_sorted_rows(actual)) == expected | {
        (dst, n + 3, src) for n, (src, dst) in enumerate(chain)
    }


def test_long_chain_converges_to_one_component(spark):
    chain = [f"n{n:04d}" for n in range(1500)]
    links = [*zip(chain, chain[1:]), ("y", "x")]
    components = clusters.components(
        node_table(spark, [*chain, "x", "y", "alone"]), link_table(spark, links)
    )
    assert Counter(collect_sorted_rows(components, "group", "members")) == {
        ("n0000", 1500): 1500,
        ("x", 2): 2,
        ("alone", 1): 1,
    }


def test_components_are_unchanged_when_salted(spark, as_if_large):
    links = [("hub", f"u{n}") for n in range(12)] + [("y", "x")]
    components = clusters.components(
        node_table(spark, {node for link in links for node in link}),
        link_table(spark, links),
    )
    assert Counter(collect_sorted_rows(components, "group", "members")) == {
        ("hub", 13): 13,
        ("x", 2): 2,
    }


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    nodes = [f"{clique}{n}" for clique in "abcdef" for n in range(5)]
    links = [(a, b, 1) for a in nodes for b in nodes if a < b and a[0] == b[0]]
    links += [(f"{a}0", f"{b}1", 1) for a, b in zip("abcdef", "bcdefa")]
    weighted_links = table(spark, links, "src string, dst string, weight int")
    actual = collect_sorted_rows(
        clusters.communities(node_table(spark, [*nodes, "z"]), weighted_links)
    )
    assert actual == [(node, f"{node[0]}0", 5) for node in nodes] + [("z", "z", 1)]


def test_communities_approach_baseline_modularity_and_are_deterministic(
    spark, data_dir
):
    undirected_edges_sql = f"WITH {TABLE_CTES}, {USER_CTES} SELECT DISTINCT least(src, dst), greatest(src, dst) FROM links"
    edges = run_sql(undirected_edges_sql, data_dir)[1]
    rows = collect_sorted_rows(people.user_communities(spark, data_dir))
    community_by_user = {user: community for user, community, _ in rows}
    assert modularity(edges, community_by_user) >= 0.8 * modularity(
        edges, sequential_louvain(edges)
    )

    sizes = Counter(community_by_user.values())
    for user, community, member_count in rows:
        assert (
            community <= user
            and community_by_user[community] == community
            and member_count == sizes[community]
        )
    assert collect_sorted_rows(people.user_communities(spark, data_dir)) == rows


@pytest.mark.parametrize("job", [people.user_communities, people.user_influence_rank])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).isEmpty()


def test_page_rank_does_not_modify_caller_session_config(spark, monkeypatch):
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")
    observed_configs = set()
    original_advance = influence._Walk.advance

    def spy_advance(walk, values, steps):
        observed_configs.add(tuple(map(spark.conf.get, config_keys)))
        return original_advance(walk, values, steps)

    monkeypatch.setattr(influence._Walk, "advance", spy_advance)
    links = table(spark, [("a", "b")], "src string, dst string")
    seeds = table(spark, [("a", 1.0)], "userid string, weight double")
    assert influence.page_rank_fixed_iterations(links, seeds, 2).count() == 2
    assert observed_configs == {("true", "8")}


def test_components_cleans_up_intermediate_iteration_files(spark):
    links = table(spark, [(n, n + 1) for n in range(20)], "src int, dst int")
    assert (
        clusters.components(links.selectExpr("src AS node"), links)
        .select("group")
        .distinct()
        .count()
        == 1
    )
    assert (
        files.list_dir(spark, f"{get_shared_dir(spark)}/tenorline", "components") == []
    )
