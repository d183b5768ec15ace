"""Test graph operators on long chains, hubs and cycles against Python reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest

from repotide.operators import graph
from repotide.operators import pagerank as pagerank_module
from repotide.operators.communities import iter_community_passes, detect_communities
from repotide.operators.graph import (
    connected_components,
    find_forest_roots,
    find_nearest_sources,
)
from repotide.operators.pagerank import pagerank
from repotide.plans.repositories import queries, sql
from repotide.scratch import keep_as_table
from tests.helpers import rows_of, run_sql


def compute_distances(edges, start) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            frontier.append(neighbour)
    return distances


def group_by_label(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def solve_pagerank(nodes: list, edges) -> list[tuple]:
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T, [0.15 / len(nodes)] * len(nodes)
    )
    return list(
        zip(nodes, weights.sum(axis=0), (pytest.approx(s, rel=1e-7) for s in scores))
    )


def test_connected_components_on_long_chain_hub_and_random_graph(spark):
    rng = random.Random(5)
    edges = [*pairwise(range(1_000)), *[(2_000, 2_001 + n) for n in range(500)]]
    edges += [tuple(rng.sample(range(3_000, 3_300), 2)) for _ in range(170)]
    degenerate_edges = [edges[0], (9_000, 9_000), (9_001, None)]
    edges_df = spark.createDataFrame(edges + degenerate_edges, "a long, b long")
    expected = set()
    unvisited = {node for edge in edges for node in edge}
    while unvisited:
        component = frozenset(compute_distances(edges, unvisited.pop()))
        expected.add(component)
        unvisited -= component
    assert (
        group_by_label(rows_of(connected_components(edges_df), "node", "component"))
        == expected
    )


@pytest.mark.parametrize("length", [6, 2_000])
def test_nearest_sources_breaks_ties_by_smallest_source(spark, length):
    rng, chain_end = random.Random(6), 200 + length
    edges = [tuple(rng.sample(range(100), 2)) for _ in range(110)]
    edges += [
        *pairwise(range(200, chain_end + 1)),
        (201, 200),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    shortcut = [
        200 + length // 4,
        *range(5_000, 5_000 + length // 5),
        chain_end - length // 3,
    ]
    edges += pairwise(shortcut)
    sources = [
        (3, "m"),
        (3, "c"),
        (40, "b"),
        (202, "z"),
        (chain_end, "y"),
        (9_999, "alone"),
    ]
    expected = {}
    for start, source in sources:
        for node, hops in compute_distances(edges, start).items():
            expected[node] = min(expected.get(node, (hops, source)), (hops, source))
    result_df = find_nearest_sources(
        spark.createDataFrame(edges, "a long, b long"),
        spark.createDataFrame(sources, "node long, source string"),
    )
    assert rows_of(result_df) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_nearest_sources_converges_quickly_on_long_chain_with_leaves(spark):
    edges = [*pairwise(range(2_001)), *[(node, 10_000 + node) for node in range(2_001)]]
    with patch.object(graph, "keep_as_table", wraps=graph.keep_as_table) as write_spy:
        result_df = find_nearest_sources(
            spark.createDataFrame(edges, "a long, b long"),
            spark.createDataFrame([(0, "b"), (2_000, "a")], "node long, source string"),
        )
    expected_chain = [
        (node, *min((node, "b"), (2_000 - node, "a"))) for node in range(2_001)
    ]
    expected_leaves = [
        (10_000 + node, hops + 1, source) for node, hops, source in expected_chain
    ]
    assert rows_of(result_df) == expected_chain + expected_leaves
    assert write_spy.call_count <= 32


def test_forest_roots_on_deep_chain_orphan_and_cycles(spark):
    chain = [(0, None), *[(child, parent) for parent, child in pairwise(range(300))]]
    orphans_and_cycles = [
        (400, 999),
        (401, 400),
        (500, 501),
        (501, 500),
        (502, 500),
        (600, 600),
    ]
    result_df = find_forest_roots(
        spark.createDataFrame(chain + orphans_and_cycles, "node long, parent long")
    )
    assert rows_of(result_df) == [
        *[(node, 0, node) for node in range(300)],
        (400, 400, 0),
        (401, 400, 1),
        *[(node, None, None) for node in (500, 501, 502, 600)],
    ]


def test_pagerank_converges_despite_closed_cycles(spark):
    edges = [(1, 2), (2, 1), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4)]
    links = [(via, a, 1, 0) for via, (a, _) in enumerate(edges)]
    links += [(via, b, 0, 1) for via, (_, b) in enumerate(edges)] + [(99, 7, 1, 1)]
    ranks_df = pagerank(
        spark.range(1, 9).toDF("node"),
        spark.createDataFrame(links, "via long, node long, leaves int, arrives int"),
    )
    assert rows_of(ranks_df) == solve_pagerank(
        [*range(1, 9)], [(*edge, 1) for edge in edges]
    )


@pytest.mark.parametrize("store", ["sample", "awkward"])
def test_repository_influence_matches_reference_pagerank(spark, request, store):
    store_dir = request.getfixturevalue(store)
    nodes = [node for (node,) in rows_of(run_sql(store_dir, "SELECT id FROM repos"))]
    expected = solve_pagerank(nodes, rows_of(run_sql(store_dir, sql.INFLUENCE_EDGES)))
    assert rows_of(queries.repository_influence(spark, store_dir)) == expected


def test_community_detection_separates_teams_with_one_shared_member(spark):
    teams = [range(0, 5), range(10, 15), range(20, 22)]
    memberships = [
        (node, 100 * team[0] + n) for team in teams for node in team for n in range(3)
    ]
    memberships += [(0, -1), (10, -1), (30, -2)]
    result_df = detect_communities(
        spark.createDataFrame(memberships, "node long, member long")
    )
    assert group_by_label(rows_of(result_df, "node", "community")) == set(
        map(frozenset, teams)
    )


def test_community_detection_iterates_until_modularity_converges(spark):
    ring = [
        ((member + offset) % 600, member)
        for member in range(600)
        for offset in range(16)
    ]
    passes = iter_community_passes(
        spark.createDataFrame(ring, "node long, member long")
    )
    modularity = [value for _, value in passes]
    assert modularity[-1] > modularity[6] + 0.01
    assert modularity[-1] - modularity[-3] < 0.002


def test_repository_communities_are_connected_with_high_modularity(spark, sample):
    edges = rows_of(run_sql(sample, sql.COMMITTER_EDGES))
    actual = rows_of(queries.repository_communities(spark, sample))
    weighted_degree = defaultdict(int)
    for a, b, weight in edges:
        weighted_degree[a] += weight
        weighted_degree[b] += weight
    assert {repo: degree for repo, degree, _, _ in actual} == weighted_degree

    labels = {repo: label for repo, _, label, _ in actual}
    members = {min(group): group for group in group_by_label(labels.items())}
    assert all(size == len(members[label]) for _, _, label, size in actual)
    pairs = [edge[:2] for edge in edges]
    assert all(
        group <= compute_distances(pairs, label).keys()
        for label, group in members.items()
    )

    total_degree = sum(weighted_degree.values())
    internal_degree = sum(
        2 * weight for a, b, weight in edges if labels[a] == labels[b]
    )
    expected_fraction = sum(
        (sum(map(weighted_degree.get, group)) / total_degree) ** 2
        for group in members.values()
    )
    assert internal_degree / total_degree - expected_fraction >= 0.4


def test_pagerank_iterations_do_not_broadcast(spark, capsys):
    plans = []

    def capture_plan_and_materialize(df):
        if any(name.startswith("outcome") for name in df.columns):
            df.explain()
            plans.append(capsys.readouterr().out)
        return keep_as_table(df)

    schema = "via long, node long, leaves int, arrives int"
    links_df = spark.createDataFrame([(9, 0, 1, 0), (9, 1, 0, 1)], schema)
    with patch.object(pagerank_module, "keep_as_table", capture_plan_and_materialize):
        ranks_df = pagerank(spark.range(3).toDF("node"), links_df)
    assert rows_of(ranks_df) == solve_pagerank([0, 1, 2], [(0, 1, 1)])
    assert plans and not any("Broadcast" in plan for plan in plans)
