"""Tests that compare graph algorithms with brute force on a graph with a long chain, cycles, a hub and random edges."""

import random
from collections import Counter, defaultdict

import pytest

from lakestar import sizing
from lakestar.operators import graph, joins
from tests.support import (
    multiset,
    compute_bfs_distances,
    create_df,
    collect_as_dict,
    values,
)

pytestmark = pytest.mark.slow

NODES = range(140)


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(3)
    chain = [(node, node - 1) for node in range(1, 40)]
    cycles = [(40, 41), (41, 40), (42, 43), (43, 44), (44, 42), (45, 44)]
    hub = [(node, 50) for node in range(51, 90)] + [
        (50, node) for node in range(90, 105)
    ]
    return (
        chain
        + cycles
        + hub
        + [tuple(rng.sample(range(100, 135), 2)) for _ in range(30)]
    )


@pytest.fixture(params=["broadcast", "salted"], autouse=True)
def join_strategy(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)


def test_roots_and_depths(spark, edges):
    parents = dict(edges)
    expected = [
        (node, root, depth)
        for node in NODES
        for root, depth in compute_bfs_distances(node, parents.items()).items()
        if root not in parents
    ]
    nodes_df = create_df(
        spark, [(node, parents.get(node)) for node in NODES], "node int, parent int"
    )
    assert values(graph.find_roots(nodes_df), "node", "root", "depth") == multiset(
        *expected
    )


def test_shortest_paths(spark, edges):
    expected = [
        (node, target, hops)
        for node in NODES
        for target, hops in compute_bfs_distances(node, edges).items()
        if hops
    ]
    assert values(
        graph.shortest_paths(create_df(spark, edges, "source int, target int"))
    ) == multiset(*expected)


def test_shortest_paths_with_weighted_edges(spark):
    rows = [(0, 1, 1), (1, 2, 1), (2, 3, 1), (0, 3, 9), (0, 2, 2)]
    edges_df = create_df(spark, rows, "source int, target int, links int")
    assert collect_as_dict(
        graph.shortest_paths(edges_df).filter("source = 0"), "target", "links"
    ) == {1: 1, 2: 2, 3: 3}


def test_connected_components(spark, edges):
    undirected_edges = edges + [(target, source) for source, target in edges]
    components_df = graph.connected_components(
        create_df(spark, edges, "source int, target int")
    )
    members = defaultdict(set)
    for node, component in collect_as_dict(components_df, "node", "component").items():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == {
        frozenset(compute_bfs_distances(node, undirected_edges))
        for node, _ in undirected_edges
    }
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize("iterations", [1, 7])
def test_page_rank_matches_power_iteration(spark, edges, iterations):
    out_degrees = Counter(source for source, _ in edges)
    scores = dict.fromkeys(NODES, 1 / len(NODES))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_degrees
        )
        previous_scores, scores = scores, dict.fromkeys(
            NODES, (0.15 + 0.85 * dangling_mass) / len(NODES)
        )
        for source, target in edges:
            scores[target] += 0.85 * previous_scores[source] / out_degrees[source]

    weighted_edges = [(*edge, weight) for edge, weight in Counter(edges).items()]
    edges_df = create_df(
        spark, weighted_edges, "source bigint, target bigint, weight int"
    )
    ranks_df = graph.page_rank(
        spark.range(len(NODES)).toDF("node"), edges_df, iterations
    )
    assert collect_as_dict(ranks_df, "node", "score") == pytest.approx(
        scores, rel=1e-10
    )
