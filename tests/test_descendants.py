"""Tests for descendant aggregation: correctness against brute force and intermediate row counts on a long chain."""

import random
from collections import defaultdict

import pytest

from lakestar.operators.descendants import aggregate_descendants
from lakestar.plans.lineage import compute_descendant_totals
from lakestar.sources.scratch import get_scratch_root
from tests.support import (
    multiset,
    compute_bfs_distances,
    create_df,
    list_parquet_files,
    count_parquet_rows,
    values,
)

pytestmark = pytest.mark.slow


def test_sums_match_brute_force_on_trees_diamonds_and_cycles(spark):
    rng = random.Random(1)
    parents = defaultdict(set)
    expected = []
    for first_node in range(0, 2400, 20):
        nodes = range(first_node, first_node + 20)
        edges = {
            (rng.randint(max(first_node, node - 3), node - 1), node)
            for node in nodes[1:]
        }
        edges |= {
            tuple(rng.sample(nodes, 2)) for _ in range(rng.choice([0, 0, 1, 2, 8]))
        }
        edges |= {
            (rng.choice(nodes[1:]), first_node) for _ in range(rng.choice([0, 1]))
        }
        for parent, node in edges:
            parents[node].add(parent)
        for node in {parent for parent, _ in edges}:
            distances = compute_bfs_distances(node, edges)
            expected.append(
                (
                    node,
                    len(distances) - 1,
                    sum(distances) - node,
                    max(distances.values()),
                )
            )

    rows = [
        (node, sorted(node_parents), 1, node) for node, node_parents in parents.items()
    ]
    graph_df = create_df(
        spark, rows, "node int, parents array<int>, models bigint, downloads bigint"
    )
    assert values(aggregate_descendants(graph_df, ["models", "downloads"])) == multiset(
        *expected
    )


def test_long_chain_materializes_n_log_n_rows(spark):
    length = 20_000
    existing_files = list_parquet_files(get_scratch_root(spark))
    chain_df = spark.range(length).selectExpr(
        "array('base_model:' || (id - 1)) AS tags",
        "string(id) AS id",
        "'x' AS author",
        "2L AS downloads",
    )
    expected_count_expr = f"{length - 1} - int(id)"
    is_correct_expr = f"descendant_count = {expected_count_expr} AND generations = {expected_count_expr} AND descendant_downloads = 2 * generations"
    assert values(compute_descendant_totals(chain_df).selectExpr(is_correct_expr)) == {
        (True,): length - 1
    }
    assert (
        count_parquet_rows(list_parquet_files(get_scratch_root(spark)) - existing_files)
        < 4 * length * length.bit_length()
    )
