"""Descendant aggregation without computing the full transitive closure.

Single-parent nodes form trees. A *junction* is a node with multiple parents, or a representative of a cycle that has no
such node, and is the root of its own tree. A node's reachable set is its subtree plus the full trees of the junctions
it reaches, and these are disjoint unless one of them is the node's own tree. Subtrees are aggregated by pointer
doubling, which stores ``n log n`` rows for a chain of ``n`` nodes. Only node-to-junction reachability is stored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.operators.graph import connected_components, shortest_paths
from lakestar.operators.joins import lookup_join
from lakestar.operators.ranking import top_per_group
from lakestar.sources.scratch import materialize, materialize_with_metrics


def aggregate_descendants(nodes: DataFrame, amount_columns: Sequence[str]) -> DataFrame:
    """Sum ``amount_columns`` over the descendants of each non-leaf ``node``, with their max depth as ``generations``.

    ``nodes`` has one row per ``node``, with one or more distinct ``parents`` and no self-loops. Each descendant is
    counted once, at its shortest distance, and a node is never its own descendant.
    """
    edges = nodes.select("node", F.explode("parents").alias("parent"))
    single_parent_edges = nodes.filter(F.size("parents") == 1).select(
        "node", F.col("parents")[0].alias("parent")
    )
    forest = materialize(
        single_parent_edges.join(
            _find_cycle_representatives(single_parent_edges), "node", "left_anti"
        )
    )
    junction_edges = materialize(
        edges.join(forest, "node", "left_anti").toDF("junction", "node")
    )

    aggregated = _aggregate_subtrees(
        nodes.select("node", *amount_columns), junction_edges, forest, amount_columns
    )
    subtrees = aggregated.filter("junction IS NULL").select(
        "node", F.col("links").alias("height"), *amount_columns
    )
    junction_paths = aggregated.filter("junction IS NOT NULL").select(
        "node", "junction", "links"
    )
    reachable = _find_reachable_junctions(junction_paths).join(
        _compute_tree_positions(forest, subtrees, junction_paths), "node", "left"
    )

    is_own_tree = F.col("junction") == F.coalesce("root", "node")
    trees_by_node = lookup_join(
        reachable, subtrees.withColumnRenamed("node", "junction"), "junction", "node"
    ).groupBy("node")
    junction_totals = trees_by_node.agg(
        F.bool_or(is_own_tree).alias("is_on_cycle"),
        F.max(
            F.col("links")
            + F.when(is_own_tree, F.col("outside")).otherwise(F.col("height"))
        ).alias("farthest"),
        F.struct(*(F.sum(name).alias(name) for name in amount_columns)).alias("beyond"),
    )
    own_amounts = nodes.select("node", F.struct(*amount_columns).alias("own"))
    totals = subtrees.join(junction_totals, "node", "full").join(
        own_amounts, "node", "left"
    )
    sum_exprs = (
        f"zeroifnull(if(is_on_cycle, 0, {name})) + zeroifnull(beyond.{name}) - zeroifnull(own.{name}) AS {name}"
        for name in amount_columns
    )
    return totals.selectExpr(
        "node", *sum_exprs, "int(greatest(height, farthest)) AS generations"
    ).filter("generations > 0")


def _double_ancestor_pointers(pointers: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, replacing each node's ``parent`` with the ancestor at twice the distance."""
    return lookup_join(
        pointers.toDF("node", "via"),
        pointers.toDF("via", "parent"),
        "via",
        "node",
        "inner",
    ).drop("via")


def _find_cycle_representatives(parent_edges: DataFrame) -> DataFrame:
    """Return one node per cycle, by doubling pointers until the only remaining ancestors are nodes on cycles."""
    pointers = parent_edges
    previous_count = None
    ancestor_count = -1
    while ancestor_count not in (0, previous_count):
        pointers = materialize(_double_ancestor_pointers(pointers))
        previous_count = ancestor_count
        ancestor_count = pointers.select("parent").distinct().count()
    cycle_edges = parent_edges.join(
        pointers.select(F.col("parent").alias("node")).distinct(), "node"
    )
    return (
        connected_components(cycle_edges.toDF("source", "target"))
        .select(F.col("component").alias("node"))
        .distinct()
    )


def _aggregate_subtrees(
    own_amounts: DataFrame,
    junction_edges: DataFrame,
    forest: DataFrame,
    amount_columns: Sequence[str],
) -> DataFrame:
    """Propagate sums and junction distances up the trees by pointer doubling.

    Each ``node`` gets one row with a null ``junction``, holding its subtree totals and its height as ``links``, and one
    row with the minimum ``links`` to each junction that is a child of a node in its subtree.
    """
    aggregated = own_amounts.withColumn("links", F.lit(0)).unionByName(
        junction_edges.withColumn("links", F.lit(1)), True
    )
    links = (
        F.when(F.col("junction").isNull(), F.max("links"))
        .otherwise(F.min("links"))
        .alias("links")
    )
    pointers = forest
    distance = 1
    pointers_remaining = True
    while pointers_remaining:
        propagated = aggregated.join(pointers, "node").withColumns(
            {"node": F.col("parent"), "links": F.col("links") + distance}
        )
        grouped = aggregated.unionByName(propagated.drop("parent")).groupBy(
            "node", "junction"
        )
        aggregated = materialize(
            grouped.agg(links, *(F.sum(name).alias(name) for name in amount_columns))
        )
        pointers, pointers_remaining = materialize_with_metrics(
            _double_ancestor_pointers(pointers), F.count("*")
        )
        distance *= 2
    return aggregated


def _find_reachable_junctions(junction_paths: DataFrame) -> DataFrame:
    """Return the minimum ``links`` from each ``node`` to each ``junction`` it reaches, directly or transitively."""
    junctions = junction_paths.select(F.col("junction").alias("node")).distinct()
    inter_junction_paths = shortest_paths(
        junction_paths.join(junctions, "node").toDF("source", "target", "links")
    )
    indirect_paths = lookup_join(
        junction_paths.toDF("node", "source", "first_links"),
        inter_junction_paths,
        "source",
        "node",
        "inner",
    )
    paths = junction_paths.union(
        indirect_paths.selectExpr("node", "target", "first_links + links")
    )
    return paths.groupBy("node", "junction").agg(F.min("links").alias("links"))


def _compute_tree_positions(
    forest: DataFrame, subtrees: DataFrame, junction_paths: DataFrame
) -> DataFrame:
    """For each non-root ``node`` reaching a junction, find its ``root`` and the tree depth ``outside`` its subtree."""
    tallest_children = top_per_group(
        forest.join(subtrees, "node"), ["parent"], [F.desc("height"), F.asc("node")], 2
    )
    siblings = tallest_children.groupBy("parent").agg(
        F.collect_list(F.struct("node", "height")).alias("rivals")
    )
    children = lookup_join(
        forest.join(junction_paths, "node", "left_semi"), siblings, "parent", "node"
    )
    sibling_depth_expr = "array_max(transform(rivals, rival -> if(rival.node = node, 0, rival.height + 1)))"
    positions = materialize(
        children.selectExpr(
            "node", "parent AS root", "1 AS depth", f"{sibling_depth_expr} AS outside"
        )
    )
    updated = True
    while updated:
        ancestors = positions.toDF("root", "next_root", "next_depth", "next_outside")
        next_positions = lookup_join(positions, ancestors, "root", "node").selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "depth + zeroifnull(next_depth) AS depth",
            "greatest(outside + zeroifnull(next_depth), next_outside) AS outside",
            "next_root",
        )
        materialized, updated = materialize_with_metrics(
            next_positions, F.count("next_root")
        )
        positions = materialized.drop("next_root")
    return positions
