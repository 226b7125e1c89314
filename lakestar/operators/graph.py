"""Graph algorithms implemented as iterative joins.

Except for PageRank, the number of iterations is logarithmic in the size of the graph. Intermediate results are written
to the shared checkpoint directory, and every join spreads the rows of high-degree nodes across tasks to avoid skew.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.operators.joins import find_hot_keys, lookup_join, salted_join, union_all
from lakestar.sources.scratch import materialize, materialize_with_metrics

WALK_STEPS_PER_CHECKPOINT = 5


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent``, which is either null or another node.

    Returns ``node``, ``root`` and ``depth``, excluding nodes that are on or lead into a cycle. Uses pointer
    doubling: each iteration advances a node to its ancestor's furthest known ancestor. Depths are contiguous,
    so the loop can stop as soon as an iteration resolves no new nodes.
    """
    has_parent = F.col("parent").isNotNull()
    is_resolved = F.col("done")
    metrics = (F.count_if(is_resolved), F.count_if(~is_resolved))
    initial = nodes.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        has_parent.cast("bigint").alias("depth"),
        (~has_parent).alias("done"),
    )
    current, resolved_count, pending_count = materialize_with_metrics(initial, *metrics)
    resolved_dfs = []
    while resolved_count and pending_count:
        ancestors = union_all([*resolved_dfs, current]).toDF(
            "root", "next_root", "extra_depth", "next_done"
        )
        advanced = lookup_join(
            current.filter(~is_resolved), ancestors, "root", "node", "inner"
        ).select(
            "node",
            F.col("next_root").alias("root"),
            (F.col("depth") + F.col("extra_depth")).alias("depth"),
            F.col("next_done").alias("done"),
        )
        resolved_dfs.append(current.filter(is_resolved))
        current, resolved_count, pending_count = materialize_with_metrics(
            advanced, *metrics
        )
    return union_all([*resolved_dfs, current.filter(is_resolved)]).drop("done")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest distance, as ``links``, from each ``source`` to every other reachable ``target``.

    Edges are directed and have length 1 unless there is a ``links`` column. A shortest path of more than ``n`` edges
    starts with one of exactly ``n``, so each iteration extends those with all known paths, doubling the hops covered.
    """

    def materialize_shortest(candidates: DataFrame) -> tuple[DataFrame, int | None]:
        pairs = candidates.filter("source != target").groupBy("source", "target")
        shortest = pairs.agg(F.min(F.struct("links", "edges")).alias("best"))
        return materialize_with_metrics(
            shortest.select("source", "target", "best.*"), F.max("edges")
        )

    length_expr = "links" if "links" in edges.columns else "1 AS links"
    paths, max_hops = materialize_shortest(
        edges.selectExpr("source", "target", length_expr, "1 AS edges")
    )
    covered_hops = 1
    while max_hops == covered_hops:
        prefixes = paths.filter(F.col("edges") == covered_hops).selectExpr(
            "source", "target AS via", "links AS head_links"
        )
        joined = lookup_join(
            paths.withColumnRenamed("source", "via"), prefixes, "via", "target", "inner"
        )
        extended = joined.selectExpr(
            "source", "target", "head_links + links", f"edges + {covered_hops}"
        )
        paths, max_hops = materialize_shortest(paths.union(extended))
        covered_hops *= 2
    return paths.drop("edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of the component's nodes.

    Edges between ``source`` and ``target`` are treated as undirected. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): each node is relabelled as its neighbour with the smallest hash, shrinking
    the graph by a constant factor until no edges remain. A node may keep its own label only in alternate
    iterations, so that all leaves of a high-degree node are contracted into it at once.
    """
    label_mappings = []
    remaining_edges, edge_count = materialize_with_metrics(
        _to_undirected(edges), F.count("*")
    )
    for iteration in count():
        mapping = _find_min_neighbors(
            remaining_edges, seed=iteration, may_stay=iteration % 2 == 1
        )
        label_mappings.append(mapping)
        source_mapped = lookup_join(
            remaining_edges,
            mapping.toDF("source", "new_source"),
            "source",
            "target",
            "inner",
        )
        both_mapped = lookup_join(
            source_mapped,
            mapping.toDF("target", "new_target"),
            "target",
            "source",
            "inner",
        )
        contracted = both_mapped.select(
            F.col("new_source").alias("source"), F.col("new_target").alias("target")
        )
        remaining_edges, edge_count = materialize_with_metrics(
            _to_undirected(contracted), F.count("*")
        )
        if not edge_count:
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = lookup_join(mapping, labels.toDF("name", "last_name"), "name", "node")
        labels = joined.selectExpr("node", "coalesce(last_name, name) AS name")
    return labels.withColumnRenamed("name", "component")


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("source != target")
    return non_loop_edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _find_min_neighbors(edges: DataFrame, seed: int, may_stay: bool) -> DataFrame:
    node_expr, neighbor_expr = (
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS name)"
        for endpoint in ("node", "neighbour")
    )
    candidate_expr = (
        f"least({node_expr}, {neighbor_expr})" if may_stay else neighbor_expr
    )
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    return symmetric_edges.groupBy("node").agg(
        F.expr(f"min({candidate_expr}).name AS name")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add ``score``, the PageRank of each ``node`` over edges with ``source``, ``target`` and ``weight``.

    Scores start uniform, and dangling nodes distribute theirs across all nodes. Each iteration therefore gives every
    node the same base score, which then propagates along the edges. Propagation is linear in the base score, so no
    global aggregation is needed between steps: the base scores are derived afterwards from the constraint that
    scores sum to 1.
    """
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    transition_weight = damping * F.col("weight") / F.col("out_weight")
    transitions = lookup_join(edges, out_weights, "source", "target", "inner").select(
        "source", "target", transition_weight
    )
    walks = _propagate_walk_weights(
        materialize(transitions.toDF("node", "target", "share")), iterations
    )

    weight_by_step = dict(walks.groupBy("steps").agg(F.sum("amount")).collect())
    base_scores_newest_first: list[float] = []
    for _ in range(iterations + 1):
        propagated_score = sum(
            base_score * weight_by_step.get(step, 0)
            for step, base_score in enumerate(base_scores_newest_first, 1)
        )
        base_scores_newest_first.insert(0, (1 - propagated_score) / node_count)
    inflow = F.sum(F.col("amount") * F.get(F.lit(base_scores_newest_first), "steps"))
    scored = nodes.join(
        walks.groupBy("node").agg(inflow.alias("inflow")), "node", "left"
    )
    return scored.withColumn(
        "score", base_scores_newest_first[0] + F.zeroifnull("inflow")
    ).drop("inflow")


def _propagate_walk_weights(transitions: DataFrame, max_steps: int) -> DataFrame:
    """Return each node's ``amount`` after ``steps`` hops, starting at 1 per node and scaling by each edge's ``share``."""

    def sum_contributions(
        contributions: DataFrame, amount: Column, step: int
    ) -> DataFrame:
        return (
            contributions.groupBy("target")
            .agg(F.sum(amount), F.lit(step))
            .toDF("node", "amount", "steps")
        )

    # Spark would infer this filter for the next step's join but not for the write, and so compute each step twice.
    transitions = transitions.filter("target IS NOT NULL")
    hot_keys = find_hot_keys(transitions, "node")
    current = sum_contributions(transitions, F.col("share"), 1)
    materialized_dfs, pending_dfs = [], [current]
    for step in range(2, max_steps + 1):
        contributions = salted_join(
            transitions, current, "node", "target", "inner", hot_keys
        )
        current = sum_contributions(
            contributions, F.col("share") * F.col("amount"), step
        )
        pending_dfs.append(current)
        if step % WALK_STEPS_PER_CHECKPOINT == 0 or step == max_steps:
            materialized_dfs.append(materialize(union_all(pending_dfs)))
            current = materialized_dfs[-1].filter(F.col("steps") == step)
            pending_dfs = []
    return union_all([*materialized_dfs, *pending_dfs])
