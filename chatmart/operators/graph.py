"""Graph algorithms implemented as joins and aggregations over an edge table (`source`, `target`).

A node's neighbours are never collected in one place. Lineage is periodically truncated by writing
to shared storage, so losing an executor recomputes at most a few iterations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.operators.joins import lookup_join, mark_candidates
from chatmart.operators.links import PartitionedEdges
from chatmart.scratch import checkpoint, stage

_STEPS_PER_BLEND = 10
_MAX_BLENDS = 100
_MAX_LAYERS_IN_PLAN = 16
_FEW_RESTLESS = 0.05
_PASSES_IN_STEP = 15
_MAX_PASSES = 600


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its attributes."""
    attr_cols = [
        column for column in edges.columns if column not in ("source", "target")
    ]
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", *attr_cols
    )


def _join_source_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Join each edge to its source node's values. `values` must have one row per `node`."""
    return lookup_join(
        edges, values.withColumnRenamed("node", "source"), "source", "inner"
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, normalized to sum to 1.

    Dangling nodes distribute their score uniformly, as teleportation does. The scores are therefore
    proportional to the solution of `s = 1 + damping * inflow(s)`, which needs no global sum between
    iterations. Converges when no node's residual exceeds `tolerance * s`.
    """
    out_weights = edges.groupBy(F.expr("source AS node")).agg(
        F.expr("sum(weight) AS outgoing")
    )
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    # A self-loop with a null share keeps each node in the result and carries its previous scores forward.
    transitions = stage(
        _join_source_values(edges, out_weights)
        .selectExpr("source", "target", f"{damping}D * weight / outgoing AS share")
        .union(nodes.selectExpr("node", "node", "NULL"))
    )
    with PartitionedEdges(transitions) as graph:
        scores = graph.nodes.selectExpr("node", "1D AS s0")
        for _ in range(_MAX_BLENDS):
            for step in range(1, _STEPS_PER_BLEND + 1):
                prev_scores = (
                    F.expr(f"max(IF(share IS NULL, s{k}, NULL)) AS s{k}")
                    for k in range(step)
                )
                inflow = F.expr(f"1 + coalesce(sum(share * s{step - 1}), 0) AS s{step}")
                scores = (
                    graph.send(graph.edges, scores)
                    .groupBy(F.expr("target AS node"))
                    .agg(*prev_scores, inflow)
                )
            scores, residual = _extrapolate_scores(checkpoint(scores), _STEPS_PER_BLEND)
            if residual <= tolerance:
                total = scores.agg(F.sum("s0")).first()[0] or 1.0
                return graph.with_name(scores, "node", "name").selectExpr(
                    "name AS node", f"s0 / {total!r}D AS score"
                )
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _extrapolate_scores(scores: DataFrame, num_steps: int) -> tuple[DataFrame, float]:
    """Return the best estimate from the iterates `s0`, `s1`, ..., and its maximum relative residual.

    Uses reduced-rank extrapolation: the weighted mean of the iterates that minimizes the residual.
    This takes about a third as many steps as plain iteration. Only the small Gram matrix of the
    deltas is collected. Falls back to the last iterate if the mean is no better.
    """
    deltas = [f"(s{k + 1} - s{k})" for k in range(num_steps)]
    upper = np.triu_indices(num_steps)
    inner_products = (
        f"coalesce(sum({deltas[i]} * {deltas[j]} / s{num_steps}), 0)"
        for i, j in zip(*upper)
    )
    gram = np.zeros((num_steps, num_steps))
    gram[upper] = gram.T[upper] = scores.selectExpr(*inner_products).first()

    candidates = [(f"s{num_steps}", deltas[-1])]
    if np.all(gram.diagonal() > 0):
        norms = np.sqrt(gram.diagonal())
        cosines = gram / np.outer(norms, norms) + 1e-14 * np.eye(num_steps)
        weights = np.linalg.solve(cosines, 1 / norms) / norms
        weights = (weights / weights.sum()).tolist()
        mean = " + ".join(f"{weight!r}D * s{k + 1}" for k, weight in enumerate(weights))
        delta = " + ".join(
            f"{weight!r}D * {deltas[k]}" for k, weight in enumerate(weights)
        )
        candidates.append((mean, delta))
    residuals = scores.selectExpr(
        *(
            f"struct(coalesce(sum(abs({delta})), 0), coalesce(max(abs({delta}) / s{num_steps}), 0))"
            for _, delta in candidates
        )
    ).first()
    (_, max_residual), (estimate, _) = min(zip(residuals, candidates))
    return scores.selectExpr("node", f"greatest({estimate}, 1D) AS s0"), max_residual


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node`, identified by its smallest node, and the component's `size`.

    `edges` must be symmetric. Each iteration contracts every node into the minimum of itself and its
    neighbours. The first two order by name, which immediately collapses a star centred on its smallest
    node; later ones order by a reseeded hash. Even a chain then shrinks by a constant fraction each
    time, so the number of iterations is logarithmic and each processes less data than the last.
    """
    contractions = []
    for seed in count():
        source_key, target_key = (
            f"struct(IF({seed} < 2, 0, xxhash64({seed}, {endpoint})) AS priority, {endpoint} AS node)"
            for endpoint in ("source", "target")
        )
        leaders = edges.groupBy(F.expr("source AS node")).agg(
            F.expr(f"min(least({source_key}, {target_key})).node AS leader")
        )
        contractions.append(leaders)
        for _ in range(2):
            edges = _join_source_values(edges, leaders).selectExpr(
                "target AS source", "leader AS target"
            )
        edges = stage(edges.filter("source != target").distinct())
        if edges.isEmpty():
            break

    def resolve_leaders(
        later_mapping: DataFrame, earlier_mapping: DataFrame
    ) -> DataFrame:
        joined = lookup_join(
            earlier_mapping, later_mapping.toDF("leader", "last_leader"), "leader"
        )
        return joined.selectExpr("node", "coalesce(last_leader, leader) AS leader")

    leaders = checkpoint(reduce(resolve_leaders, reversed(contractions)))
    components = leaders.groupBy("leader").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS size")
    )
    return lookup_join(leaders, components, "leader").drop("leader")


def find_nearest_origin(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest `origin` and its distance in `hops` for each reachable `node`.

    Uses multi-source breadth-first search, breaking ties by smallest origin. `edges` must be
    symmetric, so a new frontier only needs checking against the previous two layers rather than
    all visited nodes. Layers are staged so that Spark knows their size and can broadcast small
    ones instead of shuffling the edges.
    """
    frontier = stage(
        origins.toDF("node").selectExpr("node", "node AS origin", "0 AS hops")
    )
    prev_frontier = frontier.limit(0)
    layers = [frontier]
    while not frontier.isEmpty():
        neighbours = (
            _join_source_values(edges, frontier)
            .groupBy(F.expr("target AS node"))
            .agg(F.expr("min(origin) AS origin"), F.expr("min(hops) + 1 AS hops"))
        )
        visited = frontier.union(prev_frontier).select("node")
        prev_frontier = frontier
        frontier = stage(neighbours.join(visited, "node", "left_anti"))
        layers.append(frontier)
        if len(layers) > _MAX_LAYERS_IN_PLAN:
            layers = [checkpoint(reduce(DataFrame.union, layers))]
    return reduce(DataFrame.union, layers)


def heaviest_label(
    edges: DataFrame,
    labels: DataFrame,
    send: Callable[[DataFrame, DataFrame], DataFrame] = _join_source_values,
) -> DataFrame:
    """Return the incoming `label` with the highest total `weight` for each target `node`.

    Ties go to the smallest label. `own` is the label on the node's self-loop, if it has one.
    `send` joins the edges to their source labels.
    """
    return (
        send(edges, labels)
        .groupBy("target", "label")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("bool_or(source = target) AS is_own"),
        )
        .groupBy(F.expr("target AS node"))
        .agg(
            F.expr("min(struct(-weight, label)).label AS label"),
            F.expr("max(IF(is_own, label, NULL)) AS own"),
        )
    )


def propagate_labels(edges: DataFrame) -> DataFrame:
    """Assign each `node` a community `label` by running weighted label propagation to convergence.

    `edges` must be symmetric. A node's own label is given its maximum edge weight, which stops two
    nodes from oscillating. Two groups of nodes still could, so later iterations update only half
    of the nodes, selected by hash. The result is deterministic.

    Once few nodes remain unstable, only their neighbours recompute their labels, which keeps the
    many late iterations on a large graph cheap.
    """
    self_loops = edges.groupBy("source").agg(
        F.expr("source AS target"), F.expr("max(weight) AS weight")
    )
    with PartitionedEdges(edges.unionByName(self_loops)) as graph:
        labels, active_edges = (
            graph.nodes.selectExpr("node", "node AS label"),
            graph.edges,
        )
        for iteration in range(1, _MAX_PASSES + 1):
            labels = heaviest_label(active_edges, labels, graph.send).withColumn(
                "restless", F.expr("label != own")
            )
            if iteration > _PASSES_IN_STEP:
                partial_update = F.expr(
                    f"IF(xxhash64({iteration}, name) % 2 = 0, own, label)"
                )
                labels = graph.with_name(labels, "node", "name").withColumn(
                    "label", partial_update
                )
            labels = stage(labels.select("node", "label", "restless"))
            unstable_nodes = labels.filter("restless").select("node")
            if not (unstable_count := unstable_nodes.count()):
                named_labels = graph.with_name(
                    graph.with_name(labels, "label", "label_name"), "node", "name"
                )
                return stage(
                    named_labels.selectExpr("name AS node", "label_name AS label")
                )
            active_edges = graph.edges
            if unstable_count < _FEW_RESTLESS * graph.node_count:
                # Unaffected nodes receive only their own label, which would not have changed anyway.
                affected = graph.send(active_edges, unstable_nodes)
                active_edges = mark_candidates(active_edges, affected, "target").filter(
                    "is_candidate OR source = target"
                )
    raise RuntimeError(f"the labels did not settle in {_MAX_PASSES} passes")
