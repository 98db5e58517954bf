"""Graph algorithms implemented as joins and aggregations over an edge list with the columns `src` and `dst`.

Each algorithm iterates to convergence, checkpoints its state, and collects only a few aggregates to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from spokehouse.sources.scratch import checkpoint, prepare_lookup_table

_POWER_ITERATIONS = 10
_RELAXATIONS = 4


def page_rank(
    edges: DataFrame, weight_col: str, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` with its weighted PageRank `score`. Dangling nodes distribute their score to all nodes.

    The scores are proportional to the solution of y = 1 + Ay, where A is the damped transition matrix, so no step
    needs a global sum. Plain power iteration converges slowly when parts of the graph have few outgoing edges.
    Each cycle therefore runs several iterations in one job and keeps the combination with the smallest residual.
    """
    edges = checkpoint(edges.select("src", "dst", col(weight_col).alias("weight")))
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = edges.join(out_weights, "src").selectExpr(
        "src AS node", "dst", f"{damping}D * weight / total AS share", "0D AS keep"
    )
    # Self-loops carry each node's own values through an iteration, avoiding a join back to the nodes.
    adjacency = prepare_lookup_table(
        transitions.union(nodes.selectExpr("node", "node", "0D", "1D"))
    )

    power_cols = [f"r{step}" for step in range(_POWER_ITERATIONS + 1)]
    step_aggs = [expr("sum(keep * y) AS y"), expr("sum(keep * r0) AS r0")]
    step_aggs += [
        expr(f"sum(share * {lower}) AS {higher}")
        for lower, higher in zip(power_cols, power_cols[1:])
    ]
    state = nodes.selectExpr("node", "0D AS y", "1D AS r0")
    residual = 1.0
    while residual > tolerance:
        state = state.selectExpr("*", *(f"0D AS {name}" for name in power_cols[1:]))
        for _ in range(_POWER_ITERATIONS):
            state = (
                state.join(adjacency, "node")
                .groupBy(expr("dst AS node"))
                .agg(*step_aggs)
            )
        state, residual = _extrapolate_scores(checkpoint(state), power_cols)
    return state.select(
        "node", (col("y") / lit(state.agg(F.sum("y")).first()[0])).alias("score")
    )


def shortest_paths(edges: DataFrame, origins: DataFrame, cost_col: str) -> DataFrame:
    """Return each `node` reachable from an origin, its minimum `cost`, and the fewest edges `n_edges` at that cost.

    Costs must be positive integers. Uses Bellman-Ford with several relaxations per job.
    """
    edges = checkpoint(
        edges.selectExpr(
            "src AS node", "dst", f"bigint({cost_col}) AS step_cost", "1 AS step"
        )
    )
    distances = checkpoint(
        origins.selectExpr("node", "0L AS cost", "0 AS n_edges", "1 AS step")
    )
    self_loops = (
        edges.select("dst")
        .union(distances.select("node"))
        .distinct()
        .selectExpr("dst", "dst", "0L", "0")
    )
    adjacency = prepare_lookup_table(edges.union(self_loops))
    # Self-loops win ties, so `step` is 1 only where the last relaxation found a better path.
    best_path = expr(
        "min(struct(cost + step_cost AS cost, n_edges + step AS n_edges, step)) AS path"
    )
    while not distances.filter("step = 1").isEmpty():
        for _ in range(_RELAXATIONS):
            candidates = distances.drop("step").join(adjacency, "node")
            distances = (
                candidates.groupBy("dst")
                .agg(best_path)
                .selectExpr("dst AS node", "path.*")
            )
        distances = checkpoint(distances)
    return distances.drop("step")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column with the smallest node connected to each `node`, treating edges as undirected.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so the number of iterations for a long chain is roughly logarithmic in its length.
    """
    oriented_edges = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS child", "least(src, dst) AS parent"
    )
    links = checkpoint(oriented_edges.distinct())
    while not _is_star_forest(links):
        with_grandparent = links.join(
            _get_min_parents(links).toDF("parent", "lowest"), "parent", "left"
        )
        links = with_grandparent.selectExpr(
            "child", "coalesce(lowest, parent) AS parent"
        ).distinct()
        with_min_parent = links.join(_get_min_parents(links), "child")
        links = with_min_parent.selectExpr(
            "IF(parent = lowest, child, parent) AS child", "lowest AS parent"
        )
        links = checkpoint(links.distinct())
    labelled_nodes = nodes.join(links.toDF("node", "component"), "node", "left")
    return labelled_nodes.withColumn("component", coalesce("component", "node"))


def _extrapolate_scores(
    state: DataFrame, power_cols: list[str]
) -> tuple[DataFrame, float]:
    """Update y from the residual powers r0, Ar0, ... and return the new state and its mean absolute residual.

    Adding the power r(i) to y reduces the residual by r(i) - r(i+1). Plain iteration adds each with coefficient 1;
    least squares over their inner products finds better coefficients. The better of the two results is kept, so a
    cycle never makes less progress than plain iteration would.
    """
    terms = [
        f"({lower} - {higher})" for lower, higher in zip(power_cols, power_cols[1:])
    ] + [power_cols[-1]]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    products = state.selectExpr(
        f"posexplode(array({', '.join(f'{terms[i]} * {terms[j]}' for i, j in pairs)}))"
    )
    gram = np.zeros((len(terms), len(terms)))
    for pos, inner_product in products.groupBy("pos").sum("col").collect():
        gram[pairs[pos]] = gram[pairs[pos][::-1]] = inner_product
    scale = np.sqrt(np.diag(gram)[:-1]).clip(min=1e-150)
    delta = (
        np.linalg.lstsq(
            gram[:-1, :-1] / np.outer(scale, scale), gram[:-1, -1] / scale, rcond=1e-14
        )[0]
        / scale
    )

    candidates = [np.ones_like(delta), 1 + delta]
    residuals = [
        col("r0") - _weighted_sum(terms[:-1], coefficients)
        for coefficients in candidates
    ]
    norms = [
        norm or 0.0
        for norm in state.agg(*(avg(F.abs(residual)) for residual in residuals)).first()
    ]
    best_index = int(np.argmin(norms))
    y = col("y") + _weighted_sum(power_cols[:-1], candidates[best_index])
    return (
        state.select("node", y.alias("y"), residuals[best_index].alias("r0")),
        norms[best_index],
    )


def _weighted_sum(terms: list[str], coefficients: np.ndarray) -> Column:
    return expr(
        " + ".join(
            f"{coefficient:.17e} * {term}"
            for coefficient, term in zip(coefficients, terms)
        )
    )


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(F.min("parent").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = links.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
