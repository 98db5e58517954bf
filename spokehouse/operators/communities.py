"""Community detection on a weighted graph using a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Communities are then aggregated into the
nodes of a smaller graph, and the process repeats. Moving all nodes at once would make neighbours oscillate, so each
iteration moves only a hash-based sample. An iteration that does not improve modularity is discarded and retried with
a smaller sample, down to the single best move, which always improves it. Weights are integers and ties are broken by
node ID, so the result is independent of row order and partitioning.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, pmod, struct, when, xxhash64

from spokehouse.operators.graphs import connected_components
from spokehouse.sources.scratch import checkpoint, prepare_lookup_table

_MOVE_FRACTION = 2 / 3

# Gains below this fraction of a node's degree are treated as rounding error.
_GAIN_TOLERANCE = 1e-9


def louvain_communities(edges: DataFrame, weight_col: str) -> DataFrame:
    """Return each `node` with its weighted `degree` and its `community`, identified by the smallest member.

    Edges from `src` to `dst` are treated as undirected. Every community is internally connected. A level ends when
    no move would increase modularity.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", f"{weight_col} AS weight"
    )
    original_edges = level_edges = checkpoint(_merge_parallel_edges(symmetric_edges))
    total_weight = original_edges.agg(F.sum("weight")).first()[0] or 1
    members = _compute_degrees(original_edges).selectExpr("*", "node AS label")
    while (labels := _move_nodes(level_edges, total_weight)) is not None:
        relabelled = members.join(labels.toDF("label", "merged"), "label")
        members = checkpoint(relabelled.selectExpr("node", "degree", "merged AS label"))
        coarse_edges = _with_labels(level_edges, labels).selectExpr(
            "src_label AS src", "dst_label AS dst", "weight"
        )
        level_edges = checkpoint(_merge_parallel_edges(coarse_edges))

    # Moving a node can disconnect its old community; splitting that into components can only increase modularity.
    internal_edges = _with_labels(
        original_edges, members.select("node", "label")
    ).filter("src_label = dst_label")
    return connected_components(
        members.drop("label"), internal_edges
    ).withColumnRenamed("component", "community")


def _move_nodes(edges: DataFrame, total_weight: int) -> DataFrame | None:
    """Return a locally optimal `label` for each `node`, or None if no move improves on singleton communities."""
    degrees = _compute_degrees(edges)
    # A zero-weight self-loop keeps each node's current community as a candidate, even when no neighbour is in it.
    with_self_loops = edges.filter("src != dst").union(
        degrees.selectExpr("node", "node", "0L")
    )
    adjacency = prepare_lookup_table(
        with_self_loops.join(degrees.toDF("dst", "degree"), "dst")
    )

    can_improve = col("gain") > _GAIN_TOLERANCE * col("degree")

    def evaluate(labelled_nodes: DataFrame) -> tuple[DataFrame, Row]:
        best_moves = checkpoint(
            _find_best_moves(labelled_nodes, adjacency, total_weight)
        )
        stats = best_moves.agg(
            F.sum(col("fit").cast("decimal(38, 12)")).alias("score"),
            count_if(can_improve).alias("n_movable"),
            F.max(when(can_improve, struct("gain", "node"))).node.alias("keenest"),
        )
        return best_moves, stats.first()

    (state, stats), labels, rate = (
        evaluate(degrees.selectExpr("*", "node AS label")),
        None,
        _MOVE_FRACTION,
    )
    for iteration in count():
        if not stats.n_movable:
            break
        is_sampled = pmod(xxhash64("node", lit(str(iteration))), lit(1 << 30)) < lit(
            rate * (1 << 30)
        )
        should_move = can_improve & (is_sampled | (col("node") == lit(stats.keenest)))
        new_label = when(should_move, col("best_label")).otherwise(col("label"))
        trial, trial_stats = evaluate(
            state.select("node", "degree", new_label.alias("label"))
        )
        if trial_stats.score > stats.score:
            state, stats, labels, rate = (
                trial,
                trial_stats,
                trial.select("node", "label"),
                min(2 * rate, _MOVE_FRACTION),
            )
        elif not rate:
            break
        else:
            rate = rate / 2 if rate * stats.n_movable > 2 else 0.0
    return labels


def _find_best_moves(
    nodes: DataFrame, adjacency: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's `fit` with its current community, and the `gain` and target `best_label` of its best move.

    Fit is the edge weight between a node and a community minus the weight expected by chance. Summed over all nodes
    and divided by the total weight, it equals the modularity up to a constant.
    """
    volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    messages = (
        nodes.join(volumes, "label")
        .selectExpr("node AS src", "label", "volume")
        .join(adjacency, "src")
    )
    candidates = messages.groupBy(expr("dst AS node"), "degree", "label", "volume").agg(
        expr("sum(weight) AS weight"), expr("bool_or(src = dst) AS is_own")
    )
    scored = candidates.selectExpr(
        "*",
        f"weight - degree * ((volume - IF(is_own, degree, 0)) / {total_weight}D) AS fit",
    )
    best_moves = scored.groupBy("node", "degree").agg(
        expr("max(struct(fit, label)) FILTER (WHERE is_own) AS own"),
        expr("max(struct(fit, is_own, label)) AS best"),
    )
    return best_moves.selectExpr(
        "node",
        "degree",
        "own.*",
        "best.fit - own.fit AS gain",
        "best.label AS best_label",
    )


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(expr("src AS node")).agg(F.sum("weight").alias("degree"))


def _with_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return edges.join(labels.toDF("src", "src_label"), "src").join(
        labels.toDF("dst", "dst_label"), "dst"
    )
