"""K-means clustering from a given initial assignment.

MLlib's k-means is initialized from a random sample that depends on how the rows are partitioned. Initializing from
meaningful groups keeps both the clusters and their IDs stable across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit, posexplode

from spokehouse.sources.scratch import checkpoint

# Round centroids to this many decimals to mask floating-point differences caused by summation order across tasks.
_DECIMALS = 12


def refine_clusters(
    points: DataFrame, vector_col: str, initial_cluster: Column, k: int
) -> DataFrame:
    """Run Lloyd's algorithm to convergence, adding `cluster` (0 to k - 1) and the `distance` to its centroid."""
    points = checkpoint(points)
    assigned = points.withColumns({"cluster": initial_cluster, "distance": lit(0.0)})
    seen_centroids = []
    while (
        centroids := _compute_centroids(assigned, vector_col)
    ) and centroids not in seen_centroids:
        seen_centroids.append(dict(centroids))
        for empty_cluster in sorted(set(range(k)) - set(centroids)):
            # Reseed an empty cluster with the point farthest from its nearest centroid.
            candidates = _assign_clusters(points, vector_col, centroids).filter(
                "distance > 1e-9"
            )
            for farthest in candidates.orderBy(desc("distance"), vector_col).take(1):
                centroids[empty_cluster] = farthest[vector_col]
        assigned = _assign_clusters(points, vector_col, centroids)
    return assigned


def _compute_centroids(assigned: DataFrame, vector_col: str) -> dict[int, list[float]]:
    means = (
        assigned.select("cluster", posexplode(vector_col))
        .groupBy("cluster", "pos")
        .avg("col")
    )
    centroids: dict[int, list[float]] = {}
    for cluster, _, mean in sorted(means.collect()):
        centroids.setdefault(cluster, []).append(round(mean, _DECIMALS))
    return centroids


def _assign_clusters(
    points: DataFrame, vector_col: str, centroids: dict[int, list[float]]
) -> DataFrame:
    def build_distance_sql(cluster: int, centroid: list[float]) -> str:
        literal = ", ".join(f"{value:.17e}" for value in centroid)
        squares = (
            f"zip_with({vector_col}, array({literal}), (x, c) -> (x - c) * (x - c))"
        )
        return f"struct(sqrt(aggregate({squares}, 0D, (total, x) -> total + x)) AS distance, {cluster} AS cluster)"

    nearest = expr(
        f"array_min(array({', '.join(build_distance_sql(*item) for item in centroids.items())}))"
    )
    return points.withColumn("nearest", nearest).select(
        *points.columns, "nearest.cluster", "nearest.distance"
    )
