"""Station graph analytics. Trips are aggregated to routes in one pass, so iterative algorithms only scan routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    map_from_entries,
    struct,
    when,
)

from spokehouse.functions.times import utc_hour
from spokehouse.operators.clustering import refine_clusters
from spokehouse.operators.communities import louvain_communities
from spokehouse.operators.graphs import connected_components, page_rank, shortest_paths
from spokehouse.operators.quantiles import lower_median
from spokehouse.sources.scratch import checkpoint
from spokehouse.staging.feeds import station_listings
from spokehouse.staging.trips import (
    get_departures,
    count_trips_by_route,
    get_trips_with_both_stations,
)


def resolve_station_identities(information_documents: DataFrame) -> DataFrame:
    """Group station codes into physical stations using connected components over shared feed IDs."""
    listings = station_listings(information_documents, "station_id").filter(
        "station_id != ''"
    )
    code_id_pairs = checkpoint(
        listings.selectExpr("station_code AS src", "station_id").distinct()
    )
    # Link each code to the smallest code for its feed ID, which connects them without generating all pairs.
    min_codes = code_id_pairs.groupBy("station_id").agg(F.min("src").alias("dst"))
    edges = checkpoint(code_id_pairs.join(min_codes, "station_id"))
    nodes = edges.groupBy(expr("src AS node")).agg(
        expr("count_if(src = dst) AS n_anchored")
    )
    components = connected_components(nodes, edges)
    component_sizes = components.groupBy("component").agg(
        count("*").alias("n_codes"), F.sum("n_anchored").alias("n_feed_ids")
    )
    return components.join(component_sizes, "component").selectExpr(
        "node AS station_code", "component AS master_code", "n_codes", "n_feed_ids"
    )


def compute_station_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each station's trip-weighted PageRank and its departure and arrival counts, excluding self-loops."""
    routes = checkpoint(_build_route_edges(trips))
    endpoints = routes.selectExpr(
        "stack(2, src, n_trips, 0L, dst, 0L, n_trips) AS (node, leaving, coming)"
    )
    trip_counts = endpoints.groupBy("node").agg(
        F.sum("leaving").alias("n_departures"), F.sum("coming").alias("n_arrivals")
    )
    return (
        page_rank(routes, "n_trips")
        .join(trip_counts, "node")
        .withColumnRenamed("node", "station_code")
    )


def compute_shortest_travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest travel time from the busiest station to every reachable station.

    Edges are routes with at least `min_trips` trips of positive duration, weighted by their lower median duration.
    """
    durations = get_trips_with_both_stations(trips).filter(
        "duration_seconds > 0 AND start_code != end_code"
    )
    durations = durations.selectExpr(
        "start_code AS src", "end_code AS dst", "duration_seconds"
    )
    routes = checkpoint(lower_median(durations, ["src", "dst"], "duration_seconds"))
    departure_counts = routes.groupBy(expr("src AS node")).agg(
        F.sum("n_rows").alias("n_trips")
    )
    busiest_station = departure_counts.orderBy(desc("n_trips"), "node").limit(1)
    paths = shortest_paths(
        routes.filter(col("n_rows") >= min_trips), busiest_station, "duration_seconds"
    )
    return paths.selectExpr(
        "node AS station_code", "cost AS travel_seconds", "n_edges AS n_legs"
    )


def detect_service_areas(trips: DataFrame) -> DataFrame:
    """Group stations into connected communities with mostly internal trips, using the Louvain method."""
    communities = louvain_communities(_build_route_edges(trips), "n_trips")
    return communities.selectExpr(
        "node AS station_code", "degree AS n_trips", "community"
    )


def cluster_stations_by_usage(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Cluster stations by the distribution of their departures over UTC hours of the day.

    Clusters are initialized by each station's peak hour: morning (0), midday (1) or evening (2).
    """
    hourly_counts = (
        get_departures(trips)
        .groupBy("station_code", utc_hour("started_at").alias("hour"))
        .count()
    )
    stations = hourly_counts.groupBy("station_code").agg(
        F.sum("count").alias("n_trips"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    profiles = stations.filter(col("n_trips") >= min_trips).selectExpr(
        "station_code",
        "n_trips",
        "transform(sequence(0, 23), h -> coalesce(by_hour[h], 0) / n_trips) AS profile",
    )
    peak_hour = expr("array_position(profile, array_max(profile)) - 1")
    initial_cluster = when(peak_hour <= 10, 0).when(peak_hour <= 15, 1).otherwise(2)
    return refine_clusters(profiles, "profile", initial_cluster, k=3).drop("profile")


def _build_route_edges(trips: DataFrame) -> DataFrame:
    return (
        count_trips_by_route(trips)
        .filter("start_code != end_code")
        .toDF("src", "dst", "n_trips")
    )
