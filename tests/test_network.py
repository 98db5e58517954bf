from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spokehouse.analytics import queries
from spokehouse.operators.clustering import refine_clusters
from spokehouse.operators.communities import louvain_communities
from spokehouse.operators.graphs import connected_components, page_rank, shortest_paths
from spokehouse.session import create_small_dataframe
from tests.support.compare import collect_sorted_rows, select
from tests.support.measures import (
    reference_connected_components,
    modularity,
    reference_page_rank,
)

ROUTE_COUNTS_SQL = "SELECT start_code, end_code, count(*) FROM coded_trips WHERE start_code != end_code GROUP BY ALL"


def make_edges_df(spark, edges):
    return create_small_dataframe(spark, edges, "src int, dst int, weight bigint")


def test_page_rank_converges_with_dangling_nodes_and_closed_cycles(spark):
    edges = [
        (0, 1, 5),
        (1, 0, 1),
        (2, 0, 1),
        (2, 3, 9),
        (2, 4, 1),
        *((*pair, 1) for pair in pairwise(range(4, 30))),
    ]
    edges.append((29, 4, 1))
    scores = dict(collect_sorted_rows(page_rank(make_edges_df(spark, edges), "weight")))
    assert scores == pytest.approx(reference_page_rank(edges), rel=1e-7)


def test_station_flow_rank_matches_reference_page_rank(spark, sample_city):
    routes = collect_sorted_rows(select(sample_city, ROUTE_COUNTS_SQL))
    ranks = (
        queries.station_flow_rank(spark, sample_city)
        .toArrow()
        .to_pandas()
        .set_index("station_code")
    )
    assert ranks.score.to_dict() == pytest.approx(reference_page_rank(routes), rel=1e-7)
    busiest_station = ranks.n_departures.idxmax()
    assert ranks.n_departures[busiest_station] == sum(
        n_trips for start, _, n_trips in routes if start == busiest_station
    )
    assert ranks.n_arrivals[busiest_station] == sum(
        n_trips for _, end, n_trips in routes if end == busiest_station
    )


def test_connected_components_handles_long_chains(spark):
    nodes = Random(1).sample(range(150), 150)
    edges = [(*pair, 1) for index, pair in enumerate(pairwise(nodes)) if index % 70]
    components_df = connected_components(
        create_small_dataframe(spark, zip(nodes), "node int"),
        make_edges_df(spark, [*edges, (3, 3, 1)]),
    )
    assert dict(collect_sorted_rows(components_df)) == reference_connected_components(
        nodes, edges
    )


def test_shortest_paths_prefer_lower_cost_then_fewer_edges(spark):
    edges = [
        *((node, node + 1, 1) for node in range(11)),
        (0, 2, 2),
        (0, 11, 12),
        (99, 0, 1),
    ]
    paths_df = shortest_paths(
        make_edges_df(spark, edges),
        create_small_dataframe(spark, [(0,)], "node int"),
        "weight",
    )
    assert collect_sorted_rows(paths_df) == [
        (0, 0, 0),
        (1, 1, 1),
        *((node, node, node - 1) for node in range(2, 12)),
    ]


def test_louvain_detects_loosely_connected_cliques_regardless_of_partitioning(spark):
    clique_edges = [
        (*pair, 3)
        for base in range(0, 20, 5)
        for pair in combinations(range(base, base + 5), 2)
    ]
    edges_df = make_edges_df(spark, [*clique_edges, (4, 5, 1), (9, 10, 1), (14, 15, 1)])
    for partitioned_df in (edges_df.coalesce(1), edges_df.repartition(5)):
        assignments = collect_sorted_rows(
            louvain_communities(partitioned_df, "weight"), "node", "community"
        )
        assert assignments == [(node, node // 5 * 5) for node in range(20)]


def test_station_communities_are_connected_and_meet_region_modularity_baseline(
    spark, city
):
    routes = collect_sorted_rows(select(city, ROUTE_COUNTS_SQL))
    communities = dict(
        collect_sorted_rows(
            queries.station_communities(spark, city), "station_code", "community"
        )
    )
    intra_community_routes = [
        route for route in routes if communities[route[0]] == communities[route[1]]
    ]
    assert communities == reference_connected_components(
        communities, intra_community_routes
    )
    regions = dict(collect_sorted_rows(select(city, "FROM current_regions")))
    region_baseline = {
        code: regions.get(code) or ("alone", code) for code in communities
    }
    assert modularity(routes, communities) >= modularity(routes, region_baseline) - 0.02


def test_usage_clusters_converge_and_meet_peak_hour_inertia_baseline(spark, city):
    departures = (
        select(city, "SELECT start_code, hour(started_utc) AS hour FROM coded_trips")
        .to_pandas()
        .dropna()
    )
    counts = departures.value_counts().unstack(fill_value=0).sort_index(axis=1)
    profiles = counts.div(counts.sum(axis=1), axis=0)[counts.sum(axis=1) >= 20]
    assignments = (
        queries.station_usage_clusters(spark, city)
        .toArrow()
        .to_pandas()
        .set_index("station_code")
    )
    assert sorted(assignments.index) == sorted(profiles.index) and set(
        assignments.cluster
    ) == {0, 1, 2}

    assignments = assignments.loc[profiles.index]
    centroids = profiles.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert list(assignments.cluster) == list(distances.argmin(axis=1))
    assert list(assignments.distance) == pytest.approx(
        list(distances.min(axis=1)), abs=1e-9
    )
    peak_hour_centroids = profiles.groupby(
        np.digitize(profiles.idxmax(axis=1), [11, 16])
    ).transform("mean")
    assert (assignments.distance**2).sum() <= (
        (profiles - peak_hour_centroids) ** 2
    ).values.sum()


def test_empty_clusters_are_reseeded_while_distinct_points_remain(spark):
    points_df = create_small_dataframe(
        spark, [([0.0],), ([0.0],), ([5.0],), ([9.0],)], "vector array<double>"
    )
    assignments = collect_sorted_rows(
        refine_clusters(points_df, "vector", lit(0), k=4), "cluster", "distance"
    )
    assert len(set(assignments)) == 3 and all(
        distance == 0 for _, distance in assignments
    )


def test_louvain_iterates_until_no_merge_improves_modularity(spark):
    edges = [
        (0, 1, 5000),
        (2, 3, 5000),
        *((node, node + 1, 1) for node in range(4, 12)),
    ]
    communities_df = louvain_communities(
        create_small_dataframe(spark, edges, "src int, dst int, weight bigint"),
        "weight",
    )
    assert dict(collect_sorted_rows(communities_df, "node", "community")) == {
        0: 0,
        1: 0,
        2: 2,
        3: 2,
        **dict.fromkeys(range(4, 13), 4),
    }
