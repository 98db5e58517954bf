"""Analytics queries over the trip, feed and weather data in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import (
    anomalies,
    availability,
    flows,
    network,
    ridership,
    rides,
    sketches,
)
from spokehouse.analytics.count_faults import detect_count_faults
from spokehouse.ingest.weather import get_city_weather
from spokehouse.marts.dimensions import current_regions
from spokehouse.sources.datasets import INFORMATION, STATUS, TRIPS, dataset, read_source
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.feeds import (
    get_bike_readings,
    get_status_by_station_code,
    get_readings_by_station_code,
    readings_by_feed_id,
    station_listings,
)
from spokehouse.staging.pilot import stage_pilot_reports, stage_pilot_trips


def ridership_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trip counts and durations by month, region, rider type and bike type, with all subtotals.

    Rolled-up dimensions show 'all'. `rolled_up` is the grouping ID bitmask, with month as the most significant bit.
    """
    source = dataset(spark, folder)
    return ridership.ridership_cube(
        source(TRIPS), current_regions(source(INFORMATION.table))
    )


def ridership_weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Join daily ridership and its moving average with weather data."""
    source = dataset(spark, folder)
    return ridership.join_ridership_with_weather(
        source(TRIPS), get_city_weather(source)
    )


def trips_under_way_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, for fleet sizing."""
    return ridership.compute_daily_peak_concurrency(read_source(spark, folder, TRIPS))


def station_net_flow_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute departures, arrivals and the day's cumulative net flow per station and hour.

    The cumulative net flow shows when a station empties or fills up and needs rebalancing.
    """
    return flows.compute_hourly_net_flow(read_source(spark, folder, TRIPS))


def station_top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent destinations for each station."""
    return flows.get_top_destinations(read_source(spark, folder, TRIPS))


def region_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trip count and net flow for each pair of regions."""
    source = dataset(spark, folder)
    return flows.compute_region_flows(
        source(TRIPS), current_regions(source(INFORMATION.table))
    )


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Find numbered bikes that were relocated between consecutive trips.

    A start station that differs from the bike's previous end station means that staff or someone else moved it.
    """
    return flows.find_bike_relocations(read_source(spark, folder, TRIPS))


def trip_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact duration percentiles by weekday, hour and rider type."""
    return rides.compute_duration_percentiles(read_source(spark, folder, TRIPS))


def trip_distance_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trip's straight-line distance and speed.

    Speeds above 45 km/h are flagged because they suggest incorrect timestamps or coordinates.
    """
    return rides.compute_distances_and_speeds(read_source(spark, folder, TRIPS))


def dockless_nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest station for each trip that ended away from a dock.

    Station and distance are null if there is no station within 500 metres.
    """
    source = dataset(spark, folder)
    return rides.find_nearest_stations(source(TRIPS), source(INFORMATION.table))


def station_empty_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which each station had no bikes.

    Only a reading with a nonzero count ends a period; a gap in polling doesn't.
    """
    return availability.find_empty_episodes(
        readings_by_feed_id(read_source(spark, folder, STATUS.table))
    )


def trip_start_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last known bike count at each trip's start station.

    There is no staleness limit; `age_seconds` gives the age of the reading.
    """
    source = dataset(spark, folder)
    readings = get_readings_by_station_code(
        source(STATUS.table), source(INFORMATION.table)
    )
    return availability.get_availability_at_start(source(TRIPS), readings)


def station_rebalancing_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the bikes added or removed by staff per station and day.

    The estimate uses the count changes between consecutive readings that arrivals and departures don't explain.
    """
    source = dataset(spark, folder)
    readings = get_readings_by_station_code(
        source(STATUS.table), source(INFORMATION.table)
    )
    return availability.estimate_rebalancing(source(TRIPS), readings)


def station_status_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect stuck, jumping, out-of-range or stale bike counts for each station."""
    source = dataset(spark, folder)
    reports = get_status_by_station_code(
        source(STATUS.table),
        source(INFORMATION.table),
        "num_bikes_available",
        "last_reported",
    )
    return anomalies.detect_status_anomalies(
        source(TRIPS), reports, station_listings(source(INFORMATION.table), "capacity")
    )


def pilot_count_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods in which a pilot station's bike count froze, spiked or was noisy."""
    source = dataset(spark, folder)
    return detect_count_faults(
        stage_pilot_trips(source),
        get_bike_readings(stage_pilot_reports(source), "station_code"),
    )


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct route counts per day, per week and overall from persisted daily sketches."""
    daily_sketches = sketches.build_daily_route_sketches(
        read_source(spark, folder, TRIPS)
    )
    return sketches.estimate_distinct_routes(
        Warehouse.temporary(spark).publish("route_sketches_daily", daily_sketches)
    )


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate duration quantiles per start station."""
    return sketches.estimate_duration_quantiles(read_source(spark, folder, TRIPS))


def approx_busy_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which routes account for at least 0.1% of all trips."""
    return sketches.find_frequent_routes(read_source(spark, folder, TRIPS))


def station_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group station codes that belong to the same physical station.

    Stations get renumbered and their docks replaced; shared feed IDs link old and new codes transitively.
    """
    return network.resolve_station_identities(
        read_source(spark, folder, INFORMATION.table)
    )


def station_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stations by their centrality in the trip network.

    The score is PageRank with a damping factor of 0.85 over routes weighted by trip count.
    """
    return network.compute_station_pagerank(read_source(spark, folder, TRIPS))


def station_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortest travel time from the busiest station to every reachable station.

    Paths follow routes with at least three trips, weighted by median duration.
    """
    return network.compute_shortest_travel_times(read_source(spark, folder, TRIPS))


def station_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect service areas: communities of stations with mostly internal trips.

    Bikes tend to stay within a service area, so one crew can rebalance it.
    """
    return network.detect_service_areas(read_source(spark, folder, TRIPS))


def station_usage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations into morning, midday and evening usage profiles.

    Stations with at least 20 departures are clustered by their hourly departure distribution.
    """
    return network.cluster_stations_by_usage(read_source(spark, folder, TRIPS))
