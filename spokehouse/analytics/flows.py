"""Bike flow metrics. Trips are pre-aggregated before windows and joins to avoid skew from busy stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    row_number,
    when,
)

from spokehouse.functions.parsing import is_ascii_digits
from spokehouse.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_time,
    seconds_between,
)
from spokehouse.operators.sequences import EVENT_SLICE, with_previous
from spokehouse.sources.scratch import prepare_lookup_table
from spokehouse.staging.trips import (
    get_trip_events,
    count_trips_by_route,
    with_station_codes,
)


def compute_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per station and hour, with the cumulative net flow within each UTC day."""
    hourly = get_trip_events(trips).groupBy(
        "station_code", floor_time("moved_at", SECONDS_PER_HOUR).alias("hour_start")
    )
    hourly = hourly.agg(
        expr("count_if(NOT is_arrival) AS departures"),
        expr("count_if(is_arrival) AS arrivals"),
    )
    day_window = Window.partitionBy(
        "station_code", floor_time("hour_start", SECONDS_PER_DAY)
    ).orderBy("hour_start")
    flows = hourly.selectExpr("*", "arrivals - departures AS net_flow")
    return flows.withColumn("day_balance", F.sum("net_flow").over(day_window))


def get_top_destinations(trips: DataFrame, limit: int = 5) -> DataFrame:
    """Return each station's most frequent destinations, with their share of its outbound trips."""
    rank_window = Window.partitionBy("start_code").orderBy(desc("n_trips"), "end_code")
    total_trips = F.sum("n_trips").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = count_trips_by_route(trips).select(
        "start_code",
        row_number().over(rank_window).alias("position"),
        "end_code",
        "n_trips",
        (col("n_trips") / total_trips).alias("share"),
    )
    return ranked.filter(col("position") <= limit)


def compute_region_flows(trips: DataFrame, station_regions: DataFrame) -> DataFrame:
    """Count trips per origin-destination region pair, with the net flow relative to the reverse direction."""
    regions = prepare_lookup_table(station_regions)
    trips_with_regions = (
        with_station_codes(trips)
        .join(regions.toDF("start_code", "from_region"), "start_code", "left")
        .join(regions.toDF("end_code", "to_region"), "end_code", "left")
    )
    region_cols = ["from_region", "to_region"]
    pair_counts = (
        trips_with_regions.fillna("unknown", region_cols)
        .groupBy(*region_cols)
        .agg(count("*").alias("n_trips"))
    )
    bidirectional_total = F.sum("n_trips").over(
        Window.partitionBy(least(*region_cols), greatest(*region_cols))
    )
    return pair_counts.withColumns(
        {
            "net_trips": when(expr("from_region = to_region"), 0).otherwise(
                2 * col("n_trips") - bidirectional_total
            ),
            "share": col("n_trips")
            / F.sum("n_trips").over(Window.partitionBy("from_region")),
        }
    )


def find_bike_relocations(trips: DataFrame) -> DataFrame:
    """Find trips on numbered bikes whose start station differs from the bike's previous end station."""
    numbered_bike_trips = with_station_codes(
        trips.filter("started_at IS NOT NULL").filter(is_ascii_digits("rideable_type"))
    )
    bike_trips = numbered_bike_trips.selectExpr(
        "rideable_type AS bike_no",
        "started_at",
        "trip_id",
        "start_code",
        "end_code",
        "ended_at",
    )
    trip_pairs = with_previous(
        bike_trips,
        ["bike_no"],
        ["started_at", "trip_id"],
        ["end_code", "ended_at"],
        EVENT_SLICE,
    )
    return trip_pairs.filter("previous.end_code != start_code").select(
        "trip_id",
        "bike_no",
        col("previous.end_code").alias("from_code"),
        col("start_code").alias("to_code"),
        seconds_between("previous.ended_at", "started_at").alias("idle_seconds"),
    )
