"""Trip-level metrics: duration, distance, speed and nearest end station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from spokehouse.functions.geo import haversine_distance_m, is_valid_coordinate
from spokehouse.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
    utc_hour,
    utc_weekday,
)
from spokehouse.operators.merge import latest_per_key
from spokehouse.operators.proximity import join_within_radius
from spokehouse.operators.quantiles import exact_percentiles
from spokehouse.staging.feeds import station_listings
from spokehouse.staging.trips import rider_type, trip_distance_km

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact percentiles of trip duration in minutes by UTC weekday, hour and rider type."""
    durations = trips.filter("ended_at > started_at").select(
        utc_weekday("started_at").alias("weekday"),
        utc_hour("started_at").alias("start_hour"),
        rider_type(),
        (seconds_between("started_at", "ended_at") / SECONDS_PER_MINUTE).alias(
            "minutes"
        ),
    )
    percentiles = exact_percentiles(
        durations,
        ["weekday", "start_hour", "rider"],
        "minutes",
        PERCENTILES,
        bin_width=0.1,
    )
    return percentiles.withColumnRenamed("n_rows", "n_trips")


def compute_distances_and_speeds(
    trips: DataFrame, max_speed_kmh: float = 45
) -> DataFrame:
    """Compute each trip's straight-line distance and speed, flagging implausible speeds above `max_speed_kmh`."""
    duration_hours = when(
        expr("ended_at > started_at"),
        seconds_between("started_at", "ended_at") / SECONDS_PER_HOUR,
    )
    trip_metrics = trips.select(
        "trip_id",
        trip_distance_km().alias("distance_km"),
        duration_hours.alias("hours"),
    )
    speeds = trip_metrics.selectExpr(
        "trip_id", "distance_km", "distance_km / hours AS speed_kmh"
    )
    return speeds.withColumn(
        "too_fast", coalesce(col("speed_kmh") > max_speed_kmh, lit(False))
    )


def find_nearest_stations(
    trips: DataFrame, information_documents: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Find the nearest station within `radius_m`, if any, for each trip that ended away from a dock."""
    valid_listings = station_listings(information_documents, "lat", "lon").filter(
        is_valid_coordinate("lat", "lon")
    )
    latest_locations = latest_per_key(valid_listings, "station_code", ["lat", "lon"])
    # Ties are broken by smallest code, so deduplicate stations with identical coordinates before the join.
    stations = latest_locations.groupBy("lat", "lon").agg(
        F.min("station_code").alias("station_code")
    )

    end_cols = ("end_lat", "end_lng")
    dockless_trips = (
        trips.filter("end_station_id IS NULL")
        .filter(is_valid_coordinate(*end_cols))
        .select("trip_id", *end_cols)
    )
    candidates = join_within_radius(
        dockless_trips, stations, end_cols, ("lat", "lon"), radius_m, "left"
    )
    nearest = F.min(
        struct(
            haversine_distance_m(*end_cols, "lat", "lon").alias("distance_m"),
            "station_code",
        )
    )
    return candidates.groupBy("trip_id").agg(
        *(nearest[name].alias(name) for name in ("station_code", "distance_m"))
    )
