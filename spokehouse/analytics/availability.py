"""Bike availability metrics from the status feed, on its own and joined with trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from spokehouse.functions.keys import normalize_key
from spokehouse.functions.times import (
    SECONDS_PER_MINUTE,
    seconds_between,
    shift_time,
    utc_date,
)
from spokehouse.operators.sequences import collapse_runs, with_following
from spokehouse.operators.temporal_joins import as_of_join
from spokehouse.sources.scratch import materialize
from spokehouse.staging.trips import get_trip_events


def find_empty_episodes(readings: DataFrame) -> DataFrame:
    """Return each run of consecutive readings in which a station had no bikes, with its duration."""
    flagged_readings = readings.withColumn("is_empty", col("bikes") == 0)
    episodes = collapse_runs(
        flagged_readings, ["station_id"], "ts", ["is_empty"]
    ).filter("is_empty")
    return episodes.select(
        "station_id",
        col("first_ts").alias("empty_from"),
        col("n_rows").alias("n_readings"),
        col("next_ts").alias("refilled_at"),
        (seconds_between("first_ts", "next_ts") / SECONDS_PER_MINUTE).alias(
            "empty_minutes"
        ),
    )


def get_availability_at_start(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the start station's bike count as of each trip's start time, with the age of that reading."""
    trip_starts = trips.select(
        "trip_id", normalize_key("start_station_id").alias("station_code"), "started_at"
    )
    return as_of_join(
        trip_starts, materialize(readings), "station_code", "started_at", "ts"
    ).select(
        "trip_id",
        col("state.ts").alias("reading_ts"),
        col("state.bikes").alias("num_bikes_available"),
        seconds_between("state.ts", "started_at").alias("age_seconds"),
    )


def build_reading_intervals(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Pair consecutive readings per station, adding `next_ts`, `next_bikes` and trip counts for each interval.

    `arrivals` and `departures` are counted over (`ts`, `next_ts`], and `unexplained` is the change in
    bike count that they don't account for. `readings` is scanned multiple times.
    """
    # Shift events back one microsecond so that an event at a reading's exact time falls in the interval ending there.
    events = get_trip_events(trips).withColumn(
        "moved_at", shift_time("moved_at", -1e-6)
    )
    events_with_reading = as_of_join(
        events, readings.select("station_code", "ts"), "station_code", "moved_at", "ts"
    )
    trip_counts = events_with_reading.groupBy("station_code", "state.ts").agg(
        expr("count_if(is_arrival) AS arrivals"),
        expr("count_if(NOT is_arrival) AS departures"),
    )
    reading_pairs = with_following(
        readings, ["station_code"], ["ts"], ["ts", "bikes"]
    ).filter("following IS NOT NULL")
    intervals = reading_pairs.join(trip_counts, ["station_code", "ts"], "left").fillna(
        0, ["arrivals", "departures"]
    )
    return intervals.selectExpr(
        *readings.columns,
        "following.ts AS next_ts",
        "following.bikes AS next_bikes",
        "arrivals",
        "departures",
        "departures - arrivals + following.bikes - bikes AS unexplained",
    )


def estimate_rebalancing(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Estimate the bikes added or removed by staff per station and day from unexplained count changes."""
    intervals = build_reading_intervals(trips, materialize(readings))
    by_station_day = intervals.groupBy(
        "station_code", utc_date("next_ts").alias("reading_date")
    )
    return by_station_day.agg(
        count("*").alias("n_intervals"),
        F.sum("arrivals").alias("arrivals"),
        F.sum("departures").alias("departures"),
        expr("sum(greatest(unexplained, 0)) AS bikes_added"),
        expr("sum(greatest(-unexplained, 0)) AS bikes_removed"),
    )
