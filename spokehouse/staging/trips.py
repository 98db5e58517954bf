"""Stage raw trips for the vault and the reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, lit, when

from spokehouse.functions.geo import haversine_distance_m, is_valid_coordinate
from spokehouse.functions.keys import normalize_key
from spokehouse.functions.sql_text import build_select_sql
from spokehouse.functions.times import wall_clock

# Default cutoff for the predefined queries. Jobs have no cutoff by default.
QUERY_CUTOFF = date(2024, 1, 3)

_COPIED_COLUMNS = (
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)


def is_before_cutoff(cutoff: date | None = None) -> Column:
    """Check whether a raw trip's UTC start date is before the cutoff. Always true if there is no cutoff."""
    return expr(_cutoff_predicate_sql(cutoff))


def stage_trips(raw_trips: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Apply the cutoff, convert timestamps to timezone-naive UTC and drop ingestion metadata columns."""
    return raw_trips.filter(is_before_cutoff(cutoff)).select(*_staged_columns())


def stage_trips_sql(
    spark: SparkSession, raw_table: str, cutoff: date | None = None
) -> str:
    """Build the SQL equivalent of `stage_trips` for the given table."""
    return build_select_sql(
        spark,
        f"SELECT * FROM {raw_table} WHERE {_cutoff_predicate_sql(cutoff)}",
        *_staged_columns(),
    )


def with_station_codes(trips: DataFrame) -> DataFrame:
    """Add the normalized station IDs as `start_code` and `end_code`."""
    return trips.withColumns(
        {
            "start_code": normalize_key("start_station_id"),
            "end_code": normalize_key("end_station_id"),
        }
    )


def get_trips_with_both_stations(trips: DataFrame) -> DataFrame:
    """Filter to trips with non-null start and end station IDs, and add their station codes."""
    return with_station_codes(
        trips.filter("start_station_id IS NOT NULL AND end_station_id IS NOT NULL")
    )


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Return `n_trips` per `start_code` and `end_code`."""
    return (
        get_trips_with_both_stations(trips)
        .groupBy("start_code", "end_code")
        .agg(count("*").alias("n_trips"))
    )


def get_departures(trips: DataFrame) -> DataFrame:
    """Filter to trips with a start time and start station, and add that station's `station_code`."""
    departures = trips.filter("started_at IS NOT NULL AND start_station_id IS NOT NULL")
    return departures.withColumn("station_code", normalize_key("start_station_id"))


def get_trip_events(trips: DataFrame) -> DataFrame:
    """Unpivot trips into events (`station_code`, `moved_at`, `is_arrival`), dropping any without a station or time."""
    events = trips.selectExpr(
        "stack(2, start_station_id, started_at, false, end_station_id, ended_at, true) "
        "AS (station_id, moved_at, is_arrival)"
    )
    return events.dropna().select(
        normalize_key("station_id").alias("station_code"), "moved_at", "is_arrival"
    )


def rider_type() -> Column:
    """Return the rider type for reports, defaulting to 'unknown'."""
    return coalesce("member_casual", lit("unknown")).alias("rider")


def has_valid_coordinates() -> Column:
    """Check whether all four coordinates of a trip are in range."""
    return is_valid_coordinate("start_lat", "start_lng") & is_valid_coordinate(
        "end_lat", "end_lng"
    )


def trip_distance_km() -> Column:
    """Return the haversine distance in km between a trip's start and end, or null if either is missing or invalid."""
    return when(
        has_valid_coordinates(),
        haversine_distance_m("start_lat", "start_lng", "end_lat", "end_lng") / 1000,
    )


def _cutoff_predicate_sql(cutoff: date | None) -> str:
    """Build a cutoff predicate that can be pushed down to the Parquet scan."""
    return f"started_at < TIMESTAMP '{cutoff} 00:00:00Z'" if cutoff else "true"


def _staged_columns() -> list[Column | str]:
    timestamp_columns = [
        wall_clock(name).alias(name) for name in ("started_at", "ended_at")
    ]
    return ["trip_id", "rideable_type", *timestamp_columns, *_COPIED_COLUMNS]
