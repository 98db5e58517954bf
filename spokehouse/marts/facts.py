"""Trip and availability facts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, max_by

from spokehouse.functions.keys import hash_key
from spokehouse.functions.sql_text import build_select_sql
from spokehouse.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_time,
    seconds_between,
    utc_date,
    wall_clock_minutes,
)
from spokehouse.marts.dimensions import DIM_STATION
from spokehouse.operators.temporal_joins import period_join
from spokehouse.sources.scratch import checkpoint, prepare_lookup_table
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.feeds import station_listings
from spokehouse.staging.trips import is_before_cutoff, with_station_codes
from spokehouse.vault.history import build_station_versions
from spokehouse.vault.models import (
    LINK_TRIP_END,
    LINK_TRIP_START,
    SAT_TRIP,
    STATION_KEY,
    TRIP_KEY,
)

FCT_TRIPS = "fct_trips"
TRIP_INPUTS = (SAT_TRIP, LINK_TRIP_START, LINK_TRIP_END)

_SIDES = ("start", "end")


def create_trip_fact_view(warehouse: Warehouse) -> DataFrame:
    """Create the temp view `fct_trips`, joining each trip to every `dim_station` row for its start and end stations.

    Stations with multiple dimension rows fan out the join, so aggregate over `current_trip_fact` instead. The satellite
    and both links share the same bucketing, so the view needs no shuffle when the dimension is broadcast.
    """
    satellite, start_links, end_links = (
        warehouse.read(model.name) for model in TRIP_INPUTS
    )
    trips = satellite.join(start_links.hint("merge"), TRIP_KEY, "left").join(
        end_links.hint("merge"), TRIP_KEY, "left"
    )
    stations = prepare_lookup_table(
        warehouse.read(DIM_STATION).select(*_get_role_aliases("start"))
    )
    for side in _SIDES:
        trips = trips.join(
            stations.toDF(*_get_role_aliases(side).values()),
            _get_role_aliases(side)[STATION_KEY],
            "left",
        )
    fact = trips.select(*_fact_columns())
    fact.createOrReplaceTempView(FCT_TRIPS)
    return fact


def trip_fact_sql(spark: SparkSession, resolve_table: Callable[[str], str]) -> str:
    """Return the trip fact as SQL for a permanent view. `resolve_table` maps a model name to its catalog table name.

    Both links are joined first, while the bucketing still applies. The catalog has no size statistics, so without the
    broadcast hint the station join would shuffle all trips.
    """
    link_joins, dim_joins = "", ""
    for side, link in zip(_SIDES, (LINK_TRIP_START, LINK_TRIP_END)):
        key = _get_role_aliases(side)[STATION_KEY]
        columns = ", ".join(map(" AS ".join, _get_role_aliases(side).items()))
        link_joins += f" LEFT JOIN (SELECT {TRIP_KEY}, {key} FROM {resolve_table(link.name)}) USING ({TRIP_KEY})"
        dim_joins += f" LEFT JOIN (SELECT /*+ BROADCAST(dim) */ {columns} FROM {resolve_table(DIM_STATION)} AS dim) USING ({key})"
    return build_select_sql(
        spark,
        f"SELECT * FROM {resolve_table(SAT_TRIP.name)}{link_joins}{dim_joins}",
        *_fact_columns(),
    )


def current_trip_fact(
    raw_trips: DataFrame, stations: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Return exactly one row per staged trip, with start and end station and region names from `current_stations`."""
    station_lookup = prepare_lookup_table(
        stations.select("station_code", "station_name", "region_name")
    )
    trips = with_station_codes(raw_trips.filter(is_before_cutoff(cutoff))).drop(
        "start_station_name", "end_station_name"
    )
    station_columns = []
    for side in _SIDES:
        role_dim = station_lookup.toDF(
            *(f"{side}_{name}" for name in station_lookup.columns)
        )
        trips = trips.withColumnRenamed(f"{side}_code", role_dim.columns[0]).join(
            role_dim, role_dim.columns[0], "left"
        )
        station_columns += role_dim.columns
    return trips.select(
        hash_key("trip_id").alias(TRIP_KEY),
        utc_date("started_at").alias("start_date"),
        (seconds_between("started_at", "ended_at") / SECONDS_PER_MINUTE).alias(
            "duration_minutes"
        ),
        "rideable_type",
        "member_casual",
        *station_columns,
    )


def join_stations_as_of(
    raw_trips: DataFrame, information_documents: DataFrame
) -> DataFrame:
    """Return the name and capacity of each trip's stations as of the trip's start and end times.

    Snapshots are first collapsed into a small set of validity periods for these two attributes.
    """
    attributes = ["name", "capacity"]
    versions = checkpoint(
        build_station_versions(
            station_listings(information_documents, *attributes), attributes
        )
    )
    lookups = {
        "at_start": ("start_code", "started_at"),
        "at_end": ("end_code", "ended_at"),
    }
    joined = period_join(
        with_station_codes(raw_trips), versions, "station_code", lookups
    )
    columns = ["trip_id"]
    for side in _SIDES:
        columns += [
            f"at_{side} IS NOT NULL AS {side}_known",
            f"at_{side}.name AS {side}_station_name",
            f"at_{side}.capacity AS {side}_capacity",
        ]
    return joined.selectExpr(*columns)


def hourly_availability(readings: DataFrame) -> DataFrame:
    """Aggregate bike availability by station and UTC hour. Hours without readings are omitted."""
    return readings.groupBy(
        "station_id", floor_time("ts", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        count("*").alias("n_readings"),
        F.min("bikes").alias("min_bikes"),
        F.max("bikes").alias("max_bikes"),
        avg("bikes").alias("avg_bikes"),
        expr("count_if(bikes = 0) / count(*) AS empty_share"),
        max_by("bikes", "ts").alias("last_bikes"),
    )


def _get_role_aliases(side: str) -> dict[str, str]:
    """Map station dimension columns to their fact table aliases for the start or end role."""
    suffixes = {
        "station_id": "id",
        "station_name": "name_clean",
        "lat": "lat",
        "lon": "lng",
    }
    aliases = {
        column: f"{side}_station_{suffix}" for column, suffix in suffixes.items()
    }
    return {STATION_KEY: f"h_{side}_station_hashkey", **aliases}


def _fact_columns() -> list[Column | str]:
    duration = wall_clock_minutes("started_at", "ended_at").alias("duration_minutes")
    station_columns = [
        name for side in _SIDES for name in _get_role_aliases(side).values()
    ]
    return [
        TRIP_KEY,
        "rideable_type",
        "started_at",
        "ended_at",
        duration,
        *station_columns,
        "member_casual",
    ]
