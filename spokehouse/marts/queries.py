"""Build the dimension and fact tables for a dataset folder in a temporary warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.marts import dimensions, facts
from spokehouse.sources.datasets import (
    INFORMATION,
    REGIONS,
    STATUS,
    TRIPS,
    dataset,
    read_source,
)
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.feeds import readings_by_feed_id
from spokehouse.staging.trips import QUERY_CUTOFF
from spokehouse.vault.loading import build_temporary_vault


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region with all of its stored names."""
    return dimensions.rebuild_region_dimension(
        build_temporary_vault(spark, folder, dimensions.REGION_INPUTS)
    )


def dim_station(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station with all of its stored versions and regions.

    A station that has changed has multiple rows; use `dim_station_current` for one row per station.
    """
    return dimensions.rebuild_station_dimension(
        build_temporary_vault(spark, folder, dimensions.STATION_INPUTS)
    )


def dim_station_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per station, with its latest attributes and region name."""
    read_table = dataset(spark, folder)
    stations = dimensions.current_stations(
        read_table(INFORMATION.table), read_table(REGIONS.table)
    )
    return Warehouse.temporary(spark).publish("dim_station_current", stations)


def fct_trips(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Return the trip fact as a view over the stored trip satellite, both station links and the station dimension.

    Each trip fans out to one row per pair of start and end dimension rows, so aggregate over `fct_trips_current`.
    """
    warehouse = build_temporary_vault(
        spark, folder, (*facts.TRIP_INPUTS, *dimensions.STATION_INPUTS), cutoff
    )
    dimensions.rebuild_station_dimension(warehouse)
    return facts.create_trip_fact_view(warehouse)


def fct_trips_current(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Return a trip fact that is safe to aggregate, with each station's latest name and region."""
    read_table = dataset(spark, folder)
    stations = dimensions.current_stations(
        read_table(INFORMATION.table), read_table(REGIONS.table)
    )
    fact = facts.current_trip_fact(read_table(TRIPS), stations, cutoff)
    return Warehouse.temporary(spark).publish("fct_trips_current", fact)


def fct_trips_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip with the point-in-time name and capacity of its stations.

    Later snapshots never change a row, so historical reports stay stable when stations are renamed.
    """
    read_table = dataset(spark, folder)
    return facts.join_stations_as_of(read_table(TRIPS), read_table(INFORMATION.table))


def fct_station_status_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly availability per station.

    Duplicate documents are counted once, and hours without readings aren't gap-filled.
    """
    readings = readings_by_feed_id(read_source(spark, folder, STATUS.table))
    return Warehouse.temporary(spark).publish(
        "fct_station_status_hourly", facts.hourly_availability(readings)
    )
