"""Queries that load a dataset folder's vault tables into a temporary warehouse in two runs and read them back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.vault import VaultModel
from spokehouse.sources.datasets import (
    INFORMATION,
    STATUS,
    TRIPS,
    dataset,
    read_source,
    scan_source,
)
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.trips import QUERY_CUTOFF
from spokehouse.vault import derived, history, models
from spokehouse.vault.loading import DEFAULT_SCHEDULE, backfill, build_temporary_vault


def hub_trip(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Return one hashed business key per staged trip."""
    return _backfill_and_read(spark, folder, models.HUB_TRIP, cutoff)


def hub_station(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per station, keyed on the short name that trips use.

    Keys that differ only in case or surrounding spaces share a row. Stations removed from the feed are retained.
    """
    return _backfill_and_read(spark, folder, models.HUB_STATION)


def hub_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per region in the region feed."""
    return _backfill_and_read(spark, folder, models.HUB_REGION)


def link_trip_start_station(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Return the link between each trip and its start station."""
    return _backfill_and_read(spark, folder, models.LINK_TRIP_START, cutoff)


def link_trip_end_station(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Return the link between each trip and its end station."""
    return _backfill_and_read(spark, folder, models.LINK_TRIP_END, cutoff)


def link_station_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the link between each station and every region it has belonged to."""
    return _backfill_and_read(spark, folder, models.LINK_STATION_REGION)


def sat_trip_details(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Return each trip's attributes as first loaded."""
    return _backfill_and_read(spark, folder, models.SAT_TRIP, cutoff)


def sat_station_information(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version of the station attributes, from the snapshot in which it first appeared.

    Each version is stored once. Reverting to an earlier version or changing only the short name adds no row.
    """
    return _backfill_and_read(spark, folder, models.SAT_STATION)


def sat_region_information(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region name, from the snapshot in which it first appeared."""
    return _backfill_and_read(spark, folder, models.SAT_REGION)


def sat_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status reports, deduplicated across polls."""
    return _backfill_and_read(spark, folder, models.SAT_STATUS)


def sat_station_schema_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return a station satellite whose model replaces `station_type` with `capacity` between its two loads.

    The table schema evolves to match the model. All rows from the first load are retained, with a null capacity.
    """
    table = Warehouse.temporary(spark).table("sat_station_attributes")
    initial_df, catch_up_df = _split_information_by_run(spark, folder)
    derived.load_station_attributes(
        table, initial_df, ["name", "station_type"], load_no=1
    )
    derived.load_station_attributes(table, catch_up_df, ["name", "capacity"], load_no=2)
    return table.read()


def sat_station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of every station, with validity periods.

    Reverting to an earlier value starts a new version, and a station's periods have no gaps or overlaps.
    """
    warehouse = Warehouse.temporary(spark)
    initial_df, catch_up_df = _split_information_by_run(spark, folder)
    history.merge_station_history(warehouse, initial_df)
    return history.merge_station_history(warehouse, catch_up_df)


def sat_station_region_effectivity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity periods of each station's region memberships."""
    memberships = history.build_region_effectivity_satellite(
        read_source(spark, folder, INFORMATION.table)
    )
    return Warehouse.temporary(spark).publish(
        "sat_station_region_effectivity", memberships
    )


def station_listing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods during which each station was listed in the information feed."""
    return history.build_listing_periods(read_source(spark, folder, INFORMATION.table))


def hub_station_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return a station hub sourced from both the information feed and trips.

    Station codes found only in trips are added and marked as inferred, so every trip link has a matching station.
    """
    sources = dataset(spark, folder)
    return derived.build_multi_source_station_hub(
        sources(INFORMATION.table), sources(TRIPS)
    )


def pit_station_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return a point-in-time table referencing each station satellite's latest row at the end of each polled day.

    Reports use it to look up the rows valid on a day with equi-joins instead of range joins.
    """
    satellites = {
        "information_load_dts": models.SAT_STATION,
        "status_load_dts": models.SAT_STATUS,
    }
    warehouse = build_temporary_vault(
        spark, folder, [models.HUB_STATION, *satellites.values()]
    )
    pit_df = derived.build_daily_pit_table(
        warehouse.read(models.HUB_STATION.name),
        models.STATION_KEY,
        {column: warehouse.read(model.name) for column, model in satellites.items()},
        polls=scan_source(spark, folder, INFORMATION.table).union(
            scan_source(spark, folder, STATUS.table)
        ),
    )
    return warehouse.publish("pit_station_daily", pit_df)


def _backfill_and_read(
    spark: SparkSession, folder: str, model: VaultModel, cutoff: date | None = None
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    backfill(warehouse, model, dataset(spark, folder), cutoff=cutoff)
    return warehouse.read(model.name)


def _split_information_by_run(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    sources = dataset(spark, folder)
    schedule = DEFAULT_SCHEDULE
    return schedule.initial_rows(sources, INFORMATION.table), schedule.catch_up_rows(
        sources, INFORMATION.table
    )
