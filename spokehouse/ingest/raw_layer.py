"""Create the raw layer's five tables and load data into them from the landing folder."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from spokehouse.ingest.feeds import (
    DOCUMENT_LAYOUT,
    get_or_create_document_table,
    load_latest_snapshot,
)
from spokehouse.ingest.trips import (
    import_trips,
    load_trip_files,
    get_or_create_trips_table,
)
from spokehouse.session import run_concurrently
from spokehouse.sources.datasets import DOCUMENT_SCHEMA, FEEDS, TRIPS, Sources
from spokehouse.sources.landing import Landing
from spokehouse.sources.warehouse import Warehouse, row_counts

WEATHER_TABLE = "raw_weather"
LOADED_TABLES = (TRIPS, *(feed.table for feed in FEEDS))
RAW_TABLES = (*LOADED_TABLES, WEATHER_TABLE)


@dataclass(frozen=True)
class RawLoadReport:
    trip_files: DataFrame
    feed_outcomes: dict[str, str]
    table_sizes: DataFrame
    """Row counts per table, with columns `table_name`, `rows_before` and `rows_after`."""


def create_raw_tables(warehouse: Warehouse) -> None:
    """Create any missing raw tables, leaving existing ones unchanged."""
    get_or_create_trips_table(warehouse)
    for feed in FEEDS:
        get_or_create_document_table(warehouse, feed)
    warehouse.table(WEATHER_TABLE, DOCUMENT_LAYOUT).create(DOCUMENT_SCHEMA)


def import_raw_tables(
    warehouse: Warehouse, sources: Sources, table_names: Iterable[str] = LOADED_TABLES
) -> None:
    """Import rows from another warehouse's raw tables, such as the Parquet exports of a database."""
    importers = {
        feed.table: get_or_create_document_table(warehouse, feed).append
        for feed in FEEDS
    }
    importers[TRIPS] = partial(import_trips, warehouse)
    run_concurrently(
        warehouse.spark,
        [partial(importers[name], sources(name)) for name in table_names],
    )


def load_raw_layer(
    warehouse: Warehouse, landing: Landing, run_time: datetime
) -> RawLoadReport:
    """Upsert the landed trip files, then append the latest feed snapshot. Missing input is not an error."""
    create_raw_tables(warehouse)
    counts_before_df = _count_table_rows(warehouse, "rows_before")
    trip_files_df = load_trip_files(warehouse, landing)
    feed_outcomes = load_latest_snapshot(warehouse, landing, run_time)
    return RawLoadReport(
        trip_files_df,
        feed_outcomes,
        counts_before_df.join(_count_table_rows(warehouse, "rows_after"), "table_name"),
    )


def _count_table_rows(warehouse: Warehouse, count_column: str) -> DataFrame:
    return row_counts(
        warehouse.spark, {name: warehouse.read(name) for name in RAW_TABLES}
    ).toDF("table_name", count_column)
