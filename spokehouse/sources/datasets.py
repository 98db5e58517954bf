"""Raw source names, their fixed schemas, and readers for a dataset directory.

A dataset directory stores each source as `<name>.parquet`. If it is a warehouse, its raw tables are read instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.sources.warehouse import Warehouse

Sources = Callable[[str], DataFrame]
"""A callable that resolves a raw source by name, such as `dataset(...)` or `Warehouse.read`."""


@dataclass(frozen=True)
class Feed:
    """A polled JSON feed. Each document is a full snapshot, with its elements in `data.<array>`."""

    name: str
    array: str

    @property
    def table(self) -> str:
        return f"raw_{self.name}"


INFORMATION = Feed("station_information", "stations")
STATUS = Feed("station_status", "stations")
REGIONS = Feed("system_regions", "regions")
FEEDS = (INFORMATION, STATUS, REGIONS)

TRIPS = "raw_trips"

DOCUMENT_SCHEMA = "ts timestamp, doc string"
TRIP_SCHEMA = (
    "trip_id string, started_at timestamp, ended_at timestamp, "
    "start_station_id string, start_station_name string, end_station_id string, end_station_name string, "
    "start_lat double, start_lng double, end_lat double, end_lng double, "
    "member_casual string, rideable_type string, duration_seconds int, source_file string"
)
SCHEMAS = {
    TRIPS: TRIP_SCHEMA,
    **{feed.table: DOCUMENT_SCHEMA for feed in FEEDS},
    "information_deliveries": f"delivery_id bigint, arrived_at timestamp, {DOCUMENT_SCHEMA}",
    "trip_csv_lines": "file_path string, line_no bigint, line_text string",
    "trip_archives": "archive_name string, zip_bytes binary",
    "feed_files": "snapshot_dir string, file_name string, file_text string",
    "pilot_trips": (
        "trip_key bigint, started_at timestamp, ended_at timestamp, start_station_key bigint, end_station_key bigint"
    ),
    "pilot_status": "station_key bigint, ts timestamp, num_bikes_available int, is_renting boolean",
    "weather_stations": (
        "wx_station_id string, station_name string, latitude double, longitude double, elevation double"
    ),
    "weather_daily": (
        "wx_station_id string, obs_date date, tavg double, tmin double, tmax double, prcp double, "
        "snow double, wdir double, wspd double, wpgt double, pres double, tsun double"
    ),
}


def dataset(spark: SparkSession, folder: str) -> Sources:
    """Return a memoized resolver for the sources in a dataset directory."""
    return cache(partial(read_source, spark, folder))


def override_sources(sources: Sources, overrides: Mapping[str, DataFrame]) -> Sources:
    """Return a resolver that checks `overrides` first and falls back to `sources`."""
    return lambda name: overrides[name] if name in overrides else sources(name)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source for parsing, repartitioning the station feeds if needed."""
    df = scan_source(spark, folder, name)
    return ensure_parallelism(df) if name in (INFORMATION.table, STATUS.table) else df


def scan_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source without repartitioning, for jobs that only copy it."""
    table = Warehouse(spark, folder).table(name)
    if table.exists():
        return table.read().select(*StructType.fromDDL(SCHEMAS[name]).names)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan only if it has too few splits to keep the cluster busy.

    Snapshots compress about 100x, so even a small split can take minutes to parse.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df
