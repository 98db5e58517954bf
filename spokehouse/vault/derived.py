"""Derived vault tables: a multi-source hub, a satellite with schema evolution, a bridge and a point-in-time table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get, lit, md5

from spokehouse.functions.keys import normalize_key
from spokehouse.functions.times import date_array, utc_date
from spokehouse.operators.merge import append_new, sync_columns
from spokehouse.session import union_all
from spokehouse.sources.table import Table, distinct_dates
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.feeds import station_listings
from spokehouse.vault.models import (
    HUB_TRIP,
    LINK_TRIP_END,
    LINK_TRIP_START,
    SAT_TRIP,
    STATION_KEY,
    TRIP_KEY,
)

_KEY_SOURCES = ("feed", "trip_start", "trip_end")


def build_multi_source_station_hub(
    information_documents: DataFrame, trips: DataFrame
) -> DataFrame:
    """Build a station hub that includes codes found only in trips, so that no trip link is orphaned."""
    feed_stations = station_listings(information_documents).withColumn(
        "source_no", lit(0)
    )
    trip_stations = trips.selectExpr(
        "stack(2, start_station_id, started_at, 1, end_station_id, ended_at, 2) AS (station_id, ts, source_no)"
    )
    trip_stations = trip_stations.filter("station_id IS NOT NULL").select(
        normalize_key("station_id"), "ts", "source_no"
    )
    stations = feed_stations.union(trip_stations).groupBy("station_code")
    return stations.agg(
        F.min("source_no").alias("source_no"), F.min("ts").alias("first_seen")
    ).select(
        md5("station_code").alias(STATION_KEY),
        "station_code",
        get(lit(list(_KEY_SOURCES)), "source_no").alias("record_source"),
        expr("source_no > 0 AS is_inferred"),
        "first_seen",
    )


def load_station_attributes(
    table: Table,
    information_documents: DataFrame,
    attributes: Sequence[str],
    load_no: int,
) -> None:
    """Append new combinations of station and attribute values.

    `attributes` may change between loads. The table schema evolves to match, and all existing rows are kept.
    """
    combinations = (
        station_listings(information_documents, *attributes).drop("ts").distinct()
    )
    incoming = combinations.select(
        md5("station_code").alias(STATION_KEY),
        *attributes,
        lit(load_no).alias("load_no"),
    )
    sync_columns(table, incoming.schema)
    append_new(table, incoming, [STATION_KEY, *attributes])


def build_trip_bridge(warehouse: Warehouse) -> DataFrame:
    """Build a bridge table with each hub trip, its link keys and the two attributes commonly used as filters."""
    bridge = warehouse.read(HUB_TRIP.name)
    for model in (LINK_TRIP_START, LINK_TRIP_END, SAT_TRIP):
        bridge = bridge.join(warehouse.read(model.name).hint("merge"), TRIP_KEY, "left")
    keys = [
        TRIP_KEY,
        HUB_TRIP.business_key,
        LINK_TRIP_START.hash_key,
        LINK_TRIP_END.hash_key,
    ]
    return bridge.select(*keys, "started_at", "member_casual")


def build_daily_pit_table(
    hub: DataFrame, key: str, satellites: Mapping[str, DataFrame], polls: DataFrame
) -> DataFrame:
    """Build a point-in-time table with each satellite's latest `load_dts` per hub key as of the end of each polled day.

    Reports can use it to look up the rows valid on a given day with equi-joins. `satellites` maps output columns to
    satellites, and the snapshot dates are the UTC dates of `polls.ts`. Satellites are first aggregated to one row
    per key and day, which bounds each window partition by the number of days.
    """
    snapshot_dates = date_array(distinct_dates(polls, utc_date("ts")))
    hub_dates = hub.withColumn("snapshot_date", explode(snapshot_dates)).filter(
        col("snapshot_date") >= utc_date("load_dts")
    )
    date_spine = hub_dates.select(key, "snapshot_date", lit(True).alias("is_wanted"))
    satellite_loads = [
        satellite.select(
            key,
            utc_date("load_dts").alias("snapshot_date"),
            col("load_dts").alias(name),
        )
        for name, satellite in satellites.items()
    ]
    daily = union_all([date_spine, *satellite_loads]).groupBy(key, "snapshot_date")
    daily = daily.agg(*(F.max(name).alias(name) for name in ("is_wanted", *satellites)))
    cumulative_window = Window.partitionBy(key).orderBy("snapshot_date")
    forward_filled = daily.withColumns(
        {name: F.max(name).over(cumulative_window) for name in satellites}
    )
    return forward_filled.filter("is_wanted").drop("is_wanted")
