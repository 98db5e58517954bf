"""Region and station dimensions, with either all stored versions or only the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.functions.keys import normalize_key
from spokehouse.functions.parsing import blank_to_null
from spokehouse.operators.merge import latest_per_key
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.feeds import station_listings, system_regions
from spokehouse.vault.models import (
    HUB_REGION,
    HUB_STATION,
    LINK_STATION_REGION,
    REGION_KEY,
    SAT_REGION,
    SAT_STATION,
    STATION_KEY,
)

DIM_REGION = "dim_region"
DIM_STATION = "dim_station"

REGION_INPUTS = (HUB_REGION, SAT_REGION)
STATION_INPUTS = (HUB_STATION, SAT_STATION, LINK_STATION_REGION, HUB_REGION)


def rebuild_region_dimension(warehouse: Warehouse) -> DataFrame:
    """Overwrite `dim_region` with each hub region joined to all of its stored names."""
    hub, satellite = (warehouse.read(model.name) for model in REGION_INPUTS)
    dim_df = hub.join(satellite, REGION_KEY, "left").selectExpr(
        "bk_region_id AS region_id", "region_name"
    )
    return warehouse.publish(DIM_REGION, dim_df)


def rebuild_station_dimension(warehouse: Warehouse) -> DataFrame:
    """Overwrite `dim_station` with each hub station joined to all of its stored versions and linked regions.

    A station that has changed has multiple rows; use `current_stations` for one row per station.
    """
    hub, versions, links, regions = (
        warehouse.read(model.name) for model in STATION_INPUTS
    )
    joined = (
        hub.join(versions, STATION_KEY, "left")
        .join(links, STATION_KEY, "left")
        .join(regions, REGION_KEY, "left")
    )
    dim_df = joined.selectExpr(
        STATION_KEY,
        "bk_station_id AS station_id",
        "name AS station_name",
        "lat",
        "lon",
        "station_type",
        "has_kiosk",
        "bk_region_id AS region_id",
    )
    return warehouse.publish(DIM_STATION, dim_df)


def current_stations(
    information_documents: DataFrame, region_documents: DataFrame
) -> DataFrame:
    """Return one row per station ever listed, with its latest attributes and its region's latest name.

    Reads the feeds directly because the satellites don't record a reversion to an earlier version.
    """
    attributes = ["name", "lat", "lon", "capacity", "region_id"]
    listings = station_listings(information_documents, *attributes).withColumn(
        "region_id", normalize_key("region_id")
    )
    stations = latest_per_key(listings, "station_code", attributes)
    regions = system_regions(region_documents).withColumn(
        "region_id", normalize_key("region_id")
    )
    region_names = latest_per_key(regions, "region_id", ["region_name"]).drop("ts")
    return stations.join(region_names, "region_id", "left").selectExpr(
        f"md5(station_code) AS {STATION_KEY}",
        "station_code",
        "name AS station_name",
        *attributes[1:],
        "region_name",
        "ts AS last_listed",
    )


def current_regions(information_documents: DataFrame) -> DataFrame:
    """Return each `station_code` with the `region` code from its latest listing, or null if that listing has none."""
    listings = station_listings(information_documents, "region_id")
    latest = latest_per_key(listings, "station_code", ["region_id"])
    return latest.select(
        "station_code", blank_to_null(normalize_key("region_id")).alias("region")
    )
