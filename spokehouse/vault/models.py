"""Data Vault table definitions. A station's business key is `short_name` in the feeds and the station ID in trips."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, to_date, trunc, when

from spokehouse.functions.keys import trip_id
from spokehouse.functions.times import utc_date
from spokehouse.operators.vault import (
    Hub,
    Link,
    ChangeDetection,
    DatePartitioning,
    Satellite,
)
from spokehouse.staging.feeds import STATUS_ATTRIBUTES
from spokehouse.staging.models import (
    STG_INFORMATION,
    STG_REGIONS,
    STG_STATUS,
    STG_TRIPS,
)

TRIP_KEY = "h_trip_hashkey"
STATION_KEY = "h_station_hashkey"
REGION_KEY = "h_region_hashkey"


def _trip_month() -> Column:
    """Return a trip's start month if its ID is the hash of its values, and null otherwise.

    Such an ID cannot occur in another month. If the trip has no start time, it defaults to January 1970, so that
    its load doesn't have to scan every monthly partition.
    """
    month = coalesce(trunc(to_date("started_at"), "month"), expr("DATE '1970-01-01'"))
    return when(col("trip_id") == trip_id(has_wall_clock_times=True), month)


TRIP_MONTH = DatePartitioning("trip_month", _trip_month, null_is_unknown=True)
REPORT_DAY = DatePartitioning("report_day", lambda: utc_date("last_reported"))

HUB_TRIP = Hub(
    "hub_trip",
    STG_TRIPS,
    TRIP_KEY,
    "trip_id",
    "bk_trip_id",
    bucket_by=TRIP_KEY,
    period=TRIP_MONTH,
)
HUB_STATION = Hub(
    "hub_station", STG_INFORMATION, STATION_KEY, "short_name", "bk_station_id"
)
HUB_REGION = Hub("hub_region", STG_REGIONS, REGION_KEY, "region_id", "bk_region_id")

LINK_TRIP_START, LINK_TRIP_END = (
    Link(
        f"link_trip_{side}_station",
        STG_TRIPS,
        f"l_trip_{side}_station_hashkey",
        hubs={TRIP_KEY: "trip_id", f"h_{side}_station_hashkey": f"{side}_station_id"},
        bucket_by=TRIP_KEY,
        period=TRIP_MONTH,
    )
    for side in ("start", "end")
)
LINK_STATION_REGION = Link(
    "link_station_region",
    STG_INFORMATION,
    "l_station_region_hashkey",
    hubs={STATION_KEY: "short_name", REGION_KEY: "region_id"},
)

SAT_TRIP = Satellite(
    "sat_trip_details",
    STG_TRIPS,
    TRIP_KEY,
    column="trip_id",
    attributes=(
        "rideable_type",
        "started_at",
        "ended_at",
        "start_station_name",
        "end_station_name",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        "member_casual",
    ),
    new_when=ChangeDetection.KEY_IS_NEW,
    bucket_by=TRIP_KEY,
    period=TRIP_MONTH,
)
SAT_STATION = Satellite(
    "sat_station_information",
    STG_INFORMATION,
    STATION_KEY,
    column="short_name",
    attributes=(
        "station_id",
        "name",
        "lat",
        "lon",
        "station_type",
        "electric_bike_surcharge_waiver",
        "has_kiosk",
        "rental_methods",
    ),
    new_when=ChangeDetection.VERSION_IS_NEW_TO_TABLE,
    syncs_columns=True,
)
SAT_REGION = Satellite(
    "sat_region_information",
    STG_REGIONS,
    REGION_KEY,
    column="region_id",
    attributes=("region_name",),
    new_when=ChangeDetection.VERSION_IS_NEW_TO_TABLE,
)
SAT_STATUS = Satellite(
    "sat_station_status",
    STG_STATUS,
    STATION_KEY,
    column="short_name",
    attributes=STATUS_ATTRIBUTES,
    new_when=ChangeDetection.VERSION_IS_NEW_TO_KEY,
    period=REPORT_DAY,
)

TRIP_MODELS = (HUB_TRIP, LINK_TRIP_START, LINK_TRIP_END, SAT_TRIP)
STATION_MODELS = (HUB_STATION, LINK_STATION_REGION, SAT_STATION)
REGION_MODELS = (HUB_REGION, SAT_REGION)

CORE_MODELS = (*TRIP_MODELS, *STATION_MODELS, *REGION_MODELS)
"""The models a build loads by default. The large status satellite is excluded because no mart reads it."""
