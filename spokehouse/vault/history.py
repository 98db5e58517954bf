"""SCD Type 2 station history. Unlike the standard satellite, it records a value that reverts to an earlier one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, timestamp_micros, unix_micros

from spokehouse.functions.keys import hash_key, normalize_key, link_hash_key
from spokehouse.operators.merge import greatest_per_key
from spokehouse.operators.sequences import (
    collapse_runs,
    with_following,
    with_row_number,
)
from spokehouse.sources.scratch import prepare_lookup_table, materialize
from spokehouse.sources.table import WriteCheckpoint, Table
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.feeds import station_listings
from spokehouse.vault.models import LINK_STATION_REGION, REGION_KEY, STATION_KEY

HISTORY = "sat_station_history"
OBSERVATIONS = "station_sightings"
TRACKED_ATTRIBUTES = ("name", "lat", "lon", "capacity", "region_id")

_TRACKED_SCHEMA = "name string, lat double, lon double, capacity int, region_id string"


def build_station_versions(
    listings: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return each station's validity periods (`valid_from` to `valid_to`) with unchanged tracked columns.

    Listings with the same timestamp are deduplicated by keeping the greatest values. A station's absence from a
    snapshot does not close its period.
    """
    deduplicated = greatest_per_key(listings, ["station_code", "ts"], tracked_columns)
    periods = collapse_runs(deduplicated, ["station_code"], "ts", tracked_columns)
    return periods.selectExpr(
        "station_code",
        "first_ts AS valid_from",
        "next_ts AS valid_to",
        *tracked_columns,
    )


def merge_station_history(
    warehouse: Warehouse, information_documents: DataFrame
) -> DataFrame:
    """Merge snapshots, including late-arriving ones, into the stored history and return it.

    A late snapshot can split a version, and only later observations show where that version resumes.
    Observations are therefore stored too, and replayed from the earliest new one on top of the versions
    that started before it. When snapshots arrive in order, only the new observations are replayed.
    """
    return merge_listings(
        warehouse, station_listings(information_documents, *TRACKED_ATTRIBUTES)
    )


def merge_listings(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Merge already parsed snapshots into the stored history. See `merge_station_history`."""
    observations, history = _get_or_create_tables(warehouse)
    load_no = observations.last_step(HISTORY) + 1
    observations.append(
        listings.withColumn("load_no", lit(load_no)), WriteCheckpoint(HISTORY, load_no)
    )

    versions = materialize(
        build_station_versions(read_observations_since(warehouse), TRACKED_ATTRIBUTES)
    )
    numbered = with_row_number(versions, ["station_code"], "valid_from", "version_no")
    columns = [
        "station_code",
        "CAST(version_no AS int) AS version_no",
        "valid_from",
        "valid_to",
        *TRACKED_ATTRIBUTES,
    ]
    history.replace(numbered.selectExpr(*columns), WriteCheckpoint(HISTORY, load_no))
    return history.read()


def read_observations_since(
    warehouse: Warehouse, earliest_micros: int | None = None
) -> DataFrame:
    """Read the observations from a start time onward, plus the version starts that summarize the earlier ones.

    The start time is moved back to cover any observations not yet merged, such as those of an interrupted run.
    """
    observations, history = _get_or_create_tables(warehouse)
    unmerged = observations.read().filter(col("load_no") > history.last_step(HISTORY))
    replay_from = unmerged.agg(
        least(F.min(unix_micros("ts")), lit(earliest_micros).cast("long"))
    ).first()[0]
    is_replayed = (
        lit(False)
        if replay_from is None
        else col("ts") >= timestamp_micros(lit(replay_from))
    )
    prior_versions = (
        history.read().withColumnRenamed("valid_from", "ts").filter(~is_replayed)
    )
    columns = ["station_code", "ts", *TRACKED_ATTRIBUTES]
    return (
        observations.read()
        .filter(is_replayed)
        .select(*columns)
        .union(prior_versions.select(*columns))
    )


def build_region_effectivity_satellite(information_documents: DataFrame) -> DataFrame:
    """Build the effectivity satellite of the station-region link, with the validity periods of each pair."""
    listings = station_listings(information_documents, "region_id").withColumn(
        "region_id", normalize_key("region_id")
    )
    periods = build_station_versions(listings, ["region_id"]).filter(
        "region_id IS NOT NULL"
    )
    keyed = periods.withColumns(
        {STATION_KEY: hash_key("station_code"), REGION_KEY: hash_key("region_id")}
    )
    link_key = link_hash_key(STATION_KEY, REGION_KEY).alias(
        LINK_STATION_REGION.hash_key
    )
    return keyed.select(link_key, STATION_KEY, REGION_KEY, "valid_from", "valid_to")


def build_listing_periods(information_documents: DataFrame) -> DataFrame:
    """Return each run of consecutive snapshots that list a station, and the first later snapshot that omits it.

    Each listing also emits a marker row for the next snapshot; a marker with no matching listing means the station
    is absent. This avoids a cross join of stations and snapshots.
    """
    listings = materialize(station_listings(information_documents))
    snapshots = with_following(listings.select("ts").distinct(), [], ["ts"], ["ts"])
    with_markers = listings.join(prepare_lookup_table(snapshots), "ts").selectExpr(
        "station_code",
        "stack(2, ts, true, following.ts, false) AS (snapshot, is_listed)",
    )
    presence = (
        with_markers.dropna()
        .groupBy("station_code", "snapshot")
        .agg(F.max("is_listed").alias("is_listed"))
    )
    periods = collapse_runs(
        presence, ["station_code"], "snapshot", ["is_listed"]
    ).filter("is_listed")
    return periods.selectExpr(
        "station_code",
        "first_ts",
        "last_ts",
        "n_rows AS n_snapshots",
        "next_ts AS missing_from",
    )


def _get_or_create_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the observations and history tables, creating them empty if they don't exist."""
    period_schema = "version_no int, valid_from timestamp, valid_to timestamp"
    return (
        warehouse.table(OBSERVATIONS).create(
            f"station_code string, ts timestamp, {_TRACKED_SCHEMA}, load_no int"
        ),
        warehouse.table(HISTORY).create(
            f"station_code string, {period_schema}, {_TRACKED_SCHEMA}"
        ),
    )
