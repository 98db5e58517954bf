"""Staging queries over a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.datasets import INFORMATION, dataset, read_source
from spokehouse.staging import feed_profiles
from spokehouse.staging.models import (
    STG_INFORMATION,
    STG_REGIONS,
    STG_STATUS,
    STG_TRIPS,
    Staging,
)
from spokehouse.staging.trips import QUERY_CUTOFF


def stg_trips(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Return typed trips that started before the cutoff."""
    return Staging(dataset(spark, folder), cutoff).rows(STG_TRIPS)


def stg_station_information(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per station and information snapshot."""
    return Staging(dataset(spark, folder)).rows(STG_INFORMATION)


def stg_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per station and status snapshot, with the short name used by trips.

    Each station is mapped to its latest short name. Reports for stations missing from the information feed are dropped.
    """
    return Staging(dataset(spark, folder)).rows(STG_STATUS)


def stg_system_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per region and snapshot."""
    return Staging(dataset(spark, folder)).rows(STG_REGIONS)


def station_rental_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's rental methods across all snapshots."""
    return feed_profiles.aggregate_rental_methods(
        read_source(spark, folder, INFORMATION.table)
    )


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields and JSON types observed in each feed, and when they appeared.

    Staging ignores unknown fields and nulls out those whose type changed, so schema drift is visible only here.
    """
    return feed_profiles.profile_schema_drift(dataset(spark, folder))
