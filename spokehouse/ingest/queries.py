"""Queries over the trip file lines and weather data in a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.ingest import trip_csv
from spokehouse.ingest.trips import find_redelivery_conflicts
from spokehouse.ingest.weather import get_city_weather, export_weather
from spokehouse.sources.datasets import TRIPS, dataset, read_source, ensure_parallelism
from spokehouse.sources.landing import is_trip_file
from spokehouse.sources.scratch import scratch_path
from spokehouse.sources.warehouse import Warehouse


def trip_csv_harmonise(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all accepted trip files into a common typed schema, using each file's own header.

    Recent and legacy files name and order their columns differently. Unparseable values become null.
    """
    return trip_csv.parse_trip_lines(_read_trip_file_lines(spark, folder)).select(
        *trip_csv.TRIP_COLUMNS
    )


def trip_csv_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the mapped, missing and unused columns in each landed file's header.

    Run this before a load to find files whose trips would be loaded with blank columns.
    """
    return trip_csv.audit_headers(read_source(spark, folder, "trip_csv_lines"))


def trip_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Build the quarantine table of lines that the lenient loader would drop or load with blanks, with the reason.

    The reasons are 'malformed', 'short', 'bad_time', 'bad_coordinate' and 'ends_before_start'.
    """
    invalid_lines_df = trip_csv.find_invalid_lines(_read_trip_file_lines(spark, folder))
    return Warehouse.temporary(spark).publish(
        trip_csv.QUARANTINE_TABLE, invalid_lines_df
    )


def trip_redelivery_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips delivered more than once and report conflicts between their deliveries.

    The upsert keeps a trip's original names and coordinates, so a correction in a later file would go unnoticed.
    """
    return find_redelivery_conflicts(
        read_source(spark, folder, TRIPS), _read_trip_file_lines(spark, folder)
    )


def weather_daily_extract(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Export the city's daily weather for a date range to CSV and read it back."""
    weather_df = get_city_weather(dataset(spark, folder))
    return export_weather(
        weather_df,
        f"{scratch_path(spark, 'export')}/weather_daily.csv",
        first_day,
        last_day,
    )


def _read_trip_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_source(spark, folder, "trip_csv_lines")).filter(
        is_trip_file("file_path")
    )
