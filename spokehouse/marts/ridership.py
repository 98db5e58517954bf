"""A materialized daily ridership table, refreshed incrementally from the raw trips."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, count, expr

from spokehouse.functions.times import date_array, utc_date
from spokehouse.sources.datasets import TRIPS
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.trips import rider_type

RIDERSHIP = "ridership_daily"


def daily_ridership(trips: DataFrame) -> DataFrame:
    """Count trips and sum their `duration_seconds` by UTC start date and rider type."""
    grouped = trips.filter("started_at IS NOT NULL").groupBy(
        utc_date("started_at").alias("start_date"), rider_type()
    )
    return grouped.agg(
        count("*").alias("n_trips"),
        expr("sum(coalesce(duration_seconds, 0)) AS total_seconds"),
    )


def rebuild_ridership(warehouse: Warehouse) -> DataFrame:
    return warehouse.publish(RIDERSHIP, daily_ridership(warehouse.read(TRIPS)))


def refresh_ridership(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    """Recompute the given start dates, reading only their partitions, and return the table with `n_added` per row."""
    existing = warehouse.read(RIDERSHIP)
    is_affected = array_contains(date_array(dates), col("start_date"))
    recomputed = daily_ridership(warehouse.table(TRIPS).read([None, *dates])).filter(
        is_affected
    )
    updated = warehouse.publish(
        RIDERSHIP, existing.filter(~is_affected).union(recomputed)
    )
    previous_counts = existing.selectExpr("start_date", "rider", "n_trips AS n_before")
    joined = updated.join(previous_counts, ["start_date", "rider"], "left")
    return joined.selectExpr(
        *updated.columns, "n_trips - coalesce(n_before, 0) AS n_added"
    )
