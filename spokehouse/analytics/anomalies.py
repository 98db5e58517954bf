"""Detect stations with unreliable status reports and compute supporting metrics for each anomaly type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    greatest,
    lit,
    percentile_approx,
    size,
    sqrt,
    when,
)

from spokehouse.analytics.availability import build_reading_intervals
from spokehouse.functions.times import SECONDS_PER_HOUR, seconds_between
from spokehouse.operators.merge import greatest_per_key
from spokehouse.operators.sequences import collapse_runs
from spokehouse.sources.scratch import checkpoint, materialize

# Ratio of standard deviation to mean absolute deviation for normally distributed noise.
_STDDEV_PER_MEAN_ABS_DEVIATION = 1.25


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds that separate anomalies from noise. Size-relative ones allow more variation at large stations."""

    stuck_readings: int = 20
    stuck_hours: float = 24
    stuck_trips: int = 5
    jump_bikes: int = 8
    jump_share_of_size: float = 1 / 3
    jump_deviations: float = 5
    off_trips_ratio: float = 2
    off_trips_bikes: float = 1
    stale_hours: float = 24
    faulty_share: float = 0.1
    comparable_hours: float = 1
    """Longer polling gaps allow more rebalancing, so their changes are divided by sqrt(gap / comparable_hours)."""


def detect_status_anomalies(
    trips: DataFrame,
    reports: DataFrame,
    listings: DataFrame,
    thresholds: AnomalyThresholds = AnomalyThresholds(),
) -> DataFrame:
    """Return one row per reporting station with its metrics, an `anomalies` array and an `is_anomalous` flag.

    `reports` holds status reports by station code, and `listings` provides station capacities. Every interval between
    consecutive readings is evaluated; `closely_polled_share` is the fraction of time that needed no gap adjustment.

    - 'stuck': the bike count stayed constant for many readings and hours despite trip activity.
    - 'jumping': a large change not explained by trips is far outside the station's typical range.
    - 'off_trips': the typical unexplained change, relative to station size, is well above the median across stations.
    - 'impossible': counts are often negative or above the station's highest listed capacity.
    - 'stale': `last_reported` is often much older than the poll timestamp.
    """
    readings = reports.groupBy("station_code", "ts").agg(
        F.min("num_bikes_available").alias("bikes"),
        (
            seconds_between(F.max("last_reported"), "ts")
            > thresholds.stale_hours * SECONDS_PER_HOUR
        ).alias("is_stale"),
    )
    readings = materialize(readings.filter("bikes IS NOT NULL"))
    intervals = build_reading_intervals(trips, readings.drop("is_stale"))
    intervals = materialize(
        intervals.withColumn(
            "hours", seconds_between("ts", "next_ts") / SECONDS_PER_HOUR
        ).drop("next_ts")
    )

    stations = checkpoint(_compute_validity_metrics(readings, listings))
    for metrics in (
        _find_longest_stuck_period(intervals, thresholds),
        _compute_unexplained_changes(intervals, stations, thresholds),
    ):
        stations = stations.join(metrics, "station_code", "left")
    stations = checkpoint(
        stations.fillna(0, ["stuck_readings", "stuck_hours", "stuck_trips", "n_jumps"])
    )

    typical_change = col("typical_unexplained")
    median_share = (
        stations.agg(percentile_approx(typical_change / col("size"), 0.5)).first()[0]
        or 0.0
    )
    tolerance = greatest(
        thresholds.off_trips_ratio * median_share * col("size"),
        lit(thresholds.off_trips_bikes),
    )
    rules = {
        "stuck": col("stuck_readings") > 0,
        "jumping": col("n_jumps") > 0,
        "off_trips": typical_change > tolerance,
        "impossible": col("impossible_share") > thresholds.faulty_share,
        "stale": col("stale_share") > thresholds.faulty_share,
    }
    anomalies = array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    return stations.withColumn("anomalies", anomalies).withColumn(
        "is_anomalous", size("anomalies") > 0
    )


def _compute_validity_metrics(readings: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each station's `size` in bikes and the fractions of its readings that are out of range or stale."""
    capacities = listings.groupBy("station_code").agg(
        F.max("capacity").alias("capacity")
    )
    counts = (
        readings.groupBy("station_code", "bikes", "is_stale")
        .count()
        .join(capacities, "station_code", "left")
    )
    return counts.groupBy("station_code").agg(
        expr("greatest(max(capacity), max(bikes), 1) AS size"),
        expr("sum(count) AS n_readings"),
        expr(
            "sum(IF(bikes < 0 OR bikes > capacity, count, 0)) / sum(count) AS impossible_share"
        ),
        expr("sum(IF(is_stale, count, 0)) / sum(count) AS stale_share"),
    )


def _find_longest_stuck_period(
    intervals: DataFrame, thresholds: AnomalyThresholds
) -> DataFrame:
    flagged_intervals = intervals.selectExpr(
        "*", "bikes = next_bikes AS is_still", "arrivals + departures AS n_trips"
    )
    constant_runs = collapse_runs(
        flagged_intervals,
        ["station_code"],
        "ts",
        ["is_still"],
        totals=["hours", "n_trips"],
    ).filter("is_still")
    candidate_periods = constant_runs.selectExpr(
        "station_code",
        "n_rows + 1 AS stuck_readings",
        "first_ts AS stuck_from",
        "round(hours, 3) AS stuck_hours",
        "n_trips AS stuck_trips",
    )
    stuck_periods = candidate_periods.filter(
        (col("stuck_readings") >= thresholds.stuck_readings)
        & (col("stuck_hours") >= thresholds.stuck_hours)
        & (col("stuck_trips") >= thresholds.stuck_trips)
    )
    return greatest_per_key(
        stuck_periods, ["station_code"], candidate_periods.columns[1:]
    )


def _compute_unexplained_changes(
    intervals: DataFrame, stations: DataFrame, thresholds: AnomalyThresholds
) -> DataFrame:
    """Summarize unexplained changes and count jumps per station.

    The baseline is the mean absolute change, which is less sensitive to outliers than the variance.
    """
    gap_factor = sqrt(greatest(col("hours") / thresholds.comparable_hours, lit(1)))
    histogram = intervals.groupBy(
        "station_code", F.round(F.abs("unexplained") / gap_factor, 1).alias("change")
    ).agg(
        count("*").alias("count"),
        F.sum("hours").alias("hours"),
        F.sum(when(gap_factor == 1, col("hours")).otherwise(0)).alias("close_hours"),
    )
    baselines = histogram.groupBy("station_code").agg(
        expr("sum(change * count) / sum(count) AS typical_unexplained")
    )
    jump_threshold = greatest(
        lit(thresholds.jump_bikes),
        thresholds.jump_share_of_size * col("size"),
        thresholds.jump_deviations
        * _STDDEV_PER_MEAN_ABS_DEVIATION
        * col("typical_unexplained"),
    )
    changes = histogram.join(baselines, "station_code").join(
        stations.select("station_code", "size"), "station_code"
    )
    return changes.groupBy("station_code", "typical_unexplained").agg(
        F.max("change").alias("largest_unexplained"),
        F.sum(when(col("change") >= jump_threshold, col("count"))).alias("n_jumps"),
        expr("sum(close_hours) / sum(hours) AS closely_polled_share"),
    )
