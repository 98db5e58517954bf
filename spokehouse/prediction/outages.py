"""Estimate demand lost while stations were empty or closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from spokehouse.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    hour_starts,
    seconds_between,
    shift_time,
)
from spokehouse.operators.sequences import with_following
from spokehouse.operators.temporal_joins import as_of_join
from spokehouse.prediction.demand import DemandModel, hourly_departures
from spokehouse.session import run_concurrently, union_all
from spokehouse.sources.scratch import materialize
from spokehouse.staging.trips import get_departures

_OUTAGES = ("empty", "closed")

# Additive smoothing keeps the scale factor near 1 for stations that were rarely observed open.
_PRIOR_TRIPS = 10


def station_conditions(reports: DataFrame) -> DataFrame:
    """Classify each station's `condition` per poll as 'closed', 'empty' or 'open', dropping unknown conditions."""
    min_bikes = F.min("num_bikes_available")
    condition = (
        when(~bool_and("is_renting") | ~bool_and("is_installed"), "closed")
        .when(min_bikes == 0, "empty")
        .when(min_bikes > 0, "open")
    )
    return (
        reports.groupBy("station_code", "ts").agg(condition.alias("condition")).dropna()
    )


def estimate_lost_demand(
    trips: DataFrame, reports: DataFrame, weather: DataFrame, max_age_minutes: int = 30
) -> DataFrame:
    """Estimate the trips each station lost while it was empty or closed.

    A report is valid until the next one, up to `max_age_minutes`; any remaining time is a polling gap.
    Outages bias the training counts downward, so each station's predictions are calibrated to its departures
    while open. `expected_trips` is the calibrated demand during outages, `served_trips` the actual departures
    during outages, and `lost_trips` the shortfall. `lost_share` is lost trips over demand for all observed time.

    `gap_lost_trips` and `total_lost_trips` assume the observed rate of lost trips per departure also holds
    during polling gaps. `observed_share` is the fraction of the station's polling period that was observed.
    """
    conditions, model = run_concurrently(
        trips.sparkSession,
        [
            lambda: materialize(station_conditions(reports)),
            lambda: DemandModel.fit(hourly_departures(trips), weather),
        ],
    )
    max_age_seconds = max_age_minutes * SECONDS_PER_MINUTE
    exposure = model.predict(_hours_in_condition(conditions, max_age_seconds))
    expected = exposure.selectExpr(
        "station_code", "condition", "hours", "hours * predicted AS expected"
    )

    departures = get_departures(trips).select("station_code", "started_at")
    departures = as_of_join(departures, conditions, "station_code", "started_at", "ts")
    condition = when(
        seconds_between("state.ts", "started_at") < max_age_seconds,
        col("state.condition"),
    ).otherwise("gap")
    served = departures.select(
        "station_code", condition.alias("condition"), lit(1).alias("served")
    )

    scale = (_sum_for_conditions("served", "open") + _PRIOR_TRIPS) / (
        _sum_for_conditions("expected", "open") + _PRIOR_TRIPS
    )
    lost = greatest(
        scale * _sum_for_conditions("expected", *_OUTAGES)
        - _sum_for_conditions("served", *_OUTAGES),
        lit(0.0),
    )
    gap_lost = (
        _sum_for_conditions("served", "gap")
        * lost
        / (_sum_for_conditions("served", "open", *_OUTAGES) + _PRIOR_TRIPS)
    )
    span_hours = (
        seconds_between(F.min("ts"), F.max("ts")) + max_age_seconds
    ) / SECONDS_PER_HOUR
    by_station = union_all(
        [expected, served, conditions.select("station_code", "ts")]
    ).groupBy("station_code")
    estimates = by_station.agg(
        F.sum("hours").alias("observed_hours"),
        _sum_for_conditions("hours", "empty").alias("empty_hours"),
        _sum_for_conditions("hours", "closed").alias("closed_hours"),
        (scale * _sum_for_conditions("expected", *_OUTAGES)).alias("expected_trips"),
        _sum_for_conditions("served", *_OUTAGES).alias("served_trips"),
        lost.alias("lost_trips"),
        coalesce(try_divide(lost, scale * F.sum("expected")), lit(0.0)).alias(
            "lost_share"
        ),
        (F.sum("hours") / span_hours).alias("observed_share"),
        gap_lost.alias("gap_lost_trips"),
        (lost + gap_lost).alias("total_lost_trips"),
    )
    return estimates.filter("observed_hours IS NOT NULL")


def _hours_in_condition(conditions: DataFrame, max_age_seconds: int) -> DataFrame:
    """Sum the observed `hours` by station, clock hour and condition."""
    intervals = with_following(conditions, ["station_code"], ["ts"], ["ts"])
    intervals = intervals.withColumn(
        "until", least("following.ts", shift_time("ts", max_age_seconds))
    )
    hourly_intervals = intervals.withColumn(
        "hour_start", explode(hour_starts("ts", "until"))
    )
    overlap = seconds_between(
        greatest("ts", "hour_start"),
        least("until", shift_time("hour_start", SECONDS_PER_HOUR)),
    )
    return hourly_intervals.groupBy("station_code", "hour_start", "condition").agg(
        (F.sum(overlap) / SECONDS_PER_HOUR).alias("hours")
    )


def _sum_for_conditions(column: str, *conditions: str) -> Column:
    return coalesce(
        F.sum(when(col("condition").isin(*conditions), col(column))), lit(0)
    )
