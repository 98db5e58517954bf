"""Detect periods of incorrect bike counts at frequently polled stations.

With frequent polling, a correct count tracks trips exactly, apart from occasional rebalancing or unrecorded trips.
Each of those causes a single permanent level shift, whereas faults cause a series of unexplained changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, session_window

from spokehouse.analytics.availability import build_reading_intervals
from spokehouse.operators.sequences import collapse_runs, with_following
from spokehouse.session import union_all
from spokehouse.sources.scratch import materialize


@dataclass(frozen=True)
class FaultThresholds:
    """Detection thresholds for each fault type."""

    frozen_misses: int = 5
    spike_bikes: int = 8
    noisy_misses: int = 12
    noisy_pause_minutes: int = 90


def detect_count_faults(
    trips: DataFrame, readings: DataFrame, limits: FaultThresholds = FaultThresholds()
) -> DataFrame:
    """Return one row per fault period, with `station_code`, `fault`, `first_ts`, `last_ts` and `n_misses`.

    `n_misses` counts mismatches: intervals between consecutive `readings` whose change isn't explained by trips.

    - 'frozen': the count stayed constant across several mismatches.
    - 'spike': one reading is an outlier, and the next returns to the value expected from trips.
    - 'noisy': the count changed, with repeated mismatches and no long gap between them.
    """
    intervals = materialize(build_reading_intervals(trips, materialize(readings)))
    detectors = {
        "frozen": _detect_frozen_counts,
        "spike": _detect_spikes,
        "noisy": _detect_noise,
    }
    return union_all(
        detector(intervals, limits).select(
            "station_code", lit(fault).alias("fault"), "first_ts", "last_ts", "n_misses"
        )
        for fault, detector in detectors.items()
    )


def _detect_frozen_counts(intervals: DataFrame, limits: FaultThresholds) -> DataFrame:
    flagged_intervals = intervals.selectExpr(
        "*", "bikes = next_bikes AS is_still", "int(unexplained != 0) AS n_misses"
    )
    runs = collapse_runs(
        flagged_intervals,
        ["station_code"],
        "next_ts",
        ["is_still"],
        totals=["n_misses"],
    )
    return runs.filter(col("is_still") & (col("n_misses") >= limits.frozen_misses))


def _detect_spikes(intervals: DataFrame, limits: FaultThresholds) -> DataFrame:
    large_changes = intervals.filter(F.abs("unexplained") >= limits.spike_bikes)
    change_pairs = with_following(
        large_changes, ["station_code"], ["ts"], ["ts", "unexplained"]
    )
    spikes = change_pairs.filter(
        "following.ts = next_ts AND abs(unexplained + following.unexplained) <= 1"
    )
    return spikes.selectExpr(
        "station_code", "next_ts AS first_ts", "next_ts AS last_ts", "2L AS n_misses"
    )


def _detect_noise(intervals: DataFrame, limits: FaultThresholds) -> DataFrame:
    mismatches = intervals.filter("unexplained != 0 AND bikes != next_bikes")
    sessions = mismatches.groupBy(
        "station_code", session_window("ts", f"{limits.noisy_pause_minutes} minutes")
    )
    bounds = F.min("next_ts").alias("first_ts"), F.max("ts").alias("last_ts")
    return sessions.agg(*bounds, count("*").alias("n_misses")).filter(
        col("n_misses") >= limits.noisy_misses
    )
