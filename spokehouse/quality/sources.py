"""Raw source audits: freshness, column profiling and cross-source consistency."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
)

from spokehouse.functions.geo import is_valid_coordinate
from spokehouse.functions.keys import normalize_key, trip_id
from spokehouse.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    seconds_between,
    utc_month,
    whole_seconds_between,
)
from spokehouse.operators.proximity import join_within_radius
from spokehouse.operators.sequences import with_following
from spokehouse.session import create_small_dataframe, union_all
from spokehouse.sources.datasets import FEEDS, TRIPS, Sources
from spokehouse.sources.scratch import checkpoint
from spokehouse.staging.feeds import station_listings

MAX_AGE = timedelta(hours=36)

# Event-time column for each source.
_TIME_COLUMNS = {TRIPS: "started_at", **{feed.table: "ts" for feed in FEEDS}}


def check_freshness(
    sources: Sources, checked_at: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Return each source's latest timestamp, its age, and the longest gap between consecutive timestamps."""
    timestamps = _source_times(sources)
    gap_stats = _find_longest_gaps(timestamps.dropna())
    expected_sources = create_small_dataframe(
        timestamps.sparkSession, [(name,) for name in _TIME_COLUMNS], "source string"
    )
    age = seconds_between("newest", lit(checked_at))
    return expected_sources.join(gap_stats, "source", "left").select(
        "source",
        "newest",
        age.alias("age_seconds"),
        coalesce(age <= max_age.total_seconds(), lit(False)).alias("is_fresh"),
        (col("gap") / MICROS_PER_SECOND).alias("longest_gap_seconds"),
        "gap_start",
    )


def find_stale_sources(
    sources: Sources, checked_at: datetime, max_age: timedelta = MAX_AGE
) -> set[str]:
    """Return the sources that would fail `check_freshness`. Predicate pushdown skips older row groups."""
    recent = _source_times(sources).filter(col("time") >= lit(checked_at - max_age))
    return _TIME_COLUMNS.keys() - {
        row.source for row in recent.select("source").distinct().collect()
    }


def profile_by_month(trips: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts for every column by start month.

    Values are unpivoted into one column per data type, so they are compared without casting to string.
    """
    value_columns = {dtype: f"as_{dtype}" for _, dtype in trips.dtypes}
    stack_rows = [
        ", ".join(
            [
                str(index),
                *(
                    name if dtype == value_type else "NULL"
                    for value_type in value_columns
                ),
            ]
        )
        for index, (name, dtype) in enumerate(trips.dtypes)
    ]
    unpivoted = trips.select(
        coalesce(utc_month("started_at"), lit("none")).alias("start_month"),
        expr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})").alias(
            "column_no", *value_columns.values()
        ),
    )
    is_null = " AND ".join(f"{column} IS NULL" for column in value_columns.values())
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    return value_counts.groupBy(
        "start_month", get(lit(trips.columns), "column_no").alias("column_name")
    ).agg(
        F.sum("count").alias("n_rows"),
        expr(f"sum(IF({is_null}, count, 0)) AS n_null"),
        expr(f"count_if(NOT ({is_null})) AS n_distinct"),
    )


def find_derivation_mismatches(trips: DataFrame) -> DataFrame:
    """Count trips per source file whose ID or duration differs from the value the loader would derive.

    These trips were edited or loaded by another process, so a redelivery may create duplicates.
    """
    stored = col("duration_seconds")
    derived = whole_seconds_between("started_at", "ended_at")
    by_file = trips.fillna({"source_file": ""}).groupBy("source_file")
    return by_file.agg(
        count("*").alias("n_trips"),
        count_if(col("trip_id") != trip_id()).alias("n_foreign_ids"),
        count_if(stored.isNull()).alias("n_missing_durations"),
        count_if(stored.isNotNull() & ~stored.eqNullSafe(derived)).alias(
            "n_wrong_durations"
        ),
    )


def find_station_mismatches(
    trips: DataFrame, information_documents: DataFrame, tolerance_m: float = 500
) -> DataFrame:
    """For each station in the feed, count departures whose station name or location matches none of its records."""
    listings = (
        station_listings(information_documents, "name", "lat", "lon")
        .drop("ts")
        .distinct()
    )
    station_lookup = checkpoint(listings.withColumn("name", normalize_key("name")))
    departures = trips.withColumn("station_code", normalize_key("start_station_id"))

    stations = station_lookup.groupBy("station_code").agg(
        bool_or(is_valid_coordinate("lat", "lon")).alias("has_place")
    )
    mismatch_counts = stations.join(
        _count_name_mismatches(departures, station_lookup), "station_code"
    )
    mismatch_counts = mismatch_counts.join(
        _count_location_mismatches(departures, station_lookup, tolerance_m),
        "station_code",
        "left",
    )
    return mismatch_counts.selectExpr(
        "station_code",
        "n_trips",
        "n_name_mismatch",
        "IF(has_place, coalesce(n_far, 0), 0) AS n_place_mismatch",
    )


def _source_times(sources: Sources) -> DataFrame:
    return union_all(
        sources(name).select(lit(name).alias("source"), col(column).alias("time"))
        for name, column in _TIME_COLUMNS.items()
    )


def _find_longest_gaps(timestamps: DataFrame) -> DataFrame:
    """Find each source's exact longest gap using one-minute bins, with a finer pass if it could be inside a bin."""
    coarse_gaps = _find_gaps_between_bins(
        timestamps, SECONDS_PER_MINUTE * MICROS_PER_SECOND
    )
    is_exact = expr("(widest_tick = 0 OR widest_tick < gap) IS TRUE")
    unresolved_gaps = dict(
        coarse_gaps.filter(~is_exact).select("source", "gap").collect()
    )
    if not unresolved_gaps:
        return coarse_gaps
    # A detected gap is a lower bound on the longest, so bins no wider than it cannot hide an equal or longer gap.
    bin_micros = min(gap or 1 for gap in unresolved_gaps.values())
    fine_gaps = _find_gaps_between_bins(
        timestamps.filter(col("source").isin(*unresolved_gaps)), bin_micros
    )
    return coarse_gaps.filter(is_exact).union(fine_gaps)


def _find_gaps_between_bins(timestamps: DataFrame, bin_micros: int) -> DataFrame:
    """Return each source's `newest` timestamp and longest `gap`, in microseconds, between consecutive time bins.

    Only the first and last timestamp of each bin are shuffled, so gaps within a bin are not detected. They are
    bounded by `widest_tick`, the largest timestamp range in any bin.
    """
    micros = unix_micros("time")
    bins = timestamps.groupBy("source", micros - pmod(micros, lit(bin_micros)))
    bins = bins.agg(F.min("time").alias("first"), F.max("time").alias("last")).select(
        "source", "first", "last"
    )
    bins_with_next = with_following(
        bins, ["source"], ["first"], ["first"], SECONDS_PER_HOUR
    )
    gap = unix_micros("following.first") - unix_micros("last")
    gaps = bins_with_next.groupBy("source").agg(
        F.max("last").alias("newest"),
        F.max(gap).alias("gap"),
        min_by("last", when(gap.isNotNull(), struct(-gap, "last"))).alias("gap_start"),
        F.max(unix_micros("last") - unix_micros("first")).alias("widest_tick"),
    )
    return checkpoint(gaps)


def _count_name_mismatches(
    departures: DataFrame, station_lookup: DataFrame
) -> DataFrame:
    name_counts = departures.groupBy("station_code", "start_station_name").count()
    known_names = station_lookup.select(
        "station_code", "name", lit(True).alias("is_known")
    ).distinct()
    joined = name_counts.withColumn("name", normalize_key("start_station_name")).join(
        known_names, ["station_code", "name"], "left"
    )
    return joined.groupBy("station_code").agg(
        expr("sum(count) AS n_trips"),
        expr("sum(IF(name IS NULL OR is_known, 0, count)) AS n_name_mismatch"),
    )


def _count_location_mismatches(
    departures: DataFrame, station_lookup: DataFrame, tolerance_m: float
) -> DataFrame:
    start_coords = ("start_lat", "start_lng")
    station_coords = ("lat", "lon")
    station_locations = (
        station_lookup.filter(is_valid_coordinate(*station_coords))
        .select("station_code", *station_coords)
        .distinct()
    )
    start_locations = departures.filter(is_valid_coordinate(*start_coords)).select(
        "station_code", *start_coords
    )
    unmatched = join_within_radius(
        start_locations,
        station_locations,
        start_coords,
        station_coords,
        tolerance_m,
        "left_anti",
        keys=["station_code"],
    )
    return unmatched.groupBy("station_code").agg(count("*").alias("n_far"))
