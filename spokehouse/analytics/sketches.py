"""Approximate aggregations using fixed-size sketches, for cases where exact results would shuffle every trip."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
)

from spokehouse.analytics.rides import PERCENTILES
from spokehouse.functions.times import seconds_between, utc_date
from spokehouse.staging.trips import get_departures, get_trips_with_both_stations

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Routes are hash-partitioned across this many frequent-items sketches, so no single task merges them all.
_ROUTE_SHARDS = 16


def build_daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a mergeable HyperLogLog sketch of routes for each start date."""
    by_day = (
        get_trips_with_both_stations(trips)
        .filter("started_at IS NOT NULL")
        .groupBy(utc_date("started_at").alias("day"))
    )
    return by_day.agg(
        count("*").alias("n_trips"),
        hll_sketch_agg(_encode_route_key(), _HLL_BITS).alias("routes"),
    )


def estimate_distinct_routes(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct route counts per day, per week (starting Monday) and overall by merging daily sketches."""
    grains_expr = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL) AS (grain, period)"
    by_period = daily_sketches.selectExpr("*", grains_expr).groupBy("grain", "period")
    return by_period.agg(
        coalesce("period", F.min("day")).alias("period_start"),
        F.sum("n_trips").alias("n_trips"),
        hll_sketch_estimate(hll_union_agg("routes")).alias("approx_routes"),
    ).drop("period")


def estimate_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate quantiles of trip duration in seconds per start station."""
    duration_seconds = seconds_between("started_at", "ended_at")
    quantiles = percentile_approx(
        duration_seconds, list(PERCENTILES.values()), _QUANTILE_ACCURACY
    )
    by_station = (
        get_departures(trips).filter("ended_at > started_at").groupBy("station_code")
    )
    return by_station.agg(
        count("*").alias("n_trips"),
        *(quantiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all routes with at least `min_share` of trips in one pass, returning none below `min_share / 2`.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of its row count. Sketches are sized
    for an error below `min_share / 4`, and results are filtered at `0.75 * min_share`.
    """
    n_counters = math.ceil(3.5 / (min_share / 4))
    n_candidates = math.ceil(2 / min_share)
    routes = get_trips_with_both_stations(trips).select(
        _encode_route_key().alias("route")
    )
    shards = routes.groupBy(pmod(F.hash("route"), lit(_ROUTE_SHARDS))).agg(
        count("*").alias("n_trips"),
        expr(f"approx_top_k(route, {n_candidates}, {n_counters}) AS frequent"),
    )
    merged = shards.agg(
        F.sum("n_trips").alias("total_trips"),
        flatten(collect_list("frequent")).alias("frequent"),
    )
    frequent_routes = merged.select("total_trips", inline("frequent")).filter(
        f"count >= {0.75 * min_share} * total_trips"
    )
    parsed_routes = frequent_routes.selectExpr(
        "*",
        "int(split(item, ':', 2)[0]) AS start_length",
        "split(item, ':', 2)[1] AS codes",
    )
    return parsed_routes.selectExpr(
        "left(codes, start_length) AS start_code",
        "substr(codes, start_length + 1) AS end_code",
        "count AS approx_trips",
        "total_trips",
    )


def _encode_route_key() -> Column:
    """Encode the start and end codes as one string. The length prefix keeps it unambiguous for any characters."""
    return expr("concat(length(start_code), ':', start_code, end_code)")
