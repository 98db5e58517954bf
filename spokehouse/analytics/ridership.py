"""Ridership metrics by time period and rider type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    lit,
    min_by,
    struct,
    when,
)

from spokehouse.functions.keys import normalize_key
from spokehouse.functions.parsing import is_ascii_digits
from spokehouse.functions.times import (
    SECONDS_PER_MINUTE,
    floor_time,
    seconds_between,
    utc_date,
    utc_month,
)
from spokehouse.sources.scratch import checkpoint, prepare_lookup_table
from spokehouse.staging.trips import rider_type

_CUBE_DIMENSIONS = ("start_month", "region", "rider", "bike")
_TREND_DAYS = 7


def ridership_cube(trips: DataFrame, station_regions: DataFrame) -> DataFrame:
    """Aggregate trip count and mean duration by month, start region, rider type and bike type, with all subtotals.

    Trips are pre-aggregated per station to reduce the input to the region join and the cube expansion.
    """
    duration_minutes = when(
        expr("ended_at > started_at"),
        seconds_between("started_at", "ended_at") / SECONDS_PER_MINUTE,
    )
    bike_type = when(is_ascii_digits("rideable_type"), "numbered").otherwise(
        coalesce("rideable_type", lit("unknown"))
    )
    grouped = trips.filter("started_at IS NOT NULL").groupBy(
        utc_month("started_at").alias("start_month"),
        "start_station_id",
        rider_type(),
        bike_type.alias("bike"),
    )
    station_totals = grouped.agg(
        count("*").alias("n_trips"),
        F.sum(duration_minutes).alias("minutes"),
        count(duration_minutes).alias("n_timed"),
    )
    totals_with_region = station_totals.join(
        station_regions,
        normalize_key("start_station_id") == col("station_code"),
        "left",
    )
    cube = totals_with_region.fillna({"region": "unknown"}).cube(*_CUBE_DIMENSIONS)
    cube = cube.agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_trips").alias("n_trips"),
        expr("try_divide(sum(minutes), sum(n_timed)) AS avg_minutes"),
    )
    return cube.fillna("all", _CUBE_DIMENSIONS).select(
        "rolled_up", *_CUBE_DIMENSIONS, "n_trips", "avg_minutes"
    )


def join_ridership_with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Join daily trip counts and their seven-day moving average with daily weather."""
    daily = trips.filter("started_at IS NOT NULL").groupBy(
        utc_date("started_at").alias("day")
    )
    daily = daily.agg(
        count("*").alias("trips"), expr("count_if(member_casual = 'casual') AS casual")
    )
    # Explode each day to itself and the next six to compute the moving average without an unpartitioned window.
    exploded = daily.withColumn(
        "date_key", expr(f"explode(sequence(day, date_add(day, {_TREND_DAYS - 1})))")
    )
    trend = exploded.groupBy("date_key").agg(
        expr("sum(trips) FILTER (WHERE day = date_key) AS n_trips"),
        expr("sum(casual) FILTER (WHERE day = date_key) AS n_casual"),
        expr(f"sum(trips) / {_TREND_DAYS} AS trips_7d_avg"),
    )
    weather_metrics = weather.select("date_key", "tavg_c", "prcp_mm", "wind_kph")
    return trend.filter("n_trips IS NOT NULL").join(weather_metrics, "date_key", "left")


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per day and the time it was first reached.

    Concurrency is a running sum over start and end events. Per-minute counts narrow each day's peak to a few
    candidate minutes, so only the events in those minutes are shuffled and sorted.
    """
    valid_trips = trips.filter("ended_at > started_at")
    events = valid_trips.selectExpr(
        "stack(2, started_at, 1, ended_at, -1) AS (instant, change)"
    )
    events = events.withColumn("minute", floor_time("instant", SECONDS_PER_MINUTE))
    agg_exprs = [F.sum("change").alias("net"), expr("count_if(change > 0) AS n_starts")]
    candidate_minutes = prepare_lookup_table(
        _find_candidate_peak_minutes(events.groupBy("minute").agg(*agg_exprs))
    )

    timestamp_totals = (
        events.join(candidate_minutes, "minute")
        .groupBy(*candidate_minutes.columns, "instant")
        .agg(*agg_exprs)
    )
    concurrency = col("opening") + F.sum("net").over(
        Window.partitionBy("minute").orderBy("instant")
    )
    concurrency_at_starts = timestamp_totals.withColumn("level", concurrency).filter(
        "n_starts > 0"
    )
    return concurrency_at_starts.groupBy("start_date", "n_started").agg(
        F.max("level").alias("peak_trips"),
        min_by("instant", struct(-col("level"), "instant")).alias("peak_at"),
    )


def _find_candidate_peak_minutes(minute_totals: DataFrame) -> DataFrame:
    """Return the minutes that could contain the daily peak, with the concurrency at the start of each as `opening`.

    A minute's peak is at least its closing concurrency, and at most its opening concurrency plus its trip starts.
    """
    minute_totals = checkpoint(
        minute_totals.withColumn("start_date", utc_date("minute"))
    )
    daily_totals = minute_totals.groupBy("start_date").agg(
        F.sum("net").alias("net"), F.sum("n_starts").alias("n_started")
    )
    # This is the only unpartitioned window, and its input is just one row per day.
    carried_over = F.sum("net").over(Window.orderBy("start_date")) - col("net")
    with_carryover = minute_totals.join(
        daily_totals.select(
            "start_date", "n_started", carried_over.alias("carried_over")
        ),
        "start_date",
    )

    day_window = Window.partitionBy("start_date")
    with_closing = with_carryover.withColumn(
        "closing", col("carried_over") + F.sum("net").over(day_window.orderBy("minute"))
    )
    with_bounds = with_closing.filter("n_starts > 0").withColumns(
        {
            "opening": col("closing") - col("net"),
            "surely_reached": F.max("closing").over(day_window),
        }
    )
    return with_bounds.filter("opening + n_starts >= surely_reached").select(
        "start_date", "n_started", "minute", "opening"
    )
