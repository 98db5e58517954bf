"""Forecast departures per station and hour.

The prediction is the product of daily network-wide trips, the station's share of those trips, and the hour's share
of the station's daily trips. The first factor is a Poisson regression on weekend and weather features. The last is
smoothed toward the network-wide hourly profile for stations with few trips.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, lit, nanvl, weekday

from spokehouse.functions.times import (
    SECONDS_PER_HOUR,
    floor_time,
    hour_starts,
    utc_date,
    utc_hour,
)
from spokehouse.operators.regression import fit_linear
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import checkpoint, prepare_lookup_table
from spokehouse.staging.trips import get_departures

_WEATHER = ("tavg_c", "prcp_mm", "wind_kph")

# Slots 0-23 are weekday hours, and slots 24-47 are weekend hours.
_DAY_SLOTS = (range(24), range(24, 48))

# Prior weight, in trips, of the network-wide hourly profile when smoothing a station's profile.
_PRIOR_TRIPS = 100

# Prior weight, in days, that shrinks weather effects toward zero to avoid overfitting a short history.
_PRIOR_DAYS = 3

# Typical deviation from the mean of each `_WEATHER` feature, used for standardisation.
_WEATHER_SCALES = (4.0, 4.0, 6.0)


@dataclass(frozen=True)
class DemandModel:
    network_trips: Column
    weather: DataFrame
    shares: DataFrame

    @classmethod
    def fit(cls, hourly_df: DataFrame, weather_df: DataFrame) -> DemandModel:
        """Fit the model on the output of `hourly_departures`, which is scanned multiple times."""
        weather_cols = [nanvl(name, lit(None)).alias(name) for name in _WEATHER]
        weather_df = prepare_lookup_table(weather_df.select("date_key", *weather_cols))
        hourly_df = _with_calendar(hourly_df)
        network_trips, shares_df = run_concurrently(
            hourly_df.sparkSession,
            [
                lambda: _fit_network_trips(hourly_df, weather_df),
                lambda: _fit_shares(hourly_df),
            ],
        )
        return cls(network_trips, weather_df, shares_df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column based on `station_code` and `hour_start`. Stations with no trip history get 0."""
        joined_df = _with_calendar(df).join(self.weather, "date_key", "left")
        joined_df = joined_df.join(
            self.shares, ["station_code", "slot"], "left"
        ).fillna({"share": 0.0})
        return joined_df.select(
            *df.columns, (self.network_trips * col("share")).alias("predicted")
        )


def hourly_departures(trips_df: DataFrame) -> DataFrame:
    """Count `actual` departures per `station_code` and `hour_start`. This is the model's only scan of the trips."""
    grouped = get_departures(trips_df).groupBy(
        "station_code", floor_time("started_at", SECONDS_PER_HOUR).alias("hour_start")
    )
    return checkpoint(grouped.agg(count("*").alias("actual")))


def forecast_departures(
    trips_df: DataFrame, weather_df: DataFrame, start: datetime, n_hours: int = 14 * 24
) -> DataFrame:
    """Return predicted and actual hourly departures per known station from `start`, training only on earlier trips."""
    hourly_df = hourly_departures(trips_df)
    train_df = hourly_df.filter(col("hour_start") < lit(start))
    horizon = hour_starts(lit(start), lit(start + timedelta(hours=n_hours - 1)))
    grid_df = (
        train_df.select("station_code")
        .distinct()
        .withColumn("hour_start", explode(horizon))
    )
    actuals_df = grid_df.join(hourly_df, grid_df.columns, "left").fillna({"actual": 0})
    return DemandModel.fit(train_df, weather_df).predict(actuals_df)


def _with_calendar(df: DataFrame) -> DataFrame:
    day = utc_date("hour_start")
    is_weekend = weekday(day) >= 5
    slot = 24 * is_weekend.cast("int") + utc_hour("hour_start")
    return df.withColumns({"date_key": day, "is_weekend": is_weekend, "slot": slot})


def _fit_network_trips(hourly_df: DataFrame, weather_df: DataFrame) -> Column:
    """Fit a Poisson regression and return an expression for expected daily network-wide trips.

    Missing weather values are imputed with the training mean, and values outside the training range are clipped.
    """
    daily_df = hourly_df.groupBy("date_key", "is_weekend").agg(
        F.sum("actual").alias("n_trips")
    )
    daily_df = checkpoint(daily_df.join(weather_df, "date_key", "left"))
    stats_exprs = (
        f"array(min({name}), round(avg({name}), 6), max({name}))" for name in _WEATHER
    )
    n_days, *weather_stats = daily_df.selectExpr("count(*)", *stats_exprs).first()

    def standardise(name: str, stats: list[float | None], scale: float) -> str:
        low, mean, high = (f"{value or 0.0:.17e}" for value in stats)
        return f"(least(greatest(coalesce({name}, {mean}), {low}), {high}) - {mean}) / {scale}D"

    temperature, rain, wind = map(standardise, _WEATHER, weather_stats, _WEATHER_SCALES)
    # Scaling up the weekend term makes its ridge penalty negligible. The tanh term models the diminishing
    # effect of rain after the first few millimetres.
    terms = [
        "100 * double(is_weekend)",
        temperature,
        f"pow({temperature}, 2) / 2",
        rain,
        f"2 * tanh({rain})",
        wind,
    ]
    input_cols = ["is_weekend", *_WEATHER]
    return fit_linear(
        daily_df,
        "n_trips",
        input_cols,
        terms,
        "poisson",
        default=0.0,
        ridge=_PRIOR_DAYS / max(n_days, 1),
    )


def _fit_shares(hourly_df: DataFrame) -> DataFrame:
    """Estimate the `share` of daily network-wide trips for each station and slot."""
    counts_df = hourly_df.groupBy("station_code", "slot").agg(
        F.sum("actual").alias("n_trips")
    )
    grid_df = (
        hourly_df.select("station_code")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 47)) AS slot")
    )
    counts_df = grid_df.join(counts_df, grid_df.columns, "left").fillna({"n_trips": 0})

    network_counts = dict(hourly_df.groupBy("slot").sum("actual").collect())
    smoothed_counts = [
        [network_counts.get(slot, 0) + 1 for slot in day] for day in _DAY_SLOTS
    ]
    network_profile = get(
        lit([n_trips / sum(day) for day in smoothed_counts for n_trips in day]), "slot"
    )

    station_window = Window.partitionBy("station_code")
    day_type_window = Window.partitionBy("station_code", col("slot") >= 24)
    station_share = F.sum("n_trips").over(station_window) / max(
        sum(network_counts.values()), 1
    )
    hour_share = (col("n_trips") + _PRIOR_TRIPS * network_profile) / (
        F.sum("n_trips").over(day_type_window) + _PRIOR_TRIPS
    )
    return prepare_lookup_table(
        counts_df.select(
            "station_code", "slot", (station_share * hour_share).alias("share")
        )
    )
