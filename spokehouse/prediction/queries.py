"""Train and apply models on a dataset folder. Results include actual values for evaluation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.times import utc_datetime
from spokehouse.ingest.weather import get_city_weather
from spokehouse.prediction import demand, outages, rides, stockouts
from spokehouse.sources.datasets import INFORMATION, STATUS, TRIPS, dataset, read_source
from spokehouse.staging.feeds import get_status_by_station_code, readings_by_feed_id
from spokehouse.staging.pilot import stage_pilot_reports, stage_pilot_trips

TRAIN_BEFORE = utc_datetime(2023, 12, 25)


def demand_forecast_hourly(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Forecast hourly departures per station for the two weeks after the training period."""
    source = dataset(spark, folder)
    return demand.forecast_departures(
        source(TRIPS), get_city_weather(source), train_before
    )


def lost_demand_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the trips each station lost while it was empty or closed."""
    source = dataset(spark, folder)
    columns = ("num_bikes_available", "is_installed", "is_renting")
    reports = get_status_by_station_code(
        source(STATUS.table), source(INFORMATION.table), *columns
    )
    return outages.estimate_lost_demand(
        source(TRIPS), reports, get_city_weather(source)
    )


def pilot_lost_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate lost trips at each pilot station, where polling coverage is nearly complete."""
    source = dataset(spark, folder)
    return outages.estimate_lost_demand(
        stage_pilot_trips(source), stage_pilot_reports(source), get_city_weather(source)
    )


def trip_duration_model(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return predicted and actual durations, in seconds, for rides after the training period."""
    return rides.predict_durations(read_source(spark, folder, TRIPS), train_before)


def rider_type_model(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the casual rider probability for unlabelled trips and trips after the training period."""
    return rides.score_casual_riders(read_source(spark, folder, TRIPS), train_before)


def station_empty_risk_model(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of a stockout within an hour for readings after the training period."""
    return stockouts.score_stockouts(
        readings_by_feed_id(read_source(spark, folder, STATUS.table)), train_before
    )
