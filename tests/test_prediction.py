"""Evaluate the models on holdout data and check that it does not leak into training."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, expr, lit, when

from spokehouse.functions.times import utc_datetime
from spokehouse.ingest.weather import get_city_weather
from spokehouse.operators.regression import fit_linear
from spokehouse.prediction import demand, queries, rides, stockouts
from spokehouse.prediction.queries import TRAIN_BEFORE
from spokehouse.sources.datasets import STATUS, TRIPS, dataset, read_source
from spokehouse.staging.feeds import readings_by_feed_id
from tests.support.compare import assert_same_rows, collect_sorted_rows, select
from tests.support.measures import area_under_roc


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def replace_future_values(trips_df, column: str, value):
    is_training_row = col("started_at") < lit(TRAIN_BEFORE)
    return trips_df.withColumn(
        column, when(is_training_row, col(column)).otherwise(value)
    ).repartition(5)


def test_fit_on_aggregated_data_matches_row_level_fit(spark):
    train_df = spark.range(900).selectExpr(
        "id % 7 AS x", "id * id % 11 + 2 * (id % 7) AS y"
    )
    prediction_col = fit_linear(
        train_df, "y", ["x"], ["x", "x - x"], "gaussian", default=0
    )
    predictions = to_pandas(train_df.withColumn("predicted", prediction_col))
    assert np.allclose(
        predictions.predicted,
        np.polyval(np.polyfit(predictions.x, predictions.y, 1), predictions.x),
        atol=1e-3,
    )


def test_insufficient_training_data_yields_constant_prediction(spark):
    df = spark.range(5).selectExpr("id AS x", "true AS y")
    prediction_cols = [
        fit_linear(train_df, "y", ["x"], ["x"], "binomial", default=0.5)
        for train_df in (df, df.limit(0))
    ]
    assert tuple(df.select(*prediction_cols).first()) == (1, 0.5)


def test_forecast_outperforms_station_mean_baseline(spark, sample_city):
    history = "SELECT start_code, started_utc FROM coded_trips WHERE started_utc < DATE '2023-12-25'"
    history = select(sample_city, history).to_pandas().dropna()
    n_hours = (
        pd.Timestamp("2023-12-25") - history.started_utc.min().floor("D")
    ) / pd.Timedelta(hours=1)
    forecast = to_pandas(queries.demand_forecast_hourly(spark, sample_city))
    assert len(forecast) == 336 * history.start_code.nunique()
    baseline = forecast.station_code.map(history.start_code.value_counts() / n_hours)
    errors = pd.DataFrame(
        {
            "model": forecast.predicted - forecast.actual,
            "baseline": baseline - forecast.actual,
        }
    )
    sse = (errors**2).sum()
    network_mae = errors.groupby(forecast.hour_start).sum().abs().mean()
    assert sse.model < sse.baseline
    assert network_mae.model <= 0.7 * network_mae.baseline


def test_forecast_has_no_leakage_from_future_trips(spark, rough_city):
    trips_df = read_source(spark, rough_city, TRIPS)
    weather_df = get_city_weather(dataset(spark, rough_city))
    original_forecast_df, perturbed_forecast_df = (
        demand.forecast_departures(input_df, weather_df, TRAIN_BEFORE).drop("actual")
        for input_df in (
            trips_df,
            replace_future_values(trips_df, "start_station_id", "B2"),
        )
    )
    assert_same_rows(original_forecast_df, perturbed_forecast_df)


def test_forecast_from_short_history_stays_within_observed_range(spark, rough_city):
    daily_counts_sql = "SELECT count(*) FROM coded_trips WHERE started_utc < DATE '2023-12-25' GROUP BY started_utc::DATE"
    forecast = to_pandas(queries.demand_forecast_hourly(spark, rough_city))
    (max_daily_trips,) = max(collect_sorted_rows(select(rough_city, daily_counts_sql)))
    assert forecast.predicted.min() >= 0
    assert (
        forecast.predicted.groupby(forecast.hour_start.dt.date).sum().max()
        <= max_daily_trips
    )


def test_duration_model_outperforms_median_baseline(spark, sample_city):
    median_sql = """SELECT median(ride_seconds) FROM coded_trips
                   WHERE ride_seconds BETWEEN 60 AND 10800 AND started_utc < DATE '2023-12-25'"""
    [(median,)] = collect_sorted_rows(select(sample_city, median_sql))
    predictions = to_pandas(queries.trip_duration_model(spark, sample_city))
    model_mae, baseline_mae = (
        (predicted - predictions.actual_seconds).abs().mean()
        for predicted in (predictions.predicted_seconds, median)
    )
    assert model_mae <= 0.6 * baseline_mae


def test_duration_model_has_no_leakage_from_trip_end_time(spark, rough_city):
    trips_df = read_source(spark, rough_city, TRIPS)
    original_predictions, perturbed_predictions = (
        dict(
            collect_sorted_rows(
                rides.predict_durations(input_df, TRAIN_BEFORE),
                "trip_id",
                "predicted_seconds",
            )
        )
        for input_df in (
            trips_df,
            replace_future_values(
                trips_df, "ended_at", expr("started_at + INTERVAL 77 SECONDS")
            ),
        )
    )
    eligible_trips_sql = """SELECT trip_id FROM coded_trips JOIN trip_distance_speed USING (trip_id)
               WHERE ride_seconds BETWEEN 60 AND 10800 AND distance_km >= 0 AND started_utc >= DATE '2023-12-25'"""
    assert original_predictions == {
        trip_id: perturbed_predictions[trip_id]
        for (trip_id,) in collect_sorted_rows(select(rough_city, eligible_trips_sql))
    }
    assert all(60 <= seconds <= 10_800 for seconds in original_predictions.values())


def test_rider_type_model_meets_auc_threshold(spark, sample_city):
    labelled_predictions = to_pandas(
        queries.rider_type_model(spark, sample_city)
    ).dropna()
    assert (
        area_under_roc(labelled_predictions.is_casual, labelled_predictions.p_casual)
        >= 0.72
    )


def test_rider_type_model_has_no_leakage_from_future_labels(spark, rough_city):
    trips_df = read_source(spark, rough_city, TRIPS)
    original_scores_df, perturbed_scores_df = (
        rides.score_casual_riders(input_df, TRAIN_BEFORE)
        for input_df in (
            trips_df,
            replace_future_values(trips_df, "member_casual", "casual"),
        )
    )
    assert_same_rows(
        original_scores_df.drop("is_casual"), perturbed_scores_df.drop("is_casual")
    )
    scored_trips_sql = """SELECT trip_id, if(member_casual IN ('member', 'casual'), member_casual = 'casual', NULL) AS is_casual
                FROM coded_trips
                WHERE started_utc >= DATE '2023-12-25' OR started_at IS NOT NULL AND is_casual IS NULL"""
    assert_same_rows(
        original_scores_df.drop("p_casual"), select(rough_city, scored_trips_sql)
    )
    assert to_pandas(original_scores_df).p_casual.between(0, 1).all()


def test_stockout_model_meets_auc_threshold(spark, sample_city):
    predictions = to_pandas(queries.station_empty_risk_model(spark, sample_city))
    assert (
        predictions.p_empty.between(0, 1).all() and predictions.ts.min() >= TRAIN_BEFORE
    )
    assert area_under_roc(predictions.ran_empty, predictions.p_empty) >= 0.85


def test_stockout_model_falls_back_to_bike_count_without_training_data(
    spark, sample_city
):
    predictions = to_pandas(
        queries.station_empty_risk_model(
            spark, sample_city, train_before=utc_datetime(2000, 1, 1)
        )
    )
    assert area_under_roc(predictions.ran_empty, predictions.p_empty) >= 0.85


def test_stockout_labels_use_one_hour_horizon(spark, city):
    expected_labels_sql = """
        SELECT station_id, own.ts, own.bikes, bool_or(later.bikes = 0) AS ran_empty
        FROM readings_by_feed_id AS own JOIN readings_by_feed_id AS later USING (station_id)
        WHERE own.bikes > 0 AND later.ts > own.ts AND later.ts <= own.ts + INTERVAL 1 HOUR
        GROUP BY ALL"""
    readings_df = readings_by_feed_id(read_source(spark, city, STATUS.table))
    assert_same_rows(
        stockouts.label_stockouts(readings_df), select(city, expected_labels_sql)
    )
