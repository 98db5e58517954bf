"""Ride-level models: duration regression and rider type classification."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    when,
)

from spokehouse.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
    utc_hour,
    utc_weekday,
)
from spokehouse.operators.regression import fit_linear, with_target_encoding
from spokehouse.staging.trips import (
    has_valid_coordinates,
    trip_distance_km,
    with_station_codes,
)

# Durations outside this range indicate false starts or bikes left undocked.
RIDE_SECONDS = (SECONDS_PER_MINUTE, 3 * SECONDS_PER_HOUR)

# A start-to-end distance below _LOOP_KM is a round trip; one above _FAULTY_KM indicates bad coordinates.
_LOOP_KM, _FAULTY_KM = 0.05, 50

# Approximate unlocking and docking time, expressed as an equivalent riding distance.
_OVERHEAD_KM = 0.2


def predict_durations(trips: DataFrame, train_before: datetime) -> DataFrame:
    """Train on rides started before `train_before` and predict the duration, in seconds, of the rest.

    The model is linear in log duration, so it estimates the median, which minimises absolute error.
    Round trips and rides with bad coordinates have no usable distance and get separate intercepts.
    """
    trips_with_duration = trips.filter(has_valid_coordinates()).withColumn(
        "actual_seconds", seconds_between("started_at", "ended_at")
    )
    rides = _with_features(
        trips_with_duration.filter(col("actual_seconds").between(*RIDE_SECONDS))
    ).selectExpr(
        "*",
        "member_casual <=> 'casual' AS is_casual",
        f"IF(is_direct, round(ln(km + {_OVERHEAD_KM}) * 20) / 20, 0) AS log_km",
    )
    flags = ["is_direct", "is_loop", "is_electric", "is_casual", "is_weekend"]
    terms = [
        *flags,
        "log_km",
        "pow(log_km, 2)",
        "is_electric AND is_direct",
        "is_casual AND is_direct",
    ]
    terms += [
        f"{trig_fn}(hour * {harmonic} * pi() / 12)"
        for trig_fn in ("sin", "cos")
        for harmonic in (1, 2)
    ]
    is_training = col("started_at") < lit(train_before)
    log_seconds = fit_linear(
        rides.filter(is_training),
        "ln(actual_seconds)",
        [*flags, "log_km", "hour"],
        terms,
        "gaussian",
        default=6.5,
    )
    min_seconds, max_seconds = (lit(float(seconds)) for seconds in RIDE_SECONDS)
    predicted = least(greatest(exp(log_seconds), min_seconds), max_seconds)
    return rides.filter(~is_training).select(
        "trip_id", "actual_seconds", predicted.alias("predicted_seconds")
    )


def score_casual_riders(trips: DataFrame, train_before: datetime) -> DataFrame:
    """Train on labelled trips started before `train_before` and predict the casual rider probability for the rest.

    Casual riders are slower, take more round trips, avoid rush hours and favour certain stations.
    """
    seconds = seconds_between("started_at", "ended_at")
    has_pace = coalesce(col("is_direct") & seconds.between(*RIDE_SECONDS), lit(False))
    # Clip pace to the equivalent of 2.4-36 km/h; more extreme values add no signal about rider type.
    pace = least(greatest(seconds / (col("km") + _OVERHEAD_KM), lit(100)), lit(1500))
    rides = _with_features(trips.filter("started_at IS NOT NULL")).withColumns(
        {
            "is_casual": expr(
                "CASE member_casual WHEN 'casual' THEN true WHEN 'member' THEN false END"
            ),
            "has_pace": has_pace,
            "log_pace": when(has_pace, F.round(log(pace / 400), 1)).otherwise(0.0),
        }
    )
    is_training = col("is_casual").isNotNull() & (col("started_at") < lit(train_before))
    rides = with_target_encoding(
        rides, rides.filter(is_training), "start_code", "is_casual", "station_lean"
    )

    features = [
        "is_loop",
        "is_electric",
        "is_weekend",
        "has_pace",
        "log_pace",
        "station_lean",
    ]
    terms = [*features, "pow(log_pace, 2)", "is_electric AND has_pace"]
    terms += [f"working_hour = {hour}" for hour in range(1, 24)]
    rides = rides.selectExpr("*", "IF(is_weekend, 0, hour) AS working_hour")
    input_columns = [*features, "working_hour"]
    probability = fit_linear(
        rides.filter(is_training),
        "is_casual",
        input_columns,
        terms,
        "binomial",
        default=0.5,
    )
    return rides.filter(~is_training).select(
        "trip_id", "is_casual", probability.alias("p_casual")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    enriched = with_station_codes(trips).withColumns(
        {
            "km": trip_distance_km(),
            "hour": utc_hour("started_at"),
            "is_weekend": utc_weekday("started_at") > 5,
        }
    )
    is_loop = f"(start_code = end_code OR km < {_LOOP_KM}) IS TRUE"
    return enriched.selectExpr(
        "*",
        f"{is_loop} AS is_loop",
        f"(km <= {_FAULTY_KM}) IS TRUE AND NOT {is_loop} AS is_direct",
        "rideable_type <=> 'electric_bike' AS is_electric",
    )
