"""Predict the probability that a non-empty station runs out of bikes within an hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
)

from spokehouse.functions.times import (
    SECONDS_PER_HOUR,
    floor_time,
    seconds_between,
    shift_time,
    utc_hour,
)
from spokehouse.operators.regression import fit_linear, with_target_encoding
from spokehouse.sources.scratch import materialize

_HORIZONS_PER_SLICE = 24


def label_stockouts(
    readings: DataFrame, horizon_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Label readings with `ran_empty`, which is true if the station reports zero bikes within the horizon.

    Only readings with bikes available and a subsequent reading within the horizon are returned.
    """
    # Partition by time bin, replicating a reading into the previous bin if it is within that bin's lookahead.
    current_bin, lookback_bin = (
        floor_time(time, _HORIZONS_PER_SLICE * horizon_seconds)
        for time in ("ts", shift_time("ts", -horizon_seconds))
    )
    binned = readings.withColumn(
        "slice", explode(array_distinct(array(current_bin, lookback_bin)))
    )
    descending_window = Window.partitionBy("station_id", "slice").orderBy(desc("ts"))
    lookahead_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_lookahead = binned.withColumns(
        {
            "to_next": seconds_between("ts", lag("ts").over(descending_window)),
            "to_empty": seconds_between(
                "ts", F.min(expr("IF(bikes = 0, ts, NULL)")).over(lookahead_window)
            ),
        }
    )
    samples = with_lookahead.filter(
        (col("slice") == current_bin)
        & (col("bikes") > 0)
        & (col("to_next") <= horizon_seconds)
    )
    return samples.selectExpr(
        "station_id",
        "ts",
        "bikes",
        f"(to_empty <= {horizon_seconds}) IS TRUE AS ran_empty",
    )


def score_stockouts(readings: DataFrame, train_before: datetime) -> DataFrame:
    """Train on samples before `train_before` and score the rest using bike count, station and time of day."""
    samples = materialize(label_stockouts(readings))
    is_training = col("ts") < lit(train_before)
    samples = with_target_encoding(
        samples, samples.filter(is_training), "station_id", "ran_empty", "station_lean"
    )
    samples = samples.withColumns(
        {"stock": least("bikes", lit(40)), "day_part": floor(utc_hour("ts") / 4)}
    )
    terms = [
        "stock",
        "ln(stock)",
        "station_lean",
        *(f"day_part = {part}" for part in range(1, 6)),
    ]
    input_columns = ["stock", "station_lean", "day_part"]
    default_probability = 1 / (1 + col("stock"))
    probability = fit_linear(
        samples.filter(is_training),
        "ran_empty",
        input_columns,
        terms,
        "binomial",
        default=default_probability,
    )
    return samples.filter(~is_training).select(
        "station_id", "ts", "ran_empty", probability.alias("p_empty")
    )
