"""Temporal joins that avoid a per-key Cartesian product of events and states.

`period_join` suits slowly changing states and does not shuffle the events. `as_of_join` and
`trailing_summary` suit states as dense as the events: both inputs are unioned, partitioned by key
and time slice, and sorted. Partitions that are still too large are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from spokehouse.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_time,
    shift_time,
)
from spokehouse.session import union_all
from spokehouse.sources.scratch import checkpoint, prepare_lookup_table

MAX_EVENTS_PER_SALT = 2_000_000


def period_join(
    events: DataFrame, periods: DataFrame, key: str, lookups: dict[str, tuple[str, str]]
) -> DataFrame:
    """For each lookup `name: (key column, time column)`, add a struct `name` with the period valid at that time.

    `periods` has the `key`, `valid_from`, `valid_to` (exclusive; null while open) and any other columns. A key's
    periods must not overlap. Each period is indexed by the weeks it spans, so an event is only compared with
    periods in its own week. `periods` is read twice.
    """

    def to_week(time_col: str):
        return floor(unix_seconds(time_col) / (7 * SECONDS_PER_DAY))

    # No period starts or ends after this week, so later weeks can be clamped to it.
    last_week = lit(
        periods.agg(
            F.max(greatest(to_week("valid_from"), to_week("valid_to")))
        ).first()[0]
        or 0
    )
    weeks = explode(
        sequence(to_week("valid_from"), coalesce(to_week("valid_to"), last_week))
    )
    period_index = prepare_lookup_table(
        periods.select(struct("*").alias("_period"), weeks.alias("_week"))
    )
    for name, (event_key, time_col) in lookups.items():
        in_period = expr(
            f"{event_key} = {name}.{key} AND {time_col} >= {name}.valid_from "
            f"AND coalesce({time_col} < {name}.valid_to, true)"
        )
        in_week = least(to_week(time_col), last_week) == col("_week")
        events = events.join(
            period_index.toDF(name, "_week"), in_week & in_period, "left"
        ).drop("_week")
    return events


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_time_col: str,
    state_time_col: str,
    slice_seconds: int = SECONDS_PER_DAY,
    max_events_per_salt: int = MAX_EVENTS_PER_SALT,
) -> DataFrame:
    """Add a `state` struct with the key's latest state at or before each event, however old, or null if none exists.

    `states` must have one row per key and time, both non-null; either may be null in `events`. Each input is read twice.
    """
    value_cols = [name for name in states.columns if name not in (key, state_time_col)]
    state_rows = _with_time_slice(states, state_time_col, slice_seconds).select(
        key, "_slice", "_time", struct(state_time_col, *value_cols).alias("state")
    )
    event_rows = _with_time_slice(events, event_time_col, slice_seconds)
    slice_counts = checkpoint(event_rows.groupBy(key, "_slice").count())

    # Seed each slice that has events with the latest state from the key's earlier slices.
    final_states = union_all([slice_counts.dropna(), state_rows.drop("_time")]).groupBy(
        key, "_slice"
    )
    final_states = final_states.agg(
        F.max("state").alias("state"), F.max("count").alias("count")
    )
    prior_slices = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = final_states.withColumn(
        "state", last("state", ignorenulls=True).over(prior_slices)
    ).dropna()
    seeds = seeds.select(
        key, "_slice", col(f"state.{state_time_col}").alias("_time"), "state"
    )

    combined, window = _union_with_salting(
        event_rows, state_rows.union(seeds), slice_counts, key, max_events_per_salt
    )
    running_window = window.orderBy("_time", "_is_event").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_filled = combined.withColumn(
        "state", last("state", ignorenulls=True).over(running_window)
    )
    return forward_filled.filter("_is_event").select(*events.columns, "state")


def trailing_summary(
    events: DataFrame,
    samples: DataFrame,
    key: str,
    event_time_col: str,
    sample_time_col: str,
    value_col: str,
    lookback_seconds: int = SECONDS_PER_HOUR,
    max_events_per_salt: int = MAX_EVENTS_PER_SALT,
) -> DataFrame:
    """Add the count (`n_samples`) and minimum (`lowest`) of the key's samples in each event's lookback window.

    Both window bounds are inclusive. Slices are as long as the lookback, so a window covers the start of the event's
    slice and the end of the previous one. Each sample is therefore copied into the next slice, shifted by the lookback,
    and two running aggregates in opposite directions cover all events in a slice. `samples` must not contain nulls.
    `events` is read twice.
    """
    copies = array(
        struct(
            col(sample_time_col).alias("_at"),
            col(value_col).alias("_own"),
            lit(None).alias("_earlier"),
        ),
        struct(
            shift_time(sample_time_col, lookback_seconds).alias("_at"),
            lit(None).alias("_own"),
            col(value_col).alias("_earlier"),
        ),
    )
    sample_rows = _with_time_slice(
        samples.select(key, inline(copies)), "_at", lookback_seconds
    ).drop("_at")
    event_rows = _with_time_slice(events, event_time_col, lookback_seconds)
    combined, window = _union_with_salting(
        event_rows,
        sample_rows,
        event_rows.groupBy(key, "_slice").count(),
        key,
        max_events_per_salt,
    )
    forward = window.orderBy("_time", "_is_event").rowsBetween(
        Window.unboundedPreceding, 0
    )
    backward = window.orderBy(desc("_time"), "_is_event").rowsBetween(
        Window.unboundedPreceding, 0
    )
    summary_cols = {
        "n_samples": count("_own").over(forward) + count("_earlier").over(backward),
        "lowest": least(F.min("_own").over(forward), F.min("_earlier").over(backward)),
    }
    return (
        combined.withColumns(summary_cols)
        .filter("_is_event")
        .select(*events.columns, *summary_cols)
    )


def _with_time_slice(df: DataFrame, time_col: str, slice_seconds: int) -> DataFrame:
    return df.withColumns(
        {"_slice": floor_time(time_col, slice_seconds), "_time": col(time_col)}
    )


def _union_with_salting(
    events: DataFrame,
    states: DataFrame,
    slice_counts: DataFrame,
    key: str,
    max_events_per_salt: int,
) -> tuple[DataFrame, WindowSpec]:
    """Return the union of events and states, and a window grouping each event with all states of its key and slice.

    In skewed slices, events are salted by hash and states are replicated to every salt value.
    """
    combined = union_all(
        [
            events.withColumn("_is_event", lit(True)),
            states.withColumn("_is_event", lit(False)),
        ]
    )
    skewed = slice_counts.filter(col("count") > max_events_per_salt)
    if skewed.isEmpty():
        return combined, Window.partitionBy(key, "_slice")
    n_salts = ceil(col("count") / max_events_per_salt).alias("_n_lanes")
    salt_counts = prepare_lookup_table(
        skewed.select(col(key).alias("_key"), col("_slice").alias("_cell"), n_salts)
    )
    joined = combined.join(
        salt_counts, expr(f"{key} <=> _key AND _slice <=> _cell"), "left"
    ).fillna({"_n_lanes": 1})
    event_salt = array(pmod(xxhash64(*events.columns), "_n_lanes"))
    salt = explode(
        when(col("_is_event"), event_salt).otherwise(expr("sequence(0L, _n_lanes - 1)"))
    )
    return joined.select(*combined.columns, salt.alias("_lane")), Window.partitionBy(
        key, "_slice", "_lane"
    )
