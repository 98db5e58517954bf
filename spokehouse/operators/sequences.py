"""Skew-resistant operators over each key's time-ordered rows: lag, lead, run-length encoding and row numbering.

A plain window would send all of a key's rows to one task. These windows are partitioned by key and time slice,
and only the rows at slice boundaries are combined across slices. The number of boundary rows depends on the
time range, not on the density of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    lead,
    max_by,
    struct,
)

from spokehouse.functions.times import SECONDS_PER_DAY, SECONDS_PER_MINUTE, floor_time

# Daily slices suit snapshots, which have at most one row per key per second. Events have no such limit.
EVENT_SLICE = 15 * SECONDS_PER_MINUTE


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
    slice_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Add a `previous` struct with the `columns` of the key's previous row, or null for its first row.

    `order_cols` must start with a non-null timestamp and uniquely order the rows of each key.
    """
    return _with_neighbour(
        df, keys, order_cols, struct(*columns), slice_seconds, "previous", asc
    )


def with_following(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
    slice_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Add a `following` struct with the `columns` of the key's next row. See `with_previous`."""
    return _with_neighbour(
        df, keys, order_cols, struct(*columns), slice_seconds, "following", desc
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    slice_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Number each key's rows in time order, starting at 1. Keys must be non-null. `df` is read twice."""
    partition_cols = [*keys, "_slice"]
    sliced = df.withColumn("_slice", floor_time(time_col, slice_seconds))
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_slice")) - col(
        "count"
    )
    offsets = (
        sliced.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, offset.alias("_before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(time_col)
    ) + col("_before")
    return sliced.join(offsets, partition_cols).select(
        *df.columns, row_number.alias(output_col)
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    totals: Sequence[str] = (),
    slice_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `state_cols` into one row, using null-safe equality.

    Returns the keys, the state, `first_ts`, `last_ts`, `n_rows`, the sums of the `totals` columns, and `next_ts`,
    the start of the next run or null if the run is still open. Each key must have at most one row per timestamp.
    """
    segments = df.select(
        *keys,
        floor_time(time_col, slice_seconds).alias("_slice"),
        struct(*state_cols).alias("_state"),
        col(time_col).alias("first_ts"),
        *totals,
    )
    segments = segments.repartition(*keys, "_slice").selectExpr(
        "*", "first_ts AS last_ts", "1L AS n_rows", "CAST(NULL AS timestamp) AS next_ts"
    )
    slice_runs = _merge_adjacent_runs(segments, [*keys, "_slice"], totals)
    is_boundary = expr("_run = 1 OR next_ts IS NULL")
    merged_runs = _merge_adjacent_runs(slice_runs.filter(is_boundary), keys, totals)
    output_cols = [
        *keys,
        "_state.*",
        "first_ts",
        "last_ts",
        "n_rows",
        *totals,
        "next_ts",
    ]
    return (
        slice_runs.filter(~is_boundary)
        .select(*output_cols)
        .union(merged_runs.select(*output_cols))
    )


def _merge_adjacent_runs(
    segments: DataFrame, partition_cols: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Merge each run segment into the previous one if that segment is still open and has the same state."""
    window = Window.partitionBy(*partition_cols).orderBy("first_ts")
    previous_open_state = lag(expr("IF(next_ts IS NULL, _state, NULL)")).over(window)
    flagged = segments.withColumns(
        {
            "_starts": ~previous_open_state.eqNullSafe(col("_state")),
            "next_ts": coalesce("next_ts", lead("first_ts").over(window)),
        }
    )
    numbered = flagged.withColumn(
        "_run",
        count_if("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return numbered.groupBy(*partition_cols, "_run", "_state").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(F.sum(name).alias(name) for name in ("n_rows", *totals)),
        max_by("next_ts", "first_ts").alias("next_ts"),
    )


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    values: Column,
    slice_seconds: int,
    output_col: str,
    sort_direction: Callable[[str], Column],
) -> DataFrame:
    ordering = [sort_direction(column) for column in order_cols]
    window = Window.partitionBy(*keys, "_slice").orderBy(*ordering)
    # Repartition explicitly so the interior and boundary branches reuse the same shuffle.
    sliced = df.withColumns(
        {"_slice": floor_time(order_cols[0], slice_seconds), "_values": values}
    )
    sliced = sliced.repartition(*keys, "_slice")
    lagged = sliced.withColumns(
        {
            output_col: lag("_values").over(window),
            "_after": lead(order_cols[0]).over(window),
        }
    )
    boundaries = lagged.filter(f"{output_col} IS NULL OR _after IS NULL")
    cross_slice = boundaries.withColumn(
        "_across", lag("_values").over(Window.partitionBy(*keys).orderBy(*ordering))
    )
    interior_rows = lagged.filter(f"{output_col} IS NOT NULL").select(
        *df.columns, output_col
    )
    return interior_rows.union(
        cross_slice.filter(f"{output_col} IS NULL").select(*df.columns, "_across")
    )
