"""Exact quantiles for groups of any size.

Spark's `percentile` collects a group's distinct values in one task. This module first builds a histogram to find
the bins that contain the target ranks, then sorts only the values in those bins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, when

from spokehouse.sources.scratch import prepare_lookup_table


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bin_width: float,
) -> DataFrame:
    """Return `n_rows` and one column per named quantile for each group, using linear interpolation.

    Keys and values must be non-null. `bin_width` only affects performance, which is best when neither the
    bins per group nor the distinct values per bin run to many millions. `df` is read twice.
    """
    binned = df.select(
        *keys, value_col, floor(col(value_col) / bin_width).alias("_bin")
    )
    positions = {
        name: (col("n_rows") - 1) * quantile for name, quantile in quantiles.items()
    }
    ranks = [round_fn(pos) for pos in positions.values() for round_fn in (floor, ceil)]

    target_bins = _compute_cumulative_counts(binned, keys, "_bin").filter(
        greatest(*map(_contains_rank, ranks))
    )
    target_bins = prepare_lookup_table(
        target_bins.select(*keys, "_bin", "n_rows", col("_before").alias("_before_bin"))
    )

    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value_col)
    counts = (
        binned.join(target_bins, [*keys, "_bin"])
        .groupBy(*target_bins.columns, value_col)
        .count()
    )
    counts = counts.withColumn(
        "_before", col("_before_bin") + F.sum("count").over(bin_window) - col("count")
    )

    def interpolate(pos: Column) -> Column:
        low, high = (
            F.max(when(_contains_rank(round_fn(pos)), col(value_col)))
            for round_fn in (floor, ceil)
        )
        return low + (high - low) * (pos - floor(pos))

    return counts.groupBy(*keys, "n_rows").agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `n_rows` and the lower median of the integer column `value_col` for each group.

    Each integer is its own bin, so one pass suffices and a group's task processes each distinct value only once.
    """
    is_median = _contains_rank(floor((col("n_rows") - 1) / 2))
    return (
        _compute_cumulative_counts(df, keys, value_col)
        .filter(is_median)
        .select(*keys, "n_rows", value_col)
    )


def _compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the `count`, number of preceding rows (`_before`) and group size (`n_rows`) for each group and value."""
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "_before": F.sum("count").over(running_window) - col("count"),
        "n_rows": F.sum("count").over(full_window),
    }
    return df.groupBy(*keys, value_col).count().withColumns(totals)


def _contains_rank(rank: Column) -> Column:
    return (rank - col("_before")).between(0, col("count") - 1)
