"""Mergeable quantile sketches as DataFrames of `(keys..., bucket, n)`.

Implements the logarithmic histograms of Masson et al., "DDSketch" (2019). Merging sums bucket counts, so a sketch is
independent of row order and partitioning. Each sketch has a few hundred buckets regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, isnotnull, lit, ln, when

RELATIVE_ERROR = 0.01
MIN_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key. Null values are ignored, and values below `MIN_VALUE` are clamped to it."""
    bucket = ceil(ln(greatest(value_col, lit(MIN_VALUE))) / log(_BUCKET_GROWTH_FACTOR))
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by `keys` to roll up finer-grained groups or combine batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's value count `n` and one column per named quantile, accurate to within `RELATIVE_ERROR`."""
    key_window = Window.partitionBy(*keys)
    rank = F.sum("n").over(key_window.orderBy("bucket")) / F.sum("n").over(key_window)
    value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantiles = (
        F.min(when(col("rank") >= prob, value)).alias(name)
        for name, prob in probabilities.items()
    )
    return (
        sketches.withColumn("rank", rank)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *quantiles)
    )
