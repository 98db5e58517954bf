"""Extract headers and assign line numbers for text files read in parallel splits.

The input scan has `file_path`, `split_start` and `line_text`, and must still be in read order. A line's number
is then its position in its split plus the line counts of the file's preceding splits, so no file has to be
shuffled or coalesced into a single partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, monotonically_increasing_id

from spokehouse.sources.scratch import prepare_lookup_table, materialize

_SPLIT_KEY_COLUMNS = ["file_path", "split_start"]


def first_lines(lines_df: DataFrame) -> DataFrame:
    """Return `file_path` and `line_text` for the first line of each file."""
    first_splits_df = _with_row_ids(lines_df.filter("split_start = 0"))
    return first_splits_df.groupBy("file_path").agg(
        min_by("line_text", "place").alias("line_text")
    )


def number_lines(
    lines_df: DataFrame, parse: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Add a `line_no` column that starts at 1 in each file.

    Rows are materialized to scratch storage first, because a second scan may produce different splits. `parse` runs
    before the write, so only parsed rows are stored; it must preserve every row and every column except `line_text`.
    """
    indexed_df = materialize(parse(_with_row_ids(lines_df)))
    splits_df = indexed_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        F.max("place").alias("last_place"), count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = prepare_lookup_table(
        splits_df.select(
            *_SPLIT_KEY_COLUMNS, (last_line_no - col("last_place")).alias("shift")
        )
    )
    numbered_df = indexed_df.join(offsets_df, _SPLIT_KEY_COLUMNS).withColumn(
        "line_no", col("place") + col("shift")
    )
    return numbered_df.drop("split_start", "place", "shift")


def _with_row_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("place", monotonically_increasing_id())
