"""The warehouse directory, which holds the raw, vault and mart tables and the streaming checkpoints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spokehouse.session import create_small_dataframe, union_all
from spokehouse.sources import files
from spokehouse.sources.scratch import scratch_path
from spokehouse.sources.table import TableLayout, Table

_SPLITS_PER_BUCKET = 8
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class Warehouse:
    """Provides access by name to the tables under `root`.

    `n_buckets` sets the bucket count of newly created bucketed tables. By default the count is derived from the load
    size, and tables are rebucketed when they outgrow it. To avoid that rewrite, set it to one bucket per gigabyte of
    monthly trip data.
    """

    spark: SparkSession
    root: str
    n_buckets: int | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage for the lifetime of the application."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(self, name: str, layout: TableLayout | None = None) -> Table:
        return Table(self.spark, f"{self.root}/tables/{name}", layout)

    def table_names(self) -> list[str]:
        folders = files.list_names(self.spark, f"{self.root}/tables", "*")
        return [name for name in folders if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        """Read a table, dropping the hidden columns used only by its loads."""
        table = self.table(name)
        return table.read().drop(*table.layout.hidden)

    def publish(
        self, name: str, df: DataFrame, layout: TableLayout | None = None
    ) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = self.table(name, layout)
        table.replace(df)
        return table.read()

    def buckets_for(self, *dfs: DataFrame) -> int:
        """Return `n_buckets` if set, else estimate about one bucket per gigabyte of input and at least one per core."""
        if self.n_buckets:
            return self.n_buckets
        n_splits = sum(df.rdd.getNumPartitions() for df in dfs if not df.isStreaming)
        return min(
            max(
                n_splits // _SPLITS_PER_BUCKET,
                self.spark.sparkContext.defaultParallelism,
            ),
            _MAX_BUCKETS,
        )

    def checkpoint_folder(self, job_name: str) -> str:
        return f"{self.root}/checkpoints/{job_name}"


def row_counts(spark: SparkSession, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of several DataFrames in one job. Return `name` and `n_rows`, with 0 for empty inputs."""
    zero_counts_df = create_small_dataframe(
        spark, [(name, 0) for name in dfs], "name string, n_rows bigint"
    )
    tagged_dfs = [
        df.select(lit(name).alias("name"), lit(1).alias("n_rows"))
        for name, df in dfs.items()
    ]
    return (
        union_all([zero_counts_df, *tagged_dfs])
        .groupBy("name")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
