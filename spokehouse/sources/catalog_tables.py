"""Register table folders in the Spark catalog, which is required for bucketing and persistent table names.

The tables are external, so dropping a table or partition does not delete any files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spokehouse.functions.sql_text import quote_literal
from spokehouse.sources import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class CatalogEntry:
    """Schema and bucketing for an external table stored as `<location>/batch=<name>[/<partition_by>=<value>]`."""

    spark: SparkSession
    location: str
    columns: str
    partition_by: str | None
    bucket_by: str | None
    n_buckets: int | None

    def private_name(self) -> str:
        """Return the internal table name for this location and definition, creating the table if needed."""
        table_name = f"spokehouse_{_digest(self._shape)}"
        if not self.spark.catalog.tableExists(table_name):
            self._create(table_name)
        return table_name

    def add_folders(self, table_name: str, folders: Collection[str]) -> None:
        if folders:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(_partition_clause, folders))}"
            )

    def show_as(self, table_name: str, folders: Collection[str]) -> None:
        """Register the table and sync its partitions to `folders`. Raise ValueError if another table has the name."""
        if self.spark.catalog.tableExists(table_name):
            comment = self.spark.catalog.getTable(table_name).description or ""
            if not comment.startswith(self._owner):
                raise ValueError(f"{table_name} is not the table at {self.location}")
            if not comment.endswith(_digest(self._shape)):
                self.spark.sql(f"DROP TABLE {table_name}")
        self._create(table_name)
        registered_partitions = {
            row[0].replace("=null", f"={NULL_PARTITION}")
            for row in self._partitions(table_name)
        }
        if stale_partitions := registered_partitions - set(folders):
            self.spark.sql(
                f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(map(_partition_clause, stale_partitions))}"
            )
        self.add_folders(table_name, set(folders) - registered_partitions)

    def insert_statement(self, batch: str) -> str:
        """Build the SQL that inserts from the `{rows}` placeholder into a new batch's partitions."""
        dynamic_partition_columns = [self.partition_by] if self.partition_by else []
        columns = [
            name
            for name in StructType.fromDDL(self.columns).names
            if name not in dynamic_partition_columns
        ] + dynamic_partition_columns
        partition_spec = ", ".join(
            [f"batch = {quote_literal(batch)}", *dynamic_partition_columns]
        )
        return f"INSERT INTO {self.private_name()} PARTITION ({partition_spec}) SELECT {', '.join(columns)} FROM {{rows}}"

    @property
    def _owner(self) -> str:
        return f"spokehouse {_digest(self.location)}"

    @property
    def _shape(self) -> str:
        partition_columns = ", ".join(filter(None, ["batch", self.partition_by]))
        bucket_clause = (
            f"CLUSTERED BY ({self.bucket_by}) INTO {self.n_buckets} BUCKETS"
            if self.bucket_by
            else ""
        )
        storage_clause = f"USING parquet PARTITIONED BY ({partition_columns}) {bucket_clause} LOCATION {quote_literal(self.location)}"
        return f"({self.columns}, batch string) {storage_clause}"

    def _create(self, table_name: str) -> None:
        files.make_folder(self.spark, self.location)
        comment = f"{self._owner} {_digest(self._shape)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} {self._shape} COMMENT '{comment}'"
        )

    def _partitions(self, table_name: str) -> list:
        return self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()


def _partition_clause(folder: str) -> str:
    key_value_pairs = (segment.split("=", 1) for segment in folder.split("/"))
    assignments = (
        f"{column} = {'NULL' if value == NULL_PARTITION else quote_literal(value)}"
        for column, value in key_value_pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _digest(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()
