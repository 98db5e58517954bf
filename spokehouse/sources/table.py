"""Versioned Parquet tables with atomic writes.

A plain Parquet append or partition overwrite that fails midway leaves a partial batch. To avoid this, each batch is
written to a new directory and committed with a small version file that lists the table's directories. A job that
fails before the commit leaves the table unchanged, and a DataFrame stays pinned to the version it was read from.
Files are never modified or deleted. A table supports only one writer at a time.

    <table>/versions/0000000007.json
    <table>/data/batch=<name>/[<partition column>=<value>/]part-*.parquet
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from spokehouse.functions import ColumnOrName
from spokehouse.session import create_small_dataframe
from spokehouse.sources import files
from spokehouse.sources.catalog_tables import NULL_PARTITION, CatalogEntry

Partition = date | str | None

FOLDER = "stored_in"


class WriteCheckpoint(NamedTuple):
    """An idempotency marker committed with a write, so that retrying the writer's last step is a no-op."""

    writer: str
    step: int


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: partitioned by a column, hash-bucketed, or both.

    For batches that span many partitions, `rebalance` adds a shuffle so that small partitions get one file each and
    large ones are split across tasks. `hidden` columns are internal to loads, and `Warehouse.read` drops them.
    """

    partition_by: str | None = None
    rebalance: bool = False
    bucket_by: str | None = None
    n_buckets: int | None = None
    write_options: Mapping[str, str] = field(default_factory=dict)
    hidden: Sequence[str] = ()


@dataclass
class _TableVersion:
    number: int
    columns: str
    layout: TableLayout
    folders: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)
    catalog_name: str | None = None

    def folders_of(self, partitions: Iterable[Partition] | None) -> list[str]:
        if partitions is None:
            return self.folders
        partition_values = {
            NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        ]


class Table:
    """A versioned Parquet table, created by `create` or by its first write."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout | None = None
    ):
        self.spark = spark
        self.path = path
        self._new_layout = layout or TableLayout()

    @property
    def layout(self) -> TableLayout:
        return self._current().layout

    def exists(self) -> bool:
        return self._current().number > 0

    def create(self, schema_ddl: str) -> Table:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(_TableVersion(0, schema_ddl, self._new_layout))
        return self

    def last_step(self, writer: str) -> int:
        """Return the last step the writer committed to this table, or -1 if there is none."""
        return self._current().steps.get(writer, -1)

    def n_writes(self) -> int:
        return self._current().number

    def dates(self) -> list[date]:
        """Return the sorted, non-null partition dates of a date-partitioned table."""
        return sorted(
            map(
                date.fromisoformat,
                set(map(_parse_partition_value, self._current().folders))
                - {NULL_PARTITION},
            )
        )

    def is_blank(self, partitions: Iterable[Partition] | None = None) -> bool:
        """Return True if the given partitions, or by default the whole table, have no data directories."""
        return not self._current().folders_of(partitions)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current version. If `partitions` is given, all others are pruned before file listing."""
        return self.locate(partitions).drop(FOLDER)

    def locate(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Return the same rows as `read`, with each row's data directory in the `FOLDER` column."""
        version = self._current()
        return self._read(version, version.folders_of(partitions))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        return self._read(self._current(), folders).drop(FOLDER)

    def written_after(self, version_number: int) -> DataFrame:
        """Return the current rows that were added or rewritten after the given version."""
        return self.read_folders(
            [
                folder
                for folder in self._current().folders
                if _parse_batch_number(folder) > version_number
            ]
        )

    def append(self, df: DataFrame, checkpoint: WriteCheckpoint | None = None) -> None:
        """Append rows, dropping columns not in the table schema and filling missing columns with null."""
        self._add(df, self._current(), checkpoint)

    def replace_partitions(
        self,
        partitions: Iterable[Partition],
        df: DataFrame,
        checkpoint: WriteCheckpoint | None = None,
    ) -> None:
        """Atomically drop the given partitions and append `df`. Files in other partitions are unchanged."""
        self.replace_folders(self._current().folders_of(partitions), df, checkpoint)

    def replace_folders(
        self,
        folders: Iterable[str],
        df: DataFrame,
        checkpoint: WriteCheckpoint | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Atomically drop the rows in the given directories and append `df`.

        `kept` holds rows to retain from those directories. They are already grouped by partition and aren't rebalanced.
        """
        version = self._current()
        version.folders = sorted(set(version.folders) - set(folders))
        self._add(df, version, checkpoint, kept)

    def replace(self, df: DataFrame, checkpoint: WriteCheckpoint | None = None) -> None:
        """Overwrite the table's data and schema. `df` may be derived from the table itself."""
        version = self._current()
        version.columns, version.folders = "", []
        self._add(df, version, checkpoint)

    def compact(self, n_buckets: int | None = None) -> None:
        """Compact the small batches left by frequent appends into one, optionally changing the bucket count."""
        df, version = self.read(), self._current()
        version.folders, version.layout = [], replace(
            version.layout, n_buckets=n_buckets or version.layout.n_buckets
        )
        self._add(df, version, None)

    def show_in_catalog(self, name: str) -> None:
        """Register the table as `database.table`. Later writes from sessions using that catalog update the entry."""
        version = self._current()
        self._catalog_entry(version).show_as(name, version.folders)
        if version.catalog_name != name:
            self._publish(replace(version, catalog_name=name))

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories for the storage retention policy to delete."""
        version = self._current()
        data_path = f"{self.path}/data"
        existing_folders = files.list_names(self.spark, data_path, "batch=*")
        if version.layout.partition_by:
            existing_folders = [
                folder
                for batch_folder in existing_folders
                for folder in self._partition_folders(batch_folder)
            ]
        return [
            f"{data_path}/{folder}"
            for folder in sorted(set(existing_folders) - set(version.folders))
        ]

    def _add(
        self,
        df: DataFrame,
        version: _TableVersion,
        checkpoint: WriteCheckpoint | None,
        kept: DataFrame | None = None,
    ) -> None:
        """Write a new batch and commit it with the version's directories, unless the step is already committed."""
        if checkpoint:
            last_step = version.steps.get(checkpoint.writer, -1)
            if last_step > checkpoint.step:
                raise ValueError(
                    f"{self.path} is at step {last_step}, past {checkpoint}; was a checkpoint lost?"
                )
            if last_step == checkpoint.step:
                return
            version.steps[checkpoint.writer] = checkpoint.step
        version.columns = version.columns or df.schema.toNullable().toDDL()
        schema = StructType.fromDDL(version.columns)
        layout = version.layout
        df = (
            df.to(schema).hint("rebalance", layout.partition_by)
            if layout.rebalance
            else df.to(schema)
        )
        version.folders += self._write_batch(
            df if kept is None else df.union(kept.to(schema)), version
        )
        self._publish(version)

    def _write_batch(self, df: DataFrame, version: _TableVersion) -> list[str]:
        layout = version.layout
        batch_name = f"b{version.number + 1}_{uuid.uuid4().hex[:12]}"
        batch_folder = f"batch={batch_name}"
        if layout.bucket_by:
            bucketed_df = df.repartition(layout.n_buckets, layout.bucket_by)
            df.sparkSession.sql(
                self._catalog_entry(version).insert_statement(batch_name),
                rows=bucketed_df,
            )
        else:
            writer = df.write.options(**layout.write_options)
            writer.parquet(
                f"{self.path}/data/{batch_folder}", partitionBy=layout.partition_by
            )
        if layout.partition_by:
            return self._partition_folders(batch_folder)
        return (
            [batch_folder]
            if files.exists(self.spark, f"{self.path}/data/{batch_folder}")
            else []
        )

    def _partition_folders(self, batch_folder: str) -> list[str]:
        return [
            f"{batch_folder}/{name}"
            for name in files.list_names(
                self.spark, f"{self.path}/data/{batch_folder}", "*=*"
            )
        ]

    def _read(self, version: _TableVersion, folders: Collection[str]) -> DataFrame:
        if version.number == 0:
            raise FileNotFoundError(f"There is no table at {self.path}")
        schema = StructType.fromDDL(version.columns)
        partition_col = version.layout.partition_by
        if not folders:
            return create_small_dataframe(self.spark, [], schema.add(FOLDER, "string"))
        suffix_sql = (
            f", '/{partition_col}=', coalesce(string({partition_col}), '{NULL_PARTITION}')"
            if partition_col
            else ""
        )
        folder_expr = expr(f"concat('batch=', batch{suffix_sql})")
        if version.layout.bucket_by:
            entry = self._catalog_entry(version)
            entry.add_folders(table_name := entry.private_name(), folders)
            df = self.spark.table(table_name).filter(folder_expr.isin(*folders))
        else:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.path}/data"
            )
            df = reader.parquet(
                *(files.escape_glob(f"{self.path}/data/{folder}") for folder in folders)
            )
        return df.select(*schema.names, folder_expr.alias(FOLDER))

    def _catalog_entry(self, version: _TableVersion) -> CatalogEntry:
        location = files.qualify_path(self.spark, f"{self.path}/data")
        layout = version.layout
        layout_args = layout.partition_by, layout.bucket_by, layout.n_buckets
        return CatalogEntry(self.spark, location, version.columns, *layout_args)

    def _current(self) -> _TableVersion:
        """Load the latest version, or return an empty version 0 if the table does not exist."""
        latest_file = files.greatest_name(
            self.spark, f"{self.path}/versions", "[0-9]*.json"
        )
        if latest_file is None:
            return _TableVersion(0, "", self._new_layout)
        metadata = json.loads(
            files.read_text(self.spark, f"{self.path}/versions/{latest_file}")
        )
        return _TableVersion(
            **{**metadata, "layout": TableLayout(**metadata["layout"])}
        )

    def _publish(self, version: _TableVersion) -> None:
        version.number += 1
        path = f"{self.path}/versions/{version.number:010d}.json"
        files.write_new_text(self.spark, path, json.dumps(asdict(version)))
        if version.catalog_name and self.spark.catalog.tableExists(
            version.catalog_name
        ):
            self._catalog_entry(version).show_as(version.catalog_name, version.folders)


def distinct_dates(df: DataFrame, date_col: ColumnOrName) -> list[date]:
    """Return the sorted, distinct non-null dates in a column, e.g. to find the partitions a batch affects."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())


def _parse_partition_value(folder: str) -> str:
    return folder.rsplit("=", 1)[1]


def _parse_batch_number(folder: str) -> int:
    return int(folder.removeprefix("batch=b").partition("_")[0])
