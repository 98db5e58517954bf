"""Data Vault hubs, links and satellites, and their shared insert-only load logic.

Models are loaded from staged rows with a `load_dts` column. A batch may contain multiple load timestamps: the
result is the same as loading each one in a separate run, in chronological order.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from spokehouse.functions.keys import exact_hash, hash_key, link_hash_key, concat_hash
from spokehouse.operators.merge import sync_columns
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import materialize
from spokehouse.sources.table import TableLayout, Table
from spokehouse.sources.warehouse import Warehouse

# Rebucket a table once the recommended bucket count reaches this multiple of its current count. Geometric growth
# keeps the total cost of rebucketing below two full rewrites of the table.
_BUCKET_GROWTH = 4

# Batch size is estimated on every load. The existing partitions it joins against grow slowly, so their size is
# estimated only once per this many writes.
_WRITES_PER_MEASURE = 8


@dataclass(frozen=True)
class DatePartitioning:
    """A date partition column derived from a row's unique key, used for partition pruning during loads.

    With `null_is_unknown`, a row with a null date may exist in any partition, and any row in the null partition.
    """

    name: str
    of_staged_row: Callable[[], Column]
    null_is_unknown: bool = False

    def to_search(self, staged: DataFrame) -> list[date | None] | None:
        """Return the partitions that may contain these rows, or None for all. Reuses the date column if present."""
        date_col = self.name if self.name in staged.columns else self.of_staged_row()
        dates = [row[0] for row in staged.select(date_col).distinct().collect()]
        if self.null_is_unknown and dates:
            return None if None in dates else [None, *dates]
        return dates


@dataclass(frozen=True)
class VaultModel(ABC):
    """Base class for a vault table loaded from the staging model `source`.

    `bucket_by` is the hash key used to bucket event-grain tables. Tables with the same bucketing can be joined
    and loaded without shuffling existing data. Unbucketed models are loaded from snapshots, which are mostly
    duplicates, so their rows are deduplicated before hashing.

    Added or removed model columns are applied to the table schema only if `syncs_columns` is set.
    """

    name: str
    source: str
    hash_key: str
    _: KW_ONLY
    bucket_by: str | None = None
    period: DatePartitioning | None = None
    syncs_columns: bool = False

    @property
    @abstractmethod
    def hub_keys(self) -> Mapping[str, str]:
        """Mapping from each hub hash key to the staged column it is computed from."""

    @property
    def inputs(self) -> tuple[str, ...]:
        """The staged columns that the model reads."""
        return tuple(self.hub_keys.values())

    @property
    def identity(self) -> tuple[str, ...]:
        """The non-null key columns used to check whether a row already exists."""
        return (self.hash_key,)

    def create(self, warehouse: Warehouse, staged: DataFrame) -> None:
        """Create an empty table if none exists. Only the schema of `staged` is needed, so it may be a stream."""
        self._table(warehouse, staged).create(
            self._hashed(staged).schema.toNullable().toDDL()
        )

    def load(self, warehouse: Warehouse, staged: DataFrame) -> None:
        """Append new rows. Existing rows are never updated, so reruns and replayed batches are idempotent."""
        if self.bucket_by:
            load_in_buckets(warehouse, [self], staged)
            return
        table = self._table(warehouse, staged)
        partitions = None
        first_seen_df = staged.groupBy(*self.inputs).agg(
            F.min("load_dts").alias("load_dts")
        )
        if self.period and not table.is_blank():
            first_seen_df = materialize(first_seen_df)
            partitions = self.period.to_search(first_seen_df)
        self._append_unknown(
            table, partitions, self._hashed(first_seen_df).repartition(*self.identity)
        )

    def _append_unknown(
        self, table: Table, partitions: list[date | None] | None, hashed_df: DataFrame
    ) -> None:
        """Append new rows, reusing the partitioning of `hashed_df` for the deduplication, anti join and write."""
        deduped_df = self._earliest(hashed_df)
        if self.syncs_columns:
            sync_columns(table, deduped_df.schema)
        table.append(
            deduped_df
            if table.is_blank(partitions)
            else self._unknown_to(table.read(partitions), deduped_df)
        )

    @property
    def _keys(self) -> tuple[str, ...]:
        """The `identity` columns, prefixed with the bucket key they determine if it is not already included."""
        return (
            self.identity
            if self.bucket_by in (None, *self.identity)
            else (self.bucket_by, *self.identity)
        )

    def _table(self, warehouse: Warehouse, staged: DataFrame) -> Table:
        table = warehouse.table(self.name)
        if table.exists():
            return table
        layout = TableLayout(
            partition_by=self.period and self.period.name,
            rebalance=bool(self.period) and not self.bucket_by,
            bucket_by=self.bucket_by,
            n_buckets=self.bucket_by and warehouse.buckets_for(staged),
            hidden=self._hidden,
        )
        return warehouse.table(self.name, layout)

    @property
    def _hidden(self) -> list[str]:
        return [self.period.name] if self.period else []

    def _keyed(self, staged: DataFrame) -> DataFrame:
        derived_cols = {
            name: hash_key(column) for name, column in self.hub_keys.items()
        }
        derived_cols |= {name: self.period.of_staged_row() for name in self._hidden}
        return staged.withColumns(
            {
                name: expr
                for name, expr in derived_cols.items()
                if name not in staged.columns
            }
        )

    def _hashed(self, staged: DataFrame) -> DataFrame:
        return self._table_rows(self._keyed(staged))

    @abstractmethod
    def _table_rows(self, keyed_df: DataFrame) -> DataFrame:
        """Project eligible staged rows to the table schema. `keyed_df` must already include the hub hash keys."""

    def _earliest(self, df: DataFrame) -> DataFrame:
        tiebreakers = [
            name
            for name in df.columns
            if name not in (*self._keys, "load_dts", "record_source")
        ]
        row_num = row_number().over(
            Window.partitionBy(*self._keys).orderBy("load_dts", *tiebreakers)
        )
        return df.withColumn("place", row_num).filter("place = 1").drop("place")

    def _unknown_to(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return incoming rows not yet stored. Uses an anti join because NOT IN would broadcast the whole table."""

        def build_join_condition(name: str) -> Column:
            new = col(f"new.{name}")
            old = col(f"old.{name}")
            # Spark only avoids a shuffle in a bucketed join if the bucket key is the sole equi-join key.
            return (
                new == old if self.bucket_by in (None, name) else new.between(old, old)
            )

        target_df = existing_df.hint("merge").alias("old")
        return incoming_df.alias("new").join(
            target_df, list(map(build_join_condition, self._keys)), "left_anti"
        )

    def _with_all_keys(self, keyed_df: DataFrame) -> DataFrame:
        return keyed_df.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in self.hub_keys.values())
        )

    def _stamps(self) -> list[Column]:
        return [
            col("load_dts"),
            lit(self.source).alias("record_source"),
            *map(col, self._hidden),
        ]


def load_in_buckets(
    warehouse: Warehouse, models: Sequence[VaultModel], staged: DataFrame
) -> None:
    """Load models that share a bucket key and date partitioning, hashing and shuffling the batch once for all."""
    first_model = models[0]
    tables = [model._table(warehouse, staged) for model in models]
    non_empty_tables = [table for table in tables if not table.is_blank()]
    should_prune = bool(first_model.period and non_empty_tables)

    required_cols = dict.fromkeys(
        [
            first_model.bucket_by,
            *first_model._hidden,
            "load_dts",
            *(name for m in models for name in m.inputs),
        ]
    )
    n_buckets = _resize_buckets(warehouse, tables, staged)
    batch_df = (
        first_model._keyed(staged)
        .select(*required_cols)
        .repartition(n_buckets, first_model.bucket_by)
    )
    if should_prune or len(models) > 1:
        batch_df.persist()
    try:
        partitions = first_model.period.to_search(batch_df) if should_prune else None
        if partitions == [] and len(non_empty_tables) == len(tables):
            return
        bucketed_df = batch_df
        if (
            non_empty_tables
            and non_empty_tables[-1].n_writes() % _WRITES_PER_MEASURE == 0
        ):
            n_buckets = _resize_buckets(
                warehouse, tables, staged, non_empty_tables[-1].read(partitions)
            )
            bucketed_df = batch_df.repartition(n_buckets, first_model.bucket_by)
        loads = [
            partial(m._append_unknown, table, partitions, m._hashed(bucketed_df))
            for m, table in zip(models, tables)
        ]
        run_concurrently(warehouse.spark, loads)
    finally:
        batch_df.unpersist()


def _resize_buckets(
    warehouse: Warehouse, tables: Sequence[Table], *dfs: DataFrame
) -> int:
    """Return the bucket count for a load that processes `dfs`, rebucketing any tables with too few buckets."""
    n_buckets = max(table.layout.n_buckets for table in tables)
    existing_tables = [table for table in tables if table.exists()]
    if warehouse.n_buckets or not existing_tables:
        return n_buckets
    target_buckets = warehouse.buckets_for(*dfs)
    if target_buckets >= n_buckets * (
        1 if all(table.is_blank() for table in existing_tables) else _BUCKET_GROWTH
    ):
        n_buckets = target_buckets
    tables_to_rebucket = [
        table for table in existing_tables if table.layout.n_buckets < n_buckets
    ]
    run_concurrently(
        warehouse.spark,
        [partial(table.compact, n_buckets) for table in tables_to_rebucket],
    )
    return n_buckets


@dataclass(frozen=True)
class Hub(VaultModel):
    """One row per business key in the staged `column`. Keeps the earliest variant, with ties broken by sort order."""

    column: str
    business_key: str

    @property
    def hub_keys(self) -> Mapping[str, str]:
        return {self.hash_key: self.column}

    def _table_rows(self, keyed_df: DataFrame) -> DataFrame:
        business_key = col(self.column).alias(self.business_key)
        return self._with_all_keys(keyed_df).select(
            self.hash_key, business_key, *self._stamps()
        )


@dataclass(frozen=True)
class Link(VaultModel):
    """One row per distinct combination of hub keys; `hubs` maps each hash key to its staged column."""

    hubs: Mapping[str, str]

    @property
    def hub_keys(self) -> Mapping[str, str]:
        return self.hubs

    def _table_rows(self, keyed_df: DataFrame) -> DataFrame:
        return self._with_all_keys(keyed_df).select(
            *self.hubs, link_hash_key(*self.hubs).alias(self.hash_key), *self._stamps()
        )


class ChangeDetection(Enum):
    """Strategy for deciding when a staged row is inserted into a satellite."""

    KEY_IS_NEW = "one row per key; later changes are ignored"
    VERSION_IS_NEW_TO_KEY = "each key keeps each of its distinct versions once"
    VERSION_IS_NEW_TO_TABLE = "a version is stored for the keys that had it first, null included, and never again"


@dataclass(frozen=True)
class Satellite(VaultModel):
    """Stores the descriptive `attributes` of the business key in the staged `column`."""

    column: str
    attributes: tuple[str, ...]
    new_when: ChangeDetection

    @property
    def hub_keys(self) -> Mapping[str, str]:
        return {self.hash_key: self.column}

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.column, *self.attributes)

    @property
    def identity(self) -> tuple[str, ...]:
        return {
            ChangeDetection.KEY_IS_NEW: (self.hash_key,),
            ChangeDetection.VERSION_IS_NEW_TO_KEY: ("hash_diff", self.hash_key),
            ChangeDetection.VERSION_IS_NEW_TO_TABLE: ("hash_diff",),
        }[self.new_when]

    def merge(self, warehouse: Warehouse, staged: DataFrame) -> None:
        """Like `load`, but supports out-of-order batches: rows with an earlier `load_dts` replace existing matches.

        This scans the full table, so it is intended for satellites with one row per version rather than per event.
        """
        self.create(warehouse, staged)
        table = warehouse.table(self.name)
        existing_df = table.read()
        first_seen_df = staged.groupBy(*self.inputs).agg(
            F.min("load_dts").alias("load_dts")
        )
        merged_df = materialize(
            self._earliest(existing_df.unionByName(self._hashed(first_seen_df)))
        )
        if existing_df.subtract(merged_df).isEmpty():
            table.append(merged_df.subtract(existing_df))
        else:
            table.replace(merged_df)

    def _table_rows(self, keyed_df: DataFrame) -> DataFrame:
        columns = [self.hash_key, *self.attributes, *self._stamps()]
        fields = [keyed_df.schema[name] for name in self.attributes]
        if self.new_when is ChangeDetection.VERSION_IS_NEW_TO_TABLE:
            return keyed_df.select(*columns, concat_hash(*fields).alias("hash_diff"))
        if self.new_when is ChangeDetection.VERSION_IS_NEW_TO_KEY:
            columns.append(exact_hash(*fields).alias("hash_diff"))
        return self._with_all_keys(keyed_df).select(*columns)

    def _earliest(self, df: DataFrame) -> DataFrame:
        if self.new_when is not ChangeDetection.VERSION_IS_NEW_TO_TABLE:
            return super()._earliest(df)
        rank = F.rank().over(Window.partitionBy("hash_diff").orderBy("load_dts"))
        return df.withColumn("place", rank).filter("place = 1").drop("place").distinct()
