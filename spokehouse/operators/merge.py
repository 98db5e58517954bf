"""Operators for merging new rows into stored tables: deduplication, upserts, insert-only loads and schema evolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from spokehouse.sources.scratch import materialize
from spokehouse.sources.table import FOLDER, Partition, WriteCheckpoint, Table

# Maximum Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 1 in 7.
_FILTER_WORDS = 1 << 20

# Number of keys that fit in a per-task hash table of about 100 MB.
_HASHED_KEYS_PER_TASK = 1_000_000


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with its greatest tuple of `order_cols` values. Nulls sort lowest.

    Uses an aggregation instead of a ranking window, so each task shuffles only one row per key.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("greatest"))
        .select(*keys, "greatest.*")
    )


def latest_per_key(
    snapshots: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's latest `ts` and its `value_cols` at that time. Ties go to the greatest values, nulls lowest.

    Most snapshots repeat earlier values. A hash aggregate deduplicates them first, leaving few rows to sort.
    """
    last_seen = snapshots.groupBy(key, *value_cols).agg(F.max("ts").alias("ts"))
    return greatest_per_key(last_seen, [key], ["ts", *value_cols])


def deduplicate_for_upsert(
    rows: DataFrame, key: str, order_cols: Sequence[str], updatable: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, as if the rows had been sorted by `order_cols` and upserted one at a time.

    The `updatable` columns come from the key's last row and all others from its first, nulls included.
    """
    insert_only_cols = [
        name for name in rows.columns if name not in (key, *order_cols, *updatable)
    ]
    first_and_last = rows.groupBy(key).agg(
        F.min(struct(*order_cols, *insert_only_cols)).alias("first"),
        F.max(struct(*order_cols, *updatable)).alias("last"),
    )
    return first_and_last.select(
        key, "first.*", *(f"last.{name}" for name in updatable)
    )


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: str,
    updatable: Sequence[str],
    places: tuple[str, str] | None = None,
) -> DataFrame:
    """Insert the batch's new keys and update only the `updatable` columns of existing keys.

    Keys must be unique and non-null on both sides. The batch is treated as newer, unless `places` names the
    sequence columns of a row's first and last delivery; the result is then independent of batch order.
    """
    joined = stored.alias("stored").join(
        batch.alias("batch"), expr(f"stored.{key} = batch.{key}"), "full"
    )
    return joined.selectExpr(
        *(
            f"{_merge_column_sql(name, key, updatable, places)} AS {name}"
            for name in stored.columns
        )
    )


def upsert_into(
    table: Table,
    stored: DataFrame,
    batch: DataFrame,
    key: str,
    updatable: Sequence[str],
    places: tuple[str, str] | None = None,
    write_checkpoint: WriteCheckpoint | None = None,
) -> None:
    """Upsert a batch into `table`, rewriting only the folders that contain changed rows.

    `stored` is the result of `Table.locate` for the partitions that may contain the batch's keys. Unaffected rows
    in a rewritten folder are copied without a shuffle.
    """
    # Other columns only change together with one of these, so change detection does not need to read them.
    compare_cols = dict.fromkeys([key, *updatable, *(places or ())])
    equality_checks = (
        f"{_merge_column_sql(name, key, updatable, places)} <=> stored.{name}"
        for name in compare_cols
    )
    join_condition = expr(f"stored.{key} = batch.{key}")
    joined = batch.alias("batch").join(
        stored.hint("merge").alias("stored"), join_condition, "left"
    )
    changes = materialize(
        joined.filter(f"NOT ({' AND '.join(equality_checks)})").select(
            "batch.*", FOLDER
        )
    )
    folders = _folders_of(changes)
    updates = changes.filter(isnotnull(FOLDER))
    inserts = changes.filter(isnull(FOLDER))
    candidates, unchanged = split_by_keys(
        table.read_folders(folders), updates.select(key)
    )
    merged = upsert(candidates, updates, key, updatable, places)
    table.replace_folders(
        folders,
        merged.union(inserts.select(*merged.columns)),
        write_checkpoint,
        unchanged,
    )


def remove_keys(
    table: Table, partitions: Sequence[Partition] | None, keys: DataFrame
) -> None:
    """Delete rows matching `keys` from `partitions` (all if None), rewriting only the affected folders.

    Forces a shuffle join because Spark underestimates the size of a hash column and would broadcast millions of keys.
    """
    n_buckets = table.layout.n_buckets
    use_hash_join = n_buckets and keys.count() <= n_buckets * _HASHED_KEYS_PER_TASK
    hinted_keys = keys.hint("shuffle_hash" if use_hash_join else "merge")
    if folders := _folders_of(
        table.locate(partitions).join(hinted_keys, keys.columns, "left_semi")
    ):
        rows = table.read_folders(folders)
        candidates, unchanged = (rows, None) if n_buckets else split_by_keys(rows, keys)
        table.replace_folders(
            folders,
            candidates.join(hinted_keys, keys.columns, "left_anti"),
            kept=unchanged,
        )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches, without shuffling either.

    Uses a broadcast single-hash Bloom filter of bounded size, so only the possible matches need an exact join.
    """
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 6), {_FILTER_WORDS})")
    bitmask = expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bloom = broadcast(
        keys.groupBy(word_index.alias("filter_word")).agg(
            bit_or(bitmask).alias("filter_bits")
        )
    )
    might_match = (word_index == col("filter_word")) & (
        bitmask.bitwiseAND(col("filter_bits")) != 0
    )
    return rows.join(bloom, might_match, "left_semi"), rows.join(
        bloom, might_match, "left_anti"
    )


def anti_join_stored(
    stored: DataFrame,
    rows: DataFrame,
    identity: Sequence[str],
    nulls_match: bool = True,
) -> DataFrame:
    """Return the rows that have no match in `stored` on the `identity` columns.

    Uses an outer join because Spark may push an anti join below the aggregate that produced `rows`, which
    would shuffle all duplicates of a hot key into one task.
    """
    equality_op = "<=>" if nulls_match else "="
    conditions = [expr(f"new.{name} {equality_op} old.{name}") for name in identity]
    existing = stored.select(*identity, lit(True).alias("is_stored")).hint("merge")
    return (
        rows.alias("new")
        .join(existing.alias("old"), conditions, "left")
        .filter("old.is_stored IS NULL")
        .select("new.*")
    )


def append_new(table: Table, rows: DataFrame, identity: Sequence[str]) -> None:
    """Append the rows whose `identity` is not yet in the table. The initial load appends all rows."""
    table.append(
        anti_join_stored(table.read(), rows, identity) if table.exists() else rows
    )


def sync_columns(table: Table, schema: StructType) -> None:
    """Migrate an existing table to `schema`, keeping all rows. New columns are null and removed columns are dropped."""
    if not table.exists():
        return
    stored = table.read()
    if stored.schema.simpleString() != schema.simpleString():
        values = {
            field: col(field.name) if field.name in stored.columns else lit(None)
            for field in schema
        }
        table.replace(
            stored.select(
                *(
                    value.cast(field.dataType).alias(field.name)
                    for field, value in values.items()
                )
            )
        )


def _merge_column_sql(
    name: str, key: str, updatable: Sequence[str], places: tuple[str, str] | None
) -> str:
    """Build the SQL expression for a column's upserted value from the `stored` and `batch` aliases."""
    preferred, fallback = (
        ("batch", "stored") if name in updatable else ("stored", "batch")
    )
    condition = f"{preferred}.{key} IS NOT NULL"
    if places:
        sequence_col = places[name in updatable]
        condition += f" AND (batch.{sequence_col} < stored.{sequence_col}) IS NOT TRUE"
    return f"IF({condition}, {preferred}.{name}, {fallback}.{name})"


def _folders_of(rows: DataFrame) -> list[str]:
    return [row[0] for row in rows.select(FOLDER).dropna().distinct().collect()]
