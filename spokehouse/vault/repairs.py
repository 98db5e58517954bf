"""Maintain the station history from out-of-order snapshots and record which late deliveries changed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from spokehouse.operators.merge import append_new, greatest_per_key, anti_join_stored
from spokehouse.operators.temporal_joins import as_of_join
from spokehouse.session import union_all
from spokehouse.sources.scratch import prepare_lookup_table, materialize
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.feeds import station_listings
from spokehouse.vault.history import (
    HISTORY,
    TRACKED_ATTRIBUTES,
    merge_listings,
    read_observations_since,
)

REPAIRS = "station_history_repairs"
MERGED_DELIVERIES = "station_history_deliveries"

_DELIVERY_COLUMNS = ["delivery_id", "arrived_at", "ts"]


def merge_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Merge the next batch of `(delivery_id, arrived_at, ts, doc)` rows into the history and record their repairs.

    A delivery is late if an earlier arrival has a greater `ts`. It repairs each station whose history it changes.
    The result does not depend on how deliveries are batched. An interrupted run is safe to retry: already merged
    deliveries are skipped, and repairs are written before the history they are compared against is updated.
    """
    merged_table = warehouse.table(MERGED_DELIVERIES).create(
        "delivery_id bigint, arrived_at timestamp, ts timestamp"
    )
    arrivals = materialize(
        _with_arrival_order(deliveries.select(*_DELIVERY_COLUMNS), merged_table.read())
    )
    n_arrivals, earliest_micros = arrivals.agg(
        count("*"), F.min(unix_micros("ts"))
    ).first()

    # The feed parser passes through only the `ts` column, so pack the delivery metadata into it as a struct.
    numbered = deliveries.join(
        prepare_lookup_table(arrivals.drop("arrived_at", "ts")), "delivery_id"
    )
    documents = numbered.select(
        struct("delivery_id", "arrival_no", "is_late", "ts").alias("ts"), "doc"
    )
    listings = greatest_per_key(
        station_listings(documents, *TRACKED_ATTRIBUTES),
        ["station_code", "ts"],
        TRACKED_ATTRIBUTES,
    )
    listings = materialize(listings.select("station_code", "ts.*", *TRACKED_ATTRIBUTES))

    changes = _find_late_changes(
        listings, read_observations_since(warehouse, earliest_micros), n_arrivals
    )
    append_new(warehouse.table(REPAIRS), changes, ["delivery_id", "station_code"])
    merge_listings(warehouse, listings)
    merged_table.append(arrivals)


def read_history_with_repairs(warehouse: Warehouse) -> DataFrame:
    """Read the history and add `repaired_by`: the deliveries that repaired the station with a `ts` in each period."""
    history = warehouse.read(HISTORY)
    version_keys = ["station_code", "version_no"]
    version_starts = history.select(*version_keys, "valid_from")
    matched_repairs = as_of_join(
        warehouse.read(REPAIRS), version_starts, "station_code", "ts", "valid_from"
    )
    repairs = matched_repairs.select(
        "station_code", "state.version_no", "delivery_id"
    ).groupBy(*version_keys)
    repairs = repairs.agg(sort_array(collect_list("delivery_id")).alias("repaired_by"))
    return history.join(repairs, version_keys, "left").withColumn(
        "repaired_by", coalesce("repaired_by", array())
    )


def _with_arrival_order(deliveries: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Return the unmerged deliveries with a zero-based `arrival_no` and an `is_late` flag.

    The unpartitioned window runs in a single task, but it processes only delivery metadata, not documents.
    """
    max_merged_ts = merged_df.agg(F.max("ts").alias("ts"))
    window = Window.orderBy(col("arrived_at").asc_nulls_first(), "delivery_id")
    arrivals = union_all(
        [
            max_merged_ts,
            anti_join_stored(merged_df, deliveries, ["delivery_id"], nulls_match=False),
        ]
    )
    new_columns = {
        "arrival_no": row_number().over(window) - 2,
        "is_late": F.max("ts").over(window) > col("ts"),
    }
    return arrivals.withColumns(new_columns).filter("arrival_no >= 0")


def _find_late_changes(
    listings: DataFrame, stored_df: DataFrame, n_arrivals: int
) -> DataFrame:
    """Return the late listings that differ from the state at their `ts`, as known just before they arrived.

    That state is the latest observation up to `ts` among earlier arrivals. Comparing each listing with all of them
    would be quadratic, so the arrivals are halved recursively: at each level, one window looks up the state for a
    block's second half in its first half. Each earlier arrival is a candidate for a listing at exactly one level.
    """
    observation = struct("ts", struct(*TRACKED_ATTRIBUTES).alias("values"))
    levels = explode(
        sequence(lit(-1), lit(max(n_arrivals - 1, 0).bit_length() - 1))
    ).alias("level")
    exploded = listings.select(
        "station_code",
        "delivery_id",
        "arrival_no",
        "is_late",
        "ts",
        observation.alias("own"),
        levels,
    )
    is_first_half = expr("level >= 0 AND shiftright(arrival_no, level) % 2 = 0")
    block = expr("IF(level < 0, 0, shiftright(arrival_no, level + 1))")
    exploded = exploded.filter(is_first_half | col("is_late")).withColumns(
        {"block": block, "shown": when(is_first_half, exploded.own)}
    )
    # Stored observations go at level -1, where they are candidates for every late listing.
    baseline = stored_df.select(
        "station_code",
        "ts",
        observation.alias("shown"),
        expr("-1 AS level"),
        expr("0 AS block"),
    )

    as_of_window = Window.partitionBy("station_code", "level", "block").orderBy("ts")
    with_prior_state = (
        union_all([exploded, baseline])
        .withColumn("held", F.max("shown").over(as_of_window))
        .filter("shown IS NULL")
    )
    comparisons = with_prior_state.groupBy("delivery_id", "station_code", "own").agg(
        F.max("held").alias("held")
    )
    is_changed = "held IS NULL OR IF(held.ts = own.ts, own.values > held.values, own.values != held.values)"
    return comparisons.filter(is_changed).select(
        "delivery_id", "station_code", "own.ts"
    )
