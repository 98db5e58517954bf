"""Manage the raw trips table and upsert trip files into it.

The table is partitioned by `trip_day`. The trip ID is a hash that includes the start time, so a redelivered trip
can only be in the partition for its start date. An upsert therefore reads only the dates its files cover and
rewrites only the partitions in which a trip changes. Trips with no start time, and imported trips whose ID doesn't
match the hash of their values, are stored in the null partition, which every upsert also scans.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    struct,
    when,
)

from spokehouse.functions.keys import trip_id
from spokehouse.functions.times import utc_date
from spokehouse.ingest.trip_csv import LINE_ORDER_COLUMNS, parse_trip_lines, parse_lines
from spokehouse.operators.merge import (
    deduplicate_for_upsert,
    anti_join_stored,
    split_by_keys,
    upsert_into,
)
from spokehouse.session import create_small_dataframe, union_all
from spokehouse.sources.datasets import TRIP_SCHEMA, TRIPS
from spokehouse.sources.files import FileInfo
from spokehouse.sources.landing import Landing
from spokehouse.sources.lines import first_lines, number_lines
from spokehouse.sources.scratch import materialize
from spokehouse.sources.table import TableLayout, WriteCheckpoint, Table, distinct_dates
from spokehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRIP_DAY = "trip_day"

# Columns that a redelivery may update; all others keep their originally inserted values.
UPDATABLE_COLUMNS = ("duration_seconds", "source_file")

# File path and line number of a trip's first and last occurrence; null for imported trips.
_LINE_POSITION_COLUMNS = ("first_line", "last_line")

FILE_REPORT_SCHEMA = "file_path string, n_bytes bigint, modified_ms bigint, n_rows bigint, n_inserted bigint, n_updated bigint"


@dataclass(frozen=True)
class TripBatch:
    """A batch of incoming trips and the stored rows they may match. The table is unchanged until `apply` is called."""

    table: Table
    deliveries: DataFrame
    days: list[date | None]
    stored: DataFrame

    @classmethod
    def from_scan(cls, table: Table, scan: DataFrame) -> TripBatch:
        """Build a batch by parsing a line scan of complete trip files."""
        lines = number_lines(scan, partial(parse_lines, header_lines=first_lines(scan)))
        key_columns = {"trip_id": trip_id(), TRIP_DAY: utc_date("started_at")}
        deliveries = (
            lines.filter("line_no > 1 AND is_trip")
            .drop("is_trip")
            .withColumns(key_columns)
        )
        days = [None, *distinct_dates(deliveries, TRIP_DAY)]
        stored, _ = split_by_keys(table.locate(days), deliveries.select("trip_id"))
        return cls(table, deliveries, days, stored)

    def apply(
        self, checkpoint: WriteCheckpoint | None = None, by_path: bool = False
    ) -> None:
        """Atomically upsert the batch, ordered by file path and line number.

        Incoming rows are treated as newer than all stored rows by default. With `by_path`, incoming and stored
        rows are ordered together by file path and line number.
        """
        with_positions = self.deliveries.withColumns(
            dict.fromkeys(_LINE_POSITION_COLUMNS, struct(*LINE_ORDER_COLUMNS))
        )
        update_columns = (*UPDATABLE_COLUMNS, _LINE_POSITION_COLUMNS[1])
        batch = deduplicate_for_upsert(
            with_positions, "trip_id", LINE_ORDER_COLUMNS, update_columns
        ).drop(*LINE_ORDER_COLUMNS)
        if self.table.is_blank(self.days):
            self.table.append(batch, checkpoint)
        else:
            upsert_into(
                self.table,
                self.stored,
                batch,
                "trip_id",
                update_columns,
                _LINE_POSITION_COLUMNS if by_path else None,
                checkpoint,
            )

    def report(self, files: list[FileInfo]) -> DataFrame:
        """Return the number of trips read, inserted and updated per file."""
        first_files = self.deliveries.groupBy("trip_id").agg(
            F.min("file_path").alias("file_path")
        )
        inserted = anti_join_stored(
            self.stored, first_files, ["trip_id"], nulls_match=False
        )
        report_rows = union_all(
            [
                create_small_dataframe(
                    self.table.spark,
                    files,
                    "file_path string, n_bytes bigint, modified_ms bigint",
                ),
                self.deliveries.selectExpr("file_path", "true AS is_read"),
                inserted.selectExpr("file_path", "true AS is_inserted"),
            ]
        )
        return report_rows.groupBy("file_path").agg(
            F.max("n_bytes").alias("n_bytes"),
            F.max("modified_ms").alias("modified_ms"),
            count("is_read").alias("n_rows"),
            count("is_inserted").alias("n_inserted"),
            expr("count(is_read) - count(is_inserted) AS n_updated"),
        )

    def start_dates(self) -> list[date]:
        """Return the start dates of all trips that the batch inserts or updates."""
        incoming_ids = self.deliveries.select("trip_id").distinct().hint("merge")
        matched = self.stored.filter(isnull(TRIP_DAY)).join(
            incoming_ids, "trip_id", "left_semi"
        )
        return sorted(
            {*self.days, *distinct_dates(matched, utc_date("started_at"))} - {None}
        )


def get_or_create_trips_table(warehouse: Warehouse) -> Table:
    """Return the raw trips table, creating an empty one if it doesn't exist."""
    layout = TableLayout(
        partition_by=TRIP_DAY, rebalance=True, hidden=_LINE_POSITION_COLUMNS
    )
    position_schema = ", ".join(
        f"{name} struct<file_path: string, line_no: bigint>"
        for name in _LINE_POSITION_COLUMNS
    )
    return warehouse.table(TRIPS, layout).create(
        f"{TRIP_SCHEMA}, {position_schema}, {TRIP_DAY} date"
    )


def read_raw_trips(warehouse: Warehouse, since: date | None = None) -> DataFrame:
    """Read all raw trips, or only those starting on or after the UTC date `since`, pruning earlier partitions."""
    trips = warehouse.read(TRIPS)
    if since:
        trips = trips.filter(isnull(TRIP_DAY) | (col(TRIP_DAY) >= since)).filter(
            utc_date("started_at") >= since
        )
    return trips.drop(TRIP_DAY)


def import_trips(warehouse: Warehouse, raw_trips: DataFrame) -> None:
    """Append externally loaded trips, one row per `trip_id`. Fail without adding any if an ID already exists."""
    table = get_or_create_trips_table(warehouse)
    if (
        not table.is_blank()
        and not raw_trips.join(table.read(), "trip_id", "left_semi").isEmpty()
    ):
        raise ValueError(f"{table.path} already holds trips with these ids")
    table.append(
        raw_trips.withColumn(
            TRIP_DAY, when(col("trip_id") == trip_id(), utc_date("started_at"))
        )
    )


def load_trip_files(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Upsert all landed trip files as one batch and return a per-file report. The load is idempotent."""
    table = get_or_create_trips_table(warehouse)
    files = landing.trip_files()
    if not files:
        log.info("No trip files in %s", landing.root)
        return create_small_dataframe(warehouse.spark, [], FILE_REPORT_SCHEMA)
    batch = TripBatch.from_scan(table, landing.scan_lines(file.name for file in files))
    batch.apply()
    log.info("Upserted %d trip files into %d days", len(files), len(batch.days) - 1)
    return batch.report(files)


def find_redelivery_conflicts(raw_trips: DataFrame, lines: DataFrame) -> DataFrame:
    """Return duplicate trips, flagging those where an upsert would discard conflicting station names or coordinates."""
    comparison_columns = [
        "trip_id",
        struct("start_station_name", "end_station_name").alias("names"),
        struct("start_lat", "start_lng", "end_lat", "end_lng").alias("places"),
    ]
    incoming = materialize(
        parse_trip_lines(lines)
        .withColumn("trip_id", trip_id())
        .select(*comparison_columns, "file_path")
    )
    stored = raw_trips.select(*comparison_columns).join(
        incoming.select("trip_id").distinct(), "trip_id", "left_semi"
    )
    deliveries = union_all([incoming, stored])
    per_trip = deliveries.groupBy("trip_id").agg(
        bool_or(isnull("file_path")).alias("already_stored"),
        count("file_path").alias("n_lines"),
        count_distinct("file_path").alias("n_files"),
        count_distinct("names").alias("n_name_versions"),
        count_distinct("places").alias("n_place_versions"),
    )
    duplicates = per_trip.filter("n_lines + int(already_stored) > 1")
    return duplicates.selectExpr(
        "*", "n_name_versions > 1 OR n_place_versions > 1 AS has_conflict"
    )
