"""Streaming versions of the raw and vault loads. They run the batch code on each micro-batch."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.parsing import folder_time
from spokehouse.ingest.feeds import (
    append_documents,
    get_or_create_document_table,
    get_quarantine_table,
    add_document_metadata,
)
from spokehouse.ingest.trips import TripBatch, get_or_create_trips_table
from spokehouse.operators.vault import load_in_buckets
from spokehouse.session import run_concurrently
from spokehouse.sources.datasets import FEEDS, ensure_parallelism
from spokehouse.sources.landing import Landing, has_awkward_name
from spokehouse.sources.table import WriteCheckpoint
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.feeds import station_information
from spokehouse.streaming.batches import start_job
from spokehouse.vault.loading import with_load_dts
from spokehouse.vault.models import SAT_STATION, TRIP_MODELS


def stream_trip_files(
    warehouse: Warehouse, landing: Landing, once: bool = False
) -> StreamingQuery:
    """Upsert trip files of any layout into the raw trips table as they land. Late data is never dropped.

    Precedence follows file path and line number, regardless of batch boundaries. Files that Spark's file source
    skips because of their names are loaded separately, at startup and after each batch.
    """
    table = get_or_create_trips_table(warehouse)
    loaded_files = set()

    def upsert_skipped_files() -> None:
        pending_files = {
            file for file in landing.trip_files() if has_awkward_name(file.name)
        } - loaded_files
        if pending_files:
            TripBatch.from_scan(
                table, landing.scan_lines(file.name for file in pending_files)
            ).apply(by_path=True)
            loaded_files.update(pending_files)

    def upsert_batch(lines: DataFrame, checkpoint: WriteCheckpoint) -> None:
        TripBatch.from_scan(table, lines).apply(checkpoint, by_path=True)
        upsert_skipped_files()

    upsert_skipped_files()
    return start_job(
        landing.trip_line_stream(), warehouse, "trip_files", upsert_batch, once
    )


def stream_feed_files(
    warehouse: Warehouse, landing: Landing, once: bool = False
) -> StreamingQuery:
    """Append each incoming feed document to its raw table exactly once, and quarantine unreadable ones."""
    quarantine = get_quarantine_table(warehouse)
    for feed in FEEDS:
        get_or_create_document_table(warehouse, feed)

    def route_documents(documents: DataFrame, checkpoint: WriteCheckpoint) -> None:
        # Four writes reuse the batch. Each records its own checkpoint, so a restart between them adds no duplicates.
        documents.persist()
        writes = [
            partial(
                append_documents,
                warehouse,
                documents.filter("ts IS NOT NULL"),
                FEEDS,
                checkpoint,
            ),
            partial(quarantine.append, documents.filter("ts IS NULL"), checkpoint),
        ]
        try:
            run_concurrently(warehouse.spark, writes)
        finally:
            documents.unpersist()

    stream = add_document_metadata(
        landing.feed_file_stream(), folder_time("snapshot_dir")
    )
    return start_job(stream, warehouse, "feed_files", route_documents, once)


def stream_station_satellite(
    warehouse: Warehouse, documents: DataFrame, once: bool = False
) -> StreamingQuery:
    """Append new station versions to the satellite as information snapshots arrive.

    Existing rows are updated only if a batch contains an earlier occurrence of the same version, e.g. when a backlog
    is batched by file modification time. This makes the result independent of batch boundaries.
    """

    def load_batch(batch: DataFrame, _: WriteCheckpoint) -> None:
        SAT_STATION.merge(
            warehouse,
            with_load_dts(
                station_information(ensure_parallelism(batch), *SAT_STATION.inputs)
            ),
        )

    SAT_STATION.create(
        warehouse, with_load_dts(station_information(documents, *SAT_STATION.inputs))
    )
    return start_job(documents, warehouse, "station_satellite", load_batch, once)


def stream_trip_vault(
    warehouse: Warehouse, staged_trips: DataFrame, once: bool = False
) -> StreamingQuery:
    """Load the trip hub, both links and the satellite from a stream of staged trips.

    Each table skips existing keys, which handles both duplicate trips and restarts between table writes.
    A batch is compared only against the months it covers, and bucket counts increase as those months grow.
    """

    def load_batch(batch: DataFrame, _: WriteCheckpoint) -> None:
        load_in_buckets(
            warehouse, TRIP_MODELS, with_load_dts(batch, datetime.now(timezone.utc))
        )

    for model in TRIP_MODELS:
        model.create(warehouse, with_load_dts(staged_trips))
    return start_job(staged_trips, warehouse, "trip_vault", load_batch, once)
