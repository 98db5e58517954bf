"""Incremental trip file load that tracks processed files in a ledger, so it can run in batches and be restarted.

Each step makes three writes: its ledger entries to a pending table, the trips, and the entries to the ledger.
The last two record the step number. If the trips table has that number and the ledger doesn't, the job stopped
between those writes, and the pending table holds exactly the missing entries.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spokehouse.ingest.trips import (
    FILE_REPORT_SCHEMA,
    TripBatch,
    get_or_create_trips_table,
)
from spokehouse.session import create_small_dataframe
from spokehouse.sources.files import FileInfo
from spokehouse.sources.landing import Landing
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.table import WriteCheckpoint
from spokehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LEDGER_TABLE = "trip_file_ledger"
PENDING_TABLE = "trip_file_ledger_pending"


def load_new_trip_files(
    warehouse: Warehouse,
    landing: Landing,
    files_per_step: int = 1000,
    max_files: int | None = None,
) -> DataFrame:
    """Upsert the files not yet in the ledger, in path order, and return the ledger.

    A file whose size or modification time has changed since it was loaded counts as new. `max_files` limits
    the files processed in this run and defers the rest to the next one.
    """
    trips_table = get_or_create_trips_table(warehouse)
    pending_table = warehouse.table(PENDING_TABLE)
    ledger_table = warehouse.table(LEDGER_TABLE).create(
        f"{FILE_REPORT_SCHEMA}, run_no int"
    )
    step = trips_table.last_step(LEDGER_TABLE)
    if step > ledger_table.last_step(LEDGER_TABLE):
        log.warning(
            "Completing the ledger for step %d, whose trips were already stored", step
        )
        ledger_table.append(pending_table.read(), WriteCheckpoint(LEDGER_TABLE, step))

    unprocessed_files = _list_unprocessed_files(landing, ledger_table.read())[
        :max_files
    ]
    if not unprocessed_files:
        log.info("No new trip files in %s", landing.root)
        return ledger_table.read()
    run_no = (ledger_table.read().agg(F.max("run_no")).first()[0] or 0) + 1
    for offset in range(0, len(unprocessed_files), files_per_step):
        batch_files, step = (
            unprocessed_files[offset : offset + files_per_step],
            step + 1,
        )
        with scratch_scope(warehouse.spark):
            batch = TripBatch.from_scan(
                trips_table, landing.scan_lines(file.name for file in batch_files)
            )
            pending_table.replace(
                batch.report(batch_files).withColumn("run_no", lit(run_no))
            )
            batch.apply(WriteCheckpoint(LEDGER_TABLE, step))
        ledger_table.append(pending_table.read(), WriteCheckpoint(LEDGER_TABLE, step))
        log.info(
            "Run %d has loaded %d of %d files",
            run_no,
            offset + len(batch_files),
            len(unprocessed_files),
        )
    return ledger_table.read()


def _list_unprocessed_files(landing: Landing, ledger_df: DataFrame) -> list[FileInfo]:
    landed_df = create_small_dataframe(
        landing.spark,
        landing.trip_files(),
        "file_path string, n_bytes bigint, modified_ms bigint",
    )
    return sorted(
        FileInfo(*row)
        for row in landed_df.join(ledger_df, landed_df.columns, "left_anti").collect()
    )
