"""End-to-end jobs from the landing folder to the marts."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from spokehouse.ingest.feeds import backfill_snapshots
from spokehouse.ingest.ledger import load_new_trip_files
from spokehouse.ingest.raw_layer import create_raw_tables, load_raw_layer
from spokehouse.ingest.trips import TripBatch, get_or_create_trips_table
from spokehouse.marts.ridership import RIDERSHIP, rebuild_ridership, refresh_ridership
from spokehouse.plans.build import BuildReport
from spokehouse.plans.models import DEFAULT_MODELS, DEPENDENCIES, get_raw_sources
from spokehouse.plans.updates import update_warehouse
from spokehouse.quality.sources import find_stale_sources
from spokehouse.session import run_concurrently, create_small_dataframe
from spokehouse.sources.landing import Landing
from spokehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Results of a scheduled run. The run fails if any source is stale."""

    stale: set[str]
    build: BuildReport

    @property
    def passed(self) -> bool:
        return not self.stale

    def summary(self) -> DataFrame:
        """Return each model's `status`, the `stale_sources` that blocked it, and its `n_rows` if it was built."""
        stale_by_model = {
            model: sorted(get_raw_sources(model) & self.stale) for model in DEPENDENCIES
        }
        rows = [
            (model, "skipped" if stale else "built", stale)
            for model, stale in stale_by_model.items()
        ]
        status_df = create_small_dataframe(
            self.build.spark,
            rows,
            "model string, status string, stale_sources array<string>",
        )
        return status_df.join(self.build.sizes(), "model", "left")


def load_and_build(
    warehouse: Warehouse,
    landing: Landing,
    run_time: datetime,
    cutoff: date | None = None,
    models: Collection[str] = DEFAULT_MODELS,
) -> BuildReport:
    """Ingest the landed trip files and the latest snapshot into the raw tables, then update the models.

    Test failures are reported but don't block, since uniqueness tests fail whenever a build reads multiple snapshots.
    """
    load_raw_layer(warehouse, landing, run_time)
    return update_warehouse(
        warehouse, run_time, gate=False, models=models, cutoff=cutoff
    )


def run_scheduled_load(
    warehouse: Warehouse,
    landing: Landing,
    checked_at: datetime,
    cutoff: date | None = None,
) -> RunReport:
    """Ingest files that landed since the last run, and update every model whose sources are fresh.

    This includes the status satellite. Models with stale sources are left unchanged and catch up once their
    sources are fresh again. Test failures are reported but don't block.
    """
    create_raw_tables(warehouse)
    loaders = (load_new_trip_files, backfill_snapshots)
    run_concurrently(
        warehouse.spark, [partial(loader, warehouse, landing) for loader in loaders]
    )
    if stale := find_stale_sources(warehouse.read, checked_at):
        log.error(
            "The run has failed, since these sources are stale: %s",
            ", ".join(sorted(stale)),
        )
    models = [model for model in DEPENDENCIES if not get_raw_sources(model) & stale]
    return RunReport(
        stale,
        update_warehouse(
            warehouse, checked_at, gate=False, models=models, cutoff=cutoff
        ),
    )


def load_and_refresh_ridership(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Upsert the landed trip files and recompute ridership for the affected dates.

    A rerun processes the same dates, so it also recovers from a failure between the two writes.
    """
    trips_table = get_or_create_trips_table(warehouse)
    files = landing.trip_files()
    if not warehouse.table(RIDERSHIP).exists():
        rebuild_ridership(warehouse)
    if not files:
        return refresh_ridership(warehouse, [])
    batch = TripBatch.from_scan(
        trips_table, landing.scan_lines(file.name for file in files)
    )
    batch.apply()
    return refresh_ridership(warehouse, batch.start_dates())
