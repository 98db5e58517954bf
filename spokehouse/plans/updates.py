"""Incremental builds that read only unprocessed rows from the raw tables.

The build log stores a watermark per model: the number of writes to its raw table that it has processed. The log is
updated after the build, and vault loads are idempotent, so an interrupted build simply reprocesses the same rows.
Late-arriving trips come in a new write, so they are picked up regardless of their date.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from spokehouse.plans.build import BuildReport, build_warehouse
from spokehouse.plans.models import (
    DEFAULT_MODELS,
    UPSTREAM,
    VAULT_MODELS,
    select_models,
)
from spokehouse.plans.views import read_current_models
from spokehouse.session import create_small_dataframe
from spokehouse.sources.datasets import INFORMATION
from spokehouse.sources.table import WriteCheckpoint
from spokehouse.sources.warehouse import Warehouse, row_counts
from spokehouse.staging.feeds import get_latest_short_names, station_information
from spokehouse.staging.models import STAGING_MODELS, STG_STATUS, STG_TRIPS, Staging

BUILD_LOG = "build_log"
STATION_NAMES = "build_station_names"

_STAGING_SOURCES = {
    **{name: name for name in STAGING_MODELS},
    **{model.name: model.source for model in VAULT_MODELS},
}
_LOG_SCHEMA = "model string, basis string, n_writes bigint"


def update_warehouse(
    warehouse: Warehouse,
    load_time: datetime,
    *,
    gate: bool = True,
    models: Collection[str] = DEFAULT_MODELS,
    cutoff: date | None = None,
) -> BuildReport:
    """Run `build_warehouse` incrementally, testing and loading only new rows from the warehouse's raw tables.

    Rows blocked by a failing test are retried on the next run. All trips are reprocessed when the cutoff changes, and
    all status reports when a station's short name changes, since these determine the staged output.
    """
    n_writes = {
        name: warehouse.table(source).n_writes()
        for name, source in STAGING_MODELS.items()
    }
    gating_models = (
        {name for model in models for name in UPSTREAM.get(model, ())}
        if gate
        else set()
    )
    model_sources = {
        name: source
        for name, source in _STAGING_SOURCES.items()
        if name in (*models, *gating_models)
    }
    fingerprints = dict.fromkeys(STAGING_MODELS, "") | {STG_TRIPS: f"cutoff {cutoff}"}
    names_df = None
    if STG_STATUS in model_sources.values():
        names_df = _station_names(warehouse)
        digest = (
            get_latest_short_names(names_df)
            .agg(bit_xor(xxhash64("station_id", "short_name")))
            .first()[0]
        )
        fingerprints[STG_STATUS] = f"names {digest}"

    build_log = warehouse.table(BUILD_LOG).create(_LOG_SCHEMA)
    watermarks = {
        (row.model, row.basis): row.n_writes for row in build_log.read().collect()
    }

    def read_new_rows(staging_model: str) -> DataFrame:
        offsets = [
            watermarks.get((name, fingerprints[staging_model]), 0)
            for name in model_sources
            if model_sources[name] == staging_model
        ]
        return warehouse.table(STAGING_MODELS[staging_model]).written_after(
            min(offsets, default=n_writes[staging_model])
        )

    increment = Staging(
        {source: read_new_rows(name) for name, source in STAGING_MODELS.items()}.get,
        cutoff,
        names_df,
    )
    report = build_warehouse(
        warehouse,
        warehouse.read,
        load_time,
        gate=gate,
        models=models,
        cutoff=cutoff,
        increment=increment,
    )
    blocked_models = report.failed_models if gate else set()
    for name in {*report.outputs, *gating_models} - blocked_models:
        watermarks[name, fingerprints.get(model_sources.get(name))] = n_writes.get(
            model_sources.get(name)
        )
    build_log.replace(
        create_small_dataframe(
            warehouse.spark, [(*key, n) for key, n in watermarks.items()], _LOG_SCHEMA
        ).coalesce(1)
    )
    return report


def build_selected(
    warehouse: Warehouse,
    selectors: Iterable[str],
    load_time: datetime,
    cutoff: date | None = None,
) -> DataFrame:
    """Update only the models matching `selectors` (see `select_models`). Test failures are reported but don't block.

    Returns each `model`, whether it was `selected`, and its current `n_rows` (null if it has never been built).
    """
    selected = select_models(selectors)
    update_warehouse(warehouse, load_time, gate=False, models=selected, cutoff=cutoff)
    built_models = {row.model for row in warehouse.read(BUILD_LOG).collect()}
    model_dfs = read_current_models(warehouse, built_models, cutoff, keys_only=True)
    counts_df = row_counts(warehouse.spark, model_dfs).toDF("model", "n_rows")
    is_selected = {name: name in selected for name in (*DEFAULT_MODELS, *selected)}
    return create_small_dataframe(
        warehouse.spark, is_selected.items(), "model string, selected boolean"
    ).join(counts_df, "model", "left")


def _station_names(warehouse: Warehouse) -> DataFrame:
    """Incrementally update and return all historical (`station_id`, `short_name`) pairs with their latest `ts`."""
    raw_table = warehouse.table(INFORMATION.table)
    names_table = warehouse.table(STATION_NAMES).create(
        "station_id string, short_name string, ts timestamp"
    )
    checkpoint = WriteCheckpoint(INFORMATION.table, raw_table.n_writes())
    new_df = station_information(
        raw_table.written_after(names_table.last_step(checkpoint.writer)),
        "station_id",
        "short_name",
    )
    grouped_pairs = (
        names_table.read().unionByName(new_df).groupBy("station_id", "short_name")
    )
    names_table.replace(grouped_pairs.agg(F.max("ts").alias("ts")), checkpoint)
    return names_table.read()
