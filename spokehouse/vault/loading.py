"""Concurrent loading and backfilling of vault tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from spokehouse.functions.times import utc_datetime
from spokehouse.operators.vault import VaultModel, load_in_buckets
from spokehouse.session import run_concurrently
from spokehouse.sources.datasets import TRIPS, Sources, dataset, override_sources
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.models import (
    STAGING_MODELS,
    STG_INFORMATION,
    STG_STATUS,
    STG_TRIPS,
    Staging,
)


@dataclass(frozen=True)
class Schedule:
    """A two-run schedule: an initial load on the first of a month, then a catch-up load of all later data."""

    initial_load: datetime
    catch_up: datetime

    def initial_rows(self, sources: Sources, source_name: str) -> DataFrame:
        """Return the rows available at the initial load: earlier snapshots and trip files from earlier months."""
        if source_name == TRIPS:
            return sources(source_name).filter(
                col("source_file") < f"{self.initial_load:%Y%m}"
            )
        return sources(source_name).filter(col("ts") < lit(self.initial_load))

    def later_rows(self, sources: Sources, source_name: str) -> DataFrame:
        """Return the rows that `initial_rows` excludes."""
        if source_name == TRIPS:
            return sources(source_name).filter(
                isnull("source_file")
                | (col("source_file") >= f"{self.initial_load:%Y%m}")
            )
        return self.catch_up_rows(sources, source_name)

    def catch_up_rows(self, sources: Sources, source_name: str) -> DataFrame:
        """Return the later snapshots, or all trips, since a redelivery moves a trip to a later file."""
        return (
            sources(source_name)
            if source_name == TRIPS
            else sources(source_name).filter(col("ts") >= lit(self.initial_load))
        )


# The schedule that the built-in queries use to load a dataset folder.
DEFAULT_SCHEDULE = Schedule(
    initial_load=utc_datetime(2023, 12, 1), catch_up=utc_datetime(2024, 2, 1)
)


def load_vault(
    warehouse: Warehouse,
    models: Sequence[VaultModel],
    staging: Staging,
    load_time: datetime,
) -> None:
    """Load models concurrently from their staging models; hash keys make the loads independent of each other."""

    def load_model(model: VaultModel, staging: Staging) -> None:
        model.load(
            warehouse,
            with_load_dts(staging.shared_rows(model.source, model.inputs), load_time),
        )

    def load_station_models() -> None:
        should_share = len(station_models) > 1 and staging.condensed_information is None
        shared_staging = (
            staging.sharing_information(get_required_information_columns(models))
            if should_share
            else staging
        )
        run_concurrently(
            warehouse.spark,
            [partial(load_model, model, shared_staging) for model in station_models],
        )

    station_models = [
        model for model in models if model.source in (STG_INFORMATION, STG_STATUS)
    ]
    trip_models = [
        model for model in models if model.source == STG_TRIPS and model.bucket_by
    ]
    other_loads = [
        partial(load_model, model, staging)
        for model in models
        if model not in (*station_models, *trip_models)
    ]
    if trip_models:
        other_loads.append(
            partial(
                load_in_buckets,
                warehouse,
                trip_models,
                with_load_dts(staging.rows(STG_TRIPS), load_time),
            )
        )
    run_concurrently(warehouse.spark, [load_station_models, *other_loads])


def backfill(
    warehouse: Warehouse,
    model: VaultModel,
    sources: Sources,
    schedule: Schedule = DEFAULT_SCHEDULE,
    cutoff: date | None = None,
) -> None:
    """Run a full load of a model as of the initial load time, then append the later data incrementally.

    Only the model's primary source is split between the runs. Lookup sources are fully available to both.
    """
    primary_source = STAGING_MODELS[model.source]
    staging = Staging(sources, cutoff)
    if model.source == STG_STATUS:
        staging = staging.sharing_information()
    batches = {
        schedule.initial_load: schedule.initial_rows(sources, primary_source),
        schedule.catch_up: schedule.catch_up_rows(sources, primary_source),
    }
    for load_time, batch_df in batches.items():
        load_vault(
            warehouse,
            [model],
            replace(
                staging, sources=override_sources(sources, {primary_source: batch_df})
            ),
            load_time,
        )


def build_temporary_vault(
    spark: SparkSession,
    folder: str,
    models: Sequence[VaultModel],
    cutoff: date | None = None,
) -> Warehouse:
    """Create a temporary warehouse and load the models into it from a dataset folder in a single run."""
    warehouse = Warehouse.temporary(spark)
    load_vault(
        warehouse,
        models,
        Staging(dataset(spark, folder), cutoff),
        DEFAULT_SCHEDULE.catch_up,
    )
    return warehouse


def get_required_information_columns(models: Iterable[VaultModel]) -> list[str]:
    """Return the information feed columns that the models read."""
    return [
        column
        for model in models
        if model.source == STG_INFORMATION
        for column in model.inputs
    ]


def with_load_dts(staged_df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add `load_dts`. Feed rows use their snapshot timestamp, so a backfill gives the same history as live loads."""
    is_feed = "ts" in staged_df.columns
    return staged_df.withColumn(
        "load_dts", col("ts") if is_feed else lit(load_time).cast("timestamp")
    )
