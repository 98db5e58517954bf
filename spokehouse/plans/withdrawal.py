"""Delete trips loaded from faulty files, so they are not double-counted when corrected files are loaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from spokehouse.functions.keys import hash_key
from spokehouse.ingest.trips import TRIP_DAY, get_or_create_trips_table
from spokehouse.marts.facts import FCT_TRIPS
from spokehouse.operators.merge import append_new, remove_keys
from spokehouse.plans.views import read_current_models
from spokehouse.session import run_concurrently
from spokehouse.sources.datasets import TRIPS
from spokehouse.sources.scratch import materialize
from spokehouse.sources.table import distinct_dates
from spokehouse.sources.warehouse import Warehouse, row_counts
from spokehouse.staging.trips import stage_trips
from spokehouse.vault.models import HUB_TRIP, TRIP_KEY, TRIP_MODELS, TRIP_MONTH

WITHDRAWN = "withdrawn_trips"


def withdraw_trip_files(warehouse: Warehouse, is_faulty: Column) -> DataFrame:
    """Delete trips whose `source_file` matches `is_faulty`. Returns `relation`, `rows_before` and `rows_after`.

    The raw rows are archived in `withdrawn_trips`. Link and satellite rows are deleted before hub rows to avoid
    orphans. Raw rows are deleted last, so a retry finds the same trips. Only affected partitions are rewritten.
    """
    before_df = _sizes(warehouse, "rows_before")
    raw_table = get_or_create_trips_table(warehouse)
    faulty_df = materialize(
        warehouse.read(TRIPS).filter(isnotnull("source_file") & is_faulty)
    )
    append_new(
        warehouse.table(WITHDRAWN), faulty_df.drop(TRIP_DAY), ["trip_id", "source_file"]
    )

    keys_df = faulty_df.select(hash_key("trip_id").alias(TRIP_KEY))
    months = TRIP_MONTH.to_search(stage_trips(faulty_df))
    for models in (
        [model for model in TRIP_MODELS if model is not HUB_TRIP],
        [HUB_TRIP],
    ):
        tables = [
            table for model in models if (table := warehouse.table(model.name)).exists()
        ]
        run_concurrently(
            warehouse.spark,
            [partial(remove_keys, table, months, keys_df) for table in tables],
        )
    remove_keys(
        raw_table,
        [None, *distinct_dates(faulty_df, TRIP_DAY)],
        faulty_df.select("trip_id"),
    )
    return before_df.join(_sizes(warehouse, "rows_after"), "relation")


def _sizes(warehouse: Warehouse, count_col: str) -> DataFrame:
    model_dfs = read_current_models(
        warehouse, [*(model.name for model in TRIP_MODELS), FCT_TRIPS]
    )
    return row_counts(
        warehouse.spark, {TRIPS: warehouse.read(TRIPS), **model_dfs}
    ).toDF("relation", count_col)
