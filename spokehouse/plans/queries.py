"""Quality-gated builds of a temporary warehouse from a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.plans.build import build_warehouse
from spokehouse.sources.datasets import dataset
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.models import get_latest_snapshots
from spokehouse.staging.trips import QUERY_CUTOFF
from spokehouse.vault.loading import DEFAULT_SCHEDULE


def warehouse_build(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Build from all trips and the latest snapshot of each feed, and return each model's status and row count."""
    sources = get_latest_snapshots(dataset(spark, folder))
    report = build_warehouse(
        Warehouse.temporary(spark), sources, DEFAULT_SCHEDULE.catch_up, cutoff=cutoff
    )
    return report.statuses().drop("blocked_by").join(report.sizes(), "model", "left")


def dq_quality_gate(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Build from all snapshots, and return each model's status and any failed upstream models that blocked it."""
    sources = dataset(spark, folder)
    return build_warehouse(
        Warehouse.temporary(spark), sources, DEFAULT_SCHEDULE.catch_up, cutoff=cutoff
    ).statuses()
