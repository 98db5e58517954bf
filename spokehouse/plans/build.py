"""Build or update a warehouse from raw sources: staging views, tests, vault, dimensions, fact view.

Trips and feeds are only joined in the fact view, so they are tested and loaded as two concurrent groups. Writes
are atomic and vault loads are idempotent, so an interrupted build can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, lag, lit

from spokehouse.marts import dimensions, facts
from spokehouse.plans.models import (
    DEFAULT_MODELS,
    DEPENDENCIES,
    UPSTREAM,
    VAULT_MODELS,
    VIEWS,
)
from spokehouse.quality.column_tests import STAGING_TESTS, get_tested_columns, run_tests
from spokehouse.session import run_concurrently, create_small_dataframe, union_all
from spokehouse.sources.datasets import Sources
from spokehouse.sources.warehouse import Warehouse, row_counts
from spokehouse.staging.feeds import N_COPIES
from spokehouse.staging.models import (
    STAGING_MODELS,
    STG_INFORMATION,
    STG_REGIONS,
    STG_STATUS,
    STG_TRIPS,
    Staging,
)
from spokehouse.vault.loading import get_required_information_columns, load_vault

log = logging.getLogger(__name__)

_STAGING_GROUPS = ((STG_INFORMATION, STG_STATUS, STG_REGIONS), (STG_TRIPS,))
_DIMENSION_BUILDERS = {
    dimensions.DIM_REGION: dimensions.rebuild_region_dimension,
    dimensions.DIM_STATION: dimensions.rebuild_station_dimension,
}


@dataclass(frozen=True)
class BuildReport:
    """Results of a build. `outputs` holds a snapshot of each built model, unaffected by later loads."""

    spark: SparkSession
    models: Sequence[str]
    tests: list[Row]
    outputs: Mapping[str, DataFrame]

    @property
    def passed(self) -> bool:
        return all(test.passed for test in self.tests)

    @property
    def failed_models(self) -> set[str]:
        return _get_failed_models(self.tests)

    def statuses(self) -> DataFrame:
        """Return each model's status: 'skipped' (blocked upstream), 'failed' (its own tests failed) or 'built'."""
        failed = self.failed_models

        def get_status(model: str) -> tuple[str, str, list[str]]:
            if model not in self.outputs:
                return model, "skipped", sorted(UPSTREAM[model] & failed)
            return model, "failed" if model in failed else "built", []

        schema = "model string, status string, blocked_by array<string>"
        return create_small_dataframe(self.spark, map(get_status, self.models), schema)

    def sizes(self, models: Collection[str] = tuple(UPSTREAM)) -> DataFrame:
        """Return `model` and `n_rows` for the given models, excluding skipped ones."""
        selected_outputs = {
            name: df for name, df in self.outputs.items() if name in models
        }
        return row_counts(self.spark, selected_outputs).toDF("model", "n_rows")


def build_warehouse(
    warehouse: Warehouse,
    sources: Sources,
    load_time: datetime,
    *,
    gate: bool = True,
    models: Collection[str] = DEFAULT_MODELS,
    cutoff: date | None = None,
    increment: Staging | None = None,
) -> BuildReport:
    """Build the selected `models`: append to the vault, overwrite the dimensions and create the views.

    With `gate`, a failing staging test blocks all downstream models and leaves their tables unchanged.
    Without it, the selected staging models are tested concurrently with the build, and failures are only reported.
    If `increment` is given, only its rows are tested and loaded, while the views still cover all of `sources`.
    """
    if unknown := set(models) - set(UPSTREAM):
        raise ValueError(f"Unknown models: {sorted(unknown)}")
    selected = [name for name in UPSTREAM if name in models]
    required_tables = set().union(*(DEPENDENCIES[name] for name in selected)) - {
        *selected,
        *VIEWS,
    }
    if missing := sorted(
        name for name in required_tables if not warehouse.table(name).exists()
    ):
        raise ValueError(
            f"{missing} were never built; put a + before a model to choose what it reads as well"
        )

    def run_group(group: Sequence[str]) -> tuple[list[Row], dict[str, DataFrame]]:
        to_build = [
            name for name in selected if (UPSTREAM[name] or {name}) <= set(group)
        ]
        to_test = [
            name
            for name in group
            if name in selected or gate and any(name in UPSTREAM[m] for m in selected)
        ]
        staging = increment or Staging(sources, cutoff)
        if STG_INFORMATION in group and (to_build or to_test):
            vault_models = [model for model in VAULT_MODELS if model.name in to_build]
            required_cols = [
                *(get_tested_columns(STG_INFORMATION) if to_test else ()),
                *get_required_information_columns(vault_models),
            ]
            staging = staging.sharing_information(required_cols)
        test = partial(_test_models, staging, to_test)
        build = partial(_build_models, warehouse, staging, sources, load_time)
        if not gate:
            return tuple(
                run_concurrently(warehouse.spark, [test, partial(build, to_build)])
            )
        test_results = test()
        return test_results, build(
            [
                name
                for name in to_build
                if not UPSTREAM[name] & _get_failed_models(test_results)
            ]
        )

    test_results, outputs = [], {}
    for group_results, group_outputs in run_concurrently(
        warehouse.spark, [partial(run_group, g) for g in _STAGING_GROUPS]
    ):
        test_results += group_results
        outputs |= group_outputs
    if facts.FCT_TRIPS in selected and not (
        gate and UPSTREAM[facts.FCT_TRIPS] & _get_failed_models(test_results)
    ):
        outputs[facts.FCT_TRIPS] = facts.create_trip_fact_view(warehouse)
    return BuildReport(warehouse.spark, selected, test_results, outputs)


def summarize_growth(reports: Sequence[BuildReport]) -> DataFrame:
    """Return total and added row counts per vault and mart model for successive builds, numbered from 1."""
    models = UPSTREAM.keys() - STAGING_MODELS.keys()
    counts_df = union_all(
        report.sizes(models).select(lit(run_no).alias("run_no"), "*")
        for run_no, report in enumerate(reports, 1)
    )
    previous_count = lag("n_rows", default=0).over(
        Window.partitionBy("model").orderBy("run_no")
    )
    return counts_df.withColumn("n_added", col("n_rows") - previous_count)


def _test_models(staging: Staging, models: Collection[str]) -> list[Row]:
    if not (tests := [test for test in STAGING_TESTS if test.model in models]):
        return []
    required_models = {*models, *(test.parent for test in tests if test.parent)}
    test_inputs = {
        name: staging.shared_rows(name, get_tested_columns(name))
        for name in required_models
    }
    if staging.known_names is not None and STG_INFORMATION in test_inputs:
        # A zero copy count lets stations from earlier snapshots satisfy referential integrity tests
        # without failing any tests themselves.
        parents_df = staging.known_names.withColumn(N_COPIES, lit(0))
        test_inputs[STG_INFORMATION] = union_all(
            [test_inputs[STG_INFORMATION], parents_df]
        )
    test_results = sorted(run_tests(test_inputs, tests).collect())
    for model, column, test, n_failures, passed in test_results:
        if not passed:
            log.warning(
                "Test %s of %s.%s has %d failures", test, model, column, n_failures
            )
    return test_results


def _build_models(
    warehouse: Warehouse,
    staging: Staging,
    sources: Sources,
    load_time: datetime,
    names: Collection[str],
) -> dict[str, DataFrame]:
    vault_models = [model for model in VAULT_MODELS if model.name in names]
    load_vault(warehouse, vault_models, staging, load_time)
    outputs = {model.name: warehouse.read(model.name) for model in vault_models}

    rebuilds = {
        name: partial(rebuild, warehouse)
        for name, rebuild in _DIMENSION_BUILDERS.items()
        if name in names
    }
    outputs.update(zip(rebuilds, run_concurrently(warehouse.spark, rebuilds.values())))

    full_staging = (
        staging if staging.sources is sources else replace(staging, sources=sources)
    )
    for name in STAGING_MODELS.keys() & set(names):
        outputs[name] = full_staging.rows(name)
        outputs[name].createOrReplaceTempView(name)
    return outputs


def _get_failed_models(test_results: list[Row]) -> set[str]:
    return {result.model for result in test_results if not result.passed}
