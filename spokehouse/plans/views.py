"""Expose an existing warehouse to SQL queries in any session, without running a load."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from spokehouse.marts.facts import FCT_TRIPS, create_trip_fact_view
from spokehouse.plans.models import DEPENDENCIES, VIEWS, get_raw_sources
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.models import STAGING_MODELS, Staging


def read_current_models(
    warehouse: Warehouse,
    names: Iterable[str],
    cutoff: date | None = None,
    keys_only: bool = False,
) -> dict[str, DataFrame]:
    """Return the current data for the named tables and views, skipping missing tables and views with missing inputs.

    With `keys_only`, only the keys of the station feeds are parsed. Row counts are unaffected.
    """
    existing_tables = set(warehouse.table_names())
    staging = Staging(warehouse.read, cutoff)
    model_dfs = {}
    for name in names:
        if name in existing_tables:
            model_dfs[name] = warehouse.read(name)
        elif name in STAGING_MODELS and get_raw_sources(name) <= existing_tables:
            model_dfs[name] = staging.rows(name, ["station_id"] if keys_only else ())
        elif name == FCT_TRIPS and DEPENDENCIES[name] <= existing_tables:
            model_dfs[name] = create_trip_fact_view(warehouse)
    return model_dfs


def define_views(warehouse: Warehouse, cutoff: date | None = None) -> list[str]:
    """Create temporary views for the existing tables, staging models and trip fact, and return their names.

    The views are session-scoped snapshots of the warehouse; use `publish_layers` for persistent catalog entries.
    """
    views = read_current_models(warehouse, [*warehouse.table_names(), *VIEWS], cutoff)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
