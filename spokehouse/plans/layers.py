"""Publish a warehouse to the Spark catalog as the databases `raw`, `staging`, `vault` and `marts`.

Any session that shares the catalog can then query it by name: within one application, or across applications when
using a metastore. Tables reflect subsequent writes, as do the views, which are plain SQL over those tables.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.sql_text import quote_literal
from spokehouse.marts.facts import FCT_TRIPS, trip_fact_sql
from spokehouse.plans.models import DEPENDENCIES, VIEWS, get_raw_sources, get_tags
from spokehouse.session import run_concurrently, create_small_dataframe
from spokehouse.sources import files
from spokehouse.sources.warehouse import Warehouse, row_counts
from spokehouse.staging.models import STAGING_MODELS, staging_sql

LAYERS = ("raw", "staging", "vault", "marts")


class Relation(NamedTuple):
    layer: str
    relation: str
    kind: str
    full_name: str


def get_layer(name: str) -> str:
    """Return the layer of a model or raw table."""
    return (
        {"staging": "staging", "vault": "vault", "mart": "marts"}[get_tags(name)[0]]
        if name in DEPENDENCIES
        else "raw"
    )


def publish_layers(
    warehouse: Warehouse, prefix: str = "", cutoff: date | None = None
) -> list[Relation]:
    """Register existing tables in the catalog and create the views whose inputs exist. Rerunning changes no data.

    `prefix` is prepended to each database name so that multiple warehouses can share a catalog.
    """
    spark = warehouse.spark
    existing_tables = set(warehouse.table_names())

    def qualify_name(name: str) -> str:
        return f"`{prefix}{get_layer(name)}`.{name}"

    for layer in LAYERS:
        location = files.qualify_path(spark, f"{warehouse.root}/layers/{layer}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}` LOCATION {quote_literal(location)}"
        )
    names = [
        name
        for name in (*STAGING_MODELS.values(), *DEPENDENCIES)
        if name in existing_tables
    ]
    run_concurrently(
        spark,
        [
            partial(warehouse.table(name).show_in_catalog, qualify_name(name))
            for name in names
        ],
    )
    for view in VIEWS:
        if set(names) >= DEPENDENCIES[view] | (
            set() if view == FCT_TRIPS else get_raw_sources(view)
        ):
            sql = (
                trip_fact_sql(spark, qualify_name)
                if view == FCT_TRIPS
                else staging_sql(spark, view, qualify_name, cutoff)
            )
            spark.sql(f"CREATE OR REPLACE VIEW {qualify_name(view)} AS {sql}")
            names.append(view)
    return [
        Relation(
            get_layer(name),
            name,
            "view" if name in VIEWS else "table",
            qualify_name(name),
        )
        for name in names
    ]


def count_layer_rows(spark: SparkSession, relations: list[Relation]) -> DataFrame:
    """Return `layer`, `relation`, `kind` and `n_rows` for each published relation, as read by the given session."""
    counts_df = row_counts(
        spark,
        {relation.full_name: spark.table(relation.full_name) for relation in relations},
    )
    relations_df = create_small_dataframe(
        spark, relations, "layer string, relation string, kind string, name string"
    )
    return relations_df.join(counts_df, "name").drop("name")
