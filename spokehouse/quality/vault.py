"""Data Vault audits: referential integrity and trip count reconciliation across layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from spokehouse.functions.keys import hash_key
from spokehouse.operators.merge import anti_join_stored
from spokehouse.operators.vault import Satellite, VaultModel
from spokehouse.session import union_all
from spokehouse.sources.scratch import prepare_lookup_table
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.feeds import N_COPIES
from spokehouse.staging.trips import is_before_cutoff
from spokehouse.vault import models

_HUB_SATELLITES = (
    (models.HUB_TRIP, models.SAT_TRIP),
    (models.HUB_STATION, models.SAT_STATION),
    (models.HUB_REGION, models.SAT_REGION),
)

# (child table, foreign key column, parent table). Each foreign key references the parent's hash key.
_RELATIONS: tuple[tuple[VaultModel, str, VaultModel], ...] = (
    (models.LINK_TRIP_START, models.TRIP_KEY, models.HUB_TRIP),
    (models.LINK_TRIP_START, "h_start_station_hashkey", models.HUB_STATION),
    (models.LINK_TRIP_END, models.TRIP_KEY, models.HUB_TRIP),
    (models.LINK_TRIP_END, "h_end_station_hashkey", models.HUB_STATION),
    (models.LINK_STATION_REGION, models.STATION_KEY, models.HUB_STATION),
    (models.LINK_STATION_REGION, models.REGION_KEY, models.HUB_REGION),
    *((satellite, hub.hash_key, hub) for hub, satellite in _HUB_SATELLITES),
    *((hub, hub.hash_key, satellite) for hub, satellite in _HUB_SATELLITES),
)


def check_vault_integrity(warehouse: Warehouse) -> DataFrame:
    """Count child rows, null keys and orphan keys for each child-parent relation.

    Trip keys use a bucketed join. Other keys are pre-aggregated to one row each to avoid skew from busy stations.
    """
    tables = {model.name: warehouse.read(model.name) for model in models.CORE_MODELS}

    def check_relation(child: VaultModel, column: str, parent: VaultModel) -> DataFrame:
        child_keys = tables[child.name].select(col(column).alias("key"))
        key_counts = (
            child_keys.withColumn("count", lit(1))
            if column == child.bucket_by
            else child_keys.groupBy("key").count()
        )
        parent_keys = tables[parent.name].select(col(parent.hash_key).alias("key"))
        unmatched = anti_join_stored(
            parent_keys, key_counts, ["key"], nulls_match=False
        ).withColumnRenamed("count", "n_unmatched")
        return union_all([key_counts.select("count"), unmatched]).selectExpr(
            f"'{child.name}' AS child",
            f"'{parent.name}' AS parent",
            "coalesce(sum(count), 0) AS n_rows",
            "coalesce(sum(n_unmatched) FILTER (WHERE key IS NULL), 0) AS n_null_keys",
            "coalesce(sum(n_unmatched) FILTER (WHERE key IS NOT NULL), 0) AS n_orphans",
        )

    return union_all(check_relation(*relation) for relation in _RELATIONS)


def find_missing_versions(
    satellite: Satellite, stored_versions: DataFrame, feed_versions: DataFrame
) -> DataFrame:
    """Find versions in a pre-aggregated feed that the satellite lacks for their key, with first and last seen times.

    A satellite that deduplicates on hashdiff alone skips a version already stored under another key.
    """
    keyed = feed_versions.withColumn(
        satellite.hash_key, hash_key(satellite.column)
    ).dropna(subset=satellite.hash_key)
    join_keys = [satellite.hash_key, *satellite.attributes]
    versions = keyed.groupBy(*join_keys).agg(
        F.min("ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum(N_COPIES).alias("n_listings"),
    )
    return anti_join_stored(stored_versions, versions, join_keys)


def reconcile_layers(
    raw_trips: DataFrame, station_dimension: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Reconcile trip counts per source file across the raw, staging, link and fact tables.

    A trip fans out to one fact row per pair of start and end station dimension rows, so the row count can be
    computed without building the fact table.
    """
    version_counts = prepare_lookup_table(
        station_dimension.groupBy(models.STATION_KEY).count()
    )
    trips = raw_trips.withColumn("is_staged", is_before_cutoff(cutoff))
    for side in ("start", "end"):
        side_counts = version_counts.toDF(f"{side}_key", f"n_{side}_versions")
        trips = trips.withColumn(f"{side}_key", hash_key(f"{side}_station_id")).join(
            side_counts, f"{side}_key", "left"
        )
    n_fact_rows = expr(
        "IF(is_staged, coalesce(n_start_versions, 1) * coalesce(n_end_versions, 1), 0)"
    )
    by_file = (
        trips.withColumn("n_fact_rows", n_fact_rows)
        .fillna({"source_file": ""})
        .groupBy("source_file")
    )
    return by_file.agg(
        expr("count(*) AS n_raw"),
        expr("count_if(is_staged IS NULL) AS n_no_start"),
        expr("count_if(NOT is_staged) AS n_after_cutoff"),
        expr("count_if(is_staged) AS n_staged"),
        expr("count_if(is_staged AND start_station_id IS NOT NULL) AS n_start_links"),
        expr("count_if(is_staged AND end_station_id IS NOT NULL) AS n_end_links"),
        expr("sum(n_fact_rows) AS n_fact_rows"),
        expr("count_if(n_fact_rows > 1) AS n_multiplied"),
    )
