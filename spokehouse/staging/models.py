"""Registry and builders for the four staging models."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros

from spokehouse.session import run_concurrently
from spokehouse.sources.datasets import (
    FEEDS,
    INFORMATION,
    REGIONS,
    STATUS,
    TRIPS,
    Sources,
    override_sources,
)
from spokehouse.sources.scratch import checkpoint, materialize
from spokehouse.staging import feeds
from spokehouse.staging.trips import stage_trips, stage_trips_sql

STG_TRIPS = "stg_trips"
STG_INFORMATION = "stg_station_information"
STG_STATUS = "stg_station_status"
STG_REGIONS = "stg_system_regions"

# Maps each staging model to its raw source.
STAGING_MODELS = {
    STG_TRIPS: TRIPS,
    STG_INFORMATION: INFORMATION.table,
    STG_STATUS: STATUS.table,
    STG_REGIONS: REGIONS.table,
}

_NAME_COLUMNS = ("station_id", "short_name")


@dataclass(frozen=True)
class Staging:
    """Builds the staging models from a set of raw sources.

    If the sources contain only recent information snapshots, `known_names` supplies the `station_id`, `short_name`
    and latest `ts` from the full history.
    """

    sources: Sources
    cutoff: date | None = None
    known_names: DataFrame | None = None
    condensed_information: DataFrame | None = None

    def rows(self, model: str, columns: Iterable[str] = ()) -> DataFrame:
        """Return a model's rows. If `columns` is given, other columns may be pruned to reduce parsing."""
        raw_df = self.sources(STAGING_MODELS[model])
        if model == STG_TRIPS:
            return stage_trips(raw_df, self.cutoff)
        if model == STG_INFORMATION:
            return feeds.station_information(raw_df, *columns)
        if model == STG_STATUS:
            return feeds.station_status(raw_df, self._short_names, *columns)
        return feeds.system_regions(raw_df)

    def sharing_information(self, columns: Iterable[str] = ()) -> Staging:
        """Return a copy with the information feed's keys and `columns` materialized for reuse by tests and loads."""
        information = self.rows(STG_INFORMATION, (*_NAME_COLUMNS, *columns))
        return replace(
            self,
            condensed_information=materialize(feeds.deduplicate_feed_rows(information)),
        )

    def shared_rows(self, model: str, columns: Iterable[str] = ()) -> DataFrame:
        """Like `rows`, but reuse the deduplicated information feed if it has been materialized."""
        if model == STG_INFORMATION and self.condensed_information is not None:
            return self.condensed_information
        return self.rows(model, columns)

    @cached_property
    def _short_names(self) -> DataFrame:
        if self.known_names is not None:
            return feeds.build_short_name_lookup(self.known_names)
        if self.condensed_information is None:
            return feeds.build_short_name_lookup(
                self.rows(STG_INFORMATION, _NAME_COLUMNS)
            )
        return feeds.build_short_name_lookup(
            self.condensed_information.withColumn("ts", col("last_ts"))
        )


def staging_sql(
    spark: SparkSession,
    model: str,
    resolve_name: Callable[[str], str],
    cutoff: date | None = None,
) -> str:
    """Build the SQL for a model's persistent view. `resolve_name` maps a raw table or model to its catalog name."""
    raw_table = resolve_name(STAGING_MODELS[model])
    if model == STG_TRIPS:
        return stage_trips_sql(spark, raw_table, cutoff)
    if model == STG_INFORMATION:
        return feeds.station_information_sql(spark, raw_table)
    if model == STG_STATUS:
        return feeds.station_status_sql(
            spark, raw_table, resolve_name(INFORMATION.table)
        )
    return feeds.system_regions_sql(spark, raw_table)


def get_latest_snapshots(sources: Sources) -> Sources:
    """Return the sources with each feed limited to its latest document, breaking ties by `doc` descending.

    The uniqueness tests hold only within a single snapshot, so they need this input.
    """

    def get_latest_document(documents: DataFrame) -> DataFrame:
        # Filter on a literal timestamp so predicate pushdown can skip the text of all other snapshots.
        latest_micros = documents.agg(F.max(unix_micros("ts"))).first()[0]
        candidates = documents.filter(
            col("ts") == timestamp_micros(lit(latest_micros).cast("long"))
        )
        return checkpoint(candidates.orderBy(desc("doc")).limit(1))

    table_names = [feed.table for feed in FEEDS]
    snapshots = run_concurrently(
        sources(TRIPS).sparkSession,
        [partial(get_latest_document, sources(name)) for name in table_names],
    )
    return override_sources(sources, dict(zip(table_names, snapshots)))
