"""Data quality reports for a dataset folder."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.times import utc_datetime
from spokehouse.marts.dimensions import STATION_INPUTS, rebuild_station_dimension
from spokehouse.quality import column_tests, keys, sources, vault
from spokehouse.sources.datasets import INFORMATION, TRIPS, dataset, read_source
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.models import STAGING_MODELS, STG_INFORMATION, Staging
from spokehouse.staging.trips import QUERY_CUTOFF
from spokehouse.vault.loading import with_load_dts, build_temporary_vault
from spokehouse.vault.models import CORE_MODELS, SAT_STATION


def dq_staging_tests(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Report the result of each not-null, unique and relationship test on the staging models."""
    return column_tests.run_tests(_load_tested_models(spark, folder, cutoff))


def dq_staging_failures(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Report the values that fail staging tests, for troubleshooting."""
    return column_tests.find_failing_values(_load_tested_models(spark, folder, cutoff))


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report keys duplicated within a single feed snapshot.

    Unlike the uniqueness tests, this ignores expected repeats across snapshots.
    """
    return keys.find_duplicate_keys(dataset(spark, folder))


def dq_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report station and region keys that are referenced but never defined.

    These identify trips with no station details and status reports dropped in staging.
    """
    return keys.find_orphan_keys(dataset(spark, folder))


def dq_key_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Report station keys with multiple formatting variants.

    The variants share a hash key but would not match in a join on the raw IDs.
    """
    source = dataset(spark, folder)
    return keys.find_key_variants(source(TRIPS), source(INFORMATION.table))


def dq_source_freshness(
    spark: SparkSession, folder: str, checked_at: datetime = utc_datetime(2024, 1, 8)
) -> DataFrame:
    """Report the age and longest gap of each raw source.

    A source is fresh if its latest row is at most 36 hours old. The longest gap reveals past outages.
    """
    return sources.check_freshness(dataset(spark, folder), checked_at)


def dq_trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly row, null and distinct counts for each trip column.

    A sharp month-over-month change usually indicates schema drift in the source files.
    """
    return sources.profile_by_month(read_source(spark, folder, TRIPS))


def dq_trip_derivations(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per source file whose stored ID or duration differs from the recomputed value."""
    return sources.find_derivation_mismatches(read_source(spark, folder, TRIPS))


def dq_trip_station_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per station whose station name or location matches none of its feed records.

    A high count suggests that a code was reused for another station. The location tolerance is 500 metres.
    """
    source = dataset(spark, folder)
    return sources.find_station_mismatches(source(TRIPS), source(INFORMATION.table))


def dq_vault_integrity(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Report null and orphan keys across the stored hubs, links and satellites."""
    return vault.check_vault_integrity(
        build_temporary_vault(spark, folder, CORE_MODELS, cutoff)
    )


def dq_unstored_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Report station versions that appear in the feed but are missing from the satellite."""
    warehouse = Warehouse.temporary(spark)
    staging = Staging(dataset(spark, folder))
    feed_versions = staging.sharing_information(
        SAT_STATION.inputs
    ).condensed_information
    SAT_STATION.load(warehouse, with_load_dts(feed_versions))
    return vault.find_missing_versions(
        SAT_STATION, warehouse.read(SAT_STATION.name), feed_versions
    )


def dq_layer_reconciliation(
    spark: SparkSession, folder: str, cutoff: date | None = QUERY_CUTOFF
) -> DataFrame:
    """Reconcile trip counts per source file from the raw layer to the fact table.

    This explains why fact and raw row counts differ: the cutoff drops trips, and dimension history adds rows.
    """
    stations = rebuild_station_dimension(
        build_temporary_vault(spark, folder, STATION_INPUTS)
    )
    return vault.reconcile_layers(read_source(spark, folder, TRIPS), stations, cutoff)


def _load_tested_models(
    spark: SparkSession, folder: str, cutoff: date | None
) -> dict[str, DataFrame]:
    columns = {
        model: column_tests.get_tested_columns(model) for model in STAGING_MODELS
    }
    staging = Staging(dataset(spark, folder), cutoff).sharing_information(
        columns[STG_INFORMATION]
    )
    return {
        model: staging.shared_rows(model, columns[model]) for model in STAGING_MODELS
    }
