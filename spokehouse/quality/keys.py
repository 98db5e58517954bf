"""Audit station and region keys in trips and feeds for duplicates, orphans and formatting variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    inline_outer,
    lit,
    md5,
    when,
)

from spokehouse.functions.keys import hash_key, normalize_key
from spokehouse.session import union_all
from spokehouse.sources.datasets import (
    INFORMATION,
    REGIONS,
    STATUS,
    TRIPS,
    Feed,
    Sources,
)
from spokehouse.staging.feeds import element_array, elements

# Fields that should be unique within a snapshot.
_FEED_KEYS = {
    INFORMATION: ("station_id", "short_name"),
    STATUS: ("station_id",),
    REGIONS: ("region_id",),
}

# Maps each relation to its foreign key and referenced key, both as (source, field).
_RELATIONS = {
    "trip_start": ((TRIPS, "start_station_id"), (INFORMATION, "short_name")),
    "trip_end": ((TRIPS, "end_station_id"), (INFORMATION, "short_name")),
    "station_region": ((INFORMATION, "region_id"), (REGIONS, "region_id")),
    "status_station": ((STATUS, "station_id"), (INFORMATION, "station_id")),
}


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Find keys duplicated within a snapshot. A document that was loaded twice counts once."""
    return union_all(
        _find_feed_duplicates(sources(feed.table), feed, fields)
        for feed, fields in _FEED_KEYS.items()
    )


def find_orphan_keys(sources: Sources) -> DataFrame:
    """Find foreign keys in trips or feeds that no snapshot defines, with their row counts.

    References and definitions for all relations are counted in one aggregation, so each source is read once.
    """
    occurrences = union_all(
        _extract_key_occurrences(sources, source) for source in (TRIPS, *_FEED_KEYS)
    )
    # Feed station IDs are opaque, so compare them without normalization.
    key = when(col("relation") == "status_station", col("spelling")).otherwise(
        normalize_key("spelling")
    )
    counts = occurrences.groupBy("relation", key.alias("key_value"))
    counts = counts.agg(
        count("*").alias("n_rows"), bool_or("is_definition").alias("is_defined")
    )
    return counts.filter("key_value != '' AND NOT is_defined").drop("is_defined")


def find_key_variants(trips: DataFrame, information_documents: DataFrame) -> DataFrame:
    """Find distinct raw keys that map to the same station hash key, with their usage counts."""
    trip_keys = trips.selectExpr(
        "explode(array(start_station_id, end_station_id)) AS spelling",
        "true AS in_trip",
    )
    feed_keys = elements(information_documents, INFORMATION, "short_name").filter(
        "short_name != ''"
    )
    key_usage = (
        trip_keys.dropna()
        .union(feed_keys.selectExpr("short_name", "false"))
        .groupBy("spelling")
    )
    key_usage = key_usage.agg(
        hash_key("spelling").alias("h_station_hashkey"),
        expr("count_if(in_trip) AS n_trip_uses"),
        expr("count_if(NOT in_trip) AS n_feed_uses"),
    )
    n_variants = count("*").over(Window.partitionBy("h_station_hashkey"))
    return key_usage.withColumn("n_spellings", n_variants).filter("n_spellings > 1")


def _extract_key_occurrences(sources: Sources, source: Feed | str) -> DataFrame:
    """Return the raw key (`spelling`) for each source row and each `relation` in which it references or defines a key."""
    roles = [
        (relation, field, is_definition)
        for relation, endpoints in _RELATIONS.items()
        for (endpoint_source, field), is_definition in zip(endpoints, (False, True))
        if endpoint_source == source
    ]
    fields = [field for _, field, _ in roles]
    df = (
        sources(TRIPS)
        if source == TRIPS
        else elements(sources(source.table), source, *fields)
    )
    stack_args = ", ".join(
        f"'{relation}', {field}, {is_definition}"
        for relation, field, is_definition in roles
    )
    return df.selectExpr(
        f"stack({len(roles)}, {stack_args}) AS (relation, spelling, is_definition)"
    )


def _find_feed_duplicates(
    documents: DataFrame, feed: Feed, fields: tuple[str, ...]
) -> DataFrame:
    # Deduplicate by document hash to shuffle only the keys, not the full document.
    deduplicated = documents.select(
        "ts", md5("doc"), element_array(feed, *fields).alias("elements")
    ).distinct()
    # Use inline_outer: with inline, Spark would infer a filter, push it down and parse each document again.
    keys = deduplicated.select("ts", inline_outer("elements")).unpivot(
        "ts", fields, "field", "key_value"
    )
    counts = (
        keys.filter("key_value != ''")
        .groupBy("field", "ts", "key_value")
        .agg(count("*").alias("n_elements"))
    )
    return counts.filter("n_elements > 1").select(lit(feed.name).alias("feed"), "*")
