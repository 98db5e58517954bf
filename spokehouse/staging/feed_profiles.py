"""Data profiles of the feeds, aggregated across all snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    expr,
    from_json,
    inline_outer,
    lit,
    map_entries,
    posexplode_outer,
    regexp_replace,
    sort_array,
    try_element_at,
)

from spokehouse.session import union_all
from spokehouse.sources.datasets import FEEDS, INFORMATION, Feed, Sources
from spokehouse.staging.feeds import elements

# Once string values are blanked, a JSON value's first character identifies its type; unlisted characters mean a number.
_JSON_TYPES = {
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
    "n": "null",
}
_KEY_OR_STRING = r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+"'


def aggregate_rental_methods(documents_df: DataFrame) -> DataFrame:
    """Return the distinct rental methods, listing count and method entry count for each raw `short_name`.

    Identical method arrays are pre-aggregated, so only a few rows per station are exploded.
    """
    listings_df = elements(documents_df, INFORMATION, "short_name", "rental_methods")
    counts_df = (
        listings_df.filter("short_name IS NOT NULL")
        .groupBy("short_name", "rental_methods")
        .count()
    )
    methods_df = counts_df.select(
        "short_name",
        "count",
        posexplode_outer("rental_methods").alias("place", "method"),
    )
    return methods_df.groupBy("short_name").agg(
        expr("sum(IF(place > 0, 0, count)) AS n_listings"),
        expr("sum(IF(method IS NULL, 0, count)) AS n_entries"),
        sort_array(collect_set("method")).alias("rental_methods"),
    )


def profile_schema_drift(sources: Sources) -> DataFrame:
    """Return the element count and the first and last snapshot timestamps per feed, field and JSON type."""
    return union_all(_count_field_types(sources(feed.table), feed) for feed in FEEDS)


def _count_field_types(documents_df: DataFrame, feed: Feed) -> DataFrame:
    masked_json = regexp_replace("doc", _KEY_OR_STRING, "$1$2$2")
    json_elements = from_json(masked_json, f"data struct<{feed.array}: array<string>>")[
        "data"
    ][feed.array]
    objects_df = documents_df.select("ts", explode(json_elements).alias("text")).filter(
        col("text").startswith("{")
    )
    entries_df = objects_df.select(
        "ts", map_entries(from_json("text", "map<string, string>")).alias("entries")
    )
    # Deduplicate JSON keys by keeping the last value, consistent with staging.
    dedup_sql = "filter(entries, (entry, at) -> !array_contains(slice(entries.key, at + 2, size(entries)), entry.key))"
    unique_entries = expr(
        f"IF(size(array_distinct(entries.key)) = size(entries), entries, {dedup_sql})"
    )
    fields_df = entries_df.select(
        "ts", inline_outer(unique_entries).alias("field", "value")
    ).filter("field IS NOT NULL")
    type_map = create_map(*(lit(item) for pair in _JSON_TYPES.items() for item in pair))
    json_type = coalesce(
        try_element_at(type_map, expr("left(coalesce(value, 'null'), 1)")),
        lit("number"),
    )
    return fields_df.groupBy(
        lit(feed.name).alias("feed"), "field", json_type.alias("json_type")
    ).agg(
        count("*").alias("n_elements"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
