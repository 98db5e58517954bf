"""Flatten feed documents into one typed row per array element and snapshot.

Feeds may quote numbers or encode booleans as digits, so scalar fields are read as strings and cast afterwards.
Callers specify the columns they need, and the parser skips the rest of each document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
)

from spokehouse.functions.keys import normalize_key
from spokehouse.functions.parsing import (
    blank_to_null,
    epoch_to_time,
    to_count,
    to_double,
    to_flag,
)
from spokehouse.functions.sql_text import quote_literal, build_select_sql
from spokehouse.operators.merge import latest_per_key
from spokehouse.sources.datasets import INFORMATION, REGIONS, STATUS, Feed
from spokehouse.sources.scratch import prepare_lookup_table


class _Field(NamedTuple):
    """A staged column's conversion function, plus its JSON field name if that differs from the column name."""

    convert: Callable[[str], Column] = col
    json_name: str | None = None


# Fields with complex types; all others are read as strings.
_NESTED_TYPES = {
    "rental_methods": "array<string>",
    "rental_uris": "struct<android: string, ios: string>",
}

# The staged columns of each feed, in output order.
_INFORMATION_COLUMNS = {
    "station_id": _Field(),
    "name": _Field(),
    "short_name": _Field(blank_to_null),
    "lat": _Field(to_double),
    "lon": _Field(to_double),
    "region_id": _Field(blank_to_null),
    "capacity": _Field(to_count),
    "station_type": _Field(blank_to_null),
    "has_kiosk": _Field(to_flag),
    "eightd_has_key_dispenser": _Field(to_flag),
    "electric_bike_surcharge_waiver": _Field(to_flag),
    "rental_methods": _Field(lambda methods: coalesce(methods, array())),
    "rental_uri_android": _Field(lambda uris: col(f"{uris}.android"), "rental_uris"),
    "rental_uri_ios": _Field(lambda uris: col(f"{uris}.ios"), "rental_uris"),
}
_STATUS_COLUMNS = {
    "station_id": _Field(),
    "num_bikes_available": _Field(to_count),
    "num_bikes_disabled": _Field(to_count),
    "num_docks_available": _Field(to_count),
    "num_docks_disabled": _Field(to_count),
    "is_installed": _Field(to_flag),
    "is_renting": _Field(to_flag),
    "is_returning": _Field(to_flag),
    "last_reported": _Field(epoch_to_time),
    "eightd_has_available_keys": _Field(to_flag),
}
_REGION_COLUMNS = {"region_id": _Field(), "region_name": _Field(json_name="name")}

# These may arrive as unquoted numbers with a fraction or exponent, which parsers reformat (ID 6140.10 becomes 6140.1).
_TEXT_FIELDS = ("station_id", "name", "short_name", "region_id", "station_type")
_FRACTIONAL_VALUE = r"\s*+:\s*+(-?\d++[.eE][\d.eE+-]*+)"

# Matches fast-parser output that may have been reformatted: a decimal, a double overflow, or a nested value.
_MAYBE_REFORMATTED = r'^(?:-?\d++\.|["\[{])'

# Short names look like decimals even when quoted, so reformatting can't be detected from the parsed value.
_DECIMAL_CODE = "short_name"

STATUS_ATTRIBUTES = tuple(_STATUS_COLUMNS)
N_COPIES = "n_copies"


def element_array(feed: Feed, *fields: str) -> Column:
    """Parse the feed's array from `doc`, preserving the raw text of `fields`. Non-object elements become null."""
    return expr(_element_array_sql(feed, fields))


def elements(documents: DataFrame, feed: Feed, *fields: str) -> DataFrame:
    """Explode the feed's array into one row per object, with `ts` and the raw text of `fields`."""
    exploded = documents.select(
        "ts", explode(element_array(feed, *fields)).alias("element")
    )
    return exploded.filter("element IS NOT NULL").select("ts", "element.*")


def element_count(feed: Feed) -> Column:
    """Return the length of the feed's array in `doc`, or 0 if it is missing."""
    return coalesce(array_size(element_array(feed, "name")), lit(0)).cast("bigint")


def station_information(documents: DataFrame, *columns: str) -> DataFrame:
    """Return typed rows for stations with a `short_name` field. An empty value becomes null, but the row is kept."""
    return _select_typed_columns(
        documents, INFORMATION, _INFORMATION_COLUMNS, columns, required="short_name"
    )


def station_listings(documents: DataFrame, *columns: str) -> DataFrame:
    """Return `station_code`, `ts` and the requested columns for stations that can be joined to trips."""
    stations = station_information(documents, "short_name", *columns).filter(
        "short_name IS NOT NULL"
    )
    return stations.select(
        normalize_key("short_name").alias("station_code"), "ts", *columns
    )


def system_regions(documents: DataFrame) -> DataFrame:
    """Return all regions with their raw values, including those without an ID."""
    return _select_typed_columns(documents, REGIONS, _REGION_COLUMNS, ())


def status_reports(documents: DataFrame, *columns: str) -> DataFrame:
    """Return status rows that have a `station_id`, including IDs missing from the information feed."""
    return _select_typed_columns(
        documents, STATUS, _STATUS_COLUMNS, columns, required="station_id"
    )


def get_latest_short_names(information: DataFrame) -> DataFrame:
    """Return the latest non-null `short_name` and its `ts` for each `station_id` in the staged information rows."""
    stations = information.filter("station_id IS NOT NULL AND short_name IS NOT NULL")
    return latest_per_key(stations, "station_id", ["short_name"])


def build_short_name_lookup(information: DataFrame) -> DataFrame:
    """Build a lookup table from the feeds' `station_id` to its latest `short_name`."""
    return prepare_lookup_table(get_latest_short_names(information).drop("ts"))


def station_status(documents: DataFrame, names: DataFrame, *columns: str) -> DataFrame:
    """Join status reports to the `names` lookup to add the `short_name` used by trips, dropping unmatched stations."""
    selected_columns = [
        name
        for name in STATUS_ATTRIBUTES
        if not columns or name in ("station_id", *columns)
    ]
    return (
        status_reports(documents, *selected_columns)
        .join(names, "station_id")
        .select("ts", "short_name", *selected_columns)
    )


def get_status_by_station_code(
    status_documents: DataFrame, information_documents: DataFrame, *columns: str
) -> DataFrame:
    """Return status reports keyed by `station_code`, the join key for trips."""
    name_lookup = build_short_name_lookup(
        station_information(information_documents, "station_id", "short_name")
    )
    reports = station_status(status_documents, name_lookup, *columns)
    return reports.select(
        normalize_key("short_name").alias("station_code"), "ts", *columns
    )


def deduplicate_feed_rows(staged_df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except `ts`, keeping the earliest `ts` and adding `last_ts` and a row count."""
    return staged_df.groupBy(*staged_df.drop("ts").columns).agg(
        F.min("ts").alias("ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias(N_COPIES),
    )


def get_bike_readings(reports: DataFrame, station_column: str) -> DataFrame:
    """Return one non-null `bikes` count per station and `ts`, taking the minimum among duplicates."""
    min_counts = reports.groupBy(station_column, "ts").agg(
        F.min("num_bikes_available").alias("bikes")
    )
    return min_counts.filter("bikes IS NOT NULL")


def readings_by_feed_id(status_documents: DataFrame) -> DataFrame:
    """Return the `bikes` count per `station_id` and `ts`."""
    return get_bike_readings(
        status_reports(status_documents, "station_id", "num_bikes_available"),
        "station_id",
    )


def get_readings_by_station_code(
    status_documents: DataFrame, information_documents: DataFrame
) -> DataFrame:
    """Return the `bikes` count per `station_code` and `ts`."""
    reports = get_status_by_station_code(
        status_documents, information_documents, "num_bikes_available"
    )
    return get_bike_readings(reports, "station_code")


def station_information_sql(spark: SparkSession, documents: str) -> str:
    """`station_information` as SQL over a named table."""
    return _select_typed_columns_sql(
        spark, documents, INFORMATION, _INFORMATION_COLUMNS, "short_name"
    )


def system_regions_sql(spark: SparkSession, documents: str) -> str:
    """Build the SQL equivalent of `system_regions` for the given table."""
    return _select_typed_columns_sql(spark, documents, REGIONS, _REGION_COLUMNS)


def station_status_sql(
    spark: SparkSession, documents: str, information_documents: str
) -> str:
    """Build the SQL equivalent of `station_status` for the given status and information tables."""
    stations_sql = _elements_sql(
        information_documents, INFORMATION, ["station_id", "short_name"]
    )
    return f"""
        SELECT ts, short_name, {", ".join(STATUS_ATTRIBUTES)}
        FROM ({_select_typed_columns_sql(spark, documents, STATUS, _STATUS_COLUMNS, "station_id")})
        JOIN (
            SELECT station_id, max(struct(ts, short_name)).short_name AS short_name
            FROM ({stations_sql}) WHERE short_name != '' GROUP BY station_id
        ) USING (station_id)"""


def _element_array_sql(feed: Feed, fields: Sequence[str]) -> str:
    """Build SQL to parse the array. Quoting numbers costs more than parsing, so skip it if nothing was reformatted."""
    parse_exprs = _parse_variants_sql(feed, fields, _quote_numbers_sql(fields))
    if text_fields := [
        f"parsed.{name}"
        for name in _TEXT_FIELDS
        if name in fields and name != _DECIMAL_CODE
    ]:
        fast_parse, _ = _parse_variants_sql(
            feed,
            fields,
            _quote_numbers_sql([name for name in fields if name == _DECIMAL_CODE]),
        )
        maybe_reformatted = f"exists(concat({', '.join(text_fields)}), text -> text RLIKE {quote_literal(_MAYBE_REFORMATTED)})"
        parse_exprs = (
            f"get(filter(array({fast_parse}), parsed -> {maybe_reformatted} IS NOT TRUE), 0)",
            *parse_exprs,
        )
    return f"coalesce({', '.join(parse_exprs)})"


def _parse_variants_sql(
    feed: Feed, fields: Sequence[str], doc_expr: str
) -> tuple[str, str]:
    """Return SQL for a fast array parse, which is null if any element is a non-object, and a slower fallback."""
    struct_fields = ", ".join(
        f"{name}: {_NESTED_TYPES.get(name, 'string')}" for name in dict.fromkeys(fields)
    )
    array_type = f"array<struct<{struct_fields}>>"
    fast_parse = f"from_json({doc_expr}, 'data struct<{feed.array}: {array_type}>').data.{feed.array}"
    return (
        fast_parse,
        f"try_variant_get(try_parse_json({doc_expr}), '$.data.{feed.array}', '{array_type}')",
    )


def _quote_numbers_sql(fields: Sequence[str]) -> str:
    """Build SQL to quote floats in text fields. One regex per field is faster, as it can skip ahead by key length."""
    doc_expr = "doc"
    for key in (f'"{name}"' for name in _TEXT_FIELDS if name in fields):
        doc_expr = f"""regexp_replace({doc_expr}, {quote_literal(key + _FRACTIONAL_VALUE)}, '{key}:"$1"')"""
    return doc_expr


def _elements_sql(documents: str, feed: Feed, fields: Sequence[str]) -> str:
    """Build the SQL equivalent of `elements` for the given table."""
    exploded_sql = f"SELECT ts, explode({_element_array_sql(feed, fields)}) AS element FROM {documents}"
    return f"SELECT ts, element.* FROM ({exploded_sql}) WHERE element IS NOT NULL"


def _keyed_elements_sql(
    documents: str, feed: Feed, fields: Sequence[str], key: str
) -> str:
    """Build SQL that selects the elements with a non-null `key` field.

    A view can't know which columns its consumers need, so rows are generated from a separate parse of the key alone.
    Spark can then prune the full parse from queries that read none of the other fields.
    """
    field_exprs = {name: f"element.{name}" for name in fields}
    if key == _DECIMAL_CODE:
        keys_expr = f"coalesce({', '.join(_parse_variants_sql(feed, [key], 'doc'))})"
    else:
        keys_expr, field_exprs[key] = _element_array_sql(feed, [key]), f"keyed.{key}"
    arrays_sql = f"SELECT ts, {keys_expr} AS all_keys, {_element_array_sql(feed, fields)} AS elements FROM {documents}"
    # Use an outer explode; otherwise Spark adds an empty-array filter that parses each document again.
    exploded_sql = f"SELECT ts, elements, posexplode_outer(all_keys) AS (place, keyed) FROM ({arrays_sql})"
    paired_sql = f"SELECT ts, keyed, try_element_at(elements, place + 1) AS element FROM ({exploded_sql})"
    return f"SELECT ts, {', '.join(field_exprs.values())} FROM ({paired_sql}) WHERE keyed.{key} IS NOT NULL"


def _select_typed_columns_sql(
    spark: SparkSession,
    documents: str,
    feed: Feed,
    known: Mapping[str, _Field],
    required: str | None = None,
) -> str:
    source_fields = {
        column: field.json_name or column for column, field in known.items()
    }
    parse_args = documents, feed, list(source_fields.values())
    raw_sql = (
        _keyed_elements_sql(*parse_args, required)
        if required
        else _elements_sql(*parse_args)
    )
    typed_columns = (
        known[column].convert(source).alias(column)
        for column, source in source_fields.items()
    )
    return build_select_sql(spark, raw_sql, "ts", *typed_columns)


def _select_typed_columns(
    documents: DataFrame,
    feed: Feed,
    known: Mapping[str, _Field],
    columns: Sequence[str],
    required: str | None = None,
) -> DataFrame:
    source_fields = {
        column: known[column].json_name or column for column in columns or known
    }
    if required:
        raw_df = elements(documents, feed, required, *source_fields.values()).filter(
            f"{required} IS NOT NULL"
        )
    else:
        raw_df = elements(documents, feed, *source_fields.values())
    return raw_df.select(
        "ts",
        *(
            known[column].convert(source).alias(column)
            for column, source in source_fields.items()
        ),
    )
