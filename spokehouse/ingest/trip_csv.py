"""Parse trip CSV lines with varying headers into a common typed schema, and report data quality issues.

`lines` has the columns `file_path`, `line_no` (1-based; line 1 is the header) and `line_text`. Each header is
resolved to a row of field indexes and joined to its file's lines, so one query plan handles any number of layouts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    lower,
    regexp_replace,
    sort_array,
    substring_index,
    transform,
    when,
)

from spokehouse.functions.parsing import csv_fields, to_double, to_time
from spokehouse.functions.times import whole_seconds_between
from spokehouse.sources.landing import TRIPS_FOLDER, is_trip_file
from spokehouse.sources.scratch import prepare_lookup_table

# Maps each trip column to its header name in legacy files.
LEGACY_HEADERS = {
    "started_at": "starttime",
    "ended_at": "stoptime",
    "start_station_id": "start station id",
    "start_station_name": "start station name",
    "end_station_id": "end station id",
    "end_station_name": "end station name",
    "start_lat": "start station latitude",
    "start_lng": "start station longitude",
    "end_lat": "end station latitude",
    "end_lng": "end station longitude",
    "member_casual": "usertype",
    "rideable_type": "bikeid",
}

# Maps legacy rider types to their current values.
LEGACY_RIDER_TYPES = {"subscriber": "member", "customer": "casual"}

QUARANTINE_TABLE = "trip_quarantine"
TRIP_COLUMNS = (*LEGACY_HEADERS, "duration_seconds", "source_file")
LINE_ORDER_COLUMNS = ("file_path", "line_no")

_TIMESTAMP_COLUMNS = ("started_at", "ended_at")
_COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse each line after the header into a typed trip record with its `file_path` and `line_no`.

    Parsing is permissive: missing or unparseable values become null, and only empty and malformed lines are dropped.
    IDs remain strings because '6140.10' and '6140.1' are different stations.
    """
    parsed = parse_lines(lines.filter("line_no > 1"), _get_header_lines(lines))
    # Filter with explode: a regular predicate would be pushed down and split each line a second time.
    trips = parsed.withColumn("kept", explode(when(col("is_trip"), array("is_trip"))))
    return trips.select(*TRIP_COLUMNS, *LINE_ORDER_COLUMNS)


def parse_lines(lines: DataFrame, header_lines: DataFrame) -> DataFrame:
    """Replace `line_text` with the trip columns and an `is_trip` flag that is false for empty or malformed lines."""
    typed = (
        _texts(lines, header_lines)
        .withColumns(_build_typed_columns())
        .replace(LEGACY_RIDER_TYPES, subset="member_casual")
    )
    return typed.select(
        *lines.drop("line_text").columns,
        *LEGACY_HEADERS,
        when(col("has_both_times"), whole_seconds_between(*_TIMESTAMP_COLUMNS)).alias(
            "duration_seconds"
        ),
        substring_index("file_path", "/", -1).alias("source_file"),
        expr("line_text != '' AND NOT is_malformed AS is_trip"),
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return lines that `parse_trip_lines` drops, partly nulls or accepts with suspect values, one row per reason."""

    def any_unparseable(names: tuple[str, ...]) -> Column:
        return reduce(
            or_, (_has_value(name) & isnull(f"{name}_value") for name in names)
        )

    violations = array(
        when(col("n_fields") < col("n_headers"), "short"),
        when(any_unparseable(_TIMESTAMP_COLUMNS), "bad_time"),
        when(any_unparseable(_COORDINATE_COLUMNS), "bad_coordinate"),
        when(col("ended_at_value") < col("started_at_value"), "ends_before_start"),
    )
    reasons = when(col("is_malformed"), lit(["malformed"])).otherwise(violations)
    raw_fields = _texts(
        lines.filter("line_no > 1 AND line_text != ''"), _get_header_lines(lines)
    )
    parsed = raw_fields.withColumns(
        {f"{name}_value": value for name, value in _build_typed_columns().items()}
    )
    return parsed.select(
        *LINE_ORDER_COLUMNS, explode(reasons).alias("reason"), "line_text"
    ).filter("reason IS NOT NULL")


def audit_headers(lines: DataFrame, trips_folder: str = TRIPS_FOLDER) -> DataFrame:
    """Report whether the loader accepts each file, along with its missing, aliased and ignored columns."""
    line_counts = lines.groupBy("file_path").agg(
        expr("count_if(line_no > 1 AND line_text != '') AS n_lines")
    )
    files = line_counts.join(
        _parse_headers(lines.filter("line_no = 1")), "file_path", "left"
    )
    unmatched = array_except(lit(sorted(LEGACY_HEADERS)), "headers")
    with_alias = array(
        *(
            when(array_contains("headers", legacy), name)
            for name, legacy in LEGACY_HEADERS.items()
        )
    )
    source_headers = array(*(expr(_source_header_sql(name)) for name in LEGACY_HEADERS))
    return files.withColumn("headers", coalesce("headers", array())).select(
        "file_path",
        is_trip_file("file_path", trips_folder).alias("accepted"),
        "n_lines",
        array_except(unmatched, with_alias).alias("missing_columns"),
        array_intersect(unmatched, with_alias).alias("aliased_columns"),
        sort_array(array_except("headers", source_headers)).alias("ignored_headers"),
    )


def _get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the header lines, rebalanced so that each scan task doesn't write its own single-row lookup file."""
    return lines.filter("line_no = 1").hint("rebalance")


def _parse_headers(header_lines: DataFrame) -> DataFrame:
    """Parse each file's header into trimmed, lowercase names, tolerating whitespace outside quotes."""
    trimmed = regexp_replace(
        "line_text", r'^\uFEFF?\s*|(?<=,)\s+(?=")|(?<=")\s+(?=,|\z)', ""
    )
    with_fields = header_lines.withColumn("fields", csv_fields(trimmed))
    fields = expr(
        "IF(element_at(fields, -1) = '', slice(fields, 1, size(fields) - 1), split(line_text, ','))"
    )
    names = transform(
        fields, lambda field: lower(regexp_replace(field, r"^\s+|\s+\z", ""))
    )
    return with_fields.select("file_path", names.alias("headers"))


def _source_header_sql(column: str) -> str:
    """Build a SQL expression for a column's source header, preferring the current name over the legacy one."""
    return f"IF(array_contains(headers, '{column}'), '{column}', '{LEGACY_HEADERS[column]}')"


def _resolve_column_indexes(header_lines: DataFrame) -> DataFrame:
    """Return the field index of each trip column per file, or -1 if the column is missing from the header."""
    indexes = _parse_headers(header_lines).selectExpr(
        "file_path",
        "size(headers) AS n_headers",
        *(
            f"int(array_position(headers, {_source_header_sql(name)})) - 1 AS {name}_index"
            for name in LEGACY_HEADERS
        ),
    )
    return indexes.selectExpr(
        "*", "started_at_index >= 0 AND ended_at_index >= 0 AS has_both_times"
    )


def _texts(lines: DataFrame, header_lines: DataFrame) -> DataFrame:
    """Add the raw string value of each trip column, plus `n_fields` and an `is_malformed` flag."""
    with_fields = lines.join(
        prepare_lookup_table(_resolve_column_indexes(header_lines)), "file_path"
    ).withColumn("fields", csv_fields("line_text"))
    return with_fields.selectExpr(
        "*",
        "size(fields) - 1 AS n_fields",
        "size(fields) - 1 > n_headers OR element_at(fields, -1) != '' AS is_malformed",
        *(f"get(fields, {name}_index) AS {name}" for name in LEGACY_HEADERS),
    )


def _has_value(column: str) -> Column:
    return ~col(column).isin("", "NULL")


def _build_typed_columns() -> dict[str, Column]:
    string_columns = {
        name: when(_has_value(name), col(name)) for name in LEGACY_HEADERS
    }
    return {
        **string_columns,
        **{name: to_time(name) for name in _TIMESTAMP_COLUMNS},
        **{name: to_double(name) for name in _COORDINATE_COLUMNS},
        "member_casual": lower(string_columns["member_casual"]),
    }
