"""Lenient parsers for strings in trip files and feeds. Invalid values become null instead of raising errors.

Each cast is guarded by a regex, because Spark's casts accept values that are invalid in the sources ('1d', 'NaN',
'2024') and because a failing `try_cast` costs an exception per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_replace,
    split,
    substring_index,
    timestamp_seconds,
    when,
)

from spokehouse.functions import ColumnOrName, as_column

_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_INTEGER_PATTERN = r"^\s*[+-]?\d+(\.0*)?\s*\z"

# Trip files use two timestamp formats: 2023-12-30 16:01:50[.fraction] and 1/4/2024 7:05[:23].
_YEAR_FIRST_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"
_MONTH_FIRST_TIME_PATTERN = r"^(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d)(:\d\d)?\z"

# Inclusive range of epoch seconds for the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# Matches a quoted or unquoted field and its comma, anchored to the previous match. Only a leading quote starts quoting.
_CSV_FIELD_PATTERN = r'\G(?:"((?:[^"]++|"")*+)"|(?!")([^,]*+)),'
_ESCAPED_QUOTE_OR_MARKER_PATTERN = r'"(")(?=[^\r\n]*+\r)|\r'


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def to_double(text: ColumnOrName) -> Column:
    """Parse a number in decimal or scientific notation."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.cast("double"))


def to_count(text: ColumnOrName) -> Column:
    """Parse an integer, returning null if it overflows an int."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.cast("double").try_cast("int"))


def to_flag(text: ColumnOrName) -> Column:
    """Parse true/false or 1/0 as a boolean."""
    text = as_column(text)
    return when(text.isin("true", "1"), True).when(text.isin("false", "0"), False)


def epoch_to_time(text: ColumnOrName) -> Column:
    """Parse Unix epoch seconds as a timestamp."""
    seconds = to_double(text)
    return timestamp_seconds(when(seconds.between(*_EPOCH_RANGE), seconds))


def to_time(text: ColumnOrName) -> Column:
    """Parse a trip file's timezone-naive timestamp as UTC. Invalid dates become null."""
    text = as_column(text)
    reordered = substring_index(
        regexp_replace(text, _MONTH_FIRST_TIME_PATTERN, "$3-$1-$2 $4$5:00"), ":", 3
    )
    year_first = when(text.rlike(_YEAR_FIRST_TIME_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_TIME_PATTERN), reordered
    )
    return concat(year_first, lit("Z")).try_cast("timestamp")


def folder_time(name: ColumnOrName) -> Column:
    """Parse a snapshot folder name (YYYYMMDDTHHMMSSZ) as a timestamp."""
    pattern = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\z"
    timestamp_text = regexp_replace(name, pattern, "$1-$2-$3 $4:$5:$6Z")
    return when(as_column(name).rlike(pattern), timestamp_text.try_cast("timestamp"))


def is_ascii_digits(text: ColumnOrName) -> Column:
    """Check whether the string contains only ASCII digits, such as a bike number."""
    return as_column(text).rlike(r"^[0-9]+\z")


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields plus the unparsed remainder, which is empty unless quoting is malformed.

    Spark's CSV reader needs one schema for all files and silently repairs malformed quoting. Returning a
    variable-length array lets files with different schemas be read in a single scan.
    """
    terminated = concat(line, lit(","))
    # Lines contain no line breaks, so LF can serve as the field delimiter and CR as the end marker for quoted text.
    unquoted = regexp_replace(
        regexp_replace(terminated, _CSV_FIELD_PATTERN, "$1\r$2\n"),
        _ESCAPED_QUOTE_OR_MARKER_PATTERN,
        "$1",
    )
    return when(as_column(line).contains('"'), split(unquoted, "\n")).otherwise(
        split(terminated, ",")
    )
