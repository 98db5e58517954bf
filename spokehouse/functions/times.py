"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    weekday,
)

from spokehouse.functions import ColumnOrName, as_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def utc_datetime(*fields: int) -> datetime:
    """Create a UTC datetime from a year, month, day and optional time of day."""
    return datetime(*fields, tzinfo=timezone.utc)


def micros_to_date(micros: int) -> date:
    """Convert Unix epoch microseconds to a UTC date."""
    return date(1970, 1, 1) + timedelta(
        days=micros // (SECONDS_PER_DAY * MICROS_PER_SECOND)
    )


def date_array(dates: Iterable[date]) -> Column:
    """Build a date array literal via ISO strings, since PySpark can't serialize dates in the first centuries."""
    return lit([day.isoformat() for day in dates]).cast("array<date>")


def floor_time(time: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to the start of its UTC-aligned interval of length `seconds`."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def shift_time(time: ColumnOrName, seconds: float) -> Column:
    """Add `seconds` of elapsed time to a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(time) + round(seconds * MICROS_PER_SECOND))


def hour_starts(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return hourly timestamps from `start` to `end` inclusive, with both truncated to the UTC hour."""
    return sequence(
        floor_time(start, SECONDS_PER_HOUR),
        floor_time(end, SECONDS_PER_HOUR),
        expr("INTERVAL 1 HOUR"),
    )


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / SECONDS_PER_DAY).cast("int"))


def utc_hour(time: ColumnOrName) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return (pmod(unix_seconds(time), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_weekday(time: ColumnOrName) -> Column:
    """Return the UTC day of week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(time)) + 1


def utc_month(time: ColumnOrName) -> Column:
    """Return the UTC month as 'YYYY-MM'."""
    return substring_index(utc_date(time).cast("string"), "-", 2)


def wall_clock(time: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a `timestamp_ntz`."""
    return timestamp_add(
        "MICROSECOND", unix_micros(time), expr("timestamp_ntz '1970-01-01'")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds between two timestamps, without rounding."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds truncated toward zero: 0 if either timestamp is null, null on int overflow."""
    return coalesce(seconds_between(start, end), lit(0.0)).try_cast("int")


def wall_clock_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes between two timezone-naive timestamps, without rounding."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast(
        "double"
    ) / SECONDS_PER_MINUTE
