"""Business keys, hash keys and hashdiffs.

Stored keys depend on the exact string that is hashed, so every serialization here is part of the data format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    struct,
    substr,
    substring_index,
    to_json,
    trim,
    upper,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField

from spokehouse.functions import ColumnOrName, as_column
from spokehouse.functions.times import wall_clock


def normalize_key(key: ColumnOrName) -> Column:
    """Normalize a key by trimming spaces (but not tabs) and converting it to upper case."""
    return upper(trim(key))


def hash_key(key: ColumnOrName) -> Column:
    """Return the hex MD5 of the normalized key, or null for a null key."""
    return md5(normalize_key(key))


def link_hash_key(first_key: ColumnOrName, *other_keys: ColumnOrName) -> Column:
    """Hash the hub hash keys joined by '-'. Returns null if any key is null."""
    return hash_key(concat(first_key, *(concat(lit("-"), key) for key in other_keys)))


def trip_id(has_wall_clock_times: bool = False) -> Column:
    """Derive a deterministic trip ID from the trip's content, independent of its source file."""
    to_wall_clock = col if has_wall_clock_times else wall_clock
    # The trip's natural key columns, in hashing order.
    key_columns = [
        _format_timestamp(to_wall_clock("started_at")),
        _format_timestamp(to_wall_clock("ended_at")),
        "start_station_id",
        "end_station_id",
        "member_casual",
        "rideable_type",
    ]
    return md5(array_join(array(*key_columns), "|", ""))


def concat_hash(*fields: StructField) -> Column:
    """Return the MD5 of the fields concatenated without a delimiter, treating nulls as empty strings."""
    return md5(concat_ws("", *map(_format_field, fields)))


def exact_hash(*fields: StructField) -> Column:
    """Return the MD5 of the fields as JSON, preserving boundaries and nulls so distinct rows serialize differently."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    indexed_columns = [
        col(field.name).alias(str(index)) for index, field in enumerate(fields)
    ]
    return md5(to_json(struct(*indexed_columns), options))


def plain_decimal(number: ColumnOrName) -> Column:
    """Format a double as its shortest decimal string, with no exponent or trailing zeros: 40.71, -74, 0.0005."""
    text = as_column(number).cast("string")
    sign = regexp_extract(text, "^-?", 0)
    digits = regexp_replace(text, r"^-|\.|0*E.*", "")
    n_integer_digits = substring_index(text, "E", -1).cast("int") + 1
    negative_exp_text = concat(
        sign, lit("0."), repeat(lit("0"), -n_integer_digits), digits
    )
    positive_exp_text = concat(
        sign,
        rpad(digits, n_integer_digits, lit("0")),
        lit("."),
        substr(digits, n_integer_digits + 1),
    )
    decimal_text = (
        when(~text.contains("E"), text)
        .when(text.contains("E-"), negative_exp_text)
        .otherwise(positive_exp_text)
    )
    return regexp_replace(decimal_text, r"\.0?$", "")


def _format_field(field: StructField) -> Column:
    if isinstance(field.dataType, DoubleType):
        return plain_decimal(field.name)
    if isinstance(field.dataType, ArrayType):
        return array_join(field.name, ",")
    return col(field.name).cast("string")


def _format_timestamp(timestamp: Column) -> Column:
    """Format as '2024-01-02 03:04:05+00:00', adding six fractional digits only when the fraction is nonzero."""
    text = timestamp.cast("string")
    return concat(
        rpad(text, when(text.contains("."), 26).otherwise(19), lit("0")), lit("+00:00")
    )
