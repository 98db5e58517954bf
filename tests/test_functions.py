import csv
import hashlib
import io
import math
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spokehouse.functions import geo, keys, parsing, times
from spokehouse.functions.times import utc_datetime
from spokehouse.session import create_small_dataframe
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import make_trip, make_trips_df

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def apply(spark, column_fn, values, data_type="string"):
    df = create_small_dataframe(
        spark, enumerate(values), f"place int, value {data_type}"
    )
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", column_fn("value").alias("result"))
        )
    ]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert dict(zip(expected, apply(spark, column_fn, expected, data_type))) == expected


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_hash_key_normalizes_case_and_trims_spaces_but_not_tabs(spark):
    assert_maps(
        spark,
        keys.hash_key,
        {" wb 07  ": md5("WB 07"), "é\t": md5("É\t"), "": md5(""), None: None},
    )


def test_link_hash_key_uppercases_hub_keys_and_propagates_null(spark):
    hub_keys_df = create_small_dataframe(
        spark, [("ab", "cd"), ("ab", None)], "first string, second string"
    )
    assert collect_sorted_rows(
        hub_keys_df.select(keys.link_hash_key("first", "second"))
    ) == [(md5("AB-CD"),), (None,)]


def test_trip_id_includes_fractional_seconds_only_when_nonzero(spark):
    start_times = [
        utc_datetime(2024, 1, 2),
        utc_datetime(2024, 1, 2, 3, 4, 5, 120_000),
        utc_datetime(1969, 12, 31, 23, 59, 59, 1),
        None,
    ]
    trips_df = make_trips_df(
        spark,
        *(make_trip(started_at=start, start_station_id="é") for start in start_times),
    )
    assert collect_sorted_rows(trips_df.select(keys.trip_id())) == collect_sorted_rows(
        trips_df, "trip_id"
    )
    assert (md5("2024-01-02 03:04:05.120000+00:00||é|||"),) in collect_sorted_rows(
        trips_df, "trip_id"
    )


def test_plain_decimal_has_no_exponent_and_no_trailing_zero(spark):
    numbers = [40.71, -74.0, 0.0, 100.0, 0.0005, -1.25e-7, 1e7, 12345678.9, 40.714599]
    expected = {
        number: np.format_float_positional(number, trim="-") for number in numbers
    }
    assert_maps(spark, keys.plain_decimal, expected, "double")


def test_exact_hash_distinguishes_rows_that_collide_in_concat_hash(spark):
    df = create_small_dataframe(
        spark,
        [("a", "bc"), ("ab", "c"), ("abc", None), ("abc", "")],
        "first string, second string",
    )
    assert collect_sorted_rows(df.select(keys.concat_hash(*df.schema)).distinct()) == [
        (md5("abc"),)
    ]
    assert df.select(keys.exact_hash(*df.schema)).distinct().count() == 4


def test_parses_both_timestamp_formats_as_utc(spark):
    invalid_timestamps = [
        "2023-02-29 10:00:00",
        "2024-01-04",
        "2024-01-04T07:05:23",
        "13/1/2024 7:05",
        "1/4/2024 24:00",
        "",
    ]
    expected = {
        "2023-12-30 16:01:50": utc_datetime(2023, 12, 30, 16, 1, 50),
        "2024-03-10 02:30:00.4600": utc_datetime(2024, 3, 10, 2, 30, 0, 460_000),
        "1/4/2024 7:05:23": utc_datetime(2024, 1, 4, 7, 5, 23),
        "11/05/2023 01:30": utc_datetime(2023, 11, 5, 1, 30),
    }
    assert_maps(spark, parsing.to_time, expected | dict.fromkeys(invalid_timestamps))


def test_invalid_numbers_and_flags_parse_to_null(spark):
    invalid_cases = dict.fromkeys(["", "n/a", "NaN", "1d", "--", None])
    assert_maps(
        spark,
        parsing.to_double,
        {"-73.9": -73.9, " 4e1 ": 40.0, ".5": 0.5} | invalid_cases,
    )
    assert_maps(
        spark,
        parsing.to_count,
        {"-3": -3, "12.0": 12, "12.5": None, "9999999999": None} | invalid_cases,
    )
    assert_maps(
        spark,
        parsing.to_flag,
        {"true": True, "1": True, "false": False, "0": False, "2": None}
        | invalid_cases,
    )
    assert_maps(
        spark,
        parsing.epoch_to_time,
        {"86400": utc_datetime(1970, 1, 2), "1e300": None} | invalid_cases,
    )
    assert_maps(
        spark,
        parsing.folder_time,
        {"20240107T183143Z": utc_datetime(2024, 1, 7, 18, 31, 43)} | invalid_cases,
    )


@few_examples
@given(
    st.lists(st.lists(st.text('aé ,"\\$\t'), min_size=1, max_size=6), min_size=20),
    st.booleans(),
)
def test_csv_fields_round_trips_csv_writer_output(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    assert apply(spark, parsing.csv_fields, buffer.getvalue().splitlines()) == [
        [*record, ""] for record in records
    ]


def test_malformed_quoting_leaves_unparsed_remainder(spark):
    assert all(
        fields[-1]
        for fields in apply(spark, parsing.csv_fields, ['a,"open', '"a"b,c', '"""'])
    )


def test_quotes_in_unquoted_field_are_literal(spark):
    expected = [['Pier 5 "North"', 'a""b', 'c"d', ' "e', ""]]
    assert (
        apply(spark, parsing.csv_fields, ['Pier 5 "North",a""b,"c""d", "e']) == expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    assert apply(spark, parsing.csv_fields, ['"' + 'x"",' * 50_000 + '"']) == [
        ['x",' * 50_000, ""]
    ]


def test_date_and_time_functions_use_utc(spark):
    ts = utc_datetime(2024, 3, 10, 2, 30, 0, 5)
    pre_epoch_ts = utc_datetime(1969, 12, 31, 23, 59, 59, 500_000)
    expected = {
        times.utc_date: [date(2024, 3, 10), date(1969, 12, 31)],
        times.utc_hour: [2, 23],
        times.utc_weekday: [7, 3],
        times.utc_month: ["2024-03", "1969-12"],
        times.wall_clock: [
            datetime(2024, 3, 10, 2, 30, 0, 5),
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
        ],
        lambda ts_col: times.floor_time(ts_col, times.SECONDS_PER_HOUR): [
            utc_datetime(2024, 3, 10, 2),
            utc_datetime(1969, 12, 31, 23),
        ],
    }
    for column_fn, values in expected.items():
        assert apply(spark, column_fn, [ts, pre_epoch_ts], "timestamp") == values


@pytest.mark.parametrize(
    ("places", "degrees"),
    [
        ((40.7, -74, 40.7, -74), 0),
        ((0, 179.5, 0, -179.5), 1),
        ((90, 0, 0, 33), 90),
        ((10, 20, -10, -160), 180),
    ],
)
def test_haversine_matches_great_circle_distance(spark, places, degrees):
    (distance_m,) = (
        spark.range(1).select(geo.haversine_distance_m(*map(lit, places))).first()
    )
    assert distance_m == pytest.approx(math.radians(degrees) * geo.EARTH_RADIUS_M)
