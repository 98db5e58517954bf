"""Edge cases for report optimizations, using small inputs whose results are easy to verify by hand."""

from datetime import date, timedelta

import pytest

from spokehouse.analytics.ridership import compute_daily_peak_concurrency
from spokehouse.analytics.rides import find_nearest_stations
from spokehouse.functions.times import utc_datetime
from spokehouse.quality import column_tests
from spokehouse.quality.sources import check_freshness
from spokehouse.session import create_small_dataframe
from spokehouse.sources.datasets import STATUS, TRIPS, dataset, override_sources
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import (
    make_document,
    make_documents_df,
    make_trip,
    make_trips_df,
)

MIDNIGHT = utc_datetime(2024, 1, 2)


def seconds_after_midnight(seconds: float):
    return MIDNIGHT + timedelta(seconds=seconds)


@pytest.mark.parametrize(
    ("seconds", "gap", "gap_start"),
    [
        ([0, 5, 500, 995], 495, 5),
        ([1, 58, 61, 62], 57, 1),
        ([20, 45, 70], 25, 20),
        ([3, 3, 3.000001], 0.000001, 3),
    ],
    ids=[
        "between minutes",
        "within a minute",
        "tie with a hidden gap",
        "one microsecond",
    ],
)
def test_finds_longest_gap_within_and_across_minutes(
    spark, empty_city, seconds, gap, gap_start
):
    trips_df = make_trips_df(
        spark,
        make_trip(),
        *(make_trip(started_at=seconds_after_midnight(offset)) for offset in seconds)
    )
    report_df = check_freshness(
        override_sources(dataset(spark, empty_city), {TRIPS: trips_df}),
        checked_at=MIDNIGHT,
    )
    expected = [
        *[(False, None, None)] * 3,
        (True, gap, seconds_after_midnight(gap_start)),
    ]
    assert (
        collect_sorted_rows(report_df, "is_fresh", "longest_gap_seconds", "gap_start")
        == expected
    )


def test_refining_gaps_for_one_source_preserves_gaps_of_other_sources(
    spark, empty_city
):
    trips_df = make_trips_df(
        spark,
        *(
            make_trip(started_at=seconds_after_midnight(offset))
            for offset in (1, 50, 91)
        )
    )
    polls_df = make_documents_df(
        spark, (seconds_after_midnight(59), "{}"), (seconds_after_midnight(60), "{}")
    )
    report_df = check_freshness(
        override_sources(
            dataset(spark, empty_city), {TRIPS: trips_df, STATUS.table: polls_df}
        ),
        MIDNIGHT,
    )
    assert collect_sorted_rows(report_df.dropna(), "source", "longest_gap_seconds") == [
        (STATUS.table, 1),
        (TRIPS, 49),
    ]


def test_peak_concurrency_detects_spike_between_minute_boundaries(spark):
    overnight = [(-60, 9000)]
    short_trips = [(601, 610), (602, 610), (603, 610)]
    back_to_back = [(610, 620)]
    intervals = [
        *overnight,
        *short_trips,
        *back_to_back,
        (3000, 4000),
        (3000, 4000),
        (5000, 5000),
        (6000, 10),
    ]
    trips_df = make_trips_df(
        spark,
        *(
            make_trip(
                started_at=seconds_after_midnight(start),
                ended_at=seconds_after_midnight(end),
            )
            for start, end in intervals
        )
    )
    assert collect_sorted_rows(compute_daily_peak_concurrency(trips_df)) == [
        (date(2024, 1, 1), 1, 1, seconds_after_midnight(-60)),
        (date(2024, 1, 2), 6, 4, seconds_after_midnight(603)),
    ]


def test_finds_nearest_station_across_antimeridian_and_pole(spark):
    station_coords = {
        "east": (0, 179.999),
        "pole": (89.999, 0),
        "twin b": (5, 5),
        "twin a": (5, 5),
    }
    stations_document = make_document(
        *(
            {"short_name": name, "lat": lat, "lon": lon}
            for name, (lat, lon) in station_coords.items()
        )
    )
    trip_end_coords = {
        "1": (0, -179.999),
        "2": (89.999, 180),
        "3": (5.00449, 5),
        "4": (5.0045, 5),
    }
    trips_df = make_trips_df(
        spark,
        *(
            make_trip(trip_id=trip_id, end_lat=lat, end_lng=lon)
            for trip_id, (lat, lon) in trip_end_coords.items()
        )
    )
    nearest_df = find_nearest_stations(
        trips_df, make_documents_df(spark, (MIDNIGHT, stations_document))
    )
    assert collect_sorted_rows(nearest_df, "trip_id", "station_code") == [
        ("1", "EAST"),
        ("2", "POLE"),
        ("3", "TWIN A"),
        ("4", None),
    ]


def test_column_tests_count_failures_and_detect_orphans_despite_null_keys(spark):
    keys_by_model = {
        "child": ["a", "a", "a", "x", "x", None, None],
        "parent": ["a", None],
    }
    models = {
        name: create_small_dataframe(spark, zip(values), "key string")
        for name, values in keys_by_model.items()
    }
    tests = [
        *column_tests.not_null("child", "key"),
        *column_tests.relationships("child", "key", parent="parent"),
        *column_tests.unique("child", "key"),
        *column_tests.unique("parent", "key"),
    ]
    assert collect_sorted_rows(
        column_tests.run_tests(models, tests), "model", "test", "n_failures", "passed"
    ) == [
        ("child", "not_null", 2, False),
        ("child", "relationships", 2, False),
        ("child", "unique", 2, False),
        ("parent", "unique", 0, True),
    ]
