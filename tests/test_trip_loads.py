"""Trip ingestion tests. All CSV data is synthetic, and some lines are intentionally malformed."""

import os
from datetime import date

import pytest

from spokehouse.functions.times import utc_datetime
from spokehouse.ingest import ledger, trip_csv
from spokehouse.ingest.trips import (
    TripBatch,
    import_trips,
    load_trip_files,
    read_raw_trips,
    get_or_create_trips_table,
)
from spokehouse.marts.ridership import RIDERSHIP, daily_ridership, rebuild_ridership
from spokehouse.operators import merge
from spokehouse.plans.landing import load_and_refresh_ridership
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.conditions import TINY_SPLIT_CONF, dying_before_commit, settings
from tests.support.inputs import (
    make_csv_lines_df,
    make_trip,
    make_trip_csv,
    make_trips_df,
    write_files,
)

FILES = {
    "a.csv": make_trip_csv((1, "A", "first"), (2, "A", ""), (1, "A", "second")),
    "b.csv": make_trip_csv(),
    "trips/c.csv": make_trip_csv((2, "A", "late"), (3, "B", "new")),
}
COUNT_COLUMNS = ("file_path", "n_rows", "n_inserted", "n_updated")
EXPECTED_FILE_COUNTS = [
    ("a.csv", 3, 2, 1),
    ("b.csv", 0, 0, 0),
    ("trips/c.csv", 2, 1, 1),
]
RESULT_COLUMNS = ("start_station_name", "source_file")
EXPECTED_STORED_ROWS = [("first", "a.csv"), ("new", "c.csv"), (None, "c.csv")]


def test_each_file_is_parsed_with_its_own_header(spark):
    lines_df = make_csv_lines_df(
        spark,
        {
            "new.csv": [
                "usertype,start_station_id,member_casual",
                "Customer,6140.10,Member",
            ],
            "trips/old.csv": [
                '\N{BYTE ORDER MARK}"StopTime", "Starttime" ,Start Station Id,usertype',
                '1/4/2024 7:05,2024-01-04 07:06:30.9,"WB, ""7""",Customer',
                "junk,,NULL",
            ],
        },
    )
    columns = ("start_station_id", "member_casual", "duration_seconds", "source_file")
    assert collect_sorted_rows(trip_csv.parse_trip_lines(lines_df), *columns) == [
        ("6140.10", "member", None, "new.csv"),
        ('WB, "7"', "casual", -90, "old.csv"),
        (None, None, 0, "old.csv"),
    ]


def test_invalid_line_reports_all_failure_reasons_unless_malformed(spark):
    lines = [
        "start_lat,started_at,ended_at",
        "1,NULL,",
        "x,y",
        "x,y,z,surplus",
        ",1/2/2024 0:00,1/1/2024 0:00",
        "",
    ]
    assert collect_sorted_rows(
        trip_csv.find_invalid_lines(make_csv_lines_df(spark, {"a.csv": lines})),
        "line_no",
        "reason",
    ) == [
        (3, "bad_coordinate"),
        (3, "bad_time"),
        (3, "short"),
        (4, "malformed"),
        (5, "ends_before_start"),
    ]


def test_upsert_keeps_first_values_and_latest_source_file(warehouse, landing):
    write_files(landing.root, FILES)
    assert (
        collect_sorted_rows(load_trip_files(warehouse, landing), *COUNT_COLUMNS)
        == EXPECTED_FILE_COUNTS
    )
    assert (
        collect_sorted_rows(read_raw_trips(warehouse), *RESULT_COLUMNS)
        == EXPECTED_STORED_ROWS
    )

    before_df = read_raw_trips(warehouse)
    assert (
        collect_sorted_rows(load_trip_files(warehouse, landing), "n_inserted")
        == [(0,)] * 3
    )
    assert_same_rows(read_raw_trips(warehouse), before_df)
    assert sorted(read_raw_trips(warehouse).inputFiles()) == sorted(
        before_df.inputFiles()
    )


def test_files_with_names_unsupported_by_spark_are_loaded_in_splits(
    warehouse, landing, monkeypatch
):
    monkeypatch.setattr("spokehouse.sources.landing._ARROW_SPLIT_BYTES", 53)
    names = [".b.csv", "2024-01-01T10:00.csv", "_a.csv", "trips/a:b é.csv"]
    files = {
        name: make_trip_csv(
            *((day, name, f"line {n}") for day in (1, 2) for n in (9, 8, 7))
        )
        for name in names
    }
    write_files(
        landing.root,
        files
        | {"_a.csv": files["_a.csv"].replace("\n", "\r\n").strip(), "_empty.csv": ""},
    )
    expected_counts = [(name, 6, 2, 4) for name in names] + [("_empty.csv", 0, 0, 0)]
    assert collect_sorted_rows(
        load_trip_files(warehouse, landing), *COUNT_COLUMNS
    ) == sorted(expected_counts)
    assert (
        collect_sorted_rows(read_raw_trips(warehouse), "start_station_name")
        == [("line 9",)] * 8
    )


def test_line_order_is_preserved_across_splits(spark, warehouse, landing):
    write_files(
        landing.root,
        {
            "a.csv": make_trip_csv(
                *((1, "A", f"name {900 - index}") for index in range(400))
            )
        },
    )
    with settings(spark, TINY_SPLIT_CONF):
        assert collect_sorted_rows(
            load_trip_files(warehouse, landing), *COUNT_COLUMNS
        ) == [("a.csv", 400, 1, 399)]
    assert collect_sorted_rows(read_raw_trips(warehouse), "start_station_name") == [
        ("name 900",)
    ]


def test_upsert_rewrites_only_affected_date_partitions(spark, warehouse, landing):
    import_trips(
        warehouse, make_trips_df(spark, make_trip(started_at=utc_datetime(2020, 5, 5)))
    )
    old_files = get_or_create_trips_table(warehouse).read().inputFiles()
    write_files(landing.root, FILES)
    load_trip_files(warehouse, landing)
    assert (
        get_or_create_trips_table(warehouse).read([date(2020, 5, 5)]).inputFiles()
        == old_files
    )
    assert read_raw_trips(warehouse).count() == 4


def test_upsert_joins_only_matched_trips_and_copies_rest_of_partition(
    warehouse, landing, monkeypatch
):
    write_files(
        landing.root,
        {"a.csv": make_trip_csv(*((1, f"S{index}", "first") for index in range(100)))},
    )
    load_trip_files(warehouse, landing)
    write_files(
        landing.root, {"b.csv": make_trip_csv((1, "S7", "again"), (1, "T", "new"))}
    )
    joined_row_counts = []
    original_upsert = merge.upsert
    monkeypatch.setattr(
        merge,
        "upsert",
        lambda target_df, *args: joined_row_counts.append(target_df.count())
        or original_upsert(target_df, *args),
    )
    batch = TripBatch.from_scan(
        get_or_create_trips_table(warehouse), landing.scan_lines(["b.csv"])
    )
    batch.apply()
    assert joined_row_counts == [1] and batch.stored.count() == 1
    expected = [*[("first", "a.csv")] * 99, ("first", "b.csv"), ("new", "b.csv")]
    assert collect_sorted_rows(read_raw_trips(warehouse), *RESULT_COLUMNS) == expected


def test_imported_trip_is_matched_by_id_when_start_time_differs(
    spark, warehouse, landing
):
    incoming_trip = make_trip(
        started_at=utc_datetime(2024, 1, 3, 8),
        ended_at=utc_datetime(2024, 1, 3, 8, 10),
        start_station_id="B",
    )
    import_trips(
        warehouse,
        make_trips_df(
            spark,
            make_trip(trip_id=incoming_trip[0], started_at=utc_datetime(2020, 5, 5)),
        ),
    )
    write_files(landing.root, {"a.csv": make_trip_csv((3, "B", "new"))})
    refreshed_df = load_and_refresh_ridership(warehouse, landing)
    assert collect_sorted_rows(
        read_raw_trips(warehouse), "started_at", "source_file"
    ) == [(utc_datetime(2020, 5, 5), "a.csv")]
    assert collect_sorted_rows(refreshed_df) == [
        (date(2020, 5, 5), "unknown", 1, 600, 0)
    ]
    with pytest.raises(ValueError, match="already holds trips"):
        import_trips(warehouse, make_trips_df(spark, incoming_trip))


def test_sentinel_dates_are_loaded_and_counted(warehouse, landing):
    write_files(
        landing.root,
        {"a.csv": "started_at,ended_at\n0001-01-01 00:00:00,9999-12-31 23:59:59\n"},
    )
    for n_added in (1, 0):
        assert collect_sorted_rows(load_and_refresh_ridership(warehouse, landing)) == [
            (date.min, "unknown", 1, 0, n_added)
        ]


def test_empty_landing_zone_returns_empty_results(warehouse, landing):
    assert load_trip_files(warehouse, landing).count() == 0
    assert ledger.load_new_trip_files(warehouse, landing).count() == 0
    assert load_and_refresh_ridership(warehouse, landing).count() == 0


@pytest.mark.parametrize(
    "fatal_table", [ledger.PENDING_TABLE, "raw_trips", ledger.LEDGER_TABLE]
)
def test_ledger_load_recovers_from_failure_before_each_commit(
    warehouse, landing, fatal_table
):
    write_files(landing.root, FILES)
    ledger.load_new_trip_files(warehouse, landing, max_files=0)
    with dying_before_commit(warehouse.table(fatal_table)):
        ledger.load_new_trip_files(warehouse, landing, files_per_step=2)
    assert (
        collect_sorted_rows(
            ledger.load_new_trip_files(warehouse, landing), *COUNT_COLUMNS
        )
        == EXPECTED_FILE_COUNTS
    )
    assert (
        collect_sorted_rows(read_raw_trips(warehouse), *RESULT_COLUMNS)
        == EXPECTED_STORED_ROWS
    )


def test_ledger_skips_loaded_file_until_modified(warehouse, landing):
    write_files(landing.root, FILES)
    for _ in range(2):
        assert (
            collect_sorted_rows(
                ledger.load_new_trip_files(warehouse, landing), "run_no"
            )
            == [(1,)] * 3
        )
    os.utime(f"{landing.root}/a.csv", (0, 0))
    assert collect_sorted_rows(
        ledger.load_new_trip_files(warehouse, landing).filter("run_no = 2"),
        *COUNT_COLUMNS,
    ) == [("a.csv", 3, 0, 3)]


def test_ridership_refresh_recovers_from_failure_after_upsert(
    spark, warehouse, landing
):
    import_trips(
        warehouse,
        make_trips_df(
            spark,
            *(make_trip(started_at=utc_datetime(2024, 1, day)) for day in (1, 9)),
            make_trip(),
        ),
    )
    rebuild_ridership(warehouse)
    write_files(landing.root, FILES)
    with dying_before_commit(warehouse.table(RIDERSHIP)):
        load_and_refresh_ridership(warehouse, landing)
    refreshed_df = load_and_refresh_ridership(warehouse, landing)
    assert [
        n_added
        for _, n_added in collect_sorted_rows(refreshed_df, "start_date", "n_added")
    ] == [1, 1, 1, 0]
    assert_same_rows(
        refreshed_df.drop("n_added"), daily_ridership(read_raw_trips(warehouse))
    )
