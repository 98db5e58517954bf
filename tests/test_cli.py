"""End-to-end tests of the CLI commands in typical workflow order, using synthetic input files."""

import pytest

from spokehouse.cli import EXIT_TESTS_FAILED, main
from spokehouse.streaming.inbox import STREAMING_JOBS
from tests.support.compare import assert_same_rows, collect_sorted_rows, select
from tests.support.inputs import (
    make_document,
    make_trip_csv,
    write_files,
    make_zip_archive,
)

QUAY_STATION = {
    "station_id": "1",
    "short_name": "A",
    "name": "Quay",
    "lat": 1,
    "lon": 2,
}
POLLS = {
    f"polls/2024010{day}T000000Z/station_information.json": make_document(
        QUAY_STATION, last_updated=day
    )
    for day in (1, 2)
}
TRIPS = make_trip_csv((1, "a", "Old name"), (5, "A", "Years later")).replace(
    "2024-01-05", "2026-01-05"
)
TRIPS = TRIPS.replace("1/5/2024", "1/5/2026") + "one,field,too,many,here\n"


@pytest.fixture
def places(warehouse, landing):
    write_files(landing.root, POLLS)
    return [
        "--warehouse",
        warehouse.root,
        "--landing",
        landing.root,
        "--feeds-folder",
        "polls",
    ]


def test_end_to_end_from_archive_to_sql_query(
    spark, warehouse, landing, places, tmp_path
):
    write_files(
        tmp_path,
        {"downloads/january.zip": make_zip_archive(("january.csv", TRIPS.encode()))},
    )
    assert (
        main(
            [
                "unpack",
                "--downloads",
                f"{tmp_path}/downloads",
                "--landing",
                landing.root,
            ]
        )
        == 0
    )
    assert main(["audit", *places]) == 0
    assert collect_sorted_rows(
        warehouse.read("trip_quarantine"), "line_no", "reason"
    ) == [(4, "malformed")]

    for _ in range(2):
        assert main(["run", *places, "--with-status"]) == 0
    assert "sat_station_status" in warehouse.table_names()
    spark.catalog.dropTempView("fct_trips")
    statement = "SELECT start_station_name_clean AS name, sum(duration_minutes) AS minutes FROM fct_trips GROUP BY 1"
    assert (
        main(
            [
                "sql",
                statement,
                "--warehouse",
                warehouse.root,
                "--output",
                f"{tmp_path}/answer",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answer")) == [
        ("Quay", 20)
    ]

    for n_trips, cutoff_args in ((2, []), (1, ["--cutoff", "2024-01-03"])):
        output_path = f"{tmp_path}/fact of {n_trips}"
        assert (
            main(
                [
                    "query",
                    "fct_trips_current",
                    "--dataset",
                    warehouse.root,
                    "--output",
                    output_path,
                    *cutoff_args,
                ]
            )
            == 0
        )
        assert (
            collect_sorted_rows(spark.read.parquet(output_path), "start_station_name")
            == [("Quay",)] * n_trips
        )


@pytest.mark.parametrize(
    ("command", "n_documents"),
    [(["load"], 1), (["catch-up"], 2), (["stream", "--once"], 2)],
)
def test_each_load_command_populates_raw_tables(
    warehouse, landing, places, command, n_documents
):
    write_files(landing.root, {"january.csv": TRIPS})
    assert main([*command, *places]) == 0
    assert main(["compact", "raw_trips", "--warehouse", warehouse.root]) == 0
    assert [
        warehouse.read(name).count()
        for name in ("raw_trips", "raw_station_information")
    ] == [2, n_documents]


def test_gated_build_loads_recent_migrated_trips_and_reports_test_failures(
    warehouse, rough_city, capsys
):
    assert (
        main(["migrate", "--dataset", rough_city, "--warehouse", warehouse.root]) == 0
    )
    build_args = [
        "--models",
        "hub_trip",
        "hub_station",
        "--since",
        "2023-12-24",
        "--cutoff",
        "2024-01-03",
    ]
    assert (
        main(["build", "--warehouse", warehouse.root, *build_args]) == EXIT_TESTS_FAILED
    )
    assert "skipped" in capsys.readouterr().out
    recent_trips = select(
        rough_city,
        "SELECT trip_id FROM stg_trips WHERE started_at >= DATE '2023-12-24'",
    )
    assert collect_sorted_rows(
        warehouse.read("hub_trip"), "bk_trip_id"
    ) == collect_sorted_rows(recent_trips)


def test_all_streaming_jobs_handle_empty_inbox(warehouse, tmp_path):
    for job in STREAMING_JOBS:
        assert (
            main(
                [
                    "follow",
                    job,
                    "--inbox",
                    f"{tmp_path}/inbox",
                    "--warehouse",
                    warehouse.root,
                    "--once",
                ]
            )
            == 0
        )
    assert [warehouse.read(name).count() for name in warehouse.table_names()] == [
        0
    ] * 13


def test_queries_and_exports_write_their_results(spark, rough_city, tmp_path):
    assert (
        main(
            [
                "query",
                "dim_region",
                "--dataset",
                rough_city,
                "--output",
                f"{tmp_path}/regions",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/regions"), select(rough_city, "FROM dim_region")
    )
    date_range_args = ["--first-day", "2024-01-01", "--last-day", "2024-01-31"]
    assert (
        main(
            [
                "export-weather",
                "--dataset",
                rough_city,
                "--output",
                f"{tmp_path}/weather.csv",
                *date_range_args,
            ]
        )
        == 0
    )
    assert (tmp_path / "weather.csv").read_text().startswith("date_key,")
