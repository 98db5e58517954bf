"""Streaming job tests: deliver input incrementally, inject a mid-batch failure, and restart. All data is synthetic."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spokehouse.functions.times import utc_datetime
from spokehouse.ingest.feeds import QUARANTINE_TABLE, list_stored_documents
from spokehouse.ingest.trips import read_raw_trips
from spokehouse.sources.datasets import INFORMATION, STATUS, TRIPS, read_source
from spokehouse.sources.landing import Landing
from spokehouse.sources.table import Table
from spokehouse.staging.trips import QUERY_CUTOFF, stage_trips
from spokehouse.streaming import loads, stations, trips
from spokehouse.streaming.batches import read_source_stream
from spokehouse.vault.models import TRIP_MODELS
from tests.support.compare import assert_same_rows, collect_sorted_rows, select
from tests.support.conditions import dying_after_commit, dying_before_commit
from tests.support.inputs import (
    make_document,
    make_documents_df,
    make_trip,
    make_trip_csv,
    make_trips_df,
    write_files,
)

SUPPLY_SOURCES = (TRIPS, STATUS.table, INFORMATION.table)

parametrize_batch_size = pytest.mark.parametrize(
    "batch_bytes", [None, 1], ids=["one batch", "a batch per file"]
)


def time_at(hour: int, minute: int = 0):
    return utc_datetime(2024, 1, 1, hour, minute)


def status(spark, *polls):
    """Build status documents for station 1 from (poll time, report time, available bikes) tuples."""
    reports = [
        (
            ts,
            make_document(
                {
                    "station_id": "1",
                    "last_reported": int(reported_at.timestamp()),
                    "num_bikes_available": bikes,
                }
            ),
        )
        for ts, reported_at, bikes in polls
    ]
    return make_documents_df(spark, *reports)


def make_batch_writers(directory, *batches: DataFrame) -> list[Callable]:
    return [partial(df.write.mode("append").parquet, str(directory)) for df in batches]


def write_backlog(directory: Path, *dfs: DataFrame) -> str:
    """Write one Parquet file per DataFrame and set mtimes so a stream reads the directory in reverse path order."""
    directory.mkdir(exist_ok=True)
    for index, df in enumerate(dfs):
        pq.write_table(df.toArrow(), directory / f"{index}.parquet")
    for age, path in enumerate(sorted(directory.iterdir())):
        os.utime(path, (10**9 - age, 10**9 - age))
    return str(directory)


def feed(
    start_query: Callable, batch_writers: list[Callable], failing_table: Table
) -> None:
    """Run the query after each write. The second batch fails before and after the table's commit, then succeeds."""
    for index, write_batch in enumerate(batch_writers):
        write_batch()
        for inject_failure in (
            (dying_before_commit, dying_after_commit) if index == 1 else ()
        ):
            with inject_failure(failing_table):
                start_query(once=True).awaitTermination()
        start_query(once=True).awaitTermination()


def test_trip_files_are_upserted_on_arrival(warehouse, landing):
    file_batches = [
        {
            "a.csv": make_trip_csv((1, "A", "first")),
            "backup/stray.csv": make_trip_csv((9, "A", "stray")),
        },
        {
            "trips/b.csv": make_trip_csv((1, "A", "second")),
            "c.csv": "Start Station Name,bikeid\nlegacy,7\n",
        },
    ]
    batch_writers = [
        partial(write_files, landing.root, files) for files in file_batches
    ]
    feed(
        partial(loads.stream_trip_files, warehouse, landing),
        batch_writers,
        warehouse.table(TRIPS),
    )
    stored_rows = collect_sorted_rows(
        read_raw_trips(warehouse), "start_station_name", "source_file"
    )
    assert stored_rows == [("first", "b.csv"), ("legacy", "c.csv")]


def test_backlog_is_processed_in_micro_batches_including_old_files(
    spark, warehouse, landing
):
    write_files(
        landing.root,
        {f"{day}.csv": make_trip_csv((day, "A", "Quay")) for day in (1, 2)},
    )
    os.utime(f"{landing.root}/2.csv", (86_400, 86_400))
    query = loads.stream_trip_files(
        warehouse, Landing(spark, landing.root, batch_bytes_per_core=1)
    )
    query.processAllAvailable()
    query.stop()
    assert (
        read_raw_trips(warehouse).count(),
        warehouse.table(TRIPS).last_step("trip_files"),
    ) == (2, 1)


def test_feed_files_are_ingested_exactly_once(warehouse, landing):
    payloads = {
        "station_information": make_document({}),
        "station_status": make_document(),
        "system_regions": '{"cut short',
    }
    batch_writers = [
        partial(
            write_files,
            landing.root,
            {
                f"feeds/{poll}/{name}.json": payload
                for name, payload in payloads.items()
            },
        )
        for poll in ("20240101T020000Z", "20240101T010000Z")
    ]
    feed(
        partial(loads.stream_feed_files, warehouse, landing),
        batch_writers,
        warehouse.table(STATUS.table),
    )
    assert collect_sorted_rows(
        list_stored_documents(warehouse), "ts", "n_elements"
    ) == [(time_at(1), 0), (time_at(1), 1), (time_at(2), 0), (time_at(2), 1)]
    assert (
        collect_sorted_rows(warehouse.read(QUARANTINE_TABLE), "feed")
        == [("system_regions",)] * 2
    )


def test_streaming_satellite_matches_batch_result(
    spark, warehouse, rough_city, tmp_path
):
    documents_df = read_source(spark, rough_city, INFORMATION.table)
    is_early = col("ts") < lit(utc_datetime(2023, 12, 24))
    stream = read_source_stream(spark, f"{tmp_path}/inbox", INFORMATION.table)
    batch_writers = make_batch_writers(
        tmp_path / "inbox", documents_df.filter(is_early), documents_df
    )
    table = warehouse.table("sat_station_information")
    feed(
        partial(loads.stream_station_satellite, warehouse, stream), batch_writers, table
    )
    assert_same_rows(table.read(), select(rough_city, "FROM sat_station_information"))


def test_trip_vault_recovers_from_failure_between_table_commits(
    spark, warehouse, rough_city, tmp_path
):
    raw_df = read_source(spark, rough_city, TRIPS)
    stream = stage_trips(
        read_source_stream(spark, f"{tmp_path}/inbox", TRIPS), QUERY_CUTOFF
    )
    batch_writers = make_batch_writers(
        tmp_path / "inbox",
        raw_df.filter("trip_id < 'a'"),
        raw_df.filter("trip_id > '5'"),
    )
    feed(
        partial(loads.stream_trip_vault, warehouse, stream),
        batch_writers,
        warehouse.table("link_trip_end_station"),
    )
    for model in TRIP_MODELS:
        expected = select(rough_city, f"SELECT * EXCLUDE (load_dts) FROM {model.name}")
        assert_same_rows(warehouse.read(model.name).drop("load_dts"), expected)


def test_stale_report_does_not_overwrite_latest_status(spark, warehouse, tmp_path):
    stream = read_source_stream(spark, f"{tmp_path}/inbox", STATUS.table)
    polls = [
        (time_at(2), time_at(2), 5),
        (time_at(3), time_at(3), 6),
        (time_at(4), time_at(1), 7),
    ]
    batch_writers = make_batch_writers(
        tmp_path / "inbox", *(status(spark, poll) for poll in polls)
    )
    table = warehouse.table(stations.LATEST_STATUS)
    feed(
        partial(stations.stream_latest_status, warehouse, stream), batch_writers, table
    )
    assert collect_sorted_rows(table.read(), "ts", "num_bikes_available") == [
        (time_at(3), 6)
    ]


def test_alerts_alternate_across_batches_restarts_and_replays(
    spark, warehouse, tmp_path
):
    stream = read_source_stream(spark, f"{tmp_path}/inbox", STATUS.table)
    batches = [{1: 3, 2: 0}, {3: 0, 4: "n/a", 5: -1}, {0: 0, 6: 2, 7: "0"}]
    status_dfs = [
        status(
            spark,
            *((time_at(hour), time_at(hour), bikes) for hour, bikes in batch.items()),
        )
        for batch in batches
    ]
    table = warehouse.table(stations.EMPTY_ALERTS)
    feed(
        partial(stations.stream_empty_alerts, warehouse, stream),
        make_batch_writers(tmp_path / "inbox", *status_dfs),
        table,
    )
    expected_alerts = {0: "empty", 1: "cleared", 2: "empty", 5: "cleared", 7: "empty"}
    assert collect_sorted_rows(table.read(), "ts", "alert") == [
        (time_at(hour), alert) for hour, alert in expected_alerts.items()
    ]


def test_trip_is_counted_once_in_each_of_four_sliding_windows_even_if_late(
    spark, warehouse, tmp_path
):
    start_query = partial(
        trips.stream_sliding_departures,
        warehouse,
        read_source_stream(spark, f"{tmp_path}/inbox", TRIPS),
    )
    on_time_trips = [
        make_trip(started_at=time, start_station_id="A")
        for time in (time_at(0, 15), utc_datetime(2024, 6, 15))
    ]
    late_trip = make_trip(
        started_at=time_at(0, 14), start_station_id="a ", member_casual="casual"
    )
    table = warehouse.table(trips.DEPARTURES)
    feed(
        start_query,
        make_batch_writers(
            tmp_path / "inbox",
            make_trips_df(spark, *on_time_trips),
            make_trips_df(spark, late_trip, make_trip()),
        ),
        table,
    )
    windows = collect_sorted_rows(
        table.read(), "window_start", "departures", "casual_departures"
    )
    assert windows[0][0] == utc_datetime(2023, 12, 31, 23, 15)
    assert [counts for _, *counts in windows] == [[1, 1], *[[2, 1]] * 3, *[[1, 0]] * 5]


def test_trip_supply_is_updated_by_new_polls_and_late_station_information(
    spark, warehouse, tmp_path
):
    information_df = make_documents_df(
        spark, (time_at(0), make_document({"station_id": "1", "short_name": "a"}))
    )
    streams = [
        read_source_stream(spark, f"{tmp_path}/{name}", name) for name in SUPPLY_SOURCES
    ]
    (information_writer,) = make_batch_writers(
        tmp_path / INFORMATION.table, information_df
    )
    start_times = {"early": time_at(0, 30), "ahead": time_at(9), "late": time_at(0, 10)}
    early_trip, future_trip, late_trip = (
        make_trip(trip_id=name, started_at=time, start_station_id="A")
        for name, time in start_times.items()
    )
    trip_writers = make_batch_writers(
        tmp_path / TRIPS,
        make_trips_df(spark, early_trip, future_trip),
        make_trips_df(spark, late_trip),
    )
    lookback_start = utc_datetime(2023, 12, 31, 23, 30)
    status_writers = make_batch_writers(
        tmp_path / STATUS.table,
        status(spark, (time_at(0), lookback_start, 4)),
        status(
            spark,
            (time_at(0, 20), lookback_start, 4),
            (time_at(1, 30), time_at(0, 30), 2),
            (time_at(2), time_at(0), 0),
            (time_at(3), time_at(3), 9),
        ),
    )
    table = warehouse.table(trips.TRIP_SUPPLY)
    feed(
        partial(trips.stream_trip_supply, warehouse, *streams),
        [trip_writers[0], *status_writers, information_writer, trip_writers[1]],
        table,
    )
    actual = collect_sorted_rows(table.read(), "trip_id", "n_reports", "min_bikes")
    assert actual == [("ahead", 0, None), ("early", 2, 2), ("late", 1, 4)]


@parametrize_batch_size
def test_trip_files_are_applied_in_path_order_despite_special_names_and_mtimes(
    spark, warehouse, tmp_path, batch_bytes
):
    files = {name: make_trip_csv((1, "A", name)) for name in ("a.csv", "b.csv")}
    write_files(
        tmp_path / "in",
        files | {name: make_trip_csv((2, "A", name)) for name in ("_c.csv", "d:e.csv")},
    )
    landing = Landing(
        spark, write_backlog(tmp_path / "in"), batch_bytes_per_core=batch_bytes
    )
    loads.stream_trip_files(warehouse, landing, once=True).awaitTermination()
    stored_rows = collect_sorted_rows(
        read_raw_trips(warehouse), "start_station_name", "source_file"
    )
    assert stored_rows == [("_c.csv", "d:e.csv"), ("a.csv", "b.csv")]


@parametrize_batch_size
def test_satellite_keeps_earliest_records_from_backlog(
    spark, warehouse, tmp_path, batch_bytes
):
    snapshots = [(time_at(1), "A"), (time_at(1), "B"), (time_at(2), "C")]
    snapshot_dfs = (
        make_documents_df(
            spark, (ts, make_document({"short_name": code, "name": "Quay"}))
        )
        for ts, code in snapshots
    )
    stream = read_source_stream(
        spark,
        write_backlog(tmp_path / "in", *snapshot_dfs),
        INFORMATION.table,
        batch_bytes,
    )
    loads.stream_station_satellite(warehouse, stream, once=True).awaitTermination()
    assert (
        collect_sorted_rows(warehouse.read("sat_station_information"), "load_dts")
        == [(time_at(1),)] * 2
    )


@parametrize_batch_size
def test_backlog_alerts_follow_poll_time_order(spark, warehouse, tmp_path, batch_bytes):
    batches = [{1: 0, 2: 0}, {2: 4, 3: 0}, {4: 0, 5: 2}]
    status_dfs = (
        status(
            spark,
            *(
                (utc_datetime(2024, 1, day), time_at(0), bikes)
                for day, bikes in batch.items()
            ),
        )
        for batch in batches
    )
    stream = read_source_stream(
        spark, write_backlog(tmp_path / "in", *status_dfs), STATUS.table, batch_bytes
    )
    stations.stream_empty_alerts(warehouse, stream, once=True).awaitTermination()
    expected = [
        ("1", utc_datetime(2024, 1, 1), "empty", 0),
        ("1", utc_datetime(2024, 1, 5), "cleared", 2),
    ]
    assert collect_sorted_rows(warehouse.read(stations.EMPTY_ALERTS)) == expected


@parametrize_batch_size
def test_trip_supply_counts_all_matching_reports_in_backlog(
    spark, warehouse, tmp_path, batch_bytes
):
    source_dfs = [
        [
            make_trips_df(
                spark,
                make_trip(trip_id="t", started_at=time_at(1), start_station_id="A"),
            )
        ],
        [
            status(spark, (time_at(0, 30), time_at(0, 30), 2)),
            status(spark, (time_at(1), time_at(1), 5), (time_at(9), time_at(9), 0)),
        ],
        [
            make_documents_df(
                spark,
                (time_at(0), make_document({"station_id": "1", "short_name": "a"})),
            )
        ],
    ]
    source_dirs = {
        name: write_backlog(tmp_path / name, *dfs)
        for name, dfs in zip(SUPPLY_SOURCES, source_dfs)
    }
    streams = [
        read_source_stream(spark, directory, name, batch_bytes)
        for name, directory in source_dirs.items()
    ]
    trips.stream_trip_supply(warehouse, *streams, once=True).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(trips.TRIP_SUPPLY), "trip_id", "n_reports", "min_bikes"
    ) == [("t", 2, 2)]
