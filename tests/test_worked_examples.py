"""Check queries against hand-calculated results on a synthetic dataset of six trips."""

from datetime import date
from hashlib import md5

import pytest

from spokehouse.catalog import discover_dataset_queries
from spokehouse.functions.times import utc_datetime
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import make_document, make_trip, write_dataset

DAY_1, DAY_2, DAY_3, DAY_4 = (utc_datetime(2024, 1, day) for day in (1, 2, 3, 4))
A, B, C, NORTH, SOUTH, EAST = (
    md5(code.encode()).hexdigest() for code in ("A", "B", "C", "N", "S", "E")
)


def time_at(hour: int, minute: int = 0):
    return utc_datetime(2024, 1, 1, hour, minute)


def make_trip_between(
    start_station_id, end_station_id, started_at, ended_at, **overrides
):
    return make_trip(
        start_station_id=start_station_id,
        end_station_id=end_station_id,
        started_at=started_at,
        ended_at=ended_at,
        **overrides
    )


def make_status_document(*bike_counts):
    return make_document(
        *(
            {"station_id": station_id, "num_bikes_available": bikes}
            for station_id, bikes in bike_counts
        )
    )


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Write the example dataset and return a function that runs a named query against it.

    On day 2, station A is renamed and moves to the south region, B is missing from the feed,
    and C appears with B's attributes. The day 3 snapshot is empty.
    """
    quay = {"station_id": "1", "short_name": "A", "name": "Quay", "region_id": "n"}
    dock = quay | {"short_name": " a", "name": "Dock", "region_id": "S"}
    park = {"station_id": 2, "short_name": "B", "name": "Park", "region_id": ""}
    dataset_dir = write_dataset(
        tmp_path_factory.mktemp("town"),
        raw_station_information=[
            (DAY_1, make_document(quay, park)),
            (DAY_2, make_document(dock, park | {"short_name": "C", "region_id": "E"})),
            (DAY_3, make_document()),
            (
                DAY_4,
                make_document(
                    dock, dock | {"region_id": "N"}, park | {"region_id": None}
                ),
            ),
        ],
        raw_system_regions=[
            (
                DAY_1,
                make_document(
                    {"region_id": "N"}, {"region_id": "S"}, {}, array="regions"
                ),
            )
        ],
        raw_station_status=[
            (time_at(8), make_status_document(("1", 5), ("1", 9), ("9", 1))),
            (time_at(9), make_status_document(("1", "8"))),
            (DAY_2, make_status_document(("1", 1), ("2", "n/a"))),
        ],
        raw_trips=[
            make_trip_between(
                "a",
                "B",
                time_at(8),
                time_at(8, 30),
                source_file="x",
                duration_seconds=1800,
                rideable_type="17",
            ),
            make_trip_between(
                "A",
                "A",
                time_at(9),
                time_at(8, 59),
                source_file="x",
                duration_seconds=60,
                rideable_type="18",
            ),
            make_trip_between(
                "B",
                "A ",
                time_at(9, 50),
                time_at(10),
                source_file="x",
                trip_id="edited",
                member_casual="member",
            ),
            make_trip_between(
                "A", "z", DAY_2, None, source_file="y", duration_seconds=0
            ),
            make_trip_between(
                "z", None, DAY_3, DAY_3, source_file="y", duration_seconds=0
            ),
            make_trip_between("", None, None, None),
        ],
    )
    return lambda query_name: discover_dataset_queries()[query_name](spark, dataset_dir)


def test_staging_failures(ask):
    assert collect_sorted_rows(ask("dq_staging_failures")) == [
        ("stg_station_information", "lat", "not_null", None, 7),
        ("stg_station_information", "lon", "not_null", None, 7),
        ("stg_station_information", "short_name", "unique", " a", 3),
        ("stg_station_information", "short_name", "unique", "B", 2),
        ("stg_station_information", "station_id", "unique", "1", 4),
        ("stg_station_information", "station_id", "unique", "2", 3),
        ("stg_system_regions", "region_id", "not_null", None, 1),
    ]


def test_unstored_versions(ask):
    columns = ("h_station_hashkey", "name", "first_ts", "last_ts", "n_listings")
    assert collect_sorted_rows(ask("dq_unstored_versions"), *columns) == [
        (C, "Park", DAY_2, DAY_2, 1)
    ]


def test_trip_derivations(ask):
    assert collect_sorted_rows(ask("dq_trip_derivations")) == [
        ("", 1, 0, 1, 0),
        ("x", 3, 1, 1, 1),
        ("y", 2, 0, 0, 0),
    ]


def test_region_effectivity(ask):
    columns = ("valid_from", "valid_to", "h_station_hashkey", "h_region_hashkey")
    expected = {
        (DAY_1, DAY_2, A, NORTH),
        (DAY_2, None, A, SOUTH),
        (DAY_2, None, C, EAST),
    }
    assert sorted(
        collect_sorted_rows(ask("sat_station_region_effectivity"), *columns)
    ) == sorted(expected)


def test_ridership_cube(ask):
    rows = collect_sorted_rows(ask("ridership_cube"))
    assert [row for row in rows if row[0] in (0, 11, 15)] == [
        (0, "2024-01", "S", "unknown", "numbered", 2, 30),
        (0, "2024-01", "S", "unknown", "unknown", 1, None),
        (0, "2024-01", "unknown", "member", "unknown", 1, 10),
        (0, "2024-01", "unknown", "unknown", "unknown", 1, None),
        (11, "all", "S", "all", "all", 3, 30),
        (11, "all", "unknown", "all", "all", 2, 10),
        (15, "all", "all", "all", "all", 5, 20),
    ]
    assert [
        sum(row[5] for row in rows if row[0] == grouping_id)
        for grouping_id in range(16)
    ] == [5] * 16


def test_region_flows(ask):
    assert collect_sorted_rows(ask("region_flow_matrix")) == [
        ("S", "S", 1, 0, 1 / 3),
        ("S", "unknown", 2, 1, 2 / 3),
        ("unknown", "S", 1, -1, 1 / 3),
        ("unknown", "unknown", 2, 0, 2 / 3),
    ]


def test_net_flow(ask):
    assert collect_sorted_rows(ask("station_net_flow_hourly")) == [
        ("A", time_at(8), 1, 1, 0, 0),
        ("A", time_at(9), 1, 0, -1, -1),
        ("A", time_at(10), 0, 1, 1, 0),
        ("A", DAY_2, 1, 0, -1, -1),
        ("B", time_at(8), 0, 1, 1, 1),
        ("B", time_at(9), 1, 0, -1, 0),
        ("Z", DAY_3, 1, 0, -1, -1),
    ]


def test_rebalancing_assigns_trip_at_poll_time_to_preceding_interval(ask):
    expected = [
        ("A", date(2024, 1, 1), 1, 1, 1, 3, 0),
        ("A", date(2024, 1, 2), 1, 1, 1, 0, 7),
    ]
    assert collect_sorted_rows(ask("station_rebalancing_estimate")) == expected


def test_point_in_time(ask):
    expected = [(A, DAY_1.date(), DAY_1, time_at(9)), (B, DAY_1.date(), DAY_1, None)]
    for day in (DAY_2.date(), DAY_3.date(), DAY_4.date()):
        expected += [
            (A, day, DAY_2, DAY_2),
            (B, day, DAY_1, DAY_2),
            (C, day, None, None),
        ]
    assert collect_sorted_rows(ask("pit_station_daily")) == sorted(expected)


def test_listing_periods(ask):
    assert collect_sorted_rows(ask("station_listing_periods")) == [
        ("A", DAY_1, DAY_4, 3, None),
        ("B", DAY_1, DAY_1, 1, DAY_2),
        ("B", DAY_4, DAY_4, 1, None),
        ("C", DAY_2, DAY_2, 1, DAY_4),
    ]


def test_schema_drift(ask):
    assert collect_sorted_rows(ask("feed_schema_drift")) == [
        ("station_information", "name", "string", 7, DAY_1, DAY_4),
        ("station_information", "region_id", "null", 1, DAY_4, DAY_4),
        ("station_information", "region_id", "string", 6, DAY_1, DAY_4),
        ("station_information", "short_name", "string", 7, DAY_1, DAY_4),
        ("station_information", "station_id", "number", 3, DAY_1, DAY_4),
        ("station_information", "station_id", "string", 4, DAY_1, DAY_4),
        ("station_status", "num_bikes_available", "number", 4, time_at(8), DAY_2),
        ("station_status", "num_bikes_available", "string", 2, time_at(9), DAY_2),
        ("station_status", "station_id", "string", 6, time_at(8), DAY_2),
        ("system_regions", "region_id", "string", 2, DAY_1, DAY_1),
    ]


def test_orphan_keys(ask):
    expected = [
        ("station_region", "E", 1),
        ("status_station", "9", 1),
        ("trip_end", "Z", 1),
        ("trip_start", "Z", 1),
    ]
    assert collect_sorted_rows(ask("dq_orphan_keys")) == expected


def test_vault_integrity(ask):
    assert collect_sorted_rows(ask("dq_vault_integrity")) == [
        ("hub_region", "sat_region_information", 2, 0, 0),
        ("hub_station", "sat_station_information", 3, 0, 1),
        ("hub_trip", "sat_trip_details", 4, 0, 0),
        ("link_station_region", "hub_region", 3, 0, 1),
        ("link_station_region", "hub_station", 3, 0, 0),
        ("link_trip_end_station", "hub_station", 4, 0, 1),
        ("link_trip_end_station", "hub_trip", 4, 0, 0),
        ("link_trip_start_station", "hub_station", 4, 0, 0),
        ("link_trip_start_station", "hub_trip", 4, 0, 0),
        ("sat_region_information", "hub_region", 3, 1, 0),
        ("sat_station_information", "hub_station", 3, 0, 0),
        ("sat_trip_details", "hub_trip", 4, 0, 0),
    ]


def test_reconciliation_counts_four_dimension_rows_for_two_names_in_two_regions(ask):
    expected = [
        ("", 1, 1, 0, 0, 0, 0, 0, 0),
        ("x", 3, 0, 0, 3, 3, 3, 4 + 16 + 4, 3),
        ("y", 2, 0, 1, 1, 1, 1, 4, 1),
    ]
    assert collect_sorted_rows(ask("dq_layer_reconciliation")) == expected
