"""Synthetic test dataset for a small city, dominated by dirty data and edge cases.

Timestamps use a coarse grid so that trips and polls tie with each other and with the cutoffs. The data is skewed:
a third of all trips start at one station. Malformed lines, documents and archives are intentional.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from spokehouse.functions.times import utc_datetime
from tests.support.inputs import (
    make_csv_lines,
    make_document,
    make_trip,
    write_dataset,
    make_zip_archive,
)

ABSENT = object()

DAYS = [
    utc_datetime(2023, 11, 5),
    utc_datetime(2023, 11, 30),
    utc_datetime(2023, 12, 1),
    utc_datetime(2023, 12, 24),
    utc_datetime(2024, 1, 2),
    utc_datetime(2024, 1, 3),
]
CODES = ["A1", "B2", "C3", "É4", "6140.10", "77", "Z:9", "😀", "ＸＹ"]
CODE_VARIANTS = ["a1", " A1 ", "A1\t", "é4", "6140.1", "NOWHERE", "", " ", None]
NAMES = [
    "Quay St",
    "QUAY ST ",
    'The "Steps", east',
    "Peñalume",
    "back\\slash",
    "",
    None,
]
COORDINATES = [
    *(
        (40.7 + north * 0.003, -74.0 + east * 0.004)
        for north in range(3)
        for east in range(2)
    ),
    *(
        (0.0, 0.0),
        (0.0005, 179.999),
        (0.0, -179.999),
        (90.0, 10.0),
        (91.0, 0.0),
        (None, -74.0),
        (None, None),
    ),
]
EDGE_CASE_COUNTS = ["0", "4", -1, -(2**31), 2**40, "", "n/a", None, ABSENT]
FLAGS = [True, False, 1, 0, "true", "0", "", "n/a", None, ABSENT]

HEADERS = {
    "202312-a.csv": (
        "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
        "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"
    ),
    "trips/202312-a.csv": (
        '"Starttime","StopTime","start station id","start station name","start station latitude",'
        '"start station longitude","end station id","end station name","bikeid","usertype","birth year"'
    ),
    "Zone é+1 [b]%20.csv": "usertype, Ended_At,Started_At ,START_STATION_ID,member_casual,end_station_id,rideable_type",
    "unknown.csv": "Start Time,stoptime,start_station_id,Bike ID,extra,extra",
    "backup/old.csv": "started_at,ended_at",
    "trips/deeper/old.csv": "started_at,ended_at",
    "trips/partial.csv.tmp": "started_at,ended_at",
    "UPPER.CSV": "started_at,ended_at",
}
HEADER_ALIASES = {
    "starttime": "started_at",
    "stoptime": "ended_at",
    "start_station_latitude": "start_lat",
    "start_station_longitude": "start_lng",
    "usertype": "member_casual",
    "bikeid": "rideable_type",
}
MALFORMED_FIELDS = [
    "NULL",
    "null",
    "n/a",
    "NaN",
    "1d",
    "2024",
    "2023-02-30 10:00:00",
    "13/1/2024 7:05",
    '""',
    "-",
]


def write_dirty_dataset(output_dir: Path, seed: int = 0) -> str:
    """Generate all source tables and write them to a dataset directory."""
    random = Random(seed)
    trips = [_random_trip(random) for _ in range(900)]
    snapshots = {
        "station_information": _make_snapshots(random, _random_station, "stations", 16),
        "station_status": _make_snapshots(
            random, _random_status_report, "stations", 70
        ),
        "system_regions": _make_snapshots(random, _random_region, "regions", 8),
    }
    return write_dataset(
        output_dir,
        raw_trips={
            row[0]: row for row in (make_trip(**trip) for trip in trips[:700])
        }.values(),
        trip_csv_lines=make_csv_lines(_make_trip_files(random, trips[600:])),
        trip_archives=_make_archives(),
        feed_files=_make_feed_files(random, snapshots),
        weather_stations=[
            ("far", "Far", 41.5, -74.0, None),
            ("near-b", "Near", 40.71, -74.0, 3.0),
            ("near-a", "Just as near", 40.71, -74.0, 3.0),
            ("0", "Nowhere", None, -74.006, None),
        ],
        weather_daily=[
            (
                station_id,
                date(2023, 11, 1) + timedelta(day),
                *(random.choice([None, 0.0, -3.25, 12.5]) for _ in range(10)),
            )
            for station_id in ("far", "near-a", "near-b", "0")
            for day in random.sample(range(430), 380)
        ],
        **{f"raw_{feed}": rows for feed, rows in snapshots.items()},
    )


def _random_time(random: Random) -> datetime:
    quarter_hours = random.choice([*range(-6, 7), 24, 26, 68, 96])
    return random.choice(DAYS) + timedelta(minutes=15 * quarter_hours)


def _random_trip(random: Random) -> dict:
    start = _random_time(random) + timedelta(
        microseconds=random.choice([0, 0, 0, 1, -1, 120_000])
    )
    end = start + timedelta(
        seconds=random.choice([0, -90.5, 0.5, 300, 420, 900, 900, 3600, 200_000])
    )
    trip = {
        "started_at": random.choice([start] * 19 + [None]),
        "ended_at": random.choice([end] * 28 + [None, utc_datetime(9999, 12, 31)]),
        "start_station_id": random.choice([CODES[0]] * 12 + CODES * 2 + CODE_VARIANTS),
        "end_station_id": random.choice(CODES * 3 + CODE_VARIANTS + [None] * 4),
        "member_casual": random.choice(
            ["member", "member", "casual", "casual", "unknown", "all", None]
        ),
        "rideable_type": random.choice(
            ["classic_bike", "electric_bike", "7", "7", "007", "12", "١٢", "7 ", None]
        ),
        "duration_seconds": random.choice(
            [int((end - start).total_seconds())] * 9 + [None]
        ),
        "source_file": random.choice(
            ["202311-a.csv", "202312-a.csv", "202312", "", None]
        ),
    }
    for endpoint in ("start", "end"):
        trip[f"{endpoint}_station_name"] = random.choice(NAMES)
        trip[f"{endpoint}_lat"], trip[f"{endpoint}_lng"] = random.choice(
            [*COORDINATES, (math.nan, -74.0)]
        )
    return trip


def _make_trip_files(random: Random, trips: list[dict]) -> dict[str, list[str]]:
    files = {"header-only.csv": [HEADERS["202312-a.csv"]]}
    for path, header in HEADERS.items():
        header_names = [
            name.strip('" ').lower().replace(" ", "_") for name in header.split(",")
        ]
        columns = [HEADER_ALIASES.get(name, name) for name in header_names]
        lines = [
            ",".join(_format_csv_field(random, trip.get(name)) for name in columns)
            for trip in random.choices(trips, k=120)
        ]
        malformed_lines = [
            "",
            " ",
            header,
            lines[0] + ",surplus",
            lines[1] + ",",
            lines[2].split(",")[0],
            '"open,1',
            '"a"b,1',
        ]
        files[path] = [
            header,
            *random.sample(lines + malformed_lines, len(lines + malformed_lines)),
        ]
    return files


def _format_csv_field(random: Random, value: object) -> str:
    if random.random() < 0.02:
        return random.choice(MALFORMED_FIELDS)
    if isinstance(value, datetime):
        month_first = f"{value.month}/{value.day}/{value.year} {value.hour}:{value:%M}"
        whole_second_formats = [
            f"{value:%Y-%m-%d %H:%M:%S}",
            f"{month_first}:{value:%S}",
            *([] if value.second else [month_first]),
        ]
        value = random.choice(
            [
                f"{value:%Y-%m-%d %H:%M:%S.%f}",
                *([] if value.microsecond else whole_second_formats),
            ]
        )
    value = random.choice(
        {"member": ["Member", "Subscriber"], "casual": ["casual", "CUSTOMER"]}.get(
            value, [value]
        )
    )
    text = "" if value is None else str(value)
    is_quoted = '"' in text or "," in text or random.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if is_quoted else text


def _make_snapshots(
    random: Random, record_factory, array_key: str, count: int
) -> list[tuple[datetime, str]]:
    rows = []
    for _ in range(count):
        ts = _random_time(random)
        numbers = [
            *random.sample(range(len(CODES)), len(CODES) - 2),
            random.randrange(len(CODES)),
        ]
        records = [
            {
                name: value
                for name, value in record_factory(random, number, ts).items()
                if value is not ABSENT
            }
            for number in numbers
        ]
        rows.append(
            (
                ts,
                make_document(
                    *records, {}, array=array_key, last_updated=int(ts.timestamp())
                ),
            )
        )
    empty_docs = [
        make_document(array=array_key),
        '{"data": {}}',
        '{"data": null}',
        json.dumps({"data": {array_key: None}}),
        "{}",
    ]
    return [*rows, *rows[:2], *((_random_time(random), doc) for doc in empty_docs)]


def _maybe_corrupt(random: Random, default: object, edge_cases: list) -> object:
    return default if random.random() < 0.85 else random.choice(edge_cases)


def _random_station(random: Random, number: int, _: datetime) -> dict:
    lat, lon = _maybe_corrupt(
        random,
        COORDINATES[number],
        [*COORDINATES, ("40.70", "-74"), ("n/a", ""), (ABSENT, 1e-5)],
    )
    return {
        "station_id": _maybe_corrupt(
            random,
            f"id{number}",
            [f"id{number // 2 * 2}", f"ID{number}", number, "", None, "A1"],
        ),
        "short_name": _maybe_corrupt(
            random, CODES[number], [CODES[number].lower() + " ", 77, "", None, ABSENT]
        ),
        "name": _maybe_corrupt(random, NAMES[number % 3], NAMES),
        "lat": lat,
        "lon": lon,
        "region_id": _maybe_corrupt(
            random, f"R{number % 3}", [" r1", 23, "lost", "", None]
        ),
        "capacity": _maybe_corrupt(random, 20, ["20", 0, 31, "", "n/a", None, ABSENT]),
        "station_type": _maybe_corrupt(random, "classic", ["lightweight", "", None]),
        "has_kiosk": _maybe_corrupt(random, True, FLAGS),
        "eightd_has_key_dispenser": random.choice(FLAGS),
        "electric_bike_surcharge_waiver": _maybe_corrupt(random, False, FLAGS),
        "rental_methods": _maybe_corrupt(
            random,
            ["KEY", "CARD"],
            [["CARD", "KEY"], ["KEY", None, "KEY"], [], None, ABSENT],
        ),
        "rental_uris": _maybe_corrupt(
            random, {"android": f"a/{number}", "ios": f"i/{number}"}, [{}, None, ABSENT]
        ),
        "odd.Field": _maybe_corrupt(random, ABSENT, [1.5, {"short_name": "nested"}]),
    }


def _random_status_report(random: Random, number: int, ts: datetime) -> dict:
    last_reported = int(ts.timestamp()) - random.choice([0, 900, 3600, 4500, -900])
    return {
        "station_id": _maybe_corrupt(
            random, f"id{number}", [f"ID{number}", number, "ghost", "", None, ABSENT]
        ),
        "num_bikes_available": _maybe_corrupt(
            random, random.choice([0, 0, 1, 9]), EDGE_CASE_COUNTS
        ),
        "num_bikes_disabled": _maybe_corrupt(random, 0, [1, None]),
        "num_docks_available": _maybe_corrupt(random, 11, ["3", None]),
        "num_docks_disabled": _maybe_corrupt(random, 0, [1, ABSENT]),
        **{
            flag: _maybe_corrupt(random, 1, FLAGS)
            for flag in ("is_installed", "is_renting", "is_returning")
        },
        "last_reported": _maybe_corrupt(
            random, last_reported, [str(last_reported), 0, "", None]
        ),
        "eightd_has_available_keys": _maybe_corrupt(random, ABSENT, FLAGS),
    }


def _random_region(random: Random, number: int, _: datetime) -> dict:
    return {
        "region_id": _maybe_corrupt(
            random, f"R{number}", [f" r{number}", 23, "", None, ABSENT]
        ),
        "name": _maybe_corrupt(random, f"Ward {number % 7}", NAMES),
    }


def _make_feed_files(
    random: Random, stored_snapshots: dict[str, list[tuple[datetime, str]]]
) -> list[tuple[str, str, str]]:
    rows = []
    for poll in range(14):
        snapshot_dir = f"{DAYS[-1] + timedelta(minutes=15 * poll):%Y%m%dT%H%M%SZ}"
        rows.append((snapshot_dir, "system_information.json", "{}"))
        for feed, documents in stored_snapshots.items():
            stored_doc = documents[poll % 8][1]
            new_doc = json.dumps(
                {
                    **json.loads(stored_doc),
                    "last_updated": str(1_704_400_000 + poll // 3),
                },
                indent=1,
            )
            invalid_ts_doc = json.dumps(
                {**json.loads(stored_doc), "last_updated": "n/a"}
            )
            edge_cases = [
                stored_doc,
                invalid_ts_doc,
                stored_doc[:-1],
                stored_doc[:40],
                stored_doc + "}",
                f"[{stored_doc}]",
                "null",
                "{}",
                "",
                None,
            ]
            if (
                doc := (
                    new_doc if poll == 13 else random.choice([new_doc] * 5 + edge_cases)
                )
            ) is not None:
                rows.append((snapshot_dir, f"{feed}.json", doc))
    return rows


def _make_archives() -> list[tuple[str, bytes]]:
    valid_zip = make_zip_archive(
        ("trips/", b""),
        ("trips/a.csv", b"x,y\n" * 500),
        ("empty.csv", b""),
        ("é +%20.txt", b"\xff"),
    )
    return [
        ("sound.zip", valid_zip),
        (
            "same path [2].zip",
            make_zip_archive(("trips/a.csv", b"first"), ("trips/a.csv", b"second")),
        ),
        (
            "escaping.zip",
            make_zip_archive(("../up.csv", b"up"), ("/root.csv", b"root")),
        ),
        ("hollow.zip", make_zip_archive()),
        ("cut.zip", valid_zip[:-30]),
        (
            "flipped.zip",
            make_zip_archive(
                ("ok.csv", b"fine"), ("b.csv", b"payload"), method=0
            ).replace(b"payl", b"PAYL"),
        ),
        ("error-page.zip", b"<html>Not found</html>"),
        ("nothing.zip", b""),
    ]
