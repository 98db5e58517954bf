"""Test feed snapshot loads, archive extraction and weather export on synthetic files, some intentionally corrupt."""

import hashlib
import zipfile
from datetime import date
from itertools import product
from pathlib import Path
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from spokehouse.functions.times import utc_datetime
from spokehouse.ingest import feeds, raw_layer, zip_members
from spokehouse.ingest.archives import unpack_archives
from spokehouse.ingest.weather import get_city_weather, export_weather
from spokehouse.session import create_small_dataframe
from spokehouse.sources.datasets import INFORMATION, STATUS, dataset
from tests.support.compare import collect_sorted_rows
from tests.support.conditions import TINY_SPLIT_CONF, dying_before_commit, settings
from tests.support.inputs import (
    make_document,
    make_trip_csv,
    write_files,
    make_zip_archive,
)

RUN_TIME = utc_datetime(2024, 2, 1)
FIRST, SECOND, THIRD = (f"2024010{day}T000000Z" for day in (1, 2, 3))
SNAPSHOTS = {
    f"feeds/{FIRST}/station_information.json": make_document(
        {"name": "Peñalume"}, last_updated=60
    ),
    f"feeds/{FIRST}/station_status.json": make_document({}, {}, last_updated="120"),
    f"feeds/{SECOND}/station_information.json": make_document(last_updated=60),
    f"feeds/{SECOND}/station_status.json": make_document(last_updated=180)
    + " trailing",
    f"feeds/{THIRD}/station_information.json": '{\n"data": {"stations": [{}]}\n}\n',
    f"feeds/{THIRD}/station_status.json": "",
    f"feeds/{THIRD}/system_information.json": "{}",
}


def read_files_recursively(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def test_loads_only_latest_snapshot_without_fallback(warehouse, landing):
    write_files(landing.root, SNAPSHOTS)
    outcomes = feeds.load_latest_snapshot(warehouse, landing, RUN_TIME)
    assert outcomes == {
        "station_information": "loaded",
        "station_status": "unreadable",
        "system_regions": "missing",
    }
    expected_doc = SNAPSHOTS[f"feeds/{THIRD}/station_information.json"]
    assert collect_sorted_rows(warehouse.read(INFORMATION.table)) == [
        (RUN_TIME, expected_doc, THIRD)
    ]
    assert warehouse.read(STATUS.table).count() == 0


def test_backfill_deduplicates_by_timestamp_after_crash(warehouse, landing):
    write_files(landing.root, SNAPSHOTS)
    with dying_before_commit(
        feeds.get_or_create_document_table(warehouse, INFORMATION)
    ):
        feeds.backfill_snapshots(warehouse, landing)
    assert collect_sorted_rows(
        feeds.backfill_snapshots(warehouse, landing), "feed", "snapshot_dir", "outcome"
    ) == [
        ("station_information", FIRST, "loaded"),
        ("station_information", SECOND, "repeat"),
        ("station_information", THIRD, "loaded"),
        ("station_status", FIRST, "already_stored"),
        ("station_status", SECOND, "unreadable"),
        ("station_status", THIRD, "unreadable"),
    ]
    assert collect_sorted_rows(feeds.list_stored_documents(warehouse)) == [
        ("station_information", FIRST, utc_datetime(1970, 1, 1, 0, 1), 1),
        ("station_information", THIRD, utc_datetime(2024, 1, 3), 1),
        ("station_status", FIRST, utc_datetime(1970, 1, 1, 0, 2), 2),
    ]
    assert collect_sorted_rows(
        warehouse.read(feeds.QUARANTINE_TABLE), "snapshot_dir"
    ) == [(SECOND,), (THIRD,)]


def test_backfill_writes_one_file_per_core(spark, warehouse, landing):
    docs = {
        f"20240101T00{n:02d}00Z": make_document(
            {"name": "Quay" * 300}, last_updated=60 + n
        )
        for n in range(30)
    }
    write_files(
        landing.root,
        {
            f"feeds/{snapshot_dir}/station_status.json": doc
            for snapshot_dir, doc in docs.items()
        },
    )
    with settings(spark, TINY_SPLIT_CONF):
        feeds.backfill_snapshots(warehouse, landing)
    stored_df = warehouse.read(STATUS.table)
    assert collect_sorted_rows(stored_df, "snapshot_dir", "doc") == sorted(docs.items())
    assert len(stored_df.inputFiles()) == spark.sparkContext.defaultParallelism


def test_empty_landing_zone_produces_empty_raw_tables(warehouse, landing):
    report = raw_layer.load_raw_layer(warehouse, landing, RUN_TIME)
    assert collect_sorted_rows(report.table_sizes) == [
        (name, 0, 0) for name in sorted(raw_layer.RAW_TABLES)
    ]
    assert set(report.feed_outcomes.values()) == {"missing"}
    assert feeds.backfill_snapshots(warehouse, landing).count() == 0


def test_raw_load_rerun_duplicates_documents_but_not_trips(warehouse, landing):
    write_files(landing.root, {**SNAPSHOTS, "a.csv": make_trip_csv((1, "A", "Quay"))})
    raw_layer.load_raw_layer(warehouse, landing, RUN_TIME)
    sizes_df = raw_layer.load_raw_layer(warehouse, landing, RUN_TIME).table_sizes
    assert collect_sorted_rows(sizes_df.where("rows_after > 0")) == [
        ("raw_station_information", 1, 2),
        ("raw_trips", 1, 1),
    ]


def test_unpack_preserves_content_and_is_idempotent(landing, tmp_path):
    members = {
        "trips/a é.csv": Random(0).randbytes(1_500_000),
        "empty.csv": b"",
        "notes.csv.gz": b"kept as it is",
    }
    archive = make_zip_archive(
        ("trips/", b""), ("empty.csv", b"replaced by the later entry"), *members.items()
    )
    write_files(
        tmp_path,
        {
            "downloads/4/é +1.zip": archive,
            "downloads/no members.zip": make_zip_archive(),
        },
    )
    for _ in range(2):
        report_df = unpack_archives(f"{tmp_path}/downloads", landing)
        assert read_files_recursively(landing.root) == members
    assert collect_sorted_rows(report_df) == sorted(
        ("4/é +1.zip", path, "ok", len(content), hashlib.md5(content).hexdigest())
        for path, content in members.items()
    )


def test_unpack_skips_corrupt_archives_and_extracts_valid_ones(landing, tmp_path):
    uncompressed_zip = make_zip_archive(
        ("sound.csv", b"sound"), ("spoiled.csv", b"payload"), method=zipfile.ZIP_STORED
    )
    compressed_zip = make_zip_archive(
        ("squeezed.csv", b"payload" * 99), method=zipfile.ZIP_BZIP2
    )
    corrupt_archives = {
        "checksum.zip": uncompressed_zip.replace(b"payload", b"PAYLOAD"),
        "cut.zip": uncompressed_zip[:-25],
        "empty.zip": b"",
        "headless.zip": uncompressed_zip[20:],
        "page.zip": b"<html>Not found</html>",
        "stream.zip": compressed_zip.replace(b"BZh", b"???"),
    }
    write_files(
        tmp_path / "downloads",
        {**corrupt_archives, "whole.zip": make_zip_archive(("whole.csv", b"whole"))},
    )
    report_df = unpack_archives(f"{tmp_path}/downloads", landing)
    assert collect_sorted_rows(report_df.where("status != 'ok'")) == [
        (name, "", "damaged", None, None) for name in corrupt_archives
    ]
    assert read_files_recursively(landing.root) == {"whole.csv": b"whole"}


def test_unpack_prevents_path_traversal_and_member_overwrites(landing, tmp_path):
    archives = {
        "a.zip": make_zip_archive(
            ("../up.csv", b"up"), ("/same.csv", b"older"), ("trips", b"not a folder")
        ),
        "b.zip": make_zip_archive(
            ("same.csv", b"newer"),
            ("trips/c.csv", b"in a folder"),
            ("n" * 300, b"too long"),
        ),
    }
    write_files(tmp_path / "downloads", archives)
    unpack_archives(f"{tmp_path}/downloads", landing)
    extracted = read_files_recursively(landing.root)
    superseded = [
        extracted.pop(path)
        for path in sorted(extracted)
        if path.startswith("superseded/")
    ]
    assert extracted == {
        "up.csv": b"up",
        "same.csv": b"newer",
        "trips/c.csv": b"in a folder",
    }
    assert sorted(superseded) == [b"not a folder", b"older", b"too long"]


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_bit_flips_and_truncation_never_crash_task_or_yield_wrong_content(
    tmp_path, method
):
    content = b"started_at,ended_at\n" * 9
    valid_zip = make_zip_archive(("a.csv", content), ("b.csv", content), method=method)
    variants = [valid_zip[:offset] for offset in range(len(valid_zip))]
    for offset, bitmask in product(range(len(valid_zip)), (0x01, 0xFF)):
        variants.append(
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ bitmask])
            + valid_zip[offset + 1 :]
        )
    write_files(tmp_path, {f"{i}.zip": variant for i, variant in enumerate(variants)})
    archives_pdf = pd.DataFrame(
        {"archive": [path.as_uri() for path in tmp_path.iterdir()]}
    )
    (digests_pdf,) = zip_members.digest_members(
        zip_members.list_members([archives_pdf])
    )
    assert set(digests_pdf.content_md5) == {None, hashlib.md5(content).hexdigest()}


def test_document_is_readable_only_if_single_json_object(spark):
    invalid = [
        '{"last_updated":5},"x":1',
        "{},{}",
        '{}],"parts":[{},{}',
        '{},{"seal":1}]}',
        "{} x",
        "[]",
        "null",
        "",
    ]
    valid = [" {} ", '{"seal": [1], "last_updated": 5, "last_updated": 6}']
    metadata_df = feeds.add_document_metadata(
        create_small_dataframe(spark, zip(invalid + valid), "doc string"), lit(RUN_TIME)
    )
    assert collect_sorted_rows(metadata_df.where("is_readable"), "doc", "ts") == list(
        zip(valid, [RUN_TIME, utc_datetime(1970, 1, 1, 0, 0, 6)])
    )


def test_unpack_handles_hidden_files_and_special_characters(landing, tmp_path):
    names = [".y.zip", "_x.zip", "a:b %20.zip"]
    write_files(
        tmp_path / "downloads",
        {name: make_zip_archive((f"{name}.csv", b"text")) for name in names},
    )
    assert collect_sorted_rows(
        unpack_archives(f"{tmp_path}/downloads", landing), "archive_name"
    ) == list(zip(names))
    assert [file.name for file in landing.trip_files()] == [
        f"{name}.csv" for name in names
    ]


def test_unpack_handles_missing_downloads_directory(landing, tmp_path):
    assert unpack_archives(f"{tmp_path}/downloads", landing).count() == 0


def test_weather_export_overwrites_single_csv_with_header(spark, sample_city, tmp_path):
    weather_df = get_city_weather(dataset(spark, sample_city))
    path = tmp_path / "weather" / "daily.csv"
    export_weather(weather_df, str(path), date(2023, 1, 1), date(2023, 12, 31))
    exported_df = export_weather(
        weather_df, str(path), date(2024, 3, 1), date(2024, 3, 10)
    )
    header, *lines = path.read_text().splitlines()
    assert (
        header == "date_key,tavg_c,tmin,tmax,prcp_mm,snow,wdir,wind_kph,wpgt,pres,tsun"
    )
    assert [line.split(",")[0] for line in lines] == [
        str(day) for (day,) in collect_sorted_rows(exported_df, "date_key")
    ]
    assert 0 < len(lines) <= 10
