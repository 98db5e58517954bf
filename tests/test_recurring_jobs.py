"""Tests for recurring jobs that run against the same warehouse. All test data is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from spokehouse.cli import EXIT_SOURCES_STALE, main
from spokehouse.functions.times import utc_datetime
from spokehouse.plans import build
from spokehouse.plans.landing import run_scheduled_load
from spokehouse.plans.layers import count_layer_rows, publish_layers
from spokehouse.plans.models import DEPENDENCIES, VIEWS, select_models
from spokehouse.plans.updates import build_selected, update_warehouse
from spokehouse.plans.views import read_current_models
from spokehouse.plans.withdrawal import WITHDRAWN, withdraw_trip_files
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging import feeds
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.conditions import dying_before_commit, get_query_plan
from tests.support.inputs import make_document, make_trip_csv, write_files

NOW = utc_datetime(2024, 1, 10)
QUAY_STATION = {
    "station_id": "1",
    "short_name": "A",
    "name": "Quay",
    "lat": "1.5",
    "lon": 2,
    "region_id": "R",
    "has_kiosk": 1,
}


def make_poll_files(
    day: int, station: dict | None = QUAY_STATION, reporting: str = "1"
) -> dict[str, str]:
    payloads = {
        "station_information": station and make_document(station),
        "station_status": make_document(
            {"station_id": reporting, "num_bikes_available": day, "last_reported": day}
        ),
        "system_regions": make_document(
            {"region_id": "R", "name": "Docks"}, array="regions"
        ),
    }
    return {
        f"feeds/202401{day:02}T000000Z/{feed}.json": payload
        for feed, payload in payloads.items()
        if payload
    }


@pytest.fixture
def load(warehouse, landing):
    def write_and_load(files: dict[str, str]) -> None:
        write_files(landing.root, files)
        assert (
            main(["load", "--warehouse", warehouse.root, "--landing", landing.root])
            == 0
        )

    return write_and_load


def test_selectors_match_by_name_and_tag_and_expand_upstream_and_downstream():
    assert select_models(["tag:hub"]) == ["hub_trip", "hub_station", "hub_region"]
    upstream = ["stg_system_regions", "hub_region", "sat_region_information"]
    assert select_models(["+dim_region"]) == [*upstream, "dim_region"]
    assert select_models(["hub_region+", "tag:fact"]) == [
        "hub_region",
        "dim_region",
        "dim_station",
        "fct_trips",
    ]
    assert select_models(["stg_station_status+"]) == ["stg_station_status"]
    assert select_models(["stg_station_status+"], among=DEPENDENCIES) == [
        "stg_station_status",
        "sat_station_status",
    ]
    with pytest.raises(ValueError, match="tag:bikes"):
        select_models(["hub_trip", "+tag:bikes"])


def test_selective_build_writes_only_selected_models(warehouse, load):
    load(make_poll_files(9))
    with pytest.raises(ValueError, match="never built"):
        build_selected(warehouse, ["dim_region"], NOW)
    report_rows = collect_sorted_rows(build_selected(warehouse, ["+hub_region"], NOW))
    built_rows = [row for row in report_rows if row[1:] != (False, None)]
    assert built_rows == [("hub_region", True, 1), ("stg_system_regions", True, 1)]
    assert len(report_rows) == 16 and DEPENDENCIES.keys() & set(
        warehouse.table_names()
    ) == {"hub_region"}


def test_selective_build_parses_only_required_fields(warehouse, load, monkeypatch):
    parsed_fields = set()
    original_elements = feeds.elements

    def record_fields_and_parse(documents, feed, *fields):
        parsed_fields.update(fields)
        return original_elements(documents, feed, *fields)

    load(make_poll_files(8))
    build_selected(warehouse, ["stg_station_information"], NOW)
    load(make_poll_files(9, {"short_name": "without an id"}))
    monkeypatch.setattr(feeds, "elements", record_fields_and_parse)
    report_rows = set(
        collect_sorted_rows(build_selected(warehouse, ["hub_station"], NOW))
    )
    assert {
        ("hub_station", True, 2),
        ("stg_station_information", False, 2),
    } < report_rows
    assert parsed_fields == {"station_id", "short_name"}


def test_update_loads_incrementally_and_retries_rows_blocked_by_quality_tests(
    warehouse, load, monkeypatch
):
    input_counts = {}
    original_load_vault = build.load_vault

    def count_and_load(warehouse, models, staging, load_time):
        input_counts.update(
            {model.name: staging.shared_rows(model.source).count() for model in models}
        )
        original_load_vault(warehouse, models, staging, load_time)

    def run_update(**options) -> dict[str, int]:
        input_counts.clear()
        update_warehouse(
            warehouse, NOW, models=["hub_trip", "sat_station_status"], **options
        )
        return dict(input_counts)

    monkeypatch.setattr(build, "load_vault", count_and_load)
    load(
        {
            "a.csv": make_trip_csv((8, "A", "Quay"), (9, "A", "Quay")),
            **make_poll_files(7),
        }
    )
    assert run_update() == {"hub_trip": 2, "sat_station_status": 1}
    load(
        {
            "late.csv": make_trip_csv((1, "A", "Quay")),
            **make_poll_files(8, None, reporting="not listed yet"),
        }
    )
    assert run_update() == {"hub_trip": 1, "sat_station_status": 0}
    load(
        make_poll_files(
            9, QUAY_STATION | {"station_id": "not listed yet", "short_name": "B"}
        )
    )
    assert run_update() == {"hub_trip": 0, "sat_station_status": 3}
    assert run_update() == {"hub_trip": 0, "sat_station_status": 0}
    load(make_poll_files(10, QUAY_STATION | {"lat": None}))
    assert run_update() == {"hub_trip": 0}
    assert run_update(gate=False) == {"hub_trip": 0, "sat_station_status": 1}
    assert [
        warehouse.read(name).count() for name in ("hub_trip", "sat_station_status")
    ] == [3, 4]


def test_scheduled_load_skips_models_downstream_of_stale_source(warehouse, landing):
    write_files(
        landing.root,
        {
            "a.csv": make_trip_csv((2, "A", "Quay")),
            **make_poll_files(7),
            **make_poll_files(9),
        },
    )
    report = run_scheduled_load(warehouse, landing, utc_datetime(2024, 1, 10, 12))
    summary = {
        model: tuple(rest) for model, *rest in collect_sorted_rows(report.summary())
    }
    assert not report.passed and len(summary) == 17
    assert summary["sat_station_status"] == ("built", [], 2) and summary[
        "dim_station"
    ] == ("built", [], 1)
    assert (
        summary["hub_trip"] == summary["fct_trips"] == ("skipped", ["raw_trips"], None)
    )
    assert "hub_trip" not in warehouse.table_names()

    path_args = ["--warehouse", warehouse.root, "--landing", landing.root]
    n_writes = warehouse.table("dim_station").n_writes()
    assert (
        main(["refresh", *path_args, "--checked-at", "2024-01-10T12:00:01"])
        == EXIT_SOURCES_STALE
    )
    assert warehouse.table("dim_station").n_writes() == n_writes


def test_published_layers_reflect_later_loads_in_other_sessions(
    spark, warehouse, load, tmp_path
):
    cutoff = date(2024, 1, 9)
    reader_session = spark.newSession()
    load(
        {
            "a.csv": make_trip_csv((1, "A", "Quay")) + ",,no start,\n",
            **make_poll_files(7),
        }
    )
    update_warehouse(warehouse, NOW, cutoff=cutoff)
    relations = publish_layers(warehouse, "city_", cutoff)
    assert reader_session.table("city_marts.fct_trips").count() == 1

    load(
        {
            "b.csv": make_trip_csv((1, "A", "again"), (2, "a", ""), (9, "A", "")),
            **make_poll_files(8, QUAY_STATION | {"name": "Dock"}),
        }
    )
    assert [
        reader_session.table(name).count()
        for name in ("city_staging.stg_trips", "city_marts.fct_trips")
    ] == [2, 1]
    update_warehouse(warehouse, NOW, cutoff=cutoff)
    assert publish_layers(warehouse, "city_", cutoff) == relations
    row_counts = collect_sorted_rows(count_layer_rows(reader_session, relations))
    assert len(row_counts) == 20 and {
        ("raw", "raw_trips", "table", 4),
        ("marts", "fct_trips", "view", 4),
    } < set(row_counts)
    qualified_names = {relation.relation: relation.full_name for relation in relations}
    for view, expected_df in read_current_models(warehouse, VIEWS, cutoff).items():
        assert_same_rows(reader_session.table(qualified_names[view]), expected_df)

    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    other_warehouse.table("raw_trips").create("trip_id string")
    with pytest.raises(ValueError, match="is not the table"):
        publish_layers(other_warehouse, "city_")


def test_published_views_parse_only_keys_for_counts_and_do_not_shuffle_trips(
    spark, warehouse, load
):
    numeric_id_files = {
        path: text.replace('"station_id": "1"', '"station_id": 1.50')
        .replace('"A"', "6140.10")
        .replace('"R"', "1e2")
        for path, text in make_poll_files(8).items()
    }
    load({"a.csv": make_trip_csv((1, "A", "Quay")), **make_poll_files(7)})
    load(numeric_id_files)
    update_warehouse(warehouse, NOW, gate=False)
    views = {
        view.relation: spark.table(view.full_name)
        for view in publish_layers(warehouse, "lean_")
    }
    information_df = views["stg_station_information"]
    status_df = views["stg_station_status"]
    id_columns = ("station_id", "short_name")
    assert set(collect_sorted_rows(information_df, *id_columns, "region_id")) == {
        ("1", "A", "R"),
        ("1.50", "6140.10", "1e2"),
    }
    assert set(collect_sorted_rows(status_df, *id_columns, "num_bikes_available")) == {
        ("1", "A", 7),
        ("1.50", "6140.10", 8),
    }
    for view in (information_df, status_df):
        plan = get_query_plan(view.groupBy().count())
        assert (
            view.count() == 2
            and "capacity" not in plan
            and "num_bikes_available" not in plan
        )
    assert "hashpartitioning" not in get_query_plan(views["fct_trips"])


def test_interrupted_withdrawal_completes_on_rerun(warehouse, load):
    load(
        {
            "bad.csv": make_trip_csv((1, "A", "x"), (2, "A", "x")),
            "good.csv": make_trip_csv((2, "A", "y"), (3, "A", "y")),
        }
    )
    update_warehouse(warehouse, NOW, models=select_models(["+fct_trips", "hub_trip"]))
    unaffected_df = warehouse.table("raw_trips").read([date(2024, 1, 3)])
    is_bad_file = col("source_file") == "bad.csv"
    with dying_before_commit(warehouse.table("hub_trip")):
        withdraw_trip_files(warehouse, is_bad_file)
    assert collect_sorted_rows(withdraw_trip_files(warehouse, is_bad_file)) == [
        ("fct_trips", 2, 2),
        ("hub_trip", 3, 2),
        ("link_trip_end_station", 0, 0),
        ("link_trip_start_station", 2, 2),
        ("raw_trips", 3, 2),
        ("sat_trip_details", 2, 2),
    ]
    assert main(["withdraw", "bad.csv", "--warehouse", warehouse.root]) == 0
    assert collect_sorted_rows(warehouse.read(WITHDRAWN), "started_at") == [
        (utc_datetime(2024, 1, 1, 8),)
    ]
    assert collect_sorted_rows(warehouse.read("hub_trip"), "load_dts") == [(NOW,)] * 2
    assert set(unaffected_df.inputFiles()) < set(
        warehouse.read("raw_trips").inputFiles()
    )
