from datetime import datetime

import pytest

from spokehouse.functions.times import utc_datetime
from spokehouse.plans.build import DEFAULT_MODELS, UPSTREAM, build_warehouse
from spokehouse.plans.queries import warehouse_build
from spokehouse.sources.datasets import FEEDS
from spokehouse.vault.models import TRIP_MODELS
from tests.support.compare import collect_sorted_rows, select
from tests.support.conditions import dying_before_commit, get_query_plan
from tests.support.inputs import (
    make_document,
    make_documents_df,
    make_trip,
    make_trips_df,
)

NEW_YEAR = utc_datetime(2024, 1, 1)
QUAY_STATION = {
    "station_id": "1",
    "short_name": "A",
    "name": "Quay",
    "lat": 1,
    "lon": 2,
    "region_id": "R",
}


def sources(spark, *stations):
    trip = make_trip(
        started_at=NEW_YEAR,
        ended_at=utc_datetime(2024, 1, 1, 0, 1, 30),
        start_station_id=" a",
        end_station_id="Z",
    )
    docs = [
        make_document(*stations),
        make_document({"station_id": "1"}),
        make_document({"region_id": "R"}, array="regions"),
    ]
    feed_dfs = {
        feed.table: make_documents_df(spark, (NEW_YEAR, doc))
        for feed, doc in zip(FEEDS, docs)
    }
    return {"raw_trips": make_trips_df(spark, trip), **feed_dfs}.get


def test_clean_build_publishes_all_models_and_fact_avoids_shuffle(spark, warehouse):
    report = build_warehouse(
        warehouse, sources(spark, QUAY_STATION), NEW_YEAR, models=UPSTREAM
    )
    assert report.passed and len(report.tests) == 14
    assert collect_sorted_rows(report.sizes()) == [
        (model, 1) for model in sorted(UPSTREAM)
    ]
    fact_df = spark.table("fct_trips")
    columns = (
        "started_at",
        "duration_minutes",
        "start_station_name_clean",
        "end_station_name_clean",
    )
    assert collect_sorted_rows(fact_df, *columns) == [
        (datetime(2024, 1, 1), 1.5, "Quay", None)
    ]
    assert "hashpartitioning" not in get_query_plan(fact_df)


def test_failed_quality_check_leaves_downstream_tables_unchanged(spark, warehouse):
    build_warehouse(warehouse, sources(spark, QUAY_STATION), NEW_YEAR)
    report = build_warehouse(
        warehouse,
        sources(spark, QUAY_STATION | {"name": "Renamed", "lat": None}),
        NEW_YEAR,
    )
    statuses = {
        model: (status, blockers)
        for model, status, blockers in collect_sorted_rows(report.statuses())
    }
    assert not report.passed
    assert statuses["stg_station_information"] == ("failed", [])
    assert (
        statuses["dim_station"]
        == statuses["fct_trips"]
        == ("skipped", ["stg_station_information"])
    )
    assert statuses["hub_trip"] == statuses["dim_region"] == ("built", [])
    assert collect_sorted_rows(warehouse.read("sat_station_information"), "name") == [
        ("Quay",)
    ]


def test_skipped_models_are_not_written(spark, warehouse):
    build_warehouse(warehouse, sources(spark, QUAY_STATION, QUAY_STATION), NEW_YEAR)
    unaffected_models = [
        "dim_region",
        "hub_region",
        "sat_region_information",
        *(model.name for model in TRIP_MODELS),
    ]
    assert warehouse.table_names() == sorted(unaffected_models)


def test_rerun_completes_interrupted_build(spark, warehouse):
    sources_with_duplicates = sources(
        spark, QUAY_STATION, QUAY_STATION | {"name": "Dock"}
    )
    with dying_before_commit(warehouse.table("link_trip_start_station")):
        build_warehouse(warehouse, sources_with_duplicates, NEW_YEAR, gate=False)
    report = build_warehouse(
        warehouse, sources_with_duplicates, utc_datetime(2024, 2, 1), gate=False
    )
    models_with_duplicates = {
        "stg_station_information",
        "sat_station_information",
        "dim_station",
        "fct_trips",
    }
    assert dict(collect_sorted_rows(report.sizes())) == {
        model: 2 if model in models_with_duplicates else 1 for model in DEFAULT_MODELS
    }
    assert collect_sorted_rows(warehouse.read("hub_trip"), "load_dts") == [(NEW_YEAR,)]
    assert not report.passed


def test_rejects_unknown_model(spark, warehouse):
    with pytest.raises(ValueError, match="hub_bike"):
        build_warehouse(warehouse, sources(spark), NEW_YEAR, models=["hub_bike"])


def test_build_from_latest_snapshots_matches_reference_sql(spark, city):
    latest_snapshots = {
        feed.table: select(
            city, f"FROM {feed.table} ORDER BY ts DESC, doc DESC LIMIT 1"
        )
        for feed in FEEDS
    }
    expected = [
        (
            model,
            status,
            (
                None
                if status == "skipped"
                else len(select(city, f"FROM {model}", **latest_snapshots))
            ),
        )
        for model, status, _ in collect_sorted_rows(
            select(city, "FROM dq_quality_gate", **latest_snapshots)
        )
    ]
    assert collect_sorted_rows(warehouse_build(spark, city)) == expected
