from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from spokehouse.functions.times import utc_datetime
from spokehouse.operators.vault import load_in_buckets
from spokehouse.sources.datasets import INFORMATION, read_source
from spokehouse.sources.table import Table
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging import feeds
from spokehouse.staging.feed_profiles import profile_schema_drift
from spokehouse.staging.queries import stg_trips
from spokehouse.staging.trips import stage_trips
from spokehouse.vault import history, models, queries
from spokehouse.vault.loading import with_load_dts
from tests.support.compare import assert_same_rows, collect_sorted_rows, select
from tests.support.conditions import dying_before_commit, get_query_plan
from tests.support.inputs import (
    make_document,
    make_documents_df,
    make_trip,
    make_trips_df,
)

JANUARY, FEBRUARY, MARCH = (utc_datetime(2024, month, 1) for month in (1, 2, 3))


def staged_trips(spark, load_time, *trips):
    rows = [
        make_trip(
            trip_id=trip_id,
            started_at=JANUARY,
            start_station_id=station_id,
            member_casual=rider_type,
        )
        for trip_id, station_id, rider_type in trips
    ]
    return with_load_dts(stage_trips(make_trips_df(spark, *rows)), load_time)


def make_staged_stations(spark, ts, *stations):
    return with_load_dts(
        feeds.station_information(
            make_documents_df(spark, (ts, make_document(*stations)))
        )
    )


def corrupt_partitions(table: Table, *partitions: str) -> None:
    """Overwrite the given partitions' Parquet files with zeros so that any load that reads them fails."""
    for partition in partitions:
        paths = list(Path(table.path).glob(f"data/*/*={partition}/*.parquet"))
        assert paths
        for path in paths:
            path.write_bytes(bytes(path.stat().st_size))


def test_cutoff_filter_and_projection_are_pushed_down(spark, sample_city):
    plan = get_query_plan(stg_trips(spark, sample_city).select("trip_id"))
    assert "LessThan(started_at" in plan
    assert "ReadSchema: struct<trip_id:string,started_at:timestamp>" in plan


def test_type_mismatch_does_not_affect_other_fields_or_elements(spark):
    mistyped_station = {
        "short_name": 7,
        "rental_methods": "KEY",
        "rental_uris": [1],
        "capacity": {"a": 1},
        "lat": "1.5",
    }
    payloads = [
        make_document(mistyped_station, {"short_name": "B"}),
        make_document(3, "text", None, [{}], {"short_name": "C"}),
    ]
    payloads += [
        "[]",
        '{"data": []}',
        '{"data": {"stations": {"short_name": "not in an array"}}}',
    ]
    staged_df = feeds.station_information(
        make_documents_df(spark, *((JANUARY, payload) for payload in payloads))
    )
    assert collect_sorted_rows(
        staged_df, "short_name", "rental_methods", "capacity", "lat", "rental_uri_ios"
    ) == [
        ("7", [], None, 1.5, None),
        ("B", [], None, None, None),
        ("C", [], None, None, None),
    ]


@pytest.mark.parametrize(
    "stray", ["", "7, "], ids=["objects only", "with a stray element"]
)
def test_numeric_id_preserves_original_digits(spark, stray):
    element = r'{"short_name" : 6140.10, "region_id":12345678.50, "name": "\"name\": 1.50", "lat": 1.50}'
    documents_df = make_documents_df(
        spark, (JANUARY, f'{{"data": {{"stations": [{stray}{element}]}}}}')
    )
    staged_df = feeds.station_information(
        documents_df, "short_name", "region_id", "name", "lat"
    )
    assert collect_sorted_rows(staged_df) == [
        (JANUARY, "6140.10", "12345678.50", '"name": 1.50', 1.5)
    ]


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    payload = r'{"v": 1, "v": 2, "data": {"regions": [{"a": 1, "a": "true", "b\":": {"c": 1}}, "{\"d\": 1}", {"a": -1}]}}'
    drift_df = profile_schema_drift(
        lambda _: make_documents_df(spark, (JANUARY, payload))
    )
    expected = [("a", "number", 1), ("a", "string", 1), ('b":', "object", 1)]
    assert collect_sorted_rows(drift_df, "field", "json_type", "n_elements") == expected


def test_trip_load_reads_only_affected_month_partitions(spark, warehouse):
    def load_trips(*start_times):
        rows = [
            make_trip(started_at=start_time, start_station_id="A", end_station_id="B")
            for start_time in start_times
        ]
        load_in_buckets(
            warehouse,
            models.TRIP_MODELS,
            with_load_dts(stage_trips(make_trips_df(spark, *rows)), MARCH),
        )

    load_trips(utc_datetime(2024, 2, 29, 23, 59), MARCH)
    tables = [warehouse.table(model.name) for model in models.TRIP_MODELS]
    for table in tables:
        corrupt_partitions(table, "2024-02-01")
    load_trips(MARCH, utc_datetime(2024, 3, 10, 2, 30, 0, 5), None)
    assert [table.read([MARCH.date()]).count() for table in tables] == [2] * 4


def test_incremental_trip_load_reads_batch_once(spark, warehouse):
    staged_df = staged_trips(spark, JANUARY, ("a", "S1", "member"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    models.HUB_TRIP.load(warehouse, staged_df)
    models.HUB_TRIP.load(warehouse, staged_df.mapInArrow(count_rows, staged_df.schema))
    assert (rows_read.value, warehouse.read("hub_trip").count()) == (1, 1)


def test_bucket_count_accounts_for_existing_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr("spokehouse.operators.vault._WRITES_PER_MEASURE", 1)
    monkeypatch.setattr(
        Warehouse, "buckets_for", lambda _, batch, *existing: 9 if existing else 2
    )
    for keys in ("ab", "bc"):
        models.HUB_TRIP.load(
            warehouse,
            staged_trips(spark, JANUARY, *((key, None, None) for key in keys)),
        )
    assert warehouse.table("hub_trip").layout.n_buckets == 9
    assert collect_sorted_rows(warehouse.read("hub_trip"), "bk_trip_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_trip_with_changed_start_is_deduplicated_across_months_as_buckets_grow(
    spark, warehouse, monkeypatch
):
    original_trip = make_trip(started_at=JANUARY)
    for n_buckets, rows in (
        (2, [original_trip]),
        (9, [make_trip(trip_id=original_trip[0], started_at=MARCH), make_trip()]),
    ):
        monkeypatch.setattr(Warehouse, "buckets_for", lambda *_, n=n_buckets: n)
        models.HUB_TRIP.load(
            warehouse, with_load_dts(stage_trips(make_trips_df(spark, *rows)), MARCH)
        )
        assert warehouse.table("hub_trip").layout.n_buckets == n_buckets
    assert warehouse.read("hub_trip").count() == 2


def test_status_load_reads_only_affected_date_partitions(spark, warehouse):
    def load_reports(*report_times):
        payload = make_document(
            *(
                {"station_id": "1", "last_reported": epoch_seconds}
                for epoch_seconds in report_times
            )
        )
        reports_df = feeds.status_reports(make_documents_df(spark, (MARCH, payload)))
        models.SAT_STATUS.load(
            warehouse, with_load_dts(reports_df.withColumn("short_name", lit("A")))
        )

    load_reports(None, 0, JANUARY.timestamp())
    corrupt_partitions(table := warehouse.table("sat_station_status"), "2024-01-01")
    load_reports(None, 0, 1)
    expected = [
        (utc_datetime(1970, 1, 1),),
        (utc_datetime(1970, 1, 1, 0, 0, 1),),
        (None,),
    ]
    assert (
        collect_sorted_rows(table.read([None, "1970-01-01"]), "last_reported")
        == expected
    )


def test_trip_tables_deduplicate_keys_and_are_insert_only(spark, warehouse):
    first_df = staged_trips(
        spark,
        JANUARY,
        ("a", "S1", "member"),
        (" A", "s1 ", "member"),
        ("b", None, None),
    )
    second_df = staged_trips(
        spark,
        FEBRUARY,
        ("a", "S2", "casual"),
        ("c", "S1", "casual"),
        (None, "S1", "no key"),
    )
    for staged_df in (first_df, second_df, second_df):
        for model in (models.HUB_TRIP, models.LINK_TRIP_START, models.SAT_TRIP):
            model.load(warehouse, staged_df)
    hub_df = warehouse.read("hub_trip")
    details_df = warehouse.read("sat_trip_details")
    assert collect_sorted_rows(hub_df, "bk_trip_id", "load_dts") == [
        (" A", JANUARY),
        ("b", JANUARY),
        ("c", FEBRUARY),
    ]
    assert collect_sorted_rows(details_df, "member_casual", "load_dts") == [
        ("casual", FEBRUARY),
        ("member", JANUARY),
        (None, JANUARY),
    ]
    assert collect_sorted_rows(
        warehouse.read("link_trip_start_station"), "load_dts"
    ) == [(JANUARY,), (FEBRUARY,), (FEBRUARY,)]


@pytest.mark.parametrize("model", models.TRIP_MODELS, ids=lambda model: model.name)
def test_incremental_trip_load_shuffles_batch_once_without_shuffling_target(
    spark, warehouse, monkeypatch, model
):
    staged_df = staged_trips(
        spark, JANUARY, ("a", "S1", "member"), ("b", "S2", "member")
    )
    staged_df = staged_df.withColumn("end_station_id", lit("S3"))
    model.load(warehouse, staged_df)
    plans = []
    monkeypatch.setattr(Table, "append", lambda _, df: plans.append(get_query_plan(df)))
    model.load(warehouse, staged_df)
    assert plans[0].count("hashpartitioning") == 1 and "Bucketed: true" in plans[0]


def test_region_name_is_stored_only_for_its_earliest_occurrences(spark, warehouse):
    polls = {
        JANUARY: {"1": "Docks", "2": "Docks"},
        FEBRUARY: {"1": "Quay", "3": "Docks"},
        MARCH: {"1": "Docks"},
    }
    for ts, names in polls.items():
        payload = make_document(
            *(
                {"region_id": region_id, "name": name}
                for region_id, name in names.items()
            ),
            array="regions",
        )
        models.SAT_REGION.load(
            warehouse,
            with_load_dts(
                feeds.system_regions(make_documents_df(spark, (ts, payload)))
            ),
        )
    stored_rows = collect_sorted_rows(
        warehouse.read("sat_region_information"), "region_name", "load_dts"
    )
    assert stored_rows == [("Docks", JANUARY), ("Docks", JANUARY), ("Quay", FEBRUARY)]


@pytest.mark.parametrize(
    ("syncs_columns", "column", "values"),
    [(True, "capacity", [None, 9]), (False, "station_type", ["classic", None])],
)
def test_schema_evolves_only_when_column_sync_is_enabled(
    spark, warehouse, syncs_columns, column, values
):
    station = {
        "short_name": "A",
        "name": "Quay",
        "station_type": "classic",
        "capacity": 9,
    }
    for ts, attribute in ((JANUARY, "station_type"), (FEBRUARY, "capacity")):
        model = replace(
            models.SAT_STATION,
            attributes=("name", attribute),
            syncs_columns=syncs_columns,
        )
        model.load(warehouse, make_staged_stations(spark, ts, station))
    stored_df = warehouse.read(models.SAT_STATION.name)
    assert stored_df.columns[1:3] == ["name", column]
    assert collect_sorted_rows(stored_df, "load_dts", column) == list(
        zip((JANUARY, FEBRUARY), values)
    )


def test_status_satellite_deduplicates_reports(spark, city):
    satellite_df = queries.sat_station_status(spark, city)
    assert_same_rows(
        satellite_df.drop("hash_diff"), select(city, "FROM distinct_status_reports")
    )
    attributes = feeds.STATUS_ATTRIBUTES
    distinct_counts = {
        satellite_df.select(*columns).distinct().count()
        for columns in (attributes, ["hash_diff"])
    }
    assert distinct_counts == {
        satellite_df.select(*attributes, "hash_diff").distinct().count()
    }


def test_late_arriving_snapshot_splits_history_version(spark, warehouse):
    def merge_snapshots(*polls):
        documents = [
            (ts, make_document({"short_name": "A", "name": name})) for ts, name in polls
        ]
        merged_df = history.merge_station_history(
            warehouse, make_documents_df(spark, *documents)
        )
        return collect_sorted_rows(
            merged_df, "version_no", "name", "valid_from", "valid_to"
        )

    assert merge_snapshots((JANUARY, "Quay"), (MARCH, "Quay")) == [
        (1, "Quay", JANUARY, None)
    ]
    expected = [
        (1, "Quay", JANUARY, FEBRUARY),
        (2, "Dock", FEBRUARY, MARCH),
        (3, "Quay", MARCH, None),
    ]
    assert merge_snapshots((FEBRUARY, "Dock")) == expected
    assert merge_snapshots() == expected


def test_history_merge_handles_out_of_order_batches_and_recovers_from_failure(
    spark, warehouse, rough_city
):
    documents_df = read_source(spark, rough_city, INFORMATION.table)
    first_df, second_df, third_df = (
        documents_df.filter(pmod(F.hash("doc"), lit(3)) == bucket)
        for bucket in range(3)
    )
    history.merge_station_history(warehouse, first_df)
    with dying_before_commit(warehouse.table(history.HISTORY)):
        history.merge_station_history(warehouse, second_df)
    assert_same_rows(
        history.merge_station_history(warehouse, third_df),
        select(rough_city, "FROM sat_station_history"),
    )


def test_deduplicated_feed_loads_same_rows_as_full_feed(spark, warehouse, rough_city):
    deduplicated_df = feeds.deduplicate_feed_rows(
        feeds.station_information(read_source(spark, rough_city, INFORMATION.table))
    )
    for model in models.STATION_MODELS:
        model.load(warehouse, with_load_dts(deduplicated_df))
        assert_same_rows(
            warehouse.read(model.name), select(rough_city, f"FROM {model.name}")
        )
