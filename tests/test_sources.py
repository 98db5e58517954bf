from datetime import date
from pathlib import Path

import pytest

from spokehouse.session import run_concurrently, create_small_dataframe
from spokehouse.sources import files
from spokehouse.sources.lines import first_lines, number_lines
from spokehouse.sources.scratch import (
    prepare_lookup_table,
    materialize,
    scratch_path,
    scratch_scope,
)
from spokehouse.sources.table import TableLayout, WriteCheckpoint
from spokehouse.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.conditions import (
    TINY_SPLIT_CONF,
    dying_before_commit,
    get_query_plan,
    settings,
)
from tests.support.inputs import make_csv_lines, write_files

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
SCHEMA = "key string, day date"
LAYOUTS = [
    TableLayout(),
    TableLayout(partition_by="day"),
    TableLayout(bucket_by="key", n_buckets=2),
]


def make_df(spark, *rows):
    return create_small_dataframe(spark, rows, SCHEMA)


@pytest.fixture(params=LAYOUTS, ids=["plain", "partitioned", "bucketed"])
def table(request, spark, warehouse):
    table = warehouse.table("things", request.param)
    table.append(make_df(spark, ("a", MONDAY), ("b", None)))
    return table


def test_read_snapshot_is_isolated_from_later_writes(spark, table):
    snapshot_df = table.read()
    table.append(make_df(spark, ("c", MONDAY)))
    table.replace(table.read().filter("key != 'a'"))
    assert collect_sorted_rows(snapshot_df) == [("a", MONDAY), ("b", None)]
    assert collect_sorted_rows(table.read()) == [("b", None), ("c", MONDAY)]


def test_failed_write_leaves_table_unchanged(spark, table):
    with dying_before_commit(table):
        table.append(make_df(spark, ("lost", TUESDAY)))
    assert collect_sorted_rows(table.read(), "key") == [("a",), ("b",)]
    assert len(table.unused_folders()) == 1


def test_checkpointed_append_is_idempotent_and_rejects_older_steps(spark, table):
    for step in (0, 0, 1):
        table.append(
            make_df(spark, (f"step {step}", None)), WriteCheckpoint("job", step)
        )
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.append(make_df(spark, ("started over", None)), WriteCheckpoint("job", 0))
    assert table.read().count() == 4
    assert (table.last_step("job"), table.last_step("another job")) == (1, -1)


def test_compaction_preserves_rows(spark, table):
    table.append(make_df(spark, ("c", MONDAY)))
    table.append(make_df(spark))
    table.create("other int").compact()
    assert collect_sorted_rows(table.read(), "key") == [("a",), ("b",), ("c",)]
    assert table.unused_folders()


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    table = warehouse.table("things", TableLayout(partition_by="day"))
    table.append(make_df(spark, ("a", MONDAY), ("b", TUESDAY), ("c", None)))
    original_files = table.read([TUESDAY]).inputFiles()
    table.replace_partitions([MONDAY, None], make_df(spark, ("new", MONDAY)))
    assert collect_sorted_rows(table.read()) == [("b", TUESDAY), ("new", MONDAY)]
    assert table.read([TUESDAY]).inputFiles() == original_files


def test_read_distinguishes_missing_table_from_empty_table(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("things")
    assert warehouse.table("things").create(SCHEMA).read().count() == 0
    assert warehouse.table_names() == ["things"]


def test_version_file_is_never_overwritten(spark, tmp_path):
    files.write_new_text(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.write_new_text(spark, f"{tmp_path}/1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first"


def test_bucket_count_scales_with_initial_load_unless_configured(spark, warehouse):
    small_df = spark.range(1)
    large_df = spark.range(0, 800, 1, numPartitions=800)
    assert [warehouse.buckets_for(small_df), warehouse.buckets_for(large_df)] == [
        spark.sparkContext.defaultParallelism,
        100,
    ]
    assert Warehouse(spark, warehouse.root, n_buckets=7).buckets_for(large_df) == 7


def test_lookup_table_is_broadcast_only_below_size_threshold(spark):
    facts_df = spark.range(2000)
    lookup_df = spark.range(1000).selectExpr("id", "repeat('x', 100) AS name")
    broadcast_join_df, shuffle_join_df = (
        facts_df.join(prepare_lookup_table(lookup_df, threshold), "id", "left")
        for threshold in (200_000, 50_000)
    )
    assert "BroadcastHashJoin" in get_query_plan(broadcast_join_df)
    assert "Broadcast" not in get_query_plan(shuffle_join_df)
    assert collect_sorted_rows(broadcast_join_df) == collect_sorted_rows(
        shuffle_join_df
    )


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(spark, [lambda: scratch_path(spark, "note")])
        spark.range(1).write.parquet(scoped_path)
    assert scoped_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert not files.exists(spark, scoped_path)
    assert unscoped_df.count() == 3


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_lines_are_numbered_across_file_splits(spark, landing):
    lines_by_path = {
        "a [1]+%20.csv": [f"line {number}" * (number % 9) for number in range(1, 700)],
        "trips/b.csv": ["only"],
    }
    write_files(
        landing.root,
        {path: "\r\n".join(lines) for path, lines in lines_by_path.items()},
    )
    with settings(spark, TINY_SPLIT_CONF):
        lines_df = landing.scan_lines(lines_by_path)
        assert lines_df.select("split_start").distinct().count() > 5
        assert collect_sorted_rows(
            number_lines(lines_df), "file_path", "line_no", "line_text"
        ) == make_csv_lines(lines_by_path)
        assert collect_sorted_rows(first_lines(lines_df)) == [
            (path, lines[0]) for path, lines in lines_by_path.items()
        ]


def test_trip_files_lists_only_csv_files_in_root_or_trips_directory(landing):
    assert (landing.trip_files(), landing.newest_snapshot()) == ([], None)
    paths = [
        "z.csv",
        "trips/a.csv",
        "a.csv",
        "b.CSV",
        "c.csv.tmp",
        "backup/d.csv",
        "trips/old/e.csv",
    ]
    write_files(landing.root, dict.fromkeys(paths, "header"))
    Path(landing.root, "folder.csv").mkdir()
    assert [file.name for file in landing.trip_files()] == [
        "a.csv",
        "trips/a.csv",
        "z.csv",
    ]
