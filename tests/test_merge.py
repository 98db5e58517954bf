import pytest
from pyspark.sql.functions import col, raise_error

from spokehouse.operators import merge
from spokehouse.session import create_small_dataframe
from spokehouse.sources.table import TableLayout
from tests.support.compare import collect_sorted_rows
from tests.support.conditions import get_query_plan


def test_anti_join_respects_nulls_match_and_tolerates_duplicate_stored_keys(spark):
    stored_df, incoming_df = (
        create_small_dataframe(spark, zip(keys), "key string")
        for keys in (["a", "a", None], ["a", "b", "b", None])
    )
    assert collect_sorted_rows(
        merge.anti_join_stored(stored_df, incoming_df, ["key"])
    ) == [("b",), ("b",)]
    assert collect_sorted_rows(
        merge.anti_join_stored(stored_df, incoming_df, ["key"], nulls_match=False)
    ) == [("b",), ("b",), (None,)]


def test_skewed_keys_are_aggregated_before_join_with_small_table(spark):
    counts_df = (
        spark.range(1000).selectExpr("least(id, 5) AS key").groupBy("key").count()
    )
    top_down_plan = get_query_plan(
        merge.anti_join_stored(spark.range(3).toDF("key"), counts_df, ["key"])
    )
    assert top_down_plan.index("SortMergeJoin") < top_down_plan.index("HashAggregate")


def test_upsert_keeps_initial_values_and_applies_latest_updates_including_nulls(spark):
    stored_df = create_small_dataframe(
        spark,
        [("known", None, 1), ("untouched", "old", 2)],
        "key string, name string, size int",
    )
    incoming_rows = [
        ("known", 1, "ignored", None),
        ("new", 3, "second", 8),
        ("new", 2, None, 7),
    ]
    batch_df = create_small_dataframe(
        spark, incoming_rows, "key string, line_no int, name string, size int"
    )
    merged_df = merge.upsert(
        stored_df,
        merge.deduplicate_for_upsert(batch_df, "key", ["line_no"], ["size"]),
        "key",
        ["size"],
    )
    assert collect_sorted_rows(merged_df) == [
        ("known", None, None),
        ("new", None, 8),
        ("untouched", "old", 2),
    ]


@pytest.mark.parametrize("n_words", [1, 1 << 20])
def test_split_by_keys_preserves_rows_and_matches_for_any_filter_size(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(merge, "_FILTER_WORDS", n_words)
    df = create_small_dataframe(spark, zip([*range(300), 7, None]), "key int")
    candidates_df, unmatched_df = merge.split_by_keys(df, df.filter("key < 20"))
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
    assert unmatched_df.filter("key < 20").isEmpty() and unmatched_df.count() > 150


@pytest.mark.parametrize(
    "layout",
    [
        TableLayout("part", rebalance=True),
        TableLayout("part", bucket_by="key", n_buckets=2),
    ],
)
def test_removed_keys_are_not_broadcast(spark, warehouse, monkeypatch, layout):
    table = warehouse.table("numbers", layout)
    lookup_plans = []
    original_folders_of = merge._folders_of
    table.append(spark.range(50).selectExpr("id AS key", "string(id % 2) AS part"))
    monkeypatch.setattr(
        merge,
        "_folders_of",
        lambda df: lookup_plans.append(get_query_plan(df)) or original_folders_of(df),
    )
    merge.remove_keys(
        table,
        None,
        create_small_dataframe(spark, zip([4, 4, 6, 99, None]), "key bigint"),
    )
    assert collect_sorted_rows(table.read(), "key") == collect_sorted_rows(
        spark.range(50).filter("id NOT IN (4, 6)")
    )
    assert len(lookup_plans) == 1 and "Broadcast" not in lookup_plans[0]


def test_upsert_detects_changes_without_reading_insert_only_columns(spark, warehouse):
    table = warehouse.table("sizes")
    schema = "key string, name string, size int"
    table.append(
        create_small_dataframe(
            spark, [("changed", "old", 1), ("same", "old", 2)], schema
        )
    )
    batch_df = create_small_dataframe(
        spark,
        [("changed", "other", None), ("new", None, None), ("same", "other", 2)],
        schema,
    )
    unreadable_name_df = table.locate().withColumn(
        "name", raise_error(col("name")).cast("string")
    )
    merge.upsert_into(table, unreadable_name_df, batch_df, "key", ["size"])
    assert collect_sorted_rows(table.read()) == [
        ("changed", "old", None),
        ("new", None, None),
        ("same", "old", 2),
    ]
