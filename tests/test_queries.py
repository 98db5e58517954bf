"""Compare each built-in query with its reference SQL on typical, edge-case and empty datasets."""

import re
from functools import partial

import pytest

from spokehouse.catalog import discover_dataset_queries
from spokehouse.session import run_concurrently
from tests.support.compare import (
    REFERENCE_SQL,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.conditions import get_query_plan

QUERIES = discover_dataset_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in REFERENCE_SQL])
def test_query_matches_reference_sql(spark, sample_city, rough_city, empty_city, name):
    def run_and_compare(dataset_dir):
        result_df = QUERIES[name](spark, dataset_dir)
        assert_same_rows(result_df, run_sql(dataset_dir, REFERENCE_SQL.statement(name)))
        return result_df

    results = run_concurrently(
        spark,
        [
            partial(run_and_compare, dataset_dir)
            for dataset_dir in (sample_city, rough_city, empty_city)
        ],
    )
    plan = get_query_plan(results[0])
    assert not any(
        slow_operator in plan
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
    assert not re.search(
        "^Condition : .*from_json", plan, re.MULTILINE
    ), "A pushed-down filter parses documents again"


def test_queries_without_reference_sql_handle_empty_sources(spark, empty_city):
    def run_query(name):
        return collect_sorted_rows(QUERIES[name](spark, empty_city))

    names = [name for name in QUERIES if name not in REFERENCE_SQL]
    results = dict(
        zip(
            names, run_concurrently(spark, [partial(run_query, name) for name in names])
        )
    )
    assert {
        (status, n_rows) for _, status, n_rows in results.pop("warehouse_build")
    } == {("built", 0)}
    assert results == dict.fromkeys(results, [])
