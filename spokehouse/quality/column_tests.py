"""Declarative not-null, unique and relationship tests that run in a single scan per model.

A model may be pre-aggregated, with each row representing `n_copies` identical rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, explode, expr, lit

from spokehouse.session import create_small_dataframe, union_all
from spokehouse.staging.feeds import N_COPIES
from spokehouse.staging.models import (
    STG_INFORMATION,
    STG_REGIONS,
    STG_STATUS,
    STG_TRIPS,
)


@dataclass(frozen=True)
class ColumnTest:
    model: str
    column: str
    test: str
    parent: str | None = None
    """For relationship tests, the referenced model. Its column of the same name must contain every value."""


def not_null(model: str, *columns: str) -> list[ColumnTest]:
    return [ColumnTest(model, column, "not_null") for column in columns]


def unique(model: str, *columns: str) -> list[ColumnTest]:
    return [ColumnTest(model, column, "unique") for column in columns]


def relationships(model: str, *columns: str, parent: str) -> list[ColumnTest]:
    return [ColumnTest(model, column, "relationships", parent) for column in columns]


# Tests run against the staging models during a build.
STAGING_TESTS = (
    *not_null(STG_INFORMATION, "station_id", "short_name", "lat", "lon"),
    *unique(STG_INFORMATION, "station_id", "short_name"),
    *not_null(STG_STATUS, "station_id", "short_name"),
    *relationships(STG_STATUS, "station_id", "short_name", parent=STG_INFORMATION),
    *not_null(STG_REGIONS, "region_id"),
    *unique(STG_REGIONS, "region_id"),
    *not_null(STG_TRIPS, "trip_id"),
    *unique(STG_TRIPS, "trip_id"),
)

_TEST_KEY_COLUMNS = ["model", "column_name", "test"]


def get_tested_columns(
    model: str, tests: Sequence[ColumnTest] = STAGING_TESTS
) -> list[str]:
    """Return the model's columns that the tests reference."""
    return list(
        dict.fromkeys(
            test.column for test in tests if model in (test.model, test.parent)
        )
    )


def run_tests(
    models: Mapping[str, DataFrame], tests: Sequence[ColumnTest] = STAGING_TESTS
) -> DataFrame:
    """Return one result row per test. `n_failures` counts duplicated values for unique tests, otherwise failing rows."""
    failures = find_failing_values(models, tests).selectExpr(
        *_TEST_KEY_COLUMNS, "IF(test = 'unique', 1, n_rows) AS n_failures"
    )
    zero_counts = [(test.model, test.column, test.test, 0) for test in tests]
    by_test = failures.union(
        create_small_dataframe(failures.sparkSession, zero_counts, failures.schema)
    ).groupBy(*_TEST_KEY_COLUMNS)
    return by_test.agg(F.sum("n_failures").alias("n_failures")).selectExpr(
        "*", "n_failures = 0 AS passed"
    )


def find_failing_values(
    models: Mapping[str, DataFrame], tests: Sequence[ColumnTest] = STAGING_TESTS
) -> DataFrame:
    """Return each `value` that fails a test, cast to string, with its row count."""
    related_models = {
        name for test in tests if test.parent for name in (test.model, test.parent)
    }
    counts = [
        _value_counts(name, models[name], tests)
        for name in sorted({t.model for t in tests} - related_models)
    ]
    if related_models:
        # After aggregation each value has one row per model, so window partitions stay small even for skewed values.
        found_in = collect_list("model").over(
            Window.partitionBy("column_name", "value")
        )
        related_counts = union_all(
            _value_counts(name, models[name], tests) for name in sorted(related_models)
        )
        counts.append(related_counts.withColumn("found_in", found_in))
    failed_tests = array(
        *(
            expr(f"IF({_failure_condition(test)}, '{test.test}', NULL)")
            for test in tests
        )
    )
    results = union_all(counts).withColumn("test", explode(failed_tests))
    return results.filter("test IS NOT NULL").select(
        *_TEST_KEY_COLUMNS, "value", "n_rows"
    )


def _value_counts(model: str, df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Count rows by column and value. For columns with only a not-null test, count only nulls."""
    compared_columns = get_tested_columns(
        model, [test for test in tests if test.test != "not_null"]
    )
    columns = get_tested_columns(model, tests)
    row_weight = col(N_COPIES) if N_COPIES in df.columns else lit(1)
    string_values = df.select(
        row_weight.alias(N_COPIES), *(col(column).cast("string") for column in columns)
    )
    unpivoted = string_values.unpivot(N_COPIES, columns, "column_name", "value")
    tested_values = unpivoted.filter(
        col("value").isNull() | col("column_name").isin(compared_columns)
    )
    counts = tested_values.groupBy("column_name", "value").agg(
        F.sum(N_COPIES).alias("n_rows")
    )
    return counts.withColumn("model", lit(model))


def _failure_condition(test: ColumnTest) -> str:
    predicate = {
        "not_null": "value IS NULL",
        "unique": "value IS NOT NULL AND n_rows > 1",
        "relationships": f"value IS NOT NULL AND NOT array_contains(found_in, '{test.parent}')",
    }[test.test]
    return f"model = '{test.model}' AND column_name = '{test.column}' AND {predicate}"
