"""Compare Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokehouse.sources.datasets import SCHEMAS
from spokehouse.sql_twins import SqlQueryRegistry

REFERENCE_SQL = SqlQueryRegistry()


def run_sql(dataset_dir: str, statement: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB statement on a dataset's source tables, replacing any that are named in `overrides`."""
    with _connect() as connection:
        for name in SCHEMAS:
            if name in overrides:
                connection.register(name, overrides[name])
            else:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{dataset_dir}/{name}.parquet'"
                )
        return connection.sql(statement).to_arrow_table()


def select(dataset_dir: str, statement: str, **overrides: pa.Table) -> pa.Table:
    """Like `run_sql`, but the statement may also reference the library's SQL files by name."""
    return run_sql(dataset_dir, REFERENCE_SQL.complete(statement), **overrides)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual_table = _to_sorted_arrow(actual)
    expected_table = _to_sorted_arrow(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"Columns\n{actual_table.schema}\ninstead of\n{expected_table.schema}"
    if len(actual_table) != len(expected_table) or not all(
        map(_are_close, actual_table.columns, expected_table.columns)
    ):
        actual_rows, expected_rows = (
            set(map(str, collect_sorted_rows(table)))
            for table in (actual_table, expected_table)
        )
        unexpected = sorted(actual_rows - expected_rows)
        missing = sorted(expected_rows - actual_rows)
        raise AssertionError(
            f"{len(actual_table)} rows for {len(expected_table)}\nsurplus: {unexpected[:3]}\nmissing: {missing[:3]}"
        )


def collect_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return sorted rows with nulls last and timestamps in UTC, regardless of the system time zone."""
    table = _to_sorted_arrow(data.select(list(columns)) if columns else data)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _connect() -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    return connection


def _to_sorted_arrow(data: DataFrame | pa.Table) -> pa.Table:
    with _connect() as connection:
        connection.register(
            "unsorted", data.toArrow() if isinstance(data, DataFrame) else data
        )
        return connection.sql("SELECT * FROM unsorted ORDER BY ALL").to_arrow_table()


def _are_close(found: pa.ChunkedArray, wanted: pa.ChunkedArray) -> bool:
    if not pa.types.is_floating(found.type):
        return found.equals(wanted)
    same_nulls = found.is_null().equals(wanted.is_null())
    return same_nulls and np.allclose(
        found.to_numpy(), wanted.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
    )
