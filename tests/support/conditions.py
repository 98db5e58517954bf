"""Simulate large runs and job failures with Spark config overrides and fault injection."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources import files
from spokehouse.sources.table import Table

TINY_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def dying_before_commit(table: Table) -> AbstractContextManager[None]:
    """Inject and expect a failure after the table's new files are written but before they are committed."""
    return _crash_after_commits(table, commits=False)


def dying_after_commit(table: Table) -> AbstractContextManager[None]:
    """Inject and expect a failure immediately after the table's new files are committed."""
    return _crash_after_commits(table, commits=True)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def _crash_after_commits(table: Table, commits: bool) -> Iterator[None]:
    original_write = files.write_new_text

    def write_with_failure(spark: SparkSession, path: str, text: str) -> None:
        should_fail = path.startswith(f"{table.path}/")
        if commits or not should_fail:
            original_write(spark, path, text)
        if should_fail:
            raise RuntimeError("The job was killed")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="The job was killed"
    ):
        patch.setattr(files, "write_new_text", write_with_failure)
        yield
