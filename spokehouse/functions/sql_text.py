"""SQL generation for catalog views and tables, which can't be defined with DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession


def quote_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_select_sql(spark: SparkSession, query: str, *columns: Column | str) -> str:
    """Build SQL that selects column expressions from a query, so views and jobs can share the same definitions."""
    expressions = (
        spark.sql(query)
        .alias("source")
        .select(*columns)
        ._jdf.queryExecution()
        .analyzed()
        .expressions()
    )
    return f"SELECT {', '.join(expressions.apply(i).sql() for i in range(expressions.size()))} FROM ({query}) AS source"
