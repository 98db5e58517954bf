"""Builders for small synthetic test inputs: trips, documents, archives and dataset directories."""

from __future__ import annotations

import hashlib
import io
import json
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokehouse.session import create_small_dataframe
from spokehouse.sources.datasets import DOCUMENT_SCHEMA, SCHEMAS, TRIP_SCHEMA

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TRIP_ID_COLUMNS = (
    "started_at",
    "ended_at",
    "start_station_id",
    "end_station_id",
    "member_casual",
    "rideable_type",
)


def make_trip(**values: object) -> tuple:
    """Build a raw trip row. Omitted columns are null, except `trip_id`, which is derived as in the loader."""
    natural_key = "|".join(
        "" if values.get(name) is None else str(values[name])
        for name in _TRIP_ID_COLUMNS
    )
    values.setdefault("trip_id", hashlib.md5(natural_key.encode()).hexdigest())
    return tuple(values.get(name) for name in _arrow_schema(TRIP_SCHEMA).names)


def make_trips_df(spark: SparkSession, *trips: tuple) -> DataFrame:
    return create_small_dataframe(spark, trips, TRIP_SCHEMA)


def make_document(
    *elements: object, array: str = "stations", **top_level: object
) -> str:
    """Build a feed snapshot as a JSON string."""
    return json.dumps({"data": {array: elements}, **top_level}, ensure_ascii=False)


def make_documents_df(
    spark: SparkSession, *documents: tuple[datetime, str]
) -> DataFrame:
    return create_small_dataframe(spark, documents, DOCUMENT_SCHEMA)


def make_trip_csv(*trips: tuple[int, str, str]) -> str:
    """Build CSV text of ten-minute trips from (day in January 2024, start station ID, start station name) tuples."""
    lines = [
        f"2024-01-{day:02} 08:00:00,1/{day}/2024 8:10,{station_id},{station_name}\n"
        for day, station_id, station_name in trips
    ]
    return "".join(
        ["started_at,ended_at,start_station_id,start_station_name\n", *lines]
    )


def make_csv_lines(files: dict[str, Sequence[str]]) -> list[tuple[str, int, str]]:
    return [
        (path, line_number, text)
        for path, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]


def make_csv_lines_df(
    spark: SparkSession, files: dict[str, Sequence[str]]
) -> DataFrame:
    return create_small_dataframe(
        spark, make_csv_lines(files), SCHEMAS["trip_csv_lines"]
    )


def make_zip_archive(
    *members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def write_files(root: Path | str, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def write_dataset(dataset_dir: Path, **sources: Iterable[tuple]) -> str:
    """Write one Parquet file per source to `dataset_dir`. Omitted sources are written as empty tables."""
    for name, ddl in SCHEMAS.items():
        schema = _arrow_schema(ddl)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in sources.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), dataset_dir / f"{name}.parquet"
        )
    return str(dataset_dir)


def _arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, ddl.split(","))
    )
