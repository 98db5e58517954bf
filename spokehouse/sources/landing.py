"""Readers for the landing zone, where files arrive for ingestion.

    <landing>/NAME.csv, <landing>/trips/NAME.csv      trip files
    <landing>/feeds/YYYYMMDDTHHMMSSZ/<feed>.json      one directory per poll

Spark's readers skip names that start with '.' or '_' and can't open those with a colon; such trip files are read
through Arrow instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.streaming import DataStreamReader

from spokehouse.functions import ColumnOrName, as_column
from spokehouse.session import create_small_dataframe
from spokehouse.sources import files, line_tasks
from spokehouse.sources.datasets import FEEDS
from spokehouse.sources.files import FileInfo

TRIPS_FOLDER = "trips"
FEEDS_FOLDER = "feeds"

# Streams process a backlog in micro-batches of about two splits per core. Batching does not affect any job's result.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

_SNAPSHOT_FOLDERS = "[0-9]" * 8 + "T" + "[0-9]" * 6 + "Z"
_FEED_FILES = "{" + ",".join(feed.name for feed in FEEDS) + "}.json"
_FEED_FILE_SCHEMA = "snapshot_dir string, feed string, doc string"
_UNSUPPORTED_NAME_PATTERN = re.compile(r"(^|/)[._][^/]*$|:")
_ARROW_SPLIT_BYTES = 128 * 1024 * 1024

# Pickle the task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(line_tasks)


def is_trip_file(file_path: ColumnOrName, trips_folder: str = TRIPS_FOLDER) -> Column:
    """Check whether the trip loader accepts a path, given relative to the landing directory."""
    return as_column(file_path).rlike(rf"^({re.escape(trips_folder)}/)?[^/]+\.csv\z")


def has_awkward_name(file_path: str) -> bool:
    """Check whether Spark's built-in readers would skip or fail on the file because of its name."""
    return bool(_UNSUPPORTED_NAME_PATTERN.search(file_path))


@dataclass(frozen=True)
class Landing:
    """Lists and reads landed files under `root`, in batch or streaming mode."""

    spark: SparkSession
    root: str
    trips_folder: str = TRIPS_FOLDER
    feeds_folder: str = FEEDS_FOLDER
    batch_bytes_per_core: int | None = BATCH_BYTES_PER_CORE

    def trip_files(self) -> list[FileInfo]:
        """List the accepted trip files in path order, with names relative to the root."""
        return sorted(
            file_info._replace(name=prefix + file_info.name)
            for prefix in ("", f"{self.trips_folder}/")
            for file_info in files.list_files(
                self.spark, f"{self.root}/{prefix}", "*.csv"
            )
        )

    def scan_lines(self, file_paths: Iterable[str]) -> DataFrame:
        """Read the files as `file_path`, `split_start` and `line_text` rows. Large files are read in parallel."""
        file_paths = list(file_paths)
        supported_paths = [
            files.escape_glob(f"{self.root}/{path}")
            for path in file_paths
            if not has_awkward_name(path)
        ]
        lines_df = self._locate_lines(self.spark.read.text(supported_paths))
        if unsupported_paths := list(filter(has_awkward_name, file_paths)):
            return lines_df.union(self._scan_with_arrow(unsupported_paths))
        return lines_df

    def trip_line_stream(self) -> DataFrame:
        """Stream accepted trip files with the `scan_lines` schema, skipping file names that Spark doesn't support."""
        files.make_folder(self.spark, self.root)
        reader = file_stream_reader(self.spark, self.batch_bytes_per_core)
        text_df = reader.text(
            self.root, recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        text_df = text_df.filter(~col("_metadata.file_name").contains(":"))
        return self._locate_lines(text_df).filter(
            is_trip_file("file_path", self.trips_folder)
        )

    def newest_snapshot(self) -> str | None:
        return files.greatest_name(self.spark, self._feeds, _SNAPSHOT_FOLDERS)

    def feed_files(self, snapshot: str | None = None) -> DataFrame:
        """Read the non-empty feed files of one or all snapshots as `snapshot_dir`, `feed` and `doc` (full text)."""
        folder = f"{self._feeds}/{snapshot}" if snapshot else self._feeds
        if not files.exists(self.spark, folder):
            return create_small_dataframe(self.spark, [], _FEED_FILE_SCHEMA)
        return _read_feed_files(self.spark.read, files.escape_glob(folder))

    def feed_file_stream(self) -> DataFrame:
        """Stream feed files as they arrive, with the `feed_files` schema."""
        files.make_folder(self.spark, self._feeds)
        return _read_feed_files(
            file_stream_reader(self.spark, self.batch_bytes_per_core), self._feeds
        )

    @property
    def _feeds(self) -> str:
        return f"{self.root}/{self.feeds_folder}"

    def _scan_with_arrow(self, file_paths: list[str]) -> DataFrame:
        task_args = (
            files.to_arrow_uri(files.as_uri(self.spark, self.root)),
            _ARROW_SPLIT_BYTES,
        )
        split_schema = "file_path string, split_start bigint"
        paths_df = create_small_dataframe(
            self.spark, zip(file_paths), "file_path string"
        )
        splits_df = paths_df.mapInArrow(
            partial(line_tasks.list_splits, *task_args), split_schema
        )
        repartitioned_df = splits_df.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        return repartitioned_df.mapInArrow(
            partial(line_tasks.read_splits, *task_args),
            f"{split_schema}, line_text string",
        )

    def _locate_lines(self, text_df: DataFrame) -> DataFrame:
        return text_df.select(
            files.relative_path(self.spark, self.root, "_metadata.file_path").alias(
                "file_path"
            ),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )


def listed_feed_files(feeds_df: DataFrame) -> DataFrame:
    """Return `snapshot_dir` and `feed` for every input file of `Landing.feed_files`, including empty files."""
    paths_df = create_small_dataframe(
        feeds_df.sparkSession,
        [(path,) for path in feeds_df.inputFiles()],
        "path string",
    )
    return paths_df.select(*_feed_file_names("path"))


def file_stream_reader(
    spark: SparkSession, batch_bytes_per_core: int | None
) -> DataStreamReader:
    """Create a stream reader that doesn't skip old files. Without a batch size, each batch reads all pending files.

    By default a file stream ignores files more than a week older than the latest one, which can drop copied files.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if batch_bytes_per_core is None:
        return reader
    return reader.option(
        "maxBytesPerTrigger",
        spark.sparkContext.defaultParallelism * batch_bytes_per_core,
    )


def _read_feed_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    text_df = reader.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=_FEED_FILES
    )
    return text_df.select(
        *_feed_file_names("_metadata.file_path"), col("value").alias("doc")
    )


def _feed_file_names(path_col: str) -> list[Column]:
    folder_and_file = substring_index(path_col, "/", -2)
    return [
        files.decode_uri(substring_index(folder_and_file, "/", 1)).alias(
            "snapshot_dir"
        ),
        substring_index(substring_index(path_col, "/", -1), ".", 1).alias("feed"),
    ]
