"""Utilities for paths and small metadata files on any file system the session can access."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple
from urllib.parse import quote, urlsplit

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, url_decode


class FileInfo(NamedTuple):
    name: str
    n_bytes: int
    modified_ms: int


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute path as a percent-encoded URI, the format Spark uses to report input files."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(uri: str) -> str:
    """Convert a URI for Arrow's file systems, which Python tasks use for I/O."""
    return quote(re.sub(r"^s3a:", "s3:", uri), safe="%/:@")


def relative_path(spark: SparkSession, folder: str, uri: str) -> Column:
    """Convert a column of file URIs to decoded paths relative to `folder`."""
    depth = urlsplit(as_uri(spark, folder)).path.rstrip("/").count("/")
    path = decode_uri(regexp_replace(uri, f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""))
    # Make the path non-nullable, or a join on it would evaluate it a second time for the null check.
    return coalesce(path, lit(""))


def decode_uri(uri_part: Column) -> Column:
    """Percent-decode part of a file URI, preserving literal plus signs."""
    return url_decode(replace(uri_part, lit("+"), lit("%2B")))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_files(spark: SparkSession, folder: str, pattern: str) -> list[FileInfo]:
    """List matching files non-recursively. Return an empty list if the directory is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    # Hadoop's globbing would fail on any name in the directory that contains a colon.
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    statuses = fs.listStatus(hadoop_path, glob_filter) if fs.exists(hadoop_path) else []
    return sorted(
        FileInfo(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in statuses
        if status.isFile()
    )


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of matching files and subdirectories non-recursively."""
    return [status.getPath().getName() for status in _matches(spark, folder, pattern)]


def greatest_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the matching name that sorts last, or None if nothing matches."""
    matches = _matches(spark, folder, pattern)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically. Raise FileExistsError if it already exists."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise FileExistsError if the target already exists."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, overwriting the target if it exists."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_resolve_path(spark, source),
        *_resolve_path(spark, target),
        False,
        True,
        hadoop_conf,
    )


class OwnedFolder:
    """A uniquely named directory that this run created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/spokehouse-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def _matches(spark: SparkSession, folder: str, pattern: str):
    """Return the Hadoop FileStatus of each matching entry, sorted by name."""
    fs, glob_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(glob_path) or []


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
