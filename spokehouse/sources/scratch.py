"""Intermediate results in the shared folder named by `spark.checkpoint.dir`.

What is kept here survives the loss of any executor. It is removed when the application ends, or
earlier at the end of a `scratch_scope`.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from spokehouse.sources.files import OwnedFolder, list_files, escape_glob

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_scope_folder: ContextVar[OwnedFolder | None] = ContextVar("scope_folder", default=None)
_setup_lock = threading.RLock()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage without creating it."""
    folder = _scope_folder.get() or _application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit. Long-running streams require this cleanup."""
    folder = OwnedFolder(spark, _shared_root(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, a cheap way to save state between iterations."""
    _shared_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table so it is computed once and downstream reads can prune columns."""
    return _write_and_read(df, scratch_path(df.sparkSession, "table"))


def prepare_lookup_table(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the small side of a join and broadcast it if its size is at most `max_bytes`.

    The size is measured on an uncompressed copy before the join is planned, which avoids shuffling the large
    side only to switch to a broadcast at runtime. Above the threshold a sort-merge join is used, and adaptive
    query execution splits its skewed partitions.
    """
    path = scratch_path(df.sparkSession, "lookup")
    lookup_df = _write_and_read(
        df, path, {"compression": "none", "parquet.enable.dictionary": "false"}
    )
    n_bytes = sum(
        part_file.n_bytes for part_file in list_files(df.sparkSession, path, "part-*")
    )
    return broadcast(lookup_df) if n_bytes <= max_bytes else lookup_df.hint("merge")


def _write_and_read(
    df: DataFrame, path: str, options: dict[str, str] | None = None
) -> DataFrame:
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def _application_folder(spark: SparkSession) -> OwnedFolder:
    with _setup_lock:
        root = _shared_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            _application_folders[key] = OwnedFolder(spark, root)
            _application_folders[key].remove_at_exit()
        return _application_folders[key]


def _shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach"
                )
            root = tempfile.mkdtemp(prefix="spokehouse-")
        if not checkpoint_dir:
            sc.setCheckpointDir(root)
        return root
