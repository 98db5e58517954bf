"""Shared file source and foreachBatch sink for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokehouse.sources import files
from spokehouse.sources.datasets import SCHEMAS
from spokehouse.sources.landing import BATCH_BYTES_PER_CORE, file_stream_reader
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.table import WriteCheckpoint
from spokehouse.sources.warehouse import Warehouse


def read_source_stream(
    spark: SparkSession,
    folder: str,
    source_name: str,
    batch_bytes_per_core: int | None = BATCH_BYTES_PER_CORE,
) -> DataFrame:
    """Stream a raw source from the Parquet files arriving in a folder or its subfolders."""
    files.make_folder(spark, folder)
    reader = file_stream_reader(spark, batch_bytes_per_core).schema(
        SCHEMAS[source_name]
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def start_job(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_fn: Callable[[DataFrame, WriteCheckpoint], None],
    once: bool,
) -> StreamingQuery:
    """Start a query that calls `batch_fn` on each micro-batch. With `once`, stop after processing the available data.

    After a failure, Spark replays the last batch with the same batch ID, so `batch_fn` must either be idempotent or
    pass the batch's `WriteCheckpoint` to its table writes. The streaming checkpoint is stored inside the warehouse
    to keep the two in sync.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_fn(batch, WriteCheckpoint(job_name, batch_id))

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", warehouse.checkpoint_folder(job_name)
    )
    return (writer.trigger(availableNow=True) if once else writer).start()
