"""Shuffle small records as compressed Arrow bundles.

Each shuffled row has about twenty bytes of overhead. Operators that emit a record for every few bytes of text
therefore serialize all of a task's records for a group into a single `(group, bundle)` row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokehouse.llm.arrays import batch_by_size, release_memory, find_run_starts

FAN_OUT_BITS = 12

_BUNDLE_SCHEMA = "group bigint, bundle binary"
_REPARTITION_BYTES = 32 << 20

Tables = Iterator[pa.Table]


def serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(bundle: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        bundle.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def group_records(
    rows: DataFrame,
    produce: Callable[[Iterator[pa.RecordBatch]], Tables],
    consume: Callable[[Tables], Tables],
    result_schema: str,
    group_bits: int,
    fan_out_bits: int = FAN_OUT_BITS,
) -> DataFrame:
    """Map rows to records with `produce`, shuffle them by `group`, and stream each group through `consume`.

    `group` must be less than `2 ** group_bits`. With very many groups, a task would have too few records per group,
    so the shuffle runs in multiple stages. Each stage partitions by `fan_out_bits` more bits of the group key, which
    keeps bundles large at any scale.
    """
    first_shift, *later_shifts = [
        *range(group_bits - fan_out_bits, 0, -fan_out_bits),
        0,
    ]

    def produce_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _partition_into_bundles(produce(batches), first_shift)
        release_memory()

    def consume_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in _iter_groups(batches):
            for result in consume(tables):
                yield from result.to_batches()
        release_memory()

    bundles = rows.mapInArrow(produce_bundles, _BUNDLE_SCHEMA)
    for shift in later_shifts:
        bundles = _repartition_bundles(bundles, shift)
    return (
        bundles.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(consume_groups, result_schema)
    )


def _repartition_bundles(bundles: DataFrame, shift: int) -> DataFrame:
    def split_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in _iter_groups(batches):
            table_batches = batch_by_size(
                tables, lambda table: table.nbytes, _REPARTITION_BYTES
            )
            yield from _partition_into_bundles(
                map(pa.concat_tables, table_batches), shift
            )

    # Unlike a repartition, a rebalance may spread one coarse group over many tasks.
    return (
        bundles.hint("rebalance", "group")
        .sortWithinPartitions("group")
        .mapInArrow(split_groups, _BUNDLE_SCHEMA)
    )


def _partition_into_bundles(
    tables: Iterable[pa.Table], shift: int
) -> Iterator[pa.RecordBatch]:
    for table in filter(len, tables):
        table = table.combine_chunks()
        groups = table["group"].to_numpy() >> shift
        order = np.argsort(groups, kind="stable")
        starts = find_run_starts(groups[order])
        bundles = [
            serialize_table(table.take(row_indices))
            for row_indices in np.split(order, starts[1:])
        ]
        yield pa.record_batch(
            {"group": groups[order[starts]].astype(np.int64), "bundle": bundles}
        )


def _iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Tables]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["group"].to_pylist(), batch["bundle"])
    )
    for _, group_rows in groupby(rows, itemgetter(0)):
        yield (deserialize_table(bundle) for _, bundle in group_rows)
