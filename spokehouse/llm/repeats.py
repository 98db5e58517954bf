"""Exact substring deduplication with suffix arrays: remove passages that appear in an earlier document.

A single suffix array would be many times the size of the corpus. Identical windows have identical anchors, so the
spans around shared anchors can be partitioned into shards and sorted independently, and the remaining text needs no
sorting. Hashes are used only for partitioning; duplicates are determined by comparing the sorted bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    pmod,
    shiftleft,
    struct,
)

from spokehouse.llm.anchors import MAX_RUN_LENGTH, find_shared_spans
from spokehouse.llm.arrays import (
    to_byte_buffer,
    get_byte_lengths,
    batch_by_size,
    to_list_array,
    counts_to_group_indices,
    find_run_starts,
    to_struct_array,
    iter_text_chunks,
)
from spokehouse.llm.bundles import group_records
from spokehouse.llm.corpus import limit_text_batches
from spokehouse.llm.suffix_sort import SuffixArray
from spokehouse.sources.scratch import prepare_lookup_table, materialize

WINDOW_BYTES = 50
WINDOWS_PER_SHARD = 1 << 20
MAX_ANCHOR_DOCUMENTS = 2048

_SKEWED_GROUP = -1
_MAX_SHARD_BITS = 26
_SORT_BYTES = 8 << 20
_SHUFFLE_BATCH_BYTES = 24 << 20
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

# A segment is a substring of one text, with all of its start offsets in that text. Segments already known to
# duplicate an earlier document are shuffled with null `bytes`.
_SEGMENT_SCHEMA = pa.schema(
    {
        "group": pa.int32(),
        "doc_id": pa.int64(),
        "text_hash": pa.int32(),
        "n_bytes": pa.int32(),
        "bytes": pa.binary(),
        "starts": pa.list_(pa.int32()),
    }
)


def remove_duplicate_substrings(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    shard_windows: int = WINDOWS_PER_SHARD,
    max_anchor_documents: int = MAX_ANCHOR_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal removed `spans (start, end)` and the `kept` bytes for each row.

    Texts are treated as UTF-8 bytes. A byte is removed if it falls in a window of `window_bytes` (at least eight) that
    also occurs in a document with a smaller `doc_id`. A span may end mid-character, so `kept` is binary. Null texts
    are treated as empty, and long texts are not truncated. Rows with the same id are not deduplicated against each
    other, duplicate rows are preserved, and rows with a null id neither lose bytes nor cause removals in other rows.
    Empty input returns no rows.

    `shard_windows` and `max_anchor_documents` affect only performance. Anchors in more than `max_anchor_documents`
    documents are treated as skewed: their windows are sorted within each task first, and only the earliest
    occurrences are shuffled, partitioned by a hash of their bytes.
    """
    if window_bytes < 8:
        raise ValueError("A window has at least eight bytes")
    limit_text_batches(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("bigint"),
        coalesce(col("text").cast("binary"), lit(b"")).alias("text"),
        F.hash("text").alias("text_hash"),
    )
    shared_spans = materialize(find_shared_spans(texts, window_bytes))
    n_windows = shared_spans.agg(F.sum("n_windows")).first()[0] or 0
    shard_bits = min((n_windows // shard_windows).bit_length(), _MAX_SHARD_BITS)
    skewed = shared_spans.filter(col("n_docs") > max_anchor_documents).select(
        "anchor", lit(_SKEWED_GROUP).alias("group")
    )
    group = coalesce("group", pmod("anchor", lit(1 << shard_bits)))
    # Pack the shard, size and start into one long, which takes a third of the space of a struct.
    packed_span = (
        shiftleft(group, 37)
        + shiftleft(col("n_windows").cast("bigint"), 31)
        + col("start")
    )
    flagged_spans = shared_spans.join(
        prepare_lookup_table(skewed.distinct()), "anchor", "left"
    )
    candidates_by_doc = flagged_spans.groupBy("doc_id").agg(
        collect_set(packed_span).alias("stretches")
    )

    # Both joins are outer joins with `doc_id` as the only join key, so they reuse one shuffle of the texts.
    duplicate_spans = group_records(
        texts.join(candidates_by_doc.hint("merge"), "doc_id", "left"),
        partial(_partition_segments, window_bytes, 1 << shard_bits),
        partial(_find_duplicate_spans, window_bytes),
        "doc_id bigint, text_hash int, span bigint",
        shard_bits,
    )
    spans = duplicate_spans.repartition("doc_id").groupBy("doc_id", "text_hash")
    spans = spans.agg(collect_set("span").alias("spans")).groupBy("doc_id")
    spans = spans.agg(
        map_from_entries(collect_list(struct("text_hash", "spans"))).alias(
            "spans_by_text"
        )
    )
    with_spans = texts.join(spans.hint("merge"), "doc_id", "left")
    with_spans = with_spans.select(
        "doc_id", "text", col("spans_by_text")[col("text_hash")].alias("spans")
    )
    return with_spans.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _partition_segments(
    window_bytes: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    segment_tables = (
        _extract_segments(chunk, window_bytes)
        for chunk in iter_text_chunks(batches, 1 << 20)
    )
    for tables in batch_by_size(
        segment_tables, lambda table: table.nbytes, _SHUFFLE_BATCH_BYTES
    ):
        is_skewed = pc.field("group") == _SKEWED_GROUP
        sharded = [table.filter(~is_skewed) for table in tables]
        skewed = filter(len, (table.filter(is_skewed) for table in tables))
        for sort_batch in batch_by_size(
            skewed, lambda table: table.nbytes, _SORT_BYTES
        ):
            sharded += _reshard_skewed_segments(
                pa.concat_tables(sort_batch).combine_chunks(), window_bytes, n_shards
            )
        yield pa.concat_tables(sharded)


def _extract_segments(chunk: pa.RecordBatch, window_bytes: int) -> pa.Table:
    data, offsets = to_byte_buffer(chunk["text"])
    rows = counts_to_group_indices(
        chunk["stretches"].value_lengths().fill_null(0).to_numpy()
    )
    packed = chunk["stretches"].flatten().to_numpy()
    groups, n_windows, starts = (
        field.astype(np.int32)
        for field in (packed >> 37, packed >> 31 & 63, packed % 2**31)
    )
    # Texts with the same id also receive each other's candidate spans. This is harmless if the spans stay in bounds.
    n_bytes = np.minimum(n_windows + window_bytes - 1, np.diff(offsets)[rows] - starts)
    rows, starts, groups, n_bytes = (
        column[n_bytes >= window_bytes] for column in (rows, starts, groups, n_bytes)
    )
    keys = chunk.select(["doc_id", "text_hash"]).take(rows).columns
    columns = [
        groups,
        *keys,
        n_bytes.astype(np.int32),
        _substrings(data, offsets[rows] + starts, n_bytes),
        starts,
    ]
    grouped = pa.table(columns, names=_SEGMENT_SCHEMA.names).group_by(
        _SEGMENT_SCHEMA.names[:-1], use_threads=False
    )
    return grouped.aggregate([("starts", "list")]).rename_columns(_SEGMENT_SCHEMA.names)


def _reshard_skewed_segments(
    segments: pa.Table, window_bytes: int, n_shards: int
) -> list[pa.Table]:
    """Resolve duplicates among `segments` locally, then shard each remaining window by a hash of its bytes."""
    is_duplicate, is_earliest = _compare_windows(segments, window_bytes)
    spans = _merge_segment_spans(
        _parts(segments, *_true_runs(is_duplicate), window_bytes)
    )
    resolved = [
        (spans["text_hash"].to_numpy() ^ spans["doc_id"].to_numpy()) % n_shards,
        spans["doc_id"],
        spans["text_hash"],
        pc.subtract(spans["end"], spans["start"]),
        pa.nulls(len(spans)),
        to_list_array(spans["start"].to_numpy(), np.ones(len(spans), np.int64)),
    ]
    rows, window_starts = np.nonzero(is_earliest)
    windows = _parts(segments, rows, window_starts, np.ones_like(rows), window_bytes)
    shards = pa.array(
        [zlib.crc32(window) % n_shards for window in windows["bytes"].to_pylist()],
        pa.int32(),
    )
    return [
        pa.table(resolved, names=_SEGMENT_SCHEMA.names).cast(_SEGMENT_SCHEMA),
        windows.set_column(0, "group", shards),
    ]


def _find_duplicate_spans(
    window_bytes: int, tables: Iterator[pa.Table]
) -> Iterator[pa.Table]:
    """Yield the spans to remove. Large shards are sorted in batches, carrying over the earliest windows seen so far."""
    earliest = _SEGMENT_SCHEMA.empty_table()
    for sort_batch in batch_by_size(tables, lambda table: table.nbytes, _SORT_BYTES):
        segments = pa.concat_tables([earliest, *sort_batch])
        is_resolved = segments["bytes"].is_null()
        resolved = segments.filter(is_resolved)
        segments = segments.filter(pc.invert(is_resolved)).combine_chunks()
        is_duplicate, is_earliest = _compare_windows(segments, window_bytes)
        earliest = _parts(segments, *_true_runs(is_earliest), window_bytes)
        spans = _merge_segment_spans(
            pa.concat_tables(
                [resolved, _parts(segments, *_true_runs(is_duplicate), window_bytes)]
            )
        )
        packed = (
            spans["start"].to_numpy().astype(np.int64) << 32 | spans["end"].to_numpy()
        )
        yield spans.select(["doc_id", "text_hash"]).append_column("span", [packed])


def _compare_windows(
    segments: pa.Table, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over each segment's windows: those also in an earlier document's segment, and the rest.

    Identical windows are adjacent in the suffix array, with a common prefix of at least `window_bytes`.
    """
    encoded = segments["bytes"].combine_chunks().dictionary_encode()
    string_ids = encoded.indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    sentinel = np.iinfo(np.int64).max
    min_doc_by_string = np.full(len(encoded.dictionary), sentinel)
    np.minimum.at(min_doc_by_string, string_ids, doc_ids)

    suffixes = SuffixArray(
        to_byte_buffer(encoded.dictionary)[0],
        get_byte_lengths(encoded.dictionary),
        window_bytes,
    )
    run_starts = np.flatnonzero(suffixes.common_prefixes() < window_bytes)
    min_doc_by_run = np.minimum.reduceat(min_doc_by_string[suffixes.rows], run_starts)
    min_doc_by_window = np.full((len(min_doc_by_string), MAX_RUN_LENGTH), sentinel)
    min_doc_by_window[suffixes.rows, suffixes.starts] = min_doc_by_run.repeat(
        np.diff(run_starts, append=len(suffixes.rows))
    )

    is_duplicate = min_doc_by_window[string_ids] < doc_ids[:, None]
    is_window = (
        np.arange(MAX_RUN_LENGTH)
        <= segments["n_bytes"].to_numpy()[:, None] - window_bytes
    )
    return is_duplicate, is_window & ~is_duplicate


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start column and length of each run of True values."""
    rows, edges = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
    return rows[::2], edges[::2], edges[1::2] - edges[::2]


def _parts(
    segments: pa.Table,
    rows: np.ndarray,
    run_starts: np.ndarray,
    n_windows: np.ndarray,
    window_bytes: int,
) -> pa.Table:
    """Extract runs of consecutive windows from `segments` as new segments."""
    data, offsets = to_byte_buffer(segments["bytes"].combine_chunks())
    n_bytes = n_windows + window_bytes - 1
    starts = segments["starts"].combine_chunks().take(rows)
    n_starts = starts.value_lengths().to_numpy()
    shifted = to_list_array(
        (starts.flatten().to_numpy() + np.repeat(run_starts, n_starts)).astype(
            np.int32
        ),
        n_starts,
    )
    keys = segments.select(["group", "doc_id", "text_hash"]).take(rows).columns
    columns = [
        *keys,
        n_bytes.astype(np.int32),
        _substrings(data, offsets[rows] + run_starts, n_bytes),
        shifted,
    ]
    return pa.table(columns, schema=_SEGMENT_SCHEMA)


def _substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    width = int(lengths.max(initial=1))
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    return _binary_array(rows[np.arange(width) < lengths[:, None]], lengths)


def _binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _merge_segment_spans(segments: pa.Table) -> pa.Table:
    """Merge the segments' byte ranges into non-overlapping `(doc_id, text_hash, start, end)` spans."""
    segments = segments.drop_columns("bytes").sort_by(
        [("doc_id", "ascending"), ("text_hash", "ascending")]
    )
    first_rows = find_run_starts(
        segments["doc_id"].to_numpy(), segments["text_hash"].to_numpy()
    )
    start_lists = segments["starts"].combine_chunks()
    rows = counts_to_group_indices(start_lists.value_lengths().to_numpy())
    starts = start_lists.flatten().to_numpy()
    # Put the text index in the high 32 bits so that spans from different texts never merge.
    starts = (
        counts_to_group_indices(np.diff(first_rows, append=len(segments)))[rows] << 32
        | starts
    )
    starts, ends = _merge_intervals(
        starts, starts + segments["n_bytes"].to_numpy()[rows]
    )
    keys = segments.select(["doc_id", "text_hash"]).take(first_rows[starts >> 32])
    return keys.append_column("start", [starts.astype(np.int32)]).append_column(
        "end", [ends.astype(np.int32)]
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        data, offsets = to_byte_buffer(chunk["text"])
        row_bits = (
            counts_to_group_indices(
                chunk["spans"].value_lengths().fill_null(0).to_numpy()
            )
            << 32
        )
        starts, ends = _merge_intervals(
            *(
                row_bits | bound
                for bound in np.divmod(chunk["spans"].flatten().to_numpy(), 2**32)
            )
        )
        rows = starts >> 32
        starts = starts & 0xFFFFFFFF
        ends = ends & 0xFFFFFFFF

        edges = (np.column_stack([starts, ends]) + offsets[rows, None]).ravel()
        keep_mask = np.repeat(
            np.arange(len(edges) + 1) % 2 == 0,
            np.diff(edges, prepend=0, append=len(data)),
        )
        n_removed = np.bincount(rows, ends - starts, len(chunk)).astype(np.int64)
        spans = to_list_array(
            to_struct_array(start=starts, end=ends),
            np.bincount(rows, minlength=len(chunk)),
        )
        deduped = _binary_array(data[keep_mask], np.diff(offsets) - n_removed)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": deduped,
            }
        )
