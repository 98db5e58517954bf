"""Find candidate duplicate text spans across documents, so that only those spans need to be sorted.

A window is a substring of the target length. Its anchor is the minimum hash of its shorter substrings (Schleimer
et al., "Winnowing", 2003). Identical windows have identical anchors, so there are no false negatives, and about
fourteen consecutive windows share an anchor. If an anchor occurs in only one document, all its windows are pruned;
otherwise it serves as their shuffle key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from spokehouse.llm.arrays import (
    to_byte_buffer,
    count_values,
    batch_by_size,
    counts_to_group_indices,
    concat_ranges,
    find_run_starts,
    iter_text_chunks,
)
from spokehouse.llm.bundles import group_records

MAX_RUN_LENGTH = 32
"""Maximum number of windows per span."""

SPANS_PER_GROUP = 1 << 20

_BLOCK_BYTES = 1 << 15
_HOT_ANCHOR_DOC_THRESHOLD = 8
_KNOWN_SHARED = -1
_HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def find_shared_spans(
    texts: DataFrame, window_bytes: int, spans_per_group: int = SPANS_PER_GROUP
) -> DataFrame:
    """Return spans `(doc_id, start, n_windows, anchor, n_docs)` whose anchor occurs in two or more rows of `texts`.

    For each anchor, at least one span has the full row count in `n_docs`; the others may undercount.
    """
    texts = texts.filter("doc_id IS NOT NULL").select("doc_id", "text")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_spans = 2 * n_bytes // (window_bytes - _get_anchor_length(window_bytes) + 2)
    group_bits = (n_spans // spans_per_group).bit_length()
    schema = "doc_id bigint, start int, n_windows tinyint, anchor bigint, n_docs bigint"
    return group_records(
        texts,
        partial(_generate_spans, window_bytes, group_bits),
        _filter_shared_spans,
        schema,
        group_bits,
    )


def compute_anchor_spans(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, ...]:
    """Group all windows into spans and return their text indices, start byte offsets, window counts and anchors."""
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for block_start in range(0, len(data) - window_bytes + 1, _BLOCK_BYTES):
        min_hashes = _compute_min_hashes(
            data[block_start : block_start + _BLOCK_BYTES + window_bytes - 1],
            window_bytes,
        )
        run_starts = find_run_starts(min_hashes)
        positions.append(block_start + run_starts)
        anchors.append(min_hashes[run_starts])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)

    window_ends = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    boundaries, _ = count_values(np.concatenate([positions, offsets, window_ends]))
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    lengths = np.diff(boundaries)[in_bounds]
    anchors = mix_hash64(anchors[np.searchsorted(positions, starts, "right") - 1])

    n_spans = -(-lengths // MAX_RUN_LENGTH)
    run_indices = counts_to_group_indices(n_spans)
    span_offsets = concat_ranges(0, n_spans) * MAX_RUN_LENGTH
    n_windows = np.minimum(lengths[run_indices] - span_offsets, MAX_RUN_LENGTH)
    return (
        rows[run_indices],
        (starts - offsets[rows])[run_indices] + span_offsets,
        n_windows,
        anchors[run_indices],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a collision-free bit mixer that distributes unsigned 64-bit integers uniformly."""
    values = values * _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(32)
    return values * _HASH_MULTIPLIERS[1]


def _get_anchor_length(window_bytes: int) -> int:
    """Return about half the window length: shorter anchors match by chance, and longer ones change more often."""
    return 8 * max(1, window_bytes // 16)


def _compute_min_hashes(data: np.ndarray, window_bytes: int) -> np.ndarray:
    anchor_bytes = _get_anchor_length(window_bytes)
    uint64_hashes = mix_hash64(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    hashes = np.zeros(len(data) - anchor_bytes + 1, np.uint64)
    for shift in range(0, anchor_bytes, 8):
        hashes += uint64_hashes[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIERS[0]
    width = 1
    target_width = window_bytes - anchor_bytes + 1
    while step := min(width, target_width - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _generate_spans(
    window_bytes: int, group_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    def compute_chunk_spans(chunk: pa.RecordBatch) -> pa.Table:
        rows, starts, n_windows, anchors = compute_anchor_spans(
            *to_byte_buffer(chunk["text"]), window_bytes
        )
        return pa.table(
            {
                "doc_id": chunk["doc_id"].to_numpy()[rows],
                "start": starts.astype(np.int32),
                "n_windows": n_windows.astype(np.int8),
                "anchor": (anchors >> np.uint64(32 - group_bits)).view(np.int64),
            }
        )

    for tables in batch_by_size(
        filter(len, map(compute_chunk_spans, iter_text_chunks(batches))),
        len,
        SPANS_PER_GROUP,
    ):
        yield _assign_groups(pa.concat_tables(tables), group_bits)


def _assign_groups(spans: pa.Table, group_bits: int) -> pa.Table:
    """Assign each span to its anchor's `home` group, where the `weight` values sum to the anchor's document count.

    A hot anchor, one that occurs in many documents of this batch, is already known to be shared. To avoid skew, only
    one of its spans goes to the `home` group, carrying the document count; the rest are hash-partitioned by `doc_id`.
    """
    anchors = spans["anchor"].to_numpy()
    doc_ids = spans["doc_id"].to_numpy()
    order = np.argsort(anchors, kind="stable")
    run_starts = find_run_starts(anchors[order])
    sorted_weights = np.zeros(len(order), np.int32)
    sorted_weights[find_run_starts(anchors[order], doc_ids[order])] = 1
    n_docs = np.add.reduceat(sorted_weights, run_starts)
    is_hot = n_docs > _HOT_ANCHOR_DOC_THRESHOLD
    sorted_weights[np.repeat(is_hot, np.diff(run_starts, append=len(order)))] = (
        _KNOWN_SHARED
    )
    sorted_weights[run_starts[is_hot]] = n_docs[is_hot]
    weights = np.empty_like(sorted_weights)
    weights[order] = sorted_weights

    anchor_groups = (anchors >> 32).astype(np.int32)
    doc_groups = (mix_hash64(doc_ids.view(np.uint64)) >> np.uint64(33)).astype(
        np.int32
    ) % (1 << group_bits)
    return pa.table(
        {
            "group": np.where(weights == _KNOWN_SHARED, doc_groups, anchor_groups),
            "home": anchor_groups,
            "low_bits": anchors.astype(np.uint32),
            "weight": weights,
            **{name: spans[name] for name in ("doc_id", "start", "n_windows")},
        }
    )


def _filter_shared_spans(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    spans = pa.concat_tables(tables)
    anchors = (
        spans["home"].to_numpy().astype(np.int64) << 32 | spans["low_bits"].to_numpy()
    )
    weights = spans["weight"].to_numpy()
    order = np.argsort(anchors)
    run_starts = find_run_starts(anchors[order])
    totals = np.add.reduceat(weights.clip(min=0)[order], run_starts, dtype=np.int64)
    n_docs = np.empty(len(order), np.int64)
    n_docs[order] = np.repeat(totals, np.diff(run_starts, append=len(order)))
    is_shared = (n_docs > 1) | (weights == _KNOWN_SHARED)
    shared = spans.select(["doc_id", "start", "n_windows"]).filter(is_shared)
    yield shared.append_column("anchor", [anchors[is_shared]]).append_column(
        "n_docs", [n_docs[is_shared]]
    )
