"""Shared Arrow and NumPy helpers that the operators run on executors."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

Item = TypeVar("Item")
Texts = TypeVar("Texts", pa.Array, pa.RecordBatch)


def iter_text_chunks(
    batches: Iterable[Texts], max_bytes: int = CHUNK_BYTES
) -> Iterator[Texts]:
    """Split text arrays, or batches with a `text` column, at row boundaries into chunks of about `max_bytes`."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        for start, end in slice_by_cost(get_byte_lengths(texts), max_bytes):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive slices, each costing less than `budget` excluding its first element."""
    return pairwise([*find_run_starts(np.cumsum(costs) // budget).tolist(), len(costs)])


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group items into batches, yielding each as soon as its total size reaches `target_size`."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += size_fn(item)
        if total >= target_size:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def get_byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and its boundary offsets. Nulls are treated as empty strings."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and per-text word counts. Nulls have no words."""
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
    words = parts.flatten()
    is_word = get_byte_lengths(words) > 0
    counts = parts.value_lengths().to_numpy().astype(np.int64)
    return words.filter(is_word), counts * is_word[counts_to_offsets(counts)]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, given the sizes of contiguous groups."""
    return np.cumsum(counts) - counts


def counts_to_group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each start and count."""
    return np.repeat(starts - counts_to_offsets(counts), counts) + np.arange(
        counts.sum()
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts = find_run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
