"""Exchange clustering: find the word classes that maximize corpus likelihood under a class bigram model.

The model follows Brown et al. (1992) and the search follows Martin, Liermann and Ney (1998). It is distributed as in
Uszkoreit and Brants (2008): each task holds the bigram counts for a block of units (words or groups of words) and
reassigns them one at a time to their best class while all other units stay fixed. Class 0 is reserved for unit 0, the
end-of-text marker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spokehouse.llm.arrays import count_values, batch_by_size, iter_text_chunks
from spokehouse.llm.bundles import group_records, serialize_table, deserialize_table
from spokehouse.sources.scratch import materialize

MAX_SWEEPS = 8
MIN_GAIN = 1e-3
"""Convergence threshold: clustering stops when a sweep changes the per-token log-likelihood by at most this much."""

_BLOCK_CELLS = 1 << 22
_TOKENS_PER_BATCH = 1 << 20
_TASKS_PER_SUM = 256


@dataclass(frozen=True)
class BigramLayout:
    """Block layout of the bigram counts. Unit `u` is row `u // n_blocks` of block `u % n_blocks`.

    Each row has one cell per successor unit, followed by one cell per predecessor unit.
    """

    n_units: int

    @property
    def row_cells(self) -> int:
        return 2 * self.n_units

    @property
    def n_blocks(self) -> int:
        return max(2, -(-self.n_units * self.row_cells // _BLOCK_CELLS))

    @property
    def block_cells(self) -> int:
        return -(-self.n_units // self.n_blocks) * self.row_cells

    def row_starts(self) -> np.ndarray:
        """Return the global offset, across all blocks, of each unit's first cell."""
        rows, blocks = np.divmod(np.arange(self.n_units), self.n_blocks)
        offset_dtype = np.min_scalar_type(self.n_blocks * self.block_cells)
        return (blocks * self.block_cells + rows * self.row_cells).astype(offset_dtype)


def count_bigrams(
    documents: DataFrame,
    to_units: Callable[[pa.Array], np.ndarray],
    layout: BigramLayout,
    salt_threshold: int = _TASKS_PER_SUM,
) -> DataFrame:
    """Count all pairs of adjacent units and return a DataFrame of `(block, counts)`.

    `to_units` maps a batch of texts to their units in order, with a zero after each text. The number of blocks is
    fixed, so the aggregation is salted when there are more than `salt_threshold` tasks. The shuffle that scales with
    the corpus sends each bigram only to its first unit's row; only aggregated counts are copied to the second's row.
    """
    texts = documents.select("text")
    n_tasks = texts.rdd.getNumPartitions()
    n_salts = isqrt(n_tasks) if n_tasks > salt_threshold else 1
    aggregate = partial(
        group_records,
        consume=partial(_sum_block, layout),
        result_schema="block bigint, counts binary",
    )
    group_bits = (n_salts * layout.n_blocks).bit_length()
    sums = aggregate(
        texts,
        partial(_count_partition_bigrams, to_units, layout, n_salts),
        group_bits=group_bits,
        fan_out_bits=64,
    )
    # Materialize the partial sums, or each task would need two Python workers at once.
    return materialize(
        aggregate(
            materialize(sums),
            partial(_add_transposed_counts, layout),
            group_bits=layout.n_blocks.bit_length(),
        )
    )


def exchange_classes(
    bigrams: DataFrame,
    layout: BigramLayout,
    n_classes: int,
    max_sweeps: int = MAX_SWEEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run exchange clustering and return each unit's class and the class bigram count matrix.

    Concurrent reassignments can cancel out each other's gains, so each sweep processes the blocks in two halves and
    the best assignment seen is returned. Only classes and class counts, both bounded by the layout, are collected.
    """
    classes = np.append(0, 1 + np.arange(layout.n_units - 1) % (n_classes - 1))
    pairs = _count_class_bigrams(bigrams, layout, classes, n_classes)
    best = classes, pairs
    for _ in range(max_sweeps):
        prev_log_likelihood = log_likelihood(pairs)
        for parity in range(2):
            active_blocks = bigrams.filter(f"block % 2 = {parity}")
            updates_df = active_blocks.mapInArrow(
                partial(_reassign_block_units, layout, classes, pairs),
                "unit bigint, class bigint",
            )
            updates = updates_df.toArrow()
            classes = classes.copy()
            classes[updates["unit"].to_numpy()] = updates["class"].to_numpy()
            pairs = (
                _count_class_bigrams(bigrams, layout, classes, n_classes)
                if len(updates)
                else pairs
            )
            if log_likelihood(pairs) > log_likelihood(best[1]):
                best = classes, pairs
        if abs(log_likelihood(pairs) - prev_log_likelihood) <= MIN_GAIN * pairs.sum():
            break
    return best


def log_likelihood(pairs: np.ndarray) -> float:
    """Return the class-dependent term of the corpus log-likelihood."""
    return float(_x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=0)).sum())


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1.0))


def _count_partition_bigrams(
    to_units: Callable[[pa.Array], np.ndarray],
    layout: BigramLayout,
    n_salts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.Table]:
    salt_offset = TaskContext.get().partitionId() % n_salts * layout.n_blocks
    row_starts = layout.row_starts()
    for parts in batch_by_size(
        (to_units(chunk["text"]) for chunk in iter_text_chunks(batches)),
        len,
        _TOKENS_PER_BATCH,
    ):
        units = np.concatenate(parts).astype(row_starts.dtype)
        cells, counts = count_values(row_starts[np.roll(units, 1)] + units)
        blocks, cells, counts = (
            column.astype(np.int32)
            for column in (*np.divmod(cells, layout.block_cells), counts)
        )
        yield pa.table({"group": blocks + salt_offset, "cell": cells, "n": counts})


def _sum_block(layout: BigramLayout, tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    totals = np.zeros(layout.block_cells, np.int64)
    for table in tables:
        np.add.at(
            totals, table["cell"].to_numpy(), table["n"].to_numpy().astype(np.int64)
        )
        block = table["group"][0].as_py() % layout.n_blocks
    cells = np.flatnonzero(totals)
    yield pa.table(
        {
            "block": [block],
            "counts": [
                serialize_table(
                    pa.table({"cell": cells.astype(np.int32), "n": totals[cells]})
                )
            ],
        }
    )


def _add_transposed_counts(
    layout: BigramLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield each unit's successor counts with the salt removed, plus their transpose as predecessor counts."""
    row_starts = layout.row_starts()
    for block, cells, counts in _unpack_blocks(batches):
        yield pa.table(
            {"group": np.full(len(cells), block, np.int32), "cell": cells, "n": counts}
        )
        rows, successors = np.divmod(cells, layout.row_cells)
        predecessors = rows * layout.n_blocks + block
        blocks, cells = np.divmod(
            row_starts[successors] + (layout.n_units + predecessors), layout.block_cells
        )
        yield pa.table(
            {
                "group": blocks.astype(np.int32),
                "cell": cells.astype(np.int32),
                "n": counts,
            }
        )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block, payload in zip(batch["block"].to_pylist(), batch["counts"]):
            counts = deserialize_table(payload)
            yield block, counts["cell"].to_numpy(), counts["n"].to_numpy()


def _count_class_bigrams(
    bigrams: DataFrame, layout: BigramLayout, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, cells, counts in _unpack_blocks(batches):
            rows, neighbours = np.divmod(cells, layout.row_cells)
            is_successor = neighbours < layout.n_units
            bins = (
                classes[block :: layout.n_blocks][rows[is_successor]] * n_classes
                + classes[neighbours[is_successor]]
            )
            yield pa.record_batch(
                {
                    "pairs": [
                        np.bincount(bins, counts[is_successor], n_classes**2).astype(
                            float
                        )
                    ]
                }
            )

    block_counts = bigrams.mapInArrow(count_per_block, "pairs array<double>").toArrow()[
        "pairs"
    ]
    return (
        block_counts.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_classes, n_classes)
        .sum(axis=0)
    )


def _reassign_block_units(
    layout: BigramLayout,
    classes: np.ndarray,
    pairs: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's reassignments. All blocks start from the same state, so partitioning doesn't affect them."""
    for block, cells, counts in _unpack_blocks(batches):
        local_classes = classes.copy()
        local_pairs = pairs.copy()
        units = range(block, layout.n_units, layout.n_blocks)
        offsets = np.searchsorted(
            cells, np.arange(2 * len(units) + 1) * layout.n_units
        ).tolist()
        neighbours = cells % layout.n_units
        for unit, start, middle, end in zip(
            units, offsets[::2], offsets[1::2], offsets[2::2]
        ):
            if unit and start < end:
                contexts = [
                    (neighbours[span], counts[span])
                    for span in (slice(start, middle), slice(middle, end))
                ]
                reassign_unit(unit, *contexts, local_classes, local_pairs)
        changed_units = np.flatnonzero(local_classes != classes)
        yield pa.record_batch(
            {"unit": changed_units, "class": local_classes[changed_units]}
        )


def reassign_unit(
    unit: int,
    successors: tuple[np.ndarray, np.ndarray],
    predecessors: tuple[np.ndarray, np.ndarray],
    classes: np.ndarray,
    pairs: np.ndarray,
) -> None:
    """Move a unit to its best class in place, given its successor and predecessor counts. Ties keep the old class."""
    n_classes, old_class = len(pairs), classes[unit]
    # Temporarily assign the unit to a sentinel class so that its self-bigrams are counted separately.
    classes[unit] = n_classes
    n_out, n_in = (
        np.bincount(classes[units], counts, n_classes + 1)
        for units, counts in (successors, predecessors)
    )
    n_tokens, n_self_bigrams, n_out, n_in = (
        n_out.sum(),
        n_out[-1],
        n_out[:-1],
        n_in[:-1],
    )

    def update_class_counts(target: int, sign: int) -> None:
        pairs[target, :] += sign * n_out
        pairs[:, target] += sign * n_in
        pairs[target, target] += sign * n_self_bigrams

    update_class_counts(old_class, -1)
    outgoing = pairs[:, n_out > 0]
    incoming = pairs[n_in > 0].T
    diagonal = pairs.diagonal()
    totals = pairs.sum(axis=0)
    # This unit's bigrams were just removed from the matrix, but its successors still count towards their class totals.
    totals = totals + n_out
    gains = (
        (_x_log_x(outgoing + n_out[n_out > 0]) - _x_log_x(outgoing)).sum(axis=1)
        + (_x_log_x(incoming + n_in[n_in > 0]) - _x_log_x(incoming)).sum(axis=1)
        + _x_log_x(diagonal + n_out + n_in + n_self_bigrams)
        - _x_log_x(diagonal + n_out)
        - _x_log_x(diagonal + n_in)
        + _x_log_x(diagonal)
        - 2 * (_x_log_x(totals + n_tokens) - _x_log_x(totals))
    )
    best_class = 1 + gains[1:].argmax()
    classes[unit] = (
        best_class if gains[best_class] > gains[old_class] + 1e-6 else old_class
    )
    update_class_counts(classes[unit], 1)
