"""A BM25 index that uses block-max WAND to find all entries scoring above a fixed threshold.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Blocks are entry ranges
aligned across all terms, so live blocks can be computed for a batch of queries before advancing any cursor
(Dimopoulos, Nepomnyachiy and Suel, 2013).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from spokehouse.llm.arrays import (
    count_values,
    slice_by_cost,
    counts_to_group_indices,
    concat_ranges,
    find_run_starts,
    counts_to_offsets,
)

K1 = 1.2
B = 0.75
BLOCK_SIZE = 4

_POSTINGS_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-9


class CollectionStats(NamedTuple):
    """Collection-level statistics for BM25. `n_holders` is the document frequency of each term."""

    n_entries: int
    mean_length: float
    n_holders: np.ndarray


class BlockMaxIndex:
    """An inverted index built from the entries' concatenated term IDs and their `lengths`. Entries must be non-empty.

    A query is a set of terms. Each entry's BM25 score is normalized by its score for a query of all its own terms,
    so a single `threshold` in (0, 1] works for entries of any length. If the entries are a shard of a larger
    collection, pass its statistics as `collection` to get the same scores as an unsharded index.
    """

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        threshold: float,
        block_size: int = BLOCK_SIZE,
        collection: CollectionStats | None = None,
    ):
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._block_size = block_size
        self._n_terms = int(terms.max()) + 1
        self._n_blocks = -(-len(lengths) // block_size)
        postings, term_freqs = count_values(
            counts_to_group_indices(lengths) * self._n_terms + terms
        )
        entries, terms = np.divmod(postings, self._n_terms)
        n_entries, mean_length, doc_freqs = collection or CollectionStats(
            len(lengths), lengths.mean(), np.bincount(terms)
        )
        doc_freqs = doc_freqs[terms]
        idf = np.log1p((n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        weights = (
            idf
            * term_freqs
            * (K1 + 1)
            / (term_freqs + K1 * (1 - B + B * lengths[entries] / mean_length))
        )
        impacts = weights / np.bincount(entries, weights)[entries]
        is_common = _mask_common_terms(entries, doc_freqs, impacts, threshold / 4)

        # A run is the postings of one term in one block.
        order = np.lexsort((entries, terms))
        run_keys = (terms * self._n_blocks + entries // block_size)[order]
        starts = find_run_starts(run_keys)
        self._entries = entries[order].astype(np.int32)
        self._impacts = impacts[order]
        self._run_keys = run_keys[starts]
        self._run_bounds = np.append(starts, len(order)).astype(np.int32)
        self._run_maxima = np.maximum.reduceat(self._impacts, starts)

        # Common terms occur in nearly every query. Bound their score per block to avoid scanning their posting lists.
        common_impacts = np.bincount(entries, impacts * is_common)
        self._allowances = np.maximum.reduceat(
            common_impacts, np.arange(0, len(lengths), block_size)
        )
        rare_maxima = np.maximum.reduceat((impacts * ~is_common)[order], starts)
        rare_terms, self._rare_blocks = np.divmod(
            self._run_keys[rare_maxima > 0], self._n_blocks
        )
        self._rare_maxima = rare_maxima[rare_maxima > 0]
        self._n_rare_runs = np.bincount(rare_terms, minlength=self._n_terms)
        self._rare_starts = counts_to_offsets(self._n_rare_runs)

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Given query-term pairs, yield each `(query, entry, score)` at or above the threshold, in sorted order."""
        queries, terms = np.divmod(
            count_values(queries * self._n_terms + terms)[0], self._n_terms
        )
        bounds = np.append(find_run_starts(queries), len(queries))
        costs = np.diff(np.append(0, np.cumsum(self._n_rare_runs[terms]))[bounds])
        for batch_start, batch_end in slice_by_cost(costs, _POSTINGS_PER_BATCH):
            batch_slice = slice(bounds[batch_start], bounds[batch_end])
            live_queries, blocks = self._live_blocks(
                queries[batch_slice], terms[batch_slice]
            )
            starts, ends = (
                np.searchsorted(queries, live_queries, side)
                for side in ("left", "right")
            )
            for query, block, start, end in zip(
                live_queries.tolist(), blocks.tolist(), starts, ends
            ):
                for entry, score in self._search_block(terms[start:end], block):
                    yield query, entry, score

    def best_score(self, terms: np.ndarray, start: int, end: int) -> float:
        """Return a query's highest score over the entries in `[start, end)`, even if it is below the threshold."""
        keys = np.unique(terms).astype(np.int64) * self._n_blocks
        key_bounds = (
            keys + start // self._block_size,
            keys + (end - 1) // self._block_size + 1,
        )
        starts, ends = self._run_bounds[np.searchsorted(self._run_keys, key_bounds)]
        positions = concat_ranges(starts, ends - starts)
        positions = positions[
            (self._entries[positions] >= start) & (self._entries[positions] < end)
        ]
        return float(
            np.bincount(
                self._entries[positions] - start, self._impacts[positions], 1
            ).max()
        )

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query-block pairs whose block-max upper bound reaches the threshold."""
        n_runs = self._n_rare_runs[terms]
        runs = concat_ranges(self._rare_starts[terms], n_runs)
        keys = np.repeat(queries * self._n_blocks, n_runs) + self._rare_blocks[runs]
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[order])
        queries, blocks = np.divmod(keys[order[starts]], self._n_blocks)
        upper_bounds = (
            np.add.reduceat(self._rare_maxima[runs[order]], starts)
            + self._allowances[blocks]
        )
        return (
            queries[upper_bounds >= self._threshold],
            blocks[upper_bounds >= self._threshold],
        )

    def _search_block(
        self, terms: np.ndarray, block: int
    ) -> Iterator[tuple[int, float]]:
        """Search one block with WAND, skipping entries before the pivot because they can't reach the threshold."""
        lookup_keys = terms * self._n_blocks + block
        runs = np.searchsorted(self._run_keys, lookup_keys).clip(
            max=len(self._run_keys) - 1
        )
        runs = runs[self._run_keys[runs] == lookup_keys]
        positions = self._run_bounds[runs]
        entries = memoryview(self._entries)
        columns = (
            self._entries[positions],
            positions,
            self._run_bounds[runs + 1],
            self._run_maxima[runs],
        )
        cursors = sorted(zip(*(column.tolist() for column in columns)))
        while (
            pivot := bisect_left(
                list(accumulate(c[3] for c in cursors)), self._threshold
            )
        ) < len(cursors):
            target = cursors[pivot][0]
            if cursors[0][0] == target:
                score = float(
                    sum(
                        self._impacts[pos]
                        for entry, pos, _, _ in cursors
                        if entry == target
                    )
                )
                if score >= self._threshold:
                    yield target, score
                target += 1
            advanced = (
                (bisect_left(entries, target, pos, end), end, block_max)
                for _, pos, end, block_max in cursors
            )
            cursors = sorted(
                (entries[pos], pos, end, block_max)
                for pos, end, block_max in advanced
                if pos < end
            )


def _mask_common_terms(
    entries: np.ndarray,
    doc_freqs: np.ndarray,
    impacts: np.ndarray,
    impact_budget: float,
) -> np.ndarray:
    """Flag the postings of each entry's most common terms, up to a cumulative impact of `impact_budget`."""
    order = np.lexsort((-doc_freqs, entries))
    # Each entry's impacts sum to 1, so subtracting the entry index gives a per-entry cumulative sum.
    is_common = np.empty(len(order), bool)
    is_common[order] = np.cumsum(impacts[order]) - entries[order] <= impact_budget
    return is_common
