"""Suffix arrays over many short strings, built with the two-stage sort of Itoh and Tanaka (1999).

Only suffixes that are not greater than their successor are sorted by comparison. Every remaining suffix is one byte
followed by a smaller suffix, so their order can be induced in a single scan over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spokehouse.llm.arrays import find_run_starts

_COMPARISONS_PER_BATCH = 1 << 16


class SuffixArray:
    """A generalized suffix array, restricted to suffixes of at least `min_length` bytes.

    Suffix `i` in sorted order begins at offset `starts[i]` of string `rows[i]`. The strings are passed as concatenated
    bytes in `data`, with their `lengths`. Suffixes are compared as if zero-padded.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray, min_length: int = 1):
        self._lengths = lengths
        self._width = max(int(lengths.max(initial=0)) + 1, 8)
        padded = np.zeros((len(lengths), 2 * self._width), np.uint8)
        padded[np.arange(2 * self._width) < lengths[:, None]] = data
        self._text = np.append(padded, np.zeros(self._width, np.uint8))

        is_needed, is_induced = _classify_suffixes(
            padded[:, : self._width], lengths - min_length + 1
        )
        rows, starts = np.nonzero(is_needed & ~is_induced)
        directly_sorted = self._sort_directly(rows * padded.shape[1] + starts)
        induces_predecessor = np.zeros(padded.shape, bool)
        induces_predecessor[:, 1 : self._width + 1] = is_needed & is_induced
        positions = self._induce(directly_sorted, induces_predecessor.ravel())

        rows, starts = np.divmod(positions, padded.shape[1])
        has_min_length = lengths[rows] - starts >= min_length
        self._places = positions[has_min_length]
        self.rows = rows[has_min_length]
        self.starts = starts[has_min_length]

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: each suffix's longest common prefix length with the previous one, 0 for the first."""
        suffixes = sliding_window_view(self._text, self._width)
        lcp = np.zeros(len(self._places), np.int64)
        for batch_start in range(1, len(lcp), _COMPARISONS_PER_BATCH):
            batch = suffixes[
                self._places[batch_start - 1 : batch_start + _COMPARISONS_PER_BATCH]
            ]
            is_mismatch = batch[1:] != batch[:-1]
            is_mismatch[:, -1] = True
            lcp[batch_start : batch_start + _COMPARISONS_PER_BATCH] = (
                is_mismatch.argmax(axis=1)
            )
        suffix_lengths = self._lengths[self.rows] - self.starts
        return np.minimum(lcp, np.minimum(suffix_lengths, np.roll(suffix_lengths, 1)))

    def _sort_directly(self, positions: np.ndarray) -> np.ndarray:
        """Sort suffixes by comparison, presorting on the first eight bytes as integers to speed up the full sort."""
        prefixes = (
            sliding_window_view(self._text, 8)[positions]
            .view(">u8")
            .ravel()
            .astype(np.uint64)
        )
        positions = positions[np.argsort(prefixes)]
        suffixes = (
            sliding_window_view(self._text, self._width)[positions]
            .view(f"S{self._width}")
            .ravel()
        )
        return positions[np.argsort(suffixes, kind="stable")]

    def _induce(
        self, directly_sorted: np.ndarray, induces_predecessor: np.ndarray
    ) -> np.ndarray:
        """Run the induced sort: scan buckets in order, adding each suffix's greater predecessor to its own bucket.

        Induced suffixes come first within a bucket. Those that start with a run of the bucket's byte are appended
        while that bucket is being scanned.
        """
        bounds = np.searchsorted(self._text[directly_sorted], np.arange(257))
        buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
        scanned = [np.empty(0, np.int64)]

        def scan(positions: np.ndarray) -> None:
            scanned.append(positions)
            predecessors = positions[induces_predecessor[positions]] - 1
            predecessors = predecessors[
                np.argsort(self._text[predecessors], kind="stable")
            ]
            starts = find_run_starts(self._text[predecessors])
            for byte, members in zip(
                self._text[predecessors[starts]].tolist(),
                np.split(predecessors, starts[1:]),
            ):
                buckets[byte].append(members)

        for byte in range(256):
            while buckets[byte]:
                pending, buckets[byte] = buckets[byte], []
                scan(np.concatenate(pending))
            if bounds[byte] < bounds[byte + 1]:
                scan(directly_sorted[bounds[byte] : bounds[byte + 1]])
        return np.concatenate(scanned)


def _classify_suffixes(
    strings: np.ndarray, n_requested: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the suffixes that need sorting and of those greater than their successor.

    The first `n_requested` suffixes of each string are needed, along with any suffixes they are induced from.
    """
    columns = np.ascontiguousarray(strings.T)
    is_greater = np.zeros(columns.shape, bool)
    for i in reversed(range(len(columns) - 1)):
        is_greater[i] = (columns[i] > columns[i + 1]) | (
            (columns[i] == columns[i + 1]) & is_greater[i + 1]
        )
    is_needed = np.arange(len(columns))[:, None] < n_requested
    for i in range(1, len(columns)):
        is_needed[i] |= is_needed[i - 1] & is_greater[i - 1]
    return is_needed.T, is_greater.T
