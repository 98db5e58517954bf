"""An inverted index of test item n-grams that gives an upper bound on a text's word overlap with each item part.

The bounds never underestimate, so pruned candidates need no verification.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from spokehouse.llm.arrays import (
    slice_by_cost,
    counts_to_group_indices,
    concat_ranges,
    find_run_starts,
    counts_to_offsets,
)

_POSTINGS_PER_BATCH = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramIndex:
    """An n-gram index built from the concatenated term IDs of all item parts and `part_lengths` (one row per item).

    A part shorter than `run_words` words is a single n-gram. Short parts such as "yes" occur in almost every text, so
    if the item has a longer part, the short one isn't indexed and always counts as matched. The words spanning the
    boundary between an item's two parts are indexed as a third part.
    """

    def __init__(self, terms: np.ndarray, part_lengths: np.ndarray, run_words: int):
        self._widths = part_lengths.max(axis=1).clip(1, run_words)
        part_starts = counts_to_offsets(part_lengths.ravel()).reshape(-1, 2)
        boundary_lengths = part_lengths.clip(max=run_words - 1)
        part_starts = np.column_stack(
            [part_starts, part_starts[:, 1] - boundary_lengths[:, 0]]
        )
        self._part_lengths = part_lengths = np.column_stack(
            [part_lengths, boundary_lengths.sum(axis=1)]
        )
        self._granted = part_lengths * (part_lengths < self._widths[:, None])
        self._n_part_runs = (part_lengths - self._widths[:, None] + 1).clip(min=0)
        self._first_runs = counts_to_offsets(self._n_part_runs.sum(axis=1))
        self._items, self._sides = np.divmod(
            counts_to_group_indices(self._n_part_runs.ravel()).astype(np.int32), 3
        )
        positions = concat_ranges(part_starts.ravel(), self._n_part_runs.ravel())
        hashes = np.empty(len(positions), np.uint64)
        self._used_widths = np.unique(self._widths[self._items]).tolist()
        for width in self._used_widths:
            has_width = self._widths[self._items] == width
            hashes[has_width] = _hash_ngrams(terms, positions[has_width], width)
        # Identical n-grams share a key.
        self._hashes, self._keys, self._n_postings = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        self._postings, self._first_postings = np.argsort(self._keys).astype(
            np.int32
        ), counts_to_offsets(self._n_postings)

    def search(
        self,
        terms: np.ndarray,
        n_words: np.ndarray,
        stride: int,
        meets_threshold: Callable[..., np.ndarray],
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield each candidate text and item, with the start offsets of passages that may meet the overlap threshold.

        A passage of `2 * stride` words starts every `stride` words and is extended on each side by at least the item's
        length. `meets_threshold` takes the per-part word overlaps and lengths, and must be monotonic: once true, it
        stays true as the overlap grows.
        """
        rows, keys, positions = self._matches(terms, n_words)
        sorted_matches = rows * len(self._hashes) + keys
        distinct = find_run_starts(sorted_matches)
        for row, item in self._suspects(
            rows[distinct], keys[distinct], meets_threshold
        ):
            lengths = self._part_lengths[item]
            width = self._widths[item]
            starts = np.arange(0, n_words[row], stride)
            window_bounds = (
                starts - lengths.sum(),
                starts + 2 * stride + lengths.sum() - width + 1,
            )
            overlap = np.tile(self._granted[item], (len(starts), 1))
            ngram_offset = self._first_runs[item]
            for part, n_ngrams in enumerate(self._n_part_runs[item]):
                part_keys, counts = np.unique(
                    self._keys[ngram_offset : ngram_offset + n_ngrams],
                    return_counts=True,
                )
                lookup_keys = row * len(self._hashes) + part_keys
                start, end = np.searchsorted(
                    sorted_matches, (lookup_keys, lookup_keys + 1)
                )
                match_positions = positions[concat_ranges(start, end - start)]
                order = np.argsort(match_positions)
                prefix_sums = np.append(
                    0, np.cumsum(np.repeat(width * counts, end - start)[order])
                )
                start_sums, end_sums = prefix_sums[
                    np.searchsorted(match_positions[order], window_bounds)
                ]
                overlap[:, part] += end_sums - start_sums
                ngram_offset += n_ngrams
            yield row, item, starts[
                meets_threshold(np.minimum(overlap, lengths), lengths)
            ].tolist()

    def _matches(self, terms: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the text index, key and start position of each indexed n-gram in the texts, sorted by text and key."""
        rows = counts_to_group_indices(n_words)
        positions = concat_ranges(0, n_words)
        matches_by_width = []
        for width in self._used_widths:
            starts = np.flatnonzero(positions + width <= n_words[rows])
            for offset in range(width):
                starts = starts[terms[starts + offset] >= 0]
            hashes = _hash_ngrams(terms, starts, width)
            keys = np.searchsorted(self._hashes, hashes).clip(max=len(self._hashes) - 1)
            matches_by_width.append(
                np.stack([rows[starts], keys, positions[starts]])[
                    :, self._hashes[keys] == hashes
                ]
            )
        matches = np.concatenate(matches_by_width, axis=1)
        return matches[:, np.lexsort((matches[1], matches[0]))]

    def _suspects(
        self,
        rows: np.ndarray,
        keys: np.ndarray,
        meets_threshold: Callable[..., np.ndarray],
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate `(text, item)` pairs whose overlap meets the threshold, ignoring positions in the text."""
        row_offsets = np.append(find_run_starts(rows), len(rows))
        costs = np.diff(np.append(0, np.cumsum(self._n_postings[keys]))[row_offsets])
        for start, end in slice_by_cost(costs, _POSTINGS_PER_BATCH):
            batch = slice(row_offsets[start], row_offsets[end])
            n_postings = self._n_postings[keys[batch]]
            ngrams = self._postings[
                concat_ranges(self._first_postings[keys[batch]], n_postings)
            ]
            matches = np.sort(
                np.repeat(rows[batch], n_postings) * len(self._keys) + ngrams
            )
            texts, ngrams = np.divmod(matches, len(self._keys))
            items, parts = self._items[ngrams], self._sides[ngrams]
            # Each n-gram adds only the words not covered by the previous match in the same part.
            new_words = np.minimum(np.diff(ngrams, prepend=0), self._widths[items])
            part_starts, pairs = find_run_starts(texts, items, parts), find_run_starts(
                texts, items
            )
            new_words[part_starts] = self._widths[items[part_starts]]
            overlap = np.stack(
                [
                    np.add.reduceat(new_words * (parts == part), pairs)
                    for part in range(3)
                ],
                axis=1,
            )
            pairs = pairs[
                meets_threshold(
                    overlap + self._granted[items[pairs]],
                    self._part_lengths[items[pairs]],
                )
            ]
            yield from zip(texts[pairs].tolist(), items[pairs].tolist())


def _hash_ngrams(terms: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = np.full(len(starts), width, np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_MULTIPLIER + terms[starts + offset].astype(np.uint64)
    return hashes
