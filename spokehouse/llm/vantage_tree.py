"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from spokehouse.llm.arrays import find_run_starts

LEAF_SIZE = 256

_N_DISTANCES = 65
_TILE_CELLS = 1 << 17
_VISITS_PER_BATCH = 1 << 21


class VantageTree:
    """A complete binary tree. Each node routes points within its radius of the vantage point left, and others right.

    `points` is only used to choose vantage points and radii that balance the tree; any fingerprint can be routed.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self._vantages = np.zeros(1 << depth, np.uint64)
        self._radii = np.zeros(1 << depth, np.int8)
        rng = np.random.default_rng(0)
        nodes = np.ones(len(points), np.int64)
        for width in (1 << level for level in range(depth)):
            shuffled = rng.permutation(len(points))
            self._vantages[nodes[shuffled]] = points[shuffled]
            bins = (nodes - width) * _N_DISTANCES + np.bitwise_count(
                points ^ self._vantages[nodes]
            )
            cumulative_counts = (
                np.bincount(bins, minlength=width * _N_DISTANCES)
                .reshape(width, -1)
                .cumsum(axis=1)
            )
            self._radii[width : 2 * width] = np.abs(
                2 * cumulative_counts - cumulative_counts[:, -1:]
            ).argmin(axis=1)
            nodes = 2 * nodes + (self._beyond_radius(points, nodes) > 0)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._beyond_radius(points, nodes) > 0)
        return nodes - (1 << self.depth)

    def visits(
        self, points: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of point indices and the leaves that may contain a neighbour within `max_distance`.

        By the triangle inequality, a neighbour's distance to a vantage point differs from the query point's by at most
        `max_distance`, so branches outside that range are pruned.
        """
        batch_size = max(1, _VISITS_PER_BATCH >> self.depth)
        for start in range(0, len(points), batch_size):
            rows = np.arange(start, min(start + batch_size, len(points)))
            nodes = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                margins = self._beyond_radius(points[rows], nodes)
                search_left = margins <= max_distance
                search_right = margins > -max_distance
                rows = np.concatenate([rows[search_left], rows[search_right]])
                nodes = np.concatenate(
                    [2 * nodes[search_left], 2 * nodes[search_right] + 1]
                )
            yield rows, nodes - (1 << self.depth)

    def _beyond_radius(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count(points ^ self._vantages[nodes]).view(np.int8)
            - self._radii[nodes]
        )


def get_tree_depth(n_points: int, leaf_size: int) -> int:
    """Return the minimum depth at which a balanced tree has at most `leaf_size` points per leaf."""
    return (max(n_points - 1, 0) // leaf_size).bit_length()


def find_spanning_edges(
    indexed_points: np.ndarray,
    query_batches: Iterable[np.ndarray],
    max_distance: int,
    leaf_size: int = LEAF_SIZE,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edges that span the connected components formed by close indexed-indexed and query-indexed pairs.

    Every such pair within `max_distance` is found, but at most two edges per point are emitted, even in dense clusters.
    """
    tree = VantageTree(indexed_points, get_tree_depth(len(indexed_points), leaf_size))
    leaves = tree.homes(indexed_points)
    indexed_points = indexed_points[np.argsort(leaves, kind="stable")]
    leaf_offsets = np.append(
        0, np.cumsum(np.bincount(leaves, minlength=1 << tree.depth))
    )
    roots = np.arange(len(indexed_points))

    def link_neighbours(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matches = np.full(len(points), -1)
        for rows, neighbours in _find_close_pairs(
            tree, indexed_points, leaf_offsets, points, max_distance
        ):
            matches[rows] = np.where(matches[rows] < 0, neighbours, matches[rows])
            _union_sets(roots, matches[rows], neighbours)
        return points[matches >= 0], indexed_points[roots[matches[matches >= 0]]]

    link_neighbours(indexed_points)
    yield from map(link_neighbours, query_batches)
    is_non_root = roots != np.arange(len(roots))
    yield indexed_points[is_non_root], indexed_points[roots[is_non_root]]


def _find_close_pairs(
    tree: VantageTree,
    indexed_points: np.ndarray,
    leaf_offsets: np.ndarray,
    points: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of query and indexed point pairs within `max_distance`, compared in CPU-cache-sized tiles."""
    for rows, leaves in tree.visits(points, max_distance):
        order = np.argsort(leaves)
        starts = find_run_starts(leaves[order])
        for leaf, query_rows in zip(
            leaves[order[starts]], np.split(rows[order], starts[1:])
        ):
            leaf_points = indexed_points[leaf_offsets[leaf] : leaf_offsets[leaf + 1]]
            tile_size = _TILE_CELLS // (len(leaf_points) + 1) + 1
            for tile in (
                query_rows[start : start + tile_size]
                for start in range(0, len(query_rows), tile_size)
            ):
                matches = np.flatnonzero(
                    np.bitwise_count(points[tile, None] ^ leaf_points) <= max_distance
                )
                if len(matches):
                    yield tile[matches // len(leaf_points)], leaf_offsets[
                        leaf
                    ] + matches % len(leaf_points)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair in place. `roots` is fully path-compressed on entry and on exit."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
