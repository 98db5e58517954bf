"""Near-duplicate detection with SimHash (Charikar, 2002), using vantage-point trees to find similar fingerprints.

Fingerprints are deduplicated first, so any number of exact copies becomes a single point. The top levels of a tree
then partition the points into shards. Each point is indexed in one primary shard and probes the other shards that its
search radius overlaps. A task searches each shard with a local tree. The search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, pmod, struct, xxhash64
from xxhash import xxh64_intdigest

from spokehouse.llm.arrays import (
    to_byte_buffer,
    batch_by_size,
    to_list_array,
    counts_to_group_indices,
    concat_ranges,
    find_run_starts,
    split_words,
    counts_to_offsets,
)
from spokehouse.llm.corpus import map_texts, row_key, row_struct
from spokehouse.llm.vantage_tree import VantageTree, get_tree_depth, find_spanning_edges
from spokehouse.operators.graphs import connected_components
from spokehouse.sources.scratch import prepare_lookup_table, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

SHARD_SIZE = 1 << 15
TREE_SIZE = 1 << 21
VANTAGE_SAMPLE = 1 << 16

_POINTS_PER_BATCH = 1 << 16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. A-Z are lower-cased, and
    every occurrence of a shingle counts. A text with fewer than `shingle_words` words is a single shingle. Null texts
    and texts without words have a fingerprint of zero.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint", text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the group) for each row.

    Groups are the connected components formed by linking fingerprints within Hamming distance `max_distance`. Null
    and empty texts are grouped like any other, and long texts are not truncated. Duplicate rows are preserved.
    `component_id` is null only if every id in the group is null. Empty input returns no rows.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the smallest `doc_id`, nulls last.

    Ties are broken by text hash. Among rows with the same id and hash, an arbitrary one is kept.
    """
    grouped = _assign_components(documents, shingle_words, max_distance)
    keys = materialize(grouped.groupBy("component", "key").count())
    canonical = materialize(
        keys.groupBy("component").agg(
            F.min(struct(isnull("key.doc_id"), "key")).key.alias("key")
        )
    )
    keys = keys.join(canonical.select("key", lit(True).alias("is_kept")), "key", "left")
    duplicate_keys = materialize(keys.filter("is_kept IS NULL OR count > 1"))

    rows = documents.select(row_struct(), row_key())
    deduped = rows.join(
        prepare_lookup_table(duplicate_keys.select("key")), "key", "left_anti"
    )
    tied_keys = duplicate_keys.filter("is_kept").select("key")
    if not tied_keys.isEmpty():
        deduped = deduped.union(
            rows.join(
                prepare_lookup_table(tied_keys), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return `(src, dst)` edges that give the same connected components as linking all pairs within `max_distance`.

    The input must have distinct `fingerprint` values. Shard boundaries are fitted on a sample of about
    `VANTAGE_SAMPLE` of them. The sample, `shard_size` and `tree_size` affect only performance, never the result.
    """
    n_points = fingerprints.count()
    masks = _build_forest_masks(n_points, max_distance, tree_size)
    is_sampled = pmod(xxhash64("fingerprint"), lit(n_points // VANTAGE_SAMPLE + 1)) == 0
    sample = (
        fingerprints.filter(is_sampled)
        .select("fingerprint")
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    tree = VantageTree(
        np.sort(sample).view(np.uint64),
        get_tree_depth(n_points >> masks[0].bit_count(), shard_size),
    )
    routed = fingerprints.select("fingerprint").mapInArrow(
        partial(_route_to_shards, tree, masks, max_distance),
        "band int, root bigint, leaf bigint, is_visitor boolean, points array<bigint>",
    )
    shard_columns = ["band", "root", "leaf"]
    by_shard = routed.repartition(*shard_columns).sortWithinPartitions(
        *shard_columns, "is_visitor"
    )
    return by_shard.mapInArrow(
        partial(_search_shards, max_distance), "src bigint, dst bigint"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    hashed = materialize(
        documents.select(
            row_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(F.min("key.doc_id").alias("first_id"))
    )
    edges = materialize(link_fingerprints(fingerprints, max_distance))
    members = materialize(
        connected_components(
            fingerprints.withColumnRenamed("fingerprint", "node"), edges
        )
    )
    component_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labels = members.selectExpr("node AS fingerprint", "component").join(
        component_ids.hint("merge"), "component"
    )
    # Adaptive query execution splits the skewed partitions caused by heavily duplicated fingerprints.
    return hashed.join(labels.hint("merge"), "fingerprint")


def _build_forest_masks(n_points: int, max_distance: int, tree_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` match under at least one of them.

    Each masked value gets its own tree. Unrelated fingerprints differ by about 32 bits, so each tree level prunes only
    a sixth of the search, and a single tree would not scale to billions of points. Inputs of up to `tree_size` points
    use a single tree with a zero mask.
    """
    band_width = 64 // (max_distance + 1)
    n_bits = min(get_tree_depth(n_points, tree_size), band_width)
    if 1 << n_bits <= max_distance + 1:
        return [0]
    return [
        ((1 << n_bits) - 1) << band * band_width for band in range(max_distance + 1)
    ]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, n_words = split_words(pc.ascii_lower(texts))
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(words, *pa.array(["", " "], words.type))
    )
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_starts = concat_ranges(counts_to_offsets(n_words), n_shingles)
    joined_words = data.tobytes()
    ends = offsets[shingle_starts + np.repeat(widths, n_shingles)] - 1

    bit_counts = np.zeros((len(texts), 64), np.int64)
    bin_offsets = 256 * counts_to_group_indices(n_shingles)
    for chunk in (
        slice(*bounds)
        for bounds in pairwise(
            [*range(0, len(shingle_starts), 1 << 19), len(shingle_starts)]
        )
    ):
        bounds = zip(offsets[shingle_starts[chunk]].tolist(), ends[chunk].tolist())
        hashes = np.array(
            [
                xxh64_intdigest(joined_words[start:end], HASH_SEED)
                for start, end in bounds
            ],
            "<u8",
        )
        for byte_index, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            byte_counts = np.bincount(
                bin_offsets[chunk] + byte, minlength=256 * len(texts)
            ).reshape(-1, 256)
            bit_counts[:, 8 * byte_index : 8 * byte_index + 8] += (
                byte_counts @ _BITS_OF_BYTE
            )
    bits = np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
    return pa.array(bits.view("<i8").ravel())


def _route_to_shards(
    tree: VantageTree,
    masks: list[int],
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each point to its primary shard, and as a probe to the higher-numbered shards within its search radius.

    Lower-numbered shards are skipped because their points probe this point's shard instead.
    """
    for arrays in batch_by_size(
        (batch["fingerprint"].to_numpy() for batch in batches), len, _POINTS_PER_BATCH
    ):
        points = np.concatenate(arrays).view(np.uint64)
        primary_leaves = tree.homes(points)
        for rows, leaves in tree.visits(points, max_distance):
            is_routed = leaves >= primary_leaves[rows]
            routed, leaves, is_probe = (
                points[rows[is_routed]],
                leaves[is_routed],
                (leaves > primary_leaves[rows])[is_routed],
            )
            for band, mask in enumerate(masks):
                key_columns = {
                    "root": (routed & np.uint64(mask)).view(np.int64),
                    "leaf": leaves,
                    "is_visitor": is_probe,
                }
                order = np.lexsort(list(key_columns.values()))
                starts = find_run_starts(
                    *(column[order] for column in key_columns.values())
                )
                point_lists = to_list_array(
                    routed[order].view(np.int64), np.diff(starts, append=len(order))
                )
                keys = {
                    name: column[order[starts]] for name, column in key_columns.items()
                }
                yield pa.record_batch(
                    {
                        "band": np.full(len(starts), band, np.int32),
                        **keys,
                        "points": point_lists,
                    }
                )


def _search_shards(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search one shard at a time, holding its primary points in memory and streaming its probe points in batches."""
    rows = (
        (shard_key, is_probe, points.values.to_numpy().view(np.uint64))
        for batch in batches
        for *shard_key, is_probe, points in zip(
            *batch.drop_columns("points").to_pydict().values(), batch["points"]
        )
    )
    for _, shard_rows in groupby(rows, itemgetter(0)):
        rows_by_role = groupby(shard_rows, itemgetter(1))
        has_only_probes, primary_rows = next(rows_by_role)
        if has_only_probes:
            continue
        primary_points = np.concatenate([points for _, _, points in primary_rows])
        probe_arrays = (
            points for _, probe_rows in rows_by_role for _, _, points in probe_rows
        )
        probe_batches = map(
            np.concatenate, batch_by_size(probe_arrays, len, _POINTS_PER_BATCH)
        )
        for sources, targets in find_spanning_edges(
            primary_points, probe_batches, max_distance
        ):
            yield pa.record_batch(
                {"src": sources.view(np.int64), "dst": targets.view(np.int64)}
            )
