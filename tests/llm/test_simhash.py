from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from spokehouse.llm.queries import simhash_groups
from spokehouse.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from spokehouse.llm.vantage_tree import VantageTree, find_spanning_edges
from spokehouse.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_lowercase_words, prose
from tests.support.compare import collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def brute_force_components(
    fingerprints: list[int], max_distance: int = 4
) -> dict[int, frozenset]:
    array = np.array(fingerprints, np.uint64)
    left, right = np.nonzero(np.bitwise_count(array[:, None] ^ array) <= max_distance)
    return find_connected_components(
        fingerprints, zip(array[left].tolist(), array[right].tolist())
    )


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components(
        [fingerprint for _, fingerprint in doc_fingerprints]
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in components[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_clustered_fingerprints() -> list[int]:
    """Generate fingerprint chains with steps above and below the Hamming distance threshold, plus one dense cluster."""
    rng = Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(700)]
    for _ in range(1500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
        )
    return list(
        {
            *fingerprints,
            *(
                fingerprints[0] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
                for _ in range(600)
            ),
        }
    )


def test_vantage_tree_prunes_search_and_emits_few_edges_for_dense_cluster():
    fingerprints = np.array(make_clustered_fingerprints(), np.uint64)
    n_visits = sum(
        len(rows) for rows, _ in VantageTree(fingerprints, 8).visits(fingerprints, 4)
    )
    assert n_visits < 0.4 * len(fingerprints) * 2**8
    edges = [
        pair
        for endpoints in find_spanning_edges(fingerprints, [], 4, leaf_size=8)
        for pair in np.transpose(endpoints).tolist()
    ]
    assert len(edges) < len(fingerprints)
    assert find_connected_components(
        fingerprints.tolist(), edges
    ) == brute_force_components(fingerprints.tolist())


@pytest.mark.parametrize(
    ("shard_size", "tree_size"), [(100, 10**6), (30, 200)], ids=["one tree", "forest"]
)
def test_sharding_preserves_connected_components(spark, shard_size, tree_size):
    fingerprints = make_clustered_fingerprints()
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    df = create_small_dataframe(spark, zip(signed.tolist()), "fingerprint bigint")
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in link_fingerprints(df, 4, shard_size, tree_size).collect()
    ]
    assert find_connected_components(fingerprints, edges) == brute_force_components(
        fingerprints
    )


def make_edge_case_rows() -> list[tuple]:
    rng = Random(2)
    long_text = prose(rng, 200_000)
    short_text = prose(rng, 50)
    null_id_text = prose(rng, 50)
    same_id_rows = [(40, prose(rng, 30)), (40, prose(rng, 30))]
    duplicates = [
        (21, long_text),
        (20, f"{long_text} and more"),
        (30, short_text),
        (30, short_text),
        (None, short_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), (9, "a B\tc d\ne"), *duplicates, *same_id_rows]


def test_groups_match_reference_on_edge_case_rows(spark):
    actual = find_near_duplicate_groups(
        documents(spark, make_edge_case_rows())
    ).collect()
    unsigned = [
        (doc_id, fingerprint % 2**64, min_doc_id)
        for doc_id, fingerprint, min_doc_id in actual
    ]
    assert Counter(unsigned) == Counter(reference_groups(make_edge_case_rows()))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    df = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (0, 3, 4, 5, 6, 20, 30, 40, 40, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, corpus, corpus_texts):
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in reference_groups(corpus_texts)
    )
    assert collect_sorted_rows(simhash_groups(spark, corpus)) == expected
