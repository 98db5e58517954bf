from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.anchors import find_shared_spans
from spokehouse.llm.bundles import group_records
from spokehouse.llm.queries import repeated_passages
from spokehouse.llm.repeats import remove_duplicate_substrings
from spokehouse.llm.suffix_sort import SuffixArray
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support.compare import collect_sorted_rows


def reference_remove_repeats(rows, window: int) -> list[tuple]:
    """Return (doc_id, byte count, removed spans, remaining bytes) per row, using a brute-force index of all windows."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - window + 1):
            min_doc_id_by_window.setdefault(data[offset : offset + window], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[offset : offset + window]] < doc_id:
                removal_mask[offset : offset + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def collect_removal_results(df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


def make_rows_with_repeats() -> list[tuple]:
    rng = Random(8)
    source_text = prose(rng, 400)
    boilerplate = prose(rng, 30)

    def make_fragment() -> str:
        start = rng.randrange(len(source_text))
        excerpt = source_text[start : start + rng.randint(40, 140)]
        return rng.choice(
            [
                excerpt,
                boilerplate,
                prose(rng, 12),
                "\0" * rng.randint(45, 55),
                "ab" * 40,
            ]
        )

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(1, 6))) for _ in range(150)
    ]
    boundary_text = "".join(rng.choices("xyz01", k=200))
    texts += [
        *EDGE_CASE_TEXTS,
        boundary_text,
        boundary_text[:49],
        boundary_text[49:99],
        boundary_text[100:130],
        boundary_text[130:160],
        f"é{boundary_text[:49]}",
        f"©{boundary_text[:49]}",
    ]
    ids = rng.sample(range(-500, 500), 150) + list(range(1000, 1000 + len(texts)))
    id_edge_cases = [
        (2**63 - 1, boilerplate),
        (-(2**63), boilerplate),
        (None, source_text),
        (None, source_text),
    ]
    return [
        *zip(ids, texts),
        (ids[0], texts[0]),
        (ids[1], texts[2]),
        (ids[1], "short"),
        *id_edge_cases,
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=20).map(bytes), max_size=6
    ),
    st.integers(1, 6),
)
def test_two_stage_suffix_sort_matches_naive_sort(strings, min_length):
    lengths = np.array([len(string) for string in strings], np.int64)
    suffix_array = SuffixArray(
        np.frombuffer(b"".join(strings), np.uint8), lengths, min_length
    )
    actual = [
        strings[row][start:]
        for row, start in zip(suffix_array.rows, suffix_array.starts)
    ]
    expected = [
        string[start:]
        for string in strings
        for start in range(len(string) - min_length + 1)
    ]
    assert Counter(actual) == Counter(expected)
    assert [suffix.rstrip(b"\0") for suffix in actual] == sorted(
        suffix.rstrip(b"\0") for suffix in expected
    )
    assert suffix_array.common_prefixes().tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *actual], actual)
    ]


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        (50, {}),
        (50, {"shard_windows": 500, "max_anchor_documents": 3}),
        (9, {"shard_windows": 3000}),
    ],
    ids=["one shard", "crowded anchors", "short windows"],
)
def test_substring_deduplication_matches_reference_on_edge_case_rows(
    spark, window, settings
):
    rows = make_rows_with_repeats()
    assert collect_removal_results(
        remove_duplicate_substrings(documents(spark, rows), window, **settings)
    ) == Counter(reference_remove_repeats(rows, window))


def test_long_and_periodic_texts_are_fully_deduplicated(spark):
    long_text = prose(Random(1), 400_000)
    rows = [
        (1, "x" * 3_000_000),
        (2, "y" + "x" * 2_000_000),
        (3, long_text),
        (4, f"{long_text}!"),
        (5, f"?{long_text}"),
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), shard_windows=10**9
    ).selectExpr("doc_id", "octet_length(kept)")
    assert collect_sorted_rows(result_df) == [
        (1, 3_000_000),
        (2, 1),
        (3, len(long_text.encode())),
        (4, 1),
        (5, 1),
    ]


def test_shared_spans_are_independent_of_anchor_group_count(spark):
    df = documents(spark, make_rows_with_repeats())
    columns = ("doc_id", "start", "n_windows")
    assert collect_sorted_rows(
        find_shared_spans(df, 50, 100), *columns
    ) == collect_sorted_rows(find_shared_spans(df, 50), *columns)


def test_records_are_grouped_across_multiple_shuffles(spark):
    def assign_groups(batches):
        return (
            pa.table({"group": batch["id"].to_numpy() % 60, "id": batch["id"]})
            for batch in batches
        )

    def collect_ids(tables):
        yield pa.table({"ids": [sorted(pa.concat_tables(tables)["id"].to_pylist())]})

    groups_df = group_records(
        spark.range(500),
        assign_groups,
        collect_ids,
        "ids array<bigint>",
        group_bits=6,
        fan_out_bits=2,
    )
    assert collect_sorted_rows(groups_df) == [
        (list(range(group, 500, 60)),) for group in range(60)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference_and_reuses_exchange(
    spark, corpus, corpus_texts
):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in reference_remove_repeats(
            corpus_texts, 50
        )
    ]
    result_df = repeated_passages(spark, corpus)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()
