"""Tests for benchmark decontamination. The benchmark items in this file are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokehouse.llm.block_max import K1, B, BlockMaxIndex
from spokehouse.llm.decontamination import (
    SEGMENT_WORDS,
    ItemMatcher,
    LeakRule,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
    parse_benchmark_items,
)
from spokehouse.llm.queries import benchmark_contamination
from spokehouse.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support.compare import collect_sorted_rows


def items(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(
            spark, rows, "item_id bigint, question string, answer string"
        )
    )


def make_matcher(qa_pairs, rule=LeakRule()):
    rows = [
        {"item_id": i, "question": question, "answer": answer}
        for i, (question, answer) in enumerate(qa_pairs)
    ]
    return ItemMatcher(pa.Table.from_pylist(rows), rule)


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(0.2, 4), (0.5, 1), (0.5, 16), (1.0, 7)]
)
def test_block_max_pruning_matches_exhaustive_scoring(threshold, block_size):
    rng = np.random.default_rng(4)
    entries = [(rng.zipf(1.3, rng.integers(1, 15)) % 200).tolist() for _ in range(90)]
    vocabulary = {term for entry in entries for term in entry}
    queries = [
        sorted(vocabulary.intersection((rng.zipf(1.2, 40) % 200).tolist()))
        for _ in range(60)
    ] + entries[:9]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))

    def bm25(query: list[int], entry: list[int]) -> float:
        length_norm = K1 * (1 - B + B * len(entry) / mean_length)
        idf = {
            term: log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in entry
        }
        return sum(
            idf[term] * tf * (K1 + 1) / (tf + length_norm)
            for term, tf in Counter(entry).items()
            if term in query
        )

    scores = [
        (q, e, bm25(query, x) / bm25(x, x))
        for q, query in enumerate(queries)
        for e, x in enumerate(entries)
    ]
    index = BlockMaxIndex(
        np.concatenate(entries),
        np.array(list(map(len, entries))),
        threshold,
        block_size,
    )
    actual = index.search(
        np.repeat(range(len(queries)), list(map(len, queries))), np.concatenate(queries)
    )
    assert list(actual) == [
        (q, e, pytest.approx(score))
        for q, e, score in scores
        if score >= threshold - 1e-9
    ]


@pytest.mark.parametrize("index_bytes", [10**6, 3000], ids=["one index", "several"])
def test_flags_and_drops_only_contaminated_documents(spark, index_bytes):
    rng = Random(3)
    item_rows = [(i, prose(rng, 25), prose(rng, 8)) for i in range(30)] + [
        (30, prose(rng, 300), None)
    ]
    _, question, answer = item_rows[7]
    edited = f"{question} {answer}".split()
    edited[12] = "changed"

    def pad_text(text: str, n_before: int = 50) -> str:
        return f"{prose(rng, n_before)} {text} {prose(rng, 70)}"

    leaked = [
        pad_text(f"{question} {answer}", n_before)
        for n_before in (0, 17, 31, 45, 150_000)
    ]
    leaked += [
        pad_text(f"Q: {question.upper()}?\nA: “{answer.replace(' ', ' | ')}”"),
        pad_text(" ".join(edited)),
        question,
    ]
    leaked += [
        pad_text(item_rows[30][1]),
        pad_text(" ".join(item_rows[30][1].split()[95:140])),
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        pad_text(answer),
        pad_text(" ".join(sorted(edited))),
        pad_text("yes it is"),
        prose(rng, 5000),
    ]
    rows = [
        *enumerate(leaked),
        *enumerate(clean, 100),
        (0, leaked[0]),
        (1, "clean"),
        (None, question),
        (None, "clean"),
    ]
    df = documents(spark, rows)
    edge_case_items = [
        item_rows[7],
        (40, None, None),
        (None, "", " "),
        (41, "yes", "it is"),
    ]
    leaks = find_leaks(
        df, items(spark, item_rows + edge_case_items), index_bytes=index_bytes
    )

    report = build_contamination_report(df, leaks).filter("contaminated")
    full_matches = [(doc_id, 1, 7, 1.0, 1.0) for doc_id in (0, 0, 1, 2, 3, 4, 5)]
    partial_matches = [
        (6, 1, 7, 24 / 25, 1.0),
        (7, 1, 7, 1.0, 0.0),
        (8, 1, 30, 1.0, None),
        (9, 1, 30, 45 / 300, None),
    ]
    partial_matches += [(None, 1, 7, 1.0, 0.0)]
    assert (
        collect_sorted_rows(
            report, "doc_id", "n_items", "item_id", "question_overlap", "answer_overlap"
        )
        == full_matches + partial_matches
    )
    clean_df = drop_contaminated(df, leaks)
    assert clean_df.columns == df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (1,),
        *((100 + i,) for i in range(len(clean))),
        (None,),
    ]


def test_detects_excerpts_at_every_offset():
    rng = Random(5)
    qa_pairs = [
        (prose(rng, n), prose(rng, m))
        for n, m in ((64, 0), (32, 0), (45, 10), (10, 50))
    ]
    excerpts = [(2, qa_pairs[2][1]), (3, qa_pairs[3][0])]
    for item_id, words in enumerate(" ".join(pair).split() for pair in qa_pairs):
        excerpts += [
            (item_id, " ".join(words[i : i + n]))
            for n in range(13, 31)
            for i in range(len(words) - n + 1)
        ]
    texts = [
        f"{prose(rng, i % 70)} {excerpt} {prose(rng, 20)}"
        for i, (_, excerpt) in enumerate(excerpts)
    ]
    actual = make_matcher(qa_pairs).leaks_in(pa.array(texts)).to_pylist()
    assert [[leak["item_id"] for leak in leaks] for leaks in actual] == [
        [item_id] for item_id, _ in excerpts
    ]
    unpruned = (
        make_matcher(qa_pairs, LeakRule(min_score=1e-6))
        .leaks_in(pa.array(texts))
        .to_pylist()
    )
    assert [leak["score"] for (leak,) in actual] == pytest.approx(
        [leak["score"] for (leak,) in unpruned]
    )


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(run_words=5, min_words=2)])
def test_retrieval_has_full_recall_against_exhaustive_verification(rule):
    rng = Random(6)
    lengths = ((40, 20), (12, 1), (3, 2), (2, 2), (0, 0), (0, 7), (130, 9))
    qa_pairs = [(prose(rng, n), prose(rng, m)) for n, m in lengths] + [
        ("la " * 14, prose(rng, 30))
    ]
    texts = []
    for _ in range(300):
        words = " ".join(rng.choice(qa_pairs)).split()
        starts = [
            rng.randint(0, max(len(words) - 3, 0)) for _ in range(rng.randint(1, 5))
        ]
        excerpts = [
            " ".join(words[start : start + rng.randint(2, 14)]) for start in starts
        ]
        texts.append(
            " ".join(
                f"{prose(rng, rng.randint(0, 60))} {excerpt}" for excerpt in excerpts
            )
        )

    def count_overlapping_words(part: list[str], passage: str) -> int:
        ngram_size = min(rule.run_words, len(part))
        starts = [
            i
            for i in range(len(part) - ngram_size + 1)
            if f" {' '.join(part[i : i + ngram_size])} " in passage
        ]
        return len({start + offset for start in starts for offset in range(ngram_size)})

    def contains_item(words: list[str], item: list[list[str]]) -> bool:
        margin = sum(map(len, item))
        starts = range(0, len(words), SEGMENT_WORDS)
        passages = [
            " ".join(words[max(start - margin, 0) : start + 2 * SEGMENT_WORDS + margin])
            for start in starts
        ]
        overlaps = [
            [count_overlapping_words(part, f" {passage} ") for part in item]
            for passage in passages
        ]
        return (
            bool(overlaps)
            and rule.is_met(np.array(overlaps), np.array(list(map(len, item)))).any()
        )

    tokenized = [[part.split() for part in pair] for pair in qa_pairs]
    expected = {
        (row, item_id)
        for row, text in enumerate(texts)
        for item_id, item in enumerate(tokenized)
        if contains_item(text.split(), item)
    }
    actual = make_matcher(qa_pairs, rule).leaks_in(pa.array(texts)).to_pylist()
    assert expected and expected <= {
        (row, leak["item_id"]) for row, leaks in enumerate(actual) for leak in leaks
    }


def test_scores_are_independent_of_index_count(spark):
    rng = Random(7)
    item_rows = [(i, prose(rng, 20 + 3 * i), prose(rng, 6)) for i in range(12)]
    df = documents(
        spark,
        [
            (item_id, " ".join(question.split()[2:18]))
            for item_id, question, _ in item_rows
        ],
    )
    benchmark = items(spark, [*item_rows, item_rows[0], (12, None, None)])
    unsharded, sharded = (
        sorted(find_leaks(df, benchmark, index_bytes=n).collect())
        for n in (10**6, 2000)
    )
    assert len(unsharded) == len(item_rows) and sharded == unsharded


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(documents(spark, [(1, "some text")]), items(spark, [])).collect()
        == []
    )
    empty_df = documents(spark, [])
    assert (
        build_contamination_report(
            empty_df, find_leaks(empty_df, items(spark, [(1, "a b c", "d e")]))
        ).collect()
        == []
    )


def test_parses_last_sentence_as_answer(spark):
    benchmark = create_small_dataframe(
        spark,
        enumerate(["Two. Why? So 1.5.\n", "No end", None]),
        "item_id bigint, text string",
    )
    assert collect_sorted_rows(parse_benchmark_items(benchmark)) == [
        (0, "Two. Why? ", "So 1.5.\n"),
        (1, "", "No end"),
        (2, None, None),
    ]


def test_query_flags_documents_containing_benchmark_items(spark, corpus, corpus_texts):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    item_texts = [
        normalize(text)
        for text in pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = sorted(
        (doc_id, any(map(normalize(text).__contains__, item_texts)))
        for doc_id, text in corpus_texts
    )
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, corpus), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)
