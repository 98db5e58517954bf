"""Tests for document quality rules. The low-quality texts in this file are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from spokehouse.llm.quality_rules import (
    compute_document_stats,
    drop_low_quality,
    evaluate_quality,
    sketch_signals,
)
from spokehouse.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from spokehouse.llm.queries import quality_verdicts
from spokehouse.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.support.compare import collect_sorted_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.random.default_rng(0).lognormal(0, 2, 3000)
    rows = [
        *((i % 7, "all", value) for i, value in enumerate(values.tolist())),
        (0, "all", None),
    ]
    sketches_df = build_sketches(
        create_small_dataframe(spark, rows, "part int, name string, value double"),
        ["part", "name"],
        "value",
    )
    estimated = estimate_quantiles(
        merge_sketches(sketches_df, ["name"]), ["name"], {"low": 0.1, "high": 0.9}
    ).first()
    exact = np.quantile(values, [0.1, 0.9], method="inverted_cdf")
    assert (estimated.n, estimated.low, estimated.high) == pytest.approx(
        (3000, *exact), rel=RELATIVE_ERROR
    )


def test_base_metrics_match_reference_on_edge_case_rows(spark):
    rng = Random(1)
    repeated_ngram = "a b c d e " * 2
    boundary_texts = [repeated_ngram + " ".join(map(str, range(n))) for n in (39, 40)]
    random_texts = [
        "".join(rng.choices(["a ", "b ", "\n", "#\r\n", "é"], k=80)) for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *random_texts,
        "a b c",
        "d e a b c d e",
        prose(rng, 200_000),
        "x " * 99_999,
    ]
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    rows += [(None, repeated_ngram, "en", None), (3, "one", None, "a")]
    actual = evaluate_quality(documents(spark, rows)).collect()
    assert Counter(
        tuple(row[name] for name in BASE_COLUMNS) for row in actual
    ) == Counter(reference_base_metrics(*row[:2]) for row in rows)
    assert not any(row.kept and row.base_failed for row in actual)


def test_thresholds_are_per_source_and_not_skewed_by_duplicates(spark):
    rng = Random(2)

    def make_tabular_text() -> str:
        return prose(rng, rng.randint(80, 300)).replace(" ", " | ")

    rows = [(i, prose(rng, rng.randint(80, 300)), "en", "news") for i in range(300)]
    rows += [(i, make_tabular_text(), "en", "tables") for i in range(300, 360)]
    rows += [(i, prose(rng, 100), "en", None) for i in range(360, 363)] + [
        (363, prose(rng, 100), None, "x")
    ]
    low_quality = [(900, make_tabular_text(), "en", "news")] * 400 + [
        (901, make_tabular_text(), "en", None)
    ]
    low_quality += [(902, prose(rng, 100).upper(), "en", "news")]
    low_quality += [
        (
            903,
            " ".join(f"{word} {word}" for word in prose(rng, 50).split()),
            "en",
            "news",
        )
    ]
    df = documents(spark, rows + low_quality + rows[:1])

    rejected_df = (
        evaluate_quality(df).where("NOT kept").select("doc_id", "reasons").distinct()
    )
    tabular_reasons = ["word_length", "symbols"]
    assert collect_sorted_rows(rejected_df) == [
        (900, tabular_reasons),
        (901, tabular_reasons),
        (902, ["capitals"]),
        (903, ["echoes"]),
    ]
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (0,),
        *((i,) for i in range(364)),
    ]


@pytest.mark.parametrize("n_rows", [2_000, 200_000])
def test_short_text_verdicts_are_independent_of_group_size(spark, n_rows):
    # All texts are unique, but the clean ones share a few distinct counts. 3 in 40 are low quality, with varied counts.
    words_expr = "transform(sequence(1, 10 + id % 21), at -> CAST(10000000 + 31 * id + at AS string))"
    symbols_expr = "repeat('#', IF(id % 40 < 3, 20 + pmod(hash(id), 40), 0))"
    text_expr = f"array_join({words_expr}, ' ') || {symbols_expr} AS text"
    df = spark.range(n_rows).selectExpr(
        "id AS doc_id", text_expr, "'en' AS lang", "'web' AS source"
    )

    verdicts_df = (
        evaluate_quality(df).selectExpr("doc_id % 40 < 3 AS is_junk", "kept").distinct()
    )
    assert collect_sorted_rows(verdicts_df) == [(False, True), (True, False)]
    signal_counts_df = (
        sketch_signals(compute_document_stats(df)).groupBy("signal").sum("n")
    )
    assert {n for _, n in signal_counts_df.collect()} == {n_rows}


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_quality_verdicts_query_matches_reference_metrics_and_labels(
    spark, corpus, corpus_texts
):
    actual = quality_verdicts(spark, corpus).toArrow()
    assert collect_sorted_rows(actual, *BASE_COLUMNS) == sorted(
        reference_base_metrics(*row) for row in corpus_texts
    )
    labelled = actual.join(
        pq.read_table(f"{corpus}/labels.parquet"), "doc_id", join_type="inner"
    ).to_pandas()
    pass_rate = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.05
