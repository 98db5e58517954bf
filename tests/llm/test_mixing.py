from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from spokehouse.llm.mixing import SourceMix, assign_cyclic_weights
from spokehouse.llm.queries import source_mix, standard_mix
from spokehouse.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_words
from tests.support.compare import collect_sorted_rows


def reference_targets(sizes: Counter, budget: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped: dict = {}
    while True:
        remaining_budget, uncapped_weight = budget * sizes.total() - sum(
            capped.values()
        ), sum(weights.values())
        shares = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source for source, share in shares.items() if share > 2 * sizes[source]
            ]
        ):
            return capped | shares
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(report: list, budget: float) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in report:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes, budget)
    for row in report:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.n_copies in (0, 1, 2) and row.taken == row.n_copies * row.size
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )


def test_nested_budgets_meet_targets_on_edge_case_rows(spark):
    rng = Random(6)
    sources = ["hot"] * 6 + ["B", "a", "é", "\uffff", "😀", None]
    rows = [
        (i, "w " * rng.randint(1, 60), None, rng.choice(sources)) for i in range(900)
    ]
    rows += [(1000 + i, text, "en", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2000, "long " * 9000, "en", "long"),
        (2001, None, "en", "void"),
        *[(None, "x y", "en", "a")] * 2,
    ]
    df = documents(spark, rows)
    budgets = (0.2, 0.7, 1.5, 3.0)
    mix = SourceMix(df, assign_cyclic_weights(df, (5, 2, 1)), budgets, bucket_bits=5)

    previous_copies = Counter()
    for budget in budgets:
        report = mix.report(budget).collect()
        assert_meets_targets(report, budget)
        copies = Counter(row.doc_id for row in report for _ in range(row.n_copies))
        assert previous_copies <= copies
        previous_copies = copies
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    mixed_df = mix.documents(1.5)
    assert mixed_df.columns == df.columns
    copies = Counter(
        row.doc_id for row in mix.report(1.5).collect() for _ in range(row.n_copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == copies

    repartitioned_mix = standard_mix(df.repartition(5))
    assert collect_sorted_rows(
        repartitioned_mix.report(1.5), "doc_id", "taken"
    ) == collect_sorted_rows(mix.report(1.5), "doc_id", "taken")
    with pytest.raises(ValueError, match="budgets"):
        mix.report(0.3)


def test_source_with_zero_or_missing_weight_has_zero_target(spark):
    df = documents(
        spark, [(1, "a b", "en", "x"), (2, "c d", "en", "y"), (3, "e f", "en", "z")]
    )
    mix = SourceMix(
        df,
        create_small_dataframe(
            spark,
            [("x", 1.0), ("y", 0.0), ("gone", 9.0)],
            "source string, weight double",
        ),
        [1],
    )
    assert collect_sorted_rows(mix.thresholds(), "source", "target", "epochs") == [
        ("x", 4, 2),
        ("y", 0, 0),
        ("z", 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert standard_mix(documents(spark, [])).report(1.5).collect() == []


def test_source_mix_query_meets_targets(spark, corpus, corpus_texts):
    report = source_mix(spark, corpus).collect()
    assert sorted(row[:2] for row in report) == sorted(
        (doc_id, len(split_words(text))) for doc_id, text in corpus_texts
    )
    assert_meets_targets(report, 1.5)
