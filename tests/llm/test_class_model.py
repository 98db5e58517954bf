from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm.bundles import deserialize_table
from spokehouse.llm.class_model import DISCOUNT, train_class_model
from spokehouse.llm.queries import class_model_scores
from spokehouse.llm.word_classes import (
    BigramLayout,
    count_bigrams,
    log_likelihood,
    reassign_unit,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_lowercase_words, prose

END_TOKEN = ""
WORD_CLASSES = [
    ["the", "a", "some"],
    ["cat", "dog", "bird", "fox"],
    ["sees", "hears", "likes"],
]


def make_sentences() -> list[tuple[int, str | None]]:
    rng = Random(0)
    texts = [
        " ".join(rng.choice(WORD_CLASSES[i % 3]) for i in range(3 * rng.randint(1, 4)))
        for _ in range(300)
    ]
    return list(enumerate([*texts, *EDGE_CASE_TEXTS, prose(rng, 60)]))


def count_tokens(texts) -> Counter:
    return Counter(
        token for text in texts for token in (*split_lowercase_words(text), END_TOKEN)
    )


def reference_base_metrics(text: str | None, counts: Counter, n_train: int) -> tuple:
    tokens = [*split_lowercase_words(text), END_TOKEN]
    base_score = sum(
        log10((counts[token] + 1) / (n_train + len(counts) + 1)) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        n_train,
        pytest.approx(base_score),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_class_model(
        documents(spark, make_sentences()), n_classes=4, max_listed_words=14
    )


def test_words_with_similar_contexts_share_a_class(model):
    classes = {row.word: row.word_class for row in model.word_classes().collect()}
    assert sorted(
        sorted({classes[word] for word in group}) for group in WORD_CLASSES
    ) == [[1], [2], [3]]


def test_probabilities_sum_to_one(model):
    assert model.tables.transitions().sum(axis=1) == pytest.approx(1)
    emission_counts = model.tables.unseen_counts()
    for row in model.word_classes().collect():
        emission_counts[row.word_class] += row.n - DISCOUNT
    assert emission_counts[1:] == pytest.approx(model.tables.pairs.sum(axis=0)[1:] + 1)


def test_edge_case_scores_match_per_token_reference(spark, model):
    counts = count_tokens(text for _, text in make_sentences())
    tables = model.tables
    transitions = tables.transitions()
    class_tokens = tables.pairs.sum(axis=0)
    unseen = tables.unseen_counts()

    def reference_score(text: str | None) -> float:
        words = split_lowercase_words(text)
        classes = tables.classes[
            tables.lexicon.look_up(pa.array(words, pa.string()))[1]
        ].tolist()
        emissions = (
            (counts[word] - DISCOUNT if word in counts else unseen[c], c)
            for word, c in zip(words, classes)
        )
        transition_score = sum(
            log10(transitions[pair]) for pair in pairwise([0, *classes, 0])
        )
        return transition_score + sum(
            log10(count / (class_tokens[c] + 1)) for count, c in emissions
        )

    rows = [
        *make_sentences()[-12:],
        *[(1, "The CAT sees zebras")] * 2,
        (None, prose(Random(1), 99_999)),
    ]
    actual = sorted(
        model.score(documents(spark, rows), "doc_id", "text").collect(),
        key=lambda row: str(row[:2]),
    )
    assert [row[:2] for row in actual] == sorted(rows, key=str)
    for row in actual:
        assert row[2:7] == (
            *reference_base_metrics(row.text, counts, counts.total()),
            pytest.approx(reference_score(row.text)),
        )


def test_reassign_unit_maximizes_log_likelihood():
    rng = np.random.default_rng(3)
    units = np.append(rng.integers(0, 12, 400) ** 2 % 11, 0)
    classes = np.append(0, rng.integers(1, 5, 10))

    def count_class_bigrams(labels: np.ndarray) -> np.ndarray:
        return (
            np.bincount(5 * labels[np.roll(units, 1)] + labels[units], minlength=25)
            .reshape(5, 5)
            .astype(float)
        )

    for unit in np.unique(units)[1:]:
        best = max(
            log_likelihood(
                count_class_bigrams(np.where(np.arange(11) == unit, c, classes))
            )
            for c in range(1, 5)
        )
        neighbor_counts = [
            np.unique(np.roll(units, shift)[units == unit], return_counts=True)
            for shift in (-1, 1)
        ]
        reassign_unit(
            unit,
            *neighbor_counts,
            classes,
            bigram_counts := count_class_bigrams(classes),
        )
        assert np.array_equal(bigram_counts, count_class_bigrams(classes))
        assert log_likelihood(bigram_counts) == pytest.approx(best)


def test_salting_does_not_change_bigram_counts(spark, model):
    df = documents(spark, make_sentences())
    lexicon = model.tables.lexicon
    tables = (
        count_bigrams(
            df, lexicon.units_of_texts, BigramLayout(lexicon.n_units), n
        ).toArrow()
        for n in (1, 99)
    )
    salted, unsalted = (
        [deserialize_table(counts) for counts in table.sort_by("block")["counts"]]
        for table in tables
    )
    assert salted == unsalted


def test_empty_input_trains_uniform_model_and_returns_no_scores(spark):
    untrained = train_class_model(documents(spark, []), n_classes=10)
    assert untrained.score(documents(spark, []), "doc_id").collect() == []
    assert untrained.score(documents(spark, [(1, "a b")])).first() == pytest.approx(
        (3, 0, 0, 0, -3, 10)
    )


def test_query_computes_exact_baseline_and_outperforms_it_on_held_out_texts(
    spark, corpus, corpus_texts
):
    held_out = {
        doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in corpus_texts
    }
    counts = count_tokens(text for doc_id, text in corpus_texts if not held_out[doc_id])
    actual = sorted(class_model_scores(spark, corpus).collect())
    n_train = counts.total()
    expected = [
        (doc_id, held_out[doc_id], *reference_base_metrics(text, counts, n_train))
        for doc_id, text in sorted(corpus_texts)
    ]
    assert [row[:6] for row in actual] == expected
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
