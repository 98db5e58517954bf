"""Score texts with a Brown class bigram model: P(word | previous word) = P(class | previous class) P(word | class).

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Word counts are exact over the
whole training corpus. Frequent words are clustered individually. Rare words have too little context for that, so they
are bucketed by suffix and each bucket is clustered as one unit. This also assigns a class to unseen words.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from spokehouse.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    counts_to_group_indices,
    split_words,
    to_struct_array,
)
from spokehouse.llm.corpus import count_words, collect_top_words, map_texts
from spokehouse.llm.word_classes import (
    MAX_SWEEPS,
    BigramLayout,
    count_bigrams,
    exchange_classes,
)
from spokehouse.session import create_small_dataframe
from spokehouse.sources.scratch import materialize

N_CLASSES = 64
MAX_FREQUENT_WORDS = 1 << 14
MIN_FREQUENT_WORD_COUNT = 20
N_SUFFIX_BUCKETS = 2039
MAX_LEXICON_WORDS = 1 << 18

DISCOUNT = 0.6
"""Absolute discount subtracted from each word's count to reserve probability mass for unseen words in its class."""

TRANSITION_PRIOR = 200.0
"""Weight, in tokens, of the class frequency prior that smooths each row of the transition matrix."""

_PARTIAL_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, score double, unlisted array<string>"


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their counts, in descending order. The first `n_own` are clustered individually."""

    words: pa.Array
    counts: np.ndarray
    n_own: int

    @property
    def n_units(self) -> int:
        return 1 + N_SUFFIX_BUCKETS + self.n_own

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index (-1 if missing) and its clustering unit."""
        indices = (
            pc.index_in(words, self.words.cast(words.type)).fill_null(-1).to_numpy()
        )
        is_frequent = (indices >= 0) & (indices < self.n_own)
        return indices, np.where(
            is_frequent, 1 + N_SUFFIX_BUCKETS + indices, 1 + _get_suffix_buckets(words)
        )

    def units_of_words(self, words: pa.Array) -> pa.Array:
        return pa.array(self.look_up(words)[1])

    def units_of_texts(self, texts: pa.Array) -> np.ndarray:
        words, n_words = split_words(pc.ascii_lower(texts))
        return np.insert(self.look_up(words)[1], np.cumsum(n_words), 0)

    def own_words_only(self) -> Lexicon:
        return Lexicon(
            pa.concat_arrays([self.words[: self.n_own]]),
            self.counts[: self.n_own],
            self.n_own,
        )


@dataclass(frozen=True)
class ClassTables:
    """The bounded-size part of the model, which is sent to the executors."""

    lexicon: Lexicon
    classes: np.ndarray
    pairs: np.ndarray
    n_class_words: np.ndarray

    def transitions(self) -> np.ndarray:
        """Return the transition matrix P(column class | row class), smoothed towards the overall class frequencies."""
        frequencies = (self.pairs.sum(axis=0) + 1) / (
            self.pairs.sum() + len(self.pairs)
        )
        smoothed = self.pairs + TRANSITION_PRIOR * frequencies
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    def unseen_counts(self) -> np.ndarray:
        """Return each class's unseen-word pseudocount: its token count plus one, minus its discounted word counts."""
        return DISCOUNT * self.n_class_words + 1

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Score texts, treating out-of-lexicon words as unseen, and return those words with the scores."""
        words, n_words = split_words(pc.ascii_lower(texts))
        indices, units = self.lexicon.look_up(words)
        classes = self.classes[units]
        in_lexicon = indices >= 0
        counts = np.append(self.lexicon.counts, 0)[indices]
        class_counts = self.pairs.sum(axis=0)
        emissions = np.where(
            in_lexicon, counts - DISCOUNT, self.unseen_counts()[classes]
        ) / (class_counts[classes] + 1)
        class_sequence = np.insert(classes, np.cumsum(n_words), 0)
        log_transitions = np.log10(self.transitions())[
            np.roll(class_sequence, 1), class_sequence
        ]

        text_ids = counts_to_group_indices(n_words)
        n_in_lexicon = np.bincount(text_ids[in_lexicon], minlength=len(texts))
        return to_struct_array(
            n_tokens=n_words + 1,
            n_known=n_in_lexicon + (class_counts[0] > 0),
            log_counts=np.bincount(text_ids, np.log10(counts + 1), len(texts))
            + log10(class_counts[0] + 1),
            score=np.bincount(text_ids, np.log10(emissions), len(texts))
            + np.bincount(counts_to_group_indices(n_words + 1), log_transitions),
            unlisted=to_list_array(words.filter(~in_lexicon), n_words - n_in_lexicon),
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model: the full training `vocabulary (word, n, unit)` and the class tables."""

    vocabulary: DataFrame
    tables: ClassTables

    def word_classes(self) -> DataFrame:
        """Return each training `word` with its count `n` and its `word_class`."""
        unit_classes = enumerate(self.tables.classes.tolist())
        class_lookup = create_small_dataframe(
            self.vocabulary.sparkSession, unit_classes, "unit int, word_class int"
        )
        return self.vocabulary.join(broadcast(class_lookup), "unit").drop("unit")

    def score(self, documents: DataFrame, *passthrough: Column | str) -> DataFrame:
        """Return the `passthrough` columns, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score`, `perplexity`.

        `score` is the log10 probability of the whole text, and `base_score` is the same under a unigram model with
        add-one smoothing. `n_known` counts the tokens seen in training. A null or empty text has only the end token.
        Rows are scored independently, so duplicates are preserved and empty input returns no rows.
        """
        partial_scores = map_texts(
            self.tables.score_texts, _PARTIAL_SCORES_SCHEMA, "text"
        )
        row_id = monotonically_increasing_id().alias("row")
        scored = materialize(
            documents.select(
                struct(row_id, *passthrough).alias("carried"),
                partial_scores.alias("sums"),
            )
        )

        unseen_count = lit(self.tables.unseen_counts().tolist())[col("word_class")]
        gains = self.word_classes().select(
            "word", "n", F.log10((col("n") - DISCOUNT) / unseen_count).alias("gain")
        )
        out_of_lexicon = scored.select(
            "carried.row", explode("sums.unlisted").alias("word")
        )
        matched = out_of_lexicon.join(gains, "word").groupBy("row")
        corrections = matched.agg(
            *map(
                expr,
                ("count(*) AS known", "sum(log10(n + 1)) AS logs", "sum(gain) AS gain"),
            )
        )

        n_train_tokens = int(self.tables.pairs.sum())
        vocab_size = int(self.tables.n_class_words.sum()) + (n_train_tokens > 0)
        n_tokens = col("sums.n_tokens")
        score = col("sums.score") + zeroifnull("gain")
        log_counts = col("sums.log_counts") + zeroifnull("logs")
        joined = scored.join(corrections, col("carried.row") == col("row"), "left")
        return joined.select(
            "carried.*",
            n_tokens,
            (col("sums.n_known") + zeroifnull("known")).alias("n_known"),
            lit(n_train_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - n_tokens * log10(n_train_tokens + vocab_size + 1)).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(lit(10.0), -score / n_tokens).alias("perplexity"),
        ).drop("row")


def train_class_model(
    documents: DataFrame,
    n_classes: int = N_CLASSES,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    min_frequent_count: int = MIN_FREQUENT_WORD_COUNT,
    max_sweeps: int = MAX_SWEEPS,
    max_listed_words: int = MAX_LEXICON_WORDS,
) -> ClassModel:
    """Train on every token in the `text` column. Duplicate rows all count, and null texts are treated as empty.

    Up to `max_frequent_words` words with at least `min_frequent_count` occurrences are clustered individually.
    Counts for up to `max_listed_words` words are sent to the scoring tasks; the rest are looked up with a join, which
    gives the same result. Training on empty input gives a uniform distribution over classes.
    """
    word_counts = materialize(count_words(documents))
    top_words = collect_top_words(word_counts, max_listed_words)
    counts = top_words["n"].to_numpy()
    lexicon = Lexicon(
        top_words["word"].combine_chunks(),
        counts,
        int((counts[:max_frequent_words] >= min_frequent_count).sum()),
    )

    frequent_lexicon = lexicon.own_words_only()
    layout = BigramLayout(lexicon.n_units)
    bigrams = count_bigrams(documents, frequent_lexicon.units_of_texts, layout)
    classes, class_bigram_counts = exchange_classes(
        bigrams, layout, n_classes, max_sweeps
    )

    # Make `unit` non-nullable; otherwise joining on it starts a second Python worker just for the null check.
    vocabulary = word_counts.withColumn(
        "unit", zeroifnull(map_texts(frequent_lexicon.units_of_words, "int", "word"))
    )
    unit_sizes = vocabulary.groupBy("unit").count().toArrow()
    n_class_words = np.bincount(
        classes[unit_sizes["unit"].to_numpy()],
        unit_sizes["count"].to_numpy(),
        n_classes,
    )
    return ClassModel(
        vocabulary, ClassTables(lexicon, classes, class_bigram_counts, n_class_words)
    )


def _get_suffix_buckets(words: pa.Array) -> np.ndarray:
    """Hash each word's last three bytes into one of `N_SUFFIX_BUCKETS` buckets."""
    data, offsets = to_byte_buffer(words)
    suffixes = np.zeros(len(words), np.int32)
    for offset_from_end in (1, 2, 3):
        suffixes = (
            suffixes << 8
            | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    return suffixes % N_SUFFIX_BUCKETS
