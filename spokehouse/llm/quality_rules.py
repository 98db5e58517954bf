"""Filter out documents that are quality outliers within their language and source.

Fixed thresholds tuned for English prose reject German for its long words and code for its symbols. Instead, each
signal's thresholds are Tukey's fences around the quartiles of the document's group, estimated from mergeable sketches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spokehouse.llm.corpus import row_struct
from spokehouse.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from spokehouse.llm.text_counts import COUNTS, text_counts
from spokehouse.sources.scratch import prepare_lookup_table, materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

FENCE_IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 50

_SHORT_TEXT_WORDS = 30


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as a SQL expression over text counts, with optional lower and upper thresholds.

    Most documents have no symbols or repeats, so `least_spread` sets a floor on a group's interquartile range (IQR).
    """

    name: str
    expression: str
    least_spread: float
    has_lower_limit: bool = False
    has_upper_limit: bool = True


QUALITY_SIGNALS = (
    QualitySignal(
        "length", "ln(n_words)", 1.2, has_lower_limit=True, has_upper_limit=False
    ),
    QualitySignal(
        "word_length", "try_divide(word_chars, n_words)", 0.5, has_lower_limit=True
    ),
    QualitySignal("symbols", "try_divide(n_symbols, n_words)", 0.05),
    QualitySignal("capitals", "try_divide(n_capitals, word_chars)", 0.08),
    QualitySignal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.15),
    QualitySignal("echoes", "try_divide(n_echo_words, n_words)", 0.06),
)


def evaluate_quality(
    documents: DataFrame,
    iqr_multiplier: float = FENCE_IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, text counts, `base_failed`, `reasons` and `kept` for `documents (doc_id, text, lang, source)`.

    A text fails the base rule if it has fewer than `MIN_WORDS` words (including null and empty texts) or if more than
    `MAX_REPEAT_PERCENT` of its words are in repeated windows. For the remaining documents, `reasons` lists the signals
    outside the inclusive bounds from `fit_thresholds`, and `kept` is true if that list is empty. A null language or
    source forms its own group. Long texts are not truncated, duplicate rows are preserved, and empty input returns
    no rows.
    """
    stats = materialize(compute_document_stats(documents, "doc_id"))
    thresholds = fit_thresholds(
        sketch_signals(stats), iqr_multiplier, min_group_documents
    )
    return _apply_quality_thresholds(stats, thresholds).select(
        "doc_id", *COUNTS, "base_failed", "reasons", "kept"
    )


def drop_low_quality(
    documents: DataFrame,
    iqr_multiplier: float = FENCE_IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`. Stats are computed twice to avoid shuffling the texts in a join."""
    thresholds = fit_thresholds(
        sketch_signals(compute_document_stats(documents)),
        iqr_multiplier,
        min_group_documents,
    )
    return (
        _apply_quality_thresholds(
            compute_document_stats(documents, row_struct()), thresholds
        )
        .filter("kept")
        .select("row.*")
    )


def compute_document_stats(
    documents: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return `passthrough_cols`, `lang`, `source`, `text_hash`, text counts and `base_failed` for each document."""
    text_hash = xxhash64("text").alias("text_hash")
    stats = documents.select(
        *passthrough_cols,
        "lang",
        "source",
        text_hash,
        text_counts("text").alias("counts"),
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return (
        stats.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", base_failed)
    )


def sketch_signals(stats: DataFrame) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `signal` from the documents that pass the base rule.

    Texts are deduplicated within each group so that heavily duplicated ones don't skew the distribution.
    """
    deduplicated = stats.select(
        "lang", "source", "text_hash", "base_failed", *COUNTS
    ).distinct()
    signal_map = create_map(
        *(
            col
            for signal in QUALITY_SIGNALS
            for col in (lit(signal.name), _signal_value(signal))
        )
    )
    signals = deduplicated.select(
        "lang", "source", explode(signal_map).alias("signal", "value")
    )
    return build_sketches(signals, ["lang", "source", "signal"], "value")


def fit_thresholds(
    sketches: DataFrame,
    iqr_multiplier: float = FENCE_IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute the quartiles (`low`, `high`) and fence margin (`reach`) per `lang`, `source` and `signal`.

    The margin is `iqr_multiplier` times the IQR. Groups with fewer than `min_group_documents` documents fall back to
    the language-level sketch, then to the corpus-level sketch. `sketches` may be a union of sketches from multiple
    batches.
    """
    keys = ["lang", "source", "signal"]
    sketches = materialize(merge_sketches(sketches, keys))

    def compute_quartiles(
        name: str, group_keys: Sequence[str], min_documents: int
    ) -> DataFrame:
        estimates = estimate_quantiles(
            merge_sketches(sketches, group_keys),
            group_keys,
            {"low": 0.25, "high": 0.75},
        )
        valid_quartiles = when(F.col("n") >= min_documents, struct("low", "high"))
        return estimates.select(
            struct(*group_keys).alias(f"{name}_key"), valid_quartiles.alias(name)
        )

    quartiles_by_level = (
        compute_quartiles("own", keys, min_group_documents)
        .select("own_key.*", "own")
        .join(
            compute_quartiles("language", ["lang", "signal"], min_group_documents),
            expr("language_key = (lang, signal)"),
        )
        .join(
            compute_quartiles("corpus", ["signal"], 0),
            expr("corpus_key.signal = signal"),
        )
    )
    quartiles = quartiles_by_level.select(
        *keys, coalesce("own", "language", "corpus").alias("chosen")
    ).select(*keys, "chosen.*")
    min_iqr = coalesce(
        *(
            when(F.col("signal") == signal.name, signal.least_spread)
            for signal in QUALITY_SIGNALS
        )
    )
    return quartiles.withColumn(
        "reach", iqr_multiplier * greatest(F.col("high") - F.col("low"), min_iqr)
    )


def _apply_quality_thresholds(stats: DataFrame, thresholds: DataFrame) -> DataFrame:
    group_key = struct("lang", "source").alias("group")
    thresholds_by_signal = map_from_entries(
        collect_list(struct("signal", struct("low", "high", "reach")))
    )
    fences = prepare_lookup_table(
        thresholds.groupBy(group_key).agg(thresholds_by_signal.alias("fences"))
    )
    reasons = array_compact(
        array(*(when(_is_outlier(signal), signal.name) for signal in QUALITY_SIGNALS))
    )
    evaluated = (
        stats.select("*", group_key)
        .join(fences, "group", "left")
        .withColumn("reasons", reasons)
    )
    # The arithmetic prevents predicate pushdown on the counts, which would compute them twice for each text.
    return evaluated.withColumn(
        "kept", expr("size(reasons) + IF(base_failed, 1, 0) = 0")
    )


def _signal_value(signal: QualitySignal) -> Column:
    return when(~F.col("base_failed"), expr(signal.expression))


def _is_outlier(signal: QualitySignal) -> Column:
    """Check whether a signal is outside its fences. Short texts get wider fences because their ratios are noisier."""
    value = _signal_value(signal)
    fence = F.col("fences")[signal.name]
    margin = fence.reach * sqrt(1 + try_divide(lit(_SHORT_TEXT_WORDS), "n_words"))
    too_low = value < fence.low - margin
    too_high = value > fence.high + margin
    return (too_low & signal.has_lower_limit) | (too_high & signal.has_upper_limit)
