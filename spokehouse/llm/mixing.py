"""Mix sources to target weights without sorting the corpus.

Each document gets a deterministic hash-based rank. A source is repeated for as many full epochs as fit in its target,
and documents ranked below a threshold are sampled once more. Thresholds come from histograms of word counts by rank,
so applying a mix is a filter, and the mix for a smaller budget is a subset of the mix for a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.llm.corpus import WORD_PATTERN, row_struct
from spokehouse.session import union_all
from spokehouse.sources.scratch import prepare_lookup_table, materialize

MAX_EPOCHS = 2.0
BUCKET_BITS = 12

_RANK_BITS = 60


class SourceMix:
    """A sampling plan that brings each source in `documents (doc_id, text, source)` to its target size.

    Document size is measured in words. Null or empty texts have size zero and are never sampled.
    `weights` has columns `source` and `weight`. A null source is treated like any other, and sources without a positive
    weight are excluded. Each budget is a multiple of the total corpus size, allocated to sources by weight. Targets are
    capped at `max_epochs` times the source size, and any excess is redistributed to the other sources.

    Documents are never split, so a source can miss its target by up to half the size of the document at its threshold.
    Rows with the same id and text share a rank and are sampled together. The mix is deterministic for a given `seed`.
    Empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float],
        max_epochs: float = MAX_EPOCHS,
        seed: int = 0,
        bucket_bits: int = BUCKET_BITS,
    ):
        self._documents = documents
        self._budgets = {float(budget) for budget in budgets}
        self._rank = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", "text"), 64 - _RANK_BITS
        ).alias("rank")
        size = (
            regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size")
        )
        self._sizes = materialize(
            documents.select("doc_id", _source_join_key(), self._rank, size)
        )
        targets = materialize(
            _compute_targets(self._sizes, weights, sorted(self._budgets), max_epochs)
        )
        thresholds = _find_thresholds(
            self._sizes.filter("size > 0"), targets, bucket_bits
        )
        plan = targets.drop("rest").join(thresholds, ["budget", "pool"], "left")
        self._plan = materialize(plan.withColumn("threshold", zeroifnull("threshold")))

    def thresholds(self) -> DataFrame:
        """Return `source_size`, `target`, full `epochs` and the rank `threshold` for each `budget` and `source`."""
        return self._plan.select(
            "budget", "pool.source", "source_size", "target", "epochs", "threshold"
        )

    def report(self, budget: float) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target`, `n_copies` and words `taken` for each row."""
        copy_counts = self._with_copies(self._sizes, budget, col("size") > 0)
        sampled_words = (col("n_copies") * col("size")).alias("taken")
        return copy_counts.select(
            "doc_id",
            "pool.source",
            "size",
            "source_size",
            "target",
            "n_copies",
            sampled_words,
        )

    def documents(self, budget: float) -> DataFrame:
        """Return the documents sampled for `budget`, with one row per copy."""
        df = self._documents.select(
            row_struct(),
            _source_join_key(),
            self._rank,
            col("text").rlike(WORD_PATTERN).alias("has_words"),
        )
        copy_counts = self._with_copies(df, budget, col("has_words"))
        return copy_counts.select(
            "row", explode(array_repeat(lit(0), col("n_copies").cast("int")))
        ).select("row.*")

    def _with_copies(
        self, df: DataFrame, budget: float, has_words: Column
    ) -> DataFrame:
        if budget not in self._budgets:
            raise ValueError(
                f"This mix has the budgets {sorted(self._budgets)}, not {budget}"
            )
        n_copies = col("epochs") + (col("rank") < col("threshold")).cast("bigint")
        plan = prepare_lookup_table(self._plan.filter(col("budget") == budget))
        return df.join(plan, "pool").withColumn(
            "n_copies", when(has_words, n_copies).otherwise(0)
        )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, ordered by code point with nulls last."""
    index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = get(lit([float(weight) for weight in weights]), index % len(weights))
    return documents.select("source").distinct().withColumn("weight", weight)


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("pool")


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budgets: list[float], max_epochs: float
) -> DataFrame:
    """Compute the `target` word count per budget and source, split into full `epochs` and a remainder (`rest`).

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Treating each prefix of that order as
    capped gives a candidate level (words per unit of weight) for the other sources. The maximum is the correct level.
    """
    source_sizes = sizes.groupBy("pool").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = source_sizes.join(positive_weights, "pool", "left").select(
        "*", explode(lit(budgets)).alias("budget")
    )
    sources = sources.withColumn(
        "cap", when(isnotnull("weight"), col("source_size") * float(max_epochs))
    )

    budget_window = Window.partitionBy("budget")
    cap_ratio_asc = budget_window.orderBy(col("cap") / col("weight"), "pool")
    capped_words = zeroifnull(
        F.sum("cap").over(cap_ratio_asc.rowsBetween(Window.unboundedPreceding, -1))
    )
    cap_ratio_desc = budget_window.orderBy(
        (col("cap") / col("weight")).desc(), col("pool").desc()
    )
    uncapped_weight = F.sum("weight").over(
        cap_ratio_desc.rowsBetween(Window.unboundedPreceding, 0)
    )
    level = (
        col("budget") * F.sum("source_size").over(budget_window) - capped_words
    ) / uncapped_weight
    target = zeroifnull(
        least("cap", F.max("level").over(budget_window) * col("weight"))
    )
    targets = sources.withColumn("level", level).select(
        "budget", "pool", "source_size", target.alias("target")
    )
    targets = targets.withColumn(
        "epochs", zeroifnull(floor(try_divide("target", "source_size")))
    )
    return targets.withColumn("rest", expr("target - epochs * source_size"))


def _find_thresholds(
    sizes: DataFrame, targets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Find the rank `threshold` whose cumulative word count is closest to each budget and source's positive `rest`.

    Each pass aggregates word counts by a longer bit prefix of the rank, only within buckets that contain a threshold.
    A search ends when its bucket contains a single rank. Histograms are shared across budgets.
    """
    searches = targets.filter("rest > 0").select(
        "budget", "pool", "rest", lit(0).cast("bigint").alias("parent")
    )
    candidates = sizes.select(
        "pool", "rank", "size", lit(0).cast("bigint").alias("parent")
    )
    preceding_window = (
        Window.partitionBy("pool", "parent")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    thresholds = []
    for shift in [*range(_RANK_BITS - bucket_bits, 0, -bucket_bits), 0]:
        histogram = candidates.groupBy(
            "pool", "parent", shiftright("rank", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("rank").alias("lowest"),
            F.max("rank").alias("highest"),
        )
        histogram = histogram.withColumn(
            "words_before", zeroifnull(F.sum("words").over(preceding_window))
        )
        matched = histogram.join(searches, ["pool", "parent"]).withColumn(
            "rest", expr("rest - words_before")
        )
        boundaries = materialize(matched.filter("rest >= 0 AND rest < words"))

        threshold = expr("lowest + bigint(2 * rest >= words) AS threshold")
        thresholds.append(
            boundaries.filter("lowest = highest").select("budget", "pool", threshold)
        )
        searches = boundaries.filter("lowest < highest").selectExpr(
            "budget", "pool", "rest", "bucket AS parent"
        )
        if searches.isEmpty():
            break
        unresolved_buckets = prepare_lookup_table(searches.select("pool", "parent"))
        candidates = candidates.withColumn("parent", shiftright("rank", shift))
        candidates = materialize(
            candidates.join(unresolved_buckets, ["pool", "parent"], "left_semi")
        )
    return union_all(thresholds)
