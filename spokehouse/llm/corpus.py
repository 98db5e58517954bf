"""Corpus table schemas and column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    is_valid_utf8,
    log2,
    octet_length,
    struct,
    xxhash64,
)

from spokehouse.llm.arrays import split_words, iter_text_chunks

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table from `<corpus_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{corpus_dir}/{name}.parquet")


def limit_text_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    The default batch is 10,000 documents, and several copies of it are held outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column | str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in chunks of a few megabytes. Texts are never split."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_text_chunks(batches))

    limit_text_batches(SparkSession.active())
    return arrow_udf(map_chunks, return_type)(text_col)


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with a filter's columns. Unpack with `row.*`."""
    return struct("*").alias("row")


def row_key() -> Column:
    """Build a join `key` that distinguishes documents even if `doc_id` is null or shared by different texts."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def count_words(documents: DataFrame) -> DataFrame:
    """Return each distinct `word` (with A-Z lowercased) and its count `n` across all texts."""
    limit_text_batches(documents.sparkSession)
    partial_counts = documents.select("text").mapInArrow(
        _count_in_chunks, "word string, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def collect_top_words(
    word_counts: DataFrame, max_words: int, max_word_bytes: int = 48
) -> pa.Table:
    """Collect up to `max_words` of the most frequent words, by descending count. The two limits bound the result size.

    The cutoff comes from a histogram of the counts, so words with similar counts are included or excluded together.
    """
    bucketed = word_counts.filter(
        (octet_length("word") <= max_word_bytes) & is_valid_utf8("word")
    )
    bucketed = bucketed.withColumn("band", floor(16 * log2("n")))
    n_words, cutoff_bucket = 0, -1
    for bucket, bucket_size in sorted(
        bucketed.groupBy("band").count().collect(), reverse=True
    ):
        n_words += bucket_size
        if n_words > max_words:
            cutoff_bucket = bucket
            break
    top_words = (
        bucketed.filter(col("band") > cutoff_bucket).select("word", "n").toArrow()
    )
    return top_words.sort_by([("n", "descending"), ("word", "ascending")])


def _count_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _BATCH_BYTES * 9 // 8):
        words, _ = split_words(pc.ascii_lower(chunk["text"]))
        yield pa.record_batch(pc.value_counts(words).flatten(), names=["word", "n"])
