"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm.corpus import read_table
from spokehouse.llm.decontamination import drop_contaminated, find_leaks
from spokehouse.llm.quality_rules import drop_low_quality
from spokehouse.llm.queries import (
    MIX_BUDGET,
    benchmark_items,
    standard_mix,
    write_and_index_tokens,
)
from spokehouse.llm.simhash import drop_near_duplicates
from spokehouse.sources.scratch import materialize, scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, find_leaks(docs, benchmark_items(spark, sf_dir)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard source mix. Each document appears zero, one or two times."""
    return standard_mix(docs).documents(MIX_BUDGET)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return an index of the documents they contain.

    The session config `spokehouse.tokens.dir` sets the output directory. It defaults to scratch space, which lasts
    only as long as the application.
    """
    return write_and_index_tokens(
        docs,
        spark.conf.get("spokehouse.tokens.dir", None) or scratch_path(spark, "tokens"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
