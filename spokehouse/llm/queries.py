"""Queries that run each operator with standard parameters over its full input table in a corpus directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from spokehouse.llm.chat import format_chats
from spokehouse.llm.class_model import train_class_model
from spokehouse.llm.corpus import read_table
from spokehouse.llm.decontamination import (
    build_contamination_report,
    find_leaks,
    parse_benchmark_items,
)
from spokehouse.llm.encoder import Encoder
from spokehouse.llm.labelled_pages import generate_synthetic_pages
from spokehouse.llm.main_text import (
    extract_main_text,
    label_blocks,
    train_block_classifier,
)
from spokehouse.llm.mixing import SourceMix, assign_cyclic_weights
from spokehouse.llm.quality_rules import evaluate_quality
from spokehouse.llm.repeats import remove_duplicate_substrings
from spokehouse.llm.secret_scan import (
    GRADES,
    PATTERNS,
    get_common_words,
    scan_secrets,
    format_spans,
    filter_spans_by_kind,
)
from spokehouse.llm.simhash import find_near_duplicate_groups
from spokehouse.llm.token_files import read_token_files, write_token_files
from spokehouse.sources.datasets import ensure_parallelism
from spokehouse.sources.scratch import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its fixed-pattern spans, and all spans as text."""
    ranked_words = get_common_words(read_table(spark, corpus_dir, "documents"))
    n_spans = {
        kind: size(filter_spans_by_kind("spans", kind)).cast("bigint")
        for kind in (*PATTERNS, *GRADES)
    }
    return scan_secrets(_documents(spark, corpus_dir), ranked_words).select(
        "doc_id",
        *(n_spans[kind].alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans(filter_spans_by_kind("spans", *PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
        *(n_spans[kind].alias(f"n_{kind}") for kind in GRADES),
    )


def maximal_chats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Render conversations that are not a prefix of another as ChatML, with the number of characters to train on."""
    rendered = format_chats(read_table(spark, corpus_dir, "conversations"))
    n_trained_chars = expr(
        "aggregate(trained_spans, 0L, (n, span) -> n + span.end - span.start)"
    )
    return rendered.withColumn("n_trained_chars", n_trained_chars).drop("trained_spans")


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_documents(spark, corpus_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def class_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with class bigram and unigram models, holding out one seventh from training."""
    is_held_out = expr("crc32(binary(string(doc_id))) % 7 <=> 2")
    model = train_class_model(
        read_table(spark, corpus_dir, "documents").filter(~is_held_out)
    )
    return model.score(
        _documents(spark, corpus_dir), "doc_id", is_held_out.alias("held_out")
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rule and its language and source thresholds."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reasons = array_join("reasons", ",").alias("reasons")
    return evaluate_quality(_documents(spark, corpus_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", reasons
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and which has the highest coverage."""
    leaks = find_leaks(
        _documents(spark, corpus_dir), benchmark_items(spark, corpus_dir)
    )
    return build_contamination_report(read_table(spark, corpus_dir, "documents"), leaks)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    report = standard_mix(_documents(spark, corpus_dir)).report(MIX_BUDGET)
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "n_copies"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the bytes and spans each document duplicates from earlier documents, and hash the remaining bytes."""
    return remove_duplicate_substrings(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    classifier = train_block_classifier(label_blocks(generate_synthetic_pages(spark)))
    texts = extract_main_text(
        ensure_parallelism(read_table(spark, corpus_dir, "pages")),
        classifier,
        "page_id",
        "url",
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def token_file_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write scratch token files and return each document's offset, token count and checksum as read back."""
    return write_and_index_tokens(
        read_table(spark, corpus_dir, "documents"), scratch_path(spark, "tokens")
    )


def benchmark_items(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return parse_benchmark_items(read_table(spark, corpus_dir, "benchmark"))


def standard_mix(documents: DataFrame) -> SourceMix:
    """Build a mix of `MIX_BUDGET` times the total word count, assigning `SOURCE_WEIGHTS` to sources round-robin."""
    return SourceMix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), [MIX_BUDGET]
    )


def write_and_index_tokens(
    documents: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to `output_dir` and return their document index. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    spark = documents.sparkSession
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(
        documents,
        output_dir,
        Encoder(spark, tokenizer_file, EOS_TOKEN_ID, word_by_word=True),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, corpus_dir, "documents"))
