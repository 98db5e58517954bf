"""Load landed feed snapshots into the raw document tables, with one complete document per row."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    isnull,
    lit,
    when,
    xxhash64,
)

from spokehouse.functions.parsing import epoch_to_time, folder_time
from spokehouse.operators.merge import append_new
from spokehouse.session import run_concurrently, union_all
from spokehouse.sources.datasets import DOCUMENT_SCHEMA, FEEDS, Feed
from spokehouse.sources.landing import Landing, listed_feed_files
from spokehouse.sources.scratch import checkpoint, prepare_lookup_table
from spokehouse.sources.table import TableLayout, WriteCheckpoint, Table
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.feeds import element_count

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "feed_quarantine"

# Snapshots compress so well that a default-sized row group would decompress to gigabytes in one task.
DOCUMENT_LAYOUT = TableLayout(
    write_options={
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
        "parquet.block.row.count.limit": "256",
    }
)

_FILE_KEY_COLUMNS = ["snapshot_dir", "feed"]
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def get_or_create_document_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return a feed's raw table, creating it if missing. `snapshot_dir` records each document's source folder."""
    return warehouse.table(feed.table, DOCUMENT_LAYOUT).create(
        f"{DOCUMENT_SCHEMA}, snapshot_dir string"
    )


def get_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table that lists unreadable feed files. The files themselves stay in the landing folder."""
    return warehouse.table(QUARANTINE_TABLE).create("snapshot_dir string, feed string")


def list_stored_documents(warehouse: Warehouse) -> DataFrame:
    """List the `feed`, `snapshot_dir`, `ts` and `n_elements` of each document in the raw tables."""
    return union_all(
        get_or_create_document_table(warehouse, feed)
        .read()
        .select(
            lit(feed.name).alias("feed"),
            "snapshot_dir",
            "ts",
            element_count(feed).alias("n_elements"),
        )
        for feed in FEEDS
    )


def summarize_stored_snapshots(warehouse: Warehouse) -> DataFrame:
    """Count stored documents and elements per feed and timestamp, including duplicates."""
    grouped = list_stored_documents(warehouse).groupBy("feed", "ts")
    return grouped.agg(
        count("*").alias("n_docs"), F.sum("n_elements").alias("n_elements")
    )


def add_document_metadata(files_df: DataFrame, fallback_time: Column) -> DataFrame:
    """Add `is_readable` (true for a valid JSON object) and `ts` (`last_updated`, defaulting to `fallback_time`)."""
    # The parser ignores trailing content, so wrap the text in two sentinels derived from its own hash, which it can't
    # forge. The result has three elements with a sentinel at each end only if the text is exactly one JSON value.
    sentinel = xxhash64("doc").cast("string")
    envelope = from_json(
        concat(
            lit('{"parts":[{"seal":'),
            sentinel,
            lit("},"),
            "doc",
            lit(',{"seal":'),
            sentinel,
            lit("}]}"),
        ),
        "parts array<struct<seal: string, last_updated: string>>, _corrupt_record string",
        _STRICT_JSON_OPTIONS,
    )
    header, document, trailer = (get("envelope.parts", index) for index in range(3))
    is_single_value = (
        (array_size("envelope.parts") == 3)
        & (header.seal == sentinel)
        & (trailer.seal == sentinel)
    )
    is_readable = (
        coalesce(is_single_value, lit(False))
        & document.isNotNull()
        & isnull("envelope._corrupt_record")
    )
    ts = when(
        is_readable, coalesce(epoch_to_time(document.last_updated), fallback_time)
    )
    parsed_df = files_df.withColumn("envelope", envelope)
    return parsed_df.withColumns({"is_readable": is_readable, "ts": ts}).drop(
        "envelope"
    )


def append_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    feeds: Iterable[Feed] = FEEDS,
    progress: WriteCheckpoint | None = None,
) -> None:
    """Append timestamped documents to their feed tables, writing at most one file per core and feed.

    An input split holds only about 30 landed files, so writing one file per split would produce small files. Without
    Hadoop's native library, an executor also spawns several processes per file written to a local or mounted disk.
    """
    documents = documents.coalesce(warehouse.spark.sparkContext.defaultParallelism)
    append_tasks = [
        partial(
            get_or_create_document_table(warehouse, feed).append,
            documents.filter(col("feed") == feed.name),
            progress,
        )
        for feed in feeds
    ]
    run_concurrently(warehouse.spark, append_tasks)


def load_latest_snapshot(
    warehouse: Warehouse, landing: Landing, run_time: datetime
) -> dict[str, str]:
    """Append the latest snapshot without deduplicating. Returns each feed's outcome: loaded, unreadable or missing."""
    outcomes = {feed.name: "missing" for feed in FEEDS}
    for feed in FEEDS:
        get_or_create_document_table(warehouse, feed)
    if snapshot := landing.newest_snapshot():
        files_df = landing.feed_files(snapshot)
        documents_df = add_document_metadata(files_df, lit(run_time))
        outcomes |= {
            row.feed: "unreadable" for row in listed_feed_files(files_df).collect()
        }
        outcomes |= {
            row.feed: "loaded"
            for row in documents_df.select("feed", "is_readable").collect()
            if row.is_readable
        }
        append_documents(
            warehouse,
            documents_df,
            [feed for feed in FEEDS if outcomes[feed.name] == "loaded"],
        )
    for feed, outcome in outcomes.items():
        log.log(
            logging.INFO if outcome == "loaded" else logging.WARNING,
            "%s in poll %s: %s",
            feed,
            snapshot,
            outcome,
        )
    return outcomes


def backfill_snapshots(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Load all missing snapshots, deduplicated by feed and timestamp, and return each file's outcome.

    Outcomes are computed from file names and timestamps only, to avoid shuffling the documents.
    """
    files_df = landing.feed_files()
    metadata_df = add_document_metadata(files_df, folder_time("snapshot_dir")).drop(
        "doc"
    )
    stored_df = union_all(
        get_or_create_document_table(warehouse, feed)
        .read()
        .select(lit(feed.name).alias("feed"), "ts")
        for feed in FEEDS
    )
    metadata_df = checkpoint(
        listed_feed_files(files_df).join(metadata_df, _FILE_KEY_COLUMNS, "left")
    )
    snapshots_df = union_all(
        [
            metadata_df.filter("is_readable"),
            stored_df.withColumn("is_stored", lit(True)),
        ]
    )
    snapshots_df = snapshots_df.groupBy("feed", "ts").agg(
        F.min("snapshot_dir").alias("first_dir"), F.max("is_stored").alias("is_stored")
    )
    outcome_sql = """CASE WHEN is_readable IS NOT TRUE OR ts IS NULL THEN 'unreadable'
                      WHEN is_stored THEN 'already_stored'
                      WHEN snapshot_dir = first_dir THEN 'loaded'
                      ELSE 'repeat' END AS outcome"""
    outcomes_df = checkpoint(
        metadata_df.join(snapshots_df, ["feed", "ts"], "left").selectExpr(
            *_FILE_KEY_COLUMNS, "ts", outcome_sql
        )
    )

    # Coalesce before the join so the lookup is initialized once per task instead of once per input split.
    coalesced_df = files_df.coalesce(warehouse.spark.sparkContext.defaultParallelism)
    new_documents_df = coalesced_df.join(
        prepare_lookup_table(outcomes_df.filter("outcome = 'loaded'")),
        _FILE_KEY_COLUMNS,
    )
    unreadable_df = outcomes_df.filter("outcome = 'unreadable'").select(
        *_FILE_KEY_COLUMNS
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(append_documents, warehouse, new_documents_df),
            partial(
                append_new,
                get_quarantine_table(warehouse),
                unreadable_df,
                _FILE_KEY_COLUMNS,
            ),
        ],
    )
    return outcomes_df
