"""Write a corpus as token files for training, and read them back. See `token_format` for the file layout."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from spokehouse.llm.arrays import slice_by_cost, iter_text_chunks
from spokehouse.llm.corpus import limit_text_batches
from spokehouse.llm.encoder import Encoder
from spokehouse.llm.token_format import TokenReader, TokenWriter
from spokehouse.sources.files import (
    as_uri,
    exists,
    to_arrow_uri,
    escape_glob,
    make_folder,
)
from spokehouse.sources.scratch import materialize

MANIFEST = "manifest.parquet"
FILE_TOKENS = 1 << 27
FILE_DOCUMENTS = 1 << 18

_TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    documents: DataFrame, folder: str, encoder: Encoder, file_tokens: int = FILE_TOKENS
) -> None:
    """Tokenize each row's full `text` and write the token IDs to `folder`, sorted by `doc_id` ascending, nulls last.

    Rows with a duplicate `doc_id` are all written, ordered by text hash. Null or empty text produces only the
    end-of-text token. A file rolls over once it reaches `file_tokens` tokens, and documents are never split across
    files. Empty input produces no token files.

    The manifest `(file, start, n_documents, n_tokens)` is written last. Each task attempt uses unique file names and
    only files from attempts that Spark accepted are listed, so a lost executor at worst leaves orphan files.
    Raises `FileExistsError` if the folder already contains a manifest.
    """
    spark = documents.sparkSession
    if exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} holds token files already")
    make_folder(spark, folder)
    limit_text_batches(spark)
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    df = documents.select(col("doc_id").cast("bigint"), "text").repartitionByRange(
        *sort_keys
    )
    df = df.sortWithinPartitions(*sort_keys).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    write_fn = partial(
        _write_partition, to_arrow_uri(as_uri(spark, folder)), encoder, file_tokens
    )
    files = materialize(
        df.mapInArrow(write_fn, "file string, n_documents bigint, n_tokens bigint")
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files.select(
        "file", start_offset.alias("start"), "n_documents", "n_tokens"
    ).write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document in `folder`: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` packs the token IDs into one binary value as little-endian uint32, regardless of their width on disk.
    """
    manifest = spark.read.parquet(escape_glob(f"{folder}/{MANIFEST}")).select(
        "file", "start"
    )
    files = manifest.repartition(max(manifest.count(), 1))
    read_fn = partial(_read_files, to_arrow_uri(as_uri(spark, folder)))
    return files.mapInArrow(
        read_fn, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenReader]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as source:
        yield TokenReader(source)


def _write_partition(
    folder_uri: str,
    encoder: Encoder,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(folder_uri)
    chunks = iter_text_chunks(batches)
    encoded = chain.from_iterable(
        zip(chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"]))
        for chunk in chunks
    )
    for file_index, first_doc in zip(count(), encoded):
        name = f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex[:12]}.tokens"
        with fs.open_output_stream(f"{folder}/{name}", buffer_size=1 << 20) as sink:
            writer = TokenWriter(sink, encoder.id_bytes)
            for doc_id, token_ids in chain([first_doc], encoded):
                writer.add(doc_id, token_ids)
                if (
                    writer.n_tokens >= file_tokens
                    or writer.n_documents >= FILE_DOCUMENTS
                ):
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
        )


def _read_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_token_file(f"{folder_uri}/{entry['file']}") as reader:
            doc_offsets = reader.boundaries(np.arange(len(reader) + 1))
            for start, end in slice_by_cost(np.diff(doc_offsets), _TOKENS_PER_BATCH):
                offsets = doc_offsets[start : end + 1]
                token_ids = reader.ids(int(offsets[0]), int(offsets[-1])).astype("<u4")
                buffers = [
                    None,
                    pa.py_buffer((4 * (offsets - offsets[0])).astype(np.int32)),
                    pa.py_buffer(token_ids),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(reader.doc_ids(start, end), pa.int64()),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.Array.from_buffers(pa.binary(), end - start, buffers),
                    }
                )
