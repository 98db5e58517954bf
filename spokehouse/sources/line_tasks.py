"""Read text files in splits through Arrow, for file names that Spark's built-in reader skips or can't open."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem

_BLOCK_BYTES = 4 << 20


def list_splits(
    root_uri: str, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per file split: `file_path` and the byte offset `split_start`."""
    fs, root = FileSystem.from_uri(root_uri)
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        if offsets := range(0, fs.get_file_info(f"{root}/{path}").size, split_bytes):
            yield pa.record_batch(
                {"file_path": [path] * len(offsets), "split_start": list(offsets)}
            )


def read_splits(
    root_uri: str, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the lines that start in each split, yielding the split's columns plus `line_text`."""
    fs, root = FileSystem.from_uri(root_uri)
    for split in (split for batch in batches for split in batch.to_pylist()):
        with io.BufferedReader(
            fs.open_input_file(f"{root}/{split['file_path']}")
        ) as reader:
            if split["split_start"]:
                reader.seek(split["split_start"] - 1)
                reader.readline()
            while block := reader.read(
                min(
                    _BLOCK_BYTES,
                    max(split["split_start"] + split_bytes - reader.tell(), 0),
                )
            ):
                lines = (
                    block if block.endswith(b"\n") else block + reader.readline()
                ).splitlines()
                columns = {
                    name: pa.repeat(value, len(lines)) for name, value in split.items()
                }
                yield pa.record_batch(
                    {
                        **columns,
                        "line_text": [line.decode(errors="replace") for line in lines],
                    }
                )
