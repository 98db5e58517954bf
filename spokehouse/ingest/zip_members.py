"""List, hash and extract ZIP members on executors. Archives are streamed in blocks, so there is no size limit."""

from __future__ import annotations

import hashlib
import io
import lzma
import posixpath
import re
import shutil
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from zipfile import BadZipFile, ZipFile

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem

_BLOCK_BYTES = 1 << 20

# Raised by zipfile for a corrupt central directory or data, a checksum mismatch, encryption or unknown compression.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    ValueError,
    RuntimeError,
)

# Only this message distinguishes corrupt bzip2 data from a filesystem failure, which must trigger a task retry.
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"

_HADOOP_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")


def list_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Recursively list the URIs of all files under each `folder`, regardless of extension, except Hadoop metadata."""
    for folder in (
        folder.rstrip("/") for batch in batches for folder in batch["folder"]
    ):
        fs, path = FileSystem.from_uri(folder)
        entries = fs.get_file_info(
            FileSelector(path, allow_not_found=True, recursive=True)
        )
        paths = [
            entry.path
            for entry in entries
            if entry.is_file
            and not _HADOOP_METADATA_FILE_PATTERN.fullmatch(entry.base_name)
        ]
        yield pd.DataFrame(
            {
                "archive": [
                    folder + quote(file_path.removeprefix(path)) for file_path in paths
                ]
            },
            dtype=object,
        )


def list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """List the files in each `archive`, emitting a single null member if its central directory is unreadable."""
    for batch in batches:
        members = [
            (archive, path)
            for archive in batch["archive"]
            for path in _list_member_paths(archive)
        ]
        yield pd.DataFrame(members, columns=["archive", "member_path"], dtype=object)


def digest_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add `n_bytes` and `content_md5` to each member. A null digest means the archive can't be fully extracted."""
    for batch in batches:
        by_archive = batch.groupby("archive")["member_path"]
        digests = [
            (archive, *digest)
            for archive, paths in by_archive
            for digest in _hash_members(archive, list(paths))
        ]
        yield pd.DataFrame(
            digests, columns=["archive", "member_path", "n_bytes", "content_md5"]
        )


def write_members(
    landing_uri: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Extract each member to its `target` in the landing folder. Each write is atomic and safe to retry."""
    fs, root = FileSystem.from_uri(landing_uri)
    for batch in batches:
        for archive, members in batch.groupby("archive"):
            with _open_archive(archive) as zip_file:
                for member_path, target in zip(
                    members["member_path"], members["target"]
                ):
                    _extract_member(zip_file, member_path, fs, f"{root}/{target}")
        yield batch[["target"]]


def _list_member_paths(archive: str) -> list[str | None]:
    with _suppress_corruption_errors(), _open_archive(archive) as zip_file:
        entries = zip_file.infolist()
        if all(entry.header_offset >= 0 for entry in entries):
            return sorted({entry.filename for entry in entries if not entry.is_dir()})
    return [None]


def _hash_members(
    archive: str, member_paths: list[str | None]
) -> list[tuple[str | None, int, str | None]]:
    if None not in member_paths:
        with _suppress_corruption_errors(), _open_archive(archive) as zip_file:
            return [_hash_member(zip_file, path) for path in member_paths]
    return [(None, 0, None)]


def _hash_member(zip_file: ZipFile, member_path: str) -> tuple[str, int, str]:
    with zip_file.open(member_path) as content:
        digest = hashlib.file_digest(content, "md5")
        if content.tell() != zip_file.getinfo(member_path).file_size:
            raise BadZipFile(f"{member_path} is shorter than its directory entry says")
        return member_path, content.tell(), digest.hexdigest()


def _extract_member(
    zip_file: ZipFile, member_path: str, fs: FileSystem, path: str
) -> None:
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.unpacking-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with zip_file.open(member_path) as content, fs.open_output_stream(
        temp_path, compression=None
    ) as output:
        shutil.copyfileobj(content, output, _BLOCK_BYTES)
    fs.move(temp_path, path)


@contextmanager
def _open_archive(archive: str) -> Iterator[ZipFile]:
    fs, path = FileSystem.from_uri(archive)
    with fs.open_input_file(path) as stream:
        # Buffer small archives: zipfile may seek before the start and expects a different error than Arrow raises.
        with ZipFile(
            stream if stream.size() > _BLOCK_BYTES else io.BytesIO(stream.read())
        ) as zip_file:
            yield zip_file


@contextmanager
def _suppress_corruption_errors() -> Iterator[None]:
    try:
        yield
    except _CORRUPT_ARCHIVE_ERRORS:
        pass
    except OSError as error:
        if str(error) != _BZIP2_CORRUPTION_MESSAGE:
            raise
