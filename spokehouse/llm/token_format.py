"""Token file format: the token IDs of many documents in one array, followed by an index for random access.

token IDs    unsigned, little-endian, two or four bytes each, starting at byte 0 so a trainer can memory-map them
boundaries   Elias-Fano: the start offset of each document, plus the end offset of the last
doc IDs      Elias-Fano: each `doc_id` minus the first; documents with a null ID come last and have no entry
footer       the byte sizes of these three sections, the first `doc_id`, the bytes per token ID, and the magic bytes
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np

from spokehouse.llm.elias_fano import EliasFano, encode

FORMAT_NAME = b"TOKENEF1"

_FOOTER = "<QQQqI8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class TokenWriter:
    """Streams documents to an open file. Documents must be added in ascending `doc_id` order."""

    def __init__(self, sink: BinaryIO, id_bytes: int):
        self._sink, self._id_bytes = sink, id_bytes
        self._doc_ids: list[int] = []
        self._boundaries = [0]

    @property
    def n_documents(self) -> int:
        return len(self._boundaries) - 1

    @property
    def n_tokens(self) -> int:
        return self._boundaries[-1]

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        self._sink.write(token_ids)
        self._boundaries.append(self.n_tokens + len(token_ids) // self._id_bytes)
        if doc_id is not None:
            self._doc_ids.append(doc_id)

    def finish(self) -> None:
        first_id = self._doc_ids[0] if self._doc_ids else 0
        boundaries = encode(self._boundaries)
        doc_ids = encode([doc_id - first_id for doc_id in self._doc_ids])
        sizes = self.n_tokens * self._id_bytes, len(boundaries), len(doc_ids)
        self._sink.write(
            boundaries
            + doc_ids
            + struct.pack(_FOOTER, *sizes, first_id, self._id_bytes, FORMAT_NAME)
        )


class TokenReader:
    """Random-access reader for an open token file. Only the index is held in memory."""

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_offset = source.seek(0, 2) - _FOOTER_BYTES
        footer = self._read(max(footer_offset, 0), _FOOTER_BYTES).rjust(_FOOTER_BYTES)
        (
            ids_size,
            boundaries_size,
            doc_ids_size,
            self._first_id,
            self._id_bytes,
            magic,
        ) = struct.unpack(_FOOTER, footer)
        if (
            magic != FORMAT_NAME
            or ids_size + boundaries_size + doc_ids_size != footer_offset
        ):
            raise ValueError("This is not a complete token file")
        self._boundaries = EliasFano(self._read(ids_size, boundaries_size))
        self._doc_ids = EliasFano(self._read(ids_size + boundaries_size, doc_ids_size))

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token IDs of the document at `index`."""
        return self.ids(*self.boundaries([index, index + 1]).tolist())

    def boundaries(self, indices: Sequence[int]) -> np.ndarray:
        """Return the token offset of each given document. Index `len(self)` gives the total token count."""
        return self._boundaries.take(indices).astype(np.int64)

    def doc_ids(self, start: int, end: int) -> list[int | None]:
        deltas = self._doc_ids.take(
            np.arange(start, min(end, len(self._doc_ids)))
        ).tolist()
        return [self._first_id + delta for delta in deltas] + [None] * (
            end - start - len(deltas)
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._read(start * self._id_bytes, (end - start) * self._id_bytes),
            f"<u{self._id_bytes}",
        )

    def _read(self, offset: int, n_bytes: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(n_bytes)
