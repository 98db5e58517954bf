"""Elias-Fano encoding: stores n sorted integers below u in about 2 + log2(u / n) bits each, with random access.

The low bits of each value are stored verbatim. The high bits equal the position of its set bit in a bit vector, minus
its rank. The position of every 128th set bit is sampled as a 32-bit integer to speed up select queries
(Vigna, "Quasi-Succinct Indices", 2013).
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE_STEP = 128

_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing uint64 values (fewer than a billion) as a header, samples, high bits and low bits."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("The numbers must not fall")
    mean_gap = int(values[-1]) // len(values) if len(values) else 0
    n_low_bits = max(mean_gap.bit_length() - 1, 0)
    set_bit_positions = (values >> np.uint64(n_low_bits)).astype(np.int64) + np.arange(
        len(values)
    )
    high_bits = np.zeros(64 * (set_bit_positions.max(initial=0) // 64 + 1), bool)
    high_bits[set_bit_positions] = True
    all_bits = np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, len(values), n_low_bits, len(high_bits) // 64),
            set_bit_positions[::SAMPLE_STEP].astype("<u4").tobytes(),
            np.packbits(high_bits, bitorder="little").tobytes(),
            np.packbits(all_bits[:, :n_low_bits], bitorder="little").tobytes(),
        ]
    )


class EliasFano:
    """Provides random access to an encoded sequence without decompressing it."""

    def __init__(self, encoded: bytes):
        self._length, self._n_low_bits, n_words = struct.unpack_from(
            _HEADER_FORMAT, encoded
        )
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._length // SAMPLE_STEP), _HEADER_BYTES
        )
        words_offset = _HEADER_BYTES + self._samples.nbytes
        self._words = np.frombuffer(encoded, "<u8", n_words, words_offset)
        self._low_bytes = np.frombuffer(encoded, np.uint8)[
            words_offset + self._words.nbytes :
        ]

    def __len__(self) -> int:
        return self._length

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self._length)).any():
            raise IndexError(f"There are {self._length} numbers")
        values = (self._select(indices) - indices).astype(np.uint64) << np.uint64(
            self._n_low_bits
        )
        for bit in range(self._n_low_bits):
            bit_offsets = indices * self._n_low_bits + bit
            values |= (
                self._low_bytes[bit_offsets >> 3] >> (bit_offsets & 7) & 1
            ).astype(np.uint64) << np.uint64(bit)
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank, using per-word popcounts from the preceding sample."""
        sample_positions = self._samples[ranks // SAMPLE_STEP].astype(np.uint64)
        word_indices = (sample_positions >> 6).astype(np.int64)
        to_skip = ranks % SAMPLE_STEP + np.bitwise_count(
            self._words[word_indices] & (1 << (sample_positions & 63)) - 1
        )
        pending = np.arange(len(ranks))
        while len(pending):
            popcounts = np.bitwise_count(self._words[word_indices[pending]])
            should_advance = popcounts <= to_skip[pending]
            pending = pending[should_advance]
            to_skip[pending] -= popcounts[should_advance]
            word_indices[pending] += 1
        bits = np.unpackbits(
            self._words[word_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return 64 * word_indices + (
            bits.cumsum(axis=1, dtype=np.uint8) > to_skip[:, None]
        ).argmax(axis=1)
