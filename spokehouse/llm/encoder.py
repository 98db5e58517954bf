"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spokehouse.llm.arrays import (
    to_byte_buffer,
    get_byte_lengths,
    release_memory,
    split_words,
)

_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_BYTES = 32
_WORD_CACHE_SCHEMA = pa.schema(
    {"word": pa.large_string(), "ids": pa.large_binary(), "n_uses": pa.int32()}
)
_WORDS_PER_CALL = 256
_PROBE_TEXT = "  It's one  word,\nor Two.\tÉté: 12 (x.y)... "


class Encoder:
    """Encodes texts with no special tokens except a trailing `end_id`. Only the driver needs the tokenizer file.

    `word_by_word` produces the same ids several times faster, provided the tokenizer drops whitespace, uses an
    end-of-word suffix and splits letters from punctuation. Each Python worker then encodes a word once and caches it.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str | Path,
        end_id: int,
        word_by_word: bool = False,
    ):
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text("utf-8")
        )
        # Workers reuse a broadcast value across tasks, including any mutations, so it acts as a per-worker cache.
        self._memory = spark.sparkContext.broadcast(
            {"known": _WORD_CACHE_SCHEMA.empty_table()}
        )
        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.id_bytes = 2 if max(end_id, *vocab.values()) < 1 << 16 else 4
        self._end = end_id.to_bytes(self.id_bytes, "little")
        self._word_by_word = word_by_word
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        if self.encode(pa.array([_PROBE_TEXT])) != [
            self._ids_of(_PROBE_TEXT).tobytes() + self._end
        ]:
            raise ValueError(f"{tokenizer_file} can't encode word by word")

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian bytes, as in a token file. Null texts are treated as empty."""
        if not self._word_by_word:
            return [
                self._ids_of(text or "").tobytes() + self._end
                for text in texts.to_pylist()
            ]
        release_memory()
        words, n_words = split_words(_separate_punctuation(texts))
        words = words.dictionary_encode()
        data, offsets = to_byte_buffer(
            self._encode_distinct(words.dictionary).take(words.indices)
        )
        return [
            ids.tobytes() + self._end
            for ids in np.split(data, offsets[np.cumsum(n_words)[:-1]])
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, f"<u{self.id_bytes}")

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, from the cache if present. A full cache evicts least frequently used words."""
        cache = self._memory.value["known"]
        word_indices = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        tables = [
            cache.set_column(
                2, "n_uses", [cache["n_uses"].to_numpy() + (word_indices >= 0)]
            )
        ]

        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, encode_fn in (
            (is_alpha, self._encode_letter_runs),
            (~is_alpha, self._encode_singly),
        ):
            misses = np.flatnonzero(mask & (cache_rows < 0))
            cache_rows[misses] = sum(map(len, tables)) + np.arange(len(misses))
            for start in range(0, len(misses), _WORDS_PER_CALL):
                batch = words.take(misses[start : start + _WORDS_PER_CALL])
                ids = encode_fn(batch.to_numpy(zero_copy_only=False))
                tables.append(
                    pa.table(
                        [batch, ids, np.ones(len(batch), np.int32)],
                        schema=_WORD_CACHE_SCHEMA,
                    )
                )

        cache = pa.concat_tables(tables).combine_chunks()
        retained = np.flatnonzero(
            get_byte_lengths(cache["word"]) <= _MAX_CACHED_WORD_BYTES
        )
        if len(retained) > _MAX_CACHED_WORDS:
            retained = retained[
                np.argsort(cache["n_uses"].to_numpy()[retained], kind="stable")[
                    -_MAX_CACHED_WORDS * 7 // 8 :
                ]
            ]
        self._memory.value["known"] = (
            cache.take(retained) if len(retained) < len(cache) else cache
        )
        return cache["ids"].take(cache_rows).combine_chunks()

    def _encode_letter_runs(self, words: np.ndarray) -> pa.Array:
        """Encode all words in one tokenizer call and split the ids at end-of-word tokens.

        Falls back to one call per word if the number of end-of-word tokens differs from the number of words.
        """
        ids = self._ids_of(" ".join(words))
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1) * self.id_bytes
        if len(offsets) != len(words) + 1:
            return self._encode_singly(words)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )

    def _encode_singly(self, words: np.ndarray) -> pa.Array:
        return pa.array(
            [self._ids_of(word).tobytes() for word in words], pa.large_binary()
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter a-z and a following period or comma, to avoid re-encoding the word with each."""
    data, offsets = to_byte_buffer(texts)
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    punct_positions = punct_positions[
        (data[punct_positions - 1] >= ord("a"))
        & (data[punct_positions - 1] <= ord("z"))
    ]
    buffers = (
        offsets + np.searchsorted(punct_positions, offsets),
        np.insert(data, punct_positions, ord(" ")),
    )
    return pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )
