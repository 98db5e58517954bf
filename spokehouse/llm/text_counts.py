"""Text statistics used for quality filtering. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from spokehouse.llm.arrays import (
    to_byte_buffer,
    counts_to_group_indices,
    find_run_starts,
    split_words,
    to_struct_array,
)
from spokehouse.llm.corpus import map_texts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_capitals": "letters A-Z",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words in windows of REPEAT_WINDOW_WORDS that occur twice or more, the first time included",
    "n_echo_words": "words that equal the word before them",
}

_N_BYTE_KINDS = 4
_UNCOUNTED, _SYMBOL, _CAPITAL, _OTHER = range(_N_BYTE_KINDS)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
_BYTE_KINDS[[*string.whitespace.encode(), *range(0x80, 0xC0)]] = _UNCOUNTED
_BYTE_KINDS[list(SYMBOLS.encode())] = _SYMBOL
_BYTE_KINDS[list(string.ascii_uppercase.encode())] = _CAPITAL


def text_counts(text: Column | str) -> Column:
    """Return a struct of the `COUNTS` metrics computed over the full text. All counts are zero for null text."""
    return map_texts(_count_texts, ", ".join(f"{name} bigint" for name in COUNTS), text)


def _count_texts(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    bin_indices = (
        np.repeat(_N_BYTE_KINDS * np.arange(len(texts)), np.diff(offsets))
        + _BYTE_KINDS[data]
    )
    char_counts = np.bincount(
        bin_indices, minlength=_N_BYTE_KINDS * len(texts)
    ).reshape(-1, _N_BYTE_KINDS)

    words, n_words = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    text_indices = counts_to_group_indices(n_words)
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    ]
    return to_struct_array(
        n_words=n_words,
        word_chars=char_counts.sum(axis=1) - char_counts[:, _UNCOUNTED],
        n_symbols=char_counts[:, _SYMBOL],
        n_capitals=char_counts[:, _CAPITAL],
        n_lines=np.array([len(lines) for lines in lines_by_text]),
        n_dup_lines=np.array([len(lines) - len(set(lines)) for lines in lines_by_text]),
        n_repeat_words=np.bincount(
            text_indices[_in_repeated_window(word_ids, text_indices)],
            minlength=len(texts),
        ),
        n_echo_words=n_words
        - np.bincount(
            text_indices[find_run_starts(text_indices, word_ids)], minlength=len(texts)
        ),
    )


def _in_repeated_window(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of `REPEAT_WINDOW_WORDS` words that repeats within its text.

    Candidate n-grams are extended one word at a time and pruned as soon as they are unique.
    """
    last_offset = REPEAT_WINDOW_WORDS - 1
    starts = np.flatnonzero(
        text_indices[last_offset:] == text_indices[: len(text_indices[last_offset:])]
    )
    groups = text_indices[starts]
    for offset in range(REPEAT_WINDOW_WORDS):
        keys = groups << 32 | word_ids[starts + offset]
        order = np.argsort(keys)
        sizes = np.diff(find_run_starts(keys[order]), append=len(keys))
        starts = starts[order[np.repeat(sizes > 1, sizes)]]
        groups = counts_to_group_indices(sizes[sizes > 1])
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered
