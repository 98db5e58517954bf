from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokehouse.llm.elias_fano import EliasFano, encode
from spokehouse.llm.encoder import Encoder
from spokehouse.llm.queries import TOKENIZER_FILE, token_file_index
from spokehouse.llm.token_files import (
    open_token_file,
    read_token_files,
    write_token_files,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support.compare import collect_sorted_rows


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts, name: str = TOKENIZER_FILE, end_id: int = 1
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), max_size=40),
    st.integers(1, 20),
)
def test_elias_fano_round_trips_sorted_integers(values, n_repeats):
    values = sorted(values * n_repeats)
    assert (
        EliasFano(encode(values)).take(np.arange(len(values))[::-1]).tolist()
        == values[::-1]
    )


def test_elias_fano_encoded_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 100_000))
    encoding = encode(values)
    assert 8 * len(encoding) / len(values) < 2.3 + np.log2(values[-1] / len(values))
    assert np.array_equal(EliasFano(encoding).take(np.arange(len(values))), values)
    with pytest.raises(IndexError):
        EliasFano(encoding).take([len(values)])
    with pytest.raises(ValueError, match="fall"):
        encode([2, 1])


@pytest.mark.parametrize(
    ("name", "end_id", "by_word"),
    [(TOKENIZER_FILE, 1, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_edge_case_rows_round_trip_in_order_with_reference_token_ids(
    spark, tmp_path, name, end_id, by_word
):
    rng = Random(7)
    fragments = [
        "e",
        "\u0301",
        " ",
        "\n",
        "'s",
        "ΟΣ",
        "İ",
        "12",
        "!",
        "<|endoftext|>",
        "\u2028",
    ]
    fragments += [
        ".",
        ",",
        "É",
        "S",
        "<|EndOfText|>",
        "\u00d7",
        "\u1100",
        "\u1161",
        "漢",
    ]
    texts = [*EDGE_CASE_TEXTS, prose(rng, 100_000), "x" * 50_000]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    rows = [
        *zip(rng.sample(range(-999, 999), len(texts)), texts),
        (None, "no id"),
        (None, None),
    ]
    rows += [
        rows[9],
        (rows[10][0], "another text"),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
    ]
    output_dir = tmp_path / "token files é"
    encoder = Encoder(spark, tokenizer_path(name), end_id, by_word)
    write_token_files(
        documents(spark, rows), str(output_dir), encoder, file_tokens=2000
    )
    files = sorted(output_dir.glob("*.tokens"))
    # Simulate the partial file a task leaves behind when its executor is lost.
    (partial_file := output_dir / "part-00000000-000000-lost.tokens").write_bytes(
        files[0].read_bytes()[:-3]
    )

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids((text for _, text in rows), name, end_id),
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None, None]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    assert len(files) > 3
    with open_token_file(str(files[-1])) as reader:
        assert reader[len(reader) - 1].astype("<u4").tobytes() == actual[-1].ids
    with pytest.raises(ValueError, match="complete"), open_token_file(
        str(partial_file)
    ):
        pass
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), encoder)


def test_word_by_word_encoding_rejects_tokenizer_that_spans_whitespace(spark):
    with pytest.raises(ValueError, match="word by word"):
        Encoder(spark, tokenizer_path("byte_bpe_50k.json"), 1, word_by_word=True)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), Encoder(spark, tokenizer_path(), 1)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_index_query_lists_every_document(spark, corpus, corpus_texts):
    doc_ids, texts = zip(*sorted(corpus_texts))
    encoded_docs = reference_token_ids(texts)
    token_counts = [len(encoded) // 4 for encoded in encoded_docs]
    expected = list(
        zip(
            doc_ids,
            [0, *accumulate(token_counts)],
            token_counts,
            map(crc32, encoded_docs),
        )
    )
    assert collect_sorted_rows(token_file_index(spark, corpus)) == expected
