from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(sample_city: str) -> str:
    """Return the sample dataset folder, which also contains a corpus of a thousand documents."""
    return sample_city


@pytest.fixture(scope="session")
def corpus_texts(corpus: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
