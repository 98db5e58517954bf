"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse.llm.corpus import SCHEMAS, WORD_PATTERN
from spokehouse.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ÉCOLE Straße\u00a0\u2003😀 \x00 x\x1cy\x85z",
]
EDGE_CASE_TEXTS += ["A b C d E", "a\n\na\n \n a"]

CLASHING_NAMES = """row key group rank size counts spans fingerprint component pool kept reasons fences blocks carried
    sums word n score position block digest leak start ids count col n_words threshold budget""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def prose(rng: Random, n_words: int) -> str:
    """Generate synthetic text in which a few words are very frequent, as in natural language."""
    stop_words = ("the", "of", "and", "to", "in", "is", "that", "für")
    syllables = ("ba", "ke", "lo", "mi", "nu", "ra", "sé", "ti", "vo", "zu", "an", "er")
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang, source)` rows.

    The result has several partitions and extra columns that expose column name collisions.
    """
    full_rows = [(*(*row, "en", "web")[:4], len(row[1] or "")) for row in rows]
    return with_clashing_columns(
        create_small_dataframe(spark, full_rows, SCHEMAS["documents"])
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in (*CLASHING_NAMES, "odd name.with a dot")}
    )
