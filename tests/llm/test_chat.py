"""Tests for chat formatting. All chat turns in this file are synthetic."""

from __future__ import annotations

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spokehouse.llm.chat import ChatTemplate, format_chats
from spokehouse.llm.corpus import SCHEMAS
from spokehouse.llm.queries import maximal_chats
from spokehouse.session import create_small_dataframe
from tests.llm.support import with_clashing_columns
from tests.support.compare import REFERENCE_SQL, assert_same_rows, collect_sorted_rows

SHORT_TEMPLATE = ChatTemplate(before_role="<", after_role=">", after_text=";")


def make_conversations_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, SCHEMAS["conversations"])
    )


def run_reference_sql(conversations: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("conversations", conversations)
        return connection.sql(REFERENCE_SQL.statement("maximal_chats")).to_arrow_table()


def test_format_chats_drops_prefix_and_duplicate_conversations(spark):
    history = [
        ("user", "hi"),
        ("assistant", "é😀"),
        ("user", "more"),
        ("assistant", "yes"),
    ]
    branch = [*history[:2], ("user", "less")]
    chats = {
        1: history[:2],
        2: history,
        3: history[:3],
        4: branch,
        5: history,
        6: history[1:],
    }
    rows = [
        (conv_id, 10 * conv_id + i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    actual = sorted(
        format_chats(
            make_conversations_df(spark, rows), SHORT_TEMPLATE, max_turns_per_row=3
        ).collect()
    )
    assert [row[:5] for row in actual] == [
        (2, 0, 4, 2, "<user>hi;<assistant>é😀;<user>more;"),
        (2, 1, 4, 2, "<assistant>yes;"),
        (4, 0, 3, 1, "<user>hi;<assistant>é😀;<user>less;"),
        (6, 0, 3, 1, "<assistant>é😀;<user>more;<assistant>yes;"),
    ]
    assert [
        actual[3].text[span.start : span.end] for span in actual[3].trained_spans
    ] == ["é😀;", "yes;"]


def test_nulls_ties_duplicates_and_long_conversations_match_reference_sql(spark):
    rng = Random(1)
    roles = ["user", "assistant", "tool", None]
    texts = ["a", "b", "", None]
    rows = [
        (conv_id, turn, rng.choice(roles[:2]), rng.choice(texts))
        for conv_id in range(120)
        for turn in range(rng.randint(1, 4))
    ]
    rows += [
        (conv_id, turn - 7, "user", f"t{turn}")
        for conv_id, n in ((200, 90), (201, 41))
        for turn in range(n)
    ]
    rows += [
        (None, rng.choice([0, 1, None]), rng.choice(roles), str(rng.randrange(30)))
        for _ in range(200)
    ]
    rows += [*rows[:30], (300, None, None, "long " * 200_000)]
    df = make_conversations_df(spark, rows)
    expected = run_reference_sql(
        df.select("conv_id", "turn", "role", "text").toArrow()
    ).drop_columns("n_trained_chars")
    assert_same_rows(format_chats(df, block_turns=4).drop("trained_spans"), expected)
    assert (201,) not in collect_sorted_rows(expected, "conv_id")


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_conversations_df(spark, [])).collect() == []


def test_maximal_chats_matches_reference_sql(spark, corpus):
    assert_same_rows(
        maximal_chats(spark, corpus),
        run_reference_sql(pq.read_table(f"{corpus}/conversations.parquet")),
    )
