"""Format logged conversations for training, dropping snapshots that are a prefix of a longer conversation.

A service that logs the full history on every request stores one conversation many times, each a prefix of the next.
Training on all of them would duplicate the early turns. This module uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.sources.scratch import prepare_lookup_table, materialize

BLOCK_TURNS = 256
MAX_TURNS_PER_ROW = 1024

_ROLE_ORDER = ("system", "user", "assistant")
_HASH_COLUMNS = ("lane_a", "lane_b")
_PREFIX_KEY_COLUMNS = ["n_turns", *_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn and the role the model is trained on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns_per_row: int = MAX_TURNS_PER_ROW,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Format each conversation in `turns (conv_id, turn, role, text)` that is not a prefix of a longer one.

    Returns `conv_id`, `part`, the conversation's `n_turns`, the number of identical conversations `n_copies` (the
    smallest id is kept), `text`, and `trained_spans`: the `(start, end)` code point offsets of the trained role's
    texts, including their closing delimiters. Each conversation is a single row (part 0) unless it has more than
    `max_turns_per_row` turns, in which case it continues in parts 1, 2 and so on. Turns are never split or truncated.

    Conversations are compared by their sequence of roles and texts, ignoring turn numbers. Turns are sorted by number,
    nulls last; ties are broken by role (system, user, assistant, others), then by the MD5 of role and text. A null text
    becomes empty and a null role becomes `template.missing_role`, after which rows are deduplicated. Rows with a null
    `conv_id` form one conversation. Empty input returns no rows.
    """
    ranked_turns = materialize(_rank_turns(turns, template, block_turns))
    maximal = _find_maximal_conversations(
        ranked_turns.drop("role", "text"), block_turns
    )
    header = concat(lit(template.before_role), "role", lit(template.after_role))
    formatted_turn = struct(
        "position",
        concat(header, "text", lit(template.after_text)).alias("text"),
        when(col("role") == template.trained_role, length(header)).alias(
            "trained_from"
        ),
    )
    part = floor((col("position") - 1) / max_turns_per_row).alias("part")
    parts = ranked_turns.join(prepare_lookup_table(maximal), "conversation").groupBy(
        "conversation", part, "n_turns", "n_copies"
    )
    return parts.agg(sort_array(collect_list(formatted_turn)).alias("pieces")).select(
        "conversation.conv_id",
        "part",
        "n_turns",
        "n_copies",
        array_join("pieces.text", "").alias("text"),
        _compute_training_spans(col("pieces")).alias("trained_spans"),
    )


def _rank_turns(
    turns: DataFrame, template: ChatTemplate, block_turns: int
) -> DataFrame:
    """Deduplicate turns and add their `digest` and 1-based `position`, ranking in blocks of bounded size."""
    role = coalesce("role", lit(template.missing_role))
    text = coalesce("text", lit(""))
    role_rank = coalesce(
        *(when(role == name, rank) for rank, name in enumerate(_ROLE_ORDER)), lit(3)
    )
    df = turns.select(
        struct("conv_id").alias("conversation"),
        struct(
            isnull("turn").alias("is_last"),
            expr(f"turn div {block_turns}").alias("step"),
        ).alias("stretch"),
        struct("turn", role_rank.alias("role_rank")).alias("slot"),
        md5(concat_ws(":", length(role), role, text)).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )
    # Turn numbers only bound the block size if they are unique, so split skewed blocks further by digest range.
    range_counts = df.groupBy("conversation", "stretch").agg(
        ceil(count("*") / block_turns).alias("n_ranges")
    )
    df = df.join(
        prepare_lookup_table(range_counts.filter("n_ranges > 2")),
        ["conversation", "stretch"],
        "left",
    )
    digest_range = floor(
        conv(substring("digest", 1, 8), 16, 10).cast("bigint") / 2**32 * col("n_ranges")
    )
    sub_block = when(
        isnotnull("n_ranges"), struct("slot", digest_range.alias("digest_range"))
    )
    df = df.withColumn("block", struct("stretch", sub_block.alias("cut"))).drop(
        "stretch", "n_ranges"
    )
    df = (
        df.repartition("conversation", "block")
        .distinct()
        .withColumn("position", lit(1))
    )
    ranked = _with_running_totals(
        df, ["slot", "digest"], ["position"], F.sum, lambda left, right: left + right
    )
    return ranked.select("conversation", "position", "digest", "role", "text")


def _find_maximal_conversations(ranked_turns: DataFrame, block_turns: int) -> DataFrame:
    """Return `conversation`, `n_turns` and `n_copies` for each distinct turn sequence that is not a prefix of another.

    A prefix hash is the XOR of one 128-bit hash per (position, turn) pair. It is computed as a rolling hash, and
    XORing out the last turn gives the hash of the preceding prefix.
    """
    turn_hashes = {
        name: xxhash64(lit(name), "position", "digest") for name in _HASH_COLUMNS
    }
    hashed = ranked_turns.withColumns(turn_hashes).withColumn(
        "block", expr(f"position div {block_turns}")
    )
    full_hashes = hashed.groupBy("conversation").agg(
        count("*").alias("n_turns"),
        *(bit_xor(name).alias(name) for name in _HASH_COLUMNS),
    )
    rolling = _with_running_totals(
        hashed,
        ["position"],
        _HASH_COLUMNS,
        bit_xor,
        lambda left, right: left.bitwiseXOR(right),
    )
    prefix_hashes = (
        turn_hash.bitwiseXOR(col(name)).alias(name)
        for name, turn_hash in turn_hashes.items()
    )
    prefixes = rolling.filter("position > 1").select(
        (col("position") - 1).alias("n_turns"), *prefix_hashes
    )
    min_conv_id = struct(F.min("conversation.conv_id").alias("conv_id"))
    deduped = full_hashes.groupBy(*_PREFIX_KEY_COLUMNS).agg(
        min_conv_id.alias("conversation"), count("*").alias("n_copies")
    )
    return deduped.join(prefixes.distinct(), _PREFIX_KEY_COLUMNS, "left_anti").drop(
        *_HASH_COLUMNS
    )


def _with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace `columns` with their running totals per conversation, so that no task buffers more than one block."""
    block_keys = ["conversation", "block"]
    prior_blocks = (
        Window.partitionBy("conversation")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = df.groupBy(*block_keys).agg(
        *(agg_fn(name).alias(name) for name in columns)
    )
    offsets = totals.select(
        *block_keys,
        *(
            zeroifnull(agg_fn(name).over(prior_blocks)).alias(f"{name}_in")
            for name in columns
        ),
    )
    local_totals = df.withColumns(
        {name: agg_fn(name).over(within_block) for name in columns}
    ).join(offsets, block_keys)
    return local_totals.withColumns(
        {name: combine_fn(col(name), col(f"{name}_in")) for name in columns}
    )


def _compute_training_spans(formatted_turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc.length + length(turn.text)
        span = struct((acc.length + turn.trained_from).alias("start"), end.alias("end"))
        spans = when(turn.trained_from.isNull(), acc.spans).otherwise(
            array_append(acc.spans, span)
        )
        return struct(end.alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    initial_value = struct(
        lit(0).cast("bigint").alias("length"), empty_spans.alias("spans")
    )
    return aggregate(formatted_turns, initial_value, add_turn, lambda acc: acc.spans)
