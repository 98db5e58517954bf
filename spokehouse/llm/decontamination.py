"""Find training documents that contain benchmark test items.

Items are indexed with BM25, and every passage of every document is run as a query. Retrieval ignores word order, so
it finds edited and reformatted copies. Each candidate is then verified by the document's n-gram overlap with the
item's question and answer. An excerpt made of common words can score arbitrarily low, so an n-gram index adds all
remaining passages that contain a leak. Document texts are scanned in place and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from spokehouse.llm.arrays import (
    to_list_array,
    counts_to_group_indices,
    concat_ranges,
    split_words,
    counts_to_offsets,
)
from spokehouse.llm.block_max import BlockMaxIndex, CollectionStats
from spokehouse.llm.corpus import map_texts, row_key, row_struct
from spokehouse.llm.word_runs import NgramIndex
from spokehouse.session import union_all
from spokehouse.sources.scratch import prepare_lookup_table, materialize

SEGMENT_WORDS = 32
"""Maximum words per indexed item segment. Passages are sliding windows of twice this length, with this stride."""

INDEX_BYTES = 8 << 20

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            **dict.fromkeys(
                ("score", "question_overlap", "answer_overlap"), pa.float64()
            ),
        }
    )
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage retrieves an item segment if it reaches the fraction `min_score` of the segment's maximum BM25 score. The
    overlap of a part (question or answer) is the fraction of its words covered by n-grams of length `run_words` that
    also occur in such a passage's context. An item has leaked if all its parts reach `min_overlap` with `min_words`
    matched words in total, if one part reaches it with `min_words_alone`, or if an excerpt matches `min_excerpt_words`
    regardless of item length. Items shorter than `min_words` words could occur in any text and are never flagged.

    A passage whose context contains a leak is retrieved regardless of its score. The context extends the passage by
    the item's word count on each side. An excerpt's n-grams may span the question/answer boundary.
    """

    min_score: float = 0.5
    min_overlap: float = 0.6
    run_words: int = 3
    min_words: int = 5
    min_words_alone: int = 10
    min_excerpt_words: int = 13

    def is_met(self, match_counts: np.ndarray, part_lengths: np.ndarray) -> np.ndarray:
        """Return whether the matched word counts qualify as a leak, given the part lengths.

        The last axis holds the question, the answer, and any words matched only by n-grams spanning their boundary.
        """
        part_counts = match_counts[..., :2]
        meets_overlap = part_counts >= self.min_overlap * part_lengths[..., :2]
        n_required = np.where(
            meets_overlap.all(axis=-1), self.min_words, self.min_words_alone
        )
        return ((part_counts * meets_overlap).sum(axis=-1) >= n_required) | (
            match_counts.sum(axis=-1) >= self.min_excerpt_words
        )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per leak: `key (doc_id, text_hash)`, `item_id`, `score`, `question_overlap`, `answer_overlap`.

    `items` has an integer `item_id`, a `question` and an `answer`; a part that is null or has no words has a null
    overlap. Words are lowercased sequences of letters and digits. Null and empty texts never match, long texts are
    searched in full, and duplicate documents or items produce one row. Either table may be empty.

    The items' total size is computed first, to split them into index shards of about `index_bytes` of text. Each shard
    takes one pass over the documents. All shards use global word statistics, so sharding does not affect the result.
    """
    parts = (make_valid_utf8(part).alias(part) for part in ("question", "answer"))
    items = items.select(col("item_id").cast("bigint"), *parts)
    n_bytes = (
        items.agg(
            F.sum(octet_length(concat_ws(" ", "question", "answer")) + 16)
        ).first()[0]
        or 0
    )
    n_shards = n_bytes // index_bytes + 1
    shard_col = pmod(xxhash64(*items.columns), lit(n_shards))
    word_stats = (
        _compute_word_stats(items.distinct().withColumn("index", shard_col))
        if n_shards > 1
        else None
    )
    shard_results = []
    for shard_id in range(n_shards):
        shard_items = items.where(shard_col == shard_id).distinct().toArrow()
        shard_stats = (
            None
            if word_stats is None
            else word_stats.where(col("index") == shard_id).toArrow()
        )
        matcher = ItemMatcher(
            shard_items.sort_by([(name, "ascending") for name in items.columns]),
            rule,
            shard_stats,
        )
        leaks = map_texts(
            matcher.leaks_in,
            from_arrow_type(_LEAKS_TYPE).simpleString(),
            make_valid_utf8("text"),
        )
        # With a plain explode, the optimizer would add a filter on the array and evaluate the UDF twice per text.
        matches = documents.select(row_key(), explode_outer(leaks).alias("leak"))
        shard_results.append(
            materialize(matches).where("leak IS NOT NULL").select("key", "leak.*")
        )
    return union_all(shard_results).distinct()


def build_contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, `n_items`, and the columns of its top leak (null if none).

    The top leak has the highest score, with ties broken by the largest overlaps, then the largest `item_id`.
    """
    top_leak = F.max(
        struct("score", "question_overlap", "answer_overlap", "item_id")
    ).alias("best")
    leak_summary = prepare_lookup_table(
        leaks.groupBy("key").agg(count("*").alias("n_items"), top_leak)
    )
    return (
        documents.select(row_key())
        .join(leak_summary, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.*",
        )
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving duplicates among the remaining rows."""
    keyed_documents = documents.select(row_struct(), row_key())
    return keyed_documents.join(
        prepare_lookup_table(leaks.select("key")), "key", "left_anti"
    ).select("row.*")


def parse_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Parse `(item_id, text)` rows into items: the last sentence or line is the answer, the rest is the question."""
    question = regexp_extract("text", r"(?s)^(.*(?:[.?!:]\s|\n))(?=\s*+\S)", 1)
    answer = substr("text", length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


class ItemMatcher:
    """Indexes a set of benchmark items and verifies retrieved candidates against the items' words.

    If the items are only part of the benchmark, `word_stats` must hold the `_compute_word_stats` rows for their words.
    """

    def __init__(
        self, items: pa.Table, rule: LeakRule, word_stats: pa.Table | None = None
    ):
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        parts = [
            part
            for item in zip(items["question"].to_pylist(), items["answer"].to_pylist())
            for part in item
        ]
        words, part_lengths = _normalize_and_tokenize(pa.array(parts, pa.string()))
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._terms = encoded.indices.to_numpy()
        self._part_bounds = np.append(0, np.cumsum(part_lengths))

        n_segments, segment_lengths = _compute_segment_sizes(
            part_lengths.reshape(-1, 2).sum(axis=1)
        )
        self._piece_items = counts_to_group_indices(n_segments)
        self._index = self._runs = None
        if len(words):
            collection_stats = (
                None
                if word_stats is None
                else _build_collection_stats(word_stats, self._vocabulary)
            )
            self._index = BlockMaxIndex(
                self._terms,
                segment_lengths,
                rule.min_score,
                collection=collection_stats,
            )
            self._runs = NgramIndex(
                self._terms, part_lengths.reshape(-1, 2), rule.run_words
            )

    def leaks_in(self, texts: pa.Array) -> pa.Array:
        words, n_words = _normalize_and_tokenize(texts)
        terms = (
            pc.index_in(words, self._vocabulary.cast(words.type))
            .fill_null(-1)
            .to_numpy()
        )
        text_offsets = counts_to_offsets(n_words)
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (row, item), hits in self._retrieve(terms, n_words).items():
            text_terms = terms[text_offsets[row] : text_offsets[row] + n_words[row]]
            if overlaps := self._verify(item, text_terms, sorted(hits)):
                leaks[row].append(
                    (self._item_ids[item], round(max(hits.values()), 9), *overlaps)
                )
        return pa.array(leaks, _LEAKS_TYPE)

    def _retrieve(
        self, terms: np.ndarray, n_words: np.ndarray
    ) -> dict[tuple[int, int], dict[int, float]]:
        """Map each (row, item) pair to the start offset and best score of every passage that retrieves the item."""
        hits = defaultdict(dict)
        if self._index is None:
            return hits
        for row, item, start, score in self._high_scores(terms, n_words):
            hits[row, item][start] = max(score, hits[row, item].get(start, 0.0))
        text_offsets = counts_to_offsets(n_words)
        for row, item, starts in self._runs.search(
            terms, n_words, SEGMENT_WORDS, self._rule.is_met
        ):
            text_terms = terms[text_offsets[row] : text_offsets[row] + n_words[row]]
            segment_range = np.searchsorted(self._piece_items, (item, item + 1))
            for start in starts:
                if start not in hits.get((row, item), ()) and self._verify(
                    item, text_terms, [start]
                ):
                    passage = text_terms[start : start + 2 * SEGMENT_WORDS]
                    hits[row, item][start] = self._index.best_score(
                        passage[passage >= 0], *segment_range
                    )
        return hits

    def _high_scores(
        self, terms: np.ndarray, n_words: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (row, item, passage start, score) for each passage-segment pair that reaches the rule's `min_score`."""
        n_passages = -(-n_words // SEGMENT_WORDS)
        passage_offsets = counts_to_offsets(n_passages)
        passage_rows = counts_to_group_indices(n_passages)
        is_indexed = terms >= 0
        local_ids = concat_ranges(0, n_words)[is_indexed] // SEGMENT_WORDS
        terms = terms[is_indexed]
        passage_ids = np.repeat(passage_offsets, n_words)[is_indexed] + local_ids
        query_ids = np.concatenate([passage_ids, passage_ids[local_ids > 0] - 1])
        for passage, segment, score in self._index.search(
            query_ids, np.concatenate([terms, terms[local_ids > 0]])
        ):
            row = passage_rows[passage]
            yield row, self._piece_items[segment], (
                passage - passage_offsets[row]
            ) * SEGMENT_WORDS, score

    def _verify(
        self, item: int, text_terms: np.ndarray, passage_starts: list[int]
    ) -> list[float | None] | None:
        """Return the question and answer overlaps with the passages' context, or None if there is no leak."""
        start, boundary, end = self._part_bounds[2 * item : 2 * item + 3]
        context, prev_end = [], 0
        for passage_start in passage_starts:
            window_start = passage_start - (end - start)
            window_end = passage_start + 2 * SEGMENT_WORDS + (end - start)
            context += [-1] * int(window_start > prev_end) + text_terms[
                max(window_start, prev_end) : window_end
            ].tolist()
            prev_end = window_end

        parts = [
            self._terms[start:boundary].tolist(),
            self._terms[boundary:end].tolist(),
        ]
        question_hits, answer_hits = (
            _find_ngram_overlap_positions(part, context, self._rule.run_words)
            for part in parts
        )
        item_hits = _find_ngram_overlap_positions(
            parts[0] + parts[1], context, self._rule.run_words
        )
        match_counts = [
            len(question_hits),
            len(answer_hits),
            len(
                item_hits - question_hits - {len(parts[0]) + pos for pos in answer_hits}
            ),
        ]
        if not self._rule.is_met(
            np.array(match_counts), np.array([boundary - start, end - boundary])
        ):
            return None
        return [n / len(part) if part else None for n, part in zip(match_counts, parts)]


def _compute_word_stats(items: DataFrame) -> DataFrame:
    """Return global BM25 statistics for each `word` in each shard (`index`).

    `n_holders` counts the segments containing the word; `n_pieces` and `n_words` are the total segment and word counts.
    """
    segments_col = map_texts(
        _split_into_segments,
        "array<array<string>>",
        concat_ws(" ", "question", "answer"),
    )
    segments = materialize(
        items.select("index", explode_outer(segments_col).alias("words"))
    ).where("words IS NOT NULL")
    n_segments, n_words = segments.selectExpr(
        "count(*)", "coalesce(sum(size(words)), 0)"
    ).first()
    shard_counts = (
        segments.select("index", explode(array_distinct("words")).alias("word"))
        .groupBy("index", "word")
        .count()
    )
    word_stats = shard_counts.selectExpr(
        "index", "word", "sum(count) OVER (PARTITION BY word) AS n_holders"
    )
    return materialize(
        word_stats.withColumns({"n_pieces": lit(n_segments), "n_words": lit(n_words)})
    )


def _build_collection_stats(
    word_stats: pa.Table, vocabulary: pa.Array
) -> CollectionStats:
    indices = pc.index_in(
        vocabulary, word_stats["word"].combine_chunks().cast(vocabulary.type)
    )
    n_segments, n_words = (
        word_stats[name][0].as_py() for name in ("n_pieces", "n_words")
    )
    return CollectionStats(
        n_segments,
        n_words / n_segments,
        word_stats["n_holders"].take(indices).to_numpy(),
    )


def _compute_segment_sizes(item_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of segments per item and the length of each segment."""
    n_segments = -(-item_lengths // SEGMENT_WORDS)
    item_indices = counts_to_group_indices(n_segments)
    return (
        n_segments,
        (item_lengths[item_indices] + concat_ranges(0, n_segments))
        // n_segments[item_indices],
    )


def _split_into_segments(texts: pa.Array) -> pa.Array:
    words, lengths = _normalize_and_tokenize(texts)
    n_segments, segment_lengths = _compute_segment_sizes(lengths)
    return to_list_array(to_list_array(words, segment_lengths), n_segments)


def _normalize_and_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM \n]+", " ")
    )


def _find_ngram_overlap_positions(
    part_terms: list[int], text_terms: list[int], ngram_size: int
) -> set[int]:
    n = min(ngram_size, len(part_terms))
    text_ngrams = set(zip(*(text_terms[shift:] for shift in range(n))))
    part_ngrams = enumerate(zip(*(part_terms[shift:] for shift in range(n))))
    return {
        start + shift
        for start, ngram in part_ngrams
        if ngram in text_ngrams
        for shift in range(n)
    }
