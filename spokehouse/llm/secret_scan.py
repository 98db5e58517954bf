"""Detect credentials in text using fixed patterns and the guess cost of values in credential contexts.

Patterns alone miss passwords with special characters and can't distinguish `hunter2` from `your_key_here`. Each value
in a credential context is therefore split into its minimum-cost segmentation, which determines whether it is a secret
and how strong it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, make_valid_utf8, transform
from pyspark.sql.pandas.types import from_arrow_type

from spokehouse.llm.corpus import count_words, collect_top_words, map_texts
from spokehouse.llm.guess_cost import GuessModel, Segment
from spokehouse.sources.scratch import materialize

# Maps each kind to (regex, minimum secret length). The regex's last group captures the secret.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
GRADES = ("strong", "weak")
KINDS = (*PATTERNS, *GRADES)

STRONG_LOG10_GUESSES = 8.0

_NAME = r"(?:pass(?:word|wd|phrase)|(?<![a-z])(?:pass|pwd)|secret|token|credentials?|(?:api|access|private|secret)[_-]?key)"
_VALUE = r"""(?:"([^"\n]{6,}+)"|'([^'\n]{6,}+)'|["']?([^\s"',;]{5,}[^\s"',;.]))"""
_NOT_PLAIN_WORD = r"(?![^\W\d]++[.,;:!?]*+(?:\s|\Z))"
# Credential contexts: assignments, command-line options, prose, request headers and URLs.
_CONTEXT = re.compile(
    rf"""{_NAME}["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+{_VALUE}
       | (?:--password\ |\bpass(?:word|phrase)\ (?:is|was)\ |\bbearer\ ){_NOT_PLAIN_WORD}{_VALUE}
       | ://[^\s/:@]++:([^\s/@]{{4,}}+)@""",
    re.I | re.X,
)
_PLACEHOLDER = re.compile(
    r"\$[A-Z_]+|\$?\{.*\}|<.*>|%\w+%|[\w.]+[(\[](?:.*[)\]])?|[*xX.#•_-]+"
)
_PREFILTER_PATTERN = (
    r"(?i)pass|pwd|secret|token|key|credential|bearer|://[^\s/]*@|AKIA|[0-9a-f]{24}"
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "log10_guesses": pa.float64(),
            "pieces": pa.string(),
        }
    )
)


def scan_secrets(
    documents: DataFrame,
    ranked_words: Sequence[str] = (),
    strong_log10_guesses: float = STRONG_LOG10_GUESSES,
) -> DataFrame:
    """Return `doc_id` and the secret `spans` of `(kind, start, end, log10_guesses, pieces)` for each row.

    A span covers only the secret, as a half-open range of code points. Spans are sorted by start, then in `KINDS`
    order. In addition to `PATTERNS` matches, a value in a credential context is reported as `strong` if it takes at
    least `10 ** strong_log10_guesses` guesses, or `weak` if it takes fewer but is not a plain word. Placeholders,
    masked values and variables are not graded. `ranked_words` is the dictionary returned by `get_common_words`.

    Rows are scanned independently and without a shuffle, regardless of id or text length, so duplicate rows are
    preserved. Null or empty texts have no spans. Empty input returns no rows.
    """
    scan = partial(_scan_texts, GuessModel(ranked_words), strong_log10_guesses)
    spans = map_texts(
        scan, from_arrow_type(_SPANS_TYPE).simpleString(), make_valid_utf8("text")
    )
    return documents.select("doc_id", spans.alias("spans"))


def get_common_words(documents: DataFrame, max_words: int = 30_000) -> list[str]:
    """Return the most frequent alphabetic words across the corpus, used to model a dictionary attack."""
    words = count_words(documents).where(
        col("word").rlike(r"^\p{L}{3,16}$") & (col("n") > 1)
    )
    return collect_top_words(materialize(words), max_words)["word"].to_pylist()


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def find_spans(
    text: str, model: GuessModel, strong_log10_guesses: float = STRONG_LOG10_GUESSES
) -> list[tuple]:
    """Return the secret spans in a single text."""
    spans = [
        *_find_pattern_spans(text),
        *_find_graded_spans(text, model, strong_log10_guesses),
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan_texts(
    model: GuessModel, strong_log10_guesses: float, texts: pa.Array
) -> pa.Array:
    # Avoid Arrow's `if_else` with a null here: `texts` is a slice of a batch, so it would copy the wrong bytes.
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    candidates = (
        text.as_py() if is_candidate else None
        for text, is_candidate in zip(texts, prefilter_mask)
    )
    return pa.array(
        [
            find_spans(text, model, strong_log10_guesses) if text else []
            for text in candidates
        ],
        _SPANS_TYPE,
    )


def _find_pattern_spans(text: str) -> Iterator[tuple]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield kind, *match.span(pattern.groups), None, None


def _find_graded_spans(
    text: str, model: GuessModel, strong_log10_guesses: float
) -> Iterator[tuple]:
    for match in _CONTEXT.finditer(text):
        value = match[match.lastindex]
        if _PLACEHOLDER.fullmatch(value):
            continue
        cost, segments = model.segment(value)
        if grade := _grade(value, segments, cost >= strong_log10_guesses):
            yield grade, *match.span(match.lastindex), cost, "+".join(
                dict.fromkeys(seg.kind for seg in segments)
            )


def _grade(value: str, segments: list[Segment], is_hard_to_guess: bool) -> str | None:
    if 2 * sum(
        seg.end - seg.start for seg in segments if seg.kind == "placeholder"
    ) >= len(value):
        return None
    if is_hard_to_guess:
        return "strong"
    is_plain_word = value.isalpha() and all(
        seg.kind in ("word", "brute") for seg in segments
    )
    return None if is_plain_word else "weak"
