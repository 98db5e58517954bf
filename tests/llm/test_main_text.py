"""Tests for main text extraction. All HTML pages in this file are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest

from spokehouse.llm.corpus import SCHEMAS
from spokehouse.llm.decision_tree import Split, fit_tree
from spokehouse.llm.html_blocks import extract_blocks
from spokehouse.llm.labelled_pages import generate_synthetic_pages
from spokehouse.llm.main_text import (
    extract_main_text,
    label_blocks,
    train_block_classifier,
)
from spokehouse.llm.queries import page_texts
from spokehouse.session import create_small_dataframe
from tests.llm.support import with_clashing_columns
from tests.support.compare import collect_sorted_rows

FIRST_PARAGRAPH = "The council voted on Tuesday to widen the old bridge, after a debate that lasted most of the night."
SECOND_PARAGRAPH = "Work is to begin in spring, and the engineers expect that it will take two years to finish."
READER_COMMENT = (
    "I have lived here for thirty years and never once had to wait at that bridge for more than a minute. "
    * 3
)
ARTICLE_HTML = (
    f"<h1>Bridge to grow</h1><p>{FIRST_PARAGRAPH}<p>Good.</p><p>{SECOND_PARAGRAPH}</p>"
)
NAV_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>Local news</a><li><a href='/sport'>Sport</a></ul>"

LAYOUTS = [
    f"<header><h1>Daily Paper</h1>{NAV_HTML}</header><main><article>{ARTICLE_HTML}<footer>Share this</footer></article>"
    f"<section id='comments'><article><p>{READER_COMMENT}</p></article></section></main><aside><p>{READER_COMMENT}</p></aside>",
    f"<div id=cookieNotice><p>{READER_COMMENT}</p></div><div class='layout has-sidebar'><div class=post>{ARTICLE_HTML}"
    f"<span class='ad-slot'>Buy shoes</span></div><div class=sidebar>{NAV_HTML}<p>{READER_COMMENT}</p></div></div>",
    f"<div>{NAV_HTML}</div><div>{ARTICLE_HTML}</div><div><div><a href='/u'>Sam</a><p>{READER_COMMENT}</p></div></div><div>© Paper</div>",
    f"<form action='/'><table><tr><td>{NAV_HTML}<td>{ARTICLE_HTML}<td>Sign up <button>now</button></table></form>",
    f"<article>{ARTICLE_HTML}{NAV_HTML}<form><p>Your name</p></form><p hidden>{READER_COMMENT}</p></article><p>{READER_COMMENT}</p>",
    f"{NAV_HTML}<div><h1>Bridge to grow</h1><section><p>{FIRST_PARAGRAPH}<p>Good.</section><section><p>{SECOND_PARAGRAPH}</section></div>",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_block_classifier(label_blocks(generate_synthetic_pages(spark)))


def extract(spark, classifier, htmls) -> list[str]:
    pages_df = with_clashing_columns(
        create_small_dataframe(
            spark, [(None, None, html) for html in htmls], SCHEMAS["pages"]
        )
    )
    return [
        row.text
        for row in extract_main_text(
            pages_df.withColumn("text", pages_df.url), classifier, "page_id"
        ).collect()
    ]


def article_of(html: str) -> str:
    return " ".join(
        unescape(
            re.sub("<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", html)[1])
        ).split()
    )


def word_f1(actual: list[str], expected: list[str]) -> float:
    word_counts = [
        (Counter(left.split()), Counter(right.split()))
        for left, right in zip(actual, expected, strict=True)
    ]
    return (
        2
        * sum((left & right).total() for left, right in word_counts)
        / sum((left + right).total() for left, right in word_counts)
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>un<B>bro</B>ken &amp;amp;\n\t&#x1F600;&nbsp;&lt;b&gt;<BR/>next",
            ["unbroken &amp; 😀 <b>", "next"],
        ),
        (
            "<title>t</title><script>x='</p><p>no'</SCRIPT ><!-- <p>no</p> --><style>p{}</style>a < b",
            ["a < b"],
        ),
        (
            "<p title='a > b' data-x=it's>one</div></p>two<svg/>!<a href=\"cut",
            ["one", "two!"],
        ),
        ("kept<script>never closed", ["kept"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000 + "<!--" * 50_000, ["deep"]),
    ],
    ids=["inline", "unshown", "broken", "cut short", "deep"],
)
def test_markup_is_flattened_into_blocks(html, texts):
    assert [block[0] for block in extract_blocks(html)] == texts


def test_fit_tree_learns_labelling_rule():
    x, y = np.divmod(np.arange(100), 10)
    assert fit_tree({"x": x, "y": y}, (x > 6) & (y < 5), 5, 1) == Split(
        "x", 6.5, False, Split("y", 4.5, True, False)
    )


def test_extracts_same_article_across_layouts(spark, classifier):
    assert extract(spark, classifier, LAYOUTS) == [
        f"Bridge to grow {FIRST_PARAGRAPH} Good. {SECOND_PARAGRAPH}"
    ] * len(LAYOUTS)


def test_handles_edge_case_pages(spark, classifier):
    long_html = "<article>" + f"<p>{FIRST_PARAGRAPH}</p>" * 20_000
    actual = extract(
        spark,
        classifier,
        [None, "", " ", f"<nav>{NAV_HTML}</nav>", long_html, long_html],
    )
    assert actual == ["", "", "", "", *[" ".join([FIRST_PARAGRAPH] * 20_000)] * 2]
    assert extract(spark, classifier, []) == []
    assert (
        train_block_classifier(label_blocks(generate_synthetic_pages(spark, 0)))
        is False
    )


def test_accuracy_on_held_out_pages(spark, classifier, corpus):
    htmls, expected = zip(
        *generate_synthetic_pages(
            spark, seed=1, styles=["tags", "names", "bare"]
        ).collect()
    )
    assert word_f1(extract(spark, classifier, htmls), expected) > 0.97
    htmls, expected = zip(
        *generate_synthetic_pages(spark, seed=1, styles=["flat"]).collect()
    )
    assert word_f1(extract(spark, classifier, htmls), expected) > 0.93

    htmls = pq.read_table(f"{corpus}/pages.parquet")["html"].to_pylist()
    non_semantic_htmls = [
        re.sub("<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", html)
        for html in htmls
    ]
    assert (
        word_f1(
            extract(spark, classifier, non_semantic_htmls), list(map(article_of, htmls))
        )
        > 0.99
    )


def test_page_texts_query_returns_each_article(spark, corpus):
    pages = collect_sorted_rows(pq.read_table(f"{corpus}/pages.parquet"))
    expected = [
        (page_id, url, article_of(html), len(article_of(html)))
        for page_id, url, html in pages
    ]
    assert collect_sorted_rows(page_texts(spark, corpus)) == expected
