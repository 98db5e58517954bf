"""Flatten a web page into text blocks with the features used to classify them.

Parsing is single-pass, non-recursive and as tolerant of malformed HTML as a browser.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa

BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "n_words": pa.int32(),
            "link_density": pa.float64(),
            "is_heading": pa.bool_(),
            "is_paragraph": pa.bool_(),
            "in_furniture": pa.bool_(),
            "in_main": pa.bool_(),
            "main_clarity": pa.int32(),
        }
    )
)

# HTML tags grouped by how the parser handles them.
HIDDEN_TAGS = frozenset(
    "script style title textarea noscript template iframe svg select".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span strike
    strong sub sup time tt u var wbr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th tr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
BOILERPLATE_TAGS = frozenset("nav aside footer form dialog menu button label".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice
    alert popup modal dialog newsletter subscribe signup login search comment comments reply replies respond discussion
    menu nav navbar navigation breadcrumb breadcrumbs pager pagination sidebar side aside widget related recommended
    share social footer foot copyright legal masthead topbar contentinfo complementary""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S | re.X,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in HIDDEN_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)-\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    is_furniture: bool = False
    article: _Element | None = None
    has_children: bool = False
    has_title: bool = False
    in_main: bool = False
    n_words: int = 0
    prose: float = 0.0


@dataclass
class _Block:
    text: str
    n_words: int
    link_density: float
    element: _Element


def blocks_of_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_blocks(html or "") for html in pages.to_pylist()], BLOCKS_TYPE
    )


def extract_blocks(html: str) -> list[tuple]:
    """Return the page's text blocks in document order, with the fields of `BLOCKS_TYPE`.

    `in_furniture` is true if an enclosing element's tag or attributes mark it as boilerplate, such as a menu or ad.
    `in_main` is true inside the main element: the article containing the title, or else the element with most prose.
    `main_clarity` is 2 if that is an `article` or `main` element, 0 if it spans the whole page, and 1 otherwise.
    """
    page = _Page(html)
    _propagate_boilerplate(page.elements)
    main = _find_main_element(page)
    for element in page.elements:
        element.in_main = element is main or (
            element.parent is not None and element.parent.in_main
        )
    return [
        (
            block.text,
            block.n_words,
            block.link_density,
            block.element.tag in HEADING_TAGS,
            block.element.tag in PARAGRAPH_TAGS,
            block.element.is_furniture,
            block.element.in_main,
            (
                2
                if main.tag in ARTICLE_TAGS
                else int(main.n_words < page.elements[0].n_words)
            ),
        )
        for block in page.blocks
    ]


class _Page:
    """A parsed page: its block-level elements in pre-order and the text blocks between their tags."""

    def __init__(self, html: str):
        self.elements = [_Element("", None)]
        self.blocks = []
        self._current = self.elements[0]
        self._n_open = Counter()
        self._parts = []
        self._linked_parts = []
        self._in_link = False
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            if pos < markup.start():
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in HIDDEN_TAGS:
                if not closing_slash and not attributes.endswith("/"):
                    pos = _END_TAG_PATTERNS[tag].search(html, pos).end()
            elif closing_slash:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        text = unescape(raw_text)
        self._parts.append(text)
        if self._in_link:
            self._linked_parts.append(text)

    def _start(self, tag: str, attributes: str) -> None:
        in_article = self._current.article is not None
        is_boilerplate = (
            tag not in VOID_TAGS
            and not self._n_open["pre"]
            and _is_boilerplate(tag, attributes, in_article)
        )
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        if tag in INLINE_TAGS and not is_boilerplate:
            return
        self._end_block()
        if tag in VOID_TAGS:
            return
        if self._current.tag == "p" and tag not in INLINE_TAGS:
            self._end("p")
        if self._current.tag == tag and tag in IMPLICITLY_CLOSED_TAGS:
            self._end(tag)
        self._current.has_children = True
        self._current = _Element(
            tag,
            self._current,
            is_boilerplate,
            self._current.article,
            has_title=tag == "h1",
        )
        if tag in ARTICLE_TAGS:
            self._current.article = self._current
        self.elements.append(self._current)
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._n_open[tag]:
            self._end_block()
            self._in_link = False
            target_depth = self._n_open[tag] - 1
            while self._n_open[tag] > target_depth:
                self._n_open[self._current.tag] -= 1
                self._current = self._current.parent
        elif tag not in INLINE_TAGS:
            self._end_block()

    def _end_block(self) -> None:
        if not self._parts:
            return
        if words := "".join(self._parts).split():
            n_linked = len(" ".join(self._linked_parts).split())
            self.blocks.append(
                _Block(
                    " ".join(words),
                    len(words),
                    min(n_linked / len(words), 1.0),
                    self._current,
                )
            )
            self._current.n_words += len(words)
        self._parts, self._linked_parts = [], []


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            return True
        if name in ("class", "id", "role"):
            tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(value)}
            is_page_header = (
                "header" in tokens
                and not in_article
                and not tokens & {"article", "post", "entry"}
            )
            if is_page_header or tokens & BOILERPLATE_KEYWORDS:
                return True
    return False


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants, exempting wrappers that contain the title and most words."""
    for element in reversed(elements[1:]):
        element.parent.n_words += element.n_words
        element.parent.has_title |= element.has_title or element.tag == "main"
    for element in elements[1:]:
        is_wrapper = (
            element.has_title
            and element.tag != "header"
            and 2 * element.n_words > elements[0].n_words
        )
        element.is_furniture = element.parent.is_furniture or (
            element.is_furniture and not is_wrapper
        )


def _find_main_element(page: _Page) -> _Element:
    title_container = None
    for block in page.blocks:
        container = block.element
        if container.is_furniture:
            continue
        if (
            container.tag == "h1"
            and container.article
            and container.article.tag == "article"
        ):
            return container.article
        for _ in range(3):
            is_leaf_block = (
                not container.has_children and container is not container.article
            )
            if container.parent and (container.tag in PARAGRAPH_TAGS or is_leaf_block):
                container = container.parent
        container.prose += block.n_words * (1 - block.link_density)
        title_container = title_container or (
            container if block.element.tag == "h1" else None
        )
    best = max(
        page.elements,
        key=lambda element: element.prose
        * 3 ** (element.has_title + bool(element.article)),
    )
    # The highest-scoring element may be just one of several sections under the title.
    is_section = (
        title_container
        and best.parent is title_container
        and title_container.n_words < page.elements[0].n_words
    )
    return best.article or (title_container if is_section else best)
