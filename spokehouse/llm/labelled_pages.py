"""Generate a small synthetic dataset of pages and their main text, as fallback training data for the block classifier.

The pages are template-based and vary in boilerplate, length and markup style: semantic tags, descriptive class names,
a plain wrapper around the article, or no wrapper at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from spokehouse.session import create_small_dataframe

MARKUP_STYLES = ("tags", "names", "bare", "flat")


def generate_synthetic_pages(
    spark: SparkSession,
    n_pages: int = 600,
    seed: int = 0,
    styles: Sequence[str] = MARKUP_STYLES,
) -> DataFrame:
    """Return a DataFrame of synthetic pages with columns `(html, main_text)`."""
    rng = Random(seed)
    pages = (
        _PageGenerator(rng, styles[index % len(styles)]).page()
        for index in range(n_pages)
    )
    return create_small_dataframe(spark, pages, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: Random, style: str):
        self._random, self._style = rng, style
        self._main_blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        before = [
            self._part("header", "header", f"<div>{self._filler(1, 8)}</div>"),
            self._part("nav", "menu", self._link_list(1, 2)),
            self._part(
                "div",
                "cookie-notice",
                f"<p>{self._filler(8, 40)} {self._link(1, 2)}</p>",
            ),
            self._part("div", "ad", self._filler(4, 25)),
        ]
        comments = "".join(
            f"<div>{self._link(1, 2)}<p>{self._filler(2, 60)}</p></div>"
            for _ in self._some(1, 4)
        )
        after = [
            self._part(
                "section", "comments", f"<h3>{self._filler(1, 3)}</h3>{comments}"
            ),
            self._part(
                "aside",
                "sidebar",
                f"<p>{self._filler(5, 40)}</p>{self._link_list(2, 9)}",
            ),
            self._part("form", "newsletter", f"<p>{self._filler(3, 15)}</p>"),
            self._part("footer", "footer", f"{self._filler(3, 25)} {self._link(1, 3)}"),
        ]
        boilerplate_rate = self._random.choice([0, 0.5, 0.7, 0.9])
        before, after = (
            "".join(part for part in parts if self._random.random() < boilerplate_rate)
            for parts in (before, after)
        )
        tag = "article" if self._style == "tags" else "div"
        article = (
            self._article()
            if self._style == "flat"
            else f"<{tag}>{self._article()}</{tag}>"
        )
        return f"<html><body>{before}{article}{after}</body></html>", " ".join(
            self._main_blocks
        )

    def _article(self) -> str:
        builder_weights = {
            lambda: f"<p>{self._story(15, 120)}</p>": 10,
            lambda: f"<p>{self._story(1, 14)}</p>": 5,
            lambda: f'<p>{self._story(4, 40)} <a href="/">{self._story(1, 5)}</a></p>': 3,
            lambda: f"<h2>{self._story(1, 8)}</h2>": 1,
            lambda: f"<div>{self._story(1, 80)}</div>": 1,
            lambda: f"<ul>{''.join(f'<li>{self._story(1, 12)}</li>' for _ in self._some(2, 4))}</ul>": 1,
            lambda: f'<div class="ad">{self._filler(3, 40)}</div>': 1,
            lambda: self._link_list(1, 8): 0.5,
        }
        title = f"<h1>{self._story(1, 14)}</h1>" if self._random.random() < 0.9 else ""
        builders = self._random.choices(
            list(builder_weights),
            list(builder_weights.values()),
            k=self._random.randint(1, 12),
        )
        return title + "".join(build() for build in builders)

    def _part(self, tag: str, class_name: str, content: str) -> str:
        """Wrap a boilerplate section, sometimes in a plain `div` since even well-structured pages omit some markup."""
        if self._random.random() < {"bare": 1, "flat": 0.6}.get(self._style, 0.2):
            return f"<div>{content}</div>"
        tag = tag if self._style == "tags" else "div"
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _story(self, min_words: int, max_words: int) -> str:
        self._main_blocks.append(
            " ".join("story" for _ in self._some(min_words, max_words))
        )
        return self._main_blocks[-1]

    def _filler(self, min_words: int, max_words: int) -> str:
        return " ".join("filler" for _ in self._some(min_words, max_words))

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._filler(min_words, max_words)}</a>'

    def _link_list(self, min_words: int, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self._link(min_words, max_words)}</li>' for _ in self._some(2, 6))}</ul>"

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))
