"""Extract the main text from web pages by classifying their text blocks.

Unlike menus and teasers, main content tends to appear in runs of long blocks with few links (Kohlschuetter et al.,
"Boilerplate Detection using Shallow Text Features", 2010). A decision tree uses the word count and link density of each
block and its neighbours. It also uses structural features from the markup, since counts alone cannot distinguish a
short paragraph from an ad, or a long comment from the article.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    make_valid_utf8,
    rand,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from spokehouse.llm.corpus import map_texts
from spokehouse.llm.decision_tree import Split, fit_tree, predict
from spokehouse.llm.html_blocks import BLOCKS_TYPE, blocks_of_pages

MAX_TRAINING_BLOCKS = 50_000
MAX_DEPTH = 10
MIN_GAIN_BLOCKS = 8

_NEIGHBOUR_OFFSETS = {"previous": -1, "next": 1}
_SHALLOW_FEATURES = ("n_words", "link_density")


def extract_main_text(
    pages: DataFrame, classifier: Split | bool, *passthrough_cols: Column | str
) -> DataFrame:
    """Return `passthrough_cols` and a `text` column built from each page's `html` blocks classified as content.

    HTML entities are decoded, whitespace is collapsed, and blocks are joined with a space. Null pages, empty pages and
    pages without an article yield an empty string. Malformed HTML is parsed best-effort, and nothing is truncated.
    Rows are processed independently without a shuffle, so duplicates are preserved and empty input returns no rows.
    """
    blocks = col("blocks")
    content_blocks = F.filter(
        blocks,
        lambda _, index: predict(classifier, _build_block_features(blocks, index)),
    )
    parsed_pages = pages.select(
        struct(*passthrough_cols).alias("carried"),
        _parse_html_blocks("html").alias("blocks"),
    )
    return parsed_pages.select(
        "carried.*", array_join(content_blocks.text, " ").alias("text")
    )


def label_blocks(labelled_pages: DataFrame) -> DataFrame:
    """Return the features of each `html` block and an `is_content` label, true if its text occurs in `main_text`."""
    blocks = col("blocks")
    main_text = concat(lit(" "), coalesce("main_text", lit("")), lit(" "))

    def label_block(block: Column, index: Column) -> Column:
        features = (
            value.alias(name)
            for name, value in _build_block_features(blocks, index).items()
        )
        return struct(
            *features,
            main_text.contains(concat(lit(" "), block.text, lit(" "))).alias(
                "is_content"
            ),
        )

    parsed_pages = labelled_pages.select(
        "main_text", _parse_html_blocks("html").alias("blocks")
    )
    return parsed_pages.select(inline(transform(blocks, label_block)))


def train_block_classifier(
    labelled_blocks: DataFrame,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    max_depth: int = MAX_DEPTH,
    min_gain_blocks: int = MIN_GAIN_BLOCKS,
) -> Split | bool:
    """Fit a tree on up to `max_blocks` random rows from `label_blocks`. With no rows, the tree rejects every block."""
    sample = labelled_blocks.orderBy(rand(0)).limit(max_blocks).toArrow()
    features = {
        name: sample[name].to_numpy()
        for name in sample.column_names
        if name != "is_content"
    }
    return fit_tree(
        features, sample["is_content"].to_numpy(), max_depth, min_gain_blocks
    )


def _parse_html_blocks(html_col: str) -> Column:
    return map_texts(
        blocks_of_pages,
        from_arrow_type(BLOCKS_TYPE).simpleString(),
        make_valid_utf8(html_col),
    )


def _build_block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Build the numeric features of the block at `index`. Missing neighbours have zero word count and link density."""
    features = {
        field.name: get(blocks, index)[field.name]
        for field in BLOCKS_TYPE.value_type
        if field.name != "text"
    }
    for prefix, offset in _NEIGHBOUR_OFFSETS.items():
        features |= {
            f"{prefix}_{name}": zeroifnull(get(blocks, index + offset)[name])
            for name in _SHALLOW_FEATURES
        }
    return {name: value.cast("double") for name, value in features.items()}
