"""Main text extraction from web pages using minimum-cut labelling.

A linear classifier scores each block of a page with the log-odds of being content. These scores become the source and
sink capacities. Consecutive blocks and sibling blocks are connected by edges whose weight increases with proximity in
the DOM tree. The minimum cut is the labelling that best fits both the scores and the edges, so a short line inside an
article is labelled as content, while a long one among the menus is labelled as boilerplate.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    make_valid_utf8,
    posexplode,
    xxhash64,
)

from ledgerloom.llm.html_blocks import (
    Block,
    Element,
    with_ancestors,
    parse_blocks,
    count_non_link_chars,
    with_descendants,
)
from ledgerloom.llm.min_cut import source_side
from ledgerloom.llm.page_furniture import detect_boilerplate, is_marked_as_content
from ledgerloom.llm.positive_unlabelled import sigmoid
from ledgerloom.session import configure_session

_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|\bcookies?\b|privacy policy|terms of (use|service)|subscribe|sign (in|up)"
)

# Log-odds are quantised to integer multiples of this unit so that flow arithmetic is exact.
_UNIT = 0.01
_FIT_ITERATIONS = 500
_LABELLED_BLOCKS_TYPE = pa.list_(
    pa.struct(
        [("text", pa.string()), ("log_odds", pa.float64()), ("is_content", pa.bool_())]
    )
)


class BlockFeatures(NamedTuple):
    """The feature vector of a block. Also used to hold the classifier's weight for each feature."""

    constant: float
    in_furniture: float
    in_article: float
    outside_article: float
    in_densest_part: float
    link_share: float
    log_words: float
    ends_sentence: float
    is_title: float
    is_notice: float


# Hand-tuned defaults. Use `fit_block_weights` to refine them on labelled pages.
DEFAULT_WEIGHTS = BlockFeatures(
    constant=-3.0,
    in_furniture=-14.0,
    in_article=2.5,
    outside_article=-3.0,
    in_densest_part=3.0,
    link_share=-5.0,
    log_words=0.6,
    ends_sentence=0.5,
    is_title=2.0,
    is_notice=-2.0,
)


def label_blocks(
    html: Column, weights: BlockFeatures = DEFAULT_WEIGHTS, smoothness: float = 1.5
) -> Column:
    """Return a page's blocks in order, each with its `text`, classifier `log_odds` and min-cut `is_content` label.

    `smoothness` is the penalty, in log-odds, for labelling adjacent siblings differently. 0 disables smoothing.
    """

    @arrow_udf("array<struct<text: string, log_odds: double, is_content: boolean>>")
    def label(pages: pa.Array) -> pa.Array:
        return pa.array(
            [label_page(page.as_py() or "", weights, smoothness) for page in pages],
            _LABELLED_BLOCKS_TYPE,
        )

    return label(make_valid_utf8(html))


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = DEFAULT_WEIGHTS, smoothness: float = 1.5
) -> DataFrame:
    """Replace the `html` column with `text`, the content blocks joined by blank lines. Requires no shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Each row is processed independently, regardless of
    length. Other columns pass through, but an existing `text` column is overwritten.
    """
    configure_session(pages.sparkSession)
    content_blocks = F.filter(
        label_blocks(col("html"), weights, smoothness), lambda block: block.is_content
    )
    return pages.withColumn(
        "text", array_join(content_blocks.getField("text"), "\n\n")
    ).drop("html")


def fit_block_weights(
    labelled_pages: DataFrame, sample_blocks: int = 100_000
) -> BlockFeatures:
    """Fit the classifier by logistic regression on pages with `html` and ground-truth `text` columns.

    A block is labelled as content if it appears in the text. At most `sample_blocks` blocks are sampled by hash. The
    default weights are the prior: they are retained where the data has no signal, and returned for empty input.
    """

    @arrow_udf("array<array<double>>")
    def build_examples(pages: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_build_training_examples, pages.to_pylist(), texts.to_pylist()),
            pa.list_(pa.list_(pa.float64())),
        )

    configure_session(labelled_pages.sparkSession)
    examples = build_examples(make_valid_utf8("html"), make_valid_utf8("text"))
    blocks = labelled_pages.select(
        xxhash64("html").alias("page"), posexplode(examples).alias("place", "example")
    )
    sample = (
        blocks.orderBy(xxhash64("page", "place"))
        .limit(sample_blocks)
        .toArrow()["example"]
    )
    matrix = np.array(sample.to_pylist()).reshape(-1, len(DEFAULT_WEIGHTS) + 1)
    features = matrix[:, :-1]
    is_content = matrix[:, -1]
    weights = np.array(DEFAULT_WEIGHTS)
    # Scale the gradient by the inverse of an upper bound on the Hessian, so updates never overshoot.
    preconditioner = np.linalg.inv(features.T @ features / 4 + np.eye(len(weights)))
    for _ in range(_FIT_ITERATIONS):
        weights -= preconditioner @ (
            features.T @ (sigmoid(features @ weights) - is_content)
            + weights
            - DEFAULT_WEIGHTS
        )
    return BlockFeatures(*weights.tolist())


def label_page(
    html: str, weights: BlockFeatures, smoothness: float
) -> list[tuple[str, float, bool]]:
    blocks, elements = parse_blocks(html)
    log_odds = [
        math.fsum(map(mul, weights, features))
        for features in _extract_block_features(blocks, elements)
    ]
    edges = [
        (u, v, round(proximity * smoothness / _UNIT))
        for u, v, proximity in _neighbour_edges(blocks)
    ]
    is_content = source_side([round(score / _UNIT) for score in log_odds], edges)
    return list(
        zip((block.text for block in blocks), log_odds, is_content, strict=True)
    )


def _build_training_examples(html: str | None, text: str | None) -> list[list[float]]:
    """Return one example per block: its features followed by its content label."""
    (blocks, elements), content_texts = parse_blocks(html or ""), set(
        (text or "").split("\n\n")
    )
    block_features = zip(blocks, _extract_block_features(blocks, elements), strict=True)
    return [
        [*map(float, features), float(block.text in content_texts)]
        for block, features in block_features
    ]


def _extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> Iterator[BlockFeatures]:
    boilerplate_mask = detect_boilerplate(blocks, elements)
    prose_blocks = [
        block
        for block, is_boilerplate in zip(blocks, boilerplate_mask, strict=True)
        if not is_boilerplate
    ]
    char_counts = count_non_link_chars(prose_blocks, elements)
    content_elements = list(filter(is_marked_as_content, elements))
    article_elements = [
        element for element in content_elements if element.tag == "article"
    ]
    # Teasers are also marked up as articles, so require a title or a substantial share of the text.
    title_ancestors = with_ancestors(
        [block.element for block in prose_blocks if block.element.tag == "h1"]
    )
    articles = next(
        filter(
            None,
            (
                _filter_substantial_parts(
                    group, char_counts, title_ancestors, elements[0]
                )
                for group in (article_elements, content_elements)
            ),
        ),
        [],
    )
    in_article = with_descendants(articles, elements)
    candidates = (
        [block for block in prose_blocks if block.element in in_article]
        if articles
        else prose_blocks
    )
    densest_elements = with_descendants(_find_densest_elements(candidates), elements)
    for block, is_boilerplate in zip(blocks, boilerplate_mask, strict=True):
        yield BlockFeatures(
            constant=1,
            in_furniture=is_boilerplate,
            in_article=block.element in in_article,
            outside_article=bool(articles)
            and block.element not in in_article
            and block.element.tag != "h1",
            in_densest_part=block.element in densest_elements,
            link_share=block.link_share,
            log_words=math.log(block.text.count(" ") + 1),
            ends_sentence=block.text[-1] in ".!?。",
            is_title=block.element.tag == "h1",
            is_notice=len(block.text) < 300
            and bool(_BOILERPLATE_PATTERN.search(block.text.lower())),
        )


def _filter_substantial_parts(
    elements: list[Element],
    char_counts: Mapping,
    title_ancestors: set[Element],
    root: Element,
) -> list[Element]:
    total_chars = sum(char_counts[element] for element in elements)
    return [
        element
        for element in elements
        if char_counts[element]
        and (element in title_ancestors or 4 * total_chars >= char_counts[root])
    ]


def _find_densest_elements(blocks: list[Block]) -> list[Element]:
    """Return the element with the most paragraph text, plus siblings with the same tag and names, which continue it."""
    scores: Counter = Counter()
    block_counts = Counter(block.element for block in blocks)
    title_parents = {
        block.element.parent for block in blocks if block.element.tag == "h1"
    }
    for block in blocks:
        is_paragraph = block_counts[block.element] == 1 or block.element.tag == "p"
        parent = is_paragraph and block.element.parent or block.element
        scores[parent] += (
            len(block.text)
            * (1 - block.link_share)
            * (4 if parent in title_parents else 1)
        )
    best = max(scores, key=scores.get, default=None)
    return [
        element
        for element in scores
        if (element.parent, element.tag, element.names)
        == (best.parent, best.tag, best.names)
    ]


def _neighbour_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield proximity-weighted edges for consecutive blocks and non-adjacent siblings with the same tag and names."""
    last_index_by_key: dict[tuple, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, 2 / max(
                _tree_distance(blocks[index - 1].element, block.element), 2
            )
        sibling_key = block.element.parent, block.element.tag, block.element.names
        if last_index_by_key.get(sibling_key, index) < index - 1:
            yield last_index_by_key[sibling_key], index, 0.5
        last_index_by_key[sibling_key] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        distance += 1
    return distance
