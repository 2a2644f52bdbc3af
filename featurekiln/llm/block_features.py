"""Features for classifying page blocks as article content or boilerplate, and for the edges between related blocks."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

from featurekiln.llm.html_blocks import HEADINGS, Block, Page
from featurekiln.llm.page_layout import (
    ARTICLE_NAME_PATTERN,
    LINE_CHARS,
    PARAGRAPH_CHARS,
    SENTENCE_ENDS,
    Layout,
    holds,
    is_prose_block,
    count_blocks,
)

PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary td th".split()
)
# Common prefixes of boilerplate notices, and phrases that indicate a copyright statement.
NOTICE_PREFIX_PATTERN = re.compile(
    r"(we|(this|our) (web)?site) uses? cookies|by (continuing|using this)|(subscribe|sign up) (to|for|now)\b|"
    r"(advertisement|sponsored( content)?)\s*($|[:|–-])|"
    r"(share (this|on)|follow us|read (more|also)|skip to|back to top)\b"
)
COPYRIGHT_PHRASES = ("©", "copyright", "all rights reserved")


class BlockFeatures(NamedTuple):
    """A block's text features, layout features and boilerplate signals. All except ``length`` are in [0, 1]."""

    constant: float
    length: float
    link_share: float
    ends_sentence: float
    is_prose: float
    is_linked_item: float
    opens_as_notice: float
    claims_rights: float
    is_inset: float
    is_headline: float
    in_core: float
    in_article: float
    is_declared: float
    is_on_bare_page: float
    is_before_headline: float
    is_enclosed: float
    in_own_header: float
    is_only_body: float
    tagged: float
    named: float
    hinted: float
    header: float
    post: float
    signed: float
    appendix: float
    maybe_appendix: float


BOILERPLATE_SIGNALS = BlockFeatures._fields[BlockFeatures._fields.index("tagged") :]


class EdgeFeatures(NamedTuple):
    """Features of a pair of blocks in the same zone: adjacency, DOM proximity, and whether they are siblings."""

    adjacent: float
    closeness: float
    siblings: float


class PageFeatures(NamedTuple):
    features: list[BlockFeatures]
    ties: list[tuple[int, int, EdgeFeatures]]


def _build_edges(
    layout: Layout, zones: list[object]
) -> Iterator[tuple[int, int, EdgeFeatures]]:
    """Yield edges to each block's predecessor and previous sibling in its zone. Each DOM step halves closeness."""
    last_child = {}
    for index, (block, zone) in enumerate(zip(layout.page.blocks, zones)):
        if index and zone == zones[index - 1]:
            # Unwrapped text directly inside a container counts as a child of that container.
            n_unwrapped = sum(
                count_blocks(node.element) > 1
                for node in layout.page.blocks[index - 1 : index + 1]
            )
            yield index - 1, index, EdgeFeatures(
                1, 0.5 ** max(block.steps + n_unwrapped - 2, 0), 0
            )
        sibling_key = layout.places[block.element][0], zone
        if last_child.get(sibling_key, index) < index - 1:
            yield last_child[sibling_key], index, EdgeFeatures(0, 0, 1)
        last_child[sibling_key] = index


def extract_page_features(page: Page) -> PageFeatures:
    layout = Layout(page)
    core = layout.parts_of_core()
    headline = -1 if layout.headline is None else layout.headline
    has_distinct_core = layout.core in layout.marked or count_blocks(layout.core) < len(
        page.blocks
    )
    in_article = [
        block.element in core or holds(layout.article, index)
        for index, block in enumerate(page.blocks)
    ]
    prose_indices = [
        index
        for index, block in enumerate(page.blocks)
        if index > headline and is_prose_block(block)
    ]
    content_indices = [
        index
        for index in prose_indices
        if in_article[index] and not layout.signs[index]
    ]
    body_indices = (
        i
        for i in prose_indices
        if layout.signs[i].isdisjoint(["header", "tagged", "appendix"])
    )
    first_body = next(
        (layout.places[page.blocks[index].element][0] for index in body_indices), None
    )
    is_bare_page = (
        all(in_article)
        and not any(layout.signs)
        and not any(block.link_share for block in page.blocks)
    )
    only_body = first_body if headline >= 0 and not content_indices else None

    def extract_block_features(index: int, block: Block) -> BlockFeatures:
        text, element, signals = block.text.lower(), block.element, layout.signs[index]
        _, style = layout.places[element][1]
        has_body_style = style in ("", layout.usual_look[1]) or bool(
            ARTICLE_NAME_PATTERN.search(style)
        )
        in_own_header = (
            "header" in signals
            and headline >= 0
            and layout.zones[index] is layout.zones[headline]
        )
        is_enclosed = (
            bool(content_indices)
            and in_article[index]
            and headline < index < content_indices[-1]
        )
        # User comments only appear after the article body, and the article's own header is not the site header.
        in_body = is_enclosed or in_article[index] and not content_indices
        signals = signals.difference(
            ["post", "maybe_appendix"] if in_body else [],
            ["header"] if in_own_header else [],
        )
        brevity = min(PARAGRAPH_CHARS / len(text), 1)
        in_distinct_article = has_distinct_core and in_article[index]
        return BlockFeatures(
            constant=1,
            length=min(math.log1p(len(text) / LINE_CHARS), 3),
            link_share=block.link_share,
            ends_sentence=text.endswith(SENTENCE_ENDS),
            is_prose=element.tag in PROSE_TAGS,
            is_linked_item=element.tag == "li" and block.link_share > 0.8,
            opens_as_notice=brevity * bool(NOTICE_PREFIX_PATTERN.match(text)),
            claims_rights=brevity
            * (
                not in_distinct_article
                and any(phrase in text for phrase in COPYRIGHT_PHRASES)
            ),
            is_inset=not (
                has_body_style
                or index == headline
                or element.tag in PROSE_TAGS
                and has_distinct_core
            ),
            is_headline=index == headline,
            in_core=element in core,
            in_article=in_article[index],
            is_declared=in_article[index] and element in layout.marked and not signals,
            is_on_bare_page=is_bare_page,
            is_before_headline=index < headline,
            is_enclosed=is_enclosed,
            in_own_header=in_own_header,
            is_only_body=bool(signals and only_body)
            and only_body.first > headline
            and holds(only_body, index),
            **{signal: signal in signals for signal in BOILERPLATE_SIGNALS},
        )

    features = [
        extract_block_features(index, block) for index, block in enumerate(page.blocks)
    ]
    group_keys = [
        (
            block.in_article,
            block.is_inset,
            block.opens_as_notice > 0,
            block.is_linked_item,
        )
        for block in features
    ]
    return PageFeatures(
        features,
        list(_build_edges(layout, list(zip(map(id, layout.zones), group_keys)))),
    )
