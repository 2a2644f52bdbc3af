"""Lenient HTML parser that splits a web page into text blocks within a tree of block-level elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by layout behaviour.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
CLOSED_BY = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
CLOSED_BY_ANY_BLOCK = HEADINGS | {"p"}
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Custom elements and inline ads that are treated as block-level elements, like a div.
CUSTOM_BLOCK_PATTERN = re.compile(
    r"\b(ads?|banner|comments?|consent|cookies?|footer|header|menu|nav(bar)?|sidebar)\b"
)
INLINE_AD_PATTERN = re.compile(
    r"\b(ads?|adsby\w+|adverts?|advertis\w+|sponsored)\b", re.IGNORECASE
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches overlong numeric character references so they can be truncated. Eight digits already exceed the Unicode
# range, and Python raises an error when parsing an integer with thousands of digits.
LONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning ``page.blocks[first:end]``. ``names`` concatenates its naming attributes."""

    tag: str
    style: str
    names: str
    parent: Element | None
    depth: int
    first: int
    end: int = 0


class Block(NamedTuple):
    """A span of text between block-level tags. ``steps`` is its tree distance from the previous block."""

    text: str
    element: Element
    link_share: float
    steps: int


class Page(NamedTuple):
    """A parsed page, with its elements in document order (root first) and its blocks in reading order."""

    title: str
    elements: list[Element]
    blocks: list[Block]


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.element = Element("body", "", "", None, 0, 0)
        self.elements = [self.element]
        self.blocks = []
        self.title = []
        self._open: list[tuple[str, bool, bool]] = []
        self._n_open: Counter[str] = Counter()
        self._n_hiding = self._link_chars = self._last_depth = self._least_depth = 0
        self._parts: list[str] = []

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is not needed."""
        return end

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. Older versions of the base class may raise an error."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attr_map = dict(attrs)
        is_hidden = tag in NON_TEXT_TAGS
        if attr_map and tag not in ("html", "body"):
            is_hidden |= "hidden" in attr_map or bool(
                HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or "")
            )
        n_elements = len(self.elements)
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                self.element.tag in CLOSED_BY.get(tag, CLOSED_BY_ANY_BLOCK)
                and not self._is_in_textless()
            ):
                self.handle_endtag(self.element.tag)
            self._start_element(tag, attr_map)
        elif (
            "-" in tag
            and CUSTOM_BLOCK_PATTERN.search(tag)
            or INLINE_AD_PATTERN.search(attr_map.get("class") or "")
        ):
            self._end_block()
            self._start_element("div", attr_map, tag)
        elif tag == "a" and "href" not in attr_map:
            return
        self._open.append((tag, is_hidden, len(self.elements) > n_elements))
        self._n_open[tag] += 1
        self._n_hiding += is_hidden

    def _start_element(
        self, tag: str, attr_map: dict[str, str | None], source_tag: str = ""
    ) -> None:
        # Only use one-word aria-labels, which identify the element's role. Longer ones may be free-text titles.
        label = attr_map.get("aria-label") or ""
        names = " ".join(
            filter(
                None,
                [
                    source_tag,
                    *map(attr_map.get, NAMING_ATTRIBUTES),
                    label.isalpha() and label,
                ],
            )
        )
        parent = self.element
        self.element = Element(
            tag,
            attr_map.get("class") or "",
            names,
            parent,
            parent.depth + 1,
            len(self.blocks),
        )
        self.elements.append(self.element)

    def _is_in_textless(self) -> bool:
        return bool(self._n_hiding) and any(self._n_open[tag] for tag in NON_TEXT_TAGS)

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost matching element and its open descendants. An unmatched end tag closes nothing."""
        if tag in BLOCK_TAGS or tag == "br":
            self.handle_data(" ")
        if self._n_open[tag]:
            while self._close_innermost() != tag:
                pass

    def _close_innermost(self) -> str:
        tag, is_hidden, is_block_element = self._open.pop()
        self._n_open[tag] -= 1
        self._n_hiding -= is_hidden
        if is_block_element:
            self._end_block()
            self.element.end, self.element = len(self.blocks), self.element.parent
            self._least_depth = min(self._least_depth, self.element.depth)
        return tag

    def handle_data(self, data: str) -> None:
        if not self._n_hiding:
            self._parts.append(data)
            if self._n_open["a"]:
                self._link_chars += len(" ".join(data.split()))
        elif self._open[-1][0] == "title":
            self.title += data.split()

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            tree_distance = (
                self._last_depth + self.element.depth - 2 * self._least_depth
            )
            self.blocks.append(
                Block(
                    text,
                    self.element,
                    min(self._link_chars / len(text), 1.0),
                    tree_distance,
                )
            )
            self._last_depth = self._least_depth = self.element.depth
        self._parts, self._link_chars = [], 0

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()
        self._end_block()
        self.element.end = len(self.blocks)


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``, decoding character references and collapsing whitespace.

    Text in scripts, form controls and hidden elements is skipped.
    """
    parser = _PageParser()
    parser.feed(LONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    return Page(" ".join(parser.title), parser.elements, parser.blocks)
