"""Heuristic signals for the role of each part of a page. Each is one block feature, not a decision on its own."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate

from featurekiln.llm.html_blocks import HEADINGS, Block, Element, Page

BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
CONTAINER_TAGS = frozenset(["article", "div", "section"])
POST_TAGS = CONTAINER_TAGS | {"li"}
TOP_HEADINGS = frozenset(["h1", "h2", "h3"])
# Tags, roles and item properties that mark an element as an article.
ARTICLE_MARKERS = frozenset(["article", "articleBody", "main"])
# Words in class names, ids and roles that indicate boilerplate. The ambiguous ones have other uses in longer names.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(ads?|adv|adverts?|advertis\w+|ad(box|slot|unit|sense)|adsby\w+|breadcrumbs?|comments?(list)?|complementary|"
    r"consent|contentinfo|cookies?(bar)?|copyright|crumbs|cta|(alert)?dialog|disqus|\w*footer|gdpr|login|masthead|"
    r"\w*menu|modal|(top|main|site|side|sub)?nav(bar|igation)?|newsletter|pager|pagination|popup|promo(tion)?|"
    r"recommend\w+|related|repl(y|ies)|sidebar|signup|sponsor\w*|subscri\w+|teasers?|toolbar|topbar|trending|"
    r"anzeigen?|kommentare?|werbung|commentaires?|publicite|comentarios?|publicidad)\b"
)
AMBIGUOUS_NAME_PATTERN = re.compile(
    r"\b(alert|banner|disclaimer|discussion|foot|legal|notices?|overlay|paywall|rail|respon(d|ses)|search|"
    r"shar(e|ing)|side|social|tags|widgets?)\b"
)
HEADER_NAME_PATTERN = re.compile(r"\b\w*header\b")
ARTICLE_NAME_PATTERN = re.compile(
    r"\b(article|body|content|entry|main|post|prose|story|text)\b"
)
LAYOUT_NAME_PATTERN = re.compile(
    r"\b(area|articles|bar|block|bottom|box|buttons|container|left|links|list|posts|reader|right|section|site|top|user|"
    r"wrap(per)?)\b"
)
# Modifier classes such as "has-sidebar" or "comments-open" describe the page rather than the element itself.
MODIFIER_NAME_PATTERN = re.compile(
    r"(?<![a-z])(has|with|no|tag|category)[-_]\S*|(?<!\S)\S*[-_](enabled|disabled|open|closed|free|on|off)\b"
)
# Headings that only appear in sections after an article. The ambiguous ones can also appear within it.
APPENDIX_HEADING_PATTERN = re.compile(
    r"\d+ (comments?|responses?|repl(y|ies)|thoughts|kommentare?|commentaires?|comentarios?)\b.*|.* \(\d+\)|"
    r"(reader|user)s?'? comments|leave a (reply|comment)|related (articles|posts|stories)|you m(ay|ight) also like|"
    r"most (read|popular)"
)
AMBIGUOUS_HEADING_PATTERN = re.compile(
    r"comments?|responses|replies|related|kommentare|commentaires|comentarios"
)
SECTION_SIGNAL_PATTERNS = {
    "appendix": APPENDIX_HEADING_PATTERN,
    "maybe_appendix": AMBIGUOUS_HEADING_PATTERN,
}
# Text that accompanies a user comment: author, timestamp and actions such as "reply".
COMMENT_BYLINE_PATTERN = re.compile(
    r"\b\d+ (sec|min|hour|day|week|month|year)\w* ago\b|^\w+( \w+)? (says|wrote|commented|replied):?$|"
    r"^(reply|report|upvote|permalink)\b|^(posted|comment) by\b"
)
SENTENCE_ENDS = tuple('.!?…。！？"”»')
LINE_CHARS, PARAGRAPH_CHARS = 40, 250
LABEL_DEPTH = 2
# Per-signal multipliers applied to a block's text length when searching for the densest container.
SIGNAL_DISCOUNTS = {
    "tagged": 0.01,
    "named": 0.01,
    "appendix": 0.01,
    "header": 0.05,
    "signed": 0.05,
    "post": 0.1,
    "hinted": 0.5,
}

ElementSignature = tuple[str, str]


def _has_other_words(words: str) -> bool:
    return bool(
        LAYOUT_NAME_PATTERN.sub(
            "", AMBIGUOUS_NAME_PATTERN.sub("", BOILERPLATE_NAME_PATTERN.sub("", words))
        ).strip()
    )


def get_name_words(element: Element) -> str:
    if not element.names:
        return ""
    kebab_case = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", element.names).lower()
    words = re.sub(r"[^a-z]+", " ", MODIFIER_NAME_PATTERN.sub("", kebab_case))
    # The id of a heading or section is often a slug of its title, so it can contain arbitrary words.
    may_be_title = not element.style and (
        element.tag in HEADINGS or element.tag == "section"
    )
    return "" if may_be_title and _has_other_words(words) else words


def _get_markup_signals(tag: str, words: str) -> frozenset[str]:
    is_ambiguous = bool(AMBIGUOUS_NAME_PATTERN.search(words))
    has_boilerplate_name = (
        bool(BOILERPLATE_NAME_PATTERN.search(words))
        or is_ambiguous
        and not _has_other_words(words)
    )
    signals = {
        "tagged": tag in BOILERPLATE_TAGS,
        "named": has_boilerplate_name,
        "hinted": is_ambiguous and not has_boilerplate_name,
        "header": tag == "header" or HEADER_NAME_PATTERN.search(words),
    }
    return frozenset(signal for signal, applies in signals.items() if applies)


def holds(element: Element, block_index: int) -> bool:
    return element.first <= block_index < element.end


def is_article(element: Element) -> bool:
    return element.tag in ARTICLE_MARKERS or not ARTICLE_MARKERS.isdisjoint(
        element.names.split()
    )


def is_prose_block(block: Block) -> bool:
    return (
        len(block.text) >= LINE_CHARS
        and block.link_share < 0.5
        and block.element.tag not in HEADINGS
    )


def _is_comment_byline(block: Block) -> bool:
    return len(block.text) < 2 * LINE_CHARS and bool(
        COMMENT_BYLINE_PATTERN.search(block.text.lower())
    )


def count_blocks(element: Element) -> int:
    return element.end - element.first


def _get_element_signature(element: Element) -> ElementSignature:
    """Return a key for grouping similar elements. Paragraphs, lists and headings all share the empty signature."""
    return (element.tag, element.style) if element.tag in CONTAINER_TAGS else ("", "")


class Layout:
    """Locates a page's ``core`` (the element with the most direct text) and ``article`` (the core plus its headline).

    ``signs`` holds the boilerplate signals of each block. ``zones`` holds the innermost element, or the heading,
    that triggered one of those signals.
    """

    def __init__(self, page: Page):
        self.page = page
        self.root, *self.inner = page.elements
        self.marked = self.within(is_article)
        self.places = self._places()
        self.signs, self.zones = self._signs()
        self._mark_appendices()
        self.opening = self._opening()
        self.core, self.usual_look = self._densest()
        self.headline = self._headline()
        self.article = self._article()

    def within(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements that match ``predicate`` and all their descendants."""
        matches = set()
        for element in self.inner:
            if element.parent in matches or predicate(element):
                matches.add(element)
        return matches

    def _signs(self) -> tuple[list[frozenset[str]], list[object]]:
        wrappers = self._wrappers()
        post_signals = self._posts()
        signals = {self.root: frozenset()}
        zones = {self.root: self.root}
        for element in self.inner:
            own_signals = _get_markup_signals(
                element.tag, get_name_words(element)
            ).union(post_signals.get(element, ()))
            is_zone = own_signals and element not in wrappers
            signals[element] = (
                signals[element.parent] | own_signals
                if is_zone
                else signals[element.parent]
            )
            zones[element] = element if is_zone else zones[element.parent]
        return tuple(
            [lookup[block.element] for block in self.page.blocks]
            for lookup in (signals, zones)
        )

    def _wrappers(self) -> set[Element]:
        """Return the elements that wrap the article, whose own boilerplate signals should be ignored.

        A wrapper encloses ``main``, most of the text together with an ``h1``, or the first ``article`` if that
        contains most of the text.
        """
        lengths = (
            len(block.text) * (1 - block.link_share) * (block.element.tag != "h1")
            for block in self.page.blocks
        )
        offsets = list(accumulate(lengths, initial=0))
        threshold = min(max(offsets[-1] / 2, PARAGRAPH_CHARS), offsets[-1] or math.inf)
        first_article = next(
            (element for element in self.inner if element.tag == "article"), None
        )
        wrappers, h1_ancestors = set(), set()
        for element in reversed(self.inner):
            if element.tag == "h1" or element in h1_ancestors:
                h1_ancestors.add(element.parent)
            has_most_text = offsets[element.end] - offsets[element.first] >= threshold
            is_titled = element in h1_ancestors and (
                has_most_text or element.tag == "article"
            )
            if is_titled or element in wrappers or element.tag == "main":
                wrappers |= {element, element.parent}
        if (
            not h1_ancestors
            and first_article
            and offsets[first_article.end] - offsets[first_article.first] >= threshold
        ):
            wrappers |= {
                element for element in self.inner if holds(element, first_article.first)
            } - {first_article}
        return wrappers

    def _labelled_boxes(self) -> Iterator[list[Element]]:
        """Yield groups of similar siblings that start with a short label, e.g. comments, dialogue or recipe steps."""
        blocks = self.page.blocks
        groups = defaultdict(list)
        heading_counts = list(
            accumulate(
                (block.element.tag in TOP_HEADINGS for block in blocks), initial=0
            )
        )
        for element in self.inner:
            if (
                element.tag in POST_TAGS
                and count_blocks(element) > 1
                and heading_counts[element.end] == heading_counts[element.first]
            ):
                label = blocks[element.first]
                is_own_label = label.element.depth - element.depth <= LABEL_DEPTH - (
                    label.element.tag in ("li", "td")
                )
                if (
                    is_own_label
                    and len(label.text) < LINE_CHARS
                    and not label.text.endswith(SENTENCE_ENDS)
                ):
                    groups[element.parent, element.tag, element.style].append(element)
        yield from groups.values()

    def _posts(self) -> dict[Element, list[str]]:
        """Flag labelled elements that have a byline, or whose labels are neither headings nor alternating speakers."""
        blocks = self.page.blocks
        signals = defaultdict(list)
        byline_counts = list(accumulate(map(_is_comment_byline, blocks), initial=0))
        for group in self._labelled_boxes():
            n_labels = len({blocks[element.first].text for element in group})
            is_interview = len(group) > 1
            is_interview &= all(
                blocks[element.end - 1].text.endswith("?") for element in group[::2]
            )
            for element in group:
                is_titled = any(
                    block.element.tag in HEADINGS
                    for block in blocks[element.first - 1 : element.first + 1]
                )
                if not (1 < n_labels <= len(group) / 2 or is_interview or is_titled):
                    signals[element].append("post")
                if byline_counts[element.end] > byline_counts[element.first]:
                    signals[element].append("signed")
        return signals

    def _mark_appendices(self) -> None:
        """Flag blocks from an appendix heading up to the next heading of equal or higher rank, or the container end."""
        signal, end, level, heading = None, 0, "", None
        for index, block in enumerate(self.page.blocks):
            tag = block.element.tag
            if index >= end or tag in HEADINGS and tag <= level:
                signal = None
            if not signal and len(block.text) < LINE_CHARS and block.link_share < 0.5:
                container, title = self.places[block.element][
                    0
                ], block.text.lower().rstrip(":")
                if (
                    tag in HEADINGS
                    and tag != "h1"
                    or index == container.first
                    and container.tag in CONTAINER_TAGS
                ):
                    signal = next(
                        (
                            name
                            for name, pattern in SECTION_SIGNAL_PATTERNS.items()
                            if pattern.fullmatch(title)
                        ),
                        None,
                    )
                    end = container.end
                    level = tag if tag in HEADINGS else "h2"
                    heading = block
            if signal:
                self.signs[index] |= {signal}
                self.zones[index] = heading

    def _places(self) -> dict[Element, tuple[Element, ElementSignature]]:
        """Map each element to its *container* and the signature of the container's child that encloses it.

        A container is the nearest ancestor, or the element itself, that has multiple blocks or is an article.
        """
        locations = {self.root: (self.root, _get_element_signature(self.root))}
        for element in self.inner:
            container, signature = locations[element.parent]
            if count_blocks(element) > 1 or is_article(element):
                locations[element] = element, _get_element_signature(self.root)
            else:
                locations[element] = container, (
                    _get_element_signature(element)
                    if element.parent is container
                    else signature
                )
        return locations

    def credit(self, block_index: int) -> float:
        return min(
            [
                1.0,
                *[
                    SIGNAL_DISCOUNTS.get(signal, 1.0)
                    for signal in self.signs[block_index]
                ],
            ]
        )

    def _may_lead(self, block_index: int) -> bool:
        return self.signs[block_index].isdisjoint(
            ["tagged", "named", "appendix", "post"]
        )

    def _is_title(self, block: Block) -> bool:
        return block.text in self.page.title and 2 * len(block.text) >= len(
            self.page.title
        )

    def _opening(self) -> Element | None:
        """Return the container of the leading heading, if it has multiple prose blocks and is not the root."""
        blocks = [
            block
            for index, block in enumerate(self.page.blocks)
            if self._may_lead(index)
        ]
        headings = [
            block
            for block in blocks
            if block.element.tag in ("h1", "h2") and block.link_share < 1
        ]
        candidates = (
            [block for block in headings if block.element in self.marked]
            or list(filter(self._is_title, headings))
            or [block for block in headings if block.element.tag == "h1"]
            or headings
        )
        paragraph_counts = Counter(
            self.places[block.element][0] for block in blocks if is_prose_block(block)
        )
        container = self.places[candidates[0].element][0] if candidates else self.root
        return (
            container if container.parent and paragraph_counts[container] > 1 else None
        )

    def _has_body_after(self, opening: Element) -> bool:
        containers = [
            element
            for element in self.inner
            if count_blocks(element) > 1 and self._may_lead(element.first)
        ]
        articles = list(filter(is_article, containers))
        # Multiple non-nested articles indicate comments or teasers rather than an article body.
        bodies = [
            element for element in articles[:1] if holds(element, articles[-1].first)
        ]
        bodies += [
            element
            for element in containers
            if ARTICLE_NAME_PATTERN.search(get_name_words(element))
        ]
        return any(element.first >= opening.end for element in bodies)

    def _densest(self) -> tuple[Element, ElementSignature]:
        """Return the container and child signature with the most non-link text. Text one level deeper is weighted 1/3.

        An opening with no explicit body after it is the main content and is boosted to outrank much longer comments.
        """
        main_content = (
            self.opening and not self._has_body_after(self.opening) and self.opening
        )
        scores, titled = Counter(), set()
        for index, block in enumerate(self.page.blocks):
            container, signature = self.places[block.element]
            weight = (
                (len(block.text) + LINE_CHARS)
                * (1 - block.link_share)
                * self.credit(index)
            )
            scores[container, signature] += weight
            if container.parent:
                scores[
                    self.places[container.parent][0], _get_element_signature(container)
                ] += (weight / 3)
            has_body = count_blocks(container) > 2 or is_article(container)
            if block.element.tag == "h1" and not self.signs[index] and has_body:
                titled.add(container)

        def get_boosted_score(location: tuple[Element, ElementSignature]) -> float:
            element, signature = location
            has_article_name = ARTICLE_NAME_PATTERN.search(get_name_words(element))
            boosts = [
                (element is main_content, 16),
                (element in self.marked, 8),
                (element in titled, 3),
                (has_article_name, 2),
                (not any(signature), 2),
            ]
            return scores[location] * math.prod(
                factor for applies, factor in boosts if applies
            )

        return max(scores, key=get_boosted_score, default=self.places[self.root])

    def _headline(self) -> int | None:
        """Return the block index of the heading matching the title, else the top heading nearest the core's start."""
        blocks = self.page.blocks[: self.core.end]
        candidates = []
        for index, block in enumerate(blocks):
            element = block.element
            if element.tag in HEADINGS and self._may_lead(index):
                is_title = self._is_title(block)
                in_article = element in self.marked or ARTICLE_NAME_PATTERN.search(
                    get_name_words(element.parent)
                )
                is_outranked = (
                    index < self.core.first - 1
                    and blocks[self.core.first].element.tag in HEADINGS
                )
                is_site_name = not in_article and (
                    "header" in self.signs[index]
                    or is_outranked
                    or block.link_share == 1
                )
                is_next_to_core = (
                    element.tag == "h2"
                    and 0 <= self.core.first - index <= 2
                    and block.link_share < 1
                )
                if (
                    is_next_to_core
                    or is_title
                    and block.link_share < 1
                    or element.tag == "h1"
                    and not is_site_name
                ):
                    distance = abs(index - self.core.first)
                    candidates.append(
                        (
                            not is_site_name,
                            is_title,
                            element.tag == "h1",
                            -distance,
                            index,
                        )
                    )
        return max(candidates)[-1] if candidates else None

    def _article(self) -> Element:
        """Return the core's enclosing ``article``, else its nearest ancestor with the headline (not the whole page)."""
        ancestors = [self.core]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        titled = [
            element
            for element in ancestors
            if self.headline is not None and holds(element, self.headline)
        ]
        candidates = [element for element in ancestors if element.tag == "article"]
        candidates += [
            element
            for element in titled
            if count_blocks(element) < count_blocks(self.root) or is_article(element)
        ]
        return candidates[0] if candidates else self.core

    def parts_of_core(self) -> set[Element]:
        """Return the elements in the core, in an opening directly before it, or in siblings with the same signature."""
        core = self.core
        if core is self.root:
            return set(self.page.elements)
        may_be_split = core.tag == "section" or core.tag == "div" and core.style
        matching_siblings = {
            element
            for element in self.inner
            if may_be_split
            and element.parent is core.parent
            and _get_element_signature(element) == _get_element_signature(core)
        }
        return self.within(
            lambda element: element is core
            or element in matching_siblings
            or element is self.opening
            and element.end == core.first
        )
