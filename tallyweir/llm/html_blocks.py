"""Split a web page into a flat list of text blocks with word, link and context features.

This module only computes features. It does not filter blocks, even those marked up as adverts.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate, groupby
from html.parser import HTMLParser
from typing import NamedTuple


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by role. Unlisted tags are treated as inline and continue the current block.
_BLOCK_TAGS = _word_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul"""
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _word_set(
    """title script style noscript template svg iframe object canvas select textarea button audio
    video"""
)
_CONTAINER_TAGS = _word_set(
    "article aside body center div footer form header ins li main nav section td"
)
_BOILERPLATE_TAGS = _word_set("nav aside footer menu dialog")
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
# Tags implicitly closed by the next tag of the same name, unless a listed tag is open in between.
_IMPLICIT_CLOSE_SCOPES = {
    "li": ("ul", "ol", "menu"),
    "a": (),
    "td": ("table",),
    "tr": ("table",),
}

# Keywords in a class, id or role attribute that often indicate boilerplate.
_BOILERPLATE_KEYWORDS = _word_set(
    """ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer foot
    contentinfo copyright legal sidebar side aside rail complementary widget related recommended
    popular trending teaser comment comments reply replies discussion respond cookie cookies consent
    gdpr notice alert popup modal newsletter subscribe signup login search share sharing social
    tags header"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NO_HEADING = 7


class Block(NamedTuple):
    """The text between two block-level tags. ``link_density`` is the fraction of it inside links.

    A block's *siblings* are all blocks in its container, including itself; an element around a
    single block counts as a wrapper, not a container. Its *run* is the consecutive non-menu
    siblings around it that share its wrapping (wrapper depth and boilerplate markup). The *main
    run* is the page's highest-scoring run, and the *main group* is that run's siblings. Word counts
    other than ``words`` exclude link text.
    """

    text: str
    words: int
    link_density: float
    # Word count of the siblings with the same wrapping, and the ratio of the smaller to the larger
    # of that count and the main group's.
    sibling_words: int
    sibling_share: float
    sibling_link_density: float
    # Size of the block's run; zero for menus.
    stretch_words: int
    stretch_blocks: int
    # The siblings' words per block relative to the main group's, and the fraction of their words
    # that share this block's wrapping.
    sibling_length_ratio: float
    wrapped_alike: float
    # Heading level of the block, and the top heading level among its siblings; 7 means no heading.
    heading: int
    sibling_heading: int
    # Distance from the main run in words and in menus; the word distance is negative before it.
    words_between: int
    menus_between: int
    # Number of containers exited and entered on the DOM path from the main group to the block.
    levels_up: int
    levels_down: int
    # Number of boilerplate signals on that path (0-3): entering a boilerplate tag, entering an
    # element with a boilerplate keyword that the main group lacks, and exiting an article element.
    doubts: int


@dataclass(eq=False, slots=True)
class _Element:
    """A DOM element with its own and inherited properties, block count and sibling group.

    ``furniture`` is the nearest enclosing boilerplate element, which may be this one, and ``hints``
    holds the boilerplate keywords of this element and its ancestors.
    """

    tag: str = ""
    parent: "_Element | None" = None
    unseen: bool = False
    link: bool = False
    heading: int = _NO_HEADING
    furniture: "_Element | None" = None
    hints: frozenset[str] = frozenset()
    article: "_Element | None" = None
    blocks: int = 0
    siblings: "_Siblings | None" = None
    wrappings: int = 0
    levels: tuple[int, int] | None = None

    @property
    def wrapping(self) -> tuple:
        return self.wrappings, self.hints, self.furniture


@dataclass(eq=False, slots=True)
class _Siblings:
    container: _Element
    blocks: int = 0
    words: int = 0
    linked_words: int = 0
    heading: int = _NO_HEADING
    words_by_wrapping: Counter = field(default_factory=Counter)


class _RawBlock(NamedTuple):
    text: str
    link_density: float
    unlinked_words: int
    linked_words: int
    is_menu: bool
    place: _Element


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    if not (raw_blocks := parser.blocks):
        return []
    _aggregate_sibling_stats(parser.elements, raw_blocks)
    words_before = list(
        accumulate((raw_block.unlinked_words for raw_block in raw_blocks), initial=0)
    )
    menus_before = list(
        accumulate((raw_block.is_menu for raw_block in raw_blocks), initial=0)
    )

    def run_key(idx: int) -> tuple:
        return (
            raw_blocks[idx].place.siblings,
            raw_blocks[idx].place.wrapping,
            raw_blocks[idx].is_menu,
        )

    def count_words(run: list[int]) -> int:
        return words_before[run[-1] + 1] - words_before[run[0]]

    runs = [list(run) for _, run in groupby(range(len(raw_blocks)), run_key)]
    main_run = max(
        runs, key=lambda run: _content_score(raw_blocks, run[0], count_words(run))
    )
    main_element = raw_blocks[main_run[0]].place
    ancestors = _compute_tree_distances(parser.elements, main_element)
    main_group = main_element.siblings
    main_words = main_group.words_by_wrapping[main_element.wrapping]

    def offset_from_main_run(prefix_sums: list[int], idx: int) -> int:
        return min(prefix_sums[idx] - prefix_sums[main_run[0]], 0) + max(
            prefix_sums[idx + 1] - prefix_sums[main_run[-1] + 1], 0
        )

    def build_block(idx: int, run: list[int]) -> Block:
        raw_block = raw_blocks[idx]
        element = raw_blocks[idx].place
        siblings = raw_blocks[idx].place.siblings
        sibling_words = siblings.words_by_wrapping[element.wrapping]
        return Block(
            raw_block.text,
            raw_block.unlinked_words + raw_block.linked_words,
            raw_block.link_density,
            sibling_words,
            (1 + min(sibling_words, main_words)) / (1 + max(sibling_words, main_words)),
            siblings.linked_words / (siblings.words + siblings.linked_words),
            0 if raw_block.is_menu else count_words(run),
            0 if raw_block.is_menu else len(run),
            siblings.words
            * main_group.blocks
            / (max(main_group.words, 1) * siblings.blocks),
            sibling_words / max(siblings.words, 1),
            element.heading,
            siblings.heading,
            offset_from_main_run(words_before, idx),
            abs(offset_from_main_run(menus_before, idx)),
            *element.levels,
            (element.furniture not in ancestors)
            + (not element.hints <= main_element.hints)
            + (main_element.article not in (None, element.article)),
        )

    return [build_block(idx, run) for run in runs for idx in run]


def _content_score(
    raw_blocks: list[_RawBlock], start_idx: int, word_count: int
) -> float:
    """Score a run by word count, boosted after a headline or in an article, reduced in boilerplate.

    An ``h1`` adds a fixed word bonus so that even a very short article outscores a notice.
    """
    leading_blocks = [
        block
        for block in raw_blocks[max(start_idx - 1, 0) : start_idx + 1]
        if not block.is_menu
    ]
    level = min((block.place.heading for block in leading_blocks), default=0)
    element = raw_blocks[start_idx].place
    score = (
        (word_count + 10 * (level == 1))
        * {1: 8, 2: 2}.get(level, 1)
        * (not raw_blocks[start_idx].is_menu)
    )
    penalty = 8 if element.furniture else 4 if element.hints else 1
    return score * (2 if element.article else 1) / penalty


def _aggregate_sibling_stats(
    elements: list[_Element], raw_blocks: list[_RawBlock]
) -> None:
    for block in raw_blocks:
        block.place.blocks += 1
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
    for element in elements:
        is_container = element.tag in _CONTAINER_TAGS
        is_root_or_article = not element.parent or element is element.article
        if is_root_or_article or (is_container and element.blocks > 1):
            element.siblings = _Siblings(element)
        else:
            element.siblings = element.parent.siblings
            is_wrapper = is_container and element.tag not in _IMPLICIT_CLOSE_SCOPES
            element.wrappings = element.parent.wrappings + is_wrapper
    for block in raw_blocks:
        siblings = block.place.siblings
        siblings.blocks += 1
        siblings.words += block.unlinked_words
        siblings.linked_words += block.linked_words
        siblings.heading = min(siblings.heading, block.place.heading)
        siblings.words_by_wrapping[block.place.wrapping] += block.unlinked_words


def _compute_tree_distances(
    elements: list[_Element], origin: _Element
) -> set[_Element | None]:
    """Set each element's ``levels`` to its ``(up, down)`` container distance from ``origin``.

    Returns a set of ``origin``, its ancestors and None.
    """
    ancestors, element, levels_up = {None}, origin, 0
    while element:
        ancestors.add(element)
        element.levels = levels_up, 0
        element, levels_up = element.parent, levels_up + (
            element.siblings.container is element
        )
    for element in elements:
        if element.levels is None:
            levels_up, levels_down = element.parent.levels
            element.levels = levels_up, levels_down + (
                element.siblings.container is element
            )
    return ancestors


class _BlockParser(HTMLParser):
    """Collects a page's text blocks and its elements, both in document order."""

    def __init__(self):
        super().__init__()
        self._top = _Element()
        self.blocks: list[_RawBlock] = []
        self.elements = [self._top]
        self._open = Counter()
        self._parts: list[str] = []
        self._place = self._top
        self._longest = 0
        self._linked = 0
        self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close("p")
        if tag in _IMPLICIT_CLOSE_SCOPES:
            self._close(tag, barriers=_IMPLICIT_CLOSE_SCOPES[tag])
        if tag not in _VOID_TAGS:
            self._top = self._opened(tag, dict(attrs))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._top.unseen:
            return
        self._parts.append(data)
        # Assign the block to the element that contains its longest text node.
        if len(data) > self._longest and not data.isspace():
            self._place, self._longest = self._top, len(data)
        if self._top.link:
            self._linked += sum(map(len, data.split()))
            self._links += 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Parse "<![" as a comment, as browsers do; the base method fails on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            link_density = self._linked / sum(map(len, words))
            linked_words = round(len(words) * link_density)
            # A menu is almost all link text, or several links with little but separators between.
            unlinked_words = len(words) - linked_words
            is_menu = link_density > 0.8 or (
                self._links > 1 and unlinked_words <= self._links + 1
            )
            text = " ".join(words)
            self.blocks.append(
                _RawBlock(
                    text,
                    link_density,
                    unlinked_words,
                    linked_words,
                    is_menu,
                    self._place,
                )
            )
        self._parts, self._longest, self._linked, self._links = [], 0, 0, 0

    def _opened(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._top
        element = _Element(
            tag,
            parent,
            parent.unseen or tag in _INVISIBLE_TAGS or _is_hidden(attributes),
            parent.link or (tag == "a" and "href" in attributes),
            int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
            parent.furniture,
            parent.hints,
            parent.article,
        )
        # A nested article is a comment or a related-article teaser, so treat it as boilerplate.
        if tag in _BOILERPLATE_TAGS or (tag == "article" and parent.article):
            element.furniture = element
        elif tag == "article":
            element.article = element
        if attributes:
            element.hints |= _extract_hint_words(attributes) & _BOILERPLATE_KEYWORDS
        if tag == "form" or (tag == "header" and not parent.article):
            element.hints |= {tag}
        self.elements.append(element)
        return element

    def _close(self, tag: str, barriers: tuple[str, ...] = ()) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if not self._open[tag]:
            return
        unclosed_tags, element = [], self._top
        while element.tag != tag:
            if element.tag in barriers or (
                element.tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS
            ):
                return
            unclosed_tags.append(element.tag)
            element = element.parent
        self._open.subtract([tag, *unclosed_tags])
        self._top = element.parent


def _extract_hint_words(attributes: dict[str, str | None]) -> set[str]:
    attr_values = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return {token.lower() for token in _NAME_PART.findall(attr_values)}


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
