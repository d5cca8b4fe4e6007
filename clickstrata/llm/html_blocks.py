"""Split an HTML page into leaf blocks: the runs of text between block-level tags, each with its tag path."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tag names and class, id and role keywords that identify main content and boilerplate.
MAIN_NAMES = ("article", "main")
BOILERPLATE_NAMES = tuple(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs button comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer form header hidden login masthead menu
    modal nav navbar navigation newsletter noscript notice pager pagination popup promo recommended related replies
    reply select share side sidebar signup social sponsor sponsored subscribe svg template toolbar widget""".split()
)
# The other block-level tags.
LAYOUT_TAGS = tuple(
    """address blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head
    hgroup hr html legend li ol option p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = "iframe script style textarea title".split()
# Maps an open element to the start tags that implicitly close it. <p> is handled separately: any layout tag closes it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "head": {"body"},
}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# A tag path is a set of names stored as a bitmask. Listed names get a dedicated bit; others hash to the remaining bits.
NAMED_SLOTS = {
    name: slot
    for slot, name in enumerate((*MAIN_NAMES, *BOILERPLATE_NAMES, *LAYOUT_TAGS))
}
PATH_SLOTS = 160

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|<!--(?:-?>|.*?-->|.*)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _SKIPPED_TAGS
}
# Splits names such as mainMenu or side-bar into words, skipping state classes such as has-sidebar.
_NAME_WORD = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)")


def path_bits(*names: str) -> int:
    """Return the tag path bitmask for the given names."""
    num_shared_slots = PATH_SLOTS - len(NAMED_SLOTS)
    slots = {
        NAMED_SLOTS.get(
            name, len(NAMED_SLOTS) + crc32(name.encode()) % num_shared_slots
        )
        for name in names
    }
    return sum(1 << slot for slot in slots)


ARTICLE, MAIN, HEADER, FURNITURE = *map(
    path_bits, ("article", "main", "header")
), path_bits(*BOILERPLATE_NAMES)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element.

    `story` is the 1-based index of the nearest enclosing article or main element. `chars` counts the non-link
    characters in this element's blocks and those of its direct children.
    """

    tag: str
    path: int
    parent: Element | None
    story: int = 0
    chars: int = 0


class Block(NamedTuple):
    """A whitespace-normalized run of text, with its enclosing element and the number of characters inside links."""

    text: str
    element: Element
    linked_chars: int


@lru_cache(4096)
def _element_name_bits(tag: str, attributes: str) -> int:
    names = [tag]
    for name, value in _ATTRIBUTE.findall(attributes):
        if (
            (name := name.lower()) in ("class", "role")
            or name == "id"
            and tag not in HEADINGS
        ):
            names += [word.lower() for word in _NAME_WORD.findall(value) if word]
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            names.append("hidden")
    return path_bits(*names) & ~(FURNITURE if tag in ("html", "body") else 0)


class _PageParser:
    """Parser state for one page. Tracks only block-level elements and inline elements marked as boilerplate."""

    def __init__(self, main_article_index: int | None) -> None:
        self.blocks: list[Block] = []
        self.in_link = False
        self._main_story = main_article_index
        self._stories = 0
        self._element = Element("", 0, Element("", 0, None))
        self._open: dict[str, int] = defaultdict(int)
        self._texts: list[str] = []
        self._linked_chars = 0

    def add_text(self, raw_text: str) -> None:
        self._texts.append(
            text := _unescape_html(raw_text) if "&" in raw_text else raw_text
        )
        self._linked_chars += len(text) * self.in_link

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(
                block := Block(text, self._element, min(self._linked_chars, len(text)))
            )
            if not self._element.path & FURNITURE:
                self._element.chars += len(text) - block.linked_chars
                self._element.parent.chars += len(text) - block.linked_chars
        self._texts, self._linked_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        name_bits = _element_name_bits(tag, attributes)
        is_block = tag in NAMED_SLOTS
        if tag in _VOID_TAGS or attributes.endswith("/") and tag not in LAYOUT_TAGS:
            self._texts.append(" " if tag in ("br", "hr") else "")
        elif is_block or name_bits & FURNITURE or self._open[tag]:
            self.end_block()
            while (
                tag in _IMPLICITLY_CLOSED_BY.get(self._element.tag, ())
                or self._element.tag == "p"
                and tag in LAYOUT_TAGS
            ):
                self._leave()
            parent_path = self._element.path
            # <main> never inherits boilerplate bits, and a heading in an article's own header is not boilerplate.
            parent_path &= ~(
                FURNITURE
                if tag == "main"
                else HEADER if tag in HEADINGS and parent_path & ARTICLE else 0
            )
            self._element = Element(
                tag, parent_path | name_bits, self._element, self._element.story
            )
            if tag in MAIN_NAMES:
                self._element.story = self._stories = self._stories + 1
                if self._stories == self._main_story:
                    self._element.path &= ~FURNITURE
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if self._open[tag] or tag == "p":
            self.end_block()
        while self._open[tag] and self._leave() != tag:
            pass

    def _leave(self) -> str:
        closed_element, self._element = self._element, self._element.parent
        self._open[closed_element.tag] -= 1
        return closed_element.tag


def _unescape_html(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except ValueError:
        # Numeric character references with thousands of digits exceed Python's integer conversion limit.
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", raw_text))


def _parse_page(html: str, main_article_index: int | None = None) -> list[Block]:
    parser = _PageParser(main_article_index)
    offset = 0
    while markup := _MARKUP.search(html, offset):
        if markup.start() > offset:
            parser.add_text(html[offset : markup.start()])
        offset, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
        if (tag := tag.lower()) == "a":
            parser.in_link = not is_end_tag
        if is_end_tag:
            parser.close(tag)
        elif tag in _SKIPPED_TAG_END_PATTERNS:
            offset = (
                offset
                if attributes.endswith("/")
                else _SKIPPED_TAG_END_PATTERNS[tag].search(html, offset).end()
            )
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[offset:])
    parser.end_block()
    return parser.blocks


def _find_misclassified_article(blocks: list[Block]) -> int | None:
    """Return the index of the longest article with an <h1> if every article body is marked as boilerplate.

    Return None otherwise, or if no such article is longer than the page's non-boilerplate text.
    """
    body_paths = (
        block.element.path for block in blocks if block.element.tag not in HEADINGS
    )
    if any(path & (ARTICLE | MAIN) and not path & FURNITURE for path in body_paths):
        return None
    article_chars = Counter()
    content_chars = sum(
        len(block.text) for block in blocks if not block.element.path & FURNITURE
    )
    for block in blocks:
        article_chars[block.element.story] += len(block.text)
    titled_articles = (
        block.element.story for block in blocks if block.element.tag == "h1"
    )
    return max(
        (
            index
            for index in titled_articles
            if index and article_chars[index] > content_chars
        ),
        key=article_chars.get,
        default=None,
    )


def leaf_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order. Runs in time linear in the page length.

    Character references are decoded. Comments, scripts, styles and the title are skipped. Unclosed elements end with
    their parent, and unmatched end tags are ignored. If the main article is marked as boilerplate, for example because
    a form wraps the whole page, the boilerplate bits are cleared from that article's tag paths.
    """
    blocks = _parse_page(html)
    return (
        _parse_page(html, article_index)
        if (article_index := _find_misclassified_article(blocks))
        else blocks
    )
