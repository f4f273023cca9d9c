"""Parse HTML into blocks of visible text, annotated with their DOM context and a boilerplate flag."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements that start a new line, have no content, or contain no readable text, respectively.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, ARIA roles and class/id keywords that identify boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)

# Modifier classes such as "has-sidebar" or "tag-cookies" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")

# Minimum length for a block to count as a paragraph rather than a tagline or label.
_PARAGRAPH_CHARS = 200

# Attributes used to classify an element, by value and by presence respectively.
_VALUE_ATTRIBUTES = frozenset("aria-hidden class id role style".split())
_PRESENCE_ATTRIBUTES = frozenset("hidden href".split())

# Open elements that each start tag implicitly closes. Block elements also close an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


class TextBlock(NamedTuple):
    """A block of text and its position in the DOM.

    Attributes:
        slot: hash of the block's ancestor path, shared by pages with the same layout.
        shared_depth: number of ancestors shared with the previous block.
    """

    text: str
    tag: str
    slot: int
    shared_depth: int
    in_article: bool
    is_furniture: bool


class _Element(NamedTuple):
    """An open element and the state inherited by all text inside it.

    Attributes:
        furniture: whether this element or an ancestor has a boilerplate tag or role.
        named: slot of the nearest element (self or ancestor) with a boilerplate class/id keyword, if any.
    """

    tag: str = ""
    block: str = ""
    slot: int = 0
    unread: bool = False
    in_article: bool = False
    in_link: bool = False
    in_form: bool = False
    in_header: bool = False
    furniture: bool = False
    named: int | None = None


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's non-empty blocks in order, with character references decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated. If the headline or the longest content block is inside an
    article, everything outside articles is flagged as boilerplate.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks = _restore_article_blocks(parser.blocks, parser.only_named)
    content = [block for block in blocks if not block.is_furniture]
    longest = find_longest_block(content)
    if any(
        block.in_article and (block is longest or block.tag == "h1")
        for block in content
    ):
        return [
            block if block.in_article else block._replace(is_furniture=True)
            for block in blocks
        ]
    return blocks


def find_longest_block(blocks: Iterable[TextBlock]) -> TextBlock | None:
    """Return the longest non-boilerplate block, if any. Ties go to the first."""
    return max(
        (block for block in blocks if not block.is_furniture),
        key=lambda block: len(block.text),
        default=None,
    )


def _restore_article_blocks(
    blocks: list[TextBlock], keyword_slots: Mapping[int, int]
) -> list[TextBlock]:
    """Restore article blocks misclassified because of a class or id like "content-sidebar-wrap" or "comments-open".

    An element flagged by keyword is treated as content if it contains a headline and a paragraph, and the rest of
    the page has neither.

    Args:
        keyword_slots: maps the index of each block flagged only by keyword to the slot of the matching element.
    """
    content = (block for block in blocks if not block.is_furniture)
    if any(
        block.tag == "h1" or len(block.text) >= _PARAGRAPH_CHARS for block in content
    ):
        return blocks
    headline_slots = {
        slot for i, slot in keyword_slots.items() if blocks[i].tag == "h1"
    }
    candidate_indices = [
        i for i, slot in keyword_slots.items() if slot in headline_slots
    ]
    longest_index = max(
        candidate_indices, key=lambda i: len(blocks[i].text), default=None
    )
    if longest_index is None or len(blocks[longest_index].text) < _PARAGRAPH_CHARS:
        return blocks
    article_indices = {
        i for i, slot in keyword_slots.items() if slot == keyword_slots[longest_index]
    }
    return [
        block._replace(is_furniture=False) if i in article_indices else block
        for i, block in enumerate(blocks)
    ]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self.only_named: dict[int, int] = {}
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._words_in_link: set[bool] = set()
        self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag != "br" and self._open[-1].block in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._open[-1].block)
        if tag not in VOID_TAGS:
            self._open.append(
                _make_child_element(
                    self._open[-1], tag, _normalize_attributes(attrs) if attrs else ()
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append(data)
            if any(map(str.isalnum, data)):
                self._words_in_link.add(self._open[-1].in_link)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self._end_block()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            self._shared_depth = min(self._shared_depth, len(self._open))

    def _end_block(self) -> None:
        element = self._open[-1]
        if element.unread or not self._pieces:
            return
        if text := _collapse_whitespace("".join(self._pieces)):
            is_headline = element.in_article and element.block in HEADING_TAGS
            is_prose = is_headline or (element.in_article and element.block == "p")
            is_menu = self._words_in_link == {True} and not is_prose
            is_boilerplate = (
                element.furniture
                or element.in_form
                or is_menu
                or (element.in_header and not is_headline)
            )
            if element.named is not None and not is_boilerplate:
                self.only_named[len(self.blocks)] = element.named
            dom_context = (
                element.block,
                element.slot,
                self._shared_depth,
                element.in_article,
            )
            self.blocks.append(
                TextBlock(
                    text, *dom_context, is_boilerplate or element.named is not None
                )
            )
            self._shared_depth = len(self._open)
        self._pieces, self._words_in_link = [], set()


def _collapse_whitespace(text: str) -> str:
    """Trim and collapse whitespace. Space is the only printable whitespace, so most text can skip the split."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _normalize_attributes(
    attributes: list[tuple[str, str | None]],
) -> tuple[tuple[str, str], ...]:
    """Drop page-specific attributes and values so that elements from the same layout share a cache entry."""
    return tuple(
        (name, value if value and name in _VALUE_ATTRIBUTES else "")
        for name, value in attributes
        if name in _VALUE_ATTRIBUTES or name in _PRESENCE_ATTRIBUTES
    )


@lru_cache(maxsize=4096)
def _make_child_element(
    parent: _Element, tag: str, telling: tuple[tuple[str, str], ...]
) -> _Element:
    attributes = dict(telling)
    keywords = []
    role = ""
    is_hidden = tag in SKIPPED_TAGS
    if attributes:
        class_and_id = _MODIFIER_CLASS_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        keywords = [
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", class_and_id)
        ]
        role = attributes.get("role", "")
        style = attributes.get("style", "").replace(" ", "").lower()
        is_hidden |= (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or "display:none" in style
        )
    is_main = tag == "main" or role == "main"
    has_boilerplate_keyword = (
        tag not in ("html", "body")
        and not is_main
        and not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
    starts_article = is_main or tag == "article"
    is_block = tag in BLOCK_TAGS
    slot = (
        zlib.crc32(" ".join([tag, *keywords]).encode(), parent.slot)
        if is_block
        else parent.slot
    )
    keyword_slot = slot if has_boilerplate_keyword else parent.named
    return _Element(
        tag=tag,
        block=tag if is_block or tag in SKIPPED_TAGS else parent.block,
        slot=slot,
        unread=parent.unread
        or is_hidden
        or ((is_boilerplate or has_boilerplate_keyword) and not is_block),
        in_article=parent.in_article or starts_article,
        in_link=(parent.in_link and not starts_article)
        or (tag == "a" and "href" in attributes),
        in_form=(parent.in_form and not starts_article) or tag == "form",
        in_header=(parent.in_header and not starts_article)
        or tag == "header"
        or "header" in keywords,
        furniture=(parent.furniture and not is_main) or is_boilerplate,
        named=None if is_main else keyword_slot,
    )
