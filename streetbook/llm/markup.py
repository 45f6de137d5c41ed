"""Parse HTML, including malformed markup, into an element tree and its visible text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SUBHEADINGS = HEADINGS - {"h1"}
PARAGRAPHS = HEADINGS | frozenset(
    "address blockquote caption dd dt figcaption legend li p pre summary".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol section "
    "table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PARAGRAPHS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# The open elements that a start tag implicitly closes, innermost first, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` and ``block`` (nearest block-level ancestor or self) index into ``Page.elements``."""

    tag: str
    attributes: dict[str, str | None]
    parent: int
    block: int
    hidden: bool = False
    linked: bool = False
    intruding: bool = False


class TextBlock(NamedTuple):
    """Whitespace-normalized text between two block boundaries, with the index of its containing element."""

    element: int
    text: str
    linked_chars: int
    has_plain_words: bool

    @property
    def plain_chars(self) -> int:
        """Number of characters outside links."""
        return len(self.text) - self.linked_chars


class Page(NamedTuple):
    """Elements and text blocks in document order. Element 0 is the root, and parents precede their children."""

    elements: list[Element]
    blocks: list[TextBlock]

    def totals(self, element_values: Iterable[tuple[int, int]]) -> list[int]:
        """Sum ``(element index, value)`` pairs over each element's subtree."""
        totals = [0] * len(self.elements)
        for idx, value in element_values:
            totals[idx] += value
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.elements[idx].parent] += totals[idx]
        return totals


def parse_page(html: str, is_inline_boilerplate: Callable[[Element], bool]) -> Page:
    """Parse an HTML page. Unmatched end tags are ignored, and unclosed elements are closed with their parents.

    Text in inline elements that match ``is_inline_boilerplate`` is excluded from the enclosing block.
    """
    builder = _PageBuilder(is_inline_boilerplate)
    # Browsers treat `<![...>` as a comment, while the standard library parser rejects unknown marked sections.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<!_["))
    builder.close()
    builder.end_block()
    return builder.page


class _PageBuilder(HTMLParser):
    def __init__(self, is_inline_boilerplate: Callable[[Element], bool]) -> None:
        super().__init__()
        self._intrudes = is_inline_boilerplate
        self.page = Page([Element("body", {}, parent=0, block=0)], [])
        self._current = 0
        self._open_tags: Counter[str] = Counter()
        self._fragments: list[str] = []
        self._linked_chars = 0
        self._has_plain_words = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        elements = self.page.elements
        if tag in _BLOCK_TAGS:
            self.end_block()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if (
                    elements[elements[self._current].block].tag == implied_end_tag
                    and not self._in_unshown_element()
                ):
                    self._close(implied_end_tag)
        elif tag == "a" and elements[self._current].tag == "a":
            self._close("a")
        parent = elements[self._current]
        attributes = dict(attrs)
        hidden = (
            parent.hidden
            or tag in _NON_TEXT_TAGS
            or (bool(attrs) and _is_hidden(attributes))
        )
        in_link = parent.linked or (tag == "a" and "href" in attributes)
        block_idx = len(elements) if tag in _BLOCK_TAGS else parent.block
        element = Element(tag, attributes, self._current, block_idx, hidden, in_link)
        element.intruding = tag not in _BLOCK_TAGS and (
            parent.intruding or self._intrudes(element)
        )
        elements.append(element)
        self._current = len(elements) - 1
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self.end_block()

    def handle_data(self, data: str) -> None:
        element = self.page.elements[self._current]
        if not (element.hidden or element.intruding):
            self._fragments.append(data)
            if element.linked:
                self._linked_chars += len(" ".join(data.split()))
            elif not self._has_plain_words:
                self._has_plain_words = any(map(str.isalnum, data))

    def end_block(self) -> None:
        element = self.page.elements[self._current]
        if self._fragments and not self._in_unshown_element():
            if text := " ".join("".join(self._fragments).split()):
                self.page.blocks.append(
                    TextBlock(
                        element.block, text, self._linked_chars, self._has_plain_words
                    )
                )
            self._fragments, self._linked_chars, self._has_plain_words = [], 0, False

    def _in_unshown_element(self) -> bool:
        return self.page.elements[self._current].hidden and any(
            self._open_tags[tag] for tag in _NON_TEXT_TAGS
        )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            element = self.page.elements[self._current]
            if element.tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag, self._current = element.tag, element.parent
            self._open_tags[closed_tag] -= 1


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
