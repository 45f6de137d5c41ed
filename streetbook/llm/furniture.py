"""Classify page elements and remove boilerplate: menus, ads, notices and user comments.

Most boilerplate is identified by its tag, ARIA role or attributes. Unmarked comments and teasers are detected by their
position after the article and by their repeated structure.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from enum import Enum, auto

from streetbook.llm.markup import (
    HEADINGS,
    PARAGRAPHS,
    SUBHEADINGS,
    Element,
    Page,
    TextBlock,
)

# Tags, ARIA roles and class/id keywords used to classify an element.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_INLINE_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts consent cookie cookies gdpr newsletter promo "
    "sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _INLINE_BOILERPLATE_WORDS | frozenset(
    "breadcrumb breadcrumbs comment commentlist comments copyright discussion disqus pager pagination popup "
    "recommended related replies reply respond responses share sharing signup social subscribe teaser".split()
)
_LAYOUT_WORDS = frozenset(
    "alert aside banner foot footer masthead menu modal nav navbar navigation notice overlay rail side sidebar "
    "toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Class names such as `has-sidebar`, `tag-cookies` or `comments-open` describe the page and not the element.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)((category|has|no|tag|with|without)[-_]\S*|\S+-(closed|enabled|open))"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Matched against whole blocks: comment section headings, and the timestamp or reply link of a single comment.
_COMMENTS_HEADING = re.compile(
    r"(reader )?comments( \(\d+\))?|\d+ (comments?|repl(y|ies)|responses?)|leave a (comment|reply)",
    re.IGNORECASE,
)
_COMMENT_MARKER = re.compile(
    r"reply|.{0,60}\b(minute|hour|day|week|month|year)s? ago( \W* ?reply)?",
    re.IGNORECASE,
)
_COMMENT_TAGS = frozenset("article div li section".split())
# Phrases that identify a site notice, and the maximum length of a notice.
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|(accept( all)?|uses?) cookies|our newsletter"
)
MAX_NOTICE_CHARS = 400
# Minimum number of non-link characters for a block to count as prose.
_MIN_PROSE_CHARS = 80


class ElementCategory(Enum):
    UNKNOWN = auto()
    ARTICLE = auto()
    CONTENT = auto()
    HEADER = auto()
    LAYOUT = auto()
    FURNITURE = auto()


def intrudes(element: Element) -> bool:
    """Return whether an inline element is an ad, notice or form label. Links are exempt, being part of the sentence."""
    return element.tag == "label" or (
        element.tag != "a"
        and not _INLINE_BOILERPLATE_WORDS.isdisjoint(_attribute_words(element))
    )


def is_notice(block: TextBlock) -> bool:
    """Return whether a block is short and mentions cookies, copyright or a newsletter. Article text can match too."""
    return len(block.text) <= MAX_NOTICE_CHARS and bool(
        _NOTICE_PATTERN.search(block.text.lower())
    )


def _attribute_words(element: Element) -> set[str]:
    tag, attributes = element.tag, element.attributes
    if tag in HEADINGS or not (attributes or "-" in tag):
        return set()
    label = attributes.get("aria-label") or ""
    names = [
        *(attributes.get(name) for name in ("class", "id", "itemprop")),
        (attributes.get("itemtype") or "").rpartition("/")[2],
        # A multi-word label is a caption and could contain any keyword.
        label if label.isalpha() else None,
        tag if "-" in tag else None,
    ]
    return {
        word.lower()
        for word in _NAME_WORD.findall(
            _DESCRIPTIVE_CLASS.sub("", " ".join(filter(None, names)))
        )
    }


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _classify_element(element: Element) -> ElementCategory:
    tag = element.tag
    attributes = element.attributes
    words = _attribute_words(element)
    if _is_main(element):
        return ElementCategory.CONTENT
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return ElementCategory.FURNITURE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ElementCategory.ARTICLE
    if tag == "form" or words & _LAYOUT_WORDS:
        return ElementCategory.LAYOUT
    if tag == "header" or "header" in words:
        return ElementCategory.HEADER
    return (
        ElementCategory.CONTENT
        if words & _CONTENT_WORDS and tag not in PARAGRAPHS
        else ElementCategory.UNKNOWN
    )


class PageOutline:
    """Each element's category and the index of its outermost enclosing article (possibly itself), or 0 if none."""

    def __init__(self, page: Page) -> None:
        self.page = page
        self.parents = [element.parent for element in page.elements]
        self.purposes = [_classify_element(element) for element in page.elements]
        self.articles = [0] * len(page.elements)
        for idx, category in enumerate(self.purposes):
            self.articles[idx] = self.articles[self.parents[idx]] or (
                idx if category is ElementCategory.ARTICLE else 0
            )
        self._titles = self._tagged("h1")
        self._title_counts = page.totals((idx, 1) for idx in self._titles)

    def content_blocks(self) -> list[TextBlock]:
        """Return the text blocks that are not inside a boilerplate element."""
        blocks = self._outside(
            self.page.blocks, {*self._declared_furniture(), *self._announced_comments()}
        )
        prose_indices = (
            block.element
            for block in blocks
            if block.plain_chars >= _MIN_PROSE_CHARS and not is_notice(block)
        )
        if (first_prose_idx := next(prose_indices, None)) is None:
            return blocks
        trailing_boilerplate = (
            *self._signed_comments(blocks, first_prose_idx),
            *self._other_articles(blocks, first_prose_idx),
        )
        return self._outside(
            blocks, {idx for idx in trailing_boilerplate if not self._title_counts[idx]}
        )

    def _tagged(self, tag: str) -> list[int]:
        return [
            idx for idx, element in enumerate(self.page.elements) if element.tag == tag
        ]

    def _outside(
        self, blocks: list[TextBlock], excluded_roots: set[int]
    ) -> list[TextBlock]:
        is_excluded = [False] * len(self.parents)
        for idx in range(
            min(excluded_roots, default=len(is_excluded)), len(is_excluded)
        ):
            is_excluded[idx] = idx in excluded_roots or is_excluded[self.parents[idx]]
        return [block for block in blocks if not is_excluded[block.element]]

    def _declared_furniture(self) -> Iterator[int]:
        for idx, (category, is_wrapper) in enumerate(
            zip(self.purposes, self._wrappers())
        ):
            if category is ElementCategory.HEADER:
                is_main_header = self._title_counts[idx] and _is_main(
                    self.page.elements[self.parents[idx]]
                )
                if not (is_wrapper or is_main_header or self.articles[idx]):
                    yield idx
            elif (
                category in (ElementCategory.FURNITURE, ElementCategory.LAYOUT)
                and not is_wrapper
            ):
                yield idx

    def _wrappers(self) -> list[bool]:
        """Flag elements that wrap the main content despite their tag or class, such as a form around the whole page."""
        titled_article = (
            [self.articles[self._titles[0]]] if len(self._titles) == 1 else []
        )
        main_counts = self.page.totals(
            (idx, 1) for idx in self._tagged("main") + titled_article
        )
        content_indices = [
            idx
            for idx, category in enumerate(self.purposes)
            if category in (ElementCategory.ARTICLE, ElementCategory.CONTENT)
        ]
        hint_counts = self.page.totals(
            (idx, 1) for idx in content_indices + self._titles
        )
        prose_chars = self.page.totals(
            (block.element, block.plain_chars) for block in self.page.blocks
        )
        return [
            main_counts[idx] > 0
            or (
                category is ElementCategory.LAYOUT
                and 2 * prose_chars[idx] > prose_chars[0]
                and 2 * hint_counts[idx] > hint_counts[0]
            )
            for idx, category in enumerate(self.purposes)
        ]

    def _announced_comments(self) -> list[int]:
        """Return the indices of comment section headings and their following siblings."""
        heading_by_parent = {
            self.parents[block.element]: block.element
            for block in reversed(self.page.blocks)
            if self.page.elements[block.element].tag in SUBHEADINGS
            and _COMMENTS_HEADING.fullmatch(block.text)
        }
        return [
            idx
            for idx, parent in enumerate(self.parents)
            if parent in heading_by_parent and idx >= heading_by_parent[parent]
        ]

    def _signed_comments(
        self, blocks: list[TextBlock], first_prose_idx: int
    ) -> list[int]:
        """Find repeated siblings that each contain text and a comment marker such as ``2 days ago`` or ``Reply``."""
        markers = [
            (block.element, 1)
            for block in blocks
            if _COMMENT_MARKER.fullmatch(block.text)
        ]
        if not markers:
            return []
        marker_counts = self.page.totals(markers)
        block_counts = self.page.totals((block.element, 1) for block in blocks)
        containers = (
            idx
            for idx, element in enumerate(self.page.elements)
            if element.tag in _COMMENT_TAGS
        )
        return self._repeated(
            [idx for idx in containers if 0 < marker_counts[idx] < block_counts[idx]],
            first_prose_idx,
        )

    def _other_articles(
        self, blocks: list[TextBlock], first_prose_idx: int
    ) -> list[int]:
        """Find teasers (articles with linked headings) and later articles nested in or separate from the main one."""
        elements = self.page.elements
        articles = self._tagged("article")
        main_article = self.articles[first_prose_idx]
        if len(articles) < 2:
            return []
        headings = [
            block for block in blocks if elements[block.element].tag in HEADINGS
        ]
        linked_heading_counts = self.page.totals(
            (block.element, not block.has_plain_words) for block in headings
        )
        teasers = self._repeated(
            [idx for idx in articles if linked_heading_counts[idx]], first_prose_idx
        )
        contains_first_prose = self.page.totals([(first_prose_idx, 1)])
        # One text may be split across several article elements, but those are siblings.
        main_parents = {
            self.parents[idx] for idx in articles if contains_first_prose[idx]
        }
        later_articles = [
            idx
            for idx in articles
            if main_article
            and idx > first_prose_idx
            and self.parents[idx] not in main_parents
        ]
        return teasers + [
            idx
            for idx in later_articles
            if self.articles[idx] == main_article or self._title_counts[main_article]
        ]

    def _repeated(self, candidates: list[int], first_prose_idx: int) -> list[int]:
        """Return candidates in groups of siblings (same tag and first class) that start after ``first_prose_idx``."""
        sibling_groups = defaultdict(list)
        for idx in candidates:
            element = self.page.elements[idx]
            sibling_groups[
                element.parent,
                element.tag,
                *(element.attributes.get("class") or "").split()[:1],
            ].append(idx)
        return [
            idx
            for group in sibling_groups.values()
            if len(group) > 1 and group[0] > first_prose_idx
            for idx in group
        ]
