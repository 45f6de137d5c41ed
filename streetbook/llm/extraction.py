"""Extract the main text of web pages by scoring each page's DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors with decreasing weight.
Each element's score is discounted by its link density. The highest-scoring container is selected along with the
siblings that continue its content. Boilerplate is excluded.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from streetbook.llm.execution import text_column
from streetbook.llm.furniture import (
    MAX_NOTICE_CHARS,
    PageOutline,
    ElementCategory,
    intrudes,
    is_notice,
)
from streetbook.llm.markup import (
    HEADINGS,
    PARAGRAPHS,
    SUBHEADINGS,
    Page,
    TextBlock,
    parse_page,
)

_COMMAS = ",，、،"
# Paragraphs of at least this length get the full base point. Each 100 characters adds another point, up to three.
_FULL_PARAGRAPH_CHARS = 25
# The fraction of a paragraph's score that propagates to its parent, grandparent and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_NOTICE_WEIGHT = 0.1
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.7
_MENU_LINKS = 3

# Elements treated as part of the surrounding text, regardless of their length.
_EMBEDDED_CONTENT_TAGS = frozenset("blockquote dl figure ol ul".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the page's main ``text`` and its length ``n_chars``, without a shuffle.

    Blocks are joined with single spaces in document order, with character references decoded and whitespace collapsed.
    A null, empty or boilerplate-only page produces an empty text. Ties between containers go to the first one. Each
    input row produces one output row. Other columns are preserved, except any existing ``text`` or ``n_chars``.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    html_df = pages.drop("text", "n_chars").withColumnRenamed("html", "text")
    extracted_df = html_df.withColumn(
        "text", text_column(pages.sparkSession, extract_batch, "string")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    return " ".join(
        block.text for block in _ScoredTree(parse_page(html, intrudes)).main_blocks()
    )


def _score_block(block: TextBlock) -> float:
    text = block.text
    score = (
        min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
        + min(len(text) / 100, 3)
        + sum(map(text.count, _COMMAS))
    )
    return score * _NOTICE_WEIGHT if is_notice(block) else score


class _ScoredTree:
    """A page's DOM tree with a content score for each element.

    Each pass is a single forward or backward scan of the elements, so pages can be of any size and depth.
    """

    def __init__(self, page: Page) -> None:
        outline = PageOutline(page)
        self.page, self.elements = page, page.elements
        self.parents = outline.parents
        self.purposes = outline.purposes
        self.articles = outline.articles
        self.blocks = outline.content_blocks()
        self.chars = page.totals(
            (block.element, len(block.text)) for block in self.blocks
        )
        linked_chars = page.totals(
            (block.element, block.linked_chars) for block in self.blocks
        )
        self.link_densities = [
            linked / total if total else 0.0
            for linked, total in zip(linked_chars, self.chars)
        ]
        self.block_counts = page.totals((block.element, 1) for block in self.blocks)
        self.scores = self._scores()

    def main_blocks(self) -> list[TextBlock]:
        """Return the blocks of the top-scoring container and the siblings that continue it, excluding link lists."""
        best = max(range(len(self.elements)), key=self.scores.__getitem__)
        if self.scores[best] <= 0:
            return []
        best = self.articles[best] or self._widened(best)
        selected = self._with_siblings(best)
        is_menu = self._menus()
        included = [best == 0] + [False] * (len(self.elements) - 1)
        for idx in range(1, len(included)):
            included[idx] = idx == best or (
                (idx in selected or included[self.parents[idx]]) and not is_menu[idx]
            )
        blocks = [block for block in self.blocks if included[block.element]]
        return (
            blocks[:-1] if len(blocks) > 1 and self._heads_links(blocks[-1]) else blocks
        )

    def _heads_links(self, block: TextBlock) -> bool:
        """Return whether a block is a heading, such as "Related stories", followed only by links in its container."""
        if self.elements[block.element].tag not in SUBHEADINGS:
            return False
        following = [
            other for other in self.page.blocks if other.element > block.element
        ]
        parent = self.parents[block.element]
        count = self.page.totals((other.element, 1) for other in following)[parent]
        return (
            count > 0
            and not self.page.totals(
                (other.element, other.has_plain_words) for other in following
            )[parent]
        )

    def _widened(self, best: int) -> int:
        """Walk up while the parent adds only leading headings or holds the paragraphs around a list or quotation."""
        heading_chars = Counter()
        last_children = {}
        paragraph_parents = set()
        for idx, element in enumerate(self.elements):
            if idx and self.chars[idx]:
                last_children[element.parent] = idx
                if (
                    element.tag in HEADINGS
                    and self.link_densities[idx] < _PROSE_LINK_DENSITY
                ):
                    heading_chars[element.parent] += self.chars[idx]
                elif element.tag == "p" and element.parent:
                    paragraph_parents.add(element.parent)
        while best:
            parent = self.parents[best]
            adds_only_headings = (
                last_children[parent] == best
                and self.chars[parent] == self.chars[best] + heading_chars[parent]
            )
            if not (
                adds_only_headings
                or (
                    self.elements[best].tag in _EMBEDDED_CONTENT_TAGS
                    and parent in paragraph_parents
                )
            ):
                break
            best = parent
        return best

    def _with_siblings(self, best: int) -> set[int]:
        """Return ``best``, the siblings that continue it, headings before any of them and short paragraphs between."""
        siblings = [
            idx
            for idx, parent in enumerate(self.parents)
            if idx and parent == self.parents[best]
        ]
        siblings = [idx for idx in siblings if idx != best and self.chars[idx]]
        if not (best and siblings):
            return {best}
        notice_counts = self.page.totals(
            (block.element, is_notice(block)) for block in self.blocks
        )
        siblings = [
            idx
            for idx in siblings
            if not notice_counts[idx] or self.chars[idx] > MAX_NOTICE_CHARS
        ]
        selected = {best, *(idx for idx in siblings if self._continues(idx, best))}
        first, last = min(selected), max(selected)
        for idx in siblings:
            is_heading = (
                self.elements[idx].tag in HEADINGS
                or self.purposes[idx] is ElementCategory.HEADER
            )
            is_candidate = is_heading or (
                first < idx
                and self.elements[idx].tag in PARAGRAPHS | _EMBEDDED_CONTENT_TAGS
            )
            if (
                is_candidate
                and idx < last
                and self.link_densities[idx] < _PROSE_LINK_DENSITY
            ):
                selected.add(idx)
        return selected

    def _is_paragraph(self, idx: int) -> bool:
        is_single_block = (
            idx > 0
            and self.block_counts[idx] == 1
            and self.purposes[idx] is ElementCategory.UNKNOWN
        )
        return is_single_block or self.elements[idx].tag in PARAGRAPHS

    def _scores(self) -> list[float]:
        raw_scores = [0.0] * len(self.elements)
        for block in self.blocks:
            idx = block.element
            block_score = _score_block(block)
            ancestor = self.parents[idx] if self._is_paragraph(idx) else idx
            for weight in _ANCESTOR_WEIGHTS:
                ancestor = self.elements[ancestor].block
                raw_scores[ancestor] += block_score * weight
                if ancestor == 0:
                    break
                ancestor = self.parents[ancestor]
        bonuses = {
            ElementCategory.CONTENT: _CONTENT_BONUS,
            ElementCategory.ARTICLE: 2 * _CONTENT_BONUS,
        }
        return [
            (score + bonuses.get(category, 0)) * (1 - density) if score else 0.0
            for score, category, density in zip(
                raw_scores, self.purposes, self.link_densities
            )
        ]

    def _continues(self, sibling: int, best: int) -> bool:
        element = self.elements[sibling]
        best_element = self.elements[best]
        css_class = element.attributes.get("class")
        is_similar = (
            element.tag == best_element.tag
            and css_class == best_element.attributes.get("class")
        )
        is_prose = self.link_densities[sibling] < _PROSE_LINK_DENSITY
        if element.tag in HEADINGS or (self.articles[best] and not is_similar):
            return False
        if is_prose and (
            element.tag in PARAGRAPHS
            or (is_similar and (css_class or element.tag == "section"))
        ):
            return self.chars[sibling] >= _FULL_PARAGRAPH_CHARS or is_similar
        return self.scores[sibling] >= _SIBLING_SCORE_RATIO * self.scores[best]

    def _menus(self) -> list[bool]:
        """Flag containers with a high link density and paragraphs that have several links and no unlinked words."""
        link_counts = self.page.totals(
            (idx, 1) for idx, element in enumerate(self.elements) if element.tag == "a"
        )
        plain_block_counts = self.page.totals(
            (block.element, block.has_plain_words) for block in self.blocks
        )
        return [
            (
                element.tag in ("div", "ol", "section", "ul")
                and self.link_densities[idx] > _MENU_LINK_DENSITY
            )
            or (
                element.tag == "p"
                and link_counts[idx] >= _MENU_LINKS
                and not plain_block_counts[idx]
            )
            for idx, element in enumerate(self.elements)
        ]
