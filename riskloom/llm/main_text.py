"""Main text extraction from web pages by scoring the DOM tree."""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.page_tree import (
    GROUPING_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_page,
)

FULL_PARAGRAPH_CHARS = 25
CHARS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
# Fraction of a paragraph's score propagated to each enclosing container, innermost first.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_FACTOR = 2.5
ARTICLE_POINTS = 5
SIBLING_SCORE_RATIO = 0.2
STANDALONE_PARAGRAPH_CHARS = 80
MAX_LINK_DENSITY = 0.5


def extract_main_text(
    pages: DataFrame, passthrough_columns: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """Return each row's ``passthrough_columns`` and the main ``text`` extracted from ``html``, without a shuffle.

    Null, empty and boilerplate-only pages produce empty text. Duplicate rows and nulls in the passthrough
    columns are preserved, and all other columns are dropped.
    """

    @F.arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (main_text(html.as_py() or "") for html in batch),
                pa.string(),
                size=len(batch),
            )

    return pages.select(
        *passthrough_columns,
        extract_text_udf(F.col("html").cast("string")).alias("text"),
    )


def main_text(html: str) -> str:
    """Return the text blocks of the best container and its qualifying siblings, in page order, joined by blank lines.

    Each paragraph is scored by length and comma count, and its score is propagated to its ancestor containers,
    whose totals are penalised by link density. Ties resolve to the first container.
    """
    elements, blocks = parse_page(html)
    blocks = _remove_boilerplate(elements, blocks)
    article_elements = _ScoredTree(elements, blocks).article() if blocks else ()
    return "\n\n".join(
        block.text for block in blocks if block.element in article_elements
    )


class _ScoredTree:
    """The elements that contain text, with their character counts, link densities, headlines and content scores."""

    def __init__(self, elements: list[Element], blocks: list[Block]) -> None:
        self.chars = _subtree_sums(
            elements, ((block.element, len(block.text)) for block in blocks)
        )
        self.elements = [element for element in elements if element in self.chars]
        link_chars = _subtree_sums(
            elements, ((block.element, block.link_chars) for block in blocks)
        )
        self.link_density = {
            element: link_chars[element] / n_chars
            for element, n_chars in self.chars.items()
        }
        self.titled = {
            next(_enclosing_containers(element))
            for element in self.elements
            if element.tag == "h1"
        }
        self.points = _propagate_scores(blocks)

    def article(self) -> set[Element]:
        """Return the best container, its qualifying siblings and their descendants, excluding link lists."""
        best = self._widened(max(self.points, key=self._merit))
        selected = set()
        for element in self.elements:
            is_prose = self.link_density[element] <= MAX_LINK_DENSITY
            if element is best:
                should_include = self.link_density[element] < 1
            elif element.enclosing_block in selected:
                should_include = is_prose or element.tag in PARAGRAPH_TAGS
            else:
                should_include = (
                    is_prose
                    and element.enclosing_block is best.enclosing_block
                    and self._continues(best, element)
                )
            if should_include:
                selected.add(element)
        return selected

    def _score(self, element: Element) -> float:
        return self.points[element] * (1 - self.link_density[element])

    def _is_marked(self, element: Element) -> bool:
        return element.seems_article or element in self.titled

    def _merit(self, element: Element) -> float:
        factor = ARTICLE_FACTOR if self._is_marked(element) else 1
        return factor * self._score(
            element
        ) + ARTICLE_POINTS * element.seems_article * (1 - self.link_density[element])

    def _widened(self, best: Element) -> Element:
        """Expand ``best`` to its enclosing ``article``, or else to the outermost wrapper that adds no other text."""
        if article := next(
            (
                element
                for element in _enclosing_containers(best)
                if element.tag == "article"
            ),
            None,
        ):
            return article
        while (
            not self._is_marked(best)
            and self.chars[best.enclosing_block] == self.chars[best]
        ):
            best = best.enclosing_block
        return best

    def _continues(self, best: Element, sibling: Element) -> bool:
        """Return whether ``sibling`` belongs to the same article as ``best``, based on its tag, length or score.

        If ``best`` is clearly marked as the article, only siblings with the same tag and class can qualify.
        """
        if best.tag in ("article", "main") or best in self.titled:
            if (sibling.tag, sibling.style_class) != (best.tag, best.style_class):
                return False
        elif sibling.tag in HEADING_TAGS or sibling in self.titled:
            return True
        elif sibling.tag in PARAGRAPH_TAGS or sibling.tag in GROUPING_TAGS:
            return self.chars[sibling] >= STANDALONE_PARAGRAPH_CHARS
        return self._score(sibling) >= SIBLING_SCORE_RATIO * self._score(best)


def _subtree_sums(
    elements: list[Element], amounts: Iterable[tuple[Element, int]]
) -> Counter:
    sums = Counter()
    for element, amount in amounts:
        sums[element] += amount
    for element in reversed(elements[1:]):
        if element in sums:
            sums[element.enclosing_block] += sums[element]
    return sums


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop boilerplate blocks, including everything in an article's header except its headings.

    Suspected boilerplate is kept as a page wrapper if it contains ``main``, or an ``h1`` and most of the page's prose.
    """
    main_counts = _subtree_sums(
        elements, ((element, 1) for element in elements if element.tag == "main")
    )
    h1_counts = _subtree_sums(
        elements, ((element, 1) for element in elements if element.tag == "h1")
    )
    prose_chars = _subtree_sums(
        elements,
        ((block.element, len(block.text) - block.link_chars) for block in blocks),
    )
    dropped = set()
    for element in elements:
        is_wrapper = element in main_counts or (
            element in h1_counts and 2 * prose_chars[element] > prose_chars[elements[0]]
        )
        parent = element.enclosing_block
        is_byline = (
            parent
            and parent.tag == "header"
            and element.tag not in HEADING_TAGS
            and element not in h1_counts
        )
        if (
            parent in dropped
            or is_byline
            or element.is_furniture
            or (element.seems_furniture and not is_wrapper)
        ):
            dropped.add(element)
    return [
        block
        for block in blocks
        if block.element not in dropped and block.element.tag != "header"
    ]


def _propagate_scores(blocks: list[Block]) -> Counter:
    scores = Counter()
    for block in blocks:
        length = len(block.text)
        n_commas = (
            block.text.count(",") + block.text.count("，") + block.text.count("،")
        )
        block_score = (
            min(length / FULL_PARAGRAPH_CHARS, 1)
            + n_commas
            + min(length // CHARS_PER_POINT, MAX_LENGTH_POINTS)
        )
        for weight, container in zip(
            ANCESTOR_WEIGHTS, _enclosing_containers(block.element), strict=False
        ):
            scores[container] += weight * block_score
    return scores


def _enclosing_containers(element: Element | None) -> Iterator[Element]:
    while element:
        if element.tag not in PARAGRAPH_TAGS and element.tag not in GROUPING_TAGS:
            yield element
        element = element.enclosing_block
