"""Parse an HTML page into a tree of containers and their text blocks, with boilerplate elements flagged."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Paragraph tags contain text directly; grouping tags only structure them within an article.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
GROUPING_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article body center details div fieldset form html main section td th".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BLOCK_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | {"hr"}
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate or article content.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element. ``is_furniture`` marks definite boilerplate.

    ``seems_furniture`` is a name-based heuristic that can give false positives on page wrappers.
    """

    tag: str
    parent: "Element | None"
    enclosing_block: "Element | None"
    style_class: str | None = None
    is_furniture: bool = False
    seems_furniture: bool = False
    seems_article: bool = False

    @property
    def block(self) -> "Element":
        return self if self.tag in BLOCK_TAGS else self.enclosing_block


@dataclass
class Block:
    """Whitespace-normalized text between two block boundaries. ``link_chars`` counts the characters inside links."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block elements (parents first) and the text blocks in document order. Accepts any string."""
    builder = _TreeBuilder()
    # HTMLParser raises on malformed marked sections and overlong numeric character references, and rescans unclosed
    # tags and comments.
    builder.feed(
        OVERLONG_CHAR_REF.sub("\ufffd", html).replace("<![", "<!-[") + "<!-- -->"
    )
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html", None, None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._muted_by: Element | None = None
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._muted_by:
            self.end_block()
            while (
                block := self._current.block
            ).tag == "p" or block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_up_to(block.tag)
        elif tag == "a" and self._current.tag == "a":
            self._close_up_to("a")
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        self._current = element = self._described(tag, dict(attrs))
        self._open[tag] += 1
        if tag in BLOCK_TAGS:
            self.elements.append(element)
        elif not self._muted_by and (element.is_furniture or element.seems_furniture):
            self._muted_by = element

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._muted_by:
            self.end_block()
        if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS:
            if self._open[tag]:
                self._close_up_to(tag)
            return
        while (
            self._open[tag]
            and self._current.tag not in BLOCK_TAGS
            and self._close_one() != tag
        ):
            continue

    def handle_data(self, data: str) -> None:
        if not self._muted_by:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._current.block, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _described(self, tag: str, attributes: dict[str, str | None]) -> Element:
        element = Element(
            tag, self._current, self._current.block, attributes.get("class")
        )
        is_article_header = tag == "header" and self._open["article"]
        element.is_furniture = (
            tag in BOILERPLATE_TAGS and not is_article_header
        ) or tag in NON_TEXT_TAGS
        element.seems_article = tag in ("article", "main")
        element.seems_furniture = tag == "form"
        if attributes and tag not in ("html", "body"):
            names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            words = {word.lower() for word in NAME_WORD.findall(names)}
            element.is_furniture |= "hidden" in attributes or bool(
                HIDDEN_STYLE.search(attributes.get("style") or "")
            )
            # Heading IDs are derived from the heading text, and syntax-highlighted code has spans named "comment".
            if tag not in HEADING_TAGS and not (
                self._open["pre"] or self._open["code"]
            ):
                element.seems_furniture |= not words.isdisjoint(BOILERPLATE_NAMES)
            element.seems_article |= not words.isdisjoint(ARTICLE_NAMES)
        return element

    def _close_up_to(self, tag: str) -> None:
        while self._close_one() != tag:
            continue

    def _close_one(self) -> str:
        element = self._current
        if element.tag in BLOCK_TAGS and not self._muted_by:
            self.end_block()
        if element is self._muted_by:
            self._muted_by = None
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag
