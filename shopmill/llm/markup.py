"""Parse an HTML page into a tree of containers and their text blocks.

Paragraphs, headings and list items without a class or id are not containers: their text belongs to
the enclosing element. The parser tolerates missing end tags and runs in linear time on any input.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TOKEN_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML elements grouped by layout role.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
TEXT_BLOCK_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre"
    " summary tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset footer form header main menu nav section"
    " table td th".split()
)
UNRENDERED_TAGS = set("audio button canvas object select svg template video".split())
DOCUMENT_TAGS = set("body head html".split())
# Open elements that each start tag implicitly closes. Other block tags close only a paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, roles and class name tokens that mark an element as boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog footer"
    " form masthead menu modal nav navbar navigation newsletter notice pagination popup promo"
    " related replies share sidebar social sponsor sponsored subscribe widget".split()
)
ARTICLE_NAMES = set("article content entry post story".split())


@dataclass
class Container:
    """An element that can be kept or pruned. Its label is the same on all pages of a template."""

    parent: int
    label: str
    declares: str = ""
    layout: list[str] = field(default_factory=list)
    has_headline: bool = False


class TextBlock(NamedTuple):
    container: int
    text: str
    n_link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    container: int
    is_hidden: bool


class Page:
    """A parsed page with its ``containers`` (parents first) and ``blocks`` (in document order).

    A container's ``declares`` is "furniture" (boilerplate), "article", "main" or empty.
    """

    def __init__(self, html: str) -> None:
        self.containers = [Container(-1, "")]
        self.blocks = []
        self._open = [_OpenElement("", "", 0, False)]
        self._n_open = Counter()
        self._n_siblings = Counter()
        self._text = []
        self._n_link_chars = 0
        cursor = 0
        for token in TOKEN_PATTERN.finditer(html):
            if token.start() > cursor:
                self._add_text(html[cursor : token.start()])
            cursor = token.end()
            _, slash, tag, attributes = token.groups()
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[cursor:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            self._text.append(unescape(text))
            self._n_link_chars += len(self._text[-1]) if self._n_open.get("a") else 0

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            block = TextBlock(
                self._open[-1].container, text, min(self._n_link_chars, len(text))
            )
            self.blocks.append(block)
        self._text, self._n_link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS
        if tag == "br":
            self._add_text(" ")
        elif is_block or tag == "hr":
            self._end_block()
            while self._open[-1].block_tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._end(self._open[-1].block_tag)
        if (
            tag in VOID_TAGS
            or tag in DOCUMENT_TAGS
            or (tag in UNRENDERED_TAGS and attributes.endswith("/"))
        ):
            return

        _, block_tag, container, is_hidden = self._open[-1]
        names, is_invisible = (
            _parse_presentation(attributes) if attributes else ([], False)
        )
        is_hidden = is_hidden or is_invisible or tag in UNRENDERED_TAGS
        if is_block and not is_hidden:
            container = self._container_for(tag, names, container)
        elif not (self._n_open.get("pre") or self._n_open.get("code")):
            is_hidden = is_hidden or not BOILERPLATE_NAMES.isdisjoint(names)
        self._open.append(
            _OpenElement(tag, tag if is_block else block_tag, container, is_hidden)
        )
        self._n_open[tag] += 1

    def _container_for(self, tag: str, names: list[str], parent_idx: int) -> int:
        label = ".".join([tag, *names])
        parent = self.containers[parent_idx]
        if parent.layout[-1:] != [label]:
            parent.layout.append(label)
        parent.has_headline |= tag == "h1"
        if tag in TEXT_BLOCK_TAGS and not names:
            return parent_idx
        declaration = self._declaration(tag, {tag, *names})
        if not (names or declaration) and self._n_open.get("article"):
            return parent_idx
        if not (names or declaration):
            self._n_siblings[parent_idx, tag] += 1
            label += str(self._n_siblings[parent_idx, tag])
        self.containers.append(Container(parent_idx, label, declaration))
        return len(self.containers) - 1

    def _declaration(self, tag: str, names: set[str]) -> str:
        in_article = self._n_open.get("article") or not ARTICLE_NAMES.isdisjoint(names)
        if not BOILERPLATE_NAMES.isdisjoint(names) or (
            "header" in names and not in_article
        ):
            return "furniture"
        return "article" if tag == "article" else "main" if "main" in names else ""

    def _end(self, tag: str) -> None:
        is_block = tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS
        if is_block:
            self._end_block()
        target_depth = self._n_open.get(tag, 0) - 1
        while 0 <= target_depth < self._n_open[tag]:
            innermost = self._open[-1]
            if innermost.tag == innermost.block_tag:
                self._end_block()
            self._n_open[self._open.pop().tag] -= 1


def _parse_presentation(attributes: str) -> tuple[list[str], bool]:
    """Return the tokens in an element's class, id and role, and whether it is invisible."""
    values = {
        name.lower(): value for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_invisible = "hidden" in values or bool(
        INVISIBLE_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (
        sorted({part.lower() for part in NAME_PART_PATTERN.findall(identifiers)}),
        is_invisible,
    )
