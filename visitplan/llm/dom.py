"""Parse HTML into a tree of block elements with visible text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_NO_NODE_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes. Any block closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# CSS classes of inline ads and screen reader hints, which cannot have a node of their own.
_INLINE_BOILERPLATE_CLASSES = frozenset(
    "ad adsbygoogle advert advertisement screen-reader-text sr-only visually-hidden".split()
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element, or a text block if ``tag`` is empty. Parents precede their children."""

    parent: int
    depth: int
    tag: str = ""
    names: str = ""
    role: str = ""
    text: str = ""
    linked_chars: int = 0


def parse_html(html: str) -> list[Node]:
    """Return the nodes in document order, root first. Malformed markup is parsed best-effort."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    builder.end_block()
    return builder.nodes


class _OpenElement(NamedTuple):
    tag: str
    node: int
    hidden: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(parent=-1, depth=0, tag="html")]
        self._open = [_OpenElement("", 0, hidden=False, linked=False)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _NO_NODE_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_block = self._is_block(tag)
        if is_block:
            while (
                open_tag := self.nodes[self._open[-1].node].tag
            ) in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.handle_endtag(open_tag)
        attributes = {name: value or "" for name, value in attrs}
        _, node, hidden, linked = self._open[-1]
        hidden = (
            hidden
            or tag in _INVISIBLE_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        is_link = tag == "a" and "href" in attributes
        if is_block:
            self.end_block()
            names = _names(tag, attributes)
            role = attributes.get("role") or attributes.get("itemprop", "")
            self.nodes.append(
                Node(node, self.nodes[node].depth + 1, tag, names, role.lower())
            )
            node = len(self.nodes) - 1
        elif not _INLINE_BOILERPLATE_CLASSES.isdisjoint(
            attributes.get("class", "").split()
        ):
            hidden = True
        elif not hidden and not is_link:
            return
        self._open.append(_OpenElement(tag, node, hidden, linked or is_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self.handle_data(" ")
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].node != self._open[-2].node:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._run.append(data)
            self._linked_chars += len(data.strip()) if element.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, since the base class may fail on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary into a node."""
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            parent = self._open[-1].node
            depth = self.nodes[parent].depth + 1
            linked_chars = min(self._linked_chars, len(text))
            self.nodes.append(Node(parent, depth, text=text, linked_chars=linked_chars))
        self._run, self._linked_chars = [], 0

    def _is_block(self, tag: str) -> bool:
        """Check if a tag is block-level. Custom elements are inline only in paragraphs or headings."""
        if "-" in tag:
            parent_tag = self.nodes[self._open[-1].node].tag
            return parent_tag != "p" and parent_tag not in HEADING_TAGS
        return tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS


def _names(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's custom tag name, classes and id. Skip heading ids, which repeat the text."""
    element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
    return " ".join(
        [tag if "-" in tag else "", attributes.get("class", ""), element_id]
    ).strip()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
