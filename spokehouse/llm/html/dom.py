"""Parse HTML into a tree of block elements with the visible text at the leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

from spokehouse.llm.html import markup
from spokehouse.llm.html.marks import BIT, BLOCK_TAGS, attribute_marks

NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Void elements, which have no content, and elements whose content is never body text.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_CONTENT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
FORM_CONTROL_TAGS = {"button", "input", "label", "select", "textarea"}
# These tags can be missing, duplicated or closed early without affecting how a browser renders the page.
IGNORED_TAGS = {"html", "head", "body"}
# Open blocks that each start tag implicitly closes. Any other block tag closes an open paragraph.
CLOSED_BY = {
    "li": {"p", "li"},
    **dict.fromkeys(["dt", "dd"], {"p", "dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"p", "td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(
        ["p", "h1", "h2", "h3", "h4", "h5", "h6"],
        {"p", "h1", "h2", "h3", "h4", "h5", "h6"},
    ),
}


@dataclass(slots=True)
class Node:
    """A block element, or a text run that is a sibling of blocks. Only leaves have ``text``.

    Nodes are stored in document order, so a node's subtree spans from its own index to ``end`` (exclusive).
    The root is its own parent.
    """

    parent: int
    end: int
    marks: int = 0
    text: str = ""
    link_chars: int = 0
    controls: int = 0

    def absorb(self, only_child: Node) -> None:
        """Merge a single leaf child into this node, so that wrapper elements do not change a paragraph's structure."""
        self.text, self.link_chars = only_child.text, only_child.link_chars
        self.marks |= only_child.marks
        self.controls += only_child.controls


class OpenElement(NamedTuple):
    """An entry on the open-element stack: its tag, the block that owns its text, and the state that text inherits."""

    tag: str
    block: int
    block_tag: str
    is_unread: bool
    is_link: bool
    inline_marks: int


def parse_page(html: str) -> list[Node]:
    """Parse possibly malformed HTML into nodes, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    for token_type, content, attributes in markup.tokens(
        html.removeprefix("\N{BYTE ORDER MARK}")
    ):
        if token_type == markup.TEXT:
            builder.add_text(content)
        elif token_type == markup.START:
            builder.start(content, attributes)
        else:
            builder.end(content)
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._nodes = [Node(parent=0, end=1)]
        self._open = [OpenElement("", 0, "", False, False, 0)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[tuple[str, OpenElement]] = []

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS or "-" in tag
        if is_block:
            while self._open[-1].block_tag in CLOSED_BY.get(tag, ("p",)):
                self.end(self._open[-1].block_tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self.end(tag)
        parent = self._open[-1]
        self._nodes[parent.block].controls += tag in FORM_CONTROL_TAGS
        if tag in IGNORED_TAGS or (tag in VOID_TAGS and tag not in ("br", "hr")):
            return

        marks, is_hidden = _read_attributes(attributes)
        is_skipped = parent.is_unread or is_hidden or tag in SKIPPED_CONTENT_TAGS
        is_link = parent.is_link or tag == "a"
        if (is_block or tag == "br") and not is_skipped:
            self._end_run()
        if tag in VOID_TAGS:
            return
        self._open_tags[tag] += 1
        if is_skipped:
            block_tag = (
                tag if is_block or tag in SKIPPED_CONTENT_TAGS else parent.block_tag
            )
            self._open.append(
                OpenElement(tag, parent.block, block_tag, True, is_link, 0)
            )
        elif is_block:
            self._open.append(
                OpenElement(tag, len(self._nodes), tag, False, is_link, 0)
            )
            self._add(
                parent.block,
                marks | parent.inline_marks | BLOCK_TAGS.get(tag, BIT["container"]),
            )
        else:
            self._open.append(
                OpenElement(
                    tag,
                    parent.block,
                    parent.block_tag,
                    False,
                    is_link,
                    marks | parent.inline_marks,
                )
            )

    def end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._close().tag != tag:
                pass
        elif tag in ("p", "br") and not self._open[-1].is_unread:
            self._end_run()

    def add_text(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._run.append((data, self._open[-1]))

    def finish(self) -> list[Node]:
        while len(self._open) > 1:
            self._close()
        self._end_run()
        self._nodes[0].end = len(self._nodes)
        return self._nodes

    def _add(self, parent: int, marks: int) -> Node:
        self._nodes.append(Node(parent, len(self._nodes) + 1, marks))
        return self._nodes[-1]

    def _close(self) -> OpenElement:
        element = self._open[-1]
        if element.block != self._open[-2].block:
            self._end_run(is_whole_block=element.block == len(self._nodes) - 1)
            if element.block == len(self._nodes) - 2:
                self._nodes[-2].absorb(self._nodes.pop())
            self._nodes[element.block].end = len(self._nodes)
        self._open_tags[element.tag] -= 1
        return self._open.pop()

    def _end_run(self, is_whole_block: bool = False) -> None:
        """Flush the buffered text into a leaf, keeping only the inline marks that span the entire run."""
        run, self._run, block = self._run, [], self._open[-1].block
        if not (text := " ".join("".join([data for data, _ in run]).split())):
            return
        leaf = self._nodes[block] if is_whole_block else self._add(block, 0)
        shared_marks = -1
        for data, element in run:
            if data.strip():
                shared_marks &= element.inline_marks
                leaf.link_chars += len(data.strip()) if element.is_link else 0
        leaf.text, leaf.marks = text, leaf.marks | shared_marks


@lru_cache(maxsize=256)
def _read_attributes(attributes: str) -> tuple[int, bool]:
    """Return the mark bitmask derived from an element's attributes, and whether the element is hidden."""
    marks, is_hidden = 0, False
    for name, value in markup.parse_attributes(attributes):
        if name in NAMING_ATTRIBUTES:
            marks |= attribute_marks(value)
        elif name == "hidden" or (name == "style" and HIDING_STYLE.search(value)):
            is_hidden = True
    return marks, is_hidden
