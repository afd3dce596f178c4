"""Cuts web pages into leaf blocks: runs of text with no block element inside."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements that start a block of their own.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr label legend li main menu nav ol optgroup option p pre section select summary table tbody td"
    " textarea tfoot th thead tr ul".split()
)
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of the page.
HIDDEN = frozenset("head title script style template noscript svg math iframe object canvas".split())
#: A start tag ends an open element of the first set, unless one of the second stands between.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "table tr"),
    "th": ("td th", "table tr"), "option": ("option", "select"),
}
ENDS = {tag: (frozenset(ended.split()), frozenset(between.split())) for tag, (ended, between) in ENDS.items()}
#: Elements that a head can hold. Any other one, or text, ends it.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
#: Only these, and elements inside them, are closed by a slash in their start tag.
FOREIGN = ("svg", "math")
LABEL = "data-main"
_NAMES = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text of a leaf block, the names on its ancestors, its characters inside links, and its label if the page has labels."""

    text: str
    ancestors: tuple[str, ...]
    linked: int
    label: int


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...], int]] = []
        self.open_blocks: list[int] = []  # places in ``open`` of the elements in BLOCKS
        self.open_tags: Counter[str] = Counter()
        self.names: dict[str, int] = {}  # on open elements, outermost first, and how often
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = self.links = self.hidden = 0

    def finish_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.blocks.append(Block(text, tuple(self.names), self.linked, self.open[-1][2] if self.open else 0))
            self.pieces, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.finish_block()

    def end_from(self, at: int) -> None:
        """Ends the open element at this depth and all inside it."""
        if self.open_blocks and self.open_blocks[-1] >= at:
            self.finish_block()
        while len(self.open) > at:
            tag, names, _ = self.open.pop()
            if tag in BLOCKS:
                self.open_blocks.pop()
            self.open_tags[tag] -= 1
            self.links -= tag == "a"
            self.hidden -= tag in HIDDEN
            for name in names:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]

    def end_block(self, ended: frozenset[str], between: frozenset[str]) -> None:
        """Ends the nearest open element of the first set, unless one of the second stands between. All are in BLOCKS."""
        for at in reversed(self.open_blocks):
            if self.open[at][0] in ended:
                return self.end_from(at)
            if self.open[at][0] in between:
                return None
        return None

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.end_from(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in BLOCKS:
            if not self.open_tags["foreignobject"]:
                for drawing in FOREIGN:  # a block can't be part of one, so it was left open
                    self.handle_endtag(drawing)
            self.finish_block()
            self.end_block(frozenset({"p"}), BLOCKS)
            if tag in ENDS:
                self.end_block(*ENDS[tag])
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        names, label = [tag], self.open[-1][2] if self.open else 0
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names += [f".{n}" for n in _NAMES.findall(value.lower())]
            elif key == LABEL:
                label = int(value == "1")
        self.links += tag == "a"
        self.hidden += tag in HIDDEN
        if tag in BLOCKS:
            self.open_blocks.append(len(self.open))
        self.open.append((tag, tuple(names), label))
        self.open_tags[tag] += 1
        for name in names:
            self.names[name] = self.names.get(name, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN or any(self.open_tags[t] for t in FOREIGN):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self.end_from(next(at for at in range(len(self.open) - 1, -1, -1) if self.open[at][0] == tag))

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        if not self.hidden:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page in order. Character references are decoded and white space becomes one space."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.blocks
