"""A tolerant HTML reader that keeps what tells main text from the rest of a page."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

#: Elements that flow within a line of text; every other element forms a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
    "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements without an end tag.
VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text to read.
UNREAD = frozenset(
    "script style noscript template head title svg iframe object canvas select textarea button "
    "annotation annotation-xml".split()
)
#: Unread elements that pages leave open by mistake; one without an end tag ends at the next block.
LEFT_OPEN = frozenset(("button", "canvas"))
#: Elements that can stand in a head; any other one, or text, ends a head that is left open.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Elements that an element of the same kind, or of the kinds named, closes if left open.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in class names, ids and roles that sites use for the parts around the main text.
AROUND = frozenset(
    "ad ads advert advertisement adsense banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer form header login masthead menu meta modal nav navbar navigation newsletter "
    "notice pagination pager popup promo promoted recommended related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget widgets".split()
)
#: Words that they use for the main text.
MAIN = frozenset("article body content entry main post story text".split())
TAGS = "article main section div p h1 h2 h3 ul ol li nav aside header footer form table blockquote pre".split()


@dataclass
class Block:
    """An element that forms a block. `parts` holds its text and, by number, the blocks inside it."""

    tag: str
    parent: int
    words: list[str]
    attributes: dict[str, str | None]
    parts: list[str | int] = field(default_factory=list)
    linked: int = 0  # characters in links
    links: int = 0


class PageReader(HTMLParser):
    """Reads a page into `blocks`, parents before children; block 0 is the page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("page", -1, [], {})]
        self.open: list[tuple[str, int]] = [("page", 0)]  # element and the block its text belongs to
        self.unread: list[str] = []  # an unread element and those open inside it
        self.ends_at_block = False
        self.in_link = 0

    def feed(self, data: str) -> None:
        self.page, self.line_starts = data, [0, *(m.end() for m in re.finditer("\n", data))]
        super().feed(data)

    def _left_open(self, tag: str) -> bool:
        """Whether the element that starts here has no end tag before the next one of its kind."""
        line, column = self.getpos()
        following = re.compile(f"<(/?){tag}\\b", re.IGNORECASE)
        found = following.search(self.page, self.line_starts[line - 1] + column + 1)
        return found is None or not found[1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread == ["head"] and tag not in IN_HEAD:
            self.unread.clear()
        elif self.unread and self.ends_at_block and (tag not in INLINE | UNREAD or tag == self.unread[0]):
            self.unread.clear()
        if tag in UNREAD and not self.unread:
            self.ends_at_block = tag in LEFT_OPEN and self._left_open(tag)
        if tag in UNREAD or (self.unread and tag not in VOID):
            self.unread.append(tag)
        if self.unread:
            return
        if tag in INLINE:
            if tag == "br":
                self.handle_data(" ")
            elif tag not in VOID:
                self.open.append((tag, self.open[-1][1]))
                if tag == "a":
                    self.in_link += 1
                    self.blocks[self.open[-1][1]].links += 1
            return
        self._close_implied(tag)
        if tag in VOID:
            self.handle_data(" ")
            return
        attributes = dict(attrs)
        named = " ".join(attributes.get(a) or "" for a in ("class", "id", "role"))
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())
        parent = self.open[-1][1]
        self.blocks[parent].parts.append(len(self.blocks))
        self.open.append((tag, len(self.blocks)))
        self.blocks.append(Block(tag, parent, words, attributes))

    def _close_implied(self, tag: str) -> None:
        """A block ends an open paragraph; a list item ends the one before it, and so on."""
        kinds = CLOSED_BY.get(tag, set())
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == "p" or name in kinds:
                self._close(at)
                return
            if name not in INLINE:
                return

    def _close(self, at: int) -> None:
        self.in_link -= sum(name == "a" for name, _ in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            if tag in self.unread:
                while self.unread.pop() != tag:
                    pass
                return
            if all(name != tag for name, _ in self.open):
                return
            self.unread.clear()  # an element around it ends
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNREAD:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if self.unread == ["head"] and data.strip():
            self.unread.clear()
        if self.unread:
            return
        block = self.blocks[self.open[-1][1]]
        block.parts.append(data)
        if self.in_link:
            block.linked += len(data.strip())


def read_page(html: str | None) -> list[Block]:
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return reader.blocks


def lines(block: Block) -> list[str | int]:
    """The block's own lines of text, with white space made even, between the blocks inside it."""
    found, text = [], []
    for part in [*block.parts, -1]:
        if isinstance(part, str):
            text.append(part)
            continue
        if line := " ".join("".join(text).split()):
            found.append(line)
        text = []
        if part >= 0:
            found.append(part)
    return found


def features(blocks: list[Block]) -> np.ndarray:
    """A row of numbers for each block: its kind and names, text, links, place and siblings."""
    size = len(blocks)
    parent = np.array([b.parent for b in blocks])
    own = np.array([sum(len(p) for p in b.parts if isinstance(p, str)) for b in blocks], float)
    totals = np.column_stack([
        own, [b.linked for b in blocks], [b.links for b in blocks], np.ones(size),
        [b.tag == "p" for b in blocks], [sum(p.count(".") + p.count(",") for p in b.parts if isinstance(p, str)) for b in blocks],
    ]).astype(float)
    for at in range(size - 1, 0, -1):
        totals[parent[at]] += totals[at]
    depth, around, main = np.zeros(size), np.zeros(size), np.zeros(size)
    named = [len(AROUND.intersection(b.words)) for b in blocks]
    called = [len(MAIN.intersection(b.words)) for b in blocks]
    for at in range(1, size):
        up = parent[at]
        depth[at] = depth[up] + 1
        around[at] = around[up] + named[at] + (blocks[at].tag in ("nav", "aside", "footer", "form", "header"))
        main[at] = main[up] + called[at] + (blocks[at].tag in ("article", "main"))
    chars = np.maximum(totals[:, 0], 1)
    whole = np.maximum(totals[0, 0], 1)
    up = np.maximum(parent, 0)
    siblings = np.bincount(up[1:], minlength=size) if size > 1 else np.zeros(size)
    alike = np.bincount(up[1:], np.array([b.tag == "p" for b in blocks[1:]], float), size) if size > 1 else siblings
    kinds = np.array([[b.tag == t for t in TAGS] for b in blocks], float)
    rank = np.arange(size) / size
    return np.column_stack([
        np.log1p(totals[:, 0]), totals[:, 0] / whole, totals[:, 0] / chars[up], totals[:, 1] / chars,
        np.log1p(totals[:, 2]), totals[:, 0] / totals[:, 3], totals[:, 4] / totals[:, 3], totals[:, 5] / chars,
        np.log1p(own), depth, named, called, around, main, siblings[up], alike[up] / np.maximum(siblings[up], 1),
        rank, kinds,
    ])
