"""Main text of web pages, by two passes over their blocks.

The first pass decides blocks by length, by the share of their text inside links
and by the density of stop words. Elements and their names are added evidence: they
tip blocks that the text leaves open, and long running text outweighs them. A name
such as "with-sidebar" on an element that holds most of the page's running text says
nothing, and on a page with an article of some length no other part's name is
outweighed. Blocks still open take the label of the nearest decided one in the second
pass.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that for it as was with be by on not he his but at are this have from or an they which "
    "der die das und ist von den mit sich des dem nicht ein eine im auf für als auch es an werden aus er hat dass "
    "le la les de des et un une est que du dans qui pour pas sur au par plus il ne se ce avec sont "
    "el los las y en que se por con para una su al lo como más pero sus no es del".split())

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text no reader sees as part of the page.
UNSEEN = frozenset("head script style noscript template iframe object svg canvas audio video title".split())
#: Elements, and words in their class, id or role, that seldom hold main text.
ASIDE = frozenset("nav footer aside form menu dialog button select textarea".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer login masthead menu modal nav navbar navigation newsletter notice notification pagination popup "
    "promo promoted promotion recommended related replies respond share sharing sidebar social sponsor sponsored "
    "subscribe subscription toolbar widget contentinfo complementary search alert".split())
CONTENT = frozenset("article main".split())
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: A paragraph of so many characters can be decided by itself.
LONG = 70
#: One of so many is main text wherever it stands, unless articles on the page have as much.
VERY_LONG = 200
#: A part for other things with so many times the running text of the rest of the page is not what its name says.
OUTWEIGHED = 2
#: Share of linked text above which a block is a list of links, and densities of stop words.
LINKED, MANY_STOPS, FEW_STOPS = 0.5, 0.3, 0.1


@dataclass(eq=False)
class Part:
    """An element that says what its text is: True for an article, False for other things."""
    says: bool
    around: Part | None
    #: Characters of running text and of articles inside.
    weight: int = 0


@dataclass
class Block:
    text: str
    linked: float
    part: Part | None
    heading: bool

    def running(self) -> bool:
        """Whether length, links and stop words alone tell that this is a paragraph of running text."""
        if len(self.text) < LONG or self.heading or self.linked > LINKED:
            return False
        words = self.text.lower().split()
        stops = sum(w in STOP_WORDS for w in words) / len(words)
        return stops >= MANY_STOPS or (stops >= FEW_STOPS and self.linked == 0)


class BlockReader(HTMLParser):
    """Splits a page into blocks of text with what the first pass needs to know."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Parts of the page, outer ones first.
        self.parts_found: list[Part] = []
        #: Open elements: name, and the innermost part that they are or lie in.
        self.open: list[tuple[str, Part | None]] = []
        self.unseen = self.links = 0
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, min(1.0, self.linked / len(text)), self.part(),
                                     any(name in HEADINGS for name, _ in self.open)))
        self.parts, self.linked = [], 0

    def part(self) -> Part | None:
        return self.open[-1][1] if self.open else None

    def says(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool | None:
        names = {n.lower() for key, value in attrs if key in ("class", "id", "role")
                 for n in NAME.findall(value or "")}
        if tag in ASIDE or (tag not in ("html", "body") and names & ASIDE_NAMES):
            return False
        if tag in CONTENT:
            return True
        # A header opens a page, or an article that it belongs to.
        return False if tag == "header" and not any(p and p.says for _, p in self.open) else None

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.flush()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag == "body":
            self.unseen = 0
        # Paragraphs and list items need no end tag.
        if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
            self.open.pop()
        part, says = self.part(), self.says(tag, attrs)
        if says is not None:
            part = Part(says, part)
            self.parts_found.append(part)
        self.open.append((tag, part))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.flush()
        if any(name == tag for name, _ in self.open):
            while True:
                name, _ = self.open.pop()
                self.unseen = max(0, self.unseen - (name in UNSEEN))
                self.links = max(0, self.links - (name == "a"))
                if name == tag:
                    break

    def handle_data(self, data):
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def first_pass(blocks: list[Block], parts: list[Part]) -> list[bool | None]:
    """True for main text, False for the rest, null where the neighbours must tell.

    ``parts`` are those of the page, outer ones first.
    """
    running, total = [b.running() for b in blocks], 0
    for block, runs in zip(blocks, running):
        article = block.part is not None and block.part.says and block.linked <= LINKED
        if runs or article:
            # Short text of an article counts as much as a paragraph.
            weight = max(LONG, len(block.text))
            total += weight
            if block.part:
                block.part.weight += weight
    for part in reversed(parts):
        if part.around:
            part.around.weight += part.weight
    marked = any(part.says and part.weight >= VERY_LONG for part in parts)
    said: dict[Part | None, bool | None] = {None: None}
    for part in parts:
        outweighed = not marked and not part.says and part.weight > OUTWEIGHED * (total - part.weight)
        said[part] = said[part.around] if outweighed else part.says

    labels: list[bool | None] = []
    for block, runs in zip(blocks, running):
        if block.linked > LINKED:
            labels.append(None if block.heading and said[block.part] is not False else False)
        elif runs and (said[block.part] is None or (len(block.text) >= VERY_LONG and not marked)):
            labels.append(True)
        else:
            labels.append(said[block.part])
    # The heading of a text that outweighs its surroundings belongs to it.
    for i in range(len(blocks) - 2, -1, -1):
        if blocks[i].heading and labels[i + 1] and blocks[i].part is blocks[i + 1].part:
            labels[i] = True
    return labels


def second_pass(labels: list[bool | None], headings: list[bool]) -> list[bool]:
    """Open blocks take the label of the nearest decided one.

    If two are as near, headings go with the next and other blocks with the one before.

    Without any decided block all of them are main text.
    """
    near: list[tuple[int, bool] | None] = [None] * len(labels)
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last = None
        for i in order:
            if labels[i] is not None:
                last = i
            if last is not None and (near[i] is None or abs(i - last) < near[i][0] + headings[i]):
                near[i] = (abs(i - last), labels[last])
    return [True if n is None else n[1] for n in near]


def main_text(html: str | None) -> str:
    """The blocks of main text of a page, one a line; empty for null, empty or textless pages."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    kept = second_pass(first_pass(reader.blocks, reader.parts_found), [b.heading for b in reader.blocks])
    return "\n".join(b.text for b, keep in zip(reader.blocks, kept) if keep)


@F.pandas_udf(T.StringType())
def extract_main_text(html: pd.Series) -> pd.Series:
    """Column of main texts of a column of pages."""
    return html.map(main_text)
