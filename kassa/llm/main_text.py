"""Extract the main text of web pages.

A page is cut into blocks of text. Elements made for something else than
reading go first. Of the rest, long blocks with common words and few links
are text and blocks of links are not; what is too short to tell takes the
label of the nearest block that could be told. So does a linked headline or
paragraph of an article, unless it is one of a list of links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
the of and to in is that it for was on with as by at are this be from or an have not but they which you were
der die das und in zu den von mit ist im für auf dem nicht ein eine als auch es an werden aus er hat dass sie nach
de la le et les des en un du une que est pour qui dans par sur pas au plus avec ce il ne se sont
el los las y del se por con no para su al lo como más pero sus le ha
di che è il per una sono della con non si da gli
o a e do da em um para com não uma os no na
het een van dat op te zijn voor met niet
""".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("script style template noscript iframe svg math object canvas audio video head".split())
#: Elements around menus, margins and input.
MARGINS = frozenset("nav footer aside form menu dialog button select textarea fieldset".split())
#: Names in class, id or role that mark such elements, alone or with companions: "nav", "site-nav", but not "with-nav".
MARGIN_NAMES = frozenset("""
ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice alert popup modal
newsletter subscribe signup login search sidebar nav navbar navigation menu breadcrumb breadcrumbs footer masthead comment comments
disqus replies respond related recommended share sharing social widget pagination contentinfo complementary
""".split())
COMPANIONS = frozenset("""
site page main top bottom left right primary secondary global header bar box block wrapper wrap container area section list item items
link links form inner outer panel unit slot post posts article articles body title button buttons icon icons overlay message wp js
""".split())
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul
""".split())
SINGLE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SHORT, LONG = 70, 200
#: So many linked headings or paragraphs in a row are a list of links.
LIST = 3


@dataclass
class Block:
    text: str
    linked: int
    #: Whether it lies in an article, and whether it is a heading or paragraph there.
    inside: bool = False
    single: bool = False

    @cached_property
    def common(self) -> tuple[int, int]:
        """How many of its words are stop words, and how many words it has."""
        words = self.text.lower().split()
        return sum(w.strip(".,;:!?") in STOP_WORDS for w in words), len(words)

    def label(self, listed: bool) -> bool | None:
        """True for text, false for a list of links, none if it can't be told.

        Where the page's language is none of the ``listed`` ones, length and links alone decide.
        """
        if self.linked > 0.5 * len(self.text):
            return False
        if len(self.text) < SHORT or self.linked > 0.2 * len(self.text):
            return None
        if not listed:
            return True if 2 * len(self.text) >= LONG else None
        common, words = self.common
        return True if common >= (0.1 if len(self.text) >= LONG else 0.2) * words else None


def in_listed_language(blocks: list[Block]) -> bool:
    """Whether a tenth of the words outside of links are stop words; in every listed language far more are."""
    counts = [b.common for b in blocks if 2 * b.linked <= len(b.text)]
    return 10 * sum(common for common, _ in counts) >= sum(words for _, words in counts)


@dataclass(eq=False)
class Part:
    """An article or main element, or one that is left out unless it turns out to hold the page's text."""

    name: str
    above: Part | None
    marginal: bool


class Around(NamedTuple):
    """What the open elements say about text within them."""

    hidden: bool = False
    linked: bool = False
    part: Part | None = None
    inside: bool = False
    single: bool = False


@dataclass
class Piece:
    """Text between two tags; one without text ends a block."""

    text: str = ""
    around: Around | None = None


def marks_margin(attributes: str) -> bool:
    """Whether a whole name in class, id or role says that the element is marginal."""
    names = " ".join(value.strip("\"'") for value in NAMES.findall(attributes)).lower().split()
    return any(not words.isdisjoint(MARGIN_NAMES) and words <= MARGIN_NAMES | COMPANIONS
               for words in (set(re.findall("[a-z]+|[^\x00-\x7f]+", name)) for name in names))


def pieces_of(html: str) -> tuple[list[Piece], list[Part]]:
    """The page's text in order, without what is never shown, and the parts it lies in."""
    pieces: list[Piece] = []
    parts: list[Part] = []
    at = 0
    open_tags: list[tuple[str, Around]] = []
    open_names: Counter[str] = Counter()

    def close() -> str:
        name = open_tags.pop()[0]
        open_names[name] -= 1
        return name

    def enter(name: str, around: Around) -> None:
        open_tags.append((name, around))
        open_names[name] += 1

    while at < len(html):
        tag = TAG.search(html, at)
        text = unescape(html[at:tag.start() if tag else len(html)])
        around = open_tags[-1][1] if open_tags else Around()
        if text and not around.hidden:
            pieces.append(Piece(text, around))
        name = (tag[2] or "").lower() if tag else ""
        at = tag.end() if tag else len(html)
        if name in BLOCKS or not tag:
            pieces.append(Piece())
        elif name == "br" and not around.hidden:
            pieces.append(Piece(" ", around))
        if not name or name in VOID:
            continue
        if tag[1]:
            if open_names[name]:
                while close() != name:
                    pass
        elif name in HIDDEN and name != "head":
            end = re.compile(f"</{re.escape(name)}", re.I).search(html, at)
            at = end.start() if end else len(html)
            enter(name, around._replace(hidden=True))
        elif not tag[0].endswith("/>"):
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                close()
            if name == "body":
                open_tags.clear()
                open_names.clear()
            hidden, linked, part, inside, single = open_tags[-1][1] if open_tags else Around()
            marginal = name in MARGINS or (name == "header" and not inside) or (
                name not in ("html", "body", "main") and marks_margin(tag[3] or ""))
            if marginal or name in ("article", "main"):
                part = Part(name, part, marginal)
                parts.append(part)
            inside = inside or name in ("article", "main")
            single = inside and name in SINGLE if name in BLOCKS else single
            enter(name, Around(hidden or name == "head", linked or name == "a", part, inside, single))
    return [*pieces, Piece()], parts


def joined(pieces: list[Piece], out: set[Part]) -> Iterator[tuple[Block, Part | None]]:
    """The blocks that the pieces outside of ``out`` make up, each with the part where it begins."""
    held: list[Piece] = []
    for piece in pieces:
        if piece.text:
            if piece.around.part not in out:
                held.append(piece)
        elif held:
            if whole := " ".join("".join(p.text for p in held).split()):
                first = held[0].around
                yield Block(whole, sum(len(" ".join(p.text.split())) for p in held if p.around.linked), first.inside, first.single), first.part
            held = []


def left_out(pieces: list[Piece], parts: list[Part]) -> set[Part]:
    """The marginal parts and all within them, but for those that hold an article or most of the page's running text.

    An article within an article, or one less than half as long as the longest, is a comment or a teaser and saves nothing.
    """
    if not any(p.marginal for p in parts):
        return set()
    blocks = list(joined(pieces, set()))

    def sums(amounts: Iterator[tuple[Part | None, int]]) -> Counter[Part | None]:
        """The amounts that lie in each part; in none stands for the whole page."""
        held = Counter()
        for part, n in amounts:
            held[part] += n
        for p in reversed(parts):  # inner ones first
            held[p.above] += held[p]
        return held

    unlinked = sums((part, max(0, len(block.text) - block.linked)) for block, part in blocks)
    articles: set[Part] = set()
    within, around = {None: False}, {None: 0}  # whether an article is around the part, and how many of the articles are
    for p in parts:
        if p.name in ("article", "main") and not p.marginal and unlinked[p] and not within[p.above]:
            articles.add(p)
        within[p] = within[p.above] or p.name == "article"
        around[p] = around[p.above] + (p in articles)
    longest = max((unlinked[p] for p in articles if p.name == "article"), default=0)
    saved: set[Part | None] = {None}
    for p in articles:
        if p.name == "main" or 2 * unlinked[p] >= longest:
            while p not in saved:
                saved.add(p)
                p = p.above
    # Only where no article lies elsewhere can a marginal part hold most of the text.
    if unsure := [p for p in parts if p.marginal and p not in saved and around[p] == len(articles)]:
        listed = in_listed_language([block for block, _ in blocks])
        running = sums((part, len(block.text)) for block, part in blocks if block.label(listed))
        saved.update(p for p in unsure if 2 * running[p] > running[None])
    out: set[Part] = set()
    for p in parts:
        if p.above in out or (p.marginal and p not in saved):
            out.add(p)
    return out


def blocks_of(html: str) -> list[Block]:
    """The page's blocks of text in order, without what lies in hidden or marginal elements."""
    pieces, parts = pieces_of(html)
    return [block for block, _ in joined(pieces, left_out(pieces, parts))]


def main_text(html: str | None) -> str:
    """The text of the page's article, one line per block; empty if the page is null or has none."""
    blocks = blocks_of(html or "")
    labels, listed = [], in_listed_language(blocks)
    for (label, _, single), run in groupby((b.label(listed), b.inside, b.single) for b in blocks):
        n = len(list(run))
        labels += [None if label is False and single and n < LIST else label] * n
    before, after, last = [], [], None
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        before.append(last)
    last = None
    for i in range(len(labels) - 1, -1, -1):
        last = (i, labels[i]) if labels[i] is not None else last
        after.append(last)
    kept = []
    for i, (block, left, right) in enumerate(zip(blocks, before, reversed(after))):
        # Links around an article say nothing about what is in it.
        near = sorted((abs(i - at), not good) for at, good in filter(None, (left, right)) if good or blocks[at].inside or not block.inside)
        if not near or not near[0][1]:  # at equal distance the text wins
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(html: Column) -> Column:
    """``main_text`` of each page as a string column."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)
