"""Main text of web pages: the stretch of a page with the highest score.

A page is a sequence of words and tags. Words score by the elements around
them, tags cost something, and one scan finds the contiguous stretch with the
greatest sum. All weights come from labelled pages, so a layout that scores
badly is mended by adding a page like it, not a rule.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = Path(__file__).with_name("labelled_pages.html")
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|noscript|svg|iframe|select|textarea|button)\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<rest>(?:[^\"'>]++|\"[^\"]*\"|'[^']*'|[\"'])*+)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)|(data-main|data-other)", re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose names say nothing about their text.
PLAIN = INLINE | frozenset(
    "html body div section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th td caption pre "
    "blockquote figure figcaption center details summary".split())
#: Marks of labelled pages.
LABELS = frozenset(["data-main", "data-other"])
#: A paragraph ends where one of these begins.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
                           "p pre section table ul".split())


#: Elements that hold main text, and marks of those that don't, wherever they stand.
MAIN = ("<article>", '<article class="post">', "<main>", '<div id="content">', '<div class="story text">',
        '<div class="article body">', '<div id="main">', '<section class="entry">', "<div>")
OTHER = (
    "ad ads advert advertisement adverts sponsored sponsor promo promotion banner sidebar widget related recommended "
    "trending popular notice notices notification cookie cookies consent gdpr alert comments comment replies reply "
    "responses respond discussion disqus newsletter subscribe subscription signup share sharing social follow menu nav "
    "navbar navigation breadcrumb breadcrumbs toc pager pagination footer header masthead topbar popup modal overlay "
    "disclaimer copyright legal login form search").split()


def layouts() -> list[str]:
    """A made-up page for each element of main text, with every other kind of text inside and after it."""
    text = "<p>Some <a>words</a> and <b>more</b> words</p><h2>A few words</h2><ul><li>Some words</li></ul>"
    main = text + ("<h1>Some words</h1><table><tr><th>Few</th><td>words</td></tr></table><pre>some words</pre><h3>Words</h3>"
                   "<blockquote>Some words</blockquote><figure><figcaption>Some words</figcaption></figure>")
    links = "<ul><li><a>Some words</a></li></ul><h3>Few words</h3>"
    rest = "".join(f'<div class="{mark}" data-other>{text}{links}</div>' for mark in OTHER)
    rest += "".join(f"<{name} data-other>{text}{links}</{name}>" for name in ("aside", "nav", "form", "header", "footer"))
    return [f"{start[:-1]} data-main>{main}{rest}</{re.match('<([a-z]+)', start)[1]}>{rest}" for start in MAIN]


class Piece(NamedTuple):
    """Text between two tags."""

    text: str
    names: frozenset[str]  # names, classes, ids and roles of the elements around it
    parts: frozenset[str]  # parts of such names, as in "content-sidebar"
    home: int | None  # the outermost article or main element around it
    block: int
    tags: tuple[str, ...]  # since the piece before

    @property
    def marks(self) -> frozenset[str]:
        return self.names | self.parts


class Element(NamedTuple):
    name: str
    names: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    home: int | None = None

    def holding(self, name: str, attributes: str, place: int) -> Element:
        """An element within this one, with the names of both."""
        names, parts = {name} - PLAIN, set()
        for value, flag in ATTRIBUTE.findall(attributes):
            if flag:
                names.add(flag.lower())
            for word in value.strip("\"'").lower().split():
                found = re.findall(r"[^\W\d_]+", word)
                (names if len(found) == 1 else parts).update(found)
        if name in ("html", "body"):  # their classes tell what the page has, not what its text is
            return Element(name, frozenset(names & LABELS))
        if name == "main":  # never stands in an element of other text, so names around it are the layout's
            return Element(name, self.names & LABELS | names & (LABELS | {"main"}), frozenset(), self.home or place)
        if name == "article":  # a comment can be one, but "comments-open" or "content-sidebar" tell of the layout
            return Element(name, self.names | names, frozenset(), self.home or place)
        return Element(name, self.names | names, self.parts | parts, self.home)


def pieces(page: str) -> Iterator[Piece]:
    """The page's text in order; scripts, styles, controls and comments are left out."""
    open_elements = [Element("")]
    block, tags, at = 0, [], 0
    space = ""  # white space alone between tags parts the text around it

    def close(name: str) -> None:
        for i in range(len(open_elements) - 1, 0, -1):
            if open_elements[i].name == name:
                del open_elements[i:]
                return

    for token in TOKEN.finditer(page):
        if page[at : token.start()].isspace():
            space = " "
        elif token.start() > at:
            yield Piece(space + page[at : token.start()], *open_elements[-1][1:], block, tuple(tags))
            tags, space = [], ""
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        tags.append(name)
        block += name not in INLINE
        if token["end"]:
            close(name)
        elif name not in EMPTY:
            if name in ENDS_PARAGRAPH and any(x.name == "p" for x in open_elements):
                close("p")
            if not token["rest"].endswith("/"):  # a closed element holds nothing
                open_elements.append(open_elements[-1].holding(name, token["rest"], token.end()))
    if page[at:].strip():
        yield Piece(space + page[at:], *open_elements[-1][1:], block, tuple(tags))


class Weights(NamedTuple):
    word: float
    marks: dict[str, float]
    tags: dict[str, float]

    def of(self, marks: frozenset[str]) -> float:
        return self.word + sum(self.marks.get(mark, 0.0) for mark in marks)


def learn(pages: list[str], rounds: int = 1500, decay: float = 0.0001) -> Weights:
    """Weights from pages whose main text is marked.

    Words: a logistic regression on the elements around them. Tags: how much
    oftener they stand outside the main text, at least a little.
    """
    found = [piece for page in pages for piece in pieces(page)]
    main = np.array(["data-main" in x.marks and "data-other" not in x.marks for x in found], float)
    names = sorted({mark for x in found for mark in x.marks} - LABELS)
    held = np.array([[name in x.marks for name in names] for x in found], float)
    share = np.where(main == 1, 0.5 / main.sum(), 0.5 / (1 - main).sum())
    weights, base = np.zeros(len(names)), 0.0
    for _ in range(rounds):
        error = share * (main - 1 / (1 + np.exp(-(held @ weights + base))))
        weights += 4 * (held.T @ error - decay * weights)
        base += 4 * error.sum()
    where = defaultdict(Counter)
    for piece, inside in zip(found, main):
        where[inside].update(piece.tags)
    odds = main.sum() / (1 - main).sum()
    cost = {tag: max(0.1, float(np.log(odds * (where[0][tag] + 1) / (where[1][tag] + 1)))) for tag in where[0] | where[1]}
    return Weights(max(float(base), 0.5), dict(zip(names, weights.tolist())), cost)


def main_text(page: str, weights: Weights) -> str:
    """The blocks of the best stretch, without the pieces in it that score below zero.

    If all of the page's text scores below zero, that of its article or main
    element is scored by whole names alone.
    """
    found = list(pieces(page))
    scores = [weights.of(piece.marks) for piece in found]
    if max(scores, default=0.0) <= 0:
        scores = [weights.of(piece.names) if piece.home else -1.0 for piece in found]
    best, span, total, start, home = 0.0, (0, 0), 0.0, 0, None
    for i, (piece, score) in enumerate(zip(found, scores)):
        inside = total > 0 and home is not None and piece.home == home
        if not inside:  # within an article, neither tags nor other text end the stretch
            total -= sum(weights.tags.get(tag, 0.1) for tag in piece.tags)
            if total <= 0:
                total, start, home = 0.0, i, piece.home
        if score > 0:
            total += score * len(piece.text.split())
        elif not inside:
            total += score  # a long advert costs no more than a short one
        if total > best:
            best, span = total, (start, i + 1)
    blocks: dict[int, list[str]] = defaultdict(list)
    for piece, score in zip(found[slice(*span)], scores[slice(*span)]):
        if score > 0:
            blocks[piece.block].append((" " if "br" in piece.tags else "") + piece.text)
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(text for text in texts if text)


def extract_text(pages: DataFrame, page: str = "html", text: str = "text", labelled: str | None = None) -> DataFrame:
    """Add the main text of each page as column `text`, replacing one of that name.

    `labelled` holds pages to learn from, in the form of `labelled_pages.html`,
    which is the default; made-up layouts are added. A null or empty page, or one without main text, gives
    an empty string. Character references are decoded, white space within a
    block becomes one space, and blocks are parted by an empty line. Rows are
    never dropped or merged, and a page of any length is read whole.
    """
    if labelled is None:
        labelled = LABELLED_PAGES.read_text(encoding="utf-8")
    weights = learn(labelled.split("<!-- page -->")[1:] + layouts())

    @F.pandas_udf("string")
    def extract(column):
        return column.map(lambda page: main_text(page or "", weights))

    return pages.withColumn(text, extract(F.col(page)))
