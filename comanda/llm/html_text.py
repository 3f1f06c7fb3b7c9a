"""Main text of web pages, found where the pages of a host agree that it is.

Each page scores its containers by the text in their paragraphs and votes for
the path of the best one, or of the parent that holds the rest of the article. Paths are made of tags and classes without numbers,
so pages made from one template vote alike. Spark counts the votes per host,
and every page is read again at the path that won, which corrects pages that
would have picked a long comment or a notice by themselves.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from comanda.llm.tokens import balanced, output_schema

#: Comments, elements whose content isn't text, tags, and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?:\s[^>]*)?/>"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|object)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>"""
    r"|<[!?/][^>]*>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that hold other blocks and can be the place of the main text.
CONTAINERS = frozenset("html body main article section div td center blockquote figure details".split())
#: Elements that are never main text.
ASIDES = frozenset("head nav header footer aside form button select menu dialog".split())
#: Words in classes, ids and roles of elements that aren't main text.
ASIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement sponsor sponsored promo banner popup cookie cookies consent notice alert nav "
    "navigation navbar menu breadcrumb breadcrumbs sidebar side aside header masthead footer foot comment comments "
    "disqus respond reply replies related recommended share sharing social subscribe newsletter signup login search "
    "widget pagination pager".split())
#: Words that mark adverts inside a line of text too, where the others have more meanings.
ADVERT_WORDS = frozenset("ad ads adsbygoogle advert advertisement sponsor sponsored promo".split())
#: First words of names that tell how an element looks or what it lacks, as has-sidebar and no-comments.
MODIFIERS = frozenset("has have no not non without with hide hidden show is".split())
#: Words that tell of readers' texts, which can be longer than the main text.
READERS = frozenset("comment comments disqus respond reply replies".split())
#: Elements that start and end a block of text.
BLOCKS = CONTAINERS | ASIDES | frozenset(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre table tr th thead tbody tfoot caption figcaption hr address "
    "fieldset legend summary option".split())
#: Elements whose end may be left out: each ends the open ones named here, but none outside its own list or table.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
        "tr": ("tr", "td", "th")}
LISTS = frozenset("ul ol dl menu table".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


class Container(NamedTuple):
    """An element that holds blocks; parent is its place in the list of containers."""

    tag: str
    path: str
    parent: int
    aside: bool


def parse(page: str) -> tuple[list[Container], list[tuple[int, str, int]]]:
    """The containers of a page, and its blocks: (container, text, characters of it in links)."""
    containers = [Container("", "", -1, False)]
    blocks: list[tuple[int, str, int]] = []
    stack: list[tuple[str, int]] = [("", 0)]  # open elements that are or hold blocks, with their container
    pending: list[str] = []
    doubtful: set[int] = set()  # containers that are aside unless they hold most of the text
    link = linked = at = 0
    unseen, nested, depth_at = "", 0, 0  # the inline element whose text is left out, those of its kind in it, and where it began

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pending)).split())
        if text:
            blocks.append((stack[-1][1], text, min(linked, len(text))))
        pending.clear()
        linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at and not unseen:
            pending.append(page[at:m.start()])
            linked += link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if unseen and tag == unseen:
            nested += -1 if m[2] else 1
            unseen = unseen if nested else ""
        elif tag and not unseen and not m[2] and m[4] and tag not in BLOCKS and tag not in VOID and _left_out(m[4]):
            unseen, nested, depth_at = tag, 1, len(stack)
        if tag == "a":
            link = 0 if m[2] else 1
        elif tag == "br":
            pending.append(" ")
        elif tag in BLOCKS:
            flush()
            if stack[-1][0] == "p" and not m[2]:
                stack.pop()  # a new block ends an open paragraph
            if m[2] or tag in ENDS:
                depth = _open(stack, (tag,) if m[2] else ENDS[tag], tag in ENDS)
                if depth:
                    del stack[depth:]
                    if len(stack) < depth_at:
                        unseen = ""  # it can't go on after the block around it
            if m[2] or tag in VOID:
                continue
            hidden = _hidden(m[4])
            if tag in CONTAINERS or tag in ASIDES or hidden or NAMES.search(m[4]):
                parent = stack[-1][1]
                named = 0 if tag in ("html", "body") else _named_aside(m[4])
                aside = containers[parent].aside or tag in ASIDES or named == 2
                if (named == 1 or hidden) and not aside:
                    doubtful.add(len(containers))
                containers.append(Container(tag, f"{containers[parent].path}/{tag}{_classes(m[4])}", parent, aside))
                stack.append((tag, len(containers) - 1))
            else:
                stack.append((tag, stack[-1][1]))  # so that its end doesn't close an outer element
    if not unseen:
        pending.append(page[at:])
    flush()
    return _without_doubt(containers, blocks, doubtful) if doubtful else containers, blocks


def _open(stack: list[tuple[str, int]], tags: tuple[str, ...], inside: bool) -> int:
    """The place of the open element that a tag ends, or 0; with ``inside``, only within the innermost list or table."""
    found = 0
    for i in range(len(stack) - 1, 0, -1):
        if stack[i][0] in tags:
            found = i
            if len(tags) == 1:
                break
        elif inside and stack[i][0] in LISTS:
            break
    return found


def _hidden(attributes: str) -> bool:
    """Whether an element isn't shown, by its own attributes."""
    return ("hidden" in attributes.lower() or "none" in attributes.lower()) and any(
        name.lower() == "hidden" or name.lower() == "style" and UNSEEN.search(value)
        for name, value in ATTRIBUTE.findall(attributes))


def _left_out(attributes: str) -> bool:
    """Whether an element inside a line of text is an advert or isn't shown."""
    names = " ".join(x for n in NAMES.findall(attributes) for x in n).lower().split()
    return not ADVERT_WORDS.isdisjoint(names) or _hidden(attributes)


def _named_aside(attributes: str) -> int:
    """Whether the classes, ids and roles of an element say that it isn't main text: 2 yes, 1 perhaps, 0 no.

    A whole name says so, and part of a name perhaps, as in sidebar-left and layout-sidebar.
    """
    sure = 0
    for name in " ".join(x for n in NAMES.findall(attributes) for x in n).lower().split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if words and words[0] not in MODIFIERS and not ASIDE_WORDS.isdisjoint(words):
            sure = max(sure, 2 if len(words) == 1 or not READERS.isdisjoint(words) else 1)
    return sure


def _without_doubt(containers: list[Container], blocks: list[tuple[int, str, int]], doubtful: set[int]) -> list[Container]:
    """The containers with doubtful ones aside, unless they hold most of the text of the page."""
    below = [0] * len(containers)
    for container, text, _ in blocks:
        if not containers[container].aside:
            below[container] += len(text)
    for i in range(len(containers) - 1, 0, -1):
        below[containers[i].parent] += below[i]
    settled: list[Container] = []
    for i, c in enumerate(containers):
        aside = c.aside or c.parent >= 0 and settled[c.parent].aside or i in doubtful and 2 * below[i] <= below[0]
        settled.append(c._replace(aside=aside))
    return settled


def _classes(attributes: str) -> str:
    """The classes of an element in order, without numbers."""
    found = CLASS.search(attributes)
    names = re.sub(r"[0-9]+", "", next(filter(None, found.groups()), "")).lower().split() if found else []
    return "".join(f".{n}" for n in sorted(set(names)))


def best_path(page: str) -> str | None:
    """The path of the main text: from the container with the most text of its own up to the one that holds all of it.

    Paragraphs, headings and lists belong to the container around them, whatever
    their classes. A parent is taken while it adds text that is neither aside nor
    links. The page as a whole, or what is around an article, is taken only if it
    has text of its own, as a title above the article, since other boxes of a page
    are no part of its main text.
    """
    containers, blocks = parse(page)
    places: list[int] = []  # the container that the text of each element belongs to
    for i, c in enumerate(containers):
        places.append(i if c.parent < 0 or c.tag in CONTAINERS else places[c.parent])
    own, below, scores = [0] * len(containers), [0] * len(containers), {}
    for container, text, linked in blocks:
        if not containers[container].aside:
            path = containers[places[container]].path
            scores[path] = scores.get(path, 0) + len(text) - 2 * linked
            own[places[container]] += max(0, len(text) - 2 * linked)
    if not scores:
        return None
    own_at: dict[str, int] = {}
    below_at: dict[str, int] = {}
    first: dict[str, int] = {}
    for i in range(len(containers) - 1, -1, -1):
        c = containers[i]
        below[i] += own[i]
        if c.parent >= 0:
            below[c.parent] += below[i]
        own_at[c.path] = own_at.get(c.path, 0) + own[i]
        below_at[c.path] = below_at.get(c.path, 0) + below[i]
        first[c.path] = i
    best = max(scores, key=lambda p: (scores[p], p))
    at = first[best]
    while containers[at].tag != "main" and containers[at].parent >= 0:
        inner, at = containers[at].tag, places[containers[at].parent]
        path, tag = containers[at].path, containers[at].tag
        if tag != "main" and (inner == "article" or tag in ("", "html", "body")) and not own_at[path]:
            break
        if below_at[path] > below_at[best]:
            best = path
    return best


def text_at(page: str, paths: list[str]) -> str:
    """The blocks below the first of the paths that has any, or else below the page's own best path."""
    containers, blocks = parse(page)
    for path in [*paths, None]:
        path = best_path(page) if path is None else path
        inside: list[bool] = []
        for c in containers:
            inside.append(not c.aside and (c.path == path or c.parent >= 0 and inside[c.parent]))
        found = [text for container, text, _ in blocks if inside[container]]
        if found:
            return "\n".join(found)
    return ""


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: all columns of ``pages`` (url, html and others) but html, and text.

    Blocks are joined by a line feed in page order, white space in a block is one
    space, and character references are decoded. A null or empty page, or one
    without main text, has an empty text. Pages without a host in their url keep
    to their own best path, and so does a page that has none of its host's paths.
    Repeated rows stay, and count as votes. A column called text is replaced.
    Empty input gives no rows.

    A path needs a hundredth of its host's votes, so a host has at most 100 of
    them, and one row. Votes are summed before they are shuffled, so a host with
    very many pages is no burden.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]
    host = F.lower(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in balanced(batches, "html"):
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(map(best_path, texts), pa.string())],
                                             ["host", "path"])

    votes = (pages.select(host.alias("host"), "html").filter("host <> ''").mapInArrow(vote, "host string, path string")
             .filter("path is not null").groupBy("host", "path").agg(F.count("*").alias("n")))
    totals = votes.groupBy("host").agg(F.sum("n").alias("total"))
    winners = votes.join(totals, "host").filter("100 * n >= total").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("n", "path")), asc=False).getField("path").alias("paths"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in balanced(batches, "html"):
            paths = batch.column("paths").to_pylist()
            found = [text_at(t, p or []) for t, p in zip(texts, paths, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f"kept_{i}") for i in range(len(others))),
                                              pa.array(found, pa.string())], [*others, "text"])

    kept = pages.select(host.alias("host"), "html", *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(others)))
    return kept.join(winners, "host", "left").drop("host").mapInArrow(
        extract, output_schema(pages, others, "text string"))
