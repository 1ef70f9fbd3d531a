"""Main text of web pages by composite text density.

The density of a node is its characters per tag, raised where few of them are
links. Article text is dense and menus are not. The node whose children's
densities have the largest sum holds the article; the smallest density on the
path from it up to the body is the threshold below which other parts of the
page are left out.

Menus, forms, comments and the like are left out beforehand where their element
or class says so, unless the page's article is inside them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from operator import sub

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)", re.S)
_TAG_BREAK = re.compile("[>\"']")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg annotation "
                 "annotation-xml".split())
_MATH = frozenset("math mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup "
                  "msup mtable mtd mtext mtr munder munderover semantics".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp "
                    "small span strong sub sup time tt u var".split()) | _MATH
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold no article text, unless they are around the whole article.
_ASIDE = frozenset("nav footer aside form button select dialog menu head".split()) | _RAW
# Classes, ids and roles that mark such parts.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split())
_ARTICLE = frozenset(("article", "main"))
# An element that a new one of the same kind ends, and what keeps them apart.
_ENDED_BY = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"),
             "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
             "option": ("option",)}
_ROOT = 0


class _Page:
    """The nodes of a page in document order, with counts of their own content."""

    def __init__(self) -> None:
        self.parent, self.tag, self.end = [-1], ["html"], [0]
        self.chars, self.tags = [0], [0]
        self.link_chars, self.link_tags = [0], [0]
        self.asides: list[int] = []  # nodes that look like no part of an article
        # (node, its text as pieces with the node of each) in page order
        self.blocks: list[tuple[int, list[tuple[int, str]]]] = []

    def open(self, parent: int, tag: str, linked: bool) -> int:
        self.parent.append(parent)
        self.tag.append(tag)
        self.chars.append(0)
        self.tags.append(1)
        self.link_chars.append(0)
        self.link_tags.append(int(linked))
        self.end.append(0)
        return len(self.tag) - 1


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body") or tag in _ARTICLE | _HEADINGS | _INLINE:
        return False  # headings often carry an id made from their own words
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower()
    return not _ASIDE_NAMES.isdisjoint(names.split())


def _tag_end(source: str, at: int, last: dict[str, int]) -> int:
    """Where the ``>`` stands that ends a tag; the end of ``source`` if there is none.

    ``last`` has the place of the last quote of each kind: an opening quote that
    none follows is an ordinary character.
    """
    while found := _TAG_BREAK.search(source, at):
        at = found.start()
        if source[at] == ">":
            return at
        at = source.find(source[at], at + 1) + 1 if at < last[source[at]] else at + 1
    return len(source)


def _parse(source: str) -> _Page:
    page = _Page()
    stack = [_ROOT]
    bases = [0]  # for every open node, where in the stack the block around it is
    open_tags: Counter[str] = Counter()
    last = {quote: source.rfind(quote) for quote in "\"'"}
    text: list[tuple[int, str]] = []
    links = articles = at = 0

    def flush() -> None:
        if text:
            page.blocks.append((block_node, text.copy()))
            text.clear()

    def close(depth: int) -> None:
        nonlocal links, articles
        while len(stack) > depth:
            node = stack.pop()
            bases.pop()
            open_tags[page.tag[node]] -= 1
            links -= page.tag[node] == "a"
            articles -= page.tag[node] in _ARTICLE
            page.end[node] = len(page.tag)

    block_node = _ROOT
    while True:
        token = _TOKEN.search(source, at)
        piece = source[at:token.start() if token else len(source)]
        if piece:
            piece = html.unescape(piece)
            text.append((stack[-1], piece))
            size = len(piece) - piece.count(" ")
            page.chars[stack[-1]] += size
            page.link_chars[stack[-1]] += size if links else 0
        if token is None:
            break
        at = token.end()
        if not token[2]:
            continue
        end = _tag_end(source, at, last)
        attributes, at = source[at:end], end + 1
        closing, tag = bool(token[1]), token[2].lower()
        if tag not in _INLINE and tag != "br":
            flush()
        if tag == "br":
            text.append((stack[-1], " "))
        if closing:
            if open_tags[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if page.tag[stack[i]] == tag))
        elif tag in _VOID:
            page.tags[stack[-1]] += 1
        elif tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        else:
            if tag in _ENDED_BY or tag not in _INLINE:
                if page.tag[stack[bases[-1]]] in _ENDED_BY.get(tag, ("p",)):
                    close(bases[-1])
            aside = _is_aside(tag, attributes, articles > 0)
            links += tag == "a"
            articles += tag in _ARTICLE
            bases.append(bases[-1] if tag in _INLINE else len(stack))
            stack.append(page.open(stack[-1], tag, links > 0))
            open_tags[tag] += 1
            if aside:
                page.asides.append(stack[-1])
        block_node = stack[-1]
    flush()
    close(0)
    return page


def _left_out(page: _Page) -> list[bool]:
    """Which nodes are in a part that looks like no article and does not hold the page's own.

    That is the longest article and the longest main element or, on a page
    without article elements, whatever holds most of the text outside links.
    """
    left_out = [False] * len(page.tag)
    if not page.asides:
        return left_out
    before = [0, *accumulate(map(sub, page.chars, page.link_chars))]

    def size(node: int) -> int:
        return before[page.end[node]] - before[node]

    held = [max(nodes, key=size) for name in _ARTICLE
            if (nodes := [n for n, tag in enumerate(page.tag) if tag == name])]
    has_article = "article" in page.tag
    for node in page.asides:
        end = page.end[node]
        if not (left_out[node] or any(node < n < end for n in held)
                or not has_article and 2 * size(node) > before[-1]):
            left_out[node:end] = [True] * (end - node)
    return left_out


def _densities(page: _Page, left_out: list[bool]) -> list[float]:
    """Composite text density of every node; turns the page's counts into subtree sums."""
    counts = (page.chars, page.tags, page.link_chars, page.link_tags)
    for node in range(len(page.tag) - 1, 0, -1):
        for count in counts:
            if left_out[node]:
                count[node] = 0
            else:
                count[page.parent[node]] += count[node]
    body_share = page.link_chars[_ROOT] / max(page.chars[_ROOT], 1)
    found = []
    for chars, tags, link_chars, link_tags in zip(*counts, strict=True):
        if not chars:
            found.append(0.0)
            continue
        tags, link_tags = max(tags, 1), max(link_tags, 1)
        base = math.log(chars / max(chars - link_chars, 1) * link_chars
                        + body_share * chars + math.e)
        ratio = chars / max(link_chars, 1) * tags / link_tags
        found.append(chars / tags * max(math.log(ratio), 0.0) / math.log(max(base, 1.0) + 1.0))
    return found


def main_text(source: str | None) -> str:
    """The article of an HTML page: its blocks in page order, joined by one space.

    Null, empty and text-free pages give an empty text. Unclosed and stray tags
    are tolerated.
    """
    if not source:
        return ""
    page = _parse(source)
    left_out = _left_out(page)
    around = list(range(len(page.tag)))  # the nearest node that is not left out
    for node in range(1, len(around)):
        if left_out[node]:
            around[node] = around[page.parent[node]]
    blocks = []
    for node, pieces in page.blocks:
        text = " ".join("".join([t for n, t in pieces if not left_out[n]]).split())
        if text:
            blocks.append((around[node], text))
    if not blocks:
        return ""
    kept = _kept(page, _densities(page, left_out))
    return " ".join(text for node, text in blocks if kept[node])


def _kept(page: _Page, density: list[float]) -> list[bool]:
    """Which nodes belong to the article."""
    count = len(density)
    sums = [value if page.end[node] == node + 1 else 0.0 for node, value in enumerate(density)]
    for node in range(1, count):
        sums[page.parent[node]] += density[node]

    best = list(range(count))  # the node of each subtree with the largest sum, the first of equals
    for node in range(count - 1, 0, -1):
        parent = page.parent[node]
        if sums[best[node]] > sums[best[parent]] or (
                sums[best[node]] == sums[best[parent]] and best[node] < best[parent]):
            best[parent] = best[node]
    whole = [-1] * count  # the outermost article element around each node
    for node in range(1, count):
        above = whole[page.parent[node]]
        whole[node] = node if above < 0 and page.tag[node] in _ARTICLE else above

    threshold, node = density[best[_ROOT]], best[_ROOT]
    while node != -1:
        threshold = min(threshold, density[node])
        node = page.parent[node]

    kept = [False] * count
    pending = [_ROOT]
    while pending:
        node = pending.pop()
        if kept[node] or density[node] < threshold:
            continue
        chosen = best[node] if whole[best[node]] < 0 else whole[best[node]]
        if not kept[chosen]:
            kept[chosen:page.end[chosen]] = [True] * (page.end[chosen] - chosen)
        child = node + 1
        while child < page.end[node]:
            pending.append(child)
            child = page.end[child]
    return kept


def extract_main_text(source: Column) -> Column:
    """``main_text`` of a column."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)
    return of(source)
