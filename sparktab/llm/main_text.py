"""The main text of web pages by composite text density.

For every element the characters per tag are computed, lowered where much of the text is links.
The element whose children have the largest sum of densities holds the article. The least density
on the way from it up to the body is the threshold that neighbours of that way must reach to
belong to the article too. Text that stands directly in an element counts as a child of it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from sparktab.llm.batches import schema_with, text_slices

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>
    | <(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*+)>""", re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
                    re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall

# elements whose content is not text to read
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math"}
# elements that hold page furniture by definition
FURNITURE = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu", "object",
             "audio", "video", "canvas", "datalist"}
# elements that hold furniture, or the whole page
FORMS = {"form", "fieldset"}
# words in class, id and role that name furniture, or a wrapper of the page that has some
FURNITURE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner",
                   "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
                   "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "login",
                   "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
                   "notices", "pagination", "popup", "promo", "related", "replies", "search",
                   "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
                   "subscribe", "toolbar", "widget"}
# of these, what can be longer than the article: readers' replies and advertisements
EXTRA_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "disqus",
               "replies"}
# a name that starts or ends so tells what an element has, not what it is
HAS, STATE = {"has", "with", "no", "without"}, {"open", "closed", "enabled", "disabled"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del",
          "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "ruby", "rp", "rt",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}
# an element of the second kind ends an open one of the first
ENDS = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
        "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
WHOLE = {"article", "main"}


class Node:
    """A block element with its blocks of text and child elements in page order, or, with
    ``text``, a block of text."""

    __slots__ = ("name", "parent", "parts", "text", "skip", "named", "whole", "extra", "plain", "chars",
                 "tags", "link_chars", "link_tags", "density")

    def __init__(self, name: str, parent: Node | None, skip: bool = False, named: str = ""):
        self.name, self.parent, self.parts, self.skip, self.named = name, parent, [], skip, named
        # whether an article is around it, and the nearest element around it that is named extra
        self.whole = name in WHOLE or parent is not None and parent.whole
        self.extra = self if named == "extra" else parent and parent.extra
        self.text = ""
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is hidden or furniture whatever it holds."""
    return (name in FURNITURE or name == "header" and not in_article
            or bool(attributes) and HIDDEN.search(attributes) is not None)


def named_as(name: str, attributes: str) -> str:
    """"extra" or "furniture" if the names of an element say so, else nothing."""
    found = "furniture" if name in FORMS else ""
    if not attributes or name in WHOLE:
        return found
    for names in NAMES.findall(attributes):
        for each in "".join(names).split():
            words = [w.lower() for w in NAME_WORDS(each)]
            if not words or words[0] in HAS or FURNITURE_WORDS.isdisjoint(words):
                continue
            if not EXTRA_WORDS.isdisjoint(words) and words[-1] not in STATE:
                return "extra"
            found = "furniture"
    return found


def parse(html: str) -> Node:
    """The block elements of a page; missing and stray end tags are tolerated."""
    root = node = Node("body", None)
    at, link, text = 0, 0, []
    tags = link_tags = link_chars = 0       # of the open block of text
    opened: Counter[str] = Counter()        # elements around the node, by name
    endless = set()                         # inline elements without a further end tag

    def block():
        nonlocal tags, link_tags, link_chars
        words = unescape("".join(text)).split()
        text.clear()
        into = node
        if words:
            into = Node("", node, node.skip)
            into.text = " ".join(words)
            into.chars = len(into.text)
            node.parts.append(into)
        into.tags += tags
        into.link_tags += link_tags
        into.link_chars += link_chars
        tags = link_tags = link_chars = 0

    while True:
        mark = MARKUP.search(html, at)
        if not node.skip:
            piece = html[at:mark.start() if mark else len(html)]
            text.append(piece)
            if link:
                link_chars += len(piece.strip())
        if not mark:
            break
        at = mark.end()
        name = (mark[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not mark[1] and not mark[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name in INLINE:
            if name == "br":
                text.append(" ")
            if name == "a":
                link = not mark[1]
                link_tags += link
            tags += not mark[1]
            if not mark[1] and mark[3] and name not in VOID | endless and is_furniture(
                    name, mark[3], True):
                end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                if end:         # hidden: leave out up to its end
                    at, link = end.end(), link and name != "a"
                else:
                    endless.add(name)
            continue
        block()
        if name in ("html", "body"):
            continue
        if mark[1]:
            if opened[name]:
                link, closed = 0, None
                while closed != name:
                    closed, node = node.name, node.parent
                    opened[closed] -= 1
            continue
        link = 0
        while node.parent and (node.name == "p" or name in ENDS and node.name in (ENDS[name] or ())):
            opened[node.name] -= 1
            node = node.parent
        if name in VOID:
            node.tags += 1
            continue
        if name == "h1":        # the title of the page: what it is in holds the article
            while node.extra and node.extra.named == "extra":
                node.extra.named = "furniture"
                node.extra = node.extra.parent.extra
        node = Node(name, node, node.skip or is_furniture(name, mark[3], node.whole),
                    named_as(name, mark[3]))
        node.parent.parts.append(node)
        opened[name] += 1
    block()
    return root


def _drop_named(root: Node) -> None:
    """Mark what is furniture by its names only: replies and advertisements, then whatever
    else does not hold most of the text outside links. Neither go if no such text would be left."""
    nodes = [root]
    for node in nodes:
        nodes += [x for x in node.parts if not x.skip]
    if not any(n.named for n in nodes):
        return
    for kind in ("extra", "furniture"):
        for node in reversed(nodes):
            node.plain = max(0, node.chars - node.link_chars) + sum(
                x.plain for x in node.parts if not x.skip)
        gone, kept = [], [root]
        for node in kept:
            for x in node.parts:
                if not x.skip:
                    goes = x.named == kind and (kind == "extra" or 2 * x.plain <= root.plain)
                    (gone if goes else kept).append(x)
        if not root.plain or sum(x.plain for x in gone) < root.plain:
            for x in gone:
                x.skip = True


def _measure(root: Node) -> list[Node]:
    """All elements that are no furniture and their texts, parents first, with totals and
    densities."""
    _drop_named(root)
    nodes = [root]
    for node in nodes:
        node.parts = [x for x in node.parts if not x.skip]
        nodes += node.parts
    for node in reversed(nodes[1:]):
        up = node.parent
        up.chars += node.chars
        up.tags += node.tags - bool(node.text)      # a text is no tag of its own
        up.link_chars += node.link_chars
        up.link_tags += node.link_tags
    links = root.link_chars / max(1, root.chars)
    for n in nodes:
        chars, link_chars = n.chars, min(n.link_chars, n.chars)
        if not chars:
            n.density = 0.0
            continue
        base = log(chars * link_chars / max(1, chars - link_chars) + links * chars + e)
        share = chars / max(1, link_chars) * n.tags / max(1, n.link_tags)
        n.density = chars / n.tags * log(max(share, 1.0)) / log(base + 1.0)
    return nodes


def _blocks(parts: list[Node]) -> Iterator[str]:
    left = parts[::-1]
    while left:
        node = left.pop()
        if node.text:
            yield node.text
        left += node.parts[::-1]


def main_text(html: str) -> str:
    """The blocks of a page's article, joined by blank lines; empty if the page has no text."""
    root = parse(html)
    nodes = _measure(root)
    best = max(nodes, key=lambda n: sum(x.density for x in n.parts))
    path, node = [best], best
    while node.parent:
        node = node.parent
        path.append(node)
    least = min(n.density for n in path)
    before, after = [], []      # of the chosen subtree, from the inside out
    for inner, outer in zip(path, path[1:]):
        at = next(i for i, x in enumerate(outer.parts) if x is inner)
        dense = [x.density >= least for x in outer.parts]
        before += [x for x, keep in zip(outer.parts[:at][::-1], dense[:at][::-1]) if keep]
        after += [x for x, keep in zip(outer.parts[at + 1:], dense[at + 1:]) if keep]
    return "\n\n".join(_blocks(before[::-1] + best.parts + after))


def extract_main_text(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """``pages`` without ``html``, with the main text of each page in ``column``.

    A column of that name is replaced. Null or empty pages give an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html):
            texts = [main_text(x or "") for x in batch.column(html).to_pylist()]
            kept = [n for n in batch.schema.names if n != html]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(texts, pa.string())],
                                             [*kept, column])

    plain = pages.drop(*{column} - {html})
    return plain.mapInArrow(run, schema_with(plain.drop(html), **{column: "string"}))
