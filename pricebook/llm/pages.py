"""Main text of web pages by wrappers induced from the pages of each host.

A page's element tree is aligned with the tree of its host by simple tree
matching. Slots whose text is the same in different articles are the host's
template. Of the slots that vary, the alignment tells articles from the rest: lists of
links, as menus and recommendations are, and groups of like records that follow an
article, as its readers' comments are, are no content. Names of classes only help:
an element named after such a thing is none of the article's, unless the host's
pages have no other article around it.

Wrappers of a host are merged in any order and grouping: every task merges its
own pages first, so a host of any size costs one small tree per task.

A null page has no text, nor has a page without an article. A page whose url names
no host shares one wrapper with all such pages.
"""

from __future__ import annotations

import dataclasses
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from operator import add
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.storage import stored

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.I | re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that are part of the text around them.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
# What belongs to a page and not to its article: elements, and words in class, id or role.
NOT_CONTENT = frozenset("head nav header footer aside form button select menu dialog iframe object".split())
COMMENT_NAMES = frozenset("comment comments commentlist disqus replies reply respond".split())
NOT_CONTENT_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert advertisement banner breadcrumb consent cookie footer header menu nav navigation newsletter notice popup "
    "promo related share sidebar social sponsored subscribe toolbar widget".split())
# Elements that aren't judged by their names; an article may still be a comment.
OUTER = frozenset("html body main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that text flows through. A container that has most of its text in them is an article or a part of one.
FLOW = HEADINGS | frozenset("p ul ol dl table blockquote pre figure".split())
# Different articles from which text that never changes counts as template, and hosts whose trees a task holds at once.
SEEN, HOSTS = 3, 1000
# Copies of a host's rule, so that its pages are joined in several tasks.
SALTS = 16


def label(tag: str, attributes: str) -> str:
    """An element's tag, a mark if its names speak against content, and its classes.

    Ids and numbers are left out: they differ from page to page where elements are the same.
    """
    names = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower()) for m in NAMES.finditer(attributes)]
    if not names:
        return tag
    words = re.split(r"[^a-z]+", " ".join(n for _, n in names))
    against = () if tag in OUTER else COMMENT_NAMES if tag == "article" else NOT_CONTENT_NAMES
    mark = "" if set(words).isdisjoint(against) else "x"
    classes = re.sub(r"\d+", "", " ".join(n for kind, n in names if kind == "class"))
    return f"{tag}.{mark}.{classes}" if mark or classes else tag


@lru_cache(100_000)
def tag_of(label: str) -> str:
    return label.partition(".")[0]


@dataclasses.dataclass(frozen=True, slots=True)
class Block:
    """A piece of text, the labels of the elements around it, their numbers on the page, and its characters in links."""

    path: tuple[str, ...]
    elements: tuple[int, ...]
    text: str
    linked: int


def parse(html: str) -> Iterator[Block]:
    """The text blocks of a page in order."""
    stack, numbers, parts, at, n = [], [], [], 0, 0
    link, linked = False, 0

    def block():
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        found = [Block(tuple(stack), tuple(numbers), text, min(linked, len(text)))] if text else []
        parts.clear()
        linked = 0
        return found

    for m in TOKEN.finditer(html):
        parts.append(html[at:m.start()])
        if link:
            linked += m.start() - at
        at = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            link = not m[2]
        if not name or name in INLINE:
            continue
        if name in VOID:
            parts.append(" ")
            continue
        yield from block()
        if m[2]:
            if name in (tags := [tag_of(s) for s in stack]):
                last = len(tags) - 1 - tags[::-1].index(name)
                del stack[last:], numbers[last:]
            continue
        if stack and (stack[-1] == "p" or tag_of(stack[-1]) == name in ("li", "td", "tr", "option", "dt", "dd")):
            stack.pop()
            numbers.pop()
        stack.append(label(name, m[4]) if m[4] else name)
        numbers.append(n := n + 1)
    parts.append(html[at:])
    yield from block()


@lru_cache(10_000)
def outside(path: tuple[str, ...]) -> bool:
    """Whether a path leads through a menu, a form or the like. An article's own header isn't the page's."""
    tags = [tag_of(x) for x in path]
    return any(t in NOT_CONTENT and not (t == "header" and "article" in tags[:k]) for k, t in enumerate(tags))


def candidates(html: str) -> list[Block]:
    """The page's text blocks outside menus, forms and the like."""
    return [b for b in parse(html) if not outside(b.path)]


@lru_cache(10_000)
def named(path: tuple[str, ...]) -> tuple[tuple[str, ...], ...]:
    """Paths of the elements around a block whose names speak against content."""
    return tuple(path[:depth] for depth, x in enumerate(path, 1) if x.partition(".")[2].startswith("x."))


# A node is [label, pages, text, children, articles, wraps, size, linked, elements]. Text is 0 if there is none and None
# if it varies. Articles are hashes of the pages' whole content, SEEN at most, so that copies of a page count once. Wraps
# counts the pages that have no article beside the element. Size and linked are the characters of its own text on all
# pages, and elements counts its occurrences. Siblings of one label are one node.


def wrapping(blocks: list[Block]) -> set[tuple[str, ...]]:
    """The elements named after something else that the page's article must be in, as there is none beside them."""
    inner, beside = Counter(), Counter()
    marked = {path for b in blocks for path in named(b.path)}
    for b in blocks:
        own = named(b.path)
        for path in marked:
            if path in own:
                inner[path] += len(b.text)
            elif tag_of(b.path[-1] if b.path else "") not in HEADINGS and all(path[:len(o)] == o for o in own):
                beside[path] += len(b.text)
    return {path for path in marked if beside[path] < min(200, inner[path] / 4)}


def tree(blocks: list[Block]) -> list:
    wraps = wrapping(blocks)
    content = "\n".join(b.text for b in blocks if wraps.issuperset(named(b.path)))
    whole = crc32(content.encode("utf-8", "replace"))
    root = ["", 1, 0, [], [whole], 1, 0, 0, 1]
    seen = set()
    for b in blocks:
        node = root
        for depth, (label, element) in enumerate(zip(b.path, b.elements, strict=True), 1):
            child = next((c for c in node[3] if c[0] == label), None)
            if child is None:
                node[3].append(child := [label, 1, 0, [], [whole], int(b.path[:depth] in wraps), 0, 0, 0])
            node = child
            if element not in seen:
                seen.add(element)
                node[8] += 1
        node[2] = crc32(b.text.encode("utf-8", "replace"), node[2])
        node[6] += len(b.text)
        node[7] += b.linked
    return root


def matching(a: list, b: list) -> int:
    """Nodes in the largest matching of two trees that keeps labels, order and ancestors."""
    if a[0] != b[0]:
        return 0
    row = [0] * (len(b[3]) + 1)
    for x in a[3]:
        new = [0]
        for j, y in enumerate(b[3]):
            new.append(max(row[j + 1], new[j], row[j] + matching(x, y)))
        row = new
    return row[-1] + 1


def merge(a: list, b: list) -> list:
    """One tree of two aligned ones, with the nodes that only one of them has."""
    left, right = a[3], b[3]
    if [x[0] for x in left] == [y[0] for y in right]:
        children = [merge(x, y) for x, y in zip(left, right, strict=True)]
    else:
        best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        score = [[matching(x, y) for y in right] for x in left]
        for i in reversed(range(len(left))):
            for j in reversed(range(len(right))):
                best[i][j] = max(best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + score[i][j])
        i = j = 0
        children = []
        while i < len(left) or j < len(right):
            if i < len(left) and j < len(right) and score[i][j] and best[i][j] == best[i + 1][j + 1] + score[i][j]:
                children.append(merge(left[i], right[j]))
                i, j = i + 1, j + 1
            elif j == len(right) or i < len(left) and best[i][j] == best[i + 1][j]:
                children.append(left[i])
                i += 1
            else:
                children.append(right[j])
                j += 1
    text = a[2] if a[2] == b[2] else None
    # The smallest hashes stay, whatever the order of merging.
    return [a[0], a[1] + b[1], text, children, sorted({*a[4], *b[4]})[:SEEN] if text else [], *map(add, a[5:], b[5:])]


def varies(node: list) -> bool:
    return node[2] is None or any(map(varies, node[3]))


def total(node: list, what: int) -> int:
    """A figure of a node and all nodes below it."""
    return node[what] + sum(total(c, what) for c in node[3])


def flows(node: list) -> bool:
    """Whether a container holds most of its text itself or in paragraphs, lists and the like."""
    return tag_of(node[0]) == "article" or 2 * (node[6] + sum(total(c, 6) for c in node[3] if tag_of(c[0]) in FLOW)) >= total(node, 6)


def is_record(node: list) -> bool:
    """Whether pages have several such elements, each made of several parts without a heading of its own, or with links."""
    parts = (node[6] > 0) + len(node[3])
    heading = any(tag_of(c[0]) in HEADINGS for c in node[3])
    return (node[8] >= 2 * node[1] and parts > 1 and tag_of(node[0]) not in ("tr", "td", "section")
            and (not heading or 5 * total(node, 7) >= total(node, 6)))


def beside_articles(host: list) -> set[tuple[str, ...]]:
    """Containers of text that varies but isn't an article: lists of links, and records that follow an article."""
    found, articles = set(), 0

    def visit(node: list, at: tuple[str, ...]) -> None:
        nonlocal articles
        for c in node[3]:
            path, size = (*at, c[0]), total(c, 6)
            if not varies(c) or c[0].partition(".")[2].startswith("x.") and 2 * c[5] < c[1]:
                continue
            if tag_of(c[0]) in HEADINGS:
                continue
            if 10 * total(c, 7) > 6 * size or articles and is_record(c):
                found.add(path)
            elif tag_of(c[0]) in FLOW and not any(is_record(x) for x in c[3]) or flows(c) and tag_of(c[0]) not in FLOW:
                articles += size
            else:
                visit(c, path)

    visit(host, ())
    # A host that has nothing else publishes lists.
    return found if articles else set()


def wrapper(host: list) -> dict:
    """Paths of template text, of containers beside the articles, and of articles in elements named after something else.

    Template text is the same in several articles, and stands on half of the pages at least that have the varying container around
    it. What only near copies of one article hold, such as its table, doesn't.
    """
    fixed, other, wraps = set(), set(), Counter()

    def visit(node: list, at: tuple[str, ...], around: int) -> None:
        if varies(node):
            around = node[1]
        if node[2] != 0:
            (fixed if node[2] is not None and len(node[4]) >= SEEN and 2 * node[1] >= around else other).add(at)
        wraps[at] += 2 * node[5] - node[1]
        for c in node[3]:
            visit(c, (*at, c[0]), around)

    visit(host, (), host[1])
    # Nodes that pages hold in different orders may share a path.
    return {"fixed": sorted(fixed - other), "wraps": sorted(p for p, n in wraps.items() if n > 0 and named(p)[-1:] == (p,)),
            "beside": sorted(beside_articles(host))}


def extract(html: str, rule: dict) -> str:
    """The text of the page's article; blocks are lines."""
    return "\n".join(b.text for b in candidates(html)
                     if b.path not in rule["fixed"] and rule["wraps"].issuperset(named(b.path))
                     and not any(b.path[:k] in rule["beside"] for k in range(1, len(b.path) + 1)))


def _induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hosts: dict[str, list] = {}

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(list(hosts), pa.string()),
                                          pa.array([json.dumps(t) for t in hosts.values()], pa.string())],
                                         names=["host", "tree"])
        hosts.clear()
        return out

    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            if html:
                page = tree(candidates(html))
                hosts[host] = merge(hosts[host], page) if host in hosts else page
                if len(hosts) > HOSTS:
                    yield flush()
    yield flush()


def _combine(trees: pa.Table) -> pa.Table:
    host = None
    for text in trees.column("tree").to_pylist():
        one = json.loads(text)
        host = merge(host, one) if host else one
    return pa.table({"host": trees.column("host")[:1], "rule": pa.array([json.dumps(wrapper(host))])})


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules: dict[str, dict] = {}
    for batch in batches:
        texts = []
        for html, rule in zip(batch.column("html").to_pylist(), batch.column("rule").to_pylist(), strict=True):
            if html and rule not in rules:
                if len(rules) > HOSTS:
                    rules.clear()
                rules[rule] = {k: frozenset(map(tuple, v)) for k, v in json.loads(rule).items()}
            texts.append(extract(html, rules[rule]) if html else "")
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["id", "url", "text"])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """The main text of every page: its id, its url and ``text``, empty if there is none."""
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                         F.col(html_column).alias("html"),
                         F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^\w+://([^/?#]+)", 1))
                         .alias("host"))
    trees = pages.select("host", "html").mapInArrow(_induce, "host string, tree string")
    rules = stored(trees.groupBy("host").applyInArrow(_combine, "host string, rule string"))
    kind = pages.schema["id"].dataType.simpleString()
    # A host may have a third of all pages: while the rules are small they go to all tasks, and else to each of its salts.
    rules = rules.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    pages = pages.withColumn("salt", F.pmod(F.xxhash64("html"), F.lit(SALTS)).cast("int"))
    return (pages.join(rules, ["host", "salt"], "left").select("id", "url", "html", "rule")
            .mapInArrow(_extract, f"id {kind}, url string, text string")
            .withColumnsRenamed({"id": id_column, "url": url_column}))
