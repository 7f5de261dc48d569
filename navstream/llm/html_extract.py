"""The article text of web pages, found with a style tree for each site.

Pages of one host share a template.  Their elements are merged by style path, the chain of block elements
with their classes and ids, and each path is given an importance from 0 to 1: how evenly the pages that have it
differ there, in presentation (the elements below it) or in content (the text below it), as entropy relative to
the most that so many pages can have.  Menus and notices repeat from page to page and score low; an article scores
high.  Copies of a page count once, as they would make an article look like a part of the template.  Branches of
low importance are removed from each page, as are elements that name themselves as something other than the article,
which also covers hosts of a few pages and adverts that change.

Only counts by path and hash are shuffled to build the tree, so a host may hold any share of the pages.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from navstream.llm.arrow import map_columns, texts_of

#: Paths of a host below this importance are removed, if so many pages have them.
LEAST_IMPORTANCE = 0.6
LEAST_PAGES = 5
#: Removable paths that are sent to every task at most; more are joined by host.
BROADCAST_PATHS = 200_000

TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-z][^\s/>]*)|/)", re.I)
ATTRIBUTES = re.compile(r"(?:[^>\"']+|\"[^\"]*\"|'[^']*')*+")
#: Elements whose inside is no text of the page, with what ends them.
SKIPPED = {
    name: re.compile(rf"</{name}\s*>", re.I)
    for name in "script style template noscript iframe svg math title textarea select object".split()
}
NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements inside a line of text: they neither end a block nor count as structure.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold something other than the article, and words by which other elements say so.
APART = frozenset("nav footer aside form dialog menu button fieldset".split())
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments commentlist consent "
    "contentinfo cookie cookies dialog disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "notices notification paywall popup promo related respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words that may stand beside these in the name of such an element inside an article: share-buttons, but not share-prices.
BESIDE_APART = frozenset("area bar block body box buttons container content inline inner items links list posts section slot unit wrap wrapper".split())
#: Those that never lie around the article of a page.
NEVER_AROUND = frozenset("nav footer aside header dialog menu button".split())
NEVER_AROUND_WORDS = frozenset("comment comments commentlist disqus related respond".split())
#: Names that say what else a page has, such as has-sidebar.
OTHER_PARTS = re.compile(r"(?<!\S)(?:has|have|with|without|no)[-_]\S*")
ARTICLE = frozenset(("article", "main"))


def tags_of(html: str) -> Iterator[tuple[int, int, str, bool, str, bool]]:
    """Start, end, name, whether it closes, attributes, and whether it takes its element along, of each tag.

    Comments and declarations have no name.  Reads a page once, however broken: after a quote that nothing closes, the
    tags up to it are taken to end at the next ``>``, instead of looking for the other quote from each of them.
    """
    at, last, open_quote = 0, html.rfind(">"), 0
    while tag := TAG.search(html, at):
        start, at, name = tag.start(), tag.end(), (tag[2] or "").lower()
        if tag[0] == "<!--":
            end = html.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(html)
            yield start, at, "", False, "", False
            continue
        if start > last:  # no tag, as nothing ends it
            continue
        end = -1
        if name and at >= open_quote:
            end = ATTRIBUTES.match(html, at).end()
            if html[end : end + 1] != ">":
                open_quote, end = end + 1, -1
        if end < 0:
            end = html.find(">", at)
        attributes, at, skips = html[tag.end() : end], end + 1, False
        if name in SKIPPED and not tag[1] and not (name in ("svg", "math") and attributes.endswith("/")):
            close, skips = SKIPPED[name].search(html, at), True
            at = close.end() if close else len(html)
        yield start, at, name, bool(tag[1]), attributes, skips


class Element:
    """An element that holds text; ``path`` is a hash of its style path."""

    __slots__ = ("name", "path", "apart", "article", "story", "plain", "around_article", "holds_main", "branch", "parent", "names", "same_inside", "unclosed", "content", "removed")

    def __init__(self, name: str, attributes: str, parent: Element | None):
        self.name, self.parent = name, parent
        self.same_inside = 0  # open elements of the same name in an inline one that are not nodes
        self.unclosed = None  # names of blocks that inline elements here left open when they ended
        self.names = " ".join(sorted(" ".join(map("".join, NAMES.findall(attributes))).lower().split())) if attributes else ""
        words = [re.split(r"[^a-z]+", x) for x in OTHER_PARTS.sub("", self.names).split()] if self.names else []
        in_article = bool(parent and parent.article)
        is_article = name in ARTICLE or any("articlebody" in x for x in words)
        self.article = is_article or in_article
        if in_article:  # where a word may as well name the subject of a section
            words = [x for x in words if set(x) <= APART_WORDS | BESIDE_APART | {""}]
        self.apart = name in APART or any(not APART_WORDS.isdisjoint(x) for x in words) or name == "header" and not self.article
        self.branch = self if self.apart else parent and parent.branch  # the innermost one that is apart
        self.story = self if is_article else parent and parent.story  # the innermost article or main part
        self.around_article = self.holds_main = self.removed = False
        self.plain = is_article or not parent or in_article and parent.plain and not self.names  # never removed for repeating
        self.content = 0
        self.path = _hash(f"{name}.{self.names}", parent.path if parent else 0)

    def may_be_around(self) -> bool:
        """Whether an element that is apart can be part of the page's layout, with the article in it."""
        return self.name not in NEVER_AROUND and NEVER_AROUND_WORDS.isdisjoint(re.split(r"[^a-z]+", OTHER_PARTS.sub("", self.names)))


def mark_layout(elements: list[Element], blocks: list[tuple[Element, str]]) -> None:
    """Find the elements that are apart by name, but lie around the article of the page, as in ``<form id="aspnetForm">``.

    Such an element holds the main part, or more text in articles than the page shows outside it.  The teasers of a
    sidebar are shorter than the story beside them.
    """
    own, held = Counter(), Counter()  # by element that is apart: text in no other one inside it, text of articles
    for node, text in blocks:
        own[node.branch] += len(text)
        if node.story:
            held[node.story.branch] += len(text)
    branches = [x for x in elements if x.apart]  # outer ones first
    for branch in reversed(branches):
        held[branch.parent.branch] += held[branch]
    outside = {None: own[None]}  # text that is seen if all inside the element is not
    for branch in branches:
        seen = outside.get(branch.parent.branch)
        if held[branch] and seen is not None and branch.may_be_around() and (branch.holds_main or held[branch] > seen):
            branch.around_article = True
            outside[branch] = seen + own[branch]


def blocks_of(html: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The elements of a page, outer ones first, and its text blocks in order, each with the element that holds it.

    Takes time in proportion to the length of the page, also where elements are nested deeply or never closed.
    """
    top = node = Element("html", "", None)
    elements, blocks, text, at = [top], [], [], 0
    opened, inline = Counter(), defaultdict(list)  # how many are open by name, and the inline ones among them

    def end_block() -> None:
        words = " ".join(unescape("".join(text)).split())
        if words:
            blocks.append((node, words))
        text.clear()

    def enter(name: str, attributes: str) -> None:
        nonlocal node
        node = Element(name, attributes, node)
        elements.append(node)
        opened[name] += 1
        if name in INLINE:
            inline[name].append(node)

    def leave(outer: Element) -> None:
        """Close all inside ``outer``."""
        nonlocal node
        while node is not outer:
            opened[node.name] -= 1
            if node.unclosed:
                opened.subtract(node.unclosed)
            if node.name in INLINE:
                inline[node.name].pop()
            node = node.parent

    def leave_inline(ended: Element) -> None:
        """Close an inline element; blocks still open in it go on after it, until their own end."""
        left, inner = Counter(), node
        while inner is not ended.parent:
            left.update(inner.unclosed or ())
            if inner.name not in INLINE:
                left[inner.name] += 1
            inner = inner.parent
        leave(inner)
        if left:
            opened.update(left)
            inner.unclosed = left + (inner.unclosed or Counter())

    for start, end, name, closes, attributes, skips in tags_of(html):
        text.append(html[at:start])
        at = end
        if name == "br":
            text.append(" ")
        if skips:
            end_block()
        if skips or not name or name in EMPTY and name != "hr":
            continue
        if name in INLINE:
            around = inline[name][-1] if inline[name] else None
            if closes and around and not around.same_inside:
                end_block()
                leave_inline(around)
            elif closes or not attributes or not Element(name, attributes, node).apart:
                if around:
                    around.same_inside += -1 if closes else 1
            else:
                end_block()
                enter(name, attributes)
            continue
        end_block()
        if closes:
            if opened[name] > 0:
                outer = node
                while outer.name != name and not (outer.unclosed and outer.unclosed[name]):
                    outer = outer.parent
                if outer.unclosed and outer.unclosed[name]:
                    leave(outer)
                    outer.unclosed[name] -= 1
                    opened[name] -= 1
                else:
                    leave(outer.parent)
            continue
        if name in EMPTY or name in ("html", "head", "body"):  # a head has no text but its title, and may be left open
            continue
        outer = node
        while outer.name in INLINE:
            outer = outer.parent
        if outer.name == name and name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") or outer.name == "p":
            leave(outer.parent)  # these end where the next one starts
        enter(name, attributes)
        if name == "main" and node.branch:
            outer = node
            while outer and not outer.holds_main:
                outer.holds_main, outer = True, outer.parent
    text.append(html[at:])
    end_block()
    mark_layout(elements, blocks)
    return elements, blocks


def article_of(html: str, low: frozenset[int]) -> str:
    """The text of the page without branches that are apart or whose path is in ``low``."""
    elements, blocks = blocks_of(html)
    for node in elements:
        node.removed = node.apart and not node.around_article or node.path in low or bool(node.parent and node.parent.removed)
    kept = [(node.article, text) for node, text in blocks if not node.removed]
    in_article = any(article for article, _ in kept)
    return " ".join(text for article, text in kept if article or not in_article)


def paths_of(html: str) -> tuple[int, list[tuple[int, int, int]]]:
    """A hash of the page's blocks, and for each style path that may be removed, hashes of the elements and the text below it."""
    elements, blocks = blocks_of(html)
    below, content, page = defaultdict(set), Counter(), 0
    for node, text in blocks:
        value = _hash(text)
        node.content += value
        below[node.path].add(0)
        page = _hash(str(value), node.path ^ page)
    for node in reversed(elements):  # inner ones first
        if node.path in below:
            content[node.path] += node.content
            if node.parent:
                node.parent.content += node.content
                below[node.parent.path].add(node.path)
    removable = {node.path for node in elements if not node.plain}
    return page, [(path, _hash(",".join(map(str, sorted(inside)))), _hash(str(content[path]))) for path, inside in below.items() if path in removable]


def _hash(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode("utf-8", "surrogatepass"), seed % (1 << 64)) - (1 << 63)


def site_tree(pages: DataFrame) -> DataFrame:
    """``host``, ``path``, ``n_pages`` and ``importance`` of the style paths that may be removed, from ``host`` and ``html``.

    A path is given by its hash.  Pages of a host with the same blocks count as one.
    """

    def task(batches) -> Iterator[dict]:
        for batch in batches:
            found = [paths_of(html) for html in texts_of(batch, "html")]
            yield {"host": batch.column("host"), "page": [x[0] for x in found], "paths": [x[1] for x in found]}

    ddl = "host string, page bigint, paths array<struct<path: bigint, presentation: bigint, content: bigint>>"
    distinct = map_columns(pages.select("host", "html"), ddl, task).dropDuplicates(["host", "page"])
    paths = distinct.select("host", F.inline("paths"))
    values = paths.select("host", "path", F.explode(F.create_map(F.lit("presentation"), "presentation", F.lit("content"), "content")).alias("kind", "value"))
    counts = values.groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"))
    n_pages, spread = F.sum("n"), F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    kinds = counts.groupBy("host", "path", "kind").agg(
        n_pages.alias("n_pages"), F.when(n_pages > 1, spread / F.log(n_pages)).otherwise(1.0).alias("importance")
    )
    return kinds.groupBy("host", "path").agg(F.max("n_pages").alias("n_pages"), F.max("importance").alias("importance"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns ``page_id``, ``url`` and ``text``:
    blocks in page order, joined by one space.  A null or empty page, or one without an article, has an empty text.
    Pages without a host in their ``url`` are treated as one site.  Articles and main parts are never removed for
    repeating, as a site may hold many copies of one.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/]+://([^/?#]+)", 1), F.lit("")))
    pages = pages.select(F.col("page_id").cast("bigint"), "url", "html", host.alias("host"))
    low = site_tree(pages).where((F.col("importance") < LEAST_IMPORTANCE) & (F.col("n_pages") >= LEAST_PAGES))
    low = low.select("host", "path").checkpoint()
    by_host = low.groupBy("host").agg(F.collect_list("path").alias("low"))
    by_host = F.broadcast(by_host) if low.count() <= BROADCAST_PATHS else by_host

    def task(batches) -> Iterator[dict]:
        for batch in batches:
            lows = map(frozenset, (x or () for x in batch.column("low").to_pylist()))
            texts = [article_of(html, low) for html, low in zip(texts_of(batch, "html"), lows)]
            yield {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts}

    return map_columns(pages.join(by_host, "host", "left"), "page_id bigint, url string, text string", task)
