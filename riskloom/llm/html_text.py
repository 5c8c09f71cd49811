"""Main text of web pages, with what a site repeats on its pages removed.

Every container element of a page is hashed with all it holds. Spark counts
these hashes per host; containers that recur beside many different main texts of a
host belong to the site's template and are deleted. Copies of one article count
once, so its own parts stay. Menus, forms, comments and the like also go
by their tags and class names, but neither hides a page's article.
"""

from __future__ import annotations

from collections.abc import Collection
from html.parser import HTMLParser
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored, with_computed
from riskloom.llm.url_rules import split_url

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript svg math iframe object select button textarea "
                   "nav footer aside dialog menu".split())
CONTAINERS = frozenset("div section ul ol dl table aside nav header footer form figure details".split())
BLOCKS = CONTAINERS | frozenset("html body main article p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre "
                                "address figcaption summary legend fieldset option hr".split())
# Class names, ids and roles of what isn't the page's own text.
SIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav navbar navigation "
    "newsletter notice notices overlay pagination paywall popup promo promoted promotion related "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
# Words that turn a compound name into one of the page's own text or of its state, such as has-sidebar.
OWN_WORDS = frozenset("article body category closed content entry has is main no not open page post tag text with without".split())
# Kinds of parts that may be hidden.
NAMED, COMPOUND, FORM, COMMENT = range(4)


def side_kind(names: str) -> int | None:
    """What class names, ids and roles say about an element. Compound names say less than whole ones."""
    found = None
    for name in names.lower().split():
        if name in COMMENT_NAMES:
            return COMMENT
        if name in SIDE_NAMES:
            found = NAMED
        elif found is None or found == COMPOUND:
            words = set(name.replace("_", "-").split("-"))
            if len(words) > 1 and OWN_WORDS.isdisjoint(words):
                if not COMMENT_NAMES.isdisjoint(words):
                    return COMMENT
                if "header" in words or not SIDE_NAMES.isdisjoint(words):
                    found = COMPOUND
    return found


class _Open:
    """An element that isn't closed yet; ``kind`` and ``side`` tell whether it or one above it may be a side part."""

    __slots__ = ("comment", "first", "holds_article", "holds_main", "kind", "main", "side", "tag", "unseen")

    def __init__(self, tag: str, first: int, above: _Open | None) -> None:
        self.tag, self.first, self.kind, self.holds_main, self.holds_article = tag, first, None, False, False
        self.unseen, self.main, self.side, self.comment = (
            (above.unseen, above.main, above.side, above.comment) if above else (False, False, False, False))


class PageParser(HTMLParser):
    """Splits a page into pieces of text and hashes its containers.

    Once closed, ``pieces`` holds (text, block, hidden, main); ``containers`` holds (hash, first
    piece, end). Tags left open are closed by the end of their parent. Which side
    parts are hidden is known only at the end: none that holds the page's article, no form and no part with
    a compound name that holds most of the text. An article within a
    side part is the page's if no other stands outside; one among comments never is.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[tuple[str, int, bool, bool]] = []
        self.containers: list[tuple[int, int, int]] = []
        self.parts: list[tuple[_Open, int]] = []
        self.articles: list[tuple[int, int, bool]] = []
        self.open: list[_Open] = []
        self.block = 0

    def _in_paragraph(self) -> bool:
        """Whether a paragraph is open here, not counting those around a button or another block."""
        for element in reversed(self.open):
            if element.tag == "p" or element.tag in BLOCKS or element.tag in UNSEEN:
                return element.tag == "p"
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.block += 1
            same = {"li": "li", "tr": "tr", "td": "td", "th": "td", "option": "option"}.get(tag)
            if self._in_paragraph():
                self.handle_endtag("p")
            elif same and self.open and self.open[-1].tag == same:
                self.handle_endtag(same)
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        element = _Open(tag, len(self.pieces), self.open[-1] if self.open else None)
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        kind = FORM if tag == "form" else side_kind(names) if names and tag not in ("html", "body") else None
        if tag in ("article", "main"):
            element.comment |= tag == "article" and kind == COMMENT
            if not (element.unseen or element.comment):
                element.main = True
                for outer in self.open:
                    outer.holds_main |= tag == "main" or not element.side
                    outer.holds_article = True
        elif tag in UNSEEN or (tag == "header" and not element.main):
            element.unseen = True
        elif kind is not None and not (kind == COMPOUND and element.main and "header" in names):
            element.kind = kind
            element.side |= kind != FORM
            element.comment |= kind == COMMENT
        self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        if not (self._in_paragraph() if tag == "p" else any(e.tag == tag for e in self.open)):
            return
        while self.open:
            element = self.open.pop()
            self._closed(element)
            if element.tag == tag:
                return

    def _closed(self, element: _Open) -> None:
        end = len(self.pieces)
        if element.tag in CONTAINERS and not element.holds_article:
            own = " ".join("".join(p[0] for p in self.pieces[element.first:]).split())
            if own:
                self.containers.append((xxhash.xxh64_intdigest(f"{element.tag} {own}") - (1 << 63), element.first, end))
        if element.kind is not None or (element.tag == "article" and element.comment):
            self.parts.append((element, end))
        elif element.tag in ("article", "main") and element.main:
            self.articles.append((element.first, end, element.tag == "main" or not element.side))

    def handle_data(self, data: str) -> None:
        top = self.open[-1] if self.open else None
        self.pieces.append((data, self.block, bool(top and top.unseen), bool(top and top.main)))

    def close(self) -> None:
        super().close()
        while self.open:
            self._closed(self.open.pop())
        sizes = [0 if p[2] else len("".join(p[0].split())) for p in self.pieces]
        # Articles within side parts count only if no other has text.
        outside = any(own and any(sizes[a:b]) for a, b, own in self.articles)
        certain = [(e.first, end) for e, end in self.parts if e.kind in (NAMED, COMMENT, None)
                   and (e.kind != NAMED or not (e.holds_main or (e.holds_article and not outside)))]
        hidden = _covered(certain, len(sizes))
        left = list(accumulate((0 if h else n for h, n in zip(hidden, sizes, strict=True)), initial=0))
        doubtful = [(e.first, end) for e, end in self.parts if e.kind in (COMPOUND, FORM)
                    and not (e.holds_main or (e.holds_article and not outside)) and 2 * (left[end] - left[e.first]) <= left[-1]]
        hidden = [a or b for a, b in zip(hidden, _covered(doubtful, len(sizes)), strict=True)]
        if not any(n for n, h in zip(sizes, hidden, strict=True) if not h):
            comments = _covered([(e.first, end) for e, end in self.parts if e.comment], len(sizes))
            hidden = comments if any(n for n, h in zip(sizes, comments, strict=True) if not h) else hidden
        self.pieces = [(data, block, unseen or h, main) for (data, block, unseen, main), h in zip(self.pieces, hidden, strict=True)]


def _covered(ranges: list[tuple[int, int]], size: int) -> list[bool]:
    """For each of ``size`` places whether one of the ``ranges`` covers it."""
    steps = [0] * (size + 1)
    for first, end in ranges:
        steps[first] += 1
        steps[end] -= 1
    return [depth > 0 for depth in accumulate(steps[:size])]


def parse_page(html: str | None) -> PageParser:
    page = PageParser()
    page.feed(html or "")
    page.close()
    return page


def main_text(page: PageParser, template: Collection[int] = ()) -> str:
    """The page's own text without containers whose hash is in ``template``.

    If the page marks an article or main part, only that counts.
    """
    dropped = {i for h, a, b in page.containers if h in template for i in range(a, b)}
    pieces = [(i, p) for i, p in enumerate(page.pieces) if not p[2]]
    if any(p[3] and not p[0].isspace() for _, p in pieces):
        pieces = [(i, p) for i, p in pieces if p[3]]
    text, block = [], None
    for i, (data, own, _, _) in pieces:
        if i not in dropped:
            if own != block:
                text.append(" ")
            text.append(data)
            block = own
    return " ".join("".join(text).split())


def template_containers(hashes: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """``host`` and ``hash`` of containers on at least ``min_pages`` pages and that share of the host's.

    ``hashes`` has one row a page: ``host``, ``main``, a hash of its main text, and
    ``containers``, an array. Pages of a host with the same main text count as one.
    """
    pages = hashes.groupBy("host").agg((F.count_distinct("main") * min_share).alias("least"))
    counts = (hashes.select("host", "main", F.explode("containers").alias("hash")).groupBy("host", "hash")
              .agg(F.count_distinct("main").alias("pages")).where(F.col("pages") >= min_pages))
    return counts.join(pages, "host").where("pages >= least").select("host", "hash")


def extract_main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.1) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; no text gives an empty string.

    A page with a NULL or malformed URL belongs to the host with the empty name.
    Equal pages of a host are parsed alike, and repeated rows stay. Containers
    that hold the marked article are never template. Other columns are ignored.
    """
    host, _ = split_url(F.col("url"))
    pages = pages.select("page_id", "url", "html", host.alias("host")).withColumn("page_key", F.xxhash64("host", "html"))

    def hashed(pages: list[str | None]) -> tuple[list, list, list]:
        main, found, inside = [], [], []
        for page in map(parse_page, pages):
            marked = any(p[3] for p in page.pieces)
            main.append(xxhash.xxh64_intdigest(main_text(page)) - (1 << 63))
            found.append(sorted({h for h, _, _ in page.containers}))
            # Containers outside the marked article have no say in the text.
            inside.append(sorted({h for h, a, b in page.containers
                                  if any(not p[2] and p[3] == marked for p in page.pieces[a:b])}))
        return main, found, inside

    marks = stored(with_computed(pages.select("host", "page_key", "html"), ["html"],
                                 "main bigint, containers array<bigint>, inside array<bigint>", lambda: hashed).drop("html"),
                   "html-containers")
    template = template_containers(marks, min_pages, min_share)
    drops = stored(marks.select("host", "page_key", F.explode("inside").alias("hash")).distinct()
                   .join(template, ["host", "hash"]).groupBy("page_key").agg(F.collect_list("hash").alias("template")),
                   "html-template")

    def extract(pages: list[str | None], templates: list[list[int] | None]) -> list[list[str]]:
        return [[main_text(parse_page(h), set(t or ())) for h, t in zip(pages, templates, strict=True)]]

    pages = pages.join(drops, "page_key", "left").select("page_id", "url", "html", "template")
    return with_computed(pages, ["html", "template"], "text string", lambda: extract).drop("html", "template")
