"""Main text of web pages, from the container that pages of a host agree on.

Each page scores its containers by the text that stands in them outside links
and votes for the best, named by its path of tags and classes without numbers.
Votes are counted by host, and every page is then read from the container at its
host's winning path; a page without it uses the next path, or at last its own
best container. From there the text is widened to the whole article: to the
enclosing <article> or <main>, and to text around it that isn't mostly links, so
titles, leads and sections beside the container stay. Menus, adverts, comments
and the like are left out everywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.own_columns import brought_back, set_aside
from ledgerflow.llm.storage import stored

#: Paths kept for a host, best first.
PATHS_PER_HOST = 3

_SKIPPED = frozenset(
    "head script style noscript template nav header footer aside form button select textarea iframe svg object dialog menu".split()
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ROOTS = frozenset(("html", "body", "main", "article"))
#: Lists that are left out whole when they are mostly links, also the entry for the open page.
_LISTS = frozenset(("ul", "ol", "dl"))
#: Tags that end an open element of the second kind when they start.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Words in a class, id or role that mark what isn't part of the article: other
#: people's text, which can be longer than the article, and parts of the layout.
_OTHERS, _LAYOUT = (
    re.compile(rf"(?i)(?:^|[_-])(?:{words})(?:$|[_-])")
    for words in (
        r"ads?|advert\w*|adsense|sponsor\w*|promo\w*|cookies?|consent|notices?|gdpr|comments?|disqus|replies|respond"
        r"|related|recommended|newsletter|subscribe|signup|popup|modal|footer|contentinfo",
        r"banner|sidebar|navigation|nav|navbar|menu|breadcrumbs?|header|masthead|share|sharing|social|pagination|toolbar|search|complementary",
    )
)
#: Names that hold such a word but tell of the page's state, or of the article's own heading.
_UNMARKED = re.compile(
    r"(?i)(?:.*[_-])?(?:has|with|without|no)[_-].*|.*[_-](?:open|closed)|(?:article|content|entry|page|post|section|story)[_-]+header"
)
_NUMBERS, _SPACE = re.compile(r"[0-9]+"), re.compile(r"\s+")


@lru_cache(maxsize=10_000)
def _mark(names: str) -> re.Pattern[str] | None:
    """Which kind of words, if any, marks an element of these names."""
    words = [w for w in names.split() if not _UNMARKED.fullmatch(w)]
    return next((kind for kind in (_OTHERS, _LAYOUT) if any(map(kind.search, words))), None)


class _Element:
    __slots__ = ("article", "articles", "free", "mark", "name", "parent", "score", "skipped", "tag", "titles", "within")

    def __init__(self, tag: str, name: str, parent: _Element | None, skipped: bool, mark: re.Pattern[str] | None = None):
        self.tag, self.name, self.parent = tag, name, parent
        self.skipped, self.mark = skipped, mark
        #: The nearest <article> or <main> around the element, or itself.
        self.article = self if tag in ("article", "main") else parent and parent.article
        self.score = 0.0
        #: Unlinked text, articles and titles inside, without those in other people's text.
        self.free = 0
        self.articles = int(mark is None and tag in ("article", "main"))
        self.titles = int(tag == "h1")
        #: The element that counts as the whole page for this one.
        self.within = self

    @property
    def path(self) -> str:
        names, at = [], self
        while at is not None:
            names.append(at.name)
            at = at.parent
        return "/".join(reversed(names))


class _Reader(HTMLParser):
    """Collects blocks of text, each with the element it stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.top = self.at = _Element("", "", None, False)
        self.blocks: list[tuple[_Element, str, int]] = []  # with the length outside links less that inside
        self.elements: list[_Element] = []
        self.open: Counter[str] = Counter()  # elements around the current place, by tag
        self.text: list[str] = []
        self.linked = self.links = 0

    def _end_block(self) -> None:
        if not self.text:
            return
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            free = len(text) - 2 * self.linked
            self.blocks.append((self.at, text, free))
            self.at.free += max(0, free)
        self.text, self.linked = [], 0

    def _leave_to(self, outer: _Element) -> None:
        while self.at is not outer:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self._end_block()
        if tag in _VOID:
            return
        at = self.at
        if at.tag == "p":  # a paragraph ends where the next block starts
            at = at.parent
        while at.tag in _CLOSES.get(tag, ()):
            at = at.parent
        heading = tag == "header" and at.article is not None  # an article's own header holds its title
        skipped, name, mark = at.skipped or (tag in _SKIPPED and not heading), tag, None
        if attrs and not skipped:
            given = dict(attrs)
            mark = None if heading else _mark(" ".join(given.get(a) or "" for a in ("class", "id", "role")))
            skipped = "hidden" in given
            name = ".".join([tag, *sorted(_NUMBERS.sub("", given.get("class") or "").split())])
        self._leave_to(at)
        self.open[tag] += 1
        self.at = _Element(tag, name, at, skipped, mark)
        self.elements.append(self.at)

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self._end_block()
        if self.open[tag]:
            element = self.at
            while element.tag != tag:
                element = element.parent
            self._leave_to(element.parent)
            self.links = 0

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def close(self) -> None:
        super().close()
        self._end_block()
        self._skip_marked()
        self.blocks = [block for block in self.blocks if not block[0].skipped]
        for at, _, free in self.blocks:
            free = max(0, free)
            at.score += 0.75 * free  # text right in a container counts for it, too
            for share, element in zip((1.0, 0.5), (at.parent, at.parent and at.parent.parent), strict=True):
                if element is not None:
                    element.score += share * free

    def _skip_marked(self) -> None:
        """Skip marked elements, unless the article itself stands in them."""
        for e in reversed(self.elements):  # what is inside comes first
            if e.mark is not _OTHERS or e.tag in _ROOTS:
                e.parent.free += e.free
                e.parent.articles += e.articles
                e.parent.titles += e.titles
        for e in self.elements:
            page = e.within = e.parent.within
            e.skipped = e.skipped or e.parent.skipped
            if e.skipped or e.mark is None or e.tag in _ROOTS:
                continue
            if e.mark is _LAYOUT:
                e.skipped = not (0 < e.articles == page.articles or 2 * e.free > page.free)
            elif (e.articles or e.titles) and not (page.articles or page.titles) and e.free > page.free:
                e.within = e
            else:
                e.skipped = True


def _at_path(reader: _Reader, path: str) -> list[_Element]:
    """The elements with this path, found on the way down without building the others' paths."""
    ends = {reader.top: 0}  # by element on the way: how much of the path leads to it
    found = []
    for e in reader.elements:
        before = ends.get(e.parent)
        if before is not None and path.startswith("/" + e.name, before):
            ends[e] = before + 1 + len(e.name)
            if ends[e] == len(path):
                found.append(e)
    return found


def _read(html: str | None) -> tuple[_Reader, _Element]:
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    return reader, max(reader.elements, key=lambda e: e.score, default=reader.top)


def best_path(html: str | None) -> str | None:
    """Path of the container with the most text; None for a page without text."""
    best = _read(html)[1]
    return best.path if best.score > 0 else None


def _whole_article(reader: _Reader, found: list[_Element]) -> str:
    """The text in ``found`` and what belongs to it.

    All text of the nearest <article> or <main> around an element belongs to it.
    Further out, up to <main> if there is one, parts do that aren't mostly links.
    """
    whole, around = set(), set()
    for e in found:
        at = e.article or e
        whole.add(at)
        while at.tag != "main" and at.parent is not None and at.parent not in around:
            at = at.parent
            around.add(at)
    free = dict.fromkeys([reader.top, *reader.elements], 0)
    for at, text, length in reader.blocks:
        free[at] += len(text) if at.tag == "h1" else length  # titles often link to their own page
    for e in reversed(reader.elements):
        free[e.parent] += free[e]
    open_ = {reader.top} & around
    for e in reader.elements:
        if e in whole or e.parent in whole:
            whole.add(e)
        elif e in around:
            open_.add(e)
        elif e.parent in open_:
            if free[e] > 0:
                whole.add(e)
            elif e.tag not in _LISTS:
                open_.add(e)
    return " ".join(text for at, text, length in reader.blocks if at in whole or (at in open_ and length > 0))


def extract(html: str | None, paths: list[str]) -> str:
    """The article around the containers at the first path that has text, else around the page's best one."""
    reader, best = _read(html)
    filled = set()
    for at, _, _ in reader.blocks:
        while at is not None and at not in filled:
            filled.add(at)
            at = at.parent
    for path in paths:
        if found := [e for e in _at_path(reader, path) if e in filled]:
            return _whole_article(reader, found)
    return _whole_article(reader, [best])


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.try_parse_url(url, F.lit("HOST"))), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and its winning ``paths``, by number of pages that chose them."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_path(html.as_py()) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(paths, pa.string())], names=["host", "path"])

    votes = pages.select(_host(F.col("url")).alias("host"), "html").mapInArrow(vote, "host string, path string")
    counted = votes.filter(F.col("path").isNotNull()).groupBy("host", "path").agg(F.count("*").alias("n"))
    most = Window.partitionBy("host").orderBy(F.desc("n"), "path")
    ranked = counted.withColumn("rank", F.row_number().over(most)).filter(F.col("rank") <= PATHS_PER_HOST)
    return ranked.groupBy("host").agg(F.array_sort(F.collect_list(F.struct("rank", "path"))).getField("path").alias("paths"))


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``main_text``, replacing a column of that name.

    Blocks are joined by one space; white space inside them is one space.
    A null or empty page has an empty text. Pages with a null or odd ``url``
    vote together as one host.
    """
    apart = set_aside(pages, "url", "html")
    columns = apart.columns
    paths = stored(host_paths(pages), "host-paths").withColumnsRenamed({"host": "voted_host", "paths": "voted_paths"})
    joined = apart.join(paths, _host(F.col("url")) == F.col("voted_host"), "left").drop("voted_host")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(h.as_py(), p.as_py() or []) for h, p in zip(batch["html"], batch["voted_paths"], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(texts, pa.string())], names=[*columns, "main_text"])

    return brought_back(joined.mapInArrow(read, apart.schema.add("main_text", "string")), pages.columns, "url", "html", added=("main_text",))
