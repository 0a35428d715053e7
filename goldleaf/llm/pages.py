"""The main text of web pages, found by the consensus of each host's pages."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.tables import written
from goldleaf.llm.tokens import parts_of

#: Paths that a host's pages can win with.
PATHS = 3
#: A page's main or article element is taken for its article if it has this share of the text.
NEARLY_ALL = 0.8

#: Markup without text of its own; what stands between these tags isn't looked at.
SILENT = "script|style|noscript|template|svg|annotation|annotation-xml|iframe|object|textarea|select|button|title|video|audio|canvas"
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+"""
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<({SILENT})\b{_ATTRIBUTES}>.*?(?:</\1\s*+>|\Z)|<(/?)([a-z][a-z0-9:-]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

CONTAINERS = set("article aside blockquote body dialog div fieldset figure footer form header main nav ol section table ul menu details".split())
BLOCKS = CONTAINERS | set("address br-block caption center dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary tbody td tfoot th thead tr head html".split())
#: Parts of a page that are never its article.
ASIDE = set("aside dialog footer form menu nav".split())
_WHAT = (
    "ad|ads|advert|advertisement|adverts|banner|breadcrumb|breadcrumbs|comment|comments|commentlist|consent|cookie|cookies|disqus|footer|gdpr|masthead|menu|modal|"
    "nav|navbar|navigation|newsletter|notice|notices|popup|promo|related|replies|respond|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget"
)
#: Other words may follow only if they tell of layout: related-posts is an aside, related-work a part of an article.
_LAYOUT = (
    "area|articles|bar|block|body|bottom|box|buttons|column|container|content|form|group|icons|inner|item|items|left|links|list|main|media|outer|panel|policy|posts|"
    "primary|right|row|secondary|section|slot|stories|text|thread|top|unit|widget|widgets|wrap|wrapper|[0-9]+"
)
ASIDE_NAMES = re.compile(rf"(?:[a-z0-9]+[-_]+)*?(?:{_WHAT})(?:[-_]+(?:{_LAYOUT}|{_WHAT}))*")
#: Names of what surrounds or stands beside an aside.
NOT_ASIDE = re.compile(r"with|has|no[-_]|(?:content|main)[-_]+sidebar[-_]+wrap")
ARTICLE_NAMES = re.compile(r"(?:[a-z0-9]+[-_]+)*?(?:article|entry|hentry|post|story)(?:[-_]+(?:body|content|detail|main|text|wrapper|[0-9]+))*")
#: A form that holds one of these is the whole page's, not one to fill in.
PAGE_PARTS = set("article footer h1 header main nav".split())


class Page:
    """A page's text blocks, and its containers with the blocks they hold.

    blocks: (text, share of it in links, whether it belongs to an aside).
    containers: [path, parent, first block, last block + 1].
    """

    def __init__(self, html: str) -> None:
        wrappers: set[int] = set()
        while found := self._read(html, wrappers) - wrappers:
            wrappers |= found

    def _read(self, html: str, wrappers: set[int]) -> set[int]:
        """Read the page, taking these containers for no asides; return forms that turn out to hold a page."""
        holding: set[int] = set()
        self.blocks: list[tuple[str, float, bool]] = []
        self.containers: list[list] = [["", -1, 0, 0]]
        stack = [("", 0, False, False)]  # tag, container, whether it is or lies in an aside, or in an article
        text: list[str] = []
        linked, in_link, at = 0, False, 0

        def flush() -> None:
            nonlocal linked
            joined = " ".join(unescape("".join(text)).split())
            if joined:
                self.blocks.append((joined, min(1.0, linked / len(joined)), stack[-1][2]))
            text.clear()
            linked = 0

        for tag in TAG.finditer(html):
            if tag.start() > at:
                text.append(html[at : tag.start()])
                linked += (tag.start() - at) * in_link
            at = tag.end()
            name = (tag[3] or "").lower()
            if name == "a":
                in_link = not tag[2]
            elif name == "br":
                text.append(" ")
            elif name in BLOCKS:
                flush()
                in_link = False
                if name in PAGE_PARTS and not tag[2]:
                    holding |= {s[1] for s in stack if s[0] == "form"}
                if name in CONTAINERS and not tag[2]:
                    names, aside, article = self._names(name, tag[4], stack)
                    if len(self.containers) in wrappers:
                        aside = stack[-1][2]
                    self.containers.append([f"{self.containers[stack[-1][1]][0]}>{names}", stack[-1][1], len(self.blocks), -1])
                    stack.append((name, len(self.containers) - 1, aside, article))
                elif name in CONTAINERS and any(s[0] == name for s in stack):
                    while True:
                        closed = stack.pop()
                        self.containers[closed[1]][3] = len(self.blocks)
                        if closed[0] == name:
                            break
        text.append(html[at:])
        flush()
        for _, i, *_ in stack:
            self.containers[i][3] = len(self.blocks)
        return holding

    @staticmethod
    def _names(tag: str, attributes: str, stack: list) -> tuple[str, bool, bool]:
        """A container's tag with its classes, numbers generalised; whether it is or lies in an aside, and in an article."""
        found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower().split() for m in NAMES.finditer(attributes)}
        classes = ".".join([tag, *sorted({re.sub(r"\d+", "#", c) for c in found.get("class", [])})])
        named = [x for names in found.values() for x in names]
        *_, outside, within = stack[-1]
        aside = outside or tag in ASIDE or tag == "header" and not within
        if tag not in ("body", "main", "article"):
            aside = aside or any(ASIDE_NAMES.fullmatch(x) and not NOT_ASIDE.search(x) for x in named)
        article = within or tag in ("article", "main") or tag != "body" and any(map(ARTICLE_NAMES.fullmatch, named))
        return classes, aside, article

    def score(self, container: int) -> float:
        """The length of a container's text outside asides and links."""
        _, _, first, last = self.containers[container]
        return sum(len(text) * (1 - links) for text, links, aside in self.blocks[first:last] if not aside)

    def best(self) -> int:
        """The smallest container beside which there are only asides and links; an article is not taken apart."""
        scores = [self.score(i) for i in range(len(self.containers))]
        tags = [re.split(r"[>.]", path.rpartition(">")[2])[0] for path, *_ in self.containers]
        parts: dict[int, list[int]] = {}
        for i, (_, parent, _, _) in enumerate(self.containers):
            parts.setdefault(parent, []).append(i)
        named = [i for tag in ("main", "article") for i, own in enumerate(tags) if own == tag and scores[i] and scores[i] >= NEARLY_ALL * scores[0]]
        at = named[0] if named else 0
        while at in parts and tags[at] != "article":
            inner = max(parts[at], key=lambda i: (scores[i], -i))
            if not scores[inner] or self.has_text_beside(at, inner):
                break
            at = inner
        return at

    def has_text_beside(self, container: int, part: int) -> bool:
        """Whether a container has text outside one of its parts that is neither an aside nor mostly links."""
        (_, _, first, last), (_, _, start, end) = self.containers[container], self.containers[part]
        return any(not aside and links < 0.5 for _, links, aside in self.blocks[first:start] + self.blocks[end:last])

    def text(self, paths: list[str]) -> str:
        """The text of all containers with the first of these paths that holds the page's article, else of the page's own best one.

        A path that has less than half the text of the best container holds a teaser here.
        """
        best = self.best()
        for path in paths:
            found = [i for i, c in enumerate(self.containers) if c[0] == path]
            score = sum(map(self.score, found))
            if score and 2 * score >= self.score(best):
                break
        else:
            found = [best]
        return "\n".join(text for i in found for text, _, aside in self.blocks[slice(*self.containers[i][2:])] if not aside)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row: the article without what surrounds it.

    Every page votes for the path, tags with classes, of the container that holds
    its text; numbers in classes count as equal.  Votes are summed up by host, and
    all pages are extracted by their host's winning paths, or where a page has none
    of them by its own vote.  A block's white space is turned into single blanks,
    blocks are joined by line ends.  Of paths with equally many votes the first in
    the order of characters wins.  Very long pages are read whole.  A null or empty page gives an empty text; pages
    without a url vote together.  Repeated rows give repeated rows; other columns
    are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", pages["url"].cast("string").alias("url"), pages["html"].cast("string").alias("html")).withColumn("host", host)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = Counter()
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                page = Page(html or "")
                count[host, page.containers[page.best()][0]] += 1
            hosts, paths = zip(*count) if count else ((), ())
            yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(count.values(), pa.int64())], ["host", "path", "votes"])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch):
                texts = [Page(html or "").text(paths or []) for html, paths in zip(part.column("html").to_pylist(), part.column("paths").to_pylist(), strict=True)]
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    counted = rows.select("host", "html").mapInArrow(votes, "host string, path string, votes long").groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path"))
    won = counted.withColumn("place", place).where(F.col("place") <= PATHS).groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "path"))).alias("won"))
    won = written(won.select(F.col("host").alias("of"), F.col("won.path").alias("paths")), "host-paths")
    joined = rows.join(won, rows["host"] == won["of"], "left").select("page_id", "url", "html", "paths")
    kind = dict(rows.dtypes)["page_id"]
    return joined.mapInArrow(extracted, f"page_id {kind}, url string, text string")
