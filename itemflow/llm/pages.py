"""Extract the main text of web pages, with the pages of a host voting on where it stands.

Every page scores its containers by the share of running text they hold.  A container is named by its
generalised path: the tags and classes from the root, without digits.  Each page votes for its best one, the
votes of a host's pages are counted in Spark, and each page is then read again at its host's winning path.
"""

from __future__ import annotations

import os.path
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.common import save

#: Elements whose content is never running text.
SKIPPED = frozenset("script style noscript template head title button select textarea option iframe object svg canvas math "
                    "audio video datalist".split())
#: Elements that hold other parts of a page than its own text.
APART = frozenset("nav footer aside form dialog menu".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold parts of a page; text belongs to the innermost of them.
CONTAINERS = frozenset("html body main article section div header table tbody tr td center".split())
#: Elements that stand within a line of text and don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark a part which is not the page's own text.
ASIDE = frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
                  "gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login sidebar side aside "
                  "widget widgets nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager footer masthead "
                  "topbar toolbar comment comments respond reply replies disqus discussion share sharing social related recommended "
                  "recommendations search skip complementary contentinfo".split())
#: Those of them that mark what readers wrote, however long it is.
READERS = frozenset("comment comments respond reply replies disqus discussion".split())
#: Words by which a class tells a state of the page, as in no-sidebar or has-comments; it then marks no part.
STATE = frozenset("no not non has have with without open opened closed enabled disabled allowed".split())
#: Page headers are left out; a header inside an article holds its title and stays.
ARTICLE = frozenset(("article", "main"))
#: A marked part is the page's own text after all if it has so many characters and less than this share lies elsewhere.
LEAST_OWN, ELSEWHERE = 200, 0.1
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


@dataclass(eq=False)
class Mark:
    """An element that seems to hold no text of the page's own: by its class, or by its tag if that is closed."""
    by_class: bool
    sure: bool = False
    closed: bool = False
    wrong: bool = False


@dataclass
class Block:
    """A run of text between block borders: its container's path, and how much of it is link text.

    ``marks`` has the marks around it, and whether an article begins in between.
    """
    path: tuple[str, ...]
    marks: tuple[tuple[Mark, bool], ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def is_own(self) -> bool:
        """Whether no mark holds.  An article inside an element that never ends shows that the end was forgotten."""
        return not any(not m.wrong and (m.by_class or m.closed or not article) for m, article in self.marks)

    def running(self) -> int:
        """Characters of running text."""
        return max(0, sum(map(len, self.parts)) - 2 * self.linked)


class PageReader(HTMLParser):
    """Split a page into blocks of text, marking parts that are not its own text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str, Mark | None]] = []  # tag, name in paths, its mark
        self.skipped = self.links = 0
        self.title = False  # a page's title is its own text, also as a link
        self.block: Block | None = None

    def _mark(self, tag: str, attrs: dict[str, str | None]) -> Mark | None:
        if tag in APART or tag == "header" and not any(t in ARTICLE for t, _, _ in self.open):
            return Mark(by_class=False)
        if tag in ("html", "body", "main", "header") or tag in INLINE:
            return None
        marks = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).split()
        words = [{w.lower() for w in _WORD.findall(m)} for m in marks]
        told = set().union(*(w & ASIDE for w in words if not w & STATE))
        return Mark(by_class=True, sure=bool(told & READERS)) if told else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links = 1
        if tag not in INLINE:
            self.block, self.title = None, tag == "h1"
        if tag in VOID or tag in INLINE:
            return
        named = dict(attrs)
        skip = tag in SKIPPED or "hidden" in named or named.get("aria-hidden") == "true"
        mark = None if skip else self._mark(tag, named)
        if skip or mark or tag in CONTAINERS:
            classes = sorted({re.sub(r"\d+", "", c) for c in (named.get("class") or "").split()} - {""})
            self.open.append((tag, "" if skip else ".".join([tag, *classes]), mark))
            self.skipped += skip

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in CONTAINERS:  # browsers ignore the slash there
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag not in INLINE:
            self.block, self.title = None, False
        if any(t == tag for t, _, _ in self.open):
            while self.open:  # elements left open inside end here too
                closed, name, mark = self.open.pop()
                self.skipped -= not name
                if closed == tag:
                    if mark:
                        mark.closed = True
                    break

    def handle_data(self, data: str) -> None:
        if self.skipped:
            return
        if self.block is None:
            if not data.strip():
                return
            tags = [t for t, _, _ in self.open]
            article = max((k for k, t in enumerate(tags) if t in ARTICLE), default=-1)
            marks = tuple((m, k < article) for k, (_, _, m) in enumerate(self.open) if m)
            self.block = Block(tuple(name for _, name, _ in self.open), marks)
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if not self.title:
            self.block.linked += len(data) * self.links


def _restore_wrongly_marked(blocks: list[Block]) -> None:
    """Take back marks by class around nearly all running text, from the outside in, until enough is the page's own."""
    blocks = [b for b in blocks if not any(m.sure for m, _ in b.marks)]
    everything = sum(b.running() for b in blocks)
    while sum(b.running() for b in blocks if b.is_own()) < ELSEWHERE * everything:
        held: dict[Mark, int] = {}
        for b in blocks:
            for mark, _ in b.marks:
                if mark.by_class and not mark.wrong:
                    held[mark] = held.get(mark, 0) + b.running()
        most = max(held, key=held.get, default=None)
        if most is None or held[most] < max(LEAST_OWN, everything / 2):
            break
        most.wrong = True


def read_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks of a page's own text as (path of the container, text, characters of link text).

    A tag cut off by the end of the page is dropped.
    """
    reader = PageReader()
    reader.feed(_CUT_TAG.sub("", html))
    reader.close()
    _restore_wrongly_marked(reader.blocks)
    return [(b.path, " ".join("".join(b.parts).split()), b.linked) for b in reader.blocks if b.is_own()]


def score_paths(blocks: list[tuple[tuple[str, ...], str, int]]) -> dict[str, float]:
    """Score each container's path: its share of the running text, more for articles and inner containers."""
    held: dict[tuple[str, ...], int] = {}
    for path, text, linked in blocks:
        for depth in range(1, len(path) + 1):
            held[path[:depth]] = held.get(path[:depth], 0) + max(0, len(text) - 2 * linked)
    total = max(held.values(), default=0)
    return {" ".join(path): n / total + 0.02 * len(path) + 0.5 * any(p.split(".")[0] in ARTICLE for p in path)
            for path, n in held.items()} if total else {}


def _article_depth(path: list[str]) -> int:
    """How many names of a path lead to its outermost article or main container; 0 if there is none."""
    return next((k for k, name in enumerate(path, 1) if name.split(".")[0] in ARTICLE), 0)


def best_path(blocks: list[tuple[tuple[str, ...], str, int]]) -> str | None:
    """The container with the best score, or the outermost article or main around it.

    Inside an article a deeper container is taken only if nothing but link text is left outside.
    """
    scores = score_paths(blocks)
    if not scores:
        return None
    best = max(scores, key=lambda p: (scores[p], p))
    depth = _article_depth(best.split(" "))
    if not depth:
        return best
    outer = tuple(best.split(" ")[:depth])
    inside = [(path, max(0, len(text) - 2 * linked)) for path, text, linked in blocks if text and path[:depth] == outer]
    running = [path for path, n in inside if n]
    shared = os.path.commonprefix(running)
    if not running or all(path[:len(shared)] == shared for path, _ in inside):
        return " ".join(outer)
    return " ".join(shared)


def _text_at(blocks: list[tuple[tuple[str, ...], str, int]], path: str) -> str:
    return " ".join(text for own, text, _ in blocks if text and f"{' '.join(own)} ".startswith(f"{path} "))


def main_text(html: str, path: str | None) -> str:
    """Text of the containers at ``path``; if the page has none there, that of its own best container.

    If ``path`` lies inside an article and this page has text of its own around it, that text is taken too.
    """
    blocks = read_blocks(html)
    text = _text_at(blocks, path) if path else ""
    if not text or _article_depth(path.split(" ")) not in (0, path.count(" ") + 1):
        own = best_path(blocks)
        if own and (not text or f"{path} ".startswith(f"{own} ")):
            text = _text_at(blocks, own)
    return text or " ".join(t for _, t, _ in blocks if t)


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning path of each host: ``(host, path)``.  Pages without a host don't vote."""
    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            told: Counter[tuple[str, str]] = Counter()
            for host, html in zip(batch["host"], batch["html"], strict=True):
                if path := best_path(read_blocks(html)):
                    told[host, path] += 1
            yield pd.DataFrame([(*k, v) for k, v in told.items()], columns=["host", "path", "votes"])

    cast = pages.where("host is not null").select("host", "html").mapInPandas(votes, "host string, path string, votes long")
    return (cast.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
            .groupBy("host").agg(F.max(F.struct("votes", "path")).path.alias("path")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` for each row of ``pages(page_id, url, html)``.

    Null or empty html gives an empty text.  A page with a null or odd url is read by its own best path.
    """
    @F.pandas_udf("string")
    def text(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(html, path, strict=True)], dtype=object)

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.when(host != "", host).alias("host"))
    paths = save(host_paths(pages), "paths")
    return pages.join(paths, "host", "left").select("page_id", "url", text("html", "path").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = extract_pages(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
