"""Main text of web pages by consensus of each host's pages.

Pages of one host share a layout.  Every page scores its containers and votes for the path
of tags and classes that leads to its main text; Spark counts the votes per host; and each
page is then read at its host's winning path, so an unusual page can't mislead itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.llm.tasks import map_columns, read_table, write_stage

#: A container inside another one is the better one while it holds this share of the text and only boxes are beside it.
CORE_SHARE = 0.8
#: What looks like an aside isn't one when it has the article or title and this share of the page's text.
WRAPPER_SHARE = 0.5
#: Least share of a host's votes that lets a path win.
VOTE_SHARE = 0.1

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)"
    r"(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.S,
)
_HINTS = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)(?:hidden(?:[\s=/]|$)|aria-hidden\s*=\s*[\"']?true)", re.I)
_WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")

#: Elements whose content is not markup.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "title", "xmp"}
#: Elements that never hold main text.
ASIDE = RAW | {"head", "nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "svg", "object"}
#: Elements that mark an article and its title.
ARTICLE = {"article", "main", "h1"}
#: Words in classes, ids and roles of what is not main text.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "replies",
    "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Elements that structure a page; the others are blocks of text or lie within one.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center", "ul", "ol", "dl", "figure", "details"}
BLOCKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "th", "thead", "tfoot", "caption",
    "figcaption", "address", "hr", "summary", "hgroup", "fieldset", "legend",
}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}


class Page(NamedTuple):
    """A page's containers, as path and parent, and its blocks of main text, as container and text.

    ``asides`` holds the containers that look like asides, ``titled`` the container of each article or title.
    """

    paths: list[str]
    parents: list[int]
    blocks: list[tuple[int, str]]
    asides: set[int]
    titled: list[int]


@lru_cache(maxsize=10_000)
def _kind(name: str, rest: str) -> tuple[str, bool, bool]:
    """An element's step in a path, its tag and classes without digits, whether it is an aside, and whether it looks like one."""
    hints = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _HINTS.finditer(rest)}
    words = {w.lower() for value in hints.values() for w in _WORDS.findall(value)}
    classes = sorted(set(re.sub(r"\d+", "", hints.get("class", "")).split()))
    own = name not in ("html", "body", "article", "main") and bool(words & ASIDE_WORDS)
    return ".".join([name, *classes]), name in ASIDE or bool(_HIDDEN.search(rest)), own or name == "form"


def parse_page(source: str) -> Page:
    """Read a page's whole source, closed properly or not."""
    page = Page([""], [-1], [], set(), [])
    opened: list[tuple[str, int, bool]] = [("", 0, False)]
    pieces: list[str] = []

    def end_block() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                page.blocks.append((opened[-1][1], text))
            pieces.clear()

    at = 0
    while True:
        tag = _TAG.search(source, at)
        if not opened[-1][2]:
            pieces.append(source[at:tag.start() if tag else len(source)])
        if not tag:
            break
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name == "br":
            pieces.append("\n")
            continue
        if name in BLOCKS or name in ASIDE or name == "form":
            end_block()
            if opened[-1][0] == "p" and not tag["close"]:  # a paragraph ends where the next block begins
                opened.pop()
        if name in VOID or not (name in CONTAINERS or name in ASIDE or name in BLOCKS or name == "form"):
            continue
        if tag["close"]:
            depth = next((d for d in range(len(opened) - 1, 0, -1) if opened[d][0] == name), 0)
            if depth:
                del opened[depth:]
            continue
        step, aside, seems_aside = _kind(name, tag["rest"])
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(source, at)
            at = end.start() if end else len(source)
            continue
        _, container, hidden = opened[-1]
        if name == "header" and any(o[0] in ("article", "main") for o in opened):
            aside = False  # an article's own header holds its title
        if name in CONTAINERS or seems_aside:
            page.paths.append(f"{page.paths[container]}>{step}")
            page.parents.append(container)
            container = len(page.paths) - 1
            if seems_aside:
                page.asides.add(container)
        if name in ARTICLE and not hidden:
            page.titled.append(container)
        if name in CONTAINERS or name in ASIDE or aside or seems_aside:
            opened.append((name, container, hidden or aside))
    end_block()
    return _without_asides(page)


def _sums(page: Page, values: list[int]) -> list[int]:
    """Per container, its own value and those of all containers inside it."""
    sums = values.copy()
    for at in range(len(sums) - 1, 0, -1):
        sums[page.parents[at]] += sums[at]
    return sums


def _measured(page: Page) -> tuple[list[int], list[int], list[int]]:
    """Per container, the characters of its own blocks, of all blocks inside it, and the titles and articles inside it."""
    own, titles = [0] * len(page.paths), [0] * len(page.paths)
    for container, text in page.blocks:
        own[container] += len(text)
    for container in page.titled:
        titles[container] += 1
    return own, _sums(page, own), _sums(page, titles)


def _without_asides(page: Page) -> Page:
    """The page without the text of asides; what wraps the whole page or its article isn't one, whatever its class or tag."""
    if not page.asides:
        return page
    _, sizes, titles = _measured(page)
    gone = [False] * len(page.paths)
    for at in range(1, len(gone)):
        wraps = sizes[at] == sizes[0] or (titles[at] > 0 and sizes[at] >= WRAPPER_SHARE * sizes[0])
        gone[at] = gone[page.parents[at]] or (at in page.asides and not wraps)
    return page._replace(blocks=[block for block in page.blocks if not gone[block[0]]])


def best_container(page: Page) -> tuple[int, int]:
    """The container that holds the main text, and that text's length.

    From the page down, a container is left for one inside it that holds most of its text,
    unless text of its own or a title would stay behind.  An article is never left, and
    always preferred to what is around it.
    """
    own, sizes, titles = _measured(page)
    best = 0
    for at in range(1, len(sizes)):
        if page.parents[at] == best and sizes[at] >= CORE_SHARE * sizes[best] and sizes[at]:
            if re.search(r">article[^>]*$", page.paths[best]):
                break
            if re.search(r">(?:article|main)\b[^>]*$", page.paths[at]) or (not own[best] and titles[at] == titles[best]):
                best = at
    return best, sizes[best]


def text_at(page: Page, wanted: set[int]) -> str:
    """The blocks inside any of the wanted containers, in page order."""
    inside = [False] * len(page.paths)
    for at in range(len(inside)):
        inside[at] = at in wanted or (at > 0 and inside[page.parents[at]])
    return " ".join(text for container, text in page.blocks if inside[container])


def _vote():
    def run(hosts, sources):
        votes = []
        for source in sources:
            page = parse_page((source or b"").decode("utf-8", "replace"))
            best, size = best_container(page)
            votes.append((page.paths[best] if size else None, size))
        return {"host": [h.decode() for h in hosts], "path": [v[0] for v in votes], "size": [v[1] for v in votes]}

    return run


def _extract():
    def run(ids, urls, sources, paths):
        texts = []
        for source, winners in zip(sources, paths):
            page = parse_page((source or b"").decode("utf-8", "replace"))
            text = ""
            for path in winners or []:
                if text := text_at(page, {at for at, own in enumerate(page.paths) if own == path}):
                    break
            texts.append(text or text_at(page, {best_container(page)[0]}))
        return {"page_id": ids, "url": [u and u.decode() for u in urls], "text": texts, "n_chars": list(map(len, texts))}

    return run


def host_of(url):
    """The host name in a URL column, in lower case and without ``www.``; empty when there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1), F.lit(""))


def host_consensus(pages: DataFrame) -> DataFrame:
    """``(host, paths)``: the paths with enough of a host's votes, most votes first, ties to the most text."""
    votes = map_columns(pages.select(host_of(F.col("url")).alias("host"), "html"), _vote, "host string, path string, size long")
    counted = write_stage(votes.filter("host <> '' and path is not null").groupBy("host", "path").agg(
        F.count("*").alias("votes"), F.sum("size").alias("size")
    ), "path-votes")
    total = counted.groupBy("host").agg(F.sum("votes").alias("all_votes"))
    winners = counted.join(total, "host").filter(F.col("votes") >= VOTE_SHARE * F.col("all_votes"))
    ranked = F.sort_array(F.collect_list(F.struct("votes", "size", "path")), asc=False)
    return winners.groupBy("host").agg(ranked["path"].alias("paths"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    The text is that of the first of its host's winning paths which the page has; a page
    with none of them, or without a host, is read at its own best container.  Blocks are
    joined by one space.  A null or empty page has an empty text.
    """
    consensus = write_stage(host_consensus(pages), "host-paths")
    columns = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    joined = columns.join(consensus, "host", "left").select("page_id", "url", "html", "paths")
    return map_columns(joined, _extract, "page_id long, url string, text string, n_chars long")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
