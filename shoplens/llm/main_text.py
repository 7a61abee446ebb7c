"""Main text of web pages by the best-scoring run of words and tags.

Words score one, tags score below zero, each kind by a weight learned from
pages that mark their article.  One scan finds the contiguous run with the
highest total; its blocks are the main text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import BATCH_BYTES, fold
from shoplens.session import ship_code

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Tags that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong "
                   "strike sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never belong to the article, also inside it.
APART = frozenset("aside button dialog footer form menu nav select".split())
#: Classes, ids and roles that mark such elements.
APART_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "consent disqus footer menu nav navbar navigation newsletter notice popup promo promotion related "
                        "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Elements that mark a page's article.
ARTICLE = ("article", "main")
#: Elements that are never set apart, whatever their class.
KEPT = frozenset(("html", "body", *ARTICLE))
#: Elements whose end tag closes no block around it.
PHRASES = INLINE | {"p"}
HEADINGS = frozenset("h1 h2 h3".split())

Token = tuple[str, str, bool]


def tokens(html: str) -> Iterator[Token]:
    """(kind, text, apart) of each piece of a page: kind is empty for text, else the tag, with a / before a closing one.

    Comments, scripts, styles and titles give nothing.  ``apart`` is true for
    tags that open an element outside the article.
    """
    for m in _TOKEN.finditer(html):
        if name := m[3]:
            name = name.lower()
            names = {w for v in _NAMES.findall(m[4]) for w in v.strip("\"'").lower().split()} if m[4] and not m[2] else ()
            yield m[2] + name, "", not m[2] and name not in VOID and name not in KEPT and (name in APART or not APART_NAMES.isdisjoint(names))
        elif not m[0].startswith("<") or m[0] == "<":
            yield "", m[0], False


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum; the first and shortest of equals, (0, 0) if none is above 0."""
    best, run, start, found = 0.0, 0.0, 0, (0, 0)
    for at, score in enumerate(scores):
        if run <= 0:
            run, start = 0.0, at
        run += score
        if run > best:
            best, found = run, (start, at + 1)
    return found


def _scores(page: list[Token], weights: dict[str, float]) -> list[float]:
    return [weights.get(kind, -1.0) if kind else float(len(text.split())) for kind, text, _ in page]


def learn_weights(pages: list[str], passes: int = 10) -> dict[str, float]:
    """Tag weights that make the best run cover the marked article of each page.

    After each page the weights of tags that the run took wrongly fall, and
    those of tags that it missed rise, but never above -0.1.
    """
    weights: dict[str, float] = {}
    marked = []
    for html in pages:
        page = list(tokens(html))
        ends = [i for i, t in enumerate(page) if t[0] in ARTICLE], [i for i, t in enumerate(page) if t[0][1:] in ARTICLE and t[0][0] == "/"]
        if ends[0] and ends[1] and ends[0][0] < ends[1][-1]:
            marked.append((page, ends[0][0], ends[1][-1]))
    for _ in range(passes):
        for page, start, end in marked:
            low, high = best_run(_scores(page, weights))
            wrong = Counter(page[i][0] for i in range(low, high) if page[i][0] and not start <= i <= end)
            missed = Counter(page[i][0] for i in range(start + 1, end) if page[i][0] and not low <= i < high)
            for kind, n in (wrong - missed).items():
                weights[kind] = weights.get(kind, -1.0) - min(n, 5)
            for kind, n in (missed - wrong).items():
                weights[kind] = min(-0.1, weights.get(kind, -1.0) + 0.5 * min(n, 5))
    return weights


def _ends(page: list[Token]) -> dict[int, int]:
    """Where each element is closed, by its own end tag or that of an element around it."""
    ends, opened, places, blocks = {}, [], defaultdict(list), [-1]
    for at, (kind, _, _) in enumerate(page):
        if kind.startswith("/"):
            if (found := places[kind[1:]]) and (kind[1:] not in PHRASES or found[-1] >= blocks[-1]):
                for _ in range(len(opened) - found[-1]):
                    ends[opened[-1]] = at
                    places[page[opened.pop()][0]].pop()
                    if blocks[-1] == len(opened):
                        blocks.pop()
        elif kind and kind not in VOID:
            places[kind].append(len(opened))
            if kind not in PHRASES:
                blocks.append(len(opened))
            opened.append(at)
    return ends


def _without_apart(page: list[Token]) -> list[Token]:
    """The page without what stands apart from its article.

    A form, or an element with a telling class, may also wrap the article.  It
    does if it holds the page's main or else first article element; on pages
    without one, if it holds most words and no heading comes before it.
    """
    if not any(apart for _, _, apart in page):
        return page
    ends = _ends(page)
    first = {kind: at for at, (kind, _, _) in reversed([*enumerate(page)])}
    article = first.get("main", first.get("article"))
    heading = min((first[k] for k in HEADINGS if k in first), default=len(page))
    words = [0, *accumulate(0 if kind else len(text.split()) for kind, text, _ in page)]
    kept, at = [], 0
    while at < len(page):
        kind, _, apart = page[at]
        kept.append(page[at])
        end = ends.get(at, len(page))
        if apart and (kind == "form" or kind not in APART):
            apart = not (at < article < end if article is not None else at < heading and 2 * (words[end] - words[at]) > words[-1])
        at = end if apart else at + 1
    return kept


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The article's blocks, joined by an empty line; empty if the page has no words."""
    page = _without_apart(list(tokens(html or "")))
    start, end = best_run(_scores(page, weights))
    blocks, now = [], []
    for kind, text, _ in [*page[start:end], ("p", "", False)]:
        if not kind:
            now.append(text)
        elif kind.lstrip("/") not in INLINE:
            if block := " ".join(unescape("".join(now)).split()):
                blocks.append(block)
            now = []
        elif kind == "br":
            now.append(" ")
    return "\n\n".join(blocks)


def extract_main_text(pages: DataFrame, sample_rows: int = 300) -> DataFrame:
    """The main text of every page, with tag weights learned from at most ``sample_rows`` pages that mark an article.

    Returns page_id, url, text string and n_chars long.  Null, empty and
    wordless pages have an empty text.  Repeated rows each give a row, other
    columns are ignored, and no part of a page is left unread.
    """
    ship_code(pages.sparkSession)
    sample = pages.where((fold(F.col("page_id"), 8) == 0) & F.lower("html").rlike("<(article|main)[ >]")).select(
        F.substring("html", 1, 100_000).alias("html")).limit(sample_rows).collect()
    weights = learn_weights([r["html"] for r in sample])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, texts, size = 0, [], 0
            for at, html in enumerate(batch.column(2)):
                texts.append(main_text(html.as_py(), weights))
                size += len(texts[-1])
                if size > BATCH_BYTES or at + 1 == batch.num_rows:
                    part = batch.slice(start, len(texts))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), part.column(1), pa.array(texts), pa.array([len(t) for t in texts])],
                        ["page_id", "url", "text", "n_chars"])
                    start, texts, size = at + 1, [], 0

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
