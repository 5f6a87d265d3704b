"""Main text of web pages by their line-block distribution.

Markup is stripped so that every block of a page becomes a line; page furniture
leaves empty lines.  Text lengths summed over a sliding window of lines show
where the main text surges and where it dives again; what lies between is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import text_or_empty

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>
                     |<(/?)([a-zA-Z][^\s/>]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.S | re.X)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is plain text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
#: Elements that stand in a line and don't end it.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr"}
FURNITURE = {"head", "nav", "header", "footer", "aside", "button", "select", "menu",
             "dialog", "svg", "canvas", "object", "audio", "video"} | RAW
#: Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie",
    "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words that say where such furniture stands or how it is made up.
LAYOUT_WORDS = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "desktop", "fixed", "form", "global",
    "group", "icons", "inner", "item", "items", "layout",
    "left", "link", "links", "list", "main", "mobile", "outer", "page",
    "panel", "posts", "primary", "right", "row", "secondary", "section", "site", "slot", "stories", "thread", "top",
    "unit", "wrap", "wrapper"}
#: All that may stand in the head; any other element ends it, with or without an end tag.
HEAD_CONTENT = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
ARTICLES = {"article", "main"}
#: Elements that hold the page and are never furniture, whatever their class says.
HOLDERS = ARTICLES | {"html", "body"}


@dataclass(slots=True)
class Part:
    """The page, an article element in it, or a wrapper that may be furniture."""
    above: Part | None = None
    name: str = ""
    in_article: bool = False
    size: int = 0
    articles: int = 0
    depth: int = 0
    shown: bool = True


def is_wrapper(name: str, attributes: str) -> bool:
    """Whether an element is a form or has a class, id or role that names furniture.

    The whole name must: ``share-buttons`` does, ``share-price`` doesn't.
    """
    if name == "form":
        return True
    if name in HOLDERS or "=" not in attributes:
        return False
    for found in NAMED.finditer(attributes):
        for value in (found[1] or found[2] or found[3] or "").lower().split():
            words = {word for word in re.split(r"[-_\d]+", value) if word}
            if words <= FURNITURE_WORDS | LAYOUT_WORDS and not words <= LAYOUT_WORDS:
                return True
    return False


def choose_shown(parts: list[Part]) -> None:
    """Decide which parts are shown; the page comes first, outer parts before inner ones.

    A wrapper is furniture unless it holds most of the page's text and all article
    elements.  Articles in furniture are shown if none lies in less of it: beside
    the page's own article, those are comments and teasers.  Forms don't count for
    that, and a main element is always shown.
    """
    page = parts[0]
    for part in reversed(parts[1:]):
        part.articles += part.name in ARTICLES
        part.above.size += part.size
        part.above.articles += part.articles
    for part in parts[1:]:
        part.depth = 0 if part.name == "main" else part.above.depth
        if part.name not in ARTICLES:
            holds_page = 2 * part.size > page.size and part.articles == page.articles
            part.shown = holds_page and part.above.shown
            part.depth += not holds_page and part.name != "form"
    least = min((part.depth for part in parts if part.name in ARTICLES), default=0)
    for part in parts:
        if part.name in ARTICLES:
            part.shown = part.depth == least


def left_open(name: str, html: str, at: int) -> bool:
    """Whether an element has no end tag from a place on."""
    return re.compile(rf"</{re.escape(name)}\b", re.I).search(html, at) is None


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The page's lines and whether they lie in an article or main element.

    Furniture that lacks its end tag ends where the page's body, an article or a main element
    starts, and hides nothing if there is none.
    Only furniture leaves empty lines; neighbouring blocks have none between them.
    """
    page, furniture = Part(), Part(shown=False)
    parts, part = [page], page
    pieces: list[tuple[str | None, Part]] = []  # None ends a line
    opened: list[tuple[str, Part]] = []
    count: Counter[str] = Counter()
    at = 0
    while at < len(html):
        tag = TAG.search(html, at)
        if part is not furniture:
            text = html[at:tag.start() if tag else len(html)]
            pieces.append((text, part))
            part.size += len(text.strip())
        if tag is None:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            pieces.append((None, part))
        elif name in ("br", "td", "th"):
            pieces.append((" ", part))
        if tag[1]:
            if count[name]:
                while True:
                    last, part = opened.pop()
                    count[last] -= 1
                    if last == name:
                        break
            continue
        if part is furniture and (count["head"] and name not in HEAD_CONTENT or name in HOLDERS):
            kept = next(i for i, (_, outer) in enumerate([*opened, ("", furniture)]) if outer is furniture) - 1
            if opened[kept][0] == "head" or left_open(opened[kept][0], html, at):
                part = opened[kept][1]
                for closed, _ in opened[kept:]:
                    count[closed] -= 1
                del opened[kept:]
        if name not in VOID:
            opened.append((name, part))
            count[name] += 1
            if name in FURNITURE and (name in RAW or name == "head" or not left_open(name, html, at)):
                part = furniture
            elif part is not furniture and (name in ARTICLES or is_wrapper(name, tag[3])):
                part = Part(part, name, part.in_article or name in ARTICLES)
                parts.append(part)
            if name in RAW:
                close = re.compile(rf"</{name}\b", re.I).search(html, at)
                at = close.start() if close else len(html)
    pieces.append((None, part))

    choose_shown(parts)
    lines, words = [], []
    for text, part in pieces:
        if text is not None:
            if part.shown:
                words.append(text)
            continue
        line = " ".join(unescape("".join(words)).split())
        if line or not part.shown:
            lines.append((line, part.in_article))
        words.clear()
    return lines


def text_start(lines: list[tuple[str, bool]], window: int, level: float) -> int:
    """The line where the text surges, searched from the first line on.

    The first window that holds ``level`` characters marks the place.  Lines that
    adjoin it without a gap belong to the text, unless the window's longest line
    lies in an article: then sparse lines outside are left out.  No article is cut.
    """
    def size(line: tuple[str, bool]) -> int:
        return len(line[0])

    end = next(i for i in range(1, len(lines) + 1) if sum(map(size, lines[max(0, i - window):i])) >= level)
    start = max(0, end - window)
    marked = next((i for i, (text, article) in enumerate(lines) if text and article), len(lines))
    if max(lines[start:end], key=size)[1]:
        return marked
    while not lines[start][0]:
        start += 1
    while start and lines[start - 1][0]:
        start -= 1
    return min(start, marked)


def main_text(html: str, window: int = 3, dense: int = 80) -> str:
    """The page's main text, its blocks joined by blank lines.

    It reaches from the first to the last window of lines that holds ``dense``
    characters (or a quarter of the richest window's, if that is less).  Article
    elements refine both ends (see :func:`text_start`).
    """
    lines = page_lines(html)
    total = [0, *accumulate(len(text) for text, _ in lines)]
    peak = max((total[min(i + window, len(lines))] - total[i] for i in range(len(lines))), default=0)
    if not peak:
        return ""
    level = min(dense, peak / 4)
    surge = text_start(lines, window, level)
    dive = len(lines) - text_start(lines[::-1], window, level)
    return "\n\n".join(text for text, _ in lines[surge:dive] if text)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` with the main text of every whole page.

    A null, blank or textless page gives an empty text.  Rows stand alone, so
    repeats and null ids pass through; other columns are not carried.
    """
    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(html) for html in pages], dtype=object)

    return (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         run(text_or_empty(html_col)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
