"""Main text of HTML pages by line-block distribution.

Markup is stripped so that every block element leaves one line. The text lengths of the
lines are summed over a sliding window: where the sum surges the article begins, where it
dives to nothing for good the article ends, and the lines in between are kept. Link text
does not count, except in headings and on pages that mark their article. Menus, headers,
footers, sidebars, notices, adverts, forms and reader comments, as their elements are
marked, are left out before. The time for a page grows with its length, however broken it is.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
# Characters in a window that start an article on pages that do not mark one.
SURGE = 86

TAG_NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")
TAG_REST = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s"'>]*))?""")
# Elements whose content is no markup; each ends only at its own end tag.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
       for name in ("script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp")}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ARTICLE = {"article", "main"}
LEFT_OUT = {"head", "nav", "footer", "aside", "form", "noscript", "template", "svg", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Blocks that hold text; their ids and classes tell what the text is about.
TEXT_BLOCKS = HEADINGS | {"p", "li", "blockquote", "pre", "dt", "dd", "td", "th", "figcaption", "caption", "summary"}
# Words in class, id or role that mark such parts on other elements.
COMMENT_WORDS = {"comment", "comments", "respond", "disqus"}
MARKED_WORDS = COMMENT_WORDS | {
    "ad", "ads", "advert", "adverts", "advertisement", "advertisements", "advertising", "sponsor", "sponsors", "sponsored", "promo", "promos", "promotion",
    "promotions", "banner", "banners", "sidebar", "sidebars", "menu", "menus", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "footers",
    "cookie", "cookies", "consent", "notice", "notices", "share", "sharing", "social", "related", "recommended", "newsletter", "subscribe", "popup", "popups",
    "modal", "modals", "complementary", "contentinfo", "search"}
HEADER_WORDS = {"header", "headers", "masthead"}
# Words that may follow: related-posts is a marked part, related-work is not.
PART_WORDS = {
    "area", "articles", "bar", "block", "box", "button", "buttons", "container", "content", "form", "icons", "inner", "items", "links", "list", "main", "media",
    "outer", "panel", "posts", "section", "signup", "slot", "thread", "top", "unit", "widget", "wrap", "wrapper"}


def attributes(marks: str) -> dict[str, str]:
    """The attributes of a start tag; the first of equal names counts."""
    found: dict[str, str] = {}
    for attribute in ATTRIBUTE.finditer(marks):
        found.setdefault(attribute[1].lower(), (attribute[2] or "").strip("\"'"))
    return found


def is_marked(token: str, words: set[str]) -> bool:
    """Whether a class, id or role names such a part, alone or with words for parts."""
    first, *others = re.split(r"[-_]+", token.lower())
    return first in words and all(w in words or w in PART_WORDS or w in MARKED_WORDS or w.isdigit() for w in others)


def left_out(name: str, marks: str, articles: int) -> bool:
    """Whether an element is no part of the article it stands in or beside."""
    if name in ("html", "body") or name in ARTICLE and articles == 0:
        return False
    if name in LEFT_OUT or name == "header" and articles == 0:
        return True
    if not marks or name in TEXT_BLOCKS and articles or name in INLINE:
        return False
    found = attributes(marks)
    names = f"{found.get('class', '')} {found.get('role', '')}".split()
    if articles:
        # Ids inside an article are often made from its headings.
        return any(is_marked(n, MARKED_WORDS) for n in names) or found.get("id", "").lower() in COMMENT_WORDS
    if name not in TEXT_BLOCKS:
        names += found.get("id", "").split()
    return any(is_marked(n, MARKED_WORDS) or is_marked(n, HEADER_WORDS) for n in names)


def are_comments(marks: str) -> bool:
    found = attributes(marks)
    return any(is_marked(n, COMMENT_WORDS) for n in f"{found.get('class', '')} {found.get('id', '')}".split())


class Tags:
    """Finds the tags of a page one after the other.

    A tag ends at the first ``>`` outside quotes. Once a quote is never closed, quotes no
    longer count, and once no ``>`` is left, the rest is text; so no part is read again
    and again."""

    def __init__(self, page: str):
        self.page, self.quotes = page, True

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """(start, end, is an end tag, name, attributes) of the next tag from ``at`` on;
        comments and declarations have no name."""
        page = self.page
        while (start := page.find("<", at)) >= 0:
            if page.startswith("<!--", start):
                end = page.find("-->", start + 4)
                return start, end + 3 if end >= 0 else len(page), False, "", ""
            name = TAG_NAME.match(page, start + 1)
            if name or page.startswith(("<!", "<?"), start):
                rest = TAG_REST.match(page, name.end()) if name and self.quotes else None
                end = rest.end() if rest else page.find(">", start) + 1
                if not end:
                    return None
                if not name:
                    return start, end, False, "", ""
                self.quotes = rest is not None
                return start, end, page[start + 1] == "/", name[1].lower(), page[name.end() : end - 1]
            at = start + 1
        return None


class Part:
    """An element that seems no part of the article, and the one around it."""

    def __init__(self, around: Part | None, name: str, marks: str):
        self.around = around
        # A class or id may only mention a marked word, and a form may span the page.
        self.may_enclose = (name not in LEFT_OUT or name == "form") and (around is None or around.may_enclose)
        self.comments = are_comments(marks) or around is not None and around.comments
        self.kept = False
        self.length = 0

    def keep(self) -> None:
        part = self
        while part and not part.kept:
            part.kept = True
            part = part.around


class Article:
    """An outermost article or main element and the part that it stands in."""

    def __init__(self, name: str, part: Part | None):
        self.name, self.part, self.length = name, part, 0


class Line(NamedTuple):
    text: str
    length: int  # outside links
    part: Part | None
    article: Article | None


def all_lines(page: str) -> list[Line]:
    """Every block of the page, those in left-out parts too."""
    lines: list[Line] = []
    pieces: dict[Part | None, list] = {}  # texts of the block and their length in links
    opened: list[list] = []  # [name, how often it is open, part, article, articles before] of the parts around
    places: dict[str, list[int]] = defaultdict(list)  # where a name stands in ``opened``
    article: Article | None = None
    part: Part | None = None
    articles = at = 0
    in_link = in_heading = False
    tags = Tags(page)

    def add(text: str) -> None:
        texts = pieces.setdefault(part, [[], 0])
        texts[0].append(text)
        texts[1] += len(text) if in_link and not in_heading else 0

    def end_block() -> None:
        nonlocal in_link
        for of, (texts, linked) in pieces.items():
            text = " ".join(html.unescape("".join(texts)).split())
            if text:
                lines.append(Line(text, max(0, len(text) - linked), of, article))
        pieces.clear()
        in_link = False

    def end_part(place: int) -> None:
        """End the part and all that are still open in it."""
        nonlocal part, article, articles
        part, article, articles = opened[place][2].around, *opened[place][3:]
        while len(opened) > place:
            places[opened.pop()[0]].pop()

    while tag := tags.after(at):
        start, end, ends, name, marks = tag
        if start > at:
            add(page[at:start])
        at = end
        if not name:
            continue
        if opened and opened[-1][0] == "p" and name not in INLINE:
            end_block()
            end_part(len(opened) - 1)  # any block ends a paragraph, closed or not
            if ends and name == "p":
                continue
        if name in RAW and not ends:
            # Only in drawings may such an element be empty.
            if not (marks.endswith("/") and places["svg"]):
                end = RAW[name].search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "br":
            add(" ")
            continue
        if name == "a":
            in_link = not ends
        elif name not in INLINE:
            end_block()
            in_heading = name in HEADINGS and not ends
        if name in VOID or marks.endswith("/") and name not in ARTICLE:
            continue
        if not ends and left_out(name, marks, articles):
            part = Part(part, name, marks)
            places[name].append(len(opened))
            opened.append([name, 1, part, article, articles])
        elif places[name]:
            place = places[name][-1]
            opened[place][1] += -1 if ends else 1
            if not opened[place][1]:
                end_part(place)
                continue
        if name in ARTICLE:
            articles = max(0, articles + (-1 if ends else 1))
            if articles == 0:
                article = None
            elif article is None:
                article = Article(name, part)
    add(page[at:])
    end_block()
    return lines


def text_lines(page: str) -> tuple[list[tuple[str, int]], bool]:
    """(text, length outside links) of every block that may belong to the article, and
    whether an article is marked; then only its blocks are returned.

    A part that seems left out is kept if it encloses the article: a main element, an
    article longer than all text outside such parts, or most of the page's text.
    """
    lines = all_lines(page)
    outside = sum(line.length for line in lines if not line.part)
    for line in lines:
        if line.part:
            line.part.length += line.length
            if line.article and line.article.part is line.part:
                line.article.length += line.length
    for article in dict.fromkeys(line.article for line in lines if line.article):
        part = article.part
        if part and part.may_enclose and (article.name == "main" or article.length > outside and not part.comments):
            part.keep()
    found = [line.length for line in lines if line.article and (not line.part or line.part.kept)]
    whole = sum(line.length for line in lines if not line.part or line.part.may_enclose)
    for part in dict.fromkeys(line.part for line in lines if line.part):
        if part.may_enclose and part.length > max(SURGE, whole / 2):
            # Readers may write more than the author, and a notice may be longer than a short article.
            if not found and not part.comments or sum(found or [outside]) <= SURGE and not (found and part.comments):
                part.keep()
    rest = [line for line in lines if not line.part or line.part.kept]
    marked = any(line.article for line in rest)
    return [(line.text, line.length) for line in rest if line.article or not marked], marked


def surge_and_dive(lengths: list[int], surge: int = SURGE) -> tuple[int, int]:
    """Where the article begins and ends, by the text lengths of its lines.

    It begins with the first stretch, between two dives of the window sum to zero, in which
    the sum surges over ``surge``; without any, with the first text. It ends where the sum
    dives to zero for good, so shorter stretches that follow belong to it."""
    last = max((i for i, length in enumerate(lengths) if length), default=-1)
    start, first = None, None
    for i in range(last + 1):
        ahead = sum(lengths[i : i + WINDOW])
        if not ahead:
            start = None
        elif start is None and lengths[i]:
            start = i
            first = i if first is None else first
        if start is not None and ahead > surge:
            return start, last + 1
    return first or 0, last + 1


def main_text(page: str | None) -> str:
    """The article's blocks joined by an empty line; empty for pages without text."""
    lines, marked = text_lines(page or "")
    # Links within a marked article are part of it.
    start, end = surge_and_dive([len(text) if marked else length for text, length in lines])
    return "\n\n".join(text for text, _ in lines[start:end] or lines)


def extract_text(page: Column) -> Column:
    """``main_text`` of each whole page; null pages give an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return extract(page)
