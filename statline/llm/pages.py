"""Main text of web pages, found by consensus among the pages of a host.

Each page scores its containers by how much running text they hold outside links. From
the best one it climbs to the article around it, so that title, introduction and smaller
sections come along, and votes for that path of tags and classes, generalised by leaving
out digits. The
path with the most votes on a host wins, and every page of the host is read again there.
A page that lacks the winning path, or has no text in it, uses its own best container.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are left out wherever they stand. Sections of an article whose names only resemble
such marks stay. Character references are decoded, white space
in a block becomes one space, and blocks are joined by a line break. Unclosed and misnested
tags are repaired as browsers do for paragraphs and list items. NULL and empty pages
give an empty text; pages without a host vote together. Repeated rows each give a row.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.llm import words
from statline.llm.staging import staged
from statline.session import small_side

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|noscript|template|iframe|svg|textarea|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    # A tag without an end stops at the next one.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:\"[^\"]*\"|'[^']*'|[^<>])*+)>?|<[!?/][^<>]*+>?", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

CONTAINERS = frozenset("html body main article section div aside nav header footer form figure table td blockquote ul ol dl".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr th thead tbody pre hr address figcaption caption details summary fieldset legend title head".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements, and words in class, id or role, that mark what is not the article.
LEFT_OUT = frozenset("nav aside footer form head button dialog menu".split())
_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|menu|nav\w*|breadcrumbs?|footer|masthead|header|comments?|replies|disqus|respond"
    r"|notices?|cookies?|consent|alert|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widget|hidden|complementary|contentinfo|search)(?:$|[\s_-])", re.I)

# Marks of boxes that can hold more text than a short article.
_BOXES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|replies|disqus|respond|notices?|cookies?|consent|alert|popup|modal|overlay"
    r"|newsletter|subscribe|signup|login|share|sharing|related|recommended|hidden)(?:$|[\s_-])", re.I)
# Inside an article only whole names are marks: "share-buttons", but not "side-effects".
_SURE = "ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|sidebar|breadcrumbs?|comments?|replies|disqus|respond|notices?|cookies?|consent|alert|popup|modal|overlay|newsletter|subscribe|signup|hidden"
# These can also be an article's subject; then they hold more text than links, and no form.
_UNSURE = "side|menu|nav|navigation|footer|masthead|header|login|share|sharing|social|related|recommended|widgets?|complementary|contentinfo|search"
_WITH = "site|page|main|top|bottom|left|right|box|block|section|list|area|wrap|wrapper|container|inner|outer|bar|slot|unit|posts?|articles?|entry|links?|buttons?|icons?|form|items?|content|user|reader|js|[0-9]+"
_WHOLE = re.compile(rf"(?<!\S)(?:(?:{_WITH})[_-]+)*+(?:({_SURE})|{_UNSURE})(?![^\s_-])(?:[_-]+(?:({_SURE})|{_UNSURE}|{_WITH})(?![^\s_-]))*+(?!\S)", re.I)
# More open elements than this are not nested further, as in browsers.
DEEPEST = 512
# Names that tell what an element has around or beside it.
_LAYOUT = re.compile(r"(?:(?<=[\s_-])|^)(?:has|no|with)[_-]\S*", re.I)


def _yielding(found: list[tuple[str, str, int, bool, int, int]], marks: list[tuple[int, bool]], articles: list[int], headlines: set[int]) -> set[int]:
    """The marked elements that are not to be left out, as they hold the article.

    That is the longest article or main element, if the text outside all marks is not
    longer. Without one, an element with most of the page's running text holds it; a box
    only if the page's headline is there too.
    """
    inside, written = [0] * len(marks), [0] * len(articles)
    for _, text, links, kept, mark, article in found:
        if kept:
            value = max(0, len(text) - 2 * links)
            inside[mark] += value
            if mark == articles[article]:
                written[article] += value
    longest = max(range(1, len(articles)), key=written.__getitem__, default=0)
    out = {0}
    if longest and written[longest] and written[longest] >= inside[0] - written[longest] * (articles[longest] == 0):
        mark = articles[longest]
        while mark:
            out.add(mark)
            mark = marks[mark][0]
        return out
    total = sum(inside)
    for mark in range(len(marks) - 1, 0, -1):  # inner elements come after outer ones
        outer, box = marks[mark]
        if 2 * inside[mark] > total and (mark in headlines or not box):
            out.add(mark)
            inside[outer] += inside[mark]
            if mark in headlines:
                headlines.add(outer)
    return out


def blocks(page: str) -> list[tuple[str, str, int, bool]]:
    """The text blocks of a page: container path, text, characters inside links, and whether it may be article text."""
    out: list[tuple[str, str, int, bool, int, int]] = []
    # Open elements: tag, path down to it, kept or left out, innermost marked element and article.
    stack: list[tuple[str, str, bool, int, int]] = [("", "", True, 0, 0)]
    # Marked elements, each with the one around it and whether it is a box; the innermost
    # marked element of each article, and of headlines.
    marks, articles, headlines = [(0, False)], [0], set()
    # Marked elements that may be sections of the article; those that hold a form.
    unsure, forms = set(), set()
    text: list[str] = []
    at = links = inside = 0

    def close() -> None:
        nonlocal links
        if joined := " ".join(unescape("".join(text)).split()):
            out.append((stack[-1][1], joined, links, *stack[-1][2:]))
        text.clear()
        links = 0

    def pop(tags: tuple[str, ...], until: frozenset[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                close()
                del stack[i:]
                return
            if stack[i][0] in until:
                return

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
            links += (m.start() - at) * (inside > 0)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            inside = 0 if m[2] else 1
        elif tag not in BLOCKS and tag not in LEFT_OUT:
            continue
        elif m[2]:
            close()
            pop((tag,), frozenset() if tag in CONTAINERS else CONTAINERS)
        else:
            close()
            pop(("p",), CONTAINERS)
            if tag in ("li", "dt", "dd", "td", "th", "tr"):
                pop(("li",) if tag == "li" else ("dt", "dd") if tag[0] == "d" else ("td", "th", tag), frozenset(("ul", "ol", "dl", "table")))
            if tag in VOID:
                continue
            if len(stack) > DEEPEST:
                stack.pop()
            names = " ".join(value.strip("\"'") for _, value in _ATTRIBUTE.findall(m[4])) if m[4] else ""
            _, path, kept, mark, article = stack[-1]
            # An article's own header holds its title.
            kept = kept and tag not in LEFT_OUT and not (tag == "header" and "/article" not in path)
            marked = names and tag not in ("html", "body") and _MARKS.search(names) and _MARKS.search(own := _LAYOUT.sub("", names))
            if marked and article:
                whole = list(_WHOLE.finditer(own))
                marked = bool(whole)
            if marked:
                if article and not any(m[1] or m[2] for m in whole):
                    unsure.add(len(marks))
                marks.append((mark, bool(_BOXES.search(own))))
                mark = len(marks) - 1
            if tag == "form":
                forms.add(mark)
            if tag == "main" or tag == "article" and not marked:
                articles.append(mark)
                article = len(articles) - 1
            elif tag == "h1":
                headlines.add(mark)
            if tag in CONTAINERS:
                path += "/" + ".".join([tag, *sorted(re.sub(r"[\d/]+", "", names).split())])
            stack.append((tag, path, kept, mark, article))
    text.append(page[at:])
    close()
    yielding = _yielding(out, marks, articles, headlines) if len(marks) > 1 else {0}
    if unsure:
        prose: dict[int, int] = defaultdict(int)
        for _, joined, links, _, mark, _ in out:
            prose[mark] += len(joined) - 2 * links
        yielding |= {mark for mark in unsure - forms if prose[mark] > 0}
    # Whether a marked element, with all around it, is part of the article's surroundings.
    free = [True]
    for mark, (outer, _) in enumerate(marks[1:], 1):
        free.append(free[outer] and mark in yielding)
    return [(path, joined, links, kept and free[mark]) for path, joined, links, kept, mark, _ in out]


def whole_article(found: list[tuple[str, str, int, bool]], path: str) -> str:
    """The path of the nearest article or main element around ``path``.

    Without one, the highest container up to which each one adds more text than links.
    """
    parts = path.split("/")
    for i in range(len(parts), 1, -1):
        if parts[i - 1].split(".")[0] in ("article", "main"):
            return "/".join(parts[:i])
    best = path
    while path:
        path = path.rpartition("/")[0]
        added = [(len(text), links) for at, text, links, kept in found if kept and (at + "/").startswith(path + "/") and not (at + "/").startswith(best + "/")]
        if added:
            if 2 * sum(links for _, links in added) >= sum(length for length, _ in added):
                break
            best = path
    return best


def best_container(found: list[tuple[str, str, int, bool]]) -> tuple[str, float]:
    """The article around the path whose own blocks hold the most running text, with that path's score."""
    scores: dict[str, float] = defaultdict(float)
    for path, text, links, kept in found:
        if kept:
            value = max(0, len(text) - 2 * links)
            # A container counts for its parents too, but less with each level.
            while path and value >= 1:
                scores[path] += value
                path, value = path.rpartition("/")[0], value * 0.6
    path, score = max(scores.items(), key=lambda s: (s[1], s[0]), default=("", 0.0))
    return whole_article(found, path), score


def main_text(found: list[tuple[str, str, int, bool]], path: str | None) -> str:
    """The article text below ``path``, or below the page's own best container."""
    for chosen in (path, best_container(found)[0]):
        if chosen is not None:
            text = [b[1] for b in found if b[3] and (b[0] + "/").startswith(chosen + "/")]
            if text:
                return "\n".join(text)
    return ""


def extract(pages: DataFrame) -> DataFrame:
    """Add the main text of ``pages`` (``page_id, url, html``) as ``text``, with its container as ``path``."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches):
        for b in words.slices(batches, "html"):
            best = [best_container(blocks(h or "")) for h in b.column("html").to_pylist()]
            yield pa.record_batch([b.column("host"), pa.array([p for p, _ in best], pa.string()), pa.array([s for _, s in best], pa.float64())], ["host", "path", "score"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, score double").where("score > 0")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum(F.round("score")).alias("score"))
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), F.desc("score"), "path"))
    winners = staged(counted.withColumn("place", first).where("place = 1").select("host", "path"), "paths")

    def read(batches):
        for b in words.slices(batches, "html"):
            text = [main_text(blocks(h or ""), p) for h, p in zip(b.column("html").to_pylist(), b.column("path").to_pylist())]
            yield pa.record_batch([b.column("page_id"), b.column("url"), b.column("path"), pa.array(text, pa.string())], ["page_id", "url", "path", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(small_side(winners), "host", "left").select("page_id", "url", "path", "html").mapInArrow(read, f"page_id {kind}, url string, path string, text string")


def extract_pages(spark, folder: str) -> DataFrame:
    """Main text of every page, and its length."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "path")
