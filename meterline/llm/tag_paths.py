"""Main text of web pages by the text that stands at each tag path.

A page is cut into blocks of text, each at the path of tags that leads to it.
Text length and punctuation are added up for every path, fused with its share
of the page's text into one score, and smoothed with the paths above it; blocks at paths that score
far below the best of the whole page are left out, except headings, lists and
other short blocks that belong to the text beside them. An article or main
element raises all paths in it to the score of its best one, so it is kept or
left out as a whole. Menus, headers, footers, sidebars, adverts, forms and
comments never count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from math import sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.llm.batches import add_columns

LEAST_OF_BEST = 0.2
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<with>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
SKIPPED = frozenset("nav footer aside form button dialog head menu object audio video canvas".split())
# whole names in class, id or role, with hyphens for underscores
SKIPPED_MARKS = frozenset(
    "ad ads advert advertisement advertising breadcrumb breadcrumbs comment comments comments-area comment-list "
    "complementary contentinfo cookie cookies cookie-banner cookie-notice dialog disqus footer main-menu main-nav menu modal "
    "nav navbar navigation newsletter notice notices popup promo promotion recommended related related-posts reply replies "
    "search share sharing sidebar site-footer social sponsor sponsored subscribe toolbar widget".split())
HEADER_MARKS = frozenset("banner header masthead site-header".split())  # an article's own header belongs to it
LANDMARKS = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_PARTS = INLINE | HEADINGS | frozenset("p ul ol li dl dt dd pre blockquote figure figcaption hgroup".split())
TEXT_OR_TABLE_PARTS = TEXT_PARTS | frozenset("table caption thead tbody tfoot tr td th".split())
# an opening tag on the left ends an open element on the right
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    """A piece of text at its tag path, with the numbers of the elements it stands in beside other text."""

    path: tuple[str, ...]
    text: str
    boxes: tuple[int, int]  # the nearest element that is no part of a text, and the nearest outside tables
    linked: bool  # no text outside links


def _named_apart(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether the names of an element tell that it is not part of the main text."""
    if tag in LANDMARKS or tag in ("html", "body") or not attributes.strip():
        return False
    names = " ".join("".join(m) for m in _MARKS.findall(attributes)).lower().replace("_", "-").split()
    return not (SKIPPED_MARKS.isdisjoint(names) and (inside_article or HEADER_MARKS.isdisjoint(names)))


def blocks(html: str) -> list[Block]:
    """The non-empty blocks of text outside skipped elements, in page order.

    Forms and elements that are skipped for their names stay if they hold more
    than half of the page's text.
    """
    found: list[tuple[Block, tuple[int, ...]]] = []
    open_tags: list[str] = []
    numbers: list[int] = []  # of the open elements
    apart: list[int] = []  # depths of open elements to skip
    sure: set[int] = set()  # elements that are skipped whatever they hold
    held: dict[int, int] = defaultdict(int)  # characters in elements to skip; 0 stands for the page
    opened = 0
    pieces: list[str] = []
    linked = True

    def box(inside: frozenset[str]) -> int:
        return next((n for t, n in zip(reversed(open_tags), reversed(numbers)) if t not in inside), 0)

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                around = tuple(numbers[d] for d in apart)
                for number in (0, *around):
                    held[number] += len(text)
                if sure.isdisjoint(around):
                    path, boxes = tuple(t for t in open_tags if t not in INLINE), (box(TEXT_PARTS), box(TEXT_OR_TABLE_PARTS))
                    found.append((Block(path, text, boxes, linked), around))
            pieces.clear()
        linked = True

    def close(depth: int) -> None:
        if apart and depth <= apart[-1]:
            finish()
            while apart and depth <= apart[-1]:
                apart.pop()
        del open_tags[depth:], numbers[depth:]

    for token in _TOKEN.finditer(html):
        if token["text"]:
            pieces.append(token["text"])
            linked = linked and ("a" in open_tags or token["text"].isspace())
            continue
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag not in INLINE:
            finish()
        if token["end"]:
            if tag in open_tags:
                close(len(open_tags) - 1 - open_tags[::-1].index(tag))
            continue
        if tag not in INLINE and "p" in open_tags and tag != "br":
            close(len(open_tags) - 1 - open_tags[::-1].index("p"))
        while open_tags and open_tags[-1] in ENDS.get(tag, ()):
            close(len(open_tags) - 1)
        if tag in VOID:
            continue
        opened += 1
        inside_article = not LANDMARKS.isdisjoint(open_tags)
        told = tag in SKIPPED or (tag == "header" and not inside_article)
        if told or _named_apart(tag, token["with"], inside_article):
            finish()
            apart.append(len(open_tags))
            if told and tag != "form":
                sure.add(opened)
        open_tags.append(tag)
        numbers.append(opened)
    finish()
    return [block for block, around in found if all(2 * held[n] > held[0] for n in around)]


def _landmark(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path of the article, or else the main element, that holds ``path``; empty if there is none."""
    return next((path[:path.index(t) + 1] for t in ("article", "main") if t in path), ())


def path_scores(parts: list[Block]) -> dict[tuple[str, ...], float]:
    """Score of each path: mean text length times punctuation times its share of the page's text.

    This worth of the text right at a path is evened out with the mean worth of
    the path and those above it below the body, with all that is in them. So
    text beside much other text gains, but stray text in a like box does not pass for it.

    Paths in an article or main element have the score of the best path in it.
    """
    places: dict[tuple[int, str], int] = {}  # of the paths, each after the one above it
    sums = [[0, 0, 0]]
    ends: dict[tuple[str, ...], int] = {}
    for path, text, *_ in parts:
        if path not in ends:
            place = 0
            for tag in path:
                place = places.setdefault((place, tag), len(sums))
                if place == len(sums):
                    sums.append([0, 0, 0])
            ends[path] = place
        total = sums[ends[path]]
        total[0] += len(text)
        total[1] += len(PUNCTUATION.findall(text))
        total[2] += 1
    whole = max(sum(length for length, _, _ in sums), 1)

    def worth() -> list[float]:
        return [length / count * (1 + marks / count) * length / whole if count else 0.0 for length, marks, count in sums]

    alone = worth()
    for (above, _), place in reversed(places.items()):
        sums[above] = [x + y for x, y in zip(sums[above], sums[place])]
    fused = worth()
    means = [(0.0, 0)] * len(sums)  # sum and number of the fused values from below the body down
    for (above, tag), place in places.items():
        value, count = means[above]
        means[place] = (value, count) if tag in ("html", "body") else (value + fused[place], count + 1)
    scores: dict[tuple[str, ...], float] = {}
    best: dict[tuple[str, ...], float] = defaultdict(float)
    for path, place in ends.items():
        value, count = means[place]
        scores[path] = sqrt(alone[place] * (value / count if count else fused[place]))
        best[_landmark(path)] = max(best[_landmark(path)], scores[path])
    return {path: best[_landmark(path)] if _landmark(path) else score for path, score in scores.items()}


def _with_short_blocks(parts: list[Block], good: list[bool]) -> list[bool]:
    """``good`` with the short blocks that belong to good ones.

    These stand between good blocks, in the same element as one, or from a
    heading on right before the first. Blocks of links alone must stand between
    good ones and in the same element. An article is never taken in parts.
    """
    if True not in good:
        return good
    first, last = good.index(True), len(good) - 1 - good[::-1].index(True)
    boxes = {part.boxes[0] for part, is_good in zip(parts, good) if is_good}
    start = first
    for i in range(first - 1, -1, -1):
        if parts[i].linked or "article" in parts[i].path:
            break
        if not HEADINGS.isdisjoint(parts[i].path):
            start = i
    kept = []
    for i, (part, is_good) in enumerate(zip(parts, good)):
        between, beside = start <= i < last, not boxes.isdisjoint(part.boxes)
        belongs = (between and beside) if part.linked else (between or beside)
        kept.append(is_good or (belongs and "article" not in part.path))
    return kept


def main_text(html: str) -> str:
    """The article of a page as plain text, its blocks joined by blanks; empty if there is none."""
    parts = blocks(html)
    scores = path_scores(parts)
    least = LEAST_OF_BEST * max(scores.values(), default=0)
    kept = _with_short_blocks(parts, [scores[part.path] >= least for part in parts])
    return " ".join(part.text for part, is_kept in zip(parts, kept) if is_kept)


def extract_text(df: DataFrame, html: str = "html") -> DataFrame:
    """``df`` with ``text``, the main text of each whole page, and ``n_chars``, its code points.

    A null or empty page gives an empty text. Every row stays; columns of the
    added names are replaced.
    """
    def start():
        def compute(pages):
            texts = [main_text(page) if page else "" for page in pages.to_pylist()]
            return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

        return compute

    return add_columns(df, [html], "text string, n_chars long", start)
