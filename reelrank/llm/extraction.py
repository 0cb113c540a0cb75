"""Main text of web pages as the maximum-scoring subsequence of their tokens.

A page is a sequence of tags and runs of words. Words score by the element they
stand in, tags score negative, and one linear scan finds the contiguous region
of highest total: the article. The scores are log odds learnt from pages that
label their main text themselves with ``<article>`` or ``<main>``; the label is
not looked at when a page is read, so pages without it are read alike.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages learnt from, chosen by a hash of their ids.
SAMPLE = 5000
#: Elements whose text never belongs to an article, wherever they stand.
NOISE_TAGS = frozenset("nav header footer aside form button select textarea noscript template iframe svg head title dialog menu".split())
#: Words in a class or id that mark such an element.
NOISE_CLASS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|header|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|"
    r"related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Elements that are text themselves: only a class or id that is such a word as a whole makes them noise.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote figure figcaption pre table".split())
#: Names that tell of a page's layout or of an article's own heading, though they hold a word of the above.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:(?:has|no|with|without)[_-][\w-]+|(?:article|entry|post|story|content)[_-]+header)(?=$|[\s_-])", re.IGNORECASE)
#: Parts that can outgrow the article, so that their size does not speak for them.
LONG = re.compile(r"(?:^|[\s_-])(?:comments?|related)(?:$|[\s_-])", re.IGNORECASE)
#: Elements within a block; they part no words.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Scores of words in elements that the sample did not show, and of any tag.
UNSEEN, TAG = {"p": 1.0, "noise": -0.5, "a": -1.0}, -0.5

#: Tags and what is skipped. An unclosed tag ends where the next one starts, so that every match goes on from where the last one ended.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|(?=<)|\Z)", re.DOTALL | re.IGNORECASE)
#: Character references of more digits than Python reads; no character has such a number.
_HUGE = re.compile(r"&#[0-9]{4000,};?")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_MAIN = ("article", "main")
_WHOLE = ("html", "body", *_MAIN)


class _Named:
    """An element whose class or id says noise, within others of the kind; the words in it, in all and as labelled main text, may show a wrapper."""

    def __init__(self, outer: _Named | None, long: bool):
        self.outer, self.long, self.words, self.main, self.noise = outer, long, 0, 0, False


def _judge(named: list[_Named], words: int, main: int) -> None:
    """Tell which of ``named``, outer ones first, are noise or within noise on a page of so many words and labelled ones."""
    for x in reversed(named):
        if x.outer:
            x.outer.words, x.outer.main = x.outer.words + x.words, x.outer.main + x.main
    for x in named:
        if main:
            wraps = x.main == main if x.long else 2 * x.main > main
        else:
            wraps = not x.long and 2 * x.words > words
        x.noise = not wraps or x.outer is not None and x.outer.noise


def _says_noise(element: str, names: list[str]) -> bool:
    """Whether the class or id of an element names page furniture."""
    if element in TEXT:
        return any((found := NOISE_CLASS.match(word)) and found.end() == len(word) for name in names for word in name.split())
    return any(map(NOISE_CLASS.search, names))


def blocks(page: str) -> list[tuple[str, str, bool, int]]:
    """The page's blocks of text in order: element kind, text, inside a labelled main element, tags before it.

    A class or id makes no noise of an element that holds most of the labelled main text or, on pages without any, most of the words.
    Paragraphs, headings and the like are noise only by a class that is a noise word as a whole: ``ad``, but not ``ad-hoc``.
    The header of a labelled article belongs to it. Takes time in proportion to the page's length, broken markup included.
    """
    out: list[tuple[str, str, bool, int, _Named | None]] = []
    # Open block elements; whether each or what holds it is noise by tag; the innermost one that is named as noise; whether it is in a main element.
    stack: list[tuple[str, bool, _Named | None, bool]] = []
    opened: Counter[str] = Counter()
    all_named: list[_Named] = []
    words = main = 0
    parts: list[str] = []
    at = tags = before = links = linked = 0

    def close() -> None:
        nonlocal parts, before, linked, words, main
        text = " ".join(html.unescape(_HUGE.sub("\ufffd", "".join(parts))).split())
        if text:
            element, noise, named, inside = stack[-1] if stack else ("body", False, None, False)
            out.append(("noise" if noise else "a" if 2 * linked > len(text) else element, text, inside, tags - before, named))
            before = tags
            if not noise:
                n = text.count(" ") + 1
                words, main = words + n, main + n * inside
                if named:
                    named.words, named.main = named.words + n, named.main + n * inside
        parts, linked = [], 0

    def leave() -> str:
        name = stack.pop()[0]
        opened[name] -= 1
        return name

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at: token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        tags += 1
        ends = bool(token[2])
        if name == "br":
            parts.append(" ")
        elif name in INLINE:
            links = max(0, links + (-1 if ends else 1)) if name == "a" else links
        elif ends:
            if opened[name]:
                close()
                while leave() != name:
                    pass
                links = 0
        else:
            close()
            if stack and (stack[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or stack[-1][0] == name and name in ("li", "dt", "dd", "tr", "td", "th", "option")):
                leave()  # these end where the next block starts
            if name not in VOID:
                _, noise, named, inside = stack[-1] if stack else ("", False, None, False)
                if name not in _WHOLE and "=" in token[4]:
                    names = [LAYOUT.sub(" ", a or b or c) for a, b, c in _NAMED.findall(token[4])]
                    if _says_noise(name, names):
                        named = _Named(named, any(map(LONG.search, names)))
                        all_named.append(named)
                own_header = name == "header" and opened["article"] > 0
                stack.append((name, noise or name in NOISE_TAGS and not own_header, named, inside or name in _MAIN))
                opened[name] += 1
    parts.append(page[at:])
    close()
    _judge(all_named, words, main)
    return [("noise" if named and named.noise else kind, text, inside, tags) for kind, text, inside, tags, named in out]


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum, found in one scan; empty if no score is positive."""
    best = total = 0.0
    start, region = 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(page: str, weights: dict[str, float]) -> str:
    """The main text of one page, its blocks joined by single spaces."""
    found = blocks(page)
    scores: list[float] = []
    for kind, text, _, tags in found:
        scores += (tags * TAG, (text.count(" ") + 1) * weights.get(kind, UNSEEN.get(kind, UNSEEN["p"])))
    start, end = best_region(scores)
    return " ".join(text for i, (kind, text, _, _) in enumerate(found) if start <= 2 * i + 1 < end and kind != "noise")


def learn_weights(pages: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Log odds that a word in each kind of element is main text, from about ``sample`` of ``pages(page_id, html)``.

    Only pages that label their main text count. Without any, ``UNSEEN`` holds.
    """
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id", "html")
    part = sample / max(sample, labelled.count())

    def run(batches):
        counts: dict[tuple[str, bool], int] = {}
        for batch in batches:
            for page in batch.column("html").to_pylist():
                for kind, text, inside, _ in blocks(page):
                    counts[kind, inside] = counts.get((kind, inside), 0) + text.count(" ") + 1
        yield pa.RecordBatch.from_pylist([{"kind": k, "inside": i, "n": n} for (k, i), n in counts.items()],
                                         pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    chosen = labelled.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < 1_000_000 * part)
    words = (chosen.mapInArrow(run, "kind string, inside boolean, n long").groupBy("kind")
             .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("main"), F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "kind").limit(200).collect())
    odds = {w["kind"]: math.log((w["main"] + 1) / (w["n"] - w["main"] + 1)) for w in words}
    return {kind: max(-4.0, min(4.0, x)) for kind, x in odds.items() if kind != "noise"}  # noise only parts regions; it is dropped anyway


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id, url, text`` of ``pages(page_id, url, html)``, from the whole page.

    White space within a block is one space, and character references are
    decoded. Pages without main text, and null ones, give an empty text. Elements
    whose class or id names page furniture go, as ``blocks`` describes.
    """
    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                text = [main_text(p or "", weights) for p in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(text, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(run, "page_id long, url string, text string")
