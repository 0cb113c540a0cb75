"""Boilerplate lines by their frequency within a site.

A line that a large part of a site's pages contain is the site's, not the
page's. For every host, the pages that contain a line are divided by the
host's pages, and lines above a ratio are dropped from all its pages. Copies and
near copies of a page count as one page in both numbers: their lines recur
because the page does, and would otherwise all go. Pages that are alike only
because both hold the site's menu are no copies; what they hold beside it tells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.near_duplicates import likely_copies
from reelrank.operators.joins import broadcast_if_small
from reelrank.session import checkpointed

#: Lines on more than this part of a host's pages go, if on so many pages at least.
RATIO, LEAST_PAGES = 0.02, 5
#: Lines on more than this part of a host's different pages are taken for its menu when two pages are compared.
MENU = 0.5
_BLANK = " \t\n\x0b\f\r"


def _key(line: Column) -> Column:
    """What makes lines equal: their text without white space at the ends."""
    return F.xxhash64(F.btrim(line, F.lit(_BLANK)))


def _frequent(own: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``host, line`` of lines on more than the part ``ratio`` of a host's pages, given ``own(host, page, lines)``."""
    totals = own.select("host", "page").distinct().groupBy(F.col("host").alias("of")).agg(F.count("*").alias("n_pages"))
    keys = own.select("host", "page", F.explode("lines").alias("line")).distinct()
    common = keys.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    common = common.join(broadcast_if_small(totals, 64), F.col("host").eqNullSafe(F.col("of")))
    return common.where(F.col("n") > ratio * F.col("n_pages")).select("host", "line")


def _alike_beside_menus(own: DataFrame, texts: DataFrame, least_pages: int) -> Callable[[DataFrame], DataFrame]:
    """Drops pairs of pages that differ once the menu lines that both have are taken off.

    What is left of near copies still has half of its words in common. Texts are
    read only for pairs of pages that both hold lines of a menu.
    """
    menus = _frequent(own, MENU, least_pages).select(F.col("host").alias("of"), F.col("line"))
    lines = own.select("host", "page", F.explode("lines").alias("line"))
    held = lines.join(menus, ["line"]).where(F.col("host").eqNullSafe(F.col("of"))).groupBy("page").agg(F.collect_set("line").alias("menu"))
    held = checkpointed(held.join(texts, "page"))

    def left(text: Column, shared: Column) -> Column:
        own_lines = F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(shared, _key(line)))
        return F.array_distinct(F.filter(F.split(F.array_join(own_lines, " "), r"[ \t\n\x0B\f\r]+"), lambda word: word != ""))

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = checkpointed(pairs)
        a, b = (held.select(F.col("page").alias(x), F.col("menu").alias(f"menu_{x}"), F.col("text").alias(f"text_{x}")) for x in "ab")
        shared = F.array_intersect("menu_a", "menu_b")
        rest = (pairs.join(a, "a").join(b, "b").where(F.size(shared) > 0)
                .select("a", "b", left(F.col("text_a"), shared).alias("x"), left(F.col("text_b"), shared).alias("y")))
        apart = rest.where(2 * F.size(F.array_intersect("x", "y")) < F.size(F.array_union("x", "y"))).select("a", "b")
        return pairs.join(apart, ["a", "b"], "left_anti")

    return confirm


def boilerplate_lines(pages: DataFrame, host: str = "source", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per host of ``pages(host, text)`` its boilerplate: ``host, lines`` (hashes), hosts without any left out.

    A host has at most (mean distinct lines of a page) / ``ratio`` such lines.
    Rows without a host count as one host, and pages that are alike as one page.
    """
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(_BLANK)) != "")
    page = F.xxhash64("text")
    own = checkpointed(pages.select(F.col(host).alias("host"), page.alias("page"), F.array_distinct(F.transform(lines, _key)).alias("lines"))
                       .dropDuplicates(["host", "page"]))
    texts = pages.select(page.alias("page"), "text").dropDuplicates(["page"])
    copies = likely_copies(pages.select(page.alias("doc_id"), "text"), confirm=_alike_beside_menus(own, texts, least_pages))
    own = checkpointed(own.join(copies, own.page == copies.doc_id, "left").select("host", F.coalesce("component_id", "page").alias("page"), "lines"))
    return _frequent(own, ratio, least_pages).groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, host: str = "source", ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages`` without boilerplate lines in ``text``, and how many each lost in ``n_dropped``.

    Other columns stay as they are. Kept lines keep their order and white space;
    blank lines are no boilerplate. Null texts stay null and lose nothing. A page
    of boilerplate alone keeps an empty text.
    """
    found = boilerplate_lines(pages, host, ratio, least_pages).select(F.col("host").alias("_host"), F.col("lines").alias("_lines"))
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line: ~F.array_contains("_lines", _key(line)))
    joined = pages.join(broadcast_if_small(found, 4096), pages[host].eqNullSafe(F.col("_host")), "left")
    changed = F.col("_lines").isNotNull() & F.col("text").isNotNull()
    joined = joined.withColumn("_kept", F.when(changed, kept))
    return joined.select(
        *(F.when(changed, F.array_join("_kept", "\n")).otherwise(F.col(c)).alias(c) if c == "text" else pages[c] for c in pages.columns),
        F.when(changed, F.size(lines) - F.size("_kept")).otherwise(0).cast("long").alias("n_dropped"))
