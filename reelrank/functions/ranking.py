"""Ranked-list expressions: sorted ``array<struct<mid, score>>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ranked_list(item: Column, score: Column) -> Column:
    """Aggregate ``(item, score)`` rows into a list by descending score, ties by ascending item.

    Collects ``struct(-score, item)`` so a plain ascending sort gives the order,
    then reshapes each entry to ``struct(mid, score)``.
    """
    entries = F.sort_array(F.collect_list(F.struct((-score).alias("k"), item.alias("mid"))))
    return F.transform(entries, lambda e: F.struct(e["mid"].alias("mid"), (-e["k"]).alias("score")))


def sort_recs(recs: Column) -> Column:
    """Sort an existing list of ``struct(mid, score)`` by descending score, then ascending mid."""
    keyed = F.sort_array(F.transform(recs, lambda e: F.struct((-e["score"]).alias("k"), e["mid"].alias("mid"))))
    return F.transform(keyed, lambda e: F.struct(e["mid"].alias("mid"), (-e["k"]).alias("score")))
