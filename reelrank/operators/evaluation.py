"""Evaluation of published recommendation lists as rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hit_rates(lists: DataFrame, relevant: DataFrame, k: int = 10) -> DataFrame:
    """Hits, precision and recall of the first 1 to ``k`` entries of ``lists(uid, recs)``.

    ``relevant`` holds distinct (uid, mid) pairs; users with both a list and a
    relevant pair are evaluated together. Both sides are joined on (uid, mid), and
    only counts per position remain to be added up.
    """
    users = lists.select("uid").join(relevant, "uid", "left_semi").distinct()
    entries = lists.join(users, "uid", "left_semi").select("uid", F.posexplode("recs").alias("pos", "e")).select("uid", (F.col("pos") + 1).alias("k"), "e.mid")
    found = entries.join(relevant.withColumn("hit", F.lit(1)), ["uid", "mid"], "left")
    by_position = found.groupBy("k").agg(F.count("*").alias("entries"), F.count("hit").alias("hits"))
    total = relevant.join(users, "uid", "left_semi").agg(F.count("*").alias("pairs"), F.count_distinct("uid").alias("users")).head()
    # at most k rows are left here
    up_to = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    positions = lists.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("k")).join(by_position, "k", "left")
    return positions.select(
        "k", F.lit(total["users"]).cast("long").alias("users"), F.coalesce(F.sum("hits").over(up_to), F.lit(0)).alias("hits"),
        F.try_divide(F.sum("hits").over(up_to), F.sum("entries").over(up_to)).alias("precision"),
        F.try_divide(F.coalesce(F.sum("hits").over(up_to), F.lit(0)), F.lit(total["pairs"])).alias("recall"))
