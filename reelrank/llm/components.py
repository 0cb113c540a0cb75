"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it can reach: ``(node, component)``.

    Each round replaces every node by its neighbour (or itself) of lowest hash
    and keeps the links between what remains, so a chain of any length shrinks
    by a constant share a round and no node's links meet in one task: the
    lowest neighbour is an aggregate that is combined before the shuffle.
    """
    links = checkpointed(links.select("a", "b").where("a != b").distinct())
    both = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    roots = both.select("node", F.col("node").alias("root"))
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("to"))
        hook = ends.groupBy("a").agg(F.min(rank("b")).alias("low"))
        hook = checkpointed(hook.select("a", F.least(F.col("low"), rank("a"))["to"].alias("to")))
        roots = checkpointed(roots.join(hook, roots.root == hook.a, "left")
                             .select("node", F.coalesce("to", "root").alias("root")))
        links = checkpointed(links.join(hook, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
                             .join(hook, "a").select(F.col("x").alias("a"), F.col("to").alias("b"))
                             .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                             .distinct())
    lowest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(lowest, "root").select("node", "component")
