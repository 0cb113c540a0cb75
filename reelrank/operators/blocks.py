"""Block pairing for all-pairs vector work without a cross join.

Vectors are hashed into blocks of bounded size inside each group (a group is
one LSH bucket, or the whole table). Block pairs are generated per group from
the block counts, vectors are attached to both blocks of a pair by equi-joins,
and each pair of blocks meets in one cogrouped task. A task therefore holds at
most two blocks, however large a group is, and emits only the rows its kernel
keeps, never every pair.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows of a block at most, 32 MB at 64 values a vector, and from which on splitting for more tasks is worth it.
LARGEST_BLOCK, SMALL_BLOCK = 65_536, 2_048
# Scores that a kernel holds at once, 32 MB.
CELLS = 1 << 22


def block_count(n: int, block_rows: int, wanted: float) -> int:
    """How many blocks ``n`` rows make: as few as ``block_rows`` allows, as every further one repeats all vectors
    of the other side, but up to ``wanted`` so that all cores have work."""
    return max(1, -(-n // block_rows), min(-(-n // SMALL_BLOCK), math.ceil(wanted)))


def assign_blocks(vectors: DataFrame, id_col: str, block_rows: int, group_col: str = "g") -> DataFrame:
    """Add ``blk``: a hash block inside ``group_col`` such that blocks hold about ``block_rows`` rows."""
    counts = vectors.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("int"))
    with_nb = vectors.join(counts.select(group_col, "_nb"), group_col)
    return with_nb.withColumn("blk", F.pmod(F.xxhash64(F.col(id_col)), F.col("_nb")).cast("int"))


def assign_blocks_single_group(vectors: DataFrame, id_col: str, block_rows: int,
                               group_col: str = "g") -> tuple[DataFrame, DataFrame]:
    """Blocks for a table that is one group: the block count is measured once, and the
    block pairs (b1 <= b2) are generated arithmetically, so no join on a constant key
    (which Spark would plan as a nested-loop join) is needed."""
    spark = vectors.sparkSession
    nb = block_count(vectors.count(), block_rows, math.sqrt(4 * spark.sparkContext.defaultParallelism))
    blocked = vectors.withColumn("blk", F.pmod(F.xxhash64(F.col(id_col)), F.lit(nb)).cast("int"))
    pairs = (spark.range(nb * nb)
             .select(F.lit(0).alias(group_col), (F.col("id") / nb).cast("int").alias("b1"),
                     F.pmod(F.col("id"), F.lit(nb)).cast("int").alias("b2"))
             .where(F.col("b1") <= F.col("b2")))
    return blocked, pairs


def self_block_pairs(blocked: DataFrame, group_col: str = "g") -> DataFrame:
    """(group, b1, b2) with b1 <= b2 for every group of a blocked table."""
    nb = blocked.select(group_col, "_nb").distinct()
    left = nb.select(group_col, F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("b1"), "_nb")
    return (left.select(group_col, "b1", F.explode(F.sequence(F.col("b1"), F.col("_nb") - 1)).alias("b2")))


def attach(blocked: DataFrame, pairs: DataFrame, side: str, group_col: str = "g") -> DataFrame:
    """Vectors of block ``side`` ('b1' or 'b2') of every pair, keyed by (group, b1, b2)."""
    # Re-alias every column so the two sides of a self-pairing carry distinct attributes.
    keyed = blocked.select(*[F.col(c).alias(side if c == "blk" else c) for c in blocked.columns if c != "_nb"])
    if group_col not in keyed.columns:
        return keyed.join(pairs, side)
    return keyed.join(pairs, [group_col, side])
