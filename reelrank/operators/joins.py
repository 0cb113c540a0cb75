"""Join helpers that broadcast a side only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast by default: well inside executor memory on any cluster.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Rows that one task groups by nearly unique keys.
ROWS_OF_A_TASK = 2_000_000


def broadcast_if_small(df: DataFrame, row_bytes: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when ``rows * row_bytes`` is within ``max_bytes``.

    The row count is measured (a metadata read for a stored table), so the
    broadcast never grows past the bound as data grows; beyond it the join
    stays a shuffle join that adaptive execution can split on skewed keys.
    """
    rows = df.count()
    return F.broadcast(df) if rows * row_bytes <= max_bytes else df


def vector_row_bytes(dims: int) -> int:
    """Approximate in-memory size of an (id, array<double>) row."""
    return 8 * dims + 48


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys``, of which most rows have their own, before it is grouped by them.

    Groups of about one row each gain nothing from partial sums ahead of the shuffle, which would hold
    a whole input file's groups in one task. Here no task gets many more than ``ROWS_OF_A_TASK`` of the ``n_rows``.
    """
    parts = -(-n_rows // ROWS_OF_A_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys) if parts > usual else df.repartition(*keys)
