"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

from reelrank.schemas import TABLES


def duckdb_on_tables(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), places) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    return v


def rows_of(records, columns, places):
    rows = [tuple(_norm(r[c], 12) for c in columns) for r in records]
    return sorted(rows, key=lambda row: repr(_coarse(row, places)))


def _coarse(v, places):
    if isinstance(v, float):
        return round(v, places - 2) + 0.0
    if isinstance(v, tuple):
        return tuple(_coarse(x, places) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str, places: int = 6, rel: float = 1e-9):
    columns = spark_df.columns
    got = rows_of([r.asDict(recursive=False) for r in spark_df.collect()], columns, places)
    expected_df = con.execute(sql).fetchdf()
    assert list(expected_df.columns) == columns, (list(expected_df.columns), columns)
    expected = rows_of(expected_df.to_dict("records"), columns, places)
    assert len(got) == len(expected), (len(got), len(expected))
    mismatches = [(g, e) for g, e in zip(got, expected) if not _close(g, e, rel)]
    assert not mismatches, mismatches[:5]
