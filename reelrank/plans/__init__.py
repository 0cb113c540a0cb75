"""Jobs over a table set: each takes ``(spark, root)`` and returns a DataFrame.

Where a job's result can be stated in plain SQL, a ``<job>.sql`` file beside
its module holds that statement in DuckDB's dialect, over views named after the
stored tables; the tests run it as an independent check of the Spark job.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str | None:
    """The DuckDB SQL statement of what job ``name`` returns, if one exists."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def sql_statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
