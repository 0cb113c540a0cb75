"""Typed reads of the stored tables.

A table set is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Reads always pass the explicit schema, so no inference
runs and the columns are typed as the jobs expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read stored table ``name`` under ``root`` with its declared schema."""
    reader = spark.read.format(fmt).schema(schemas.TABLES[name]).options(**(options or {}))
    return reader.load(table_location(root, name))


def read_location(spark: SparkSession, location: str, schema, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Read any location in any format Spark knows (Parquet, JSON, ORC, a connector) with a schema."""
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(location)


class Tables:
    """Lazy accessor for the tables of one table set: ``Tables(spark, root).film_ratings``.

    ``stored`` tables take the place of those below ``root``. Jobs accept such a set
    wherever they take a root, so that a job can read what earlier ones stored. A
    stored table is one fixed version, so all jobs given the set read the same rows.
    """

    def __init__(self, spark: SparkSession, root: str | Tables, stored: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.root if isinstance(root, Tables) else root
        self.stored = {**(root.stored if isinstance(root, Tables) else {}), **(stored or {})}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        if name in self.stored:
            return self.stored[name]
        return read_table(self.spark, self.root, name)

    def location(self, name: str) -> str:
        return table_location(self.root, name)
