"""Stored result tables with atomic replacement.

A table location holds one sub-folder per written version (``v=<n>``). A new
version becomes visible only once Spark has committed it (``_SUCCESS``), and
readers take the newest committed version, so a reader never sees a half
written table and a failed write leaves the previous version in place. A
table may be rewritten from itself: the new version goes to a new folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _versions(spark: SparkSession, location: str) -> list[tuple[int, str, bool]]:
    fs, path, jvm = _fs(spark, location)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name[len(VERSION_PREFIX):]), status.getPath().toString(), committed))
    return sorted(found)


def latest_version(spark: SparkSession, location: str) -> str | None:
    """Path of the newest committed version of the table, or None."""
    committed = [p for _, p, ok in _versions(spark, location) if ok]
    return committed[-1] if committed else None


def next_version(spark: SparkSession, location: str) -> str:
    """The folder for the table's next version, which nothing has written to yet."""
    versions = _versions(spark, location)
    return f"{location.rstrip('/')}/{VERSION_PREFIX}{(versions[-1][0] + 1) if versions else 1}"


def replace_table(df: DataFrame, location: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the table at ``location`` and return the stored table."""
    spark = df.sparkSession
    target = next_version(spark, location)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return spark.read.format(fmt).schema(df.schema).load(target)


def read_stored(spark: SparkSession, location: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version of a stored table, or None when nothing was written yet."""
    version = latest_version(spark, location)
    if version is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


@dataclass(frozen=True)
class Connector:
    """Tables in any storage format or connector that the session knows.

    File formats keep tables as versioned folders below ``location``. Other
    connectors get the table's name as the option ``table_option`` (``dbtable`` for
    JDBC, ``collection`` for MongoDB) and replace the table themselves.
    """

    fmt: str
    options: dict[str, str] = field(default_factory=dict)
    location: str | None = None
    table_option: str = "dbtable"

    def write(self, df: DataFrame, name: str) -> None:
        """Store ``df`` as table ``name``, replacing its previous contents."""
        if self.location:
            replace_table(df, f"{self.location.rstrip('/')}/{name}", self.fmt, options=self.options)
        else:
            df.write.format(self.fmt).options(**self.options, **{self.table_option: name}).mode("overwrite").save()

    def read(self, spark: SparkSession, name: str, schema) -> DataFrame | None:
        """The stored table, or None when files of it were never written."""
        if self.location:
            return read_stored(spark, f"{self.location.rstrip('/')}/{name}", schema, self.fmt)
        return spark.read.format(self.fmt).schema(schema).options(**self.options, **{self.table_option: name}).load()
