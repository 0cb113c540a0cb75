"""Session helpers: a tuned SparkSession and the shared scratch folder."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning and
# skew splitting, UTC as the session zone, and Arrow for pandas exchanges.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "reelrank", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the directory already set on
    the SparkContext). Only when neither is set, as in a local test run, a fresh
    local folder is created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="reelrank-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the scratch root for one run of a job."""
    return os.path.join(scratch_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of finished steps now.

    Spark deletes them once the driver's JVM has collected the plans that wrote them,
    which a driver with little to do may put off for half an hour. Call it in long jobs
    after a step whose result is stored.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class ScratchTable:
    """``df`` written as a Parquet table to a new folder of the shared scratch root, and read back.

    This cuts the lineage (a lost executor recomputes from the table, not from
    the sources) and, unlike an RDD checkpoint, keeps file statistics for join
    planning, columnar reads and filter pushdown. The folder is deleted when the
    session's process ends, or by ``delete`` as soon as nothing reads it any more.
    """

    def __init__(self, df: DataFrame, partition_by: tuple[str, ...] = ()):
        spark = df.sparkSession
        location = scratch_dir(spark, "table")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(location)
        self._fs.deleteOnExit(self._path)
        self.df = spark.read.schema(df.schema).parquet(location)

    def delete(self) -> None:
        self._fs.delete(self._path, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as a scratch table that stays until the session's process ends."""
    return ScratchTable(df).df
