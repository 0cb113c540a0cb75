"""The whole service in one run: jobs read each other's tables, and any connector can take them."""

import json
import sys
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from reelrank.sources.store import Connector


class Collections(DataSource):
    """A connector made up for the test: named collections, one JSON document a row."""

    @classmethod
    def name(cls):
        return "collections"

    def writer(self, schema, overwrite):
        return CollectionWriter(self.options, overwrite)


class CollectionWriter(DataSourceWriter):
    def __init__(self, options, overwrite):
        self.folder, self.overwrite = Path(options["server"], options["collection"]), overwrite

    def write(self, rows):
        from pyspark import TaskContext
        task = TaskContext.get().taskAttemptId()
        self.folder.mkdir(parents=True, exist_ok=True)
        Path(self.folder, f"draft-{task}").write_text("".join(json.dumps(r.asDict(True)) + "\n" for r in rows))
        return Written(task)

    def commit(self, messages):
        if self.overwrite:
            for old in self.folder.glob("rows-*"):
                old.unlink()
        for m in messages:
            Path(self.folder, f"draft-{m.task}").rename(Path(self.folder, f"rows-{m.task}"))


class Written(WriterCommitMessage):
    def __init__(self, task):
        self.task = task


def count(folder):
    return sum(len(p.read_text().splitlines()) for p in Path(folder).glob("rows-*"))


def test_file_formats_replace_tables(spark, tmp_dir):
    store = Connector("orc", location=tmp_dir)
    assert store.read(spark, "t", "id long") is None
    store.write(spark.range(5), "t")
    store.write(spark.range(3), "t")
    assert store.read(spark, "t", "id long").count() == 3
