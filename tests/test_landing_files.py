"""Raw text files become numbered lines, however many tasks read a file, and load like stored lines."""

from pathlib import Path

import pytest
from reelrank.sources.landing import read_text_lines

FILES = {
    "a.csv": "1,2,3\r\n\n  padded\t\n\"quoted\"\n\n",
    "sub folder/b+c %41 é.csv": "last line without end",
    "sub folder/empty.csv": "",
    "long.csv": "".join(f"{'x' * (i % 90)} line {i}\n" for i in range(20_000)),
}


@pytest.fixture()
def folder(tmp_dir):
    for name, text in FILES.items():
        path = Path(tmp_dir, "landing", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return f"{tmp_dir}/landing"


def lines_of(text):
    parts = text.split("\n")
    return parts[:-1] if parts[-1] == "" else parts


@pytest.mark.parametrize("split_bytes", [10_000, 128 << 20])
def test_lines_are_numbered_across_splits(spark, folder, split_bytes):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        lines = read_text_lines(spark, folder)
        got = sorted((r.file_name, r.line_no, r.value) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted((name, i + 1, line) for name, text in FILES.items() for i, line in enumerate(lines_of(text)))
