"""Parsing of raw landing lines (films, ratings, tags) into typed rows.

Each landing table holds one row per text line: ``file_name``, ``line_no`` and
``value``. A line is split on its delimiter after one trailing carriage return
is dropped, and each field is trimmed of characters up to U+0020. Lines that do
not parse are never fatal: they are set aside with a reason, ``fields`` for a
line with too few fields (a blank line has one) and ``number`` for a numeric
field that does not parse.

Parsing is a filter and a projection over the lines, so it runs fully
distributed with no shuffle. Validity is decided by one regex over the whole
line (see ``line_pattern``), so the filter does not repeat the field parsing.

``read_text_lines`` gives that table for raw text files. A large file is read by
several tasks, each a split of it; lines are numbered within their split, and the
numbers of lines in the splits before are added.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.text import field, line_pattern, parse_decimal, parse_long, split_line
from reelrank.operators.joins import broadcast_if_small
from reelrank.schemas import FILM_TEXT_FIELDS
from reelrank.session import checkpointed

REJECT_COLUMNS = ["source", "file_name", "line_no", "value", "reason"]


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files below ``folder``: file_name (relative to it), line_no from 1, value.

    Only a line feed ends a line. The files are read once: the lines are stored with
    their split and place in it, so that a repeated task cannot number them anew.
    """
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
            .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("place")))
    lines = checkpointed(text)
    splits = lines.groupBy("path", "split").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(base).toUri().getPath().rstrip("/")
    # paths are uris: percent-encoded, with a scheme and possibly a host in front
    path = F.url_decode(F.replace(F.regexp_replace("path", "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return (lines.join(broadcast_if_small(starts, 512), ["path", "split"])
            .select(F.substr(path, F.lit(len(root) + 2)).alias("file_name"), (F.col("place") + F.col("shift")).alias("line_no"), "value"))


def read_landing_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The lines of all landing files, with their ``source`` (film, rating or tag), given the folder of each source."""
    found = [read_text_lines(spark, folder).select(F.lit(source).alias("source"), "file_name", "line_no", "value") for source, folder in folders.items()]
    return reduce(DataFrame.unionByName, found)


@dataclass(frozen=True)
class LineFormat:
    """How one kind of landing line is laid out."""

    source: str
    separator: str
    min_fields: int
    longs: dict[str, int]
    decimals: dict[str, int]
    texts: dict[str, int]
    columns: list[str]

    @property
    def kinds(self) -> list[str]:
        """Kind of each required field: 'int', 'decimal' or 'text'."""
        kinds = ["text"] * self.min_fields
        for i in self.longs.values():
            kinds[i] = "int"
        for i in self.decimals.values():
            kinds[i] = "decimal"
        return kinds


FILM_LINE = LineFormat(
    source="film", separator="^", min_fields=10,
    longs={"mid": 0}, decimals={},
    texts={name: i + 1 for i, name in enumerate(FILM_TEXT_FIELDS)},
    columns=["mid"] + FILM_TEXT_FIELDS,
)

RATING_LINE = LineFormat(
    source="rating", separator=",", min_fields=4,
    longs={"uid": 0, "mid": 1, "timestamp": 3}, decimals={"score": 2}, texts={},
    columns=["uid", "mid", "score", "timestamp"],
)

TAG_LINE = LineFormat(
    source="tag", separator=",", min_fields=4,
    longs={"uid": 0, "mid": 1, "timestamp": 3}, decimals={}, texts={"tag": 2},
    columns=["uid", "mid", "tag", "timestamp"],
)


def _parsed_columns(value: Column, fmt: LineFormat) -> dict[str, Column]:
    parts = split_line(value, fmt.separator)
    parsed: dict[str, Column] = {}
    for name, i in fmt.longs.items():
        parsed[name] = parse_long(field(parts, i))
    for name, i in fmt.decimals.items():
        parsed[name] = parse_decimal(field(parts, i))
    for name, i in fmt.texts.items():
        parsed[name] = field(parts, i)
    return parsed


def is_valid_line(value: Column, fmt: LineFormat) -> Column:
    """True for a line that parses: the layout regex matches and every integer fits 64 bits.

    Integers of up to 18 digits always fit, so the exact per-field parse runs
    only for lines holding a run of 19 or more digits.
    """
    parsed = _parsed_columns(value, fmt)
    exact = F.lit(True)
    for name in list(fmt.longs) + list(fmt.decimals):
        exact = exact & parsed[name].isNotNull()
    well_formed = value.rlike(line_pattern(fmt.separator, fmt.kinds))
    return F.coalesce(well_formed & (~value.rlike("[0-9]{19}") | exact), F.lit(False))


def rejection_reason(value: Column, fmt: LineFormat) -> Column:
    """Why an invalid line fails: 'fields' when it has too few fields, else 'number'."""
    return F.when(F.size(split_line(value, fmt.separator)) < fmt.min_fields, F.lit("fields")).otherwise(F.lit("number"))


def valid_rows(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """Typed rows of the valid lines: file_name, line_no and the format's columns."""
    parsed = _parsed_columns(F.col("value"), fmt)
    return (lines.where(is_valid_line(F.col("value"), fmt))
            .select("file_name", "line_no", *[parsed[c].alias(c) for c in fmt.columns]))


def rejected_rows(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """The invalid lines as stored, with source and reason."""
    return (lines.where(~is_valid_line(F.col("value"), fmt))
            .select(F.lit(fmt.source).alias("source"), "file_name", "line_no", "value",
                    rejection_reason(F.col("value"), fmt).alias("reason")))


def parse_film_lines(lines: DataFrame) -> DataFrame:
    """Valid caret-separated film lines as typed catalogue rows."""
    return valid_rows(lines, FILM_LINE)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Valid comma-separated rating lines as typed ratings."""
    return valid_rows(lines, RATING_LINE)


def parse_tag_lines(lines: DataFrame) -> DataFrame:
    """Valid comma-separated tag lines as typed tags."""
    return valid_rows(lines, TAG_LINE)


def reject_bad_lines(film_lines: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """Every landing line that fails parsing, from all three landing tables, with its reason."""
    return (rejected_rows(film_lines, FILM_LINE)
            .unionByName(rejected_rows(rating_lines, RATING_LINE))
            .unionByName(rejected_rows(tag_lines, TAG_LINE)))
