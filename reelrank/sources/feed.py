"""Decoding of the rating feed and of recent-ratings list snapshots.

The feed carries one message per rating event, ``uid|mid|score|timestamp``. The
same expressions serve the batch replay and the streaming reader. A message is
identified by ``msg_offset``; a redelivered message repeats the whole row, so
keeping one row per offset removes redeliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import INTEGER_PATTERN, field, parse_decimal, parse_long, split_line
from reelrank.sources.landing import LineFormat, is_valid_line, rejection_reason

# Layout of a feed message: uid|mid|score|timestamp, further fields ignored.
FEED_MESSAGE = LineFormat(
    source="feed", separator="|", min_fields=4,
    longs={"uid": 0, "mid": 1, "timestamp": 3}, decimals={"score": 2}, texts={},
    columns=["uid", "mid", "score", "timestamp"],
)

EVENT_COLUMNS = ["msg_offset", "uid", "mid", "score", "timestamp", "ingest_ts"]


def decode_feed(feed: DataFrame) -> DataFrame:
    """Every message with its decoded event columns and ``reason`` (NULL when valid).

    Works on batch and streaming DataFrames alike: it is a pure projection.
    """
    value = F.col("value")
    parts = split_line(value, "|")
    reason = (F.when(value.isNull(), F.lit("null"))
              .when(~is_valid_line(value, FEED_MESSAGE), rejection_reason(value, FEED_MESSAGE)))
    return feed.select(
        "msg_offset", "value", "ingest_ts",
        parse_long(field(parts, 0)).alias("uid"),
        parse_long(field(parts, 1)).alias("mid"),
        parse_decimal(field(parts, 2)).alias("score"),
        parse_long(field(parts, 3)).alias("timestamp"),
        reason.alias("reason"),
    )


def parse_rating_events(feed: DataFrame) -> DataFrame:
    """Valid rating events, one per distinct ``msg_offset`` (batch form)."""
    parts = split_line(F.col("value"), "|")
    valid = feed.where(F.col("value").isNotNull() & is_valid_line(F.col("value"), FEED_MESSAGE))
    return valid.select(
        "msg_offset",
        parse_long(field(parts, 0)).alias("uid"),
        parse_long(field(parts, 1)).alias("mid"),
        parse_decimal(field(parts, 2)).alias("score"),
        parse_long(field(parts, 3)).alias("timestamp"),
        "ingest_ts",
    ).dropDuplicates(["msg_offset"])


def reject_bad_events(feed: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, one per distinct ``msg_offset``, with the reason."""
    value = F.col("value")
    bad = feed.where(value.isNull() | ~is_valid_line(value, FEED_MESSAGE))
    reason = F.when(value.isNull(), F.lit("null")).otherwise(rejection_reason(value, FEED_MESSAGE))
    return bad.select("msg_offset", "value", "ingest_ts", reason.alias("reason")).dropDuplicates(["msg_offset"])


def parse_recent_lists(recent_lists: DataFrame) -> DataFrame:
    """Decode ``uid:<id>`` lists of ``<mid>:<score>`` entries into typed rows.

    Keys of another form and malformed entries are skipped; ``pos`` is kept as
    stored, so gaps stay where entries were skipped.
    """
    key_id = F.regexp_extract("list_key", r"^uid:([+-]?[0-9]+)$", 1)
    uid = F.when(F.col("list_key").rlike(r"^uid:" + INTEGER_PATTERN[1:]), key_id.try_cast("bigint"))
    parts = split_line(F.col("entry"), ":")
    rows = recent_lists.select(
        uid.alias("uid"), "pos",
        F.size(parts).alias("_n"),
        parse_long(field(parts, 0)).alias("mid"),
        parse_decimal(field(parts, 1)).alias("score"),
    )
    return (rows.where(F.col("uid").isNotNull() & (F.col("_n") == 2)
                       & F.col("mid").isNotNull() & F.col("score").isNotNull())
            .select("uid", "pos", "mid", "score"))
