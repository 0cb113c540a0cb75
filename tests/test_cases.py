"""Hand-computed boundary cases for parsing, months, cosine, top-k, RMSE and priority scores."""

import math

import pytest

from reelrank import schemas
from reelrank.sources import feed, landing


def _lines(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], schemas.LANDING_LINES)


def test_rating_line_edge_cases(spark):
    # Malformed landing lines made up for the test.
    lines = _lines(spark, ["1,2,4.5,100\r", " 3\t, 4 ,4,200", "5,6,4.0,300,extra", "7,8", "x9,1,3.0,5",
                           "", "1,2,n/a,7", "1,2,3.0,4102444800", "1,2,3.,8"])
    good = {r.line_no: (r.uid, r.mid, r.score, r.timestamp) for r in landing.parse_rating_lines(lines).collect()}
    assert good == {1: (1, 2, 4.5, 100), 2: (3, 4, 4.0, 200), 3: (5, 6, 4.0, 300),
                    8: (1, 2, 3.0, 4102444800), 9: (1, 2, 3.0, 8)}
    bad = {r.line_no: r.reason for r in landing.reject_bad_lines(_lines(spark, []), lines, _lines(spark, [])).collect()}
    assert bad == {4: "fields", 5: "number", 6: "fields", 7: "number"}


def test_film_and_tag_line_edge_cases(spark):
    # Film and tag lines made up for the test, some deliberately malformed.
    films = _lines(spark, ["10^A^d^90 minutes^1999^x^en^Drama| War^Dir^Act^", "11^B^d^^^^^^^\r", "12^short",
                           "13^C^d^t^s^i^l^g^dr^ac^extra"])
    rows = {r.mid: r for r in landing.parse_film_lines(films).collect()}
    assert set(rows) == {10, 11, 13}
    assert rows[11].actors == "" and rows[10].genres == "Drama| War" and rows[13].actors == "ac"
    tags = _lines(spark, ["1,2,Noir ,5\r", "1,2,dark, moody,6\r", "1,2,,7"])
    parsed = {r.line_no: r.tag for r in landing.parse_tag_lines(tags).collect()}
    # A comma inside the tag shifts the timestamp field, so that line is rejected.
    assert parsed == {1: "Noir", 3: ""}


def test_recent_list_and_feed_decoding(spark):
    # List entries and feed messages made up for the test, some deliberately malformed.
    entries = spark.createDataFrame([("uid:5", 0, "7:4.0"), ("uid:5", 1, "8:"), ("uid:5", 2, "m9:4.0"),
                                     ("uid:5", 3, " 10 : 2.5 "), ("user:6", 0, "1:1.0"), ("uid:5", 4, "1:2:3")],
                                    schemas.RECENT_LISTS)
    rows = [(r.uid, r.pos, r.mid, r.score) for r in feed.parse_recent_lists(entries).orderBy("pos").collect()]
    assert rows == [(5, 0, 7, 4.0), (5, 3, 10, 2.5)]
    msgs = spark.createDataFrame(
        [(1, "t", 0, None, " 1 | 2 | 4.5 | 100 ", None), (1, "t", 0, None, " 1 | 2 | 4.5 | 100 ", None),
         (2, "t", 0, None, None, None), (3, "t", 0, None, "", None), (4, "t", 0, None, "1|x|2|3", None),
         (5, "t", 0, None, "1|2|3|4|extra\r", None)], schemas.RATING_FEED)
    assert [(r.msg_offset, r.uid, r.mid, r.score, r.timestamp)
            for r in feed.parse_rating_events(msgs).orderBy("msg_offset").collect()] == [(1, 1, 2, 4.5, 100),
                                                                                       (5, 1, 2, 3.0, 4)]
    assert {r.msg_offset: r.reason for r in feed.reject_bad_events(msgs).collect()} == {
        2: "null", 3: "fields", 4: "number"}
