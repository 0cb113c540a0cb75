"""Explicit schemas of the stored tables, landing files and results."""

from pyspark.sql import types as T

FILM_TEXT_FIELDS = ["name", "descri", "timelong", "shoot", "issue",
                    "language", "genres", "director", "actors"]

FILMS = T.StructType([T.StructField("mid", T.LongType())]
                     + [T.StructField(c, T.StringType()) for c in FILM_TEXT_FIELDS])

RATINGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

TAGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

RATING_FEED = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

RECENT_LISTS = T.StructType([
    T.StructField("list_key", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("entry", T.StringType()),
])

REC = T.StructType([T.StructField("mid", T.LongType()), T.StructField("score", T.DoubleType())])
REC_LIST = T.ArrayType(REC)

NEIGHBOURS = T.StructType([T.StructField("mid", T.LongType()), T.StructField("recs", REC_LIST)])

FILM_FACTORS = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

VIEWER_FACTORS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

# Stored tables of the service, by name.
TABLES = {
    "films": FILMS,
    "film_ratings": RATINGS,
    "film_tags": TAGS,
    "film_lines": LANDING_LINES,
    "rating_lines": LANDING_LINES,
    "tag_lines": LANDING_LINES,
    "rating_feed": RATING_FEED,
    "recent_lists": RECENT_LISTS,
    "film_neighbours": NEIGHBOURS,
    "film_factors": FILM_FACTORS,
    "viewer_factors": VIEWER_FACTORS,
}
