"""Verdicts on urls by a list of sites and site sections.

A listed entry is a canonical url without its scheme: a host and the start of a
path. It fits the urls of that host and of its subdomains whose path begins so;
the longest entry that fits decides. Every host suffix and path prefix of a url
that could be listed is looked up in a blocked Bloom filter of the list, which
stays small however long the list is; only what passes goes on to a hash join
with the list itself, and the join removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import checkpointed

#: The filter has at most so many blocks of 256 bits (8 MB); a longer list only lets more false positives through.
MOST_BLOCKS = 1 << 18
#: Bits of the filter for each listed entry, and those that an entry sets in each of its block's four words.
ENTRY_BITS, WORD_BITS = 16, 2
#: Parts into which the urls that share a listed entry are dealt.
SALTS = 32

_WORDS = ["w0", "w1", "w2", "w3"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Canonical host and path of a url; both are empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _key(host: Column, path: Column) -> Column:
    return F.xxhash64(host, path)


def _masks(key: Column) -> list[Column]:
    """The bits that a key sets in each word of its block."""
    spread = F.xxhash64(key, F.lit(1))
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
    return [bit(WORD_BITS * w).bitwiseOR(bit(WORD_BITS * w + 1)) for w in range(len(_WORDS))]


def blocked_filter(keys: DataFrame, n_keys: int) -> tuple[DataFrame, int]:
    """A Bloom filter of ``keys(key)`` as rows ``block, w0..w3``, and its number of blocks.

    All bits of a key lie in one block, so a look-up is one row of a hash join.
    """
    blocks = min(MOST_BLOCKS, max(1, n_keys * ENTRY_BITS // 256 + 1))
    found = keys.groupBy(F.pmod("key", F.lit(blocks)).alias("block"))
    return found.agg(*(F.bit_or(mask).alias(word) for word, mask in zip(_WORDS, _masks(F.col("key"))))), blocks


def passing(keys: DataFrame, bits: DataFrame, blocks: int) -> DataFrame:
    """The rows of ``keys(key)`` that the filter may hold: all that it holds, and a few others."""
    found = keys.withColumn("block", F.pmod("key", F.lit(blocks))).join(F.broadcast(bits), "block")
    for word, mask in zip(_WORDS, _masks(F.col("key"))):
        found = found.where(F.col(word).bitwiseAND(mask) == mask)
    return found.select(*keys.columns)


def judge_urls(pages: DataFrame, listed: DataFrame, id_column: str = "page_id", default: str = "allow") -> DataFrame:
    """Judge each row of ``pages(url)`` by ``listed(host, path, verdict)``.

    Returns ``id_column, host, path, rule, verdict``, one row per row of ``pages``;
    a url that nothing fits has a null rule and the verdict ``default``. Of entries of
    equal length the one with the longer host counts, and of equal entries the
    smallest verdict. Null urls and urls without ``://`` have an empty host and path,
    which nothing fits. Entries with a null are left out; an empty list judges all
    by default.
    """
    entries = checkpointed(listed.where("host is not null and path is not null and verdict is not null")
                           .groupBy("host", "path").agg(F.min("verdict").alias("verdict")).withColumn("key", _key(F.col("host"), F.col("path"))))
    host, path = url_parts(F.col("url"))
    urls = checkpointed(pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_column), host.alias("host"), path.alias("path")))

    # only lengths that occur in the list are tried, so a very long url has few candidates
    sizes = entries.agg(F.count("*").alias("n"), F.collect_set(F.length("host")).alias("hosts"), F.collect_set(F.length("path")).alias("paths")).head()
    lengths = lambda found: F.array(*map(F.lit, sorted(found))).cast("array<int>")
    tried = urls.select("row", "host", "path", F.explode(lengths(sizes["hosts"])).alias("h"))
    tried = tried.where("length(host) = h or (length(host) > h and substr(host, -h - 1, 1) = '.')")
    tried = tried.select("row", F.expr("right(host, h)").alias("host"), "path", F.explode(lengths(sizes["paths"])).alias("p"))
    tried = tried.where("length(path) >= p").select("row", "host", F.expr("left(path, p)").alias("path"))
    tried = tried.withColumn("key", _key(F.col("host"), F.col("path")))

    passed = passing(tried, *blocked_filter(entries, sizes["n"]))

    # an entry may fit a large part of all urls, so these are dealt over several copies of it
    salted = entries.drop("key").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).hint("shuffle_hash")
    hits = passed.select("row", "host", "path", F.pmod("row", F.lit(SALTS)).cast("int").alias("salt")).join(salted, ["host", "path", "salt"])
    rule = F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("of_host"), F.concat("host", "path").alias("rule"), "verdict")
    best = hits.groupBy("row").agg(F.max(rule).alias("best"))
    return urls.join(best, "row", "left").select(id_column, "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
