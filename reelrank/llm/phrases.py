"""Collocations: phrases whose words stand together far more often than apart.

Phrases are counted by dynamic itemset counting. The corpus is dealt into
shards that are scanned in a cycle. Single words are counted from the start; a
longer phrase becomes active as soon as both its subphrases (without its last
and without its first word) have reached the threshold, in the middle of the
cycle, and is counted until every shard has been scanned once since. So lengths
interleave, and phrases that cannot be frequent are mostly never counted.

What has reached the threshold is told to the tasks by a hashed filter of fixed
size. Its false positives make a phrase active early or in vain, but active
phrases are always counted over one whole cycle, so every count is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.texthash import mixed, prefix_sums, spans, text_blocks
from reelrank.session import ScratchTable, checkpointed

#: A phrase counts from so many occurrences on, and has so many words at most.
THRESHOLD, LONGEST = 30, 4
#: Parts of the corpus that are scanned in turn.
SHARDS = 2
#: Size of the filter of frequent phrases, as a power of two of bits (here 8 MB, whatever the corpus).
FILTER_BITS = 26

_BLOCK_BYTES = 1 << 20
_BREAK, _SPACE = 2, 1
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _words(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and piece of every word; phrases lie within one piece."""
    kind = _KIND[buf]
    inside = np.zeros(len(buf) + 2, bool)
    inside[1:-1] = kind == 0
    cut = np.zeros(len(buf) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    breaks = np.cumsum(cut[:-1] | (kind == _BREAK), dtype=np.int64)
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1, breaks[starts]


def _texts(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges ``[starts, ends)`` of ``buf`` as strings."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    data = buf[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _joined(buf: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words with one space between, so that a phrase is one stretch of bytes, and where each word starts and ends."""
    end = np.cumsum(sizes + 1) - 1
    joined = np.full(end[-1] + 1, 0x20, np.uint8)
    letters = buf[_KIND[buf] == 0]
    joined[np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes)] = letters
    return joined, end - sizes, end


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each key."""
    place = keys >> np.uint64(65 - (64 * len(bits)).bit_length())
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).view(np.int64).astype(bool)


def _batch(batch: pa.RecordBatch, rows: np.ndarray, phrase: pa.Array, n_words: int, key: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch.column("lang").take(pa.array(rows)), phrase, pa.array(np.full(len(rows), n_words, np.int32)), pa.array(key.view(np.int64)), pa.array(times)],
        ["lang", "phrase", "n_words", "key", "n"])


def _counter(frequent: np.ndarray, complete: np.ndarray, with_words: bool, longest: int):
    """Count what is active: phrases whose subphrases, down to single words, are all in ``frequent``, and were not all in ``complete`` a cycle ago."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            for first, buf, offsets in text_blocks(batch.column("text"), _BLOCK_BYTES):
                buf = _LOWER[buf]
                starts, ends, row, piece = _words(buf, offsets)
                if not len(starts):
                    continue

                word = mixed(spans(prefix_sums(buf), starts, ends) ^ seeds[first + row])
                joined = None

                def counted(keys, places, n):
                    nonlocal joined
                    joined = joined or _joined(buf, ends - starts)
                    key, at, times = np.unique(keys[places], return_index=True, return_counts=True)
                    at = places[at]
                    return _batch(batch, first + row[at], _texts(joined[0], joined[1][at], joined[2][at + n - 1]), n, key, times)

                if with_words:
                    rows = np.arange(len(offsets) - 1)
                    yield _batch(batch, first + rows, pa.array([""] * len(rows)), 0, seeds[first + rows], np.bincount(row, minlength=len(rows)))
                    yield counted(word, np.arange(len(word)), 1)
                keys, here, counted_before = word, np.arange(len(word)), np.ones(len(word), bool)
                for n in range(2, longest + 1):
                    may = np.zeros(len(keys), bool)
                    may[here] = _holds(frequent, keys[here])
                    counted_before[here] &= _holds(complete, keys[here])
                    here = np.flatnonzero(may[:-1] & may[1:] & (piece[: len(keys) - 1] == piece[n - 1:]))
                    if not len(here):
                        break
                    counted_before = counted_before[:-1] & counted_before[1:]
                    active = here[~counted_before[here]]
                    longer = np.zeros(len(keys) - 1, np.uint64)
                    longer[here] = mixed(keys[here] * _STEP + word[here + n - 1])
                    keys = longer
                    if len(active):
                        yield counted(keys, active, n)

    return count


def _filter(keys: DataFrame, filter_bits: int) -> np.ndarray:
    """The filter of ``keys(key)``; at most one row per 64 of its bits reaches the driver."""
    place = keys.select(F.shiftrightunsigned("key", 64 - filter_bits).alias("p"))
    words = place.groupBy(F.shiftright("p", 6).alias("w")).agg(F.bit_or(F.expr("shiftleft(1L, cast(p & 63 AS int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << filter_bits - 6, np.uint64)
    bits[words["w"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def count_phrases(docs: DataFrame, threshold: int = THRESHOLD, longest: int = LONGEST, shards: int = SHARDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Count the phrases of ``docs(text, lang)`` in each language.

    Returns ``lang, phrase, n_words, n`` of every phrase of up to ``longest`` words
    that occurs ``threshold`` times. The empty phrase, of no words, stands at every
    word, so its count is the number of words. A-Z count as a-z; phrases do not
    cross ``.,;:!?`` or line ends. Null texts are empty, a null language is ``und``.

    Each scan merges its counts with the running ones in one aggregate. Phrases that
    a whole cycle has left below the threshold are given up.
    """
    lang = F.coalesce("lang", F.lit("und"))
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")
    dealt = ScratchTable(docs.where("text is not null").select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text", shard.alias("shard")), ("shard",))
    filters, running, step = [np.zeros(1 << filter_bits - 6, np.uint64)], None, 0
    while True:
        frequent, complete = filters[-1], filters[max(0, step - shards)]
        if step >= shards and np.array_equal(frequent, complete):
            break
        found = dealt.df.where(F.col("shard") == step % shards).drop("shard").mapInArrow(
            _counter(frequent, complete, step < shards, longest), "lang string, phrase string, n_words int, key long, n long")
        found = found.withColumn("since", F.lit(step))
        before = running
        if before:
            found = found.union(before.df)
        found = found.groupBy("lang", "phrase", "n_words", "key").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        running = ScratchTable(found.where((F.col("n") >= threshold) | (F.col("since") > step + 1 - shards)))
        if before:
            before.delete()
        filters.append(_filter(running.df.where((F.col("n") >= threshold) & F.col("n_words").between(1, longest - 1)), filter_bits))
        step += 1
    dealt.delete()
    return running.df.where(F.col("n") >= threshold).select("lang", "phrase", "n_words", "n")


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, top: int = 2000, covered: int = 80, **counting) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words belong together.

    A phrase that occurs ``a`` times is cut in two; parts that occur ``l`` and ``r``
    times give a score of 2,000,000 ``a`` / (``l`` + ``r``), rounded down, and its
    lowest-scoring cut counts (the first of equal ones). A phrase within a longer
    one goes if the longer one has ``covered`` percent of its occurrences. Returns
    ``lang, rank, phrase, a, l, r, n, score``, ``n`` being the language's words.
    """
    counts = checkpointed(count_phrases(docs, **counting))
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    wide = lambda c: F.col(c).cast("decimal(20,0)")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    for side, part in ("l", _part(1, F.col("k"))), ("r", _part(F.col("k") + 1, F.col("n_words"))):
        cuts = cuts.withColumn("part", part).join(counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias(side)), ["lang", "part"]).drop("part")
    cuts = cuts.withColumn("score", F.expr("cast(2000000BD * cast(a AS decimal(20,0)) div (cast(l AS decimal(20,0)) + r) AS long)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("n_words > 2").select("lang", "words", "n_words", "a", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("size"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)).alias("first"))
    inner = inner.groupBy("lang", _part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * wide("longer") < covered * wide("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("n_words = 0").select("lang", "n")
    return kept.join(F.broadcast(words), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
