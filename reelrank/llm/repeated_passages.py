"""Repeated passages, found exactly by a suffix sort that compares prefix hashes.

A byte is repeated if some ``length``-byte string that covers it also starts
earlier: in a document of smaller id, or earlier in the same one. Sorting every
suffix of a corpus would shuffle many times its size, so strings are first dealt
out by content:

1. Every ``length``-byte string has a marker, the lowest hash among its
   ``MARK``-byte pieces. Neighbouring strings mostly share theirs, so a document
   falls into stretches of strings with one marker, about one per 40 bytes.
   Equal strings have equal markers and thus meet; only hashes are shuffled.
2. Of equal stretches all but the earliest are repeats. Stretches that differ
   but share a marker may still share strings, as at the edges of a passage, and
   one that has its marker twice may repeat within itself.
3. The bytes of those few are suffix-sorted per marker by a mergesort. Polynomial
   prefix hashes and binary search give the common extension of two suffixes in
   a few steps; neighbours in the sorted order whose extension reaches
   ``length`` are equal strings once their bytes agree.
4. A frequent line in differing surroundings puts more under one marker than a
   task can hold. Such markers are split up: their strings are dealt out one by
   one, by two hashes of the whole string, and compared as they stream by.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.texthash import frugal, mixed, prefix_sums, spans, text_blocks
from reelrank.operators.joins import broadcast_if_small
from reelrank.session import checkpointed

#: Bytes of the pieces that markers are taken from.
MARK = 24
#: Text held at once by the kernels, in bytes; each takes about a hundred times as much memory.
HELD = 1 << 20

_FOUND = "doc_id long, start long, n long, marker long, open boolean"
#: Other codes for bytes, for a second hash of a string.
_OTHER = np.random.default_rng(7).permutation(256).astype(np.uint8)


def _pieces(sums: np.ndarray) -> np.ndarray:
    """The hash of the ``MARK`` bytes from each position."""
    at = np.arange(len(sums) - MARK)
    return mixed(spans(sums, at, at + MARK))


def _markers(pieces: np.ndarray, length: int) -> np.ndarray:
    """The marker of the string at each position: a sliding minimum in logarithmically many passes."""
    low, width, have = pieces, length - MARK + 1, 1
    while have < width:
        step = min(have, width - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    return low


def _recurs(pieces: np.ndarray, marker: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether a stretch has its marker more than once from ``start`` to ``end``, as text with a period does."""
    slots = np.zeros(1 << 20, bool)
    slots[marker & np.uint64(len(slots) - 1)] = True
    at = np.flatnonzero(slots[pieces & np.uint64(len(slots) - 1)])
    values, rank = np.unique(np.concatenate([marker, pieces[at]]), return_inverse=True)
    own, place = rank[: len(marker)] * (len(pieces) + 1), np.sort(rank[len(marker):] * (len(pieces) + 1) + at)
    return np.searchsorted(place, own + end) - np.searchsorted(place, own + start) > 1


def _earliest(doc: np.ndarray, at: np.ndarray, *key: np.ndarray) -> np.ndarray:
    """True for the first of the rows that are equal in ``key``, by document and position."""
    order = np.lexsort((at, doc, *key))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in key])
    first = np.empty(len(order), bool)
    first[order] = new
    return first


def _stretches(length: int):
    """Per document its stretches; repeats within a block are settled here, so a hot passage shrinks before the shuffle."""
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, buf, offsets in text_blocks(batch.column("text"), HELD):
                if len(buf) < length:
                    continue
                sums = prefix_sums(buf)
                pieces = _pieces(sums)
                marker = _markers(pieces, length)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                inside = doc[: len(marker)] == doc[length - 1:]
                new = np.ones(len(marker), bool)
                new[1:] = (marker[1:] != marker[:-1]) | ~inside[:-1]
                start = np.flatnonzero(new & inside)
                if not len(start):
                    continue
                stop = np.append(np.flatnonzero(new | ~inside), len(marker))
                n = stop[np.searchsorted(stop, start, "right")] - start
                same = mixed(spans(sums, start, start + n - 1 + length)) | np.uint64(3)
                same -= np.uint64(2) * ~_recurs(pieces, marker[start], start, start + n + length - MARK)
                of = doc[start]
                first = _earliest(ids[row + of], start - offsets[of], marker[start], same)
                joint = ~first  # settled repeats that touch become one
                head = first.copy()
                head[0] = True
                head[1:] |= first[:-1] | (start[1:] != start[:-1] + n[:-1]) | (of[1:] != of[:-1])
                total = np.add.reduceat(n, np.flatnonzero(head))
                k = np.flatnonzero(head)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + of[k]], pa.int64()), pa.array((start - offsets[of])[k], pa.int64()), pa.array(total, pa.int64()),
                     pa.array(marker[start][k].view(np.int64)), pa.array(np.where(joint[k], 0, same[k].view(np.int64)))],
                    ["doc_id", "start", "n", "marker", "same"])
    return run


def _compared(batches):
    """Rows sorted by marker and content: drops unique stretches, keeps repeats and those that share only the marker."""
    held: dict[str, np.ndarray] | None = None

    def told(rows: dict[str, np.ndarray], repeat: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
        keep = repeat | near
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[c][keep]) for c in ("doc_id", "start", "n", "marker")] + [pa.array(near[keep] & ~repeat[keep])],
            ["doc_id", "start", "n", "marker", "open"])

    for batch in batches:
        rows = {c: batch.column(c).to_numpy() for c in ("doc_id", "start", "n", "marker", "same")}
        settled = rows["same"] == 0
        yield told({c: v[settled] for c, v in rows.items()}, np.ones(settled.sum(), bool), np.zeros(settled.sum(), bool))
        rows = {c: v[~settled] for c, v in rows.items()}
        rows["near"] = rows["same"] & 2 > 0  # may repeat within itself
        if held is not None:
            rows = {c: np.concatenate([held[c], v]) for c, v in rows.items()}
        if not len(rows["n"]):
            continue
        first = np.ones(len(rows["n"]), bool)
        first[1:] = (rows["marker"][1:] != rows["marker"][:-1]) | (rows["same"][1:] != rows["same"][:-1])
        at = np.flatnonzero(first)
        meets = rows["marker"][at[1:]] == rows["marker"][at[:-1]]
        rows["near"][at[1:]] |= meets
        rows["near"][at[:-1]] |= meets
        # the last content seen waits for what follows it
        held = {c: v[at[-1]: at[-1] + 1] for c, v in rows.items()}
        done = np.ones(len(first), bool)
        done[at[-1]] = False
        yield told({c: v[done] for c, v in rows.items()}, ~first[done], (rows["near"] & first)[done])
    if held is not None:
        yield told(held, np.zeros(1, bool), held["near"])


def _cut_out(length: int):
    """The bytes of each open stretch."""
    def run(batches):
        for batch in batches:
            out = []
            for doc, text, open_ in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("open").to_pylist()):
                data = text.as_py()
                out += [(o["marker"], o["large"], doc, o["start"], data[o["start"]: o["start"] + o["n"] - 1 + length]) for o in open_]
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()))],
                ["marker", "large", "doc_id", "start", "bytes"])
    return run


def _strings(length: int):
    """Every string of the stretches by two hashes; of those equal within a block only the earliest is left to compare, the others are ``settled``."""
    def run(batches):
        for batch in batches:
            doc, begin = (batch.column(c).to_numpy() for c in ("doc_id", "start"))
            for row, buf, offsets in text_blocks(batch.column("bytes"), HELD):
                n = np.diff(offsets) - length + 1
                of = np.repeat(np.arange(len(n)), n)
                shift = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
                at = offsets[of] + shift
                a, b = (spans(prefix_sums(x), at, at + length).view(np.int64) for x in (buf, _OTHER[buf]))
                ids, start = doc[row + of], begin[row + of] + shift
                yield pa.RecordBatch.from_arrays([*map(pa.array, (a, b, ids, start, ~_earliest(ids, start, a, b)))], ["a", "b", "doc_id", "start", "settled"])
    return run


def _later(batches):
    """Of strings sorted by hashes and place, those that are settled or equal the one before."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, doc, start, settled = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("a", "b", "doc_id", "start", "settled"))
        repeat = settled.copy()
        repeat[1:] |= (a[1:] == a[:-1]) & (b[1:] == b[:-1])
        repeat[0] |= last == (a[0], b[0])
        last = a[-1], b[-1]
        yield pa.RecordBatch.from_arrays([pa.array(doc[repeat]), pa.array(start[repeat]), pa.array(np.ones(repeat.sum(), np.int64))], ["doc_id", "start", "n"])


def common_extension(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes from positions ``a`` and ``b`` agree, up to ``most``, by binary search over prefix hashes."""
    low = np.where(spans(sums, a, a + most) == spans(sums, b, b + most), most, 0)
    high = np.maximum(low, most - 1)
    while (live := np.flatnonzero(low < high)).size:
        x, y, middle = a[live], b[live], (low[live] + high[live] + 1) >> 1
        equal = spans(sums, x, x + middle) == spans(sums, y, y + middle)
        low[live], high[live] = np.where(equal, middle, low[live]), np.where(equal, high[live], middle - 1)
    return low


def suffix_sort(buf: np.ndarray, sums: np.ndarray, at: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """Mergesort of the suffixes at ``at`` by their first ``most`` bytes within each (ascending) ``group``.

    All runs of a width merge at once: every suffix finds its place in the
    neighbouring run by binary search. Returns the order as indexes into ``at``.
    """
    order = np.arange(len(at))
    begin = np.searchsorted(group, group)
    size = np.searchsorted(group, group, "right") - begin
    index, width = order - begin, 1
    while width < size.max(initial=0):
        run = index // width
        low = np.minimum((run ^ 1) * width, size)
        high = np.minimum(low + width, size)
        base, left = low.copy(), run % 2 == 0
        while (live := np.flatnonzero(low < high)).size:
            middle = (low[live] + high[live]) >> 1
            mine, other = at[order[live]], at[order[begin[live] + middle]]
            common = common_extension(sums, mine, other, most)
            last = np.minimum(common, most - 1)
            x, y = buf[mine + last], buf[other + last]
            above = np.where(common == most, ~left[live], y < x)  # equal suffixes keep their order
            low[live], high[live] = np.where(above, middle + 1, low[live]), np.where(above, high[live], middle)
        place = begin + np.minimum(run, run ^ 1) * width + index % width + low - base
        merged = np.empty_like(order)
        merged[place] = order
        order, width = merged, 2 * width
    return order


def _sorted_repeats(marker: np.ndarray, doc: np.ndarray, start: np.ndarray, data: pa.Array, length: int) -> pa.RecordBatch | None:
    """The repeated strings among stretches that share markers."""
    (_, buf, offsets), = text_blocks(data, 1 << 62)
    sums = prefix_sums(buf)
    n = np.diff(offsets) - length + 1
    of = np.repeat(np.arange(len(n)), n)
    shift = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    at = offsets[of] + shift
    # only strings whose hash recurs can have an equal; that also has the marker's piece at the same distance
    whole = spans(sums, at, at + length)
    _, same, count = np.unique(whole, return_inverse=True, return_counts=True)
    at, of, shift = (x[count[same] > 1] for x in (at, of, shift))
    row = np.repeat(np.arange(len(n)), np.diff(offsets))
    pieces = _pieces(sums).view(np.int64)
    marks = np.flatnonzero(pieces == marker[row[: len(pieces)]])
    distance = marks[np.searchsorted(marks, at)] - at
    order = np.lexsort((distance, marker[of]))
    at, of, shift, distance = at[order], of[order], shift[order], distance[order]
    new = np.ones(len(at), bool)
    new[1:] = (distance[1:] != distance[:-1]) | (marker[of][1:] != marker[of][:-1])
    group = np.cumsum(new)
    shared = np.bincount(group)[group] > 1
    at, of, shift, group = at[shared], of[shared], shift[shared], group[shared]
    if not len(at):
        return None
    order = suffix_sort(buf, sums, at, group, length)
    at, of, shift, group = at[order], of[order], shift[order], group[order]
    equal = (group[1:] == group[:-1]) & (common_extension(sums, at[1:], at[:-1], length) == length)
    for i in np.array_split(np.flatnonzero(equal), len(at) // 50_000 + 1):  # equal hashes must be equal bytes
        equal[i] = (buf[at[i + 1][:, None] + np.arange(length)] == buf[at[i][:, None] + np.arange(length)]).all(1)
    string = np.cumsum(np.append(True, ~equal))
    repeat = ~_earliest(doc[of], start[of] + shift, string)
    place = np.lexsort((shift[repeat], of[repeat]))
    of, shift = of[repeat][place], shift[repeat][place]
    if not len(of):
        return None
    head = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (shift[1:] != shift[:-1] + 1)))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[of[head]]), pa.array(start[of[head]] + shift[head]), pa.array(np.diff(np.append(head, len(of))))],
        ["doc_id", "start", "n"])


def _suffix_sorted(length: int):
    """Sorts whole markers, as many at once as fit ``HELD``; input comes in the order of markers."""
    def settle(table: pa.Table):
        batch = table.combine_chunks()
        return _sorted_repeats(*(batch.column(c).to_numpy() for c in ("marker", "doc_id", "start")), batch.column("bytes"), length)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                held.append(part)
                size += part.nbytes
                if size < HELD:
                    continue
                table = pa.Table.from_batches(held)
                marker = table.column("marker").to_numpy()
                whole = int(np.searchsorted(marker, marker[-1]))  # the last marker may go on
                if whole and (out := settle(table.slice(0, whole))) is not None:
                    yield out
                held = table.slice(whole).combine_chunks().to_batches()
                size = sum(x.nbytes for x in held) if whole else 0
        if held and (out := settle(pa.Table.from_batches(held))) is not None:
            yield out
    return run


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte ranges of ``docs(doc_id, text)`` covered by a ``length``-byte string that also starts earlier.

    Returns ``doc_id, spans``: per document with repeats an array of ``(start, end)``
    in UTF-8 bytes, ascending and apart. Matches never cross documents. Null
    texts are empty, and texts under ``length`` bytes have no repeats.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    stretches = docs.mapInArrow(frugal(_stretches(length)), "doc_id long, start long, n long, marker long, same long")
    spread = F.when(F.col("same") == 0, F.xxhash64("doc_id", "start")).otherwise(F.col("marker"))
    found = checkpointed(stretches.repartition(spread).sortWithinPartitions("marker", "same", "doc_id", "start")
                         .mapInArrow(frugal(_compared), _FOUND))
    edges = found.where("open")
    large = edges.groupBy("marker").agg(F.sum(F.col("n") + length - 1).alias("size")).where(F.col("size") > HELD).select("marker", F.lit(True).alias("large"))
    open_ = (edges.join(broadcast_if_small(large, 16), "marker", "left")
             .groupBy("doc_id").agg(F.collect_list(F.struct("marker", F.coalesce("large", F.lit(False)).alias("large"), "start", "n")).alias("open")))
    cut = checkpointed(docs.join(open_, "doc_id").mapInArrow(frugal(_cut_out(length)), "marker long, large boolean, doc_id long, start long, bytes binary"))
    edges = (cut.where("not large").repartition("marker").sortWithinPartitions("marker")
             .mapInArrow(frugal(_suffix_sorted(length)), "doc_id long, start long, n long"))
    strings = cut.where("large").mapInArrow(frugal(_strings(length)), "a long, b long, doc_id long, start long, settled boolean")
    edges = edges.union(strings.repartition(F.when(F.col("settled"), F.xxhash64("doc_id", "start")).otherwise(F.col("a")))
                        .sortWithinPartitions("a", "b", "doc_id", "start").mapInArrow(frugal(_later), "doc_id long, start long, n long"))
    repeats = checkpointed(found.where("not open").select("doc_id", "start", "n").union(edges))
    ends = F.struct("start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    return (repeats.groupBy("doc_id").agg(F.collect_list(ends).alias("spans"))
            .mapInArrow(frugal(_merged), "doc_id long, spans array<struct<start:long,end:long>>"))


def _merged(batches):
    """Joins spans that touch or overlap."""
    for batch in batches:
        out = []
        for spans_ in batch.column("spans"):
            flat = spans_.values.flatten()
            start, end = (x.to_numpy() for x in flat)
            order = np.argsort(start, kind="stable")
            start, end = start[order], np.maximum.accumulate(end[order])
            new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
            out.append([{"start": int(a), "end": int(b)} for a, b in zip(start[new], end[np.append(new[1:], len(end)) - 1])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "spans"])


def _without(whole: bool):
    """The remaining bytes; and, with the other columns, the remaining text."""
    def run(batches):
        for batch in batches:
            kept = []
            for text, spans_ in zip(batch.column("text").cast(pa.binary()), batch.column("spans").to_pylist()):
                data, at, parts = text.as_py() or b"", 0, []
                for s in spans_ or ():
                    parts.append(data[at: s["start"]])
                    at = s["end"]
                kept.append(b"".join([*parts, data[at:]]))
            if whole:
                yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string())], ["rest", "text"])
            else:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("spans"), pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document of ``docs(doc_id, text)`` without its repeated bytes: ``doc_id, spans, kept``.

    ``spans`` are the removed ranges (null if none) and ``kept`` the remaining
    bytes in order; a cut may fall inside a character. Null texts are empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    joined = docs.join(repeated_spans(docs, length), "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(frugal(_without(False)), "doc_id long, spans array<struct<start:long,end:long>>, kept binary")


def cleaned_texts(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with its repeated passages removed from ``text``; all other columns stay as they are.

    Characters that a cut would split are dropped with the passage.
    """
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("rest")
    cut = repeated_spans(docs, length).withColumnRenamed("doc_id", "of")
    rows = docs.select(rest, F.col("text").cast("string")).join(cut, F.col("rest.doc_id") == F.col("of"), "left").select("rest", "text", "spans")
    found = rows.mapInArrow(frugal(_without(True)), T.StructType([rows.schema["rest"], rows.schema["text"]]))
    return found.select(*("text" if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns))
