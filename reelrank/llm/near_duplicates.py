"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's sketch is the ``SKETCH`` lowest hashes of its distinct word
shingles. Inverted lists from retained values to documents propose candidates,
the sketch of a pair's union estimates their Jaccard similarity and drops the
hopeless, and full shingle sets confirm the rest.

Alike documents have most of their sketches in common, so two of them meet in a
list even if each is listed only under its rarest values. Very common values
then need no lists, and a document unlike all others is in none. Documents with
equal sets are one class from the start, so copies are never paired. Groups of
many near copies are not paired out either: each list first links its members to
one of them, a different one in each list. Members that are still in different
components are then compared with each other, by blocks of sketches, and those
with a likely partner by blocks of full sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.texthash import frugal, mixed, shingle_sets, text_blocks
from reelrank.operators.joins import broadcast_if_small
from reelrank.session import checkpointed, release_shuffles

#: Values kept of each set.
SKETCH = 64
#: Members of a list are compared in blocks of about so many shingles, by so many shared shingles at once.
BLOCK, COLUMNS = 50_000, 16_384
#: Common half hashes that may be due to chance before a pair needs to be confirmed.
SLACK = 2
#: Ids up to this size are sent to the texts. Beyond it texts are shuffled to their ids.
SENT_IDS = 64 << 20
#: An estimate this far below the threshold rules a pair out: four standard errors of a 64-value sketch.
MARGIN = 0.2

_LINKS = "key int, a long, b long, sure boolean"
_PRINTS = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<int>"


def _prints(width: int):
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for row, buf, offsets in text_blocks(batch.column("text")):
                values, at = shingle_sets(buf, offsets, width)
                n = np.diff(at)
                sums = [np.append(np.uint64(0), np.cumsum(x)) for x in (values, mixed(values))]
                whole = [(s[at[1:]] - s[at[:-1]]).view(np.int64) for s in sums]
                kept = np.minimum(n, SKETCH)
                ends = np.concatenate([[0], np.cumsum(kept)])
                take = np.arange(ends[-1]) - np.repeat(ends[:-1], kept) + np.repeat(at[:-1], kept)
                low = (values[take] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                sketch = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(low))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(n)), pa.array(n, pa.int64()), *map(pa.array, whole), sketch],
                    ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])
    return run


def _shared(width: int):
    """Adds to pairs of texts the size of the intersection and of the union of their full sets."""
    def run(batches):
        for batch in batches:
            step = 1024
            for i in range(0, batch.num_rows, step):
                sets = []
                for side in "ab":  # a text that many pairs share is hashed once
                    ids, first, of = np.unique(batch.column(side).slice(i, step), return_index=True, return_inverse=True)
                    own = []
                    for _, buf, offsets in text_blocks(batch.column(f"text_{side}").slice(i, step).take(pa.array(first))):
                        values, at = shingle_sets(buf, offsets, width)
                        own += np.split(values, at[1:-1])
                    sets.append([own[k] for k in of])
                both = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)]
                union = [len(a) + len(b) - n for a, b, n in zip(*sets, both)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a").slice(i, step), batch.column("b").slice(i, step), pa.array(both, pa.int64()), pa.array(union, pa.int64())],
                    ["a", "b", "n_both", "n_union"])
    return run


def _sets(width: int):
    """Every text's full set, as the upper halves of its hashes."""
    def run(batches):
        for batch in batches:
            for row, buf, offsets in text_blocks(batch.column("text")):
                values, at = shingle_sets(buf, offsets, width)
                high = (values >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(offsets) - 1), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(high))],
                    ["rep", "shingles"])
    return run


def _incidence(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """One row per list and one column per value (ascending), 1 where the list has it."""
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    flat = lists.flatten().to_numpy()
    at = np.minimum(np.searchsorted(values, flat), len(values) - 1)
    has = values[at] == flat
    found = np.zeros((len(lists), len(values)), np.float32)
    found[row[has], at[has]] = 1
    return found


def _common(x: pa.ListArray, y: pa.ListArray, below: int | None = None) -> np.ndarray:
    """How many values (``below`` a bound, if given) each list of ``x`` shares with each of ``y``."""
    both = np.intersect1d(x.flatten(), y.flatten())
    both = both if below is None else both[both < below]
    common = np.zeros((len(x), len(y)))
    for i in range(0, len(both), COLUMNS):
        common += _incidence(x, both[i: i + COLUMNS]) @ _incidence(y, both[i: i + COLUMNS]).T
    return common


class _Joined:
    """Which components links have joined so far."""

    def __init__(self):
        self.of: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.of.get(x, x)) != x:
            self.of[x] = x = self.of.get(up, up)
        return x

    def apart(self, links: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Those of ``links`` whose ends are not joined; ``parts`` holds the components of both ends."""
        roots = [[self.root(x) for x in side] for side in parts.tolist()]
        return links[:, np.not_equal(*np.array(roots, np.int64).reshape(2, -1))]

    def join(self, links: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Join the ends of all ``links``; returns as many of these as that takes."""
        kept = []
        for i in np.unique(parts, axis=1, return_index=True)[1].tolist():
            x, y = (self.root(int(part)) for part in parts[:, i])
            if x != y:
                self.of[x] = y
                kept.append(i)
        return links[:, kept]


def _merged(lists: pa.ListArray) -> np.ndarray:
    """How many of each list's hashes equal the one before: different shingles that agree by chance."""
    flat, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    equal = np.zeros(len(flat) + 1, np.int64)
    equal[1:-1] = flat[1:] == flat[:-1]
    equal[ends] = 0
    sums = np.append(0, np.cumsum(equal))
    return sums[ends[1:]] - sums[ends[:-1]]


def _meetings(batch: pa.RecordBatch, percent: int):
    """Of two blocks of one list: its key, the columns of both, and which of their members may be alike.

    These are in different components and of similar size. Jaccard distances obey the triangle
    inequality, so texts at too different distances from their list's head are no pair.
    """
    for key, *blocks in zip(batch.column("key").to_pylist(), batch.column("x"), batch.column("y")):
        x, y = (dict(zip([f.name for f in b.type.value_type], b.values.flatten())) for b in blocks)
        (part_x, part_y), (n_x, n_y), (near_x, near_y) = (
            (x[name].to_numpy(zero_copy_only=False)[:, None], y[name].to_numpy(zero_copy_only=False)[None, :])
            for name in ("component", "n_shingles", "to_head"))
        fits = (part_x != part_y) & (100 * np.minimum(n_x, n_y) >= percent * np.maximum(n_x, n_y))
        fits &= ~(np.abs(near_x - near_y) > 1 - percent / 100 + 1e-9)
        if fits.any():
            yield key, x, y, fits


def _partnered(percent: int, least: float):
    """Members of two blocks of one list that have the part ``least`` of their sketch in common with one that may be alike.

    Alike texts share many lists; only the first of these, by key, counts.
    """
    def run(batches):
        for batch in batches:
            keys, reps = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            for key, x, y, fits in _meetings(batch, percent):
                more = np.maximum(x["n_shingles"].to_numpy()[:, None], y["n_shingles"].to_numpy()[None, :])
                likely = fits & (_common(x["sketch"], y["sketch"]) >= least * np.minimum(more, SKETCH) - 1e-9)
                if likely.any():
                    likely &= _common(x["keys"], y["keys"], key) == 0
                found = np.concatenate([x["rep"].to_numpy()[likely.any(axis=1)], y["rep"].to_numpy()[likely.any(axis=0)]])
                keys.append(np.full(len(found), key, np.int32))
                reps.append(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(reps))], ["key", "rep"])
    return run


def _met(percent: int, every: bool = False):
    """Links between members of two blocks of one list that join different components.

    Members that may be alike are compared by their full sets of half hashes. Different shingles may agree in these by chance, so ``sure`` tells pairs that are alike without
    the last ``SLACK`` common ones from those to be confirmed. Either way a group of near copies
    gives no more links than it has members, unless ``every`` asks for all that are not joined by
    sure ones: needed only for lists in which a link was not confirmed.
    """
    def run(batches):
        for batch in batches:
            found = []
            for key, x, y, fits in _meetings(batch, percent):
                (rep_x, rep_y), (part_x, part_y), (n_x, n_y) = (
                    (x[name].to_numpy()[:, None], y[name].to_numpy()[None, :]) for name in ("rep", "component", "n_shingles"))
                common = _common(x["shingles"], y["shingles"])
                needed = percent * (n_x + n_y)
                merged = np.minimum(_merged(x["shingles"])[:, None], _merged(y["shingles"])[None, :])
                sure, alike, perhaps = ((100 + percent) * (common + more) >= needed for more in (-SLACK, 0, merged))
                joined = _Joined()
                for chosen, one_by_one in ((sure, False), (alike, every), (perhaps & ~alike, True)):
                    at_x, at_y = np.nonzero(fits & chosen)
                    links, parts = np.array([rep_x[at_x, 0], rep_y[0, at_y]]), np.array([part_x[at_x, 0], part_y[0, at_y]])
                    links = joined.apart(links, parts) if one_by_one else joined.join(links, parts)
                    found.append((key, links, chosen is sure))
            a, b = np.concatenate([np.zeros((2, 0), np.int64), *(links for _, links, _ in found)], axis=1)
            sizes = [links.shape[1] for _, links, _ in found]
            keys, sure = np.repeat(np.array([x[0] for x in found], np.int32), sizes), np.repeat(np.array([x[2] for x in found], bool), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, np.minimum(a, b), np.maximum(a, b), sure)], ["key", "a", "b", "sure"])
    return run


def _unsigned(x: Column) -> Column:
    """Sketch values are the top halves of unsigned hashes; this restores their order."""
    return x.bitwiseXOR(F.lit(-2**31))


def _estimate(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets, from the lowest values of their sketches' union."""
    union = F.slice(F.array_sort(F.transform(F.array_union(a, b), _unsigned)), 1, SKETCH)
    both = F.transform(F.array_intersect(a, b), _unsigned)
    return F.size(F.array_intersect(union, both)) / F.size(union)


def _lists(docs: DataFrame, width: int, least: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every document's set size, digests and sketch; one of each class of equal sets; and those in inverted lists, with each list's head.

    Two documents that have the part ``least`` of their sketches in common meet in a list.
    """
    prints = checkpointed(docs.mapInArrow(frugal(_prints(width)), _PRINTS))
    reps = checkpointed(
        prints.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
        .select("set_a", "set_b", "n_shingles", F.col("first.doc_id").alias("rep"), "first.sketch"))

    # Alike documents share most of their sketches, so each needs lists only for its rarest values.
    values = reps.select("rep", "n_shingles", F.explode("sketch").alias("key"))
    again = values.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    rarest = values.join(again, "key").groupBy("rep", "n_shingles").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("found"))
    n_lists = F.size("found") + 1 - F.ceil(F.least("n_shingles", F.lit(SKETCH)) * least)  # values that no other document has come first
    rarest = checkpointed(rarest.where(n_lists > 0).select("rep", "n_shingles", F.slice("found.key", F.lit(1), n_lists.cast("int")).alias("keys")))
    keys = rarest.select("rep", "n_shingles", F.explode("keys").alias("key"))
    lists = keys.groupBy("key").agg(
        F.min(F.struct(F.xxhash64("rep", "key"), "rep"))["rep"].alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    return prints, reps, checkpointed(keys.join(lists, "key"))


def _with_heads(listed: DataFrame) -> DataFrame:
    """Pairs of each list's head and its other members."""
    return listed.where("head != rep").select(F.least("head", "rep").alias("a"), F.greatest("head", "rep").alias("b")).distinct()


def _likely(pairs: DataFrame, reps: DataFrame, percent: int, least: float) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sketches estimate a similarity of ``least`` or more."""
    sketches = reps.select("rep", "n_shingles", "sketch")
    pairs = (pairs.join(sketches.alias("x"), F.col("a") == F.col("x.rep"))
             .join(sketches.alias("y"), F.col("b") == F.col("y.rep")))
    fewer, more = (f("x.n_shingles", "y.n_shingles") for f in (F.least, F.greatest))
    return pairs.where(100 * fewer >= percent * more).where(_estimate(F.col("x.sketch"), F.col("y.sketch")) >= least).select("a", "b")


def _classes(reps: DataFrame, groups: DataFrame) -> DataFrame:
    """The component of each class of equal sets."""
    return (reps.join(groups, reps.rep == groups.node, "left")
            .select("set_a", "set_b", "n_shingles", F.coalesce("component", "rep").alias("component_id")))


def likely_copies(docs: DataFrame, width: int = 2, percent: int = 80, confirm: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Groups of ``docs(doc_id, text)`` by their sketches alone: ``doc_id, component_id``.

    For counts that need no exact similarities: no text is shuffled, and pairs
    within half of ``MARGIN`` below the threshold link too. Rows of equal ids must
    have equal texts, and give one row. Texts without words are left out.
    ``confirm`` may drop some of the pairs ``a, b`` that are to be linked.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    least = percent / 100 - MARGIN / 2
    prints, reps, listed = _lists(docs, width, least)
    pairs = _likely(_with_heads(listed), reps, percent, least)
    groups = checkpointed(connected_components(confirm(pairs) if confirm else pairs))
    return prints.drop("sketch").distinct().join(_classes(reps, groups), ["set_a", "set_b", "n_shingles"]).select("doc_id", "component_id")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns per document ``doc_id, n_shingles, component_id, kept``: the smallest
    id reachable over such links, and whether that is the document itself.
    Letters A-Z count as a-z. A text of fewer words is one shingle. Null, empty
    and blank texts have no shingles and link with nothing. An empty table gives
    an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    least = percent / 100 - MARGIN
    prints, reps, listed = _lists(docs, width, least)
    release_shuffles(docs.sparkSession)
    ids = checkpointed(listed.select(F.col("rep").alias("doc_id")).distinct())
    texts = checkpointed(docs.join(broadcast_if_small(ids, 16, SENT_IDS), "doc_id"))

    def compared(candidates: DataFrame) -> DataFrame:
        candidates = checkpointed(candidates)
        wanted = broadcast_if_small(candidates.select(F.col("b").alias("doc_id")).distinct(), 16, SENT_IDS)
        return (broadcast_if_small(candidates, 16, SENT_IDS).join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.join(wanted, "doc_id", "left_semi").select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                .select("a", "b", "text_a", "text_b")
                .mapInArrow(frugal(_shared(width)), "a long, b long, n_both long, n_union long"))

    linked = F.expr(f"100 * n_both >= {percent} * n_union")
    pair = F.least("head", "rep").alias("a"), F.greatest("head", "rep").alias("b")
    with_heads = checkpointed(compared(_likely(_with_heads(listed), reps, percent, least)))
    release_shuffles(docs.sparkSession)
    links = with_heads.where(linked).select("a", "b")
    groups = checkpointed(connected_components(links))

    # In lists of several components, all members outside the largest meet everyone of another component.
    # They meet in blocks, so that a long list is spread over tasks.
    members = (listed.join(groups, listed.rep == groups.node, "left").where("rep != head")
               .select("key", "rep", "head", "n_shingles", F.coalesce("component", "rep").alias("component")))
    parts = members.groupBy("key", "component").agg(F.sum("n_shingles").alias("n"))
    several = (parts.groupBy("key").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.sum("n").alias("n"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    members = checkpointed(
        members.join(several, "key").select("*", *pair)
        .join(with_heads.select("a", "b", (F.col("n_both") / F.col("n_union")).alias("to_head")), ["a", "b"], "left"))

    def blocks_met(members: DataFrame, *values: str) -> DataFrame:
        blocks = checkpointed(
            members.groupBy("key", (F.col("component") == F.col("largest")).alias("main"), F.pmod(F.xxhash64("rep"), F.ceil(F.col("n") / BLOCK)).alias("block"))
            .agg(F.collect_list(F.struct("rep", "component", "n_shingles", "to_head", *values)).alias("members")))
        release_shuffles(docs.sparkSession)
        x, y = blocks.where("not main").alias("x"), blocks.alias("y")
        return (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("y.main") | (F.col("x.block") <= F.col("y.block"))))
                .select("x.key", F.col("x.members").alias("x"), F.col("y.members").alias("y")))

    # Most members share a list by chance. Sketches, which are shorter than full sets, tell which have a likely partner.
    sketches = reps.select("rep", "sketch").join(listed.groupBy("rep").agg(F.collect_list("key").alias("keys")), "rep")
    partnered = checkpointed(blocks_met(members.join(sketches, "rep"), "sketch", "keys")
                             .mapInArrow(frugal(_partnered(percent, least)), "key int, rep long").distinct())
    release_shuffles(docs.sparkSession)
    members = members.join(broadcast_if_small(partnered, 16, SENT_IDS), ["key", "rep"], "left_semi")
    wanted = broadcast_if_small(partnered.select(F.col("rep").alias("doc_id")).distinct(), 16, SENT_IDS)
    sets = texts.join(wanted, "doc_id", "left_semi").mapInArrow(frugal(_sets(width)), "rep long, shingles array<int>")
    meetings = blocks_met(members.join(sets, "rep"), "shingles")
    across = checkpointed(meetings.mapInArrow(frugal(_met(percent)), _LINKS))
    release_shuffles(docs.sparkSession)

    def confirmed(found: DataFrame) -> DataFrame:
        return checkpointed(compared(found.where("not sure").select("a", "b").distinct()).select("a", "b", linked.alias("linked")))

    checked = confirmed(across)
    links = links.union(across.where("sure").select("a", "b")).union(checked.where("linked").select("a", "b"))
    # A link that fails may have stood for others of its list, which are then confirmed one by one.
    failed = across.where("not sure").join(checked.where("not linked"), ["a", "b"]).select("key").distinct()
    if not failed.isEmpty():
        links = links.union(confirmed(meetings.join(failed, "key").mapInArrow(frugal(_met(percent, every=True)), _LINKS)).where("linked").select("a", "b"))
    groups = checkpointed(connected_components(links))

    found = prints.drop("sketch").join(_classes(reps, groups), ["set_a", "set_b", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
