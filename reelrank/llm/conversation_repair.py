"""The cheapest edits that give conversations a sound structure.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Turns can be kept, given another role or deleted,
and empty turns inserted. Which edits are cheapest depends on all that follows,
so the search is a Viterbi search: for each place in the pattern it keeps the
cheapest way to get there. These survivors are leaves of a tree of edits in which
every edit knows what builds on it. An edit that nothing builds on any more is
dropped; what all survivors share is decided and leaves at once. Memory therefore
holds the undecided end of a conversation, not the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cost of each edit, and of leaving a truncated turn in.
COSTS = {"delete": 2, "insert": 5, "keep": 0, "rerole": 1}
TRUNCATED = 5
#: Characters that end a complete text, and those that count as blank.
ENDS, BLANK = ".!?", " \t\n\x0b\f\r"

# Places in the pattern: at the start, and after a system, user or assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}
_SOUND = (_START, _ASSISTANT)
# What a way at the first place pays at most to go on as one at the second could: by inserts, or by deleting a later system turn.
_CATCH_UP = {
    (_START, _SYSTEM): 0, (_START, _USER): COSTS["insert"], (_START, _ASSISTANT): 0,
    (_SYSTEM, _START): 2 * COSTS["insert"], (_SYSTEM, _USER): COSTS["insert"], (_SYSTEM, _ASSISTANT): 2 * COSTS["insert"],
    (_USER, _START): COSTS["insert"] + COSTS["delete"], (_USER, _SYSTEM): COSTS["insert"], (_USER, _ASSISTANT): COSTS["insert"],
    (_ASSISTANT, _START): COSTS["delete"], (_ASSISTANT, _SYSTEM): 0, (_ASSISTANT, _USER): COSTS["insert"],
}
_ROWS = 4096

EDITS = "conv_id long, turn long, fault string, old_role string, edit string, role string, text string"
_EDIT_TYPES = [pa.int64(), pa.int64(), *[pa.string()] * 5]
_EDIT_NAMES = [c.split()[0] for c in EDITS.split(", ")]


class _Edit:
    """One edit, the edit before it, and what refers to it: later edits and survivors."""

    __slots__ = ("before", "edit", "role", "row", "later", "survivors")

    def __init__(self, before: _Edit | None = None, edit: str = "", role: str | None = None, row: tuple | None = None):
        self.before, self.edit, self.role, self.row, self.later, self.survivors = before, edit, role, row, [], 0
        if before:
            before.later.append(self)

    def forget(self) -> None:
        """Drop this edit and those before it that nothing refers to."""
        step = self
        while step.before and not step.survivors and not step.later:
            step.before.later.remove(step)
            step = step.before


def _missing(place: int) -> str:
    """The role that an inserted or renamed turn must have here."""
    return "assistant" if place == _USER else "user"


def _with_inserts(place: int) -> Iterator[tuple[int, list[tuple[str, str]]]]:
    """Places reached by inserting up to two turns; more never lead anywhere new."""
    inserted = []
    yield place, inserted
    for _ in range(2):
        role = _missing(place)
        place = _AFTER[place, role[0]]
        inserted = [*inserted, ("insert", role)]
        yield place, inserted


def _choices(place: int, role: str, fault: str | None) -> Iterator[tuple[str, str, int, int]]:
    """What can be done with a turn at a place: edit, role, cost and the place after it."""
    yield "delete", role, COSTS["delete"], place
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault == "truncated" else 0
    if (place, role[:1]) in _AFTER:
        yield "keep", role, COSTS["keep"] + extra, _AFTER[place, role[:1]]
    role = _missing(place)
    yield "rerole", role, COSTS["rerole"] + extra, _AFTER[place, role[0]]


class _Search:
    """The search through one conversation, fed turn by turn.

    Ways of equal cost are compared by the initials of all their edits. Each turn
    adds inserts and one other edit to every way, so no way's initials are the start
    of another's, and the order of the survivors settles how their continuations
    compare, however far back they part.
    """

    def __init__(self):
        self.root = _Edit()
        self.root.survivors = 1
        self.ways = [(_START, 0, self.root)]  # in the order of their initials

    def _advance(self, found: dict[int, tuple]) -> Iterator[_Edit]:
        """Replace the survivors by the best ways found, and give out the edits that all of them share.

        A way that another one beats whatever follows does not survive.
        """
        beaten = [place for place, way in found.items() if any(found[q][0] + _CATCH_UP[q, place] < way[0] for q in found if q != place)]
        ways = []
        for place, (cost, _, _, edits, row, step) in sorted(found.items(), key=lambda kv: kv[1][1:3]):
            if place in beaten:
                continue
            for edit, role in edits:
                step = _Edit(step, edit, role, row if edit != "insert" else None)
            step.survivors += 1
            ways.append((place, cost, step))
        for _, _, step in self.ways:
            step.survivors -= 1
        for _, _, step in self.ways:
            step.forget()
        self.ways = ways
        while not self.root.survivors and len(self.root.later) == 1:
            self.root = self.root.later[0]
            self.root.before = None
            yield self.root

    def add(self, row: tuple) -> Iterator[_Edit]:
        """Take the next turn ``(conv_id, turn, fault, role, text)``."""
        found: dict[int, tuple] = {}
        for rank, (place, cost, step) in enumerate(self.ways):
            for here, inserted in _with_inserts(place):
                for edit, role, price, there in _choices(here, row[3], row[2]):
                    edits = [*inserted, (edit, role)]
                    way = (cost + price + COSTS["insert"] * len(inserted), rank, "".join(e[0] for e, _ in edits), edits, row, step)
                    if there not in found or way[:3] < found[there][:3]:
                        found[there] = way
        return self._advance(found)

    def finish(self) -> Iterator[_Edit]:
        """End the conversation where it is sound and cheapest."""
        ends = [(cost + COSTS["insert"] * len(inserted), rank, "i" * len(inserted), inserted, None, step)
                for rank, (place, cost, step) in enumerate(self.ways) for here, inserted in _with_inserts(place) if here in _SOUND]
        return self._advance({_START: min(ends, key=lambda way: way[:3])})


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, search, conv_id = [], None, None

    def rows(edits):
        for e in edits:
            _, turn, fault, role, text = e.row or (None, None, None, None, "")
            out.append((conv_id, turn, fault, role, e.edit, e.role, text))

    def batch():
        found = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _EDIT_TYPES)], _EDIT_NAMES)
        out.clear()
        return found

    for table in batches:
        for row in zip(*(table.column(c).to_pylist() for c in ("conv_id", "turn", "fault", "role", "text"))):
            if search is None or row[0] != conv_id:
                if search:
                    rows(search.finish())
                search, conv_id = _Search(), row[0]
            rows(search.add(row))
            if len(out) >= _ROWS:
                yield batch()
    if search:
        rows(search.finish())
    if out:
        yield batch()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits for every conversation of ``turns(conv_id, turn, role, text)``.

    Returns one row per edit, in order within each conversation: ``conv_id, turn,
    fault, old_role, edit`` (keep, rerole, delete or insert), ``role`` and ``text``.
    Undeleted rows are the repaired conversation. ``fault`` is the turn's first of
    ``blank`` (no visible character), ``duplicate`` (role and text stood earlier in
    the conversation) and ``truncated`` (no sentence end); the first two are always
    deleted. Of equally cheap edits those with the least initials count.

    Turns go by number, nulls first, then by role and text. Null roles and texts are
    empty; an empty or unknown role is never kept. A conversation is read as a stream
    by one task, however long it is.
    """
    clean = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    end = F.right(F.rtrim(F.translate("text", BLANK[1:], " " * (len(BLANK) - 1))), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("nth") > 1, "duplicate").when(~end.isin(*ENDS), "truncated")
    ordered = (clean.withColumn("nth", nth).withColumn("fault", fault).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "nth"))
    return ordered.select("conv_id", "turn", "fault", "role", "text").mapInArrow(_repaired, EDITS)


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


class _Summary:
    """Running figures of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.first, self.last, self.distinct, self.initial = conv_id, None, None, 0, None
        self.faults, self.illegal, self.cost, self.audit, self.digest = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, [], hashlib.sha256()
        self.separator = b""

    def add(self, turn, fault, old_role, edit, role, text):
        self.audit.append(edit[0].upper())
        self.cost += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "delete" else 0)
        if edit != "delete":
            self.digest.update(self.separator + f"{role}:{text}".encode())
            self.separator = b"\n"
        if edit == "insert":
            return
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = old_role[:1]

    def row(self):
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in SUMMARY.split(", ")])
    for table in batches:
        done = []
        for conv_id, *edit in zip(*(table.column(c).to_pylist() for c in _EDIT_NAMES)):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Summary(conv_id)
            current.add(*edit)
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    if current:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, current.row()))], schema)


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Per conversation what was wrong, what its repair cost and a digest of the result.

    ``edits`` are those of ``repair_conversations``, read in the order in which it
    gives them. ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns
    whose roles do not follow each other; ``audit`` holds the edits' initials.
    """
    return edits.mapInArrow(_summaries, SUMMARY)
