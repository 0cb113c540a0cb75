"""Repaired conversations against a search of all edits."""

import hashlib
import random
import re

from reelrank.llm.conversation_repair import _Search, repair_conversations, summarize_repairs

TURNS = "conv_id long, turn long, role string, text string, edit string"
BLANK = " \t\n\x0b\x0c\r"


def faults(rows):
    seen = set()
    for _, role, text in rows:
        end = text.strip(BLANK)[-1:]
        yield "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))


def expected(rows):
    """Try every way to edit the rows; drop only those that cost far more than the cheapest."""
    def inserted(ways):
        out = list(ways)
        for _ in range(2):
            ways = [(cost + 5, audit + "I", initials + role[0], (*said, (role, ""))) for cost, audit, initials, said in ways for role in ("user", "assistant")]
            out += ways
        return out

    found, ways = list(faults(rows)), [(0, "", "", ())]
    for (_, role, text), fault in zip(rows, found):
        after, extra = [], 5 if fault else 0
        for cost, audit, initials, said in inserted(ways):
            after.append((cost + 2, audit + "D", initials, said))
            if fault in ("blank", "duplicate"):
                continue
            after.append((cost + extra, audit + "K", initials + (role[:1] or "_"), (*said, (role, text))))
            after += [(cost + extra + 1, audit + "R", initials + new[0], (*said, (new, text))) for new in ("user", "assistant")]
        after = [way for way in after if re.fullmatch("s?(ua)*u?", way[2])]
        ways = [way for way in after if way[0] <= min(after)[0] + 10]
    cost, audit, _, said = min((way for way in inserted(ways) if re.fullmatch("(s?(ua)+)?", way[2])), key=lambda way: way[:2])
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in said).encode()).hexdigest()
    return (gaps, found.count("blank"), found.count("duplicate"), found.count("truncated"), illegal, cost, audit, digest)


def test_repairs(spark):
    """Made-up turns with missing numbers, odd roles, blanks, repeats and cut sentences."""
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None, ""], [None, "", "hi.", "no", "Yes!", "a b \t", " \n", "x?"]
    rows = [(conv or None, rng.choice([None, k, k, k + 1]), rng.choice(roles), rng.choice(texts), "clash") for conv in range(150) for k in range(rng.randrange(1, 6))]
    got = {r[0]: tuple(r)[1:] for r in summarize_repairs(repair_conversations(spark.createDataFrame(rows, TURNS))).collect()}
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])
    assert got == {conv: expected(sorted(((t, r or "", x or "") for c, t, r, x, _ in rows if c == conv), key=order)) for conv in {r[0] for r in rows}}


def test_edits_keep_the_texts(spark):
    rows = [(1, 0, "user", "Hello?", ""), (1, 1, "user", "Still there?", ""), (1, 2, "assistant", "Yes.", "")]
    edits = [tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()]
    assert edits == [(0, None, "user", "delete", "user", "Hello?"), (1, None, "user", "keep", "user", "Still there?"),
                     (2, None, "assistant", "keep", "assistant", "Yes.")]


def test_no_conversations(spark):
    assert summarize_repairs(repair_conversations(spark.createDataFrame([], TURNS))).collect() == []


def test_decided_edits_leave_early():
    """In a long conversation with a fault now and then, only the undecided end is held."""
    search, given, most = _Search(), 0, 0
    for i in range(30_000):
        fault = "duplicate" if i % 7 == 0 else "truncated" if i % 11 == 0 else None
        given += sum(1 for _ in search.add((1, i, fault, ("user", "assistant")[i % 2], "text")))
        most = max(most, i + 1 - given)
    assert given + sum(1 for _ in search.finish()) >= 30_000 and most < 200
