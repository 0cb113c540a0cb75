"""Chat formatting with any template, whose turns are located by rendering.

A template is a black box from messages to text. Rendering a conversation's
successive prefixes and comparing consecutive outputs shows which part of the
text each turn added. A template whose output for a prefix is not the beginning
of the next output rewrites history; such a conversation is reported, since no
fixed part of its text belongs to a turn. Inside a turn, a second rendering with
a probe for the last text shows where that text stands, which gives the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Role and text of each turn, in order.
Messages = list[tuple[str, str]]
#: Strings that no text may bring into a formatted conversation.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
#: Stands in for a text when its place is looked for.
_PROBE = "\ue000probe\ue001"


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, and of every one escaped already."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``, whatever the text was."""
    return _ESCAPED.sub(lambda m: m[0][0], text)


def turn_template(messages: Messages) -> str:
    """The library's own template: marked turns with role and text, both escaped."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n" for role, text in messages)


def read_turns(text: str) -> Messages:
    """Roles and texts of a conversation formatted by ``turn_template``."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def render(messages: Messages, template: Callable[[Messages], str]) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The formatted text and, per turn, where the turn and its text start and end; None if history is rewritten."""
    before, turns = template([]), []
    for i, (role, text) in enumerate(messages):
        whole = template(messages[: i + 1])
        if not whole.startswith(before):
            return template(messages), None
        probed = template([*messages[:i], (role, _PROBE)])
        start = probed.find(_PROBE, len(before))
        if start < 0 or probed[:start] != whole[:start]:
            start = end = len(whole)  # the template leaves this text out or changes what stands before it
        else:
            end = len(whole) - (len(probed) - start - len(_PROBE))
        turns.append((len(before), len(whole), start, end))
        before = whole
    return before, turns


_TURNS = "array<struct<role:string,start:long,end:long,text_start:long,text_end:long>>"
_TURN_TYPE = pa.list_(pa.struct([("role", pa.string()), *((c, pa.int64()) for c in ("start", "end", "text_start", "text_end"))]))


def format_conversations(turns: DataFrame, template: Callable[[Messages], str] = turn_template) -> DataFrame:
    """Format each conversation of ``turns(conv_id, turn, role, text)``, its rows by turn.

    Returns ``conv_id, text, turns``: code point positions of every turn and of its
    text, null if the template rewrites history. Repeated rows are turns of their
    own; equal turn numbers go by role and text. Null texts and roles are empty. A
    conversation is rendered once per turn, so the work grows with its length times
    its turns.
    """
    said = F.struct(*(F.col(c) if c == "turn" else F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("turn", "role", "text")))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))

    def run(batches):
        for batch in batches:
            texts, found = [], []
            for said in batch.column("said").to_pylist():
                text, spans = render([(s["role"], s["text"]) for s in said], template)
                texts.append(text)
                found.append(spans and [dict(zip(("role", "start", "end", "text_start", "text_end"), (s["role"], *span))) for s, span in zip(said, spans)])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(found, _TURN_TYPE)], ["conv_id", "text", "turns"])

    return grouped.select(F.col("conv_id").cast("long"), "said").mapInArrow(run, f"conv_id long, text string, turns {_TURNS}")


def read_back(formatted: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """What conversations formatted by ``turn_template`` hold, read from the formatted text itself.

    Returns ``conv_id, said`` (all roles and texts, each followed by a line break),
    ``n_turns`` and ``loss_text``: the unescaped text under the loss mask, which
    covers the texts of ``trained_role``.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for text, turns in zip(batch.column("text").to_pylist(), batch.column("turns").to_pylist()):
                said = read_turns(text)
                loss = "".join(unescape(text[t["text_start"]: t["text_end"]]) for t in turns if t["role"] == trained_role)
                rows.append(("".join(f"{role}\n{what}\n" for role, what in said), len(said), loss))
            said, n, loss = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(said, pa.string()), pa.array(n, pa.int64()), pa.array(loss, pa.string()), batch.column("text")],
                                             ["conv_id", "said", "n_turns", "loss_text", "text"])

    return formatted.where("turns is not null").mapInArrow(run, "conv_id long, said string, n_turns long, loss_text string, text string")
