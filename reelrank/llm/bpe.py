"""Byte-pair encoding and decoding with a public byte-level vocabulary.

Each word is a doubly linked list of symbols and a priority queue of the ranks
of its possible merges. The lowest rank is merged first, the leftmost of equal
ones; entries whose symbols have changed meanwhile are stale and skipped, so a
word of n bytes takes O(n log n) steps. Decoding concatenates the vocabulary's
strings. A tokenizer is the text of its JSON file, read where the job starts and
sent with the tasks, so executors need no copy of the file.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split text into words.
WORD = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose ids a task remembers; those not met again among as many others are forgotten, which bounds its memory.
REMEMBERED = 300_000
#: Longer words are encoded but not remembered.
LONG_WORD = 200


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoding(dict):
    """Ids of words, by word; unknown words are encoded when first asked for."""

    def __init__(self, tokenizer: str):
        super().__init__()
        spec = json.loads(tokenizer)
        vocab = spec["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        pairs = list(pairs)
        self.ranks = {vocab[a] << 20 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.results = [vocab[a + b] for a, b in pairs]
        self.older: dict[str, tuple[int, ...]] = {}
        characters = byte_characters()
        self.byte_ids = [vocab[c] for c in characters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        of = {c: b for b, c in enumerate(characters)}
        self.strings = {i: bytes(of[c] for c in t) for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word) or tuple(self.merged([self.byte_ids[b] for b in word.encode()]))
        if len(word) <= LONG_WORD:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def merged(self, ids: list[int]) -> list[int]:
        """Merge the symbols ``ids`` as far as the ranks allow. A queue entry is a rank and, below it, a position."""
        rank, n = self.ranks.get, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [r << 32 | i for i in range(n - 1) if (r := rank(ids[i] << 20 | ids[i + 1])) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, r = entry & 0xFFFFFFFF, entry >> 32
            if (j := after[i]) >= n or ids[i] < 0 or rank(ids[i] << 20 | ids[j]) != r:
                continue  # stale
            ids[i], ids[j] = new, _ = self.results[r], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := rank(new << 20 | ids[k])) is not None:
                    heappush(queue, r << 32 | i)
            if (h := before[i]) >= 0 and (r := rank(ids[h] << 20 | new)) is not None:
                heappush(queue, r << 32 | h)
        return [x for x in ids if x >= 0]

    def encode(self, text: str) -> np.ndarray:
        ids = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                ids.append((self.special[part],))
            elif part:
                ids += map(self.__getitem__, WORD.findall(part))
        return np.fromiter(chain.from_iterable(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file on the machine that starts the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the token ids of every whole text: ``ids array<int>``; null texts are empty.

    Strings of special tokens in a text become those tokens. Further columns of
    ``docs`` are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        encoding = Encoding(shipped.value)
        for batch in batches:
            ids = batch.column("doc_id")
            for i in range(0, batch.num_rows, 500):
                found = [encoding.encode(t or "") for t in batch.column("text").slice(i, 500).to_pylist()]
                ends = np.cumsum([0, *map(len, found)])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(i, 500), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))],
                    ["doc_id", "ids"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids``, to ``encoded(doc_id, ids)``; bytes that are no UTF-8 become U+FFFD."""
    shipped = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        encoding = Encoding(shipped.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                text = [encoding.decode(x.values.to_numpy()) if x.is_valid else None for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(text, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
