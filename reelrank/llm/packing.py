"""Packing by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are the powers of two
in the binary form of its length, the longest first and at most ``SEQUENCE``.
Every piece is a training sequence of its own: pieces of equal length form a
bucket from which batches are drawn, so nothing is padded and no sequence
crosses documents. The cut needs no other document, so nothing is shuffled; each
partition holds its part of every bucket in one run, the shortest pieces first.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.bpe import byte_characters
from reelrank.llm.texthash import frugal

#: Longest sequence, a power of two.
SEQUENCE = 2048
#: Words whose ids a task remembers; those not met again among as many others are forgotten, which bounds its memory.
REMEMBERED = 250_000
#: A word of Latin letters, perhaps before a full stop or comma.
PLAIN = re.compile("([a-z\u00df-\u00f6\u00f8-\u024f]+)([.,])?")
#: Texts tokenised at once.
STEP = 2500


class _Words:
    """Ids of texts by a tokenizer that treats white space only as a boundary: each distinct word is encoded once."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        # plain words skip the steps that a probe shows to leave them whole
        self.plain = all(self.plainly(w) == self.library(w) for w in ("Ab", "the,", "\u00c9t\u00e9", "it."))

    def library(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def plainly(self, word: str) -> list[int] | None:
        """Ids of a word of letters, with a full stop or comma perhaps; None for any other."""
        if word.isascii():
            word = word.lower()
        else:
            word = "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        if not (found := PLAIN.fullmatch(word)):
            return None
        letters, stop = found.groups()
        if not letters.isascii():
            letters = "".join(map(self.characters.__getitem__, letters.encode()))
        ids = [t.id for t in self.model.tokenize(letters)]
        return ids + [t.id for t in self.model.tokenize(stop)] if stop else ids

    def encoded(self, word: str) -> bytes:
        return array("I", self.plain and self.plainly(word) or self.library(word)).tobytes()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` and where each text's begin."""
        words = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        each = list(map(known.get, distinct))
        for i, w in enumerate(distinct):
            if each[i] is None:
                each[i] = known[w] = older.get(w) or self.encoded(w)
        size = np.fromiter(map(len, each), np.int64, len(each)) // 4
        flat = np.frombuffer(b"".join(each), np.uint32)
        word = coded.indices.to_numpy()
        n = size[word]
        ends = np.append(0, np.cumsum(n))
        take = np.arange(ends[-1]) + np.repeat((np.cumsum(size) - size)[word] - ends[:-1], n)
        return flat[take], ends[words.offsets.to_numpy()]


def piece_lengths(n: int, longest: int = SEQUENCE) -> list[int]:
    """The pieces of ``n`` tokens: as many of the longest as fit, then the binary digits of the rest."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, longest: int = SEQUENCE) -> DataFrame:
    """Cut every document of ``docs(doc_id, text)``, with ``end_id`` after its last token, into sequences.

    ``tokenizer`` is the JSON text of a tokenizer that splits at white space and
    drops it. Returns per piece ``doc_id, start`` (the document's tokens before it),
    ``length`` (its bucket), ``doc_tokens``, ``sequence_id`` (unique), ``offset`` (in the
    sequence, always 0) and ``ids``, little-endian 32-bit. Null texts are empty and
    give one piece with the end token.
    """
    assert longest & (longest - 1) == 0, "the longest sequence must be a power of two"
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        words = _Words(shipped.value)
        for batch in batches:
            for i in range(0, batch.num_rows, STEP):
                doc_ids = batch.column("doc_id").slice(i, STEP)
                ids, at = words.ids(batch.column("text").slice(i, STEP))
                rows = []
                for k in range(len(doc_ids)):
                    own = np.append(ids[at[k]: at[k + 1]], np.uint32(end_id)).astype("<u4").tobytes()
                    start = 0
                    for n in piece_lengths(len(own) // 4, longest):
                        rows.append((k, start, n, len(own) // 4, own[4 * start: 4 * (start + n)]))
                        start += n
                row, start, length, total, data = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, length, total)), pa.array(data, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = docs.mapInArrow(frugal(run), "doc_id long, start long, length long, doc_tokens long, ids binary").sortWithinPartitions("length")
    return pieces.select("doc_id", "start", "length", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"), "ids")
