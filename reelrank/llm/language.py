"""Language identification with bit-sliced Bloom filters of byte n-grams.

Slot ``s`` of the model is a bit mask: bit ``l`` says that language ``l`` has an
n-gram hashed there. One lookup of an n-gram's two slots, combined by AND, thus
gives all languages that contain it. A text's language is the one that contains
the largest share of its n-grams, after taking off what that language's filter
would claim for n-grams that it never saw.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.texthash import frugal, text_blocks

#: Bytes of an n-gram and slots of the filters (a power of two).
GRAM, SLOTS = 4, 1 << 20
#: Labelled documents learnt from, per language, chosen by a hash of their ids.
PER_LANGUAGE = 3000
#: An n-gram belongs to a language once this part of its sampled documents have it.
SHARE = 0.03

_LETTER = regex.compile(r"\p{L}")
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _slots(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both slots of the n-gram at every position."""
    low = _LOWER[buf]
    gram = low[: len(low) - GRAM + 1].copy()
    for k in range(1, GRAM):
        gram = (gram << np.uint32(8)) | low[k: len(low) - GRAM + 1 + k]
    shift = np.uint32(32 - SLOTS.bit_length() + 1)
    return (gram * np.uint32(0x9E3779B1)) >> shift, ((gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> shift


@dataclass
class LanguageModel:
    """Languages by bit, the masks of all slots, and each filter's rate of false claims."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray

    def shares(self, buf: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language, the corrected share of the text's n-grams that the language contains."""
        n_rows, n_langs = len(offsets) - 1, len(self.languages)
        if len(buf) < GRAM:
            return np.zeros((n_rows, n_langs))
        a, b = _slots(buf)
        found = self.masks[a] & self.masks[b]
        ends = np.minimum(np.maximum(offsets[1:] - GRAM + 1, offsets[:-1]), len(found))
        starts = np.minimum(offsets[:-1], len(found))
        total = np.maximum(ends - starts, 1)
        out = np.empty((n_rows, n_langs))
        for i in range(n_langs):
            sums = np.append(0, np.cumsum((found >> np.uint64(i)) & np.uint64(1), dtype=np.int64))
            out[:, i] = (sums[ends] - sums[starts]) / total
        return np.clip((out - self.false_rate) / (1 - self.false_rate), 0, 1)


def learn_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)`` with a language and a text, about ``per_language`` documents of each.

    The model's size is fixed, whatever the number of documents. At most 64 languages;
    without labelled documents the model knows none.
    """
    docs = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = dict(docs.groupBy("lang").count().orderBy("lang").limit(65).collect())
    if len(counts) > 64:
        raise ValueError("a slot's mask has room for 64 languages")
    if not counts:
        return LanguageModel([], np.zeros(SLOTS, np.uint64), np.zeros(0))
    languages = sorted(counts)
    parts = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * parts[F.col("lang")])
    bits = {lang: i for i, lang in enumerate(languages)}

    def grams(batches):
        for batch in batches:
            lang = np.array([bits[x] for x in batch.column("lang").to_pylist()], np.int64)
            for row, buf, offsets in text_blocks(batch.column("text")):
                if len(buf) < GRAM:
                    continue
                of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(buf) - GRAM + 1]
                inside = of == np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[GRAM - 1:]
                for slots in _slots(buf):
                    seen = np.unique(of[inside] * SLOTS + slots[inside])
                    key, n = np.unique(lang[row + seen // SLOTS] * SLOTS + seen % SLOTS, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    sampled = {lang: min(per_language, n) for lang, n in counts.items()}
    least = F.array(*(F.lit(max(1.0, SHARE * sampled[lang])) for lang in languages))
    slots = (sample.mapInArrow(frugal(grams), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .select("n", (F.col("key") % SLOTS).alias("slot"), F.floor(F.col("key") / SLOTS).cast("int").alias("lang"))
             .where(F.col("n") >= F.element_at(least, F.col("lang") + 1)).groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, lang)")).alias("mask"))
             .toPandas())  # at most SLOTS rows
    masks = np.zeros(SLOTS, np.uint64)
    masks[slots["slot"].to_numpy(np.int64)] = slots["mask"].to_numpy(np.int64).view(np.uint64)
    filled = np.array([((masks >> np.uint64(i)) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageModel(languages, masks, np.minimum(filled**2, 0.99))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: bool = False) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text of ``docs(doc_id, text)``.

    ``score`` is the winner's part of all languages' shares, 0 to 1. Texts that are
    null or have no letter are ``und`` with score 0; ties go to the first name. A
    model without languages predicts null for all other texts. Further columns of
    ``docs`` come back in the struct ``rest``, beside ``text``, if ``keep`` is set.
    """
    spare = [c for c in docs.columns if c != "text"]
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shipped.value
        names = np.array([*(model.languages or [None]), "und"], object)
        for batch in batches:
            for row, buf, offsets in text_blocks(batch.column("text")):
                shares = model.shares(buf, offsets) if model.languages else np.zeros((len(offsets) - 1, 1))
                best = shares.argmax(1)
                score = shares.max(1) / np.maximum(shares.sum(1), 1e-9)
                blank = np.array([not (t and _LETTER.search(t)) for t in batch.column("text").slice(row, len(best)).to_pylist()], bool)
                more = [batch.column(c).slice(row, len(best)) for c in kept]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(best)), pa.array(names[np.where(blank, len(names) - 1, best)], pa.string()),
                     pa.array(np.where(blank, 0.0, np.minimum(score, 1.0))), *more],
                    ["doc_id", "lang_pred", "score", *kept])

    kept = ["text", "rest"] if keep else []
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *([F.struct(*spare).alias("rest")] if keep else []))
    schema = T.StructType().add("doc_id", "long").add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(frugal(run), T.StructType(schema.fields + [docs.schema[c] for c in kept]))
