"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from reelrank.llm import phrases


def expected(rows, threshold, top, longest=4):
    counts, words, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            said = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(said)
            counts[lang].update(tuple(said[i: i + n]) for n in range(1, longest + 1) for i in range(len(said) - n + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= threshold}
        covered = {p[i: i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * count[p[i: i + n]]}
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: phrases that recur, ties, repeated rows, nulls, blanks and one very long text."""
    rng = random.Random(11)
    said = ["New York", "in  the\tcity", "a b c d e", "Ärger im Büro", "x x x x x", "of the", "the", "rare" , "one,two", "🙂 ok"]
    prose = lambda n: " ".join(rng.choice(said) + rng.choice([" ", ". ", "\n", ""]) for _ in range(n))
    texts = [(prose(rng.randrange(1, 40)), rng.choice(["en", "de", None])) for _ in range(120)]
    return texts + texts[:20] + [(None, "en"), ("", None), (" \t\n", "fr"), ("word", "fr"), (prose(30_000), "en")]


@pytest.mark.parametrize("shards", [1, 2, 5])
def test_collocations(spark, rows, shards):
    docs = spark.createDataFrame([(text, lang, "clash") for text, lang in rows], "text string, lang string, phrase string").repartition(3)
    got = sorted(map(tuple, phrases.collocations(docs, top=40, threshold=9, shards=shards).collect()))
    assert got and got == expected(rows, 9, 40)


@pytest.mark.parametrize("filter_bits", [8, 10])
def test_counts_are_exact_with_a_crowded_filter(spark, filter_bits):
    """Made-up words, many of which become frequent only in a later part of the corpus."""
    rng = random.Random(5)
    runs = [f"a{i} b{i} c{i} d{i}" for i in range(150)]
    rows = [(". ".join(rng.choices(runs, k=40)), "en") for _ in range(60)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    got = sorted(map(tuple, phrases.collocations(docs, threshold=9, shards=3, filter_bits=filter_bits).collect()))
    assert got and got == expected(rows, 9, 2000)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
