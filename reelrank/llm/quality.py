"""A ledger of quality rules: every rule is evaluated once, policies are applied later.

The ledger stores a document's measurements and one bit per rule that it fails.
A policy is a versioned mask of the rules that count, so changing it, comparing
versions or asking what a single rule costs needs no second look at any text.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of the windows in which repetition is looked for.
WINDOW = 8
_SPACE = r"[\x20\x09-\x0D]+"
_BLANK = " \t\n\x0b\f\r"

#: Rules by bit: name and the condition under which a document fails.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("capitals", "10 * n_capital_words > 5 * n_words"),
)
#: Policies by version: the names of the rules that count.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "capitals"),
}


def policy_mask(version: int) -> int:
    """The bits of the rules that policy ``version`` applies."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[version])


def _repeated(words: str) -> tuple[Column, Column]:
    """The hash of the window at each word; and, from (hash, position) in order, the positions of those found twice."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    pairs = F.col("pairs")
    twice = F.filter(F.transform(pairs, lambda x, i: F.when(
        (x["window"] == F.get(pairs, i - 1)["window"]) | (x["window"] == F.get(pairs, i + 1)["window"]), x["at"])), F.isnotnull)
    return windows, F.sort_array(twice)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failures`` (bits of ``RULES``) of every whole text of ``docs(doc_id, text)``.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier one, and ``n_repeat_words`` words in 8-word windows
    that occur twice or more in the text. A null text has no words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    inner = F.btrim(text, F.lit(_BLANK))
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.btrim(x, F.lit(_BLANK)) != "")
    measured = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, _SPACE, -1)).alias("words"),
        F.length(F.regexp_replace("text", _SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}{3,}")).cast("long").alias("n_capital_words"),
        lines.alias("lines"))
    measured = measured.withColumns({
        "n_words": F.size("words").cast("long"), "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "hashes": F.transform("words", lambda w: F.xxhash64(w))}).drop("words", "lines")
    windows, twice = _repeated("hashes")
    measured = measured.withColumn("windows", windows).drop("hashes")
    some = F.size(F.array_distinct("windows")) < F.size("windows")  # most texts stop here
    pairs = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at"))))
    measured = measured.withColumn("pairs", F.when(some, pairs)).drop("windows").withColumn("at", twice).drop("pairs")
    # a window adds its words up to where the next one starts
    added = F.zip_with("at", F.slice("at", 2, F.greatest(F.size("at"), F.lit(1))), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    repeated = F.aggregate(added, F.lit(0), lambda s, x: s + x)
    measured = measured.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("long")).drop("at")
    failures = sum((F.when(F.expr(fails), 1 << i).otherwise(0) for i, (_, fails) in enumerate(RULES)), F.lit(0))
    return measured.withColumn("failures", failures.cast("long"))


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """Adds ``kept``: whether the document passes every rule of the policy."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0)


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy, how many documents fail it and how many only the absence of that rule would keep."""
    mask = policy_mask(version)
    counted = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit"))
                                for i, (name, _) in enumerate(RULES) if mask >> i & 1))).alias("r")
    return (counted.select("*", rules).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))
