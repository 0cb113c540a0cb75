"""Prepares the documents table for training: five stages, each on all that the one before kept.

``run`` applies ``STAGES`` to a table set; between stages the documents are
written to the shared scratch folder and read again, so a lost executor repeats
one stage at most. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe, language, near_duplicates, packing, repeated_passages, site_lines
from reelrank.session import checkpointed


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language; texts that are null or have no letter go."""
    found = language.identify_languages(docs, language.learn_languages(docs), keep=True).where("not lang_pred <=> 'und'")
    return found.select(*("text" if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source puts on many pages."""
    return site_lines.drop_boilerplate(docs).select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one of smallest id, of each group of near duplicates."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing left go."""
    return repeated_passages.cleaned_texts(docs).withColumn("n_chars", F.length("text").cast("long")).where("n_chars > 0")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of token ids."""
    return packing.pack(docs, bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language", identified),
    ("site lines", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
