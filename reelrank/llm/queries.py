"""The operators applied to a stored table set, with production parameters and whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (bpe, chat, conversation_repair, extraction, language, lattice, near_duplicates, packing, phrases, quality, repeated_passages,
                          site_lines, url_rules)
from reelrank.sources.tables import table_location


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_location(root, table))


def _tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file of ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return bpe.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of what the formatted texts and their loss masks hold."""
    read = chat.read_back(chat.format_conversations(turns))
    return read.select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"))


def site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many boilerplate lines of its source it loses and what length of text remains."""
    found = site_lines.drop_boilerplate(_read(spark, root, "documents"))
    return found.select("doc_id", "source", "n_dropped", F.length("text").cast("long").alias("n_chars_left"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones."""
    docs = _read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality ledger of all documents and the current policy's verdict."""
    ledger = quality.apply_policy(quality.quality_ledger(_read(spark, root, "documents")), 2)
    base = F.col("failures").bitwiseAND(F.lit(quality.policy_mask(1))) != 0
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failures")


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal embeddings within each label."""
    return lattice.near_vectors(_read(spark, root, "embeddings"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document goes when packed into training sequences."""
    pieces = packing.pack(_read(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once repeated passages are removed."""
    found = repeated_passages.remove_repeats(_read(spark, root, "documents"))
    kept = F.length("kept").cast("long")
    removed = F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0).cast("long"))
    return found.select("doc_id", (kept + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    found = bpe.decode_ids(bpe.encode_texts(_read(spark, root, "documents"), tokenizer), tokenizer)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by the pairs of words that they share."""
    return near_duplicates.near_duplicates(_read(spark, root, "documents"), width=2)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, root, "pages")
    found = extraction.extract_main_text(pages, extraction.learn_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrases.collocations(_read(spark, root, "documents"))


#: Sites and site sections with their verdicts, as host and start of the path.
LISTED_SITES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which entry of the list."""
    listed = spark.createDataFrame(LISTED_SITES, "host string, path string, verdict string")
    return url_rules.judge_urls(_read(spark, root, "pages"), listed)


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of ``conversations(conv_id)`` and how its ``turns`` were repaired; one without turns counts as empty."""
    found = conversation_repair.summarize_repairs(conversation_repair.repair_conversations(turns))
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    joined = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select(F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)
