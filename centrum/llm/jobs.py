"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm import (
    articles, decontamination, exact, importance, lexical, packing, passages, quality, repeats, simhash, toxicity, warc,
)
from centrum.llm.common import join_groups, stored
from centrum.llm.labels import fold

VOCABULARY = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it and the digest of its text."""
    docs = table(spark, folder, "documents")
    groups = stored(exact.duplicate_groups(docs), "exact-groups")
    digests = docs.select("doc_id", F.sha2(exact.normalised("text"), 256).alias("digest"))
    keep = F.coalesce("keep_id", "doc_id")
    return join_groups(digests, groups, "digest", "group_size", docs.count()).select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its three-word fingerprint and its group of near duplicates."""
    classes = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=2)
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 1024 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary_path())
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read every record back and report what each holds."""
    records = warc.read_records(warc.write_archives(table(spark, folder, "pages")))
    read = F.col("payload").isNotNull()
    return records.select(
        "page_id", F.when(read, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(read, warc.base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic."""
    return _judged(toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels")), 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text."""
    return _judged(quality.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels")), 0.3)


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 400-byte strings that occur twice in the corpus."""
    found = repeats.repeated_strings(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 13-word windows that an earlier document has."""
    found = passages.repeated_windows(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = articles.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the quarter drawn by it."""
    ranked = importance.ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
