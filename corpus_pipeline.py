"""Prepare a corpus for training: filter, de-duplicate, decontaminate and pack documents.

Each stage takes the documents that the stage before kept and returns a table of the same
columns; the last returns the pieces of the packed token sequences. Between stages the
documents are written as Parquet and read again, so a stage that is repeated starts from
files and not from the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.llm import decontamination, exact, jobs, packing, simhash, toxicity
from centrum.llm.common import stored, without


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scores = toxicity.score_documents(docs, jobs.table(spark, sf_dir, "labels"))
    return without(docs, "doc_id", stored(scores.filter("score >= 0.5").select(F.col("doc_id").alias("toxic_id")), "toxic"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose three-word fingerprints lie within two bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1024 tokens, one row per piece."""
    return packing.pack(docs, jobs.vocabulary_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
