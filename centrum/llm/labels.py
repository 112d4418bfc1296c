"""Which rows a classifier may learn from, shared by the scoring operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: str | Column) -> Column:
    """A fixed fold from 0 to 4 for each id; fold 0 is held out from learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % FOLDS


def bounded(rows: DataFrame, doc_id: str, max_rows: int) -> DataFrame:
    """All of ``rows``, or about ``max_rows`` of them by a hash of the id, the same at each run."""
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows if share == 1 else rows.filter(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < int(share * 1_000_000))


def training_rows(features: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Labelled rows outside the held-out fold: the features, ``fold`` and ``label``.

    At most about ``max_rows`` rows. Null labels and null ids are left out."""
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).filter("label is not null")
    return bounded(features.withColumn("fold", fold("doc_id")).filter("fold != 0").join(known, "doc_id"), "doc_id", max_rows)
