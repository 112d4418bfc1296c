"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

Each level looks only at rows that the level before could not tell apart. Whole
texts are hashed only where length and prefix already agree with another row.
Levels pass their survivors on as a bounded set of hash buckets, so texts are
never shuffled and a group of copies never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.llm.common import ascii_lower, join_groups, spare, split_by_keys, stored, whole_text, without

PREFIX_CHARS = 256


def normalised(text: str | Column) -> Column:
    """What is compared: the whole text with A-Z in lower case; null is empty."""
    return ascii_lower(whole_text(text))


def _shared(rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Rows whose key, taken as a whole, may occur in another row as well."""
    repeated = rows.select(*(k.alias(n) for n, k in keys.items())).groupBy(*keys).count().filter("count > 1").select(*keys)
    return split_by_keys(rows, list(keys.values()), repeated)[0]


def _survivors(docs: DataFrame, text: str) -> DataFrame:
    """Rows that share length and prefix with another row."""
    length = F.octet_length(whole_text(text)).cast("long")
    prefix = F.xxhash64(ascii_lower(F.substring(whole_text(text), 1, PREFIX_CHARS)))
    return _shared(_shared(docs, {"n": length}), {"n": length, "prefix": prefix})


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of two or more rows with equal text: ``digest, keep_id, group_size``.

    ``digest`` is the SHA-256 of the normalised text and ``keep_id`` the largest
    id of the group. Rows without an id count in ``group_size``; ``keep_id`` is
    null if no row has one. An empty table, or one without copies, gives no
    group. Null and empty texts are equal to each other."""
    return (
        _survivors(docs, text)
        .select(F.col(doc_id).alias("id"), F.sha2(normalised(text), 256).alias("digest"))
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
    )


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: that of the largest id.

    Rows without an id always stay, and rows that repeat both id and text stay
    together. All columns are kept as they are."""
    digest = spare(docs, "digest")
    groups = stored(duplicate_groups(docs, doc_id, text), "exact-groups")
    copies = _survivors(docs, text).select(F.col(doc_id).alias("id"), F.sha2(normalised(text), 256).alias(digest))
    losers = join_groups(copies, groups.withColumnRenamed("digest", digest), digest, "group_size", docs.count()).filter("id < keep_id").select("id")
    return without(docs, doc_id, stored(losers.distinct(), "exact-losers"))
