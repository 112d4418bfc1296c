"""Near duplicates by SimHash fingerprints and multi-index hashing.

Texts with similar word shingles get 64-bit fingerprints that differ in few bits.
To find all pairs within two bits, the fingerprint is cut into segments, and in each
segment every value within one bit of its own is enumerated while the other
segments stay as they are. Two fingerprints are within two bits of each other exactly
if they meet under such a key. A key has at most 65 fingerprints within one bit, so a
key's matches are bounded however many near copies a text has. The matches of a
key are linked to one of them, after the distance over all bits is verified; copies
of one fingerprint are collapsed before the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.llm.common import spare, stored, whole_text, without
from centrum.llm.components import components

BITS = 64
SEGMENT_BITS = 16
HASH_SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the XXH64 values of all ``shingle``-word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. Fewer words than a
    shingle are hashed as one; no words give 0. A bit is set if more than half of
    the hashes have it."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate([[0], ends[:n - 1] + 1]).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 15):
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at:at + (1 << 15)], ends[at:at + (1 << 15)])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a long that holds the 64 bits) for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)], names=["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long"), whole_text(text)).mapInArrow(run, "doc_id long, fingerprint long")


def _flips() -> Column:
    """One-bit masks of all segments, segment by segment, then the empty mask."""
    masks = [1 << (segment + bit) for segment in range(0, BITS, SEGMENT_BITS) for bit in range(SEGMENT_BITS)]
    return F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in [*masks, 0]))


def links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``max_bits``.

    Every link joins two fingerprints at that distance or less, and any two at that
    distance are connected by links. ``max_bits`` is 0, 1 or 2."""
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    # Each fingerprint becomes 65 rows: spread the few megabytes that they are read from.
    slots = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table = (
        marks.select("fingerprint").repartition(slots).select("fingerprint", F.explode(_flips()).alias("flip"))
        .select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("key"), "flip")
        # The flips of a key's fingerprints are distinct bits: one number holds them all.
        .groupBy("key").agg(F.bit_or("flip").alias("flips"), F.max(F.col("flip") == 0).alias("itself"))
        .filter(F.bit_count("flips") + F.col("itself").cast("int") > 1)
    )
    # Within one bit, only the key itself has matches; within two, all of its ball are matches.
    table = table.filter("itself") if max_bits < 2 else table
    ball = F.transform(F.filter(_flips(), lambda f: (f == 0) & F.col("itself") | (f.bitwiseAND(F.col("flips")) != 0)), lambda f: f.bitwiseXOR(F.col("key")))
    centre = F.when(F.col("itself"), F.col("key")).otherwise(F.array_min("near"))
    found = table.select("key", "itself", ball.alias("near")).select(centre.alias("a"), F.explode("near").alias("b"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return found.filter((F.col("a") != F.col("b")) & (distance <= max_bits)).distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 5, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in
    ``max_bits`` or fewer bits, the row's own included. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows without an id take part in no
    link of their own; a group of such rows alone has a null ``component_id``."""
    marked = stored(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    least = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(links(least, max_bits)).withColumnRenamed("node", "fingerprint")
    classes = least.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(classes.join(ids, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest id.

    Rows without an id stay. All columns are kept as they are."""
    name = spare(docs, "dropped_id")
    classes = near_duplicates(docs, shingle, max_bits, doc_id, text)
    return without(docs, doc_id, stored(classes.filter("doc_id > component_id").select(F.col("doc_id").alias(name)).distinct(), "near-losers"))
