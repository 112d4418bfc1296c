"""Draw the documents that look most like a target collection.

Every run of one or two consecutive words is a feature, hashed to a bucket. A bucket's
gain is the log ratio of its share in the target texts and in the documents, and a
document's weight is the mean gain of its features. Noise from each document's own hash
turns the ranking by weight into a weighted sample without replacement, the same in
every run.

Both passes over the texts work on whole Arrow columns: words are split and
dictionary-encoded at once, runs of words are pairs of shifted dictionary indices, and only
distinct pairs are hashed. Between the passes, one count per bucket is all that leaves a task.

Defined cases: a null or empty text has no features and weight 0; it can't be drawn where a
least number of words is asked for. Equal scores go to the smaller ``doc_id``. Repeated
rows are ranked row by row. A null ``doc_id`` takes part with the hash of an empty id.
Without target texts the gains only tell rare from frequent features. Other columns are
ignored, whatever their names.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.common import stored
from centrum.llm.words import slices, split_words
from centrum.operators.ordering import with_position

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 10_000


def hashed_runs(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(hashes, rows)`` of all runs of 1, 2, ... ``longest`` words, one length at a time.

    The hash is the CRC-32 of the words joined by one space. A run's hash continues that of
    the run without its last word, so every distinct pair of the two is hashed once."""
    words, rows = split_words(texts)
    encoded = words.dictionary_encode()
    following = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # The empty run before every word; words of longer runs come after a space.
    runs, hashes, vocabulary = np.zeros(len(words), np.int64), [0], [w.encode() for w in encoded.dictionary.to_pylist()]
    for length in range(1, longest + 1):
        last = following[length - 1:]
        whole = rows[length - 1:] == rows[:len(last)]
        pairs = pa.array(runs[:len(last)] * len(vocabulary) + last).dictionary_encode()
        before, word = np.divmod(pairs.dictionary.to_numpy(), max(1, len(vocabulary)))
        hashes = [zlib.crc32(vocabulary[w], hashes[b]) for b, w in zip(before.tolist(), word.tolist())]
        runs = pairs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        yield np.array(hashes, np.int64)[runs[whole]], rows[:len(last)][whole]
        if length == 1:
            vocabulary = [b" " + w for w in vocabulary]


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = 2) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                for hashes, _ in hashed_runs(part, longest):
                    found += np.bincount(hashes % buckets, minlength=buckets)
        hit = np.nonzero(found)[0]
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(found[hit])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    per_task = texts.select(text).mapInArrow(count, "bucket long, n long")
    for r in per_task.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed shares in thousandths, rounded down."""
    size, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (in_corpus + size) / ((s + 1.0) * (in_target + size))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], dtype=np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text", longest: int = 2) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; the weight is the mean
    gain of its features, rounded down."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            totals, features, words = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
            for start, part in slices(batch.column(1)):
                for hashes, rows in hashed_runs(part, longest):
                    # Rows ascend, so a row's features are one stretch of the running total.
                    running = np.concatenate([[0], np.cumsum(gains[hashes % len(gains)])])
                    border = np.searchsorted(rows, np.arange(len(part) + 1))
                    at = slice(start, start + len(part))
                    totals[at] += running[border[1:]] - running[border[:-1]]
                    features[at] += np.diff(border)
                    words[at] = np.maximum(words[at], np.diff(border))
            weights = totals // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(features), pa.array(weights)],
                names=["doc_id", "n_words", "n_features", "weight"])

    ids_and_texts = docs.select(F.col(doc_id).cast("long"), F.col(text))
    return ids_and_texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: F.Column, seed: int) -> F.Column:
    """Gumbel noise in thousandths, rounded down, from the hash of seed and id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def ranked_documents(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
    doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """Every document with ``n_words, n_features, weight, score`` and, if drawn, its ``rank``.

    Of the documents with at least ``min_words`` words, the given percentage with the
    highest scores is drawn."""
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    scored = stored(
        document_weights(docs, gains, doc_id, text)
        .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
        .withColumn("short", F.col("n_words") < min_words)
        .withColumn("behind", -F.col("score")), "importance")
    drawn = percent * scored.filter(~F.col("short")).count() // 100
    placed = with_position(scored, [], ["short", "behind", "doc_id"], "place")
    return placed.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("short", "behind", "place")


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", **settings) -> DataFrame:
    """The drawn documents with all their columns."""
    ranked = ranked_documents(docs, target, doc_id=doc_id, **settings)
    drawn = ranked.filter(F.col("rank").isNotNull()).select(F.col("doc_id").alias("_drawn_id"))
    return docs.join(drawn, F.col(doc_id).cast("long").eqNullSafe(F.col("_drawn_id")), "left_semi")
