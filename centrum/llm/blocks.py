"""Find strings that many documents share without moving the documents.

Documents are written once as blocks of about a megabyte, in a table bucketed by
block. A search then runs in two rounds. In each, every block sends out sorted 64-bit
keys, cut into ranges; the keys of one range meet in one group, which answers each block
with one byte per key. The answers are joined to the bucketed table, which stays in
place, so only keys and answers are shuffled.

A block sends each of its distinct keys once. A key that a third of all documents
share therefore takes one entry per block, not one per document, and the ranges stay
even.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum import workspace
from centrum.llm.common import stored, whole_text

BLOCK_BYTES = 1 << 20
# Text per range of keys, and so per group that answers requests.
PART_BYTES = 8 << 20
# A table can't have more than 100,000 buckets; beyond this many, ranges grow instead.
MOST_PARTS = 50_000
REQUEST_DDL = "part int, block long, keys binary, extra binary, data binary"
ANSWER_DDL = "part int, block long, flags binary"


@dataclass
class Block:
    """Some documents: their ids (None if null), and their texts one after another.

    ``starts`` are the places of the texts in ``data`` and its end."""

    ids: list[int | None]
    starts: np.ndarray
    data: bytes

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)


@dataclass
class Keys:
    """Sorted keys to ask about, with what goes along: ``extra`` has one number per key,
    ``data`` optionally one string per key, whose sizes are then in ``extra``."""

    keys: np.ndarray
    extra: np.ndarray | None = None
    data: list[bytes] | None = None


def write_blocks(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """The bucketed table of blocks, and a number of key ranges that fits its size."""
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), whole_text(text).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(max(1, -(-total // PART_BYTES)), MOST_PARTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            values = [[number], [ids], [[len(t) for t in texts]], [b"".join(texts)]]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=["block", "ids", "sizes", "data"])

        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                ids.append(key.as_py())
                texts.append(value.as_py())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    folder = workspace.fresh(docs.sparkSession, "blocks")
    name = posixpath.basename(folder).replace("-", "_")
    blocks = rows.mapInArrow(run, "block long, ids array<long>, sizes array<long>, data binary")
    # Spark shuffles a bucketed side all the same if it has fewer buckets than a shuffle has partitions.
    buckets = max(parts, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks.write.option("path", folder).option("compression", "zstd").bucketBy(buckets, "block").saveAsTable(name)
    return docs.sparkSession.table(name), parts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block, list[np.ndarray]]]:
    """Number and content of each block, and the answers it got in each round so far."""
    for batch in batches:
        for row in range(batch.num_rows):
            number, ids, sizes, data, *answers = (c[row].as_py() for c in batch.columns)
            flags = [np.frombuffer(b"".join(a["flags"] for a in sorted(part or [], key=lambda a: a["part"])), np.uint8) for part in answers]
            yield number, Block(ids, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), data), flags


def _ask(parts: int, ask: Callable[..., Keys]):
    """Send out the keys of each block, a row for each range that has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.array([(part << 64) // parts for part in range(1, parts)], dtype=np.uint64)
        for number, block, flags in _blocks(batches):
            sent = ask(block, *flags)
            cuts = [0, *np.searchsorted(sent.keys, borders).tolist(), len(sent.keys)]
            rows = [
                (part, number, sent.keys[a:b].tobytes(), None if sent.extra is None else sent.extra[a:b].tobytes(), None if sent.data is None else b"".join(sent.data[a:b]))
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b
            ]
            if rows:
                kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["part", "block", "keys", "extra", "data"])

    return run


def _answer(judge: Callable[..., list[np.ndarray]]):
    """Answer all requests of one range: ``judge`` gets lists of arrays, one per block."""
    def run(requests: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in requests["keys"].to_pylist()]
        extra = [None if e is None else np.frombuffer(e, np.int64) for e in requests["extra"].to_pylist()]
        flags = judge(keys, extra, requests["data"].to_pylist())
        return pa.table({"part": requests["part"], "block": requests["block"], "flags": pa.array([f.astype(np.uint8).tobytes() for f in flags], pa.binary())})

    return run


def search(
    docs: DataFrame, doc_id: str, text: str,
    first: Callable[[Block], Keys], judge_first: Callable, second: Callable[[Block, np.ndarray], Keys], judge_second: Callable,
    finish: Callable[[Block, np.ndarray, np.ndarray], pa.RecordBatch], schema: str,
) -> DataFrame:
    """Two rounds of keys and answers, then ``finish`` on each block with both answers."""
    table, parts = write_blocks(docs, doc_id, text)

    def round_of(asked: DataFrame, ask: Callable, judge: Callable, name: str) -> DataFrame:
        # A fixed number of partitions: few bytes can be much work, so small ones aren't merged.
        requests = asked.mapInArrow(_ask(parts, ask), REQUEST_DDL).repartition(parts, "part")
        answers = requests.groupBy("part").applyInArrow(_answer(judge), ANSWER_DDL)
        return stored(answers, "answers").groupBy("block").agg(F.collect_list(F.struct("part", "flags")).alias(name))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block, flags in _blocks(batches):
            yield finish(block, *flags)

    # The answers are the small side: they are hashed, and blocks stream past them unsorted.
    known = table.join(round_of(table, first, judge_first, "first").hint("shuffle_hash"), "block", "left")
    known = known.join(round_of(known, second, judge_second, "second").hint("shuffle_hash"), "block", "left")
    return known.mapInArrow(close, schema)
