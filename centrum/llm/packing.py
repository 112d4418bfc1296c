"""Token sequences of one fixed length from documents of any length.

Bounded-space online packing: each task keeps a fixed number of open windows.
A document first fills whole windows; its rest goes to the open window that it
leaves least room in. If it fits in none, its head fills up the fullest window,
which is emitted, and the remainder is placed anew. At the end the leftovers of
the open windows are merged. What is then left over is cut at powers of two, the
lengths that need no padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.common import whole_text

# How byte-level vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# The fast encoder can't split text at blanks as long as a million characters.
LONG_BLANK = re.compile(r"\s{100000}")

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECES_DDL = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Windows:
    """The open windows of one task. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, size: int, limit: int, first_id: int):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.open: list[list] = []
        self.fill: list[int] = []
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self.emit([(doc_id, start, ids[start:start + self.size], len(ids))])
        if whole < len(ids):
            self.place((doc_id, whole, ids[whole:], len(ids)))

    def place(self, piece: tuple) -> None:
        doc_id, start, ids, total = piece
        fits = [i for i, used in enumerate(self.fill) if used + len(ids) <= self.size]
        if fits:
            best = max(fits, key=self.fill.__getitem__)
        elif len(self.open) < self.limit:
            best = len(self.open)
            self.open.append([])
            self.fill.append(0)
        else:
            best = max(range(len(self.fill)), key=self.fill.__getitem__)
        room = self.size - self.fill[best]
        self.open[best].append((doc_id, start, ids[:room], total))
        self.fill[best] += min(room, len(ids))
        if self.fill[best] == self.size:
            self.emit(self.open.pop(best))
            self.fill.pop(best)
        if len(ids) > room:
            self.place((doc_id, start + room, ids[room:], total))

    def close(self) -> None:
        """Merge the leftovers into full windows, then cut the rest at powers of two."""
        pieces = [p for window in self.open for p in window]
        left = sum(self.fill)
        while left:
            size = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            window, room = [], size
            while room:
                doc_id, start, ids, total = pieces.pop(0)
                window.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    pieces.insert(0, (doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            self.emit(window)
            left -= size

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, PIECES)], schema=PIECES)


def byte_pair_encoder(ranks: bytes, rules):
    """A function from text to token ids, for a vocabulary of base64 tokens and ranks.

    ``rules()`` gives the same vocabulary in the ``tokenizers`` format, which is only loaded
    for texts with very long blanks."""
    import tiktoken
    from tokenizers import Tokenizer

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})

    def encode(text: str) -> list[int]:
        if len(text) >= 100_000 and LONG_BLANK.search(text):
            return Tokenizer.from_str(rules()).encode(text, add_special_tokens=False).ids
        return encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)

    return encode


def pack(
    docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text",
    size: int = 1024, open_windows: int = 16, end_id: int = 0,
) -> DataFrame:
    """Pack all documents into sequences of ``size`` tokens; one row per piece.

    Each document is encoded with the vocabulary in ``ranks_path`` (a file of base64
    tokens and ranks that the caller can read, next to the same vocabulary as ``.json``)
    and closed by ``end_id``. Columns:
    ``doc_id``; ``start`` and ``ids``, the piece's place in its document and its ids
    as little-endian unsigned 32-bit numbers; ``doc_tokens`` of the document;
    ``sequence_id`` and ``offset``, where it lies. Null or empty texts are their end
    token alone; a null id stays null. An empty table gives no rows.

    ``size`` is a power of two. Every sequence is full but for at most log2(size)
    shorter ones per task, whose lengths are powers of two."""
    if size & (size - 1) or size < 1 or open_windows < 1:
        raise ValueError("size must be a power of two and open_windows positive")
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as f:
        rules = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(ranks.value, lambda: rules.value)
        windows = Windows(size, open_windows, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                windows.add(key.as_py(), np.array([*encode(value.as_py()), end_id], dtype="<u4"))
                if len(windows.rows) >= 2000:
                    yield windows.take()
        windows.close()
        yield windows.take()

    return docs.select(F.col(doc_id).cast("long"), whole_text(text)).mapInArrow(run, PIECES_DDL)
