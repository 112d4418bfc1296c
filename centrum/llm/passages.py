"""Word windows that an earlier document has too, found by difference-cover anchors.

Hashing every window of a corpus for a global lookup would shuffle more bytes than the
text has. So the first round hashes only short runs of words, and only at places
whose number modulo 7 is 0, 1 or 3. Any two numbers can be moved by one same
step of 0 to 6 onto such places, so two equal windows of 13 words share an anchor of
7 words at the same place inside them. The second round extends the anchors that
occurred more than once: it hashes whole windows, but only those around such anchors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from centrum.llm.blocks import Block, Keys, search

# A difference cover: the differences of its members modulo the period are all residues.
PERIOD = 7
COVER = (0, 1, 3)
NO_ID = np.iinfo(np.int64).max

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Words:
    """The words of a block: a hash of each, its document, and where documents begin.

    ``between`` tells for each byte whether it separates words."""

    def __init__(self, block: Block, between: np.ndarray = WHITE):
        white = between[block.codes]
        begin, end = ~white, ~white
        begin[1:] &= white[:-1]
        end[:-1] &= white[1:]
        edges = block.starts[1:-1]
        inner = edges[(edges > 0) & (edges < len(white))]
        begin[inner] = ~white[inner]
        end[inner - 1] = ~white[inner - 1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        self.first = np.searchsorted(starts, block.starts)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(block.ids)), self.counts)
        self.place = np.arange(len(starts)) - self.first[self.doc]
        self.hashes = self._hash(block.codes, starts, ends)
        self.ids = np.array([NO_ID if i is None else i for i in block.ids], np.int64)

    @staticmethod
    def _hash(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomial hashes of all words from one running sum over the block."""
        letters = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

        def powers(base: int) -> np.ndarray:
            factors = np.full(len(codes) + 1, base, np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)

        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[codes] * powers(BASE)[:-1], dtype=np.uint64)])
        return mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64))[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and which of them lie in one document."""
        n = max(0, len(self.hashes) - size + 1)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * np.uint64(BASE) + self.hashes[k:k + n]
        return mixed(total), self.place[:n] + size <= self.counts[self.doc[:n]]


def repeated_windows(
    docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Remove every word in a window that also starts in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, kept`` for each row, ``kept`` being the words
    that stay, as UTF-8 bytes joined by single spaces. Words are split at ASCII white space and
    compared unchanged; windows are judged on the input, not on what is left. Null and
    empty texts have no words. A null id counts as larger than all others; rows with equal
    ids don't remove each other's words. ``window`` is at least 7."""
    anchor = window - PERIOD + 1
    if anchor < 1:
        raise ValueError("a window has at least as many words as the period of the cover")

    def anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor places, and their distinct keys with the place of each in them and counts."""
        hashes, inside = words.windows(anchor)
        n = len(hashes)
        places = np.flatnonzero(inside & np.isin(words.place[:n] % PERIOD, COVER) & (words.counts[words.doc[:n]] >= window))
        return places, *np.unique(hashes[places], return_inverse=True, return_counts=True)

    def first(block: Block) -> Keys:
        return Keys(anchors(Words(block))[1])

    def in_two_blocks(keys: list, extra: list, data: list) -> list[np.ndarray]:
        distinct, times = np.unique(np.concatenate(keys), return_counts=True)
        return [times[np.searchsorted(distinct, k)] > 1 for k in keys]

    def candidates(words: Words, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Window places, their distinct keys, places in them, and each key's least id here."""
        places, _, inverse, times = anchors(words)
        shared = places[(flags.astype(bool) | (times > 1))[inverse]]
        hashes, inside = words.windows(window)
        chosen = np.zeros(len(words.hashes) + 1, bool)
        for back in range(PERIOD):
            chosen[np.maximum(shared - back, 0)] = True
        at = np.flatnonzero(chosen[:len(hashes)] & inside)
        keys, inverse = np.unique(hashes[at], return_inverse=True)
        least = np.full(len(keys), NO_ID)
        np.minimum.at(least, inverse, words.ids[words.doc[at]])
        return at, keys, inverse, least

    def second(block: Block, flags: np.ndarray) -> Keys:
        _, keys, _, least = candidates(Words(block), flags)
        return Keys(keys, least)

    def earlier_elsewhere(keys: list, extra: list, data: list) -> list[np.ndarray]:
        distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        least = np.full(len(distinct), NO_ID)
        np.minimum.at(least, inverse, np.concatenate(extra))
        return [least[np.searchsorted(distinct, k)] < e for k, e in zip(keys, extra)]

    def finish(block: Block, flags: np.ndarray, earlier: np.ndarray) -> pa.RecordBatch:
        words = Words(block)
        at, _, inverse, least = candidates(words, flags)
        removed = at[earlier.astype(bool)[inverse] | (least[inverse] < words.ids[words.doc[at]])]
        gone = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(gone, removed, 1)
        np.add.at(gone, removed + window, -1)
        keep = np.cumsum(gone)[:-1] == 0
        kept = []
        for i in range(len(block.ids)):
            own = block.data[block.starts[i]:block.starts[i + 1]].split()
            stay = keep[words.first[i]:words.first[i + 1]]
            kept.append(b" ".join(own if stay.all() else [w for w, k in zip(own, stay) if k]))
        left = np.bincount(words.doc[keep], minlength=len(block.ids))
        return pa.RecordBatch.from_arrays(
            [pa.array(block.ids, pa.int64()), pa.array(words.counts), pa.array(words.counts - left), pa.array(kept, pa.binary())],
            names=["doc_id", "n_words", "n_removed", "kept"])

    return search(docs, doc_id, text, first, in_two_blocks, second, earlier_elsewhere, finish, "doc_id long, n_words long, n_removed long, kept binary")
