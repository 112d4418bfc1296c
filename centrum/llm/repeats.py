"""Repeated byte strings, found by prefix-free parsing and suffix order.

A rolling hash picks triggers in the text: the start of a string of ``length`` bytes
belongs to the place in its first half where the hash is least. Starts with one
trigger form a phrase. Because a trigger depends only on bytes of the string itself, two
equal strings have their triggers at the same place, whatever surrounds them.

The parse settles most of a repetitive corpus: phrases are compared by the hash of the
bytes all their strings share (the core) and of all bytes they cover. Where all phrases
with one core are alike, their strings are all repeated or all unique. Only phrases
that share a core but differ, at the borders of copied passages, go into the dictionary.
There, suffixes are sorted and equal neighbours over ``length`` bytes are repeats. Phrases
with the same core meet in one group, so the suffix order of each group is a part of
the order of the whole corpus and no step has to hold more than one group.

A passage that very many documents have after different text gives as many different
phrases with one core. Such a crowded core isn't sorted: each string of its phrases is
compared by a hash of its own, so that the strings spread over all groups and a block sends
those that its documents share only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from centrum.llm.blocks import Block, Keys, search
from centrum.llm.passages import mixed

GRAM = 8
REPEATED, CONTESTED, CROWDED = 1, 2, 4
# A core is crowded if it has more different phrases than this in one block, or in all blocks.
BLOCK_PHRASES, ALL_PHRASES = 8, 1000


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the strings of ``length`` bytes at every start, in byte order.

    Prefix doubling: ranks of strings of twice the size follow from pairs of ranks."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    grams = np.ndarray(len(data) - GRAM + 1, ">u8", data.tobytes(), strides=(1,))
    size, ranks = GRAM, np.unique(grams, return_inverse=True)[1].astype(np.uint64)
    while size < length:
        step = min(size, length - size)
        pairs = (ranks[:len(ranks) - step] << np.uint64(32)) | ranks[step:]
        size += step
        ranks = np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
    return ranks


class Phrases:
    """The phrases of a block: runs ``first..last`` of string starts with one trigger."""

    def __init__(self, block: Block, length: int):
        import xxhash

        reach = length // 2
        codes, n = block.codes, len(block.data)
        inside = np.zeros(n + 1, np.int64)
        long = np.diff(block.starts) >= length
        np.add.at(inside, block.starts[:-1][long], 1)
        np.add.at(inside, block.starts[1:][long] - length + 1, -1)
        starts = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
        padded = np.concatenate([codes, np.zeros(GRAM + 2 * reach, np.uint8)])
        grams = np.ndarray(n + 2 * reach - n % reach, "<u8", padded.tobytes(), strides=(1,))
        # The hash in the upper half, the place in the lower: of equal hashes the first counts.
        rolled = (mixed(grams) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        table = rolled.reshape(-1, reach)
        ahead = np.minimum.accumulate(table, axis=1).ravel()
        behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
        trigger = (np.minimum(behind[starts], ahead[starts + reach - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(trigger) != 0) | (np.diff(starts) != 1)
        at = np.flatnonzero(new)
        self.first, self.last = starts[at], starts[np.append(at[1:], len(starts)) - 1] if len(at) else starts[at]
        digest, data, core = xxhash.xxh3_64_intdigest, block.data, length - reach + 1
        self.cores = np.array([digest(data[t:t + core]) for t in trigger[at].tolist()], np.uint64)
        self.wholes = np.array([digest(data[a:b + length]) for a, b in zip(self.first.tolist(), self.last.tolist())], np.uint64)
        order = np.lexsort((self.wholes, self.cores))
        cores, wholes = self.cores[order], self.wholes[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (np.diff(cores) != 0) | (np.diff(wholes) != 0)
        # ``kind`` numbers the distinct phrases of the block in the order of their keys.
        self.kind = np.empty(len(order), np.int64)
        self.kind[order] = np.cumsum(fresh) - 1
        self.sample = order[fresh]
        self.times = np.bincount(self.kind, minlength=len(self.sample))
        # A core that is crowded in this block is sent once, any other with each of its phrases.
        _, begin, sizes = np.unique(self.cores[self.sample], return_index=True, return_counts=True)
        self.crowded = np.repeat(sizes > BLOCK_PHRASES, sizes)
        self.sent = ~self.crowded
        self.sent[begin] = True


class Contested:
    """What a block asks about the phrases that share a core but differ.

    ``phrases`` are the distinct ones to be sorted, ``crowd`` those with a crowded core, whose
    strings have the hashes ``strings``; ``place`` tells which of them each string start has."""

    def __init__(self, block: Block, phrases: Phrases, flags: np.ndarray, length: int):
        import xxhash

        digest, data = xxhash.xxh3_64_intdigest, block.data
        flags = flags[np.cumsum(phrases.sent) - 1]
        self.repeated = (flags & REPEATED) > 0
        self.phrases, self.crowd = np.flatnonzero(flags & CONTESTED), np.flatnonzero(flags & CROWDED)
        starts = phrases.last[phrases.sample] - phrases.first[phrases.sample] + 1
        first = phrases.first[phrases.sample[self.crowd]].tolist()
        hashes = np.array([digest(data[s:s + length]) for a, n in zip(first, starts[self.crowd].tolist()) for s in range(a, a + n)], np.uint64)
        self.strings, self.place = np.unique(hashes, return_inverse=True)
        self.times = np.bincount(self.place, np.repeat(phrases.times[self.crowd], starts[self.crowd]), minlength=len(self.strings))
        self.keys = np.concatenate([phrases.cores[phrases.sample[self.phrases]], self.strings])
        self.order = np.argsort(self.keys, kind="stable")
        self.starts = starts

    def answers(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One byte for each string start of each phrase, and where those of a phrase begin (-1: none)."""
        sizes = np.concatenate([self.starts[self.phrases], np.ones(len(self.strings), np.int64)])
        at = np.empty(len(sizes), np.int64)
        at[self.order] = np.cumsum(sizes[self.order]) - sizes[self.order]
        begin = np.full(len(self.starts), -1)
        begin[self.phrases] = at[:len(self.phrases)]
        begin[self.crowd] = len(found) + np.cumsum(self.starts[self.crowd]) - self.starts[self.crowd]
        return np.concatenate([found, found[at[len(self.phrases):][self.place]]]), begin


def repeated_strings(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are compared as UTF-8. Matches never cross documents, may lie in one and
    the same, may overlap, and are judged on the input. Returns for each row ``doc_id,
    n_bytes, spans, kept``: ``spans`` are the maximal removed runs as (start, stop), ``kept``
    the remaining bytes. Null texts are empty; texts shorter than ``length`` stay whole. Null
    and repeated ids are allowed and have no influence. ``length`` is at least 16."""
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")

    def first(block: Block) -> Keys:
        phrases = Phrases(block, length)
        sample = phrases.sample[phrases.sent]
        # One key can have several phrases, each with a number for whether it came twice or is crowded.
        marks = np.where(phrases.crowded, 2, phrases.times > 1)[phrases.sent]
        return Keys(phrases.cores[sample], phrases.wholes[sample].view(np.int64), [bytes([m]) for m in marks.tolist()])

    def compare_phrases(keys: list, extra: list, data: list) -> list[np.ndarray]:
        cores, wholes = np.concatenate(keys), np.concatenate(extra)
        marks = np.frombuffer(b"".join(data), np.uint8)
        order = np.lexsort((wholes, cores))
        new_core = np.ones(len(order), bool)
        new_core[1:] = np.diff(cores[order]) != 0
        new = new_core.copy()
        new[1:] |= np.diff(wholes[order]) != 0
        group, kind = np.cumsum(new_core) - 1, np.cumsum(new) - 1
        times = np.bincount(kind, 1 + marks[order])
        kinds = np.bincount(group[new])
        crowded = (kinds > ALL_PHRASES) | (np.bincount(group, marks[order] == 2) > 0)
        flags = np.empty(len(order), np.uint8)
        # Of a phrase that is repeated as a whole, one sample is enough for the others to meet.
        sample = new | (times[kind] == 1)
        settled = np.where(times[kind] > 1, REPEATED, 0) | np.where((kinds[group] > 1) & sample, CONTESTED, 0)
        flags[order] = np.where(crowded[group], CROWDED, settled)
        return np.split(flags, np.cumsum([len(k) for k in keys])[:-1])

    def second(block: Block, flags: np.ndarray) -> Keys:
        phrases = Phrases(block, length)
        asked = Contested(block, phrases, flags, length)
        chosen = phrases.sample[asked.phrases]
        strings = [block.data[a:b + length] for a, b in zip(phrases.first[chosen].tolist(), phrases.last[chosen].tolist())]
        # Single strings go as their hash alone: size 0, or -1 if the block has the string twice.
        sizes = np.concatenate([np.array([len(s) for s in strings], np.int64), -(asked.times > 1).astype(np.int64)])
        strings += [b""] * len(asked.strings)
        return Keys(asked.keys[asked.order], sizes[asked.order], [strings[i] for i in asked.order.tolist()])

    def compare_suffixes(keys: list, extra: list, data: list) -> list[np.ndarray]:
        """One byte for each string start of each phrase: whether another phrase has it."""
        texts = [sizes[sizes > 0] for sizes in extra]
        strings = [whole[b - n:b] for whole, sizes in zip(data, texts) for n, b in zip(sizes.tolist(), np.cumsum(sizes).tolist())]
        distinct = {s: None for s in strings}
        places, at = {}, 0
        for s in distinct:
            places[s] = (at, at + len(s) - length + 1)
            at += len(s)
        ranks = suffix_ranks(np.frombuffer(b"".join(distinct), np.uint8), length)
        real = np.zeros(len(ranks), bool)
        for a, b in places.values():
            real[a:b] = True
        times = np.bincount(ranks[real].astype(np.int64), minlength=int(ranks.max(initial=0)) + 1)
        repeated = (times[ranks.astype(np.int64)] > 1).astype(np.uint8)
        found = iter(repeated[slice(*places[s])] for s in strings)
        hashes, place = np.unique(np.concatenate([k[e <= 0] for k, e in zip(keys, extra)]), return_inverse=True)
        seen = np.bincount(place, 1 - np.concatenate([e[e <= 0] for e in extra]), minlength=len(hashes))
        single = np.split((seen > 1)[place], np.cumsum([np.count_nonzero(e <= 0) for e in extra])[:-1])
        answers = []
        for sizes, own in zip(extra, single):
            starts = np.where(sizes > 0, sizes - length + 1, 1)
            answer = np.empty(starts.sum(), np.uint8)
            is_text = np.repeat(sizes > 0, starts)
            answer[~is_text] = own
            if is_text.any():
                answer[is_text] = np.concatenate([next(found) for _ in range(np.count_nonzero(sizes > 0))])
            answers.append(answer)
        return answers

    def finish(block: Block, flags: np.ndarray, suffixes: np.ndarray) -> pa.RecordBatch:
        phrases = Phrases(block, length)
        asked = Contested(block, phrases, flags, length)
        covered = np.zeros(len(block.data) + 1, np.int64)
        whole = asked.repeated[phrases.kind]
        np.add.at(covered, phrases.first[whole], 1)
        np.add.at(covered, phrases.last[whole] + length, -1)
        suffixes, begin = asked.answers(suffixes)
        for p in np.flatnonzero((begin[phrases.kind] >= 0) & ~whole).tolist():
            a, b, at = phrases.first[p], phrases.last[p], begin[phrases.kind[p]]
            hits = a + np.flatnonzero(suffixes[at:at + b - a + 1])
            np.add.at(covered, hits, 1)
            np.add.at(covered, hits + length, -1)
        gone = np.cumsum(covered)[:-1] > 0
        spans, kept = [], []
        for a, b in zip(block.starts[:-1].tolist(), block.starts[1:].tolist()):
            own = gone[a:b]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8))).tolist()
            spans.append([{"start": s, "stop": e} for s, e in zip(edges[::2], edges[1::2])])
            kept.append(block.codes[a:b][~own].tobytes() if edges else block.data[a:b])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [pa.array(block.ids, pa.int64()), pa.array(np.diff(block.starts)), pa.array(spans, kind), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "spans", "kept"])

    return search(
        docs, doc_id, text, first, compare_phrases, second, compare_suffixes, finish,
        "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
