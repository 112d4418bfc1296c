"""Benchmark passages in documents, found by latent semantic retrieval.

1. A randomised singular value decomposition of the benchmark's passages gives a latent
   space. Its matrix products run on the table's partitions. Only directions without weight
   are left out, so closeness in that space loses no passage.
2. A window of about twice a passage's length moves over every document. Its closeness to
   the passage is the number of the passage's words in it. It depends neither on how many
   documents have these words nor on what else stands in the window.
3. Windows that hold enough words for the next step are candidates.
4. A candidate counts if the longest common subsequence of words covers the passage,
   or covers half of it and the passage's answer, its last sentence, is there too. Half a
   passage doesn't count if it is only words that are common throughout the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.blocks import BLOCK_BYTES, Block
from centrum.llm.common import spare, stored, whole_text, without
from centrum.llm.passages import Words

# Windows start at every so many words.
STRIDE = 8
# Passages that are compared with a block of documents at a time.
GROUP = 128
PASSAGE_WORDS = 64
LEAST_WORDS = 5
# Passages that one latent space holds; more are searched in further rounds.
SPACE_PASSAGES = 500

# ASCII letters, digits and all other languages' letters form words; case is ignored.
BETWEEN = np.array([not (chr(c).isalnum() or c >= 128) for c in range(256)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Words]]:
    """Ids and words of about a megabyte of texts at a time."""
    def block() -> tuple[list, Words]:
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        return ids, Words(Block(ids, starts, b"".join(texts)), BETWEEN)

    ids, texts, size = [], [], 0
    for batch in batches:
        for key, value in zip(batch.column(0), batch.column(1)):
            ids.append(key.as_py())
            texts.append(value.as_py().lower().encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield block()
                ids, texts, size = [], [], 0
    if ids:
        yield block()


@dataclass
class Passage:
    """An item of the benchmark or a part of it, with the item's answer, both as word hashes."""

    item_id: int | None
    words: np.ndarray
    answer: np.ndarray
    partial: bool


def _hashes(text: str) -> np.ndarray:
    data = text.lower().encode("utf-8", "surrogatepass")
    return Words(Block([None], np.array([0, len(data)]), data), BETWEEN).hashes


def read_passages(items: list[tuple[int | None, str]]) -> list[Passage]:
    """Cut items into passages of at most ``PASSAGE_WORDS`` words of even length.

    Each has the answer of the whole item, of a longer last sentence its last ``PASSAGE_WORDS`` words.
    Passages of fewer than ``LEAST_WORDS`` words are left out: clean texts have such runs."""
    found = []
    for item_id, text in items:
        words = _hashes(text)
        sentences = map(_hashes, reversed(re.split(r"(?<=[.!?])\s+", text.strip())))
        answer = next((s for s in sentences if len(s)), words)[-PASSAGE_WORDS:]
        for part in np.array_split(words, -(-len(words) // PASSAGE_WORDS) or 1):
            if len(part) >= LEAST_WORDS:
                found.append(Passage(item_id, part, answer, len(part) < len(words)))
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of ids and texts, a batch for each text."""
    for batch in batches:
        for key, text in zip(*batch.columns):
            found = read_passages([(key.as_py(), text.as_py())])
            columns = [
                pa.array([p.item_id for p in found], pa.int64()), pa.array([p.words.tobytes() for p in found], pa.binary()),
                pa.array([p.answer.tobytes() for p in found], pa.binary()), pa.array([p.partial for p in found], pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["item_id", "words", "answer", "partial"])


def rarity(passages: list[Passage]) -> list[np.ndarray]:
    """A weight for each word of each passage, by the number of passages that have the word."""
    words, times = np.unique(np.concatenate([np.unique(p.words) for p in passages]), return_counts=True)
    # A high power, so that the many words of middling frequency don't outweigh the rare ones.
    weights = np.log((1 + len(passages)) / times) ** 4
    return [weights[np.searchsorted(words, p.words)] for p in passages]


def latent_space(spark, passages: list[Passage], rounds: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The sorted word hashes, and how close each of them is to each passage.

    Randomised SVD of the matrix of word counts, by products with its row blocks. The
    closeness is the product of a word and a passage that are both projected into the space."""
    vocabulary = np.unique(np.concatenate([p.words for p in passages]))
    matrix = np.zeros((len(passages), len(vocabulary)), np.float32)
    for row, p in zip(matrix, passages):
        np.add.at(row, np.searchsorted(vocabulary, p.words), 1)
    slots = min(8, len(passages))
    rows = spark.createDataFrame([(part.tobytes(),) for part in np.array_split(matrix, slots)], "rows binary").repartition(slots)

    def multiply(basis: np.ndarray) -> np.ndarray:
        """The matrix, transposed, times itself times ``basis``: one partial sum per block."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.column(0):
                    part = np.frombuffer(block.as_py(), np.float32).reshape(-1, len(basis))
                    yield pa.RecordBatch.from_arrays([pa.array([(part.T @ (part @ basis)).astype(np.float32).tobytes()])], names=["product"])

        return sum(np.frombuffer(r["product"], np.float32).reshape(basis.shape) for r in rows.mapInArrow(run, "product binary").toLocalIterator())

    size = min(len(passages), len(vocabulary))
    basis = np.random.default_rng(7).standard_normal((len(vocabulary), size)).astype(np.float32)
    for _ in range(rounds):
        basis = np.linalg.qr(multiply(basis))[0]
    values, turn = np.linalg.eigh(basis.T @ multiply(basis))
    # Passages that repeat each other leave directions without weight.
    projection = basis @ turn[:, values > 1e-6 * values[-1]]
    return vocabulary, projection @ (matrix @ projection).T


@lru_cache(4 * SPACE_PASSAGES)
def _places(passage: bytes, kind: np.dtype) -> dict[int, int]:
    """For each word of a passage, a number with the bits of its places set."""
    places: dict[int, int] = {}
    for i, word in enumerate(np.frombuffer(passage, kind).tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_words(passage: np.ndarray, region: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places = _places(passage.tobytes(), passage.dtype)
    full = (1 << len(passage)) - 1
    rows = full
    for word in region:
        if word in places:
            match = rows & places[word]
            rows = (rows + match | rows - match) & full
    return len(passage) - rows.bit_count()


def contaminated(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
    cosine: float = 0.2, verbatim: float = 0.8, paraphrase: float = 0.5,
) -> DataFrame:
    """``doc_id, item_id, cosine, common``: a row for each document and benchmark item in it.

    ``common`` is the share of the passage's words that a stretch of the document, up to twice
    as long, has in the same order. It is at least ``verbatim``, or at least ``paraphrase``
    where the answer is there as well and ``cosine`` reaches its limit. ``cosine`` is that of the
    passage and the part of it found there, with words weighted by their rarity in the benchmark.
    Case, punctuation and spacing don't matter. Null and empty texts match nothing; a null id
    stays null. An empty corpus or benchmark gives no rows."""
    texts = docs.select(F.col(doc_id).cast("long"), whole_text(text))
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), whole_text(item_text).alias("text"))
    found = []
    rows = items.mapInArrow(_cut, "item_id long, words binary, answer binary, partial boolean").toLocalIterator()
    while chosen := list(islice(rows, SPACE_PASSAGES)):
        passages = [Passage(r[0], np.frombuffer(r[1], np.uint64), np.frombuffer(r[2], np.uint64), r[3]) for r in chosen]
        found.append(_search(texts, passages, *latent_space(docs.sparkSession, passages), cosine, verbatim, paraphrase))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, cosine double, common double")
    pairs = reduce(DataFrame.unionByName, found)
    return pairs.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("common").alias("common"))


class Windows:
    """Where words of the vocabulary enter and leave windows that move over a block."""

    def __init__(self, words: Words, vocabulary: np.ndarray):
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        places = np.flatnonzero(vocabulary[at] == words.hashes)
        steps = -(-words.counts // STRIDE)
        # Windows begin at steps, which are numbered through the block.
        self.first = np.concatenate([[0], np.cumsum(steps)])
        self.begin = words.first[np.repeat(np.arange(len(steps)), steps)] + STRIDE * (np.arange(self.first[-1]) - np.repeat(self.first[:-1], steps))
        self.term, doc = at[places], words.doc[places]
        self.start = self.first[doc]
        self.step = self.start + words.place[places] // STRIDE
        # Steps to the same word before and after it in the document.
        order = np.argsort(doc * len(vocabulary) + self.term, kind="stable")
        gap = np.diff(self.step[order])
        gap[(np.diff(self.term[order]) != 0) | (np.diff(doc[order]) != 0)] = np.iinfo(np.int64).max
        self.before, self.after = np.full((2, len(order)), np.iinfo(np.int64).max)
        self.before[order[1:]], self.after[order[:-1]] = gap, gap

    def closeness(self, size: int, near: np.ndarray) -> np.ndarray:
        """For windows of ``size`` steps, the sums of ``near`` over their distinct words.

        They are at most the words of a passage. Larger sums on the way wrap around and back."""
        change = np.zeros((self.first[-1] + 1, near.shape[1]), np.int8)
        enter, leave = np.flatnonzero(self.before >= size), np.flatnonzero(self.after >= size)
        for chosen, to, sign in (enter, np.maximum(self.step[enter] - size + 1, self.start[enter]), 1), (leave, self.step[leave] + 1, -1):
            if len(chosen):
                fresh = np.flatnonzero(np.diff(to, prepend=-1))
                # Words that enter or leave at one step are distinct, so no sum overflows into the next byte.
                change[to[fresh]] += sign * np.add.reduceat(near.view(np.uint64).take(self.term[chosen], axis=0), fresh, axis=0).view(np.int8)
        return np.cumsum(change[:-1], axis=0, dtype=np.int8)


def _steps(size: int) -> int:
    """Steps of a window that holds any stretch of twice ``size`` words."""
    return -(-2 * size // STRIDE) + 1


def _search(texts: DataFrame, passages: list[Passage], vocabulary: np.ndarray, near: np.ndarray, cosine: float, verbatim: float, paraphrase: float) -> DataFrame:
    # Passages of about one length share their windows, which are as long as the longest needs.
    groups: dict[int, list[int]] = {}
    for number, p in enumerate(passages):
        groups.setdefault(-(-len(p.words) // STRIDE) * 2 + 1, []).append(number)
    parts = [(size, g[a:a + GROUP]) for size, g in groups.items() for a in range(0, len(g), GROUP)]
    # Closeness is a number of words, so rounding it takes away the error of the decomposition.
    # Plain arrays, so that executors can read them without this package.
    fields = list(zip([(p.item_id, p.words, p.answer, p.partial) for p in passages], rarity(passages))), vocabulary, [(size, g, np.pad(np.rint(near[:, g]).astype(np.int8), ((0, 0), (0, -len(g) % 8))).copy("C")) for size, g in parts]
    shared = texts.sparkSession.sparkContext.broadcast(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, vocabulary, parts = [(Passage(*p), weights) for p, weights in shared.value[0]], *shared.value[1:]
        for ids, words in _blocks(batches):
            windows = Windows(words, vocabulary)
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for size, numbers, near in parts:
                # Fewer words than this can't pass the comparison.
                least = np.ceil([min(verbatim, paraphrase) * len(passages[p][0].words) - 1e-9 for p in numbers]).astype(np.int8)
                for w, p in zip(*(i.tolist() for i in np.nonzero(windows.closeness(size, near)[:, :len(numbers)] >= least))):
                    begin = int(windows.begin[w])
                    _verify(words, begin, begin + _steps(len(passages[numbers[p]][0].words)) * STRIDE, numbers[p], *passages[numbers[p]], cosine, verbatim, paraphrase, best)
            rows = [(ids[d], passages[p][0].item_id, *scores) for (d, p), scores in best.items()]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)], names=["doc_id", "item_id", "cosine", "common"])

    return texts.mapInArrow(run, "doc_id long, item_id long, cosine double, common double")


def _verify(
    words: Words, begin: int, end: int, number: int, passage: Passage, weights: np.ndarray,
    cosine: float, verbatim: float, paraphrase: float, best: dict,
) -> None:
    """Compare a passage with the words of a window; keep the pair if it is there."""
    doc, size = int(words.doc[begin]), len(passage.words)
    before = best.get((doc, number), (0.0, 0.0))
    if before[1] == 1:
        return
    region = words.hashes[begin:min(int(words.first[doc + 1]), end)].tolist()
    common = common_words(passage.words, region) / size
    if common < min(verbatim, paraphrase):
        return
    there = set(region)
    close = float(np.sqrt(weights[[word in there for word in passage.words.tolist()]].sum() / weights.sum()))
    if common < verbatim:
        if close < cosine:
            return
        # The answer of a longer item may be far from this part of it.
        text = words.hashes[words.first[doc]:words.first[doc + 1]].tolist() if passage.partial else region
        step = len(passage.answer) if passage.partial else len(text)
        if all(common_words(passage.answer, text[a:a + 3 * step]) < verbatim * len(passage.answer) for a in range(0, len(text), step)):
            return
    best[doc, number] = (max(before[0], close), max(before[1], common))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns are kept.

    Rows without an id stay."""
    name = spare(docs, "dropped_id")
    found = contaminated(docs, benchmark, doc_id, text).select(F.col("doc_id").alias(name)).distinct()
    return without(docs, doc_id, stored(found, "contaminated"))
