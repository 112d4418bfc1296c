"""Quality scores from a generalised additive model with pairwise interactions.

The score of a text is a sum of table entries: one table per feature, and one per
chosen pair of features, each indexed by the bins that the feature values fall in.
The tables are learnt by cyclic boosting: in every round each feature in turn
gets one shallow tree on what the others leave unexplained. Because the result is a set of
lookup tables, each feature's part in a score can be read off, and scoring is a few
vectorised additions per text.

Learning takes a bounded number of labelled rows to the driver; features are computed
and all texts are scored in the tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.common import stored, whole_text
from centrum.llm.labels import training_rows

FEATURES = [
    "log_words", "word_length", "long_words", "distinct_words", "top_word", "repeated_neighbours", "repeated_lines",
    "capitals", "punctuation", "symbols", "digits", "mixed_words", "words_per_line", "sentence_ends", "other_letters",
]
BINS = 32


def text_features(text: str) -> list[float]:
    """The ``FEATURES`` of one text; all 0 for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts, n = Counter(words), len(words)
    lines = [line for line in text.split("\n") if line.strip()]
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    kinds = np.bincount(codes, minlength=256)
    capitals, small = kinds[65:91].sum(), kinds[97:123].sum()
    ends = kinds[33] + kinds[46] + kinds[63]
    symbols = kinds[[35, 36, 37, 38, 42, 43, 47, 60, 61, 62, 64, 92, 94, 95, 96, 123, 124, 125, 126]].sum()
    return [float(v) for v in (
        np.log1p(n), len(text) / n, sum(c for w, c in counts.items() if len(w) > 12) / n, len(counts) / n,
        max(counts.values()) / n, sum(a == b for a, b in zip(words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
        capitals / max(1, capitals + small), kinds[33:48].sum() / len(codes), symbols / len(codes), kinds[48:58].sum() / len(codes),
        sum(c for w, c in counts.items() if not w.strip(".,;:!?").isalpha()) / n, np.log1p(n / len(lines)), ends / n, kinds[128:].sum() / len(codes),
    )]


def features(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the ``FEATURES`` of every whole text; a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_features(t.as_py()) for t in batch.column(1)], dtype=float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in values.T)], names=["doc_id", *FEATURES])

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return docs.select(F.col(doc_id).cast("long"), whole_text(text)).mapInArrow(run, schema)


@dataclass
class AdditiveModel:
    """Lookup tables in log-odds. ``edges[f]`` are the inner borders of feature f's bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, f], side="right") for f, e in enumerate(self.edges)])

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.base)
        for f, table in enumerate(self.tables):
            total += table[bins[f]]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return total

    def probability(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(self.bins(values)), -30, 30)))


def _cut(gradient: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins into two parts."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    left, right = w[:-1] >= least, w[-1] - w[:-1] >= least
    gain = np.where(left & right, g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1), 0)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, least: float, leaves: int = 3) -> np.ndarray:
    """A step for each bin: the bins are cut into at most ``leaves`` runs."""
    runs = [(0, len(gradient))]
    while len(runs) < leaves:
        gain, at, k = max((*_cut(gradient[a:b], weight[a:b], least), k) for k, (a, b) in enumerate(runs))
        if gain <= 1e-9:
            break
        a, b = runs.pop(k)
        runs += [(a, a + at), (a + at, b)]
    step = np.zeros(len(gradient))
    for a, b in runs:
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return step


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, np.ndarray]:
    """The same for a grid of two features: a cut along one, then one of each half along the other."""
    best = (0.0, np.zeros_like(gradient))
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        for at in range(4, len(g), 4):
            gain, step = 0.0, np.zeros_like(g)
            for half in (slice(0, at), slice(at, None)):
                rows, mass = g[half].sum(axis=0), w[half].sum(axis=0)
                step[half] = _tree(rows, mass, least, leaves=2)
                gain += float((step[half][0] * rows).sum())
            if gain > best[0]:
                best = (gain, step.T if turned else step)
    return best


def learn(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 4, pair_rounds: int = 40, rate: float = 0.15) -> AdditiveModel:
    """Fit the tables to rows of feature values and 0/1 labels."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(column) else np.zeros(0) for column in values.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(labels)) < 2:
        return model
    bins, total, least = model.bins(values), np.full(len(labels), model.base), max(2.0, 2e-5 * len(labels))

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    def grid(a: int, b: int, g: np.ndarray, w: np.ndarray) -> list[np.ndarray]:
        shape = len(edges[a]) + 1, len(edges[b]) + 1
        cell = bins[a] * shape[1] + bins[b]
        return [np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (g, w)]

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            g, w = slopes()
            step = rate * _tree(np.bincount(bins[f], g, len(table)), np.bincount(bins[f], w, len(table)), least * 0.1)
            table += step
            total += step[bins[f]]
    g, w = slopes()
    gains = {(a, b): _pair_tree(*grid(a, b, g, w), least * 0.1)[0] for a, b in combinations(range(len(edges)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pairs = {(a, b): np.zeros((len(edges[a]) + 1, len(edges[b]) + 1)) for a, b in chosen}
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * _pair_tree(*grid(a, b, *slopes()), least * 0.1)[1]
            table += step
            total += step[bins[a], bins[b]]
    return model


def fit(rows: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 50_000) -> AdditiveModel:
    """Learn from at most about ``max_rows`` labelled rows outside the held-out fold.

    Without labels, or with one kind only, every text gets nearly the same score."""
    known = training_rows(rows, labels, label, max_rows).select("label", *FEATURES).toPandas()
    return learn(known[FEATURES].to_numpy(float), known["label"].to_numpy(float))


def score(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` of rows of ``features``; a score is the probability of label 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(values))], names=["doc_id", "score"])

    return rows.select("doc_id", *FEATURES).mapInArrow(run, "doc_id long, score double")


def score_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, learnt from ``labels`` (doc_id, label).

    An empty table gives no rows. Null and empty texts are scored like any other."""
    rows = stored(features(docs, doc_id, text), "quality-features")
    return score(rows, fit(rows, labels, label))
