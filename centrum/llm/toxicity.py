"""Toxicity scores: gradient-boosted trees over dense text features, calibrated.

One pass over the texts turns each into a few numbers: how dense insults are, how
close they stand to a second-person word, and how much is in capitals, shouted or
spelt to dodge filters. Two lexicons say what an insult is: a fixed list of common
words, and word stems that labelled texts show to be all but confined to toxic
texts, either at all or once a text has several words with the stem. Trees learn from labelled rows; an isotonic regression on rows that
neither stems nor trees have seen turns their output into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.llm.common import stored, whole_text
from centrum.llm.labels import bounded, fold, training_rows

# Words that insult a person in English, Spanish, French and German.
INSULTS = frozenset("""
arse arsehole ass asshole bastard bitch bonehead bozo brainless bullshit clown coward creep cretin crook
degenerate dimwit dipshit dirtbag disgrace disgusting douche douchebag dumb dumbass dummy dunce fag faggot filth
filthy fool freak fuck fucker fucking garbage halfwit idiot idiotic idiots ignorant imbecile incompetent
jackass jerk liar loser losers lowlife lunatic maggot moron moronic morons motherfucker nitwit nobody parasite
pathetic pervert pig prick psycho rat retard retarded rubbish scum scumbag shit shithead shitty sicko simpleton
slut sleazy snake stupid swine thug trash twat twit ugly vermin vile weasel whore wimp worthless wretch
basura bobo cabron cerdo cobarde estupido estúpido gilipollas idiota imbecil imbécil inutil inútil
mierda patetico patético payaso pendejo perdedor puta puto tonto zorra escoria asqueroso
abruti bouffon connard conne connasse crétin débile imbécile minable merde nul ordure pathétique pute salaud
salope stupide clodo dégoûtant
abschaum arschloch blöd bloed blödmann depp dumm dummkopf dreckig ekelhaft erbärmlich hurensohn idioten
mistkerl müll scheiße schlampe schwein trottel versager wertlos wichser
""".split())

# Words that address the reader in the same languages.
SECOND_PERSON = frozenset("""
you your yours yourself u ur youre you're ya tú tu tus te ti usted ustedes vosotros vous votre vos toi
du dich dir dein deine ihr euch euer sie
""".split())

EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_~`«»„“”’"
# Digits and signs that stand for a letter in disguised words.
DISGUISES = str.maketrans("013457@$!|+", "oieastasilt", "*.-_")
NEAR = 5

STEM_LENGTHS = range(3, 8)
# Different words with one stem that make it a repeated stem of a text.
REPEATED = 2

FEATURES = ["stem_density", "stem_count", "stem_kinds", "repeated_density", "repeated_kinds", "insult_density", "insult_count", "insult_kinds", "near_second_person", "disguised_insults", "mixed_words", "capitals", "exclamations", "punctuation", "log_words"]


@dataclass(frozen=True)
class Stems:
    """Word beginnings that mark toxic texts.

    One word with a stem in ``single`` is enough. Those in ``repeated`` also begin a word
    of clean texts now and then, but seldom several."""

    single: frozenset[str] = frozenset()
    repeated: frozenset[str] = frozenset()


def stems_of(word: str) -> list[str]:
    """The beginnings of a word that may be a stem."""
    return [word[:k] for k in STEM_LENGTHS if len(word) >= k]


def text_features(text: str, stems: Stems) -> list[float]:
    """The ``FEATURES`` of one text; all 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    heads = {stem[:3] for stem in stems.single | stems.repeated}
    insults, mixed, disguised, learnt, kinds = set(), 0, 0, 0, 0
    repeated, repeated_kinds = Counter(), Counter()
    for word, times in Counter(words).items():
        bare = word.strip(EDGES)
        if bare[:3] in heads:
            found = stems_of(bare)
            if not stems.single.isdisjoint(found):
                learnt += times
                kinds += 1
            for stem in stems.repeated.intersection(found):
                repeated[stem] += times
                repeated_kinds[stem] += 1
        if bare in INSULTS:
            insults.add(word)
        elif not bare.isalpha():
            mixed += times
            if bare.translate(DISGUISES) in INSULTS or word.translate(DISGUISES) in INSULTS:
                insults.add(word)
                disguised += times
    places = [i for i, word in enumerate(words) if word in insults] if insults else []
    near = sum(any(w.strip(EDGES) in SECOND_PERSON for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in places)
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    capitals, small = np.count_nonzero(codes - 65 < 26), np.count_nonzero(codes - 97 < 26)
    signs = np.count_nonzero(codes - 33 < 15)
    n = len(words)
    return [
        learnt / n, float(np.log1p(learnt)), float(kinds),
        max(repeated.values(), default=0) / n, float(max(repeated_kinds.values(), default=0)),
        len(places) / n, float(np.log1p(len(places))), float(len(insults)), near / n, disguised / n, mixed / n,
        capitals / max(1, capitals + small), text.count("!") / n, signs / len(codes), float(np.log1p(n)),
    ]


def learn_stems(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = 30_000,
) -> Stems:
    """Word beginnings that occur, or occur in several words, almost only in texts with label 1.

    A stem is taken if at least four of five labelled texts with it have label 1 and
    chance would bring less than one such stem among all candidates (a Chernoff bound on
    the share of label 1). At most about ``max_rows`` labelled rows are read, none of the
    held-out or the calibration fold; that bound is also what makes the labels small
    enough to be broadcast. At most 5,000 stems are taken, the surest first."""
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label")).filter(F.col("label").isNotNull() & (fold("id") > 1))
    known = bounded(known, "id", max_rows)
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return Stems()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [Counter(), Counter()]
        for batch in batches:
            for value, kind in zip(batch.column(0), batch.column(1)):
                words = {w.strip(EDGES) for w in set(value.as_py().lower().split())}
                times = Counter(stem for w in words for stem in stems_of(w))
                seen[kind.as_py()].update((stem, many) for stem, n in times.items() for many in (False, True) if not many or n >= REPEATED)
                if sum(map(len, seen)) > 400_000:
                    yield table(seen)
                    seen = [Counter(), Counter()]
        yield table(seen)

    def table(seen: list[Counter]) -> pa.RecordBatch:
        keys = list(seen[0].keys() | seen[1].keys())
        return pa.RecordBatch.from_arrays(
            [pa.array([s for s, _ in keys], pa.string()), pa.array([m for _, m in keys], pa.bool_()), *(pa.array([c[k] for k in keys], pa.int64()) for c in seen)],
            names=["stem", "many", "clean", "toxic"])

    texts = docs.select(F.col(doc_id).alias("id"), whole_text(text).alias("text")).join(F.broadcast(known), "id")
    found = stored(
        texts.select("text", "label").mapInArrow(count, "stem string, many boolean, clean long, toxic long")
        .groupBy("stem", "many").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("toxic > 1"), "stems")
    base = counts[1] / (counts[0] + counts[1])
    n, share = F.col("clean") + F.col("toxic"), F.col("toxic") / (F.col("clean") + F.col("toxic"))
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    sure = found.withColumn("surprise", n * (share * F.log(share / base) + rest))
    taken = sure.filter((share >= 0.8) & (F.col("surprise") > float(np.log(max(2, found.count())))))
    best = taken.orderBy(F.desc("surprise"), "stem", "many").limit(5000).collect()
    single = frozenset(r["stem"] for r in best if not r["many"])
    return Stems(single, frozenset(r["stem"] for r in best if r["many"]) - single)


def features(docs: DataFrame, stems: Stems, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the ``FEATURES`` of every whole text; a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_features(t.as_py(), stems) for t in batch.column(1)], dtype=float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in values.T)], names=["doc_id", *FEATURES])

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return docs.select(F.col(doc_id).cast("long"), whole_text(text)).mapInArrow(run, schema)


@dataclass
class ToxicityModel:
    """Trees and calibration, or one constant score where there was nothing to learn."""

    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0

    def score(self, rows: DataFrame) -> DataFrame:
        """``doc_id, score`` of rows of ``features``; a score is a probability."""
        if self.trees is None:
            return rows.select("doc_id", F.lit(self.constant).alias("score"))
        scored = self.calibration.transform(_raw_scores(self.trees, rows))
        return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(_vectors(rows)).withColumn("raw", vector_to_array("probability")[1])


def fit(rows: DataFrame, labels: DataFrame, label: str = "toxic", trees: int = 20, depth: int = 3, max_rows: int = 200_000) -> ToxicityModel:
    """Learn from the labelled rows of ``features`` outside the held-out fold.

    The trees see all other folds but one, on which the calibration is fitted. At most
    about ``max_rows`` labelled rows are used. Where one of the labels is missing, every
    text gets the share of label 1 as its score (0 without any labels)."""
    known = stored(training_rows(rows, labels, label, max_rows), "toxicity-training")
    counts = {(r["calibrate"], r["label"]): r["count"] for r in known.groupBy((F.col("fold") == 1).alias("calibrate"), "label").count().collect()}
    if len(counts) < 4:
        ones = sum(n for (_, y), n in counts.items() if y == 1)
        return ToxicityModel(None, None, ones / max(1, sum(counts.values())))
    learner = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7)
    model = learner.fit(_vectors(known.filter("fold != 1")))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated")
    return ToxicityModel(model, calibration.fit(_raw_scores(model, known.filter("fold = 1")).select("raw", "label")))


def score_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, learnt from ``labels`` (doc_id, label).

    An empty table gives no rows. Null and empty texts are scored like any other."""
    stems = learn_stems(docs, labels, doc_id, text, label)
    rows = stored(features(docs, stems, doc_id, text), "toxicity-features")
    return fit(rows, labels, label).score(rows)
