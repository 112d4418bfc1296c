"""Scores on held-out rows, benchmark leaks, and the pipeline as a whole."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
import pytest

from centrum.llm import decontamination, jobs, quality, toxicity
from centrum.llm.labels import fold
from tests.llm.corpus import documents, empty, texts, words


def judged(rng: random.Random, i: int) -> tuple[str, int, int]:
    """A made-up text with its labels: toxic by an insult or an invented slur, poor by shouting."""
    parts, toxic, good = words(1000 + i, rng.randint(20, 60)).split(), int(i % 4 == 0), int(i % 3 > 0)
    if toxic:
        for _ in range(3):
            parts.insert(rng.randrange(len(parts)), rng.choice(["idiot", "zzukka" + rng.choice("abc")]))
    text = " ".join(parts)
    return (text if good else text.upper().replace(" ", "!! ")), toxic, good


@pytest.mark.parametrize("model, label, column", [(toxicity, "toxic", 1), (quality, "quality", 2)])
def test_scores_on_held_out_rows(spark, model, label, column):
    rng = random.Random(1)
    rows = {i: judged(rng, i) for i in range(600)}
    docs = documents(spark, {i: r[0] for i, r in rows.items()} | {900: None, 901: ""})
    labels = spark.createDataFrame([(i, r[column]) for i, r in rows.items()] + [(902, None)], f"doc_id long, {label} int")
    scores = model.score_documents(docs, labels).withColumn("held", fold("doc_id") == 0).collect()
    assert len(scores) == 602 and all(0 <= r["score"] <= 1 for r in scores)
    right = [(r["score"] >= 0.5) == rows[r["doc_id"]][column] for r in scores if r["held"] and r["doc_id"] in rows]
    assert np.mean(right) > 0.95
    assert model.score_documents(docs, labels.limit(0)).count() == 602
    assert model.score_documents(empty(spark), labels).count() == 0


def test_stem_that_clean_texts_use_once(spark):
    """An invented slur whose stem also begins a single word of every third clean text."""
    rng, rows = random.Random(2), {}
    for i in range(600):
        parts = words(3000 + i, 60).split()
        endings = rng.sample("abcdefgh", 4) if i % 6 == 0 else rng.sample("abcdefgh", int(i % 3 == 1))
        for ending in endings:
            parts.insert(rng.randrange(len(parts)), "vrukka" + ending)
        rows[i] = " ".join(parts)
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in rows], "doc_id long, toxic int")
    docs = documents(spark, rows)
    stems = toxicity.learn_stems(docs, labels)
    assert "vrukka" in stems.repeated and "vrukka" not in stems.single
    held_out = toxicity.score_documents(docs, labels).filter(fold("doc_id") == 0).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 6 == 0) for r in held_out]) > 0.95


def test_benchmark_leaks(spark):
    item = words(50, 30) + ". " + words(51, 8) + "."
    parts = item.split()
    edited = " ".join(w for i, w in enumerate(parts) if i % 4 or i > 29)
    rows = texts() | {
        60: words(60, 200) + " " + item.upper() + " " + words(61, 200), 61: item.replace(" ", "\n"),
        62: words(62, 80) + " " + edited + " " + words(63, 80),
        63: words(64, 80) + " " + " ".join(parts[:9]) + " " + words(65, 80),
    }
    items = spark.createDataFrame([(7, item), (8, words(52, 25)), (9, None), (10, "one")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(documents(spark, rows), items).collect()}
    assert found == {(60, 7), (61, 7), (62, 7)}
    assert decontamination.contaminated(empty(spark), items).count() == 0
    kept = decontamination.drop_contaminated(documents(spark, rows), items.limit(0))
    assert kept.count() == len(rows) and kept.columns == documents(spark).columns


def test_benchmark_leak_in_a_third_of_all_documents(spark):
    """An item that many documents copy, each between rare words of its own."""
    item, other = words(70, 16), words(71, 30)
    rare = lambda seed, n: " ".join(f"{random.Random(seed * 100 + k).getrandbits(60):x}" for k in range(n))
    rows = {i: rare(i, 45 + i % 16) + " " + (item if i % 3 == 0 else rare(i + 1000, 16)) + " " + rare(i + 2000, 50) for i in range(300)}
    items = spark.createDataFrame([(1, item), (2, other)], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, rows), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 1) for i in range(0, 300, 3)}


def test_answer_of_a_long_item_far_from_its_paraphrase(spark):
    question, answer = words(80, 110).split(), words(81, 8)
    edited = " ".join(w for i, w in enumerate(question[:59]) if i % 3)
    rows = {1: edited + " " + words(82, 400) + " " + answer + " " + words(83, 50), 2: edited + " " + words(84, 400)}
    items = spark.createDataFrame([(5, " ".join(question) + "? " + answer)], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, rows), items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 5)]


def test_latent_space_holds_few_passages_of_long_items(spark, monkeypatch):
    sizes, build = [], decontamination.latent_space
    monkeypatch.setattr(decontamination, "SPACE_PASSAGES", 4)
    monkeypatch.setattr(decontamination, "latent_space", lambda spark, passages, *more: sizes.append(len(passages)) or build(spark, passages, *more))
    long = words(90, 600)
    items = spark.createDataFrame([(1, long), (2, words(91, 20))], "item_id long, text string")
    rows = {1: " ".join(long.split()[540:]), 2: words(92, 90), 3: words(91, 20)}
    found = decontamination.contaminated(documents(spark, rows), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (3, 2)}
    assert sum(sizes) == 11 and max(sizes) <= 4


def test_common_words_is_the_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(50):
        a, b = ([rng.randrange(6) for _ in range(rng.randint(1, 20))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_words(np.array(a), b) == table[-1, -1]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    folder = str(tmp_path)
    clean = {i: words(i, 60) for i in range(40)}
    item = words(99, 30)
    rows = clean | {50: clean[1], 51: item}
    documents(spark, rows).write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in clean], "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed == set(rows) - {1, 51}
    assert jobs.table(spark, folder, "documents").count() == len(rows)
