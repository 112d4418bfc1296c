"""Duplicate and repeat finders against brute force over the same rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrum.llm import common, exact, passages, repeats, simhash
from centrum.llm.blocks import Block
from centrum.llm.components import components
from tests.llm.corpus import documents, empty, texts, words


def lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_duplicates(spark):
    groups = defaultdict(list)
    for i, text in texts().items():
        groups[lower(text)].append(i)
    found = {(r["keep_id"], r["group_size"]) for r in exact.duplicate_groups(documents(spark)).collect()}
    assert found == {(max(g), len(g)) for g in groups.values() if len(g) > 1}
    kept = exact.drop_duplicates(documents(spark))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert kept.columns == documents(spark).columns


def test_texts_that_differ_after_the_prefix_are_no_duplicates(spark):
    rows = {1: "x" * 300 + "a", 2: "x" * 300 + "b", 3: "x" * 300 + "A"}
    assert sorted(r["doc_id"] for r in exact.drop_duplicates(documents(spark, rows)).collect()) == [2, 3]


def test_rows_without_an_id_stay(spark):
    rows = documents(spark, {1: "same", 2: "same"}).unionByName(documents(spark, {9: "same"}).selectExpr("cast(null as long) doc_id", "* except (doc_id)"))
    assert {r["doc_id"] for r in exact.drop_duplicates(rows).collect()} == {2, None}
    assert {r["doc_id"] for r in simhash.drop_near_duplicates(rows).collect()} == {1, None}


def classes(pairs, nodes):
    """Least reachable node of each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components(spark):
    dice = random.Random(5)
    pairs = [(dice.randrange(300), dice.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)]
    pairs += [(7, 7)] + [(500, i) for i in range(501, 560)]
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {n: c for n, c in classes(pairs, {n for p in pairs for n in p}).items() if n in linked}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_all_near_fingerprints(spark, max_bits):
    dice = random.Random(max_bits)
    marks = {dice.getrandbits(64) for _ in range(30)} | {0, (1 << 64) - 1}
    for mark in list(marks):
        for _ in range(6):
            mark ^= 1 << dice.randrange(64) | 1 << dice.randrange(64)
            marks.add(mark)
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits
    links = [tuple(r) for r in simhash.links(spark.createDataFrame([(m,) for m in signed], "fingerprint long"), max_bits).collect()]
    assert all(near(a, b) for a, b in links)
    assert classes(links, signed) == classes([(a, b) for a in signed for b in signed if near(a, b)], signed)


def test_near_duplicates(spark):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark), shingle=3).collect()}
    assert set(rows) == set(texts())
    assert rows[20]["fingerprint"] == rows[23]["fingerprint"] == 0
    assert {rows[i]["component_id"] for i in (3, 40, 41)} == {3}
    assert {rows[i]["component_id"] for i in (20, 21, 22, 23)} == {20}
    assert rows[5]["component_id"] == 5


def test_repeated_windows(spark):
    seen, want = {}, {}
    for i, text in sorted(texts().items()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at:at + 13]), i) < i:
                gone[at:at + 13] = [True] * 13
        want[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g))
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"])) for r in passages.repeated_windows(documents(spark)).collect()}
    assert found == want and sum(n for _, n, _ in want.values()) > 500


def without_repeats(rows, length):
    """Size, number of removed bytes and remaining bytes of each text."""
    times = Counter(t.encode()[at:at + length] for t in rows.values() if t for at in range(len(t.encode()) - length + 1))
    want = {}
    for i, text in rows.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if times[data[at:at + length]] > 1:
                gone[at:at + length] = b"\1" * length
        want[i] = (len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    assert sum(n for _, n, _ in want.values()) > 1000
    return want


def removed(rows):
    return {r["doc_id"]: (r["n_bytes"], sum(s["stop"] - s["start"] for s in r["spans"]), bytes(r["kept"])) for r in rows}


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_strings(spark, length):
    rows = {i: t for i, t in texts().items() if i != 43}
    assert removed(repeats.repeated_strings(documents(spark, rows), length).collect()) == without_repeats(rows, length)


@pytest.mark.parametrize("per_block, limit", [(90, "BLOCK_PHRASES"), (5, "ALL_PHRASES")])
def test_passage_that_many_documents_have_after_different_texts(monkeypatch, per_block, limit):
    """No group has to sort strings of all documents that share a passage."""
    shared = words(1, 60)
    rows = {i: words(500 + i, 20 + i % 7) + shared + words(900 + i, 20) for i in range(180)}
    rows |= {200: rows[3], 201: rows[4][30:], 202: shared[50:] + shared, 203: None, 204: rows[179]}
    sent = Counter()

    def search(docs, doc_id, text, first, judge_first, second, judge_second, finish, schema):
        """Both rounds in this process, all keys in one group."""
        parts = [list(docs.items())[a:a + per_block] for a in range(0, len(docs), per_block)]
        data = [[(t or "").encode() for _, t in part] for part in parts]
        blocks = [Block([i for i, _ in part], np.cumsum([0, *map(len, d)]), b"".join(d)) for part, d in zip(parts, data)]
        answers = [[] for _ in blocks]
        for ask, judge in (first, judge_first), (second, judge_second):
            asked = [ask(block, *known) for block, known in zip(blocks, answers)]
            assert all((np.sort(a.keys) == a.keys).all() for a in asked)
            if ask is second:
                for a in asked:
                    for key, string in zip(a.keys.tolist(), a.data):
                        sent[key] += len(string)
            for known, flags in zip(answers, judge([a.keys for a in asked], [a.extra for a in asked], [b"".join(a.data) for a in asked])):
                known.append(flags.astype(np.uint8))
        return [row for block, known in zip(blocks, answers) for row in finish(block, *known).to_pylist()]

    monkeypatch.setattr(repeats, "search", search)
    monkeypatch.setattr(repeats, limit, 8, raising=False)
    assert removed(repeats.repeated_strings(rows, 40)) == without_repeats(rows, 40)
    assert max(sent.values()) < 20 * 60


def test_empty_tables(spark):
    rows = empty(spark)
    results = [exact.drop_duplicates(rows), simhash.drop_near_duplicates(rows), passages.repeated_windows(rows), repeats.repeated_strings(rows)]
    assert [r.count() for r in results] == [0] * 4


def test_many_keys_leave_most_rows_alone(spark):
    rows = spark.range(0, 4_000_000, 2).withColumnRenamed("id", "n")
    wanted = spark.range(0, 4_000_000, 4).toDF("key")
    concerned, others = common.split_by_keys(rows, [F.col("n")], wanted)
    assert concerned.count() + others.count() == 2_000_000
    assert others.filter("n % 4 = 0").count() == 0
    assert concerned.filter("n % 4 != 0").count() < 50_000


def test_rows_of_a_large_group_spread(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2000, "a").otherwise(F.concat(F.lit("k"), F.col("id") % 600)).alias("key"))
    groups = rows.groupBy("key").agg(F.max("id").alias("last"), F.count("*").alias("n")).filter("n > 1")
    # Either all groups are large, or only the one with most rows.
    for total in (3000, 10_000_000):
        joined = common.join_groups(rows, groups, "key", "n", total)
        assert joined.exceptAll(rows.join(groups, "key", "left").select(*joined.columns)).count() == 0 and joined.count() == 3000
