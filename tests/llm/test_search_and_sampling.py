"""Ranked search, importance sampling and page texts, against plain versions of each."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import duckdb
import pytest

from centrum.llm import articles, importance, lexical
from centrum.llm import words as word_arrays
from tests.llm.corpus import documents, empty, texts, words


def queries(spark, found):
    """Queries made up of documents' words, with repeated, missing and unknown ones."""
    rows = [(1, words(1, 12)), (2, found[3].upper() + " é É"), (3, None), (4, ""), (5, "one ONE one"), (6, "zzzzzzzzz"), (7, "ab"), (5, "one"), (8, words(7, 900))]
    return spark.createDataFrame([(*r, "old") for r in rows], "item_id long, text string, rank string")


@pytest.mark.parametrize("small_blocks", [False, True])
def test_search_ranks_as_sql_does(spark, monkeypatch, small_blocks):
    found = texts()
    # Many equal documents, so that ties reach beyond the last rank.
    docs, items = documents(spark, found | {200 - i: "one two one" for i in range(70)}), queries(spark, found)
    if small_blocks:
        monkeypatch.setattr(lexical, "BLOCK_POSTINGS", 300)
        monkeypatch.setattr(word_arrays, "SLICE_BYTES", 500)
    best = lexical.search(docs, items, block_terms=200 if small_blocks else lexical.BLOCK_TERMS)
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toArrow())
    con.register("benchmark", items.select("item_id", "text").toArrow())
    wanted = sorted(con.sql(lexical.SEARCH_SQL).fetchall())
    assert sorted(map(tuple, best.collect())) == wanted
    assert {r[0] for r in wanted} == {1, 2, 5, 7, 8}


def test_search_without_documents_or_queries(spark):
    some = queries(spark, texts())
    assert lexical.search(empty(spark), some).count() == 0
    assert lexical.search(documents(spark), some.limit(0)).count() == 0


def features(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found + [" ".join(pair) for pair in zip(found, found[1:])]


def test_importance_sample_by_definition(spark):
    rows, target = texts(), [words(1, 60), None, "One one two", words(105, 20)]
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    s, t = (Counter(bucket(f) for text in side for f in features(text)) for side in (rows.values(), target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    wanted = {}
    for i, text in rows.items():
        own = features(text)
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        u = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        wanted[i] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log(u)))
    fit = sorted((-wanted[i][2], i) for i in rows if wanted[i][0] >= 39)
    ranks = {i: rank for rank, (_, i) in enumerate(fit[:25 * len(fit) // 100], 1)}

    docs, texts_wanted = documents(spark, rows), spark.createDataFrame([(text,) for text in target], "text string")
    found = {r["doc_id"]: r for r in importance.ranked_documents(docs, texts_wanted).collect()}
    assert {i: (r["n_features"], r["weight"], r["score"]) for i, r in found.items()} == wanted
    assert {i: r["rank"] for i, r in found.items() if r["rank"]} == ranks
    drawn = importance.resample(docs, texts_wanted)
    assert drawn.columns == docs.columns and {r["doc_id"] for r in drawn.collect()} == set(ranks)


def test_importance_of_nothing(spark):
    target = spark.createDataFrame([("one two",)], "text string")
    assert importance.ranked_documents(empty(spark), target).count() == 0
    assert importance.ranked_documents(documents(spark), target.limit(0)).count() == len(texts())


def test_runs_of_three_words(spark):
    import pyarrow as pa

    texts = ["a b c d", "", None, "b c", "a b c"]
    runs = [(zlib.crc32(f.encode()), row) for row, text in enumerate(texts) for w in [(text or "").split()]
            for n in (1, 2, 3) for i in range(len(w) - n + 1) for f in [" ".join(w[i:i + n])]]
    found = [pair for hashes, rows in importance.hashed_runs(pa.array(texts), 3) for pair in zip(hashes.tolist(), rows.tolist())]
    assert sorted(found) == sorted(runs)


# Pages made up for the tests. P and Q are prose, long enough to stand out among links.
P = "The river rose overnight and the lower fields were under water by the time the ferry stopped running."
Q = "Nobody had expected it so early in the year, least of all the people who had just moved their cattle down."
PAGES = {
    "article": (f"<head><title>T</title></head><body><nav><a href=x>Home</a></nav><header>Site</header><article><header><h1>Flood</h1></header><p>{P}<p>{Q}<br>No.</p>"
                f"<div class='ad'>Buy <p>boats</div><p>Short.</p></article><footer>&copy; us</footer>", f"Flood\n\n{P}\n\n{Q} No.\n\nShort."),
    "divisions": (f"<body class='has-sidebar'><div id='top'><a>One</a><a>Two</a><a>Three</a><a>Four</a></div><div class='text'><p>{P}</p><p>Yes.</p><p>{Q}</p></div>"
                  f"<div id='sideBar'><p>{P}</p></div><ul class='site-nav'><li>{Q}<li>more</ul><div><a>a</a> <a>b</a> <a>c</a> <a>d</a></div>", f"{P}\n\nYes.\n\n{Q}"),
    "comments": (f"<main><h1>A &amp; B</h1><p>a\n <b>b</b>c&nbsp;&lt;d&gt;</p><section class='post-comments'><article><p>{P}</p></article></section></main>", "A & B\n\na bc <d>"),
    "script": (f"<p>{P}</p><script>document.write('<p>{Q}</p>')</script><style>p {{}}</style><!-- <p>no</p> --><form><p>{Q}</p><input></form>", P),
    "plain": ("only text, 1 < 2", "only text, 1 < 2"), "cut": (f"<article><p>{P} <a href='", P),
    "null": (None, ""), "empty": ("", ""), "no text": ("<p><br></p>", ""),
}


def test_page_texts(spark):
    rows = [(name, html, "old") for name, (html, _) in PAGES.items()] + [("long", "<article>" + f"<p>{P}</p>" * 5000, "old")]
    pages = spark.createDataFrame(rows, "name string, html string, text string")
    found = {r["name"]: r for r in articles.extract_text(pages).collect()}
    assert {name: r["text_"] for name, r in found.items() if name != "long"} == {name: text for name, (_, text) in PAGES.items()}
    assert found["long"]["text_"] == "\n\n".join([P] * 5000) and {r["text"] for r in found.values()} == {"old"}
    assert articles.extract_text(pages.limit(0)).count() == 0
