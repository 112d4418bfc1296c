"""Ranked lexical search: the best-matching documents for every query text.

Documents are scored by term frequency, damped by a normaliser ``m`` that grows with the
document's length, and by the rarity of the term. All arithmetic but the rarity is in
64-bit integers, so scores and ties are exact.

The index is stratified by length. One pass over the texts stores, per document, its length
and how often it has each query term; texts are not read again. Each task then groups its
documents by equal ``m`` and orders a term's postings by frequency within such a stratum, so
that a posting's impact is computed once per term, stratum and frequency. The first posting of
a term bounds what the whole stratum can score. For a query, strata are visited from the
highest bound down until the next one can't reach the best documents found so far. A task
sends out no more than the best documents of each query, whatever it has read.

Defined cases: a null text has no terms and neither finds nor is found. Rows of one query id
form one query; a repeated term counts once. Equal scores are ranked by ascending document
id; repeated document rows each take a rank. Other columns are ignored.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centrum.llm.common import stored
from centrum.llm.words import slices, split_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most distinct terms of the queries that are searched together, and most (query, term)
# pairs: they are sent to every task, a few MB in all. More queries take more passes.
BLOCK_TERMS = 100_000
# Postings that a task holds in its index at a time, about 60 bytes each.
BLOCK_POSTINGS = 2_000_000


def query_terms(queries: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id, term``: the distinct terms of every query."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(1)):
                words, rows = split_words(part)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + start)), words], names=["item_id", "term"])

    return queries.select(F.col(item_id).cast("long"), F.col(text)).mapInArrow(split, "item_id long, term string").distinct()


def build_index(docs: DataFrame, terms: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words`` and, for each of ``terms`` that it has, the
    position in ``terms`` and the frequency."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(vocabulary.value, pa.string())
        for batch in batches:
            for start, part in slices(batch.column(1)):
                words, rows = split_words(part)
                encoded = words.dictionary_encode()
                term = pc.index_in(encoded.dictionary, wanted).take(encoded.indices)
                known = term.is_valid().to_numpy(zero_copy_only=False)
                keys = rows[known] * len(wanted) + term.drop_null().to_numpy().astype(np.int64)
                distinct, tf = np.unique(keys, return_counts=True)
                border = np.searchsorted(distinct, np.arange(len(part) + 1) * len(wanted)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(border), pa.array(v.astype(np.int32))) for v in (distinct % max(1, len(wanted)), tf)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(part)), pa.array(np.bincount(rows, minlength=len(part)).astype(np.int64)), *lists],
                    names=["doc_id", "n_words", "terms", "tf"])

    ids_and_texts = docs.select(F.col(doc_id).cast("long"), F.col(text))
    return ids_and_texts.mapInArrow(index, "doc_id long, n_words long, terms array<int>, tf array<int>")


def term_weight(documents: int, holding: int) -> int:
    """A term's rarity among ``documents``, of which ``holding`` have it, in thousandths."""
    return math.floor(1000 * math.log((2.0 * documents + 2) / (2.0 * holding + 1)))


def normalisers(n_words: np.ndarray, documents: int, words: int) -> np.ndarray:
    """100 for a document of average length, half of it fixed and half in proportion."""
    return 50 + (50 * n_words * documents) // max(1, words)


@dataclass
class Strata:
    """Documents grouped by equal normaliser, and the postings of each term in each group.

    The postings of one term in one stratum are a cell."""

    n_strata: int
    doc_ids: np.ndarray
    postings: np.ndarray  # document positions by term, stratum and falling frequency
    values: np.ndarray  # what each posting adds to a score
    cells: np.ndarray  # where each cell's postings start, and the end
    stratum: np.ndarray  # of each cell
    bounds: np.ndarray  # the highest value in each cell
    terms: np.ndarray  # where each term's cells start, and the end


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The numbers from each start to its stop, one range after the other."""
    length = stop - start
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def stratify(doc_ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, weights: np.ndarray) -> Strata:
    """Index postings (document position, term, frequency) of documents with normalisers ``m``."""
    levels, stratum = np.unique(m, return_inverse=True)
    cell = term.astype(np.int64) * len(levels) + stratum[doc]
    order = np.lexsort((-tf, cell))
    cell, tf, doc = cell[order], tf[order].astype(np.int64), doc[order]
    new_cell = np.diff(cell, prepend=-1) > 0
    first = np.nonzero(new_cell | (np.diff(tf, prepend=0) != 0))[0]
    impact = (1_000_000_000 * tf[first]) // (1000 * tf[first] + 20 * levels[cell[first] % len(levels)])
    values = np.repeat(impact * weights[cell[first] // len(levels)], np.diff(np.append(first, len(cell))))
    starts = np.nonzero(new_cell)[0]
    return Strata(
        len(levels), doc_ids, doc, values, np.append(starts, len(cell)), cell[starts] % len(levels), values[starts],
        np.searchsorted(cell[starts], np.arange(len(weights) + 1) * len(levels)))


def best_documents(strata: Strata, terms: np.ndarray, top: int, found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``found`` (scores and ids, best first) together with the best documents of ``strata``."""
    cells = _ranges(strata.terms[terms], strata.terms[terms + 1])
    bounds = np.zeros(strata.n_strata, np.int64)
    np.add.at(bounds, strata.stratum[cells], strata.bounds[cells])
    visits = np.argsort(-bounds, kind="stable")
    turn = np.empty(len(visits), np.int64)
    turn[visits] = np.arange(len(visits))
    cells = cells[np.argsort(turn[strata.stratum[cells]], kind="stable")]
    turns, at, many = turn[strata.stratum[cells]], 0, 1
    while at < len(visits):
        # A stratum that can only equal the last score may still hold a smaller id.
        least = found[0][-1] if len(found[0]) == top else 1
        after = at + int(np.count_nonzero(bounds[visits[at:at + many]] >= least))
        if after == at:
            break
        visited = cells[np.searchsorted(turns, at):np.searchsorted(turns, after)]
        posting = _ranges(strata.cells[visited], strata.cells[visited + 1])
        docs, place = np.unique(strata.postings[posting], return_inverse=True)
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, place, strata.values[posting])
        enough = scores >= least
        scores, ids = np.concatenate([found[0], scores[enough]]), np.concatenate([found[1], strata.doc_ids[docs[enough]]])
        order = np.lexsort((ids, -scores))[:top]
        found, at, many = (scores[order], ids[order]), after, many * 2
    return found


def _search_index(index: DataFrame, queries: dict[int, list[int]], n_terms: int, top: int) -> DataFrame:
    """``item_id, doc_id, score``: each task's best documents of every query."""
    size = index.filter("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    documents, words = int(size[0]), int(size[1])
    weights = np.full(n_terms, term_weight(documents, 0), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[r["term"]] = term_weight(documents, r["count"])
    shared = index.sparkSession.sparkContext.broadcast(({q: np.array(t) for q, t in queries.items()}, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        found = dict.fromkeys(wanted, nothing)

        def visit(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            terms, tf = (table.column(c).combine_chunks() for c in ("terms", "tf"))
            doc = np.repeat(np.arange(len(table)), pc.list_value_length(terms).to_numpy())
            m = normalisers(table.column("n_words").to_numpy(), documents, words)
            ids = table.column("doc_id").to_numpy()
            strata = stratify(ids, m, doc, terms.flatten().to_numpy(), tf.flatten().to_numpy(), weights)
            for item, of_item in wanted.items():
                found[item] = best_documents(strata, of_item, top, found[item])

        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += batch.num_rows + len(batch.column("terms").flatten())
            if postings >= BLOCK_POSTINGS:
                visit(held)
                held, postings = [], 0
        if postings:
            visit(held)
        items = np.repeat(np.array(list(found), np.int64), [len(ids) for _, ids in found.values()])
        scores, ids = (np.concatenate([nothing[0], *(f[i] for f in found.values())]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return index.filter("n_words > 0 AND doc_id IS NOT NULL").mapInArrow(search, "item_id long, doc_id long, score long")


def _blocks(terms: DataFrame, limit: int) -> Iterator[tuple[dict[int, list[int]], list[str]]]:
    """Queries in groups of at most about ``limit`` terms, with the terms of each group."""
    parts = max(1, -(-terms.count() // limit))
    for part in range(parts):
        queries, places = {}, {}
        for r in terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect():
            queries.setdefault(r["item_id"], []).append(places.setdefault(r["term"], len(places)))
        yield queries, list(places)


def search(
    docs: DataFrame, queries: DataFrame, top: int = 50, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", query_text: str = "text", block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of every query that score above 0."""
    terms = stored(query_terms(queries, item_id, query_text).filter("item_id IS NOT NULL"), "query-terms")
    pieces = []
    for block, vocabulary in _blocks(terms, block_terms):
        index = stored(build_index(docs, vocabulary, doc_id, text), "lexical-index")
        pieces.append(_search_index(index, block, len(vocabulary), top))
    found = pieces[0]
    for more in pieces[1:]:
        found = found.unionByName(more)
    best_first = [F.col("score").desc(), F.col("doc_id")]
    # Spark keeps the first rows of each window before the shuffle, so a query's tasks meet
    # in groups first and no task gets the rows of all of them.
    for group in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first))).filter(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")


# The same ranking over whole tables, as DuckDB states it.
SEARCH_SQL = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM documents
), item_terms AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), lengths AS (
    SELECT doc_id, count(*) AS n FROM doc_terms GROUP BY doc_id
), totals AS (
    SELECT count(*) AS documents, sum(n)::BIGINT AS words FROM lengths
), frequencies AS (
    SELECT doc_id, term, count(*) AS tf FROM doc_terms WHERE term IN (SELECT term FROM item_terms) GROUP BY doc_id, term
), weights AS (
    SELECT term, floor(1000 * ln((2.0::DOUBLE * any_value(documents) + 2) / (2.0::DOUBLE * count(*) + 1)))::BIGINT AS w
    FROM frequencies, totals GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * documents) // words))))::BIGINT AS score
    FROM item_terms JOIN frequencies USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id
), ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 50
"""
