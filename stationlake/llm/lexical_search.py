"""Ranked full-text search: the best documents for each of many queries, scored term by term.

Documents are indexed in blocks. For a query, the postings of its rare terms are summed first. Their sums then
take part as one list of bounded scores, beside the long lists of the frequent terms, in a walk over
documents: lists are opened from the highest bound down until those left cannot lift an unseen document into
the results; from there on, only documents that can still get in are looked up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.llm.batches import LETTER_BYTES, LOWER, find_words, text_slices, word_hashes

#: Text that one index holds at a time, and that one set of queries may have.
INDEX_BYTES = 16 << 20
QUERY_BYTES = 1 << 20
#: A list is short if it holds at most one in so many documents of the block.
SHORT_LIST = 32
#: Interim lists of results are merged in so many parts before the last merge.
MERGE_PARTS = 64

#: What `search` returns with top=20 for the queries in benchmark (item_id, text), in DuckDB's dialect.
LEXICAL_SEARCH_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL
), lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY ALL
), totals AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts CROSS JOIN totals GROUP BY term, n_docs
), norms AS (SELECT doc_id, 100 - 25 + (25 * n * n_docs) // n_terms AS m FROM lengths CROSS JOIN totals
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


class Queries(NamedTuple):
    """A set of queries: the hashes of their terms in ascending order, and each query's terms with their numbers of occurrence."""

    ids: list[int]
    terms: np.ndarray
    asked: list[tuple[np.ndarray, np.ndarray]]


class Statistics(NamedTuple):
    """What the whole corpus says: documents with terms, terms with repeats, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray


class Best(NamedTuple):
    """The best documents of a query so far."""

    scores: np.ndarray
    doc_ids: np.ndarray


NONE_YET = Best(np.empty(0, np.int64), np.empty(0, np.int64))


def _hashed_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    words = find_words(data, bounds, LETTER_BYTES)
    return word_hashes(data, words), words.first


def _query_set(texts: list[tuple[int, bytes]]) -> Queries:
    bounds = np.cumsum([0, *(len(text) for _, text in texts)])
    hashes, first = _hashed_terms(np.frombuffer(b"".join(text for _, text in texts), np.uint8), bounds)
    terms, places = np.unique(hashes, return_inverse=True)
    return Queries([i for i, _ in texts], terms, [np.unique(places[a:b], return_counts=True) for a, b in zip(first, first[1:])])


def query_sets(queries: DataFrame, set_bytes: int = QUERY_BYTES) -> Iterator[Queries]:
    """All queries, in sets of at most `set_bytes` of text, or one query if it is longer."""
    texts = (queries.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long").alias("item_id"))
             .agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")))
    held, size = [], 0
    for item_id, text in texts.toLocalIterator():
        text = text.encode()
        if held and size + len(text) > set_bytes:
            yield _query_set(held)
            held, size = [], 0
        held.append((item_id, text))
        size += len(text)
    if held:
        yield _query_set(held)


def _postings(hashes: np.ndarray, first: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and number of occurrences, for each query term in each row."""
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = np.flatnonzero(terms[place] == hashes)
    row = np.searchsorted(first, known, "right") - 1
    keys, counts = np.unique(row * len(terms) + place[known], return_counts=True)
    return keys // len(terms), keys % len(terms), counts


def corpus_statistics(docs: DataFrame, queries: Queries) -> Statistics:
    """Counts over all documents; only sums for each query term leave the tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        sums = np.zeros(len(terms) + 2, np.int64)
        for _, data, bounds in text_slices(batches):
            hashes, first = _hashed_terms(data, bounds)
            if len(terms):
                sums[:-2] += np.bincount(_postings(hashes, first, terms)[1], minlength=len(terms))
            sums[-2:] += np.count_nonzero(np.diff(first)), len(hashes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "amount"])

    sums = np.zeros(len(queries.terms) + 2, np.int64)
    for place, amount in docs.select("text").mapInArrow(of_batches, "place long, amount long").groupBy("place").agg(F.sum("amount")).collect():
        sums[place] = amount
    documents = int(sums[-2])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(held) + 1))) for held in sums[:-2]]
    return Statistics(documents, int(sums[-1]), np.array(weights, np.int64))


class BlockIndex:
    """Postings of the query terms in a block of documents: for each term its documents, in order, and what it adds to their scores."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, row: np.ndarray, term: np.ndarray, times: np.ndarray, known: Statistics):
        norms = 100 - 25 + (25 * lengths * known.documents) // max(known.terms, 1)
        order = np.argsort(term, kind="stable")
        self.doc_ids, self.row = doc_ids, row[order]
        term, times = term[order], times[order]
        self.adds = known.weights[term] * ((1_000_000_000 * times) // (1000 * times + 12 * norms[self.row]))
        self.first = np.searchsorted(term, np.arange(len(known.weights) + 1))
        self.most = np.zeros(len(known.weights), np.int64)
        np.maximum.at(self.most, term, self.adds)

    def improve(self, best: Best, terms: np.ndarray, repeats: np.ndarray, top: int) -> Best:
        """The best documents of a query once those of this block are taken into account."""
        least = max(int(best.scores[-1]), 1) if len(best.scores) == top else 1
        sizes = self.first[terms + 1] - self.first[terms]
        short = sizes <= max(len(self.doc_ids) // SHORT_LIST, 1)
        sums = np.zeros(len(self.doc_ids), np.int64)
        for term, times in zip(terms[short], repeats[short]):
            at = slice(self.first[term], self.first[term + 1])
            sums[self.row[at]] += times * self.adds[at]
        summed = np.flatnonzero(sums)

        lists = [(int(self.most[term] * times), int(times), slice(self.first[term], self.first[term + 1]))
                 for term, times in zip(terms[~short], repeats[~short])]
        lists.append((int(sums.max(initial=0)), 0, slice(0, 0)))
        lists.sort(key=lambda x: -x[0])
        left = sum(bound for bound, _, _ in lists)
        scores, candidates = np.zeros(len(self.doc_ids), np.int64), None
        for bound, times, at in lists:
            if candidates is None and left < least:
                candidates = np.flatnonzero(scores)
            if candidates is not None:
                candidates = candidates[scores[candidates] + left >= least]
                if not len(candidates):
                    return best
            left -= bound
            rows, adds = (self.row[at], times * self.adds[at]) if times else (summed, sums[summed])
            if candidates is None:
                scores[rows] += adds
            elif len(rows):
                place = np.minimum(np.searchsorted(rows, candidates), len(rows) - 1)
                scores[candidates] += np.where(rows[place] == candidates, adds[place], 0)
        found = np.flatnonzero(scores >= least) if candidates is None else candidates[scores[candidates] >= least]
        if not len(found):
            return best
        if len(found) > top:
            found = found[scores[found] >= np.partition(scores[found], -top)[-top]]
        merged = Best(np.concatenate((best.scores, scores[found])), np.concatenate((best.doc_ids, self.doc_ids[found])))
        order = np.lexsort((merged.doc_ids, -merged.scores))[:top]
        return Best(merged.scores[order], merged.doc_ids[order])


def _indexes(batches: Iterator[pa.RecordBatch], terms: np.ndarray, known: Statistics, index_bytes: int) -> Iterator[BlockIndex]:
    """Documents of a task in blocks of about `index_bytes` of text."""
    held, rows, size = [], 0, 0

    def index() -> BlockIndex:
        return BlockIndex(*map(np.concatenate, zip(*held)), known)

    for slice_rows, data, bounds in text_slices(batches):
        hashes, first = _hashed_terms(data, bounds)
        row, term, times = _postings(hashes, first, terms)
        held.append((slice_rows.column("doc_id").to_numpy(), np.diff(first), row + rows, term, times))
        rows, size = rows + len(slice_rows), size + len(data)
        if size >= index_bytes:
            yield index()
            held, rows, size = [], 0, 0
    if held:
        yield index()


def search(docs: DataFrame, queries: DataFrame, top: int = 20, set_bytes: int = QUERY_BYTES, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The `top` highest-scoring documents of each query.

    `docs` needs doc_id and text, `queries` item_id and text; other columns are ignored. Terms are runs of letters and digits of any script;
    only the case of A-Z is ignored. A term adds to a document's score by how rare it is in the corpus and how often it
    occurs there, less in long documents; a term repeated in the query adds each time. All documents are read whole, twice for each set of queries;
    a set is what is copied to every task.

    Rows without a doc_id can't be named and count for nothing. A doc_id that repeats is ranked once for each row. Different texts
    under one item_id are one query, repeated ones count once; queries without an id or a term have no results. Returns
    item_id, rank (from 1), doc_id and score (above 0); of equal scores the smaller doc_id comes first.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    schema = "item_id long, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for asked in query_sets(queries, set_bytes):
        if not len(asked.terms):
            continue
        shared = spark.sparkContext.broadcast((asked, corpus_statistics(source, asked)))

        def of_batches(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked, known = shared.value
            best = [NONE_YET] * len(asked.ids)
            for index in _indexes(batches, asked.terms, known, index_bytes):
                best = [index.improve(so_far, *query, top) for so_far, query in zip(best, asked.asked)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.array(asked.ids, np.int64), [len(b.scores) for b in best])),
                pa.array(np.concatenate([b.doc_ids for b in best])), pa.array(np.concatenate([b.scores for b in best])),
            ], ["item_id", "doc_id", "score"])

        found = found.unionByName(source.mapInArrow(of_batches, schema))

    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS)))
    for keys in (["item_id", "part"], ["item_id"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")
