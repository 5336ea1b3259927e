"""Ranked search by words over a corpus, with bit-sliced Bloom signatures.

The index keeps a signature for each document and stores signatures crosswise: one bitmap over documents for each
bit.  The bitmaps of a term, put together, show every document that has it and few that don't.  A document also
enters "the term twice", "three times" and so on, so the bitmaps bound how often a term occurs.  Weighted sums of
them bound each document's score from above.

A search first scores the documents with the highest bounds.  Whatever has a bound below the last score of these
can't be among the best; all other documents are read again and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.corpus import stored, table
from cardwatch.llm.text import hashes, mix, runs, slices, utf8

TOP = 10
GROUP_CHARS = 2_000_000  # query text that a task holds at once; more takes another search for each so many characters
HASHES = 3
BITS_PER_ENTRY = 8
SLICE = 1 << 21
_ODD = np.uint64(0xD6E8FEB86659FD93)
_BYTE = np.arange(256)
IS_TERM = np.isin(_BYTE, [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_CODES = np.where(IS_TERM, mix((np.where((_BYTE >= 65) & (_BYTE < 91), _BYTE + 32, _BYTE).astype(np.uint64) + np.uint64(1)) * _ODD), np.uint64(0))
# How often a term occurs is entered as each of these numbers that it reaches.
LEVELS = np.array([1, 2, 3, *(x << k for k in range(1, 40) for x in (2, 3))], np.int64)
MOST = np.append(LEVELS[1:] - 1, np.int64(1) << 62)

SIGNATURES = "width int, doc_ids array<long>, sizes array<long>, bits binary"
HITS = "query int, doc_id long, score long"


def frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text (row, hash and number of occurrences), and the number of all terms of each."""
    data, at = utf8(texts)
    starts = runs(data, at, IS_TERM[data])
    sizes = np.diff(np.searchsorted(starts, at))
    row, term = np.repeat(np.arange(len(sizes)), sizes), hashes(data, starts, _CODES)
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    new = np.flatnonzero(new)
    return row[new], term[new], np.diff(new, append=len(row)), sizes


class Queries:
    """Query texts as sets of terms, and how the corpus weighs these."""

    def __init__(self, texts: list[str]):
        row, term, _, _ = frequencies(pa.array(texts, pa.string()))
        self.terms, self.uses = np.unique(term, return_inverse=True)
        self.rows, self.first = np.unique(row, return_index=True)

    def weigh(self, documents: int, length: int, holders: dict[int, int]) -> None:
        """Set the number of documents with terms, the number of all their terms, and how many documents hold each query term."""
        self.documents, self.length = documents, length
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(self.terms))], np.int64)

    def scores(self, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Scores of documents (columns) for each query, from how often each term occurs in them."""
        m = 10 + 90 * sizes * self.documents // self.length
        term, doc = np.nonzero(times)
        tf = np.minimum(times[term, doc], sizes[doc])
        part = np.zeros(times.shape, np.int64)
        part[term, doc] = self.weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
        return np.add.reduceat(part[self.uses], self.first, axis=0)


def corpus_weights(docs: DataFrame, queries: Queries) -> None:
    """Count documents, terms, and the documents that hold each query term, over the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, totals = np.zeros(len(queries.terms), np.int64), np.zeros(2, np.int64)
        for batch in slices(batches, "text", SLICE):
            _, term, _, sizes = frequencies(batch.column("text"))
            place = np.minimum(np.searchsorted(queries.terms, term), len(queries.terms) - 1)
            holders += np.bincount(place[queries.terms[place] == term], minlength=len(holders))
            totals += (sizes > 0).sum(), sizes.sum()
        found = np.flatnonzero(holders)
        yield pa.record_batch({"term": pa.array(np.append([-2, -1], found)), "n": pa.array(np.append(totals, holders[found]))})

    counts = dict(map(tuple, docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    queries.weigh(counts.pop(-2, 0), counts.pop(-1, 0), counts)


def _slots(terms: np.ndarray, level: np.ndarray | int, width: int) -> list[np.ndarray]:
    entry = mix(terms + np.uint64(1) + np.asarray(level).astype(np.uint64) * _ODD)
    return [((entry + np.uint64(k) * (entry >> np.uint64(32) | np.uint64(1))) & np.uint64(width - 1)).astype(np.int64) for k in range(HASHES)]


def signatures(docs: DataFrame) -> DataFrame:
    """The index: documents of similar size share a row with their ids, their numbers of terms and their bitmaps.

    Signatures have 8 to 16 bits for each entry, however long the text.  Documents without terms aren't in the index.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            row, term, times, sizes = frequencies(batch.column("text"))
            levels = np.searchsorted(LEVELS, times, side="right")
            level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
            row, term = np.repeat(row, levels), np.repeat(term, levels)
            entries = np.bincount(row, minlength=len(batch))
            width = np.where(entries > 0, BITS_PER_ENTRY << np.ceil(np.log2(np.maximum(entries, 1))).astype(np.int64), 0)
            ids, out = batch.column("doc_id").to_numpy(), []
            for own in np.unique(width[width > 0]):
                docs_here = np.flatnonzero(width == own)
                mine = width[row] == own
                bits = np.zeros((own, len(docs_here)), bool)
                for slot in _slots(term[mine], level[mine], int(own)):
                    bits[slot, np.searchsorted(docs_here, row[mine])] = True
                out.append({"width": int(own), "doc_ids": ids[docs_here], "sizes": sizes[docs_here], "bits": np.packbits(bits, axis=1, bitorder="little").tobytes()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary())]))

    return docs.mapInArrow(sign, SIGNATURES)


def bounded(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row of the index: its documents, and an upper bound of each one's score for each query."""
    for batch in batches:
        for width, ids, sizes, bits in zip(*(batch.column(x) for x in ("width", "doc_ids", "sizes", "bits"))):
            ids, sizes, width = ids.values.to_numpy(), sizes.values.to_numpy(), width.as_py()
            bitmap = np.frombuffer(bits.as_buffer(), np.uint8).reshape(width, -1)
            times = np.zeros((len(queries.terms), len(ids)), np.int64)
            term, held = np.arange(len(queries.terms)), np.uint8(255)
            for level, most in enumerate(MOST):
                held = held & np.bitwise_and.reduce([bitmap[slot] for slot in _slots(queries.terms[term], level, width)])
                some = held.any(axis=1)
                term, held = term[some], held[some]
                if not len(term):
                    break
                which, doc = np.nonzero(np.unpackbits(held, axis=1, count=len(ids), bitorder="little"))
                times[term[which], doc] = most
            yield ids, queries.scores(times, sizes)


def exact(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same with exact scores, from the texts."""
    for batch in slices(batches, "text", SLICE):
        row, term, n, sizes = frequencies(batch.column("text"))
        place = np.minimum(np.searchsorted(queries.terms, term), len(queries.terms) - 1)
        real = queries.terms[place] == term
        times = np.zeros((len(queries.terms), len(batch)), np.int64)
        times[place[real], row[real]] = n[real]
        yield batch.column("doc_id").to_numpy(), queries.scores(times, sizes)


def best(rows: DataFrame, queries: Queries, score: Callable, top: int) -> DataFrame:
    """The ``top`` rows with the highest scores above 0 for each query, with their rank; the smaller doc_id wins a tie."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, scores = np.zeros((len(queries.rows), 0), np.int64), np.zeros((len(queries.rows), 0), np.int64)
        for ids, own in score(batches, queries):
            if scores.shape[1] == top:
                better = (own >= scores[:, -1:]).any(axis=0)
                ids, own = ids[better], own[:, better]
            docs, scores = np.hstack([docs, np.broadcast_to(ids, own.shape)]), np.hstack([scores, own])
            order = np.lexsort((docs, -scores), axis=1)[:, :top]
            docs, scores = np.take_along_axis(docs, order, 1), np.take_along_axis(scores, order, 1)
        query, place = np.nonzero(scores > 0)
        yield pa.record_batch({"query": pa.array(queries.rows[query].astype(np.int32)), "doc_id": pa.array(docs[query, place]), "score": pa.array(scores[query, place])})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return rows.mapInArrow(search, HITS).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def possible(index: DataFrame, queries: Queries, first: DataFrame, top: int) -> DataFrame:
    """Ids of all documents whose bounds don't exclude them, given the exact scores of some."""
    least, last = np.ones(len(queries.rows), np.int64), np.full(len(queries.rows), np.iinfo(np.int64).max)
    for hit in first.filter(F.col("rank") == top).collect():  # one row for each query
        own = np.searchsorted(queries.rows, hit["query"])
        least[own], last[own] = hit["score"], hit["doc_id"]

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bound in bounded(batches, queries):
            keep = (bound > least[:, None]) | (bound == least[:, None]) & (ids <= last[:, None])
            yield pa.record_batch({"doc_id": pa.array(ids[keep.any(axis=0)])})

    return index.mapInArrow(select, "doc_id long").distinct()


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z as a-z.  Rare terms weigh more, repeated ones
    add ever less, and long documents need more of them.  Only scores above 0 count; equal scores rank by doc_id.

    Null texts have no terms.  Documents and items without an id are left out.  Rows that share a doc_id rank each
    on their own, and so do different texts of one item_id; equal rows of ``items`` count once.
    """
    spark = docs.sparkSession
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = items.filter("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    index = stored(signatures(docs), "signatures")
    groups = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS)
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in range(groups):
        own = sorted(map(tuple, items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()))
        queries = Queries([text for _, text in own])
        if not len(queries.terms):
            continue
        corpus_weights(docs, queries)
        if not queries.length:
            continue
        likely = best(index, queries, bounded, top).select("doc_id").distinct()  # at most ``top`` for each query
        first = best(docs.join(F.broadcast(likely), "doc_id", "left_semi"), queries, exact, top)
        rest = stored(possible(index, queries, first, top), "possible")
        found = best(docs.join(rest.hint("merge"), "doc_id", "left_semi"), queries, exact, top)
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(own)], "query int, item_id long")
        out = out.unionByName(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return out


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
