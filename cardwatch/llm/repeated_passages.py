"""Passages that repeat across documents, found by hashes of every window of words and cut out as whole intervals.

A window is repeated if its words also start in a document with a smaller id.  Rabin-Karp hashes make the windows
of a text one running sum, and Spark finds the smallest document of each hash.  Most windows of a corpus occur
once, and these needn't be moved: each window has an anchor, the least hash among its short runs of words.  Equal
windows have equal anchors, so a window whose anchor occurs in one document only can't be repeated.  A bitmap of
fixed size tells which anchors may occur in several; where it errs, a window is counted that needn't be, so a corpus
that fills it moves more windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.corpus import hash_bitmap, may_hold, table
from cardwatch.llm.text import mix, slices, utf8, words

WIDTH = 50
ANCHOR_WORDS = 10
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

WINDOWS = "doc_id long, text_key long, at long, window long, known boolean"


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of all runs of ``width`` values, as differences of one running sum modulo 2^64."""
    n = len(values)
    if n < width:
        return np.zeros(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, n)[:n])])
    return mix((total[width:] - total[:-width]) * _powers(_INVERSE, n)[:n - width + 1])


def least_of_next(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` values in a row."""
    span = 1
    while span < n:
        step = min(span, n - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _windows(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a batch: the row and the first word of each, its hash and its anchor."""
    _, word, first = words(*utf8(batch.column("text")), fold_case=False)
    count = np.maximum(np.diff(first) - width + 1, 0)
    row = np.repeat(np.arange(len(batch)), count)
    at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    place = at + first[row]
    short = min(ANCHOR_WORDS, width)
    anchor = least_of_next(rolling_hashes(word, short), width - short + 1)
    return row, at, rolling_hashes(word, width)[place], anchor[place]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new run of equal rows starts."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def shared_anchors(docs: DataFrame, width: int) -> np.ndarray:
    """A bitmap, by their last bits, of the anchors that occur in several documents."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            row, _, _, anchor = _windows(batch, width)
            new = _starts(row, anchor)
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(row[new])), "anchor": pa.array(anchor[new].view(np.int64))})

    found = docs.mapInArrow(anchors, "doc_id long, anchor long").groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    return hash_bitmap(found.filter("least < most"), F.col("anchor"))


def repeatable_windows(docs: DataFrame, width: int) -> DataFrame:
    """The hash of each window whose anchor may occur in several documents.

    ``known`` windows also start in a document with a smaller id that the task has just read.  They need no further
    search and get a random hash, so a passage that a large part of the corpus shares is looked up once for each
    such batch of documents and loads no single task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shared_anchors(docs, width))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            row, at, window, anchor = _windows(batch, width)
            maybe = np.flatnonzero(may_hold(shared.value, anchor))
            row, at, window = row[maybe], at[maybe], window[maybe]
            doc = batch.column("doc_id").to_numpy()[row]
            order = np.lexsort((doc, window))
            group = _starts(window[order])
            known = np.empty(len(row), bool)
            known[order] = doc[order] > np.repeat(doc[order][group], np.diff(group, append=len(row)))
            window = np.where(known, mix(window ^ mix(doc.view(np.uint64) * np.uint64(_BASE) + at.view(np.uint64))), window)
            yield pa.record_batch({"doc_id": pa.array(doc), "text_key": batch.column("text_key").take(pa.array(row)), "at": pa.array(at),
                                   "window": pa.array(window.view(np.int64)), "known": pa.array(known)})

    return docs.mapInArrow(search, WINDOWS)


def repeated_intervals(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Maximal intervals of words to remove: doc_id, text_key, and the lists ``starts`` and ``ends`` (exclusive)."""
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    first = F.min(F.when(~F.col("known"), F.col("doc_id"))).over(Window.partitionBy("window"))
    repeated = repeatable_windows(docs, width).withColumn("first", first).filter(F.col("known") | (F.col("doc_id") > F.col("first")))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for places in batch.column("places"):
                at = np.sort(places.values.to_numpy())
                new = np.flatnonzero(np.diff(at, prepend=-width - 1) > width)
                starts.append(at[new])
                ends.append(at[np.append(new[1:], len(at)) - 1] + width)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                                   "starts": pa.array(starts, pa.list_(pa.int64())), "ends": pa.array(ends, pa.list_(pa.int64()))})

    places = repeated.groupBy("doc_id", "text_key").agg(F.collect_list("at").alias("places"))
    return places.mapInArrow(merged, "doc_id long, text_key long, starts array<long>, ends array<long>")


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each document without the passages of ``width`` words or more that a document with a smaller id holds too.

    Returns doc_id, n_words (before), n_removed, the removed intervals of words (``starts`` and ``ends``, exclusive)
    and ``kept``, the words that are left, joined by single spaces.  Words are what white space separates, unchanged.

    A text that is null, empty or shorter than a window loses nothing.  Repeats inside one document stay, and so do
    those between rows that share a doc_id.  Rows without a doc_id are returned whole and take nothing from others.
    Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    cut = repeated_intervals(docs, width)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            n, kept = [], []
            for text, starts, ends in zip(batch.column("text").cast(pa.binary()), batch.column("starts"), batch.column("ends")):
                own = (text.as_py() or b"").split()
                n.append(len(own))
                for start, end in reversed(list(zip(starts.as_py() or [], ends.as_py() or []))):
                    del own[start:end]
                kept.append(b" ".join(own))
            left = pa.array([x.count(b" ") + bool(x) for x in kept], pa.int64())
            n = pa.array(n, pa.int64())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": n, "n_removed": pc.subtract(n, left),
                                   "starts": batch.column("starts"), "ends": batch.column("ends"), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    whole = docs.withColumn("text_key", F.xxhash64("text")).join(cut.hint("merge"), ["doc_id", "text_key"], "left")
    return whole.select("doc_id", "text", "starts", "ends").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, starts array<long>, ends array<long>, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated passages: sizes and a digest of what is kept."""
    return without_repeats(table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
