"""Passages of benchmarks inside documents, found by the q-gram lemma and confirmed by alignment.

A passage of m characters with at most e edits keeps at least m + 1 - q - q * e of its q-grams, all near one
diagonal of the comparison.  Shared q-grams are counted in overlapping bands of diagonals; a band with enough of
them marks a region of the document, where a banded alignment gives the number of edits.

Texts are compared in lower case, with everything between letters and digits as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.corpus import table
from cardwatch.llm.text import mix, slices, utf8

Q = 12
EDITS_PER = 20  # one edit is allowed for so many characters
GROUP_CHARS = 20_000_000  # benchmark text that a task holds at once; more takes another pass for each so many characters

_PLAIN = np.full(256, 32, np.uint8)
for _b in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    _PLAIN[_b] = _b

MATCHES = "doc_id long, item_id long, edits int"


def plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as they are compared, each between single spaces, and where each starts."""
    data, at = utf8(pc.utf8_lower(texts))
    size = np.diff(at)
    wide_at = at + 2 * np.arange(len(at))
    wide = np.full(len(data) + 2 * len(size), 32, np.uint8)
    wide[np.arange(len(data)) + np.repeat(2 * np.arange(len(size)) + 1, size)] = _PLAIN[data]
    keep = wide != 32
    keep[1:] |= wide[:-1] != 32
    keep[wide_at[:-1]] = True
    return wide[keep], np.concatenate([[0], np.cumsum(keep)])[wide_at]


def qgrams(data: np.ndarray) -> np.ndarray:
    """A number for each run of Q bytes."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    two = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    return mix(eight[:-4]) ^ four[8:] * np.uint64(0x9E3779B97F4A7C15)


def budget(size: int) -> int:
    """Edits allowed in a passage of ``size`` bytes: few enough for the lemma to ask for a shared q-gram."""
    return max(0, min(size // EDITS_PER, (size - Q) // Q))


def edits_within(item: np.ndarray, region: np.ndarray, most: int) -> int:
    """Fewest edits that turn ``item`` into some part of ``region``, or most + 1 if there are more.

    The alignment stays on the diagonals that such a part can reach: from ``most`` before the region's start to
    ``most`` after the last place where the item would fit.
    """
    if region.tobytes().find(item.tobytes()) >= 0:
        return 0
    diagonals = np.arange(-most, len(region) - len(item) + most + 1)
    if not len(diagonals):
        return most + 1
    padded = np.concatenate([np.zeros(most, np.uint8), region, np.zeros(most + 1, np.uint8)])
    row = np.where(diagonals >= 0, 0, most + 1)
    for i, char in enumerate(item):
        new = row + (padded[i:i + len(row)] != char)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - diagonals) + diagonals
        if row.min() > most:
            return most + 1
    return int(row.min())


class PassageIndex:
    """The q-grams of benchmark passages, each with its passage and place."""

    def __init__(self, items: list[tuple[int, str]]):
        data, at = plain(pa.array([text for _, text in items], pa.string()))
        self.items = [data[a:b] for a, b in zip(at[:-1], at[1:])]
        self.names = np.array([name for name, _ in items], np.int64)
        self.budget = np.array([budget(len(x)) for x in self.items], np.int64)
        self.least = np.array([len(x) + 1 - Q - Q * e for x, e in zip(self.items, self.budget)], np.int64)
        self.short = [i for i, x in enumerate(self.items) if 1 < len(x) < Q]
        grams = [qgrams(x) for x in self.items]
        key = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(key, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.keys, self.first, self.count = np.unique(key[order], return_index=True, return_counts=True)
        self.may_be = np.zeros(1 << 22, bool)
        self.may_be[(mix(self.keys) >> np.uint64(42)).astype(np.int64)] = True
        self.band = 1 << int(max(self.budget.max(initial=0), 15)).bit_length()

    def search(self, data: np.ndarray, at: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, passage, edits) for each passage that a text holds within its budget."""
        best: dict[tuple[int, int], int] = {}
        key = qgrams(data)
        where = np.flatnonzero(self.may_be[(mix(key) >> np.uint64(42)).astype(np.int64)])
        slot = np.minimum(np.searchsorted(self.keys, key[where]), max(len(self.keys) - 1, 0))
        real = self.keys[slot] == key[where] if len(self.keys) else np.zeros(len(where), bool)
        where, slot = where[real], slot[real]
        n = self.count[slot]
        entry = np.arange(n.sum()) + np.repeat(self.first[slot] - (np.cumsum(n) - n), n)
        item = self.item[entry]
        diagonal = np.repeat(where, n) - self.place[entry] + len(data)
        band = diagonal // self.band
        near = diagonal % self.band < self.budget[item]  # also counted in the band before
        bands = 2 * len(data) // self.band + 2
        found, hits = np.unique(np.concatenate([item * bands + band, item[near] * bands + band[near] - 1]), return_counts=True)
        found = found[hits >= self.least[found // bands]]
        for i, b in zip(found // bands, found % bands):
            size, most = len(self.items[i]), self.budget[i]
            low, high = b * self.band - len(data) - most, (b + 1) * self.band - len(data) + size + 2 * most
            for text in range(np.searchsorted(at, max(low, 0), side="right") - 1, np.searchsorted(at, min(high, len(data)), side="left")):
                edits = edits_within(self.items[i], data[max(low, at[text]):min(high, at[text + 1])], most)
                if edits <= most:
                    best[text, i] = min(edits, best.get((text, i), edits))
        raw = data.tobytes() if self.short else b""
        for i in self.short:
            place = raw.find(own := self.items[i].tobytes())
            while place >= 0:
                text = int(np.searchsorted(at, place, side="right")) - 1
                if place + len(own) <= at[text + 1]:
                    best[text, i] = 0
                place = raw.find(own, place + 1)
        return [(text, int(self.names[i]), int(edits)) for (text, i), edits in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which document holds which benchmark passage, with the number of edits: doc_id, item_id, edits.

    A passage may have one edit for each 20 characters; one under 12 characters must be there as whole words.
    Passages that are null or have no letter or digit match nothing, nor do such documents.  Repeated rows of
    ``docs`` are reported each; equal passages under several item_ids are reported under each.
    """
    items = benchmark.filter(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text")
    groups = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARS)
    out = docs.sparkSession.createDataFrame([], MATCHES)
    for group in range(groups):
        index = PassageIndex([tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).distinct().collect()])
        out = out.unionByName(_search(docs, index)) if group else _search(docs, index)
    return out


def _search(docs: DataFrame, index: PassageIndex) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            found = index.search(*plain(batch.column("text")))
            text, item, edits = zip(*found) if found else ((), (), ())
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()).take(pa.array(text, pa.int64())),
                                   "item_id": pa.array(item, pa.int64()), "edits": pa.array(edits, pa.int32())})

    return docs.select("doc_id", "text").mapInArrow(search, MATCHES)


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
