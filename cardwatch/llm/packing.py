"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has room for so many tokens, so many documents and so much attention
cost (the sum of squared lengths).  Pieces are placed from the longest to the
shortest, each where the least room is left over all three capacities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm.corpus import stored, table
from cardwatch.llm.text import slices, utf8
from cardwatch.llm.token_files import tokenizer_file
from cardwatch.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SHARD_ROWS = 40_000  # pieces packed together; a shard leaves about one sequence part-filled


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most, and how much each kind of room weighs when bins are compared."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)


def pieces_of(docs: DataFrame, vocabulary: str, end_id: int, tokens: int) -> DataFrame:
    """Token counts and checksums of every document, each followed by ``end_id`` and cut only if longer than ``tokens``.

    A null text counts as empty: one piece with the end id alone. Repeated rows give repeated pieces.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(vocabulary)
        for batch in slices(batches, "text", 1 << 20):
            ids, at = known.encode(*utf8(batch.column("text")))
            ids = np.insert(ids, at[1:], end_id).astype("<u4")
            at = at + np.arange(len(at))
            size = np.diff(at)
            n = -(-size // tokens)
            row = np.repeat(np.arange(len(size)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * tokens
            length = np.minimum(size[row] - start, tokens)
            first = at[row] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(first, first + length)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()).take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc, pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(length: np.ndarray, capacity: Capacity) -> np.ndarray:
    """A bin number for each piece, given the pieces' token counts from the longest to the shortest."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    need = np.stack([length, np.ones(len(length)), np.square(length, dtype=float)], 1) / limits
    weight = np.array(capacity.weights)
    chosen = np.empty(len(length), np.int64)
    room = np.empty((1024, 3))
    name = np.empty(1024, np.int64)
    n_open = n_bins = 0
    for i, own in enumerate(need):
        if i % 512 == 0 and n_open:  # bins without room for the smallest piece are done
            useful = np.flatnonzero((room[:n_open] >= need[-1] - 1e-12).all(1))
            n_open = len(useful)
            room[:n_open], name[:n_open] = room[useful], name[useful]
        left = room[:n_open] - own
        fits = np.flatnonzero(left.min(1) >= -1e-12) if n_open else ()
        if len(fits):
            at = fits[np.argmin(np.square(left[fits]) @ weight)]
        else:
            if n_open == len(room):
                room, name = np.concatenate([room, room]), np.concatenate([name, name])
            at = n_open
            room[at], name[at] = 1.0, n_bins
            n_open, n_bins = n_open + 1, n_bins + 1
        room[at] -= own
        chosen[i] = name[at]
    return chosen


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Add sequence_id and offset to pieces; shards of about ``shard_rows`` pieces are packed side by side."""
    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [f for f in frames if len(f)]
        if not parts:
            return
        rows = pd.concat(parts).sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        rows["sequence_id"] = best_fit(rows["length"].to_numpy(), capacity) + (TaskContext.get().partitionId() << 32)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        yield rows

    shards = max(1, round(pieces.count() / shard_rows))
    return pieces.repartition(shards).mapInPandas(fill, PIECES + ", sequence_id long, offset long")


def packed_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenise documents and pack them: a row for each piece with its sequence and its place there."""
    return pack(stored(pieces_of(docs, vocabulary, end_id, capacity.tokens), "pieces"), capacity)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packed_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
