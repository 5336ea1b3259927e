"""Token-id files of a corpus: documents in id order, ids in Simple-8b words.

A file set is a Parquet folder with a row for each document: its id, its number
of ids, how many ids its file part holds before it, the coded words, and the
word at which each block of ids starts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm import simple8b
from cardwatch.llm.corpus import new_folder, table
from cardwatch.llm.text import slices, utf8
from cardwatch.llm.tokens import encoder

FILE_SCHEMA = "part int, doc_id long, before long, n_tokens long, words binary, blocks binary"


def tokenizer_file(name: str) -> str:
    """The JSON text of a tokenizers file in the folder that TOKENIZER_DIR names; tasks receive the text, not the path."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _binary(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """A binary column whose row i has the bytes of ``values[at[i]:at[i + 1]]``."""
    width = values.dtype.itemsize
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [
        None, pa.py_buffer((at * width).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _values(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The reverse: all values of a binary column, and where each row's start."""
    column = column.cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    return data.view(kind), (at - at[0]) // kind.itemsize


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Tokenise every whole text and write the ids, each document followed by ``end_id``.

    A null text counts as empty, and so has the end id alone.  Rows that repeat a doc_id are
    written one by one; rows without a doc_id come first.  Other columns of ``docs`` are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, known = TaskContext.get().partitionId(), 0, encoder(vocabulary)
        for batch in slices(batches, "text", 1 << 20):
            ids, at = known.encode(*utf8(batch.column("text")))
            ids = np.insert(ids, at[1:], end_id)
            at = at + np.arange(len(at))
            words, word_at, blocks, block_at = simple8b.encode(ids.astype(np.uint64), at)
            yield pa.record_batch({
                "part": pa.array(np.full(len(batch), part, np.int32)), "doc_id": batch.column("doc_id").cast(pa.int64()),
                "before": pa.array(before + at[:-1]), "n_tokens": pa.array(np.diff(at)),
                "words": _binary(words.astype("<u8"), word_at), "blocks": _binary(blocks.astype("<u4"), block_at)})
            before += int(at[-1])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, FILE_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a file set: doc_id, start (ids of all documents before it), n_tokens, words and blocks."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row for each file part
    order = Window.orderBy("part")
    starts = sizes.select("part", (F.sum("size").over(order) - F.col("size")).alias("part_start"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "words", "blocks")


def checksums(files: DataFrame) -> DataFrame:
    """Decode every document and return doc_id, start, n_tokens and the CRC-32 of its ids as little-endian 32-bit integers."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words", 1 << 21):
            size = batch.column("n_tokens").to_numpy()
            words, word_at = _values(batch.column("words"), np.dtype("<u8"))
            blocks, block_at = _values(batch.column("blocks"), np.dtype("<u4"))
            blocks = blocks + np.repeat(word_at[:-1], np.diff(block_at))
            ids = simple8b.decode(words, blocks, simple8b.block_lengths(size)).astype("<u4")
            at = np.concatenate([[0], np.cumsum(size)])
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "start": batch.column("start"),
                                   "n_tokens": batch.column("n_tokens"), "ids_crc32": pa.array(crc, pa.int64())})

    return files.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back, and return each document's place, size and checksum."""
    path = new_folder(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return checksums(read_token_files(spark, path))
