"""Corpus tables and the shared folder that holds what a job writes on its way."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import ensure_checkpoint_dir, scratch_path, send_small_batches

FILTER_BITS = 27  # a bitmap of hashes has 2^27 bits, 16 MB for each worker, whatever the corpus holds
_PAGE = 15  # bits of a place within one of the bitmap's parts


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The whole Parquet table ``name`` under ``data_dir``, in any store that Spark reads."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own in the store that driver and executors share."""
    ensure_checkpoint_dir(spark, os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"))
    return scratch_path(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps don't repeat its work, nor does a lost executor."""
    path = new_folder(df.sparkSession, name)
    send_small_batches(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keys(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Distinct keys to select rows by: sent to every executor if there are at most ``most``, else joined by a shuffle."""
    found = stored(df.distinct(), "keys")
    return F.broadcast(found) if found.count() <= most else found


def hash_bitmap(hashed: DataFrame, column: Column) -> np.ndarray:
    """A bitmap, by their last bits, of the 64-bit hashes in a column."""
    slot = column.bitwiseAND((1 << FILTER_BITS) - 1)
    pages = hashed.groupBy(F.shiftright(slot, _PAGE).alias("page")).agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << _PAGE) - 1)).alias("bits"))
    bitmap = np.zeros((1 << FILTER_BITS - _PAGE, 1 << _PAGE - 3), np.uint8)
    for page, bits in pages.toLocalIterator():
        bitmap[page] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the bitmap: never false for one that is."""
    slot = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
