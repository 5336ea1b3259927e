"""Keyed feature tables: Parquet data plus a small metadata table beside it.

A feature table declares primary-key columns and a time key.  Publishing
refuses data whose primary key repeats or is null, replaces earlier contents,
and records the keys and a description in ``<path>/_metadata_table`` (a
one-row JSON table, ignored by Parquet readers of ``<path>``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.tables import replace_table


class DuplicateKeyError(ValueError):
    """The primary key of a feature table repeats or holds nulls."""


def check_primary_key(df: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateKeyError`` if any key column is null or a key repeats (one aggregate job)."""
    null_key = F.greatest(F.lit(False), *[F.col(k).isNull() for k in keys])
    stats = df.groupBy(*keys).count().agg(
        F.sum(F.when(null_key, F.col("count"))).alias("nulls"), F.count_if(F.col("count") > 1).alias("repeated")).first()
    if stats["nulls"]:
        raise DuplicateKeyError(f"{stats['nulls']} rows have a null primary key {keys}")
    if stats["repeated"]:
        raise DuplicateKeyError(f"{stats['repeated']} values of primary key {keys} repeat")


def write_feature_table(df: DataFrame, path: str, primary_keys: list[str], time_key: str,
                        description: str) -> None:
    """Write the rows once, check their key as written, record keys and description, then replace the table."""
    spark = df.sparkSession
    meta = {"primary_keys": primary_keys, "timestamp_keys": [time_key], "description": description,
            "columns": df.columns}

    def complete(new: str) -> None:
        check_primary_key(spark.read.schema(df.schema).parquet(new), primary_keys)
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{new}/_metadata_table")

    replace_table(df, path, before=complete)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """The published feature rows."""
    return spark.read.parquet(path)


def feature_table_metadata(spark: SparkSession, path: str) -> dict:
    """Keys, time key and description recorded when the table was published."""
    return json.loads(spark.read.text(f"{path}/_metadata_table").first()[0])
