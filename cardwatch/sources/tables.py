"""Declared schemas of the input tables, readers and table sinks.

Inputs are Parquet folders or files named after the table under one root
folder.  Timestamps are stored zone-less; they are read as ``timestamp`` in a
UTC session so that time arithmetic works on instants.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardwatch.session import use_utc

CARD_TXNS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("is_fraud", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

SCORE_LOG = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_version", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("fraud_probability", T.DoubleType()),
])

METRICS_STRUCT = T.StructType([
    T.StructField("pr_auc", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("best_threshold", T.DoubleType()),
    T.StructField("incumbent_pr_auc", T.DoubleType()),
])

MODEL_VERSIONS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("trained_until", T.TimestampType()),
    T.StructField("feature_order", T.ArrayType(T.StringType())),
    T.StructField("params", T.StringType()),
    T.StructField("metrics", METRICS_STRUCT),
    T.StructField("origin", T.StringType()),
])

MODEL_TREES = T.StructType([
    T.StructField("tree_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("round", T.LongType()),
    T.StructField("splits", T.ArrayType(T.StructType([
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("category", T.StringType()),
    ]))),
    T.StructField("leaves", T.ArrayType(T.DoubleType())),
])

ALIAS_EVENTS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("set_at", T.TimestampType()),
    T.StructField("set_by", T.StringType()),
])

METRIC_HISTORY = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("alert", T.StringType()),
    T.StructField("checked_at", T.TimestampType()),
    T.StructField("model_version", T.LongType()),
])

SCHEMAS = {
    "card_txns": CARD_TXNS,
    "score_log": SCORE_LOG,
    "model_versions": MODEL_VERSIONS,
    "model_trees": MODEL_TREES,
    "alias_events": ALIAS_EVENTS,
    "metric_history": METRIC_HISTORY,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a whole input table with its declared schema (no inference, no sampling)."""
    use_utc(spark)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, before: Callable[[str], None] | None = None) -> None:
    """Replace the whole table at ``path``: write the new one beside it, then switch by rename.

    ``before`` gets the folder of the new table and may check or complete it; if it raises, the new table goes and the
    old one stays.  So does a write that stops halfway, and ``df`` may read the table that it replaces.  The replaced
    contents stay beside the table as ``<path>-until-<id>``, to go back to or to delete by the store's own rules.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex[:12]
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    table, new, old = hadoop(path), hadoop(f"{path}-new-{run}"), hadoop(f"{path}-until-{run}")
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        df.write.partitionBy(*partition_by or []).parquet(f"{path}-new-{run}")
        if before:
            before(f"{path}-new-{run}")
    except Exception:
        files.delete(new, True)
        raise
    replaced = files.exists(table)
    if replaced and not files.rename(table, old):
        raise OSError(f"{path} can't be replaced; the new table is {new}")
    if not files.rename(new, table):
        if replaced:
            files.rename(old, table)
        raise OSError(f"{path} can't be replaced; the new table is {new}")


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``, so a rerun replaces its own rows."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)
