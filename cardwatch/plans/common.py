"""Shared plumbing of the jobs: input tables, the output workspace and SQL snippets for checks."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import ensure_checkpoint_dir
from cardwatch.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The whole input table ``name`` under ``data_dir`` (the job's checkpoint folder is ensured first)."""
    workspace(spark, data_dir)
    return read_table(spark, data_dir, name)


def workspace(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Folder for the tables and models a job writes.

    ``out_dir`` wins; otherwise a folder under the session's warehouse named
    after the input folder and a hash of its full path, so outputs of
    different inputs never mix.  The
    session's checkpoint folder is used as configured, and set beside the
    workspace only when the session has none.
    """
    if out_dir is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        full = os.path.normpath(data_dir) if "://" in data_dir else os.path.abspath(data_dir)
        tag = f"{os.path.basename(full) or 'data'}-{hashlib.sha256(full.encode()).hexdigest()[:12]}"
        out_dir = os.path.join(warehouse.replace("file:", ""), "cardwatch", tag)
    ensure_checkpoint_dir(spark, os.path.join(out_dir, "_checkpoints"))
    return out_dir


def week_label_sql(ts: str, table: str = "card_txns") -> str:
    """DuckDB expression of the Monday-based ``week_NN`` label of ``ts`` (for checks)."""
    return (f"printf('week_%02d', date_diff('day', date_trunc('week', (SELECT min(event_ts) FROM {table})), "
            f"date_trunc('week', {ts})) // 7)")


# DuckDB view of distinct transactions with an event time and their week batch (for checks).
TIMED_TXNS_SQL = (
    "SELECT DISTINCT ON (transaction_id) *, " + week_label_sql("event_ts") + " AS batch "
    "FROM card_txns WHERE event_ts IS NOT NULL"
)
