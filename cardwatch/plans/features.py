"""Clean transactions, feature tables, point-in-time training sets and splits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import features as fe
from cardwatch.operators import split as sp
from cardwatch.operators import transactions as tx
from cardwatch.operators.asof import asof_join, previous_row
from cardwatch.operators.registry import champion_versions
from cardwatch.plans.common import load, workspace
from cardwatch.sources.feature_store import write_feature_table
from cardwatch.sources.tables import CARD_TXNS, replace_table, table_path

FEATURE_TABLE_DESCRIPTION = ("Point-in-time fraud features per transaction: velocity counts, 24-hour "
                             "spend, amount deviation from the customer's past week, time of day.")


def transactions_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw feed into the clean transactions table; rows without event time are quarantined.

    Re-sent copies count once.  The clean table and the quarantine table are
    replaced on every run, so a rerun after a stop yields the same tables.
    Row count and fraud rate go to ``transactions_report``.  Returns the clean table as written.
    """
    root = workspace(spark, data_dir, out_dir)
    raw = spark.read.schema(CARD_TXNS).parquet(table_path(data_dir, "card_txns"))
    txns = tx.distinct_transactions(raw)
    clean_path, quarantine_path = os.path.join(root, "transactions"), os.path.join(root, "transactions_quarantine")
    replace_table(txns.where(F.col("event_ts").isNotNull()), clean_path)
    replace_table(txns.where(F.col("event_ts").isNull()), quarantine_path)
    clean = spark.read.schema(CARD_TXNS).parquet(clean_path)
    replace_table(ingest_report(clean), os.path.join(root, "transactions_report"))
    return clean


def ingest_report(clean: DataFrame) -> DataFrame:
    """Row count and fraud rate of labelled rows of a clean transactions table."""
    return tx.label_summary(clean).select("rows", "fraud_rate")


TRANSACTIONS_INGEST_SQL = """
SELECT DISTINCT ON (transaction_id) transaction_id, event_ts, customer_id, amount, merchant_category,
  channel, is_fraud, received_at
FROM card_txns WHERE event_ts IS NOT NULL
"""


def feature_rows(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    """Look-back features (and carried label) of every distinct transaction with an event time."""
    return fe.lookback_features(load(spark, data_dir, "card_txns"), **kwargs)


def feature_table_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the feature table and publish it keyed by (transaction_id, event_ts); return it as written."""
    root = workspace(spark, data_dir, out_dir)
    path = os.path.join(root, "txn_features")
    table = fe.feature_table(load(spark, data_dir, "card_txns"))
    write_feature_table(table, path, ["transaction_id", "event_ts"], "event_ts", FEATURE_TABLE_DESCRIPTION)
    return spark.read.parquet(path)


FEATURE_TABLE_BUILD_SQL = fe.FEATURE_TABLE_SQL


def amount_mean_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the customer's non-null amounts over the 7 days before each transaction."""
    return feature_rows(spark, data_dir).select("transaction_id", "amount_mean_7d")


AMOUNT_MEAN_7D_SQL = fe.AMOUNT_MEAN_7D_SQL


def amount_std_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of the customer's amounts over the 7 days before each transaction (1 below two)."""
    return feature_rows(spark, data_dir).select("transaction_id", "amount_std_7d")


AMOUNT_STD_7D_SQL = fe.AMOUNT_STD_7D_SQL


def asof_previous_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's customer's latest strictly earlier transaction and the gap since it."""
    txns = tx.timed_transactions(load(spark, data_dir, "card_txns"))
    prev = previous_row(txns.select("transaction_id", "customer_id", "event_ts", "amount"),
                        "customer_id", "event_ts", "transaction_id", ["amount"])
    gap = (F.unix_micros("event_ts") - F.unix_micros("prev_event_ts")) / F.lit(1e6)
    return prev.select("transaction_id", "customer_id", "event_ts", "prev_transaction_id", "prev_event_ts",
                       "prev_amount", gap.alias("gap_seconds"))


ASOF_PREVIOUS_TRANSACTION_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM card_txns WHERE event_ts IS NOT NULL),
m AS (
  SELECT a.transaction_id, arg_max(b.transaction_id, (b.event_ts, b.transaction_id)) AS prev_id
  FROM t a JOIN t b ON a.customer_id = b.customer_id AND b.event_ts < a.event_ts
  GROUP BY a.transaction_id
)
SELECT t.transaction_id, t.customer_id, t.event_ts, p.transaction_id AS prev_transaction_id,
  p.event_ts AS prev_event_ts, p.amount AS prev_amount,
  (epoch_us(t.event_ts) - epoch_us(p.event_ts)) / 1e6 AS gap_seconds
FROM t LEFT JOIN m USING (transaction_id) LEFT JOIN t p ON p.transaction_id = m.prev_id
"""


def feature_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their transaction's label (null while it has not arrived).

    Features are computed from the same distinct transactions, which carry
    their label, so attaching it needs no second shuffle.
    """
    rows = feature_rows(spark, data_dir)
    return rows.select("transaction_id", "event_ts", *fe.MODEL_INPUTS, "is_fraud")


FEATURE_LABEL_JOIN_SQL = f"""
SELECT f.transaction_id, f.event_ts, f.amount, f.amount_zscore, f.txn_count_1h, f.txn_count_24h,
  f.amount_sum_24h, f.merchant_category, f.channel, f.is_night, t.is_fraud
FROM ({fe.FEATURE_TABLE_SQL}) f
LEFT JOIN (SELECT DISTINCT ON (transaction_id) transaction_id, is_fraud FROM card_txns) t USING (transaction_id)
"""


def label_rows(raw: DataFrame) -> DataFrame:
    """Distinct labelled transactions with an event time: ``transaction_id, event_ts, is_fraud``."""
    txns = tx.timed_transactions(raw).where(F.col("is_fraud").isNotNull())
    return tx.label_spine(txns)


def training_set(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Point-in-time training rows: the latest feature row at or before each label's time.

    Keys and the customer are dropped; the label's time stays for a later split.
    """
    inputs = [c for c in fe.MODEL_INPUTS]
    matched = asof_join(labels, features.select("transaction_id", F.col("event_ts").alias("feature_ts"), *inputs),
                        ["transaction_id"], "event_ts", "feature_ts", inputs)
    return matched.select("event_ts", *inputs, "is_fraud")


def training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training set of labelled transactions joined point-in-time to the feature table."""
    raw = load(spark, data_dir, "card_txns")
    return training_set(label_rows(raw), fe.feature_table(raw))


TRAINING_SET_BUILD_SQL = f"""
WITH l AS (SELECT DISTINCT ON (transaction_id) transaction_id, event_ts, is_fraud FROM card_txns
           WHERE event_ts IS NOT NULL AND is_fraud IS NOT NULL),
f AS ({fe.FEATURE_TABLE_SQL})
SELECT l.event_ts, f.amount, f.amount_zscore, f.txn_count_1h, f.txn_count_24h, f.amount_sum_24h,
  f.merchant_category, f.channel, f.is_night, l.is_fraud
FROM l ASOF LEFT JOIN f ON l.transaction_id = f.transaction_id AND l.event_ts >= f.event_ts
"""


def split_rows(raw: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Distinct labelled transactions with an event time, marked train or holdout by time."""
    txns = tx.timed_transactions(raw).where(F.col("is_fraud").isNotNull())
    return sp.time_split(txns, fraction)


def time_split(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """``transaction_id, split``: the oldest 80% of labelled transactions train, the rest are held out."""
    return split_rows(load(spark, data_dir, "card_txns"), fraction).select("transaction_id", "split")


_SPLIT_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM card_txns
           WHERE event_ts IS NOT NULL AND is_fraud IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY event_ts, transaction_id) AS rn, count(*) OVER () AS n FROM t)
"""

TIME_SPLIT_SQL = _SPLIT_SQL + """
SELECT transaction_id, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'holdout' END AS split FROM r
"""


def class_weight(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """Negatives, positives and the positive-class weight of the training part."""
    train = split_rows(load(spark, data_dir, "card_txns"), fraction).where(F.col("split") == "train")
    return sp.class_weight(train)


CLASS_WEIGHT_SQL = _SPLIT_SQL + """
SELECT count(*) FILTER (WHERE is_fraud = 0) AS negatives, count(*) FILTER (WHERE is_fraud = 1) AS positives,
  count(*) FILTER (WHERE is_fraud = 0) / greatest(count(*) FILTER (WHERE is_fraud = 1), 1) AS pos_weight
FROM r WHERE rn <= floor(0.8 * n)
"""


def category_encoding(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """Index table of merchant category and channel learnt from the training part."""
    train = split_rows(load(spark, data_dir, "card_txns"), fraction).where(F.col("split") == "train")
    return sp.category_index(train, fe.CATEGORICAL_INPUTS)


CATEGORY_ENCODING_SQL = _SPLIT_SQL + """
, tr AS (SELECT * FROM r WHERE rn <= floor(0.8 * n)),
v AS (SELECT 'merchant_category' AS "column", merchant_category AS value FROM tr WHERE merchant_category IS NOT NULL
      UNION SELECT 'channel', channel FROM tr WHERE channel IS NOT NULL)
SELECT "column", value, row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "binary") - 1 AS index FROM v
UNION ALL SELECT "column", NULL, count(*) FROM v GROUP BY "column"
"""


def gate_holdout(spark: SparkSession, data_dir: str, model_name: str = "txn_risk",
                 fraction: float = 0.8) -> DataFrame:
    """Newest 20% of labelled transactions that are later than the champion's training cut-off."""
    rows = split_rows(load(spark, data_dir, "card_txns"), fraction).where(F.col("split") == "holdout")
    champ = champion_versions(load(spark, data_dir, "alias_events")).where(F.col("model_name") == model_name)
    versions = load(spark, data_dir, "model_versions").select(
        "model_name", F.col("version"), "trained_until").dropDuplicates(["model_name", "version"])
    cutoff = champ.join(versions, ["model_name", "version"], "left").select(F.max("trained_until")).scalar()
    kept = rows.where(cutoff.isNull() | (F.col("event_ts") > cutoff))
    return kept.select("transaction_id", "event_ts", "is_fraud")


GATE_HOLDOUT_SQL = _SPLIT_SQL + """
, champ AS (SELECT arg_max(version, (set_at, version)) AS version FROM alias_events
            WHERE model_name = 'txn_risk' AND alias = 'champion'),
cut AS (SELECT max(trained_until) AS c FROM model_versions
        WHERE model_name = 'txn_risk' AND version = (SELECT version FROM champ))
SELECT transaction_id, event_ts, is_fraud FROM r
WHERE rn > floor(0.8 * n) AND ((SELECT c FROM cut) IS NULL OR event_ts > (SELECT c FROM cut))
"""
