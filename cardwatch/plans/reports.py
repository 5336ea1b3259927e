"""Feed and label reports over the raw transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import transactions as tx
from cardwatch.plans.common import TIMED_TXNS_SQL, load, week_label_sql


def week_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly batch label of every distinct transaction with an event time."""
    return tx.week_batches(load(spark, data_dir, "card_txns"))


WEEK_BATCH_SQL = f"SELECT transaction_id, batch FROM ({TIMED_TXNS_SQL})"


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions, labelled ones, frauds and the fraud rate."""
    return tx.label_summary(load(spark, data_dir, "card_txns"))


LABEL_SUMMARY_SQL = """
SELECT count(*) AS rows, count(is_fraud) AS labelled_rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
       CASE WHEN count(is_fraud) > 0 THEN count(*) FILTER (WHERE is_fraud = 1) / count(is_fraud) END AS fraud_rate
FROM (SELECT DISTINCT ON (transaction_id) * FROM card_txns)
"""


def label_summary_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly batch: transactions, labelled ones, frauds and fraud rate."""
    return tx.label_summary_by_week(load(spark, data_dir, "card_txns"))


LABEL_SUMMARY_BY_WEEK_SQL = f"""
SELECT batch, count(*) AS rows, count(is_fraud) AS labelled_rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
       CASE WHEN count(is_fraud) > 0 THEN count(*) FILTER (WHERE is_fraud = 1) / count(is_fraud) END AS fraud_rate
FROM ({TIMED_TXNS_SQL}) GROUP BY batch
"""


def preview_transactions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct transactions by event time, then id."""
    return tx.preview(load(spark, data_dir, "card_txns"), n)


PREVIEW_TRANSACTIONS_SQL = """
SELECT transaction_id, event_ts, customer_id, amount, merchant_category, channel, is_fraud, received_at
FROM (SELECT DISTINCT ON (transaction_id) * FROM card_txns WHERE event_ts IS NOT NULL)
ORDER BY event_ts, transaction_id LIMIT 5
"""


def baseline_batch(spark: SparkSession, data_dir: str, baseline: str | None = None) -> DataFrame:
    """Number of weekly batches, the monitoring baseline and its size."""
    return tx.baseline_batch(tx.week_batches(load(spark, data_dir, "card_txns")), baseline)


BASELINE_BATCH_SQL = f"""
WITH b AS (SELECT batch, count(*) AS n FROM ({TIMED_TXNS_SQL}) GROUP BY batch),
c AS (SELECT count(*) AS n_batches, min(batch) FILTER (WHERE batch LIKE 'week\\_%' ESCAPE '\\') AS baseline_batch FROM b)
SELECT n_batches, baseline_batch, coalesce((SELECT n FROM b WHERE b.batch = c.baseline_batch), 0) AS baseline_rows
FROM c
"""


def null_profile_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly batch (null time is its own batch): how many transactions miss each field."""
    return tx.null_profile_by_week(load(spark, data_dir, "card_txns"))


NULL_PROFILE_BY_WEEK_SQL = f"""
SELECT CASE WHEN event_ts IS NOT NULL THEN {week_label_sql('event_ts')} END AS batch,
  count(*) AS transactions, count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
  count(*) FILTER (WHERE amount IS NULL) AS null_amount, count(*) FILTER (WHERE merchant_category IS NULL) AS null_category,
  count(*) FILTER (WHERE channel IS NULL) AS null_channel, count(*) FILTER (WHERE is_fraud IS NULL) AS null_label
FROM (SELECT DISTINCT ON (transaction_id) * FROM card_txns) GROUP BY 1
"""


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly batch: feed rows, transactions, extra copies and re-sent ids."""
    return tx.redelivery_report(load(spark, data_dir, "card_txns"))


REDELIVERY_REPORT_SQL = f"""
WITH r AS (SELECT CASE WHEN event_ts IS NOT NULL THEN {week_label_sql('event_ts')} END AS batch,
                  transaction_id FROM card_txns),
p AS (SELECT batch, transaction_id, count(*) AS copies FROM r GROUP BY ALL)
SELECT batch, sum(copies)::BIGINT AS rows, count(*) AS transactions,
       (sum(copies) - count(*))::BIGINT AS extra_copies, count(*) FILTER (WHERE copies > 1) AS repeated_ids
FROM p GROUP BY batch
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly batch: delay from event to feed arrival, in bands, and the worst delay."""
    return tx.late_arrival_profile(load(spark, data_dir, "card_txns"))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH t AS (SELECT batch, epoch_us(received_at) - epoch_us(event_ts) AS d FROM ({TIMED_TXNS_SQL}))
SELECT batch, count(*) AS transactions, count(*) FILTER (WHERE d < 3600000000) AS within_1h,
  count(*) FILTER (WHERE d >= 3600000000 AND d < 172800000000) AS within_48h, count(*) FILTER (WHERE d >= 172800000000) AS later,
  max(d) / 3600000000.0 AS max_delay_hours
FROM t GROUP BY batch
"""


def category_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-canonical merchant category values with their length, rows and likely meaning."""
    return tx.category_text_audit(load(spark, data_dir, "card_txns"))


def fraud_rate_by_category_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud counts and rates per weekly batch and merchant category as stored."""
    return tx.fraud_rate_by_category_week(load(spark, data_dir, "card_txns"))


FRAUD_RATE_BY_CATEGORY_WEEK_SQL = f"""
SELECT batch, merchant_category, count(*) AS rows, count(is_fraud) AS labelled,
  count(*) FILTER (WHERE is_fraud = 1) AS frauds,
  CASE WHEN count(is_fraud) > 0 THEN count(*) FILTER (WHERE is_fraud = 1) / count(is_fraud) END AS fraud_rate,
  coalesce(sum(amount), 0.0) AS total_amount
FROM ({TIMED_TXNS_SQL}) GROUP BY ALL
"""


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with most transactions and their share: the size of key skew."""
    return tx.top_customers(load(spark, data_dir, "card_txns"), k)


TOP_CUSTOMERS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM card_txns WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, count(*) AS transactions, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
             min(event_ts) AS first_ts, max(event_ts) AS last_ts FROM t GROUP BY customer_id)
SELECT customer_id, CAST(row_number() OVER (ORDER BY transactions DESC, customer_id) AS INTEGER) AS rank,
  transactions, transactions / (SELECT sum(transactions) FROM c) AS share, frauds, first_ts, last_ts
FROM c ORDER BY transactions DESC, customer_id LIMIT 10
"""
