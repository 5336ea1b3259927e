"""Per-customer views of the feed: current look-back values for online scoring, and velocity alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import transactions as tx
from cardwatch.operators.features import lookback_features
from cardwatch.plans.common import load, workspace
from cardwatch.sources.tables import replace_table

# One more day than the feed covers.
SNAPSHOT_TIME = "2026-01-22 00:00:00"


def online_feature_snapshot(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_TIME,
                            out_dir: str | None = None) -> DataFrame:
    """Publish the look-back values that a transaction at ``as_of`` (UTC) would get, one row per customer.

    Customers without a transaction in the week before ``as_of`` have no row.
    The snapshot replaces the previous one.
    """
    now, at = F.lit(as_of).cast("timestamp"), F.col("event_ts")
    week = load(spark, data_dir, "card_txns").where(
        F.col("customer_id").isNotNull() & (at < now) & (at >= now - F.expr("INTERVAL 7 DAYS")))
    last_day, last_hour = at >= now - F.expr("INTERVAL 1 DAY"), at >= now - F.expr("INTERVAL 1 HOUR")
    snapshot = tx.distinct_transactions(week).groupBy("customer_id").agg(
        F.max("event_ts").alias("last_event_ts"),
        F.count_if(last_hour).alias("txn_count_1h"), F.count_if(last_day).alias("txn_count_24h"),
        F.coalesce(F.sum(F.when(last_day, F.col("amount"))), F.lit(0.0)).alias("amount_sum_24h"),
        F.avg("amount").alias("amount_mean_7d"),
        F.coalesce(F.stddev_samp("amount"), F.lit(1.0)).alias("amount_std_7d"))
    path = os.path.join(workspace(spark, data_dir, out_dir), "online_features")
    replace_table(snapshot.withColumn("as_of", now).select(
        "customer_id", "as_of", "last_event_ts", "txn_count_1h", "txn_count_24h", "amount_sum_24h", "amount_mean_7d",
        "amount_std_7d"), path)
    return spark.read.parquet(path)


ONLINE_FEATURE_SNAPSHOT_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) *, TIMESTAMP '2026-01-22' AS as_of FROM card_txns
           WHERE customer_id IS NOT NULL AND event_ts >= TIMESTAMP '2026-01-15' AND event_ts < TIMESTAMP '2026-01-22')
SELECT customer_id, as_of, max(event_ts) AS last_event_ts,
  count(*) FILTER (WHERE event_ts >= as_of - INTERVAL 1 HOUR) AS txn_count_1h,
  count(*) FILTER (WHERE event_ts >= as_of - INTERVAL 1 DAY) AS txn_count_24h,
  coalesce(sum(amount) FILTER (WHERE event_ts >= as_of - INTERVAL 1 DAY), 0.0) AS amount_sum_24h,
  avg(amount) AS amount_mean_7d, coalesce(stddev_samp(amount), 1.0) AS amount_std_7d
FROM t GROUP BY customer_id, as_of
"""


def customer_velocity_alerts(spark: SparkSession, data_dir: str, multiple: float = 24.0) -> DataFrame:
    """Customers with more transactions in an hour than ``multiple`` times their own hourly rate of the past week.

    An alert is a transaction whose preceding hour exceeds that rate.  The
    feed's first week raises none, because its weekly counts are incomplete.
    """
    raw = load(spark, data_dir, "card_txns").where(F.col("event_ts").isNotNull() & F.col("customer_id").isNotNull())
    first_whole_week = tx.first_event_time(raw) + F.expr("INTERVAL 7 DAYS")
    fast = F.col("txn_count_1h") > F.lit(multiple) * F.col("txn_count_7d") / 168
    alerts = lookback_features(raw).where(fast & (F.col("event_ts") >= first_whole_week))
    peak = F.max(F.struct("txn_count_1h", (-F.unix_micros("event_ts")).alias("earliest"), "event_ts", "txn_count_7d"))
    return alerts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("event_ts").alias("first_alert_at"),
        F.max("event_ts").alias("last_alert_at"), peak.alias("peak")).select(
        "customer_id", "alerts", "first_alert_at", "last_alert_at", F.col("peak.event_ts").alias("peak_at"),
        F.col("peak.txn_count_1h").alias("peak_hourly_count"), F.col("peak.txn_count_7d").alias("peak_weekly_count"))


CUSTOMER_VELOCITY_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) transaction_id, customer_id, event_ts FROM card_txns
           WHERE event_ts IS NOT NULL AND customer_id IS NOT NULL),
c AS (SELECT *,
        count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(event_ts)
                       RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS h,
        count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(event_ts)
                       RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) AS w
      FROM t)
SELECT customer_id, count(*) AS alerts, min(event_ts) AS first_alert_at, max(event_ts) AS last_alert_at,
  arg_max(event_ts, (h, -epoch_us(event_ts))) AS peak_at, max(h) AS peak_hourly_count,
  arg_max(w, (h, -epoch_us(event_ts))) AS peak_weekly_count
FROM c WHERE h > 24 * w / 168 AND event_ts >= (SELECT min(event_ts) FROM t) + INTERVAL 7 DAY
GROUP BY customer_id
"""
