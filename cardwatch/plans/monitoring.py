"""Drift and quality monitoring of weekly batches against a baseline batch.

Monitored columns: the five numeric model inputs and the two categorical
ones from the feature table, and the served fraud probability.  The
baseline is ``week_00`` unless given.  All statistics are grouped by batch
and feature inside one plan each; the full monitoring run materialises the
monitored rows once and derives every metric from them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import alerts as al
from cardwatch.operators import drift as dr
from cardwatch.operators import scores as sc
from cardwatch.operators import transactions as tx
from cardwatch.operators.features import (CATEGORICAL_INPUTS, FEATURE_TABLE_SQL, NUMERIC_INPUTS,
                                          lookback_features)
from cardwatch.operators.ranking import ranking_metrics
from cardwatch.plans.common import TIMED_TXNS_SQL, load, workspace
from cardwatch.plans.models import drifted_batch_append, weekly_batch_scoring
from cardwatch.session import cut_lineage, materialize
from cardwatch.sources.tables import replace_partitions

BASELINE = "week_00"


def feature_batches(raw: DataFrame) -> DataFrame:
    """Feature rows of every distinct timed transaction with its week batch."""
    return tx.with_week_batch(lookback_features(raw), tx.first_event_time(raw))


def numeric_values(feats: DataFrame) -> DataFrame:
    """``batch, feature, value`` rows of the five numeric inputs (nulls dropped)."""
    return dr.to_long(feats, ["batch"], NUMERIC_INPUTS)


def category_batches(raw: DataFrame) -> DataFrame:
    """Merchant category and channel of every distinct timed transaction with its week batch (no windows)."""
    txns = tx.timed_transactions(raw).select("transaction_id", "event_ts", *CATEGORICAL_INPUTS)
    return tx.with_week_batch(txns, tx.first_event_time(raw))


def categorical_values(feats: DataFrame) -> DataFrame:
    """``batch, feature, value`` rows of merchant category and channel, as stored (nulls dropped)."""
    return dr.to_long(feats, ["batch"], CATEGORICAL_INPUTS, cast=None)


def served_values(score_log: DataFrame, raw: DataFrame) -> DataFrame:
    """``batch, feature, value`` rows of the served fraud probability (nulls dropped)."""
    served = sc.served_transactions(score_log, raw)
    return served.select("batch", F.lit("fraud_probability").alias("feature"),
                         F.col("fraud_probability").alias("value")).where(F.col("value").isNotNull())


def _monitored_numeric(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Numeric monitored values of one batch or all, materialised once for the passes that read them."""
    raw = load(spark, data_dir, "card_txns")
    values = numeric_values(feature_batches(raw)).unionByName(served_values(load(spark, data_dir, "score_log"), raw))
    return materialize(values if batch is None else values.where(F.col("batch") == batch))


def _numeric_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five numeric model inputs of all batches in long form, materialised once."""
    return materialize(numeric_values(feature_batches(load(spark, data_dir, "card_txns"))))


def quantile_edges(spark: SparkSession, data_dir: str, baseline: str = BASELINE) -> DataFrame:
    """Exact decile edges of each monitored numeric column from the baseline batch."""
    values = _monitored_numeric(spark, data_dir, baseline)
    return dr.decile_edges(values, ["feature"])


# DuckDB: monitored numeric values per batch in long form (for checks).
MONITORED_SQL = f"""
WITH f AS ({{features}}),
tt AS ({TIMED_TXNS_SQL}),
fb AS (SELECT f.*, tt.batch FROM f JOIN tt USING (transaction_id)),
sv AS (SELECT transaction_id,
         arg_min_null(fraud_probability, (scored_at, model_version, fraud_probability IS NULL, fraud_probability)) AS p
       FROM score_log GROUP BY transaction_id),
num AS (
  UNPIVOT (SELECT batch, amount::DOUBLE AS amount, amount_zscore::DOUBLE AS amount_zscore,
                  txn_count_1h::DOUBLE AS txn_count_1h, txn_count_24h::DOUBLE AS txn_count_24h,
                  amount_sum_24h::DOUBLE AS amount_sum_24h FROM fb)
  ON amount, amount_zscore, txn_count_1h, txn_count_24h, amount_sum_24h INTO NAME feature VALUE value
),
pred AS (SELECT tt.batch, 'fraud_probability' AS feature, sv.p AS value FROM tt JOIN sv USING (transaction_id)
         WHERE sv.p IS NOT NULL),
vals AS (SELECT * FROM num WHERE value IS NOT NULL UNION ALL SELECT * FROM pred),
edges AS (SELECT feature, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q
          FROM vals WHERE batch = 'week_00' GROUP BY feature)
"""


def _monitored_sql() -> str:
    return MONITORED_SQL.replace("{features}", FEATURE_TABLE_SQL)


QUANTILE_EDGES_SQL = _monitored_sql() + """
SELECT feature, CAST(i AS INTEGER) AS edge_index,
  CASE WHEN i = 0 THEN '-inf'::DOUBLE WHEN i = 10 THEN 'inf'::DOUBLE ELSE q[i] END AS edge
FROM edges, range(0, 11) r(i)
"""


def _shares(values: DataFrame, baseline: str, edges_fn=dr.decile_edges) -> tuple[DataFrame, DataFrame]:
    edges = edges_fn(values.where(F.col("batch") == baseline), ["feature"])
    arrays = dr.edge_arrays(edges, ["feature"])
    return dr.bin_shares(values, arrays, ["feature"], ["batch", "feature"]), arrays


def histogram_shares(spark: SparkSession, data_dir: str, baseline: str = BASELINE) -> DataFrame:
    """Floored share of every batch's values in each baseline decile bin, per monitored numeric column."""
    shares, _ = _shares(_monitored_numeric(spark, data_dir), baseline)
    return shares


HISTOGRAM_SHARES_SQL = _monitored_sql() + """
, binned AS (SELECT v.batch, v.feature, len(list_filter(e.q, lambda x: x <= v.value)) AS bin
             FROM vals v JOIN edges e USING (feature)),
tot AS (SELECT batch, feature, count(*) AS n FROM binned GROUP BY ALL),
cnt AS (SELECT batch, feature, bin, count(*) AS c FROM binned GROUP BY ALL)
SELECT tot.batch, tot.feature, CAST(b.i AS INTEGER) AS bin, greatest(coalesce(cnt.c, 0) / tot.n, 1e-6) AS share
FROM tot CROSS JOIN range(0, 10) b(i)
LEFT JOIN cnt ON cnt.batch = tot.batch AND cnt.feature = tot.feature AND cnt.bin = b.i
"""


def psi_numeric(spark: SparkSession, data_dir: str, baseline: str = BASELINE) -> DataFrame:
    """PSI of each numeric model input per batch against the baseline's decile bins."""
    shares, _ = _shares(_numeric_inputs(spark, data_dir), baseline)
    return dr.psi_between(shares, ["feature"], "batch", baseline).select("batch", "feature", "psi")


PSI_SQL_TAIL = """
, binned AS (SELECT v.batch, v.feature, len(list_filter(e.q, lambda x: x <= v.value)) AS bin
             FROM vals v JOIN edges e USING (feature)),
tot AS (SELECT batch, feature, count(*) AS n FROM binned GROUP BY ALL),
cnt AS (SELECT batch, feature, bin, count(*) AS c FROM binned GROUP BY ALL),
sh AS (SELECT tot.batch, tot.feature, b.i AS bin, greatest(coalesce(cnt.c, 0) / tot.n, 1e-6) AS share
       FROM tot CROSS JOIN range(0, 10) b(i)
       LEFT JOIN cnt ON cnt.batch = tot.batch AND cnt.feature = tot.feature AND cnt.bin = b.i),
psi AS (SELECT c.batch, c.feature, sum((c.share - r.share) * ln(c.share / r.share)) AS psi
        FROM sh c JOIN sh r ON r.batch = 'week_00' AND r.feature = c.feature AND r.bin = c.bin
        WHERE c.batch <> 'week_00' GROUP BY ALL)
"""

PSI_NUMERIC_SQL = _monitored_sql() + PSI_SQL_TAIL + "SELECT batch, feature, psi FROM psi WHERE feature <> 'fraud_probability'"


def prediction_psi(spark: SparkSession, data_dir: str, baseline: str = BASELINE) -> DataFrame:
    """PSI of the served fraud probability per batch against the baseline's decile bins."""
    raw = load(spark, data_dir, "card_txns")
    shares, _ = _shares(materialize(served_values(load(spark, data_dir, "score_log"), raw)), baseline)
    return dr.psi_between(shares, ["feature"], "batch", baseline).select("batch", "psi")


PREDICTION_PSI_SQL = _monitored_sql() + PSI_SQL_TAIL + "SELECT batch, psi FROM psi WHERE feature = 'fraud_probability'"


def ks_test(spark: SparkSession, data_dir: str, baseline: str = BASELINE) -> DataFrame:
    """Two-sample KS statistic and asymptotic p-value of each numeric input per batch against the baseline."""
    return dr.ks_two_sample(_numeric_inputs(spark, data_dir), baseline)


KS_TEST_SQL = _monitored_sql() + """
, nv AS (SELECT * FROM vals WHERE feature <> 'fraud_probability'),
n AS (SELECT feature, count(*) AS n FROM nv WHERE batch = 'week_00' GROUP BY feature),
m AS (SELECT batch, feature, count(*) AS m FROM nv WHERE batch <> 'week_00' GROUP BY ALL),
bc AS (SELECT feature, value, sum(count(*)) OVER (PARTITION BY feature ORDER BY value) AS ble
       FROM nv WHERE batch = 'week_00' GROUP BY feature, value),
cc AS (SELECT batch, feature, value, sum(count(*)) OVER (PARTITION BY batch, feature ORDER BY value) AS cle
       FROM nv WHERE batch <> 'week_00' GROUP BY batch, feature, value),
pts AS (SELECT DISTINCT m.batch, m.feature, x.value FROM m JOIN (SELECT DISTINCT feature, value FROM nv) x
        ON x.feature = m.feature),
gaps AS (SELECT p.batch, p.feature, abs(coalesce(b.ble, 0) / n.n - coalesce(c.cle, 0) / m.m) AS g, n.n, m.m
         FROM pts p
         ASOF LEFT JOIN bc b ON p.feature = b.feature AND p.value >= b.value
         ASOF LEFT JOIN cc c ON p.batch = c.batch AND p.feature = c.feature AND p.value >= c.value
         JOIN n ON n.feature = p.feature JOIN m ON m.batch = p.batch AND m.feature = p.feature),
d AS (SELECT batch, feature, max(g) AS d, any_value(n) AS n, any_value(m) AS m FROM gaps GROUP BY ALL),
l AS (SELECT *, d * sqrt(n * m / (n + m)) AS lam FROM d)
SELECT batch, feature, d,
  CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END
      * exp(-2 * k * k * lam * lam)) FROM range(1, 101) t(k)), 0.0), 1.0) END AS p_value
FROM l
"""


def category_shares(spark: SparkSession, data_dir: str, baseline: str = BASELINE) -> DataFrame:
    """Floored category shares per batch for merchant category and channel, aligned with the baseline's."""
    raw = load(spark, data_dir, "card_txns")
    return dr.category_shares(categorical_values(category_batches(raw)), baseline)


CATEGORY_SQL = f"""
WITH tt AS ({TIMED_TXNS_SQL}),
v AS (SELECT batch, 'merchant_category' AS feature, merchant_category AS category FROM tt
      WHERE merchant_category IS NOT NULL
      UNION ALL SELECT batch, 'channel', channel FROM tt WHERE channel IS NOT NULL),
cnt AS (SELECT batch, feature, category, count(*) AS c FROM v GROUP BY ALL),
tot AS (SELECT batch, feature, sum(c) AS n FROM cnt GROUP BY ALL),
grid AS (SELECT tot.batch, tot.feature, b.category FROM tot JOIN cnt b ON b.batch = 'week_00' AND b.feature = tot.feature
         UNION SELECT batch, feature, category FROM cnt),
sh AS (SELECT g.batch, g.feature, g.category, greatest(coalesce(cnt.c, 0) / tot.n, 1e-6) AS share
       FROM grid g JOIN tot USING (batch, feature) LEFT JOIN cnt USING (batch, feature, category))
"""

CATEGORY_SHARES_SQL = CATEGORY_SQL + "SELECT batch, feature, category, share FROM sh"


def psi_categorical(spark: SparkSession, data_dir: str, baseline: str = BASELINE) -> DataFrame:
    """Categorical PSI of merchant category and channel per batch against the baseline."""
    raw = load(spark, data_dir, "card_txns")
    txns = category_batches(raw)
    values = categorical_values(txns)
    batches = txns.select("batch").distinct()
    return dr.psi_categorical(values, baseline, batches, CATEGORICAL_INPUTS)


PSI_CATEGORICAL_SQL = CATEGORY_SQL + """
, r AS (SELECT feature, category, share FROM sh WHERE batch = 'week_00'),
p AS (SELECT c.batch, c.feature, sum((c.share - coalesce(r.share, 1e-6)) * ln(c.share / coalesce(r.share, 1e-6))) AS psi
      FROM sh c LEFT JOIN r USING (feature, category) WHERE c.batch <> 'week_00' GROUP BY ALL),
g AS (SELECT DISTINCT batch, f.feature FROM tt, (VALUES ('merchant_category'), ('channel')) f(feature)
      WHERE batch <> 'week_00')
SELECT g.batch, g.feature,
  CASE WHEN EXISTS (SELECT 1 FROM cnt WHERE cnt.batch = 'week_00' AND cnt.feature = g.feature) THEN p.psi END AS psi
FROM g LEFT JOIN p USING (batch, feature)
"""


def approx_quantile_edges(spark: SparkSession, data_dir: str, baseline: str = BASELINE,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate baseline decile edges of each monitored numeric column (bounded memory)."""
    values = _monitored_numeric(spark, data_dir, baseline)
    return dr.approx_decile_edges(values, ["feature"], accuracy=accuracy)


def approx_psi_numeric(spark: SparkSession, data_dir: str, baseline: str = BASELINE,
                       accuracy: int = 10_000) -> DataFrame:
    """Numeric-input PSI per batch from approximate baseline deciles, with the edges used."""
    def edges_fn(values: DataFrame, keys: list[str]) -> DataFrame:
        return materialize(dr.approx_decile_edges(values, keys, accuracy=accuracy))

    shares, arrays = _shares(_numeric_inputs(spark, data_dir), baseline, edges_fn)
    psi = dr.psi_between(shares, ["feature"], "batch", baseline)
    return psi.join(F.broadcast(arrays), "feature").select("batch", "feature", "edges", "psi")


def shadow_score_psi(spark: SparkSession, data_dir: str, champion_version: int = 5,
                     challenger_version: int = 6) -> DataFrame:
    """Per batch: PSI of challenger scores against champion scores on the same shadow-scored transactions."""
    raw = load(spark, data_dir, "card_txns")
    s = sc.version_scores(load(spark, data_dir, "score_log").where(
        F.col("model_version").isin(champion_version, challenger_version)))
    wide = s.groupBy("transaction_id").agg(
        F.max(F.when(F.col("model_version") == champion_version, F.col("score"))).alias("champion"),
        F.max(F.when(F.col("model_version") == challenger_version, F.col("score"))).alias("challenger"))
    txns = tx.with_week_batch(tx.timed_transactions(sc.by_transaction(raw)).select("transaction_id", "event_ts"),
                              tx.first_event_time(raw))
    both = txns.join(wide.where(F.col("champion").isNotNull() & F.col("challenger").isNotNull()), "transaction_id")
    long = both.select("batch", F.explode(F.array(
        F.struct(F.lit("champion").alias("role"), F.col("champion").alias("value")),
        F.struct(F.lit("challenger").alias("role"), F.col("challenger").alias("value")))).alias("_r")) \
        .select("batch", "_r.role", "_r.value")
    edges = dr.decile_edges(long.where(F.col("role") == "champion"), ["batch"])
    shares = dr.bin_shares(long, dr.edge_arrays(edges, ["batch"]), ["batch"], ["batch", "role"])
    psi = dr.psi_between(shares, ["batch"], "role", "champion")
    rows = both.groupBy("batch").agg(F.count(F.lit(1)).alias("rows"))
    return psi.join(rows, "batch").select("batch", "rows", "psi")


def monitoring_metrics(feats: DataFrame, served: DataFrame, batches: DataFrame, baseline: str,
                       checked_at: dt.datetime) -> DataFrame:
    """Long-form metric rows with alerts for every batch but the baseline.

    ``feats``: ``batch`` and the seven monitored inputs per transaction;
    ``served``: ``batch, fraud_probability, is_fraud`` per transaction.
    """
    numeric = numeric_values(feats)
    shares, _ = _shares(numeric, baseline)
    num_psi = dr.psi_between(shares, ["feature"], "batch", baseline).select(
        "batch", F.lit("feature_psi").alias("metric"), "feature", F.col("psi").alias("value"))
    ks = dr.ks_two_sample(numeric, baseline).select(
        "batch", F.lit("feature_ks_pvalue").alias("metric"), "feature", F.col("p_value").alias("value"))
    cat_psi = dr.psi_categorical(categorical_values(feats), baseline, batches, CATEGORICAL_INPUTS).select(
        "batch", F.lit("feature_psi").alias("metric"), "feature", F.col("psi").alias("value"))
    pred = served.select("batch", F.lit("fraud_probability").alias("feature"),
                         F.col("fraud_probability").alias("value")).where(F.col("value").isNotNull())
    pshares, _ = _shares(pred, baseline)
    pred_psi = dr.psi_between(pshares, ["feature"], "batch", baseline).select(
        "batch", F.lit("prediction_psi").alias("metric"), "feature", F.col("psi").alias("value"))
    quality = _quality(served)
    pr = quality.where(F.col("batch") != baseline).select(
        "batch", F.lit("pr_auc").alias("metric"), F.lit("model").alias("feature"), F.col("pr_auc").alias("value"))
    base_pr = quality.where(F.col("batch") == baseline).select(F.max("pr_auc")).scalar()
    metrics = num_psi.unionByName(cat_psi).unionByName(ks).unionByName(pred_psi).unionByName(pr)
    return metrics.select("batch", "metric", "feature", "value", al.alert_level(base_pr).alias("alert"),
                          F.lit(checked_at).cast("timestamp").alias("checked_at"))


def _quality(served: DataFrame) -> DataFrame:
    rows = served.where(F.col("is_fraud").isNotNull() & F.col("fraud_probability").isNotNull())
    p = rows.select("batch", F.col("fraud_probability").alias("score"), F.col("is_fraud").alias("label"))
    m = ranking_metrics(p, ["batch"])
    return m.where((F.col("positives") > 0) & (F.col("rows") > F.col("positives"))).select("batch", "pr_auc")


def batch_drift_monitor(spark: SparkSession, data_dir: str, baseline: str = BASELINE,
                        checked_at: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Full monitoring run: metrics with alerts for every batch, written to the monitoring-metrics table.

    Monitored rows are computed once and checkpointed, so each statistic
    reuses them instead of recomputing features.  The written table replaces
    earlier rows and schema; the run's result is read back from it.
    """
    result = monitoring_run(spark, data_dir, baseline, checked_at, out_dir)
    return result["metrics"]


def monitoring_run(spark: SparkSession, data_dir: str, baseline: str = BASELINE,
                   checked_at: dt.datetime | None = None, out_dir: str | None = None) -> dict:
    """Run the monitor; return the metrics table, the fired alerts and the retrain flag."""
    root = workspace(spark, data_dir, out_dir)
    checked_at = checked_at or dt.datetime.now(dt.timezone.utc)
    raw = load(spark, data_dir, "card_txns")
    feats = cut_lineage(feature_batches(raw).select("batch", *NUMERIC_INPUTS, *CATEGORICAL_INPUTS))
    served = cut_lineage(sc.served_transactions(load(spark, data_dir, "score_log"), raw)
                         .select("batch", "fraud_probability", "is_fraud"))
    batches = feats.select("batch").distinct()
    return _published(monitoring_metrics(feats, served, batches, baseline, checked_at), root, "weekly")


def _published(metrics: DataFrame, root: str, monitor: str) -> dict:
    """Replace the monitor's rows in the monitoring-metrics table; return them, the fired alerts and the retrain flag."""
    path = os.path.join(root, "monitoring_metrics")
    replace_partitions(metrics.withColumn("monitor", F.lit(monitor)), path, ["monitor"])
    written = metrics.sparkSession.read.parquet(path).where(F.col("monitor") == monitor).select(*metrics.columns)
    fired = written.where(F.col("alert") != "ok")
    return {"metrics": written, "fired": fired, "retrain_needed": fired.limit(1).count() > 0}


def drifted_monitoring_run(spark: SparkSession, data_dir: str, baseline: str = BASELINE,
                           checked_at: dt.datetime | None = None, out_dir: str | None = None) -> dict:
    """Score the feed and a synthetic drifted batch, then measure that batch against the baseline.

    Features, scores and labels all come from the predictions table.
    Returns the metrics, the fired alerts and the retrain flag.
    """
    root = workspace(spark, data_dir, out_dir)
    weekly = weekly_batch_scoring(spark, data_dir, out_dir=out_dir).where(F.col("batch") == baseline)
    drifted = drifted_batch_append(spark, data_dir, out_dir=out_dir)
    rows = cut_lineage(weekly.unionByName(drifted))
    metrics = monitoring_metrics(rows, rows, rows.select("batch").distinct(), baseline,
                                 checked_at or dt.datetime.now(dt.timezone.utc))
    return _published(metrics, root, "drifted")


def drifted_batch_monitor(spark: SparkSession, data_dir: str, baseline: str = BASELINE,
                          out_dir: str | None = None) -> DataFrame:
    """Metrics and alerts of the synthetic drifted batch: shows that the monitor fires on known drift."""
    return drifted_monitoring_run(spark, data_dir, baseline, out_dir=out_dir)["metrics"]


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_history")


def fired_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows that fired an alert in the latest monitoring run."""
    return al.fired_alerts(_history(spark, data_dir))


FIRED_ALERTS_SQL = """
SELECT DISTINCT batch, metric, feature, value, alert FROM metric_history
WHERE checked_at = (SELECT max(checked_at) FROM metric_history) AND alert <> 'ok'
"""


def retrain_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the latest monitoring run raised any alert."""
    return al.retrain_needed(_history(spark, data_dir))


RETRAIN_NEEDED_SQL = """
SELECT (SELECT max(checked_at) FROM metric_history) AS checked_at, count(*) FILTER (WHERE alert <> 'ok') AS alerts,
  count(*) FILTER (WHERE alert <> 'ok') > 0 AS retrain_needed
FROM metric_history WHERE checked_at = (SELECT max(checked_at) FROM metric_history)
"""


def metric_trend(spark: SparkSession, data_dir: str, metric: str = "pr_auc") -> DataFrame:
    """One metric's value by batch from its latest run."""
    return al.metric_trend(_history(spark, data_dir), metric)


METRIC_TREND_SQL = """
SELECT batch, feature, max(value) AS value FROM metric_history
WHERE metric = 'pr_auc' AND checked_at = (SELECT max(checked_at) FROM metric_history WHERE metric = 'pr_auc')
GROUP BY ALL ORDER BY batch, feature
"""


def latest_metric_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's latest measurement of every metric."""
    return al.latest_metric_per_batch(_history(spark, data_dir))


LATEST_METRIC_PER_BATCH_SQL = """
SELECT batch, metric, feature, value, alert, checked_at, model_version FROM (
  SELECT *, row_number() OVER (PARTITION BY batch, metric, feature
    ORDER BY checked_at DESC, value DESC NULLS LAST, alert, model_version DESC) AS rn
  FROM (SELECT DISTINCT * FROM metric_history)) WHERE rn = 1
"""


def alerts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift and quality alerts raised by each monitoring run."""
    return al.alerts_per_run(_history(spark, data_dir))


ALERTS_PER_RUN_SQL = """
SELECT checked_at, max(model_version) AS model_version, count(DISTINCT batch) AS batches,
  count(*) FILTER (WHERE alert = 'DRIFT') AS drift_alerts, count(*) FILTER (WHERE alert = 'QUALITY_DROP') AS quality_alerts,
  count(*) FILTER (WHERE value IS NULL) AS null_values
FROM (SELECT DISTINCT * FROM metric_history) GROUP BY checked_at
"""
