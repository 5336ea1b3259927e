"""Model evaluation from the score log: curves, metrics per version and segment, gate decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import ranking as rk
from cardwatch.operators import scores as sc
from cardwatch.operators.asof import asof_periods
from cardwatch.operators.calibration import calibrated
from cardwatch.operators.registry import champion_periods
from cardwatch.plans.common import TIMED_TXNS_SQL, load, workspace
from cardwatch.sources.results import append_evaluations

# DuckDB: labelled (transaction, version) pairs with each version's earliest non-null score, and their
# running class counts from the highest score down (for checks).
PAIRS_BASE_SQL = """
WITH s AS (
  SELECT transaction_id, model_version,
         arg_min_null(fraud_probability, (scored_at, fraud_probability IS NULL, fraud_probability)) AS score
  FROM score_log GROUP BY ALL
),
l AS (SELECT DISTINCT ON (transaction_id) transaction_id, is_fraud FROM card_txns WHERE is_fraud IS NOT NULL),
pairs AS (SELECT s.model_version, s.transaction_id, s.score, l.is_fraud AS label
          FROM s JOIN l USING (transaction_id) WHERE s.score IS NOT NULL)
"""

SCORE_PAIRS_SQL = PAIRS_BASE_SQL + """,
g AS (SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM pairs GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY model_version ORDER BY score DESC) AS fp,
             sum(pos) OVER (PARTITION BY model_version) AS P,
             sum(neg) OVER (PARTITION BY model_version) AS N
      FROM g)
"""


def pairs(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("model_version",)) -> DataFrame:
    """Labelled (transaction, version) pairs with the version's earliest non-null score."""
    return sc.labelled_pairs(load(spark, data_dir, "score_log"), load(spark, data_dir, "card_txns"), keys)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score, per model version."""
    return rk.pr_curve(pairs(spark, data_dir), ["model_version"])


PR_CURVE_SQL = SCORE_PAIRS_SQL + """
SELECT model_version, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
  CASE WHEN P > 0 THEN tp / P END AS recall FROM c
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-interpolated average precision of each version's logged scores."""
    return rk.average_precision(pairs(spark, data_dir), ["model_version"])


AVERAGE_PRECISION_SQL = SCORE_PAIRS_SQL + """
SELECT model_version, (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS positives,
  CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS pr_auc
FROM c GROUP BY model_version
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC (ties count half) of each version's logged scores."""
    return rk.roc_auc(pairs(spark, data_dir), ["model_version"])


ROC_AUC_SQL = SCORE_PAIRS_SQL + """
SELECT model_version, (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS positives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (2 * tp - pos)) / (2.0 * sum(pos) * sum(neg)) END AS roc_auc
FROM c GROUP BY model_version
"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest score with the largest F2 per version, with its precision and recall."""
    return rk.best_threshold(pairs(spark, data_dir), ["model_version"])


BEST_THRESHOLD_SQL = SCORE_PAIRS_SQL + """
, f AS (SELECT model_version, score, tp / (tp + fp) AS p, tp / P AS r FROM c WHERE P > 0),
fb AS (SELECT *, 5 * p * r / (4 * p + r + 1e-9) AS fbeta FROM f)
SELECT model_version, arg_max(score, (fbeta, -score)) AS threshold, arg_max(p, (fbeta, -score)) AS precision,
  arg_max(r, (fbeta, -score)) AS recall, max(fbeta) AS fbeta
FROM fb GROUP BY model_version
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true fraud probability behind each score of each version, as its labelled transactions show it."""
    return calibrated(pairs(spark, data_dir), "model_version").withColumnRenamed("score", "fraud_probability")


def version_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One evaluation row per (model, version) from its logged scores, appended to the evaluations table."""
    score_log = load(spark, data_dir, "score_log")
    p = sc.labelled_pairs(score_log, load(spark, data_dir, "card_txns"), ("model_name", "model_version"))
    metrics = rk.ranking_metrics(p, ["model_name", "model_version"])
    period = score_log.groupBy("model_name", "model_version").agg(
        F.min("scored_at").alias("first_scored"), F.max("scored_at").alias("last_scored"))
    result = metrics.join(period, ["model_name", "model_version"]).select(
        "model_name", "model_version", "rows", "positives", "pr_auc", "roc_auc", "best_threshold",
        "first_scored", "last_scored")
    return append_evaluations(result, workspace(spark, data_dir, out_dir), "logged scores").select(*result.columns)


VERSION_EVALUATION_SQL = """
WITH s AS (
  SELECT transaction_id, model_name, model_version,
         arg_min_null(fraud_probability, (scored_at, fraud_probability IS NULL, fraud_probability)) AS score
  FROM score_log GROUP BY ALL
),
l AS (SELECT DISTINCT ON (transaction_id) transaction_id, is_fraud FROM card_txns WHERE is_fraud IS NOT NULL),
g AS (SELECT model_name, model_version, score, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg
      FROM s JOIN l USING (transaction_id) WHERE score IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY model_name, model_version) AS P
      FROM g WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score DESC)),
f AS (SELECT *, tp / (tp + fp) AS pr, tp / P AS rc FROM c),
m AS (SELECT model_name, model_version, (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS positives,
        CASE WHEN sum(pos) > 0 THEN sum(pos * pr) / sum(pos) END AS pr_auc,
        CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (2 * tp - pos)) / (2.0 * sum(pos) * sum(neg)) END AS roc_auc,
        CASE WHEN sum(pos) > 0 THEN arg_max(score, (5 * pr * rc / (4 * pr + rc + 1e-9), -score)) END AS best_threshold
      FROM f GROUP BY ALL),
t AS (SELECT model_name, model_version, min(scored_at) AS first_scored, max(scored_at) AS last_scored
      FROM score_log GROUP BY ALL)
SELECT * FROM m JOIN t USING (model_name, model_version)
"""


def _pair_scores(score_log: DataFrame, raw: DataFrame, champion_version: int, challenger_version: int,
                 model_name: str) -> DataFrame:
    """Labelled transactions scored (non-null) by both versions: ``transaction_id, label, champion, challenger``."""
    s = sc.version_scores(score_log.where((F.col("model_name") == model_name)
                                          & F.col("model_version").isin(champion_version, challenger_version)))
    wide = s.groupBy("transaction_id").agg(
        F.max(F.when(F.col("model_version") == champion_version, F.col("score"))).alias("champion"),
        F.max(F.when(F.col("model_version") == challenger_version, F.col("score"))).alias("challenger"))
    both = wide.where(F.col("champion").isNotNull() & F.col("challenger").isNotNull())
    return both.join(sc.labels(raw), "transaction_id").withColumnRenamed("is_fraud", "label")


def compare_models(spark: SparkSession, data_dir: str, champion_version: int = 5,
                   challenger_version: int = 6, model_name: str = "txn_risk") -> DataFrame:
    """Average precision of champion and challenger on exactly the same labelled transactions.

    Always two rows: without such transactions they hold 0 rows and no precision.
    """
    both = _pair_scores(load(spark, data_dir, "score_log"), load(spark, data_dir, "card_txns"),
                        champion_version, challenger_version, model_name)
    long = both.select("transaction_id", "label", F.explode(F.array(
        F.struct(F.lit("champion").alias("role"), F.lit(champion_version).cast("long").alias("model_version"),
                 F.col("champion").alias("score")),
        F.struct(F.lit("challenger").alias("role"), F.lit(challenger_version).cast("long").alias("model_version"),
                 F.col("challenger").alias("score")))).alias("_r")).select(
        "transaction_id", "label", "_r.role", "_r.model_version", "_r.score")
    found = rk.average_precision(long, ["role", "model_version"])
    roles = spark.createDataFrame([("champion", champion_version), ("challenger", challenger_version)], "role string, model_version long")
    none = F.lit(0).cast("long")
    return roles.join(found, ["role", "model_version"], "left").select(
        "role", "model_version", F.coalesce("rows", none).alias("rows"), F.coalesce("positives", none).alias("positives"), "pr_auc")


_GATE_SCORE_PAIRS_SQL = """
WITH s AS (
  SELECT transaction_id, model_version,
         arg_min_null(fraud_probability, (scored_at, fraud_probability IS NULL, fraud_probability)) AS score
  FROM score_log WHERE model_name = 'txn_risk' AND model_version IN (5, 6) GROUP BY ALL
),
w AS (SELECT transaction_id, max(score) FILTER (WHERE model_version = 5) AS champion,
             max(score) FILTER (WHERE model_version = 6) AS challenger FROM s GROUP BY transaction_id),
l AS (SELECT DISTINCT ON (transaction_id) transaction_id, is_fraud FROM card_txns WHERE is_fraud IS NOT NULL),
h AS (SELECT * FROM w JOIN l USING (transaction_id) WHERE champion IS NOT NULL AND challenger IS NOT NULL),
long AS (SELECT 'champion' AS role, 5::BIGINT AS model_version, champion AS score, is_fraud FROM h
         UNION ALL SELECT 'challenger', 6::BIGINT, challenger, is_fraud FROM h),
g AS (SELECT role, model_version, score, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg
      FROM long GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER (PARTITION BY role ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY role ORDER BY score DESC) AS fp FROM g),
ap AS (SELECT role, model_version, (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS positives,
         CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS pr_auc
       FROM c GROUP BY ALL)
"""

COMPARE_MODELS_SQL = _GATE_SCORE_PAIRS_SQL + "SELECT * FROM ap"


def decide(comparison: DataFrame, champion_version: int, challenger_version: int,
           margin: float) -> DataFrame:
    """One decision row from a two-row comparison: promoted only if challenger > champion + margin."""
    row = comparison.agg(
        F.max(F.when(F.col("role") == "champion", F.col("pr_auc"))).alias("champion_pr_auc"),
        F.max(F.when(F.col("role") == "challenger", F.col("pr_auc"))).alias("challenger_pr_auc"),
        F.max("rows").alias("holdout_rows"))
    promoted = F.coalesce(F.col("challenger_pr_auc") > F.col("champion_pr_auc") + F.lit(margin), F.lit(False))
    return row.select(
        F.lit(champion_version).cast("long").alias("champion_version"),
        F.lit(challenger_version).cast("long").alias("challenger_version"),
        F.coalesce(F.col("holdout_rows"), F.lit(0)).cast("long").alias("holdout_rows"),
        "champion_pr_auc", "challenger_pr_auc", F.lit(margin).alias("margin"),
        (F.col("challenger_pr_auc") - F.col("champion_pr_auc")).alias("gain"), promoted.alias("promoted"))


def record_decision(decision: DataFrame, root: str, model_name: str) -> DataFrame:
    """Append a gate's decision to the evaluations table, as a result of the challenger beside the champion's."""
    return append_evaluations(decision.withColumnsRenamed({
        "challenger_version": "model_version", "holdout_rows": "rows", "holdout_positives": "positives",
        "challenger_pr_auc": "pr_auc"}).withColumn("model_name", F.lit(model_name)), root, "gate")


def promotion_decision(spark: SparkSession, data_dir: str, champion_version: int = 5,
                       challenger_version: int = 6, margin: float = 0.005, model_name: str = "txn_risk",
                       out_dir: str | None = None) -> DataFrame:
    """Whether the challenger replaces the champion; the decision is recorded in the evaluations table."""
    cmp = compare_models(spark, data_dir, champion_version, challenger_version, model_name)
    decision = decide(cmp, champion_version, challenger_version, margin)
    written = record_decision(decision, workspace(spark, data_dir, out_dir), model_name)
    return written.select(
        "champion_version", F.col("model_version").alias("challenger_version"), F.col("rows").alias("holdout_rows"), "champion_pr_auc",
        F.col("pr_auc").alias("challenger_pr_auc"), "margin", (F.col("pr_auc") - F.col("champion_pr_auc")).alias("gain"), "promoted")


PROMOTION_DECISION_SQL = _GATE_SCORE_PAIRS_SQL + """
SELECT 5::BIGINT AS champion_version, 6::BIGINT AS challenger_version,
  coalesce(max(rows), 0)::BIGINT AS holdout_rows,
  max(pr_auc) FILTER (WHERE role = 'champion') AS champion_pr_auc,
  max(pr_auc) FILTER (WHERE role = 'challenger') AS challenger_pr_auc, 0.005 AS margin,
  challenger_pr_auc - champion_pr_auc AS gain,
  coalesce(challenger_pr_auc > champion_pr_auc + 0.005, false) AS promoted
FROM ap
"""


def segment_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision per model version and merchant category (null category is a segment)."""
    score_log, raw = load(spark, data_dir, "score_log"), load(spark, data_dir, "card_txns")
    s = sc.version_scores(score_log).where(F.col("score").isNotNull())
    txns = sc.distinct_transactions(sc.by_transaction(raw.select("transaction_id", "merchant_category", "is_fraud")))
    p = s.join(txns.where(F.col("is_fraud").isNotNull()), "transaction_id").withColumnRenamed("is_fraud", "label")
    return rk.average_precision(p, ["model_version", "merchant_category"])


SEGMENT_AVERAGE_PRECISION_SQL = """
WITH s AS (
  SELECT transaction_id, model_version,
         arg_min_null(fraud_probability, (scored_at, fraud_probability IS NULL, fraud_probability)) AS score
  FROM score_log GROUP BY ALL
),
l AS (SELECT DISTINCT ON (transaction_id) transaction_id, merchant_category, is_fraud FROM card_txns
      WHERE is_fraud IS NOT NULL),
g AS (SELECT model_version, merchant_category, score, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg
      FROM s JOIN l USING (transaction_id) WHERE score IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
      FROM g WINDOW w AS (PARTITION BY model_version, merchant_category ORDER BY score DESC))
SELECT model_version, merchant_category, (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS positives,
  CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS pr_auc
FROM c GROUP BY ALL
"""


def calibration_by_bin(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Mean predicted probability against observed fraud rate in equal-width score bins, per version."""
    return rk.calibration_by_bin(pairs(spark, data_dir), ["model_version"], bins)


CALIBRATION_BY_BIN_SQL = PAIRS_BASE_SQL + """
SELECT model_version, least(floor(10 * score), 9)::INTEGER AS bin, count(*) AS rows, avg(score) AS mean_score,
  avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS fraud_rate
FROM pairs GROUP BY ALL
"""


# DuckDB: the served row of every scored transaction (for checks).
SERVED_SQL = f"""
WITH sv AS (
  SELECT transaction_id,
    arg_min_null(model_version, (scored_at, model_version, fraud_probability IS NULL, fraud_probability)) AS model_version,
    min(scored_at) AS scored_at,
    arg_min_null(fraud_probability, (scored_at, model_version, fraud_probability IS NULL, fraud_probability)) AS fraud_probability,
    count(*) AS score_rows
  FROM score_log GROUP BY transaction_id
),
tt AS ({TIMED_TXNS_SQL})
"""


def served_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One served score per scored transaction with its batch, version and row count."""
    return sc.served_scores_report(load(spark, data_dir, "score_log"), load(spark, data_dir, "card_txns"))


SERVED_SCORES_SQL = SERVED_SQL + """
SELECT transaction_id, event_ts, batch, model_version, scored_at, fraud_probability, score_rows, is_fraud
FROM tt JOIN sv USING (transaction_id)
"""


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly batch: scored transactions and their mean served probability."""
    return sc.batch_summary(load(spark, data_dir, "score_log"), load(spark, data_dir, "card_txns"))


BATCH_SUMMARY_SQL = SERVED_SQL + """
SELECT batch, count(*) AS n, avg(fraud_probability) AS avg_p
FROM tt JOIN sv USING (transaction_id) WHERE fraud_probability IS NOT NULL GROUP BY batch
"""


def batch_quality_frame(score_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Per weekly batch with both classes: rows, positives and average precision of served scores."""
    served = sc.served_transactions(score_log, raw).where(
        F.col("is_fraud").isNotNull() & F.col("fraud_probability").isNotNull())
    p = served.select("batch", F.col("fraud_probability").alias("score"), F.col("is_fraud").alias("label"))
    ap = rk.ranking_metrics(p, ["batch"])
    return ap.where((F.col("positives") > 0) & (F.col("rows") > F.col("positives"))).select(
        "batch", "rows", "positives", "pr_auc")


def batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of served scores per weekly batch; one-class batches get no row."""
    return batch_quality_frame(load(spark, data_dir, "score_log"), load(spark, data_dir, "card_txns"))


BATCH_QUALITY_SQL = SERVED_SQL + """
, g AS (SELECT batch, fraud_probability AS score, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg
        FROM tt JOIN sv USING (transaction_id)
        WHERE is_fraud IS NOT NULL AND fraud_probability IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM g
      WINDOW w AS (PARTITION BY batch ORDER BY score DESC))
SELECT batch, (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS positives,
  sum(pos * tp / (tp + fp)) / sum(pos) AS pr_auc
FROM c GROUP BY batch HAVING sum(pos) > 0 AND sum(neg) > 0
"""


def weekly_confusion_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per weekly batch: confusion counts, precision and recall of served scores at a fixed threshold."""
    served = sc.served_transactions(load(spark, data_dir, "score_log"), load(spark, data_dir, "card_txns"))
    rows = served.where(F.col("is_fraud").isNotNull() & F.col("fraud_probability").isNotNull())
    return rk.confusion_at_threshold(rows, ["batch"], threshold, score="fraud_probability", label="is_fraud")


WEEKLY_CONFUSION_AT_THRESHOLD_SQL = SERVED_SQL + """
, r AS (SELECT batch, fraud_probability >= 0.5 AS f, is_fraud = 1 AS y FROM tt JOIN sv USING (transaction_id)
        WHERE is_fraud IS NOT NULL AND fraud_probability IS NOT NULL)
SELECT batch, count(*) FILTER (WHERE f AND y) AS tp, count(*) FILTER (WHERE f AND NOT y) AS fp, count(*) FILTER (WHERE NOT f AND y) AS fn,
  count(*) FILTER (WHERE NOT f AND NOT y) AS tn,
  CASE WHEN count(*) FILTER (WHERE f) > 0 THEN count(*) FILTER (WHERE f AND y) / count(*) FILTER (WHERE f) END AS precision,
  CASE WHEN count(*) FILTER (WHERE y) > 0 THEN count(*) FILTER (WHERE f AND y) / count(*) FILTER (WHERE y) END AS recall
FROM r GROUP BY batch
"""


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review queue: transactions whose served score reaches their version's registered threshold."""
    served = sc.served_transactions(load(spark, data_dir, "score_log"), load(spark, data_dir, "card_txns"))
    thresholds = load(spark, data_dir, "model_versions").dropDuplicates(["model_name", "version"]).select(
        "model_name", F.col("version").alias("model_version"), F.col("metrics.best_threshold").alias("threshold"))
    # The registry holds one row per version: a small, bounded side.
    joined = served.join(F.broadcast(thresholds), ["model_name", "model_version"])
    flagged = joined.where(F.col("fraud_probability").isNotNull() & F.col("threshold").isNotNull()
                           & (F.col("fraud_probability") >= F.col("threshold")))
    return flagged.select("transaction_id", "customer_id", "event_ts", "amount", "merchant_category", "channel",
                          "model_version", "fraud_probability", "threshold")


FLAGGED_TRANSACTIONS_SQL = """
WITH sv AS (
  SELECT transaction_id,
    arg_min_null(model_name, (scored_at, model_version, fraud_probability IS NULL, fraud_probability)) AS model_name,
    arg_min_null(model_version, (scored_at, model_version, fraud_probability IS NULL, fraud_probability)) AS model_version,
    arg_min_null(fraud_probability, (scored_at, model_version, fraud_probability IS NULL, fraud_probability)) AS fraud_probability
  FROM score_log GROUP BY transaction_id
),
t AS (SELECT DISTINCT ON (transaction_id) * FROM card_txns WHERE event_ts IS NOT NULL),
mv AS (SELECT DISTINCT model_name, version AS model_version, metrics.best_threshold AS threshold FROM model_versions)
SELECT t.transaction_id, t.customer_id, t.event_ts, t.amount, t.merchant_category, t.channel,
  sv.model_version, sv.fraud_probability, mv.threshold
FROM t JOIN sv USING (transaction_id) JOIN mv USING (model_name, model_version)
WHERE sv.fraud_probability IS NOT NULL AND mv.threshold IS NOT NULL AND sv.fraud_probability >= mv.threshold
"""


def score_coverage_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly batch: scored, unscored, null-scored and rescored transactions and the worst delay."""
    return sc.score_coverage_by_week(load(spark, data_dir, "score_log"), load(spark, data_dir, "card_txns"))


SCORE_COVERAGE_BY_WEEK_SQL = f"""
WITH pv AS (SELECT transaction_id, model_version, count(*) AS n, count(fraud_probability) AS nn,
                   min(scored_at) AS first FROM score_log GROUP BY ALL),
pt AS (SELECT transaction_id, sum(nn) AS nn, max(n) AS mx, min(first) AS first FROM pv GROUP BY ALL),
tt AS ({TIMED_TXNS_SQL})
SELECT batch, count(*) AS transactions, count(*) FILTER (WHERE mx IS NULL) AS unscored, count(*) FILTER (WHERE nn = 0) AS null_scored,
  count(*) FILTER (WHERE mx >= 2) AS rescored, max((epoch_us(first) - epoch_us(event_ts)) / 3600000000.0) AS max_delay_hours
FROM tt LEFT JOIN pt USING (transaction_id) GROUP BY batch
"""


def champion_at_score_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score log row with the version the champion alias pointed to when it was written."""
    score_log = load(spark, data_dir, "score_log")
    periods = champion_periods(load(spark, data_dir, "alias_events"))
    matched = asof_periods(score_log, ["model_name"], "scored_at", periods, ["model_name"], "version",
                           "champion_version")
    served = F.coalesce(F.col("model_version") == F.col("champion_version"), F.lit(False))
    return matched.select("transaction_id", "model_name", "model_version", "scored_at", "fraud_probability",
                          "champion_version", served.alias("served"))


CHAMPION_AT_SCORE_TIME_SQL = """
WITH e AS (SELECT model_name, set_at, max(version) AS version FROM alias_events WHERE alias = 'champion'
           GROUP BY ALL)
SELECT s.transaction_id, s.model_name, s.model_version, s.scored_at, s.fraud_probability,
  e.version AS champion_version, coalesce(s.model_version = e.version, false) AS served
FROM score_log s ASOF LEFT JOIN e ON s.model_name = e.model_name AND s.scored_at >= e.set_at
"""
