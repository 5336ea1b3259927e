"""Exact ranking metrics of scored, labelled rows: PR curve, average precision, ROC-AUC, F-beta threshold.

Rows are first reduced to one row per (group, distinct score) holding the
positives and negatives at that score (a partial aggregate).  Running totals
from the highest score down give, at each score ``s``, ``tp`` and ``fp`` =
positives and negatives scored ``>= s``; they come from
``cumulative.running_totals``, so a group with billions of rows is never one
task.  With ``P``, ``N`` the class totals of the group:

* precision = tp / (tp + fp), recall = tp / P;
* average precision = sum over scores of (pos / P) * precision (no interpolation);
* ROC-AUC = sum over scores of neg * (2 tp - pos) / (2 P N) (ties count one half);
* F-beta = (1 + b^2) P R / (b^2 P + R + 1e-9); the best threshold is the
  lowest score reaching the largest value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import safe_ratio
from cardwatch.operators.cumulative import running_totals
from cardwatch.operators.joins import join_null_safe


def score_curve(pairs: DataFrame, by: list[str], score: str = "score",
                label: str = "label") -> DataFrame:
    """One row per (group, distinct score): ``pos, neg, tp, fp, P, N``.

    ``pairs`` holds one row per scored item with a 0/1 ``label``; null scores
    or labels must be removed first.
    """
    per_score = pairs.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    curve = running_totals(per_score, by, [score], {"tp": F.col("pos"), "fp": F.col("neg")},
                           descending=True)
    if not by:
        return curve.withColumn("P", per_score.select(F.sum("pos")).scalar()) \
            .withColumn("N", per_score.select(F.sum("neg")).scalar())
    totals = per_score.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return join_null_safe(curve, totals, by)


def pr_curve(pairs: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at every distinct score (flagging rows scored at or above it)."""
    curve = score_curve(pairs, by, score, label)
    return curve.select(
        *by, F.col(score).alias("threshold"), F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio("tp", "P").alias("recall"))


def ranking_metrics(pairs: DataFrame, by: list[str], score: str = "score", label: str = "label",
                    beta: float = 2.0) -> DataFrame:
    """Per group: rows, positives, average precision, ROC-AUC and the best F-beta threshold."""
    curve = score_curve(pairs, by, score, label)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = safe_ratio("tp", "P")
    b2 = beta * beta
    fbeta = (1 + b2) * precision * recall / (b2 * precision + recall + F.lit(1e-9))
    curve = curve.withColumn("_prec", precision).withColumn("_rec", recall).withColumn("_fb", fbeta)
    best = F.max(F.when(F.col("P") > 0, F.struct(
        F.col("_fb"), (-F.col(score)).alias("_neg_s"), F.col(score).alias("_s"),
        F.col("_prec").alias("_p"), F.col("_rec").alias("_r"))))
    agg = curve.groupBy(*by).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.col("pos") * F.col("_prec")).alias("_ap_num"),
        F.sum(F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos"))).alias("_auc_num"),
        best.alias("_best"))
    positives = F.col("P")
    return agg.select(
        *by, (F.col("P") + F.col("N")).cast("long").alias("rows"), positives.cast("long").alias("positives"),
        F.when(positives > 0, F.col("_ap_num") / positives).alias("pr_auc"),
        F.when((positives > 0) & (F.col("N") > 0),
               F.col("_auc_num") / (2.0 * positives.cast("double") * F.col("N"))).alias("roc_auc"),
        F.col("_best._s").alias("best_threshold"), F.col("_best._p").alias("best_precision"),
        F.col("_best._r").alias("best_recall"), F.col("_best._fb").alias("best_fbeta"))


def average_precision(pairs: DataFrame, by: list[str], score: str = "score",
                      label: str = "label") -> DataFrame:
    """Per group: rows, positives and non-interpolated average precision (null without positives)."""
    return ranking_metrics(pairs, by, score, label).select(*by, "rows", "positives", "pr_auc")


def roc_auc(pairs: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per group: rows, positives and exact ROC-AUC (null without both classes)."""
    return ranking_metrics(pairs, by, score, label).select(*by, "rows", "positives", "roc_auc")


def best_threshold(pairs: DataFrame, by: list[str], score: str = "score", label: str = "label",
                   beta: float = 2.0) -> DataFrame:
    """Per group with positives: the lowest score with the largest F-beta, with its precision and recall."""
    m = ranking_metrics(pairs, by, score, label, beta).where(F.col("positives") > 0)
    return m.select(*by, F.col("best_threshold").alias("threshold"),
                    F.col("best_precision").alias("precision"), F.col("best_recall").alias("recall"),
                    F.col("best_fbeta").alias("fbeta"))


def calibration_by_bin(pairs: DataFrame, by: list[str], bins: int = 10, score: str = "score",
                       label: str = "label") -> DataFrame:
    """Reliability table: per group and equal-width score bin, rows, mean score and fraud rate."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return pairs.withColumn("bin", b).groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"),
        F.avg((F.col(label) == 1).cast("double")).alias("fraud_rate"))


def confusion_at_threshold(rows: DataFrame, by: list[str], threshold: float, score: str = "score",
                           label: str = "label") -> DataFrame:
    """Per group: tp, fp, fn, tn of flagging ``score >= threshold``, with precision and recall."""
    flagged = F.col(score) >= F.lit(threshold)
    fraud = F.col(label) == 1
    agg = rows.groupBy(*by).agg(
        F.count_if(flagged & fraud).alias("tp"), F.count_if(flagged & ~fraud).alias("fp"),
        F.count_if(~flagged & fraud).alias("fn"), F.count_if(~flagged & ~fraud).alias("tn"))
    return agg.select(*by, "tp", "fp", "fn", "tn",
                      safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
                      safe_ratio("tp", F.col("tp") + F.col("fn")).alias("recall"))
