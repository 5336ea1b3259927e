"""Why the champion scores a transaction, or a whole batch, higher or lower than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import features as fe
from cardwatch.operators import transactions as tx
from cardwatch.operators.selection import order_statistics
from cardwatch.operators.tree_effects import SMALLEST, explain_scores
from cardwatch.operators.tree_scores import version_trees
from cardwatch.plans.common import load
from cardwatch.plans.models import MODEL_NAME, champion_version
from cardwatch.plans.monitoring import BASELINE
from cardwatch.session import materialize


def typical_inputs(rows: DataFrame) -> dict:
    """The median of each numeric model input and the most frequent value of each text input; None if all are null."""
    def long(names: list[str], kind: str) -> DataFrame:
        return rows.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(kind).alias("value")) for f in names]))).where("value is not null")

    numbers = [f for f in fe.MODEL_INPUTS if f not in fe.CATEGORICAL_INPUTS]
    middle = F.array(F.floor((F.col("_size") - 1) / 2), F.floor(F.col("_size") / 2))
    medians = order_statistics(long(numbers, "double"), ["feature"], middle).groupBy("feature").agg(F.avg("_value").alias("value"))
    counts = long(fe.CATEGORICAL_INPUTS, "string").groupBy("feature", "value").count()
    modes = counts.groupBy("feature").agg(F.min(F.struct(-F.col("count"), "value"))["value"].alias("value"))
    return dict.fromkeys(fe.MODEL_INPUTS) | {r["feature"]: r["value"] for found in (medians, modes) for r in found.collect()}


def explained_transactions(spark: SparkSession, data_dir: str, baseline: str = BASELINE, model_name: str = MODEL_NAME) -> DataFrame:
    """All timed transactions with batch, log-odds and each input's effect, against the baseline batch's typical inputs."""
    raw = load(spark, data_dir, "card_txns")
    rows = tx.with_week_batch(fe.lookback_features(raw), tx.first_event_time(raw))
    rows = materialize(rows.select("transaction_id", "batch", *fe.MODEL_INPUTS))
    trees = version_trees(load(spark, data_dir, "model_trees"), model_name, champion_version(spark, data_dir, model_name))
    return explain_scores(rows, trees, typical_inputs(rows.where(F.col("batch") == baseline)))


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each input moves a transaction's log-odds away from those of a typical transaction."""
    return explained_transactions(spark, data_dir).select(
        "transaction_id", "log_odds", "reference_log_odds", *(f"{f}_effect" for f in fe.MODEL_INPUTS))


def prediction_drift_drivers(spark: SparkSession, data_dir: str, baseline: str = BASELINE) -> DataFrame:
    """How far each input moved a batch's mean log-odds away from the baseline batch's."""
    means = explained_transactions(spark, data_dir, baseline).groupBy("batch").agg(*(F.avg(f"{f}_effect").alias(f) for f in fe.MODEL_INPUTS))
    means = materialize(means.unpivot("batch", fe.MODEL_INPUTS, "feature", "effect"))

    def shown(value):
        return F.when(F.abs(value) < SMALLEST, 0.0).otherwise(value)

    usual = means.where(F.col("batch") == baseline).select("feature", F.col("effect").alias("usual"))
    return means.where(F.col("batch") != baseline).join(F.broadcast(usual), "feature").select(
        "batch", "feature", shown(F.col("usual")).alias("baseline_effect"), shown(F.col("effect")).alias("batch_effect"),
        shown(F.col("effect") - F.col("usual")).alias("change"))
