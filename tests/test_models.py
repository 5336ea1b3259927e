"""Model training, saving, loading and scoring; the synthetic generator."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from cardwatch.plans import evaluation, models, monitoring
from cardwatch.sources import synth

import support


@pytest.fixture(scope="module")
def rows(spark):
    raw = spark.read.parquet(os.path.join(support.data_dir("sf0.001"), "card_txns.parquet"))
    return models.training_rows(raw).cache()


def test_split_puts_every_train_row_before_every_holdout_row(rows):
    last_train = rows.where("split = 'train'").agg(F.max(F.struct("event_ts", "transaction_id"))).first()[0]
    first_hold = rows.where("split = 'holdout'").agg(F.min(F.struct("event_ts", "transaction_id"))).first()[0]
    assert tuple(last_train) < tuple(first_hold)
    n = rows.count()
    assert rows.where("split = 'train'").count() == int(n * 0.8)


def test_synthetic_batch_shape_and_determinism(spark):
    profiles = spark.createDataFrame([(i, 30.0 + i, 12) for i in range(40)],
                                     "customer_id long, typical_amount double, typical_hour int")
    start = dt.datetime(2026, 2, 1)
    a = synth.generate(profiles, 14, start, fraud_rate=0.05, drift=0.6, seed=7, id_offset=1000)
    b = synth.generate(profiles.repartition(7), 14, start, fraud_rate=0.05, drift=0.6, seed=7, id_offset=1000)
    assert a.count() == 40 * 14 * 3
    assert a.select("transaction_id").distinct().count() == 40 * 14 * 3
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.avg("is_fraud").alias("rate"), F.min("event_ts").alias("lo"), F.max("event_ts").alias("hi"),
                  F.min("amount").alias("amin")).first()
    assert 0.02 < stats["rate"] < 0.09
    assert start <= stats["lo"] and stats["hi"] < start + dt.timedelta(days=14)
    assert stats["amin"] >= 1.0
    fraud = a.where("is_fraud = 1")
    assert fraud.where("channel <> 'online'").count() == 0
    assert fraud.where("hour(event_ts) not between 1 and 4").count() == 0


def test_scoring_by_key_equals_batch_scoring(spark, tmp_path):
    folder, out = support.data_dir("sf0.001"), str(tmp_path)
    batch = models.weekly_batch_scoring(spark, folder, out_dir=out).select(
        "transaction_id", F.col("fraud_probability").alias("p_batch"))
    keyed = models.score_by_key(spark, folder, out_dir=out)
    joined = keyed.join(batch, "transaction_id", "full")
    assert joined.count() == batch.count() == keyed.count()
    assert joined.where(~F.col("fraud_probability").eqNullSafe(F.col("p_batch"))).count() == 0


def test_comparison_without_common_rows_has_two_rows(spark):
    got = evaluation.compare_models(spark, support.data_dir("sf0.001"), challenger_version=12345).collect()
    assert sorted(map(tuple, got)) == [("challenger", 12345, 0, 0, None), ("champion", 5, 0, 0, None)]


def test_drifted_batch_raises_alerts_and_is_held_once(spark, tmp_path):
    folder, out = support.data_dir("sf0.001"), str(tmp_path)
    run = monitoring.drifted_monitoring_run(spark, folder, out_dir=out)
    held = spark.read.parquet(os.path.join(out, "predictions")).where("batch = 'drifted'").count()
    assert run["retrain_needed"] and run["fired"].where("alert = 'DRIFT'").count() > 0
    assert {r["batch"] for r in run["metrics"].select("batch").distinct().collect()} == {"drifted"}
    assert models.drifted_batch_append(spark, folder, out_dir=out).count() == held


def test_every_registered_version_is_evaluated_on_one_holdout(spark, tmp_path):
    folder = support.data_dir("sf0.01")
    got = models.registry_reevaluation(spark, folder, out_dir=str(tmp_path)).toPandas()
    assert len(got) == spark.read.parquet(os.path.join(folder, "model_versions.parquet")).where("model_name = 'txn_risk'").count()
    assert got.holdout_rows.nunique() == 1 and got.is_champion.sum() == 1
    assert got.pr_auc.between(0, 1).all()
    filled = spark.read.parquet(os.path.join(str(tmp_path), "version_thresholds")).collect()
    assert filled and all(r["best_threshold"] is not None for r in filled)
