"""Alert rules, monitoring-history views, gate decisions and registry views on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cardwatch.operators import registry as rg
from cardwatch.plans.evaluation import decide
from cardwatch.sources.tables import ALIAS_EVENTS, METRIC_HISTORY, MODEL_VERSIONS

T0 = dt.datetime(2025, 12, 1)


def history(spark):
    rows = [("week_01", "pr_auc", "model", 0.5, "ok", T0, 5), ("week_02", "pr_auc", "model", 0.3, "QUALITY_DROP", T0, 5),
            ("week_01", "pr_auc", "model", 0.6, "ok", T0 + dt.timedelta(days=7), 5),
            ("week_01", "pr_auc", "model", None, "ok", T0 + dt.timedelta(days=7), 5),
            ("week_02", "feature_psi", "amount", 0.4, "DRIFT", T0 + dt.timedelta(days=7), 6),
            ("week_02", "feature_psi", "amount", 0.4, "DRIFT", T0 + dt.timedelta(days=7), 6)]
    return spark.createDataFrame(rows, METRIC_HISTORY)


def test_gate_margin_is_strict(spark):
    cmp = spark.createDataFrame([("champion", 5, 10, 2, 0.5), ("challenger", 6, 10, 2, 0.625)],
                                "role string, model_version long, rows long, positives long, pr_auc double")
    r = decide(cmp, 5, 6, 0.125).first()
    assert r["promoted"] is False and r["gain"] == pytest.approx(0.125)
    assert decide(cmp, 5, 6, 0.1).first()["promoted"] is True


def test_alias_history_merges_repeated_holders(spark):
    ev = spark.createDataFrame(
        [("m", "champion", 1, T0, "train_job"), ("m", "champion", 1, T0, None),
         ("m", "champion", 1, T0 + dt.timedelta(days=1), "manual"),
         ("m", "champion", 2, T0 + dt.timedelta(days=2), "gate_job"),
         ("m", "champion", 1, T0 + dt.timedelta(days=3), "manual")], ALIAS_EVENTS)
    rows = [(r["version"], r["valid_from"], r["valid_to"]) for r in rg.alias_periods(ev).orderBy("valid_from").collect()]
    assert rows == [(1, T0, T0 + dt.timedelta(days=2)), (2, T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=3)),
                    (1, T0 + dt.timedelta(days=3), None)]
    champ = rg.champion_versions(ev).first()
    assert champ["version"] == 1 and champ["set_at"] == T0 + dt.timedelta(days=3)


def test_version_params_reads_numbers_only(spark):
    metrics = (0.5, 0.9, None, None)
    rows = [("m", 1, T0, "a" * 32, None, ["a", "b"], '{"n_estimators": 300, "learning_rate": 0.05}', metrics, "train"),
            ("m", 2, T0, "b" * 32, None, ["a"], '{"n_estimators": "300", "num_leaves": 31.0}', metrics, "gate")]
    out = {r["version"]: r for r in rg.version_params(spark.createDataFrame(rows, MODEL_VERSIONS)).collect()}
    assert out[1]["n_estimators"] == 300 and out[1]["learning_rate"] == 0.05 and out[1]["num_leaves"] is None
    assert out[2]["n_estimators"] is None and out[2]["num_leaves"] == 31 and out[2]["n_features"] == 1
    assert out[1]["best_threshold"] is None and out[1]["pr_auc"] == 0.5
