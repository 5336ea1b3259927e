"""Effects of inputs on scores and calibrated probabilities, against their definitions."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardwatch.operators.calibration import calibrated
from cardwatch.operators.features import MODEL_INPUTS
from cardwatch.operators.tree_effects import distinct_outcomes
from cardwatch.plans import explanations, models
from support import data_dir

INPUTS = ["amount", "txn_count_1h", "channel", "is_night"]


def random_tree(rng: random.Random) -> tuple[list, list]:
    splits = [(f, None, rng.choice("ab")) if f == "channel" else (f, float(rng.randrange(4)), None) for f in rng.choices(INPUTS, k=7)]
    return splits, [rng.uniform(-1, 1) for _ in range(8)]


def test_effects_are_worked_out_once_for_each_outcome_of_the_tests():
    tests = np.random.default_rng(2).random((3, 5000)) < 0.5
    outcomes, number = distinct_outcomes(tests)
    assert outcomes.shape == (3, 8)
    assert (outcomes[:, number] == tests).all()
    wide = np.repeat(tests, 30, axis=0)
    outcomes, number = distinct_outcomes(wide)
    assert (outcomes[:, number] == wide).all()
    assert [x.size for x in distinct_outcomes(tests[:, :0])] == [0, 0]


def test_effects_add_up_and_explain_the_drift(spark):
    folder = data_dir("sf0.001")
    rows = explanations.score_explanations(spark, folder).toPandas().set_index("transaction_id")
    effects = rows[[f"{f}_effect" for f in MODEL_INPUTS]].sum(axis=1)
    assert np.allclose(rows["reference_log_odds"] + effects, rows["log_odds"], atol=1e-6)
    scores = models.weekly_batch_scoring(spark, folder).toPandas().set_index("transaction_id")
    assert len(scores) == len(rows)
    assert np.allclose(1 / (1 + np.exp(-rows["log_odds"])), scores["fraud_probability"].loc[rows.index])
    drivers = explanations.prediction_drift_drivers(spark, folder).toPandas()
    mean = rows["log_odds"].groupby(scores["batch"]).mean()
    assert len(drivers) == (len(mean) - 1) * len(MODEL_INPUTS)
    for batch, change in drivers.groupby("batch")["change"].sum().items():
        assert change == pytest.approx(mean[batch] - mean["week_00"], abs=1e-6)


def test_calibration_is_the_best_rising_fit(spark):
    rng = random.Random(3)
    rows = [(v, rng.randrange(30) / 30, rng.randrange(2)) for v in (1, 2) for _ in range(90)] + [(3, s / 10, s % 2) for s in range(4)] + [(4, 0.5, 0)]
    got = calibrated(spark.createDataFrame(rows, "version long, score double, label int").repartition(5), "version").toPandas()
    for version, own in got.sort_values("score").groupby("version"):
        n, k = own["pairs"].to_numpy(), own["frauds"].to_numpy()
        each = range(len(own))
        want = [max(min(k[i:j + 1].sum() / n[i:j + 1].sum() for j in each if j >= at) for i in each if i <= at) for at in each]
        assert np.allclose(own["calibrated_probability"], want)
        assert n.sum() == sum(r[0] == version for r in rows)
    assert got[got["version"] == 3].sort_values("score")["calibrated_probability"].tolist() == [0, 0.5, 0.5, 1]
    assert calibrated(spark.createDataFrame([], "version long, score double, label int"), "version").where(F.lit(True)).count() == 0
