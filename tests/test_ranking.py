"""Ranking metrics on hand-worked cases, against brute force, and the distributed running totals."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import ranking as rk
from cardwatch.operators.cumulative import running_totals


def pairs(spark, labels, scores, group="g"):
    return spark.createDataFrame([(group, float(s), int(y)) for y, s in zip(labels, scores)],
                                 "grp string, score double, label long")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_fixture_metrics(spark):
    p = pairs(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    m = one(rk.ranking_metrics(p, ["grp"]))
    assert m["pr_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert m["roc_auc"] == pytest.approx(0.75)
    t = one(rk.best_threshold(p, ["grp"]))
    assert t["threshold"] == pytest.approx(0.35)
    assert t["fbeta"] == pytest.approx(0.909091, abs=1e-6)


def test_all_scores_tied(spark):
    m = one(rk.ranking_metrics(pairs(spark, [0, 0, 0, 1], [0.5] * 4), ["grp"]))
    assert m["pr_auc"] == pytest.approx(0.25) and m["roc_auc"] == pytest.approx(0.5)


def test_no_positives(spark):
    m = one(rk.ranking_metrics(pairs(spark, [0, 0], [0.2, 0.3]), ["grp"]))
    assert m["pr_auc"] is None and m["roc_auc"] is None and m["positives"] == 0
    assert rk.best_threshold(pairs(spark, [0, 0], [0.2, 0.3]), ["grp"]).count() == 0


def _brute(labels, scores):
    P = sum(labels)
    N = len(labels) - P
    distinct = sorted(set(scores), reverse=True)
    ap, best = 0.0, None
    for s in distinct:
        tp = sum(1 for y, x in zip(labels, scores) if x >= s and y == 1)
        fp = sum(1 for y, x in zip(labels, scores) if x >= s and y == 0)
        pos = sum(1 for y, x in zip(labels, scores) if x == s and y == 1)
        prec, rec = tp / (tp + fp), tp / P
        ap += pos / P * prec
        fb = 5 * prec * rec / (4 * prec + rec + 1e-9)
        if best is None or fb > best[0] or (fb == best[0] and s < best[1]):
            best = (fb, s)
    pairs_ok = sum(1.0 if xp > xn else 0.5 if xp == xn else 0.0
                   for yp, xp in zip(labels, scores) if yp == 1 for yn, xn in zip(labels, scores) if yn == 0)
    return ap, pairs_ok / (P * N), best[1]


def test_against_brute_force(spark):
    rng = random.Random(1)
    labels = [1 if rng.random() < 0.2 else 0 for _ in range(400)]
    scores = [round(rng.random() * 0.5 + 0.4 * y * rng.random(), 2) for y in labels]
    m = one(rk.ranking_metrics(pairs(spark, labels, scores), ["grp"]))
    ap, auc, thr = _brute(labels, scores)
    assert m["pr_auc"] == pytest.approx(ap, rel=1e-12)
    assert m["roc_auc"] == pytest.approx(auc, rel=1e-12)
    assert m["best_threshold"] == pytest.approx(thr)


def test_increasing_transform_keeps_metrics(spark):
    rng = random.Random(2)
    labels = [1 if rng.random() < 0.3 else 0 for _ in range(200)]
    scores = [round(rng.random(), 3) for _ in labels]
    a = one(rk.ranking_metrics(pairs(spark, labels, scores), ["grp"]))
    b = one(rk.ranking_metrics(pairs(spark, labels, [s ** 3 + 2 for s in scores]), ["grp"]))
    assert a["pr_auc"] == pytest.approx(b["pr_auc"]) and a["roc_auc"] == pytest.approx(b["roc_auc"])


def test_null_group_is_a_group(spark):
    p = spark.createDataFrame([(None, 0.9, 1), (None, 0.1, 0), ("a", 0.5, 1)], "grp string, score double, label long")
    got = {r["grp"]: r["pr_auc"] for r in rk.average_precision(p, ["grp"]).collect()}
    assert got == {None: 1.0, "a": 1.0}


def test_pr_curve_rows(spark):
    curve = rk.pr_curve(pairs(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]), ["grp"]).orderBy("threshold").collect()
    assert [(r["threshold"], r["tp"], r["fp"]) for r in curve] == [(0.1, 2, 2), (0.35, 2, 1), (0.4, 1, 1), (0.8, 1, 0)]
    assert curve[1]["precision"] == pytest.approx(2 / 3) and curve[1]["recall"] == 1.0


@pytest.mark.parametrize("n_ranges", [1, 3, 16])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_brute_force(spark, n_ranges, descending):
    rng = random.Random(n_ranges)
    rows = [(rng.choice(["a", "b", None]), float(rng.randrange(50)), rng.randrange(1, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, x double, v long")
    out = running_totals(df, ["g"], ["x"], {"cum": F.col("v")}, descending=descending, n_ranges=n_ranges)
    for r in out.collect():
        want = sum(v for g, x, v in rows if g == r["g"] and ((x >= r["x"]) if descending else (x <= r["x"])))
        assert r["cum"] == want
