"""Look-back features on hand-worked rows, split and unsplit customers, and a no-leakage property."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from cardwatch.operators.features import FEATURE_COLUMNS, MODEL_INPUTS, feature_table, lookback_features
from cardwatch.sources.tables import CARD_TXNS

T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def txns(spark, rows):
    """Rows of (id, customer, time, amount[, category, channel, label]) as a card_txns frame."""
    full = []
    for r in rows:
        tid, cust, ts, amount = r[:4]
        cat = r[4] if len(r) > 4 else "retail"
        ch = r[5] if len(r) > 5 else "online"
        label = r[6] if len(r) > 6 else 0
        full.append((tid, ts, cust, amount, cat, ch, label, ts))
    return spark.createDataFrame(full, CARD_TXNS)


def by_id(df):
    return {r["transaction_id"]: r for r in df.collect()}


def same(a, b):
    """Equal, with float tolerance for sums taken in a different order."""
    if isinstance(a, float) and isinstance(b, float):
        return a == pytest.approx(b, rel=1e-9, abs=1e-9)
    return a == b


def test_three_row_history(spark):
    df = txns(spark, [(0, 1, dt.datetime(2025, 1, 1, 10), 100.0, "retail", "online"),
                      (1, 1, dt.datetime(2025, 1, 1, 11), 50.0, "grocery", "in_person"),
                      (2, 1, dt.datetime(2025, 1, 2, 9), 25.0, "fuel", "in_person")])
    out = by_id(feature_table(df))
    assert (out[0]["txn_count_1h"], out[0]["txn_count_24h"], out[0]["amount_sum_24h"]) == (0, 0, 0.0)
    assert out[0]["amount_zscore"] == 0.0
    assert (out[1]["txn_count_1h"], out[1]["txn_count_24h"], out[1]["amount_sum_24h"]) == (1, 1, 100.0)
    assert out[1]["amount_zscore"] == pytest.approx(-50.0)
    assert (out[2]["txn_count_1h"], out[2]["txn_count_24h"], out[2]["amount_sum_24h"]) == (0, 2, 150.0)
    assert out[2]["amount_zscore"] == pytest.approx(-1.414214, abs=1e-6)
    assert all(out[i]["is_night"] == 0 for i in range(3))
    assert set(MODEL_INPUTS) <= set(feature_table(df).columns)


def test_window_lower_bound_is_inclusive(spark):
    df = txns(spark, [(1, 1, T0 - dt.timedelta(seconds=3601), 1.0), (2, 1, T0 - dt.timedelta(seconds=3600), 1.0),
                      (3, 1, T0, 1.0)])
    assert by_id(feature_table(df))[3]["txn_count_1h"] == 1


def test_same_instant_rows_do_not_see_each_other(spark):
    df = txns(spark, [(1, 1, T0, 5.0), (2, 1, T0, 7.0)])
    out = by_id(feature_table(df))
    assert out[1]["txn_count_1h"] == 0 and out[2]["txn_count_1h"] == 0
    assert out[1]["txn_count_24h"] == 0 and out[2]["amount_sum_24h"] == 0.0


def test_other_customers_are_isolated(spark):
    df = txns(spark, [(1, 2, T0 - dt.timedelta(minutes=1), 5.0), (2, 1, T0, 7.0)])
    assert by_id(feature_table(df))[2]["txn_count_1h"] == 0


def test_null_amount_counts_but_does_not_sum(spark):
    df = txns(spark, [(1, 1, T0 - dt.timedelta(minutes=5), None), (2, 1, T0, 7.0)])
    out = by_id(feature_table(df))[2]
    assert out["txn_count_1h"] == 1 and out["amount_sum_24h"] == 0.0 and out["amount_zscore"] == 0.0


def test_zscore_deviation_floor(spark):
    df = txns(spark, [(1, 1, T0 - dt.timedelta(hours=2), 10.0), (2, 1, T0 - dt.timedelta(hours=1), 10.0),
                      (3, 1, T0, 13.0)])
    out = by_id(lookback_features(df))[3]
    assert out["amount_zscore"] == pytest.approx(3.0)
    assert out["amount_std_7d"] == pytest.approx(0.0)


def test_night_hours(spark):
    df = txns(spark, [(1, 1, dt.datetime(2025, 1, 1, 5, 59, 59), 1.0), (2, 2, dt.datetime(2025, 1, 1, 6), 1.0)])
    out = by_id(feature_table(df))
    assert out[1]["is_night"] == 1 and out[2]["is_night"] == 0


def test_null_customers_form_one_customer_and_null_time_is_dropped(spark):
    df = txns(spark, [(1, None, T0 - dt.timedelta(minutes=5), 2.0), (2, None, T0, 3.0), (3, 1, None, 4.0)])
    out = by_id(feature_table(df))
    assert set(out) == {1, 2}
    assert out[2]["txn_count_1h"] == 1


def test_resent_copies_count_once(spark):
    rows = [(1, 1, T0 - dt.timedelta(minutes=5), 2.0), (1, 1, T0 - dt.timedelta(minutes=5), 2.0), (2, 1, T0, 3.0)]
    out = feature_table(txns(spark, rows))
    assert out.count() == 2
    assert by_id(out)[2]["txn_count_1h"] == 1


def _random_rows(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cust = rng.choice([1, 1, 1, 1, 2, 3, None])
        ts = T0 + dt.timedelta(seconds=rng.randrange(0, 30 * 86400, 600))
        amount = None if rng.random() < 0.05 else round(rng.uniform(-5, 200), 2)
        rows.append((i, cust, ts, amount))
    rows += rows[:10]
    return rows


def test_windows_match_brute_force(spark):
    rows = _random_rows(3, 600)
    out = by_id(lookback_features(txns(spark, rows)))
    distinct = {r[0]: r for r in rows}.values()
    assert len(out) == 600
    for tid, customer, ts, _ in distinct:
        past = [(ts - r[2], r[3]) for r in distinct if r[1] == customer and r[2] < ts]
        day = [a for gap, a in past if gap <= dt.timedelta(days=1)]
        week = [a for gap, a in past if gap <= dt.timedelta(days=7) and a is not None]
        assert out[tid]["txn_count_1h"] == sum(gap <= dt.timedelta(hours=1) for gap, _ in past)
        assert out[tid]["txn_count_24h"] == len(day)
        assert out[tid]["amount_sum_24h"] == pytest.approx(sum(a for a in day if a is not None), abs=1e-9)
        assert out[tid]["amount_std_7d"] == pytest.approx(statistics.stdev(week) if len(week) > 1 else 1.0, abs=1e-9)


def test_deviation_of_large_amounts_that_differ_by_a_cent(spark):
    rows = [(i, 1, T0 + dt.timedelta(minutes=i), 123456.78 + 0.01 * (i % 2)) for i in range(11)]
    assert by_id(lookback_features(txns(spark, rows)))[10]["amount_std_7d"] == pytest.approx(0.00527, abs=1e-5)


def test_deviation_of_amounts_below_a_cent(spark):
    rows = [(i, 1, T0 + dt.timedelta(minutes=i), a) for i, a in enumerate([0.0011, 0.0012, 0.0013, 5.0])]
    assert by_id(lookback_features(txns(spark, rows)))[3]["amount_std_7d"] == pytest.approx(0.0001, rel=1e-6)


def test_later_rows_never_change_earlier_features(spark):
    rows = _random_rows(5, 300)
    cut = T0 + dt.timedelta(days=15)
    early = [r for r in rows if r[2] < cut]
    full = by_id(feature_table(txns(spark, rows)))
    part = by_id(feature_table(txns(spark, early)))
    for tid, r in part.items():
        for c in FEATURE_COLUMNS:
            assert same(full[tid][c], r[c]), c
