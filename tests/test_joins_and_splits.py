"""As-of joins, previous-row lookups, time splits, class weights, category indexes and week labels."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from cardwatch.operators import scores as sc
from cardwatch.operators import transactions as tx

T0 = dt.datetime(2025, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_week_labels_cross_the_year_end(spark):
    days = [dt.datetime(2025, 12, 28, 12), dt.datetime(2025, 12, 29), dt.datetime(2026, 1, 5, 23, 59)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "transaction_id long, event_ts timestamp")
    out = tx.with_week_batch(df, tx.first_event_time(df)).orderBy("transaction_id").collect()
    assert [r["batch"] for r in out] == ["week_00", "week_01", "week_02"]


def test_baseline_ignores_drifted_batch(spark):
    df = spark.createDataFrame([("drifted",), ("week_00",), ("week_01",), ("week_01",)], "batch string")
    r = tx.baseline_batch(df).first()
    assert (r["n_batches"], r["baseline_batch"], r["baseline_rows"]) == (3, "week_00", 1)
    assert tx.baseline_batch(df, "week_05").first()["baseline_rows"] == 0


@pytest.mark.parametrize("n", [3, 12])
def test_preview_is_first_distinct_rows(spark, n):
    rows = [(i % 5, at(i % 5), 1) for i in range(n)]
    df = spark.createDataFrame(rows, "transaction_id long, event_ts timestamp, customer_id long")
    got = [r["transaction_id"] for r in tx.preview(df, 2).collect()]
    assert got == [0, 1]


def test_category_text_audit_canonicalises_dirty_text(spark):
    # Dirty category text made up for the test: case, spaces, a trailing no-break space, junk.
    values = ["retail", "Retail", " retail", "retail\u00a0", "RETAIL ", "x9 ;junk", "grocery", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(1, "Retail")],
                               "transaction_id long, merchant_category string")
    got = {r["merchant_category"]: (r["length"], r["rows"], r["canonical"])
           for r in tx.category_text_audit(df).collect()}
    assert got == {"Retail": (6, 1, "retail"), " retail": (7, 1, "retail"), "retail\u00a0": (7, 1, "retail"),
                   "RETAIL ": (7, 1, "retail"), "x9 ;junk": (8, 1, None)}


def test_score_coverage_gives_larger_tables_more_tasks(spark, monkeypatch, capsys):
    txns = spark.createDataFrame([(i, at(i)) for i in range(400)], "transaction_id long, event_ts timestamp")
    log = spark.createDataFrame([(i % 300, 5, at(7200 + i % 300), 0.5) for i in range(400)],
                                "transaction_id long, model_version long, scored_at timestamp, fraud_probability double")
    monkeypatch.setattr(sc, "ROWS_PER_TASK", 10)
    found = sc.score_coverage_by_week(log, txns)
    found.explain()
    assert capsys.readouterr().out.count(", 80), REPARTITION_BY_NUM") == 2
    assert [tuple(r) for r in found.collect()] == [("week_00", 400, 100, 0, 100, 2.0)]
