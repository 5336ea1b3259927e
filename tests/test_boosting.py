"""Trees grown from histograms: splits, use of every row, and models trained together."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cardwatch.plans import models
from cardwatch.sources.tables import CARD_TXNS


@pytest.fixture(scope="module")
def train(spark):
    """Large amounts online are fraud; retail never is."""
    draw = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        amount, retail, online = float(draw.integers(1, 200)), i % 3 == 0, i % 2 == 0
        rows.append((amount, "retail" if retail else "grocery", "online" if online else "in_person", int(amount > 150 and online and not retail), i % 4))
    return spark.createDataFrame(rows, "amount double, merchant_category string, channel string, is_fraud int, part int").cache()


INPUTS = ["amount", "merchant_category", "channel"]


def test_backtest_trains_all_weeks_in_the_same_jobs(spark, tmp_path):
    """Many weeks take no more Spark jobs than one, apart from scoring."""
    start = dt.datetime(2025, 11, 17)
    rows = [(i, i % 7, start + dt.timedelta(hours=5 * i), start + dt.timedelta(hours=5 * i + 1), float(i % 90), "retail", "online", int(i % 9 == 0))
            for i in range(200)]
    feed = spark.createDataFrame(rows, "transaction_id long, customer_id long, event_ts timestamp, received_at timestamp, amount double, "
                                       "merchant_category string, channel string, is_fraud int")
    feed.select(*[F.col(f.name).cast(f.dataType) for f in CARD_TXNS]).write.parquet(str(tmp_path / "card_txns.parquet"))
    jobs = {}
    for rounds in (2, 12):
        spark.sparkContext.setJobGroup(f"backtest {rounds}", "")
        got = models.walk_forward_backtest(spark, str(tmp_path), params={"n_estimators": rounds}).orderBy("batch").collect()
        jobs[rounds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"backtest {rounds}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r["batch"] for r in got] == ["week_02", "week_03", "week_04", "week_05"]
    assert [r["train_rows"] for r in got] == [68, 101, 135, 168]
    assert sum(r["test_rows"] for r in got) == 200 - 68
    assert jobs[12] - jobs[2] <= 10 * 4 + 2
