"""Labelled synthetic card transactions drawn from per-customer profiles, with optional drift.

Profiles (a typical amount and a typical hour per customer) are measured
from a real transaction table with Spark, so a generated batch looks like
the feed it is compared against.  Every random draw is a hash of (seed,
customer, row, draw name), so the output does not depend on partitioning.

Per row: fraud with probability ``fraud_rate``.  Legitimate rows: amount
Normal(a, 0.4 a) at least 1, hour Normal(h, 2.5) clipped to 0..23, category
in proportion to its weight, 70% ``in_person``.  Fraud rows: amount
a x Uniform(3, 12) x (1 + drift), hour uniform on 1..4, category in
proportion to the squared weight, always ``online``.  Drift multiplies each
category weight by its own 1 + drift x Uniform(0, 1) before normalising.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.cumulative import running_totals

# Merchant categories and their relative weights in the synthetic feed.
CATEGORY_WEIGHTS = [("grocery", 0.05), ("fuel", 0.05), ("restaurant", 0.07), ("retail", 0.10),
                    ("travel", 0.20), ("electronics", 0.25), ("online", 0.30)]


def customer_profiles(txns: DataFrame) -> DataFrame:
    """Per customer: typical positive amount (median) and typical hour (median) of its transactions."""
    rows = txns.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.percentile_approx(F.when(F.col("amount") > 0, F.col("amount")), 0.5).alias("typical_amount"),
        F.percentile_approx(F.hour("event_ts"), 0.5).alias("typical_hour")) \
        .where(F.col("typical_amount").isNotNull())


def _uniform(seed: int, name: str) -> Column:
    h = F.xxhash64(F.lit(seed), F.col("customer_id"), F.col("_k"), F.lit(name))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)


def _normal(seed: int, name: str) -> Column:
    u1, u2 = _uniform(seed, name + ":1"), _uniform(seed, name + ":2")
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def _pick(u: Column, weights: list[tuple[str, float]]) -> Column:
    total = sum(w for _, w in weights)
    expr, acc = None, 0.0
    for name, w in weights[:-1]:
        acc += w / total
        expr = (F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name)))
    return expr.otherwise(F.lit(weights[-1][0]))


def generate(profiles: DataFrame, days: int, start: dt.datetime, per_day: int = 3,
             fraud_rate: float = 0.002, drift: float = 0.0, seed: int = 42,
             id_offset: int = 0) -> DataFrame:
    """``per_day x days`` transactions per profiled customer in ``[start, start + days)``.

    Columns: ``transaction_id, event_ts, customer_id, amount,
    merchant_category, channel, is_fraud``.  Ids are ``id_offset`` plus a
    dense row number, taken from a distributed rank of the customers.
    """
    rng = random.Random(seed)
    factors = [1.0 + drift * rng.random() for _ in CATEGORY_WEIGHTS]
    legit_w = [(n, w * f) for (n, w), f in zip(CATEGORY_WEIGHTS, factors)]
    fraud_w = [(n, (w * f) ** 2) for (n, w), f in zip(CATEGORY_WEIGHTS, factors)]
    n = per_day * days
    ranked = running_totals(profiles, [], ["customer_id"], {"_rank": F.lit(1)})
    rows = ranked.select("customer_id", "typical_amount", "typical_hour", "_rank",
                         F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"))
    fraud = _uniform(seed, "fraud") < fraud_rate
    a, h = F.col("typical_amount"), F.col("typical_hour")
    legit_amount = F.greatest(F.round(a + 0.4 * a * _normal(seed, "amount"), 2), F.lit(1.0))
    fraud_amount = F.round(a * (3.0 + 9.0 * _uniform(seed, "fraud_amount")) * (1.0 + drift), 2)
    legit_hour = F.least(F.greatest(F.floor(h + 2.5 * _normal(seed, "hour")), F.lit(0)), F.lit(23))
    fraud_hour = F.lit(1) + F.floor(_uniform(seed, "fraud_hour") * 4)
    day = F.floor(_uniform(seed, "day") * days)
    second = F.floor(_uniform(seed, "second") * 3600)
    start_s = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    hour = F.when(F.col("_fraud"), fraud_hour).otherwise(legit_hour)
    ts = F.timestamp_seconds(F.lit(start_s) + day * 86400 + hour * 3600 + second)
    out = rows.withColumn("_fraud", fraud).select(
        (F.lit(id_offset) + (F.col("_rank") - 1) * n + F.col("_k")).cast("long").alias("transaction_id"),
        ts.alias("event_ts"), F.col("customer_id").cast("long"),
        F.when(F.col("_fraud"), fraud_amount).otherwise(legit_amount).alias("amount"),
        F.when(F.col("_fraud"), _pick(_uniform(seed, "category"), fraud_w))
         .otherwise(_pick(_uniform(seed, "category"), legit_w)).alias("merchant_category"),
        F.when(F.col("_fraud") | (_uniform(seed, "channel") < 0.3), F.lit("online"))
         .otherwise(F.lit("in_person")).alias("channel"),
        F.col("_fraud").cast("long").alias("is_fraud"))
    return out
