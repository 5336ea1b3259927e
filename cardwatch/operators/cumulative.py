"""Exact running totals without a single-task window.

A window ``partitionBy(group).orderBy(x)`` sends a whole group to one task,
and an ungrouped one sends the whole table.  Ranking metrics, exact
quantiles, the KS statistic and the time split all need running totals over
a few huge groups, so they use this helper instead:

1. cut the order key into ranges at approximate quantiles (fixed literals, so
   every evaluation of the plan uses the same cuts);
2. total every (group, range) with a partial aggregate;
3. turn those totals (groups x ranges rows) into offsets with a small window;
4. run the cumulative window inside each (group, range) and add its offset.

The result is exact whatever the cuts; the cuts only decide the balance.
The input is checkpointed first (when the session has a checkpoint folder),
so the sampling pass and the main pass read it once each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.joins import join_null_safe
from cardwatch.session import materialize


def _range_cuts(df: DataFrame, key: str, n_ranges: int) -> list[float]:
    if n_ranges <= 1:
        return []
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = df.approxQuantile(key, probs, 1.0 / (4 * n_ranges))
    return sorted(set(c for c in cuts if c is not None))


def _range_of(key: str, cuts: list[float]) -> Column:
    """How many cuts are at or below the key, by halving: a few comparisons however many cuts there are."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(key) < cuts[middle], search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(cuts))


def with_ranges(df: DataFrame, key: str, n_ranges: int | None = None) -> DataFrame:
    """``df``, stored, with ``_r``: the number of the range of ``key`` (numeric) that a row falls in."""
    n_ranges = default_ranges(df) if n_ranges is None else n_ranges
    if n_ranges > 1:
        df = materialize(df)
    return df.withColumn("_r", _range_of(key, _range_cuts(df, key, n_ranges)))


def default_ranges(df: DataFrame) -> int:
    """Twice the shuffle partition count: enough ranges to keep every task small."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, by: list[str], order: list[str | Column],
                   values: dict[str, Column], descending: bool = False,
                   n_ranges: int | None = None, suffix: str = "", ranges: Column | None = None) -> DataFrame:
    """Add ``name + suffix`` = running total of each value over ``order`` within ``by``.

    ``order[0]`` must be numeric (cast timestamps to microseconds first); the
    other order columns only break ties.  Totals include every row whose
    order key is at or before the row's own (peers included), like a
    ``RANGE UNBOUNDED PRECEDING`` frame.  ``descending`` reverses the order.

    ``ranges`` may give the range id directly (an integer expression that
    never decreases along the order, such as the week of a timestamp); then
    no sampling pass is needed.
    """
    sign = -1.0 if descending else 1.0
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    work = df.withColumn("_k", order_cols[0].cast("double") * F.lit(sign))
    for name, expr in values.items():
        work = work.withColumn(f"_v_{name}", expr)
    if ranges is not None:
        work = work.withColumn("_r", ranges * F.lit(-1 if descending else 1))
    else:
        work = with_ranges(work, "_k", n_ranges)

    totals = work.groupBy(*by, "_r").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*by).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_r", *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in values])

    tie_order = [F.col("_k").asc()] + [c.desc() if descending else c.asc() for c in order_cols[1:]]
    inside = (Window.partitionBy(*by, "_r").orderBy(*tie_order)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = join_null_safe(work, offsets, [*by, "_r"], "left")
    for name in values:
        out = out.withColumn(name + suffix, F.col(f"_o_{name}") + F.sum(f"_v_{name}").over(inside))
    drop = ["_k", "_r"] + [f"_v_{n}" for n in values] + [f"_o_{n}" for n in values]
    return out.drop(*drop)
