"""Calibrated probabilities: the non-decreasing function of the score that fits the labels best (isotonic regression).

Neighbouring scores whose fraud rates fall are pooled until the rates only rise.  Each range of scores is pooled on its
own first.  The pools that are left have rising rates, which are fractions with small denominators, so even a billion
pairs leave few enough for one task to pool them across ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import materialize


def pool_starts(pairs: np.ndarray, frauds: np.ndarray) -> np.ndarray:
    """Where the pools of equal probability start, for pairs and frauds in the order of their scores."""
    pools: list[tuple[int, int, int]] = []
    for at, (n, k) in enumerate(zip(pairs.tolist(), frauds.tolist())):
        while pools and pools[-1][2] * n >= k * pools[-1][1]:
            at, n_before, k_before = pools.pop()
            n, k = n + n_before, k + k_before
        pools.append((at, n, k))
    return np.array([at for at, _, _ in pools], dtype="int64")


def calibrated(scored: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and distinct ``score``: pairs, frauds (``label`` 1) and calibrated_probability."""
    points = materialize(scored.groupBy(key, "score").agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("label") == 1).alias("frauds")))

    def pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        for _, own in pd.concat(parts).groupby(key, dropna=False) if parts else ():
            starts = pool_starts(own["pairs"].to_numpy(), own["frauds"].to_numpy())
            yield own.assign(pool=np.repeat(own["score"].to_numpy()[starts], np.diff(starts, append=len(own))))

    def pool_all(pools: pd.DataFrame) -> pd.DataFrame:
        pools = pools.sort_values("pool")
        n, k = pools["pairs"].to_numpy(), pools["frauds"].to_numpy()
        starts = pool_starts(n, k)
        rate = np.add.reduceat(k, starts) / np.add.reduceat(n, starts)
        return pools[[key, "pool"]].assign(calibrated_probability=np.repeat(rate, np.diff(starts, append=len(pools))))

    kind = points.schema[key].dataType.simpleString()
    ranges = points.repartitionByRange(key, "score").sortWithinPartitions(key, "score")
    pooled = materialize(ranges.mapInPandas(pool_range, f"{key} {kind}, score double, pairs long, frauds long, pool double"))
    rates = pooled.groupBy(key, "pool").agg(F.sum("pairs").alias("pairs"), F.sum("frauds").alias("frauds")).groupBy(key).applyInPandas(
        pool_all, f"{key} {kind}, pool double, calibrated_probability double")
    return pooled.join(rates, [key, "pool"]).select(key, "score", "pairs", "frauds", "calibrated_probability")
