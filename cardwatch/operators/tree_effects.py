"""How far each input moves a tree ensemble's log-odds away from those of a reference input (Shapley values).

An input's effect is the mean, over all orders of the inputs, of the change when it switches from its reference value
to the row's.  A leaf counts while every input on its path has a value that leads there.  So each leaf adds to few
inputs, in shares that depend only on how many of them must have switched and how many must not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.tree_scores import log_odds, plain_trees, split_tests

SMALLEST = 1e-9  # smaller effects are rounding errors and given as 0


@lru_cache
def _shares(most: int) -> np.ndarray:
    """The share of orders in which an input comes after some given inputs (rows) and before some others (columns)."""
    return np.array([[factorial(m) * factorial(n) / factorial(m + n + 1) for n in range(most + 1)] for m in range(most + 1)])


def distinct_outcomes(tests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of a tree's tests of many inputs, and for each input the number of its column.

    More than 63 tests don't fit a whole number; then every input keeps a column of its own.
    """
    if len(tests) > 63:
        return tests, np.arange(tests.shape[1])
    outcome = np.zeros(tests.shape[1], dtype="int64")
    for holds in tests:
        outcome <<= 1
        outcome |= holds
    number, found = pd.factorize(outcome)
    return (found >> np.arange(len(tests))[::-1, None] & 1).astype(bool), number


def input_effects(inputs: pd.DataFrame, ensemble: list, reference: pd.DataFrame) -> pd.DataFrame:
    """The effect of each column of ``inputs`` in each row, against the one row of ``reference``.

    A tree gives equal effects to all rows for which the same of its tests hold, so they are worked out once.
    """
    effects = {f: np.zeros(len(inputs)) for f in inputs}
    for (splits, leaves, tests), (_, _, usual) in zip(split_tests(inputs, ensemble), split_tests(reference, ensemble)):
        if not splits:  # one leaf for all
            continue
        outcomes, number = distinct_outcomes(tests)
        for f, effect in _leaf_effects(splits, leaves, outcomes, usual):
            if effect.any():
                effects[f] += effect[number]
    return pd.DataFrame({f: np.where(np.abs(x) < SMALLEST, 0.0, x) for f, x in effects.items()})


def _leaf_effects(splits: list, leaves: list, tests: np.ndarray, usual: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
    """What each leaf of a tree adds to the effects of the inputs on its path, for each column of ``tests``."""
    n, share = tests.shape[1], _shares(len(leaves).bit_length())
    lead = {True: tests, False: ~tests}
    for leaf, value in enumerate(leaves, len(splits) + 1):
        leads, usually = {}, {}
        while leaf > 1:
            holds, leaf = leaf % 2 == 0, leaf // 2
            feature, own = splits[leaf - 1][0], lead[holds][leaf - 1]
            leads[feature] = leads[feature] & own if feature in leads else own
            usually[feature] = usually.get(feature, True) and bool(usual[leaf - 1, 0] == holds)
        switch = [f for f in leads if not usually[f]]
        leave = sum((~leads[f] for f in leads if usually[f]), np.zeros(n, dtype="int64"))
        reached = np.full(n, value)
        for f in switch:
            reached = reached * leads[f]
        gain = reached * share[len(switch) - 1, leave] if switch else None
        loss = reached * share[len(switch), leave - 1] if len(switch) < len(leads) else None
        for f in leads:
            yield f, -loss * ~leads[f] if usually[f] else gain


def explain_scores(rows: DataFrame, trees: list, reference: dict) -> DataFrame:
    """Add log_odds, reference_log_odds and ``<input>_effect`` for each input that ``reference`` gives a value (or null)."""
    ensemble, names = plain_trees(trees), list(reference)
    usual = pd.DataFrame({f: pd.Series([reference[f]], dtype="object" if isinstance(reference[f], str) else None) for f in names})
    start = float(log_odds(usual, ensemble)[0])

    @F.pandas_udf(", ".join(["log_odds double", *(f"{f}_effect double" for f in names)]))
    def explained(inputs: pd.DataFrame) -> pd.DataFrame:
        effects = input_effects(inputs, ensemble, usual).add_suffix("_effect")
        effects.insert(0, "log_odds", log_odds(inputs, ensemble))
        return effects

    found = rows.withColumn("_explained", explained(F.struct(*names)))
    return found.select(*rows.columns, "_explained.log_odds", F.lit(start).alias("reference_log_odds"), *(f"_explained.{f}_effect" for f in names))
