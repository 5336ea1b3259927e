"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (a null group is still a group).

    Spark plans ``<=>`` as an ordinary hash or sort-merge join key; one copy of
    each key column is kept, the left one.
    """
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.select(*[F.col(k).alias(f"_jk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_jk_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_jk_{k}" for k in keys])
