"""Helpers shared by the tests: the data folder, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb
import pandas as pd

from cardwatch.plans import customers, evaluation, features, monitoring, registry, reports

TABLES = ["card_txns", "score_log", "model_versions", "alias_events", "metric_history"]
PLAN_MODULES = [customers, evaluation, features, monitoring, registry, reports]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection in UTC with each input table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def checked_queries() -> dict:
    """Every plan function that has a check statement ``<NAME>_SQL`` beside it."""
    out = {}
    for mod in PLAN_MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    out[name] = (fn, getattr(mod, attr))
    return out


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            if math.isfinite(v) and v == int(v) and abs(v) < 2 ** 53:
                key.append((1, f"{int(v):+025d}"))
            else:
                key.append((1, f"{v:.6g}" if math.isfinite(v) else str(v)))
        else:
            key.append((2, str(v)))
    return tuple(key)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df: pd.DataFrame, columns: Iterable[str]) -> list[tuple]:
    cols = list(columns)
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-9,
                   ordered: bool = False) -> list[str]:
    """Differences between two result sets compared as multisets of rows (column names must match)."""
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        common = [c for c in want.columns if c in got.columns]
    else:
        common = list(want.columns)
    a, b = rows_of(got, common), rows_of(want, common)
    if len(a) != len(b):
        problems.append(f"{len(a)} rows != {len(b)} rows")
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_)]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: {bad[0][0]} vs {bad[0][1]}")
    return problems
