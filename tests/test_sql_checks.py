"""Every query with a check statement matches DuckDB running that statement over the same tables."""

from __future__ import annotations

import os

import pytest

import support

CHECKED = support.checked_queries()
SCALES = ["sf0.001", "odd"]


def _folder(scale: str) -> str:
    root = support.data_root()
    folder = os.path.join(root, scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(os.path.normpath(root)), scale)
    return folder


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_sql(spark, scale, name):
    folder = _folder(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    fn, sql = CHECKED[name]
    got = fn(spark, folder).toPandas()
    want = support.duck(folder).execute(sql).df()
    assert support.compare_frames(got, want) == []
