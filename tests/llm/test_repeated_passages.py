"""Removal of repeated passages against a brute-force search, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from cardwatch.llm.repeated_passages import without_repeats

ROWS = "doc_id long, text string, starts string, known int"


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    """(doc_id, n_words, n_removed, kept) of every row, by comparing all windows."""
    texts = [(i, re.findall(r"[^ \t-\r]+", t or "")) for i, t in rows]
    first = {}
    for i, own in texts:
        for k in range(len(own) - width + 1):
            if i is not None:
                first[tuple(own[k:k + width])] = min(i, first.get(tuple(own[k:k + width]), i))
    out = []
    for i, own in texts:
        gone = set()
        for k in range(len(own) - width + 1):
            if i is not None and first[tuple(own[k:k + width])] < i:
                gone |= set(range(k, k + width))
        out.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


@pytest.mark.parametrize("width", [1, 4, 12])
def test_repeats_match_brute_force(spark, width):
    r = random.Random(width)
    passages = [" ".join(r.choice("abcdefgh") for _ in range(r.randint(1, 30))) for _ in range(8)]
    rows = [(i, r.choice(["  ", "\n", " \t"]).join(r.choice(passages) for _ in range(r.randint(1, 5)))) for i in range(60)]
    rows += [(None, passages[0]), (3, passages[1] + " other"), (3, passages[1] + " other"), (-5, passages[2]), (70, None), (71, ""), (72, " \n "), (73, "É a " * 3000)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], ROWS)
    got = [(x.doc_id, x.n_words, x.n_removed, x.kept) for x in without_repeats(docs, width).collect()]
    assert sorted(got, key=str) == sorted(brute_force(rows, width), key=str)


def test_whole_intervals_are_removed(spark):
    shared = " ".join(f"s{i}" for i in range(70))
    rows = [(1, f"a b {shared} c"), (2, f"d {shared} e f"), (9, shared.upper())]
    got = {x.doc_id: x for x in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[2].starts, got[2].ends, got[2].kept) == ([1], [71], "d e f")
    assert got[1].n_removed == got[9].n_removed == 0
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
