"""Ranked search against scores of all documents in plain Python, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cardwatch.llm.lexical_search import search


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in x) for x in found]


def brute_force(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        hits = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            hits += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(hits)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [1, 10])
def test_ranking_matches_brute_force(spark, top):
    r = random.Random(top)
    words = ["the", "The", "of", "É", "é", "日本", "x1", *(f"w{i}" for i in range(150))]
    docs = [(i, " ".join(r.choice(words[:r.choice([8, 40, 157])]) for _ in range(r.choice([1, 5, 40, 300])))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(500, 560)] + [(7, docs[7][1]), (-3, docs[8][1]), (601, None), (602, ""), (603, "- - !"), (604, "of " * 40000), (None, "w1 w2")]
    items = [(i, " ".join(r.choice(words) for _ in range(r.randint(1, 20)))) for i in range(30)] + [(40, docs[7][1]), (41, "unknown"), (42, "?!")]
    odd = [(43, None), (None, "w3"), (40, docs[7][1])]
    got = search(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int"), spark.createDataFrame(items + odd, "item_id long, text string"), top)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, top)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
