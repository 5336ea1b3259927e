"""Spelling variants against a brute-force comparison of all words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cardwatch.llm.spelling import corpus_spelling, one_edit_pairs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: Counter) -> list[tuple]:
    known = {w: n for w, n in counts.items() if w is not None and len(w) >= 5 and n >= 3}
    near = {w: [v for v in known if one_edit(v, w)] for w in known}
    form = {w: min(near[w], key=lambda v: (-known[v], v)) for w in known if near[w]}
    form = {w: f for w, f in form.items() if known[f] >= 2 * known[w]}
    out = []
    for w, n in known.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w]), known[form[w]] if w in form else None))
    return sorted(out)


@pytest.mark.parametrize("size", [1, 4, 7])
def test_pairs_match_brute_force(size):
    r = random.Random(size)
    words = sorted({"".join(r.choice("abé") for _ in range(size + r.randint(0, 1))) for _ in range(300)})
    i, j = one_edit_pairs(words, size)
    want = {(a, b) for a, x in enumerate(words) for b, y in enumerate(words) if len(x) == size and one_edit(x, y)}
    assert len(i) == len(want) and set(zip(i.tolist(), j.tolist())) == want


def test_variants_match_brute_force(spark):
    r = random.Random(1)
    counts = Counter({"".join(r.choice("abcÿ÷") for _ in range(r.randint(4, 8))): r.choice([1, 3, 3, 4, 6, 9, 20, 50]) for _ in range(900)})
    counts |= {None: 9, "x" * 3000: 3, "x" * 2999 + "y": 6, "chain": 3, "chains": 6, "chainsé": 12, "": 5}
    rows = [(w, k) for w, n in counts.items() for k in range(n)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert sorted(map(tuple, got)) == brute_force(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", "12 -- 3", *["Letter, LETTERÉ letter1letter"] * 3, "lettre " * 2, "leter " * 3]
    got = corpus_spelling(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {x.word: (x.form, x.n, x.n_near) for x in got} == {"letter": (None, 9, 2), "letterÉ": ("letter", 3, 1), "leter": ("letter", 3, 1)}
    assert corpus_spelling(spark.createDataFrame([], "doc_id long, text string")).count() == 0
