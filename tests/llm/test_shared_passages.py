"""Near copies among texts that share one long passage but differ in their own words."""

from __future__ import annotations

from cardwatch.llm.near_copies import near_copies


def shingle_set(text: str) -> set:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_texts_around_the_threshold_link_as_by_brute_force(spark):
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join(passage + [f"w{d}x{i}" for i in range(d % 13)]) for d in range(60)]
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in group[:]:
            for b in range(len(texts)):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b] = min(group[a], group[b])
    found = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_no_documents_make_no_groups(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    blank = near_copies(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).collect()
    assert sorted(map(tuple, blank)) == [(1, 0, 1), (2, 0, 2)]
