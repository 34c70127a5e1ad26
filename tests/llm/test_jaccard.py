"""The near-copy join against all pairs, on families of texts that are hard to part."""

from __future__ import annotations

import random

import pytest

from docshift.llm import jaccard


def _classes(texts, size, percent):
    def shingles(text):
        w = text.lower().split()
        return {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()

    sets = [shingles(t) for t in texts]
    low = list(range(len(texts)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return low


@pytest.mark.parametrize("size, percent, small", [(3, 90, 12), (5, 80, 6), (2, 60, 128)])
def test_hard_families_equal_all_pairs(spark, monkeypatch, size, percent, small):
    monkeypatch.setattr(jaccard, "SMALL", small)  # so that regions fall apart again and again
    monkeypatch.setattr(jaccard, "FEW_PAIRS", 0)
    rng = random.Random(size * percent)
    word = lambda: f"w{rng.randrange(400)}"
    base = [word() for _ in range(90)]
    texts = [" ".join(base)]
    for k in range(160):  # copies with few to many edits, some of them shared, and copies of copies
        own = rng.choice(texts).split() if k % 3 else list(base)
        for _ in range(rng.choice([1, 2, 4, 7])):
            own[rng.randrange(len(own))] = f"e{rng.randrange(12)}"
        texts.append(" ".join(own))
    long = [word() for _ in range(300)]
    texts += [" ".join(long[:k]) for k in range(40, 300, 7)]  # texts that continue one another
    texts += [" ".join(long[k:]) for k in range(0, 250, 25)]
    rng.shuffle(texts)
    found = jaccard.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), size, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(_classes(texts, size, percent)))


def test_few_pairs_are_compared_at_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SMALL", 12)
    compared = []
    whole = jaccard._compared
    monkeypatch.setattr(jaccard, "_compared", lambda *a: compared.append(1) or whole(*a))
    rng = random.Random(4)
    base = [f"w{k}" for k in range(100)]
    texts = [" ".join(base)]
    for _ in range(60):  # all differ from the first at one place that they share, and at others
        own = [*base]
        own[50:53] = "x", "y", "z"
        for k in rng.sample(range(100), 3):
            own[k] = f"e{rng.randrange(5)}"
        texts.append(" ".join(own))
    found = jaccard.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(_classes(texts, 3, 90)))
    assert len(compared) == 2  # with the pivots, then with one another


def test_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "A b c d"), (2, "a b  c d"), (None, "x y"), (7, None), (8, "")]
    found = jaccard.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS n", "2 AS shingles")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("2", "2"), ("5", "2"), ("5", "2"), ("7", "7"), ("8", "8"), ("None", "2"), ("None", "None")]
