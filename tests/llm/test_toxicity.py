"""The toxicity models against a plain Python version, on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import log, sqrt

import pytest

from docshift.llm import toxicity


def _texts(rng, n, rude):
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choice(words) + (" rude" if k < n * rude and rng.random() < 0.3 else "") for _ in range(25)) for k in range(n)]
    return texts, [int(k < n * rude) for k in range(n)]


def _tables(spark, texts, labels):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return docs, spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, toxic int")


def _ratios(texts, labels):
    """Mean log ratio of every text, by dictionaries."""
    cut = [re.findall("[a-z0-9]+", (t or "").lower()) for t in texts]
    n = Counter(w for t in cut for w in t)
    cut = [[w if n[w] >= toxicity.LEAST_COUNT else "" for w in t] for t in cut]
    pairs = [Counter(), Counter()]
    for t, label in zip(cut, labels, strict=True):
        if label in (0, 1):
            pairs[1 - label].update(zip(["", *t], t, strict=False))
    every = set(pairs[0]) | set(pairs[1])
    leaders = Counter(w for _, w in every)
    count, after, taken = ([Counter(), Counter()] for _ in range(3))
    for c in (0, 1):
        for (v, w), k in pairs[c].items():
            count[c][w] += k
            after[c][v] += k
    size = [max(sum(c.values()), 1) for c in count]
    rarer = min(size) / sum(size)
    less = lambda k: max(k - toxicity.DISCOUNT, 0)
    left = [1 - sum(map(less, count[c].values())) / size[c] for c in (0, 1)]
    lower = lambda c, w: less(count[c][w]) / size[c] + left[c] * (leaders[w] + 1) / (len(every) + len(leaders))
    kept = {p for p in every if "" not in p and pairs[0][p] + pairs[1][p] >= toxicity.LEAST_COUNT}
    for c in (0, 1):
        for p in kept:
            taken[c][p[0]] += less(pairs[c][p]) / max(after[c][p[0]], 1)
    rest = lambda c, v: max(1 - taken[c][v], toxicity.DISCOUNT / (after[c][v] + 1))

    def beyond(a, b, seen):
        size = max(abs(log(a / b)) - log(2) - 3 / sqrt(seen * rarer + 1), 0)
        return size if a > b else -size

    def value(v, w):
        if (v, w) in kept:
            p = [less(pairs[c][v, w]) / max(after[c][v], 1) + rest(c, v) * lower(c, w) for c in (0, 1)]
            return beyond(*p, pairs[0][v, w] + pairs[1][v, w])
        alone = beyond(lower(0, w), lower(1, w), count[0][w] + count[1][w]) if w and leaders[w] else 0
        return alone + beyond(rest(0, v), rest(1, v), after[0][v] + after[1][v])

    return [sum(value(v, w) for v, w in zip(["", *t], t, strict=False)) / max(len(t), 1) for t in cut]


def test_ratios_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEAST_CONTEXTS", 1)
    texts, labels = _texts(random.Random(1), 120, 0.3)
    texts += [None, "", "?!", "unseen words only", "RUDE rude w1", texts[0], "w1 " * 3000]
    labels += [1, 0, None, 0, 5, 1, 0]
    docs, known = _tables(spark, texts, labels)
    found = {r.doc_id: r for r in toxicity.with_ratio(docs, toxicity.fit(docs, known), ["doc_id"]).collect()}
    expected = _ratios(texts, labels)
    assert any(expected) and [found[k].ratio for k in range(len(texts))] == pytest.approx(expected, abs=1e-9)
    assert found[124].score > 0.5 > found[121].score


def test_a_rare_toxic_word_counts_however_large_the_corpus(spark):
    for size in (200, 2000):
        texts, labels = _texts(random.Random(2), size, 0.5)
        texts[:5] = [f"{t} w{k} zorp" for k, t in enumerate(texts[:5])]
        docs, known = _tables(spark, texts, labels)
        model = toxicity.fit(docs, known)
        asked = spark.createDataFrame([(0, "a zorp"), (1, "a thing")], "doc_id int, text string")
        ratio = {r.doc_id: r.ratio for r in toxicity.with_ratio(asked, model, ["doc_id"]).collect()}
        assert ratio[0] > 0.5 and ratio[0] > ratio[1]


def test_labels_of_one_class_only(spark):
    docs, known = _tables(spark, ["some text", "more text", None], [0, 0, 0])
    scores = [r.score for r in toxicity.with_ratio(docs, toxicity.fit(docs, known), ["doc_id"]).collect()]
    assert len(set(scores)) == 1 and scores[0] < 0.5


def _pair_tables(monkeypatch):
    """Collects the stored tables of pair counts."""
    tables, whole = [], toxicity.saved

    def kept(df, name):
        table = whole(df, name)
        if name == "pair-counts":
            tables.append(table)
        return table

    monkeypatch.setattr(toxicity, "saved", kept)
    return tables


def test_stored_pairs_take_less_than_their_two_words(spark, monkeypatch):
    tables = _pair_tables(monkeypatch)
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(2000)}" for _ in range(100)) for _ in range(4000)]
    toxicity.fit(*_tables(spark, texts, [k % 2 for k in range(4000)]))
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in tables[0].inputFiles())
    assert size < 7 * tables[0].count()


def test_repeated_labels_and_rows_count_again_wherever_texts_are_counted(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEAST_CONTEXTS", 1)
    tables = _pair_tables(monkeypatch)
    texts, marks = _texts(random.Random(5), 60, 0.5)
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    labels = [*enumerate(marks[:50]), (7, 1), (7, 0), (8, marks[8]), (9, 5), (None, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for bits in (1 << 26, 64):  # in small tables hardly any label is certain
        monkeypatch.setattr(toxicity, "BITS", bits)
        known = toxicity.bit_table(spark.range(1 << 12).select("id"), 1 << 12)
        toxicity._pair_counts(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"), known)
    seen, moved = (sorted(map(tuple, t.collect())) for t in tables)
    given = {k: [m for i, m in labels if i == k and m in (0, 1)] for k in range(60)}
    words = [sum(len(t.split()) * given[k].count(c) for k, t in rows if k is not None) for c in (1, 0)]
    assert seen == moved and [sum(r[c] for r in seen) for c in (2, 3)] == words
