"""Exact copies against a dictionary of texts."""

from __future__ import annotations

from hashlib import sha256

from docshift.llm.copies import exact_copies


def _lowered(text):
    return (text or "").encode().lower()


def test_copies_equal_a_dictionary_of_texts(spark):
    long = "word " * 40_000
    texts = [None, "", "", "Abc", "aBC", "abd", "É", "é", long, long.upper(), long + "x", long[:-1] + "y", "same head " * 9 + "1", "same head " * 9 + "2", " abc", "abc "]
    ids = [*range(len(texts)), None, 3]
    texts += ["abc", "Abc"]  # a row without an id, and one repeated row
    rows = spark.createDataFrame([(k, t, "x") for k, t in zip(ids, texts, strict=True)], "doc_id bigint, text string, digest string")
    groups = {}
    for k, t in zip(ids, texts, strict=True):
        groups.setdefault(_lowered(t), []).append(k)
    expected = []
    for k, t in zip(ids, texts, strict=True):
        own = groups[_lowered(t)]
        keep = max(x for x in own if x is not None)
        expected.append((k, keep, len(own), k == keep, sha256(_lowered(t)).digest()))
    order = lambda rows: sorted(rows, key=str)
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in exact_copies(rows, every_digest=True).collect()]
    assert order(found) == order(expected)
    read = {r.doc_id: r.digest is not None for r in exact_copies(rows).collect()}
    assert not read[5] and not read[10] and read[12] and read[13] and read[0]
    assert exact_copies(rows.where("doc_id < 0")).count() == 0
