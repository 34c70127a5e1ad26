"""The target written and read in other ways: JSON lines, key ranges, pages."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from docshift import jobs
from docshift.errors import GuardError
from docshift.mapping import STORED_DOCUMENT_SCHEMA
from docshift.plans.pages import next_page, page_table, store_sorted
from docshift.plans.ranges import migrate_ranges, publish
from docshift.plans.snapshot import built_target_documents
from docshift.sources import json_lines

from .conftest import multiset
from .test_runs import out, seed

# made-up documents with every kind of null and of awkward text
ODD = [
    (2**63 - 1, None, None, None, None, None, None, None),
    (-5, (None, None, None), "", " ", " \\\"\n\r\t\x01", [], "1.50", (None, None)),
    (3, (1, "Ünï 😀", " a "), "x", "y", "null", [None, (None,) * 6, (2**62, -1, "a\nb", 2**31 - 1, "1E+5", "NaN")], "00.10", ("s", None)),
]


def test_export_loses_nothing(spark, data_dir):
    odd = spark.createDataFrame([*ODD, ODD[1]], STORED_DOCUMENT_SCHEMA)
    for docs in (odd, jobs._target(spark, f"{data_dir}/odd"), odd.limit(0)):
        once = json_lines.export_and_reload(docs, out("lines"), out("table"))
        filled = docs.withColumn("items", F.coalesce("items", F.array().cast(docs.schema["items"].dataType)))
        assert once.schema.simpleString() == docs.schema.simpleString()
        assert multiset(once.collect()) == multiset(filled.collect())
        assert multiset(json_lines.export_and_reload(once, out("lines"), out("table")).collect()) == multiset(once.collect())


def test_a_lost_line_stops_the_load(spark, monkeypatch):
    docs = spark.createDataFrame(ODD, STORED_DOCUMENT_SCHEMA)
    read = json_lines.read_documents
    monkeypatch.setattr(json_lines, "read_documents", lambda *a: read(*a).where("_id <> 3"))
    with pytest.raises(GuardError, match="read back"):
        json_lines.export_and_reload(docs, out("lines"), out("table"))


@pytest.mark.parametrize("size", [1, 7, 10_000])
def test_pages_hold_every_document_once(spark, data_dir, size):
    docs = jobs._target(spark, f"{data_dir}/odd")
    rows = sorted((r._id, len(r["items"] or [])) for r in docs.select("_id", "items").collect())
    keys = sorted({k for k, _ in rows})
    chunks = [set(keys[k : k + size]) for k in range(0, len(keys), size)]
    own = {k: n for n, chunk in enumerate(chunks) for k in chunk}
    counts = [[0, 0] for _ in chunks]
    for k, n in rows:
        counts[own[k]][0] += 1
        counts[own[k]][1] += n
    expected = [(n + 1, min(c), max(c), *counts[n], n + 1 < len(chunks)) for n, c in enumerate(chunks)]
    assert sorted(tuple(r) for r in page_table(docs, size, out("keys")).collect()) == expected
    assert page_table(docs.limit(0), size, out("keys")).count() == 0


def test_next_page_starts_where_the_last_ended_and_skips_earlier_files(spark, data_dir):
    docs = store_sorted(jobs._target(spark, f"{data_dir}/sf0.001"), out("sorted"))
    last, seen = None, []
    while rows := next_page(docs, last, 200).select("_id").collect():
        seen += [r._id for r in rows]
        last = max(seen)
    assert sorted(seen) == sorted(r._id for r in docs.select("_id").collect())
    gone = seen[5] if seen[5] + 1 not in seen else seen[5] + 0
    assert min(r._id for r in next_page(docs, gone, 1).collect()) > gone
    plan = next_page(docs, last - 1, 5)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(_id" in plan


def test_a_run_finds_the_documents_it_keeps_by_key(spark):
    orders, items = seed(spark)
    built = built_target_documents(orders, items)
    stale = built.where("_id = 11").withColumn("_id", F.lit(77).cast("long"))
    before, _ = publish(built.union(stale).union(stale), None, out("first"), 64)
    path = out("second")
    after, ranges = migrate_ranges(orders, items, before, path)
    assert [tuple(r) for r in spark.read.parquet(f"{path}/staying").collect()] == [(77,)]
    assert sorted(r["_id"] for r in after.documents().collect()) == [11, 14, 18, 77, 77]
    assert ranges.where("rewritten").count() == 0
