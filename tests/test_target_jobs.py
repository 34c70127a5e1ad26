"""Jobs that return a new target state, checked against plain-Python readings of the inputs."""

from __future__ import annotations


from docshift import jobs
from docshift.operators.documents import deleted_keys
from docshift.plans import reconcile as rec

from .conftest import multiset


def test_upsert_documents_replaces_keys_of_new_documents(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = jobs.upsert_documents(spark, base).collect()
    expected = [r for r in jobs.expected_documents(spark, base).collect() if r["items"]]
    new_keys = {r["order_id"] for r in expected}
    kept = [r for r in jobs._target(spark, base).collect() if r["_id"] not in new_keys]
    assert len(got) == len(kept) + len(new_keys)
    assert multiset(r for r in got if r["_id"] not in new_keys) == multiset(kept)
    by_key = {r["_id"]: r for r in got if r["_id"] in new_keys}
    for e in expected:
        d = by_key[e["order_id"]]
        assert d["orderTotal"] == e["order_total"] and [i["id"] for i in d["items"]] == [i["id"] for i in e["items"]]
        assert tuple(d["migration"]) == ("postgresql", "snapshot")


def test_resolve_stale_removes_every_copy_of_stale_keys(spark, data_dir):
    base = f"{data_dir}/odd"
    got = jobs.resolve_stale_documents(spark, base).collect()
    active = {r.order_id for r in jobs._orders(spark, base).collect() if r.is_deleted is False}
    want = [r for r in jobs._target(spark, base).collect() if r["_id"] in active]
    assert multiset(got) == multiset(want)


def test_repaired_target_reconciles(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    orders, items = jobs._orders(spark, base), jobs._items(spark, base)
    repaired = jobs.repair_target(spark, base)
    report = rec.reconcile(
        rec.expected_documents(orders, items), repaired, deleted_keys(orders, "order_id"), deleted_keys(items, "order_item_id")
    ).first()
    assert set(report["mismatch_categories"]) <= {"deleted_order_present", "deleted_item_present"}
    assert repaired.count() == repaired.select("_id").distinct().count() == report["active_source_orders"]


def test_first_n_documents_pages_in_key_order(spark, data_dir):
    base = f"{data_dir}/odd"
    page = jobs.first_n_documents(spark, base, n=50, max_items=2).collect()
    rows = sorted(jobs._target(spark, base).collect(), key=lambda r: r["_id"])
    assert [r["_id"] for r in page] == [r["_id"] for r in rows[:50]]
    assert all(r["has_more"] for r in page)
    for r in page:
        assert r["items"] is None or len(r["items"]) <= 2
    everything = jobs.first_n_documents(spark, base, n=len(rows) + 5, max_items=None).collect()
    assert len(everything) == len(rows) and not any(r["has_more"] for r in everything)
    assert jobs.first_n_documents(spark, base, n=0).count() == 0


def test_unchanged_rerun_keeps_the_fingerprint(spark, data_dir):
    row = jobs.unchanged_rerun_check(spark, f"{data_dir}/sf0.001").first()
    assert row["unchanged"] is True and row["document_count"] > 0
