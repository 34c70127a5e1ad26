"""Incremental snapshot and stream refresh against whole-table rebuilds of the same source."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from docshift import jobs
from docshift.plans.snapshot import built_target_documents, incremental_snapshot

from .conftest import multiset

WATERMARK = "2026-11-15 00:00:00+00:00"


def test_incremental_snapshot_touches_only_changed_keys(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    orders, items, target = jobs._orders(spark, base), jobs._items(spark, base), jobs._target(spark, base)
    out = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/t"
    got = incremental_snapshot(orders, items, target, WATERMARK, out).collect()

    cut = datetime(2026, 11, 15, tzinfo=timezone.utc)
    touched = {r.order_id for r in orders.collect() if r.updated_at and r.updated_at.replace(tzinfo=timezone.utc) > cut}
    touched |= {r.order_id for r in items.collect() if r.updated_at and r.updated_at.replace(tzinfo=timezone.utc) > cut}
    touched.discard(None)
    active = {r.order_id for r in orders.collect() if r.is_deleted is False}
    built = {r["_id"]: r for r in built_target_documents(orders, items).collect()}
    want = [r for r in target.collect() if r["_id"] not in touched]
    want += [built[k] for k in touched if k in active and k in built]
    assert touched and multiset(got) == multiset(want)
