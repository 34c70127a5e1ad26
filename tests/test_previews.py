"""Previews and comparisons of target states; streams that go on where they stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docshift import jobs
from docshift.plans.snapshot import built_target_documents, snapshot_preview

from .conftest import multiset
from .test_build import ITEMS, ORDERS, frames


def test_preview_names_action_copies_and_fields(spark):
    orders, items = frames(spark, ORDERS, ITEMS)
    built = built_target_documents(orders, items)
    one = lambda key: built.where(F.col("_id") == key)
    # 11 once with another status and once as built, 14 as built, 18 absent, 77 without a source row
    target = one(11).withColumn("status", F.lit("packed")).union(one(11)).union(one(14)).union(one(14).withColumn("_id", F.lit(77).cast("long")))
    rows = {r["_id"]: tuple(r)[1:] for r in snapshot_preview(orders, items, target).collect()}
    assert rows == {11: ("replace", 2, ["status"]), 14: ("unchanged", 1, []), 18: ("insert", 0, []), 77: ("keep", 1, [])}


@pytest.mark.parametrize("name", ["orders", "items"])
def test_stream_started_again_on_its_state_changes_nothing(spark, data_dir, tmp_path, name):
    base = f"{data_dir}/sf0.001"
    stream, batch = {
        "orders": (jobs.stream_apply_order_changes, jobs.apply_order_changes),
        "items": (jobs.stream_apply_item_changes, jobs.apply_item_changes),
    }[name]
    expected = multiset(batch(spark, base).collect())
    for _ in range(2):
        assert multiset(stream(spark, base, state=f"{tmp_path}/state").collect()) == expected
    assert len([p for p in (tmp_path / "state" / "log").iterdir() if p.name.startswith("batch_id")]) == 1
