"""Physical plan shapes that matter at scale: pruning, pushed filters, shuffle counts."""

from __future__ import annotations

import re

import pytest

from docshift import jobs
from docshift.operators.documents import deleted_keys
from docshift.operators.quality import load_metrics, source_counts
from docshift.plans import reconcile as rec
from docshift.plans.build import assemble_documents


@pytest.fixture
def static_plans(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    # plan as for large tables: no side is small enough to broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", before)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_build_prunes_and_pushes_and_shuffles_each_table_once(static_plans, data_dir):
    base = f"{data_dir}/sf0.001"
    plan = plan_text(assemble_documents(jobs._orders(static_plans, base), jobs._items(static_plans, base)))
    item_scan = next(line for line in plan.splitlines() if "order_items" in line and "FileScan" in line)
    assert "updated_at" not in item_scan.split("]")[0]
    assert "PushedFilters" in item_scan and "is_deleted" in item_scan
    # one shuffle of the items (after partial aggregation) and one of the orders
    assert plan.count("Exchange hashpartitioning") == 2


def test_reconcile_sums_items_per_key_without_another_shuffle(static_plans, data_dir):
    base = f"{data_dir}/sf0.001"
    orders, items, target = jobs._orders(static_plans, base), jobs._items(static_plans, base), jobs._target(static_plans, base)
    aligned = rec.align(rec.expected_documents(orders, items), target, deleted_keys=deleted_keys(orders, "order_id"))
    plan = plan_text(rec.per_key_checks(aligned))
    lines = plan.splitlines()
    generate = next(i for i, line in enumerate(lines) if "Generate posexplode" in line)
    above = "\n".join(lines[:generate])
    assert "Exchange" not in above, above
    # both sides and the deleted keys meet in one aggregation: a single shuffle keyed by the order key
    assert len(re.findall(r"Exchange hashpartitioning\(key", plan)) == 1


@pytest.mark.parametrize("count, most", [(source_counts, 4), (load_metrics, 7)])
def test_counts_read_a_table_once_per_filter(spark, data_dir, count, most):
    orders, items = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("shop_orders", "order_items"))
    plan = count(orders, items)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= most


@pytest.mark.parametrize("name", ["field_mismatch", "count_parity", "item_count_mismatch", "item_key_mismatch", "line_order_violation"])
def test_order_level_checks_make_no_item_rows(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan
