"""Runs and mutations: upsert idempotence, guards, refused modes, gated writes, rerun proof."""

from __future__ import annotations

import os
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docshift.errors import BatchRejected, GateError, GuardError, ModeError, SchemaDriftError
from docshift.mapping import ITEM_SCHEMA, STORED_DOCUMENT_SCHEMA
from docshift.mapping import ORDERS as MAPPING
from docshift.operators.mutations import append_constrained, delete_by_keys, update_by_key, upsert_documents
from docshift.plans.snapshot import active_keys, built_target_documents, run_snapshot

from .conftest import multiset
from .test_build import ITEMS, NOON, ORDERS, frames


def seed(spark):
    return frames(spark, ORDERS, ITEMS)


def empty_target(spark):
    return spark.createDataFrame([], STORED_DOCUMENT_SCHEMA)


def out(name):
    return f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/{name}"


def test_snapshot_then_rerun_is_idempotent(spark):
    orders, items = seed(spark)
    first = run_snapshot(orders, items, empty_target(spark), out("t1"))
    second = run_snapshot(orders, items, first, out("t2"))
    assert first.count() == 3
    assert multiset(first.collect()) == multiset(second.collect())
    assert first.where(F.col("_id") == 14).first()["orderTotal"] == "3.20"


def test_upsert_replaces_all_copies_and_keeps_the_rest(spark):
    orders, items = seed(spark)
    built = run_snapshot(orders, items, empty_target(spark), out("t"))
    stale = built.where(F.col("_id") == 11).withColumn("_id", F.lit(77).cast("long"))
    repeated = built.where(F.col("_id") == 14).withColumn("status", F.lit("OLD"))
    target = built.where(F.col("_id") != 14).unionByName(repeated).unionByName(repeated).unionByName(stale)
    new = built.where(F.col("_id") == 14)
    once = upsert_documents(target, new)
    twice = upsert_documents(once, new)
    assert multiset(once.collect()) == multiset(twice.collect())
    assert once.where(F.col("_id") == 14).count() == 1
    assert once.where(F.col("_id") == 77).count() == 1


def test_mode_schema_and_gate_refusals_write_nothing(spark):
    orders, items = seed(spark)
    path = out("never")
    with pytest.raises(ModeError):
        run_snapshot(orders, items, empty_target(spark), path, mode="incremental")
    with pytest.raises(SchemaDriftError):
        run_snapshot(orders.withColumn("order_id", F.col("order_id").cast("string")), items, empty_target(spark), path)
    with pytest.raises(GateError):
        run_snapshot(orders.unionByName(orders), items, empty_target(spark), path)
    assert not os.path.exists(path)


def test_guards(spark):
    orders, items = seed(spark)
    target = run_snapshot(orders, items, empty_target(spark), out("t"))
    keys = spark.createDataFrame([(18,)], "_id bigint")
    with pytest.raises(GuardError):
        delete_by_keys(target, keys, expect=2)
    assert delete_by_keys(target, keys, expect=1).count() == 2
    change = spark.createDataFrame([(11, "on hold")], "order_id bigint, order_status string")
    with pytest.raises(GuardError):
        update_by_key(orders, change, "order_id", ["order_status"], only_active="is_deleted", expect=2)
    updated = update_by_key(orders, change, "order_id", ["order_status"], only_active="is_deleted", expect=1)
    assert updated.where(F.col("order_status") == "on hold").count() == 1
    with pytest.raises(GuardError, match="repeated"):
        update_by_key(orders, change.union(change), "order_id", ["order_status"])


def test_append_takes_a_batch_only_without_violations(spark):
    orders, items = seed(spark)
    # a made-up row that fits, and for each constraint the one value that breaks it
    row = dict(zip(ITEM_SCHEMA.names, (230, 18, 3, "tape", 2, Decimal("1.15"), NOON, None)))
    breaks = {
        "primary key": {"order_item_id": 206},
        "unique line": {"line_number": 2},
        "foreign key": {"order_id": 12},
        "quantity": {"quantity": -2},
        "price": {"unit_price": Decimal("-1.15")},
        "not null": {"sku": None},
    }

    def append(values):
        return append_constrained(items, spark.createDataFrame([tuple(values.values())], ITEM_SCHEMA), orders, {"is_deleted": False})

    for constraint, change in breaks.items():
        with pytest.raises(BatchRejected, match=f": {constraint}$"):
            append(row | change)
    report, state = append(row)
    assert {r.constraint: r.violations for r in report.collect()} == dict.fromkeys(breaks, 0)
    assert state.count() == 8 and state.where(F.col("order_item_id") == 230).first()["is_deleted"] is False


PHASES = {
    "unchanged_second_run": (True, True, 3),
    "controlled_replacement": (True, False, 3),
    "stale_target_detection": (False, True, 3),
    "targeted_stale_resolution": (True, False, 2),
    "reset": (True, True, 3),
}


def test_refused_crawl_stops_a_run(spark):
    orders, items = seed(spark)
    columns = [(1, "orders_source", t, k, n, kind) for t, found in MAPPING.tables.items() for k, (n, kind) in enumerate(found, 1)]
    schema = "crawl_id int, database_name string, table_name string, column_position int, column_name string, data_type string"
    good = spark.createDataFrame(columns, schema).withColumn("crawled_at", F.current_timestamp())
    drifted = good.union(good.withColumn("crawl_id", F.lit(2)).where("column_name <> 'sku'"))
    twice = good.union(good.where("column_name = 'sku'").withColumn("column_name", F.lit("other")))  # one position, two columns
    assert run_snapshot(orders, items, empty_target(spark), out("good"), crawls=good).count() == 3
    for k, crawls in enumerate((drifted, twice, good.limit(0))):
        path = out(f"refused{k}")
        with pytest.raises(SchemaDriftError):
            run_snapshot(orders, items, empty_target(spark), path, crawls=crawls)
        assert not os.path.exists(path)


def test_snapshot_nests_the_items_once(spark):
    orders, items = seed(spark)
    docs = built_target_documents(orders, items)
    plan = upsert_documents(empty_target(spark), docs, keys=active_keys(orders))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list") == 1


def test_reconciliation_outcomes_and_report_file(spark, data_dir):
    import json
    import os

    from docshift.plans.reconcile import run_reconciliation

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = f"{data_dir}/sf0.001"
    code = run_reconciliation(
        spark, f"{base}/shop_orders.parquet", f"{base}/order_items.parquet", f"{base}/order_documents.parquet", f"{folder}/r1"
    )
    assert code == 1
    part = [f for f in os.listdir(f"{folder}/r1") if f.endswith(".json")][0]
    report = json.loads(open(f"{folder}/r1/{part}").read())
    assert report["schema_version"] == 1 and report["mismatch_count"] > 0
    missing = run_reconciliation(spark, f"{folder}/none", f"{folder}/none", f"{folder}/none", f"{folder}/r2")
    assert missing == 2
    os.mkdir(f"{folder}/broken")
    with open(f"{folder}/broken/part-0.parquet", "wb") as file:
        file.write(b"PAR1 made up for the test: no Parquet content PAR1")
    tables = f"{base}/shop_orders.parquet", f"{base}/order_items.parquet"
    assert run_reconciliation(spark, *tables, f"{folder}/broken", f"{folder}/r3") == 2
    assert spark.read.json(f"{folder}/r3").first()["mismatch_categories"]["boundary_error"] == 1


def test_scan_documents_keeps_known_fields(spark, data_dir):
    from docshift.sources.documents import scan_documents

    docs = scan_documents(spark, f"{data_dir}/odd/order_documents.parquet")
    assert docs.schema.simpleString() == STORED_DOCUMENT_SCHEMA.simpleString()
    assert docs.where(F.col("items").isNull()).count() == 0


def test_load_assertions_on_the_seed(spark):
    from docshift.operators.quality import assert_metrics, load_metrics

    orders, items = seed(spark)
    metrics = load_metrics(orders, items)
    values = {r.metric: r.value for r in metrics.collect()}
    expected = {
        "order_rows": 4, "active_orders": 3, "item_rows": 7, "active_items": 5, "orphan_items": 0,
        "duplicate_business_keys": 0, "invalid_quantity": 0, "invalid_price": 0, "grand_total": Decimal("68.93"),
    }
    assert values == {k: Decimal(v) for k, v in expected.items()}
    assert_metrics(metrics, {k: Decimal(v) for k, v in expected.items()})
    with pytest.raises(GateError, match="grand_total"):
        assert_metrics(metrics, {"grand_total": Decimal("1.00")})
