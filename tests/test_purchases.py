"""The second source against the first: the same tables under the other names give the same documents and reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docshift import jobs
from docshift.errors import GateError, SchemaDriftError
from docshift.mapping import ITEM_SCHEMA, ORDER_SCHEMA, ORDERS, PURCHASES, STORED_DOCUMENT_SCHEMA
from docshift.plans.build import assemble_documents
from docshift.plans.reconcile import expected_documents, reconcile_source
from docshift.sources.catalog import store_by_key

from .conftest import multiset

PARENT = ("purchase_no", "supplier_no", "contact_given", "contact_family", "contact_mail", "stage", "placed_at", "changed_at", "voided")
CHILD = ("line_id", "purchase_ref", "position", "article", "units", "net_price", "changed_at", "voided")


def tables(spark, base):
    return tuple(spark.read.parquet(f"{base}/{t}.parquet") for t in ("purchases", "purchase_lines", "purchase_documents"))


def as_orders(parents, children):
    return parents.select(*PARENT).toDF(*ORDER_SCHEMA.names), children.select(*CHILD).toDF(*ITEM_SCHEMA.names)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_those_of_renamed_tables(spark, data_dir, folder):
    parents, children, _ = tables(spark, f"{data_dir}/{folder}")
    docs = assemble_documents(parents, children, PURCHASES)
    assert docs.columns == ["_id", "supplier", "placedAt", "changedAt", "stage", "lines", "total", "migration"]
    assert multiset(docs.collect()) == multiset(assemble_documents(*as_orders(parents, children)).collect())
    expected = expected_documents(parents, children, PURCHASES)
    assert multiset(expected.collect()) == multiset(expected_documents(*as_orders(parents, children)).collect())


def test_reports_equal_those_of_renamed_tables(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    parents, children, target = tables(spark, base)
    before, after = sorted(jobs.multi_mapping_migrate(spark, base).collect(), key=lambda r: r.phase, reverse=True)
    renamed = target.select(*[F.col(a).cast(f.dataType).alias(f.name) for a, f in zip(target.columns, STORED_DOCUMENT_SCHEMA.fields, strict=True)])
    own = reconcile_source(*as_orders(parents, children), renamed).first()
    assert tuple(before)[1:] == tuple(own) and before.mismatch_count > 0
    assert set(after.mismatch_categories) <= {"stale_target", "duplicate_target_key", "deleted_order_present", "deleted_item_present", "active_order_count", "active_item_count", "invalid_summary"}


def test_crawl_is_checked_before_the_gate(spark, data_dir, monkeypatch):
    with pytest.raises(GateError, match="duplicate order key"):
        jobs.multi_mapping_build(spark, f"{data_dir}/odd")
    opened = []
    read = jobs.read_table
    drifted = read(spark, f"{data_dir}/odd", "purchase_catalog").where("column_name <> 'stage'")
    monkeypatch.setattr(jobs, "read_table", lambda s, b, name: opened.append(name) or (drifted if name == "purchase_catalog" else read(s, b, name)))
    with pytest.raises(SchemaDriftError):
        jobs.multi_mapping_build(spark, f"{data_dir}/odd")
    assert opened == ["purchase_catalog"]


def test_sources_are_migrated_apart(spark, data_dir):
    rows = {r.source: r for r in jobs.migrate_accepted_sources(spark, f"{data_dir}/odd").collect()}
    assert (rows["orders"].outcome, rows["orders"].parent_rows) == ("refused", None)
    assert (rows["purchases"].outcome, rows["purchases"].failed_rule, rows["purchases"].documents) == ("failed", "duplicate order key", None)
    clean = {r.source: r for r in jobs.migrate_accepted_sources(spark, f"{data_dir}/sf0.001").collect()}["purchases"]
    parents, children, _ = tables(spark, f"{data_dir}/sf0.001")
    assert (clean.outcome, clean.parent_rows, clean.child_rows, clean.documents) == ("migrated", parents.count(), children.count(), parents.where("not voided").count())


def test_co_located_tables_join_without_a_shuffle(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    orders, items = jobs._sources(spark, base)
    placed = [store_by_key(t, "test_by_key", n, "order_id", 4) for n, t in (("orders", orders), ("order_items", items))]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        docs = assemble_documents(*placed, ORDERS)
        assert "Exchange" not in docs._jdf.queryExecution().executedPlan().toString()
        assert multiset(docs.collect()) == multiset(assemble_documents(orders, items).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
