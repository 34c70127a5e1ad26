"""Named jobs over a folder of source and target tables.

Each job takes ``(spark, base)`` where ``base`` is a folder holding
``shop_orders.parquet``, ``order_items.parquet``, ``order_documents.parquet``,
``target_export.parquet``, ``source_changes.parquet``, ``catalog_columns.parquet`` and
the like tables of the purchases, and returns a DataFrame.  Jobs that produce a new
table state write it under the session's shared work folder
(``spark.checkpoint.dir``) and return the written table.  Parameters that a
caller would normally pass (a watermark, a page size) have defaults here and
are plain keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.functions.money import line_total, money_value, parse_money, text_class
from docshift.mapping import DOCUMENT_FIELDS, ORDER_MONEY, ORDERS, PURCHASES
from docshift.operators import changes as ch
from docshift.operators import documents as docs_ops
from docshift.operators import keys as key_ops
from docshift.operators import mutations as mut
from docshift.operators import quality as q
from docshift.operators.fingerprint import compare_fingerprints, document_json, document_text, fingerprint
from docshift.plans import build, pages, quarantine, reconcile as rec, snapshot
from docshift.session import new_location, read_table, table_path, write_table
from docshift.sources import export as exp
from docshift.sources.catalog import register_table, store_by_key
from docshift.sources.json_lines import export_and_reload
from docshift.sources.tables import require_latest_crawl_accepted
from docshift.sources.tables import schema_contract_check as catalog_check

# Default watermark for incremental jobs: changes strictly after this instant count.
DEFAULT_WATERMARK = "2026-11-01 00:00:00+00:00"
# Default page for paging through the target.
DEFAULT_PAGE_SIZE = 100
DEFAULT_PAGE_ITEMS = 3


def _orders(spark, base):
    return read_table(spark, base, "shop_orders")


def _items(spark, base):
    return read_table(spark, base, "order_items")


def _target(spark, base):
    return read_table(spark, base, "order_documents")


def _changes(spark, base):
    return read_table(spark, base, "source_changes")


def _sources(spark, base):
    return _orders(spark, base), _items(spark, base)


# --- source checks ---------------------------------------------------------------


def quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """The sixteen ordered source rules with their violation counts and the first failure."""
    return q.quality_gate(*_sources(spark, base))


def null_item_values(spark: SparkSession, base: str) -> DataFrame:
    """Item rows, deleted ones included, with a null in any required column."""
    return q.check_not_null(_items(spark, base), ORDERS.child_columns)


def duplicate_business_keys(spark: SparkSession, base: str) -> DataFrame:
    """(order_id, line_number) pairs held by more than one item row; null parts ignored."""
    items = _items(spark, base).where(F.col("order_id").isNotNull() & F.col("line_number").isNotNull())
    return q.check_unique(items, ["order_id", "line_number"])


def invalid_item_values(spark: SparkSession, base: str) -> DataFrame:
    """Item rows with a null or non-positive quantity, or a null or negative price."""
    bad_q = F.coalesce(F.col("quantity") <= 0, F.lit(True))
    bad_p = F.coalesce(F.col("unit_price") < 0, F.lit(True))
    return (
        q.check_range(_items(spark, base), ~bad_q & ~bad_p)
        .select("order_item_id", "is_deleted", bad_q.alias("bad_quantity"), bad_p.alias("bad_price"))
    )


def orphan_items(spark: SparkSession, base: str) -> DataFrame:
    """Item rows whose order_id is null or matches no order row (deleted orders count as present)."""
    orders, items = _sources(spark, base)
    parents = orders.select("order_id").distinct()
    return q.check_orphans(items, parents, "order_id").select("order_item_id", "order_id", "is_deleted")


def orders_without_active_items(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active order keys with no active item."""
    orders, items = _sources(spark, base)
    active = docs_ops.filter_active(orders).select("order_id").distinct()
    return q.check_has_children(active, docs_ops.filter_active(items).select("order_id"), "order_id")


def money_overflow(spark: SparkSession, base: str) -> DataFrame:
    """Per active order with active items: lines that overflow, the exact total, and an overflow flag."""
    orders, items = _sources(spark, base)
    relevant = docs_ops.children_of_active(items, orders, "order_id")
    lt = F.col("_line")
    per_order = (
        relevant.select("order_id", line_total("quantity", "unit_price").alias("_line"))
        .groupBy("order_id")
        .agg(
            F.count_if(lt.isNull()).alias("line_overflows"),
            F.try_sum(lt.cast(ORDER_MONEY)).alias("_sum"),
        )
    )
    total = F.when(F.col("line_overflows") == 0, F.col("_sum"))
    return per_order.select(
        "order_id",
        F.col("line_overflows").cast("long"),
        total.alias("order_total"),
        (total.isNull() | (F.col("line_overflows") > 0)).alias("overflow"),
    )


def assert_metrics(spark: SparkSession, base: str, expected: dict | None = None) -> DataFrame:
    """Row counts, zero-violation counts and the exact grand total; fails where one differs from ``expected``."""
    metrics = q.load_metrics(*_sources(spark, base))
    if expected:
        q.assert_metrics(metrics, expected)
    return metrics


def deleted_order_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct keys of soft-deleted orders."""
    return docs_ops.deleted_keys(_orders(spark, base), "order_id")


def deleted_item_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct keys of soft-deleted items (the parent's state does not matter)."""
    return docs_ops.deleted_keys(_items(spark, base), "order_item_id")


def source_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total, active and deleted rows of both source tables."""
    return q.source_counts(*_sources(spark, base))


def extract_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Declared counts against what the expected-document extract actually holds."""
    orders, items = _sources(spark, base)
    return q.extract_integrity(orders, items, rec.expected_documents(orders, items))


# --- building documents ------------------------------------------------------------


def active_items_of_active_orders(spark: SparkSession, base: str) -> DataFrame:
    """Active item rows whose order has an active row."""
    orders, items = _sources(spark, base)
    return docs_ops.children_of_active(items, orders, "order_id")


def normalized_orders(spark: SparkSession, base: str) -> DataFrame:
    """Active orders in the document's top-level shape."""
    return docs_ops.normalized_orders(_orders(spark, base))


def item_line_totals(spark: SparkSession, base: str) -> DataFrame:
    """Exact line totals of the relevant items, with money rendered as text."""
    return build.item_line_totals(*_sources(spark, base))


def nested_items(spark: SparkSession, base: str) -> DataFrame:
    """Active items collected per active order, ordered by line number, with the exact total."""
    return build.nested_items(*_sources(spark, base))


def build_documents(spark: SparkSession, base: str) -> DataFrame:
    """Gate the source and build one document per active order, in ascending _id."""
    return build.build_documents(*_sources(spark, base))


def expected_documents(spark: SparkSession, base: str) -> DataFrame:
    """What the target should hold, derived independently by Spark SQL."""
    return rec.expected_documents(*_sources(spark, base))


# --- target reads --------------------------------------------------------------------


def canonical_document_json(spark: SparkSession, base: str) -> DataFrame:
    """Every target document as canonical JSON."""
    return document_json(_target(spark, base), list(DOCUMENT_FIELDS))


def target_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """Document count, item count and an order-free content digest of the target."""
    return fingerprint(_target(spark, base))


def target_counts(spark: SparkSession, base: str) -> DataFrame:
    """Target documents and embedded items (null arrays count zero)."""
    return docs_ops.target_counts(_target(spark, base))


def target_item_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null item ids across all target documents."""
    return rec.target_item_ids(_target(spark, base))


def first_document_per_key(spark: SparkSession, base: str) -> DataFrame:
    """One target document per key with the number of extra copies."""
    return key_ops.first_per_key(_target(spark, base), "_id")


def first_n_documents(spark: SparkSession, base: str, n: int = DEFAULT_PAGE_SIZE, max_items: int | None = DEFAULT_PAGE_ITEMS) -> DataFrame:
    """The first ``n`` target documents by key, with item arrays clipped to ``max_items``."""
    return docs_ops.first_n_by_key(_target(spark, base), n, max_items)


def inspect_documents(spark: SparkSession, base: str, keys: DataFrame | None = None) -> DataFrame:
    """Email and item line numbers of the documents of orders with pending changes (or given keys)."""
    if keys is None:
        keys = _changes(spark, base).where(F.col("source_table") == "orders").select(F.col("row_key").alias("_id"))
    return docs_ops.inspect_documents(_target(spark, base), keys)


def money_text_check(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct money text of the target classified as invalid, on_scale or off_scale."""
    t = _target(spark, base)
    items = F.coalesce(F.col("items"), F.array())
    every_text = F.concat(
        F.array(F.col("orderTotal")),
        F.transform(items, lambda x: x["unitPrice"]),
        F.transform(items, lambda x: x["lineTotal"]),
    )
    texts = (
        t.select(F.explode(every_text).alias("money_text"))
        .where(F.col("money_text").isNotNull())
        .distinct()
    )
    parsed = texts.select("money_text", parse_money(F.col("money_text")).alias("p"))
    return parsed.select("money_text", text_class(F.col("p")).alias("class"), money_value(F.col("p")).alias("value"))


# --- reconciliation ----------------------------------------------------------------


def _key_checks(spark, base):
    orders, items = _sources(spark, base)
    deleted = docs_ops.deleted_keys(orders, "order_id")
    aligned = rec.align(rec.expected_documents(orders, items), _target(spark, base), deleted_keys=deleted)
    return rec.per_key_checks(aligned)


def _order_checks(spark, base):
    return rec.order_checks(_aligned(spark, base))


def _aligned(spark, base):
    orders, items = _sources(spark, base)
    return rec.align(rec.expected_documents(orders, items), _target(spark, base))


def key_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Each key on either side labelled matched, missing or stale."""
    return _aligned(spark, base).select(F.col("key").alias("order_id"), "state")


def item_pairs_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Source and target items of matched orders paired by position."""
    aligned = _aligned(spark, base).where(F.col("state") == "matched")
    pairs = rec.item_pairs(aligned)
    return aligned.select(F.col("key").alias("order_id"), F.posexplode(pairs).alias("pos", "p")).select(
        "order_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("p.s.id").alias("source_id"),
        F.col("p.t.id").alias("target_id"),
        F.col("p.s.line_number").alias("source_line"),
        F.col("p.t.lineNumber").alias("target_line"),
        F.col("p.s.sku").alias("source_sku"),
        F.col("p.t.sku").alias("target_sku"),
    )


def duplicate_key_counts(spark: SparkSession, base: str) -> DataFrame:
    """Extra copies of keys on each side: n - 1 for a key seen n times."""
    return _aligned(spark, base).agg(
        F.coalesce(F.sum(F.col("src_copies") - 1), F.lit(0)).cast("long").alias("duplicate_source_key"),
        F.coalesce(F.sum(F.col("tgt_copies") - 1), F.lit(0)).cast("long").alias("duplicate_target_key"),
    )


def missing_target_keys(spark: SparkSession, base: str) -> DataFrame:
    """Active source orders with no document in the target."""
    active = docs_ops.filter_active(_orders(spark, base))
    return key_ops.missing_keys(active, _target(spark, base), "order_id", "_id")


def stale_target_keys(spark: SparkSession, base: str) -> DataFrame:
    """Target keys that are not active source orders."""
    active = docs_ops.filter_active(_orders(spark, base))
    return key_ops.stale_keys(_target(spark, base), active, "_id", "order_id")


def deleted_orders_in_target(spark: SparkSession, base: str) -> DataFrame:
    """Target keys that are keys of soft-deleted orders."""
    deleted = docs_ops.deleted_keys(_orders(spark, base), "order_id")
    return key_ops.present_keys(_target(spark, base), deleted, "_id")


def deleted_items_in_target(spark: SparkSession, base: str) -> DataFrame:
    """Embedded item ids that are keys of soft-deleted items."""
    deleted = docs_ops.deleted_keys(_items(spark, base), "order_item_id")
    return rec.deleted_items_in_target(_target(spark, base), deleted)


def count_parity(spark: SparkSession, base: str) -> DataFrame:
    """Absolute differences of distinct keys and item totals between the two sides."""
    return rec.count_differences(_order_checks(spark, base))


def _sum_of(checks: DataFrame, columns: dict) -> DataFrame:
    return checks.agg(*[F.coalesce(F.sum(src), F.lit(0)).cast("long").alias(name) for name, src in columns.items()])


def item_count_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Matched orders whose item arrays differ in length."""
    return _sum_of(_order_checks(spark, base), {"per_order_item_count": "per_order_item_count"})


def item_key_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Matched orders whose id or line-number sequences differ, and null elements seen."""
    return _sum_of(_order_checks(spark, base), {"item_keys": "item_keys", "invalid": "item_keys_invalid"})


def line_order_violation(spark: SparkSession, base: str) -> DataFrame:
    """Matched orders whose target line numbers are missing or not ascending."""
    return _sum_of(_order_checks(spark, base), {"line_ordering": "line_ordering"})


def item_value_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise item value and exact money differences of matched orders."""
    return _sum_of(_key_checks(spark, base), {"item_values": "item_values", "line_total": "line_total", "invalid": "item_values_invalid"})


def field_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Matched orders whose customer, timestamps, status or provenance differ."""
    return _sum_of(_order_checks(spark, base), {"normalization": "normalization"})


def total_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Target totals against their own lines and against the source total."""
    return _sum_of(_key_checks(spark, base), {"order_total": "order_total", "invalid": "order_total_invalid"})


def source_arithmetic(spark: SparkSession, base: str) -> DataFrame:
    """The source side's own line and order arithmetic on matched keys."""
    return _sum_of(
        _key_checks(spark, base),
        {
            "source_line_total": "source_line_total",
            "source_order_total": "source_order_total",
            "invalid": "source_arithmetic_invalid",
        },
    )


def mismatched_keys_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Per order key, the categories it fails and how often."""
    return rec.keys_by_category(_key_checks(spark, base))


def reconcile_report(spark: SparkSession, base: str) -> DataFrame:
    """One-row pass/fail report with per-category counts and no keys or values."""
    orders, items = _sources(spark, base)
    return rec.reconcile_source(orders, items, _target(spark, base))


def reconcile_report_json(spark: SparkSession, base: str) -> DataFrame:
    """The reconciliation report as one line of canonical JSON, as written to a report file."""
    return rec.report_as_json(reconcile_report(spark, base))


def parse_target_export(spark: SparkSession, base: str) -> DataFrame:
    """Typed documents read from the JSON-lines export."""
    return exp.parse_target_export(read_table(spark, base, "target_export"))


def malformed_export_values(spark: SparkSession, base: str) -> DataFrame:
    """Export lines with unreadable bodies or values of the wrong kind."""
    return exp.malformed_export_values(read_table(spark, base, "target_export"))


def reconcile_export(spark: SparkSession, base: str) -> DataFrame:
    """Reconcile the untyped export against the source, counting malformed values as invalid."""
    orders, items = _sources(spark, base)
    # the lines pass through Python once; documents and malformed values are both taken from what is written
    lines = exp.tagged_export(read_table(spark, base, "target_export")).drop("body")
    lines = write_table(lines, new_location(spark, "tagged-export"))
    target = exp.typed_documents(lines)
    malformed = exp.malformed_values(lines).agg(
        F.coalesce(
            F.sum(
                F.col("unreadable").cast("int")
                + F.col("bad_key").cast("int")
                + F.col("bad_items")
                + F.col("bad_money")
                + F.col("bad_numbers")
            ),
            F.lit(0),
        ).alias("value")
    )
    return rec.reconcile(
        rec.expected_documents(orders, items),
        target,
        docs_ops.deleted_keys(orders, "order_id"),
        docs_ops.deleted_keys(items, "order_item_id"),
        extra_invalid=malformed,
    )


# --- change log ------------------------------------------------------------------------


def change_feed_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The change log with redelivered copies removed."""
    return ch.dedup_changes(_changes(spark, base))


def latest_change_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Last change (largest change_id) per changed row, and its distinct change count."""
    return ch.latest_change_per_key(_changes(spark, base))


def apply_order_changes(spark: SparkSession, base: str) -> DataFrame:
    """Orders table after applying the change log; written to a new location."""
    applied = ch.apply_changes(_orders(spark, base), _changes(spark, base), "orders", "order_id", "order_row")
    return write_table(applied, new_location(spark, "orders-applied"))


def apply_item_changes(spark: SparkSession, base: str) -> DataFrame:
    """Items table after applying the change log; written to a new location."""
    applied = ch.apply_changes(_items(spark, base), _changes(spark, base), "order_items", "order_item_id", "item_row")
    return write_table(applied, new_location(spark, "items-applied"))


def gate_after_changes(spark: SparkSession, base: str) -> DataFrame:
    """The sixteen gate rules evaluated on the source after applying the change log."""
    changes = _changes(spark, base)
    orders = ch.apply_changes(_orders(spark, base), changes, "orders", "order_id", "order_row")
    items = ch.apply_changes(_items(spark, base), changes, "order_items", "order_item_id", "item_row")
    return q.quality_gate(orders, items)


def upsert_order_rows(spark: SparkSession, base: str) -> DataFrame:
    """Orders after loading the latest insert/update image per key from the change log."""
    batch = ch.latest_images(_changes(spark, base), "orders", ("insert", "update"), "order_row").drop("row_key")
    return mut.upsert_rows(_orders(spark, base), batch, "order_id")


def append_item_batch(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Constraint violations of the batch of inserted items.

    Only when all are zero, the items with the batch appended are written to ``out_path``
    (by default a new location).
    """
    orders, items = _sources(spark, base)
    inserts = ch.dedup_changes(_changes(spark, base)).where(
        (F.col("source_table") == "order_items") & (F.col("op") == "insert")
    )
    batch = inserts.select("item_row.*").withColumn("is_deleted", F.coalesce(F.col("is_deleted"), F.lit(False)))
    batch = write_table(batch, new_location(spark, "item-batch"))
    report = write_table(mut.constraint_violations(batch, items, orders), new_location(spark, "item-batch-report"))
    if report.where(F.col("violations") > 0).isEmpty():
        write_table(items.unionByName(batch.select(items.columns)), out_path or new_location(spark, "items-appended"))
    return report


def update_orders_by_key(spark: SparkSession, base: str, expect: int | None = None) -> DataFrame:
    """Status and update time of active orders set from the latest update image per key."""
    batch = ch.latest_images(_changes(spark, base), "orders", ("update",), "order_row").drop("row_key")
    return mut.update_by_key(
        _orders(spark, base), batch, "order_id", ["order_status", "updated_at"], only_active="is_deleted", expect=expect
    )


def set_orders_deleted(spark: SparkSession, base: str) -> DataFrame:
    """Orders soft-deleted or restored from the latest update image with a delete flag."""
    batch = ch.latest_images(_changes(spark, base), "orders", ("update",), "order_row", require="is_deleted")
    return mut.set_deleted(_orders(spark, base), batch.drop("row_key"), "order_id")


# --- runs ----------------------------------------------------------------------------


def run_snapshot(spark: SparkSession, base: str, mode: str = "snapshot") -> DataFrame:
    """Gate, build and upsert into the existing target; the new target is written to a new location."""
    snapshot.check_mode(mode)
    orders, items = _sources(spark, base)
    return snapshot.run_snapshot(orders, items, _target(spark, base), new_location(spark, "snapshot"), mode)


def snapshot_preview(spark: SparkSession, base: str) -> DataFrame:
    """What a snapshot run would do to every target document, and which fields it would change."""
    return snapshot.snapshot_preview(*_sources(spark, base), _target(spark, base))


def fingerprint_compare(spark: SparkSession, base: str, before: DataFrame | None = None, after: DataFrame | None = None) -> DataFrame:
    """Whether documents, items or content differ between two collections: by default, the target before and after a snapshot."""
    before = _target(spark, base) if before is None else before
    return compare_fingerprints(before, run_snapshot(spark, base) if after is None else after)


def upsert_documents(spark: SparkSession, base: str) -> DataFrame:
    """Expected documents with items upserted into the target by key; written to a new location."""
    orders, items = _sources(spark, base)
    expected = rec.expected_documents(orders, items).where(F.size("items") > 0)
    new_docs = expected.select(
        F.col("order_id").alias("_id"),
        "customer",
        F.col("ordered_at").alias("orderedAt"),
        F.col("updated_at").alias("updatedAt"),
        "status",
        F.transform(
            "items",
            lambda x: F.struct(
                x["id"].alias("id"),
                x["line_number"].alias("lineNumber"),
                x["sku"].alias("sku"),
                x["quantity"].alias("quantity"),
                x["unit_price"].alias("unitPrice"),
                x["line_total"].alias("lineTotal"),
            ),
        ).alias("items"),
        F.col("order_total").alias("orderTotal"),
        docs_ops.provenance().alias("migration"),
    ).distinct()
    target = _target(spark, base).select(*DOCUMENT_FIELDS)
    return write_table(mut.upsert_documents(target, new_docs), new_location(spark, "upserted"))


def snapshot_and_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot into the target and reconcile the written result in the same job."""
    orders, items = _sources(spark, base)
    return snapshot.snapshot_and_reconcile(orders, items, _target(spark, base), new_location(spark, "snapshot"))


def unchanged_rerun_check(spark: SparkSession, base: str) -> DataFrame:
    """Two snapshots on an unchanged source; the fingerprint must not change."""
    orders, items = _sources(spark, base)
    return snapshot.unchanged_rerun_check(
        orders, items, _target(spark, base), new_location(spark, "rerun-1"), new_location(spark, "rerun-2")
    )


def incremental_changed_orders(spark: SparkSession, base: str, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Orders touched after the watermark and whether to upsert or remove their document."""
    return snapshot.incremental_changed_orders(*_sources(spark, base), watermark)


def incremental_snapshot(spark: SparkSession, base: str, watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Rebuild changed orders' documents and remove those no longer active."""
    orders, items = _sources(spark, base)
    return snapshot.incremental_snapshot(orders, items, _target(spark, base), watermark, new_location(spark, "incremental"))


def repair_target(spark: SparkSession, base: str) -> DataFrame:
    """The target rebuilt to hold exactly one built document per active order."""
    orders, items = _sources(spark, base)
    written, _ = snapshot.repair_target(orders, items, _target(spark, base), new_location(spark, "repaired"))
    return written


def resolve_stale_documents(spark: SparkSession, base: str, expect: int | None = None) -> DataFrame:
    """The target without its stale documents, guarded by the expected stale count."""
    orders, target = _orders(spark, base), _target(spark, base)
    if expect is None:
        active = docs_ops.filter_active(orders)
        expect = key_ops.stale_keys(target, active, "_id", "order_id").count()
    return snapshot.resolve_stale_documents(orders, target, expect, new_location(spark, "resolved"))


def delete_stale_documents(spark: SparkSession, base: str, keys: DataFrame | None = None, expect: int | None = None) -> DataFrame:
    """The target without the named documents (by default: documents of soft-deleted orders)."""
    target = _target(spark, base)
    if keys is None:
        keys = docs_ops.deleted_keys(_orders(spark, base), "order_id")
    if expect is None:
        expect = target.join(keys.select(F.col(keys.columns[0]).alias("_id")), "_id", "left_semi").count()
    return snapshot.delete_stale_documents(target, keys, expect, new_location(spark, "deleted"))


def verify_rerun(spark: SparkSession, base: str) -> DataFrame:
    """Rerun proof over the whole source: one row per phase with its outcome."""
    from docshift.plans.rerun import verify_rerun as run

    orders, items = _sources(spark, base)
    return run(spark, orders, items, _target(spark, base))


def quarantine_and_migrate(spark: SparkSession, base: str) -> DataFrame:
    """The source after its change log, migrated but for the orders that break a rule; one verdict per order."""
    orders, items = apply_order_changes(spark, base), apply_item_changes(spark, base)
    return quarantine.quarantine_and_migrate(orders, items, _target(spark, base), new_location(spark, "quarantined"))


def export_and_reload_target(spark: SparkSession, base: str) -> DataFrame:
    """The target written as JSON lines and loaded back."""
    target = _target(spark, base).select(*DOCUMENT_FIELDS)
    return export_and_reload(target, new_location(spark, "export"), new_location(spark, "reloaded"))


def target_pages(spark: SparkSession, base: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """The whole target cut into pages by key."""
    return pages.page_table(_target(spark, base), page_size, new_location(spark, "page-keys"))


# --- purchases: a second source, by its mapping ----------------------------------------


def _purchases(spark, base):
    return read_table(spark, base, "purchases"), read_table(spark, base, "purchase_lines")


def multi_mapping_build(spark: SparkSession, base: str) -> DataFrame:
    """One document per purchase; neither table is opened unless the latest crawl found the expected columns."""
    require_latest_crawl_accepted(catalog_check(read_table(spark, base, "purchase_catalog"), PURCHASES.tables))
    return build.build_documents(*_purchases(spark, base), PURCHASES)


def multi_mapping_migrate(spark: SparkSession, base: str) -> DataFrame:
    """Purchases migrated into their target, with a reconciliation report of it before and after."""
    parents, children = _purchases(spark, base)
    before = read_table(spark, base, "purchase_documents").select(*PURCHASES.document_fields)
    after = snapshot.run_snapshot(parents, children, before, new_location(spark, "purchases"), m=PURCHASES)
    reports = [
        # of several documents with one key, the first in text order is compared
        rec.reconcile_source(parents, children, target, PURCHASES, document_text(target)).select(F.lit(phase).alias("phase"), "*")
        for phase, target in (("before", before), ("after", after))
    ]
    return reports[0].unionByName(reports[1])


def migrate_accepted_sources(spark: SparkSession, base: str) -> DataFrame:
    """Every source whose latest crawl is accepted, migrated; one outcome per source."""
    sources = []
    for name, m, crawls, parents, children, target in (
        ("orders", ORDERS, "catalog_columns", "shop_orders", "order_items", "order_documents"),
        ("purchases", PURCHASES, "purchase_catalog", "purchases", "purchase_lines", "purchase_documents"),
    ):
        database = f"{name}_source"
        register_table(spark, database, m.parent_table, table_path(base, parents))
        register_table(spark, database, m.child_table, table_path(base, children))
        sources.append(snapshot.Source(name, m, database, read_table(spark, base, crawls), read_table(spark, base, target)))
    return snapshot.migrate_accepted_sources(spark, sources)


def build_from_buckets(spark: SparkSession, base: str, buckets: int = 32) -> DataFrame:
    """Documents built from catalog tables that share buckets of the order key, so that they join where they lie."""
    orders, items = _sources(spark, base)
    orders = store_by_key(orders, "orders_by_key", "orders", "order_id", buckets)
    return build.build_documents(orders, store_by_key(items, "orders_by_key", "order_items", "order_id", buckets), ordered=False)


# --- streams ---------------------------------------------------------------------------


# Each stream keeps its progress and logged changes in ``state``; a job started again on the same
# folder goes on where the last one stopped.  Without it, the stream starts afresh in a new folder.


def stream_apply_order_changes(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Orders kept current by the change log read as a stream."""
    from docshift.streaming.changes import stream_apply_changes

    schema = _changes(spark, base).schema
    return stream_apply_changes(
        spark, _orders(spark, base), f"{base.rstrip('/')}/source_changes.parquet", schema,
        state or new_location(spark, "stream-orders"), "orders", "order_id", "order_row",
    )


def stream_apply_item_changes(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Items kept current by the change log read as a stream."""
    from docshift.streaming.changes import stream_apply_changes

    schema = _changes(spark, base).schema
    return stream_apply_changes(
        spark, _items(spark, base), f"{base.rstrip('/')}/source_changes.parquet", schema,
        state or new_location(spark, "stream-items"), "order_items", "order_item_id", "item_row",
    )


def stream_validate_changes(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Quarantined changes: change rows whose image breaks a source rule."""
    from docshift.streaming.changes import stream_validate_changes as run

    schema = _changes(spark, base).schema
    return run(spark, f"{base.rstrip('/')}/source_changes.parquet", schema, state or new_location(spark, "stream-validate"))


def stream_refresh_documents(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Target documents refreshed from the change stream."""
    from docshift.streaming.changes import stream_refresh_documents as run

    schema = _changes(spark, base).schema
    orders, items = _sources(spark, base)
    return run(
        spark, orders, items, _target(spark, base), f"{base.rstrip('/')}/source_changes.parquet", schema,
        state or new_location(spark, "stream-refresh"),
    )


# --- catalog -----------------------------------------------------------------------------


def schema_contract_check(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: whether the discovered source schema matches the contract."""
    return catalog_check(read_table(spark, base, "catalog_columns"))
