"""Whole migration runs: snapshot, incremental snapshot, repair and rerun proofs.

Every run follows the same order: check the source schema (metadata only),
gate the source (one Spark job, a sixteen-row result), build the document
plan, and write the new target to a location that has never been used.  A
failed check or gate raises before anything is written.  The written table
is read back, so later steps start from stored data rather than recomputing
the plan, and a restart is just another idempotent run.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docshift.errors import GateError, GuardError, ModeError, SchemaDriftError
from docshift.mapping import ORDERS, DocumentMapping
from docshift.operators.documents import filter_active, stored_form
from docshift.operators.fingerprint import fingerprint
from docshift.operators.keys import stale_keys
from docshift.operators.mutations import delete_by_keys, upsert_documents
from docshift.operators.quality import gate_or_raise
from docshift.plans.build import assemble_documents
from docshift.plans.reconcile import reconcile_source
from docshift.session import new_location, phase, write_table
from docshift.sources.catalog import scan_catalog_table
from docshift.sources.tables import require_latest_crawl_accepted, scan_with_contract, schema_contract_check

log = logging.getLogger("docshift")


def built_target_documents(orders: DataFrame, items: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """Documents as the target stores them (money as text), without the gate or a sort."""
    return stored_form(assemble_documents(orders, items, m))


def rebuild_documents(orders: DataFrame, items: DataFrame, keys: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """Stored documents for the given order keys only.

    Both source tables are cut down to the keys with semi joins before any
    nesting, so the work grows with the number of changed orders, not with the
    size of the tables.
    """
    wanted = keys.select(F.col(keys.columns[0]).alias(m.parent_key)).distinct()
    some_orders = orders.join(wanted, m.parent_key, "left_semi").select(*orders.columns)
    some_items = items.join(
        wanted.withColumnRenamed(m.parent_key, m.child_parent_key), m.child_parent_key, "left_semi"
    ).select(*items.columns)
    return built_target_documents(some_orders, some_items, m)


def active_keys(orders: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """``_id`` of every active order: once the gate has passed, the keys of the built documents."""
    return filter_active(orders, m.delete_flag).select(F.col(m.parent_key).alias("_id"))


def check_mode(mode: str) -> None:
    """Refuse any load mode but ``snapshot``."""
    if mode != "snapshot":
        raise ModeError(f"unsupported load mode: {mode!r}")


def run_snapshot(
    orders: DataFrame,
    items: DataFrame,
    target: DataFrame,
    out_path: str,
    mode: str = "snapshot",
    m: DocumentMapping = ORDERS,
    metrics: dict | None = None,
    crawls: DataFrame | None = None,
) -> DataFrame:
    """Check, gate, build and upsert; write the new target to ``out_path`` and return it.

    Only mode ``snapshot`` is accepted.  Where the ``crawls`` of the source are given, the latest must have found the
    expected tables.  Stale and repeated documents of keys
    that are not rebuilt stay as they are; nothing is ever deleted.
    """
    check_mode(mode)
    metrics = metrics if metrics is not None else {}
    if crawls is not None:
        require_latest_crawl_accepted(schema_contract_check(crawls, m.tables))
    scan_with_contract({m.parent_table: orders, m.child_table: items}, m.tables)
    with phase("gate", metrics):
        gate_or_raise(orders, items, m)
    with phase("write", metrics):
        built = Observation("built")
        docs = built_target_documents(orders, items, m).observe(
            built, F.count(F.lit(1)).alias("documents"), F.sum(F.array_size(m.field_of("children"))).alias("items")
        )
        written = write_table(upsert_documents(target.select(*m.document_fields), docs, keys=active_keys(orders, m)), out_path)
    metrics.update({f"built_{k}": v for k, v in built.get.items()})
    log.info("snapshot written: %s", metrics)
    return written


class Source(NamedTuple):
    """A pair of source tables in a catalog database, with the crawls that discovered them and their target."""

    name: str
    mapping: DocumentMapping
    database: str
    crawls: DataFrame
    target: DataFrame


OUTCOME_SCHEMA = "source string, outcome string, failed_rule string, parent_rows bigint, child_rows bigint, documents bigint"


def migrate_accepted_sources(spark: SparkSession, sources: list[Source]) -> DataFrame:
    """Migrate each source by itself; one row says how it went.

    A source whose latest crawl found other tables, columns or types is ``refused``, and none of its tables is
    opened.  One that breaks a gate rule has ``failed`` and keeps its target.  Neither stops the others.
    """
    rows = []
    for name, m, database, crawls, target in sources:
        try:
            require_latest_crawl_accepted(schema_contract_check(crawls, m.tables))
        except SchemaDriftError:
            log.info("source=%s outcome=refused", name)
            rows.append((name, "refused", None, None, None, None))
            continue
        parents, children = (scan_catalog_table(spark, database, table) for table in (m.parent_table, m.child_table))
        counts = parents.count(), children.count()
        metrics: dict = {}
        try:
            with phase(f"migrate-{name}", metrics):
                run_snapshot(parents, children, target, new_location(spark, f"migrated-{name}"), m=m, metrics=metrics)
            rows.append((name, "migrated", None, *counts, metrics["built_documents"]))
        except GateError as error:
            rows.append((name, "failed", str(error), *counts, None))
        log.info("source=%s outcome=%s", name, rows[-1][1])
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


def snapshot_preview(orders: DataFrame, items: DataFrame, target: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """``_id, action, copies, changed_fields``: what a snapshot run would do to each target document.

    ``insert``, ``unchanged``, ``replace`` or ``keep`` (no document is built for the key).  Every
    stored copy is compared on its own row, so a key with many copies is never gathered.
    """
    gate_or_raise(orders, items, m)
    fields = list(m.document)
    new = built_target_documents(orders, items, m).select("_id", F.struct(*fields).alias("new"))
    old = target.select("_id", F.struct(*fields).alias("old"))
    differs = [F.bool_or(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}"))).alias(f) for f in fields]
    per_key = old.join(new, "_id", "full_outer").groupBy("_id").agg(F.count("old").alias("copies"), F.count("new").alias("built"), *differs)
    changed = F.array_compact(F.array(*[F.when(F.col(f), F.lit(f)) for f in fields]))
    action = (
        F.when(F.col("built") == 0, "keep")
        .when(F.col("copies") == 0, "insert")
        .when((F.col("copies") == 1) & (F.size("changed") == 0), "unchanged")
        .otherwise("replace")
    )
    return per_key.select("_id", "copies", "built", changed.alias("changed")).select(
        "_id",
        action.alias("action"),
        "copies",
        F.when(action == "replace", F.col("changed")).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )


def incremental_changed_orders(orders: DataFrame, items: DataFrame, watermark) -> DataFrame:
    """Orders touched after ``watermark`` (by their own row or any item row) and the action to take."""
    after = F.lit(watermark).cast("timestamp")
    touched = (
        orders.where(F.col("updated_at") > after)
        .select("order_id")
        .unionByName(items.where(F.col("updated_at") > after).select("order_id"))
        .where(F.col("order_id").isNotNull())
        .distinct()
    )
    active = orders.where(F.col("is_deleted") == F.lit(False)).select("order_id").distinct().withColumn("_active", F.lit(True))
    return touched.join(active, "order_id", "left").select(
        "order_id",
        F.when(F.col("_active"), F.lit("upsert")).otherwise(F.lit("remove")).alias("action"),
    )


def incremental_snapshot(
    orders: DataFrame, items: DataFrame, target: DataFrame, watermark, out_path: str, m: DocumentMapping = ORDERS
) -> DataFrame:
    """Rebuild documents of orders changed after ``watermark`` and remove those no longer active.

    The gate runs on the whole source.  Keys with no source row at all are never
    touched.  A rerun with the same watermark writes the same target.  Once the target is
    written, the latest update time of the source is stored beside it, in ``<out_path>-watermark``,
    as the ``watermark`` of the next run.
    """
    gate_or_raise(orders, items, m)
    changed = incremental_changed_orders(orders, items, watermark)
    upserts = changed.where(F.col("action") == "upsert").select("order_id")
    rebuilt = rebuild_documents(orders, items, upserts, m)
    touched = changed.select(F.col("order_id").alias("_id"))
    kept = target.select(*m.document_fields).join(touched, "_id", "left_anti")
    written = write_table(kept.unionByName(rebuilt), out_path)
    latest = orders.select("updated_at").union(items.select("updated_at")).agg(F.max("updated_at").alias("latest"))
    given = F.lit(watermark).cast("timestamp")
    write_table(latest.select(F.greatest("latest", given).alias("watermark")), f"{out_path}-watermark")
    return written


def repair_target(
    orders: DataFrame, items: DataFrame, target: DataFrame, out_path: str, m: DocumentMapping = ORDERS
) -> tuple[DataFrame, dict]:
    """Make the target equal to the built documents; report inserted, replaced and removed counts."""
    gate_or_raise(orders, items, m)
    docs = built_target_documents(orders, items, m)
    old_keys = target.groupBy("_id").agg(F.count(F.lit(1)).alias("_rows"))
    new_keys = docs.select("_id").withColumn("_new", F.lit(1))
    counts = (
        old_keys.join(new_keys, "_id", "full_outer")
        .agg(
            F.count_if(F.col("_rows").isNull()).alias("inserted"),
            F.count_if(F.col("_rows").isNotNull() & F.col("_new").isNotNull()).alias("replaced"),
            F.coalesce(F.sum(F.when(F.col("_new").isNull(), F.col("_rows"))), F.lit(0)).alias("removed_rows"),
        )
        .first()
        .asDict()
    )
    written = write_table(docs, out_path)
    log.info("repair: %s", counts)
    return written, counts


def resolve_stale_documents(orders: DataFrame, target: DataFrame, expect: int, out_path: str) -> DataFrame:
    """Remove every copy of each stale document, guarded by the expected number of stale keys."""
    active = orders.where(F.col("is_deleted") == F.lit(False)).select("order_id")
    stale = stale_keys(target, active, "_id", "order_id")
    found = stale.count()
    if found != expect:
        raise GuardError(f"expected {expect} stale keys, found {found}")
    return write_table(target.join(stale, "_id", "left_anti"), out_path)


def delete_stale_documents(target: DataFrame, keys: DataFrame, expect: int, out_path: str) -> DataFrame:
    """Remove the named documents, failing unless exactly ``expect`` rows match."""
    return write_table(delete_by_keys(target, keys, expect), out_path)


def snapshot_and_reconcile(orders: DataFrame, items: DataFrame, target: DataFrame, out_path: str) -> DataFrame:
    """Run the snapshot into the target, then reconcile the written target against the source."""
    written = run_snapshot(orders, items, target, out_path)
    return reconcile_source(orders, items, written)


def unchanged_rerun_check(orders: DataFrame, items: DataFrame, target: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Snapshot twice on an unchanged source; the second run must keep the fingerprint."""
    first = run_snapshot(orders, items, target, first_path)
    second = run_snapshot(orders, items, first, second_path)
    a = fingerprint(first).withColumn("_run", F.lit(1))
    b = fingerprint(second).withColumn("_run", F.lit(2))
    both = a.unionByName(b)
    return both.agg(
        F.max(F.when(F.col("_run") == 2, F.col("document_count"))).alias("document_count"),
        F.max(F.when(F.col("_run") == 2, F.col("item_count"))).alias("item_count"),
        (F.count_distinct("digest") == 1).alias("unchanged"),
    )
