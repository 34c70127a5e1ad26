"""Distributed reconciliation of expected documents against a target collection.

Plan:

1. the expected side is derived from the source by an independent Spark SQL
   query (``expected_documents.sql``), never from the build code, so a bug in
   the build cannot reconcile with itself;
2. each side keeps one copy per key (a deterministic ``min_by`` over a content
   hash, with partial aggregation, so a key repeated millions of times costs no
   more than a key seen once) and counts the extra copies;
3. the two sides meet in one full outer join on the key;
4. every comparison is a column computed on the joined row, so all categories
   cost one pass; per-key counts are summed in a single global aggregate and
   only the one-row report reaches the Spark driver.

The report carries counts and category names only, never a key or value.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.money import (
    PARSE_FUNCTION,
    SUB_DIGITS,
    ensure_money_functions,
    exact_equal,
    is_long_money,
    money_equal,
    parse_money,
    sums_to,
)
from docshift.mapping import ORDERS, PROVENANCE_MODE, PROVENANCE_SOURCE, DocumentMapping
from docshift.operators.documents import deleted_keys, distinct_child_keys
from docshift.plans.expected import expected_documents

log = logging.getLogger("docshift")

# Categories of the reconciliation report, in name order.
CATEGORIES = (
    "active_item_count",
    "active_order_count",
    "deleted_item_present",
    "deleted_order_present",
    "duplicate_source_key",
    "duplicate_target_key",
    "invalid_summary",
    "item_keys",
    "item_values",
    "line_ordering",
    "line_total",
    "missing_target_key",
    "normalization",
    "order_total",
    "per_order_item_count",
    "source_line_total",
    "source_order_total",
    "stale_target",
)

REPORT_SCHEMA = (
    "schema_version int, passed boolean, active_source_orders bigint, active_source_items bigint, "
    "target_documents bigint, target_embedded_items bigint, mismatch_categories map<string,bigint>, "
    "mismatch_count bigint"
)


def _sql_money_equal(a: str, b: str) -> str:
    """SQL for exact equality of two parsed money structs; null when either is invalid."""
    return f"(CASE WHEN {a}.valid AND {b}.valid THEN {a}.canon = {b}.canon END)"


def _sql_exact_equal(cents_a: str, sub_a: str, cents_b: str, sub_b: str) -> str:
    """SQL for exact equality of two values in the two-part form; null when a part is unknown."""
    gap = f"try_subtract({cents_a}, {cents_b})"
    sub_gap = f"try_subtract({sub_b}, {sub_a})"
    scaled = f"try_cast(try_multiply({gap}, CAST('{10 ** SUB_DIGITS}' AS DECIMAL(38,0))) AS DECIMAL(38,0))"
    return f"(CASE WHEN {gap} IS NOT NULL AND {sub_gap} IS NOT NULL THEN coalesce({scaled} = {sub_gap}, false) END)"


def _empty(array_type: T.ArrayType) -> Column:
    return F.array().cast(array_type)


def _seq_equal(a: Column, b: Column) -> Column:
    """Element-by-element equality; null equals only null; different lengths differ."""
    same = F.forall(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda z: z)
    return (F.size(a) == F.size(b)) & F.coalesce(same, F.lit(False))


def align(
    source: DataFrame,
    target: DataFrame,
    source_key: str = "order_id",
    target_key: str = "_id",
    deleted_keys: DataFrame | None = None,
    rank: Column | None = None,
) -> DataFrame:
    """One row per key on either side: ``key, src, src_copies, tgt, tgt_copies, state, _deleted``.

    Both sides (and, optionally, the keys of deleted parents) are stacked and
    grouped by key in a single aggregation, so pairing, de-duplication and the
    deleted flag cost one shuffle, and the result stays partitioned by key for
    every per-key step that follows.  The kept copy of a repeated key is the one
    with the smallest content hash, independent of input order; for the target, ``rank`` (a text) may decide instead.
    """
    src_cols, tgt_cols = source.columns, target.columns
    src_doc = F.struct(*[F.col(c) for c in src_cols])
    tgt_doc = F.struct(*[F.col(c) for c in tgt_cols])
    src_type, tgt_type = source.select(src_doc.alias("d")).schema["d"].dataType, target.select(tgt_doc.alias("d")).schema["d"].dataType
    order = lambda c: c.cast("long" if rank is None else "string").alias("h")
    parts = [
        source.select(
            F.col(source_key).alias("key"),
            F.lit(1).alias("side"),
            src_doc.alias("src"),
            F.lit(None).cast(tgt_type).alias("tgt"),
            order(F.xxhash64(*[F.col(c) for c in src_cols])),
        ),
        target.select(
            F.col(target_key).alias("key"),
            F.lit(2).alias("side"),
            F.lit(None).cast(src_type).alias("src"),
            tgt_doc.alias("tgt"),
            order(F.xxhash64(*[F.col(c) for c in tgt_cols]) if rank is None else rank),
        ),
    ]
    if deleted_keys is not None:
        parts.append(
            deleted_keys.select(
                F.col(deleted_keys.columns[0]).alias("key"),
                F.lit(3).alias("side"),
                F.lit(None).cast(src_type).alias("src"),
                F.lit(None).cast(tgt_type).alias("tgt"),
                order(F.lit(None)),
            )
        )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    grouped = stacked.groupBy("key").agg(
        F.min_by(F.col("src"), F.when(F.col("side") == 1, F.col("h"))).alias("src"),
        F.count_if(F.col("side") == 1).alias("src_copies"),
        F.min_by(F.col("tgt"), F.when(F.col("side") == 2, F.col("h"))).alias("tgt"),
        F.count_if(F.col("side") == 2).alias("tgt_copies"),
        F.bool_or(F.col("side") == 3).alias("_deleted"),
    )
    present = grouped.where((F.col("src_copies") > 0) | (F.col("tgt_copies") > 0))
    src_copies = F.when(F.col("src_copies") > 0, F.col("src_copies"))
    tgt_copies = F.when(F.col("tgt_copies") > 0, F.col("tgt_copies"))
    state = (
        F.when(src_copies.isNotNull() & tgt_copies.isNotNull(), F.lit("matched"))
        .when(src_copies.isNotNull(), F.lit("missing"))
        .otherwise(F.lit("stale"))
    )
    return present.select(
        "key",
        "src",
        src_copies.alias("src_copies"),
        "tgt",
        tgt_copies.alias("tgt_copies"),
        state.alias("state"),
        "_deleted",
    )


def item_pairs(aligned: DataFrame, m: DocumentMapping = ORDERS) -> Column:
    """Source and target items of a key paired by position, stopping at the shorter array."""
    si, ti = _items(aligned, m)
    shorter = F.least(F.size(si), F.size(ti))
    zipped = F.zip_with(si, ti, lambda a, b: F.struct(a.alias("s"), b.alias("t")))
    return F.slice(zipped, 1, shorter)


def _items(aligned: DataFrame, m: DocumentMapping) -> tuple[Column, Column]:
    children = m.field_of("children")
    src_type = aligned.schema["src"].dataType[m.expected_name(children)].dataType
    tgt_type = aligned.schema["tgt"].dataType[children].dataType
    si = F.coalesce(F.col("src")[m.expected_name(children)], _empty(src_type))
    ti = F.coalesce(F.col("tgt")[children], _empty(tgt_type))
    return si, ti


def _key_columns(aligned: DataFrame, m: DocumentMapping) -> dict[str, Column]:
    """The checks that compare documents and whole item arrays; none of them needs an item as a row."""
    si, ti = _items(aligned, m)
    key, line = m.child_field(m.child_key), m.child_field(m.child_order)
    matched = F.col("state") == "matched"
    provenance = F.struct(F.lit(PROVENANCE_SOURCE).alias("source"), F.lit(PROVENANCE_MODE).alias("mode"))
    same_fields = F.col("tgt")[m.field_of("provenance")].eqNullSafe(provenance)
    for name in m.own_fields:
        same_fields = same_fields & F.col("src")[m.expected_name(name)].eqNullSafe(F.col("tgt")[name])
    s_ok = F.filter(si, lambda x: x.isNotNull())
    t_ok = F.filter(ti, lambda x: x.isNotNull())
    same_sequence = lambda name: _seq_equal(F.transform(s_ok, lambda x: x[m.expected_name(name)]), F.transform(t_ok, lambda x: x[name]))
    t_lines = F.transform(t_ok, lambda x: x[line])
    misordered = F.exists(t_lines, lambda x: x.isNull()) | (t_lines != F.array_sort(t_lines))

    def on_match(c: Column) -> Column:
        return F.when(matched, c.cast("long")).otherwise(F.lit(0).cast("long"))

    on_target = F.col("tgt_copies").isNotNull()
    return {
        "src_items": F.when(F.col("src_copies").isNotNull(), F.size(si)).otherwise(0).cast("long"),
        "tgt_items": F.when(on_target, F.size(ti)).otherwise(0).cast("long"),
        "missing_target_key": (F.col("state") == "missing").cast("long"),
        "stale_target": (F.col("state") == "stale").cast("long"),
        "deleted_order_present": (on_target & F.coalesce(F.col("_deleted"), F.lit(False))).cast("long"),
        "per_order_item_count": on_match(F.size(si) != F.size(ti)),
        "item_keys": on_match(~(same_sequence(key) & same_sequence(line))),
        "item_keys_invalid": on_match(F.size(si) - F.size(s_ok) + F.size(ti) - F.size(t_ok)),
        "line_ordering": on_match(misordered),
        "normalization": on_match(~same_fields),
        "target_null_items": F.when(on_target, F.size(F.filter(ti, lambda x: x.isNull() | x[key].isNull()))).otherwise(0).cast("long"),
    }


def order_checks(aligned: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """The aligned keys with the counts that need no item rows: keys, lengths, sequences, fields."""
    columns = _key_columns(aligned, m)
    return aligned.select("key", "state", "src_copies", "tgt_copies", *[c.alias(name) for name, c in columns.items()])


def per_key_checks(aligned: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """Add one count column per comparison category to the aligned rows.

    Matched keys get every comparison; ``missing``/``stale`` and the deleted-order
    flag apply to all keys.  ``target_null_items`` counts null elements and null
    ids in every kept target copy.

    Whole-array checks are those of :func:`order_checks`.  Per-item checks (money comparisons,
    sums, source arithmetic) run on one row per item position, produced by
    exploding the two item arrays side by side; these rows stay in the key's
    partition, so summing them back per key needs no further shuffle, and every
    expression on them is compiled rather than interpreted.
    """
    si, ti = _items(aligned, m)
    matched = F.col("state") == "matched"
    total, line_total = m.field_of("total"), m.child_field("line_total")
    key_columns = _key_columns(aligned, m)
    staged = aligned.select(
        "*",
        parse_money(F.col("tgt")[total]).alias("tot"),
        parse_money(F.col("src")[m.expected_name(total)]).alias("src_tot"),
    )
    tot, src_tot = F.col("tot"), F.col("src_tot")
    lines = F.transform(F.filter(ti, lambda x: x.isNotNull()), lambda x: x[line_total])
    has_long = is_long_money(F.col("tgt")[total]) | F.exists(lines, is_long_money)
    # digit by digit, where the two-part form may not hold the numbers
    alike = (F.size(lines) == 1) & (F.trim(F.element_at(lines, 1)) == F.trim(F.col("tgt")[total]))
    long_sum_equal = F.coalesce(sums_to(lines, F.col("tgt")[total]), alike, F.lit(False))
    keyed = staged.select(
        "key",
        F.when(matched, 0).when(F.col("state") == "missing", 1).otherwise(2).alias("_state"),
        "src_copies",
        "tgt_copies",
        *[c.alias(name) for name, c in key_columns.items()],
        F.size(si).alias("n_s"),
        F.size(ti).alias("n_t"),
        tot["valid"].alias("tot_valid"),
        tot["cents"].alias("tot_cents"),
        tot["sub"].alias("tot_sub"),
        src_tot["valid"].alias("src_tot_valid"),
        src_tot["cents"].alias("src_tot_cents"),
        src_tot["sub"].alias("src_tot_sub"),
        F.coalesce(money_equal(src_tot, tot), F.lit(False)).alias("totals_equal"),
        F.when(matched & has_long, long_sum_equal).alias("_long_sum_equal"),
        F.arrays_zip(si.alias("s"), ti.alias("t")).alias("_pairs"),
    )
    carried = [c for c in keyed.columns if c != "_pairs"]

    # one row per item position (a key without items keeps one row with a null pair)
    exploded = keyed.select(*carried, F.posexplode_outer("_pairs").alias("_pos", "_pair"))
    # The per-item work is written as SQL expressions: one call each keeps plan building cheap.
    ensure_money_functions()
    price = m.child_field(m.price)
    s = {name: f"_pair.s.`{m.expected_name(name)}`" for name in m.child}
    t = {name: f"_pair.t.`{name}`" for name in m.child}
    scalars = [name for name in m.child if name not in (price, line_total)]
    items = exploded.selectExpr(
        *carried,
        "_pos < n_s AS in_s",
        "_pos < n_t AS in_t",
        "_state = 0 AND _pos < n_s AND _pos < n_t AS paired",
        "_pos < n_s AND _pair.s IS NULL AS s_null",
        "_pos < n_t AND _pair.t IS NULL AS t_null",
        f"NOT ({' AND '.join(f'{s[c]} <=> {t[c]}' for c in scalars)}) AS scalars_differ",
        f"{s[m.child_field(m.quantity)]} AS q",
        f"{PARSE_FUNCTION}({s[price]}) AS sp",
        f"{PARSE_FUNCTION}({s[line_total]}) AS sl",
        f"{PARSE_FUNCTION}({t[price]}) AS tp",
        f"{PARSE_FUNCTION}({t[line_total]}) AS tl",
    )
    price_eq = _sql_money_equal("sp", "tp")
    line_eq = _sql_money_equal("sl", "tl")
    prod_cents = "try_cast(try_multiply(CAST(q AS DECIMAL(10,0)), sp.cents) AS DECIMAL(38,0))"
    prod_sub = "try_cast(try_multiply(CAST(q AS DECIMAL(10,0)), sp.sub) AS DECIMAL(38,0))"
    s_item = "(in_s AND NOT s_null)"
    t_item = "(in_t AND NOT t_null)"
    line_ok = f"coalesce({_sql_exact_equal(prod_cents, prod_sub, 'sl.cents', 'sl.sub')}, false)"

    def count(cond: str) -> str:
        return f"count_if(coalesce({cond}, false))"

    def exact_sum(cond: str, value: str) -> str:
        # zero over no items; null only when the sum overflows (null parts are counted separately)
        return f"CASE WHEN {count(cond)} = 0 THEN CAST(0 AS DECIMAL(38,0)) ELSE try_sum(CASE WHEN {cond} THEN {value} END) END"

    sums = {
        "n_scalar": count("paired AND scalars_differ"),
        "n_price": count(f"paired AND {price_eq} = false"),
        "n_line": count(f"paired AND {line_eq} = false"),
        "n_money_invalid": f"{count(f'paired AND {price_eq} IS NULL')} + {count(f'paired AND {line_eq} IS NULL')}",
        "t_invalid_lines": count(f"{t_item} AND NOT tl.valid"),
        "t_cents": exact_sum(t_item, "tl.cents"),
        "t_sub": exact_sum(t_item, "tl.sub"),
        "s_invalid_items": count(f"{s_item} AND (q IS NULL OR NOT sp.valid OR NOT sl.valid)"),
        "s_bad_lines": count(f"{s_item} AND NOT {line_ok}"),
        "s_unsummable": count(f"{s_item} AND ({prod_cents} IS NULL OR {prod_sub} IS NULL)"),
        "s_cents": exact_sum(s_item, prod_cents),
        "s_sub": exact_sum(s_item, prod_sub),
    }
    per_key = items.groupBy("key").agg(
        *[F.first(c).alias(c) for c in carried if c != "key"],
        *[F.expr(sql).alias(name) for name, sql in sums.items()],
    )

    matched = F.col("_state") == 0

    def on_match(c: Column) -> Column:
        return F.when(matched, c.cast("long")).otherwise(F.lit(0).cast("long"))

    one_invalid = (F.col("t_invalid_lines") > 0) | ~F.col("tot_valid")
    sum_equal = F.coalesce(
        F.col("_long_sum_equal"),
        exact_equal(F.col("t_cents"), F.col("t_sub"), F.col("tot_cents"), F.col("tot_sub")),
        F.lit(False),
    )
    one_mismatch = ~one_invalid & ~sum_equal
    two_invalid = ~F.col("src_tot_valid") | ~F.col("tot_valid")
    two_mismatch = ~two_invalid & ~F.col("totals_equal")
    arith_invalid = (F.col("s_invalid_items") > 0) | ~F.col("src_tot_valid")
    s_summable = (F.col("s_unsummable") == 0) & F.col("s_cents").isNotNull() & F.col("s_sub").isNotNull()
    bad_total = ~F.coalesce(
        F.when(
            s_summable, exact_equal(F.col("s_cents"), F.col("s_sub"), F.col("src_tot_cents"), F.col("src_tot_sub"))
        ),
        F.lit(False),
    )

    return per_key.select(
        "key",
        F.when(matched, "matched").when(F.col("_state") == 1, "missing").otherwise("stale").alias("state"),
        "src_copies",
        "tgt_copies",
        *key_columns,
        on_match(F.col("n_scalar") + F.col("n_price")).alias("item_values"),
        on_match(F.col("n_line")).alias("line_total"),
        on_match(F.col("n_money_invalid")).alias("item_values_invalid"),
        on_match(one_mismatch.cast("int") + two_mismatch.cast("int")).alias("order_total"),
        on_match(one_invalid.cast("int") + two_invalid.cast("int")).alias("order_total_invalid"),
        on_match(F.when(arith_invalid, 0).otherwise(F.col("s_bad_lines"))).alias("source_line_total"),
        on_match(F.when(arith_invalid, 0).otherwise(bad_total.cast("int"))).alias("source_order_total"),
        on_match(arith_invalid).alias("source_arithmetic_invalid"),
    )


def target_item_ids(target: DataFrame) -> DataFrame:
    """Distinct non-null item ids embedded in any target row, stale and repeated rows included."""
    return distinct_child_keys(target, "items.id", "item_id")


def deleted_items_in_target(target: DataFrame, deleted_items: DataFrame, path: str = "items.id") -> DataFrame:
    """Embedded item ids that are keys of soft-deleted source items.

    Ids are filtered by the deleted keys before they are de-duplicated, so when
    the deleted keys are few the planner can broadcast them and the full list of
    embedded ids is never shuffled.
    """
    keys = deleted_items.select(F.col(deleted_items.columns[0]).alias("item_id"))
    ids = target.select(F.explode(F.col(path)).alias("item_id")).where(F.col("item_id").isNotNull())
    return ids.join(keys, "item_id", "left_semi").distinct()


def _sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def count_differences(checks: DataFrame) -> DataFrame:
    """One row: by how many distinct keys, and by how many items, the two sides differ."""
    keys = F.count("src_copies") - F.count("tgt_copies")
    return checks.agg(F.abs(keys).alias("active_order_count"), F.abs(_sum("src_items") - _sum("tgt_items")).alias("active_item_count"))


def category_totals(checks: DataFrame) -> DataFrame:
    """One row of totals per category (except ``deleted_item_present``) and the four counts."""
    return checks.agg(
        F.count_if(F.col("src_copies").isNotNull()).cast("long").alias("active_source_orders"),
        F.count_if(F.col("tgt_copies").isNotNull()).cast("long").alias("target_documents"),
        _sum("src_items").alias("active_source_items"),
        _sum("tgt_items").alias("target_embedded_items"),
        F.coalesce(F.sum(F.col("src_copies") - 1), F.lit(0)).cast("long").alias("duplicate_source_key"),
        F.coalesce(F.sum(F.col("tgt_copies") - 1), F.lit(0)).cast("long").alias("duplicate_target_key"),
        *[
            _sum(c).alias(c)
            for c in (
                "missing_target_key",
                "stale_target",
                "deleted_order_present",
                "per_order_item_count",
                "item_keys",
                "item_keys_invalid",
                "line_ordering",
                "item_values",
                "line_total",
                "item_values_invalid",
                "normalization",
                "order_total",
                "order_total_invalid",
                "source_line_total",
                "source_order_total",
                "source_arithmetic_invalid",
                "target_null_items",
            )
        ],
    ).select(
        "*",
        F.abs(F.col("active_source_orders") - F.col("target_documents")).alias("active_order_count"),
        F.abs(F.col("active_source_items") - F.col("target_embedded_items")).alias("active_item_count"),
        (
            F.col("item_keys_invalid")
            + F.col("item_values_invalid")
            + F.col("order_total_invalid")
            + F.col("source_arithmetic_invalid")
            + F.col("target_null_items")
        ).alias("invalid_summary"),
    )


def report(totals: DataFrame, deleted_item_count: DataFrame, extra_invalid: DataFrame | None = None) -> DataFrame:
    """Assemble the one-row report from category totals and the deleted-item count.

    The inputs are one-row aggregates; they are stacked as ``(name, value)`` rows
    and folded back into one row, so no cross join is needed.
    """
    counts = ("active_source_orders", "active_source_items", "target_documents", "target_embedded_items")
    stacked_cols = [c for c in CATEGORIES if c != "deleted_item_present"] + list(counts)
    stacked = totals.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in stacked_cols])).alias(
            "e"
        )
    ).select("e.*")
    parts = stacked.unionByName(
        deleted_item_count.select(F.lit("deleted_item_present").alias("name"), F.col("value").cast("long"))
    )
    if extra_invalid is not None:
        parts = parts.unionByName(
            extra_invalid.select(F.lit("invalid_summary").alias("name"), F.col("value").cast("long"))
        )
    folded = parts.groupBy("name").agg(F.sum("value").alias("value"))
    entries = F.collect_list(
        F.when(~F.col("name").isin(*counts) & (F.col("value") > 0), F.struct("name", "value"))
    )
    row = folded.agg(
        *[F.max(F.when(F.col("name") == c, F.col("value"))).alias(c) for c in counts],
        F.map_from_entries(F.array_sort(entries)).alias("mismatch_categories"),
    )
    total = F.aggregate(F.map_values("mismatch_categories"), F.lit(0).cast("long"), lambda a, x: a + x)
    return row.select(
        F.lit(1).alias("schema_version"),
        (F.size("mismatch_categories") == 0).alias("passed"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        "mismatch_categories",
        total.alias("mismatch_count"),
    )


def reconcile(
    source_docs: DataFrame,
    target: DataFrame,
    deleted_orders: DataFrame,
    deleted_items: DataFrame,
    extra_invalid: DataFrame | None = None,
    m: DocumentMapping = ORDERS,
    rank: Column | None = None,
) -> DataFrame:
    """One-row report comparing expected documents with the target collection (``rank``: see :func:`align`)."""
    checks = per_key_checks(align(source_docs, target, m.parent_key, deleted_keys=deleted_orders, rank=rank), m)
    path = f"{m.field_of('children')}.{m.child_field(m.child_key)}"
    deleted_count = deleted_items_in_target(target, deleted_items, path).agg(F.count(F.lit(1)).alias("value"))
    return report(category_totals(checks), deleted_count, extra_invalid)


def reconcile_source(orders: DataFrame, items: DataFrame, target: DataFrame, m: DocumentMapping = ORDERS, rank: Column | None = None) -> DataFrame:
    """Reconcile the target against the expected documents of the two source tables."""
    return reconcile(
        expected_documents(orders, items, m),
        target,
        deleted_keys(orders, m.parent_key, m.delete_flag),
        deleted_keys(items, m.child_key, m.delete_flag),
        m=m,
        rank=rank,
    )


def keys_by_category(checks: DataFrame) -> DataFrame:
    """``order_id, category, count`` for every key and category with a nonzero count."""
    invalid = F.col("item_keys_invalid") + F.col("item_values_invalid") + F.col("order_total_invalid")
    per_key = {
        "missing_target_key": F.col("missing_target_key"),
        "stale_target": F.col("stale_target"),
        "deleted_order_present": F.col("deleted_order_present"),
        "per_order_item_count": F.col("per_order_item_count"),
        "item_keys": F.col("item_keys"),
        "line_ordering": F.col("line_ordering"),
        "item_values": F.col("item_values"),
        "line_total": F.col("line_total"),
        "normalization": F.col("normalization"),
        "order_total": F.col("order_total"),
        "invalid_summary": invalid,
    }
    entries = F.array(*[F.struct(F.lit(k).alias("category"), v.cast("long").alias("count")) for k, v in per_key.items()])
    return (
        checks.select(F.col("key").alias("order_id"), F.explode(entries).alias("e"))
        .select("order_id", "e.category", "e.count")
        .where(F.col("count") > 0)
    )


def report_as_json(report_df: DataFrame) -> DataFrame:
    """The report as one row of compact JSON text with keys in code-point order (``report``)."""
    counts = F.struct(
        *[F.col(c).alias(c) for c in ("active_source_items", "active_source_orders", "target_documents", "target_embedded_items")]
    )
    doc = F.struct(
        counts.alias("counts"),
        F.col("mismatch_categories").alias("mismatch_categories"),
        F.col("mismatch_count").alias("mismatch_count"),
        F.col("passed").alias("passed"),
        F.col("schema_version").alias("schema_version"),
    )
    return report_df.select(F.to_json(doc).alias("report"))


def report_json(report_row) -> str:
    """The report as compact JSON text with sorted keys (it holds counts and names only)."""
    payload = {
        "schema_version": report_row["schema_version"],
        "passed": report_row["passed"],
        "counts": {
            "active_source_orders": report_row["active_source_orders"],
            "active_source_items": report_row["active_source_items"],
            "target_documents": report_row["target_documents"],
            "target_embedded_items": report_row["target_embedded_items"],
        },
        "mismatch_categories": dict(sorted((report_row["mismatch_categories"] or {}).items())),
        "mismatch_count": report_row["mismatch_count"],
    }
    return json.dumps(payload, sort_keys=True, separators=(",", ":"))


def outcome(report_row) -> int:
    """Exit outcome: 0 pass, 1 mismatch."""
    return 0 if report_row["passed"] else 1


UNREADABLE = 2


def write_report(report_df: DataFrame, path: str) -> None:
    """Write the one-row report as JSON lines (it holds counts and category names only)."""
    report_df.coalesce(1).write.json(path)


def run_reconciliation(spark, orders_path: str, items_path: str, target_path: str, report_path: str) -> int:
    """Read, reconcile and write the report; return 0 (pass), 1 (mismatch) or 2 (unreadable input).

    Inputs that are missing, damaged or without the expected columns give outcome
    2 and a report with the single category ``boundary_error``.
    """
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    try:
        orders = spark.read.parquet(orders_path)
        items = spark.read.parquet(items_path)
        target = spark.read.parquet(target_path)
        row = reconcile_source(orders, items, target).first()
    except (PySparkException, Py4JJavaError) as error:
        log.error("reconciliation stopped: %s", type(error).__name__)
        boundary = spark.createDataFrame(
            [(1, False, 0, 0, 0, 0, {"boundary_error": 1}, 1)], REPORT_SCHEMA
        )
        write_report(boundary, report_path)
        return UNREADABLE
    write_report(spark.createDataFrame([row], REPORT_SCHEMA), report_path)
    return outcome(row)
