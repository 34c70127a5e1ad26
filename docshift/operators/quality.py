"""Data-quality predicates and the ordered gate.

The single-rule checks return the violating rows, so a caller can inspect or
count them.  :func:`quality_gate` evaluates all sixteen ordered rules of a
mapping in one Spark job: one scan of the parent table and two of the child
table, with every per-row rule fused into the same aggregates.  Rules never
throw on bad rows (every cast and sum uses the ``try_`` forms), so all counts
are known before :func:`enforce_gate` raises for the lowest failing position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.errors import GateError
from docshift.functions.money import line_total
from docshift.mapping import ORDER_MONEY, ORDERS, DocumentMapping


def _any_null(columns) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def check_not_null(df: DataFrame, columns) -> DataFrame:
    """Rows with a null in any listed column; empty strings pass."""
    return df.where(_any_null(columns))


def check_unique(df: DataFrame, key) -> DataFrame:
    """Keys (single or composite) held by more than one row, with their row count as ``copies``."""
    key = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def check_range(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is false or null (a null value is out of range)."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def check_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key matches no parent row; a null key is an orphan."""
    return child.join(parent.select(key), key, "left_anti").select(*child.columns)


def check_has_children(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Parent rows with no child row."""
    return parent.join(child.select(key), key, "left_anti").select(*parent.columns)


def _is_active(flag: str) -> Column:
    return F.col(flag) == F.lit(False)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _total(c) -> Column:
    """Sum that is 0, not null, over no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _key_stats(parents: DataFrame, children: DataFrame, m: DocumentMapping) -> DataFrame:
    """Per parent key of either table, what the rules need to know of its parent (``p_``) and child (``c_``) rows.

    Plan: parents are grouped by key once; children are grouped by business key,
    then rolled up by parent key (map-side partial aggregation keeps hot parents
    cheap); the two per-parent aggregates are joined on the parent key, which both
    are already partitioned by.
    """
    pk, ck, flag = m.parent_key, m.child_key, m.delete_flag
    fk, order = m.child_business_key
    active = _is_active(flag)

    parent_stats = parents.groupBy(pk).agg(
        F.count(F.lit(1)).alias("p_rows"),
        _count_if(active).alias("p_active"),
        _count_if(F.col(flag).isNull()).alias("p_null_flag"),
        _count_if(active & _any_null(m.parent_required)).alias("p_required"),
    )

    lt = line_total(F.col(m.quantity), F.col(m.price))
    pairs = (
        children.select(
            fk,
            order,
            F.col(flag),
            F.col(ck),
            F.col(m.quantity),
            F.col(m.price),
            *[F.col(c) for c in m.child_required if c not in (fk, order, ck)],
            lt.alias("_line"),
        )
        .groupBy(fk, order)
        .agg(
            _count_if(F.col(flag).isNull()).alias("c_null_flag"),
            _count_if(active).alias("c_active"),
            _count_if(active & F.col(ck).isNull()).alias("c_null_key"),
            _count_if(active & (F.col(fk).isNull() | F.col(order).isNull())).alias("c_null_bkey"),
            _count_if(active & (F.col(m.quantity).isNull() | (F.col(m.quantity) <= 0))).alias("c_bad_qty"),
            _count_if(active & (F.col(m.price).isNull() | (F.col(m.price) < 0))).alias("c_bad_price"),
            _count_if(active & _any_null(m.child_required)).alias("c_required"),
            _count_if(active & F.col("_line").isNull()).alias("c_null_line"),
            F.try_sum(F.when(active, F.col("_line").cast(ORDER_MONEY))).alias("c_sum"),
        )
        .withColumn(
            "c_overflow",
            F.col("c_sum").isNull() & (F.col("c_active") > F.col("c_null_line")),
        )
    )
    child_stats = pairs.groupBy(F.col(fk).alias("_fk")).agg(
        F.sum("c_null_flag").alias("c_null_flag"),
        F.sum("c_active").alias("c_active"),
        F.sum("c_null_key").alias("c_null_key"),
        F.sum("c_null_bkey").alias("c_null_bkey"),
        F.count_if(F.col("c_active") > 1).alias("c_dup_bkey"),
        F.sum("c_bad_qty").alias("c_bad_qty"),
        F.sum("c_bad_price").alias("c_bad_price"),
        F.sum("c_required").alias("c_required"),
        F.sum("c_null_line").alias("c_null_line"),
        F.sum(F.col("c_active") - F.col("c_null_line")).alias("c_good_lines"),
        F.bool_or("c_overflow").alias("c_overflow"),
        F.try_sum("c_sum").alias("c_sum"),
    )
    return parent_stats.join(child_stats, parent_stats[pk] == child_stats["_fk"], "full_outer")


def repeated_child_keys(children: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """Child keys (null is one) that more than one active child holds, with their number ``n``."""
    return children.where(_is_active(m.delete_flag)).groupBy(m.child_key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def rule_counts(parents: DataFrame, children: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """``(position, violations)`` for the sixteen ordered rules of ``m``; child keys are grouped separately for rule 6."""
    pk = m.parent_key
    joined = _key_stats(parents, children, m)
    parent_present = F.col("p_rows").isNotNull()
    parent_active = F.coalesce(F.col("p_active"), F.lit(0)) > 0
    has_children = F.coalesce(F.col("c_active"), F.lit(0)) > 0
    order_total_bad = (
        F.col("c_overflow") | (F.col("c_good_lines") == 0) | F.col("c_sum").isNull()
    )
    summary = joined.agg(
        _total("p_null_flag").alias("rule_1"),
        _total("c_null_flag").alias("rule_2"),
        _total(F.when(F.col(pk).isNull(), F.col("p_active"))).alias("rule_3"),
        F.count_if(F.coalesce(F.col("p_active"), F.lit(0)) > 1).cast("long").alias("rule_4"),
        _total("c_null_key").alias("rule_5"),
        _total("c_null_bkey").alias("rule_7"),
        _total("c_dup_bkey").alias("rule_8"),
        _total(F.when(~parent_present, F.col("c_active"))).alias("rule_9"),
        _total("c_bad_qty").alias("rule_10"),
        _total("c_bad_price").alias("rule_11"),
        _total("p_required").alias("rule_12"),
        _total("c_required").alias("rule_13"),
        _total(F.when(parent_active & ~has_children, F.col("p_active"))).alias("rule_14"),
        _total(F.when(parent_active & parent_present, F.col("c_null_line"))).alias("rule_15"),
        F.count_if(parent_active & has_children & F.coalesce(order_total_bad, F.lit(True)))
        .cast("long")
        .alias("rule_16"),
    )
    dup_child_keys = repeated_child_keys(children, m).agg(F.count(F.lit(1)).alias("rule_6"))
    stacked = summary.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("position"), F.col(f"rule_{i}").alias("violations"))
                    for i in (1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16)
                ]
            )
        ).alias("r")
    ).select("r.*")
    six = dup_child_keys.select(F.lit(6).alias("position"), F.col("rule_6").alias("violations"))
    return stacked.unionByName(six)


def broken_rules(parents: DataFrame, children: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """``(parent key, broken_rules)``: positions of the rules that each parent breaks, by its own rows or its children.

    Parents without a key and those with deleted rows only are left out.  A repeated key counts against every parent
    that holds one of the repeated rows.  Money rules (15 and 16) are left to the gate: no value that passes rules 10
    and 11 can break them with these types.
    """
    key = F.col(m.parent_key)
    repeated = repeated_child_keys(children, m).select(F.col(m.child_key).alias("_key"))
    active = children.where(_is_active(m.delete_flag)).select(m.child_key, F.col(m.child_parent_key).alias("_owner"))
    sharing = active.join(repeated, F.col(m.child_key).eqNullSafe(F.col("_key")), "left_semi").select("_owner").distinct().withColumn("_shares", F.lit(True))
    stats = _key_stats(parents, children, m).where(key.isNotNull() & (F.col("p_active") + F.col("p_null_flag") > 0))
    broken = {
        1: F.col("p_null_flag") > 0,
        2: F.col("c_null_flag") > 0,
        4: F.col("p_active") > 1,
        5: F.col("c_null_key") > 0,
        6: F.col("_shares"),
        7: F.col("c_null_bkey") > 0,
        8: F.col("c_dup_bkey") > 0,
        10: F.col("c_bad_qty") > 0,
        11: F.col("c_bad_price") > 0,
        12: F.col("p_required") > 0,
        13: F.col("c_required") > 0,
        14: (F.col("p_active") > 0) & (F.coalesce("c_active", F.lit(0)) == 0),
    }
    found = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in broken.items()]))
    return stats.join(sharing, key == F.col("_owner"), "left").select(key, found.alias("broken_rules"))


def quality_gate(parents: DataFrame, children: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """One row per rule: ``position, rule, violations, first_failure``.

    ``first_failure`` marks the lowest position with violations.  The window that
    sets it spans the sixteen report rows only.
    """
    spark = parents.sparkSession
    messages = spark.createDataFrame(
        [(i + 1, msg) for i, msg in enumerate(m.rule_messages)], "position int, rule string"
    )
    counts = rule_counts(parents, children, m)
    report = F.broadcast(messages).join(counts, "position", "left").select(
        F.col("position").cast("int"),
        "rule",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )
    first = F.min(F.when(F.col("violations") > 0, F.col("position"))).over(Window.partitionBy(F.lit(1)))
    return report.withColumn("first_failure", F.coalesce(F.col("position") == first, F.lit(False)))


def enforce_gate(report: DataFrame) -> list:
    """Collect the sixteen-row gate report and raise :class:`GateError` for the first failing rule."""
    rows = sorted(report.collect(), key=lambda r: r["position"])
    for row in rows:
        if row["violations"] > 0:
            raise GateError(row["rule"], row["position"])
    return rows


def gate_or_raise(parents: DataFrame, children: DataFrame, m: DocumentMapping = ORDERS) -> list:
    """Evaluate all rules in one job and raise for the lowest failing one."""
    return enforce_gate(quality_gate(parents, children, m))


def fold_metrics(parts: list[DataFrame], names: list[str], dtype: str = "long") -> DataFrame:
    """Fold one-row ``(name, value)`` DataFrames into one row with a column per name.

    The parts are stacked with a union and folded by one aggregate, so combining
    several single-row aggregates needs no cross join.
    """
    stacked = reduce(DataFrame.unionByName, [p.select(F.col("name"), F.col("value").cast(dtype).alias("value")) for p in parts])
    return stacked.agg(*[F.coalesce(F.max(F.when(F.col("name") == n, F.col("value"))), F.lit(0).cast(dtype)).alias(n) for n in names])


def _named(df: DataFrame, **columns: Column) -> list[DataFrame]:
    """``name, value`` rows from one aggregate, so the table is read once for all of them."""
    return [_rows_of(df.agg(*[c.alias(n) for n, c in columns.items()]), {n: n for n in columns})]


def _rows_of(row: DataFrame, names: dict[str, str]) -> DataFrame:
    """The named columns of a one-row table as ``name, value`` rows; ``names`` maps names to columns."""
    pairs = [F.struct(F.lit(n).alias("name"), F.col(c).cast("decimal(38,2)").alias("value")) for n, c in names.items()]
    return row.select(F.inline(F.array(*pairs)))


def source_counts(orders: DataFrame, items: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """Total, active and deleted rows of both tables; active items are those of active orders."""
    flag = m.delete_flag
    active_order_keys = orders.where(_is_active(flag)).select(m.parent_key).distinct()
    relevant = items.where(_is_active(flag)).join(active_order_keys, m.child_parent_key, "left_semi")
    parts = (
        _named(
            orders,
            order_rows=F.count(F.lit(1)),
            active_orders=_count_if(_is_active(flag)),
            deleted_orders=_count_if(F.col(flag)),
        )
        + _named(items, item_rows=F.count(F.lit(1)), deleted_items=_count_if(F.col(flag)))
        + _named(relevant, active_items=F.count(F.lit(1)))
    )
    names = ["order_rows", "active_orders", "deleted_orders", "item_rows", "active_items", "deleted_items"]
    return fold_metrics(parts, names)


METRIC_NAMES = (
    "order_rows",
    "active_orders",
    "item_rows",
    "active_items",
    "orphan_items",
    "duplicate_business_keys",
    "invalid_quantity",
    "invalid_price",
    "grand_total",
)


def load_metrics(orders: DataFrame, items: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """``metric, value``: row counts, zero-violation counts and the exact grand total."""
    flag, fk, order = m.delete_flag, m.child_parent_key, m.child_order
    active_items = items.where(_is_active(flag))
    active_order_keys = orders.where(_is_active(flag)).select(m.parent_key).distinct()
    relevant = active_items.join(active_order_keys, fk, "left_semi")
    all_order_keys = orders.select(m.parent_key).distinct()
    dup_pairs = (
        active_items.where(F.col(fk).isNotNull() & F.col(order).isNotNull())
        .groupBy(fk, order)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dec = "decimal(38,2)"
    parts = (
        _named(orders, order_rows=F.count(F.lit(1)), active_orders=_count_if(_is_active(flag)))
        + _named(
            items,
            item_rows=F.count(F.lit(1)),
            invalid_quantity=_count_if(_is_active(flag) & (F.col(m.quantity).isNull() | (F.col(m.quantity) <= 0))),
            invalid_price=_count_if(_is_active(flag) & (F.col(m.price).isNull() | (F.col(m.price) < 0))),
        )
        + _named(
            relevant,
            active_items=F.count(F.lit(1)),
            grand_total=F.coalesce(F.try_sum(line_total(m.quantity, m.price).cast(ORDER_MONEY)), F.lit(0).cast(ORDER_MONEY)),
        )
        + _named(active_items.join(all_order_keys, fk, "left_anti"), orphan_items=F.count(F.lit(1)))
        + _named(dup_pairs, duplicate_business_keys=F.count_if(F.col("n") > 1))
    )
    stacked = reduce(
        DataFrame.unionByName, [p.select(F.col("name").alias("metric"), F.col("value").cast(dec).alias("value")) for p in parts]
    )
    return stacked


def assert_metrics(metrics: DataFrame, expected: dict) -> None:
    """Raise :class:`GateError` naming every metric whose value differs from ``expected``."""
    found = {r["metric"]: r["value"] for r in metrics.collect()}
    wrong = sorted(name for name, value in expected.items() if found.get(name) != value)
    if wrong:
        raise GateError("load assertions failed: " + ", ".join(wrong))


def extract_integrity(orders: DataFrame, items: DataFrame, extract: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """Declared counts against the expected-document extract; ``boundary_error`` when they differ."""
    counts = source_counts(orders, items, m)
    flag = m.delete_flag
    deleted_orders = orders.where(F.col(flag) & F.col(m.parent_key).isNotNull()).select(m.parent_key).distinct()
    deleted_items = items.where(F.col(flag) & F.col(m.child_key).isNotNull()).select(m.child_key).distinct()
    parts = (
        [_rows_of(counts, {"declared_orders": "active_orders", "declared_items": "active_items"})]
        + _named(deleted_orders, declared_deleted_orders=F.count(F.lit(1)))
        + _named(deleted_items, declared_deleted_items=F.count(F.lit(1)))
        + _named(
            extract,
            extracted_orders=F.count(F.lit(1)),
            extracted_items=F.coalesce(F.sum(F.coalesce(F.array_size("items"), F.lit(0))), F.lit(0)),
        )
    )
    names = [
        "declared_orders",
        "declared_items",
        "declared_deleted_orders",
        "declared_deleted_items",
        "extracted_orders",
        "extracted_items",
    ]
    folded = fold_metrics(parts, names)
    return folded.withColumn(
        "boundary_error",
        (F.col("extracted_orders") != F.col("declared_orders")) | (F.col("extracted_items") != F.col("declared_items")),
    )
