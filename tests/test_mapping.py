"""The operators are driven by the mapping: renamed tables give the same gate and the same nesting."""

from __future__ import annotations

from dataclasses import replace


from docshift.mapping import ORDERS, Value
from docshift.operators.documents import filter_active, nest_children
from docshift.operators.quality import rule_counts

from .test_build import ITEMS, ORDERS as ORDER_ROWS, frames

# made-up invoice tables: the same rows under other column names
INVOICE = replace(
    ORDERS,
    parent_key="invoice_no",
    child_key="line_id",
    child_parent_key="invoice_ref",
    child_order="position",
    delete_flag="voided",
    quantity="qty",
    price="price_each",
    child={
        "line": Value("plain", ("line_id",)),
        "place": Value("plain", ("position",)),
        "product": Value("text", ("product_code",)),
        "amount": Value("plain", ("qty",)),
        "each": Value("money", ("price_each",)),
        "sum": Value("line_total"),
    },
    parent_required=("buyer", "first", "last", "mail", "state", "issued", "changed"),
    child_required=("product_code", "changed_at"),
)
INVOICE_COLUMNS = ["invoice_no", "buyer", "first", "last", "mail", "state", "issued", "changed", "voided"]
LINE_COLUMNS = ["line_id", "invoice_ref", "position", "product_code", "qty", "price_each", "changed_at", "voided"]


def both(spark, orders, items):
    o, i = frames(spark, orders, items)
    return (o, i), (o.toDF(*INVOICE_COLUMNS), i.toDF(*LINE_COLUMNS))


def test_gate_counts_do_not_depend_on_names(spark):
    orders = ORDER_ROWS + [ORDER_ROWS[0]]
    items = ITEMS + [(203, 12, None, None, -1, None, None, False)]
    (o, i), (io, il) = both(spark, orders, items)
    a = sorted(tuple(r) for r in rule_counts(o, i, ORDERS).collect())
    b = sorted(tuple(r) for r in rule_counts(io, il, INVOICE).collect())
    assert a == b and sum(v for _, v in a) > 0


def test_nesting_does_not_depend_on_names(spark):
    (o, i), (io, il) = both(spark, ORDER_ROWS, ITEMS)
    a = nest_children(filter_active(i), ORDERS).orderBy("order_id").collect()
    b = nest_children(filter_active(il, "voided"), INVOICE).orderBy("invoice_ref").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert b[0]["items"][0]["product"] == "lamp"


def test_small_document_helpers(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from docshift.operators.documents import nest_struct, project_document, stamp_provenance, sum_money, zip_children

    # made-up rows for the helpers
    df = spark.createDataFrame([(1, "a", Decimal("1.10")), (1, "b", Decimal("2.20")), (2, "c", None)], "k long, v string, m decimal(12,2)")
    doc = project_document(df, "k", {"value": "v", "pair": nest_struct({"v": "v", "m": F.col("m")})})
    assert doc.columns == ["_id", "value", "pair"]
    assert tuple(stamp_provenance(doc).first()["migration"]) == ("postgresql", "snapshot")
    totals = {r.k: r.total for r in sum_money(df, "k", F.col("m")).collect()}
    assert totals == {1: Decimal("3.30"), 2: None}
    pairs = spark.range(1).select(zip_children(F.array(F.lit(1), F.lit(2), F.lit(3)), F.array(F.lit(9))).alias("p")).first().p
    assert [(x.left, x.right) for x in pairs] == [(1, 9)]
    empty = spark.range(1).select(zip_children(F.lit(None).cast("array<int>"), F.array(F.lit(1))).alias("p")).first().p
    assert empty == []
