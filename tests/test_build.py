"""Building documents: exact results, decimal limits, one rejection per gate rule, order invariance."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.errors import GateError
from docshift.mapping import ITEM_SCHEMA, ORDER_SCHEMA
from docshift.operators.quality import quality_gate
from docshift.plans.build import build_documents


def ts(y, mo, d, h, mi, offset=0, sec=0, micro=0):
    return datetime(y, mo, d, h, mi, sec, micro, tzinfo=timezone(timedelta(hours=offset)))


NOON = ts(2027, 5, 4, 12, 0)

# Made-up rows. 11: its time falls on the next day in UTC; 14: leap day, lines stored in reverse;
# 15: deleted, with an item that is not; 18: a free item.
ORDERS = [
    (11, 3, "  Ines", "Duarte ", "Ines.D@Mail.Test ", "packed ", ts(2027, 2, 10, 23, 15, -3), ts(2027, 2, 11, 6, 0, 5), False),
    (14, 8, "Tomas", " Berg", "t.berg@mail.test", "Open", ts(2028, 2, 29, 12, 0), ts(2028, 2, 29, 12, 0, 0, 59, 999999), False),
    (15, 3, "Ines", "Duarte", "ines.d@mail.test", "void", NOON, NOON, True),
    (18, 21, "Oki", "Mori", "OKI@MAIL.TEST", "sent", NOON, NOON, False),
]
ITEMS = [
    (201, 14, 2, " bolt ", 40, Decimal("0.05"), NOON, False),
    (202, 14, 1, "nut", 40, Decimal("0.03"), NOON, False),
    (203, 11, 5, "lamp", 2, Decimal("31.49"), NOON, False),
    (204, 11, 7, "bulb", 6, Decimal("1.10"), NOON, True),
    (205, 15, 1, "wire", 1, Decimal("4.00"), NOON, False),
    (206, 18, 1, "fuse", 3, Decimal("0.00"), NOON, False),
    (207, 18, 2, "plug", 1, Decimal("2.75"), NOON, False),
]


def frames(spark, orders, items):
    return spark.createDataFrame(orders, ORDER_SCHEMA), spark.createDataFrame(items, ITEM_SCHEMA)


def with_value(rows, schema, row, column, value):
    """The rows with one value of one row replaced."""
    at = schema.fieldNames().index(column)
    return [r[:at] + (value,) + r[at + 1 :] if i == row else r for i, r in enumerate(rows)]


def test_documents(spark):
    built = build_documents(*frames(spark, ORDERS, ITEMS))
    docs = {d["_id"]: d for d in built.collect()}
    assert list(docs) == [11, 14, 18]
    assert tuple(docs[11]["customer"]) == (3, "Ines Duarte", "ines.d@mail.test")
    assert docs[11]["status"] == "PACKED"
    assert (docs[11]["orderedAt"], docs[11]["updatedAt"]) == ("2027-02-11T02:15:00Z", "2027-02-11T01:00:00Z")
    assert docs[14]["updatedAt"] == "2028-02-29T12:00:59Z"
    assert [(i["id"], i["sku"], i["lineTotal"]) for i in docs[14]["items"]] == [
        (202, "nut", Decimal("1.20")),
        (201, "bolt", Decimal("2.00")),
    ]
    assert {k: d["orderTotal"] for k, d in docs.items()} == {11: Decimal("62.98"), 14: Decimal("3.20"), 18: Decimal("2.75")}
    assert len({d["migration"] for d in docs.values()}) == 1
    types = {f.name: f.dataType.simpleString() for f in built.schema}
    assert types["orderTotal"] == "decimal(38,2)"
    assert types["items"].endswith("unitPrice:decimal(12,2),lineTotal:decimal(22,2)>>")


def test_largest_quantity_and_price_give_an_exact_total(spark):
    quantity, price = 2**31 - 1, Decimal(10**12 - 1).scaleb(-2)
    items = [(line, 18, line, "x", quantity, price, NOON, False) for line in (1, 2)]
    doc = build_documents(*frames(spark, ORDERS[3:], items)).first()
    assert [i["lineTotal"] for i in doc["items"]] == [quantity * price] * 2
    assert doc["orderTotal"] == 2 * quantity * price


REQUIRED_IN_ORDERS = [n for n in ORDER_SCHEMA.fieldNames() if n not in ("order_id", "is_deleted")]
# (table, column, value put into its first active row, message)
BAD_VALUES = [
    ("orders", "is_deleted", None, "null order deletion flag"),
    ("items", "is_deleted", None, "null item deletion flag"),
    ("orders", "order_id", None, "null order key"),
    ("items", "order_item_id", None, "null item key"),
    ("items", "order_item_id", 207, "duplicate item key"),
    ("items", "order_id", None, "null item business key"),
    ("items", "line_number", None, "null item business key"),
    ("items", "line_number", 1, "duplicate item business key"),
    ("items", "order_id", 12, "orphan item"),
    *[("items", "quantity", v, "invalid quantity: null or nonpositive quantity") for v in (None, 0, -40)],
    *[("items", "unit_price", v, "invalid price: null or negative price") for v in (None, Decimal("-3.20"))],
    *[("orders", name, None, "null required order value") for name in REQUIRED_IN_ORDERS],
    *[("items", name, None, "null required item value") for name in ("sku", "updated_at")],
    ("orders", "order_id", 14, "duplicate order key"),
    ("items", "is_deleted", True, None),
]


@pytest.mark.parametrize("table,column,value,message", BAD_VALUES)
def test_one_bad_value_stops_the_build(spark, table, column, value, message):
    orders, items = ORDERS, ITEMS
    if table == "orders":
        orders = with_value(ORDERS, ORDER_SCHEMA, 0, column, value)
    else:
        items = with_value(ITEMS, ITEM_SCHEMA, 0, column, value)
    if message is None:
        assert build_documents(*frames(spark, orders, items)).count() == 3
        return
    with pytest.raises(GateError) as raised:
        build_documents(*frames(spark, orders, items))
    assert str(raised.value) == message


def test_active_order_needs_an_active_item(spark):
    items = with_value(ITEMS, ITEM_SCHEMA, 2, "is_deleted", True)
    with pytest.raises(GateError, match="^active order without active items$"):
        build_documents(*frames(spark, ORDERS, items))


def test_deleted_rows_face_only_the_flag_rules(spark):
    # a deleted order may share an active key and hold nulls; a deleted item may belong to no order
    orders = ORDERS + [(18, *[None] * 7, True)]
    items = ITEMS + [(207, 12, None, None, -1, None, None, True)]
    assert [d["_id"] for d in build_documents(*frames(spark, orders, items)).collect()] == [11, 14, 18]


def test_line_overflow_is_caught_with_wider_inputs(spark):
    wide = T.StructType([f if f.name != "unit_price" else T.StructField("unit_price", T.DecimalType(30, 2)) for f in ITEM_SCHEMA.fields])
    items = [(1, 18, 1, "x", 1000, Decimal(10**18), NOON, False)]
    orders = spark.createDataFrame(ORDERS[3:], ORDER_SCHEMA)
    report = {r["position"]: r["violations"] for r in quality_gate(orders, spark.createDataFrame(items, wide)).collect()}
    assert report[15] == 1


def test_gate_report_marks_first_failure(spark):
    orders = with_value(ORDERS, ORDER_SCHEMA, 3, "order_status", None)
    items = with_value(ITEMS, ITEM_SCHEMA, 6, "quantity", -1)
    rows = {r["position"]: r for r in quality_gate(*frames(spark, orders, items)).collect()}
    assert len(rows) == 16
    assert {p: r["violations"] for p, r in rows.items() if r["violations"]} == {10: 1, 12: 1}
    assert [p for p, r in rows.items() if r["first_failure"]] == [10]


def test_input_order_and_partitioning_do_not_change_documents(spark):
    orders, items = frames(spark, ORDERS, ITEMS)
    base = build_documents(orders, items).collect()
    assert build_documents(orders.orderBy(F.rand(7)).repartition(5), items.orderBy(F.rand(3)).repartition(7, "sku")).collect() == base
