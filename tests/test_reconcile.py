"""Reconciliation: every category of the report is reached by a change made for it, with exact counts."""

from __future__ import annotations

from copy import deepcopy
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from docshift.mapping import STORED_DOCUMENT_SCHEMA
from docshift.plans.reconcile import reconcile, report_as_json, report_json

SOURCE_ITEM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("line_total", T.StringType()),
    ]
)
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer", STORED_DOCUMENT_SCHEMA["customer"].dataType),
        T.StructField("ordered_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("items", T.ArrayType(SOURCE_ITEM)),
        T.StructField("order_total", T.StringType()),
    ]
)

def expected(key, status, *lines):
    """A made-up expected document; its money follows from (sku, quantity, price) lines."""
    totals = [quantity * Decimal(price) for _, quantity, price in lines]
    items = [(10 * key + n, n, sku, quantity, price, str(totals[n - 1])) for n, (sku, quantity, price) in enumerate(lines, 1)]
    return {
        "order_id": key,
        "customer": (key + 500, f"Buyer {key}", f"buyer{key}@mail.test"),
        "ordered_at": "2027-03-01T08:00:00Z",
        "updated_at": "2027-03-02T09:30:00Z",
        "status": status,
        "items": items,
        "order_total": str(sum(totals)),
    }


SOURCE = [
    expected(31, "PACKED", ("trowel", 3, "8.40"), ("tray", 12, "0.95"), ("twine", 1, "2.10")),
    expected(32, "OPEN", ("hose", 1, "31.00")),
    expected(35, "SENT", ("rake", 2, "17.25"), ("gloves", 4, "3.05")),
]
DELETED_ORDER, DELETED_ITEM = 36, 990


def stored(doc):
    return {
        "_id": doc["order_id"],
        "customer": doc["customer"],
        "orderedAt": doc["ordered_at"],
        "updatedAt": doc["updated_at"],
        "status": doc["status"],
        "items": list(doc["items"]),
        "orderTotal": doc["order_total"],
        "migration": ("postgresql", "snapshot"),
    }


def report_of(spark, source, target):
    src = spark.createDataFrame([tuple(d[n] for n in SOURCE_SCHEMA.names) for d in source], SOURCE_SCHEMA)
    tgt = spark.createDataFrame([tuple(d[n] for n in STORED_DOCUMENT_SCHEMA.names) for d in target], STORED_DOCUMENT_SCHEMA)
    orders = spark.createDataFrame([(DELETED_ORDER,)], "order_id bigint")
    items = spark.createDataFrame([(DELETED_ITEM,)], "order_item_id bigint")
    return reconcile(src, tgt, orders, items)


def both_sides():
    return deepcopy(SOURCE), [stored(d) for d in deepcopy(SOURCE)]


def with_item(doc, position, **changes):
    """Change fields of one embedded item, by the names of the source side."""
    names = SOURCE_ITEM.names
    doc["items"][position] = tuple(changes.get(n, v) for n, v in zip(names, doc["items"][position]))


# category -> (change to the source and target lists, all nonzero counts it must give)
CHANGES = {
    "nothing": (lambda s, t: None, {}),
    "missing_target_key": (lambda s, t: t.pop(1), {"missing_target_key": 1, "active_order_count": 1, "active_item_count": 1}),
    "stale_target": (lambda s, t: s.pop(2), {"stale_target": 1, "active_order_count": 1, "active_item_count": 2}),
    "missing and stale, equal counts": (lambda s, t: t[1].update(_id=40), {"missing_target_key": 1, "stale_target": 1}),
    "deleted_order_present": (
        lambda s, t: t[1].update(_id=DELETED_ORDER),
        {"missing_target_key": 1, "stale_target": 1, "deleted_order_present": 1},
    ),
    "deleted_item_present": (lambda s, t: with_item(t[1], 0, id=DELETED_ITEM), {"deleted_item_present": 1, "item_keys": 1, "item_values": 1}),
    "per_order_item_count": (
        lambda s, t: t[1]["items"].append((329, 2, "gift", 1, "0.00", "0.00")),
        {"per_order_item_count": 1, "active_item_count": 1, "item_keys": 1},
    ),
    "line_ordering": (
        lambda s, t: (with_item(t[2], 0, line_number=2), with_item(t[2], 1, line_number=1)),
        {"line_ordering": 1, "item_keys": 1, "item_values": 2},
    ),
    "item_values, quantity": (lambda s, t: with_item(t[0], 1, quantity=13), {"item_values": 1}),
    "item_values, price": (lambda s, t: with_item(t[0], 1, unit_price="0.96"), {"item_values": 1}),
    "line_total": (lambda s, t: with_item(t[0], 1, line_total="11.41"), {"line_total": 1, "order_total": 1}),
    "order_total": (lambda s, t: t[0].update(orderTotal="38.71"), {"order_total": 2}),
    "order_total, beyond doubles": (lambda s, t: t[1].update(orderTotal="31." + "0" * 25 + "1"), {"order_total": 2}),
    "equal numbers, other spelling": (lambda s, t: (t[0].update(orderTotal="3.87e1"), with_item(t[1], 0, unit_price=" +31 ")), {}),
    "normalization, status": (lambda s, t: t[0].update(status="packed"), {"normalization": 1}),
    "normalization, provenance": (lambda s, t: t[2].update(migration=("postgresql", "other")), {"normalization": 1}),
    "invalid line money": (lambda s, t: with_item(t[2], 1, line_total="n/a"), {"invalid_summary": 2}),
    "invalid total": (lambda s, t: t[2].update(orderTotal="46.70\u2028"), {"invalid_summary": 2}),
    "source_line_total": (lambda s, t: with_item(s[1], 0, line_total="30.00"), {"source_line_total": 1, "line_total": 1}),
    "source_order_total": (lambda s, t: s[1].update(order_total="30.00"), {"source_order_total": 1, "order_total": 1}),
    "duplicate_source_key": (lambda s, t: s.extend([s[0]] * 3), {"duplicate_source_key": 3}),
    "duplicate_target_key": (lambda s, t: t.extend([t[2]] * 2), {"duplicate_target_key": 2}),
}


@pytest.mark.parametrize("name", CHANGES)
def test_change_gives_exact_categories(spark, name):
    change, counts = CHANGES[name]
    source, target = both_sides()
    change(source, target)
    report = report_of(spark, source, target).first()
    assert dict(report["mismatch_categories"]) == counts
    assert report["passed"] == (not counts)
    assert report["mismatch_count"] == sum(counts.values())


def test_null_items_and_null_elements(spark):
    source, target = both_sides()
    target[0]["items"] = None
    target[1]["items"].insert(0, None)
    report = report_of(spark, source, target).first()
    assert report["target_embedded_items"] == 4
    counts = dict(report["mismatch_categories"])
    assert counts["per_order_item_count"] == 2 and counts["invalid_summary"] >= 2


def test_two_empty_sides_pass(spark):
    report = report_of(spark, [], []).first()
    assert report["passed"] and report["mismatch_count"] == 0


def test_report_texts_agree_and_hold_no_record_values(spark):
    source, target = both_sides()
    target[0]["customer"] = (531, "Buyer 31", "BUYER31@mail.test")
    report = report_of(spark, source, target)
    text = report_json(report.first())
    assert report_as_json(report).first()["report"] == text
    assert '"normalization":1' in text
    assert not any(value in text for value in ("Buyer", "mail.test", "trowel", "38.7", "531"))
