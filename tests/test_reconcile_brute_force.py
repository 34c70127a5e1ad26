"""Per-key reconciliation counts against a plain-Python reading of the same kept copies.

Which copy of a repeated key is compared is a free choice, so the kept copies
are taken from the aligned rows; every count is then recomputed in Python with
exact decimals and compared key by key.
"""

from __future__ import annotations

import decimal
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docshift import jobs
from docshift.operators.documents import deleted_keys
from docshift.plans import reconcile as rec

_MONEY = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
CTX = decimal.Context(prec=200)


def money(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    return CTX.create_decimal(t) if _MONEY.fullmatch(t) else None


def field(x, name):
    return None if x is None else x[name]


def checks(row):
    out = dict.fromkeys(
        [
            "per_order_item_count", "item_keys", "item_keys_invalid", "line_ordering", "item_values", "line_total",
            "item_values_invalid", "normalization", "order_total", "order_total_invalid", "source_line_total",
            "source_order_total", "source_arithmetic_invalid", "target_null_items",
        ],
        0,
    )
    src, tgt = row["src"], row["tgt"]
    if tgt is not None:
        out["target_null_items"] = sum(1 for x in (tgt["items"] or []) if x is None or x["id"] is None)
    if src is None or tgt is None:
        return out
    si, ti = list(src["items"] or []), list(tgt["items"] or [])
    s_ok, t_ok = [x for x in si if x is not None], [x for x in ti if x is not None]
    out["per_order_item_count"] = int(len(si) != len(ti))
    out["item_keys"] = int(
        [x["id"] for x in s_ok] != [x["id"] for x in t_ok]
        or [x["line_number"] for x in s_ok] != [x["lineNumber"] for x in t_ok]
    )
    out["item_keys_invalid"] = (len(si) - len(s_ok)) + (len(ti) - len(t_ok))
    lines = [x["lineNumber"] for x in t_ok]
    out["line_ordering"] = int(any(v is None for v in lines) or lines != sorted(lines))
    for s, t in zip(si, ti):
        pairs = [("id", "id"), ("line_number", "lineNumber"), ("sku", "sku"), ("quantity", "quantity")]
        out["item_values"] += int(any(field(s, a) != field(t, b) for a, b in pairs))
        for a, b, key in (("unit_price", "unitPrice", "item_values"), ("line_total", "lineTotal", "line_total")):
            x, y = money(field(s, a)), money(field(t, b))
            if x is None or y is None:
                out["item_values_invalid"] += 1
            elif x != y:
                out[key] += 1
    expected_customer = tuple(src["customer"]) if src["customer"] is not None else None
    got_customer = tuple(tgt["customer"]) if tgt["customer"] is not None else None
    migration = tuple(tgt["migration"]) if tgt["migration"] is not None else None
    out["normalization"] = int(
        expected_customer != got_customer
        or src["ordered_at"] != tgt["orderedAt"]
        or src["updated_at"] != tgt["updatedAt"]
        or src["status"] != tgt["status"]
        or migration != ("postgresql", "snapshot")
    )
    total, src_total = money(tgt["orderTotal"]), money(src["order_total"])
    line_values = [money(x["lineTotal"]) for x in t_ok]
    if any(v is None for v in line_values) or total is None:
        out["order_total_invalid"] += 1
    elif CTX.create_decimal(sum(line_values, Decimal(0))) != total:
        out["order_total"] += 1
    if src_total is None or total is None:
        out["order_total_invalid"] += 1
    elif src_total != total:
        out["order_total"] += 1
    parts = [(x["quantity"], money(x["unit_price"]), money(x["line_total"])) for x in s_ok]
    if any(q is None or p is None or v is None for q, p, v in parts) or src_total is None:
        out["source_arithmetic_invalid"] = 1
    else:
        out["source_line_total"] = sum(1 for q, p, v in parts if CTX.multiply(Decimal(q), p) != v)
        out["source_order_total"] = int(sum((CTX.multiply(Decimal(q), p) for q, p, _ in parts), Decimal(0)) != src_total)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_per_key_counts_match_plain_python(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    orders, items, target = jobs._orders(spark, base), jobs._items(spark, base), jobs._target(spark, base)
    aligned = rec.align(rec.expected_documents(orders, items), target, deleted_keys=deleted_keys(orders, "order_id"))
    kept = {r["key"]: r for r in aligned.collect()}
    got = {r["key"]: r.asDict() for r in rec.per_key_checks(aligned).collect()}
    assert set(got) == set(kept)
    wrong = []
    for key, row in kept.items():
        want = checks(row)
        have = {k: got[key][k] for k in want}
        if have != want:
            wrong.append((key, {k: (have[k], want[k]) for k in want if have[k] != want[k]}))
    assert not wrong, wrong[:5]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_item_pairs_match_plain_python(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    orders, items, target = jobs._orders(spark, base), jobs._items(spark, base), jobs._target(spark, base)
    aligned = rec.align(rec.expected_documents(orders, items), target).where("state = 'matched'")
    want = []
    for r in aligned.collect():
        si, ti = r["src"]["items"] or [], r["tgt"]["items"] or []
        for p, (s, t) in enumerate(zip(si, ti), start=1):
            want.append(
                (r["key"], p, field(s, "id"), field(t, "id"), field(s, "line_number"), field(t, "lineNumber"),
                 field(s, "sku"), field(t, "sku"))
            )
    pairs = rec.item_pairs(aligned)
    got = aligned.select("key", F.posexplode(pairs)).collect()
    got = [
        (r["key"], r["pos"] + 1, field(r["col"]["s"], "id"), field(r["col"]["t"], "id"),
         field(r["col"]["s"], "line_number"), field(r["col"]["t"], "lineNumber"),
         field(r["col"]["s"], "sku"), field(r["col"]["t"], "sku"))
        for r in got
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_money_text_classes_match_plain_python(spark, data_dir, folder):
    rows = jobs.money_text_check(spark, f"{data_dir}/{folder}").collect()
    docs = jobs._target(spark, f"{data_dir}/{folder}").collect()
    texts = set()
    for d in docs:
        texts.add(d["orderTotal"])
        for x in d["items"] or []:
            if x is not None:
                texts.update([x["unitPrice"], x["lineTotal"]])
    texts.discard(None)
    assert sorted(r["money_text"] for r in rows) == sorted(texts)
    for r in rows:
        value = money(r["money_text"])
        if value is None:
            assert r["class"] == "invalid" and r["value"] is None
        elif value == value.quantize(Decimal("0.01"), context=CTX):
            assert r["class"] == "on_scale"
            assert r["value"] == (value if abs(value) < Decimal("1e36") else None)
        else:
            assert r["class"] == "off_scale" and r["value"] is None
