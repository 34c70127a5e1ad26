"""Streaming jobs over the whole change logs: same state as the batch apply, same quarantine as plain Python."""

from __future__ import annotations

import pytest

from docshift import jobs

from .conftest import multiset


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_streamed_apply_equals_batch_apply(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert multiset(jobs.stream_apply_order_changes(spark, base).collect()) == multiset(
        jobs.apply_order_changes(spark, base).collect()
    )
    assert multiset(jobs.stream_apply_item_changes(spark, base).collect()) == multiset(
        jobs.apply_item_changes(spark, base).collect()
    )


def first_rule(change):
    if change.op == "delete":
        return None
    if change.source_table == "orders":
        o = change.order_row
        if o is None or o.is_deleted is None:
            return "null order deletion flag"
        if o.order_id is None:
            return "null order key"
        required = (o.customer_id, o.customer_first_name, o.customer_last_name, o.customer_email, o.order_status, o.ordered_at, o.updated_at)
        if not o.is_deleted and any(v is None for v in required):
            return "null required order value"
        return None
    i = change.item_row
    if i is None or i.is_deleted is None:
        return "null item deletion flag"
    if i.order_item_id is None:
        return "null item key"
    if i.is_deleted:
        return None
    if i.order_id is None or i.line_number is None:
        return "null item business key"
    if i.quantity is None or i.quantity <= 0:
        return "invalid quantity: null or nonpositive quantity"
    if i.unit_price is None or i.unit_price < 0:
        return "invalid price: null or negative price"
    if i.sku is None or i.updated_at is None:
        return "null required item value"
    return None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_equals_plain_python_rules(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = {r.change_id: (r.source_table, r.row_key, r.rule) for r in jobs.stream_validate_changes(spark, base).collect()}
    want = {}
    for c in jobs._changes(spark, base).collect():
        rule = first_rule(c)
        if rule is not None:
            want[c.change_id] = (c.source_table, c.row_key, rule)
    assert got == want and want
