"""Build one nested, normalised document per active order.

:func:`build_documents` gates the source with the sixteen ordered rules (one
Spark job that collects a sixteen-row report), then returns a lazy plan:

1. active items are nested per order (one shuffle of the item table, with
   partial aggregation of the arrays before the shuffle);
2. active orders are projected and joined to the nested items on the order key;
3. documents are sorted by ``_id`` when the caller wants ordered output.

Active items of deleted orders fall out at the join.  A failed gate raises
before any plan is returned, so nothing downstream can write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions.money import line_total, money_text
from docshift.mapping import ORDERS, DocumentMapping
from docshift.operators.documents import (
    attach_children,
    children_of_active,
    filter_active,
    nest_children,
    normalized_orders,
    sort_documents,
)
from docshift.operators.quality import gate_or_raise

def nested_items(orders: DataFrame, items: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """``order_id, items, order_total`` for every order with an active row and active items."""
    active_order_keys = filter_active(orders, m.delete_flag).select(m.parent_key).distinct()
    nested = nest_children(filter_active(items, m.delete_flag), m)
    return nested.join(active_order_keys, m.child_parent_key, "left_semi")


def assemble_documents(orders: DataFrame, items: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """Typed documents without the gate: active orders joined to their nested active items."""
    nested = nest_children(filter_active(items, m.delete_flag), m).withColumnRenamed(
        m.child_parent_key, "_id"
    )
    docs = attach_children(normalized_orders(orders, m), nested, "_id")
    made = {m.field_of("children"): "items", m.field_of("total"): "order_total"}
    return docs.select("_id", *[F.col(made.get(name, name)).alias(name) for name in m.document])


def build_documents(
    orders: DataFrame,
    items: DataFrame,
    m: DocumentMapping = ORDERS,
    ordered: bool = True,
) -> DataFrame:
    """Gate the source, then return one typed document per active order.

    Raises :class:`docshift.errors.GateError` with the message of the lowest
    failing rule.  With ``ordered`` the rows come in ascending ``_id``; writers
    pass ``ordered=False`` and skip the global sort.
    """
    gate_or_raise(orders, items, m)
    docs = assemble_documents(orders, items, m)
    return sort_documents(docs) if ordered else docs


def item_line_totals(orders: DataFrame, items: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """Each active item of an active order with its exact line total, and both money values as text."""
    relevant = children_of_active(items, orders, m.child_parent_key, m.delete_flag)
    lt = line_total(m.quantity, m.price)
    return relevant.select(
        m.child_key,
        m.child_parent_key,
        m.child_order,
        m.price,
        lt.alias("line_total"),
        money_text(m.price).alias("unit_price_text"),
        money_text(lt).alias("line_total_text"),
    )
