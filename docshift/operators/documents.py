"""Projections, filters, nesting and joins that shape rows into documents.

Plan shape: children are nested per parent key *before* they meet the
parents, so the child table is shuffled once (with map-side partial
aggregation of the arrays) and the join that follows finds that side already
partitioned by the key.  Arrays are always sorted after collection, so input
order and partitioning never change a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.money import line_total, money_text
from docshift.functions.text import compose_name, normalize_text, utc_text
from docshift.mapping import (
    ORDER_MONEY,
    ORDERS,
    PROVENANCE_MODE,
    PROVENANCE_SOURCE,
    DocumentMapping,
    Fields,
    Value,
)


def filter_active(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Rows whose soft-delete flag is false (a null flag is neither active nor deleted)."""
    return df.where(F.col(flag) == F.lit(False))


def deleted_keys(df: DataFrame, key: str, flag: str = "is_deleted") -> DataFrame:
    """Distinct non-null keys having at least one row flagged deleted."""
    return df.where(F.col(flag) & F.col(key).isNotNull()).select(key).distinct()


def children_of_active(child: DataFrame, parent: DataFrame, key: str, flag: str = "is_deleted") -> DataFrame:
    """Active children whose parent key has an active parent row; each child row kept once."""
    joined = filter_active(child, flag).join(filter_active(parent, flag).select(key), key, "left_semi")
    return joined.select(*child.columns)


def provenance(source: str = PROVENANCE_SOURCE, mode: str = PROVENANCE_MODE) -> Column:
    """Constant provenance object; it holds no run time or id, so reruns are identical."""
    return F.struct(F.lit(source).alias("source"), F.lit(mode).alias("mode"))


def stamp_provenance(df: DataFrame, source: str = PROVENANCE_SOURCE, mode: str = PROVENANCE_MODE) -> DataFrame:
    """Add the constant ``migration`` object to every row."""
    return df.withColumn("migration", provenance(source, mode))


def nest_struct(fields: dict) -> Column:
    """Group flat columns (name -> column or column name) into one object, in the given order."""
    return F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in fields.items()])


def project_document(df: DataFrame, key: str, fields: dict) -> DataFrame:
    """Use ``key`` as ``_id`` and project the named fields (name -> column) in order."""
    return df.select(
        F.col(key).alias("_id"), *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in fields.items()]
    )


def sum_money(children: DataFrame, key: str, amount: Column) -> DataFrame:
    """Exact per-parent total of ``amount`` as ``decimal(38,2)`` (null on overflow)."""
    return children.groupBy(key).agg(F.try_sum(amount.cast(ORDER_MONEY)).alias("total"))


def target_counts(docs: DataFrame, array: str = "items") -> DataFrame:
    """Documents and embedded elements; a null array or an empty collection counts zero."""
    return docs.agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum(F.coalesce(F.array_size(array), F.lit(0)).cast("long")), F.lit(0)).alias("embedded_items"),
    )


def distinct_child_keys(docs: DataFrame, path: str = "items.id", name: str = "item_id") -> DataFrame:
    """Distinct non-null values of an embedded array field across all documents."""
    return docs.select(F.explode(F.col(path)).alias(name)).where(F.col(name).isNotNull()).distinct()


def zip_children(left: Column, right: Column) -> Column:
    """Pair two arrays by position, stopping at the shorter one (a null array counts as empty)."""
    left = F.coalesce(left, F.array())
    right = F.coalesce(right, F.array())
    pairs = F.zip_with(left, right, lambda a, b: F.struct(a.alias("left"), b.alias("right")))
    return F.slice(pairs, 1, F.least(F.size(left), F.size(right)))


def field_column(value: Value | Fields, m: DocumentMapping) -> Column:
    """The column that a field of the mapping's tree stands for."""
    if isinstance(value, dict):
        return F.struct(*[field_column(v, m).alias(name) for name, v in value.items()])
    if value.form == "line_total":
        return line_total(m.quantity, m.price)
    if value.form == "provenance":
        return provenance()
    if value.form == "name":
        return compose_name(*value.columns)
    (column,) = value.columns
    if value.form in ("plain", "money"):
        return F.col(column)
    if value.form == "utc":
        return utc_text(column)
    return normalize_text(column, None if value.form == "text" else value.form)


def nest_children(children: DataFrame, m: DocumentMapping = ORDERS, item: Column | None = None) -> DataFrame:
    """``(parent key, items, order_total)``: children collected per parent key.

    Items are ordered by the child order column, ties by child key, nulls last,
    whatever the input order.  ``order_total`` is the exact sum of the line
    totals as ``decimal(38,2)``, null on overflow.
    """
    item = item if item is not None else field_column(m.child, m)
    entry = F.struct(
        F.col(m.child_order).isNull().alias("k1"),
        F.col(m.child_order).alias("k2"),
        F.col(m.child_key).isNull().alias("k3"),
        F.col(m.child_key).alias("k4"),
        item.alias("item"),
    )
    lt = line_total(m.quantity, m.price)
    return children.groupBy(m.child_parent_key).agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["item"]).alias("items"),
        F.try_sum(lt.cast(ORDER_MONEY)).alias("order_total"),
    )


def normalized_orders(orders: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """Active parents in the document's top-level shape (no children yet)."""
    own = [*m.own_fields, m.field_of("provenance")]
    return filter_active(orders, m.delete_flag).select(
        F.col(m.parent_key).alias("_id"), *[field_column(m.document[name], m).alias(name) for name in own]
    )


def attach_children(parents: DataFrame, nested: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi join of parents to their nested children (``left`` keeps childless parents)."""
    return parents.join(nested, key, how)


def sort_documents(docs: DataFrame, key: str = "_id") -> DataFrame:
    """Global ascending order by key (a range-partitioned sort)."""
    return docs.orderBy(key)


def stored_form(docs: DataFrame) -> DataFrame:
    """Typed documents with money rendered as text, the form the target collection holds."""

    def stored(c: Column, dtype: T.DataType) -> Column:
        if isinstance(dtype, T.DecimalType):
            return money_text(c)
        if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
            return F.transform(c, lambda x: F.struct(*[stored(x[f.name], f.dataType).alias(f.name) for f in dtype.elementType.fields]))
        return c

    return docs.select(*[stored(F.col(f.name), f.dataType).alias(f.name) for f in docs.schema.fields])


def inspect_documents(docs: DataFrame, keys: DataFrame, key: str = "_id") -> DataFrame:
    """Documents whose key is among ``keys``, projected to email and the item line numbers.

    ``keys`` is a one-column DataFrame of wanted keys; a semi join keeps every
    matching row, repeats included, without moving the documents to the driver.
    """
    wanted = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
    return docs.join(wanted, key, "left_semi").select(
        F.col(key),
        F.col("customer.email").alias("email"),
        F.col("items.lineNumber").alias("line_numbers"),
    )


def first_n_by_key(docs: DataFrame, n: int, max_items: int | None = None, key: str = "_id") -> DataFrame:
    """The ``n`` rows with the smallest key, items optionally clipped, with ``has_more``.

    Asking for ``n + 1`` rows tells whether more exist; Spark plans the ordered
    limit as a top-k per partition, so only ``n + 1`` rows per task are kept.
    """
    if n < 0 or (max_items is not None and max_items < 0):
        raise ValueError("n and max_items must be >= 0")
    if max_items is not None:  # before the sort, which then carries short documents
        docs = docs.withColumn("items", F.when(F.col("items").isNotNull(), F.slice("items", 1, max_items)))
    page = docs.orderBy(key).limit(n + 1)
    # both windows span only the page itself (at most n + 1 rows)
    whole_page = Window.partitionBy(F.lit(0))
    has_more = F.count(F.lit(1)).over(whole_page) > F.lit(n)
    numbered = page.withColumn("_has_more", has_more).withColumn(
        "_rank", F.row_number().over(whole_page.orderBy(key))
    )
    return (
        numbered.where(F.col("_rank") <= n)
        .drop("_rank")
        .withColumnRenamed("_has_more", "has_more")
        .orderBy(key)
    )
