"""Paging through a whole collection in key order.

The collection is stored sorted by key, so each page is a key filter that skips all files and row groups before it.
No page number is ever turned into an offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.session import write_table


def store_sorted(docs: DataFrame, path: str, key: str = "_id") -> DataFrame:
    """The documents written in files of ascending, separate key ranges."""
    return write_table(docs.repartitionByRange(key).sortWithinPartitions(key), path)


def next_page(docs: DataFrame, after: int | None, page_size: int, key: str = "_id") -> DataFrame:
    """All documents of the ``page_size`` smallest distinct keys above ``after`` (which need not exist); null starts at the front."""
    rest = docs if after is None else docs.where(F.col(key) > after)
    keys = rest.select(key).distinct().orderBy(key).limit(page_size)
    bounds = keys.agg(F.min(key).alias("first"), F.max(key).alias("last")).first()
    return docs.where(F.col(key).between(bounds["first"], bounds["last"])) if bounds["first"] is not None else docs.limit(0)


def page_table(docs: DataFrame, page_size: int, path: str, key: str = "_id", array: str = "items") -> DataFrame:
    """``page, first_id, last_id, document_count, item_count, has_more`` for every page of ``page_size`` distinct keys.

    Keys are sorted into ranges, written at ``path``.  Each range numbers its own keys, and the sizes of the
    ranges before it, one number each, are added.
    """
    items = F.sum(F.coalesce(F.array_size(array), F.lit(0)).cast("long"))
    keys = docs.groupBy(key).agg(F.count(F.lit(1)).alias("documents"), items.alias("items"))
    keys = write_table(keys.repartitionByRange(key).withColumn("range", F.spark_partition_id()), path)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keys.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(key)) - 1
    pages = keys.join(sizes, "range").withColumn("page", F.floor(place / page_size) + 1)
    last = -(-keys.count() // page_size)
    return pages.groupBy("page").agg(
        F.min(key).alias("first_id"),
        F.max(key).alias("last_id"),
        F.sum("documents").alias("document_count"),
        F.sum("items").alias("item_count"),
        (F.first("page") < last).alias("has_more"),
    )
