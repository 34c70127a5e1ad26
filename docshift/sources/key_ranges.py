"""Extraction of a stored table in key ranges of about as many rows, however unevenly the keys are spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.session import write_table


def range_ends(table: DataFrame, key: str, parts: int, path: str) -> list:
    """The greatest key of each of up to ``parts`` ranges; a range holds at most its share of the rows plus those of one key.

    Keys are counted and sorted into pieces, written at ``path``.  Each piece adds up its own rows, and the sizes of the
    pieces before it, one number each, are added; only the ends leave Spark.
    """
    keys = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    keys = write_table(keys.repartitionByRange(key).withColumn("piece", F.spark_partition_id()), path)
    earlier = lambda window: F.coalesce(F.sum("rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = keys.groupBy("piece").agg(F.sum("rows").alias("rows"))
    total = pieces.agg(F.sum("rows")).first()[0]
    sizes = pieces.select("piece", earlier(Window.orderBy("piece")).alias("before"))
    placed = keys.join(sizes, "piece").withColumn("at", F.col("before") + earlier(Window.partitionBy("piece").orderBy(key)))
    ends = placed.groupBy(F.expr(f"((at + 1) * {parts} - 1) div {total or 1}").alias("part")).agg(F.max(key).alias("end"))
    return sorted(row["end"] for row in ends.collect())


def extract_ranges(table: DataFrame, key: str, parts: int, path: str) -> DataFrame:
    """Write every row of ``table`` below ``path``, each range by one task into a folder of its own, and read them back.

    ``range_no`` counts from 1 in key order.  All rows of a key are in one range; rows without a key come with the first.
    """
    ends = range_ends(table, key, parts, f"{path}-keys")
    below = F.filter(F.array(*[F.lit(end) for end in ends[:-1]]), lambda end: end < F.col(key)) if len(ends) > 1 else F.array()
    numbered = table.withColumn("range_no", F.size(below) + 1)
    numbered.repartitionById(parts, F.col("range_no") - 1).write.partitionBy("range_no").parquet(path)
    return table.sparkSession.read.schema(numbered.schema).parquet(path)
