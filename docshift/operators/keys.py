"""Key-level operators: one copy per key, key alignment and set operations on keys.

All set operations are joins on distinct keys (anti joins for *except*, semi
joins for *intersect*), so they shuffle keys only, never whole documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_one_per_key(df: DataFrame, key: str) -> DataFrame:
    """``key, doc, copies``: one row per distinct key with one of its rows and its row count.

    The kept row is the one with the smallest content hash, so the choice does
    not depend on input order or partitioning.  ``min_by`` and ``count`` are
    partially aggregated before the shuffle, so a key held by a third of all rows
    is reduced map-side and never gathered in one task.
    """
    fields = [c for c in df.columns]
    doc = F.struct(*[F.col(c) for c in fields])
    return df.groupBy(key).agg(
        F.min_by(doc, F.xxhash64(*[F.col(c) for c in fields])).alias("doc"),
        F.count(F.lit(1)).alias("copies"),
    )


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """The fields of one row per key plus ``extra_copies`` = rows with that key minus one."""
    kept = keep_one_per_key(df, key)
    return kept.select("doc.*", (F.col("copies") - 1).alias("extra_copies"))


def missing_keys(source_keys: DataFrame, target_keys: DataFrame, source_key: str, target_key: str) -> DataFrame:
    """Distinct source keys absent from the target (source except target)."""
    t = target_keys.select(F.col(target_key).alias(source_key))
    return source_keys.select(source_key).distinct().join(t, source_key, "left_anti")


def stale_keys(target_keys: DataFrame, source_keys: DataFrame, target_key: str, source_key: str) -> DataFrame:
    """Distinct target keys absent from the source (target except source)."""
    s = source_keys.select(F.col(source_key).alias(target_key))
    return target_keys.select(target_key).distinct().join(s, target_key, "left_anti")


def present_keys(target_keys: DataFrame, keys: DataFrame, target_key: str) -> DataFrame:
    """Distinct target keys that are among ``keys`` (target intersect keys)."""
    k = keys.select(F.col(keys.columns[0]).alias(target_key))
    return target_keys.select(target_key).join(k, target_key, "left_semi").distinct()
