"""Keyed mutations that return the new state of a table.

Files cannot be updated in place, so every mutation is a plan over the old
state: an anti join removes the rows being replaced and a union adds the new
ones.  Callers write the result to a *new* location and switch readers over;
the table being read is never overwritten.  Guards (expected counts) are
checked with one aggregate before the new state is returned, so a failed guard
changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.errors import BatchRejected, GuardError


def upsert_documents(target: DataFrame, docs: DataFrame, key: str = "_id", keys: DataFrame | None = None) -> DataFrame:
    """Insert new documents and replace every existing row of a key by its new document.

    Rows of keys not in ``docs`` stay unchanged, repeats included; nothing is
    deleted and nothing is merged field by field.  Applying the same documents to
    the result again gives the same rows.  ``keys``, where the caller has the keys of
    ``docs`` at hand, saves building the documents a second time to list them.
    """
    replaced = (docs if keys is None else keys).select(key).distinct()
    kept = target.join(replaced, key, "left_anti").select(*target.columns)
    return kept.unionByName(docs.select(*target.columns))


def assert_unique_keys(batch: DataFrame, key: str) -> None:
    """Raise :class:`GuardError` when a key occurs on more than one batch row."""
    repeated = batch.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise GuardError(f"batch holds a repeated {key}")


def upsert_rows(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Idempotent row load: a present key has every non-key column overwritten, a new key is added."""
    assert_unique_keys(batch, key)
    return upsert_documents(table, batch.select(*table.columns), key)


def constraint_violations(batch: DataFrame, existing: DataFrame, parents: DataFrame) -> DataFrame:
    """``constraint, violations`` for a batch of new item rows against the item and order tables.

    Constraints bind deleted rows too.  Each count is a join or an aggregate on
    keys, so the batch and the tables stay distributed.
    """
    key = "order_item_id"
    n_existing_keys = existing.select(key).distinct().withColumn("_existing", F.lit(1))
    key_counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_batch_n"))
    pk = (
        batch.join(key_counts, key, "left")
        .join(n_existing_keys, key, "left")
        .agg(
            F.count_if(
                F.col(key).isNull() | F.col("_existing").isNotNull() | (F.col("_batch_n") > 1)
            ).alias("v")
        )
    )
    bkey = ["order_id", "line_number"]
    existing_lines = existing.select(*bkey).where(F.col("order_id").isNotNull() & F.col("line_number").isNotNull())
    existing_lines = existing_lines.distinct().withColumn("_existing", F.lit(1))
    line_counts = batch.groupBy(*bkey).agg(F.count(F.lit(1)).alias("_batch_n"))
    unique_line = (
        batch.join(line_counts, bkey, "left")
        .join(existing_lines, bkey, "left")
        .agg(
            F.count_if(
                F.col("order_id").isNotNull()
                & F.col("line_number").isNotNull()
                & (F.col("_existing").isNotNull() | (F.col("_batch_n") > 1))
            ).alias("v")
        )
    )
    parent_keys = parents.select("order_id").distinct()
    fk = batch.join(parent_keys, "order_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    row_checks = batch.agg(
        F.count_if(F.col("quantity").isNull() | (F.col("quantity") <= 0)).alias("quantity"),
        F.count_if(F.col("unit_price").isNull() | (F.col("unit_price") < 0)).alias("price"),
        F.count_if(F.col("sku").isNull() | F.col("line_number").isNull() | F.col("updated_at").isNull()).alias(
            "not_null"
        ),
    )
    parts = [
        pk.select(F.lit("primary key").alias("constraint"), F.col("v").cast("long").alias("violations")),
        unique_line.select(F.lit("unique line").alias("constraint"), F.col("v").cast("long").alias("violations")),
        fk.select(F.lit("foreign key").alias("constraint"), F.col("v").cast("long").alias("violations")),
        row_checks.select(F.lit("quantity").alias("constraint"), F.col("quantity").cast("long").alias("violations")),
        row_checks.select(F.lit("price").alias("constraint"), F.col("price").cast("long").alias("violations")),
        row_checks.select(F.lit("not null").alias("constraint"), F.col("not_null").cast("long").alias("violations")),
    ]
    return reduce(DataFrame.unionByName, parts)


def append_constrained(existing: DataFrame, batch: DataFrame, parents: DataFrame, defaults: dict) -> tuple[DataFrame, DataFrame]:
    """Fill defaults, check constraints, and append the whole batch only if every count is zero.

    Returns ``(report, new_state)``; raises :class:`BatchRejected` when any
    constraint is broken, in which case nothing is appended.
    """
    filled = batch.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
    report = constraint_violations(filled, existing, parents)
    broken = [r["constraint"] for r in report.collect() if r["violations"] > 0]
    if broken:
        raise BatchRejected("batch breaks constraints: " + ", ".join(sorted(broken)))
    return report, existing.unionByName(filled.select(*existing.columns))


def update_by_key(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    columns: list[str],
    only_active: str | None = None,
    expect: int | None = None,
) -> DataFrame:
    """Set ``columns`` on rows whose key is in ``changes`` (one row per key).

    With ``only_active`` (a delete-flag column) only rows whose flag is false
    change.  With ``expect``, the number of rows that now hold the new values
    must equal it, else :class:`GuardError` is raised and nothing changes.
    A key with several changes is refused in the same way.
    """
    assert_unique_keys(changes.where(F.col(key).isNotNull()), key)
    new = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = table.join(new, key, "left")
    eligible = F.coalesce(F.col("_hit"), F.lit(False))
    if only_active:
        eligible = eligible & F.coalesce(F.col(only_active) == F.lit(False), F.lit(False))
    result = joined.select(
        *[
            F.when(eligible, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in table.columns
        ],
        F.coalesce(F.col("_hit"), F.lit(False)).alias("_hit"),
        *[F.col(f"_new_{c}") for c in columns],
    )
    if expect is not None:
        holds = F.col("_hit") & reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in columns])
        changed = result.where(holds).count()
        if changed != expect:
            raise GuardError(f"expected {expect} changed rows, found {changed}")
    return result.select(*table.columns)


def set_deleted(table: DataFrame, changes: DataFrame, key: str, flag: str = "is_deleted", at: str = "updated_at") -> DataFrame:
    """Soft-delete or restore keyed rows, also setting their update time; nothing cascades."""
    return update_by_key(table, changes, key, [flag, at])


def delete_by_keys(target: DataFrame, keys: DataFrame, expect: int, key: str = "_id") -> DataFrame:
    """Remove the rows whose key is in ``keys``; fail unless exactly ``expect`` rows match."""
    wanted = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
    matched = target.join(wanted, key, "left_semi").count()
    if matched != expect:
        raise GuardError(f"expected {expect} matching documents, found {matched}")
    return target.join(wanted, key, "left_anti").select(*target.columns)
