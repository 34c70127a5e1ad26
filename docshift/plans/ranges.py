"""A target stored by key range, so that a run rewrites only the ranges that it changes.

A manifest names, for every range of keys, the folder that holds its documents and a digest of their
content.  A run builds the new documents, takes the digest of each range, and writes those that differ to
a folder of its own.  The new manifest points to it for them, and to the old folders for the rest, whose files are
never touched.  Two states are compared by their manifests alone; only ranges with other digests need a look inside.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.mapping import ORDERS, DocumentMapping
from docshift.operators.fingerprint import content_digest, document_text
from docshift.operators.mutations import upsert_documents
from docshift.operators.quality import gate_or_raise
from docshift.plans.snapshot import active_keys, built_target_documents
from docshift.session import write_table

RANGE_SIZE = 4096


class RangedTarget(NamedTuple):
    """A collection in ranges of ``size`` keys; ``manifest`` has ``range_start, folder, documents, digest``."""

    manifest: DataFrame
    size: int
    schema: T.StructType

    def documents(self) -> DataFrame:
        """All documents, from the folders that the manifest points to."""
        spark = self.manifest.sparkSession
        every = spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("range_start", T.LongType())])
        for row in self.manifest.select("folder").distinct().collect():  # one per run that is still in use
            own = self.manifest.where(F.col("folder") == row.folder).select("range_start")
            every = every.unionByName(spark.read.schema(stored).parquet(row.folder).join(own, "range_start", "left_semi").drop("range_start"))
        return every


def range_start(key: str, size: int):
    """The greatest multiple of ``size`` that isn't above the key."""
    return (F.col(key) - F.pmod(F.col(key), F.lit(size))).alias("range_start")


def range_digests(docs: DataFrame, size: int) -> DataFrame:
    """``range_start, documents, digest`` of every range that holds documents; row order never matters."""
    sums, digest = content_digest(F.col("text"))
    rows = docs.select(range_start("_id", size), document_text(docs).alias("text"))
    return rows.groupBy("range_start").agg(F.count(F.lit(1)).alias("documents"), *sums).select("range_start", "documents", digest.alias("digest"))


def changed_ranges(before: DataFrame, after: DataFrame) -> DataFrame:
    """``range_start`` of the ranges whose content differs between two tables of digests."""
    old, new = (d.select("range_start", F.col("digest").alias(name)) for d, name in ((before, "old"), (after, "new")))
    return old.join(new, "range_start", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select("range_start")


def publish(docs: DataFrame, before: RangedTarget | None, out_path: str, size: int = RANGE_SIZE) -> tuple[RangedTarget, DataFrame]:
    """Write the changed ranges of ``docs`` below ``out_path``; returns the new target and
    ``range_start, documents, rewritten`` of each of its ranges."""
    spark: SparkSession = docs.sparkSession
    digests = write_table(range_digests(docs, size), f"{out_path}/digests")
    old = digests.limit(0).withColumn("folder", F.lit("")) if before is None else before.manifest
    changed = write_table(changed_ranges(old, digests), f"{out_path}/changed")
    folder = f"{out_path}/documents"
    rows = docs.withColumn("range_start", range_start("_id", size)).join(changed, "range_start", "left_semi")
    # a range is one folder, and within it sorted files: a reader of some keys opens few of them
    rows.repartition("range_start").sortWithinPartitions("range_start", "_id").write.partitionBy("range_start").parquet(folder)
    marked = digests.join(changed.withColumn("rewritten", F.lit(True)), "range_start", "left")
    marked = marked.join(old.select("range_start", F.col("folder").alias("kept")), "range_start", "left")
    manifest = marked.select(
        "range_start", F.when(F.col("rewritten"), F.lit(folder)).otherwise(F.col("kept")).alias("folder"), "documents", "digest", F.coalesce("rewritten", F.lit(False)).alias("rewritten")
    )
    manifest = write_table(manifest, f"{out_path}/manifest")
    return RangedTarget(manifest.drop("rewritten"), size, docs.schema), spark.read.parquet(f"{out_path}/manifest").select("range_start", "documents", "rewritten")


def migrate_ranges(orders: DataFrame, items: DataFrame, before: RangedTarget, out_path: str, m: DocumentMapping = ORDERS) -> tuple[RangedTarget, DataFrame]:
    """A snapshot run on a target stored by ranges: gate, build, upsert, and rewrite what changed."""
    gate_or_raise(orders, items, m)
    built, stored = active_keys(orders, m), before.documents()
    # found by their keys alone, and written: as a table of known size, a short list is sent to the documents, which then stay where they are
    staying = write_table(stored.select("_id").join(built, "_id", "left_anti").distinct(), f"{out_path}/staying")
    docs = upsert_documents(stored.join(staying, "_id", "left_semi"), built_target_documents(orders, items, m), keys=built)
    return publish(docs, before, out_path, before.size)
