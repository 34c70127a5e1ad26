"""Typed reads of a stored document collection.

A document store has no schema of its own, so the reader keeps only the eight
known fields, casts ids without failing (a value that is not an integer
becomes null), and treats a missing item array as empty.  The files may be
Parquet or JSON lines; any other Spark format can be named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.mapping import STORED_DOCUMENT_SCHEMA


def scan_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read stored documents as ``STORED_DOCUMENT_SCHEMA`` (eight fields, items never null)."""
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.schema(STORED_DOCUMENT_SCHEMA)
    raw = reader.load(path)
    present = set(raw.columns)

    def col(name, dtype):
        return F.col(name).try_cast(dtype) if name in present else F.lit(None).cast(dtype)

    items = (
        F.coalesce(F.col("items").try_cast(STORED_DOCUMENT_SCHEMA["items"].dataType), F.array().cast(STORED_DOCUMENT_SCHEMA["items"].dataType))
        if "items" in present
        else F.array().cast(STORED_DOCUMENT_SCHEMA["items"].dataType)
    )
    return raw.select(
        *[
            (items if f.name == "items" else col(f.name, f.dataType)).alias(f.name)
            for f in STORED_DOCUMENT_SCHEMA.fields
        ]
    )

