"""A lossless JSON-lines export of the target collection, and its way back.

Every document is one line of canonical JSON with its nulls written out, so a null object stays apart from an
object of nulls, and money stays the text that it is.  Documents and embedded items are counted while they are written
and while they are read, at no extra pass; a difference stops the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.errors import GuardError
from docshift.operators.fingerprint import document_text
from docshift.session import write_table


def _counted(docs: DataFrame, name: str, children: str) -> tuple[DataFrame, Observation]:
    seen = Observation(name)
    items = F.coalesce(F.sum(F.coalesce(F.array_size(children), F.lit(0))), F.lit(0))
    return docs.observe(seen, F.count(F.lit(1)).alias("documents"), items.alias("items")), seen


def export_documents(docs: DataFrame, path: str, children: str = "items") -> dict[str, int]:
    """Write one JSON object per line; returns how many documents and embedded items were written."""
    counted, seen = _counted(docs, "exported", children)
    counted.select(document_text(counted).alias("value")).write.text(path)
    return seen.get


def read_documents(spark: SparkSession, path: str, schema: T.StructType, children: str = "items") -> DataFrame:
    """The documents of an export; a null array of children comes back empty."""
    lines = spark.read.option("lineSep", "\n").text(path)
    docs = lines.select(F.from_json("value", schema, {"mode": "FAILFAST"}).alias("doc")).select("doc.*")
    return docs.withColumn(children, F.coalesce(children, F.array().cast(schema[children].dataType)))


def export_and_reload(docs: DataFrame, export_path: str, out_path: str, children: str = "items") -> DataFrame:
    """Export the documents, load them back as a table at ``out_path``, and fail unless all came back."""
    exported = export_documents(docs, export_path, children)
    read, seen = _counted(read_documents(docs.sparkSession, export_path, docs.schema, children), "loaded", children)
    loaded = write_table(read, out_path)
    if seen.get != exported:
        raise GuardError(f"exported {exported}, but read back {seen.get}")
    return loaded
