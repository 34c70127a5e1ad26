"""Source tables in a catalog database, by name.

A table can be taken into the catalog as it is, or stored there in buckets of a key.  Tables that share the
number of buckets and the key are co-located: joins and groupings by that key run without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift.session import new_location


def _quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def create_database(spark: SparkSession, database: str) -> None:
    """Create the database, below the shared work folder, unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)} LOCATION '{new_location(spark, database)}'")


def register_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Name the Parquet files at ``path`` in the catalog; an earlier entry of that name is replaced, its files stay."""
    create_database(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(database, table)}")
    spark.catalog.createTable(_quoted(database, table), path=path, source="parquet")


def store_by_key(df: DataFrame, database: str, table: str, key: str, buckets: int) -> DataFrame:
    """Store the rows as a catalog table in ``buckets`` buckets of ``key``, sorted within each, and read it back."""
    spark = df.sparkSession
    create_database(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(database, table)}")
    # one task per bucket, so that each is a single sorted file
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
    writer.option("path", new_location(spark, f"{database}-{table}")).saveAsTable(_quoted(database, table))
    return scan_catalog_table(spark, database, table)


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Full snapshot of a named catalog table."""
    return spark.table(_quoted(database, table))
