"""Session-level helpers: shared work folder, table reads and materialisation.

Jobs that must write a new table state (an upserted target, a repaired target,
an applied change log) write it under the shared folder the cluster names in
``spark.checkpoint.dir``.  That folder is on storage every executor can reach,
so a written table survives the loss of any executor and cuts lineage for the
steps that follow.
"""

from __future__ import annotations

import logging
import tempfile
import time
import uuid
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("docshift")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_value:
        try:
            conf_value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            conf_value = None
    if not conf_value:
        conf_value = spark.sparkContext.getCheckpointDir()
    if not conf_value and spark.sparkContext.master.startswith("local"):
        # a single-machine session: its own disk is the shared storage
        conf_value = tempfile.mkdtemp(prefix="docshift-")
        spark.sparkContext.setCheckpointDir(conf_value)
    if not conf_value:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write tables"
        )
    return conf_value.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared work folder."""
    return f"{work_dir(spark)}/docshift/{name}-{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Where a folder of tables holds one of them."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


class KeyedLocation(NamedTuple):
    """A folder for a table in buckets of a key; tables with as many buckets meet by that key without a shuffle."""

    path: str
    key: str
    buckets: int


# Rows of a bucket: few enough for one task to sort in memory, documents with their items included.
BUCKET_ROWS = 50_000


def bucket_count(df: DataFrame) -> int:
    """Buckets for a table of this size, and at least one per core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // BUCKET_ROWS))


def write_table(df: DataFrame, path: str | KeyedLocation, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    The default mode refuses to write over an existing folder, so a job can never
    overwrite the table it is reading.
    """
    spark = df.sparkSession
    if isinstance(path, KeyedLocation):
        # Spark keeps buckets in the catalog only, so the table passes through it under a name of its own
        name = f"keyed_{uuid.uuid4().hex}"
        writer = df.repartition(path.buckets, path.key).write.mode(mode).format("parquet").option("path", path.path)
        writer.bucketBy(path.buckets, path.key).sortBy(path.key).saveAsTable(name)
        return spark.table(name)
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Spark removes the shuffle files of each query in here as it ends, not when the driver next collects garbage."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


@contextmanager
def phase(name: str, metrics: dict | None = None):
    """Log the duration of a job phase; counts are added by the caller, never values."""
    start = time.monotonic()
    status = "failed"
    try:
        yield
        status = "succeeded"
    finally:
        seconds = round(time.monotonic() - start, 3)
        if metrics is not None:
            metrics[f"{name}_seconds"] = seconds
        log.info("phase=%s status=%s seconds=%.3f", name, status, seconds)
