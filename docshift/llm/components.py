"""Connected components of a link table, as Spark joins and minimum aggregates.

Alternates two star contractions: every node links its larger neighbours to its
smallest one, then its smaller neighbours likewise, until only stars are left.  No
neighbour list is ever gathered, so a node with a third of all links is as cheap as
many small ones.  Every pass is written to the shared work folder, which cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.session import new_location, shuffles_freed, write_table


def saved(df: DataFrame, name: str) -> DataFrame:
    """The table written under the shared work folder and read back; what was shuffled for it is freed at once."""
    with shuffles_freed(df.sparkSession):
        return write_table(df, new_location(df.sparkSession, name))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each linked node but the smallest of its component.

    ``links`` has two bigint columns; null ends and self-links are ignored, repeated
    links count once.  ``component`` is the smallest node that links reach.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    edges = saved(edges.distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(lowest, "u").select(F.col("w").alias("u"), F.col("m").alias("v"))
        # each node keeps the smallest link it has, so no component falls apart
        large = large.union(lowest.where("m < u").select("u", F.col("m").alias("v"))).where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
        edges = saved(small.where("u != v").distinct(), "links")
        previous, state = state, _state(edges)
        if state == previous:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
