"""Sets of 64-bit hashes as bit tables of fixed size, small enough to go to every task.

A table says "no" only for hashes that it was not made from.  Some others share a bit, the more the fuller it is, so
it can spare work but never decides a result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.session import shuffles_freed


def bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """The table of a one-column table of bigint hashes; ``bits`` is a power of two.  Spark sets the bits, word by word."""
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(bits))
    word = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int")))
    with shuffles_freed(hashes.sparkSession):
        found = hashes.groupBy((bit / 64).cast("int").alias("at")).agg(word.alias("word")).toPandas()
    table = np.zeros(bits // 64, np.int64)
    table[found["at"].to_numpy(np.int64)] = found["word"].to_numpy(np.int64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the table."""
    bit = hashes & (len(table) * 64 - 1)
    return (table[bit >> 6] >> (bit & 63)) & 1 == 1


def may_be_in(table: np.ndarray, hashes: Column) -> Column:
    """:func:`may_hold` as a column expression."""

    def look(found: pd.Series) -> pd.Series:
        return pd.Series(may_hold(table, found.to_numpy(np.int64)))

    return F.pandas_udf(look, "boolean")(hashes)
