"""Mixing sources to target weights in blocks of a fixed number of words.

The words of a source, document after document, are cut into blocks.  The mix is a sequence of
output slots in shards.  For every shard a multinomial draw says how many slots each source
gets; the last shards even out what the draws miss of the sources' targets.  The slots of a
source walk through pseudorandom permutations of its blocks, one permutation per pass, so no
block comes up twice before all have come up once.  Slots and blocks meet in a join by index.

Everything random follows from the seed and the data, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.components import saved


def _by_code_point(source: str | None) -> tuple:
    return source is None, [ord(c) for c in source or ""]


def targets(sizes: dict, weights: tuple[float, ...], most: float) -> dict:
    """Words to take from each source: by weight, repeating over the sources in order.

    No source gets more than ``most`` times its size; the others share the excess by weight.
    """
    order = sorted(sizes, key=_by_code_point)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    out, free, left = {}, list(order), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total > most * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in free}
        out |= {s: most * float(sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        free = [s for s in free if s not in out]
    return out


def placed(docs: DataFrame) -> DataFrame:
    """The documents with ``start``, the number of words of their source before them.

    Two running sums, over groups of documents and within a group, keep a large source off one task.
    """
    rows = docs.withColumn("_at", F.xxhash64("doc_id", "size"))
    n = max(1, isqrt(docs.count()))
    rows = rows.withColumn("_group", F.pmod("_at", F.lit(n)))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("source", "_group").agg(F.sum("size").alias("_size"))
    groups = groups.withColumn("_before", F.coalesce(F.sum("_size").over(before("source").orderBy("_group")), F.lit(0)))
    rows = rows.withColumn("_within", F.coalesce(F.sum("size").over(before("source", "_group").orderBy("_at", "doc_id")), F.lit(0)))
    groups = groups.select(F.col("source").alias("_s"), F.col("_group").alias("_g"), "_before")
    joined = rows.join(groups, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_group") == F.col("_g")))
    return joined.withColumn("start", F.col("_before") + F.col("_within")).drop("_s", "_g", "_at", "_group", "_before", "_within")


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """``index`` under a pseudorandom permutation of ``range(count)`` chosen by ``key``: a Feistel
    network over the next even power of two, walked until it is back in range."""
    half = np.ceil(np.log2(np.maximum(count, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, x = half[todo], mask[todo], out[todo]
        left, right = x >> h, x & m
        for k in range(4):
            f = (right + key[todo].astype(np.uint64) + np.uint64(k * 0x9E3779B9)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((f ^ (f >> np.uint64(32))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= count[todo].astype(np.uint64)]
    return out.astype(np.int64)


def draws(quota: np.ndarray, shard_slots: int, seed: int) -> np.ndarray:
    """Slots of each source (columns) in each shard (rows); columns sum to ``quota``."""
    total = int(quota.sum())
    rows, left = [], quota.astype(np.int64).copy()
    for k in range(ceil(total / shard_slots)):
        size = min(shard_slots, total - k * shard_slots)
        drawn = np.minimum(np.random.default_rng([seed, k]).multinomial(size, quota / total), left)
        while (short := size - drawn.sum()) > 0:  # some source has run out: the others fill its slots
            room = left - drawn
            drawn += np.minimum(np.random.default_rng([seed, k, int(short)]).multinomial(short, room / room.sum()), room)
        rows.append(drawn)
        left -= drawn
    return np.array(rows, np.int64).reshape(len(rows), len(quota))


class Mix(NamedTuple):
    slots: DataFrame  # shard, slot, source_no, block: what every output slot takes
    pieces: DataFrame  # source_no, block, doc_id, start, first, words: what every block holds
    documents: DataFrame  # doc_id, source, size, and source_no and start (null without words)
    sources: DataFrame  # source_no, source, source_size, target


def mix(
    docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, block: int = 128, shard_slots: int = 1 << 20, seed: int = 1
) -> Mix:
    """A mix of documents with ``doc_id`` and ``source``; ``size`` counts a document's words.

    Slots and pieces joined by source and block are the mix; ``first`` and ``words`` say which words
    of the document a piece is.  A null source is one of its own, the last.  Documents without words
    are in no block; a source without words has the target 0.  Sources are counted on the driver.
    """
    spark = docs.sparkSession
    docs = saved(docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("bigint").alias("size")), "document-sizes")
    sizes = {r.source: int(r.n) for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    wanted = targets(sizes, weights, most)
    order = sorted(wanted, key=_by_code_point)
    blocks = np.array([ceil(sizes[s] / block) for s in order], np.int64)
    quota = np.array([round(b * wanted[s] / sizes[s]) if b else 0 for b, s in zip(blocks, order, strict=True)], np.int64)
    sources = spark.createDataFrame(
        [(k, s, sizes[s], float(wanted[s])) for k, s in enumerate(order)], "source_no int, source string, source_size bigint, target double"
    )
    shards = draws(quota, shard_slots, seed)
    before = np.cumsum(shards, 0) - shards

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for slots in batches:
            shard, slot = np.divmod(slots["id"].to_numpy(), shard_slots)
            source, turn = np.zeros(len(slot), np.int64), np.zeros(len(slot), np.int64)
            for k in np.unique(shard):
                own, ends = shard == k, np.cumsum(shards[k])
                # slots of a shard are dealt in a shuffled order, so that sources alternate
                dealt = permuted(slot[own], np.full(own.sum(), ends[-1]), np.full(own.sum(), seed + k))
                source[own] = np.searchsorted(ends, dealt, side="right")
                turn[own] = before[k][source[own]] + dealt - (ends - shards[k])[source[own]]
            passed, index = np.divmod(turn, blocks[source])
            taken = permuted(index, blocks[source], seed * 7919 + passed * 104729 + source)
            yield pd.DataFrame({"shard": shard, "slot": slot, "source_no": source, "block": taken})

    slots = spark.range(int(quota.sum())).mapInPandas(assign, "shard bigint, slot bigint, source_no int, block bigint")
    numbers = F.broadcast(sources.select(F.col("source").alias("_s"), "source_no"))
    known = placed(docs.where("size > 0")).join(numbers, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    known = saved(known.unionByName(docs.where("size = 0"), allowMissingColumns=True), "placed-documents")
    end = F.col("start") + F.col("size")
    pieces = known.where("size > 0").withColumn("block", F.explode(F.sequence(F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}"))))
    first = F.greatest(F.col("start"), F.col("block") * block)
    words = F.least(end, (F.col("block") + 1) * block) - first
    pieces = pieces.select("source_no", "block", "doc_id", "start", (first - F.col("start")).alias("first"), words.alias("words"))
    return Mix(slots, pieces, known, sources)


def words_taken(mixed: Mix) -> DataFrame:
    """(doc_id, size, source_size, target, taken) per document: the words that the mix takes, repeats counted."""
    uses = mixed.slots.groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    used = mixed.pieces.join(uses, ["source_no", "block"]).groupBy("source_no", "start").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    rows = mixed.documents.join(used, ["source_no", "start"], "left").drop("source_no")
    sources = F.broadcast(mixed.sources.withColumnRenamed("source", "_s"))
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("_s")))
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
