"""Near-duplicate vectors through an inverted multi-index.

Each half of the vectors has a codebook of its own, and the product of both is a grid of
cells.  A vector lies in one cell and looks into others, nearest first (the multi-sequence
order), as many as reach the target recall on pairs of a sample.  In a cell, its vectors and its
visitors are compared exactly, in blocks of bounded size.  Only counts and the links that
hold a block's classes together leave a block, never all pairs.

Equal vectors are one vector with a count, and vectors of each length have a grid of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.components import components, saved

#: Vectors, at most, that codebooks and the number of cells to visit are fitted on: so many, or so many per codeword.
SAMPLE, PER_WORD = 20_000, 32
CELL = 512  # vectors per cell aimed at
BLOCK = 1024  # vectors and visitors, at most, that one comparison takes on either side, on average
RECALL = 0.99


#: Cells are numbered within one vector length, which takes the bits above.
_LENGTH_BITS = 40


def codewords(total: int) -> int:
    """How many codewords each half needs for cells of about ``CELL`` vectors."""
    return isqrt(total // CELL) + 1


class Grid(NamedTuple):
    books: tuple[np.ndarray, np.ndarray]
    visits: int

    def far(self, x: np.ndarray) -> list[np.ndarray]:
        """Squared distances of both halves to their codewords."""
        half = self.books[0].shape[1]
        return [((b**2).sum(1) - 2 * v @ b.T) for v, b in zip((x[:, :half], x[:, half:]), self.books, strict=True)]

    def nearest(self, x: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each vector, nearest first."""
        k = len(self.books[0])
        out = np.empty((len(x), count), np.int64)
        for row, (a, b) in enumerate(zip(*self.far(x), strict=True)):
            i, j = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
            a, b = a[i], b[j]
            front, seen = [(a[0] + b[0], 0, 0)], {(0, 0)}
            for n in range(count):
                _, u, v = heapq.heappop(front)
                out[row, n] = i[u] * k + j[v]
                for at in ((u + 1, v), (u, v + 1)):
                    if max(at) < k and at not in seen:
                        seen.add(at)
                        heapq.heappush(front, (a[at[0]] + b[at[1]], *at))
        return out

    def rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many cells each vector of x visits until it has seen the cell of its partner in y."""
        home = [d.argmin(1) for d in self.far(y)]
        out = np.empty(len(x), np.int64)
        for row, (a, b, i, j) in enumerate(zip(*self.far(x), *home, strict=True)):
            out[row] = np.searchsorted(np.sort(b), a[i] + b[j] - a + 1e-12, side="right").sum()
        return np.maximum(out, 1)


def _codebook(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means; repeated vectors count once, so that copies don't take all codewords."""
    x = np.unique(x, axis=0)
    words = x[rng.permutation(len(x))[:k]]
    for _ in range(12):
        own = np.concatenate([((words**2).sum(1) - 2 * part @ words.T).argmin(1) for part in np.array_split(x, len(x) // 4096 + 1)])
        count = np.bincount(own, minlength=len(words))
        sums = np.stack([np.bincount(own, c, len(words)) for c in x.T], 1)
        words = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], words)
    return np.concatenate([words, np.full((k - len(words), x.shape[1]), 1e3)])


def fit(sample: np.ndarray, total: int, least: float) -> Grid:
    """Codebooks for ``total`` unit vectors, and how many cells to visit for pairs of cosine ``least``."""
    rng = np.random.default_rng(5)
    half = sample.shape[1] // 2
    k = codewords(total)
    grid = Grid((_codebook(sample[:, :half], k, rng), _codebook(sample[:, half:], k, rng)), 1)
    probes = sample[rng.permutation(len(sample))[:1000]]
    near = probes @ sample.T
    i, j = np.nonzero((near >= least) & (near < 1 - 1e-12))
    keep = rng.permutation(len(i))[:2000]
    a, b = probes[i[keep]], sample[j[keep]]
    # pairs just at the threshold count too: the sample may hold few or only close ones
    noise = rng.standard_normal(probes[:200].shape)
    noise -= (noise * probes[:200]).sum(1, keepdims=True) * probes[:200]
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    edge = least * probes[:200] + np.sqrt(1 - least**2) * noise
    a, b = np.concatenate([a, probes[:200]]), np.concatenate([b, edge])
    # a pair is found if either looks into the other's cell
    rank = np.minimum(grid.rank(a, b), grid.rank(b, a))
    return grid._replace(visits=int(np.quantile(rank, RECALL, method="higher")))


def _classes(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that links (i, j) reach, for n nodes."""
    low = np.arange(n)
    while True:
        before = low.copy()
        m = np.minimum(low[i], low[j])
        np.minimum.at(low, i, m)
        np.minimum.at(low, j, m)
        low = low[low]
        if (low == before).all():
            return low


def _compare(least: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Visitors against vectors of one cell; a pair that both sides find counts once for each."""
        own, guest = rows[rows["home"]], rows[~rows["home"]]
        if not len(own) or not len(guest):
            return pd.DataFrame({"id": [], "n": [], "to": []})
        x, y = (np.stack(r["unit"].to_numpy()) for r in (guest, own))
        i, j = np.nonzero(x @ y.T >= least)
        a, b = guest["id"].to_numpy(), own["id"].to_numpy()
        apart = a[i] != b[j]
        i, j = i[apart], j[apart]
        copies, guests = own["copies"].to_numpy(), guest["copies"].to_numpy()
        # the vector finds this visitor itself, if it looks into the visitor's cell
        looks = np.stack(own["cells"].to_numpy())[j] == np.array([c[0] for c in guest["cells"]], np.int64)[i][:, None]
        missed = ~looks.any(1)
        low = _classes(i, j + len(a), len(a) + len(b))
        ids = np.concatenate([a, b])
        n = np.concatenate([np.bincount(i, copies[j], len(a)), np.bincount(j[missed], guests[i[missed]], len(b))])
        found = (n > 0) | (low != np.arange(len(ids)))
        return pd.DataFrame({"id": ids[found], "n": n[found].astype(np.int64), "to": ids[low[found]]})

    return compare


def _unit(column: pd.Series) -> np.ndarray:
    """Vectors of one length scaled to 1; an odd length gets a zero more, so that it has two halves."""
    x = np.stack(column.to_numpy())
    x = x / np.abs(x).max(1, keepdims=True)
    return np.pad(x / np.linalg.norm(x, axis=1, keepdims=True), ((0, 0), (0, x.shape[1] % 2)))


def _grids(vectors: DataFrame, least: float) -> dict[int, Grid]:
    """A grid for every length that more than one cell's worth of vectors have."""
    grids = {}
    for size, total in vectors.groupBy(F.size("v")).count().where(F.col("count") >= CELL).collect():
        most = max(SAMPLE, PER_WORD * codewords(total))
        sample = vectors.where(F.size("v") == size).select("v").sample(min(1.0, most / total), seed=3).limit(most).toPandas()
        if len(sample):
            grids[size] = fit(_unit(sample["v"]), total, least)
    return grids


def near_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts other vectors of cosine at least ``least``, ``component_id`` is the smallest
    ``vec_id`` that links reach, and ``kept`` marks the row of that id.  Vectors that are null, empty or zero, or
    hold null or non-finite components link with nothing; others link with those of their length only.
    Repeated rows are copies that link with each other.
    """
    valid = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(valid, F.col("embedding").cast("array<double>")).alias("v"))
    rows = rows.withColumn("id", F.when(F.col("v").isNotNull(), F.xxhash64("v")))
    alone = rows.where("id is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    distinct = rows.where("id is not null").groupBy("id").agg(F.first("v").alias("v"), F.count("*").alias("copies"), F.min("vec_id").alias("lowest"))
    distinct = saved(distinct, "vectors")
    grids = _grids(distinct, least)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                x = _unit(part["v"])
                cells = grids[size].nearest(x, grids[size].visits) if size in grids else np.zeros((len(x), 1), np.int64)
                yield pd.DataFrame({"id": part["id"].to_numpy(), "copies": part["copies"].to_numpy(), "unit": list(x), "cells": list(cells + (size << _LENGTH_BITS))})

    placed = saved(distinct.select("id", "copies", "v").mapInPandas(index, "id bigint, copies bigint, unit array<double>, cells array<bigint>"), "vector-cells")
    guests = placed.withColumn("cell", F.explode("cells"))
    counts = guests.groupBy("cell").agg(F.count("*").alias("guests"), F.sum((F.col("cells")[0] == F.col("cell")).cast("int")).alias("homes"))
    blocks = counts.where("homes > 0").select("cell", *(F.ceil(F.col(c) / BLOCK).cast("int").alias(c) for c in ("homes", "guests")))
    blocks = saved(blocks, "cell-blocks")
    part = lambda c: F.pmod(F.xxhash64("id"), F.col(c)).cast("int")
    every = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    columns = "id", "copies", "unit", "cells", "cell"
    guests = guests.join(blocks, "cell").select(*columns, F.lit(False).alias("home"), part("guests").alias("g"), every("homes").alias("h"))
    homes = placed.withColumn("cell", F.col("cells")[0]).join(blocks, "cell")
    homes = homes.select(*columns, F.lit(True).alias("home"), every("guests").alias("g"), part("homes").alias("h"))
    found = saved(guests.union(homes).groupBy("cell", "g", "h").applyInPandas(_compare(least), "id bigint, n bigint, to bigint"), "vector-links")
    classes = components(found.select("id", "to")).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    judged = distinct.drop("v").join(links, "id", "left").join(classes, "id", "left").withColumn("class", F.coalesce("component", "id"))
    first = judged.groupBy("class").agg(F.min("lowest").alias("component_id"))
    judged = judged.join(first, "class").select("id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.select("vec_id", "id").join(judged, "id")
    return alone.union(linked.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))
