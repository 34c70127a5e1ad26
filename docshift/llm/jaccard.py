"""Exact Jaccard similarity join of documents on word shingles, as a metric-space join.

Jaccard distance is a metric, so distances to a pivot bound those between documents.
Random pivots are useless for text, as nearly all documents are at distance 1 from any;
here the pivots are documents themselves:

1. A document with a partner shares all but a tenth of its shingles with it (at the default
   threshold).  Documents with more shingles that no other text has are set aside, on
   counts over a part of the shingle space, which can only err towards keeping one.
2. Of linked documents, each has one of the other's rarest shingles among its own.  All documents
   with such a shingle form a region around a pivot, the one with fewest rare shingles; regions with one
   pivot are one, and documents near several pivots are copied to each.
3. Every document is compared with its pivot.  Whoever links to it is settled: its class is the pivot's.  Any other
   can only link to a document with which it shares something that the pivot lacks (or to one so much
   shorter that all they share fits into the pivot; those few are compared).  So a region falls
   into smaller ones, by the rarest shingles outside its pivot.  Large ones get a pivot of their own and are
   joined in the same way; in small ones, and in all once few pairs are left, documents of different classes are compared.

All comparisons are rows of joins spread over the cluster; no region is ever gathered.
Equal shingle sets are joined once, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.bits import bit_table, may_be_in, may_hold
from docshift.llm.components import components, saved
from docshift.llm.text import SPACED, lists, mix, runs, shingles, words

SMALL = 128  # members of a region that needs no pivot
FEW_PAIRS = 1 << 18  # in all large regions together: comparing them takes less than parting the regions once more
BITS = 1 << 26  # of the tables of texts that may have a partner and of sets that stand for their copies: 8 MB each


def _sets(docs: DataFrame, size: int, columns: list[str], sampled: int, wanted: np.ndarray | None = None) -> DataFrame:
    """The named columns with ``n`` (set size), ``a`` and ``b`` (a digest of the set) and ``shingles``
    (those divisible by ``sampled``); ``wanted`` is a bit table of ``text_key`` that leaves out other texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if wanted is not None:
                batch = batch.filter(pa.array(may_hold(wanted, batch.column("text_key").to_numpy())))
            for part, data, bounds in runs(batch):
                n = part.num_rows
                row, value = shingles(words(data, bounds, SPACED), n, size)
                digest = np.zeros((2, n), np.uint64)
                np.add.at(digest[0], row, value)
                np.add.at(digest[1], row, mix(value ^ np.uint64(0x5BD1E995)))
                kept = value % np.uint64(sampled) == 0
                made = [pa.array(np.bincount(row, minlength=n), pa.int64()), *(pa.array(d.view(np.int64)) for d in digest)]
                yield pa.record_batch(
                    [*(part.column(c) for c in columns), *made, lists(value[kept].view(np.int64), row[kept], n)],
                    [*columns, "n", "a", "b", "shingles"],
                )

    source = docs.select(*columns, "text") if wanted is None else docs.select("text_key", "text")
    kept = "".join(f"`{c}` {source.schema[c].dataType.simpleString()}, " for c in columns)
    return source.mapInArrow(cut, f"{kept}n bigint, a bigint, b bigint, shingles array<bigint>")


def _candidates(docs: DataFrame, prints: DataFrame, size: int, spare: float) -> DataFrame:
    """The sets that may have a partner: ``id``, ``n``, ``a``, ``b``, ``shingles`` (all); copies have a row each."""
    texts = prints.where("n > 0")
    # 40 bits of a shingle are less to move; two shingles that share them can only keep a text
    alone = (
        texts.select("text_key", F.explode("shingles").alias("s"))
        .groupBy(F.col("s").bitwiseAND(F.lit(-1 << 24)).alias("s"))
        .agg(F.min("text_key").alias("text_key"), F.max("text_key").alias("other"))
        .where("text_key = other")
        .groupBy("text_key")
        .agg(F.count("*").alias("alone"))
    )
    sizes = texts.groupBy("text_key").agg(F.min("n").alias("n"))
    kept = sizes.join(alone, "text_key", "left").where(F.coalesce("alone", F.lit(0)) <= F.floor(spare * F.col("n") + 1e-9)).select("text_key")
    texts = docs.select("text", F.xxhash64("text").alias("text_key"))
    sets = _sets(texts, size, [], 1, bit_table(kept, BITS)).where("n > 0")
    return saved(sets.withColumn("id", F.monotonically_increasing_id()), "shingle-sets")


def _regions(sets: DataFrame, spare: float) -> DataFrame:
    """(pivot, id) for every document that shares a rare shingle with another.

    A document may lack ``spare * n`` of another's shingles, so one more than that many of its rarest hold a
    shared one, also when only a part of the shingle space is looked at.  A document with too few shingles in
    that part for this to hold is also looked at with all its shingles, beside others of that kind.
    """
    part = max(1, int(1 / (2.5 * spare))) if spare else 1
    lacking = F.floor(spare * F.col("n") + 1e-9)
    counted = F.filter("shingles", lambda s: F.pmod(s, F.lit(part)) == 0)
    views = sets.select("id", "n", F.lit(False).alias("whole"), counted.alias("seen"))
    views = views.union(sets.where(F.size(counted) <= lacking).select("id", "n", F.lit(True), "shingles"))
    # shingles move with nothing but their text's number
    rows = views.select("id", "whole", F.explode("seen").alias("s"))
    counts = rows.groupBy("whole", "s").agg(F.count("*").alias("df")).where("df > 1")
    shared = rows.join(counts, ["whole", "s"]).groupBy("id", "whole").agg(F.array_sort(F.collect_list(F.struct("df", "s"))).alias("own"))
    shared = shared.join(views.select("id", "whole", "n", F.size("seen").alias("size")), ["id", "whole"])
    rare = F.col("size") - F.size("own")
    room = (lacking + 1 - rare).cast("int")
    rarest = shared.where(room > 0).select("id", "n", "whole", (rare / F.col("size")).alias("rare"), F.explode(F.slice("own", 1, room)).alias("x"))
    rarest = saved(rarest.select("id", "n", "whole", "rare", "x.s"), "rare-shingles")
    # of equally good pivots a short one: where texts continue one another, all others then have something that it lacks
    band = F.floor(F.log("n") / -log(1 - spare)) if spare else F.col("n")
    pivots = rarest.groupBy("whole", "s").agg(F.min_by("id", F.struct("rare", band, "id")).alias("pivot"), F.count("*").alias("members"))
    pivots = saved(pivots.where("members > 1").drop("members"), "region-pivots")
    return rarest.join(pivots, ["whole", "s"]).where("id <> pivot").select("pivot", "id").distinct()


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with the sizes of both sets, how much they share (``both``), whether they link, and what x has that y lacks (``outside``)."""
    pairs = saved(pairs, "compared-pairs")  # its size is then known, and few pairs move few sets
    sets = sets.join(pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct(), "id", "left_semi")
    x = sets.select(F.col("id").alias("x"), F.col("n").alias("nx"), F.col("shingles").alias("sx"))
    y = sets.select(F.col("id").alias("y"), F.col("n").alias("ny"), F.col("shingles").alias("sy"))
    found = pairs.join(x, "x").join(y, "y").withColumn("outside", F.array_except("sx", "sy")).drop("sx", "sy")
    found = found.withColumn("both", F.col("nx") - F.size("outside"))
    return found.withColumn("linked", 100 * F.col("both") >= percent * (F.col("nx") + F.col("ny") - F.col("both")))


def _within_pivot(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different classes that may link though all they share is the pivot's, too."""
    inside = members.where(100 * F.col("both") >= percent * F.col("nx"))
    a, b = inside.where("class <> home").alias("a"), inside.where("nx < ny").alias("b")
    shared = (100 + percent) * F.least("a.both", "b.both")
    may_link = (F.col("a.group") == F.col("b.group")) & (F.col("a.class") != F.col("b.class")) & (percent * (F.col("a.nx") + F.col("b.nx")) <= shared)
    return a.join(b, may_link).select(F.least("a.x", "b.x").alias("x"), F.greatest("a.x", "b.x").alias("y"))


def _parts(members: DataFrame, percent: int) -> DataFrame:
    """(group, s, x, class, distance): members of a region that share one of their rarest shingles outside its pivot."""
    rows = members.select("group", "x", "class", F.explode("outside").alias("s"))
    counts = rows.groupBy("group", "s").agg(F.count("*").alias("df"), F.min("class").alias("low"), F.max("class").alias("high"))
    counts = saved(counts.where("low <> high").select("group", "s", "df"), "outside-shingles")
    own = rows.join(counts, ["group", "s"]).groupBy("group", "x").agg(F.array_sort(F.collect_list(F.struct("df", "s"))).alias("own"))
    # linked documents share at least so many of them; all but one fewer are enough to find a shared one
    shared = F.greatest(F.lit(1), F.ceil(percent / 100 * F.col("nx") - 1e-9) - F.col("both"))
    distance = 1 - F.col("both") / (F.col("nx") + F.col("ny") - F.col("both"))
    own = members.select("group", "x", "class", shared.alias("shared"), distance.alias("distance")).join(own, ["group", "x"])
    room = (F.size("own") - F.col("shared") + 1).cast("int")
    own = own.where(room > 0).select("group", "x", "class", "distance", F.explode(F.slice("own", 1, room)).alias("o"))
    return own.select("group", "o.s", "x", "class", "distance")


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) once links have joined further classes; only links between classes are followed."""
    of = lambda end: classes.select(F.col("node").alias(end), F.col("component").alias(f"{end}_class"))
    between = links.join(of("x"), "x", "left").join(of("y"), "y", "left").select(F.coalesce("x_class", "x").alias("x"), F.coalesce("y_class", "y").alias("y"))
    joined = components(between)
    above = joined.select(F.col("node").alias("component"), F.col("component").alias("above"))
    moved = classes.join(above, "component", "left").select("node", F.coalesce("above", "component").alias("component"))
    return saved(moved.union(joined), "classes")


def _classes(sets: DataFrame, chosen: np.ndarray, percent: int, spare: float) -> DataFrame:
    """(node, component) of every set in the bit table ``chosen`` that links to another, but the smallest of each class."""
    level = _regions(sets.where(may_be_in(chosen, F.xxhash64("id"))), spare).select(F.col("pivot").alias("group"), F.col("id").alias("x"), F.col("pivot").alias("y"))
    links = sets.select(F.col("id").alias("x"), F.col("id").alias("y")).limit(0)
    classes = links.toDF("node", "component")
    while True:
        near = saved(_compared(level, sets, percent), "pivot-distances")
        classes = _merged(classes, links.union(near.where("linked").select("x", "y")))
        placed = near.join(classes.select(F.col("node").alias("x"), F.col("component").alias("class")), "x", "left")
        placed = placed.join(classes.select(F.col("node").alias("y"), F.col("component").alias("home")), "y", "left")
        placed = saved(placed.withColumns({"class": F.coalesce("class", "x"), "home": F.coalesce("home", "y")}), "region-members")
        unsettled = saved(placed.where("class <> home").select("group").distinct(), "open-regions")
        members = saved(placed.join(unsettled, "group", "left_semi"), "open-members")
        parts = saved(_parts(members, percent), "region-parts")
        found = parts.groupBy("group", "s").agg(
            F.count("*").alias("members"), F.min("class").alias("low"), F.max("class").alias("high"), F.min_by("x", F.struct("distance", "x")).alias("pivot")
        )
        found = saved(found.where("low <> high").drop("low", "high"), "part-sizes")
        large = found.where(F.col("members") > SMALL)
        left = large.agg(F.sum(F.col("members") * (F.col("members") - 1) / 2)).first()[0] or 0
        last = left <= FEW_PAIRS
        small = saved(parts.join(found if last else found.where(F.col("members") <= SMALL), ["group", "s"], "left_semi"), "small-parts")
        a, b = small.alias("a"), small.alias("b")
        apart = (F.col("a.x") < F.col("b.x")) & (F.col("a.class") != F.col("b.class"))
        pairs = a.join(b, (F.col("a.group") == F.col("b.group")) & (F.col("a.s") == F.col("b.s")) & apart).select("a.x", F.col("b.x").alias("y"))
        pairs = pairs.union(_within_pivot(members, percent)).distinct()
        links = saved(_compared(pairs, sets, percent).where("linked").select("x", "y"), "set-links")
        if last:
            return _merged(classes, links)
        # parts of one region with one pivot are one region
        level = parts.join(large, ["group", "s"]).where("x <> pivot").select(F.xxhash64("group", "pivot").alias("group"), "x", F.col("pivot").alias("y")).distinct()


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per row of ``docs``.

    Two documents link if their sets of distinct ``size``-word shingles have a Jaccard similarity of
    at least ``percent`` hundredths.  ``component_id`` is the smallest ``doc_id`` that links reach.
    A shorter text is one shingle; null texts and texts without words have none and link with
    nothing.  Rows without ``doc_id`` take part and get the class of their text, which is null if
    no linked row has an id.
    """
    spare = 1 - percent / 100
    # a text without partners has 1.6 times as many shingles of its own in the counted part as it may have in all
    counted = max(1, int(1 / (1.6 * spare))) if spare else 1
    docs = docs.select("doc_id", "text")
    prints = saved(_sets(docs.withColumn("text_key", F.xxhash64("text")), size, ["doc_id", "text_key"], counted), "shingle-prints")
    sets = _candidates(docs, prints, size, spare)
    # of equal sets one is joined; the others are passed over where they lie, as sets are much to move
    distinct = saved(sets.groupBy("a", "b").agg(F.min("id").alias("id")), "distinct-sets")
    chosen = bit_table(distinct.select(F.xxhash64("id")), BITS)
    classes = _classes(sets, chosen, percent, spare).withColumnRenamed("node", "id")
    named = distinct.join(classes, "id", "left").select("a", "b", F.coalesce("component", "id").alias("class"))
    rows = prints.select("doc_id", F.col("n").alias("n_shingles"), "a", "b")
    equal = rows.where("n_shingles > 0").groupBy("a", "b").agg(F.min("doc_id").alias("least"))
    equal = saved(equal.join(named, ["a", "b"], "left"), "equal-sets")
    joined = equal.where("class is not null")
    least = saved(joined.groupBy("class").agg(F.min("least").alias("component_id")), "class-ids")
    equal = joined.join(least, "class").select("a", "b", "component_id").union(equal.where("class is null").select("a", "b", "least"))
    return rows.join(equal, ["a", "b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
