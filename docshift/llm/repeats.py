"""Removal of long passages that occur more than once in a corpus, to the byte.

A byte goes if a ``length``-byte string that covers it starts anywhere else too.

1. Every such string has an anchor: of its ``ANCHOR``-byte pieces the one with the smallest hash.  Equal
   strings have equal anchors at equal places, so only anchors seen twice matter.
2. The stretch of text whose strings share an anchor is a context.  Equal contexts are counted, not
   moved: everything in them repeats.
3. Different contexts around one anchor are compared through a suffix array over 8-byte
   blocks that are aligned with the anchor.  Neighbours in it say how long their common starts are, and thereby which
   strings repeat.

Contexts are dealt out by anchor in groups of bounded size, and results come back as byte ranges.  An
anchor in too many contexts, such as one within a line that many texts share, grows: each of its strings holds the
bytes before it or those after it, and contexts that differ there part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.components import saved
from docshift.llm.suffixes import suffix_array
from docshift.llm.text import Powers, mix, runs

ANCHOR = 64
GROUP = 2000  # contexts that one suffix array holds, on average, and different ones of one anchor, at most
_PLACE = np.uint64((1 << 34) - 1)


def _window_min(key: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by running minima from both ends of blocks."""
    n = len(key)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = key
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def contexts(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, anchor, digest, first, last, place) of every context of a run.

    ``first`` and ``last`` bound the starts of its strings and ``place`` is the anchor's, all within the text.
    """
    n = len(data)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64, np.int64))
    up, down = Powers.of(n + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n])])
    hashed = lambda a, b: mix((sums[b] - sums[a]) * down[a])
    piece = hashed(np.arange(n - ANCHOR + 1), np.arange(ANCHOR, n + 1))
    places = np.arange(len(piece), dtype=np.uint64)
    anchor = (_window_min((piece & ~_PLACE) | places, length - ANCHOR + 1) & _PLACE).astype(np.int64)
    start = np.arange(n - length + 1)
    row = np.searchsorted(bounds, start, side="right") - 1
    whole = start + length <= bounds[row + 1]
    start, anchor, row = start[whole], anchor[whole], row[whole]
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1] if len(start) else start
    row, anchor = row[new], anchor[new]
    digest = mix(hashed(first, last + length) + (anchor - first).astype(np.uint64))
    return row, piece[anchor], digest, first - bounds[row], last - bounds[row], anchor - bounds[row]


def repeated_strings(texts: list[bytes], place: list[int], length: int) -> list[np.ndarray]:
    """For each context, which of its strings also start in another one; ``place`` is the anchor's in the context."""
    lead = [-p % 8 for p in place]
    size = [(k + len(t) + 7) // 8 for k, t in zip(lead, texts, strict=True)]
    block = np.frombuffer(b"".join((b"\0" * k + t).ljust(8 * s, b"\0") for k, t, s in zip(lead, texts, size, strict=True)) + b"\0" * (length + 16), ">u8").astype(np.uint64)
    n = sum(size)
    order = suffix_array(np.unique(block[:n], return_inverse=True)[1])
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = np.arange(n), n
    # bytes that each suffix shares with the one before it, up to the length that matters
    shared, going = np.zeros(n, np.int64), np.arange(1, n)
    for k in range(-(-length // 8)):
        a, b = block[np.minimum(order[going] + k, n)], block[np.minimum(order[going - 1] + k, n)]
        differ = a ^ b
        equal = sum((differ >> np.uint64(8 * (8 - i))) == 0 for i in range(1, 9))
        shared[going] += equal
        going = going[equal == 8]
    begins = 8 * (np.cumsum(size) - size) + lead
    count = np.array([len(t) - length + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), count)
    start = np.repeat(begins - np.cumsum(count) + count, count) + np.arange(count.sum())
    out = np.zeros(len(start), bool)
    for tail in range(8):  # bytes before the next block
        own = np.flatnonzero(-start % 8 == tail)
        group = np.append(np.cumsum(shared < length - tail), -1)[rank[(start[own] + tail) // 8]]
        before = block[start[own] // 8] & np.uint64((1 << 8 * tail) - 1)
        by = np.lexsort((before, group))
        same = (np.diff(group[by]) == 0) & (np.diff(before[by].astype(np.int64)) == 0)
        out[own[by[1:][same]]] = out[own[by[:-1][same]]] = True
    return np.split(out, np.cumsum(count)[:-1]) if len(texts) else []


def _spans(flags: np.ndarray, length: int) -> list[tuple[int, int]]:
    """(first byte, end) of the runs of strings that repeat."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [(int(a), int(b) - 1 + length) for a, b in edge.reshape(-1, 2)]


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in runs(batch):
                row, *found = contexts(data, bounds, length)
                keys = part.column("text_key").to_numpy()[row]
                columns = [keys, *(c.view(np.int64) for c in found)]
                types = [pa.int64()] * 3 + [pa.int32()] * 3
                yield pa.record_batch([pa.array(c).cast(t) for c, t in zip(columns, types, strict=True)], ["text_key", "anchor", "digest", "first", "last", "place"])

    return docs.mapInArrow(find, "text_key bigint, anchor bigint, digest bigint, first int, last int, place int")


def _grown(pieces: DataFrame, length: int) -> DataFrame:
    """Every piece as one or two, whose strings all hold ``grow`` bytes more before or after the core.

    A string has ``length - core`` bytes besides the core, so at least half of them on one side; equal strings
    have them on the same one.
    """
    grow = F.ceil((F.lit(length) - F.col("core")) / 2).cast("int")
    last = F.length("bytes") - length  # the last start
    split = F.col("place") - grow  # strings that start up to here hold the bytes before the core

    def side(first, end, place):
        data = F.substring("bytes", first + 1, end - first + length)
        core = F.substring("bytes", place + 1, F.col("core") + grow)
        return F.when(
            first <= end,
            F.struct(F.xxhash64("part", place == split, core).alias("part"), (F.col("at") + first).alias("at"), (place - first).alias("place"), (F.col("core") + grow).alias("core"), data.alias("bytes")),
        )

    zero = F.lit(0)
    sides = F.array(side(zero, F.least(split, last), split), side(F.greatest(split + 1, zero), last, F.col("place")))
    return pieces.select("anchor", "digest", "n", F.explode(F.array_compact(sides)).alias("s")).select("anchor", "digest", "n", "s.*")


def parted(pieces: DataFrame, length: int) -> DataFrame:
    """The pieces in parts of at most ``GROUP`` different ones, such that equal strings share a part.

    ``pieces`` has the context (``anchor``, ``digest``, ``n`` occurrences), the ``bytes`` of its strings and the
    ``place`` of the anchor in them.  Added are ``part``, ``at`` (where the bytes begin in the context), ``core`` (how many bytes at
    ``place`` all strings of the part share) and ``kind``, equal for equal pieces of a part.
    """
    kind = F.xxhash64("bytes", "place")
    pieces = pieces.select("anchor", "digest", "n", F.col("anchor").alias("part"), F.lit(0).alias("at"), "place", F.lit(ANCHOR).alias("core"), "bytes")
    done = []
    while True:
        pieces = saved(_grown(pieces, length).withColumn("kind", kind), "grown-anchors")
        large = pieces.select("part", "kind").distinct().groupBy("part").count().where(F.col("count") > GROUP)
        large = saved(large.select("part"), "large-parts")
        if large.isEmpty():  # at the latest when a part is one string
            break
        done.append(pieces.join(large, "part", "left_anti"))
        pieces = pieces.join(large, "part", "left_semi").drop("kind")
    for settled in done:
        pieces = pieces.unionByName(settled)
    return pieces


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """(text_key, spans): what to remove from each text that holds repeats, as (first byte, end) in any order.

    ``docs`` has ``text`` and ``text_key``, its xxhash64.
    """
    found = saved(_anchors(docs, length), "anchors")
    twice = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = saved(found.join(twice, "anchor"), "repeated-anchors")
    kinds = found.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "first", "last", "place")).alias("at"))
    kinds = saved(kinds, "contexts")
    single = saved(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "differing-anchors")
    differing = saved(kinds.join(single, "anchor").select("anchor", "digest", "n", "kinds", "at.*"), "differing-contexts")
    wanted = differing.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "digest", "n", "kinds", "first", "last", "place")).alias("wanted"))
    texts = docs.join(wanted, "text_key")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, own in zip(batch["text"], batch["wanted"], strict=True):
                data = text.encode()
                rows += [(w["anchor"], w["digest"], w["n"], w["kinds"], w["place"] - w["first"], data[w["first"] : w["last"] + length]) for w in own]
            yield pd.DataFrame(rows, columns=["anchor", "digest", "n", "kinds", "place", "bytes"]).drop_duplicates(["anchor", "digest"])

    pieces = texts.select("text", "wanted").mapInPandas(cut, "anchor bigint, digest bigint, n bigint, kinds bigint, place int, bytes binary")
    schema = "anchor bigint, digest bigint, spans array<struct<a:int,b:int>>"

    def compare(own: pd.DataFrame) -> pd.DataFrame:
        own = own.drop_duplicates(["anchor", "digest"])
        flags = repeated_strings(list(own["bytes"]), list(own["place"]), length)
        spans = [[{"a": a, "b": b} for a, b in _spans(f | (n > 1), length)] for f, n in zip(flags, own["n"], strict=True)]
        return pd.DataFrame({"anchor": own["anchor"], "digest": own["digest"], "spans": spans})

    def compared(rows: DataFrame, total: int) -> DataFrame:
        return rows.groupBy(F.pmod("anchor", F.lit(max(1, total // GROUP))).alias("group")).applyInPandas(compare, schema)

    if single.where(F.col("kinds") > GROUP).isEmpty():
        partly = compared(pieces, differing.count())
    else:
        pieces = saved(pieces, "contexts-with-text")
        parts = parted(pieces.where(F.col("kinds") > GROUP).dropDuplicates(["anchor", "digest"]), length)
        parts = saved(parts, "contexts-in-parts")
        unlike = parts.groupBy("part", "kind").agg(F.sum("n").alias("n"), F.min(F.struct("place", "bytes")).alias("own"))
        unlike = saved(unlike.select(F.col("part").alias("anchor"), F.col("kind").alias("digest"), "n", "own.*"), "unlike-parts")
        spans = compared(unlike, unlike.count()).withColumnsRenamed({"anchor": "part", "digest": "kind"})
        moved = F.transform("spans", lambda s: F.struct((s["a"] + F.col("at")).alias("a"), (s["b"] + F.col("at")).alias("b")))
        spans = parts.select("anchor", "digest", "part", "kind", "at").join(spans, ["part", "kind"]).select("anchor", "digest", moved.alias("spans"))
        partly = compared(pieces.where(F.col("kinds") <= GROUP), differing.count()).union(spans)
    partly = saved(partly, "partly-repeated")
    whole = kinds.where("n > 1").join(single, "anchor", "left_anti").select("anchor", "digest")
    placed = found.join(partly, ["anchor", "digest"]).select("text_key", F.explode("spans").alias("s"), "first").select("text_key", (F.col("first") + F.col("s.a")).alias("a"), (F.col("first") + F.col("s.b")).alias("b"))
    placed = placed.union(found.join(whole, ["anchor", "digest"]).select("text_key", "first", F.col("last") + length))
    return placed.distinct().groupBy("text_key").agg(F.collect_list(F.struct("a", "b")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept), one row per row of ``docs``: ``kept`` is what stays of the UTF-8 bytes.

    Repeats are judged on the whole input, within a text too, and may overlap.  A null text is empty; texts
    under ``length`` bytes stay whole.  A cut may fall inside a character, so ``kept`` is binary.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    joined = docs.join(repeated_spans(docs.select("text", "text_key"), length), "text_key", "left").select("doc_id", "text", "spans")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                data, kept, at, removed, runs_ = text.encode(), [], 0, 0, 0
                for a, b in sorted((s["a"], s["b"]) for s in (spans if spans is not None else ())):
                    if a > at or not runs_:
                        kept.append(data[at:a])
                        runs_ += 1
                        at = a
                    removed += max(0, b - at)
                    at = max(at, b)
                kept.append(data[at:])
                rows.append((len(data), removed, runs_, b"".join(kept)))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)

    return joined.mapInPandas(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
