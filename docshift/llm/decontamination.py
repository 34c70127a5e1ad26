"""Benchmark decontamination by multi-pattern search (Wu and Manber) over words.

Every run of ``window`` consecutive words of a test item is a pattern; an item with
fewer words is one pattern.  Patterns of one length share a shift table, indexed by a
hash of the last two words under the cursor: it says how far the cursor can move
without passing an occurrence.  Where it says zero, a hash of the whole suffix picks the
patterns to compare, word by word.  Cursors of many text segments move in step.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.components import saved
from docshift.llm.text import ALPHANUMERIC, lists, mix, runs, words

TABLE_BITS = 20
SEGMENT = 512  # words that one cursor covers
#: Words of test items that one scan holds in each task (a bound on its memory); more items take more scans.
SCAN_WORDS = 2_000_000


class Patterns(NamedTuple):
    length: int
    shift: np.ndarray  # by block hash
    suffix: np.ndarray  # sorted suffix hashes of distinct patterns
    text: np.ndarray  # one row of word hashes per distinct pattern
    first: np.ndarray  # bounds of each pattern's items in ``items``
    items: np.ndarray


def _block(sequence: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Table index of the last words up to ``end``; single words where patterns have one."""
    value = sequence[end] if length == 1 else mix(sequence[end - 1] + np.uint64(1)) + sequence[end]
    return (value >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _digest(rows: np.ndarray) -> np.ndarray:
    value = np.zeros(len(rows), np.uint64)
    for k in range(rows.shape[1]):
        value = mix(value + rows[:, k] + np.uint64(k))
    return value


def compile_patterns(texts: list[str | None], window: int = 10) -> list[Patterns]:
    """Search tables for the test texts; an item is known by its place in the list."""
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    batch = pa.record_batch([pa.array(texts, pa.string())], ["text"])
    at = 0
    for part, data, bounds in runs(batch):
        found = words(data, bounds, ALPHANUMERIC)
        for k in range(part.num_rows):
            own = found.hash[np.searchsorted(found.row, k) : np.searchsorted(found.row, k, side="right")]
            if len(own):
                length = min(window, len(own))
                by_length.setdefault(length, []).append((np.lib.stride_tricks.sliding_window_view(own, length), at + k))
        at += part.num_rows
    tables = []
    for length, own in sorted(by_length.items()):
        text = np.concatenate([rows for rows, _ in own])
        item = np.concatenate([np.full(len(rows), k) for rows, k in own])
        text, which = np.unique(text, axis=0, return_inverse=True)
        digest = _digest(text)
        order = np.argsort(digest, kind="stable")
        pairs = np.unique(np.stack([np.argsort(order)[which.ravel()], item], 1), axis=0)
        text = text[order]
        block = min(2, length)
        shift = np.full(1 << TABLE_BITS, length - block + 1, np.int32)
        for end in range(block - 1, length):
            np.minimum.at(shift, _block(text.T, np.array([end]), length).ravel(), length - 1 - end)
        first = np.searchsorted(pairs[:, 0], np.arange(len(text) + 1))
        tables.append(Patterns(length, shift, digest[order], text, first, pairs[:, 1]))
    return tables


def search(sequence: np.ndarray, row: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """(start, pattern) of every occurrence within a row of the word sequence."""
    m = patterns.length
    if len(sequence) < m:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cursor = np.arange(m - 1, len(sequence), SEGMENT)
    stop = np.minimum(cursor + SEGMENT, len(sequence))
    ends = []
    while len(cursor):
        step = patterns.shift[_block(sequence, cursor, m)]
        ends.append(cursor[step == 0])
        cursor = cursor + np.maximum(step, 1)
        live = cursor < stop
        cursor, stop = cursor[live], stop[live]
    start = np.concatenate(ends) - m + 1
    start = np.sort(start[row[start] == row[start + m - 1]])
    seen = sequence[start[:, None] + np.arange(m)]
    digest = _digest(seen)
    at = np.searchsorted(patterns.suffix, digest)
    at[at == len(patterns.suffix)] = 0
    same = (patterns.text[at] == seen).all(axis=1)
    return start[same], at[same]


def _scan(tables: list[Patterns], ids: np.ndarray, names: list[str]):
    """Adds occurrences to the columns ``n_words``, ``hit_words`` (word positions) and ``hit_items``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in runs(batch, "_text"):
                found, n = words(data, bounds, ALPHANUMERIC), part.num_rows
                firsts = np.searchsorted(found.row, np.arange(n))
                hit, item = [], []
                for table in tables:
                    start, which = search(found.hash, found.row, table)
                    hit.append((start[:, None] + np.arange(table.length)).ravel())
                    count = table.first[which + 1] - table.first[which]
                    at = np.repeat(table.first[which] - np.cumsum(count) + count, count) + np.arange(count.sum())
                    item.append(np.unique(np.stack([np.repeat(found.row[start], count), table.items[at]], 1), axis=0))
                hit = np.unique(np.concatenate(hit)) if hit else np.zeros(0, np.int64)
                item = np.unique(np.concatenate(item), axis=0) if item else np.zeros((0, 2), np.int64)
                yield pa.record_batch(
                    [part.column(c) for c in names]
                    + [
                        pa.array(np.bincount(found.row, minlength=n), pa.int64()),
                        lists((hit - firsts[found.row[hit]]).astype(np.int32), found.row[hit], n),
                        lists(ids[item[:, 1]], item[:, 0], n),
                    ],
                    [*names, "n_words", "_words", "_items"],
                )

    return scan


def find_test_items(docs: DataFrame, items: DataFrame, window: int = 10, columns: list[str] | None = None) -> DataFrame:
    """The documents with the words and test items found in them.

    ``docs`` needs ``text``, ``items`` needs ``item_id`` (bigint) and ``text``.  The named
    ``columns`` of ``docs`` (all by default) come back with ``n_words``, ``hit_words`` (0-based
    positions of words inside an occurrence) and ``hit_items`` (ids, ascending), which replace
    columns of those names.  Null and empty texts have no words and no hits; items without words
    or without an id never occur.  Repeated items count once.
    """
    items = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.length("text") / 2 + 1)).first()[0] or 0
    scans = int(size // SCAN_WORDS) + 1
    added = ("n_words", "hit_words", "hit_items")
    columns = [c for c in columns or docs.columns if c.lower() not in added]
    names = {c: "_text" if c.lower() == "text" else f"_c{k}" for k, c in enumerate(columns)}
    found = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()), *([] if "_text" in names.values() else [F.col("text").alias("_text")]))
    found = found.withColumns({"hit_words": F.array().cast("array<int>"), "hit_items": F.array().cast("array<bigint>")})
    for k in range(scans):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(scans)) == k).collect()
        ids = np.array([r.item_id for r in own], np.int64)
        kept = [c for c in found.columns if c != "n_words" and (c != "_text" or k < scans - 1 or c in names.values())]
        schema = ", ".join(f"`{c}` {found.schema[c].dataType.simpleString()}" for c in kept)
        found = found.mapInArrow(
            _scan(compile_patterns([r.text for r in own], window), ids, kept),
            f"{schema}, n_words bigint, _words array<int>, _items array<bigint>",
        )
        found = found.select(
            *(c for c in kept if c not in added),
            "n_words",
            F.array_union("hit_words", "_words").alias("hit_words"),
            F.array_sort(F.array_union("hit_items", "_items")).alias("hit_items"),
        )
        if k < scans - 1:
            # scans in one stage would hold the tables of all of them at once
            found = saved(found, "scanned-texts")
    return found.select(*(F.col(n).alias(c) for c, n in names.items()), *added)
