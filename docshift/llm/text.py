"""Vectorised word hashing over Arrow text columns.

Texts are read as UTF-8 bytes straight from the Arrow buffer and cut into words by
a 256-entry byte table, so one pass of numpy handles thousands of documents.  Every
word gets a 64-bit polynomial hash.  Rows are handled in runs of about a megabyte,
which bounds a task's memory whatever the batch size; a longer text makes a run alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACES = frozenset((0x20, *range(0x09, 0x0E)))


def _byte_table(is_word) -> np.ndarray:
    """Byte to 0 (between words) or the A-Z-lowered byte plus one."""
    lowered = [b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)]
    return np.array([(b + 1) % 256 if is_word(b) else 0 for b in lowered], np.uint8)


#: Words are runs of anything but ASCII white space.
SPACED = _byte_table(lambda b: b not in _SPACES)
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = _byte_table(lambda b: b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A)


class Words(NamedTuple):
    row: np.ndarray  # index of the text within the run
    hash: np.ndarray  # uint64
    start: np.ndarray  # byte offset within the run


class Powers:
    """Powers of the multiplier and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, RUN_BYTES)
            for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batch with their text bytes and row bounds; null counts as empty."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + RUN_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield batch.slice(first, last - first), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Words:
    """All words of a run in order, never crossing a row bound."""
    low = table[data]
    inside = low != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    start = np.flatnonzero(first)
    if not len(start):
        return Words(start, np.zeros(0, np.uint64), start)
    up, down = Powers.of(len(data))
    value = np.add.reduceat(low * up, start) * down[start]
    return Words(np.searchsorted(bounds, start, side="right") - 1, mix(value), start)


def shingles(found: Words, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct word n-grams of each row, sorted by row, then hash.

    A row with fewer words than ``size``, but not none, has its whole sequence as one.
    """
    row, word = found.row, found.hash
    counts = np.bincount(row, minlength=n_rows)
    firsts = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    at = np.flatnonzero(row[: len(row) - size + 1] == row[size - 1 :]) if len(row) >= size else np.zeros(0, np.int64)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        value = mix(value + word[at + k] + np.uint64(k + 1))
    brief = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        brief[has] = mix(brief[has] + word[firsts[short[has]] + k] + np.uint64(k + 1))
    rows, value = np.concatenate([row[at], short]), np.concatenate([value, brief])
    order = np.lexsort((value, rows))
    rows, value = rows[order], value[order]
    keep = np.ones(len(rows), bool)
    keep[1:] = (rows[1:] != rows[:-1]) | (value[1:] != value[:-1])
    return rows[keep], value[keep]


def lists(values: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """One list per row from values sorted by row."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n_rows))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
