"""Suffix array by linear grouping of Lyndon prefixes.

Suffixes are grouped by their longest Lyndon prefix, and the groups are taken from the
highest down.  When a group's turn comes, its suffixes leave the text; the nearest one still
there to the left of each is its previous smaller suffix, whose prefix grows by the group's.  So one
pass settles all groups.  A second pass emits each group in the order of what follows its prefix,
which has been emitted before; no suffix is renamed again and again.
"""

from __future__ import annotations

import numpy as np


def _groups(text: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """(start, group, length): first slot of each group; group and Lyndon prefix length of each suffix."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    bounds = np.flatnonzero(np.diff(text[order], prepend=text[order[0]] - 1)).tolist() + [n]
    members = [order[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)]
    top = len(members) - 1
    lower, upper = list(range(-1, top)), list(range(1, top + 2))
    upper[top] = -1
    group = [0] * n
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    length, start = [1] * n, [0] * len(members)
    slot = n
    while top >= 0:
        own = [i for i in members[top] if group[i] == top]
        members[top] = []
        slot -= len(own)
        start[top] = slot
        parents: dict[int, int] = {}
        for i in own:
            a, b = left[i], right[i]
            if b < n:
                left[b] = a
            if a >= 0:
                right[a] = b
                length[a] += length[i]
                parents[a] = parents.get(a, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for p, times in parents.items():
            moved.setdefault((group[p], times), []).append(p)
        above: dict[int, int] = {}  # the group that stands on an old one; the more copies, the higher
        for (old, _), rising in sorted(moved.items(), key=lambda m: m[0][1]):
            new = len(members)
            members.append(rising)
            start.append(0)
            base = above.get(old, old)
            lower.append(base)
            upper.append(upper[base])
            lower[upper[base]] = new
            upper[base] = above[old] = new
            for p in rising:
                group[p] = new
        top = lower[top]
    return start, group, length


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an integer sequence, in lexicographic order."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    start, group, length = _groups(np.asarray(text))
    out = [0] * n
    followers = np.asarray(length) + np.arange(n)  # the next smaller suffix of each
    order = np.argsort(followers, kind="stable").tolist()
    bounds = np.searchsorted(followers[order], np.arange(n + 2)).tolist()
    k, at = -1, n
    while True:
        for i in order[bounds[at] : bounds[at + 1]]:
            g = group[i]
            out[start[g]] = i
            start[g] += 1
        k += 1
        if k == n:
            return np.array(out)
        at = out[k]
