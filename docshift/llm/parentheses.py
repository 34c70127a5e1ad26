"""A tree as balanced parentheses, with a range min-max tree over its excess.

The excess at a place is the number of parentheses open there.  An opening one closes at
the next place where the excess falls below its own; minima over blocks, and over ever larger groups of
blocks, say where to look.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    def __init__(self, steps: np.ndarray):
        """``steps`` holds 1 for each opening parenthesis and -1 for each closing one."""
        self.opens = np.flatnonzero(steps > 0)
        padded = np.concatenate([steps, np.zeros(-len(steps) % BLOCK, steps.dtype)])
        self.excess = np.cumsum(padded, dtype=np.int64)
        self.opened = np.cumsum(steps > 0)
        self.lowest = [self.excess.reshape(-1, BLOCK).min(1)]
        while len(self.lowest[-1]) > 1:
            level = self.lowest[-1]
            level = np.append(level, np.repeat(np.iinfo(np.int64).max, len(level) % 2))
            self.lowest.append(level.reshape(-1, 2).min(1))

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where each opening parenthesis of ``at`` closes."""
        wanted, out = self.excess[at] - 1, np.full(len(at), -1)
        todo = self._scan(at + 1, (at // BLOCK + 1) * BLOCK, wanted, out, np.arange(len(at)))
        node, level = at[todo] // BLOCK, np.zeros(len(todo), np.int64)
        for k, lowest in enumerate(self.lowest):  # up: to the first subtree on the right that falls low enough
            going = level == k
            right = np.minimum(node + 1, len(lowest) - 1)
            here = going & (node % 2 == 0) & (node + 1 < len(lowest)) & (lowest[right] <= wanted[todo])
            node, level = np.where(here, node + 1, np.where(going, node // 2, node)), np.where(here, -k - 1, np.where(going, k + 1, level))
        level = -level - 1
        for k in range(len(self.lowest) - 1, 0, -1):  # down: to its first block that does
            going = level == k
            left = np.minimum(node * 2, len(self.lowest[k - 1]) - 1)
            low = self.lowest[k - 1][left] <= wanted[todo]
            node, level = np.where(going, node * 2 + ~low, node), np.where(going, k - 1, level)
        self._scan(node * BLOCK, (node + 1) * BLOCK, wanted, out, todo)
        return out

    def _scan(self, start: np.ndarray, stop: np.ndarray, wanted: np.ndarray, out: np.ndarray, todo: np.ndarray) -> np.ndarray:
        """Looks through one block each for the first place of the wanted excess; returns what has none there."""
        at, active = start.copy(), np.arange(len(todo))
        while len(active):
            active = active[at[active] < stop[active]]
            hit = self.excess[at[active]] == wanted[todo[active]]
            out[todo[active[hit]]] = at[active[hit]]
            active = active[~hit]
            at[active] += 1
        return todo[out[todo] < 0]
