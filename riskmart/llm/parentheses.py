"""Ordered trees as balanced parentheses.

A node is an opening parenthesis, its subtree and a closing one, in preorder. The excess at a
place is the number of parentheses open after it. The first place behind a node's opening
where the excess falls below that of the opening is its closing. Blocks of places keep their
smallest excess, blocks of blocks too, so the search skips what cannot hold the closing.
"""

from __future__ import annotations

import numpy as np

FANOUT = 16


class ParenthesisTree:
    """A tree given by its nodes' depths in preorder, the root (depth 0) first."""

    def __init__(self, depths: np.ndarray):
        nodes = np.arange(len(depths))
        # Before a node opens, all nodes before it have opened, and all but its ancestors have closed.
        self.opening = 2 * nodes - depths
        self.bits = np.zeros(2 * len(depths), bool)
        self.bits[self.opening] = True
        self._levels = [np.cumsum(np.where(self.bits, 1, -1))]
        while len(self._levels[-1]) > FANOUT:
            self._levels.append(self._blocks(self._levels[-1]).min(axis=1))
        self.closing = self._find_close(self.opening)
        # An opening followed at once by its closing is a leaf; ranks count those before a place.
        pairs = self.bits[:-1] & ~self.bits[1:]
        self._leaf_rank = np.concatenate([[0], np.cumsum(pairs), [pairs.sum()]])
        #: One past the last node of each node's subtree.
        self.end = nodes + (self.closing - self.opening + 1) // 2

    @staticmethod
    def _blocks(excess: np.ndarray) -> np.ndarray:
        room = -len(excess) % FANOUT
        return np.concatenate([excess, np.full(room, np.iinfo(np.int64).max)]).reshape(-1, FANOUT)

    def _find_close(self, places: np.ndarray) -> np.ndarray:
        below, at, found = self._levels[0][places] - 1, places.copy(), np.full(len(places), -1)
        level_found, open_ = np.zeros(len(places), int), np.arange(len(places))
        inside = np.arange(FANOUT)
        for level, excess in enumerate(self._levels):
            blocks = self._blocks(excess)
            fits = (blocks[at[open_] // FANOUT] <= below[open_, None]) & (inside > (at[open_] % FANOUT)[:, None])
            hit = fits.any(axis=1)
            done = open_[hit]
            found[done] = at[done] // FANOUT * FANOUT + fits[hit].argmax(axis=1)
            level_found[done] = level
            open_ = open_[~hit]
            at[open_] //= FANOUT
        for level in range(len(self._levels) - 1, 0, -1):
            down = np.flatnonzero(level_found >= level)
            blocks = self._blocks(self._levels[level - 1])
            found[down] = found[down] * FANOUT + (blocks[found[down]] <= below[down, None]).argmax(axis=1)
        return found

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Each node's total of ``values`` over its subtree, itself included."""
        before = np.concatenate([[0], np.cumsum(values)])
        return before[self.end] - before[:-1]

    def leaves(self) -> np.ndarray:
        """Childless nodes in each subtree."""
        return self._leaf_rank[self.closing] - self._leaf_rank[self.opening]

    def is_leaf(self) -> np.ndarray:
        return self.closing == self.opening + 1
