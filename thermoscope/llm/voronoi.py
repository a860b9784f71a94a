"""Which sets of one crowded region are connected by links, found with pivots and the triangle inequality.

The Jaccard distance is a metric. Pivots are chosen until every set is linked to one; the sets linked
to a pivot are its cell and connected as they are. Let t be the largest distance of a link. A set that
is linked to any member of a cell is no further than 2 t from its pivot. So only the sets in that
window, and only those not connected with the cell yet, are compared with all others.
"""

from __future__ import annotations

import numpy as np

from thermoscope.llm.text_arrays import ragged


class Region:
    """Sets of a region: ``values`` of all sets end to end, each starting at ``first``."""

    def __init__(self, values: np.ndarray, first: np.ndarray, percent: int):
        self.first, self.size, self.percent = first, np.diff(first), percent
        keys, self.key = np.unique(values, return_inverse=True)
        owner = np.repeat(np.arange(len(self.size)), self.size)
        order = np.argsort(self.key, kind="stable")
        self.holders = owner[order]
        self.at = np.searchsorted(self.key[order], np.arange(len(keys) + 1))
        self.label = np.arange(len(self.size))

    def _near(self, one: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether each set is linked to ``one``, and whether it is within two links' distance."""
        keys = self.key[self.first[one] : self.first[one + 1]]
        held = self.holders[ragged(self.at[keys], self.at[keys + 1] - self.at[keys])]
        both = np.bincount(held, minlength=len(self.size))
        either = self.size + self.size[one] - both
        return 100 * both >= self.percent * either, 100 * both >= (2 * self.percent - 100) * either

    def _connect(self, one: int, linked: np.ndarray) -> None:
        labels = np.unique(self.label[linked])
        if len(labels) > 1:
            self.label[np.isin(self.label, labels)] = labels[0]

    def connected(self) -> np.ndarray:
        """For each set the first set that it is connected with."""
        covered, done = np.zeros(len(self.size), bool), np.zeros(len(self.size), bool)
        windows = []
        for pivot in range(len(self.size)):
            if not covered[pivot]:
                linked, within = self._near(pivot)
                covered |= linked
                done[pivot] = True
                self._connect(pivot, linked)
                windows.append((pivot, np.flatnonzero(within & ~linked)))
        for pivot, window in windows:
            for one in window[~done[window]]:
                if self.label[one] != self.label[pivot]:
                    done[one] = True
                    self._connect(one, self._near(one)[0])
        return self.label
