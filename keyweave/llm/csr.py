"""Sparse 0/1 matrices in compressed rows, and their product row by row."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

WORK = 1 << 20     # products of entries that are worked out at a time


class Rows(NamedTuple):
    """Row i has ones in the columns ``columns[starts[i]:starts[i + 1]]``."""
    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> Rows:
        """Each row covers the ``lengths[i]`` columns after those of the row before."""
        starts = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return Rows(starts, rows[order], len(self.starts) - 1)

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``lengths`` of them, one range after the other."""
    skipped = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - skipped, lengths)


def product_sizes(left: Rows, right: Rows) -> np.ndarray:
    """For each row of left x right, how many products of entries it sums."""
    total = np.concatenate(([0], np.cumsum(right.sizes()[left.columns])))
    return total[left.starts[1:]] - total[left.starts[:-1]]


def product(left: Rows, right: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries of left x right as rows, columns and values, in blocks of whole rows.

    Each row is the sum of those rows of ``right`` that the row of ``left`` names
    (Gustavson's scheme). Rows are put into blocks by the size of their work.
    """
    work = np.cumsum(product_sizes(left, right))
    cuts = np.unique(np.searchsorted(work, np.arange(WORK, (work[-1] if len(work) else 0) + WORK, WORK), side="right"))
    first = 0
    for last in [*cuts[cuts > 0].tolist(), len(work)]:
        if last > first:
            named = left.columns[left.starts[first]:left.starts[last]]
            lengths = right.sizes()[named]
            rows = np.repeat(np.repeat(np.arange(first, last), left.sizes()[first:last]), lengths)
            places = rows * right.width + right.columns[expand(right.starts[named], lengths)]
            if np.any(places[1:] < places[:-1]):
                places.sort()
            new = np.flatnonzero(np.diff(places, prepend=-1))
            yield places[new] // right.width, places[new] % right.width, np.diff(new, append=len(places))
            first = last
