"""An index of a sequence of words that finds longer phrases from shorter ones.

The sequence is held as numbers, 0 between pieces. Its places are sorted by the words
that follow (and, for the other direction, by those before), up to a fixed depth. All
places of a phrase then lie next to each other. Which word comes before each of them
leads to the places of every longer phrase, as in a search by Burrows-Wheeler transform.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

from keyweave.llm.csr import expand


class Direction:
    """Places in the order of the words from each on, and the words one step before them."""

    def __init__(self, words: np.ndarray, depth: int):
        known, order = 1, np.argsort(words, kind="stable")
        rank = words.astype(np.int64)
        while known < depth:    # the order by 2k words follows from that by k words
            ahead = np.concatenate((rank[known:], np.zeros(min(known, len(rank)), np.int64)))
            both = rank * (rank.max(initial=0) + 1) + ahead
            order = np.argsort(both, kind="stable")
            rank = np.empty(len(both), np.int64)
            rank[order] = np.cumsum(np.diff(both[order], prepend=both[order[:1]]) > 0)
            known *= 2
        self.before = words[order - 1]
        self.steps = self.before.astype(np.int64) * len(words) + np.arange(len(words))
        self.steps.sort()

    def place(self, word: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where the places of ``word`` + phrase begin, when those of the phrase begin at ``first``."""
        return np.searchsorted(self.steps, word * len(self.before) + first)


class Phrases(NamedTuple):
    """Phrases of one length, with their places in both directions."""
    words: np.ndarray      # a row for each phrase
    ahead: np.ndarray
    back: np.ndarray
    count: np.ndarray


class WordIndex:
    """``words`` begins and ends with 0. Phrases of up to ``depth`` words can be found."""

    def __init__(self, words: np.ndarray, depth: int):
        self.words, self.depth = words, depth
        self.counts = np.bincount(words, minlength=1)

    @cached_property
    def ahead(self) -> Direction:
        return Direction(self.words, self.depth)

    @cached_property
    def back(self) -> Direction:
        return Direction(self.words[::-1], self.depth)

    def single(self) -> Phrases:
        """All words, in order of their numbers."""
        first = np.cumsum(self.counts) - self.counts
        found = np.flatnonzero(self.counts[1:]) + 1
        return Phrases(found[:, None], first[found], first[found], self.counts[found])

    def _longer(self, side: Direction, first: np.ndarray, other: np.ndarray, count: np.ndarray):
        """Every word that stands before a phrase on this side: the phrase's row, the word, where
        the places of both begin on this side and on the other one, and how many there are."""
        size = len(self.counts)
        found = np.repeat(np.arange(len(count)), count) * size + side.before[expand(first, count)]
        found.sort()
        new = np.flatnonzero(np.diff(found, prepend=-1))
        phrase, word = found[new] // size, found[new] % size
        # On the other side, a phrase's places are sorted by the very word that is added here.
        there = other[phrase] + new - (np.cumsum(count) - count)[phrase]
        times = np.diff(new, append=len(found))
        real = word > 0
        phrase, word, there, times = phrase[real], word[real], there[real], times[real]
        return phrase, word, side.place(word, first[phrase]), there, times

    def add_before(self, p: Phrases) -> Phrases:
        """All phrases one word longer at the start."""
        phrase, word, ahead, back, count = self._longer(self.ahead, p.ahead, p.back, p.count)
        return Phrases(np.column_stack((word, p.words[phrase])), ahead, back, count)

    def add_after(self, p: Phrases) -> Phrases:
        """All phrases one word longer at the end."""
        phrase, word, back, ahead, count = self._longer(self.back, p.back, p.ahead, p.count)
        return Phrases(np.column_stack((p.words[phrase], word)), ahead, back, count)
