"""A run-compressed Burrows-Wheeler index of many byte strings, for finding what they share.

The suffixes of all strings are put in order. The bytes that precede them, read in that order, are the
Burrows-Wheeler transform. In similar strings it consists of few long runs. Inside a run, a suffix and the one before
it in order follow the same byte, so their match is the match of the suffixes that begin with that byte, less one.
Therefore only the suffixes at the borders of runs are kept, each with its neighbour and the length of their match;
the matches of all others follow from these while reading along the strings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def suffix_order(words: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All places in order of the string from there to its end in ``stops``; equal ones in order of place.

    ``words`` are the first eight bytes from each place on. The length by which places are sorted doubles in each
    round, and only places that are still tied are sorted again. A place's rank is the first row of its tie.
    """
    size, known = len(words), 8
    order = np.argsort(words)
    rank = np.empty(size, np.int64)
    rows, keys = np.arange(size), words[order]
    while True:
        opens = np.r_[True, keys[1:] != keys[:-1]]
        rank[order[rows]] = rows[np.maximum.accumulate(np.where(opens, np.arange(len(rows)), 0))]
        rows = rows[~(opens & np.r_[opens[1:], True])]
        if not len(rows):
            return order
        tied = order[rows]
        follow = np.where(stops[tied] - tied > known, rank[np.minimum(tied + known, size - 1)], tied - size)
        keys = rank[tied] * (2 * size) + follow
        again = np.argsort(keys)
        order[rows], keys = tied[again], keys[again]
        known *= 2


def match_lengths(words: np.ndarray, stops: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the strings from ``a`` and from ``b`` on have in common."""
    most = np.minimum(stops[a] - a, stops[b] - b)
    found = np.zeros(len(a), np.int64)
    open_ = np.flatnonzero(most > 0)
    while len(open_):
        differ = words[a[open_] + found[open_]] ^ words[b[open_] + found[open_]]
        found[open_] += sum((differ < np.uint64(1 << (8 * i))).astype(np.int64) for i in range(8))
        open_ = open_[(differ == 0) & (found[open_] < most[open_])]
    return np.minimum(found, most)


@dataclass
class RunLengthIndex:
    """The suffixes at the starts of runs: their ``places`` in the joined strings, in order, the place of each one's
    ``neighbours`` in suffix order, and the ``lengths`` of their matches."""

    size: int
    places: np.ndarray
    neighbours: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, strings: list[bytes]) -> RunLengthIndex:
        """The index of non-empty UTF-8 strings. Matches end where a string ends."""
        lengths = np.array([len(s) for s in strings])
        stops = np.repeat(np.cumsum(lengths), lengths)
        # UTF-8 has no byte 255, so 0 is free to mark the end.
        data = np.r_[np.frombuffer(b"".join(strings), np.uint8) + np.uint8(1), np.zeros(7, np.uint8)]
        beyond = (8 * np.maximum(8 - (stops - np.arange(len(stops))), 0)).astype(np.uint64)
        words = np.ndarray((len(stops),), ">u8", data, strides=(1,)).astype(np.uint64) >> beyond << beyond
        order = suffix_order(words, stops)
        before = np.r_[np.int16(0), data[: len(stops) - 1]].astype(np.int16)
        before[np.cumsum(lengths) - lengths] = -1
        transform = before[order]
        heads = np.flatnonzero((transform[1:] != transform[:-1]) | (transform[1:] < 0)) + 1
        places, neighbours = np.r_[order[0], order[heads]], np.r_[order[0], order[heads - 1]]
        matched = np.r_[0, match_lengths(words, stops, order[heads], order[heads - 1])]
        by_place = np.argsort(places)
        return cls(len(stops), places[by_place], neighbours[by_place], matched[by_place])

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """For each place in the joined strings its neighbour in suffix order, and the length of their match.

        Equal substrings are neighbours of neighbours: whoever follows matches of at least their length from any of
        them ends at the same place.
        """
        sample = np.repeat(np.arange(len(self.places)), np.diff(np.r_[self.places, self.size]))
        passed = np.arange(self.size) - self.places[sample]
        return self.neighbours[sample] + passed, self.lengths[sample] - passed
