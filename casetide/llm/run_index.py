"""A run-length index of many short texts, from which all long matches among them follow."""

from __future__ import annotations

import numpy as np

# A key holds seven letters of nine bits; 0 stands for the end of a text.
KEY_LETTERS = 7


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class RunIndex:
    """The ends of the runs of equal letters in a collection's Burrows-Wheeler transform.

    Sorted suffixes whose preceding letters are equal stay neighbours when both
    begin one letter earlier. So it is enough to keep, where a run of equal
    letters ends, the suffix behind it (``places``), its neighbour (``others``) and
    how long both agree (``common``), in order of place. From one place to the next
    the neighbour moves along, and the match gets shorter by one with each letter. Repetitive
    collections have few runs.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        """``letters`` are the bytes of all texts, which have the given ``lengths``, none of them 0."""
        self.ends = np.repeat(np.cumsum(lengths), lengths)
        self.size = len(letters)
        self._keys = self._first_letters(letters)
        order = self._sorted_suffixes(int(lengths.max(initial=0)))
        begins = np.zeros(self.size, bool)
        begins[np.cumsum(lengths) - lengths] = True
        before = letters[order - 1]
        border = (before[1:] != before[:-1]) | begins[order[1:]] | begins[order[:-1]]
        places, others = order[1:][border], order[:-1][border]
        in_text = np.argsort(places)
        self.places, self.others = places[in_text], others[in_text]
        self.common = self._agreement(self.places, self.others)

    def _first_letters(self, letters: np.ndarray) -> np.ndarray:
        keys, left = np.zeros(self.size, np.int64), self.ends - np.arange(self.size)
        padded = np.append(letters, np.zeros(KEY_LETTERS, np.uint8)).astype(np.int64) + 1
        for k in range(KEY_LETTERS):
            keys = keys << 9 | np.where(left > k, padded[k:k + self.size], 0)
        return keys

    def _sorted_suffixes(self, longest: int) -> np.ndarray:
        """All places in order of the texts that begin there, by doubling the number of letters compared; ties by place."""
        order = np.argsort(self._keys, kind="stable")
        sorted_keys = self._keys[order]
        fresh = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
        ranks = np.empty(self.size, np.int64)
        ranks[order] = np.maximum.accumulate(np.where(fresh, np.arange(self.size), 0))
        open_, depth = order[~(fresh & np.append(fresh[1:], True)[:self.size])], KEY_LETTERS
        while len(open_) and depth < longest:
            after = open_ + depth
            rest = np.where(after < self.ends[open_], ranks[np.minimum(after, self.size - 1)] + 1, 0)
            keys = ranks[open_] << 32 | rest
            by_key = np.argsort(keys, kind="stable")
            open_, keys = open_[by_key], keys[by_key]
            at = np.arange(len(keys))
            new_rank, fresh = (np.append(True, x[1:] != x[:-1]) for x in (keys >> 32, keys))
            group, own = (np.maximum.accumulate(np.where(new, at, 0)) for new in (new_rank, fresh))
            ranks[open_] = (keys >> 32) + own - group
            open_, depth = open_[~(fresh & np.append(fresh[1:], True))], 2 * depth
        return np.argsort(ranks, kind="stable")

    def _agreement(self, places: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many letters the texts from two places on have in common."""
        common, open_ = np.zeros(len(places), np.int64), np.arange(len(places))
        room = np.minimum(self.ends[places] - places, self.ends[others] - others)
        while len(open_):
            differ = self._keys[places[open_] + common[open_]] ^ self._keys[others[open_] + common[open_]]
            common[open_] += sum((differ >> 9 * k == 0).astype(np.int64) for k in range(KEY_LETTERS))
            open_ = open_[(differ == 0) & (common[open_] < room[open_])]
        return np.minimum(common, room)

    def long_matches(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Every place from which ``least`` letters or more also stand elsewhere, ascending, and one such other place."""
        upto = np.append(self.places[1:], self.size)
        counts = np.clip(np.minimum(self.common - least + 1, upto - self.places), 0, None)
        return _ranges(self.places, counts), _ranges(self.others, counts)

    def repeats(self, least: int) -> np.ndarray:
        """Every place whose next ``least`` letters also stand at an earlier one, ascending.

        Equal strings are neighbours, so the matches chain them; each chain is followed to its end.
        """
        places, others = self.long_matches(least)
        leads = np.arange(self.size)
        leads[places] = others
        every = np.union1d(places, others)
        while (further := leads[leads[every]]).tobytes() != leads[every].tobytes():
            leads[every] = further
        first = np.arange(self.size)
        first[leads[every[::-1]]] = every[::-1]
        return every[first[leads[every]] < every]
