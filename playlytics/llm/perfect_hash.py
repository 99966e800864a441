"""A minimal perfect hash: gives every one of n known keys its own number below n."""

from __future__ import annotations

import numpy as np


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well spread 64-bit numbers, different for every level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Levels of bits: a key sits at the first level where it meets no other key.

    Its number is the count of set bits before its own, so that about four bits a
    key are stored.  The keys themselves are kept by number, to tell known from
    unknown ones.
    """

    def __init__(self, keys: np.ndarray):
        left, levels, self.sizes = keys, [], []
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = (_mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            left = left[~alone[at]]
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.sizes.append(size)
        self.words = np.concatenate(levels) if levels else np.empty(0, np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.keys = np.empty(0, np.int64)
        numbers = self._number(keys)
        self.keys = np.empty(len(keys), np.int64)
        self.keys[numbers] = keys

    def _number(self, keys: np.ndarray) -> np.ndarray:
        numbers, todo, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = _mixed(keys[todo], level) % np.uint64(size)
            word, bit = first + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            found = self.words[word] >> bit & np.uint64(1) == 1
            lower = self.words[word[found]] & ((np.uint64(1) << bit[found]) - np.uint64(1))
            numbers[todo[found]] = self.before[word[found]] + np.bitwise_count(lower)
            todo, first = todo[~found], first + size // 64
        return numbers

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of ``keys``; -1 for keys that it wasn't made from."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        numbers = self._number(keys)
        return np.where(self.keys[numbers] == keys, numbers, -1)
