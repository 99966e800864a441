"""Deep-shallow sorting of suffixes to a fixed depth.

Suffixes are first sorted by multikey quicksort, eight bytes at a time, to a
shallow depth.  Groups that are still equal there mostly share long prefixes, on
which more comparisons would be wasted: a blind trie orders them, descending by
branching bytes alone and comparing each suffix once with a single other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

KEY_BYTES = 8


def _keys(data: np.ndarray) -> np.ndarray:
    """At every position, the next eight bytes as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        padded = (padded[:-width] << np.uint64(8 * width)) | padded[width:]
    return padded


class BlindTrie:
    """Strings of one length, with the items that have them."""

    def __init__(self, text: bytes, item: int) -> None:
        self.root: list = [None, text, [item]]  # leaf: None, text, items; branch: depth, children by byte

    def insert(self, text: bytes, item: int) -> None:
        node = self.root
        while node[0] is not None:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = node[1]
        if other == text:
            node[2].append(item)
            return
        shared = next(i for i, (a, b) in enumerate(zip(text, other, strict=True)) if a != b)
        node = self.root
        while node[0] is not None and node[0] < shared:
            node = node[1][text[node[0]]]
        leaf = [None, text, [item]]
        if node[0] == shared:
            node[1][text[shared]] = leaf
        else:
            node[:] = [shared, {other[shared]: list(node), text[shared]: leaf}]

    def in_order(self) -> Iterator[list[int]]:
        """Items of each distinct string, strings in byte order."""
        open_nodes = [self.root]
        while open_nodes:
            node = open_nodes.pop()
            if node[0] is None:
                yield node[2]
            else:
                open_nodes += [node[1][byte] for byte in sorted(node[1], reverse=True)]


def sorted_classes(data: bytes, starts: np.ndarray, depth: int, shallow: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns their places in ``starts`` in sorted order, and for each of these
    whether it begins a new string.  ``depth`` is at least ``shallow``, a multiple
    of eight, and every suffix has ``depth`` bytes.
    """
    keys = _keys(np.frombuffer(data, np.uint8))
    order, begins = np.arange(len(starts)), np.zeros(len(starts), bool)
    begins[:1] = True
    tied = np.arange(len(starts))  # places in ``order`` whose group has other members
    for at in range(0, shallow, KEY_BYTES):
        group, key = np.cumsum(begins[tied]), keys[starts[order[tied]] + at]
        by_key = np.lexsort((key, group))
        order[tied], key = order[tied][by_key], key[by_key]
        begins[tied[1:]] |= key[1:] != key[:-1]
        alone = begins[tied] & np.append(begins[tied[1:]], True)
        tied = tied[~alone]
    for a, b in pairwise([*np.flatnonzero(begins[tied]).tolist(), len(tied)]):
        members = order[tied[a:b]].tolist()
        offsets = starts[members].tolist()
        trie = BlindTrie(data[offsets[0] + shallow : offsets[0] + depth], members[0])
        for item, offset in zip(members[1:], offsets[1:], strict=True):
            trie.insert(data[offset + shallow : offset + depth], item)
        place = int(tied[a])
        for items in trie.in_order():
            order[place : place + len(items)] = items
            begins[place] = True
            place += len(items)
    return order, begins
