"""Suffix arrays in numpy.

``suffix_array`` refines a first order by seven bytes, doubling the compared
length each round; as Larsson and Sadakane do, a round only sorts positions
whose group is not settled yet.  ``common_prefixes`` is Kasai's rule without
his loop: where a suffix and its neighbour are preceded by equal bytes, the
common length is one less than that of the position before, so only the other
positions are compared byte by byte.
"""

from __future__ import annotations

import numpy as np

_WORD = 7   # bytes compared at once, nine bits each: zero stands for the end of the text
_BITS = 9


def _words(text: np.ndarray) -> np.ndarray:
    """The next seven bytes at each position, the first most significant."""
    coded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(_WORD, np.uint64)])
    out = coded[:len(text)].copy()
    for k in range(1, _WORD):
        out <<= np.uint64(_BITS)
        out |= coded[k: k + len(text)]
    return out


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal sorted keys begins."""
    out = np.ones(len(keys[0]), bool)
    out[1:] = False
    for key in keys:
        out[1:] |= key[1:] != key[:-1]
    return out


def _unsettled(heads: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~(heads & np.append(heads[1:], True)))


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions in suffix order, and each position's place in it."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = _words(text)
    order = np.argsort(words, kind="stable")
    heads = _heads(words[order])
    # A group's rank is the place of its first member, from 1; 0 is the end.
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0)) + 1
    places, length = _unsettled(heads), _WORD
    while len(places):
        members = order[places]
        keys = rank[members] * (n + 1) + rank[np.minimum(members + length, n)]
        sort = np.argsort(keys, kind="stable")
        members, heads = members[sort], _heads(keys[sort])
        order[places] = members
        rank[members] = places[np.maximum.accumulate(np.where(heads, np.arange(len(places)), 0))] + 1
        places, length = places[_unsettled(heads)], 2 * length
    return order, rank[:n] - 1


def common_prefixes(text: np.ndarray, order: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each entry of the suffix array, the length it has in common with the
    entry before it (0 for the first)."""
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int64)
    before = np.where(place > 0, order[place - 1], -1)
    at = np.arange(n)
    # The neighbour is the one that the position before had, moved by one, and
    # the two of them begin alike.
    follows = (at > 0) & (before > 0) & (before[at - 1] + 1 == before) & (text[at - 1] == text[before - 1])
    compare = np.flatnonzero(~follows & (before >= 0))
    lengths = np.zeros(n, np.int64)
    words = np.append(_words(text), np.uint64(0))
    mine, other, own = compare, before[compare], compare
    while len(own):
        differ = words[mine] ^ words[other]
        same = sum((differ < np.uint64(1 << _BITS * k)).astype(np.int64) for k in range(_WORD))
        lengths[own] += same
        more = same == _WORD
        mine, other, own = mine[more] + _WORD, other[more] + _WORD, own[more]
    source = np.maximum.accumulate(np.where(follows, 0, at))
    return np.maximum(lengths[source] - (at - source), 0)[order]
