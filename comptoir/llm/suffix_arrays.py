"""Suffix arrays by induced sorting, on byte arrays.

Every suffix is either smaller or larger than the one after it.  The leftmost smaller suffixes
(those that follow a larger one) are sorted first; one sweep over the first bytes in ascending order
then induces the order of all larger suffixes, and one in descending order that of all smaller ones.  A
sweep handles all suffixes with the same first byte at once.
"""

from __future__ import annotations

import numpy as np


def smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """For each suffix whether it is smaller than the next one; the end of the text is smaller than all."""
    smaller = np.zeros(len(text), bool)
    changes = np.flatnonzero(text[1:] != text[:-1])
    # A suffix in a run of equal bytes compares as the run's last one does.
    runs = np.repeat(text[changes] < text[changes + 1], np.diff(np.r_[-1, changes]))
    smaller[:len(runs)] = runs
    return smaller


class _Buckets:
    """Suffixes waiting in the bucket of their first byte, in the order in which they came."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def deal(self, suffixes: np.ndarray) -> None:
        first = self.text[suffixes]
        order = np.argsort(first, kind="stable")
        suffixes = suffixes[order]
        counts = np.bincount(first, minlength=256)
        ends = np.cumsum(counts)
        for byte in np.flatnonzero(counts).tolist():
            self.waiting[byte].append(suffixes[ends[byte] - counts[byte]:ends[byte]])

    def take(self, byte: int) -> np.ndarray:
        parts, self.waiting[byte] = self.waiting[byte], []
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def _before(suffixes: np.ndarray) -> np.ndarray:
    return suffixes[suffixes > 0] - 1


def induce(text: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in theirs."""
    seeds = _Buckets(text)
    seeds.deal(leftmost)
    larger = _Buckets(text)
    larger.deal(np.array([len(text) - 1], np.int32))  # the end of the text comes before everything
    sorted_larger = []
    for byte in range(256):
        parts, front = [], larger.take(byte)
        while len(front):
            parts.append(front)
            before = _before(front)
            larger.deal(before[text[before] > byte])
            front = before[text[before] == byte]
        larger.deal(_before(seeds.take(byte)))
        sorted_larger.append(np.concatenate(parts) if parts else np.zeros(0, np.int32))
    smaller = _Buckets(text)
    order = []
    for byte in range(255, -1, -1):
        parts, front = [], smaller.take(byte)
        while len(front):
            parts.append(front)
            before = _before(front)
            smaller.deal(before[text[before] < byte])
            front = before[text[before] == byte]
        before = _before(sorted_larger[byte][::-1])
        smaller.deal(before[text[before] < byte])
        order += [*parts, sorted_larger[byte][::-1]]
    return np.concatenate(order)[::-1]


def _names(text: np.ndarray, places: np.ndarray, order: np.ndarray) -> np.ndarray:
    """A number for each substring between neighbouring ``places``, equal for equal ones, in their order."""
    length = np.zeros(len(text), np.int32)
    length[places] = np.diff(np.r_[places, len(text) - 1]) + 1
    same = np.flatnonzero(length[order[1:]] == length[order[:-1]])
    differs = np.ones(len(order), bool)
    depth = 0
    while len(same):
        a, b = order[same], order[same + 1]
        done = length[a] <= depth
        differs[same[done] + 1] = False
        same = same[~done & (text[np.minimum(a + depth, len(text) - 1)] == text[np.minimum(b + depth, len(text) - 1)])]
        depth += 1
    names = np.zeros(len(text), np.int64)
    names[order] = np.cumsum(differs)
    return names[places]


def _ranks(names: np.ndarray, step: int, reach: int) -> np.ndarray:
    """Ranks of the suffixes of ``names``, each name standing for ``step`` of the original ones, by their first ``reach``."""
    if step >= reach or names.max() == len(names):
        return names
    follows = np.zeros(len(names), np.int64)
    follows[:-step] = names[step:]
    pairs = names * (len(names) + 1) + follows
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    ranks = np.empty(len(names), np.int64)
    ranks[order] = np.cumsum(np.r_[True, pairs[1:] != pairs[:-1]])
    return _ranks(ranks, 2 * step, reach)


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """The starts of all suffixes of ``text`` (unsigned bytes) in ascending order.

    With ``depth``, suffixes that agree in their first ``depth`` bytes may come in any order.
    """
    if not len(text):
        return np.zeros(0, np.int32)
    smaller = smaller_suffixes(text)
    places = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(places) > 1:
        leftmost = np.zeros(len(text), bool)
        leftmost[places] = True
        order = induce(text, places)
        names = _names(text, places, order[leftmost[order]])
        # Two leftmost smaller suffixes are at least two bytes apart.
        places = places[np.argsort(_ranks(names, 1, (depth or len(text)) // 2 + 2), kind="stable")]
    return induce(text, places)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each place of ``text`` how many bytes its suffix shares with the one before it in ``order``, up to ``limit``.

    In text order these numbers fall by one from place to place as long as both neighbours move on over
    an equal byte; only where they don't, bytes are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] != before[:-1] + 1) | (before[:-1] < 0) | (text[before[:-1]] != text[:-1])
    at = np.flatnonzero(fresh)
    shared = np.zeros(len(at), np.int64)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(n + 1, "<u8", padded, strides=(1,))
    active = np.flatnonzero(before[at] >= 0)
    # A chain of neighbours that move on together needs its full length, which may be far more than the limit.
    ends = np.r_[at[1:], n]
    while len(active):
        a, b = at[active] + shared[active], before[at[active]] + shared[active]
        room = n - np.maximum(a, b)
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        lowest = (differ & (~differ + np.uint64(1))).astype(np.float64)
        same = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        step = np.minimum(same, room)
        shared[active] += step
        active = active[(step == 8) & (shared[active] < limit + ends[active] - at[active])]
    chain = np.cumsum(fresh) - 1
    return np.clip(shared[chain] - (np.arange(n) - at[chain]), 0, limit)
