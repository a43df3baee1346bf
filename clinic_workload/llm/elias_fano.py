"""Elias-Fano coded sequences and an n-gram trie built of them, for numpy batches of queries."""

from __future__ import annotations

import tempfile

import numpy as np


def mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in a memory-mapped file of its own, which goes with the last reference to it."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        out = np.memmap(file, values.dtype, "w+", shape=values.shape)
    out[:] = values
    return out


class EliasFano:
    """An ascending sequence of numbers: low bytes as they are, high parts in unary.

    Element i sets bit ``high + i``, so the elements with one high part are the ones
    between two zeros of the bit string.
    """

    def __init__(self, values: np.ndarray):
        n = max(1, len(values))
        top = int(values[-1]) if len(values) else 0
        self.size = len(values)
        width = next(w for w in (0, 1, 2, 4, 8) if w == 8 or top >> (8 * w) <= n)
        self.shift = np.uint64(min(63, 8 * width))
        self.low = mapped(values.astype(f"u{width}")) if width else None
        high = (values >> self.shift).astype(np.int64) + np.arange(len(values))
        words = np.zeros(((int(high[-1]) if len(values) else 0) >> 6) + 2, np.uint64)
        np.bitwise_or.at(words, high >> 6, np.uint64(1) << (high & 63).astype(np.uint64))
        self.words = mapped(words)
        ones = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
        self.zeros = mapped((64 * np.arange(len(ones)) - ones).astype(np.int64))

    def _zero(self, rank: np.ndarray) -> np.ndarray:
        """Position of the zero with each rank (from 0)."""
        word = np.minimum(np.searchsorted(self.zeros, rank, side="right") - 1, len(self.words) - 1)
        rest = rank - self.zeros[word]
        bits, at = ~self.words[word], np.zeros(len(rank), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
            skip = rest >= inside
            rest -= inside * skip
            bits = np.where(skip, bits >> np.uint64(half), bits)
            at += half * skip
        return 64 * word + at

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """Elements by place: the high part is the number of zeros before the element's bit."""
        ones = 64 * np.arange(len(self.zeros)) - self.zeros
        word = np.searchsorted(ones, at, side="right") - 1
        rest, bits, place = at - ones[word], self.words[word], np.zeros(len(at), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
            skip = rest >= inside
            rest -= inside * skip
            bits = np.where(skip, bits >> np.uint64(half), bits)
            place += half * skip
        high = (64 * word + place - at).astype(np.uint64) << self.shift
        return high if self.low is None else high | self.low[at].astype(np.uint64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, or -1: a search among the elements with its high part."""
        high = (values >> self.shift).astype(np.int64)
        reach = int(self.zeros[-1])
        inside = high < reach
        high = np.where(inside, high, 0)
        last = self._zero(high) - high
        first = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) - high + 1, 0)
        first, last = np.minimum(first, self.size), np.minimum(last, self.size)
        if self.low is None:
            return np.where(inside & (first < last), first, -1)
        low = (values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(self.low.dtype)
        a, b = first, last.copy()
        while (open_ := a < b).any():
            middle = (a + b) >> 1
            less = open_ & (self.low[np.minimum(middle, self.size - 1)] < low)
            a = np.where(less, middle + 1, a)
            b = np.where(open_ & ~less, middle, b)
        found = inside & (a < last)
        found[found] = self.low[a[found]] == low[found]
        return np.where(found, a, -1)


class TrieLevel:
    """One level of a trie: for each place in the level above, the words seen behind it.

    Successors are numbered relative to their context, at its place times the count of
    words, so that the whole level ascends and one sequence holds it. ``scores`` are
    kept in 16 bits.
    """

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, scores: np.ndarray, words: int):
        self.width = np.uint64(max(1, words))
        keys = contexts.astype(np.uint64) * self.width + successors.astype(np.uint64)
        order = np.argsort(keys)
        self.successors = EliasFano(keys[order])
        self.least = float(scores.min()) if len(scores) else 0.0
        self.step = max((float(scores.max()) - self.least) / 65535, 1e-12) if len(scores) else 1.0
        self.codes = mapped(np.round((scores[order] - self.least) / self.step).astype(np.uint16))

    def find(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of n-grams in this level, or -1, and their scores (0 for absent ones)."""
        at = np.full(len(words), -1)
        for start in range(0, len(words), 1 << 18):  # a search takes many times the memory of its queries
            known = start + np.flatnonzero(contexts[start:start + (1 << 18)] >= 0)
            at[known] = self.successors.find(contexts[known].astype(np.uint64) * self.width
                                             + words[known].astype(np.uint64))
        found, scores = at >= 0, np.zeros(len(at))
        scores[found] = self.least + self.step * self.codes[at[found]]
        return at, scores
