"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word hash is a polynomial over the word's UTF-8 bytes, so that any word's value
follows from two prefix sums and no Python string is made. Words are told apart by
bytes alone, which is exact here: every separator is ASCII, and all bytes of other
characters count as parts of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: An odd multiplier and its inverse modulo 2**64.
_P = 0x9E3779B97F4A7C15 | 3
_P_INVERSE = pow(_P, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240305)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that separate words: white space only, or everything but letters and digits.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

#: Text handled at once; temporary arrays take about 60 times this size.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """Words of consecutive rows: hashes, byte positions, and each row's first word."""

    hashes: np.ndarray   # uint64, one per word
    starts: np.ndarray   # first byte of each word in ``data``
    ends: np.ndarray     # byte after each word
    bounds: np.ndarray   # row i has the words bounds[i]:bounds[i + 1]
    data: np.ndarray     # the bytes of all rows that were read

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``size`` words within a row, and its first word.

        A row with fewer words, but not none, is one run of its own length.
        """
        n, counts = len(self.hashes), np.diff(self.bounds)
        if not n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        value = np.zeros(n, np.uint64)
        for k in range(size):
            value[: n - k] = value[: n - k] * np.uint64(_P) + self.hashes[k:] if k < n else value
        room = np.repeat(self.bounds[1:], counts) - np.arange(n)
        whole = room >= size
        firsts = [np.flatnonzero(whole)]
        values = [mix(value[firsts[0]])]
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            firsts.append(self.bounds[short])
            values.append(np.array([run_hash(self.hashes[self.bounds[i]:self.bounds[i + 1]]) for i in short],
                                   dtype=np.uint64))
        return np.concatenate(values), np.concatenate(firsts)


def run_hash(hashes: np.ndarray) -> int:
    """Hash of one run of words; runs of different lengths differ."""
    value = 0
    for h in hashes.tolist():
        value = (value * _P + h) & 0xFFFFFFFFFFFFFFFF
    return int(mix(np.array([value], dtype=np.uint64))[0])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's end points; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and offsets[-1] else \
        np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``size`` bytes of text; a longer text comes alone."""
    index = batch.schema.get_field_index(column)
    _, ends = text_bytes(batch.column(index))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def words_of(column: pa.Array, separators: np.ndarray = SPACE, lower: bool = True) -> Words:
    """All words of a string column, A-Z lower-cased unless told otherwise."""
    data, ends = text_bytes(column)
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = ends[:-1][ends[:-1] < n]
    begins[row_starts] = inside[row_starts]
    stops = np.zeros(n + 1, dtype=bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    cuts = row_starts[row_starts > 0]
    stops[cuts] |= inside[cuts - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    powers, inverses = _powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[last] - sums[first]) * inverses[first])
    return Words(hashes, first, last, np.searchsorted(first, ends), data)


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, kept for the next block."""
    if len(_POWERS[0]) <= n:
        size = max(n + 1, BLOCK_BYTES * 5 // 4)
        for i, base in enumerate((_P, _P_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS
