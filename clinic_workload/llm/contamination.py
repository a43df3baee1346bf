"""Benchmark passages in training documents, found with suffix arrays.

Every block of documents gets a suffix array over its words: all places where a
benchmark passage could start, sorted by the words that follow. A binary search for
each suffix of the benchmark finds its verbatim copies in the block, and copies
that continue each other join into the longest match. Places whose first two words
start no benchmark passage can't match and are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_workload.llm.words import SYMBOLS, Words, blocks, mix, words_of

#: Words in a row that count as a copy; a shorter item counts as a whole.
WINDOW = 10
#: Benchmark text searched for in one pass over the documents. A larger benchmark takes more passes.
PASS_BYTES = 8 << 20

_MATCHES = "array<struct<item: string, start: long, length: long>>"


def _suffixes(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    """The next ``length`` words of each start as byte strings that sort as the words do.

    Words past the end of their row are zero.
    """
    ends = words.bounds[np.searchsorted(words.bounds, starts, side="right")]
    keys = np.zeros((len(starts), length), dtype=">u8")
    for k in range(length):
        inside = starts + k < ends
        keys[inside, k] = words.hashes[starts[inside] + k] | np.uint64(1)
    return keys.view(f"S{8 * length}").ravel()


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one, whatever row that is in."""
    following = np.append(hashes[1:], np.uint64(0))
    return mix(hashes * np.uint64(3) + following)


class Passages:
    """The suffixes of some benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window = window
        words = words_of(pa.array([text for _, text in items], pa.string()), SYMBOLS)
        counts = np.diff(words.bounds)
        room = np.repeat(words.bounds[1:], counts) - np.arange(len(words.hashes))
        first = np.arange(len(words.hashes)) == np.repeat(words.bounds[:-1], counts)
        starts = np.flatnonzero((room >= window) | first)
        self.item = words.rows()[starts]
        self.place = starts - words.bounds[self.item]
        self.length = np.minimum(counts[self.item], window)
        self.names = [name for name, _ in items]
        self.low = _suffixes(words, starts, window)
        high = self.low.view(np.uint8).reshape(-1, 8 * window).copy() if len(starts) else np.zeros((0, 8), np.uint8)
        for i in np.flatnonzero(self.length < window):
            high[i, 8 * self.length[i]:] = 255
        self.high = high.view(f"S{8 * window}").ravel() if len(starts) else self.low
        single = self.length == 1
        self.singles = np.unique(words.hashes[starts[single]])
        self.pairs = np.unique(_pairs(words.hashes)[starts[~single]])
        self.filter = np.zeros(1 << 20, dtype=bool)
        self.filter[self.pairs >> np.uint64(44)] = True

    def _possible(self, words: Words) -> np.ndarray:
        pairs = _pairs(words.hashes)
        maybe = np.flatnonzero(self.filter[pairs >> np.uint64(44)])
        found = maybe[np.isin(pairs[maybe], self.pairs)]
        if len(self.singles):
            found = np.union1d(found, np.flatnonzero(np.isin(words.hashes, self.singles)))
        return found

    def matches(self, words: Words) -> tuple[np.ndarray, ...]:
        """Longest matches as (row, item, first word in the row, words), ordered by row."""
        empty = (np.empty(0, np.int64),) * 4
        starts = self._possible(words) if len(words.hashes) and len(self.item) else empty[0]
        if not len(starts):
            return empty
        keys = _suffixes(words, starts, self.window)
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        low, high = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        copies = high - low
        which = np.repeat(np.arange(len(copies)), copies)
        at = np.arange(len(which)) - np.repeat(np.cumsum(copies) - copies, copies) + low[which]
        start, item, length = starts[at], self.item[which], self.length[which]
        shift = start - self.place[which]
        order = np.lexsort((start, shift, item))
        start, item, length, shift = start[order], item[order], length[order], shift[order]
        row = np.searchsorted(words.bounds, start, side="right") - 1
        if not len(start):
            return empty
        new = np.ones(len(start), dtype=bool)
        new[1:] = (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (row[1:] != row[:-1]) | \
            (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start)) - 1
        row, item, begin = row[first], item[first], start[first]
        size = start[last] + length[last] - begin
        order = np.lexsort((begin, row))
        return row[order], item[order], (begin - words.bounds[row])[order], size[order]


def _passes(benchmark: DataFrame, pass_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """Distinct benchmark items in lists of bounded size."""
    part, size = [], 0
    items = benchmark.filter(F.col("text").isNotNull() & F.col("item_id").isNotNull())
    for row in items.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        part.append(tuple(row))
        size += len(row.text)
        if size >= pass_bytes:
            yield part
            part, size = [], 0
    if part:
        yield part


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` and ``matches``.

    ``matches`` lists the longest verbatim copies of benchmark text as item, first
    word and number of words; ``n_hit`` counts the words inside any of them. Words are
    runs of letters and digits, A-Z lower-cased. Null and empty texts have no words;
    benchmark rows without text, words or id match nothing. All columns are kept, but
    for own columns of these three names.
    """
    documents = documents.drop("n_words", "n_hit", "matches")
    kept = len(documents.columns)
    result = documents.withColumn("n_words", F.lit(0).cast("long")) \
        .withColumn("matches", F.array().cast(_MATCHES))
    text, schema = documents.columns.index("text"), result.schema
    kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
    for items in [*_passes(benchmark, pass_bytes)] or [[]]:
        shared = documents.sparkSession.sparkContext.broadcast(Passages(items, window))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = shared.value
            for batch in batches:
                for block in blocks(batch, "text"):
                    words = words_of(block.column(text), SYMBOLS)
                    row, item, start, size = passages.matches(words)
                    found = pa.StructArray.from_arrays(
                        [pa.array([passages.names[i] for i in item], pa.string()), pa.array(start), pa.array(size)],
                        fields=list(kind.value_type))
                    bounds = np.searchsorted(row, np.arange(block.num_rows + 1)).astype(np.int32)
                    matches = pa.ListArray.from_arrays(pa.array(bounds), found, type=kind)
                    if pa.compute.sum(pa.compute.list_value_length(block.column(kept + 1))).as_py():
                        matches = pa.array([a + b for a, b in zip(block.column(kept + 1).to_pylist(),
                                                                  matches.to_pylist())], kind)
                    yield pa.RecordBatch.from_arrays(
                        [*block.columns[:kept], pa.array(np.diff(words.bounds)), matches], schema.names)

        result = result.mapInArrow(search, schema)
    covered = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("a"),
                                                                (m["start"] + m["length"]).alias("b")))),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, m: F.struct(F.greatest(s["end"], m["b"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0).cast("long"), m["b"] - F.greatest(s["end"], m["a"])))
                              .alias("n")),
        lambda s: s["n"])
    return result.withColumn("n_hit", covered)


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    return (benchmark_matches(documents, benchmark).filter(F.col("n_hit") == 0)
            .select(*documents.columns))
