"""Nearest neighbours by inner product with a forest of hash prefixes.

Every tree gives each vector a long string of bits, one per random hyperplane, and
keeps the strings sorted. A query descends in all trees to the vectors that share its
longest prefixes, then climbs in all trees at once, to ever shorter prefixes, until it
has met enough candidates. Those are scored exactly.

Vectors are dealt into blocks of bounded size, each with its own forest; every query
visits every block, and the nearest of all blocks are merged. Queries come in groups of
bounded size as well, so no task grows with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 48
BLOCK_VECTORS = 20_000
#: Queries that a task holds at once.
GROUP_QUERIES = 100_000
#: Share of a block that a query meets at least, unless its prefixes end earlier.
CANDIDATE_SHARE = 0.35
_BITS = 32
_QUERIES = 256


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite parts that aren't zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted hash strings of some vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.planes = rng.normal(size=(vectors.shape[1], trees * _BITS)).astype(np.float32)
        strings = self.strings(vectors)
        self.order = [np.argsort(tree, kind="stable") for tree in strings.T]
        self.sorted = [tree[order] for tree, order in zip(strings.T, self.order)]
        self.size = len(vectors)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """A string of bits per vector and tree, as numbers that sort alike."""
        out = np.empty((len(vectors), self.planes.shape[1] // _BITS), np.uint64)
        weights = np.uint64(1) << np.arange(_BITS, dtype=np.uint64)[::-1]
        for at in range(0, len(vectors), 4096):
            bits = vectors[at:at + 4096].astype(np.float32) @ self.planes > 0
            out[at:at + 4096] = (bits.reshape(len(bits), -1, _BITS) * weights).sum(axis=2, dtype=np.uint64)
        return out

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, which vectors it meets, as a mask."""
        strings = self.strings(queries)
        deepest = min(_BITS, self.size.bit_length() + 2)
        low = np.empty((deepest + 1, *strings.shape), np.int64)
        high = np.empty_like(low)
        for depth in range(deepest + 1):
            rest = np.uint64(_BITS - depth)
            first = strings >> rest << rest
            last = first + (np.uint64(1) << rest)
            for t in range(strings.shape[1]):
                low[depth, :, t] = np.searchsorted(self.sorted[t], first[:, t])
                high[depth, :, t] = np.searchsorted(self.sorted[t], last[:, t])
        meetings = (high - low).sum(axis=2)
        expected = self.size * -np.expm1(-meetings / self.size)
        start = np.maximum((expected >= least).sum(axis=0) - 1, 0)
        for q in range(len(queries)):
            met = np.zeros(self.size, dtype=bool)
            for depth in range(start[q], -1, -1):
                for order, a, b in zip(self.order, low[depth, q].tolist(), high[depth, q].tolist()):
                    met[order[a:b]] = True
                if np.count_nonzero(met) >= least:
                    break
            yield met


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
             share: float, trees: int) -> Iterator[tuple]:
    """The k best candidates of each query, ties to the smaller id."""
    forest = Forest(vectors, trees)
    least = min(len(vectors), max(50 * k, math.ceil(share * len(vectors))))
    rough = vectors.astype(np.float32)
    for at in range(0, len(queries), _QUERIES):
        some = queries[at:at + _QUERIES]
        asked = some.astype(np.float32)
        margin = 1e-5 * np.abs(some).sum(axis=1) * np.abs(rough).max()
        for q, met in enumerate(forest.candidates(some, least)):
            met &= ids != query_ids[at + q]
            found = np.flatnonzero(met)
            if len(found) > k:
                rank = rough[found] @ asked[q]
                found = found[rank >= np.partition(rank, -k)[-k] - margin[q]]
            exact = (vectors[found] * some[q]).sum(axis=1)
            best = np.lexsort((ids[found], -exact))[:k]
            yield from zip([query_ids[at + q]] * len(best), ids[found[best]], exact[best])


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, trees: int = TREES,
                       block_vectors: int = BLOCK_VECTORS, candidate_share: float = CANDIDATE_SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest found of each row where ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows with a null, zero or non-finite
    vector take no part. Vectors are compared with those of their own length. Among equally
    near vectors the smaller ids come first. Repeated rows each take part, but never as a
    neighbour of a row with their own id. Other columns are ignored.
    """
    rows = vectors.filter(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    rows = rows.withColumn("length", F.size("embedding"))
    sizes = rows.groupBy("length").agg(F.ceil(F.count("*") / block_vectors).cast("int").alias("blocks"),
                                       F.ceil(F.count_if(queries) / GROUP_QUERIES).cast("int").alias("groups"))
    rows = rows.join(sizes.filter("groups > 0"), "length")
    place, all_of = F.xxhash64("vec_id"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    key, columns = ["length", "block", "group"], ["vec_id", "embedding", "length"]
    # Columns of their own, as both sides of the search come from the same rows.
    asked = rows.filter(queries).select(*[F.col(c).alias(c) for c in columns], all_of("blocks").alias("block"),
                                        F.pmod(place, "groups").cast("int").alias("group"))
    rows = rows.select(*columns, F.pmod(place, "blocks").cast("int").alias("block"),
                       all_of("groups").alias("group"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            ids = table.column("vec_id").to_numpy()
            flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return ids, flat.astype(np.float64).reshape(len(ids), -1)
        found = []
        if left.num_rows and right.num_rows:
            found = list(_nearest(*arrays(left), *arrays(right), k, candidate_share, trees))
        query, near, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(near, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    found = asked.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
