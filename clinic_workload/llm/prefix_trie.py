"""The tree of shared beginnings of conversations.

Each distinct sequence of first turns is a node; its members are the conversations that
start with it. Sorted by their turns, the members of a node are neighbours. With the
lengths of the beginnings that neighbours share, and a sparse table of their minima, the
first and last member of any node are found by two binary searches, independently of all
other nodes.

Conversations with equal turns are one row here. The sorted rows are dealt into ranges,
and each range finds its own part of every node. Only nodes that reach across a border of
ranges, a few per border, have parts in several ranges and are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinic_workload.llm.tables import stored

#: Bytes of a turn's code: 12 of a digest of role and text, then 4 for the text's length.
CODE_BYTES = 16
#: Turns of distinct conversations that one task holds, about.
RANGE_TURNS = 500_000
#: Bits of a conversation id that differ within one piece of a list of ids.
LISTED_BITS = 10
NODE = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def turn_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, path`` of every conversation: the codes of its turns in a row."""
    role, text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    code = F.concat(F.substring(digest, 1, 2 * CODE_BYTES - 8), F.lpad(F.hex(F.length(text)), 8, "0"))
    paths = (turns.select("conv_id", F.struct("turn", code.alias("code")).alias("turn")).groupBy("conv_id")
             .agg(F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["code"], "")).alias("path")))
    return (conversations.select("conv_id").filter("conv_id is not null").distinct().join(paths, "conv_id", "left")
            .withColumn("path", F.coalesce("path", F.lit(b""))))


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from rows sorted by path and range of ids; the list of ids is only hashed, never held."""
    path, state = None, None
    for batch in batches:
        rows = []
        for at, ids, n, first in zip(*(batch.column(c).to_pylist() for c in ("path", "ids", "n", "conv_id"))):
            if at == path:
                state[0].update(f",{ids}".encode())
                state[1] += n
            else:
                if path is not None:
                    rows.append((path, state[1], state[2], state[0].hexdigest()))
                path, state = at, [hashlib.sha256(ids.encode()), n, first]
        yield _path_rows(rows)
    if path is not None:
        yield _path_rows([(path, state[1], state[2], state[0].hexdigest())])


def _path_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["path", "n", "conv_id", "ends_sha256"])


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Per distinct path: number of conversations, smallest id, and the hash of their sorted ids."""
    pieces = paths.groupBy("path", F.shiftright("conv_id", LISTED_BITS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"),
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    return (pieces.repartition("path").sortWithinPartitions("path", "range")
            .mapInArrow(_end_hashes, "path binary, n long, conv_id long, ends_sha256 string"))


def _shared_turns(one: bytes | None, other: bytes | None) -> int:
    """Turns that two paths have in common at their start; -1 if one is missing."""
    if one is None or other is None:
        return -1
    size = min(len(one), len(other)) // CODE_BYTES
    a, b = (np.frombuffer(x, np.uint64, size * 2).reshape(-1, 2) for x in (one, other))
    differ = (a != b).any(axis=1)
    return int(differ.argmax()) if differ.any() else size


def with_borders(rows: DataFrame) -> DataFrame:
    """Rows with the turns that their range's first and last path share with the neighbouring ranges."""

    @F.pandas_udf("long")
    def shared(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([_shared_turns(a, b) for a, b in zip(one, other)])

    in_order = Window.orderBy("part")
    borders = (rows.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .withColumns({"previous": F.lag("last").over(in_order), "next": F.lead("first").over(in_order)})
               .select("part", shared("previous", "first").alias("before"), shared("last", "next").alias("after")))
    return rows.join(borders, "part")


class Minima:
    """Sparse table: minima over all runs whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 * (half := 1 << (len(self.rows) - 1)) <= len(values):
            self.rows.append(np.minimum(self.rows[-1][:-half], self.rows[-1][half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of ``values[first:last + 1]``."""
        power = np.frexp((last - first + 1).astype(float))[1] - 1
        found = np.empty(len(first), self.rows[0].dtype)
        for k, row in enumerate(self.rows):
            of = power == k
            found[of] = np.minimum(row[first[of]], row[last[of] + 1 - (1 << k)])
        return found

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row of the node that holds row ``at`` at ``depth``.

        ``values[i]`` is what rows i and i + 1 share.
        """
        first, last = at.copy(), at.copy()
        for k in reversed(range(len(self.rows))):
            row, step = self.rows[k], 1 << k
            if not len(row):
                continue
            fits = last < len(row)
            fits[fits] = row[last[fits]] >= depth[fits]
            last[fits] += step
            fits = first >= step
            fits[fits] = row[first[fits] - step] >= depth[fits]
            first[fits] -= step
        return first, last


def _prefix_keys(path: bytes, depth: int) -> np.ndarray:
    """Digests of a path's beginnings of 0 to ``depth`` turns."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for d in range(depth + 1):
        keys.append(state.digest())
        state.update(path[d * CODE_BYTES:(d + 1) * CODE_BYTES])
    return np.array(keys + [None], dtype=object)


def range_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one range of sorted paths, or its share of those that reach across its borders.

    ``key`` is set for such shares, and ``parent_key`` instead of ``parent_conv_id`` where
    the parent is one of them.
    """
    table = table.take(pc.sort_indices(table["path"].combine_chunks()))
    paths, n = table["path"].to_pylist(), table.num_rows
    before, after = table["before"][0].as_py(), table["after"][0].as_py()
    sizes = np.array([len(p) // CODE_BYTES for p in paths])
    codes = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    text_lengths = np.ascontiguousarray(codes[:, 1:]).view(">u4")[:, 1].astype(np.int64)
    starts = np.cumsum(sizes) - sizes

    # What each row shares with the next one: the place of the first turn that differs.
    both = np.minimum(sizes[:-1], sizes[1:])
    turn = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    same = (codes[np.repeat(starts[:-1], both) + turn] == codes[np.repeat(starts[1:], both) + turn]).all(axis=1)
    shared = both.copy()
    np.minimum.at(shared, np.repeat(np.arange(n - 1), both)[~same], turn[~same])

    minima, ids = Minima(shared), Minima(table["conv_id"].to_numpy())
    # Every node's longest form with the same members is a whole path or what two neighbours share.
    at = np.concatenate((np.arange(n), np.arange(n - 1)))
    bottom = np.concatenate((sizes, shared))
    first, last = minima.extents(at, bottom)
    _, one, group = np.unique(first * n + last, return_index=True, return_inverse=True)
    borders = np.bincount(group[n:], minlength=len(one))
    first, last, bottom = first[one], last[one], bottom[one]
    edged = np.concatenate(([-1], shared, [-1]))
    top = np.maximum(edged[first], edged[last + 1]) + 1

    # All nodes in the order of a walk from the root: by first member, then by depth.
    chain = np.repeat(np.arange(len(one)), bottom - top + 1)
    depth = top[chain] + np.arange(len(chain)) - np.searchsorted(chain, chain)
    order = np.lexsort((depth, first[chain]))
    chain, depth = chain[order], depth[order]
    lowest, borders = depth == bottom[chain], borders[chain]
    first, last = first[chain], last[chain]
    begins = np.concatenate(([before], shared))[first]  # nodes of at most this depth began in an earlier range

    def sums(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values)))
        return total[b] - total[a]

    n_convs = sums(table["n"].to_numpy(), first, last + 1)
    is_leaf = np.concatenate((shared, [after])) < sizes
    has_next = np.where(lowest, sizes[first] > depth, True)
    n_children = np.where(lowest, borders, 0) + (has_next & (depth + 1 > begins))
    text_length = np.zeros(len(depth), np.int64)
    text_length[depth > 0] = text_lengths[(starts[first] + depth - 1)[depth > 0]]
    saved = (n_convs - (depth > begins)) * text_length
    saved = sums(saved, np.arange(len(depth)), np.searchsorted(first, last, side="right"))

    up_first, up_last = minima.extents(first, depth - 1)
    heads, tails = _prefix_keys(paths[0], before), _prefix_keys(paths[-1], after)

    def keys(a: np.ndarray, b: np.ndarray, d: np.ndarray) -> np.ndarray:
        found = np.full(len(d), None, dtype=object)
        for keys_of, touches, reach in ((tails, b == n - 1, after), (heads, a == 0, before)):
            open_ = touches & (d >= 0) & (d <= reach)
            found[open_] = keys_of[d[open_]]
        return found

    parent_key = pa.array(keys(up_first, up_last, depth - 1), pa.binary())
    no_parent = (depth == 0) | parent_key.is_valid().to_numpy(zero_copy_only=False)
    ends = table["ends_sha256"].take(pa.array(first))
    return pa.table([
        pa.array(keys(first, last, depth), pa.binary()), parent_key,
        pa.array(ids.between(first, last)), pa.array(depth), pa.array(ids.between(up_first, up_last), mask=no_parent),
        pa.array(n_convs), pa.array(n_children), pa.array(sums(is_leaf, first, last + 1)), pa.array(saved),
        pc.if_else(pa.array(sizes[first] == depth), ends, pa.scalar(None, pa.string()))],
        names=[c.split()[0] for c in NODE.split(", ")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row per node: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``conversations`` names all ``conv_id`` where some have no turn; by default all have.
    ``conv_id`` is the node's smallest member and ``parent_conv_id`` that of its parent,
    null for the root, which has depth 0 and holds all conversations. ``saved_tokens`` is
    the text, in code points, that the node and those below it need not repeat.
    ``ends_sha256`` is the SHA-256 of the ids that end at the node, ascending and joined by
    commas.

    Turns are ordered by ``turn``, null first; turns with equal numbers, repeated rows among
    them, all count, in a fixed order. A null role or text is empty. Turns without a
    ``conv_id`` belong to no conversation. Without conversations there is no node. A
    conversation is one row of 16 bytes per turn.
    """
    spark = turns.sparkSession
    paths = distinct_paths(turn_paths(turns, turns if conversations is None else conversations))
    paths = stored(paths, "conversation-paths")
    total = paths.agg(F.sum(F.length("path") / CODE_BYTES + 1)).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(total) // RANGE_TURNS)
    rows = stored(paths.repartitionByRange(parts, "path").withColumn("part", F.spark_partition_id()), "path-ranges")
    nodes = stored(with_borders(rows).groupBy("part").applyInArrow(range_nodes, NODE), "trie-nodes")

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    across = stored(nodes.filter("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in sums], F.max("ends_sha256").alias("ends_sha256")), "trie-nodes-across")
    parents = across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    within = nodes.filter("key is null")
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    linked = (within.filter("parent_key is not null").drop("key", "parent_conv_id")
              .unionByName(across.drop("key")).join(parents, "parent_key", "left"))
    return (within.filter("parent_key is null").select(columns).unionByName(linked.select(columns))
            .fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]))
