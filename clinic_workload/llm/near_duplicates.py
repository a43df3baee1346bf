"""Near copies of documents: chosen-path similarity join on sets of word shingles.

Documents are branched recursively: a node of a tree picks a few random minwise
hashes, and the documents that agree in one of them go on together. Similar documents
stay together in some node of most trees, while others part within a level or two.
Small nodes are compared exhaustively by their minwise signatures, and independent
trees repeat this until hardly any similar pair was missed.

That leaves clusters of documents that may be near copies. Links are then decided on
full shingle sets: a search through each cluster compares every document reached with
all not yet reached, which gives exact groups without listing their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_workload.llm.tables import stored
from clinic_workload.llm.url_filter import Filter, member_of
from clinic_workload.llm.words import blocks, mix, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: Minwise hashes per document.
SIGNATURE = 48
#: Independent trees, and how many minwise hashes each node branches by on average.
TREES = 6
BRANCHES = 1.5
#: Nodes up to this size are compared exhaustively.
SMALL_NODE = 128
#: Nodes above this size are branched by Spark, smaller ones within a task.
TASK_NODE = 20_000
MAX_LEVELS = 8
#: Signatures that agree in this share of places may belong to near copies: four standard
#: deviations below the threshold.
LOOSE = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / SIGNATURE)
#: Places in which a signature equals that of a large node's lead before it is compared through the lead
#: alone. Its own near copies then still agree with the lead loosely.
THROUGH_LEAD = SIGNATURE * 7 // 8
#: Shingles compared in one task; larger clusters are compared block by block.
TASK_SHINGLES = 3_000_000
#: Documents that the filter before the comparison is sized for; beyond it passes more than it needs to.
FILTER_KEYS = 1 << 22

_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all rows, ascending in each row, and the rows' bounds."""
    words = words_of(column)
    values, first = words.windows(size)
    rows = np.searchsorted(words.bounds, first, side="right") - 1
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    values, rows = values[fresh], rows[fresh]
    return values, np.searchsorted(rows, np.arange(len(column) + 1))


def _sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, low, high, signature``; equal sets have equal ``low`` and ``high``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                values, bounds = shingle_sets(block.column(1))
                sizes = np.diff(bounds)
                signed = np.zeros((len(sizes), SIGNATURE), dtype=np.uint32)
                filled = sizes > 0
                if filled.any():
                    for k, factor in enumerate(_FACTORS):
                        least = np.minimum.reduceat(values * factor >> np.uint64(32), bounds[:-1][filled])
                        signed[filled, k] = least.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), pa.array(sizes), pa.array(_sum(mix(values), bounds).view(np.int64)),
                     pa.array(_sum(mix(values ^ np.uint64(0x5DEECE66D)), bounds).view(np.int64)),
                     pa.array([row.tobytes() for row in signed], pa.binary())],
                    ["doc_id", "n_shingles", "low", "high", "signature"])

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, low long, high long, signature binary")


def _chosen(node: int) -> np.ndarray:
    """Which minwise hashes a node branches by: one, and more with the chance left over."""
    rng = np.random.default_rng(node & 0x7FFFFFFFFFFFFFFF)
    count = int(BRANCHES) + (rng.random() < BRANCHES % 1)
    return rng.choice(SIGNATURE, count, replace=False)


def _branch(nodes: DataFrame) -> DataFrame:
    """Children of nodes: rows of ``id, node, signature`` become ``id, node``."""

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, parents = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            signed = _matrix(batch.column(2))
            for parent in np.unique(parents).tolist():
                rows = np.flatnonzero(parents == parent)
                for k in _chosen(parent).tolist():
                    seed = np.uint64((parent * 31 + k + 1) & 0xFFFFFFFFFFFFFFFF)
                    children = mix(signed[rows, k].astype(np.uint64) ^ mix(np.array([seed], np.uint64)))
                    yield pa.record_batch({"id": ids[rows], "node": children.view(np.int64)})

    return nodes.select("id", "node", "signature").mapInArrow(branch, "id long, node long")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SIGNATURE)


def _join_roots(root: np.ndarray, members: np.ndarray, other: int) -> None:
    """Unites the groups of some members with that of ``other``; a group's root is its smallest place."""
    groups = np.unique(np.append(root[members], root[other]))
    if len(groups) > 1:
        root[np.isin(root, groups[1:])] = groups[0]


def loosely_similar(signed: np.ndarray, node: int) -> np.ndarray:
    """Groups of signatures that may belong to near copies: the smallest place of each one's group."""
    root = np.arange(len(signed))
    stack = [(root, node, 0)]
    least = math.ceil(LOOSE * SIGNATURE)
    while stack:
        members, node, level = stack.pop()
        if len(members) > SMALL_NODE:
            # What nearly equals one member is compared through it from here on.
            lead = members[0]
            alike = (signed[members] == signed[lead]).sum(axis=1)
            near = alike >= least
            _join_roots(root, members[near], lead)
            members = members[(alike < SIGNATURE - 2) | (members == lead)]
        if len(members) <= SMALL_NODE or level == MAX_LEVELS:
            for at, lead in enumerate(members[:-1]):
                rest = members[at + 1:]
                rest = rest[root[rest] != root[lead]]
                if len(rest):
                    near = (signed[rest] == signed[lead]).sum(axis=1) >= least
                    if near.any():
                        _join_roots(root, rest[near], lead)
            continue
        for k in _chosen(node * 17 + level).tolist():
            order = np.argsort(signed[members, k], kind="stable")
            values = signed[members, k][order]
            cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
            stack += [(np.sort(group), node * 31 + int(signed[group[0], k]), level + 1)
                      for group in np.split(members[order], cuts) if len(group) > 1]
    return root


def _loose_links(nodes: DataFrame) -> DataFrame:
    """Links ``a, b`` inside nodes: every member that isn't alone, and the smallest id of its group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, parents, signed in _whole_groups(batches):
            cuts = np.flatnonzero(parents[1:] != parents[:-1]) + 1
            bounds = np.concatenate(([0], cuts, [len(ids)]))
            links: list[np.ndarray] = []
            pairs = np.flatnonzero(np.diff(bounds) == 2)
            first = bounds[pairs]
            near = (signed[first] == signed[first + 1]).sum(axis=1) >= LOOSE * SIGNATURE
            links.append(np.column_stack((ids[first[near]], ids[first[near] + 1])))
            for i in np.flatnonzero(np.diff(bounds) > 2).tolist():
                rows = slice(bounds[i], bounds[i + 1])
                root = loosely_similar(signed[rows], int(parents[rows.start]))
                linked = np.flatnonzero(root != np.arange(len(root)))
                links.append(np.column_stack((ids[rows][linked], ids[rows][root[linked]])))
            both = np.concatenate(links)
            yield pa.record_batch({"a": both.max(axis=1), "b": both.min(axis=1)})

    return (nodes.repartition("node").sortWithinPartitions("node", "id").select("id", "node", "signature")
            .mapInArrow(compare, "a long, b long"))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of rows sorted by node, cut so that no node is split."""
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        own = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2)))
        kept = own if kept is None else tuple(np.concatenate(x) for x in zip(kept, own))
        last = int(np.searchsorted(kept[1], kept[1][-1]))
        if last:
            yield tuple(x[:last] for x in kept)
            kept = tuple(x[last:] for x in kept)
    if kept is not None:
        yield kept


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id that links ``a, b`` connect each id with.

    Alternates two steps that replace every id's links by links to its smallest
    neighbour, until all groups are stars (Kiveris et al., "Connected Components in
    MapReduce and Beyond"). The number of links never grows.
    """
    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        sides = edges.union(edges.select(F.col("b"), F.col("a"))) if larger else edges
        low = sides.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = sides.join(low, "a")
        if larger:
            moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = moved.select("b", "low").union(low.select("a", "low")).toDF("a", "b")
        return moved.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) \
                .union(edges.select("b", "b").distinct())
        before = state
        edges = stored(stars(stars(edges, True), False), "links")


def exact_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the smallest place in its group of sets linked by their similarity."""
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    root = np.full(len(sets), -1)
    marked = np.zeros(int(flat.max()) + 1, dtype=np.int32)
    rest = np.arange(len(sets))
    kept, starts = flat, bounds[:-1]
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        root[queue[0]] = home = queue[0]
        kept, starts = kept[starts[1]:] if len(starts) > 1 else kept[:0], starts[1:] - (starts[1] if len(starts) > 1
                                                                                       else 0)
        while queue and len(rest):
            one = queue.pop()
            own = flat[bounds[one]:bounds[one + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[kept], starts)
            marked[own] = 0
            near = 100 * shared >= round(100 * SIMILARITY) * (sizes[rest] + len(own) - shared)
            if near.any():
                found = rest[near]
                root[found] = home
                queue += found.tolist()
                kept = kept[np.repeat(~near, sizes[rest])]
                rest = rest[~near]
                starts = np.cumsum(sizes[rest]) - sizes[rest]
    return root


def _exact_links(members: DataFrame) -> DataFrame:
    """Links ``a, b`` of near copies among rows of ``group, id, text`` with equal ``group``."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, sets = table.column("id").to_numpy(), []
        for batch in table.select(["text"]).combine_chunks().to_batches():
            for block in blocks(batch, "text"):
                values, bounds = shingle_sets(block.column(0))
                sets += [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        root = exact_groups(sets)
        linked = root != np.arange(len(root))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return members.groupBy("group").applyInArrow(link, "a long, b long")


def _beside_lead(nodes: DataFrame) -> DataFrame:
    """Members of large nodes, each with the node's smallest id as ``lead`` if they may be near copies.

    Of those that nearly equal the lead, only the lead itself goes on (``on``): whatever is
    similar to them is found through it.
    """
    leads = nodes.groupBy("node").agg(F.min("id").alias("first"), F.min_by("signature", "id").alias("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            alike = (_matrix(batch.column(2)) == _matrix(batch.column(4))).sum(axis=1)
            ids, first = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(first, mask=(alike < LOOSE * SIGNATURE) | (ids == first)),
                 pa.array((alike < THROUGH_LEAD) | (ids == first))], ["id", "node", "signature", "lead", "on"])

    return (nodes.join(leads, "node").select("id", "node", "signature", "first", "other")
            .mapInArrow(compare, "id long, node long, signature binary, lead long, on boolean"))


def _possible_clusters(distinct: DataFrame) -> DataFrame:
    """``id, component`` of sets that may have near copies, from rows of ``id, signature``.

    Nodes are branched until they fit into a task, however many levels that takes.
    """
    trees = [tree * 7919 + 1 for tree in range(TREES)]
    roots = distinct.withColumn("node", F.explode(F.array(*[F.lit(t).cast("long") for t in trees])))
    level, small, links = stored(_branch(roots), "tree-nodes"), [], []
    while True:
        sizes = level.groupBy("node").count().filter("count > 1")
        nodes = stored(level.join(sizes, "node"), "tree-nodes")
        small.append(nodes.filter(F.col("count") <= TASK_NODE).select("id", "node"))
        large = nodes.filter(F.col("count") > TASK_NODE)
        if large.isEmpty():
            break
        compared = stored(_beside_lead(large.select("id", "node").join(distinct, "id")), "large-nodes")
        links.append(compared.filter("lead is not null").select(F.col("id").alias("a"), F.col("lead").alias("b")))
        level = stored(_branch(compared.filter("on")), "tree-nodes")
    return components(reduce(DataFrame.union, [_loose_links(reduce(DataFrame.union, small).join(distinct, "id")), *links]))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more; a component's id is its smallest ``doc_id``, and that
    document is kept. Repeated rows stay, and each takes part. A text of fewer words is one shingle. Null and empty texts have
    none, are linked with nothing and stay. Rows without ``doc_id`` are left out.
    """
    documents = documents.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    signed = stored(signatures(documents), "signatures")
    distinct = stored(signed.filter("n_shingles > 0").groupBy("low", "high").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("size")),
        "distinct-sets")
    clusters = stored(_possible_clusters(distinct.select("id", "signature")).join(distinct.select("id", "size"), "id"),
                      "clusters")
    parts = clusters.groupBy("component").agg(F.ceil(F.sum("size") / TASK_SHINGLES).alias("parts"))
    wide = not parts.filter("parts > 1").isEmpty()
    placed = clusters.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda other: F.xxhash64("component", F.least("part", other), F.greatest("part", other)))
    placed = placed.select("id", F.explode(pairs).alias("group"))
    # Most texts have no possible copy: a filter of bounded size keeps them out of the shuffle.
    wanted = Filter(clusters, "id", 0, min(clusters.count(), FILTER_KEYS), 0.02)
    texts = documents.withColumnRenamed("doc_id", "id").filter(member_of(wanted, "id"))
    links = _exact_links(texts.hint("merge").join(placed, "id"))
    groups = stored(components(links) if wide else links.toDF("id", "component").distinct(), "near-copies")
    sets = (distinct.join(groups, "id", "left")
            .select("low", "high", F.coalesce("component", "id").alias("component_id")))
    found = signed.select("doc_id", "n_shingles", "low", "high").join(sets, ["low", "high"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (component == F.col("doc_id")).alias("kept"))
