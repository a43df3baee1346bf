"""The tree of shared beginnings against a plain dictionary of all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from clinic_workload.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, n int"


def brute_force(found):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in found.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
                   for n, m in members.items()))


def made_up_conversations(rng):
    """Turns with few different texts, so that beginnings are shared, and some long and equal conversations."""
    found = {c: tuple((rng.choice(["user", ""]), rng.choice(["a", "bé", ""])) for _ in range(rng.randint(1, 6)))
             for c in range(-5, 300)}
    found |= {c: (("user", "same"),) * 3 for c in range(1000, 4000)}
    found |= {5000 + c: (("user", "long"),) * (400 + c) for c in range(3)}
    return found


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_nodes_match_a_dictionary(spark, partitions):
    found = made_up_conversations(random.Random(partitions))
    rows = [(c, t or None, role or None, text or None, "clash", 0)
            for c, turns in found.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "clash", 0))
    empty = [(c,) for c in (*found, 9000, 9001, None)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
        nodes = prefix_trie(turns, spark.createDataFrame(empty, "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in nodes) == brute_force(
        found | {9000: (), 9001: ()})


def test_repeated_turns_count_and_no_turns_give_no_node(spark):
    rows = [(1, 0, "user", "hi", "", 0)] * 2 + [(2, 0, "user", "hi", "", 0)]
    nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in nodes) == [
        (0, 1, 2, 2), (1, 1, 2, 2), (2, 1, 1, 0)]
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
