"""Kept tables: newest version per key, idempotent deliveries, deletions."""

from clinic_workload.sources.sinks import MergeLog, Progress, read_kept, replace_partition


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_newest_delivery_wins_and_replays_are_idempotent(spark, scratch):
    kept = MergeLog(spark, f"{scratch}/kept", ["k"])
    schema = "k string, v int"
    kept.merge(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    kept.merge(spark.createDataFrame([("b", 2), ("c", 2)], schema), 1)
    assert rows(kept.read()) == [("a", 1), ("b", 2), ("c", 2)]
    kept.merge(spark.createDataFrame([("b", 2), ("c", 2)], schema), 1)
    assert rows(kept.read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert rows(kept.read(before=1)) == [("a", 1), ("b", 1)]


def test_null_keys_and_restricted_reads(spark, scratch):
    kept = MergeLog(spark, f"{scratch}/kept", ["k", "w"])
    schema = "k string, w int, v int"
    kept.merge(spark.createDataFrame([(None, 1, 1), ("a", 1, 1), ("a", 2, 1)], schema), 0)
    kept.merge(spark.createDataFrame([(None, 1, 5)], schema), 1)
    got = sorted((tuple(r) for r in kept.read().collect()), key=repr)
    assert got == sorted([(None, 1, 5), ("a", 1, 1), ("a", 2, 1)], key=repr)
    wanted = spark.createDataFrame([(None,)], "k string")
    assert [tuple(r) for r in kept.read(only=wanted, on=["k"]).collect()] == [(None, 1, 5)]


def test_deleted_rows_drop_their_key(spark, scratch):
    kept = MergeLog(spark, f"{scratch}/kept", ["k"], deleted="gone")
    schema = "k string, v int, gone boolean"
    kept.merge(spark.createDataFrame([("a", 1, False), ("b", 1, False)], schema), 0)
    kept.merge(spark.createDataFrame([("a", 1, True)], schema), 1)
    assert rows(kept.read()) == [("b", 1)]


def test_compacted_deliveries_read_like_all(spark, scratch):
    """Deliveries with new, changed, deleted and returning keys, the last one sent twice, then an early one replaced."""
    kept = MergeLog(spark, f"{scratch}/kept", ["k"], deleted="gone", compact_every=2)
    deliveries = [[(k, n, (k + n) % 4 == 0) for k in range(n % 3, 8, 2)] for n in range(8)]

    def expected(upto):
        newest = {k: (k, v, gone) for rows_ in deliveries[:upto] for k, v, gone in rows_}
        return sorted((k, v) for k, v, gone in newest.values() if not gone)

    def deliver(n):
        kept.merge(spark.createDataFrame(deliveries[n], "k int, v int, gone boolean").coalesce(1), n)

    for n in [*range(8), 7]:
        deliver(n)
        assert rows(kept.read()) == expected(n + 1)
    through = kept._compacted()[0]
    assert through >= 5 and kept._stored().filter(f"_delivery <= {through}").groupBy("k").count().filter(
        "count > 1").isEmpty()
    assert rows(kept.read(before=3)) == expected(3)
    deliveries[1] = [(99, 1, False)]
    deliver(1)
    assert rows(kept.read()) == expected(8) and (99, 1) in expected(8)


def test_partition_replace_touches_only_its_partition(spark, scratch):
    path = f"{scratch}/table"
    replace_partition(spark.createDataFrame([(1,)], "v int"), path, month="2024-10")
    replace_partition(spark.createDataFrame([(1,)], "v int"), path, month="2024-11")
    replace_partition(spark.createDataFrame([(2,)], "v int"), path, month="2024-11")
    assert rows(spark.read.parquet(path).select("v")) == [(1,), (2,)]


def test_empty_results_replace_earlier_rows(spark, scratch):
    path, none = f"{scratch}/table", spark.createDataFrame([], "k string, v int")
    replace_partition(none, path, run=1)
    assert rows(read_kept(spark, path)) == []
    replace_partition(spark.createDataFrame([("a", 1)], "k string, v int"), path, run=1)
    replace_partition(none, path, run=1)
    assert rows(read_kept(spark, path)) == []
    kept = MergeLog(spark, f"{scratch}/kept", ["k"])
    kept.merge(spark.createDataFrame([("a", 1)], "k string, v int"), 0)
    kept.merge(none, 0)
    assert rows(kept.read()) == []


def test_progress(spark, scratch):
    progress = Progress(spark, f"{scratch}/progress")
    assert progress.read() is None
    progress.record("3")
    progress.record("4")
    assert progress.read() == "4"
