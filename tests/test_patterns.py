"""Transitions, combinations and sketches against direct computations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from clinic_workload.plans import adoption_jobs, pattern_jobs, workload_jobs

from oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def seconds(spark, source):
    return workload_jobs.month(spark, source).seconds.filter("activity_id is not null and seconds > 0").toPandas()


def test_transitions(spark, source, seconds):
    used = seconds.groupby(["activity_prov_id", "activity_date", "activity_hour", "activity_id"]).seconds.sum()
    main = {}
    for (prov, day, hour, activity), total in used.items():
        key = prov, day.toordinal() * 24 + hour
        main[key] = min(main.get(key, (0, 0)), (-total, activity))
    steps = Counter((a, main[p, h + 1][1]) for (p, h), (_, a) in main.items() if (p, h + 1) in main)
    got = pattern_jobs.run_activity_transitions(spark, source).collect()
    assert {(r.from_activity, r.to_activity): r.transitions for r in got} == steps
    onward = Counter()
    for (a, _), n in steps.items():
        onward[a] += n
    assert all(r.share == pytest.approx(r.transitions / onward[r.from_activity]) for r in got)
    assert sum({r.to_activity: r.long_run_share for r in got}.values()) <= 1 + 1e-9


def test_long_run_shares_are_steady():
    counts = np.array([[8, 2, 0], [1, 0, 9], [5, 5, 0]])
    shares = pattern_jobs.long_run_shares(counts)
    assert shares @ (counts / counts.sum(axis=1, keepdims=True)) == pytest.approx(shares) and shares.sum() == pytest.approx(1)
    assert pattern_jobs.long_run_shares(np.array([[0, 3], [3, 0]])) == pytest.approx([0.5, 0.5])


def test_combinations(spark, source, seconds):
    days = seconds.groupby(["activity_prov_id", "activity_date"]).activity_id.agg(lambda s: tuple(sorted(set(s))))
    found = Counter(c for items in days for n in (1, 2, 3, 4) for c in combinations(items, n) if len(items) < 30)
    wanted = {c: n for c, n in found.items() if n >= 0.25 * len(days)}
    got = pattern_jobs.run_activity_combinations(spark, source).collect()
    assert {tuple(r.activities): r.provider_days for r in got} == {c: n for c, n in wanted.items() if len(c) > 1}
    for r in got:
        alone = np.prod([wanted[(a,)] / len(days) for a in r.activities])
        assert r.share == r.provider_days / len(days) and r.lift == pytest.approx(r.share / alone)


def test_distinct_counts_of_any_weeks(spark, source, scratch):
    got = adoption_jobs.run_weekly_distinct_sketches(spark, source, output_dir=scratch).collect()
    exact = duck(source).execute("""
        WITH seen AS (SELECT *, effective_date_dt - CAST(dayofweek(effective_date_dt) AS INTEGER) AS week FROM encounters
                      WHERE effective_date_dt >= DATE '2024-03-05' AND rtrim(enc_type_c) IN ('101', '2562', '2561'))
        SELECT w.week, s.n, count(DISTINCT pat_enc_csn_id), count(DISTINCT visit_prov_id),
               count(DISTINCT CASE WHEN pat_enc_csn_id IN (SELECT pat_enc_csn_id FROM ambient_sessions) THEN pat_enc_csn_id END)
        FROM (SELECT DISTINCT week FROM seen) w, (VALUES (1), (4), (13)) s(n)
        JOIN seen ON seen.week <= w.week AND seen.week > w.week - 7 * s.n GROUP BY ALL""").fetchall()
    exact = {(getattr(week, "date", lambda: week)(), n): counts for week, n, *counts in exact}
    assert {(r.last_week, r.weeks) for r in got} == set(exact)
    for r in got:
        assert [r.encounters, r.providers, r.amb_encounters] == pytest.approx(exact[r.last_week, r.weeks], rel=0.05, abs=1)
