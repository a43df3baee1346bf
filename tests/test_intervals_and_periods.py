"""Merged slots, matching by time, periods of one level, nearest offers and shared departments."""

import datetime as dt
from fractions import Fraction
from math import log

import numpy as np
import pytest

from clinic_workload.operators.intervals import merged_minutes
from clinic_workload.operators.resamples import poisson_weights
from clinic_workload.operators.segments import best_starts
from clinic_workload.plans import adoption_jobs, panel_jobs, pilot_jobs

from oracle import duck


def test_overlapping_slots_count_once(spark):
    day = dt.datetime(2024, 10, 1)
    slots = [("a", day.replace(hour=8), 40), ("a", day.replace(hour=8, minute=30), 40),
             ("b", day.replace(hour=23, minute=59, second=30), 1), ("b", day.replace(hour=5), 0),
             ("c", day.replace(hour=9), 60), ("c", day.replace(hour=9), 60), ("c", day.replace(hour=9, minute=10), 5)]
    frame = spark.createDataFrame(slots, "prov_id string, slot_begin_time timestamp_ntz, slot_length int")
    assert sorted(tuple(r) for r in merged_minutes(frame).collect()) == [
        ("a", day.date(), 8, 60.0, 70.0), ("a", day.date(), 9, 10.0, 10.0),
        ("b", day.date(), 23, 0.5, 0.5), ("b", dt.date(2024, 10, 2), 0, 0.5, 0.5),
        ("c", day.date(), 9, 60.0, 125.0)]


def all_cuts(n, shortest, start=0):
    if start == n:
        yield ()
    for end in range(start + shortest, n + 1):
        for rest in all_cuts(n, shortest, end):
            yield start, *rest


def test_periods_match_all_ways_to_cut():
    rng = np.random.default_rng(1)
    n, shortest = 13, 3
    series = rng.integers(0, 4, (60, n)) + np.where(np.arange(n) > 6, 1, 0) * rng.integers(0, 15, (60, 1))
    series[:3] = [[5] * n, [0] * 6 + [9] * 7, [1, 0] * 6 + [1]]
    found = best_starts(series.astype(float), shortest)
    for values, starts in zip(series.tolist(), found):
        variance = Fraction(sum((a - b) ** 2 for a, b in zip(values, values[1:])), 2 * (n - 1))
        penalty = Fraction(2 * log(n)) * variance

        def total(cut):
            parts = [values[a:b] for a, b in zip(cut, (*cut[1:], n))]
            return len(cut) * penalty + sum(sum(v * v for v in p) - Fraction(sum(p) ** 2, len(p)) for p in parts)
        assert tuple(starts) == min(all_cuts(n, shortest), key=lambda cut: (total(cut), len(cut), cut))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_points_cover_the_year(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    periods = pilot_jobs.run_after_hours_change_points(spark, source).toPandas().sort_values(["prov_id", "start_week"])
    means = pilot_jobs.run_after_hours_trend_slope(spark, source).toPandas().set_index("prov_id").mean_minutes
    by_provider = periods.groupby("prov_id")
    assert (by_provider.weeks.sum() == 53).all() and (periods.weeks >= 4).all() and len(by_provider) == len(means)
    total = (periods.mean_minutes * periods.weeks).groupby(periods.prov_id).sum() / 53
    assert total.to_numpy() == pytest.approx(means.loc[total.index].to_numpy())
    steps = by_provider.mean_minutes.diff()
    assert periods.change.isna().equals(steps.isna())
    assert periods.change.dropna().to_numpy() == pytest.approx(steps.dropna().to_numpy())
    days = by_provider.start_week.shift(-1).dropna() - periods.start_week.loc[by_provider.start_week.shift(-1).dropna().index]
    assert [d.days for d in days] == [7 * w for w in periods.weeks.loc[days.index]]


def test_nearest_offers_across_ranges(spark):
    rng = np.random.default_rng(2)
    rows = {(g, int(m)) for g in "ab" for m in rng.integers(0, 5000, 900)} | {("none", 3)}
    levels = [(g, m, m if g != "none" and rng.random() < 0.05 else None) for g, m in sorted(rows)]
    frame = spark.createDataFrame(levels, "group string, before_minutes int, offer int").repartition(5)
    got = {(r.group, r.before_minutes): (r.below, r.above) for r in panel_jobs.nearest_offers(frame).collect()}
    offers = {g: [o for h, _, o in levels if h == g and o is not None] for g in ("a", "b", "none")}
    assert got == {(g, m): (max((o for o in offers[g] if o <= m), default=None),
                            min((o for o in offers[g] if o >= m), default=None)) for g, m in rows}


def test_poisson_weights():
    weights = poisson_weights(np.arange(3000) * 7919 - 9000, np.arange(200))
    assert abs(weights.mean() - 1) < 0.01 and abs(weights.var() - 1) < 0.02
    assert abs(np.corrcoef(weights[:, 0], weights[:, 1])[0, 1]) < 0.08


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_adoption_spread_solves_the_walk(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    visits = duck(source).execute("""
        SELECT visit_prov_id AS p, department_id AS d, pat_enc_csn_id IN (SELECT pat_enc_csn_id FROM ambient_sessions) AS used
        FROM encounters WHERE effective_date_dt >= DATE '2024-03-05' AND rtrim(enc_type_c) IN ('101', '2562', '2561')
          AND visit_prov_id IS NOT NULL""").df()
    users = set(visits.p[visits.used])
    table = visits.dropna(subset=["d"]).groupby(["p", "d"]).size().unstack(fill_value=0)
    step = (table.div(table.sum(axis=1), axis=0).to_numpy()) @ (table.div(table.sum(axis=0), axis=1).to_numpy().T)
    user = table.index.isin(list(users))
    direct = step[:, user].sum(axis=1)
    inner = step[np.ix_(~user, ~user)]
    score = np.linalg.solve(np.eye(len(inner)) - 0.85 * inner, 0.85 * direct[~user])
    got = adoption_jobs.run_adoption_spread(spark, source).toPandas().set_index("prov_id")
    assert set(got.index) == set(table.index[~user])
    assert got.direct_score.loc[table.index[~user]].to_numpy() == pytest.approx(direct[~user])
    assert got.score.loc[table.index[~user]].to_numpy() == pytest.approx(score)
