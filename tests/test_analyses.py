"""Derived summaries, approximate counts, diagnostics and pilot analyses."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from clinic_workload.plans import adoption_jobs, closure_jobs, pilot_jobs, quality_jobs, workload_jobs
from clinic_workload.plans import workload_sql
from clinic_workload.plans.hourly_jobs import run_active_minutes
from clinic_workload.plans.pilot_jobs import PILOT_FIRST_WEEK

from oracle import assert_same, duck

SQL_CASES = [
    ("ehr_minutes_per_scheduled_hour", workload_jobs.run_ehr_minutes_per_scheduled_hour,
     workload_sql.EHR_MINUTES_PER_SCHEDULED_HOUR),
    ("after_hours_share_weekly", workload_jobs.run_after_hours_share_weekly, workload_sql.AFTER_HOURS_SHARE_WEEKLY),
    ("hourly_activity_wide", workload_jobs.run_hourly_activity_wide, workload_sql.HOURLY_ACTIVITY_WIDE),
    ("workload_rollup", workload_jobs.run_workload_rollup, workload_sql.WORKLOAD_ROLLUP),
    ("provider_peer_rank", workload_jobs.run_provider_peer_rank, workload_sql.PROVIDER_PEER_RANK),
    ("after_hours_blocks", workload_jobs.run_after_hours_blocks, workload_sql.AFTER_HOURS_BLOCKS),
    ("weekday_hour_profile", workload_jobs.run_weekday_hour_profile, workload_sql.WEEKDAY_HOUR_PROFILE),
    ("input_quality_report", quality_jobs.run_input_quality_report, workload_sql.INPUT_QUALITY_REPORT),
    ("after_hours_by_activity", workload_jobs.run_after_hours_by_activity, workload_sql.AFTER_HOURS_BY_ACTIVITY),
]


@pytest.mark.parametrize("name,job,query", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job, query):
    source = f"{data_root}/{folder}"
    assert_same(job(spark, source), source, query)


def within(got, exact, tolerance=0.05):
    return got == 0 if exact == 0 else abs(got - exact) <= tolerance * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_weekly_distinct(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = {r.week_start: r for r in adoption_jobs.run_approx_weekly_distinct_encounters(spark, source).collect()}
    con = duck(source)
    exact = con.execute("""
        WITH e AS (SELECT * FROM encounters WHERE effective_date_dt >= DATE '2024-03-05'
                   AND rtrim(enc_type_c) IN ('101', '2562', '2561'))
        SELECT CAST(effective_date_dt - CAST(dayofweek(effective_date_dt) AS INTEGER) AS DATE),
               count(DISTINCT pat_enc_csn_id),
               count(DISTINCT pat_enc_csn_id) FILTER (WHERE pat_enc_csn_id IN
                    (SELECT pat_enc_csn_id FROM ambient_sessions)),
               count(DISTINCT visit_prov_id)
        FROM e GROUP BY 1""").fetchall()
    assert set(got) == {w for w, *_ in exact}
    for week, enc, amb, prov in exact:
        row = got[week]
        assert within(row.encounters, enc) and within(row.amb_encounters, amb) and within(row.providers, prov)


def test_approx_distinct_active_users(spark, sf):
    got = {r.activity_date: r.users for r in workload_jobs.run_approx_distinct_active_users(spark, sf).collect()}
    exact = duck(sf).execute("SELECT CAST(activity_hour_dttm AS DATE), count(DISTINCT user_id) "
                             "FROM activity_log GROUP BY 1").fetchall()
    assert set(got) == {d for d, _ in exact}
    assert all(within(got[d], n) for d, n in exact)


def rank_ok(values, answer, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == answer]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_closure_quantiles(spark, sf):
    got = {r.department_id: r for r in closure_jobs.run_approx_closure_quantiles(spark, sf).collect()}
    rows = duck(sf).execute("""
        SELECT d.department_id, w.sum_week / w.sample_size_week / 86400
        FROM metric_weeks w JOIN metric_summaries s ON w.sum_facts_id = s.sum_facts_id
        LEFT JOIN departments d ON d.department_id = TRY_CAST(s.tier1_target_trans AS BIGINT)
        WHERE s.definition_id = 50019 AND rtrim(s.compld_sum_level) = '3^5'
          AND w.sample_size_week <> 0 AND w.sum_week IS NOT NULL""").fetchall()
    groups = defaultdict(list)
    for dep, value in rows:
        groups[dep].append(value)
    assert set(got) == set(groups)
    for dep, values in groups.items():
        assert got[dep].n == len(values)
        rounded = [round(v, 9) for v in values]
        assert rank_ok(rounded, round(got[dep].p50, 9), 0.5)
        assert rank_ok(rounded, round(got[dep].p90, 9), 0.9)


def test_approx_daily_ehr_quantiles(spark, sf):
    got = {r.specialty: r for r in workload_jobs.run_approx_daily_ehr_quantiles(spark, sf).collect()}
    roster = {r.prov_id: r.specialty for r in pilot_jobs.Workload.for_month(
        pilot_jobs.InputTables(spark, sf)).roster.collect()}
    daily = defaultdict(float)
    for r in run_active_minutes(spark, sf).collect():
        daily[(r.activity_prov_id, r.activity_date)] += float(r.active_minutes)
    groups = defaultdict(list)
    for (prov, _), minutes in daily.items():
        groups[roster[prov]].append(round(minutes, 6))
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key].n == len(values)
        assert rank_ok(values, round(got[key].p50, 6), 0.5)
        assert rank_ok(values, round(got[key].p90, 6), 0.9)


def brute_force_overlaps(rows):
    by_day = defaultdict(list)
    for prov, day, start, end in rows:
        by_day[(prov, day)].append((start, end))
    out = {}
    for key, slots in by_day.items():
        pairs, touched = 0, set()
        for i in range(len(slots)):
            for j in range(i + 1, len(slots)):
                if slots[i][0] < slots[j][1] and slots[j][0] < slots[i][1]:
                    pairs += 1
                    touched |= {i, j}
        if pairs:
            out[key] = (pairs, len(touched))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlapping_slots(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    bookable = pilot_jobs.Workload.for_month(pilot_jobs.InputTables(spark, source)).bookable
    rows = [(r.prov_id, r.template_date, r.slot_begin_time,
             r.slot_begin_time + dt.timedelta(minutes=r.slot_length))
            for r in bookable.filter("slot_length > 0").collect()]
    got = {(r.prov_id, r.template_date): (r.overlapping_pairs, r.overlapped_slots)
           for r in quality_jobs.run_overlapping_slots(spark, source).collect()}
    assert got == brute_force_overlaps(rows)


def test_week_over_week_change(spark, tiny):
    result = workload_jobs.run_week_over_week_ehr_change(spark, tiny).collect()
    minutes = {(r.activity_prov_id, r.week_start): r.minutes for r in result}
    for r in result:
        prev = minutes.get((r.activity_prov_id, r.week_start - dt.timedelta(days=7)), 0)
        assert r.prev_minutes == prev
        assert r.change == r.minutes - prev
    assert len(minutes) == len(result)


def test_pilot_weekly_groups_and_did(spark, tiny):
    weekly = pilot_jobs.run_pilot_users_after_hours_weekly(spark, tiny).collect()
    weeks = {r.week_start for r in weekly}
    assert min(weeks) == dt.date(2023, 12, 31) and max(weeks) == dt.date(2024, 12, 29) and len(weeks) == 53
    did = pilot_jobs.run_pilot_difference_in_differences(spark, tiny).first()
    by_group = defaultdict(lambda: defaultdict(list))
    for r in weekly:
        by_group[r.pilot_user][r.week_start < PILOT_FIRST_WEEK].append(r.mean_after_hours)
    mean = np.mean
    if True in by_group and False in by_group:
        expected = ((mean(by_group[True][False]) - mean(by_group[True][True]))
                    - (mean(by_group[False][False]) - mean(by_group[False][True])))
        assert did.estimate == pytest.approx(expected)


def test_trend_slope_matches_polyfit(spark, tiny):
    slopes = {r.prov_id: r for r in pilot_jobs.run_after_hours_trend_slope(spark, tiny).collect()}
    pilot = pilot_jobs.PilotYear(spark, tiny)
    series = defaultdict(lambda: np.zeros(53))
    index = {w: i for i, w in enumerate(pilot.weeks)}
    for r in pilot.weekly_measure(-997).collect():
        series[r.prov_id][index[r.week_start]] += r.minutes
    for prov, row in slopes.items():
        slope, intercept = np.polyfit(np.arange(53), series[prov], 1)
        assert row.slope == pytest.approx(slope, abs=1e-6)
        assert row.intercept == pytest.approx(intercept, abs=1e-6)
        assert row.mean_minutes == pytest.approx(series[prov].mean())


def test_before_after_and_propensity(spark, tiny):
    before_after = pilot_jobs.run_pilot_before_after_ehr(spark, tiny).collect()
    roster = pilot_jobs.Workload.for_month(pilot_jobs.InputTables(spark, tiny)).roster.count()
    assert len(before_after) == roster
    model = pilot_jobs.run_ambient_adoption_propensity(spark, tiny).collect()
    assert len(model) == roster
    assert all(0.0 <= r.adoption_probability <= 1.0 for r in model)
    users = [r.adoption_probability for r in model if r.pilot_user]
    others = [r.adoption_probability for r in model if not r.pilot_user]
    if users and others:
        assert np.mean(users) > np.mean(others)


def test_workload_clusters(spark, sf):
    clusters = pilot_jobs.run_provider_workload_clusters(spark, sf, k=3).collect()
    roster = pilot_jobs.Workload.for_month(pilot_jobs.InputTables(spark, sf)).roster.count()
    assert len(clusters) == roster
    assert {r.cluster for r in clusters} <= {0, 1, 2}
    assert all(r.distance >= 0 and 0 <= r.peak_active_hour <= 23 for r in clusters)


def test_forecast_shape(spark, sf):
    rows = closure_jobs.run_closure_time_forecast(spark, sf, horizon=3).collect()
    users = {r.user_id for r in rows}
    assert len(rows) == 3 * len(users)
    assert all(r.forecast_close_days >= 0 for r in rows)


def test_forecast_fits_all_weeks(spark, sf):
    """Also the oldest weeks count: the trend equals one fitted on every week of the user."""
    rows = closure_jobs.run_closure_time_forecast(spark, sf, horizon=2).collect()
    series = duck(sf).execute("""
        WITH s AS (SELECT sum_facts_id, tier2_target_trans AS user_id FROM metric_summaries
                   WHERE definition_id = 50019 AND rtrim(compld_sum_level) = '3^5')
        SELECT s.user_id, w.week_dt, sum(w.sum_week)::DOUBLE / sum(w.sample_size_week)::DOUBLE / 86400
        FROM (SELECT DISTINCT * FROM metric_weeks) w JOIN s ON w.sum_facts_id = s.sum_facts_id
        WHERE s.user_id IS NOT NULL AND w.sum_week IS NOT NULL AND w.sample_size_week > 0
        GROUP BY 1, 2 ORDER BY 1, 2""").fetchall()
    by_user = defaultdict(list)
    for user, week, days in series:
        by_user[user].append((week, days))
    origin = dt.date(2024, 1, 7)
    for r in rows:
        points = by_user[r.user_id]
        x = np.array([(w - origin).days / 7 for w, _ in points])
        y = np.array([d for _, d in points])
        target = (points[-1][0] - origin).days / 7 + r.weeks_ahead
        if len(points) > 1:
            slope, intercept = np.polyfit(x, y, 1)
            expected = max(intercept + slope * target, 0.0)
        else:
            expected = max(y.mean(), 0.0)
        assert r.forecast_close_days == pytest.approx(expected, rel=1e-6, abs=1e-9)
        assert r.week_dt == points[-1][0] + dt.timedelta(days=7 * r.weeks_ahead)


def test_clusters_one_row_per_provider(spark, tiny):
    rows = pilot_jobs.run_provider_workload_clusters(spark, tiny, k=2).collect()
    assert len({r.prov_id for r in rows}) == len(rows)
    by_cluster = defaultdict(list)
    for r in rows:
        by_cluster[r.cluster].append(r.distance)
    assert all(d >= 0 for ds in by_cluster.values() for d in ds)
