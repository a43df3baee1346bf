"""The provider-week panel and the comparisons built on it, recomputed with pandas."""

import numpy as np
import pandas as pd
import pytest

from clinic_workload.operators.schedule import bookable_slots
from clinic_workload.plans import adoption_jobs, hourly_jobs, monthly_run, panel_jobs, quality_jobs
from clinic_workload.plans.pilot_jobs import PILOT_FIRST_WEEK, PilotYear

from oracle import duck

OUTCOMES = ["active_minutes", "after_hours_minutes", "encounters", "mean_close_days"]


@pytest.fixture(scope="module")
def panel(spark, sf, tmp_path_factory):
    frame = panel_jobs.run_provider_week_panel(spark, sf, output_dir=str(tmp_path_factory.mktemp("panel"))).toPandas()
    return frame.astype({c: float for c in OUTCOMES})


@pytest.fixture(scope="module")
def users(spark, sf):
    return PilotYear(spark, sf).pilot_users().toPandas().set_index("prov_id")


def changes(panel, column):
    late = panel.week_start >= PILOT_FIRST_WEEK
    return panel[late].groupby("prov_id")[column].mean() - panel[~late].groupby("prov_id")[column].mean()


def matches(panel, users):
    """Nearest non-user of every pilot user, looking at each of them."""
    early = panel[panel.week_start < PILOT_FIRST_WEEK].groupby("prov_id").after_hours_minutes.sum().round(6)
    found = {}
    for user, row in users[users.pilot_user].iterrows():
        others = users[~users.pilot_user]
        same = others[others.specialty.isna() if pd.isna(row.specialty) else others.specialty == row.specialty]
        pool = same if len(same) else others
        found[user] = (min(pool.index, key=lambda p: (round(abs(early[p] - early[user]), 6), p)), len(same) > 0)
    return found


def test_panel_is_dense(panel, users, sf):
    assert len(panel) == 53 * len(users) and not panel.duplicated(["prov_id", "week_start"]).any()
    visits = duck(sf).execute("SELECT visit_prov_id, count(*) FROM encounters WHERE effective_date_dt BETWEEN "
                              "'2023-12-31' AND '2025-01-04' AND rtrim(enc_type_c) IN ('101', '2562', '2561') "
                              "GROUP BY 1").fetchall()
    assert panel.encounters.sum() == sum(n for p, n in visits if p in users.index)


def test_event_study(spark, sf, panel):
    first = {r.visit_prov_id: r.first_week for r in adoption_jobs.run_ambient_first_use(spark, sf).collect()}
    rows = panel[panel.prov_id.isin(first)].copy()
    rows["relative"] = [(w - first[p]).days // 7 for p, w in zip(rows.prov_id, rows.week_start)]
    got = panel_jobs.run_ambient_event_study(spark, sf).toPandas().set_index("relative_week").sort_index()
    expected = rows.groupby("relative")[OUTCOMES].mean()
    assert list(got.index) == list(expected.index)
    for column in OUTCOMES:
        name = column if column == "mean_close_days" else f"mean_{column}"
        assert got[name].astype(float).to_numpy() == pytest.approx(expected[column].to_numpy(), nan_ok=True)


def test_matched_pairs_and_effect(spark, sf, panel, users):
    expected = matches(panel, users)
    got = {r.prov_id: (r.match_prov_id, r.same_specialty)
           for r in panel_jobs.run_pilot_matched_pairs(spark, sf).collect()}
    assert got == expected
    for r in panel_jobs.run_pilot_effect_report(spark, sf).collect():
        change = changes(panel, r.outcome)
        apart = pd.Series([change.get(u) - change.get(m) for u, (m, _) in expected.items()]).dropna()
        assert r.pairs == len(apart)
        assert r.effect == pytest.approx(apart.mean()) and r.std_error == pytest.approx(apart.sem())


def test_effect_intervals(spark, sf, panel, users):
    """Against a plain bootstrap with other random weights."""
    expected, rng = matches(panel, users), np.random.default_rng(3)
    report = {r.outcome: r for r in panel_jobs.run_pilot_effect_report(spark, sf).collect()}
    rows = panel_jobs.run_pilot_effect_intervals(spark, sf).collect()
    assert {r.outcome for r in rows} == set(OUTCOMES)
    for r in rows:
        change = changes(panel, r.outcome)
        apart = {u: change.get(u) - change.get(m) for u, (m, _) in expected.items()}
        pairs = [(u, expected[u][0], d) for u, d in apart.items() if pd.notna(d)]
        assert (r.pairs, r.effect) == (report[r.outcome].pairs, pytest.approx(report[r.outcome].effect))
        members = sorted({p for pair in pairs for p in pair[:2]})
        place = {p: i for i, p in enumerate(members)}
        drawn = rng.poisson(1, (20_000, len(members)))
        weights = drawn[:, [place[u] for u, _, _ in pairs]] * drawn[:, [place[m] for _, m, _ in pairs]]
        kept = weights.sum(axis=1) > 0
        means = (weights @ [d for *_, d in pairs])[kept] / weights.sum(axis=1)[kept]
        low, high = np.quantile(means, [0.01, 0.04]), np.quantile(means, [0.96, 0.99])
        assert low[0] - 1e-9 <= r.low <= low[1] + 1e-9 and high[0] - 1e-9 <= r.high <= high[1] + 1e-9


def test_retention_starts_whole(spark, sf):
    rows = panel_jobs.run_ambient_retention_cohorts(spark, sf).toPandas()
    assert (rows[rows.months_since == 0].retention == 1).all()
    used = adoption_jobs.run_ambient_utilization_report(spark, sf).filter("visit_prov_id IS NOT NULL").toPandas()
    assert rows.amb_encounters.sum() == used.total_amb_encounters.sum()


def test_activity_shift_and_ambient_hours(spark, sf):
    shift = panel_jobs.run_pilot_activity_shift(spark, sf).toPandas()
    assert shift.activity_id.is_unique and shift["shift"].notna().all()
    hours = panel_jobs.run_ambient_hours_comparison(spark, sf).toPandas()
    assert len(hours) and (hours.ambient_hours > 0).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_departments_add_up_to_all_after_hours_minutes(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    rows = hourly_jobs.run_after_hours_by_department(spark, source).toPandas()
    total = hourly_jobs.run_after_hours_minutes(spark, source).toPandas().active_minutes.sum()
    assert rows.department_id.is_unique and rows.after_hours_minutes.sum() == total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_slot_fill_rate(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    work = hourly_jobs.month(spark, source)
    opened = (bookable_slots(work.tables.slots, work.roster, work.start, work.end, ("department_id",))
              .select("prov_id", "slot_begin_time", "department_id").distinct().toPandas())
    booked = duck(source).execute("SELECT prov_id, slot_begin_time, count(DISTINCT appt_number) AS n FROM slots "
                                  "WHERE appt_number > 0 GROUP BY ALL").df()
    both = opened.merge(booked, on=["prov_id", "slot_begin_time"], how="left")
    day = both.slot_begin_time.dt.normalize()
    both["week_start"] = (day - pd.to_timedelta((day.dt.dayofweek + 1) % 7, unit="D")).dt.date
    expected = both.groupby(["department_id", "week_start"], dropna=False).n.agg(
        ["size", "count", lambda n: (n > 1).sum()]).reset_index().astype(str)
    got = hourly_jobs.run_slot_fill_rate(spark, source).toPandas().drop(columns="fill_rate").astype(str)
    assert sorted(map(tuple, got.to_numpy())) == sorted(map(tuple, expected.to_numpy()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_activity(spark, data_root, folder, scratch):
    source = f"{data_root}/{folder}"
    got = quality_jobs.run_clean_activity_impact(spark, source, output_dir=scratch).toPandas()
    clean, aside = spark.read.parquet(f"{scratch}/clean"), spark.read.parquet(f"{scratch}/quarantine")
    assert clean.count() == clean.distinct().count() == (got.total_rows - got.bad_rows - got.repeated_rows).sum()
    assert aside.count() == (got.bad_rows + got.repeated_rows).sum()
    assert clean.agg({"number_of_seconds_active": "sum"}).first()[0] == got.clean_seconds.sum()


def test_site_reports_replace_their_tables(spark, tiny, scratch):
    def run(as_of):
        rows = monthly_run.run_site_reports(spark, tiny, as_of=as_of, output_dir=scratch).collect()
        return {r.report: (r.rows, r.first_date) for r in rows}
    assert run("2024-11-15")["chart_closure_time"][0] > 0
    assert run("2030-01-15")["chart_closure_time"] == (0, None)
