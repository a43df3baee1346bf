"""Reports computed a second way, with pandas, from the rows of other reports."""

import pandas as pd
import pytest

from clinic_workload.operators.schedule import bookable_slots
from clinic_workload.plans import hourly_jobs, panel_jobs, workload_jobs
from clinic_workload.plans.pilot_jobs import PILOT_FIRST_WEEK, PilotYear

from oracle import duck

HOUR = ["prov_id", "date", "hour"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def slots(spark, source):
    work = hourly_jobs.month(spark, source)
    return bookable_slots(work.tables.slots, work.roster, work.start, work.end, ("department_id",)).toPandas()


@pytest.fixture(scope="module")
def year(spark, source, tmp_path_factory):
    report = hourly_jobs.run_hourly_activity_year_backfill(
        spark, source, output_dir=str(tmp_path_factory.mktemp("year"))).toPandas()
    report = report[report.activity_type != "PAD"].rename(
        columns={"activity_prov_id": "prov_id", "activity_date": "date", "activity_hour": "hour"})
    return report.astype({"activity_minutes": float, "activity_id": int})


@pytest.fixture(scope="module")
def users(spark, source):
    return PilotYear(spark, source).pilot_users().toPandas().set_index("prov_id").pilot_user


def test_clinic_periods(spark, source):
    active = hourly_jobs.run_active_minutes(spark, source).toPandas()
    active.columns = [*HOUR, *active.columns[3:]]
    flags = hourly_jobs.run_clinic_flags(spark, source).toPandas().rename(
        columns={"base_prov_id": "prov_id", "base_date": "date", "base_hour": "hour"})
    rows = active.merge(flags, on=HOUR)
    assert len(rows) == len(active)
    wanted = {"total_minutes": rows, "clinic_hour_minutes": rows[rows.clinic_hour == "Y"],
              "clinic_period_minutes": rows[(rows.clinic_week == "Y") & (rows.clinic_month == "Y")]}
    got = workload_jobs.run_clinic_period_activity(spark, source).toPandas().set_index("prov_id")
    assert set(got.index) == set(flags.prov_id)
    for column, part in wanted.items():
        sums = part.groupby("prov_id").active_minutes.sum()
        assert {p: v for p, v in got[column].items() if v} == {p: v for p, v in sums.items() if v}


def test_department_capacity(spark, source, slots):
    hourly = {}
    for row in slots.itertuples():
        first, length = row.slot_begin_time, row.slot_length
        last = first + pd.Timedelta(minutes=0 if pd.isna(length) else length)
        # Clock hours without dates: a slot that reaches midnight has none.
        minutes = 0 if pd.isna(length) or last.hour < first.hour else \
            length if last.hour == first.hour else (last.hour - first.hour) * 60 + last.minute - first.minute
        week = (first.normalize() - pd.Timedelta(days=(first.dayofweek + 1) % 7)).date()
        key = None if pd.isna(row.department_id) else int(row.department_id), week
        total, n, providers = hourly.get(key, (0, 0, frozenset()))
        hourly[key] = total + minutes, n + 1, providers | {row.prov_id}
    got = hourly_jobs.run_scheduled_minutes_by_department(spark, source).collect()
    assert {(r.department_id, r.week_start): (r.scheduled_minutes, r.slots, r.providers) for r in got} == {
        k: (int(total), n, len(providers)) for k, (total, n, providers) in hourly.items()}


def test_evenings_by_department(spark, source, slots):
    lengths = slots.fillna({"slot_length": 0}).groupby(["prov_id", "template_date", "department_id"]).slot_length.sum()
    main = {}
    for (prov, day, department), length in lengths.items():
        main[prov, day] = min(main.get((prov, day), (1, 0)), (-length, department))
    evenings = hourly_jobs.run_after_hours_minutes(spark, source).toPandas()
    minutes = evenings.groupby(list(evenings.columns[:2])).active_minutes.sum().to_dict()
    groups = {}
    for prov, day in set(zip(slots.prov_id, slots.template_date)) | set(minutes):
        department = main.get((prov, day), (0, None))[1]
        groups.setdefault(department, []).append((prov, minutes.get((prov, day), 0)))
    got = hourly_jobs.run_after_hours_by_department(spark, source).collect()
    assert {r.department_id: (r.providers, r.provider_days, r.after_hours_minutes) for r in got} == {
        d: (len({p for p, _ in days}), len(days), sum(m for _, m in days)) for d, days in groups.items()}


def test_activity_shift(spark, source, year, users):
    rows = year[year.activity_id > 0].copy()
    day = pd.to_datetime(rows.date)
    rows["late"] = (day - pd.to_timedelta((day.dt.dayofweek + 1) % 7, unit="D")).dt.date >= PILOT_FIRST_WEEK
    rows["user"] = rows.prov_id.map(users)
    sums = rows.groupby(["activity_id", "user", "late"]).activity_minutes.sum()
    for r in panel_jobs.run_pilot_activity_shift(spark, source).collect():
        means = {(user, late): sums.get((r.activity_id, user, late), 0) / ((users == user).sum() * (44 if late else 9))
                 for user in (True, False) for late in (True, False)}
        assert [r.users_before, r.users_after, r.others_before, r.others_after] == pytest.approx(
            [means[True, False], means[True, True], means[False, False], means[False, True]])
        assert r.shift == pytest.approx(means[True, True] - means[True, False] - means[False, True] + means[False, False])


def test_ambient_hours(spark, source, year):
    sessions = duck(source).execute("""
        SELECT DISTINCT visit_prov_id, CAST(session_start_dttm AS DATE), hour(session_start_dttm)
        FROM ambient_sessions JOIN encounters USING (pat_enc_csn_id) WHERE session_start_dttm IS NOT NULL""").fetchall()
    begun = {(prov, getattr(day, "date", lambda day=day: day)(), hour) for prov, day, hour in sessions}
    active = year[year.activity_id == -998].groupby(HOUR).activity_minutes.sum()
    clinic = year[(year.activity_id == -999) & (year.activity_minutes > 0)
                  & (year.date >= pd.Timestamp("2024-03-05").date())][HOUR].copy()
    keys = list(clinic.itertuples(index=False, name=None))
    clinic["ambient"] = [k in begun for k in keys]
    clinic["minutes"] = [active.get(k, 0.0) for k in keys]
    got = {r.prov_id: r for r in panel_jobs.run_ambient_hours_comparison(spark, source).collect()}
    assert set(got) == set(clinic[clinic.ambient].prov_id)
    for prov, rows in clinic[clinic.prov_id.isin(list(got))].groupby("prov_id"):
        with_session, other = rows[rows.ambient].minutes, rows[~rows.ambient].minutes
        r = got[prov]
        assert (r.ambient_hours, r.other_hours) == (len(with_session), len(other))
        assert r.ambient_mean == pytest.approx(with_session.mean())
        assert r.other_mean is None if other.empty else r.other_mean == pytest.approx(other.mean())
