"""Jobs on a small practice made up for these tests, with results worked out by hand."""

import datetime as dt

import pytest

from clinic_workload.plans import hourly_jobs, pilot_jobs, workload_jobs
from clinic_workload.sources.schemas import SCHEMAS


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def practice(spark, tmp_path_factory):
    """Two providers; the first uses ambient documentation from June."""
    folder = str(tmp_path_factory.mktemp("practice"))
    rows = {
        "providers": [("1", "A", "Physician", "u1", 1, 1), ("2", "B", "Physician", "u2", 1, 1)],
        "provider_specialties": [("1", 1, 7), ("2", 1, 7)],
        "specialties": [(7, "Family")],
        "employees": [("u1", "1", "A", "a"), ("u2", "2", "B", "b")],
        "slots": [("1", 5, at("2024-09-30 23:30"), 60, 0, "N", "N", "N", "N"),
                  ("1", 5, at("2024-10-31 23:30"), 60, 0, "N", "N", "N", "N")],
        "activity_log": [("u1", at("2024-01-08 09:00"), 1, "AMB-X", 600), ("u1", at("2024-01-16 09:00"), 1, "AMB-X", 900),
                         ("u1", at("2024-01-30 20:00"), 2, "AMB-X", 300), ("u1", at("2024-06-04 20:00"), 2, "INP-X", 120),
                         ("u1", at("2024-06-05 20:00"), 2, "AMB-X", 240), ("u2", at("2024-06-05 21:00"), 2, "AMB-X", 60)],
        "encounters": [(100, "1", 5, dt.date(2024, 6, 4), "101")],
        "ambient_sessions": [(100, 1, "s", at("2024-06-04 09:00"), "COMPLETED")],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_week_over_week(spark, practice):
    rows = workload_jobs.run_week_over_week_ehr_change(spark, practice).filter("activity_prov_id = '1'")
    got = {r.week_start.isoformat(): (float(r.minutes), float(r.prev_minutes), float(r.change)) for r in rows.collect()}
    assert got == {"2024-01-07": (10, 0, 10), "2024-01-14": (15, 10, 5), "2024-01-28": (5, 0, 5),
                   "2024-06-02": (6, 0, 6)}


def test_pilot_before_after(spark, practice):
    got = {r.prov_id: tuple(r)[1:] for r in pilot_jobs.run_pilot_before_after_ehr(spark, practice).collect()}
    assert got == {"1": (True, 3, 10.0, 1, 4.0), "2": (False, 0, None, 1, 1.0)}


def test_pilot_users_after_hours(spark, practice):
    rows = pilot_jobs.run_pilot_users_after_hours_weekly(spark, practice).collect()
    got = {(r.week_start.isoformat(), r.pilot_user): r.mean_after_hours for r in rows if r.mean_after_hours}
    assert got == {("2024-01-07", True): 10, ("2024-01-14", True): 15, ("2024-01-28", True): 5,
                   ("2024-06-02", True): 6, ("2024-06-02", False): 1}


def test_slots_across_the_month_edges(spark, practice):
    rows = hourly_jobs.run_hourly_activity_report_corrected(spark, practice).filter(
        "activity_id = -999 AND activity_type <> 'PAD'").collect()
    assert {(r.activity_date.isoformat(), r.activity_hour, float(r.activity_minutes)) for r in rows} == {
        ("2024-10-01", 0, 30), ("2024-10-31", 23, 30)}


def test_weekly_change_reads_no_schedule(spark, practice):
    plan = workload_jobs.run_week_over_week_ehr_change(spark, practice)._jdf.queryExecution().toString()
    assert "slots.parquet" not in plan and "Expand" not in plan
