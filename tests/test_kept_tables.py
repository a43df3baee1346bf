"""Kept tables: month replacement, year backfill, merged deliveries, monthly run."""

import datetime as dt

from pyspark.sql import functions as F

from clinic_workload.plans import adoption_jobs, closure_jobs, hourly_jobs, monthly_run
from clinic_workload.plans import adoption_sql, closure_sql
from clinic_workload.plans.hourly import REPORT_COLUMNS, hourly_activity_report
from clinic_workload.plans.workload import Workload
from clinic_workload.sources.tables import InputTables

from oracle import assert_same, rows_of


def report_rows(frame):
    return rows_of([tuple(r) for r in frame.collect()], 9)


def test_month_replace_keeps_each_month_once(spark, sf, scratch):
    out = f"{scratch}/hourly"
    runs = (dt.date(2024, 11, 15), dt.date(2024, 12, 15), dt.date(2024, 11, 15))
    kept = hourly_jobs.run_hourly_activity_month_replace(spark, sf, runs=runs, output_dir=out)
    tables = InputTables(spark, sf)
    expected = (hourly_activity_report(Workload.for_month(tables, "2024-11-15"))
                .unionByName(hourly_activity_report(Workload.for_month(tables, "2024-12-15"))))
    assert report_rows(kept) == report_rows(expected)
    again = hourly_jobs.run_hourly_activity_month_replace(spark, sf, runs=runs[:1], output_dir=out)
    assert report_rows(again) == report_rows(expected)


def test_year_backfill_equals_monthly_runs(spark, tiny, scratch):
    kept = hourly_jobs.run_hourly_activity_year_backfill(spark, tiny, output_dir=f"{scratch}/year")
    tables = InputTables(spark, tiny)
    monthly = None
    for month in range(1, 13):
        as_of = dt.date(2024 + (month == 12), month % 12 + 1, 15)
        start = dt.date(2024, month, 1)
        one = hourly_activity_report(Workload.for_month(tables, as_of)).withColumn("window_start", F.lit(start))
        monthly = one if monthly is None else monthly.unionByName(one)
    assert report_rows(kept) == report_rows(monthly.select("window_start", *REPORT_COLUMNS))


def test_closure_upsert_any_cut(spark, sf, scratch):
    for deliveries in (1, 5):
        kept = closure_jobs.run_closure_time_weekly_upsert(spark, sf, deliveries=deliveries,
                                                           output_dir=f"{scratch}/closure{deliveries}")
        assert_same(kept, sf, closure_sql.CLOSURE_TIME_BY_KEY)


def test_closure_upsert_rerun_changes_nothing(spark, sf, scratch):
    out = f"{scratch}/closure"
    first = report_rows(closure_jobs.run_closure_time_weekly_upsert(spark, sf, deliveries=3, output_dir=out))
    second = report_rows(closure_jobs.run_closure_time_weekly_upsert(spark, sf, deliveries=3, output_dir=out))
    assert first == second


def test_ambient_incremental_any_cut(spark, data_root, scratch):
    for folder, deliveries in (("sf0.01", 1), ("sf0.01", 6), ("odd", 3)):
        source = f"{data_root}/{folder}"
        kept = adoption_jobs.run_ambient_utilization_incremental(
            spark, source, deliveries=deliveries, output_dir=f"{scratch}/amb-{folder}-{deliveries}")
        assert_same(kept, source, adoption_sql.AMBIENT_UTILIZATION_REPORT)


def test_monthly_run_counts_and_rerun(spark, sf, scratch):
    out = f"{scratch}/reports"
    counts = {r.report: r.rows for r in monthly_run.run_monthly_reports(spark, sf, output_dir=out).collect()}
    tables = InputTables(spark, sf)
    reports = monthly_run.monthly_reports(tables)
    assert counts == {name: frame.count() for name, frame in reports.items()}
    rerun = {r.report: r.rows for r in monthly_run.run_monthly_reports(spark, sf, output_dir=out).collect()}
    assert rerun == counts


def test_later_date_without_weeks_leaves_nothing(spark, tiny, scratch):
    def run(as_of):
        return closure_jobs.run_closure_time_weekly_upsert(spark, tiny, as_of=as_of, output_dir=f"{scratch}/c").count()
    assert run("2030-01-15") == 0
    assert run("2024-11-15") > 0
    assert run("2030-01-15") == 0


def test_stopped_replay_resumes(spark, tiny, scratch, monkeypatch):
    out, merged = f"{scratch}/ambient", []
    merge = adoption_jobs.MergeLog.merge

    def stopping(self, rows, delivery):
        if delivery == 2 and 2 not in merged:
            merged.append(2)
            raise KeyboardInterrupt
        merged.append(delivery)
        merge(self, rows, delivery)
    monkeypatch.setattr(adoption_jobs.MergeLog, "merge", stopping)
    try:
        adoption_jobs.run_ambient_utilization_incremental(spark, tiny, output_dir=out)
    except KeyboardInterrupt:
        pass
    kept = adoption_jobs.run_ambient_utilization_incremental(spark, tiny, output_dir=out)
    assert merged == [0, 1, 2, 2, 3]
    assert_same(kept, tiny, adoption_sql.AMBIENT_UTILIZATION_REPORT)
