"""Physical-plan checks: no Python UDFs, no Cartesian products, pushed filters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinic_workload.plans import adoption_jobs, closure_jobs, hourly_jobs, quality_jobs, workload_jobs
from clinic_workload.plans.hourly import hourly_activity_by_month, hourly_activity_report, measure_rows
from clinic_workload.plans.workload import Workload
from clinic_workload.sources import tables
from clinic_workload.sources.schemas import SCHEMAS
from clinic_workload.sources.tables import InputTables


def plan_of(frame) -> str:
    frame.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return frame._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "hourly_report": lambda s, d: hourly_activity_report(Workload.for_month(InputTables(s, d))),
    "year_report": lambda s, d: hourly_activity_by_month(Workload.for_year(InputTables(s, d))),
    "clinic_flags": hourly_jobs.run_clinic_flags,
    "closure": closure_jobs.run_chart_closure_time_report,
    "ambient": adoption_jobs.run_ambient_utilization_report,
    "overlaps": quality_jobs.run_overlapping_slots,
    "quality": quality_jobs.run_input_quality_report,
    "peer_rank": workload_jobs.run_provider_peer_rank,
    "blocks": workload_jobs.run_after_hours_blocks,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian(spark, sf, name):
    plan = plan_of(JOBS[name](spark, sf))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_window_filters_reach_scan(spark, sf):
    plan = plan_of(JOBS["hourly_report"](spark, sf))
    assert "GreaterThanOrEqual(activity_hour_dttm,2024-10-01T00:00)" in plan
    assert "LessThan(activity_hour_dttm,2024-11-01T00:00)" in plan
    assert "GreaterThanOrEqual(slot_begin_time,2024-10-01T00:00)" in plan


def test_log_read_once_with_pruned_columns(spark, sf):
    plan = plan_of(JOBS["hourly_report"](spark, sf))
    log_scans = [line for line in plan.splitlines() if "activity_log.parquet" in line]
    assert len(log_scans) == 1
    assert "ReadSchema: struct<user_id:string,activity_hour_dttm:timestamp_ntz,activity_id:bigint," in log_scans[0]


class Tables(dict):
    __getattr__ = dict.__getitem__


def year_of_activity(spark):
    """One log row for every hour of the year."""
    hours = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in range(366 * 24)]
    return spark.createDataFrame([("U1", hour, 1, "AMB", 60) for hour in hours], SCHEMAS["activity_log"])


def test_hours_are_summed_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "PART_ROWS", 500)
    work = Workload.for_year(Tables(
        activity_log=year_of_activity(spark), slots=spark.createDataFrame([], SCHEMAS["slots"]),
        employees=spark.createDataFrame([("U1", "P1", None, None)], SCHEMAS["employees"])))
    work.roster = spark.createDataFrame([("P1",)], "prov_id string")
    sizes = [r["count"] for r in measure_rows(work).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3 * 366 * 24
    assert max(sizes) < 3 * 2 * tables.PART_ROWS


def test_scheduled_hours_are_summed_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tables, "PART_ROWS", 500)
    hours = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in range(366 * 24)]
    work = Workload.for_year(Tables(slots=spark.createDataFrame(
        [("P1", 1, hour, 30, 0, "N", "N", "N", "N") for hour in hours], SCHEMAS["slots"])))
    work.roster = spark.createDataFrame([("P1",)], "prov_id string")
    sizes = [r["count"] for r in work.scheduled.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 366 * 24
    assert max(sizes) < 2 * tables.PART_ROWS


def test_repeated_rows_are_counted_in_parts_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "PART_ROWS", 500)
    log = year_of_activity(spark)
    log.unionAll(log).write.parquet(f"{scratch}/activity_log.parquet")
    found = quality_jobs.run_duplicate_activity_rows(spark, scratch)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 366 * 24
    assert max(sizes) < 2 * tables.PART_ROWS
