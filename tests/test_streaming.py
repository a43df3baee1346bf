"""Streams fed by deliveries that land one file at a time.

Each test copies the static extracts into a landing folder and cuts the
streamed extract into consecutive row slices written as separate files, to
stand in for deliveries arriving over time.
"""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from clinic_workload.plans import closure_sql
from clinic_workload.plans.adoption_jobs import run_ambient_utilization_report
from clinic_workload.plans.workload import Workload
from clinic_workload.sources.tables import InputTables
from clinic_workload.streaming import activity, adoption, closure

from oracle import assert_same, rows_of

STATIC = ("providers", "provider_specialties", "specialties", "employees", "departments", "slots",
          "metric_summaries", "metric_definitions", "encounters", "ambient_sessions", "activity_log",
          "metric_weeks")


def land(source: str, folder: str, streamed: dict[str, int], first: dict[str, int] | None = None) -> None:
    """Copy extracts to ``folder``; those in ``streamed`` are cut into that many
    row slices named ``<table>-NNN.parquet`` (oldest first). With ``first``,
    only that many slices of the named tables land now."""
    os.makedirs(folder, exist_ok=True)
    stamp = 1_700_000_000
    for name in STATIC:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        if name not in streamed:
            pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
            continue
        parts = streamed[name]
        size = -(-table.num_rows // parts)
        for i in range((first or {}).get(name, parts)):
            path = os.path.join(folder, f"{name}-{i:03d}.parquet")
            if not os.path.exists(path):
                pq.write_table(table.slice(i * size, size), path)
                stamp += 10
                os.utime(path, (stamp + 100 * i, stamp + 100 * i))


def same_rows(left, right):
    assert left.columns == right.columns
    assert rows_of([tuple(r) for r in left.collect()], 9) == rows_of([tuple(r) for r in right.collect()], 9)


@pytest.fixture(scope="module")
def year_work(spark, data_root):
    source = f"{data_root}/sf0.01"
    return Workload.for_year(InputTables(spark, source))


def test_active_minutes_stream_with_restart(spark, sf, scratch, year_work):
    landing = f"{scratch}/landing"
    land(sf, landing, {"activity_log": 4}, first={"activity_log": 2})
    out = f"{scratch}/stream"
    activity.run_stream_active_minutes(spark, landing, output_dir=out, files_per_batch=1)
    land(sf, landing, {"activity_log": 4})
    result = activity.run_stream_active_minutes(spark, landing, output_dir=out, files_per_batch=1)
    same_rows(result, year_work.active)
    again = activity.run_stream_active_minutes(spark, landing, output_dir=out, files_per_batch=1)
    same_rows(again, year_work.active)


def test_activity_and_after_hours_streams(spark, sf, scratch, year_work):
    landing = f"{scratch}/landing"
    land(sf, landing, {"activity_log": 3})
    detail = activity.run_stream_activity_minutes(spark, landing, output_dir=f"{scratch}/a", files_per_batch=1)
    same_rows(detail, year_work.detail)
    after = activity.run_stream_after_hours_minutes(spark, landing, output_dir=f"{scratch}/b", files_per_batch=2)
    same_rows(after, year_work.after_hours)


def brute_force_late_audit(source: str, late_hours: int = 24) -> dict:
    frame = pd.read_parquet(os.path.join(source, "activity_log.parquet"), columns=["activity_hour_dttm"])
    newest = None
    out = {}
    for ts in frame["activity_hour_dttm"]:
        day = ts.date()
        rows, late, worst = out.get(day, (0, 0, None))
        if newest is not None and newest - ts > pd.Timedelta(hours=late_hours):
            delay = int((newest - ts) / pd.Timedelta(hours=1))
            late, worst = late + 1, delay if worst is None else max(worst, delay)
        out[day] = (rows + 1, late, worst)
        newest = ts if newest is None else max(newest, ts)
    return out


def test_late_activity_audit_matches_sequential_pass(spark, sf, scratch):
    landing = f"{scratch}/landing"
    land(sf, landing, {"activity_log": 4})
    result = activity.run_stream_late_activity_audit(spark, landing, output_dir=f"{scratch}/late",
                                                     files_per_batch=2)
    got = {r.activity_date: (r.rows, r.late_rows, r.max_delay_hours) for r in result.collect()}
    assert got == brute_force_late_audit(sf)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ambient_stream_sessions_before_encounters(spark, data_root, folder, scratch):
    sf = f"{data_root}/{folder}"
    landing = f"{scratch}/landing"
    land(sf, landing, {"ambient_sessions": 2, "encounters": 3}, first={"encounters": 1})
    out = f"{scratch}/amb"
    adoption.run_stream_ambient_utilization(spark, landing, output_dir=out, files_per_batch=1)
    land(sf, landing, {"ambient_sessions": 2, "encounters": 3})
    result = adoption.run_stream_ambient_utilization(spark, landing, output_dir=out, files_per_batch=1)
    same_rows(result, run_ambient_utilization_report(spark, sf))


def test_small_ambient_delivery_reads_few_buckets(spark, tiny, scratch):
    """A delivery of three made-up sessions, sent twice, for encounters that had none."""
    landing, out = f"{scratch}/landing", f"{scratch}/amb"
    land(tiny, landing, {"ambient_sessions": 1, "encounters": 1})
    before = adoption.run_stream_ambient_utilization(spark, landing, output_dir=out).toPandas()
    sessions = pq.read_table(f"{landing}/ambient_sessions-000.parquet")
    visits = spark.read.parquet(f"{out}/seen").toPandas()
    free = visits[~visits.is_session & ~visits.pat_enc_csn_id.isin(visits[visits.is_session].pat_enc_csn_id)
                  & visits.visit_prov_id.notna()].head(3)
    late = sessions.slice(0, 3).set_column(0, sessions.schema.field(0), [free.pat_enc_csn_id.tolist()])
    for name in ("late", "again"):
        pq.write_table(late, f"{landing}/ambient_sessions-{name}.parquet")
        result = adoption.run_stream_ambient_utilization(spark, landing, output_dir=out)
        assert result.toPandas().total_amb_encounters.sum() == before.total_amb_encounters.sum() + 3
    last = spark.read.parquet(f"{out}/seen").agg({"_delivery": "max"}).first()[0]
    read = adoption.touched_rows(spark, f"{out}/seen", last)
    assert last == 2 and 1 <= read.select("bucket").distinct().count() <= 3 and read.count() < len(visits) / 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_closure_stream(spark, data_root, folder, scratch):
    sf = f"{data_root}/{folder}"
    landing = f"{scratch}/landing"
    land(sf, landing, {"metric_weeks": 3})
    result = closure.run_stream_closure_time(spark, landing, output_dir=f"{scratch}/c", files_per_batch=1)
    assert_same(result, sf, closure_sql.CLOSURE_TIME_BY_KEY)


def test_each_parameter_value_has_its_own_result(spark, tiny, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(tiny, landing, {"activity_log": 1})
    this_year = activity.run_stream_active_minutes(spark, landing, output_dir=out).count()
    assert this_year > 0
    assert activity.run_stream_active_minutes(spark, landing, year=2019, output_dir=out).count() == 0
    assert activity.run_stream_active_minutes(spark, landing, output_dir=out).count() == this_year
    land(tiny, landing, {"metric_weeks": 1})
    early = closure.run_stream_closure_time(spark, landing, as_of="2024-03-15", output_dir=f"{out}/c").count()
    assert early > closure.run_stream_closure_time(spark, landing, output_dir=f"{out}/c").count()


def test_late_audit_across_row_ranges(spark, sf, scratch, monkeypatch):
    monkeypatch.setattr(activity, "RANGE_ROWS", 1000)
    land(sf, f"{scratch}/landing", {"activity_log": 2})
    result = activity.run_stream_late_activity_audit(spark, f"{scratch}/landing", output_dir=f"{scratch}/late")
    got = {r.activity_date: (r.rows, r.late_rows, r.max_delay_hours) for r in result.collect()}
    assert got == brute_force_late_audit(sf)
