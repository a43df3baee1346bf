"""Invariants of the hourly report and the adoption report."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinic_workload.operators import activity, adoption, schedule
from clinic_workload.plans.hourly import hourly_activity_report
from clinic_workload.plans.workload import Workload
from clinic_workload.sources.tables import InputTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def work(request, spark, data_root):
    return Workload.for_month(InputTables(spark, f"{data_root}/{request.param}"))


def test_after_hours_rows_equal_active_rows(work):
    rows = hourly_activity_report(work).filter(F.col("activity_type") != "PAD").collect()
    active = {(r.activity_prov_id, r.activity_date, r.activity_hour, r.activity_type): r.activity_minutes
              for r in rows if r.activity_id == -998}
    after = [r for r in rows if r.activity_id == -997]
    assert after
    assert all(active[(r.activity_prov_id, r.activity_date, r.activity_hour, r.activity_type)]
               == r.activity_minutes for r in after)


def test_six_pad_rows_per_provider(work):
    pads = Counter(r.activity_prov_id for r in hourly_activity_report(work)
                   .filter(F.col("activity_type") == "PAD").collect())
    roster = {r.prov_id for r in work.roster.collect()}
    assert set(pads) == roster and set(pads.values()) == {6}


def test_detail_seconds_add_up_to_totals(work):
    detail = work.seconds
    totals = {tuple(r[:4]): r.seconds for r in activity.active_seconds(detail).collect()}
    summed = Counter()
    for r in detail.collect():
        summed[(r.activity_prov_id, r.activity_date, r.activity_hour, r.activity_type)] += r.seconds or 0
    assert dict(summed) == totals


def test_same_day_slots_conserve_minutes(work):
    begin, length = F.col("slot_begin_time"), F.col("slot_length")
    end = schedule.slot_end(begin, length)
    same_day = work.bookable.filter(length.isNotNull() & (F.to_date(end) == F.to_date(begin))
                                    & (F.hour(end) >= F.hour(begin)))
    booked = same_day.agg(F.sum(length)).first()[0]
    split = schedule.scheduled_minutes(same_day).agg(F.sum("scheduled_minutes")).first()[0]
    assert booked == split


def test_ambient_share_bounds(spark, data_root):
    tables = InputTables(spark, f"{data_root}/sf0.01")
    rows = adoption.ambient_utilization(tables.encounters, tables.ambient_sessions, tables.providers).collect()
    assert rows and all(0 < r.perc <= 1 for r in rows)
    assert [r.perc for r in rows] == sorted((r.perc for r in rows), reverse=True)


class Repartitioned:
    """The input tables, each spread over a different number of partitions."""

    def __init__(self, tables, parts):
        self._tables, self._parts = tables, parts

    def __getattr__(self, name):
        return self._tables[name].repartition(self._parts)

    def __getitem__(self, name):
        return getattr(self, name)


def test_partitioning_changes_nothing(spark, data_root):
    tables = InputTables(spark, f"{data_root}/sf0.01")
    base = sorted(map(tuple, hourly_activity_report(Workload.for_month(tables)).collect()), key=repr)
    for parts in (1, 13):
        again = hourly_activity_report(Workload.for_month(Repartitioned(tables, parts)))
        assert sorted(map(tuple, again.collect()), key=repr) == base
