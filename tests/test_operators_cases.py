"""Hand-computed cases for the operators, on small frames built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinic_workload.functions.dates import add_months, python_week_key, reporting_window, week_key, week_start_sunday
from clinic_workload.functions.numeric import minutes_from_seconds
from clinic_workload.functions.text import workspace_class
from clinic_workload.operators import adoption, closure, roster, schedule
from clinic_workload.sources.schemas import SCHEMAS

D = dt.date
T = dt.datetime


def clock_on(day):
    def at(hour, minute):
        return T(day.year, day.month, day.day, hour, minute)
    return at


def october_day_hour(day, hour):
    return T(2024, 10, day, hour, 0)


def slots_frame(spark, rows):
    """Bookable-slot rows: (prov, begin, length); flags all open."""
    full = [(p, None, b, n, 0, "N", "N", "N", "N") for p, b, n in rows]
    return spark.createDataFrame(full, SCHEMAS["slots"])


def one_provider_roster(spark, prov="P1"):
    return spark.createDataFrame([(prov,)], "prov_id string")


def split(spark, rows, start=D(2024, 10, 1), end=D(2024, 10, 31)):
    bookable = schedule.bookable_slots(slots_frame(spark, rows), one_provider_roster(spark), start, end)
    return {(r.scheduled_date, r.scheduled_hour): r.scheduled_minutes
            for r in schedule.scheduled_minutes(bookable).collect()}


def test_reporting_window_and_pads():
    assert reporting_window("2024-05-10") == (D(2024, 4, 1), D(2024, 4, 30))
    assert reporting_window("2024-11-15") == (D(2024, 10, 1), D(2024, 10, 31))
    assert reporting_window("2024-01-20") == (D(2023, 12, 1), D(2023, 12, 31))
    assert add_months(D(2024, 4, 30), -1) == D(2024, 3, 30)
    assert add_months(D(2024, 10, 31), -1) == D(2024, 9, 30)
    assert add_months(D(2024, 3, 31), -1) == D(2024, 2, 29)


@pytest.mark.parametrize("day,key", [(D(2024, 1, 6), "20241"), (D(2024, 1, 7), "20242"),
                                     (D(2000, 12, 31), "200054"), (D(2024, 10, 1), "202440"),
                                     (D(2023, 1, 1), "20231"), (D(2023, 1, 7), "20231"),
                                     (D(2023, 1, 8), "20232")])
def test_week_keys(spark, day, key):
    assert python_week_key(day) == key
    got = spark.createDataFrame([(day,)], "d date").select(week_key(F.col("d"))).first()[0]
    assert got == key


def test_sunday_week_start(spark):
    days = [D(2024, 3, 4), D(2024, 3, 5), D(2024, 3, 10), D(2024, 1, 1)]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in days], "d date")
           .select(week_start_sunday(F.col("d"))).collect()]
    assert got == [D(2024, 3, 3), D(2024, 3, 3), D(2024, 3, 10), D(2023, 12, 31)]


def test_minutes_truncate(spark):
    values = [(1,), (90,), (59,), (-1,), (0,), (3599,)]
    got = [r[0] for r in spark.createDataFrame(values, "s bigint")
           .select(minutes_from_seconds(F.col("s"))).collect()]
    assert got == [Decimal("0.016666"), Decimal("1.500000"), Decimal("0.983333"),
                   Decimal("-0.016666"), Decimal("0.000000"), Decimal("59.983333")]


def test_workspace_class(spark):
    values = [("AMB-x",), ("tel-x",), (None,), ("AMB",), ("ED-x",), (" AMB-StandardH",), ("NONE-y",)]
    got = [r[0] for r in spark.createDataFrame(values, "w string")
           .select(workspace_class(F.col("w"))).collect()]
    assert got == ["AMB", "AMB", "AMB", "OTHER", "OTHER", "OTHER", "AMB"]


def test_slot_split_cases(spark):
    day = D(2024, 10, 7)
    at = clock_on(D(2024, 10, 7))
    assert split(spark, [("P1", at(8, 30), 40)]) == {(day, 8): 30, (day, 9): 10}
    assert split(spark, [("P1", at(8, 10), 20)]) == {(day, 8): 20}
    assert split(spark, [("P1", at(8, 30), 30)]) == {(day, 8): 30, (day, 9): 0}
    assert split(spark, [("P1", at(8, 15), 150)]) == {(day, 8): 45, (day, 9): 60, (day, 10): 45}
    assert split(spark, [("P1", at(23, 30), 30)]) == {(day, 23): 0}
    assert split(spark, [("P1", at(23, 30), 60)]) == {(day, 23): 0}
    assert split(spark, [("P1", at(8, 0), 45), ("P1", at(8, 0), 45)]) == {(day, 8): 90}
    assert split(spark, [("P1", at(8, 0), None)]) == {(day, 8): 0}
    assert split(spark, [("P1", at(8, 0), 1440)]) == {(day, 8): 1440}


def test_slot_containment(spark):
    at = clock_on(D(2024, 10, 7))
    rows = [("P1", at(8, 10), 20), ("P1", at(8, 30), 30), ("P1", at(8, 30), 40), ("P1", at(8, 15), 150),
            ("P1", at(23, 30), 30), ("P1", at(8, 0), 1440), ("P1", at(8, 0), None)]
    bookable = schedule.bookable_slots(slots_frame(spark, rows), one_provider_roster(spark),
                                       D(2024, 10, 1), D(2024, 10, 31))
    got = [r.slot_contained_in_hour for r in bookable.orderBy("slot_begin_time", "slot_length").collect()]
    by_row = {(r.slot_begin_time, r.slot_length): r.slot_contained_in_hour for r in bookable.collect()}
    assert by_row[(at(8, 10), 20)] == 1
    assert by_row[(at(8, 30), 30)] == 1
    assert by_row[(at(8, 30), 40)] == 0
    assert by_row[(at(8, 15), 150)] is None
    assert by_row[(at(23, 30), 30)] is None
    assert by_row[(at(8, 0), 1440)] == 1
    assert by_row[(at(8, 0), None)] is None
    assert len(got) == len(rows)


def test_split_midnight_conserves_minutes(spark):
    at = clock_on(D(2024, 10, 7))
    rows = [("P1", at(23, 30), 60), ("P1", at(8, 15), 150), ("P1", at(22, 50), 1440), ("P1", at(9, 0), 0)]
    bookable = schedule.bookable_slots(slots_frame(spark, rows), one_provider_roster(spark),
                                       D(2024, 10, 1), D(2024, 10, 31))
    got = {(r.scheduled_date, r.scheduled_hour): r.scheduled_minutes
           for r in schedule.scheduled_minutes_split_midnight(bookable).collect()}
    assert got[(D(2024, 10, 7), 22)] == 10
    assert got[(D(2024, 10, 7), 23)] == 30 + 60
    assert got[(D(2024, 10, 8), 0)] == 30 + 60
    assert got[(D(2024, 10, 8), 22)] == 50
    assert sum(got.values()) == 60 + 150 + 1440
    assert all(v > 0 for v in got.values())


def test_held_flags_reject(spark):
    base = ("P1", None, T(2024, 10, 7, 8, 0), 30, 0)
    rows = [base + ("N", "N", "N", "N"), base + (None, "N", "N", "N"), base + ("n ", "N", "n", "N"),
            base + ("Y", "N", "N", "N")]
    slots = spark.createDataFrame(rows, SCHEMAS["slots"])
    kept = schedule.bookable_slots(slots, one_provider_roster(spark), D(2024, 10, 1), D(2024, 10, 31))
    assert kept.count() == 2


def test_low_volume_months_threshold(spark):
    at = october_day_hour
    rows = [("P1", at(1, 8), 959), ("P2", at(1, 8), 960)]
    roster_frame = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "prov_id string")
    bookable = schedule.bookable_slots(slots_frame(spark, rows), roster_frame, D(2024, 10, 1), D(2024, 10, 31))
    low = {r.base_prov_id: r.monthly_hours for r in schedule.low_volume_months(bookable).collect()}
    assert low == {"P1": Decimal("15.983333")}


def test_unscheduled_week_ignores_neighbour_month(spark):
    rows = [("P1", T(2023, 12, 31, 9, 0), 30)]
    bookable = schedule.bookable_slots(slots_frame(spark, rows), one_provider_roster(spark),
                                       D(2024, 1, 1), D(2024, 1, 31))
    weeks = {r.week_excluded for r in schedule.unscheduled_weeks(
        one_provider_roster(spark), bookable, D(2024, 1, 1), D(2024, 1, 31)).collect()}
    assert "20241" in weeks


def test_specialty_lines(spark):
    ps = spark.createDataFrame([("A", 1, 1), ("B", 2, 1), ("C", 3, 1), ("D", 1, 1), ("D", 1, 2)],
                               SCHEMAS["provider_specialties"])
    sp = spark.createDataFrame([(1, "Cardiology"), (2, "Neurology")], SCHEMAS["specialties"])
    got = {r.prov_id: (r.specialty, r.subspecialty) for r in roster.specialty_pivot(ps, sp).collect()}
    assert got == {"A": ("Cardiology", "(None Listed)"), "B": (None, "Cardiology"),
                   "D": ("Neurology", "(None Listed)")}


def test_roster_types(spark):
    providers = spark.createDataFrame(
        [("1", "a", "Physician Assistant ", "U1", 1, 1), ("2", "b", "nurse practitioner", None, 1, 1),
         ("3", "c", "Fellow", "U3", 1, 1), ("4", "d", "PHYSICIAN ", "U4", 1, 1), ("5", "e", None, None, 1, 1),
         ("6", "f", "Physician", "U6", None, 1), ("7", "g", "Physician", "U7", 1, 2)],
        SCHEMAS["providers"])
    pivot = spark.createDataFrame([(str(i), "S", "(None Listed)") for i in range(1, 8)],
                                  "prov_id string, specialty string, subspecialty string")
    employees = spark.createDataFrame([("U1", "1", "n", "login1")], SCHEMAS["employees"])
    got = {r.prov_id: (r.prov_type, r.user_name) for r in roster.provider_roster(providers, pivot, employees).collect()}
    assert got == {"1": ("APP", "login1"), "2": ("APP", None), "3": ("Fellow", None),
                   "4": ("PHYSICIAN ", None), "5": (None, None)}


def test_zero_padding_dates(spark):
    r = spark.createDataFrame([("P1", "U1")], "prov_id string, user_id string")
    got = sorted((x.pad_date, x.pad_activity_id) for x in roster.zero_padding(r, D(2024, 4, 30)).collect())
    assert got == sorted((d, i) for d in (D(2024, 4, 30), D(2024, 3, 30)) for i in (-999, -998, -997))


def test_closure_flags(spark):
    rows = [(1, D(2024, 10, 6), Decimal(s), Decimal(1)) for s in ("86400", "86401", "259200", "259201")]
    rows += [(2, D(2024, 10, 6), Decimal("100"), None), (3, D(2024, 10, 6), Decimal("100"), Decimal(0))]
    weeks = spark.createDataFrame(rows, SCHEMAS["metric_weeks"])
    got = [(r.sum_facts_id, r.close_same_day, r.close_three_day, r.avg_close_time_sec)
           for r in closure.closure_thresholds(weeks).orderBy("sum_facts_id", "avg_close_time_sec").collect()]
    assert got[:4] == [(1, 1, 1, 86400.0), (1, 0, 1, 86401.0), (1, 0, 1, 259200.0), (1, 0, 0, 259201.0)]
    assert got[4:] == [(2, 0, 0, None), (3, 0, 0, None)]


def test_eligible_encounters_dates(spark):
    rows = [(1, "P", None, D(2024, 3, 4), "101"), (2, "P", None, D(2024, 3, 5), "101 "),
            (3, "P", None, D(2024, 3, 10), "2561"), (4, "P", None, D(2024, 3, 10), "50"),
            (5, "P", None, None, "101"), (6, "P", None, D(2024, 3, 10), None)]
    enc = spark.createDataFrame(rows, SCHEMAS["encounters"])
    got = {r.pat_enc_csn_id: r.week_start for r in adoption.eligible_encounters(enc).collect()}
    assert got == {2: D(2024, 3, 3), 3: D(2024, 3, 10)}


def test_ambient_share_and_zero_weeks(spark):
    enc = spark.createDataFrame([(i, "P", None, D(2024, 4, 2), "101") for i in range(1, 5)]
                                + [(9, "P", None, D(2024, 4, 9), "101")], SCHEMAS["encounters"])
    ses = spark.createDataFrame([(1, 1, "a", None, "Completed"), (1, 2, "b", None, "Error"),
                                 (77, 1, "c", None, None)], SCHEMAS["ambient_sessions"])
    prov = spark.createDataFrame([("P", "Name", None, None, 1, 1)], SCHEMAS["providers"])
    rows = adoption.ambient_utilization(enc, ses, prov).collect()
    assert [(r.week_start, r.total_amb_encounters, r.total_encounters, r.perc) for r in rows] == [
        (D(2024, 3, 31), 1, 4, 0.25)]


def test_schema_check_rejects_missing_and_retyped(spark, scratch):
    from clinic_workload.sources.tables import SchemaMismatch, read_table
    # Made-up extracts for this test: one lacks a column, one stores it as text.
    spark.createDataFrame([(1,)], "specialty_c int").write.parquet(f"{scratch}/a/specialties.parquet")
    spark.createDataFrame([("1", "x")], "specialty_c string, name string").write.parquet(
        f"{scratch}/b/specialties.parquet")
    for folder in ("a", "b"):
        with pytest.raises(SchemaMismatch):
            read_table(spark, f"{scratch}/{folder}", "specialties")


def test_window_ignores_session_time_zone(spark):
    from clinic_workload.functions.dates import in_window
    rows = [(T(2024, 9, 30, 23, 0),), (T(2024, 10, 1, 0, 0),), (T(2024, 10, 31, 23, 0),), (T(2024, 11, 1, 0, 0),)]
    frame = spark.createDataFrame(rows, "ts timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            kept = [r.ts for r in frame.filter(in_window(F.col("ts"), D(2024, 10, 1), D(2024, 10, 31))).collect()]
            assert sorted(kept) == [T(2024, 10, 1, 0, 0), T(2024, 10, 31, 23, 0)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
