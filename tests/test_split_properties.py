"""Hour splits against minute-by-minute enumeration, on random slots."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from clinic_workload.operators import schedule
from clinic_workload.sources.schemas import SCHEMAS

START, END = dt.date(2024, 10, 1), dt.date(2024, 10, 31)

slot = st.tuples(st.integers(0, 30), st.integers(0, 23), st.integers(0, 59), st.integers(1, 1600))


def enumerate_minutes(rows):
    """Minutes of each slot counted one by one into (provider, date, hour)."""
    out = Counter()
    for prov, begin, length in rows:
        for m in range(length):
            t = begin + dt.timedelta(minutes=m)
            out[(prov, t.date(), t.hour)] += 1
    return out


def to_rows(draws):
    return [(f"P{i % 3}", dt.datetime(2024, 10, 1) + dt.timedelta(days=d, hours=h, minutes=m), n)
            for i, (d, h, m, n) in enumerate(draws)]


def bookable(spark, rows):
    slots = spark.createDataFrame([(p, None, b, n, 0, "N", "N", "N", "N") for p, b, n in rows], SCHEMAS["slots"])
    roster = spark.createDataFrame([("P0",), ("P1",), ("P2",)], "prov_id string")
    return schedule.bookable_slots(slots, roster, START, END)


@settings(max_examples=8, deadline=None)
@given(st.lists(slot, min_size=1, max_size=25))
def test_midnight_split_equals_enumeration(spark, draws):
    rows = to_rows(draws)
    got = {(r.prov_id, r.scheduled_date, r.scheduled_hour): r.scheduled_minutes
           for r in schedule.scheduled_minutes_split_midnight(bookable(spark, rows)).collect()}
    assert got == dict(enumerate_minutes(rows))


@settings(max_examples=8, deadline=None)
@given(st.lists(slot, min_size=1, max_size=25))
def test_clock_split_equals_enumeration_within_a_day(spark, draws):
    """Slots that end on their start date split the same either way (the
    clock split also keeps zero-minute end hours, which are left out here)."""
    rows = [r for r in to_rows(draws) if (r[1] + dt.timedelta(minutes=r[2])).date() == r[1].date()]
    if not rows:
        return
    got = {(r.prov_id, r.scheduled_date, r.scheduled_hour): r.scheduled_minutes
           for r in schedule.scheduled_minutes(bookable(spark, rows)).collect()}
    assert {k: v for k, v in got.items() if v > 0} == dict(enumerate_minutes(rows))
