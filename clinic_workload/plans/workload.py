"""The building blocks of one reporting period, shared by every hourly job.

:class:`Workload` binds the input tables to a period (normally one calendar
month) and exposes the roster, bookable slots, scheduled minutes, activity
seconds and the derived measures as lazy DataFrames. Jobs that need several
of them reuse the same plans, so Spark can reuse their shuffles.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_workload.functions.dates import as_date, in_window, reporting_window
from clinic_workload.operators import activity, roster, schedule
from clinic_workload.sources.tables import parts_for

# The reporting date the packaged jobs run for unless told otherwise; its
# reporting window is October 2024.
REPORT_AS_OF = dt.date(2024, 11, 15)
# The calendar year covered by the yearly jobs.
REPORT_YEAR = 2024


class Workload:
    """Schedule and activity measures of roster providers over ``start..end``.

    With ``split_midnight`` the scheduled minutes (and so the after-hours
    measure) follow each slot's real interval across midnight.
    """

    def __init__(self, tables, start: dt.date, end: dt.date, split_midnight: bool = False):
        self.tables = tables
        self.start = start
        self.end = end
        self.split_midnight = split_midnight

    @classmethod
    def for_month(cls, tables, as_of=REPORT_AS_OF, split_midnight: bool = False) -> Workload:
        start, end = reporting_window(as_of)
        return cls(tables, start, end, split_midnight)

    @classmethod
    def for_year(cls, tables, year: int = REPORT_YEAR) -> Workload:
        return cls(tables, dt.date(year, 1, 1), dt.date(year, 12, 31))

    @cached_property
    def pivot(self) -> DataFrame:
        return roster.specialty_pivot(self.tables.provider_specialties, self.tables.specialties)

    @cached_property
    def roster(self) -> DataFrame:
        return roster.provider_roster(self.tables.providers, self.pivot, self.tables.employees)

    @cached_property
    def bookable(self) -> DataFrame:
        return schedule.bookable_slots(self.tables.slots, self.roster, self.start, self.end)

    @cached_property
    def scheduled(self) -> DataFrame:
        return self.scheduled_in(parts_for(self._within("slots", "slot_begin_time")))

    def scheduled_in(self, parts: int) -> DataFrame:
        """Scheduled minutes per provider, date and hour: the clock-hour split
        of each slot's start date, or with ``split_midnight`` the real minutes of
        every slot that has any in the period. The hours are dealt into ``parts`` before
        they are summed, so what a task holds does not grow with the slots."""
        if self.split_midnight:
            slots = schedule.bookable_slots(self.tables.slots, self.roster, self.start, self.end, reaching_in=True)
            return (schedule.scheduled_minutes_split_midnight(slots, parts)
                    .filter(F.col("scheduled_date").between(F.lit(self.start), F.lit(self.end))))
        return schedule.scheduled_minutes(self.bookable, parts)

    def _within(self, table: str, time: str) -> DataFrame:
        return self.tables[table].filter(in_window(F.col(time), self.start, self.end))

    def parts(self, linked: DataFrame | None = None) -> int:
        """Parts for the hours of the period, by the rows of its slots and of its log or of ``linked`` sums."""
        return parts_for(self._within("slots", "slot_begin_time"),
                         self._within("activity_log", "activity_hour_dttm") if linked is None else linked)

    @cached_property
    def linked(self) -> DataFrame:
        return activity.linked_activity(self.tables.activity_log, self.tables.employees,
                                        self.roster, self.start, self.end)

    @cached_property
    def seconds(self) -> DataFrame:
        return activity.activity_seconds(self.tables.activity_log, self.tables.employees,
                                         self.roster, self.start, self.end)

    @cached_property
    def detail(self) -> DataFrame:
        return activity.activity_minutes(self.seconds)

    @cached_property
    def active(self) -> DataFrame:
        return activity.active_minutes(self.linked)

    @cached_property
    def after_hours(self) -> DataFrame:
        return activity.after_hours_minutes(self.active, self.scheduled)

    @cached_property
    def calendar(self) -> DataFrame:
        return schedule.hourly_calendar(self.roster, self.start, self.end)

    @cached_property
    def unscheduled_weeks(self) -> DataFrame:
        return schedule.unscheduled_weeks(self.roster, self.bookable, self.start, self.end)

    @cached_property
    def low_volume_months(self) -> DataFrame:
        return schedule.low_volume_months(self.bookable)

    @cached_property
    def clinic_flags(self) -> DataFrame:
        return schedule.clinic_flags(self.roster, self.start, self.end, self.scheduled,
                                     self.unscheduled_weeks, self.low_volume_months)

    @cached_property
    def padding(self) -> DataFrame:
        return roster.zero_padding(self.roster, self.end)


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    out, day = [], as_date(start).replace(day=1)
    while day <= end:
        out.append(day)
        day = dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)
    return out

