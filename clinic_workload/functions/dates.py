"""Calendar helpers: reporting windows, Sunday weeks and US week keys.

Weeks in every report start on Sunday, and the week key counts weeks the US
way: week 1 is the (possibly short) week holding 1 January. Spark's own
``weekofyear`` and ``date_trunc('week')`` are ISO/Monday based, so they are not
used anywhere.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the last day of the month.

    Matches SQL ``add_months``: 2024-10-31 minus one month is 2024-09-30.
    """
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def reporting_window(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month before ``as_of`` (inclusive)."""
    day = as_date(as_of)
    start = add_months(day.replace(day=1), -1)
    end = start.replace(day=calendar.monthrange(start.year, start.month)[1])
    return start, end


def window_timestamps(start: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open timestamp bounds ``[start 00:00, end + 1 day 00:00)``.

    Filtering a timestamp column with these literals, rather than with
    ``to_date(ts) BETWEEN start AND end``, lets the predicate reach the
    Parquet reader as a pushed filter.
    """
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return lo, hi


def wall_clock(moment: dt.datetime) -> Column:
    """A zoneless timestamp literal; built from text, so no time zone of the
    session or of the Python process can shift it."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def in_window(ts: Column, start: dt.date, end: dt.date) -> Column:
    """``ts`` falls on a date between ``start`` and ``end`` inclusive."""
    lo, hi = window_timestamps(start, end)
    return (ts >= wall_clock(lo)) & (ts < wall_clock(hi))


def week_start_sunday(day: Column) -> Column:
    """The Sunday on or before ``day`` (``dayofweek`` is 1 for Sunday)."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def us_week_number(day: Column) -> Column:
    """Week of the year with Sunday-started weeks; week 1 holds 1 January."""
    jan1_weekday = F.dayofweek(F.trunc(day, "year"))
    return (F.floor((F.dayofyear(day) + jan1_weekday - 2) / 7) + 1).cast("int")


def week_key(day: Column) -> Column:
    """Year followed by the unpadded US week number, e.g. ``'20241'``."""
    return F.concat(F.year(day).cast("string"), us_week_number(day).cast("string"))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def python_week_key(day: dt.date) -> str:
    """Same key as :func:`week_key`, for literal dates on the driver."""
    jan1 = dt.date(day.year, 1, 1)
    jan1_weekday = (jan1.isoweekday() % 7) + 1  # Sunday = 1 .. Saturday = 7
    number = (day.timetuple().tm_yday + jan1_weekday - 2) // 7 + 1
    return f"{day.year}{number}"


def dates_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def sunday_weeks(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every Sunday week start whose week overlaps ``start..end``."""
    first = start - dt.timedelta(days=start.isoweekday() % 7)
    return [first + dt.timedelta(days=7 * i) for i in range((end - first).days // 7 + 1)]
