"""Schedule templates: bookable slots, hour split and clinic flags.

A bookable slot is the availability row (``appt_number = 0``) of a roster
provider's template that is neither held nor unavailable. Its minutes are
spread over the clock hours it touches on its start date: 40 minutes from
08:30 give 30 minutes in hour 8 and 10 in hour 9.

Clock hours are compared without dates, exactly as the reports have always
done. A slot that reaches midnight therefore has no hour range and adds 0
minutes at its start hour; :func:`scheduled_minutes_split_midnight` is the
corrected split that follows the real interval across midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinic_workload.functions.dates import (
    dates_between,
    in_window,
    month_start,
    python_week_key,
    week_key,
    week_start_sunday,
)
from clinic_workload.functions.numeric import hours_from_minutes
from clinic_workload.functions.text import loose_equals

HOLD_FLAGS = ("day_held_yn", "time_held_yn", "day_unavail_yn", "time_unavail_yn")
MIN_MONTHLY_HOURS = 16
SCHEDULED_HOUR = ["prov_id", "scheduled_date", "scheduled_hour"]


def slot_end(begin: Column, length: Column) -> Column:
    return F.timestamp_add("MINUTE", length, begin)


def slot_containment(begin: Column, length: Column) -> Column:
    """1 when the slot ends in its start hour or exactly at the next hour,
    0 when it ends later in the next hour, otherwise NULL."""
    end = slot_end(begin, length)
    h0, h1 = F.hour(begin), F.hour(end)
    return (F.when(h1 == h0, F.lit(1))
            .when((h1 == h0 + 1) & (F.minute(end) == 0), F.lit(1))
            .when((h1 == h0 + 1) & (F.minute(end) > 0), F.lit(0)))


def open_slot(flags=HOLD_FLAGS) -> Column:
    """Availability row with every held/unavailable flag 'N' (NULL rejects)."""
    test = F.col("appt_number") == 0
    for flag in flags:
        test = test & F.coalesce(loose_equals(F.col(flag), "N"), F.lit(False))
    return test


def _touches_window(begin: Column, length: Column, start: dt.date, end: dt.date) -> Column:
    """The slot has a minute between ``start`` and ``end``. The scan skips what began over
    a day earlier, except in row groups holding slots longer than a day."""
    near = in_window(begin, start - dt.timedelta(days=1), end)
    long = (length > 24 * 60) & in_window(begin, dt.date.min, end)
    return (near | long) & (slot_end(begin, length) > F.lit(start).cast("timestamp_ntz"))


def bookable_slots(slots: DataFrame, roster: DataFrame, start: dt.date, end: dt.date,
                   extra_columns=(), reaching_in: bool = False) -> DataFrame:
    """Open availability slots of roster providers starting in ``start..end``,
    or with ``reaching_in`` those with any minute in it.

    The date bound is a plain timestamp range so it reaches the Parquet scan;
    the roster is applied as a semi join, which keeps repeated slot rows.
    ``extra_columns`` of the slots are carried along at the end.
    """
    begin = F.col("slot_begin_time")
    taken = _touches_window(begin, F.col("slot_length"), start, end) if reaching_in else in_window(begin, start, end)
    candidates = slots.filter(taken & open_slot())
    return (candidates.join(roster.select("prov_id"), "prov_id", "left_semi")
            .select("prov_id",
                    F.to_date(begin).alias("template_date"),
                    F.hour(begin).alias("template_hour"),
                    week_key(F.to_date(begin)).alias("template_week"),
                    "slot_begin_time", "slot_length",
                    slot_containment(begin, F.col("slot_length")).alias("slot_contained_in_hour"),
                    *extra_columns))


def split_total(begin: Column, length: Column) -> Column:
    """A slot's minutes summed over its clock-hour split (see :func:`hour_split`):
    0 without an hour range, the length within one clock hour, otherwise the
    rest of the first hour, whole hours between and minutes into the last."""
    end = slot_end(begin, length)
    h0, h1 = F.hour(begin), F.hour(end)
    return (F.when(length.isNull() | (h1 < h0), F.lit(0))
            .when(h1 == h0, length)
            .otherwise((60 - F.minute(begin)) + 60 * (h1 - h0 - 1) + F.minute(end)))


def hour_split(bookable: DataFrame) -> DataFrame:
    """One row per slot and clock hour of its start date, with minutes.

    For each hour ``h`` of ``hour(begin)..hour(end)`` the first rule holds:
    start and end hour → the slot length; start hour → rest of the hour; end
    hour → minutes into it; hours between → 60. With no hour range (the slot
    reaches midnight, or has no length) the slot gives 0 at its start hour.
    The range has at most 24 elements, so this is a narrow per-row explode.
    """
    begin, length = F.col("slot_begin_time"), F.col("slot_length")
    end = slot_end(begin, length)
    h0, h1 = F.hour(begin), F.hour(end)
    no_range = length.isNull() | (h1 < h0)
    hours = F.when(no_range, F.array(h0)).otherwise(F.sequence(h0, h1))
    split = bookable.select("prov_id", "template_date", begin.alias("b"), length.alias("n"),
                            end.alias("e"), no_range.alias("no_range"),
                            F.explode(hours).alias("h"))
    b0, b1, h = F.hour("b"), F.hour("e"), F.col("h")
    minutes = (F.when(F.col("no_range"), F.lit(0))
               .when((h == b0) & (h == b1), F.col("n"))
               .when(h == b0, 60 - F.minute("b"))
               .when(h == b1, F.minute("e"))
               .otherwise(F.lit(60)))
    return split.select("prov_id", "template_date", "h", minutes.cast("bigint").alias("minutes"))


def hour_sums(split: DataFrame, parts: int | None = None) -> DataFrame:
    """Minutes summed per provider, date and hour; with ``parts`` the rows are first dealt into that many by hour."""
    if parts:
        split = split.repartition(parts, *SCHEDULED_HOUR)
    return split.groupBy(*SCHEDULED_HOUR).agg(
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("scheduled_minutes"))


def scheduled_minutes(bookable: DataFrame, parts: int | None = None) -> DataFrame:
    """Scheduled minutes per provider, start date and clock hour.

    Repeated and overlapping slots add up (an hour may exceed 60), and
    zero-minute hours are kept. For ``parts`` see :func:`hour_sums`.
    """
    keys_present = (F.col("prov_id").isNotNull() & F.col("template_date").isNotNull()
                    & F.col("h").isNotNull())
    return hour_sums(hour_split(bookable).filter(keys_present).select(
        "prov_id", F.col("template_date").alias("scheduled_date"), F.col("h").alias("scheduled_hour"), "minutes"), parts)


def scheduled_minutes_split_midnight(bookable: DataFrame, parts: int | None = None) -> DataFrame:
    """Scheduled minutes following each slot's real interval across midnight.

    Slot ``[b, b + n)`` is cut at every clock-hour boundary; bucket ``k``
    (``k = 0..ceil((minute(b) + n) / 60) - 1``) starts ``k`` hours after the
    start hour of ``b``. Only slots of positive length take part, and every
    bucket gets a positive overlap, so minutes per provider are conserved.
    For ``parts`` see :func:`hour_sums`.
    """
    offset = F.minute("slot_begin_time")
    length = F.col("slot_length")
    buckets = F.sequence(F.lit(0), F.floor((offset + length - 1) / 60).cast("int"))
    exploded = (bookable.filter(length > 0)
                .select("prov_id", "template_date", F.hour("slot_begin_time").alias("h0"),
                        offset.alias("m0"), length.alias("n"), F.explode(buckets).alias("k")))
    k = F.col("k")
    overlap = (F.least(F.col("m0") + F.col("n"), (k + 1) * 60)
               - F.greatest(F.col("m0"), k * 60))
    absolute_hour = F.col("h0") + k
    return hour_sums(exploded.select(
        "prov_id", F.date_add("template_date", F.floor(absolute_hour / 24).cast("int")).alias("scheduled_date"),
        (absolute_hour % 24).cast("int").alias("scheduled_hour"), overlap.alias("minutes")), parts)


def clinic_day_flags(scheduled: DataFrame) -> DataFrame:
    """'Y' for provider-days with any hour of scheduled minutes > 0."""
    return (scheduled.groupBy("prov_id", "scheduled_date")
            .agg(F.max("scheduled_minutes").alias("_most"))
            .select("prov_id", "scheduled_date",
                    F.when(F.col("_most") > 0, "Y").otherwise("N").alias("clinic_day")))


def daily_calendar(roster: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every roster provider × date of the window, with week key, week start
    and month start. Built by exploding a generated date sequence on each
    roster row: it grows linearly with the roster, with no Cartesian join."""
    day = F.col("base_date")
    return (roster.select(F.col("prov_id").alias("base_prov_id"),
                          F.explode(F.sequence(F.lit(start), F.lit(end))).alias("base_date"))
            .select("base_prov_id", "base_date",
                    week_key(day).alias("base_week"),
                    week_start_sunday(day).alias("week_start"),
                    month_start(day).alias("month_start")))


def clock_hours() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(23))).alias("base_hour")


def hourly_calendar(roster: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every roster provider × date of the window × hour 0-23."""
    return daily_calendar(roster, start, end).select(
        "base_prov_id", "base_date", clock_hours(), "base_week", "week_start", "month_start")


def roster_weeks(roster: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct (provider, week key) pairs of the window's calendar.

    The week keys of a window are a handful of literals, so each roster row
    is expanded by them directly instead of deduplicating the hourly grid.
    """
    keys = sorted({python_week_key(d) for d in dates_between(start, end)})
    return roster.select(F.col("prov_id").alias("base_prov_id"),
                         F.explode(F.array(*[F.lit(k) for k in keys])).alias("base_week"))


def unscheduled_weeks(roster: DataFrame, bookable: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Roster provider-weeks of the window where no slot of known length starts.

    Every bookable slot starts on a window date and hour of a roster
    provider, so it matches exactly one calendar hour; a week is scheduled
    exactly when one of its slots has a length.
    """
    scheduled = (bookable.filter(F.col("slot_length").isNotNull())
                 .select(F.col("prov_id").alias("base_prov_id"), F.col("template_week").alias("base_week"))
                 .distinct())
    return (roster_weeks(roster, start, end)
            .join(scheduled, ["base_prov_id", "base_week"], "left_anti")
            .select("base_prov_id", F.col("base_week").alias("week_excluded")))


def low_volume_months(bookable: DataFrame, min_hours: float = MIN_MONTHLY_HOURS) -> DataFrame:
    """Provider-months whose slot minutes total under ``min_hours`` hours.

    Months without a slot of known length have no total and are not listed.
    """
    totals = (bookable.groupBy(F.col("prov_id").alias("base_prov_id"),
                               month_start(F.col("template_date")).alias("month_excluded"))
              .agg(F.sum("slot_length").alias("_minutes")))
    hours = hours_from_minutes(F.col("_minutes"))
    return (totals.filter(F.col("_minutes").isNotNull() & (hours < F.lit(min_hours)))
            .select("base_prov_id", "month_excluded", hours.alias("monthly_hours")))


def yes_no(condition: Column) -> Column:
    return F.when(condition, F.lit("Y")).otherwise(F.lit("N"))


def clinic_flags(roster: DataFrame, start: dt.date, end: dt.date, scheduled: DataFrame,
                 weeks: DataFrame, months: DataFrame) -> DataFrame:
    """Month, week, day and hour clinic flags for every calendar hour.

    All lookups join at day grain (provider × date): a day's scheduled
    minutes travel as one small map of at most 24 hours. The 24 hourly rows
    of each day are generated after the joins, so the dense grid is never
    shuffled.
    """
    per_day = (scheduled.groupBy(F.col("prov_id").alias("base_prov_id"),
                                 F.col("scheduled_date").alias("base_date"))
               .agg(F.max("scheduled_minutes").alias("_most"),
                    F.map_from_entries(F.collect_list(F.struct("scheduled_hour", "scheduled_minutes")))
                    .alias("_hours")))
    days = (daily_calendar(roster, start, end)
            .join(months.select("base_prov_id", F.col("month_excluded").alias("month_start"),
                                F.lit(True).alias("_low_month")),
                  ["base_prov_id", "month_start"], "left")
            .join(weeks.select("base_prov_id", F.col("week_excluded").alias("base_week"),
                               F.lit(True).alias("_no_week")),
                  ["base_prov_id", "base_week"], "left")
            .join(per_day, ["base_prov_id", "base_date"], "left"))
    minutes = F.try_element_at(F.col("_hours"), F.col("base_hour"))
    return days.select("*", clock_hours()).select(
        "base_prov_id", "month_start",
        yes_no(F.col("_low_month").isNull()).alias("clinic_month"),
        "base_week", "week_start",
        yes_no(F.col("_no_week").isNull()).alias("clinic_week"),
        "base_date",
        F.when(F.col("_most").isNull(), F.lit("N")).otherwise(yes_no(F.col("_most") > 0)).alias("clinic_day"),
        "base_hour",
        yes_no(F.coalesce(minutes > 0, F.lit(False))).alias("clinic_hour"),
    )
