"""The hourly activity report: one long table of minutes per provider-hour.

Five kinds of row share one schema; never sum across activity ids, because
the measures overlap:

===========  ==============================================  ===============
activity_id  minutes                                         activity_type
===========  ==============================================  ===============
-999         scheduled patient minutes                       AMB
-998         active EHR minutes                              AMB / OTHER
-997         active minutes in hours without scheduled time  AMB / OTHER
id           active minutes in one activity (breaks -998)    AMB / OTHER
-999..-997   zero padding at hour 12 on two dates            PAD
===========  ==============================================  ===============

Every data row is keyed by its date, and the reporting windows of different
months are disjoint, so the report for a whole year is the union of the
monthly reports: :func:`hourly_activity_by_month` computes a year in one pass
over the inputs and tags rows with their month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType

from clinic_workload.functions.dates import add_months, month_start
from clinic_workload.functions.numeric import MINUTES, cast_varchar, minutes_from_seconds
from clinic_workload.operators import activity
from clinic_workload.operators.roster import ACTIVE_ID, AFTER_HOURS_ID, SCHEDULED_ID, SUMMARY_IDS
from clinic_workload.plans.workload import Workload, month_starts

ACTIVITY_ID = DecimalType(18, 0)
PAD_HOUR = 12
REPORT_COLUMNS = ["activity_prov_id", "activity_date", "activity_hour", "activity_id",
                  "activity_minutes", "activity_type"]


def typed_report_rows(frame: DataFrame) -> DataFrame:
    """Cast one branch to the report's column types."""
    return frame.select(
        cast_varchar(F.col("activity_prov_id"), 18).alias("activity_prov_id"),
        F.col("activity_date").cast(DateType()).alias("activity_date"),
        F.col("activity_hour").cast(IntegerType()).alias("activity_hour"),
        F.col("activity_id").cast(ACTIVITY_ID).alias("activity_id"),
        F.col("activity_minutes").cast(MINUTES).alias("activity_minutes"),
        cast_varchar(F.col("activity_type"), 5).alias("activity_type"),
        *[c for c in frame.columns if c not in REPORT_COLUMNS],
    )


def activity_rows(linked: DataFrame, scheduled: DataFrame, parts: int, activities: bool = True) -> DataFrame:
    """-998, -997 and (with ``activities``) per-activity rows from one pass over
    ``linked``: log rows, or sums of them, keyed by provider-hour, class and activity.

    The rows are dealt into ``parts`` by provider-hour before anything is summed, so
    what a task holds does not grow with the log, and all that follows stays in its
    part. The first activity of an hour and class also carries their total. A left
    join marks hours holding ``scheduled`` minutes, and each sum then expands into the
    report rows it stands for: a total becomes a -998 row, plus a -997 row when its
    hour is unscheduled; a per-activity sum with a known activity id a detail row.
    """
    keys = ["activity_prov_id", "activity_date", "activity_hour", "activity_type"]
    sums = (linked.repartition(parts, *keys[:3]).groupBy(*keys, *["activity_id"] * activities)
            .agg(F.sum("seconds").alias("seconds")))
    if activities:
        hour = Window.partitionBy(*keys).orderBy("activity_id")
        whole = hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        sums = (sums.withColumn("_total", F.sum("seconds").over(whole))
                .withColumn("_first", F.row_number().over(hour) == 1))
    hours = activity.scheduled_hours(scheduled).withColumn("_scheduled", F.lit(True))
    flagged = sums.join(hours, keys[:3], "left")

    def row(condition, measure_id, seconds):
        return F.when(condition, F.struct(measure_id.cast("bigint").alias("activity_id"), minutes_from_seconds(
            F.coalesce(F.col(seconds), F.lit(0))).alias("activity_minutes")))
    total, first = ("_total", F.col("_first")) if activities else ("seconds", F.lit(True))
    kinds = [row(first, F.lit(ACTIVE_ID), total),
             row(first & F.col("_scheduled").isNull(), F.lit(AFTER_HOURS_ID), total)]
    if activities:
        kinds.append(row(F.col("activity_id").isNotNull(), F.col("activity_id"), "seconds"))
    return (flagged.select(*keys, F.explode(F.array(*kinds)).alias("_row"))
            .filter(F.col("_row").isNotNull())
            .select(*keys[:3], "_row.activity_id", "_row.activity_minutes", "activity_type"))


def measure_rows(work: Workload, linked: DataFrame | None = None, activities: bool = True) -> DataFrame:
    """The measured row kinds (everything but padding), from the activity log or from
    ``linked`` sums of it; without ``activities`` only the three summary measures."""
    parts = work.parts(linked)
    scheduled = work.scheduled_in(parts)
    patient_time = scheduled.select(
        F.col("prov_id").alias("activity_prov_id"), F.col("scheduled_date").alias("activity_date"),
        F.col("scheduled_hour").alias("activity_hour"), F.lit(SCHEDULED_ID).alias("activity_id"),
        F.col("scheduled_minutes").alias("activity_minutes"), F.lit("AMB").alias("activity_type"))
    return typed_report_rows(patient_time).unionByName(typed_report_rows(
        activity_rows(work.linked if linked is None else linked, scheduled, parts, activities)))


def pad_rows(roster: DataFrame, window_ends: list[dt.date]) -> DataFrame:
    """Zero rows at hour 12 on each window end and one month before it,
    for the three summary measures, tagged with their window's start."""
    pads = F.array(*[
        F.struct(F.lit(end.replace(day=1)).alias("window_start"), F.lit(day).alias("activity_date"))
        for end in window_ends for day in (end, add_months(end, -1))
    ])
    return typed_report_rows(
        roster.select(F.col("prov_id").alias("activity_prov_id"), F.explode(pads).alias("_pad"))
        .select("activity_prov_id", "_pad.window_start", "_pad.activity_date",
                F.lit(PAD_HOUR).alias("activity_hour"),
                F.explode(F.array(*[F.lit(i) for i in SUMMARY_IDS])).alias("activity_id"),
                F.lit(0).alias("activity_minutes"), F.lit("PAD").alias("activity_type")))


def hourly_activity_report(work: Workload, linked: DataFrame | None = None,
                           activities: bool = True) -> DataFrame:
    """The hourly report of one window (one row per key, in any order); see :func:`measure_rows`."""
    pads = pad_rows(work.roster, [work.end]).drop("window_start")
    return measure_rows(work, linked, activities).unionByName(pads).select(*REPORT_COLUMNS)


def summary_report(work: Workload) -> DataFrame:
    """The hourly report without its per-activity rows, for jobs that use only the summary measures."""
    return hourly_activity_report(work, activities=False)


def hourly_activity_by_month(work: Workload) -> DataFrame:
    """Monthly reports of every month of ``work``'s period, with ``window_start``.

    Equivalent to running :func:`hourly_activity_report` once per month and
    stacking the results, but reads each input once. Pad rows belong to the
    month whose run made them, even when their date lies in another month.
    """
    ends = [add_months(m, 1) - dt.timedelta(days=1) for m in month_starts(work.start, work.end)]
    data = measure_rows(work).withColumn("window_start", month_start(F.col("activity_date")))
    return data.unionByName(pad_rows(work.roster, ends)).select("window_start", *REPORT_COLUMNS)

