"""Runnable jobs of the hourly workload family.

Each job takes a Spark session and the folder holding the input extracts,
reads the inputs with their declared schemas and returns a DataFrame. Jobs
that keep a table write it under ``output_dir`` (default: a folder named for
the job inside the session's shared ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_workload.functions.dates import in_window, reporting_window, week_start_sunday
from clinic_workload.functions.numeric import ratio
from clinic_workload.operators import activity, intervals, schedule
from clinic_workload.plans.hourly import REPORT_COLUMNS, hourly_activity_by_month, hourly_activity_report
from clinic_workload.plans.workload import REPORT_AS_OF, REPORT_YEAR, Workload
from clinic_workload.sources.sinks import kept_folder, read_kept, replace_partition, replace_table
from clinic_workload.sources.tables import InputTables


def month(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> Workload:
    return Workload.for_month(InputTables(spark, source_dir), as_of)


def kept_path(spark: SparkSession, name: str, source_dir: str, output_dir: str | None = None) -> str:
    return output_dir or kept_folder(spark, name, source_dir)


def run_specialty_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Specialty names of lines 1 and 2 per provider."""
    return month(spark, source_dir).pivot


def run_provider_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active internal providers with a first or second specialty line."""
    return month(spark, source_dir).roster


def run_zero_padding(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The six zero-pad keys per roster provider for ``as_of``'s window."""
    return month(spark, source_dir, as_of).padding


def run_hourly_calendar(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Every roster provider × window date × clock hour, with week and month keys."""
    return month(spark, source_dir, as_of).calendar


def run_bookable_slots(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Open availability slots of roster providers starting in the reporting window."""
    return month(spark, source_dir, as_of).bookable


def run_slot_containment(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Whether each bookable slot stays within its starting clock hour."""
    return month(spark, source_dir, as_of).bookable.select(
        "prov_id", "slot_begin_time", "slot_length", "slot_contained_in_hour")


def run_unscheduled_weeks(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Roster provider-weeks of the window in which no slot of known length starts."""
    return month(spark, source_dir, as_of).unscheduled_weeks


def run_low_volume_months(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Roster provider-months with fewer than 16 hours of bookable slots."""
    return month(spark, source_dir, as_of).low_volume_months


def run_scheduled_minutes(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Scheduled minutes per provider, date and clock hour (hours compared without dates)."""
    return month(spark, source_dir, as_of).scheduled


def run_scheduled_minutes_split_midnight(spark: SparkSession, source_dir: str,
                                         as_of=REPORT_AS_OF) -> DataFrame:
    """Scheduled minutes following each slot's real interval across midnight."""
    return schedule.scheduled_minutes_split_midnight(month(spark, source_dir, as_of).bookable)


def run_merged_scheduled_minutes(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Real clinic time per provider and clock hour: minutes covered by at least one slot, and the slots' own."""
    return intervals.merged_minutes(month(spark, source_dir, as_of).bookable)


def run_clinic_day_flags(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per provider-day with scheduled-minute rows, whether any hour has minutes."""
    return schedule.clinic_day_flags(month(spark, source_dir, as_of).scheduled)


def run_clinic_flags(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Month, week, day and hour clinic flags for every calendar hour of the roster."""
    return month(spark, source_dir, as_of).clinic_flags


def run_workspace_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each workspace subkind of the activity log with its class and row count."""
    return activity.workspace_classes(InputTables(spark, source_dir).activity_log)


def run_active_minutes(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Active EHR minutes per roster provider, date, hour and workspace class."""
    return month(spark, source_dir, as_of).active


def run_activity_minutes(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Active EHR minutes per roster provider, date, hour, activity and workspace class."""
    return month(spark, source_dir, as_of).detail


def run_after_hours_minutes(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Active EHR minutes in hours without scheduled patient minutes."""
    return month(spark, source_dir, as_of).after_hours


def run_hourly_activity_report(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                               output_dir: str | None = None) -> DataFrame:
    """Compute the month's hourly report, replace the kept table, read it back."""
    path = kept_path(spark, "hourly_activity", source_dir, output_dir)
    replace_table(hourly_activity_report(month(spark, source_dir, as_of)), path)
    return read_kept(spark, path)


def run_hourly_activity_report_corrected(spark: SparkSession, source_dir: str,
                                         as_of=REPORT_AS_OF) -> DataFrame:
    """The hourly report on the midnight-corrected split of scheduled minutes.

    Slots that reach or cross midnight count their real minutes, on the
    dates and hours they cover, also when they begin before the window; only
    hours with positive scheduled minutes get a -999 row, and after-hours
    time is measured against those hours. Compare with the standard report
    to see what the clock-hour split loses.
    """
    work = Workload.for_month(InputTables(spark, source_dir), as_of, split_midnight=True)
    return hourly_activity_report(work)


def run_hourly_activity_month_replace(spark: SparkSession, source_dir: str,
                                      runs=(REPORT_AS_OF, dt.date(2024, 12, 15), REPORT_AS_OF),
                                      output_dir: str | None = None) -> DataFrame:
    """Keep the hourly table by month: each run replaces only its own month.

    The kept table is partitioned by ``window_start``, the first day of the
    run's window; a run's pad rows live in that partition too, so replacing
    the partition removes exactly the rows of earlier runs for the same
    ``as_of``. A run stopped midway is repaired by running it again.
    """
    path = kept_path(spark, "hourly_activity_by_month", source_dir, output_dir)
    tables = InputTables(spark, source_dir)
    for as_of in runs:
        report = hourly_activity_report(Workload.for_month(tables, as_of))
        replace_partition(report, path, window_start=reporting_window(as_of)[0])
    return read_kept(spark, path).select(*REPORT_COLUMNS)


def run_hourly_activity_year_backfill(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                                      output_dir: str | None = None) -> DataFrame:
    """Hourly reports of every month of ``year``, one partition per month."""
    path = f"{kept_path(spark, 'hourly_activity_year', source_dir, output_dir)}/year={int(year)}"
    report = hourly_activity_by_month(Workload.for_year(InputTables(spark, source_dir), year))
    replace_table(report, path, ["window_start"])
    return spark.read.schema(report.schema).parquet(path).select("window_start", *REPORT_COLUMNS)


def run_scheduled_minutes_by_department(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Scheduled patient minutes per slot department and Sunday week of the month.

    Bookable slots of roster providers, split over clock hours as in the
    hourly report, summed per department of the slot (NULL is one group)
    with the number of slots and of providers: clinic capacity by location.
    """
    work = month(spark, source_dir, as_of)
    slots = schedule.bookable_slots(work.tables.slots, work.roster, work.start, work.end,
                                    extra_columns=("department_id",))
    minutes = schedule.split_total(F.col("slot_begin_time"), F.col("slot_length"))
    return (slots.groupBy("department_id", week_start_sunday(F.col("template_date")).alias("week_start"))
            .agg(F.sum(minutes).cast("bigint").alias("scheduled_minutes"),
                 F.count(F.lit(1)).alias("slots"),
                 F.countDistinct("prov_id").alias("providers")))


def run_after_hours_by_department(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """After-hours EHR minutes of the month by the department where the provider was scheduled that day.

    A provider-day belongs to the department with most slot minutes (ties to the
    smallest id); days without a slot in a department form the NULL group.
    """
    work = month(spark, source_dir, as_of)
    day = ["prov_id", "date"]
    slots = (schedule.bookable_slots(work.tables.slots, work.roster, work.start, work.end, ("department_id",))
             .groupBy("prov_id", F.col("template_date").alias("date"), "department_id")
             .agg(F.coalesce(F.sum("slot_length"), F.lit(0)).alias("_length")))
    most = F.when(F.col("department_id").isNotNull(), F.struct("_length", (-F.col("department_id")).alias("_order")))
    days = slots.groupBy(*day).agg((-F.max(most)["_order"]).alias("department_id"))
    evenings = work.after_hours.groupBy(F.col("activity_prov_id").alias("prov_id"),
                                        F.col("activity_date").alias("date")).agg(F.sum("active_minutes").alias("_minutes"))
    minutes = F.coalesce(F.sum("_minutes"), F.lit(0)).cast("decimal(27,6)")
    sums = days.join(evenings, day, "full").groupBy("department_id").agg(
        F.countDistinct("prov_id").alias("providers"), F.count(F.lit(1)).alias("provider_days"),
        minutes.alias("after_hours_minutes"))
    return (sums.join(work.tables.departments, "department_id", "left")
            .select("department_id", "department_name", "providers", "provider_days", "after_hours_minutes",
                    ratio(F.col("after_hours_minutes"), F.col("provider_days")).alias("minutes_per_day")))


def run_slot_fill_rate(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per department and Sunday week of the month, how many open slots were booked or double-booked.

    Appointments count for every open slot of the provider that begins at the same
    time, whatever their own department, length and flags.
    """
    work = month(spark, source_dir, as_of)
    slot = ["prov_id", "slot_begin_time"]
    opened = (schedule.bookable_slots(work.tables.slots, work.roster, work.start, work.end, ("department_id",))
              .select(*slot, "department_id").distinct())
    booked = (work.tables.slots.filter((F.col("appt_number") > 0)
                                       & in_window(F.col("slot_begin_time"), work.start, work.end))
              .groupBy(*slot).agg(F.countDistinct("appt_number").alias("_booked")))
    return (opened.join(booked, slot, "left")
            .groupBy("department_id", week_start_sunday(F.to_date("slot_begin_time")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("open_slots"), F.count_if(F.col("_booked") > 0).alias("booked_slots"),
                 F.count_if(F.col("_booked") > 1).alias("double_booked_slots"))
            .withColumn("fill_rate", ratio(F.col("booked_slots"), F.col("open_slots"))))
