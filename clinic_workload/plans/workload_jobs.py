"""Workload summaries built on the hourly report and its building blocks.

Totals are exact decimals summed from the report's 6-decimal minutes. The
summary measures overlap (-997 is part of -998), so every job picks one
measure per column and never adds measures together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from clinic_workload.functions.dates import dates_between, month_start, week_key, week_start_sunday
from clinic_workload.functions.numeric import ratio
from clinic_workload.operators import activity, schedule
from clinic_workload.operators.roster import ACTIVE_ID, AFTER_HOURS_ID, SCHEDULED_ID
from clinic_workload.plans.hourly import measure_rows, summary_report
from clinic_workload.plans.workload import REPORT_AS_OF, REPORT_YEAR, Workload
from clinic_workload.sources.tables import InputTables

TOTAL = DecimalType(27, 6)
GRAND_TOTAL = DecimalType(37, 6)
PROVIDER = "activity_prov_id"


def month(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> Workload:
    return Workload.for_month(InputTables(spark, source_dir), as_of)


def measured(report: DataFrame) -> DataFrame:
    """Report rows other than zero padding."""
    return report.filter(F.col("activity_type") != "PAD")


def measure_sum(measure_id: int, extra: Column | None = None, zero: bool = True) -> Column:
    """Exact sum of one summary measure's minutes (0 when absent if ``zero``)."""
    test = F.col("activity_id") == measure_id
    if extra is not None:
        test = test & extra
    total = F.sum(F.when(test, F.col("activity_minutes"))).cast(TOTAL)
    return F.coalesce(total, F.lit(0).cast(TOTAL)) if zero else total


def provider_month_workload(report: DataFrame) -> DataFrame:
    """Month totals per provider; pad rows make every roster provider appear."""
    real = F.col("activity_type") != "PAD"
    return report.groupBy(PROVIDER).agg(
        measure_sum(SCHEDULED_ID, real).alias("scheduled_minutes"),
        measure_sum(ACTIVE_ID, real).alias("active_minutes"),
        measure_sum(AFTER_HOURS_ID, real).alias("after_hours_minutes"),
        measure_sum(ACTIVE_ID, F.col("activity_type") == "AMB").alias("amb_active_minutes"))


def run_provider_month_workload(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Month totals of scheduled, active, after-hours and ambulatory active minutes per roster provider."""
    return provider_month_workload(summary_report(month(spark, source_dir, as_of)))


def run_provider_day_workload(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Scheduled, active and after-hours minutes and the clinic-day flag per provider-day of the month."""
    work = month(spark, source_dir, as_of)
    days = schedule.clinic_day_flags(work.scheduled).select(
        F.col("prov_id").alias(PROVIDER), F.col("scheduled_date").alias("activity_date"), "clinic_day")
    totals = measured(summary_report(work)).groupBy(PROVIDER, "activity_date").agg(
        measure_sum(SCHEDULED_ID).alias("scheduled_minutes"),
        measure_sum(ACTIVE_ID).alias("active_minutes"),
        measure_sum(AFTER_HOURS_ID).alias("after_hours_minutes"))
    return (totals.join(days, [PROVIDER, "activity_date"], "left")
            .withColumn("clinic_day", F.coalesce(F.col("clinic_day"), F.lit("N"))))


def weekly(report: DataFrame) -> DataFrame:
    return measured(report).withColumn("week_start", week_start_sunday(F.col("activity_date")))


def run_ehr_minutes_per_scheduled_hour(spark: SparkSession, source_dir: str,
                                       as_of=REPORT_AS_OF) -> DataFrame:
    """Ambulatory EHR minutes per scheduled patient hour, per provider and Sunday week of the month."""
    sums = weekly(summary_report(month(spark, source_dir, as_of))).groupBy(PROVIDER, "week_start").agg(
        (measure_sum(SCHEDULED_ID).cast("double") / 60).alias("scheduled_hours"),
        measure_sum(ACTIVE_ID, F.col("activity_type") == "AMB").cast("double").alias("amb_active_minutes"))
    return sums.withColumn("minutes_per_hour", ratio(F.col("amb_active_minutes"), F.col("scheduled_hours")))


def run_after_hours_share_weekly(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Share of active EHR minutes outside scheduled hours, per provider and Sunday week of the month."""
    sums = (weekly(summary_report(month(spark, source_dir, as_of)))
            .groupBy(PROVIDER, "week_start")
            .agg(F.max((F.col("activity_id") == ACTIVE_ID).cast("int")).alias("_has_active"),
                 measure_sum(ACTIVE_ID).cast("double").alias("active_minutes"),
                 measure_sum(AFTER_HOURS_ID).cast("double").alias("after_hours_minutes")))
    return (sums.filter(F.col("_has_active") == 1)
            .select(PROVIDER, "week_start", "active_minutes", "after_hours_minutes",
                    ratio(F.col("after_hours_minutes"), F.col("active_minutes")).alias("share")))


def run_top_activities_per_provider(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                                    top: int = 5) -> DataFrame:
    """The ``top`` activities by minutes per provider (ties: smaller id first).

    A provider has at most a few dozen activity ids, so each window
    partition is small whatever the log volume.
    """
    per_activity = (month(spark, source_dir, as_of).detail.filter(F.col("activity_id").isNotNull())
                    .groupBy(PROVIDER, "activity_id")
                    .agg(F.sum("active_minutes").cast(TOTAL).alias("minutes")))
    order = Window.partitionBy(PROVIDER).orderBy(F.col("minutes").desc(), F.col("activity_id"))
    return (per_activity.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top)
            .select(PROVIDER, "rank", "activity_id", "minutes"))


def run_clinic_period_activity(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Active minutes split by clinic week/month and clinic hour.

    Every active row is a roster provider-hour of the window, so its calendar
    flags are looked up from the sparse exclusion lists and scheduled hours
    directly; the dense hourly grid is never built.
    """
    work = month(spark, source_dir, as_of)
    weeks = work.unscheduled_weeks.select(F.col("base_prov_id").alias(PROVIDER),
                                          F.col("week_excluded").alias("_week"),
                                          F.lit(True).alias("_no_week"))
    months = work.low_volume_months.select(F.col("base_prov_id").alias(PROVIDER),
                                           F.col("month_excluded").alias("_month"),
                                           F.lit(True).alias("_low_month"))
    hours = (work.scheduled.filter(F.col("scheduled_minutes") > 0)
             .select(F.col("prov_id").alias(PROVIDER), F.col("scheduled_date").alias("activity_date"),
                     F.col("scheduled_hour").alias("activity_hour"), F.lit(True).alias("_clinic_hour")))
    flagged = (work.active
               .withColumn("_week", week_key(F.col("activity_date")))
               .withColumn("_month", F.trunc(F.col("activity_date"), "month"))
               .join(weeks, [PROVIDER, "_week"], "left")
               .join(months, [PROVIDER, "_month"], "left")
               .join(hours, [PROVIDER, "activity_date", "activity_hour"], "left"))
    minutes = F.col("active_minutes")
    in_period = F.col("_no_week").isNull() & F.col("_low_month").isNull()
    sums = flagged.groupBy(PROVIDER).agg(
        F.sum(minutes).cast(TOTAL).alias("total_minutes"),
        F.sum(F.when(in_period, minutes)).cast(TOTAL).alias("clinic_period_minutes"),
        F.sum(F.when(F.col("_clinic_hour"), minutes)).cast(TOTAL).alias("clinic_hour_minutes"))
    zero = F.lit(0).cast(TOTAL)
    return (work.roster.select(F.col("prov_id")).join(sums, F.col("prov_id") == F.col(PROVIDER), "left")
            .select("prov_id", *[F.coalesce(F.col(c), zero).alias(c)
                                 for c in ("total_minutes", "clinic_period_minutes", "clinic_hour_minutes")]))


def workload_with_roster(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    work = month(spark, source_dir, as_of)
    totals = provider_month_workload(summary_report(work))
    return totals.join(work.roster.select(F.col("prov_id").alias(PROVIDER), "specialty", "prov_type"),
                       PROVIDER, "inner")


def group_totals(frame: DataFrame, key: str) -> DataFrame:
    return frame.groupBy(key).agg(
        F.count(F.lit(1)).alias("providers"),
        *[F.sum(c).cast(GRAND_TOTAL).alias(c)
          for c in ("scheduled_minutes", "active_minutes", "after_hours_minutes")])


def run_specialty_month_workload(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Provider count and month totals per roster specialty."""
    return group_totals(workload_with_roster(spark, source_dir, as_of), "specialty")


def run_provider_type_month_workload(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Provider count and month totals per grouped provider type."""
    return group_totals(workload_with_roster(spark, source_dir, as_of), "prov_type")


def run_workload_rollup(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Specialty × type totals with specialty subtotals and a grand total.

    ``grouping_id`` tells a subtotal's NULL apart from a real NULL group.
    """
    rolled = (workload_with_roster(spark, source_dir, as_of)
              .rollup("specialty", "prov_type")
              .agg(F.grouping_id().alias("_gid"),
                   F.count(F.lit(1)).alias("providers"),
                   F.sum("active_minutes").cast(GRAND_TOTAL).alias("active_minutes"),
                   F.sum("after_hours_minutes").cast(GRAND_TOTAL).alias("after_hours_minutes")))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "specialty", "prov_type", "providers",
                         "active_minutes", "after_hours_minutes")


def run_hourly_activity_wide(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The three summary measures of the hourly report side by side per provider-hour and class."""
    report = measured(summary_report(month(spark, source_dir, as_of)))
    summary = report.filter(F.col("activity_id").isin(SCHEDULED_ID, ACTIVE_ID, AFTER_HOURS_ID))

    def pick(measure_id: int) -> Column:
        return F.max(F.when(F.col("activity_id") == measure_id, F.col("activity_minutes")))
    return summary.groupBy(PROVIDER, "activity_date", "activity_hour", "activity_type").agg(
        pick(SCHEDULED_ID).alias("scheduled_minutes"),
        pick(ACTIVE_ID).alias("active_minutes"),
        pick(AFTER_HOURS_ID).alias("after_hours_minutes"))


def run_provider_peer_rank(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Rank of after-hours minutes among providers of the same specialty.

    The window holds one row per provider of a specialty (dimension-sized,
    not event-sized).
    """
    peers = Window.partitionBy("specialty")
    ordered = peers.orderBy(F.col("after_hours_minutes").desc())
    ranked = (workload_with_roster(spark, source_dir, as_of)
              .withColumn("peers", F.count(F.lit(1)).over(peers))
              .withColumn("rank", F.rank().over(ordered).cast("int")))
    pct = F.when(F.col("peers") == 1, F.lit(0.0)).otherwise(
        (F.col("rank") - 1).cast("double") / (F.col("peers") - 1))
    return ranked.select(F.col(PROVIDER).alias("prov_id"), "specialty", "after_hours_minutes",
                         "peers", "rank", pct.alias("percent_rank"))


def run_workday_span(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """First and last active hour, active hours and minutes per provider-day of the month."""
    active = month(spark, source_dir, as_of).active
    return (active.groupBy(PROVIDER, "activity_date")
            .agg(F.min("activity_hour").alias("first_hour"),
                 F.max("activity_hour").alias("last_hour"),
                 F.countDistinct("activity_hour").cast("int").alias("active_hours"),
                 F.sum("active_minutes").cast(TOTAL).alias("minutes"))
            .select(PROVIDER, "activity_date", "first_hour", "last_hour", "active_hours",
                    (F.col("last_hour") - F.col("first_hour") + 1).cast("int").alias("span_hours"),
                    "minutes"))


def run_after_hours_blocks(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Runs of consecutive after-hours clock hours within one date.

    Hour minus its position within the provider-day is constant along a run
    (gaps and islands); each window partition is one provider-day of at
    most 24 rows.
    """
    hours = (month(spark, source_dir, as_of).after_hours
             .groupBy(PROVIDER, "activity_date", "activity_hour")
             .agg(F.sum("active_minutes").alias("minutes")))
    position = F.row_number().over(Window.partitionBy(PROVIDER, "activity_date").orderBy("activity_hour"))
    return (hours.withColumn("_run", F.col("activity_hour") - position)
            .groupBy(PROVIDER, "activity_date", "_run")
            .agg(F.min("activity_hour").alias("start_hour"), F.max("activity_hour").alias("end_hour"),
                 F.sum("minutes").cast(TOTAL).alias("minutes"))
            .select(PROVIDER, "activity_date", "start_hour", "end_hour",
                    (F.col("end_hour") - F.col("start_hour") + 1).cast("int").alias("hours"), "minutes"))


def run_week_over_week_ehr_change(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Weekly active minutes per provider and the change from the week before."""
    weekly_minutes = (Workload.for_year(InputTables(spark, source_dir), year).active
                      .groupBy(PROVIDER, week_start_sunday(F.col("activity_date")).alias("week_start"))
                      .agg(F.sum("active_minutes").cast(TOTAL).alias("minutes")))
    before = Window.partitionBy(PROVIDER).orderBy("week_start")
    prev_week = F.lag("week_start").over(before)
    prev_minutes = F.lag("minutes").over(before)
    prev = F.when(F.datediff(F.col("week_start"), prev_week) == 7, prev_minutes).otherwise(
        F.lit(0).cast(TOTAL)).cast(TOTAL)
    return (weekly_minutes.withColumn("prev_minutes", prev)
            .withColumn("change", (F.col("minutes") - F.col("prev_minutes")).cast(DecimalType(28, 6))))


def run_weekday_hour_profile(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Mean active minutes per roster provider-day for each weekday × hour."""
    work = month(spark, source_dir, as_of)
    providers = work.roster.count()
    weekday_days = {}
    for day in dates_between(work.start, work.end):
        weekday = day.isoweekday() % 7 + 1
        weekday_days[weekday] = weekday_days.get(weekday, 0) + 1
    sums = (work.active.groupBy(F.dayofweek("activity_date").alias("weekday"),
                                F.col("activity_hour").alias("hour"))
            .agg(F.sum("active_minutes").cast("double").alias("minutes")))
    grid = spark.createDataFrame(
        [(w, h, weekday_days.get(w, 0)) for w in range(1, 8) for h in range(24)],
        "weekday int, hour int, days int")
    minutes = F.coalesce(F.col("minutes"), F.lit(0.0))
    return (grid.join(sums, ["weekday", "hour"], "left")
            .select("weekday", "hour", minutes.alias("minutes"),
                    ratio(minutes, F.col("days") * F.lit(providers)).alias("mean_minutes")))


def run_approx_daily_ehr_quantiles(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily active minutes per roster specialty."""
    work = month(spark, source_dir, as_of)
    daily = (work.active.groupBy(PROVIDER, "activity_date")
             .agg(F.sum("active_minutes").cast("double").alias("minutes"))
             .join(work.roster.select(F.col("prov_id").alias(PROVIDER), "specialty"), PROVIDER, "inner"))
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (daily.groupBy("specialty").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("specialty", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def run_approx_distinct_active_users(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users with EHR activity per day (HyperLogLog++)."""
    log = InputTables(spark, source_dir).activity_log
    return (log.groupBy(F.to_date("activity_hour_dttm").alias("activity_date"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def run_after_hours_by_activity(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Which EHR activities fill the hours without scheduled patient time.

    Per roster provider and activity id of the reporting month: all active
    minutes of the activity, the part in hours without scheduled minutes,
    and that part's share. Sums of the report's per-hour minutes.
    """
    work = month(spark, source_dir, as_of)
    hours = activity.scheduled_hours(work.scheduled).withColumn("_scheduled", F.lit(True))
    detail = (work.detail.filter(F.col("activity_id").isNotNull())
              .join(hours, [PROVIDER, "activity_date", "activity_hour"], "left"))
    minutes = F.col("active_minutes")
    sums = detail.groupBy(PROVIDER, "activity_id").agg(
        F.sum(minutes).cast(TOTAL).alias("minutes"),
        F.coalesce(F.sum(F.when(F.col("_scheduled").isNull(), minutes)), F.lit(0)).cast(TOTAL)
        .alias("after_hours_minutes"))
    return sums.withColumn("after_hours_share", ratio(F.col("after_hours_minutes"), F.col("minutes")))


def ordinary_dates(spark: SparkSession, year: int = REPORT_YEAR) -> DataFrame:
    """A date table of one year with Sunday weeks and calendar months."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
                                 .alias("date"))
    return days.select("date", week_start_sunday(F.col("date")).alias("week_start"),
                       month_start(F.col("date")).alias("month_start"))


def run_site_calendar_workload(spark: SparkSession, source_dir: str, dates: DataFrame | None = None) -> DataFrame:
    """Workload of each roster provider by the weeks and months of a site's own date table.

    ``dates`` has one row per ``date`` with its ``week_start`` and ``month_start``; dates it
    lacks count nowhere. Without it, weeks start on Sunday and months are those of the
    calendar. A week belongs to the month of its first date. ``clinic_month`` is 'N' where
    the slots of the month total fewer than 16 hours.
    """
    dates = ordinary_dates(spark) if dates is None else dates.select("date", "week_start", "month_start")
    tables = InputTables(spark, source_dir)
    first, last = dates.agg(F.min("date"), F.max("date")).first()
    roster = Workload.for_month(tables).roster.select("prov_id")
    weeks = dates.groupBy("week_start").agg(F.min_by("month_start", "date").alias("month_start"))
    work = Workload(tables, first or REPORT_AS_OF, last or REPORT_AS_OF)
    months = (work.bookable.groupBy("prov_id", F.col("template_date").alias("date"))
              .agg(F.sum("slot_length").alias("_minutes")).join(dates, "date").groupBy("prov_id", "month_start")
              .agg((F.sum("_minutes") < schedule.MIN_MONTHLY_HOURS * 60).alias("_low")))
    ids = {"scheduled_minutes": SCHEDULED_ID, "active_minutes": ACTIVE_ID, "after_hours_minutes": AFTER_HOURS_ID}
    daily = (measure_rows(work, activities=False)
             .groupBy(F.col(PROVIDER).alias("prov_id"), F.col("activity_date").alias("date"))
             .agg(*[measure_sum(i).alias(c) for c, i in ids.items()]))
    weekly = (daily.join(dates, "date").groupBy("prov_id", "week_start")
              .agg(*[F.sum(c).cast(TOTAL).alias(c) for c in ids]))
    listed = F.array(*[F.struct(F.lit(w.week_start).alias("week_start"), F.lit(w.month_start).alias("month_start"))
                       for w in weeks.collect()]).cast("array<struct<week_start:date,month_start:date>>")
    grid = roster.select("prov_id", F.explode(listed).alias("_w"))
    return (grid.select("prov_id", "_w.*").join(months, ["prov_id", "month_start"], "left")
            .join(weekly, ["prov_id", "week_start"], "left")
            .select("prov_id", "week_start", "month_start",
                    schedule.yes_no(~F.coalesce("_low", F.lit(False))).alias("clinic_month"),
                    *[F.coalesce(F.col(c), F.lit(0).cast(TOTAL)).alias(c) for c in ids]))
