"""Provider-week panel of the pilot year, and what is read off it.

The panel puts workload, visits, ambient use and closure time side by side per
roster provider and Sunday week. Event studies and comparisons start from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinic_workload.functions.dates import month_start, week_start_sunday
from clinic_workload.functions.numeric import ratio
from clinic_workload.operators import adoption, closure
from clinic_workload.operators.resamples import DECIMALS, resampled_intervals
from clinic_workload.operators.roster import ACTIVE_ID, AFTER_HOURS_ID, SCHEDULED_ID
from clinic_workload.plans.adoption_jobs import flagged_eligible, run_ambient_first_use
from clinic_workload.plans.closure_jobs import deduplicated_closure_weeks
from clinic_workload.plans.hourly import measure_rows
from clinic_workload.plans.pilot_jobs import PILOT_FIRST_WEEK, PilotYear
from clinic_workload.plans.workload_jobs import GRAND_TOTAL, TOTAL
from clinic_workload.sources.sinks import computed_once, kept_folder, read_kept, replace_table
from clinic_workload.sources.tables import InputTables

WEEK = ["prov_id", "week_start"]
OUTCOMES = ["active_minutes", "after_hours_minutes", "encounters", "mean_close_days"]


def provider_weeks(pilot: PilotYear) -> DataFrame:
    """One row per roster provider and Sunday week of the year; see :func:`run_provider_week_panel`."""
    tables = pilot.tables

    def total(measure_id: int) -> Column:
        return F.sum(F.when(F.col("activity_id") == measure_id, F.col("activity_minutes"))).cast(TOTAL)
    workload = (measure_rows(pilot.work, activities=False)
                .groupBy(F.col("activity_prov_id").alias("prov_id"),
                         week_start_sunday(F.col("activity_date")).alias("week_start"))
                .agg(total(SCHEDULED_ID).alias("scheduled_minutes"), total(ACTIVE_ID).alias("active_minutes"),
                     total(AFTER_HOURS_ID).alias("after_hours_minutes")))
    visits = adoption.eligible_encounters(tables.encounters, since=pilot.weeks[0])
    visits = (adoption.utilization(adoption.flag_ambient_use(visits, tables.ambient_sessions),
                                   ["visit_prov_id", "week_start"])
              .select(F.col("visit_prov_id").alias("prov_id"), "week_start",
                      F.col("total_encounters").alias("encounters"),
                      F.col("total_amb_encounters").alias("amb_encounters")))
    accounts = tables.employees.filter(F.col("prov_id").isNotNull()).select("user_id", "prov_id")
    closing = closure.pooled_closure(
        deduplicated_closure_weeks(tables).join(accounts, "user_id")
        .withColumn("week_start", week_start_sunday(F.col("week_dt"))), WEEK).select(*WEEK, "mean_close_days")
    grid = pilot.roster.select("prov_id", F.explode(F.array(*[F.lit(w) for w in pilot.weeks])).alias("week_start"))
    joined = grid.join(workload, WEEK, "left").join(visits, WEEK, "left").join(closing, WEEK, "left")
    minutes = ("scheduled_minutes", "active_minutes", "after_hours_minutes")
    return joined.select(*WEEK, *[F.coalesce(F.col(c), F.lit(0).cast(TOTAL)).alias(c) for c in minutes],
                         *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                           for c in ("encounters", "amb_encounters")], "mean_close_days")


def run_provider_week_panel(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Workload, visits, ambient use and closure days per roster provider and Sunday week of the year.

    Weeks without activity or visits count 0; closure days are NULL where nothing
    was closed. The table is written and replaces the earlier one.
    """
    path = output_dir or kept_folder(spark, "provider_week_panel", source_dir)
    replace_table(provider_weeks(PilotYear(spark, source_dir)), path)
    return read_kept(spark, path)


def run_ambient_event_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean workload, visits and closure days by week before and after a provider's first ambient use."""
    first = run_ambient_first_use(spark, source_dir).select(F.col("visit_prov_id").alias("prov_id"), "first_week")
    weeks_since = F.floor(F.datediff("week_start", "first_week") / 7).cast("int")
    means = [F.avg(F.col(c).cast("double")).alias(f"mean_{c}")
             for c in ("active_minutes", "after_hours_minutes", "encounters")]
    return (provider_weeks(PilotYear(spark, source_dir)).join(first, "prov_id")
            .groupBy(weeks_since.alias("relative_week"))
            .agg(F.count(F.lit(1)).alias("providers"), *means,
                 ratio(F.sum("amb_encounters"), F.sum("encounters")).alias("amb_share"),
                 F.avg("mean_close_days").alias("mean_close_days")))


def nearest_offers(levels: DataFrame) -> DataFrame:
    """``levels`` with the nearest offer at or below, and at or above, each one's minutes in its group.

    ``levels`` has one row per ``group`` and ``before_minutes``, with or without an
    ``offer``. The rows are dealt into ranges of their order; what a range lacks at its
    ends comes from the ranges beside it, so no task holds a whole group.
    """
    ranged = computed_once(levels.repartitionByRange("group", "before_minutes")
                           .withColumn("range", F.spark_partition_id()))
    offered = F.when(F.col("offer").isNotNull(), F.col("before_minutes"))
    ends = ranged.groupBy("group", "range").agg(F.min_by("offer", offered).alias("lowest"),
                                                F.max_by("offer", offered).alias("highest"))

    def last(column: str, keys: list[str], order: Column, to: int) -> Column:
        return F.last(column, ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, to))
    ends = ends.select("group", "range", last("highest", ["group"], F.asc("range"), -1).alias("_lower"),
                       last("lowest", ["group"], F.desc("range"), -1).alias("_higher"))
    own, minutes = ["group", "range"], "before_minutes"
    return (ranged.withColumn("below", last("offer", own, F.asc(minutes), 0))
            .withColumn("above", last("offer", own, F.desc(minutes), 0)).join(ends, own)
            .select("group", minutes, F.coalesce("below", "_lower").alias("below"),
                    F.coalesce("above", "_higher").alias("above")))


def matched_pairs(panel: DataFrame, users: DataFrame) -> DataFrame:
    """Each pilot user with the non-user nearest in after-hours minutes before the pilot.

    Non-users of the same specialty come first; only a specialty without any falls
    back to all of them. In the order of their minutes the nearest on either side is a
    neighbour, so no pairs are listed. Among equal minutes the smallest id wins.
    """
    before = F.col("week_start") < F.lit(PILOT_FIRST_WEEK)
    minutes = F.col("after_hours_minutes")
    specialty = F.coalesce(F.concat(F.lit("specialty "), "specialty"), F.lit("no specialty"))
    own = computed_once(panel.groupBy("prov_id").agg(
        F.coalesce(F.sum(F.when(before, minutes)), F.lit(0)).cast(GRAND_TOTAL).alias("before_minutes"),
        (F.avg(F.when(~before, minutes.cast("double"))) - F.avg(F.when(before, minutes.cast("double"))))
        .alias("change")).join(users.select("prov_id", "specialty", "pilot_user"), "prov_id")
        .withColumn("_specialty", specialty))
    same = own.groupBy("_specialty").agg(F.max(~F.col("pilot_user")).alias("_same"))
    everyone = F.lit("all")
    pilot_users = own.filter("pilot_user").join(same, "_specialty").withColumn(
        "group", F.when(F.col("_same"), F.col("_specialty")).otherwise(everyone))
    offers = own.filter(~F.col("pilot_user")).select(
        F.explode(F.array("_specialty", everyone)).alias("group"), "before_minutes",
        F.struct("before_minutes", "prov_id", "change").alias("offer"))
    levels = (offers.unionByName(pilot_users.select("group", "before_minutes"), allowMissingColumns=True)
              .groupBy("group", "before_minutes").agg(F.min("offer").alias("offer")))
    pairs = pilot_users.join(nearest_offers(levels), ["group", "before_minutes"])

    def distance(side: str) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct(
            F.abs(F.col(f"{side}.before_minutes") - F.col("before_minutes")).alias("away"),
            F.col(f"{side}.prov_id").alias("prov_id"), F.col(f"{side}.before_minutes").alias("minutes"),
            F.col(f"{side}.change").alias("change")))
    pairs = pairs.withColumn("_match", F.least(distance("below"), distance("above")))
    return pairs.select("prov_id", "specialty",
                        F.when(F.col("_match").isNotNull(), F.col("_same")).alias("same_specialty"),
                        F.col("_match.prov_id").alias("match_prov_id"), "before_minutes",
                        F.col("_match.minutes").alias("match_before_minutes"), "change",
                        F.col("_match.change").alias("match_change"),
                        (F.col("change") - F.col("_match.change")).alias("difference"))


def run_pilot_matched_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ambient user beside the most similar non-user, with both changes in after-hours time."""
    pilot = PilotYear(spark, source_dir)
    return matched_pairs(provider_weeks(pilot), pilot.pilot_users())


def paired_changes(panel: DataFrame, users: DataFrame) -> DataFrame:
    """``outcome, user, match, user_change, match_change`` of every matched pair that has both changes."""
    before = F.col("week_start") < F.lit(PILOT_FIRST_WEEK)
    changes = panel.groupBy("prov_id").agg(*[
        (F.avg(F.when(~before, F.col(c).cast("double"))) - F.avg(F.when(before, F.col(c).cast("double")))).alias(c)
        for c in OUTCOMES])

    def of(side: str) -> DataFrame:
        return changes.select(F.col("prov_id").alias(side), F.struct(*OUTCOMES).alias(f"_{side}"))
    pairs = (matched_pairs(panel, users).filter(F.col("match_prov_id").isNotNull())
             .select(F.col("prov_id").alias("user"), F.col("match_prov_id").alias("match"))
             .join(of("user"), "user").join(of("match"), "match"))
    sides = F.array(*[F.struct(F.lit(c).alias("outcome"), F.col(f"_user.{c}").alias("user_change"),
                               F.col(f"_match.{c}").alias("match_change")) for c in OUTCOMES])
    return (pairs.select("user", "match", F.explode(sides).alias("_o")).select("user", "match", "_o.*")
            .filter(F.col("user_change").isNotNull() & F.col("match_change").isNotNull()))


def effects(changes: DataFrame) -> DataFrame:
    """Per outcome the mean changes of ``paired_changes``, their difference and its standard error."""
    apart = F.col("user_change") - F.col("match_change")
    found = changes.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("user_change").alias("pilot_change"),
        F.avg("match_change").alias("match_change"), F.stddev_samp(apart).alias("_deviation"))
    names = changes.sparkSession.createDataFrame([(c,) for c in OUTCOMES], "outcome string")
    return names.join(found, "outcome", "left").select(
        "outcome", F.coalesce("pairs", F.lit(0).cast("bigint")).alias("pairs"), "pilot_change", "match_change",
        (F.col("pilot_change") - F.col("match_change")).alias("effect"),
        F.when(F.col("pairs") > 1, F.col("_deviation") / F.sqrt("pairs")).alias("std_error"))


def run_pilot_effect_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per outcome, how much ambient users changed beyond their matches, with a standard error."""
    return effects(paired_changes(run_provider_week_panel(spark, source_dir),
                                  PilotYear(spark, source_dir).pilot_users()))


def run_pilot_effect_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each effect of the pilot with a 95% interval from resamples of providers, not of pairs.

    One non-user may be the match of several ambient users, so their pairs rise and fall together.
    """
    changes = computed_once(paired_changes(run_provider_week_panel(spark, source_dir),
                                           PilotYear(spark, source_dir).pilot_users()))
    intervals = resampled_intervals(changes.select(
        F.col("outcome").alias("name"), F.col("user").alias("one"), F.col("match").alias("other"),
        (F.col("user_change") - F.col("match_change")).alias("difference"))).withColumnRenamed("name", "outcome")
    several = F.col("pairs") > 1
    return effects(changes).join(intervals, "outcome", "left").select(
        "outcome", "pairs", F.round("effect", DECIMALS).alias("effect"),
        *[F.when(several, F.col(side)).alias(side) for side in ("low", "high")])


def run_pilot_activity_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per EHR activity, how weekly minutes changed for ambient users compared with other providers."""
    pilot = PilotYear(spark, source_dir)
    weeks_before = sum(week < PILOT_FIRST_WEEK for week in pilot.weeks)
    spans = {"before": weeks_before, "after": len(pilot.weeks) - weeks_before}
    users = pilot.pilot_users().select("prov_id", "pilot_user")
    sizes = users.agg(F.count_if("pilot_user").alias("users"), F.count_if(~F.col("pilot_user")).alias("others")).first()
    per_provider = (pilot.work.detail.filter(F.col("activity_id").isNotNull())
                    .withColumn("_before", week_start_sunday(F.col("activity_date")) < F.lit(PILOT_FIRST_WEEK))
                    .groupBy(F.col("activity_prov_id").alias("prov_id"), "activity_id", "_before")
                    .agg(F.sum("active_minutes").alias("minutes")))
    sums = per_provider.join(users, "prov_id").groupBy("activity_id").agg(*[
        F.coalesce(F.sum(F.when((F.col("pilot_user") == F.lit(group == "users"))
                                & (F.col("_before") == F.lit(span == "before")), F.col("minutes"))), F.lit(0))
        .cast("double").alias(f"{group}_{span}") for group in ("users", "others") for span in spans])
    means = sums.select("activity_id", *[
        ratio(F.col(f"{group}_{span}"), F.lit(sizes[group] * spans[span])).alias(f"{group}_{span}")
        for group in ("users", "others") for span in spans])
    return means.withColumn("shift", (F.col("users_after") - F.col("users_before"))
                            - (F.col("others_after") - F.col("others_before")))


def run_ambient_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first ambient use, how many of those providers still use it in each later month."""
    used = (flagged_eligible(InputTables(spark, source_dir))
            .filter((F.col("ambient_used") == 1) & F.col("visit_prov_id").isNotNull())
            .groupBy("visit_prov_id", month_start(F.col("effective_date_dt")).alias("month"))
            .agg(F.count(F.lit(1)).alias("encounters"))
            .withColumn("cohort_month", F.min("month").over(Window.partitionBy("visit_prov_id"))))
    since = F.months_between("month", "cohort_month").cast("int")
    found = used.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_providers"), F.sum("encounters").alias("amb_encounters"),
        F.max("month").alias("_month"))
    # One row per cohort month from here on: a few dozen rows.
    last = F.max("_month").over(Window.partitionBy())
    cohorts = (found.withColumn("_last", last).filter("months_since = 0")
               .select("cohort_month", F.col("active_providers").alias("cohort_size"), F.explode(
                   F.sequence(F.lit(0), F.months_between("_last", "cohort_month").cast("int"))).alias("months_since")))
    zero = F.lit(0).cast("bigint")
    return (cohorts.join(found, ["cohort_month", "months_since"], "left")
            .withColumn("active_providers", F.coalesce("active_providers", zero))
            .select("cohort_month", "months_since", "cohort_size", "active_providers",
                    ratio(F.col("active_providers"), F.col("cohort_size")).alias("retention"),
                    F.coalesce("amb_encounters", zero).alias("amb_encounters")))


def run_ambient_hours_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active EHR minutes in scheduled hours with an ambient session against a provider's other scheduled hours."""
    pilot = PilotYear(spark, source_dir)
    hour = ["prov_id", "date", "hour"]
    clinic = (pilot.work.scheduled
              .filter((F.col("scheduled_minutes") > 0) & (F.col("scheduled_date") >= F.lit(adoption.PILOT_START)))
              .select("prov_id", F.col("scheduled_date").alias("date"), F.col("scheduled_hour").alias("hour")))
    begun = F.col("session_start_dttm")
    ambient = (pilot.tables.ambient_sessions.filter(begun.isNotNull())
               .join(pilot.tables.encounters.select("pat_enc_csn_id", "visit_prov_id"), "pat_enc_csn_id")
               .select(F.col("visit_prov_id").alias("prov_id"), F.to_date(begun).alias("date"),
                       F.hour(begun).alias("hour")).distinct().withColumn("_ambient", F.lit(True)))
    active = (pilot.work.active.groupBy(F.col("activity_prov_id").alias("prov_id"), F.col("activity_date").alias("date"),
                                        F.col("activity_hour").alias("hour"))
              .agg(F.sum("active_minutes").cast("double").alias("minutes")))
    minutes, is_ambient = F.coalesce("minutes", F.lit(0.0)), F.col("_ambient").isNotNull()
    return (clinic.join(ambient, hour, "left").join(active, hour, "left").groupBy("prov_id")
            .agg(F.count_if(is_ambient).alias("ambient_hours"), F.avg(F.when(is_ambient, minutes)).alias("ambient_mean"),
                 F.count_if(~is_ambient).alias("other_hours"), F.avg(F.when(~is_ambient, minutes)).alias("other_mean"))
            .filter("ambient_hours > 0")
            .withColumn("difference", F.col("ambient_mean") - F.col("other_mean")))
