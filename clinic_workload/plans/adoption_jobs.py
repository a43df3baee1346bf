"""Runnable jobs of the ambient documentation adoption family."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinic_workload.functions.dates import month_start, us_week_number, week_key, week_start_sunday
from clinic_workload.functions.numeric import ratio
from clinic_workload.operators import adoption, closure, intervals, roster
from clinic_workload.plans.closure_jobs import deduplicated_closure_weeks
from clinic_workload.plans.deliveries import delivery_number, with_position
from clinic_workload.sources.sinks import MergeLog, Progress, computed_once, kept_folder, read_kept, replace_table
from clinic_workload.sources.tables import InputTables

REPORT_COLUMNS = ["visit_prov_id", "prov_name", "week_start", "total_amb_encounters",
                  "total_encounters", "perc"]


def flagged_eligible(tables) -> DataFrame:
    return adoption.flag_ambient_use(adoption.eligible_encounters(tables.encounters),
                                     tables.ambient_sessions)


def run_eligible_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters of the pilot's visit types on or after the pilot start, with their Sunday week."""
    return adoption.eligible_encounters(InputTables(spark, source_dir).encounters).select(
        "pat_enc_csn_id", "visit_prov_id", "effective_date_dt", "enc_type_c", "week_start")


def run_week_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every encounter date with its US week number, year-and-week key and Sunday week start."""
    day = F.col("calendar_dt")
    dates = (InputTables(spark, source_dir).encounters
             .select(F.col("effective_date_dt").alias("calendar_dt"))
             .filter(day.isNotNull()).distinct())
    return dates.select("calendar_dt", us_week_number(day).alias("week_number"),
                        week_key(day).alias("week_key"), week_start_sunday(day).alias("week_start"))


def run_ambient_utilization_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ambient share per visit provider and Sunday week since the pilot start, weeks with use only, highest share first."""
    tables = InputTables(spark, source_dir)
    return adoption.ambient_utilization(tables.encounters, tables.ambient_sessions, tables.providers)


def run_ambient_utilization_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ambient share per encounter department and Sunday week; weeks without use are kept (share 0)."""
    flagged = flagged_eligible(InputTables(spark, source_dir))
    return adoption.utilization(flagged, ["department_id", "week_start"]).select(
        "department_id", "week_start", "total_amb_encounters", "total_encounters", "perc")


def run_ambient_utilization_by_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ambient share per primary specialty of the visit provider and calendar month."""
    tables = InputTables(spark, source_dir)
    specialty = roster.specialty_pivot(tables.provider_specialties, tables.specialties).select(
        F.col("prov_id").alias("_prov"), "specialty")
    flagged = (flagged_eligible(tables)
               .join(specialty, F.col("visit_prov_id") == F.col("_prov"), "left")
               .withColumn("month", month_start(F.col("effective_date_dt"))))
    return adoption.utilization(flagged, ["specialty", "month"]).select(
        "specialty", "month", "total_amb_encounters", "total_encounters", "perc")


def run_ambient_first_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per provider with ambient use: first week of use, weeks with use and encounters in those weeks."""
    report = run_ambient_utilization_report(spark, source_dir)
    return report.groupBy("visit_prov_id").agg(
        F.min("week_start").alias("first_week"),
        F.count(F.lit(1)).alias("weeks_with_use"),
        F.sum("total_amb_encounters").alias("amb_encounters"),
        F.sum("total_encounters").alias("encounters_in_use_weeks"))


def weekly_use(tables) -> DataFrame:
    """Per provider and week with eligible encounters (zero-use weeks too)."""
    return (adoption.utilization(flagged_eligible(tables), ["visit_prov_id", "week_start"])
            .select("visit_prov_id", "week_start",
                    F.col("total_amb_encounters").alias("week_amb"),
                    F.col("total_encounters").alias("week_total")))


def run_ambient_adoption_cumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running totals per provider over its weeks; each window partition is
    one provider's weekly rows, so hot providers stay small."""
    upto = (Window.partitionBy("visit_prov_id").orderBy("week_start")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    weekly = weekly_use(InputTables(spark, source_dir))
    return (weekly.withColumn("cum_amb", F.sum("week_amb").over(upto))
            .withColumn("cum_total", F.sum("week_total").over(upto))
            .withColumn("cum_perc", ratio(F.col("cum_amb"), F.col("cum_total"))))


def count_if(condition):
    return F.sum(F.when(condition, 1).otherwise(0)).cast("bigint")


def run_ambient_multi_session_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per Sunday week, eligible encounters with one, two, or three or more distinct session lines."""
    tables = InputTables(spark, source_dir)
    lines = (tables.ambient_sessions.groupBy("pat_enc_csn_id")
             .agg(F.countDistinct("line").alias("sessions")))
    used = adoption.eligible_encounters(tables.encounters).join(lines, "pat_enc_csn_id", "inner")
    return used.groupBy("week_start").agg(
        count_if(F.col("sessions") == 1).alias("one_session"),
        count_if(F.col("sessions") == 2).alias("two_sessions"),
        count_if(F.col("sessions") >= 3).alias("three_plus"),
        F.sum("sessions").cast("bigint").alias("sessions_total"))


def run_encounter_type_mix_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per Sunday week and visit type code, all encounters and those with an ambient session."""
    tables = InputTables(spark, source_dir)
    dated = (tables.encounters.filter(F.col("effective_date_dt").isNotNull())
             .select("pat_enc_csn_id", week_start_sunday(F.col("effective_date_dt")).alias("week_start"),
                     F.rtrim(F.col("enc_type_c")).alias("enc_type")))
    flagged = adoption.flag_ambient_use(dated, tables.ambient_sessions)
    return flagged.groupBy("week_start", "enc_type").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("ambient_used").cast("bigint").alias("amb_encounters"))


def run_approx_weekly_distinct_encounters(spark: SparkSession, source_dir: str,
                                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per week (relative standard deviation ``rsd``)."""
    flagged = flagged_eligible(InputTables(spark, source_dir))
    csn = F.col("pat_enc_csn_id")
    return flagged.groupBy("week_start").agg(
        F.approx_count_distinct(csn, rsd).alias("encounters"),
        F.approx_count_distinct(F.when(F.col("ambient_used") == 1, csn), rsd).alias("amb_encounters"),
        F.approx_count_distinct("visit_prov_id", rsd).alias("providers"))


def week_sketches(flagged: DataFrame, log_size: int = 14) -> DataFrame:
    """A mergeable sketch per week of the encounters, those with a session, and the visit providers."""
    csn = F.col("pat_enc_csn_id")
    return flagged.groupBy("week_start").agg(
        F.hll_sketch_agg(csn, log_size).alias("encounters"),
        F.hll_sketch_agg(F.when(F.col("ambient_used") == 1, csn), log_size).alias("amb_encounters"),
        F.hll_sketch_agg("visit_prov_id", log_size).alias("providers"))


def distinct_in_weeks(sketches: DataFrame, spans: tuple) -> DataFrame:
    """Approximate distinct counts of the ``weeks`` weeks that end with each week of ``sketches``."""
    counts = ["encounters", "amb_encounters", "providers"]

    def ends_of(span: int) -> Column:
        """The spans of this length that a week takes part in, by their last week."""
        return F.transform(F.sequence(F.lit(0), F.lit(span - 1)), lambda later: F.struct(
            F.date_add("week_start", later * 7).alias("last_week"), F.lit(span).alias("weeks")))
    ends = F.explode(F.flatten(F.array(*[ends_of(int(span)) for span in spans])))
    return (sketches.select(ends.alias("_end"), *counts)
            .join(sketches.select(F.col("week_start").alias("_week")), F.col("_end.last_week") == F.col("_week"))
            .groupBy("_end.last_week", "_end.weeks")
            .agg(*[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in counts]))


def run_weekly_distinct_sketches(spark: SparkSession, source_dir: str, spans: tuple = (1, 4, 13),
                                 output_dir: str | None = None) -> DataFrame:
    """Distinct encounters and providers of rolling spans of weeks, without reading encounters again.

    Each week's sketches are kept as a table; any span is the union of its weeks' sketches.
    """
    path = output_dir or kept_folder(spark, "weekly_distinct_sketches", source_dir)
    replace_table(week_sketches(flagged_eligible(InputTables(spark, source_dir))), path)
    return distinct_in_weeks(read_kept(spark, path), spans)


def run_closure_vs_ambient_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly closure mean of each user beside the ambient share of the
    provider linked to that user's account."""
    tables = InputTables(spark, source_dir)
    weeks = deduplicated_closure_weeks(tables).filter(F.col("user_id").isNotNull())
    pooled = closure.pooled_closure(weeks, ["user_id", "week_dt"])
    accounts = tables.employees.select(F.col("user_id").alias("_user"), "prov_id")
    use = weekly_use(tables)
    return (pooled.join(accounts, F.col("user_id") == F.col("_user"), "left")
            .join(use, (F.col("prov_id") == F.col("visit_prov_id"))
                  & (F.col("week_dt") == F.col("week_start")), "left")
            .select("user_id", "week_dt", "prov_id", "mean_close_days",
                    F.col("week_total").alias("total_encounters"),
                    ratio(F.col("week_amb"), F.col("week_total")).alias("perc")))


def touched_provider_weeks(encounters: DataFrame, new_encounters: DataFrame,
                           new_sessions: DataFrame) -> DataFrame:
    """Provider-weeks whose counts can change after a delivery: weeks of new
    eligible encounters, and weeks of (seen) encounters that got a new session."""
    def week_of(frame: DataFrame) -> DataFrame:
        return adoption.eligible_encounters(frame).select("visit_prov_id", "week_start")
    via_sessions = encounters.join(new_sessions.select("pat_enc_csn_id").distinct(), "pat_enc_csn_id",
                                   "left_semi")
    return week_of(new_encounters).unionByName(week_of(via_sessions)).distinct()


def recompute_provider_weeks(encounters: DataFrame, ambient_sessions: DataFrame, providers: DataFrame,
                             touched: DataFrame) -> DataFrame:
    """Utilization rows of the touched provider-weeks over all rows seen so
    far; a provider-week without use is marked deleted."""
    eligible = adoption.eligible_encounters(encounters)
    scoped = eligible.join(touched, eligible["visit_prov_id"].eqNullSafe(touched["visit_prov_id"])
                           & (eligible["week_start"] == touched["week_start"]), "left_semi")
    weekly = adoption.utilization(adoption.flag_ambient_use(scoped, ambient_sessions),
                                  ["visit_prov_id", "week_start"])
    names = providers.select(F.col("prov_id").alias("_prov"), "prov_name")
    return (weekly.join(names, F.col("visit_prov_id") == F.col("_prov"), "left")
            .select(*REPORT_COLUMNS, (F.col("total_amb_encounters") == 0).alias("_deleted")))


def run_ambient_utilization_incremental(spark: SparkSession, source_dir: str, deliveries: int = 4,
                                        output_dir: str | None = None) -> DataFrame:
    """Keep the utilization table current while encounters and sessions
    arrive in deliveries (both extracts replayed in row order).

    After delivery ``n`` the provider-weeks it touches are recomputed over
    all rows of deliveries ``0..n`` and merged by key. A session that
    arrives before its encounter counts once the encounter arrives, because
    the encounter's week is then touched and recomputed against every
    session seen so far. Rerunning a delivery rewrites the same rows. A run that
    was stopped resumes after its last finished delivery, unless the extracts
    have changed since; a finished replay starts anew.
    """
    tables = InputTables(spark, source_dir)
    base = f"{output_dir or kept_folder(spark, 'ambient_utilization', source_dir)}/in-{deliveries}"
    kept = MergeLog(spark, f"{base}/table", ["visit_prov_id", "week_start"], deleted="_deleted")
    (enc_total, enc_changed), (ses_total, ses_changed) = [
        frame.agg(F.count(F.lit(1)), F.max("_metadata.file_modification_time").cast("string")).first()
        for frame in (tables.encounters, tables.ambient_sessions)]
    extracts = f"{enc_total} {enc_changed} {ses_total} {ses_changed}"
    progress = Progress(spark, f"{base}/progress")
    finished, _, of = (progress.read() or "").partition(" of ")
    first = int(finished) + 1 if of == extracts and int(finished) + 1 < deliveries else 0
    encounters = with_position(tables.encounters)
    sessions = with_position(tables.ambient_sessions)
    enc_no = delivery_number(F.col("_position"), enc_total, deliveries)
    ses_no = delivery_number(F.col("_position"), ses_total, deliveries)
    for number in range(first, deliveries):
        seen_enc = encounters.filter(enc_no <= number).drop("_position")
        seen_ses = sessions.filter(ses_no <= number).drop("_position")
        new_enc = encounters.filter(enc_no == number).drop("_position")
        new_ses = sessions.filter(ses_no == number).drop("_position")
        touched = touched_provider_weeks(seen_enc, new_enc, new_ses)
        kept.merge(recompute_provider_weeks(seen_enc, seen_ses, tables.providers, touched), number)
        progress.record(f"{number} of {extracts}")
    return kept.read()


def run_ambient_session_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ambient sessions by outcome per visit provider and Sunday week.

    Sessions of eligible encounters (repeated rows of one session id count
    once) are counted as completed, cancelled, failed (error) or unknown
    status, next to the share completed; failed documentation attempts show
    up beside the adoption figures.
    """
    tables = InputTables(spark, source_dir)
    sessions = (tables.ambient_sessions.select("pat_enc_csn_id", "session_id", "session_status")
                .dropDuplicates(["session_id"]))
    eligible = adoption.eligible_encounters(tables.encounters).select("pat_enc_csn_id", "visit_prov_id",
                                                                      "week_start")
    status = F.upper(F.rtrim(F.col("session_status")))
    counted = sessions.join(eligible, "pat_enc_csn_id", "inner")
    return (counted.groupBy("visit_prov_id", "week_start")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 count_if(status == "COMPLETED").alias("completed"),
                 count_if(status == "CANCELLED").alias("cancelled"),
                 count_if(status == "ERROR").alias("failed"),
                 count_if(F.col("session_status").isNull()).alias("unknown_status"))
            .withColumn("completed_share", ratio(F.col("completed"), F.col("sessions"))))


def run_session_slot_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open schedule slot during which each ambient session began, and how far into it."""
    tables = InputTables(spark, source_dir)
    visits = tables.encounters.select("pat_enc_csn_id", F.col("visit_prov_id").alias("prov_id"))
    sessions = (tables.ambient_sessions.dropDuplicates(["session_id"])
                .select("session_id", "pat_enc_csn_id", "session_start_dttm").join(visits, "pat_enc_csn_id", "left"))
    return intervals.sessions_in_slots(sessions, tables.slots)


def run_adoption_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each specialty's providers not yet using ambient documentation, by week since the pilot start.

    The Kaplan-Meier estimate: a provider who never used it counts until the week of its
    last visit. Totals are per specialty and week, so the windows hold one row per week.
    """
    tables = InputTables(spark, source_dir)
    first_week = week_start_sunday(F.lit(adoption.PILOT_START))
    week = F.floor(F.datediff("week_start", first_week) / 7).cast("int")
    begun = F.min(F.when(F.col("ambient_used") == 1, week))
    providers = (flagged_eligible(tables).filter(F.col("visit_prov_id").isNotNull())
                 .groupBy(F.col("visit_prov_id").alias("prov_id"))
                 .agg(F.coalesce(begun, F.max(week)).alias("week"), begun.isNotNull().alias("_adopted")))
    specialties = roster.specialty_pivot(tables.provider_specialties, tables.specialties)
    weeks = (providers.join(specialties.select("prov_id", "specialty"), "prov_id", "left")
             .groupBy("specialty", "week").agg(F.count_if("_adopted").alias("adopted"),
                                               F.count_if(~F.col("_adopted")).alias("left_unused")))
    by_week = Window.partitionBy("specialty").orderBy("week")
    later = Window.partitionBy("specialty").orderBy(F.desc("week")).rowsBetween(Window.unboundedPreceding, 0)
    return (weeks.withColumn("at_risk", F.sum(F.col("adopted") + F.col("left_unused")).over(later))
            .withColumn("share_without", F.product(1 - F.col("adopted") / F.col("at_risk")).over(
                by_week.rowsBetween(Window.unboundedPreceding, 0)))
            .select("specialty", "week", "at_risk", "adopted", "left_unused", "share_without"))


def department_scores(links: DataFrame, near: DataFrame, going_on: float) -> DataFrame:
    """Chance per department that a walk which has just reached it finds a user.

    ``near`` has the chance that the next provider is a user, ``links`` the chance that it
    is not and leads to ``other``. Both are totals over all providers: at most one row per
    pair of departments, which are a lookup table, so the last step runs in the driver.
    """
    direct = near.orderBy("department_id").toPandas()
    known = dict(zip(direct.department_id, range(len(direct))))
    steps = links.toPandas()
    start, end = (np.array([known[d] for d in steps[c]], dtype=int) for c in ("department_id", "other"))
    own = direct.near.to_numpy(dtype=float)
    scores, change = own, 1.0
    while change > 1e-13:
        after = own + going_on * np.bincount(start, steps.chance * scores[end], len(own))
        scores, change = after, np.abs(after - scores).max(initial=0)
    return links.sparkSession.createDataFrame(
        list(zip(direct.department_id.tolist(), own.tolist(), scores.tolist())),
        "department_id bigint, near double, score double")


def run_adoption_spread(spark: SparkSession, source_dir: str, stop: float = 0.15) -> DataFrame:
    """How near each provider without ambient use is to its users through shared departments.

    A walk goes from a provider to one of its departments and on to a provider there, both
    in proportion to encounters, and ends before each step with the chance ``stop``.
    ``score`` is the chance that it reaches a user, ``direct_score`` that one step does.
    """
    visits = flagged_eligible(InputTables(spark, source_dir)).filter(F.col("visit_prov_id").isNotNull())
    in_department = F.col("department_id").isNotNull()
    places = computed_once(
        visits.groupBy(F.col("visit_prov_id").alias("prov_id"), "department_id")
        .agg(F.count(F.lit(1)).alias("visits"), F.max("ambient_used").alias("used")))
    providers = places.groupBy("prov_id").agg((F.max("used") == 1).alias("user"),
                                              F.sum(F.when(in_department, F.col("visits"))).alias("_all"))
    placed = places.filter(in_department).drop("used").join(providers, "prov_id")
    departments = placed.groupBy("department_id").agg(
        F.sum("visits").alias("_total"), (F.sum(F.when(F.col("user"), F.col("visits")).otherwise(0)) / F.sum("visits"))
        .alias("near"))
    others = placed.filter(~F.col("user")).select(
        "prov_id", "department_id", "visits", (F.col("visits") / F.col("_all")).alias("share"))
    onward = others.select("prov_id", F.col("department_id").alias("other"), "share")
    links = (others.drop("share").join(onward, "prov_id").groupBy("department_id", "other")
             .agg(F.sum(F.col("visits") * F.col("share")).alias("_sum")).join(departments, "department_id")
             .select("department_id", "other", (F.col("_sum") / F.col("_total")).alias("chance")))
    scores = department_scores(links, departments.select("department_id", "near"), 1 - stop)
    return others.join(scores, "department_id").groupBy("prov_id").agg(
        F.sum(F.col("share") * F.col("near")).alias("direct_score"),
        (F.sum(F.col("share") * F.col("score")) * (1 - stop)).alias("score"))
