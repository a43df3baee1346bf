"""Input checks and schedule diagnostics.

These jobs explain where rows go: which inputs break their promises, which
audit rows never reach a roster provider, which slot rows are not bookable,
and where the hour split loses minutes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinic_workload.functions.dates import in_window, reporting_window
from clinic_workload.functions.numeric import ratio
from clinic_workload.functions.text import normalized
from clinic_workload.operators import activity, schedule
from clinic_workload.plans.workload import REPORT_AS_OF, Workload
from clinic_workload.sources.schemas import SCHEMAS
from clinic_workload.sources.sinks import computed_once, kept_folder, replace_table
from clinic_workload.sources.tables import InputTables, parts_for

MAX_SECONDS_PER_HOUR = 3600


def count_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, 1).otherwise(0)), F.lit(0))


LOOKUPS = {
    # table: [(column, lookup table, lookup key, rule, NULL values exempt)]
    "provider_specialties": [("prov_id", "providers", "prov_id", "unmatched_provider", False)],
    "employees": [("prov_id", "providers", "prov_id", "unmatched_provider", True)],
    "slots": [("prov_id", "providers", "prov_id", "unmatched_provider", False)],
    "encounters": [("visit_prov_id", "providers", "prov_id", "unmatched_provider", True)],
    "activity_log": [("user_id", "employees", "user_id", "unmatched_user", False)],
    "ambient_sessions": [("pat_enc_csn_id", "encounters", "pat_enc_csn_id", "unmatched_encounter", False)],
    "metric_weeks": [("sum_facts_id", "metric_summaries", "sum_facts_id", "unmatched_summary", False)],
}


def row_rules(name: str, frame: DataFrame) -> list[tuple[str, Column]]:
    """Rules judged on a row alone, as (rule, condition) pairs."""
    rules = [("null_key", F.col(frame.columns[0]).isNull())]
    if name == "slots":
        flags = [F.coalesce(normalized(F.col(c)).isin("Y", "N"), F.lit(False)) for c in schedule.HOLD_FLAGS]
        rules.append(("bad_flag", ~reduce(lambda a, b: a & b, flags)))
    if name == "activity_log":
        secs = F.col("number_of_seconds_active")
        rules.append(("bad_seconds", secs.isNull() | (secs < 0) | (secs > MAX_SECONDS_PER_HOUR)))
    return rules


def table_quality(tables, name: str) -> DataFrame:
    """All rules of one table in a single pass.

    Identical rows are grouped first (``_copies`` per distinct row, counted
    with map-side partial sums); every rule is then a weighted count over the
    distinct rows, and lookups join the distinct rows, not the raw ones.
    """
    frame = tables[name]
    distinct = frame.groupBy(*frame.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rules = row_rules(name, frame)
    for i, (column, lookup, key, rule, exempt_null) in enumerate(LOOKUPS.get(name, [])):
        found = f"_found{i}"
        keys = tables[lookup].select(F.col(key).alias(f"_key{i}"), F.lit(True).alias(found)).distinct()
        distinct = distinct.join(keys, F.col(column) == F.col(f"_key{i}"), "left")
        missing = F.col(found).isNull()
        rules.append((rule, missing & F.col(column).isNotNull() if exempt_null else missing))
    copies = F.col("_copies")
    sums = distinct.agg(F.sum(copies).alias("_total"), F.sum(copies - 1).alias("_repeated_row"),
                        *[F.sum(F.when(c, copies).otherwise(0)).alias(f"_{r}") for r, c in rules])
    names = ["repeated_row"] + [r for r, _ in rules]
    stacked = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"_{r}").alias("bad"))
                                  for r in names]))
    return (sums.select("_total", stacked.alias("_rule"))
            .select(F.lit(name).alias("table_name"), F.col("_rule.rule").alias("rule"),
                    F.coalesce(F.col("_rule.bad"), F.lit(0)).cast("bigint").alias("bad_rows"),
                    F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("rows_total")))


def run_input_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each promise or lookup, per input table and rule."""
    tables = InputTables(spark, source_dir)
    return reduce(DataFrame.unionByName, [table_quality(tables, name) for name in SCHEMAS])


def per_user_activity(log: DataFrame) -> DataFrame:
    """Rows, seconds and first/last hour per user account, summed map-side
    first so a shared account with many rows costs one row per task."""
    return log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("number_of_seconds_active").cast("bigint").alias("seconds"),
        F.min("activity_hour_dttm").alias("first_hour"),
        F.max("activity_hour_dttm").alias("last_hour"))


def run_orphan_activity_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity-log user ids with no employee record, with rows, seconds and time range."""
    t = InputTables(spark, source_dir)
    return per_user_activity(t.activity_log).join(t.employees.select("user_id"), "user_id", "left_anti")


def run_duplicate_activity_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity-log rows that occur more than once, with their number of copies."""
    log = InputTables(spark, source_dir).activity_log
    # Most rows differ, so they are dealt out before they are counted: a task holds one part's rows, not those of its files.
    return (log.repartition(parts_for(log), *log.columns)
            .groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def run_activity_attribution(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Where the reporting month's activity seconds go.

    The log is summed per user account before the lookups, so the joins see
    one row per account and a hot account cannot skew them.
    """
    work = Workload.for_month(InputTables(spark, source_dir), as_of)
    log = work.tables.activity_log.filter(in_window(F.col("activity_hour_dttm"), work.start, work.end))
    accounts = work.tables.employees.select("user_id", F.col("prov_id").alias("_prov"),
                                            F.lit(True).alias("_employee"))
    on_roster = work.roster.select(F.col("prov_id").alias("_roster_prov"), F.lit(True).alias("_on_roster"))
    status = (F.when(F.col("_employee").isNull(), "no_employee")
              .when(F.col("_prov").isNull(), "no_provider")
              .when(F.col("_on_roster").isNull(), "not_on_roster")
              .otherwise("on_roster"))
    return (per_user_activity(log).join(accounts, "user_id", "left")
            .join(on_roster, F.col("_prov") == F.col("_roster_prov"), "left")
            .groupBy(status.alias("status"))
            .agg(F.sum("rows").alias("rows"), F.sum("seconds").cast("bigint").alias("seconds")))


def run_slot_exclusion_breakdown(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Count slot rows by the first rule that keeps them from being bookable."""
    work = Workload.for_month(InputTables(spark, source_dir), as_of)
    start, end = reporting_window(as_of)
    roster = work.roster.select(F.col("prov_id").alias("_roster_prov"), F.lit(True).alias("_on_roster"))
    open_flags = reduce(lambda a, b: a & b, [F.coalesce(normalized(F.col(c)) == "N", F.lit(False))
                                              for c in schedule.HOLD_FLAGS])
    reason = (F.when(F.col("_on_roster").isNull(), "not_on_roster")
              .when(~in_window(F.col("slot_begin_time"), start, end), "outside_window")
              .when(F.coalesce(F.col("appt_number") != 0, F.lit(True)), "appointment_row")
              .when(~open_flags, "held_or_unavailable")
              .otherwise("bookable"))
    return (work.tables.slots.join(roster, F.col("prov_id") == F.col("_roster_prov"), "left")
            .groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows")))


def run_overlapping_slots(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Overlapping pairs of bookable slots per provider-day, without pairing rows.

    Sorted by start, a later slot ``j`` overlaps an earlier slot ``i`` exactly
    when ``end_i > start_j``. So, with ``n`` slots, the pairs are
    ``n(n-1)/2`` minus the ordered pairs with ``end_i <= start_j``, which a
    sweep over start and end events counts (ends sort first at equal times,
    so touching slots do not overlap). A slot is in some overlap when an
    earlier slot ends after its start, or the next slot starts before its
    end. Each window partition is one provider-day.
    """
    slots = (Workload.for_month(InputTables(spark, source_dir), as_of).bookable
             .filter(F.col("slot_length") > 0)
             .select("prov_id", "template_date", F.col("slot_begin_time").alias("s"),
                     schedule.slot_end(F.col("slot_begin_time"), F.col("slot_length")).alias("e")))
    day = ["prov_id", "template_date"]
    by_start = Window.partitionBy(*day).orderBy("s", "e")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    flagged = slots.select(
        *day, ((F.max("e").over(earlier) > F.col("s"))
               | (F.lead("s").over(by_start) < F.col("e"))).alias("_overlaps"))
    per_slot = flagged.groupBy(*day).agg(F.count(F.lit(1)).alias("_n"),
                                         count_where(F.col("_overlaps")).alias("overlapped_slots"))
    events = (slots.select(*day, F.col("e").alias("t"), F.lit(0).alias("kind"))
              .unionByName(slots.select(*day, F.col("s").alias("t"), F.lit(1).alias("kind"))))
    sweep = Window.partitionBy(*day).orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    ended = events.withColumn("_ended", F.coalesce(F.sum(1 - F.col("kind")).over(sweep), F.lit(0)))
    closed = (ended.filter(F.col("kind") == 1).groupBy(*day)
              .agg(F.sum("_ended").alias("_closed_pairs")))
    return (per_slot.join(closed, day, "inner")
            .select(*day, ((F.col("_n") * (F.col("_n") - 1) / 2).cast("bigint")
                           - F.col("_closed_pairs")).cast("bigint").alias("overlapping_pairs"),
                    F.col("overlapped_slots").cast("bigint").alias("overlapped_slots"))
            .filter(F.col("overlapping_pairs") > 0))


def run_midnight_lost_minutes(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per provider, bookable minutes that the clock-hour split drops because slots reach midnight."""
    work = Workload.for_month(InputTables(spark, source_dir), as_of)
    begin, length = F.col("slot_begin_time"), F.col("slot_length")
    reaches_midnight = F.hour(schedule.slot_end(begin, length)) < F.hour(begin)
    booked = work.bookable.groupBy("prov_id").agg(
        F.coalesce(F.sum(F.when(length > 0, length)), F.lit(0)).cast("bigint").alias("booked_minutes"),
        count_where((length > 0) & reaches_midnight).cast("bigint").alias("lost_slots"))
    split = work.scheduled.groupBy("prov_id").agg(F.sum("scheduled_minutes").cast("bigint").alias("split_minutes"))
    return (booked.join(split, "prov_id", "left")
            .select("prov_id", "booked_minutes",
                    F.coalesce(F.col("split_minutes"), F.lit(0)).cast("bigint").alias("split_minutes"),
                    (F.col("booked_minutes") - F.coalesce(F.col("split_minutes"), F.lit(0)))
                    .cast("bigint").alias("lost_minutes"),
                    "lost_slots"))


def run_clean_activity_impact(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                              output_dir: str | None = None) -> DataFrame:
    """How repeated and impossible log rows of the month distort each provider's active time.

    Rows without seconds, or with less than 0 or more than 3600 in an hour, are bad;
    of equal rows one is clean. Clean rows are written to ``clean`` and the others, with
    the reason, to ``quarantine``. Equal rows are counted before anything else, so a row
    repeated very often is one row by the time providers are looked up.
    """
    tables = InputTables(spark, source_dir)
    work = Workload.for_month(tables, as_of)
    base = output_dir or kept_folder(spark, "clean_activity", source_dir, str(as_of))
    seconds, columns = F.col("number_of_seconds_active"), tables.activity_log.columns
    accounts = activity.provider_accounts(tables.employees, work.roster)
    counted = computed_once(
        tables.activity_log.filter(in_window(F.col("activity_hour_dttm"), work.start, work.end))
        .groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).join(accounts, "user_id")
        .withColumn("bad", F.coalesce(~seconds.between(0, MAX_SECONDS_PER_HOUR), F.lit(True))))
    replace_table(counted.filter("not bad").select(*columns), f"{base}/clean")
    set_aside = F.col("rows") - F.when(F.col("bad"), 0).otherwise(1)
    replace_table(counted.filter(set_aside > 0)
                  .withColumn("reason", F.when(F.col("bad"), "impossible seconds").otherwise("repeated"))
                  .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), set_aside)))
                  .select(*columns, "reason"), f"{base}/quarantine")
    clean = F.when(~F.col("bad"), seconds)
    sums = counted.groupBy("prov_id").agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(F.col("bad"), F.col("rows")).otherwise(0)).alias("bad_rows"),
        F.sum(F.when(F.col("bad"), 0).otherwise(F.col("rows") - 1)).alias("repeated_rows"),
        F.coalesce(F.sum(seconds * F.col("rows")), F.lit(0)).cast("bigint").alias("raw_seconds"),
        F.coalesce(F.sum(clean), F.lit(0)).cast("bigint").alias("clean_seconds"))
    return sums.withColumn("change_share", ratio(F.col("clean_seconds") - F.col("raw_seconds"), F.col("raw_seconds")))
