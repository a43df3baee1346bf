"""Studies on the provider-week panel: the source's own metric, the effect of a session, data for outside use."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_workload.functions.dates import week_start_sunday
from clinic_workload.operators import closure
from clinic_workload.plans.panel_jobs import WEEK, run_provider_week_panel
from clinic_workload.plans.pilot_jobs import PilotYear
from clinic_workload.sources.sinks import computed_once, kept_folder, read_kept, replace_partition, replace_table

# Metric "time outside scheduled hours per scheduled day" and its level, one summary per user.
AFTER_HOURS_METRIC_ID = 50058
USER_LEVEL = "5"
#: A share of a regressor's variation below this counts as none.
NO_VARIATION = 1e-9


def run_after_hours_metric_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source system's own after-hours metric beside the rebuilt after-hours time, per provider and week.

    Where the two agree, ``ratio`` is the same in all rows: the metric keeps its own unit.
    """
    pilot = PilotYear(spark, source_dir)
    tables = pilot.tables
    summaries = closure.closure_summaries(tables.metric_summaries, AFTER_HOURS_METRIC_ID, USER_LEVEL).select(
        "sum_facts_id", F.col("tier2_target_trans").alias("user_id"))
    reported = (tables.metric_weeks.filter("sum_week is not null and sample_size_week > 0")
                .dropDuplicates(["sum_facts_id", "week_dt"]).join(summaries, "sum_facts_id")
                .join(tables.employees.select("user_id", "prov_id"), "user_id")
                .groupBy("prov_id", week_start_sunday(F.col("week_dt")).alias("week_start"))
                .agg((F.sum("sum_week").cast("double") / F.sum("sample_size_week").cast("double")).alias("source_value")))
    days = (pilot.work.scheduled.filter("scheduled_minutes > 0")
            .groupBy("prov_id", week_start_sunday(F.col("scheduled_date")).alias("week_start"))
            .agg(F.count_distinct("scheduled_date").alias("scheduled_days")))
    panel = run_provider_week_panel(spark, source_dir).select(*WEEK, "after_hours_minutes")
    own = F.try_divide(F.col("after_hours_minutes").cast("double"), F.col("scheduled_days").cast("double"))
    return (panel.join(reported, WEEK).join(days, WEEK, "left").fillna(0, ["scheduled_days"])
            .withColumn("own_value", own).withColumn("ratio", F.try_divide("source_value", "own_value"))
            .select(*WEEK, "source_value", "after_hours_minutes", "scheduled_days", "own_value", "ratio"))


def within_provider_and_week(panel: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` without the mean of their provider and of their week.

    This removes both effects exactly where every provider has every week, as in the panel.
    """
    panel = panel.select(*WEEK, *[F.col(c).cast("double").alias(c) for c in columns])

    def means(key: str) -> DataFrame:
        return panel.groupBy(key).agg(*[F.avg(c).alias(f"_{key}_{c}") for c in columns])
    overall = panel.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return (panel.join(means("prov_id"), "prov_id").join(means("week_start"), "week_start")
            .select("prov_id", *[(F.col(c) - F.col(f"_prov_id_{c}") - F.col(f"_week_start_{c}")
                                  + F.lit(overall[c])).alias(c) for c in columns]))


def run_ambient_visit_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """EHR minutes per visit, and what an ambient session adds, with providers and weeks held constant.

    Least squares over all provider-weeks. The standard error lets the residuals of one
    provider depend on each other. What the data do not determine is NULL.
    """
    outcomes, visits, ambient = ["active_minutes", "after_hours_minutes"], "encounters", "amb_encounters"
    panel = run_provider_week_panel(spark, source_dir)
    rows = computed_once(within_provider_and_week(panel, [*outcomes, visits, ambient]))
    raw = panel.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c).cast("double") ** 2).alias(c)
                                                    for c in (visits, ambient)]).first()

    def moment(a: str, b: str) -> Column:
        return F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0))
    sums = rows.agg(moment(visits, visits).alias("vv"), moment(visits, ambient).alias("va"),
                    moment(ambient, ambient).alias("aa"), *[moment(x, y).alias(f"{x} {y}")
                                                            for x in (visits, ambient) for y in outcomes]).first()
    visits_vary = sums.vv > NO_VARIATION * (raw[visits] or 0)
    ambient_varies = sums.aa > NO_VARIATION * (raw[ambient] or 0)
    slope = sums.va / sums.vv if visits_vary else 0.0
    rest = sums.aa - slope * sums.va  # what visits leave of the variation in ambient visits
    together = visits_vary and ambient_varies and rest <= NO_VARIATION * sums.aa
    found = []
    for outcome in outcomes:
        with_visits, with_ambient = sums[f"{visits} {outcome}"], sums[f"{ambient} {outcome}"]
        change = (with_ambient - slope * with_visits) / rest if ambient_varies and not together else None
        per_visit = (with_visits - (change or 0.0) * sums.va) / sums.vv if visits_vary and not together else None
        error = None
        if change is not None:
            left = F.col(ambient) - slope * F.col(visits)
            residual = F.col(outcome) - change * F.col(ambient) - (per_visit or 0.0) * F.col(visits)
            squares = rows.groupBy("prov_id").agg(F.sum(left * residual).alias("s")).agg(F.sum(F.col("s") ** 2)).first()[0]
            error = math.sqrt(squares) / rest
        found.append((outcome, raw.n, per_visit, change, error))
    return spark.createDataFrame(
        found, "outcome string, provider_weeks long, visit_minutes double, ambient_change double, std_error double")


def study_ids(providers: DataFrame, path: str) -> DataFrame:
    """``prov_id, study_id`` of all ``providers``, from the kept crosswalk at ``path``.

    New providers get random ids, which are added to the crosswalk as a part of their own.
    """
    spark = providers.sparkSession
    try:
        known = read_kept(spark, path)
        part = known.agg(F.max("part")).first()[0]
        new = providers.join(known, "prov_id", "left_anti")
    except AnalysisException:
        part, new = None, providers
    if not new.isEmpty():
        replace_partition(new.select("prov_id", F.expr("uuid()").alias("study_id")), path,
                          part=0 if part is None else part + 1)
    return read_kept(spark, path).select("prov_id", "study_id")


def run_pilot_research_extract(spark: SparkSession, source_dir: str, least_providers: int = 5,
                               output_dir: str | None = None) -> DataFrame:
    """The provider-week panel for outside researchers, without provider ids or rare specialties.

    Specialties of fewer than ``least_providers`` providers become 'Other'; if that group is
    as small, its providers are left out. The crosswalk to provider ids is a table of its
    own, which later runs use again.
    """
    base = output_dir or kept_folder(spark, "pilot_research_extract", source_dir)
    roster = PilotYear(spark, source_dir).roster.select("prov_id", "specialty")

    def large(group: str, frame: DataFrame) -> DataFrame:
        return frame.groupBy(group).count().filter(F.col("count") >= least_providers).select(group)
    common = large("specialty", roster.filter("specialty is not null")).withColumn("specialty_group", F.col("specialty"))
    grouped = roster.join(common, "specialty", "left").fillna("Other", ["specialty_group"])
    # A specialty that is itself named Other joins the group of that name.
    grouped = grouped.join(large("specialty_group", grouped), "specialty_group", "left_semi")
    ids = study_ids(roster.select("prov_id"), f"{base}/crosswalk")
    panel = run_provider_week_panel(spark, source_dir)
    measures = [c for c in panel.columns if c not in WEEK]
    # Sorted by the random id, so that the order of the rows tells nothing either.
    replace_table(panel.join(grouped, "prov_id").join(ids, "prov_id")
                  .select("study_id", "specialty_group", "week_start", *measures)
                  .repartitionByRange("study_id").sortWithinPartitions("study_id", "week_start"), f"{base}/extract")
    return read_kept(spark, f"{base}/extract")
