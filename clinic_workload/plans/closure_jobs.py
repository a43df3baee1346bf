"""Runnable jobs of the chart-closure family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_workload.functions.dates import as_date, month_start, reporting_window
from clinic_workload.operators import closure
from clinic_workload.plans.deliveries import in_deliveries
from clinic_workload.plans.workload import REPORT_AS_OF, Workload
from clinic_workload.sources.sinks import MergeLog, kept_folder
from clinic_workload.sources.tables import InputTables

CLOSURE_COLUMNS = ["week_dt", "department_id", "department_name", "user_id", "user_name",
                   "definition_id", "metric_def", "avg_close_time_sec", "avg_close_time_day",
                   "close_same_day", "close_three_day"]


def facts_for(tables, as_of=REPORT_AS_OF, weeks: DataFrame | None = None) -> DataFrame:
    """Weekly closure facts dated after the start of ``as_of``'s previous month."""
    after = reporting_window(as_of)[0]
    return closure.weekly_metric_facts(tables.metric_summaries,
                                       tables.metric_weeks if weeks is None else weeks,
                                       tables.metric_definitions, tables.employees,
                                       tables.departments, after)


def run_weekly_metric_facts(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Weekly closure-metric rows at department × user level since the start of last month, with lookups."""
    return facts_for(InputTables(spark, source_dir), as_of)


def run_closure_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean closure seconds and days and the one- and three-day flags for every weekly metric row."""
    weeks = InputTables(spark, source_dir).metric_weeks
    return closure.closure_thresholds(weeks).select(
        "sum_facts_id", "week_dt", "avg_close_time_sec", "avg_close_time_day",
        "close_same_day", "close_three_day")


def run_chart_closure_time_report(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The chart closure time report for the month before ``as_of``."""
    return closure.chart_closure_time(facts_for(InputTables(spark, source_dir), as_of))


def run_department_closure_weekly(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Pooled weekly closure days per department over its user-level rows."""
    facts = facts_for(InputTables(spark, source_dir), as_of)
    pooled = closure.pooled_closure(facts, ["department_id", "department_name", "week_dt"],
                                    F.countDistinct("user_id").alias("users"))
    return pooled.select("department_id", "department_name", "week_dt", "users", "samples",
                         "mean_close_days")


def deduplicated_closure_weeks(tables) -> DataFrame:
    """Weekly rows of closure summaries at department × user level, all weeks,
    exact repeats once (rows equal in summary and week are copies)."""
    summaries = closure.closure_summaries(tables.metric_summaries).select(
        "sum_facts_id", F.col("tier2_target_trans").alias("user_id"),
        F.col("tier1_target_trans").try_cast("bigint").alias("_department"))
    return (tables.metric_weeks.dropDuplicates(["sum_facts_id", "week_dt"])
            .join(summaries, "sum_facts_id", "inner"))


def run_closure_time_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled closure days per user and calendar month."""
    weeks = deduplicated_closure_weeks(InputTables(spark, source_dir))
    pooled = closure.pooled_closure(weeks.withColumn("month", month_start(F.col("week_dt"))),
                                    ["user_id", "month"])
    return pooled.select("user_id", "month", F.col("_rows").alias("weeks"), "samples",
                         "mean_close_days")


def run_approx_closure_quantiles(spark: SparkSession, source_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of weekly mean closure days per
    department (rank error at most 1/``accuracy`` of the group size)."""
    tables = InputTables(spark, source_dir)
    summaries = closure.closure_summaries(tables.metric_summaries).select(
        "sum_facts_id", F.col("tier1_target_trans").try_cast("bigint").alias("_department"))
    known = tables.departments.select(F.col("department_id").alias("_known"))
    values = (closure.closure_thresholds(tables.metric_weeks)
              .join(summaries, "sum_facts_id", "inner")
              .join(known, F.col("_department") == F.col("_known"), "left")
              .filter(F.col("avg_close_time_day").isNotNull())
              .select(F.col("_known").alias("department_id"), "avg_close_time_day"))
    quantiles = F.percentile_approx("avg_close_time_day", [0.5, 0.9], accuracy)
    return (values.groupBy("department_id")
            .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q"))
            .select("department_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def run_closure_time_forecast(spark: SparkSession, source_dir: str, horizon: int = 4) -> DataFrame:
    """Forecast each user's weekly mean closure days for the next weeks.

    The weekly series is the pooled closure mean per user and week. The
    forecast is a least-squares linear trend over all of the
    user's weeks (``regr_slope`` / ``regr_intercept`` on the week
    index), projected ``horizon`` weeks past the user's last week and floored
    at 0; a user with one week gets a flat forecast. Everything is grouped by
    user, so the work spreads over users.
    """
    weeks = deduplicated_closure_weeks(InputTables(spark, source_dir)).filter(F.col("user_id").isNotNull())
    series = closure.pooled_closure(weeks, ["user_id", "week_dt"]).filter(F.col("mean_close_days").isNotNull())
    x = (F.datediff(F.col("week_dt"), F.lit("2024-01-07")) / 7).cast("double")
    fit = series.withColumn("x", x).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("history_weeks"),
        F.max("week_dt").alias("last_week"),
        F.max("x").alias("last_x"),
        F.avg("mean_close_days").alias("mean_days"),
        F.expr("regr_slope(mean_close_days, x)").alias("slope"),
        F.expr("regr_intercept(mean_close_days, x)").alias("intercept"))
    step = F.col("step")
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    level = F.when(F.col("slope").isNull(), F.col("mean_days")).otherwise(
        F.col("intercept") + F.col("slope") * (F.col("last_x") + step))
    return ahead.select("user_id", F.date_add("last_week", step * 7).alias("week_dt"),
                        step.alias("weeks_ahead"), "history_weeks",
                        F.greatest(level, F.lit(0.0)).alias("forecast_close_days"))


def closure_rows(tables, weeks: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """Report rows (plus ``sum_facts_id``) of some weekly metric rows."""
    report = closure.closure_thresholds(facts_for(tables, as_of, weeks))
    return report.select("sum_facts_id", "week_dt", "department_id", "department_name", "user_id",
                         "user_name", "definition_id",
                         F.lit(closure.CLOSURE_METRIC_LABEL).alias("metric_def"),
                         "avg_close_time_sec", "avg_close_time_day", "close_same_day",
                         "close_three_day")


def run_closure_time_weekly_upsert(spark: SparkSession, source_dir: str, deliveries: int = 4,
                                   as_of=REPORT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Replay the weekly metric extract as ``deliveries`` successive deliveries
    in row order and merge each into the kept closure table by
    (sum_facts_id, week_dt). Merging delivery ``n`` again replaces only what
    delivery ``n`` wrote, so a rerun after a stop changes nothing."""
    tables = InputTables(spark, source_dir)
    base = output_dir or kept_folder(spark, "closure_time_weekly", source_dir)
    kept = MergeLog(spark, f"{base}/as_of-{as_date(as_of)}/in-{deliveries}", ["sum_facts_id", "week_dt"])
    for number, batch in in_deliveries(tables.metric_weeks, deliveries):
        kept.merge(closure_rows(tables, batch, as_of), number)
    return kept.read()


def run_closure_time_by_specialty(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Weekly closure days pooled by the roster specialty of each user's provider.

    Closure rows of the metric at department × user level (all weeks,
    repeats once) reach a specialty through the user's employee record and
    the provider roster for ``as_of``; users without a roster provider form
    the NULL specialty group. Per (specialty, week): users, samples and
    pooled mean days.
    """
    tables = InputTables(spark, source_dir)
    roster = Workload.for_month(tables, as_of).roster.select(F.col("prov_id").alias("_prov"), "specialty")
    accounts = tables.employees.select(F.col("user_id").alias("_user"), "prov_id")
    weeks = (deduplicated_closure_weeks(tables)
             .join(accounts, F.col("user_id") == F.col("_user"), "left")
             .join(roster, F.col("prov_id") == F.col("_prov"), "left"))
    pooled = closure.pooled_closure(weeks, ["specialty", "week_dt"], F.countDistinct("user_id").alias("users"))
    return pooled.select("specialty", "week_dt", "users", "samples", "mean_close_days")
