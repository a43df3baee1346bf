"""Chart closure time from the pre-aggregated weekly metric tables.

Each weekly metric row carries the total seconds to close encounters and the
number of encounters (sample size) for one summary; a summary at level
``3^5`` is one department × user pair. The weekly mean is derived at read
time; the same-day and three-day flags test that weekly mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Metric "Close Patient Office Visits Promptly" and its department × user level.
CLOSURE_METRIC_ID = 50019
DEPARTMENT_USER_LEVEL = "3^5"
CLOSURE_METRIC_LABEL = "Avg Time (sec) to Closed Enc"
SECONDS_PER_DAY = 86400
THRESHOLD_DAYS = (1, 3)


def closure_summaries(metric_summaries: DataFrame, definition_id: int = CLOSURE_METRIC_ID,
                      level: str = DEPARTMENT_USER_LEVEL) -> DataFrame:
    """Summaries of one metric at one level (level compared without trailing spaces)."""
    return metric_summaries.filter((F.col("definition_id") == definition_id)
                                   & (F.rtrim(F.col("compld_sum_level")) == F.lit(level.rstrip(" "))))


def weekly_metric_facts(metric_summaries: DataFrame, metric_weeks: DataFrame,
                        metric_definitions: DataFrame, employees: DataFrame, departments: DataFrame,
                        after: dt.date, definition_id: int = CLOSURE_METRIC_ID,
                        level: str = DEPARTMENT_USER_LEVEL) -> DataFrame:
    """Weekly rows of the metric dated strictly after ``after``, with lookups.

    Tier 1 resolves to a department (its id read as a number), tier 2 to a
    user; unmatched lookups give NULL. Repeated weekly rows are kept.
    Definitions and departments are fixed-size code lists and are broadcast;
    the employee lookup is left to Spark's size-checked join choice.
    """
    summaries = closure_summaries(metric_summaries, definition_id, level).select(
        "sum_facts_id", F.col("definition_id").alias("_definition"),
        F.col("tier1_target_trans").try_cast("bigint").alias("_department"),
        F.col("tier2_target_trans").alias("_user"))
    weeks = metric_weeks.filter(F.col("week_dt") > F.lit(after))
    users = employees.select(F.col("user_id"), F.col("name").alias("user_name"))
    return (weeks.join(summaries, "sum_facts_id", "inner")
            .join(metric_definitions.select("definition_id"),
                  F.col("_definition") == F.col("definition_id"), "left")
            .join(users, F.col("_user") == F.col("user_id"), "left")
            .join(departments.select("department_id", "department_name"),
                  F.col("_department") == F.col("department_id"), "left")
            .select("sum_facts_id", "week_dt", "definition_id", "department_id", "department_name",
                    "user_id", "user_name", "sum_week", "sample_size_week"))


def mean_close_seconds(sum_week, sample_size):
    """Mean seconds as a double; NULL for NULL input or a zero sample size."""
    return F.try_divide(sum_week.cast("double"), sample_size.cast("double"))


def closure_thresholds(facts: DataFrame, days=THRESHOLD_DAYS) -> DataFrame:
    """Adds mean seconds, mean days and one 0/1 flag per day threshold.

    Means are double divisions (seconds per sample, then per 86400); the
    flags test the mean in days and are 0 when it is NULL.
    """
    seconds = mean_close_seconds(F.col("sum_week"), F.col("sample_size_week"))
    in_days = seconds / F.lit(float(SECONDS_PER_DAY))
    flags = [F.when(in_days <= F.lit(float(limit)), F.lit(1)).otherwise(F.lit(0)).alias(name)
             for limit, name in zip(days, ("close_same_day", "close_three_day"))]
    return facts.select("*", seconds.alias("avg_close_time_sec"), in_days.alias("avg_close_time_day"), *flags)


def chart_closure_time(facts: DataFrame, label: str = CLOSURE_METRIC_LABEL) -> DataFrame:
    """The closure-time report columns from weekly metric facts."""
    return closure_thresholds(facts).select(
        "week_dt", "department_id", "department_name", "user_id", "user_name", "definition_id",
        F.lit(label).alias("metric_def"), "avg_close_time_sec", "avg_close_time_day",
        "close_same_day", "close_three_day")


def pooled_closure(facts: DataFrame, keys: list, *extra) -> DataFrame:
    """Pooled mean days per group: total seconds / total samples / 86400.

    Only rows with a known total and a positive sample size take part;
    ``extra`` aggregate columns are computed in the same pass.
    """
    usable = facts.filter(F.col("sum_week").isNotNull() & (F.col("sample_size_week") > 0))
    return (usable.groupBy(*keys)
            .agg(F.sum("sum_week").alias("_seconds"),
                 F.sum("sample_size_week").cast(DecimalType(28, 2)).alias("samples"),
                 F.count(F.lit(1)).alias("_rows"), *extra)
            .withColumn("mean_close_days",
                        F.try_divide(F.col("_seconds").cast("double"),
                                     F.col("samples").cast("double")) / SECONDS_PER_DAY))
