"""EHR activity: active minutes per provider-hour, by activity and class.

Audit rows reach a provider through the employee record of their user
account (``employees.prov_id``); several accounts of one provider add up.
Seconds are summed as integers and converted to minutes once, at the end;
per-class totals are rolled up from the per-activity integer sums, so both
measures come from one scan of the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_workload.functions.dates import in_window
from clinic_workload.functions.numeric import minutes_from_seconds
from clinic_workload.functions.text import AMBULATORY_PREFIXES, workspace_class

GROUP = ["activity_prov_id", "activity_date", "activity_hour"]


def workspace_classes(activity_log: DataFrame, prefixes=AMBULATORY_PREFIXES) -> DataFrame:
    """Each distinct workspace subkind (NULL included) with its class and row count."""
    return (activity_log.groupBy("workspace_subkind").agg(F.count(F.lit(1)).alias("rows"))
            .select("workspace_subkind",
                    workspace_class(F.col("workspace_subkind"), prefixes).alias("activity_type"),
                    "rows"))


def provider_accounts(employees: DataFrame, roster: DataFrame) -> DataFrame:
    """User accounts linked to a roster provider: (user_id, prov_id)."""
    return (employees.filter(F.col("prov_id").isNotNull())
            .select("user_id", "prov_id")
            .join(roster.select("prov_id"), "prov_id", "left_semi"))


def linked_activity(activity_log: DataFrame, employees: DataFrame, roster: DataFrame,
                    start: dt.date | None, end: dt.date | None,
                    prefixes=AMBULATORY_PREFIXES) -> DataFrame:
    """Active seconds of roster providers, keyed by provider, date, hour,
    activity and class (one row per audit row).

    The window bound is a timestamp range pushed to the scan; pass ``None``
    for both ends to take every row. Spark chooses how to join the account
    lookup from its measured size, and splits an account that holds a large
    share of the log.
    """
    log = activity_log
    if start is not None:
        log = log.filter(in_window(F.col("activity_hour_dttm"), start, end))
    joined = log.join(provider_accounts(employees, roster), "user_id", "inner")
    ts = F.col("activity_hour_dttm")
    return joined.select(F.col("prov_id").alias("activity_prov_id"),
                         F.to_date(ts).alias("activity_date"),
                         F.hour(ts).alias("activity_hour"),
                         F.col("activity_id"),
                         workspace_class(F.col("workspace_subkind"), prefixes).alias("activity_type"),
                         F.col("number_of_seconds_active").alias("seconds"))


def activity_seconds(activity_log: DataFrame, employees: DataFrame, roster: DataFrame,
                     start: dt.date | None, end: dt.date | None,
                     prefixes=AMBULATORY_PREFIXES) -> DataFrame:
    """Integer active seconds per roster provider, date, hour, activity and class.

    ``seconds`` is the plain sum (NULL when every value is NULL).
    """
    return (linked_activity(activity_log, employees, roster, start, end, prefixes)
            .groupBy(*GROUP, "activity_id", "activity_type")
            .agg(F.sum("seconds").alias("seconds")))


def activity_minutes(seconds: DataFrame) -> DataFrame:
    """Minutes per provider, date, hour, activity id (NULL kept) and class."""
    return seconds.select(*GROUP, "activity_id", "activity_type",
                          minutes_from_seconds(F.coalesce(F.col("seconds"), F.lit(0))).alias("active_minutes"))


def active_seconds(seconds: DataFrame) -> DataFrame:
    """Sum seconds (of log rows or of activities) per provider, date, hour and class."""
    return (seconds.groupBy(*GROUP, "activity_type")
            .agg(F.coalesce(F.sum("seconds"), F.lit(0)).alias("seconds")))


def active_minutes(seconds: DataFrame) -> DataFrame:
    """Active minutes per provider, date, hour and class; 0 when all NULL."""
    return active_seconds(seconds).select(*GROUP, "activity_type",
                                          minutes_from_seconds(F.col("seconds")).alias("active_minutes"))


def scheduled_hours(scheduled: DataFrame) -> DataFrame:
    """Provider hours holding positive scheduled minutes, keyed like activity."""
    return (scheduled.filter(F.col("scheduled_minutes") > 0)
            .select(F.col("prov_id").alias("activity_prov_id"),
                    F.col("scheduled_date").alias("activity_date"),
                    F.col("scheduled_hour").alias("activity_hour")))


def after_hours_minutes(active: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Active-minute rows whose hour has no positive scheduled minutes."""
    return active.join(scheduled_hours(scheduled), GROUP, "left_anti")
