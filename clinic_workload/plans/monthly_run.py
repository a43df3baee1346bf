"""The monthly run: all three reports for one reporting date.

Each report is written to its own table, partitioned by ``as_of``; a run
replaces only its own ``as_of`` partition, so rerunning a month (for example
after a stop) leaves the same tables and touches no other month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_workload.functions.dates import as_date, reporting_window
from clinic_workload.operators import adoption, closure
from clinic_workload.plans.closure_jobs import facts_for
from clinic_workload.plans.hourly import hourly_activity_report
from clinic_workload.plans.workload import REPORT_AS_OF, Workload
from clinic_workload.sources.sinks import kept_folder, read_kept, replace_partition
from clinic_workload.sources.tables import InputTables


def monthly_reports(tables, as_of=REPORT_AS_OF) -> dict[str, DataFrame]:
    return {
        "hourly_activity": hourly_activity_report(Workload.for_month(tables, as_of)),
        "chart_closure_time": closure.chart_closure_time(facts_for(tables, as_of)),
        "ambient_utilization": adoption.ambient_utilization(tables.encounters, tables.ambient_sessions,
                                                            tables.providers),
    }


def run_monthly_reports(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                        output_dir: str | None = None) -> DataFrame:
    """Write the three reports for ``as_of`` and return their row counts."""
    base = output_dir or kept_folder(spark, "reports", source_dir)
    day = as_date(as_of)
    counts = []
    for name, report in monthly_reports(InputTables(spark, source_dir), day).items():
        path = f"{base}/{name}"
        replace_partition(report, path, as_of=day)
        written = read_kept(spark, path).filter(F.col("as_of") == F.lit(day))
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def run_site_reports(spark: SparkSession, source_dir: str, as_of=None, metric_id: int = closure.CLOSURE_METRIC_ID,
                     level: str = closure.DEPARTMENT_USER_LEVEL, pilot_start=adoption.PILOT_START,
                     visit_types=adoption.PILOT_VISIT_TYPES, hourly_table: str = "site_hourly_activity",
                     closure_table: str = "site_closure_time", ambient_table: str = "site_ambient_utilization",
                     output_dir: str | None = None) -> DataFrame:
    """The three reports with a site's own settings, each written to a named table.

    Without ``as_of`` the reports cover the month before today. Tables are registered
    in the session's catalog and stored under ``output_dir``; each run replaces all that
    they held. Returns each table's row count and first and last date.
    """
    tables = InputTables(spark, source_dir)
    day = dt.date.today() if as_of is None else as_date(as_of)
    facts = closure.weekly_metric_facts(tables.metric_summaries, tables.metric_weeks, tables.metric_definitions,
                                        tables.employees, tables.departments, reporting_window(day)[0],
                                        metric_id, level)
    reports = [
        ("hourly_activity", hourly_table, "activity_date", hourly_activity_report(Workload.for_month(tables, day))),
        ("chart_closure_time", closure_table, "week_dt", closure.chart_closure_time(facts)),
        ("ambient_utilization", ambient_table, "week_start",
         adoption.ambient_utilization(tables.encounters, tables.ambient_sessions, tables.providers,
                                      as_date(pilot_start), visit_types)),
    ]
    base, rows = output_dir or kept_folder(spark, "site_reports", source_dir), None
    for name, table, date, report in reports:
        report.write.mode("overwrite").format("parquet").option("path", f"{base}/{table}").saveAsTable(table)
        row = spark.table(table).agg(F.count(F.lit(1)).alias("rows"), F.min(date).alias("first_date"),
                                     F.max(date).alias("last_date"))
        row = row.select(F.lit(name).alias("report"), F.lit(table).alias("table_name"), "*")
        rows = row if rows is None else rows.unionByName(row)
    return rows
