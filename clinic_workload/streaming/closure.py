"""Closure-time rows kept by summary and week while weekly metric rows stream in.

Weekly metric rows may be re-sent; rows equal in (summary, week) are the
same row, so each micro-batch's report rows simply overwrite their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinic_workload.functions.dates import as_date
from clinic_workload.plans.closure_jobs import closure_rows
from clinic_workload.plans.workload import REPORT_AS_OF
from clinic_workload.sources.sinks import MergeLog
from clinic_workload.sources.tables import InputTables
from clinic_workload.streaming.runner import landing_glob, read_stream, run_until_caught_up, stream_home


def run_stream_closure_time(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                            output_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Closure-time rows by summary and week, upserted as weekly metric rows stream in."""
    tables = InputTables(spark, source_dir)
    landing = landing_glob(source_dir, "metric_weeks")
    home = stream_home(spark, "closure_time", landing, output_dir, as_of=as_date(as_of))
    kept = MergeLog(spark, f"{home}/table", ["sum_facts_id", "week_dt"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept.merge(closure_rows(tables, batch, as_of), batch_id)

    run_until_caught_up(read_stream(spark, "metric_weeks", landing, files_per_batch), handle,
                        f"{home}/checkpoint")
    return kept.read()
