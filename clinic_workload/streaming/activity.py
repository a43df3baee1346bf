"""Active EHR minutes maintained while the activity log streams in.

Audit rows may arrive weeks after their hour; every row still counts. Each
micro-batch is summed once, on its own, and its sums are kept under the batch's
number, so replaying a batch rewrites the same values. After the last batch the new
sums are folded into the kept table, which has one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinic_workload.functions.dates import in_window, reporting_window, wall_clock
from clinic_workload.operators import activity
from clinic_workload.plans.hourly import hourly_activity_report
from clinic_workload.plans.workload import REPORT_AS_OF, REPORT_YEAR, Workload
from clinic_workload.sources.sinks import DELIVERY, Progress, read_kept, replace_partition, replace_table
from clinic_workload.sources.tables import InputTables
from clinic_workload.streaming.runner import landing_glob, read_stream, run_until_caught_up, stream_home

KEYS = ["activity_prov_id", "activity_date", "activity_hour", "activity_type"]
DETAIL_KEYS = [*KEYS, "activity_id"]
#: Rows of a landed file whose running maximum one task works out.
RANGE_ROWS = 1_000_000


def batch_seconds(batch: DataFrame, work: Workload, keys: list[str]) -> DataFrame:
    """Active seconds of one batch per ``keys``.

    Rows are summed per user account first, so an account that fills much of the
    log is a few rows by the time it is looked up.
    """
    per_account = (batch.filter(in_window(F.col("activity_hour_dttm"), work.start, work.end))
                   .groupBy("user_id", "activity_hour_dttm", "activity_id", "workspace_subkind")
                   .agg(F.sum("number_of_seconds_active").alias("number_of_seconds_active")))
    linked = activity.linked_activity(per_account, work.tables.employees, work.roster, None, None)
    return linked.groupBy(*keys).agg(F.sum("seconds").alias("seconds"))


def folded(spark: SparkSession, home: str, keys: list[str]) -> DataFrame:
    """The kept table after adding the sums of all batches since it was last written.

    Each version is a new partition; the record of the newest complete one is
    written last, so a stop in between only means folding again.
    """
    batches = read_kept(spark, f"{home}/batches")
    progress = Progress(spark, f"{home}/folded")
    through = int(progress.read() or -1)
    last = batches.agg(F.max(DELIVERY)).first()[0]
    if last is None:
        return batches.drop(DELIVERY)
    if last > through:
        rows = batches.filter(F.col(DELIVERY) > through).drop(DELIVERY)
        if through >= 0:
            rows = rows.unionByName(read_kept(spark, f"{home}/table/through={through}"))
        replace_partition(rows.groupBy(*keys).agg(F.sum("seconds").alias("seconds")), f"{home}/table", through=last)
        progress.record(str(last))
    return read_kept(spark, f"{home}/table/through={last}")


def streamed_seconds(spark: SparkSession, source_dir: str, work: Workload, home: str, keys: list[str],
                     files_per_batch: int | None) -> DataFrame:
    """Active seconds per ``keys`` over everything that has landed."""
    log = read_stream(spark, "activity_log", landing_glob(source_dir, "activity_log"), files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_partition(batch_seconds(batch, work, keys), f"{home}/batches", **{DELIVERY: batch_id})

    run_until_caught_up(log, handle, f"{home}/checkpoint")
    return folded(spark, home, keys)


def year_seconds(spark: SparkSession, source_dir: str, name: str, keys: list[str], year: int,
                 output_dir: str | None, files_per_batch: int | None) -> tuple[Workload, DataFrame]:
    work = Workload.for_year(InputTables(spark, source_dir), year)
    home = stream_home(spark, name, landing_glob(source_dir, "activity_log"), output_dir, year=year)
    return work, streamed_seconds(spark, source_dir, work, home, keys, files_per_batch)


def run_stream_active_minutes(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                              output_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Active minutes per provider-hour and class for the year, kept current from the streamed log."""
    _, seconds = year_seconds(spark, source_dir, "active_minutes", KEYS, year, output_dir, files_per_batch)
    return activity.active_minutes(seconds)


def run_stream_activity_minutes(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                                output_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Active minutes per provider-hour, activity and class for the year, kept current from the streamed log."""
    _, seconds = year_seconds(spark, source_dir, "activity_minutes", DETAIL_KEYS, year, output_dir,
                              files_per_batch)
    return activity.activity_minutes(seconds)


def run_stream_after_hours_minutes(spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                                   output_dir: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """After-hours minutes against the static schedule of the whole year."""
    work, seconds = year_seconds(spark, source_dir, "after_hours_minutes", KEYS, year, output_dir,
                                 files_per_batch)
    return activity.after_hours_minutes(activity.active_minutes(seconds), work.scheduled)


def run_stream_hourly_activity_report(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                                      output_dir: str | None = None,
                                      files_per_batch: int | None = None) -> DataFrame:
    """The month's hourly report kept current while activity rows stream in.

    The streamed log is kept as sums per provider-hour and activity. Each run
    brings them up to date and writes the report anew from them and the static
    schedule; the log itself is never read again.
    """
    start, end = reporting_window(as_of)
    work = Workload(InputTables(spark, source_dir), start, end)
    home = stream_home(spark, "hourly_activity", landing_glob(source_dir, "activity_log"), output_dir, month=start)
    seconds = streamed_seconds(spark, source_dir, work, home, DETAIL_KEYS, files_per_batch)
    replace_table(hourly_activity_report(work, seconds), f"{home}/report")
    return read_kept(spark, f"{home}/report")


def run_stream_late_activity_audit(spark: SparkSession, source_dir: str, late_hours: int = 24,
                                   output_dir: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Per activity date: rows, rows that arrived late, and the worst delay.

    A row is late when its hour is more than ``late_hours`` before the newest
    hour among all rows that arrived before it (files in arrival order, rows
    in file order). Files are cut into ranges of rows: the running maximum is
    worked out within each range and starts from the maximum of everything
    earlier, in the batch and in the batches before it. Per-date counts are kept
    per batch and added up at read time.
    """
    landing = landing_glob(source_dir, "activity_log")
    home = stream_home(spark, "late_activity_audit", landing, output_dir, late_hours=late_hours)
    ts, place = F.col("activity_hour_dttm"), ["_file", "_range"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = None
        if batch_id > 0:
            earlier = (read_kept(spark, f"{home}/counts").filter(F.col(DELIVERY) < batch_id)
                       .agg(F.max("newest")).first()[0])
        batch = batch.withColumn("_range", F.floor(F.col("_row") / RANGE_ROWS))
        before_range = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
        seeds = (batch.groupBy(*place).agg(F.max(ts).alias("_newest"))
                 .select(*place, F.max("_newest").over(before_range).alias("_seed")))
        in_range = Window.partitionBy(*place).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
        seed = F.col("_seed") if earlier is None else F.greatest(F.col("_seed"), wall_clock(earlier))
        rows = (batch.join(seeds, place)
                .withColumn("_newest", F.greatest(F.max(ts).over(in_range), seed))
                .withColumn("_late", F.col("_newest").isNotNull()
                            & (F.col("_newest") > ts + F.expr(f"INTERVAL {int(late_hours)} HOURS")))
                .withColumn("_delay", F.when(F.col("_late"), F.timestamp_diff("HOUR", ts, F.col("_newest")))))
        counts = rows.groupBy(F.to_date(ts).alias("activity_date")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("_late").cast("int")).cast("bigint").alias("late_rows"),
            F.max("_delay").alias("max_delay_hours"), F.max(ts).alias("newest"))
        replace_partition(counts, f"{home}/counts", **{DELIVERY: batch_id})

    stream = read_stream(spark, "activity_log", landing, files_per_batch, with_position=True)
    run_until_caught_up(stream, handle, f"{home}/checkpoint")
    return (read_kept(spark, f"{home}/counts").groupBy("activity_date")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.sum("late_rows").cast("bigint").alias("late_rows"),
                 F.max("max_delay_hours").cast("bigint").alias("max_delay_hours")))
