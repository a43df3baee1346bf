"""Ambient utilization maintained while encounters and sessions stream in.

Encounters and ambient sessions arrive as two streams, in any relative order: a session
may land long before or after its encounter. Every micro-batch's encounter ids are kept in
hash buckets, and a batch reads only the buckets it touches. An encounter counts in the
batch that first brings it, and its use in the batch that completes the pair, so each
batch adds its own changes per provider-week and earlier ones stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_workload.functions.numeric import ratio
from clinic_workload.operators.adoption import eligible_encounters
from clinic_workload.plans.adoption_jobs import REPORT_COLUMNS
from clinic_workload.sources.sinks import DELIVERY, replace_partition, replace_table
from clinic_workload.sources.tables import InputTables
from clinic_workload.streaming.runner import landing_glob, read_stream, run_until_caught_up, stream_home

#: Hash buckets of encounter ids; each delivery writes a file to every bucket it touches.
BUCKETS = 64
SEEN = "pat_enc_csn_id long, visit_prov_id string, week_start date, is_session boolean, bucket int, _delivery int"
CHANGES = "visit_prov_id string, week_start date, encounters long, amb_encounters long, _delivery int"


def arrivals(encounters: DataFrame, sessions: DataFrame) -> DataFrame:
    """One stream of both extracts: eligible encounters with provider and week, and sessions' encounter ids."""
    visits = eligible_encounters(encounters).select(
        "pat_enc_csn_id", "visit_prov_id", "week_start", F.lit(False).alias("is_session"))
    return visits.unionByName(sessions.select("pat_enc_csn_id", F.lit(True).alias("is_session")),
                              allowMissingColumns=True)


def touched_rows(spark: SparkSession, seen_path: str, batch_id: int) -> DataFrame:
    """All rows seen up to a batch in the buckets that it touches."""
    seen = spark.read.schema(SEEN).parquet(seen_path)
    buckets = seen.filter(F.col(DELIVERY) == batch_id).select("bucket").distinct().collect()
    return seen.filter((F.col(DELIVERY) <= batch_id) & F.col("bucket").isin([b.bucket for b in buckets]))


def changes(seen: DataFrame, batch_id: int) -> DataFrame:
    """What a batch adds to the encounters of each provider-week, and to those with a session."""
    delivery = F.col(DELIVERY)
    first = seen.groupBy("pat_enc_csn_id").agg(
        F.min(F.when(~F.col("is_session"), F.struct(delivery, "visit_prov_id", "week_start"))).alias("visit"),
        F.min(F.when(F.col("is_session"), delivery)).alias("session"))
    arrived = F.col(f"visit.{DELIVERY}")
    new, used = arrived == batch_id, F.greatest(arrived, "session") == batch_id
    return (first.filter("visit is not null")
            .groupBy("visit.visit_prov_id", "visit.week_start")
            .agg(F.count_if(new).alias("encounters"), F.count_if(used & F.col("session").isNotNull())
                 .alias("amb_encounters")).filter("encounters > 0 or amb_encounters > 0"))


def run_stream_ambient_utilization(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """The ambient utilization report kept current from streamed encounters and sessions."""
    enc_landing = landing_glob(source_dir, "encounters")
    ses_landing = landing_glob(source_dir, "ambient_sessions")
    home = stream_home(spark, "ambient_utilization", enc_landing + "|" + ses_landing, output_dir)
    seen_path, changes_path = f"{home}/seen", f"{home}/changes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("pat_enc_csn_id"), F.lit(BUCKETS)).cast("int")
        replace_table(batch.distinct().withColumn("bucket", bucket).repartition("bucket"),
                      f"{seen_path}/{DELIVERY}={batch_id}", ["bucket"])
        replace_partition(changes(touched_rows(spark, seen_path, batch_id), batch_id), changes_path,
                          **{DELIVERY: batch_id})

    stream = arrivals(read_stream(spark, "encounters", enc_landing, files_per_batch),
                      read_stream(spark, "ambient_sessions", ses_landing, files_per_batch))
    run_until_caught_up(stream, handle, f"{home}/checkpoint")
    names = InputTables(spark, source_dir).providers.select(F.col("prov_id").alias("visit_prov_id"), "prov_name")
    weeks = (spark.read.schema(CHANGES).parquet(changes_path).groupBy("visit_prov_id", "week_start")
             .agg(F.sum("amb_encounters").alias("total_amb_encounters"), F.sum("encounters").alias("total_encounters"))
             .filter("total_amb_encounters > 0"))
    return (weeks.join(names, "visit_prov_id", "left")
            .withColumn("perc", ratio(F.col("total_amb_encounters"), F.col("total_encounters")))
            .select(*REPORT_COLUMNS))
