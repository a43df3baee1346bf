"""The provider roster as it was at any time, from successive full deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinic_workload.sources.sinks import read_kept, replace_partition

ROSTER = ["prov_name", "prov_type", "user_id", "user_name", "specialty", "subspecialty"]


def keep_roster(roster: DataFrame, path: str, delivered: dt.date) -> None:
    """Adds a full roster to the kept table at ``path``; the same delivery again replaces itself."""
    replace_partition(roster.select("prov_id", *ROSTER), path, delivered=delivered.isoformat())


def roster_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per provider and unbroken run of deliveries in which nothing about it changed.

    ``valid_from`` is the run's first delivery and ``valid_to`` the first one after it, NULL
    for those on the latest roster. Texts are compared exactly, and NULL equals NULL.
    """
    kept = read_kept(spark, path).withColumn("delivered", F.col("delivered").cast("date"))
    # One row per delivery.
    dates = kept.select("delivered").distinct().select(
        "delivered", F.row_number().over(Window.orderBy("delivered")).alias("_number"))
    in_order = Window.partitionBy("prov_id").orderBy("_number")
    entry = F.struct(*ROSTER)
    goes_on = F.lag(entry).over(in_order).eqNullSafe(entry) & (F.lag("_number").over(in_order) == F.col("_number") - 1)
    runs = (kept.join(dates, "delivered").withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("_run", F.sum("_new").over(in_order)).groupBy("prov_id", "_run", *ROSTER)
            .agg(F.min("delivered").alias("valid_from"), (F.max("_number") + 1).alias("_number")))
    return (runs.join(dates.withColumnRenamed("delivered", "valid_to"), "_number", "left")
            .select("prov_id", *ROSTER, "valid_from", "valid_to"))
