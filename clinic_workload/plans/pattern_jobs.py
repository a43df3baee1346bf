"""Patterns in how EHR activities follow each other and occur together.

Activity codes are a lookup of some dozen entries, so tables with a row per pair of
activities stay small however long the log is.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinic_workload.functions.numeric import ratio
from clinic_workload.plans.workload import REPORT_AS_OF, Workload
from clinic_workload.sources.tables import InputTables

HOUR_KEYS = ["activity_prov_id", "activity_date", "activity_hour"]


def main_activities(seconds: DataFrame) -> DataFrame:
    """The activity with the most active time of each provider-hour, the smaller id among equals.

    ``hour`` counts clock hours, so that neighbouring hours differ by 1 across midnight too.
    """
    used = (seconds.filter(F.col("activity_id").isNotNull()).groupBy(*HOUR_KEYS, "activity_id")
            .agg(F.sum("seconds").alias("seconds")).filter("seconds > 0"))
    most = F.max(F.struct("seconds", (-F.col("activity_id")).alias("id")))
    return used.groupBy(*HOUR_KEYS).agg((-most["id"]).alias("activity_id")).select(
        F.col("activity_prov_id").alias("prov_id"), "activity_id",
        (F.unix_date("activity_date") * 24 + F.col("activity_hour")).alias("hour"))


def long_run_shares(counts: np.ndarray) -> np.ndarray:
    """Shares of time in each state after very many steps, from a matrix of observed steps.

    Starts from the observed mix of states, to which a state without a step onward also
    returns. Each round averages a step with standing still, which keeps cycles from
    swinging for ever.
    """
    onward = counts.sum(axis=1, keepdims=True)
    mix = (counts.sum(axis=0) + onward[:, 0]) / (2 * counts.sum())
    step = np.where(onward > 0, counts / np.maximum(onward, 1), mix)
    shares, change = mix, 1.0
    while change > 1e-12:
        after = (shares + shares @ step) / 2
        shares, change = after, np.abs(after - shares).max()
    return shares


def run_activity_transitions(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Which EHR activity follows which from hour to hour, and the share of hours each takes in the long run.

    One row per pair of main activities seen in neighbouring hours of a provider:
    ``transitions``, their ``share`` of all steps from ``from_activity``, and
    ``long_run_share`` of ``to_activity``.
    """
    hours = main_activities(Workload.for_month(InputTables(spark, source_dir), as_of).seconds)
    following = hours.select("prov_id", (F.col("hour") - 1).alias("hour"), F.col("activity_id").alias("to_activity"))
    steps = (hours.withColumnRenamed("activity_id", "from_activity").join(following, ["prov_id", "hour"])
             .groupBy("from_activity", "to_activity").agg(F.count(F.lit(1)).alias("transitions"))
             .orderBy("from_activity", "to_activity").toPandas())
    states = np.union1d(steps.from_activity, steps.to_activity).astype(np.int64)
    counts = np.zeros((len(states), len(states)))
    counts[np.searchsorted(states, steps.from_activity), np.searchsorted(states, steps.to_activity)] = steps.transitions
    shares = long_run_shares(counts) if len(states) else np.empty(0)
    known = spark.createDataFrame(list(zip(states.tolist(), shares.tolist())), "to_activity long, long_run_share double")
    rows = [tuple(int(v) for v in row) for row in steps.itertuples(index=False)]
    total = F.sum("transitions").over(Window.partitionBy("from_activity"))
    return (spark.createDataFrame(rows, "from_activity long, to_activity long, transitions long")
            .withColumn("share", ratio(F.col("transitions"), total)).join(known, "to_activity")
            .select("from_activity", "to_activity", "transitions", "share", "long_run_share"))


def run_activity_combinations(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                              least_share: float = 0.25, most_items: int = 4) -> DataFrame:
    """Sets of two to ``most_items`` EHR activities that share at least ``least_share`` of all provider-days.

    ``lift`` compares a set's share of days with the share it would have if its activities
    were independent. Sets come from frequent-pattern mining over one row per provider-day.
    """
    seconds = Workload.for_month(InputTables(spark, source_dir), as_of).seconds
    days = (seconds.filter("activity_id is not null and seconds > 0").groupBy("activity_prov_id", "activity_date")
            .agg(F.collect_set("activity_id").alias("items")))
    total = days.count()
    found = FPGrowth(minSupport=least_share, itemsCol="items").fit(days).freqItemsets.withColumn(
        "items", F.array_sort("items"))
    single = {r["items"][0]: r.freq / total for r in found.filter(F.size("items") == 1).collect()}
    shares = F.create_map(*[F.lit(v) for pair in single.items() for v in pair]) if single else F.lit(None).cast(
        "map<bigint,double>")
    expected = F.aggregate("items", F.lit(1.0), lambda product, item: product * F.element_at(shares, item))
    share = F.col("freq") / F.lit(max(total, 1))
    return found.filter(F.size("items").between(2, most_items)).select(
        F.col("items").alias("activities"), F.col("freq").alias("provider_days"), share.alias("share"),
        (share / expected).alias("lift"))
