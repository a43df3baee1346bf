"""Ambient documentation adoption: eligible encounters and session use.

An encounter counts when it is one of the pilot's visit types and falls on
or after the pilot start; it "used ambient documentation" when at least one
ambient session row points at it, whatever the session's status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_workload.functions.dates import week_start_sunday
from clinic_workload.functions.numeric import ratio

# First day of the ambient documentation pilot and the visit types it covers
# (office visit and the two video/telehealth visit types).
PILOT_START = dt.date(2024, 3, 5)
PILOT_VISIT_TYPES = ("101", "2562", "2561")


def eligible_encounters(encounters: DataFrame, since: dt.date = PILOT_START,
                        types=PILOT_VISIT_TYPES) -> DataFrame:
    """Encounters of ``types`` (trailing spaces ignored) on or after ``since``."""
    wanted = [t.rstrip(" ") for t in types]
    return (encounters
            .filter((F.col("effective_date_dt") >= F.lit(since))
                    & F.rtrim(F.col("enc_type_c")).isin(wanted))
            .withColumn("week_start", week_start_sunday(F.col("effective_date_dt"))))


def session_encounters(ambient_sessions: DataFrame) -> DataFrame:
    """Distinct encounter ids with at least one session row.

    Deduplicating here, with a map-side partial aggregate, means the later
    join cannot fan out and both counts become plain counts.
    """
    return ambient_sessions.select("pat_enc_csn_id").distinct().withColumn("_used", F.lit(1))


def flag_ambient_use(encounters: DataFrame, ambient_sessions: DataFrame) -> DataFrame:
    """Encounters with ``ambient_used`` = 1 when a session exists, else 0."""
    return (encounters.join(session_encounters(ambient_sessions), "pat_enc_csn_id", "left")
            .withColumn("ambient_used", F.coalesce(F.col("_used"), F.lit(0)))
            .drop("_used"))


def utilization(flagged: DataFrame, keys: list) -> DataFrame:
    """Per group: encounters with a session, all encounters, and their share.

    Encounter ids are unique, so counting rows counts distinct encounters.
    """
    return (flagged.groupBy(*keys)
            .agg(F.sum("ambient_used").cast("bigint").alias("total_amb_encounters"),
                 F.count(F.lit(1)).alias("total_encounters"))
            .withColumn("perc", ratio(F.col("total_amb_encounters"), F.col("total_encounters"))))


def ambient_utilization(encounters: DataFrame, ambient_sessions: DataFrame, providers: DataFrame,
                        since: dt.date = PILOT_START, types=PILOT_VISIT_TYPES) -> DataFrame:
    """Per visit provider and Sunday week: ambient share, weeks with use only,
    highest share first."""
    flagged = flag_ambient_use(eligible_encounters(encounters, since, types), ambient_sessions)
    weekly = utilization(flagged, ["visit_prov_id", "week_start"]).filter(F.col("total_amb_encounters") > 0)
    names = providers.select(F.col("prov_id").alias("_prov"), "prov_name")
    return (weekly.join(names, F.col("visit_prov_id") == F.col("_prov"), "left")
            .select("visit_prov_id", "prov_name", "week_start", "total_amb_encounters",
                    "total_encounters", "perc")
            .orderBy(F.col("perc").desc()))
