"""The provider roster every hourly measure is reported for.

A provider is on the roster when it has a first or second specialty line, is
active (status 1) and is an internal referral source (1). Roster rows carry
the grouped provider type, the login of the provider's user account and the
names of specialty lines 1 and 2.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_workload.functions.dates import add_months
from clinic_workload.functions.text import loose_isin, normalized

NO_SUBSPECIALTY = "(None Listed)"

# Provider types grouped as advanced practice providers, and the fellow
# spelling; compared ignoring case and trailing spaces.
APP_TYPES = ("Physician Assistant", "Nurse Practitioner")
FELLOW_TYPE = "FELLOW"

# Activity ids of the three summary measures of the hourly report.
SCHEDULED_ID, ACTIVE_ID, AFTER_HOURS_ID = -999, -998, -997
SUMMARY_IDS = (SCHEDULED_ID, ACTIVE_ID, AFTER_HOURS_ID)


def specialty_pivot(provider_specialties: DataFrame, specialties: DataFrame) -> DataFrame:
    """Specialty names of lines 1 and 2 side by side, one row per provider.

    The greatest name wins when a line repeats; a missing second line reads
    ``(None Listed)``. The code list is a fixed-size lookup, so it is
    broadcast.
    """
    named = (provider_specialties
             .filter(F.col("line").isin(1, 2))
             .join(specialties, "specialty_c", "left")
             .select("prov_id", "line", "name"))
    pivoted = named.groupBy("prov_id").pivot("line", [1, 2]).agg(F.max("name"))
    return pivoted.select(
        "prov_id",
        F.col("1").alias("specialty"),
        F.coalesce(F.col("2"), F.lit(NO_SUBSPECIALTY)).alias("subspecialty"),
    )


def grouped_provider_type(prov_type) -> object:
    return (F.when(loose_isin(prov_type, APP_TYPES), F.lit("APP"))
            .when(normalized(prov_type) == F.lit(FELLOW_TYPE), F.lit("Fellow"))
            .otherwise(prov_type))


def provider_roster(providers: DataFrame, pivoted: DataFrame, employees: DataFrame) -> DataFrame:
    """Active internal providers with a specialty line 1 or 2."""
    active = providers.filter((F.col("active_status_c") == 1) & (F.col("referral_source_type_c") == 1))
    logins = employees.select(F.col("user_id").alias("_login_user"), "system_login")
    return (pivoted.join(active, "prov_id", "inner")
            .join(logins, F.col("user_id") == F.col("_login_user"), "left")
            .select("prov_id", "prov_name",
                    grouped_provider_type(F.col("prov_type")).alias("prov_type"),
                    "user_id", F.col("system_login").alias("user_name"),
                    "specialty", "subspecialty"))


def zero_padding(roster: DataFrame, window_end: dt.date) -> DataFrame:
    """Six zero-pad keys per roster provider.

    Pads sit on the window end and one calendar month earlier, for each of
    the three summary measures, so every provider shows up in downstream
    dashboards even in a month without schedule or activity. The roster has
    one row per provider, so the keys are distinct without a shuffle.
    """
    pad_dates = [window_end, add_months(window_end, -1)]
    return roster.select(
        "prov_id", "user_id",
        F.explode(F.array(*[F.lit(d) for d in pad_dates])).alias("pad_date"),
    ).select("prov_id", "user_id", "pad_date",
             F.explode(F.array(*[F.lit(i) for i in SUMMARY_IDS])).alias("pad_activity_id"))
