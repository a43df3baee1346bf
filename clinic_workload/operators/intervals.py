"""Time intervals joined and merged through the clock hours they touch.

An interval is listed once per clock hour, so "which slot holds this moment" is an
equality join on provider and hour, and overlaps are merged within one provider-hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinic_workload.operators.schedule import open_slot, slot_end

MINUTE = 60_000_000  # in microseconds
HOUR = 60 * MINUTE


def microseconds(moment: Column) -> Column:
    """Microseconds of a wall-clock time since 1970-01-01, in any session time zone."""
    minutes = clock_hour(moment).cast("bigint") * 60 + F.minute(moment)
    return minutes * MINUTE + (F.date_part(F.lit("SECOND"), moment) * 1_000_000).cast("bigint")


def clock_hour(moment: Column) -> Column:
    """Number of the clock hour since 1970-01-01 00:00."""
    return F.unix_date(F.to_date(moment)) * 24 + F.hour(moment)


def sessions_in_slots(sessions: DataFrame, slots: DataFrame) -> DataFrame:
    """The open slot in which each session began.

    ``sessions`` has one row per ``session_id`` with ``pat_enc_csn_id``, ``prov_id`` and
    ``session_start_dttm``. Repeated slot rows are one slot. Of several slots the one that
    begins last describes the session, then the shorter one, then the one with the smaller
    department. Sessions without a slot stay.
    """
    begin, length = F.col("slot_begin_time"), F.col("slot_length")
    hours = F.sequence(clock_hour(begin), clock_hour(slot_end(begin, length)))
    by_hour = slots.filter(open_slot() & (length > 0)).select(
        F.col("prov_id").alias("_prov"), begin.alias("_begin"), slot_end(begin, length).alias("_end"),
        # Ordered so that the greatest one is the one wanted.
        F.struct(begin.alias("begin"), (-length).alias("length"), (-F.col("department_id")).alias("department"))
        .alias("_slot"), F.explode(hours).alias("_hour"))
    start = F.col("session_start_dttm")
    held = ((F.col("prov_id") == F.col("_prov")) & (clock_hour(start) == F.col("_hour"))
            & (F.col("_begin") <= start) & (start < F.col("_end")))
    keys = ["session_id", "pat_enc_csn_id", "prov_id", "session_start_dttm"]
    found = (sessions.join(by_hour, held, "left").groupBy(*keys).agg(F.collect_set("_slot").alias("_slots"))
             .withColumn("_slot", F.array_max("_slots")))
    begin = F.col("_slot.begin")
    return found.select(*keys, F.size("_slots").cast("bigint").alias("matching_slots"),
                        begin.alias("slot_begin_time"), (-F.col("_slot.length")).alias("slot_length"),
                        (-F.col("_slot.department")).alias("department_id"),
                        F.floor((microseconds(start) - microseconds(begin)) / MINUTE).alias("minutes_into_slot"))


def merged_minutes(bookable: DataFrame) -> DataFrame:
    """Minutes of each provider-hour that at least one slot covers, beside the slots' own minutes.

    Slots follow their real interval across midnight. Within an hour they are taken in
    the order of their start, and each adds what lies beyond the end of all before it.
    """
    begin = microseconds(F.col("slot_begin_time"))
    spans = bookable.filter("slot_length > 0").select(
        "prov_id", begin.alias("begin"), (begin + F.col("slot_length").cast("bigint") * MINUTE).alias("end"))
    hour = F.col("hour")
    parts = (spans.withColumn("hour", F.explode(F.expr(f"sequence(begin div {HOUR}, (end - 1) div {HOUR})")))
             .select("prov_id", "hour", F.greatest("begin", hour * HOUR).alias("begin"),
                     F.least("end", (hour + 1) * HOUR).alias("end"))
             .groupBy("prov_id", "hour", "begin", "end").agg(F.count(F.lit(1)).alias("slots")))
    earlier = (Window.partitionBy("prov_id", "hour").orderBy("begin", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.greatest("begin", F.max("end").over(earlier))
    new = F.greatest(F.col("end") - reached, F.lit(0))
    return (parts.withColumn("_new", new).groupBy("prov_id", "hour")
            .agg((F.sum("_new") / MINUTE).alias("merged_minutes"),
                 (F.sum((F.col("end") - F.col("begin")) * F.col("slots")) / MINUTE).alias("slot_minutes"))
            .select("prov_id", F.date_from_unix_date(F.floor(hour / 24).cast("int")).alias("scheduled_date"),
                    F.pmod(hour, F.lit(24)).cast("int").alias("scheduled_hour"), "merged_minutes", "slot_minutes"))
