"""Declared schemas of the twelve input extracts.

Every job reads its inputs with these schemas and refuses a file whose column
is missing or has another type (see :mod:`clinic_workload.sources.tables`).
Timestamps are zoneless local wall-clock times (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, I, L = StringType(), IntegerType(), LongType()
TS, D = TimestampNTZType(), DateType()

SCHEMAS: dict[str, StructType] = {
    "providers": _schema(("prov_id", S), ("prov_name", S), ("prov_type", S), ("user_id", S),
                         ("active_status_c", I), ("referral_source_type_c", I)),
    "provider_specialties": _schema(("prov_id", S), ("line", I), ("specialty_c", I)),
    "specialties": _schema(("specialty_c", I), ("name", S)),
    "employees": _schema(("user_id", S), ("prov_id", S), ("name", S), ("system_login", S)),
    "departments": _schema(("department_id", L), ("department_name", S)),
    "slots": _schema(("prov_id", S), ("department_id", L), ("slot_begin_time", TS),
                     ("slot_length", I), ("appt_number", I), ("day_held_yn", S),
                     ("time_held_yn", S), ("day_unavail_yn", S), ("time_unavail_yn", S)),
    "activity_log": _schema(("user_id", S), ("activity_hour_dttm", TS), ("activity_id", L),
                            ("workspace_subkind", S), ("number_of_seconds_active", I)),
    "encounters": _schema(("pat_enc_csn_id", L), ("visit_prov_id", S), ("department_id", L),
                          ("effective_date_dt", D), ("enc_type_c", S)),
    "ambient_sessions": _schema(("pat_enc_csn_id", L), ("line", I), ("session_id", S),
                                ("session_start_dttm", TS), ("session_status", S)),
    "metric_summaries": _schema(("sum_facts_id", L), ("definition_id", L),
                                ("compld_sum_level", S), ("tier1_target_trans", S),
                                ("tier2_target_trans", S)),
    "metric_weeks": _schema(("sum_facts_id", L), ("week_dt", D), ("sum_week", DecimalType(18, 2)),
                            ("sample_size_week", DecimalType(18, 2))),
    "metric_definitions": _schema(("definition_id", L), ("metric_name", S)),
}

# Tables whose size does not grow with the data (code lists and lookups of a
# few hundred rows). Only these are ever hinted for broadcast; every other
# lookup is left to Spark's size-checked automatic broadcast.
FIXED_SIZE_TABLES = frozenset({"specialties", "departments", "metric_definitions"})
