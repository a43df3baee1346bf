"""Reference SQL (DuckDB dialect) for workload summaries and diagnostics.

The summaries are stated over the hourly report of
:mod:`clinic_workload.plans.hourly_sql`; the diagnostics over the raw
inputs. The tests run each against its job and compare.
"""

from __future__ import annotations

from clinic_workload.plans.hourly_sql import ACTIVITY_CTES, END, REPORT_CTES, SLOT_CTES, START

TOTAL = "DECIMAL(27,6)"
ACTIVITY_CTES_FOR_PERIOD = ACTIVITY_CTES


def measure(measure_id: int, extra: str = "activity_type <> 'PAD'") -> str:
    return (f"CAST(coalesce(sum(CASE WHEN activity_id = {measure_id} AND {extra} "
            f"THEN activity_minutes END), 0) AS {TOTAL})")


PROVIDER_MONTH_WORKLOAD = f"""WITH {REPORT_CTES}
SELECT activity_prov_id, {measure(-999)} AS scheduled_minutes, {measure(-998)} AS active_minutes,
       {measure(-997)} AS after_hours_minutes, {measure(-998, "activity_type = 'AMB'")} AS amb_active_minutes
FROM report GROUP BY activity_prov_id"""

PROVIDER_DAY_WORKLOAD = f"""WITH {REPORT_CTES}
SELECT activity_prov_id, activity_date, {measure(-999)} AS scheduled_minutes,
       {measure(-998)} AS active_minutes, {measure(-997)} AS after_hours_minutes,
       CASE WHEN max(CASE WHEN activity_id = -999 THEN activity_minutes END) > 0 THEN 'Y' ELSE 'N' END
         AS clinic_day
FROM report WHERE activity_type <> 'PAD' GROUP BY 1, 2"""

TOP_ACTIVITIES_PER_PROVIDER = f"""WITH {REPORT_CTES},
per_activity AS (
  SELECT activity_prov_id, CAST(activity_id AS BIGINT) AS activity_id,
         CAST(sum(activity_minutes) AS {TOTAL}) AS minutes
  FROM report WHERE activity_id NOT IN (-999, -998, -997) AND activity_type <> 'PAD'
  GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY activity_prov_id ORDER BY minutes DESC, activity_id)
                 AS INTEGER) AS rank
  FROM per_activity)
SELECT activity_prov_id, rank, activity_id, minutes FROM ranked WHERE rank <= 5"""

MONTH_TOTALS = f"""{REPORT_CTES},
totals AS (
  SELECT activity_prov_id, {measure(-999)} AS scheduled_minutes, {measure(-998)} AS active_minutes,
         {measure(-997)} AS after_hours_minutes
  FROM report GROUP BY activity_prov_id),
joined AS (SELECT t.*, r.specialty, r.prov_type FROM totals t JOIN roster r ON r.prov_id = t.activity_prov_id)"""


def group_totals(key: str) -> str:
    return f"""WITH {MONTH_TOTALS}
SELECT {key}, CAST(count(*) AS BIGINT) AS providers,
       CAST(sum(scheduled_minutes) AS DECIMAL(37,6)) AS scheduled_minutes,
       CAST(sum(active_minutes) AS DECIMAL(37,6)) AS active_minutes,
       CAST(sum(after_hours_minutes) AS DECIMAL(37,6)) AS after_hours_minutes
FROM joined GROUP BY {key}"""


SPECIALTY_MONTH_WORKLOAD = group_totals("specialty")
PROVIDER_TYPE_MONTH_WORKLOAD = group_totals("prov_type")

WORKDAY_SPAN = f"""WITH {REPORT_CTES}
SELECT activity_prov_id, activity_date, min(activity_hour) AS first_hour, max(activity_hour) AS last_hour,
       CAST(count(DISTINCT activity_hour) AS INTEGER) AS active_hours,
       CAST(max(activity_hour) - min(activity_hour) + 1 AS INTEGER) AS span_hours,
       CAST(sum(activity_minutes) AS {TOTAL}) AS minutes
FROM report WHERE activity_id = -998 AND activity_type <> 'PAD' GROUP BY 1, 2"""

ORPHAN_ACTIVITY_USERS = """
SELECT user_id, CAST(count(*) AS BIGINT) AS "rows", CAST(sum(number_of_seconds_active) AS BIGINT) AS seconds,
       min(activity_hour_dttm) AS first_hour, max(activity_hour_dttm) AS last_hour
FROM activity_log WHERE user_id NOT IN (SELECT user_id FROM employees)
GROUP BY user_id"""

DUPLICATE_ACTIVITY_ROWS = """
SELECT user_id, activity_hour_dttm, activity_id, workspace_subkind, number_of_seconds_active,
       CAST(count(*) AS BIGINT) AS copies
FROM activity_log GROUP BY ALL HAVING count(*) > 1"""

ACTIVITY_ATTRIBUTION = f"""WITH {SLOT_CTES}
SELECT CASE WHEN e.user_id IS NULL THEN 'no_employee'
            WHEN e.prov_id IS NULL THEN 'no_provider'
            WHEN e.prov_id NOT IN (SELECT prov_id FROM roster) THEN 'not_on_roster'
            ELSE 'on_roster' END AS status,
       CAST(count(*) AS BIGINT) AS "rows", CAST(sum(a.number_of_seconds_active) AS BIGINT) AS seconds
FROM activity_log a LEFT JOIN employees e ON e.user_id = a.user_id
WHERE CAST(a.activity_hour_dttm AS DATE) BETWEEN DATE '{START}' AND DATE '{END}'
GROUP BY 1"""

SLOT_EXCLUSION_BREAKDOWN = f"""WITH {SLOT_CTES}
SELECT CASE WHEN s.prov_id NOT IN (SELECT prov_id FROM roster) THEN 'not_on_roster'
            WHEN CAST(s.slot_begin_time AS DATE) NOT BETWEEN DATE '{START}' AND DATE '{END}' THEN 'outside_window'
            WHEN s.appt_number IS NULL OR s.appt_number <> 0 THEN 'appointment_row'
            WHEN NOT (coalesce(upper(rtrim(s.day_held_yn)) = 'N', false)
                      AND coalesce(upper(rtrim(s.time_held_yn)) = 'N', false)
                      AND coalesce(upper(rtrim(s.day_unavail_yn)) = 'N', false)
                      AND coalesce(upper(rtrim(s.time_unavail_yn)) = 'N', false)) THEN 'held_or_unavailable'
            ELSE 'bookable' END AS reason,
       CAST(count(*) AS BIGINT) AS "rows"
FROM slots s GROUP BY 1"""

MIDNIGHT_LOST_MINUTES = f"""WITH {SLOT_CTES},
booked AS (
  SELECT prov_id, CAST(coalesce(sum(slot_length) FILTER (WHERE slot_length > 0), 0) AS BIGINT) AS booked_minutes,
         CAST(count(*) FILTER (WHERE slot_length > 0 AND hour(slot_end) < hour(slot_begin_time)) AS BIGINT)
           AS lost_slots
  FROM bookable GROUP BY prov_id),
split AS (SELECT prov_id, sum(scheduled_minutes) AS split_minutes FROM scheduled GROUP BY prov_id)
SELECT b.prov_id, b.booked_minutes, CAST(coalesce(s.split_minutes, 0) AS BIGINT) AS split_minutes,
       CAST(b.booked_minutes - coalesce(s.split_minutes, 0) AS BIGINT) AS lost_minutes, b.lost_slots
FROM booked b LEFT JOIN split s ON s.prov_id = b.prov_id"""

WEEKLY_REPORT = f"""{REPORT_CTES},
weekly AS (
  SELECT *, CAST(activity_date - CAST(dayofweek(activity_date) AS INTEGER) AS DATE) AS week_start
  FROM report WHERE activity_type <> 'PAD')"""

EHR_MINUTES_PER_SCHEDULED_HOUR = f"""WITH {WEEKLY_REPORT},
sums AS (
  SELECT activity_prov_id, week_start,
         CAST(coalesce(sum(activity_minutes) FILTER (WHERE activity_id = -999), 0) AS DOUBLE) / 60 AS scheduled_hours,
         CAST(coalesce(sum(activity_minutes) FILTER (WHERE activity_id = -998 AND activity_type = 'AMB'), 0)
              AS DOUBLE) AS amb_active_minutes
  FROM weekly GROUP BY 1, 2)
SELECT *, CASE WHEN scheduled_hours <> 0 THEN amb_active_minutes / scheduled_hours END AS minutes_per_hour
FROM sums"""

AFTER_HOURS_SHARE_WEEKLY = f"""WITH {WEEKLY_REPORT},
sums AS (
  SELECT activity_prov_id, week_start,
         CAST(sum(activity_minutes) FILTER (WHERE activity_id = -998) AS DOUBLE) AS active_minutes,
         CAST(coalesce(sum(activity_minutes) FILTER (WHERE activity_id = -997), 0) AS DOUBLE) AS after_hours_minutes
  FROM weekly GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE activity_id = -998) > 0)
SELECT *, CASE WHEN active_minutes <> 0 THEN after_hours_minutes / active_minutes END AS share FROM sums"""

HOURLY_ACTIVITY_WIDE = f"""WITH {REPORT_CTES}
SELECT activity_prov_id, activity_date, activity_hour, activity_type,
       max(activity_minutes) FILTER (WHERE activity_id = -999) AS scheduled_minutes,
       max(activity_minutes) FILTER (WHERE activity_id = -998) AS active_minutes,
       max(activity_minutes) FILTER (WHERE activity_id = -997) AS after_hours_minutes
FROM report WHERE activity_id IN (-999, -998, -997) AND activity_type <> 'PAD'
GROUP BY 1, 2, 3, 4"""

WORKLOAD_ROLLUP = f"""WITH {MONTH_TOTALS}
SELECT 2 AS level, specialty, prov_type, CAST(count(*) AS BIGINT) AS providers,
       CAST(sum(active_minutes) AS DECIMAL(37,6)) AS active_minutes,
       CAST(sum(after_hours_minutes) AS DECIMAL(37,6)) AS after_hours_minutes
FROM joined GROUP BY specialty, prov_type
UNION ALL
SELECT 1, specialty, NULL, CAST(count(*) AS BIGINT), CAST(sum(active_minutes) AS DECIMAL(37,6)),
       CAST(sum(after_hours_minutes) AS DECIMAL(37,6))
FROM joined GROUP BY specialty
UNION ALL
SELECT 0, NULL, NULL, CAST(count(*) AS BIGINT), CAST(sum(active_minutes) AS DECIMAL(37,6)),
       CAST(sum(after_hours_minutes) AS DECIMAL(37,6))
FROM joined"""

PROVIDER_PEER_RANK = f"""WITH {MONTH_TOTALS}
SELECT a.activity_prov_id AS prov_id, a.specialty, a.after_hours_minutes,
       CAST((SELECT count(*) FROM joined b WHERE b.specialty IS NOT DISTINCT FROM a.specialty) AS BIGINT) AS peers,
       CAST(1 + (SELECT count(*) FROM joined b WHERE b.specialty IS NOT DISTINCT FROM a.specialty
                 AND b.after_hours_minutes > a.after_hours_minutes) AS INTEGER) AS rank,
       CASE WHEN (SELECT count(*) FROM joined b WHERE b.specialty IS NOT DISTINCT FROM a.specialty) = 1 THEN 0.0
            ELSE (SELECT count(*) FROM joined b WHERE b.specialty IS NOT DISTINCT FROM a.specialty
                  AND b.after_hours_minutes > a.after_hours_minutes)::DOUBLE
                 / ((SELECT count(*) FROM joined b WHERE b.specialty IS NOT DISTINCT FROM a.specialty) - 1)
       END AS percent_rank
FROM joined a"""

AFTER_HOURS_BLOCKS = f"""WITH {REPORT_CTES},
hours AS (
  SELECT activity_prov_id, activity_date, activity_hour, sum(activity_minutes) AS minutes
  FROM report WHERE activity_id = -997 AND activity_type <> 'PAD' GROUP BY 1, 2, 3),
starts AS (
  SELECT h.* FROM hours h
  WHERE NOT EXISTS (SELECT 1 FROM hours p WHERE p.activity_prov_id = h.activity_prov_id
                    AND p.activity_date = h.activity_date AND p.activity_hour = h.activity_hour - 1)),
ends AS (
  SELECT h.* FROM hours h
  WHERE NOT EXISTS (SELECT 1 FROM hours n WHERE n.activity_prov_id = h.activity_prov_id
                    AND n.activity_date = h.activity_date AND n.activity_hour = h.activity_hour + 1)),
blocks AS (
  SELECT s.activity_prov_id, s.activity_date, s.activity_hour AS start_hour,
         (SELECT min(e.activity_hour) FROM ends e WHERE e.activity_prov_id = s.activity_prov_id
            AND e.activity_date = s.activity_date AND e.activity_hour >= s.activity_hour) AS end_hour
  FROM starts s)
SELECT b.activity_prov_id, b.activity_date, b.start_hour, b.end_hour,
       CAST(b.end_hour - b.start_hour + 1 AS INTEGER) AS hours,
       CAST((SELECT sum(h.minutes) FROM hours h WHERE h.activity_prov_id = b.activity_prov_id
               AND h.activity_date = b.activity_date
               AND h.activity_hour BETWEEN b.start_hour AND b.end_hour) AS {TOTAL}) AS minutes
FROM blocks b"""

WEEKDAY_HOUR_PROFILE = f"""WITH {SLOT_CTES}{ACTIVITY_CTES_FOR_PERIOD},
grid AS (
  SELECT CAST(dayofweek(CAST(d.range AS DATE)) + 1 AS INTEGER) AS weekday, c.h AS hour, count(*) AS days
  FROM range(DATE '{START}', DATE '{END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) d, clock c GROUP BY 1, 2),
sums AS (
  SELECT CAST(dayofweek(activity_date) + 1 AS INTEGER) AS weekday, activity_hour AS hour,
         CAST(sum(active_minutes) AS DOUBLE) AS minutes
  FROM active GROUP BY 1, 2)
SELECT g.weekday, g.hour, coalesce(s.minutes, 0.0) AS minutes,
       coalesce(s.minutes, 0.0) / (g.days * (SELECT count(*) FROM roster)) AS mean_minutes
FROM grid g LEFT JOIN sums s ON s.weekday = g.weekday AND s.hour = g.hour"""


def _quality_part(table: str, rule: str, bad: str, source: str | None = None) -> str:
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST({bad} AS BIGINT) AS bad_rows, "
            f"CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows_total FROM {source or table}")


QUALITY_TABLES = {"providers": "prov_id", "provider_specialties": "prov_id", "specialties": "specialty_c",
                  "employees": "user_id", "departments": "department_id", "slots": "prov_id",
                  "activity_log": "user_id", "encounters": "pat_enc_csn_id",
                  "ambient_sessions": "pat_enc_csn_id", "metric_summaries": "sum_facts_id",
                  "metric_weeks": "sum_facts_id", "metric_definitions": "definition_id"}
FLAG_OK = " AND ".join(f"coalesce(upper(rtrim({c})) IN ('Y', 'N'), false)"
                       for c in ("day_held_yn", "time_held_yn", "day_unavail_yn", "time_unavail_yn"))

INPUT_QUALITY_REPORT = "\nUNION ALL\n".join(
    [_quality_part(t, "null_key", f"count(*) FILTER (WHERE {k} IS NULL)") for t, k in QUALITY_TABLES.items()]
    + [_quality_part(t, "repeated_row", f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))",
                     "(SELECT 1)") for t in QUALITY_TABLES]
    + [_quality_part("slots", "bad_flag", f"count(*) FILTER (WHERE NOT ({FLAG_OK}))"),
       _quality_part("activity_log", "bad_seconds",
                     "count(*) FILTER (WHERE number_of_seconds_active IS NULL OR number_of_seconds_active < 0 "
                     "OR number_of_seconds_active > 3600)"),
       _quality_part("provider_specialties", "unmatched_provider",
                     "count(*) FILTER (WHERE prov_id NOT IN (SELECT prov_id FROM providers))"),
       _quality_part("employees", "unmatched_provider",
                     "count(*) FILTER (WHERE prov_id IS NOT NULL AND prov_id NOT IN (SELECT prov_id FROM providers))"),
       _quality_part("slots", "unmatched_provider",
                     "count(*) FILTER (WHERE prov_id NOT IN (SELECT prov_id FROM providers))"),
       _quality_part("encounters", "unmatched_provider",
                     "count(*) FILTER (WHERE visit_prov_id IS NOT NULL "
                     "AND visit_prov_id NOT IN (SELECT prov_id FROM providers))"),
       _quality_part("activity_log", "unmatched_user",
                     "count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM employees))"),
       _quality_part("ambient_sessions", "unmatched_encounter",
                     "count(*) FILTER (WHERE pat_enc_csn_id NOT IN (SELECT pat_enc_csn_id FROM encounters))"),
       _quality_part("metric_weeks", "unmatched_summary",
                     "count(*) FILTER (WHERE sum_facts_id NOT IN (SELECT sum_facts_id FROM metric_summaries))")])

AFTER_HOURS_BY_ACTIVITY = f"""WITH {SLOT_CTES}{ACTIVITY_CTES},
flagged AS (
  SELECT d.*, ch.clinic_hour FROM detail d JOIN clinic_hours ch
    ON d.activity_prov_id = ch.base_prov_id AND d.activity_date = ch.base_date
   AND d.activity_hour = ch.base_hour
  WHERE d.activity_id IS NOT NULL),
sums AS (
  SELECT activity_prov_id, activity_id, CAST(sum(active_minutes) AS {TOTAL}) AS minutes,
         CAST(coalesce(sum(active_minutes) FILTER (WHERE clinic_hour = 'N'), 0) AS {TOTAL}) AS after_hours_minutes
  FROM flagged GROUP BY 1, 2)
SELECT *, CASE WHEN minutes <> 0 THEN CAST(after_hours_minutes AS DOUBLE) / CAST(minutes AS DOUBLE) END
  AS after_hours_share
FROM sums"""
