"""Reference SQL (DuckDB dialect) for the ambient adoption jobs.

Distinct counts are written the direct way, ``count(DISTINCT ...)`` after
the left join to sessions, independently of the jobs' deduplicate-then-count
plan; the tests run both and compare.
"""

from __future__ import annotations

from clinic_workload.plans.closure_sql import DEDUPLICATED_WEEKS
from clinic_workload.plans.hourly_sql import ROSTER_CTES, SUNDAY, WEEK_KEY

ELIGIBLE = f"""
eligible AS (
  SELECT pat_enc_csn_id, visit_prov_id, department_id, effective_date_dt, enc_type_c,
         {SUNDAY.format(d='effective_date_dt')} AS week_start
  FROM encounters
  WHERE effective_date_dt >= DATE '2024-03-05' AND rtrim(enc_type_c) IN ('101', '2562', '2561'))"""

COUNTS = """CAST(count(DISTINCT a.pat_enc_csn_id) AS BIGINT) AS total_amb_encounters,
       CAST(count(DISTINCT e.pat_enc_csn_id) AS BIGINT) AS total_encounters,
       count(DISTINCT a.pat_enc_csn_id) * 1.0 / count(DISTINCT e.pat_enc_csn_id) AS perc"""

ELIGIBLE_ENCOUNTERS = f"""WITH {ELIGIBLE}
SELECT pat_enc_csn_id, visit_prov_id, effective_date_dt, enc_type_c, week_start FROM eligible"""

WEEK_KEYS = f"""
SELECT DISTINCT effective_date_dt AS calendar_dt,
       CAST(CAST(strftime(effective_date_dt, '%U') AS INTEGER)
            + CASE WHEN dayofweek(make_date(year(effective_date_dt), 1, 1)) = 0 THEN 0 ELSE 1 END AS INTEGER)
         AS week_number,
       {WEEK_KEY.format(d='effective_date_dt')} AS week_key,
       {SUNDAY.format(d='effective_date_dt')} AS week_start
FROM encounters WHERE effective_date_dt IS NOT NULL"""

REPORT = f"""
report AS (
  SELECT e.visit_prov_id, p.prov_name, e.week_start, {COUNTS.replace(' * 1.0', '::DOUBLE')}
  FROM eligible e LEFT JOIN ambient_sessions a ON e.pat_enc_csn_id = a.pat_enc_csn_id
  LEFT JOIN providers p ON p.prov_id = e.visit_prov_id
  GROUP BY 1, 2, 3
  HAVING count(DISTINCT a.pat_enc_csn_id) > 0)"""

AMBIENT_UTILIZATION_REPORT = f"WITH {ELIGIBLE}, {REPORT} SELECT * FROM report ORDER BY perc DESC"

AMBIENT_UTILIZATION_BY_DEPARTMENT = f"""WITH {ELIGIBLE}
SELECT e.department_id, e.week_start, {COUNTS.replace(' * 1.0', '::DOUBLE')}
FROM eligible e LEFT JOIN ambient_sessions a ON e.pat_enc_csn_id = a.pat_enc_csn_id
GROUP BY 1, 2"""

AMBIENT_UTILIZATION_BY_SPECIALTY = f"""WITH {ROSTER_CTES}, {ELIGIBLE}
SELECT v.specialty, CAST(date_trunc('month', e.effective_date_dt) AS DATE) AS month,
       {COUNTS.replace(' * 1.0', '::DOUBLE')}
FROM eligible e LEFT JOIN ambient_sessions a ON e.pat_enc_csn_id = a.pat_enc_csn_id
LEFT JOIN pivoted v ON v.prov_id = e.visit_prov_id
GROUP BY 1, 2"""

AMBIENT_FIRST_USE = f"""WITH {ELIGIBLE}, {REPORT}
SELECT visit_prov_id, min(week_start) AS first_week, CAST(count(*) AS BIGINT) AS weeks_with_use,
       CAST(sum(total_amb_encounters) AS BIGINT) AS amb_encounters,
       CAST(sum(total_encounters) AS BIGINT) AS encounters_in_use_weeks
FROM report GROUP BY visit_prov_id"""

WEEKLY_USE = f"""{ELIGIBLE},
weekly AS (
  SELECT e.visit_prov_id, e.week_start,
         CAST(count(DISTINCT a.pat_enc_csn_id) AS BIGINT) AS week_amb,
         CAST(count(DISTINCT e.pat_enc_csn_id) AS BIGINT) AS week_total
  FROM eligible e LEFT JOIN ambient_sessions a ON e.pat_enc_csn_id = a.pat_enc_csn_id
  GROUP BY 1, 2)"""

AMBIENT_ADOPTION_CUMULATIVE = f"""WITH {WEEKLY_USE}
SELECT visit_prov_id, week_start, week_amb, week_total,
       CAST(sum(week_amb) OVER w AS BIGINT) AS cum_amb,
       CAST(sum(week_total) OVER w AS BIGINT) AS cum_total,
       CAST(sum(week_amb) OVER w AS DOUBLE) / CAST(sum(week_total) OVER w AS DOUBLE) AS cum_perc
FROM weekly
WINDOW w AS (PARTITION BY visit_prov_id ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

AMBIENT_MULTI_SESSION_STATS = f"""WITH {ELIGIBLE},
lines AS (SELECT pat_enc_csn_id, count(DISTINCT line) AS sessions FROM ambient_sessions GROUP BY 1)
SELECT e.week_start,
       CAST(count(*) FILTER (WHERE l.sessions = 1) AS BIGINT) AS one_session,
       CAST(count(*) FILTER (WHERE l.sessions = 2) AS BIGINT) AS two_sessions,
       CAST(count(*) FILTER (WHERE l.sessions >= 3) AS BIGINT) AS three_plus,
       CAST(sum(l.sessions) AS BIGINT) AS sessions_total
FROM eligible e JOIN lines l ON e.pat_enc_csn_id = l.pat_enc_csn_id
GROUP BY 1"""

ENCOUNTER_TYPE_MIX_WEEKLY = f"""
SELECT {SUNDAY.format(d='effective_date_dt')} AS week_start, rtrim(enc_type_c) AS enc_type,
       CAST(count(*) AS BIGINT) AS encounters,
       CAST(count(*) FILTER (WHERE pat_enc_csn_id IN (SELECT pat_enc_csn_id FROM ambient_sessions)) AS BIGINT)
         AS amb_encounters
FROM encounters WHERE effective_date_dt IS NOT NULL
GROUP BY 1, 2"""

CLOSURE_VS_AMBIENT_USE = f"""WITH {DEDUPLICATED_WEEKS}, {WEEKLY_USE},
pooled AS (
  SELECT user_id, week_dt,
         CAST(sum(sum_week) AS DOUBLE) / CAST(sum(sample_size_week) AS DOUBLE) / 86400 AS mean_close_days
  FROM weeks WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT p.user_id, p.week_dt, emp.prov_id, p.mean_close_days, w.week_total AS total_encounters,
       CAST(w.week_amb AS DOUBLE) / CAST(w.week_total AS DOUBLE) AS perc
FROM pooled p LEFT JOIN employees emp ON emp.user_id = p.user_id
LEFT JOIN weekly w ON w.visit_prov_id = emp.prov_id AND w.week_start = p.week_dt"""

AMBIENT_SESSION_STATUS_MIX = f"""WITH {ELIGIBLE},
sessions AS (SELECT DISTINCT ON (session_id) pat_enc_csn_id, session_id, session_status FROM ambient_sessions)
SELECT e.visit_prov_id, e.week_start, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE upper(rtrim(s.session_status)) = 'COMPLETED') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE upper(rtrim(s.session_status)) = 'CANCELLED') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE upper(rtrim(s.session_status)) = 'ERROR') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE s.session_status IS NULL) AS BIGINT) AS unknown_status,
       CAST(count(*) FILTER (WHERE upper(rtrim(s.session_status)) = 'COMPLETED') AS DOUBLE) / count(*)
         AS completed_share
FROM sessions s JOIN eligible e ON e.pat_enc_csn_id = s.pat_enc_csn_id
GROUP BY 1, 2"""

SESSION_SLOT_MATCH = """WITH
sessions AS (
  SELECT DISTINCT a.session_id, a.pat_enc_csn_id, e.visit_prov_id AS prov_id, a.session_start_dttm
  FROM ambient_sessions a LEFT JOIN encounters e USING (pat_enc_csn_id)),
opened AS (
  SELECT DISTINCT prov_id, slot_begin_time, slot_length, department_id FROM slots
  WHERE appt_number = 0 AND upper(rtrim(day_held_yn)) = 'N' AND upper(rtrim(time_held_yn)) = 'N'
    AND upper(rtrim(day_unavail_yn)) = 'N' AND upper(rtrim(time_unavail_yn)) = 'N'),
matches AS (
  SELECT s.*, o.slot_begin_time, o.slot_length, o.department_id,
         count(o.prov_id) OVER (PARTITION BY s.session_id) AS matching_slots,
         row_number() OVER (PARTITION BY s.session_id
                            ORDER BY o.slot_begin_time DESC, o.slot_length, o.department_id NULLS LAST) AS place
  FROM sessions s LEFT JOIN opened o ON o.prov_id = s.prov_id AND o.slot_begin_time <= s.session_start_dttm
    AND s.session_start_dttm < o.slot_begin_time + to_minutes(CAST(o.slot_length AS BIGINT)))
SELECT session_id, pat_enc_csn_id, prov_id, session_start_dttm, matching_slots, slot_begin_time, slot_length,
       department_id, date_diff('microsecond', slot_begin_time, session_start_dttm) // 60000000 AS minutes_into_slot
FROM matches WHERE place = 1"""

# Each week's share is the product over all weeks up to it, written out per pair of weeks.
ADOPTION_SURVIVAL = f"""WITH {ROSTER_CTES}, {ELIGIBLE},
providers_seen AS (
  SELECT e.visit_prov_id AS prov_id,
         min(CASE WHEN a.pat_enc_csn_id IS NOT NULL THEN (week_start - DATE '2024-03-03') // 7 END) AS begun,
         max((week_start - DATE '2024-03-03') // 7) AS last_seen
  FROM eligible e LEFT JOIN ambient_sessions a USING (pat_enc_csn_id)
  WHERE e.visit_prov_id IS NOT NULL GROUP BY 1),
ends AS (SELECT v.specialty, coalesce(begun, last_seen) AS week, begun IS NOT NULL AS adopted
         FROM providers_seen LEFT JOIN pivoted v USING (prov_id)),
weeks AS (
  SELECT w.specialty, w.week, count(*) AS at_risk, count(*) FILTER (e.week = w.week AND e.adopted) AS adopted,
         count(*) FILTER (e.week = w.week AND NOT e.adopted) AS left_unused
  FROM (SELECT DISTINCT specialty, week FROM ends) w
  JOIN ends e ON e.specialty IS NOT DISTINCT FROM w.specialty AND e.week >= w.week GROUP BY ALL)
SELECT w.specialty, CAST(w.week AS INTEGER) AS week, w.at_risk, w.adopted, w.left_unused,
       product(1 - u.adopted / u.at_risk) AS share_without
FROM weeks w JOIN weeks u ON u.specialty IS NOT DISTINCT FROM w.specialty AND u.week <= w.week GROUP BY ALL"""
