"""Reference SQL (DuckDB dialect) for the closure-time jobs.

Each constant states what the matching job in
:mod:`clinic_workload.plans.closure_jobs` returns for the packaged reporting
date (weeks after 2024-10-01); the tests run both and compare.
"""

from __future__ import annotations

from clinic_workload.functions.dates import reporting_window
from clinic_workload.plans.hourly_sql import ROSTER_CTES
from clinic_workload.plans.workload import REPORT_AS_OF

AFTER = reporting_window(REPORT_AS_OF)[0].isoformat()

SUMMARIES = """
summaries AS (
  SELECT sum_facts_id, definition_id AS def, TRY_CAST(tier1_target_trans AS BIGINT) AS dep,
         tier2_target_trans AS usr
  FROM metric_summaries WHERE definition_id = 50019 AND rtrim(compld_sum_level) = '3^5')"""

FACTS = SUMMARIES + f""",
facts AS (
  SELECT w.sum_facts_id, w.week_dt, md.definition_id, d.department_id, d.department_name,
         e.user_id, e.name AS user_name, w.sum_week, w.sample_size_week
  FROM metric_weeks w JOIN summaries s ON w.sum_facts_id = s.sum_facts_id
  LEFT JOIN metric_definitions md ON md.definition_id = s.def
  LEFT JOIN employees e ON e.user_id = s.usr
  LEFT JOIN departments d ON d.department_id = s.dep
  WHERE w.week_dt > DATE '{AFTER}')"""

MEANS = """
  CASE WHEN sample_size_week <> 0 THEN CAST(sum_week AS DOUBLE) / CAST(sample_size_week AS DOUBLE) END
    AS avg_close_time_sec,
  CASE WHEN sample_size_week <> 0 THEN CAST(sum_week AS DOUBLE) / CAST(sample_size_week AS DOUBLE) / 86400 END
    AS avg_close_time_day,
  CAST(CASE WHEN sample_size_week <> 0 AND sum_week / sample_size_week / 86400 <= 1 THEN 1 ELSE 0 END AS INTEGER)
    AS close_same_day,
  CAST(CASE WHEN sample_size_week <> 0 AND sum_week / sample_size_week / 86400 <= 3 THEN 1 ELSE 0 END AS INTEGER)
    AS close_three_day"""

WEEKLY_METRIC_FACTS = f"WITH {FACTS} SELECT * FROM facts"

CLOSURE_THRESHOLDS = f"SELECT sum_facts_id, week_dt, {MEANS} FROM metric_weeks"

CHART_CLOSURE_TIME_REPORT = f"""WITH {FACTS}
SELECT week_dt, department_id, department_name, user_id, user_name, definition_id,
       'Avg Time (sec) to Closed Enc' AS metric_def, {MEANS}
FROM facts"""

CLOSURE_TIME_BY_KEY = f"""WITH {FACTS}
SELECT DISTINCT sum_facts_id, week_dt, department_id, department_name, user_id, user_name, definition_id,
       'Avg Time (sec) to Closed Enc' AS metric_def, {MEANS}
FROM facts"""

POOLED = """CAST(sum(sample_size_week) AS DECIMAL(28,2)) AS samples,
       CAST(sum(sum_week) AS DOUBLE) / CAST(sum(sample_size_week) AS DOUBLE) / 86400 AS mean_close_days"""

DEPARTMENT_CLOSURE_WEEKLY = f"""WITH {FACTS}
SELECT department_id, department_name, week_dt, CAST(count(DISTINCT user_id) AS BIGINT) AS users, {POOLED}
FROM facts WHERE sum_week IS NOT NULL AND sample_size_week > 0
GROUP BY department_id, department_name, week_dt"""

DEDUPLICATED_WEEKS = SUMMARIES + """,
weeks AS (
  SELECT w.*, s.usr AS user_id, s.dep
  FROM (SELECT DISTINCT * FROM metric_weeks) w JOIN summaries s ON w.sum_facts_id = s.sum_facts_id
  WHERE w.sum_week IS NOT NULL AND w.sample_size_week > 0)"""

CLOSURE_TIME_MONTHLY_TREND = f"""WITH {DEDUPLICATED_WEEKS}
SELECT user_id, CAST(date_trunc('month', week_dt) AS DATE) AS month, CAST(count(*) AS BIGINT) AS weeks, {POOLED}
FROM weeks GROUP BY 1, 2"""

CLOSURE_TIME_BY_SPECIALTY = f"""WITH {ROSTER_CTES}, {DEDUPLICATED_WEEKS.strip()}
SELECT r.specialty, w.week_dt, CAST(count(DISTINCT w.user_id) AS BIGINT) AS users, {POOLED}
FROM weeks w LEFT JOIN employees e ON e.user_id = w.user_id
LEFT JOIN roster r ON r.prov_id = e.prov_id
GROUP BY r.specialty, w.week_dt"""
