"""Clinician workload analytics on Spark.

From schedule templates, EHR audit logs, encounters and pre-aggregated
closure metrics, the library computes hourly scheduled, active and
after-hours minutes per provider, weekly chart-closure times and weekly
adoption of ambient (automated) documentation, plus the analyses built on
them. Operators live in :mod:`clinic_workload.operators`, column helpers in
:mod:`clinic_workload.functions`, input/output in :mod:`clinic_workload.sources`,
runnable jobs in :mod:`clinic_workload.plans` and incremental jobs in
:mod:`clinic_workload.streaming`.
"""
