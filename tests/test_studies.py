"""Roster history, and studies on the provider-week panel, against pandas and numpy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from clinic_workload.plans import panel_jobs, roster_jobs, study_jobs
from clinic_workload.plans.pilot_jobs import PilotYear

from oracle import duck


@pytest.fixture(scope="module")
def panel(spark, sf):
    return panel_jobs.run_provider_week_panel(spark, sf).toPandas()


def test_roster_history(spark, scratch):
    columns = "prov_id string, " + ", ".join(f"{c} string" for c in roster_jobs.ROSTER)

    def deliver(day, **specialties):
        rows = [(p, "n", None, "u", "n", s, None) for p, s in specialties.items()]
        roster_jobs.keep_roster(spark.createDataFrame(rows, columns), scratch, day)
    days = [dt.date(2024, m, 1) for m in (1, 3, 4, 9)]
    for _ in range(2):  # the same deliveries again change nothing
        deliver(days[0], a="x", b=None, c="x")
        deliver(days[1], a="x", b=None)
        deliver(days[2], a="y", b=None, c="x")
        deliver(days[3], a="x", b=None, c="x")
    got = {(r.prov_id, r.specialty, r.valid_from, r.valid_to)
           for r in roster_jobs.roster_history(spark, scratch).collect()}
    assert got == {("a", "x", days[0], days[2]), ("a", "y", days[2], days[3]), ("a", "x", days[3], None),
                   ("b", None, days[0], None), ("c", "x", days[0], days[1]), ("c", "x", days[2], None)}


def test_visit_effect_matches_dummy_regression(spark, sf, panel):
    data = panel.astype({c: float for c in ("active_minutes", "after_hours_minutes")})
    effects = pd.get_dummies(data[["prov_id", "week_start"]].astype(str), dtype=float).to_numpy()
    x = np.column_stack([data.encounters, data.amb_encounters, effects]).astype(float)
    others = np.column_stack([data.encounters, effects]).astype(float)
    z = data.amb_encounters - others @ np.linalg.lstsq(others, data.amb_encounters.astype(float), rcond=None)[0]
    for r in study_jobs.run_ambient_visit_effect(spark, sf).collect():
        y = data[r.outcome].to_numpy()
        fitted = np.linalg.lstsq(x, y, rcond=None)[0]
        clusters = pd.Series(z * (y - x @ fitted)).groupby(data.prov_id).sum()
        assert r.provider_weeks == len(data)
        assert [r.visit_minutes, r.ambient_change, r.std_error] == pytest.approx(
            [fitted[0], fitted[1], np.sqrt((clusters ** 2).sum()) / (z ** 2).sum()], rel=1e-6)


def test_metric_check(spark, sf, panel):
    weeks = duck(sf).execute("""
        SELECT prov_id, CAST(week_dt - CAST(dayofweek(week_dt) AS INTEGER) AS DATE) AS week_start,
               sum(sum_week)::DOUBLE / sum(sample_size_week)::DOUBLE AS value
        FROM (SELECT DISTINCT * FROM metric_weeks) JOIN metric_summaries USING (sum_facts_id)
        JOIN employees ON user_id = tier2_target_trans
        WHERE definition_id = 50058 AND rtrim(compld_sum_level) = '5' AND sum_week IS NOT NULL AND sample_size_week > 0
        GROUP BY ALL""").df()
    weeks["week_start"] = pd.to_datetime(weeks.week_start).dt.date
    expected = panel.merge(weeks, on=["prov_id", "week_start"]).set_index(["prov_id", "week_start"])
    got = study_jobs.run_after_hours_metric_check(spark, sf).toPandas().set_index(["prov_id", "week_start"])
    assert set(got.index) == set(expected.index) and len(got) == len(expected)
    assert got.source_value.to_dict() == pytest.approx(expected.value.to_dict())
    assert got.after_hours_minutes.to_dict() == expected.after_hours_minutes.to_dict()
    some = got[got.ratio.notna()]
    assert (some.ratio * some.after_hours_minutes.astype(float) / some.scheduled_days).to_numpy() == pytest.approx(
        some.source_value.to_numpy())
    assert got[got.scheduled_days == 0].own_value.isna().all()


def test_research_extract_names_nobody(spark, sf, scratch, panel):
    first = study_jobs.run_pilot_research_extract(spark, sf, output_dir=scratch).toPandas()
    again = study_jobs.run_pilot_research_extract(spark, sf, output_dir=scratch).toPandas()
    pd.testing.assert_frame_equal(*[f.sort_values(["study_id", "week_start"], ignore_index=True) for f in (first, again)])
    roster = PilotYear(spark, sf).roster.toPandas()
    sizes = roster.groupby("specialty").size()
    group = roster.specialty.where(roster.specialty.map(sizes) >= 5, "Other")
    group = group[group.map(group.value_counts()) >= 5]
    assert first.groupby("study_id").specialty_group.first().value_counts().to_dict() == group.value_counts().to_dict()
    assert (first.groupby("study_id").size() == 53).all()
    known = set(roster.prov_id) | set(roster.user_id.dropna())
    assert not any(known & set(first[c].astype(str)) for c in ("study_id", "specialty_group"))
