"""The command line lists every job and runs one."""

from clinic_workload.__main__ import jobs, main


def test_lists_every_job(capsys):
    found = jobs()
    assert {"hourly_activity_report", "chart_closure_time_report", "ambient_utilization_report",
            "stream_closure_time", "monthly_reports"} <= set(found)
    main(["list"])
    out = capsys.readouterr().out
    assert "hourly_activity_report" in out and len(out.splitlines()) == len(found)


def test_runs_one_job_to_parquet(spark, tiny, scratch):
    target = f"{scratch}/closure"
    main(["run", "chart_closure_time_report", "--source", tiny, "--as-of", "2024-11-15", "--output", target])
    assert spark.read.parquet(target).columns[0] == "week_dt"
