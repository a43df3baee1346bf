"""Command line: run one job and write its result.

    python -m clinic_workload list
    python -m clinic_workload run hourly_activity_report --source /data/extracts \
        --as-of 2024-11-15 --output /data/out/hourly_activity

Runs ``run_<job>`` from the job modules with the given input folder (and
``as_of``, by default today, when the job takes one: it then reports last month) and writes the result as Parquet, or shows
the first rows when no output is given. Session settings come from
``spark-submit`` / ``spark-defaults.conf``; adaptive execution is switched on.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from pyspark.sql import SparkSession

MODULES = ["clinic_workload.plans.hourly_jobs", "clinic_workload.plans.closure_jobs",
           "clinic_workload.plans.adoption_jobs", "clinic_workload.plans.workload_jobs",
           "clinic_workload.plans.pilot_jobs", "clinic_workload.plans.panel_jobs",
           "clinic_workload.plans.quality_jobs", "clinic_workload.plans.pattern_jobs",
           "clinic_workload.plans.study_jobs",
           "clinic_workload.plans.monthly_run", "clinic_workload.streaming.activity",
           "clinic_workload.streaming.adoption", "clinic_workload.streaming.closure"]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, value in vars(module).items():
            if attr.startswith("run_") and inspect.isfunction(value) and value.__module__ == name:
                found[attr.removeprefix("run_")] = value
    return found


def parameter(job, name: str, value: str):
    """``value`` as the type of the job's own default for ``name``."""
    default = inspect.signature(job).parameters[name].default
    if isinstance(default, tuple):
        return tuple(value.split(","))
    return type(default)(value) if isinstance(default, int | float) else value


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clinic_workload", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding the input extracts")
    run.add_argument("--as-of", help="reporting date, YYYY-MM-DD (jobs with a reporting window); default: today",
                     default=dt.date.today().isoformat())
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="another parameter of the job, such as metric_id=50019 or visit_types=101,2562")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, job in sorted(available.items()):
            summary = (inspect.getdoc(job) or "").split("\n")[0]
            print(f"{name:40s} {summary}")
        return
    job = available[args.job]
    spark = (SparkSession.builder.appName(f"clinic_workload {args.job}")
             .config("spark.sql.adaptive.enabled", "true").getOrCreate())
    kwargs = {}
    if "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = args.as_of
    for name, _, value in (setting.partition("=") for setting in args.set):
        kwargs[name] = parameter(job, name, value)
    result = job(spark, args.source, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
