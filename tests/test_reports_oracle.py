"""Closure, adoption, workload and diagnostic jobs against DuckDB SQL."""

import pytest

from clinic_workload.plans import adoption_jobs
from clinic_workload.plans import adoption_sql

from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ambient_report_sorted(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    result = adoption_jobs.run_ambient_utilization_report(spark, source)
    assert_same(result, source, adoption_sql.AMBIENT_UTILIZATION_REPORT, ordered=True)
