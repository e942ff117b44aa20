"""Each job against its DuckDB reference SQL, on the smallest scale and on the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from conftest import duck_for, row_diff
from leadlens.plans import forecasts, insights, series

# Jobs whose free-text columns the reference SQL leaves out.
PARTIAL = {
    "fit_member_forecasts": (forecasts.fit_member_forecasts, forecasts.FIT_MEMBER_FORECASTS_SQL, ["factors"]),
    "extract_insights": (insights.extract_insights, insights.EXTRACT_INSIGHTS_SQL, ["message"]),
    "detect_anomalies": (series.detect_anomalies, series.DETECT_ANOMALIES_SQL, ["description"]),
}

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("name", sorted(PARTIAL))
def test_job_matches_reference_sql_without_free_text(spark, folder, name):
    path, con = folder
    job, sql, free = PARTIAL[name]
    got = [tuple(r) for r in job(spark, path).drop(*free).collect()]
    want = con.sql(sql).fetchall()
    diff = row_diff(got, want, rel=1e-7, abs_tol=1e-7)
    assert diff is None, f"{name}: {diff[0]} != {diff[1]}"
