"""Physical plans of the main jobs: equi-joins only, no Python steps, pruned scans."""

import pytest

from geoloom.plans import  requests
from tests.conftest import sf_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_versions_limit_before_shuffle(spark):
    plan = _plan(requests.cell_counts(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "description" not in scan and "incident_address" not in scan


def test_hotspots_find_current_requests_once(spark):
    df = requests.hotspot_significance(spark, sf_dir("sf0.001"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("Window [") == 1 and "SortMergeJoin" not in final
