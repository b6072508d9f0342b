"""The reports that the two analysis plans write equal the single jobs and their reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import rows_of
from tickwright import jobs
from tickwright.plans import profile, yearly
from tickwright.sources import tables


@pytest.mark.parametrize("plan", [profile.profile_close_prices, yearly.analyze_years])
def test_written_reports_equal_single_jobs(spark, sf001, plan):
    reports = plan(tables.daily_quotes(spark, sf001)).reports
    assert len(reports) >= 10
    for name, report in reports.items():
        if name != "null_profile":
            single = getattr(jobs, name)(spark, sf001)
            assert rows_of(report.select(single.columns).collect()) == rows_of(single.collect()), name
    nulls = {r.column_name: r.nulls for r in jobs.null_profile(spark, sf001).collect()}
    assert {r.column_name: r.nulls for r in reports["null_profile"].collect()} == nulls
