"""Tests that every job handles empty input tables."""

from __future__ import annotations

import pytest

from clickstrata.jobs import all_jobs
from tests.support import run_selected_jobs, write_data

# These reports return one row per column, rule or query regardless of the input.
FIXED_ROW_COUNTS = {
    "bronze_column_profile": 9,
    "silver_rule_report": 6,
    "gold_rule_report": 4,
    "query_validation_run": 2,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict:
    return run_selected_jobs(
        request, spark, write_data(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("job", all_jobs())
def test_job_handles_empty_tables(results, job):
    assert results[job].result().num_rows == FIXED_ROW_COUNTS.get(job, 0)
