"""Tests that every standalone job handles empty input tables."""

import pytest

from tests.shops import write_shop
from tests.support import (
    assert_matches_sql,
    parametrize_jobs,
    run_jobs_concurrently,
    selected_jobs,
)
from tillflow.jobs import get_standalone_jobs
from tillflow.statements import list_sql_jobs


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    input_dir = write_shop(tmp_path_factory.mktemp("empty"))
    return run_jobs_concurrently(
        spark, input_dir, selected_jobs(request), tmp_path_factory.mktemp("runs")
    )


@parametrize_jobs(*get_standalone_jobs())
def test_job_runs_on_empty_tables(empty_runs, job):
    run = empty_runs[job].result()
    if job in list_sql_jobs():
        assert_matches_sql(run.result, job, run.shop)
    else:
        assert len(run.result) == 0
