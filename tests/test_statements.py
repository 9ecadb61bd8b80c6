"""Tests that every job with a reference SQL statement returns exactly the same result as that statement."""

from tests.support import assert_matches_sql, parametrize_jobs
from tillflow.statements import list_sql_jobs


@parametrize_jobs(*list_sql_jobs())
def test_job_matches_reference_sql(run, job):
    assert_matches_sql(run.result, job, run.shop)
