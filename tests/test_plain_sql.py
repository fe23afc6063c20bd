"""Tests that each job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from tillwise.jobs import discover_jobs
from tillwise.plain_sql import load_job_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_job_sql(job)
}


@pytest.fixture(scope="module", params=["medium", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="module")
def results(spark, request, folder):
    """Run the selected jobs concurrently, since a single job on small tables leaves cores idle."""
    tests = (test for test in request.session.items if test.module is request.module)
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_job(name):
        return JOBS_WITH_SQL[name](spark, folder).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, folder, name):
    assert_same_rows(
        results[name].result(), run_sql(folder, load_job_sql(JOBS_WITH_SQL[name]))
    )
