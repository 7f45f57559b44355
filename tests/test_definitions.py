"""Check that every job with a SQL definition returns exactly the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskmatch import registry
from tests.comparison import assert_same_table, query

JOBS = registry.discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if registry.get_sql_definition(job)]


@pytest.fixture(scope="module", params=["tiny_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, each in its own session, and yield futures by job name."""
    tests = (item for item in request.session.items if item.module is request.module)
    selected_jobs = {test.callspec.params["name"] for test in tests}

    def run_job(name: str):
        return JOBS[name](spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in JOBS if name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(name, results, data_dir):
    expected = query(data_dir, registry.get_sql_definition(JOBS[name]))
    assert_same_table(results[name].result(), expected)
