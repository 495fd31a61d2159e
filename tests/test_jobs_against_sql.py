"""Every job with a reference SQL query must return exactly the same result as that query."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from courtledger.catalog import Job, get_all_jobs
from courtledger.expected import load_expected_sql
from tests.comparing import assert_equals_sql, assert_scalable
from tests.settings import large_table_paths

JOBS_WITH_SQL = [job for job in get_all_jobs().values() if load_expected_sql(job)]
JOBS_WITHOUT_SQL = [job for job in get_all_jobs().values() if job not in JOBS_WITH_SQL]


def check_jobs_concurrently(
    request: pytest.FixtureRequest, check: Callable[[Job], None]
) -> dict[Job, Future]:
    """Run `check` on the job of each selected test that uses the requesting fixture.

    Small jobs spend most of their time waiting, so several run concurrently.
    """
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(check, job) for job in jobs}


@pytest.fixture(scope="module")
def on_sample_data(request, spark, small_data) -> dict[Job, Future]:
    def check_job(job: Job) -> None:
        assert_equals_sql(job(spark, small_data), small_data, load_expected_sql(job))

    return check_jobs_concurrently(request, check_job)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_data) -> dict[Job, Future]:
    def check_job(job: Job) -> None:
        result_df = job(spark, odd_data)
        assert_scalable(result_df)
        assert_equals_sql(result_df, odd_data, load_expected_sql(job))

    with large_table_paths(spark):
        return check_jobs_concurrently(request, check_job)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, no_data) -> dict[Job, Future]:
    def check_job(job: Job) -> None:
        if job in JOBS_WITH_SQL:
            assert_equals_sql(job(spark, no_data), no_data, load_expected_sql(job))
        else:
            assert job(spark, no_data).collect() == []

    return check_jobs_concurrently(request, check_job)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample_data, job):
    on_sample_data[job].result()


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcasts(on_odd_rows, job):
    on_odd_rows[job].result()
